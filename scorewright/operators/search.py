"""Cross-validated hyper-parameter search over classifiers.

Folds are stratified and seeded (``sample.stratified_folds``); by default
each training fold is rebalanced on its own, so no resampled row is ever
scored. Logistic models of all candidates and folds are fitted side by side, and
forests of several sizes and depths come out of one, as do boosters of several
lengths. Fits of trees are independent Spark jobs and run concurrently from a thread
pool. Only (candidate, fold, AUC) triples reach the driver. The Bayesian search
proposes each candidate from those triples with a small Gaussian process.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.operators import classify
from scorewright.operators.boosting import boosted_scores
from scorewright.operators.evaluate import roc_auc
from scorewright.operators.forest import forest_scores, stored_nodes
from scorewright.operators.logistic import Setting, fit_together, scores_together, training_rows
from scorewright.operators.sample import undersample
from scorewright.session import stored

KEY = "SK_ID_CURR"


# Boosters whose held-out scores are ranked in one job.
SCORED_TOGETHER = 50
# Settings that change how a forest grows.
SHARED_BY_FORESTS = ("bootstrap", "min_samples_leaf", "max_features")
# Candidates that a sequential search chooses from.
POOL = 1000
# How many candidates it scores together: trees, logistic models.
AHEAD = (2, 40)


def training_folds(data: DataFrame, folds: int, balance: str | None = "undersample", seed: int = 42) -> list[tuple[DataFrame, int]]:
    """The (rebalanced) training rows of each split, persisted once for all candidates."""
    if balance not in (None, "undersample"):
        raise ValueError(f"unknown balance method {balance!r}")
    first = data.select(classify.FEATURES).first()
    width = len(first[0]) if first else 1
    out = []
    for k in range(folds):
        train = data.where(F.col("fold") != k)
        if balance == "undersample":
            train = undersample(train, "label", KEY, seed)
        rows = train.count()
        out.append((train.coalesce(classify.partitions_for(rows, width)).persist(), rows))
    return out


def logistic_folds(data: DataFrame, folds: int, balance: str | None = "undersample", seed: int = 42) -> tuple[DataFrame, list[int]]:
    """The (rebalanced) training rows of all splits in one persisted table, and how many each split has."""
    if balance not in (None, "undersample"):
        raise ValueError(f"unknown balance method {balance!r}")
    keys = []
    for k in range(folds):
        train = data.where(F.col("fold") != k).select(KEY, "label")
        if balance == "undersample":
            train = undersample(train, "label", KEY, seed)
        keys.append(train.select(KEY, F.lit(k).alias("part")))
    keys = stored(reduce(DataFrame.unionAll, keys))
    sizes = {r["part"]: r["count"] for r in keys.groupBy("part").count().collect()}
    first = data.select(classify.FEATURES).first()
    parts = classify.partitions_for(data.count(), len(first[0]) if first else 1)
    rows = training_rows(data, keys, KEY).coalesce(parts).persist()
    rows.count()
    return rows, [sizes.get(k, 0) for k in range(folds)]


def _logistic_results(candidates: Sequence[Mapping], data: DataFrame, folds: int, rows: DataFrame, sizes: list[int]) -> list[tuple]:
    """(AUC, scored rows, training rows) of each candidate on each fold."""
    jobs = [(c, k) for c in candidates for k in range(folds)]
    settings = [Setting(k, float(c.get("C", 1.0)), c.get("class_weight") == "balanced", bool(c.get("fit_intercept", True))) for c, k in jobs]
    scored = scores_together(data, fit_together(rows, settings), [k for _, k in jobs])
    found = {r["model"]: r for r in roc_auc(scored, "TARGET", "score", by="model").collect()}
    return [(found[j]["auc"], found[j]["n_pos"] + found[j]["n_neg"], sizes[k]) if j in found else (None, 0, sizes[k]) for j, (_, k) in enumerate(jobs)]


def _boosted_results(family: str, candidates: Sequence[Mapping], data: DataFrame, folds: int, splits: list[tuple[DataFrame, int]], parallelism: int) -> list[tuple]:
    """Results of boosted trees; candidates that differ in the number of rounds only share one booster per fold."""
    groups: dict[object, list[int]] = {}
    for i, c in enumerate(candidates):
        groups.setdefault(replace(classify.growth(family, c), rounds=0), []).append(i)
    rounds = [classify.growth(family, c).rounds for c in candidates]
    jobs = [(members, k) for members in groups.values() for k in range(folds)]
    fit = lambda job: classify.fit(family, {**candidates[job[0][0]], "n_estimators": max(rounds[i] for i in job[0])}, *splits[job[1]]).fitted()
    found = {}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for at in range(0, len(jobs), SCORED_TOGETHER):
            now = jobs[at : at + SCORED_TOGETHER]
            boosters = list(zip([k for _, k in now], pool.map(fit, now)))
            scored = boosted_scores(data, boosters, [(i * folds + k, j, rounds[i]) for j, (members, k) in enumerate(now) for i in members])
            found.update({r["model"]: r for r in roc_auc(scored, "TARGET", "score", by="model").collect()})
    return [(found[j]["auc"], found[j]["n_pos"] + found[j]["n_neg"], splits[j % folds][1]) if j in found else (None, 0, splits[j % folds][1]) for j in range(len(candidates) * folds)]


def _forest_results(candidates: Sequence[Mapping], data: DataFrame, folds: int, splits: list[tuple[DataFrame, int]], parallelism: int) -> list[tuple]:
    """Results of forests; candidates that differ in size and depth only share one forest per fold."""
    groups: dict[tuple, list[int]] = {}
    for i, c in enumerate(candidates):
        groups.setdefault(tuple((k, c.get(k)) for k in SHARED_BY_FORESTS), []).append(i)
    largest = lambda members: {
        **candidates[members[0]], "max_leaf_nodes": None,
        "n_estimators": max(int(candidates[i].get("n_estimators", 100)) for i in members), "max_depth": max(classify.tree_depth(candidates[i]) for i in members),
    }
    jobs = [(members, k) for members in groups.values() for k in range(folds)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        grown = list(pool.map(lambda job: stored_nodes(data.sparkSession, classify.fit("forest", largest(job[0]), *splits[job[1]])), jobs))
    scored = []
    for at in range(0, len(jobs), folds):
        parts = [(i * folds + k, k, int(candidates[i].get("n_estimators", 100)), classify.tree_depth(candidates[i])) for i in jobs[at][0] for k in range(folds)]
        scored.append(forest_scores(data, list(enumerate(grown[at : at + folds])), parts))
    found = {r["model"]: r for r in roc_auc(reduce(DataFrame.unionAll, scored), "TARGET", "score", by="model").collect()}
    return [(found[j]["auc"], found[j]["n_pos"] + found[j]["n_neg"], splits[j % folds][1]) if j in found else (None, 0, splits[j % folds][1]) for j in range(len(candidates) * folds)]


def prepare_folds(family: str, data: DataFrame, folds: int, balance: str | None):
    """The training rows that ``cross_validate`` reuses; ``release_folds`` frees them."""
    return (logistic_folds if family == "logistic" else training_folds)(data, folds, balance)


def release_folds(family: str, prepared) -> None:
    for table in [prepared[0]] if family == "logistic" else [train for train, _ in prepared]:
        table.unpersist()


def cross_validate(
    family: str,
    candidates: Sequence[Mapping],
    data: DataFrame,
    folds: int = 5,
    balance: str | None = "undersample",
    parallelism: int = 8,
    prepared=None,
) -> list[dict]:
    """Per candidate: the fold results and the mean fold AUC.

    Training folds are rebalanced inside each split only, so no resampled row
    is ever scored; pass ``prepared`` (of ``prepare_folds``) to reuse them across calls.
    """
    own = prepared or prepare_folds(family, data, folds, balance)
    try:
        if family == "logistic":
            results = _logistic_results(candidates, data, folds, *own)
        elif family == "forest":
            results = _forest_results(candidates, data, folds, own, parallelism)
        else:
            results = _boosted_results(family, candidates, data, folds, own, parallelism)
    finally:
        if prepared is None:
            release_folds(family, own)
    out = []
    for i, params in enumerate(candidates):
        mine = results[i * folds : (i + 1) * folds]
        # A fold without both classes has no AUC; the mean is over the others.
        aucs = [a for a, _, _ in mine if a is not None]
        out.append({"params": dict(params), "folds": mine, "mean_auc": float(np.mean(aucs)) if aucs else None})
    return out


def best_index(trials: Sequence[Mapping]) -> int:
    """Highest mean AUC; the earliest candidate wins ties."""
    best, score = 0, -math.inf
    for i, t in enumerate(trials):
        if t["mean_auc"] is not None and t["mean_auc"] > score:
            best, score = i, t["mean_auc"]
    return best


def grid(space: Mapping[str, Sequence]) -> list[dict]:
    out: list[dict] = [{}]
    for name, values in space.items():
        out = [{**c, name: v} for c in out for v in values]
    return out


# A sampled dimension: ("uniform", low, width), ("int", low, high_exclusive) or ("choice", values).
Dimension = tuple


def draw(space: Mapping[str, Dimension], rng: random.Random) -> dict:
    out = {}
    for name, dim in space.items():
        kind = dim[0]
        if kind == "uniform":
            out[name] = dim[1] + rng.random() * dim[2]
        elif kind == "int":
            out[name] = rng.randrange(dim[1], dim[2])
        elif kind == "choice":
            out[name] = dim[1][rng.randrange(len(dim[1]))]
        else:
            raise ValueError(kind)
    return out


def random_candidates(space: Mapping[str, Dimension], n: int, seed: int = 42) -> list[dict]:
    rng = random.Random(seed)
    return [draw(space, rng) for _ in range(n)]


def _encode(space: Mapping[str, Dimension], c: Mapping) -> list[float]:
    x = []
    for name, dim in space.items():
        v = c[name]
        if dim[0] == "uniform":
            x.append((v - dim[1]) / dim[2] if dim[2] else 0.0)
        elif dim[0] == "int":
            x.append((v - dim[1]) / max(1, dim[2] - 1 - dim[1]))
        else:
            x.append(dim[1].index(v) / max(1, len(dim[1]) - 1))
    return x


def posterior(X: np.ndarray, y: np.ndarray, P: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation at each row of ``P`` of a Gaussian process fitted to scores ``y`` at ``X``."""

    def k(a, b):
        d = ((a[:, None, :] - b[None, :, :]) ** 2).sum(-1)
        return np.exp(-0.5 * d / 0.2**2)

    middle, spread = y.mean(), y.std() or 1.0
    K = k(X, X) + 1e-6 * np.eye(len(X))
    across = k(X, P)
    solved = np.linalg.solve(K, np.column_stack([(y - middle) / spread, across]))
    var = np.clip(1.0 - (across * solved[:, 1:]).sum(0), 1e-12, None)
    return middle + spread * (across.T @ solved[:, 0]), spread * np.sqrt(var)


def expected_improvement(mean: np.ndarray, deviation: np.ndarray, best: float) -> np.ndarray:
    z = (mean - best) / deviation
    cdf = 0.5 * (1 + np.vectorize(math.erf)(z / math.sqrt(2)))
    return (mean - best) * cdf + deviation * np.exp(-0.5 * z**2) / math.sqrt(2 * math.pi)


def next_candidates(points: np.ndarray, seen: Sequence[int], scores: Sequence[float], n: int) -> list[int]:
    """The point that promises the greatest improvement, and those that will probably follow it.

    Those that follow are chosen as if each score came out as expected.
    """
    seen, scores, out = list(seen), list(scores), []
    for _ in range(min(n, len(points) - len(seen))):
        mean, deviation = posterior(points[seen], np.array(scores), points)
        promise = expected_improvement(mean, deviation, max(scores))
        promise[seen] = -np.inf
        out.append(int(np.argmax(promise)))
        seen.append(out[-1])
        scores.append(float(mean[out[-1]]))
    return out


def bayes_search(
    family: str,
    space: Mapping[str, Dimension],
    data: DataFrame,
    n: int,
    initial: int = 5,
    seed: int = 42,
    folds: int = 5,
    balance: str | None = "undersample",
    on_trial: Callable[[int, dict], None] | None = None,
) -> list[dict]:
    """Sequential model-based search: random starts, then expected improvement.

    Each candidate is the best of a seeded pool, judged by the scores of all
    before it. It is scored together with those that will probably follow, whose
    scores count only once it is their turn.
    """
    drawn = random_candidates(space, max(POOL, n), seed)
    points = np.array([_encode(space, c) for c in drawn])
    scored: dict[int, dict] = {}
    order: list[int] = []
    prepared = prepare_folds(family, data, folds, balance)
    ahead = AHEAD[family == "logistic"]
    for i in range(n):
        known = [j for j in order if scored[j]["mean_auc"] is not None]
        if i < initial or not known:
            coming = list(range(i, max(initial, i + 1)))
        else:
            values = [scored[j]["mean_auc"] for j in known]
            coming = next_candidates(points, known, values, 1)
            if coming[0] not in scored:
                coming = next_candidates(points, known, values, min(ahead, n - i))
        if coming[0] not in scored:
            new = [j for j in coming if j not in scored]
            scored.update(zip(new, cross_validate(family, [drawn[j] for j in new], data, folds, balance, prepared=prepared)))
        order.append(coming[0])
        if on_trial:
            on_trial(i, scored[coming[0]])
    release_folds(family, prepared)
    return [scored[j] for j in order]
