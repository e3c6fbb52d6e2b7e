"""Gradient boosting with trees that grow leaf by leaf.

Features are binned once. A tree grows from sums of the loss's slope and
curvature per leaf, feature and bin; one pass over the rows gives them for all
leaves that may be split next. Each time the most useful leaf is split, until
the budget of leaves is spent or no split helps. Partitions send such sums, never
rows. A table of one partition grows all its trees within that partition's task.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.operators.sums import summed
from scorewright.session import materialize

FEATURES = "features"
BINS = 64
# Rows whose values set the bins' limits. All rows count in the trees.
BINNED_FROM = 10_000
# Trees after which a large table's rows are stored anew with their margins.
STORED_EVERY = 10
SCORED_ROWS = 1000


@dataclass(frozen=True)
class Growth:
    """How trees grow; None stands for no limit."""

    rounds: int = 100
    rate: float = 0.1
    leaves: int | None = None
    depth: int | None = None
    leaf_rows: int = 1
    leaf_curvature: float = 1e-3
    least_gain: float = 0.0
    l1: float = 0.0
    l2: float = 0.0
    row_share: float = 1.0
    column_share: float = 1.0
    seed: int = 42


@dataclass
class Trees:
    """The nodes of all trees, one array per property. A leaf is its own child."""

    base: float
    roots: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def leaf(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree. Values up to a threshold go left."""
        node, rows = np.tile(self.roots, (len(x), 1)), np.arange(len(x))[:, None]
        while (self.left[node] != node).any():
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return node

    def steps(self, x: np.ndarray) -> np.ndarray:
        """The log-odds after each tree."""
        return self.base + self.value[self.leaf(x)].cumsum(axis=1)

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self.base + self.value[self.leaf(x)].sum(axis=1)

    def first(self, rounds: int) -> Trees:
        return replace(self, roots=self.roots[:rounds])

    def to_json(self) -> str:
        return json.dumps({k: v.tolist() if isinstance(v, np.ndarray) else v for k, v in asdict(self).items()})

    @classmethod
    def from_json(cls, text: str) -> Trees:
        held = json.loads(text)
        whole = {k: np.array(held[k], dtype=int) for k in ("roots", "left", "right", "feature")}
        return cls(base=held["base"], threshold=np.array(held["threshold"], dtype=float), value=np.array(held["value"], dtype=float), **whole)


def joined(trees: Sequence[Trees], base: float) -> Trees:
    starts = np.cumsum([0, *[len(t.left) for t in trees]])[:-1]
    gather = lambda name, move: np.concatenate([getattr(t, name) + (s if move else 0) for t, s in zip(trees, starts)]) if trees else np.zeros(0, dtype=int)
    return Trees(base, *[gather(n, n in ("roots", "left", "right")) for n in ("roots", "left", "right", "feature", "threshold", "value")])


def chance(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


@dataclass
class Rows:
    bins: np.ndarray
    label: np.ndarray
    draw: np.ndarray
    margin: np.ndarray


def drawn(draw: np.ndarray, share: float, seed: int) -> np.ndarray:
    """Whether each row takes part in a round; depends on the row and the round only."""
    if share >= 1:
        return np.ones(len(draw), dtype=bool)
    mixed = draw.astype(np.uint64) ^ np.uint64((seed * 0x9E3779B97F4A7C15) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return (mixed ^ (mixed >> np.uint64(31))) < np.uint64(int(share * 2**63) * 2)


@dataclass(frozen=True)
class Cells:
    """The bins of the features that a tree may use, one after the other."""

    columns: np.ndarray
    starts: np.ndarray
    feature: np.ndarray  # of each cell, as a place in ``columns``

    @classmethod
    def of(cls, columns: np.ndarray, limits: np.ndarray) -> Cells:
        sizes = np.isfinite(limits[columns]).sum(axis=1) + 1
        return cls(columns, sizes.cumsum() - sizes, np.repeat(np.arange(len(columns)), sizes))


def leaf_sums(rows: Rows, tree: Trees, wanted: Sequence[int], cells: Cells, inside: np.ndarray) -> np.ndarray:
    """Slopes, curvatures and numbers of the rows of each wanted leaf, by cell."""
    p = chance(rows.margin)
    at = np.where(inside, tree.leaf(rows.bins)[:, 0], -1)
    out = np.zeros((len(wanted), 3, len(cells.feature)))
    for i, leaf in enumerate(wanted):
        own = np.flatnonzero(at == leaf)
        places = (rows.bins[own][:, cells.columns] + cells.starts).ravel()
        for j, amount in enumerate((p - rows.label, p * (1 - p))):
            out[i, j] = np.bincount(places, np.repeat(amount[own], len(cells.columns)), out.shape[2])
        out[i, 2] = np.bincount(places, minlength=out.shape[2])
    return out.ravel()


def best_splits(sums: np.ndarray, growth: Growth, cells: Cells) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each leaf: its value, and the gain, feature and last left bin of its best split."""
    soft = lambda g: np.sign(g) * np.maximum(np.abs(g) - growth.l1, 0) if growth.l1 else g
    worth = lambda g, h: soft(g) ** 2 / np.maximum(h + growth.l2, 1e-12)
    whole = sums[:, :, cells.feature == 0].sum(axis=2)
    before = np.concatenate([np.zeros((*whole.shape, 1)), sums.cumsum(axis=2)], axis=2)
    lower = before[:, :, 1:] - before[:, :, cells.starts][:, :, cells.feature]
    upper = whole[:, :, None] - lower
    gain = worth(lower[:, 0], lower[:, 1]) + worth(upper[:, 0], upper[:, 1]) - worth(whole[:, 0], whole[:, 1])[:, None]
    for side in (lower, upper):
        # Half a row less, as these sums are rounded differences.
        gain[(side[:, 2] < max(growth.leaf_rows, 1) - 0.5) | (side[:, 1] < growth.leaf_curvature)] = -np.inf
    # Rounded, so that the first of equally good splits wins.
    gain = gain.round(9)
    best = gain.argmax(axis=1)
    value = -growth.rate * soft(whole[:, 0]) / np.maximum(whole[:, 1] + growth.l2, 1e-12)
    feature = cells.feature[best]
    return value, gain[np.arange(len(gain)), best] - growth.least_gain, cells.columns[feature], best - cells.starts[feature]


def grown(measure: Callable[[Trees, Sequence[int]], np.ndarray], growth: Growth, cells: Cells) -> Trees:
    """One tree over binned features, split best leaf first.

    Leaves that the budget can still reach are measured together, before it is
    known which of them will be split.
    """
    left, right, feature, threshold, value, gain, depth = [0], [0], [0], [0], [0.0], [0.0], [0]
    front, new = [0], [0]
    snapshot = lambda: Trees(0.0, np.zeros(1, dtype=int), *[np.array(a) for a in (left, right, feature, threshold, value)])
    limit, budget = growth.depth or math.inf, growth.leaves or math.inf
    while new:
        for node, v, g, f, b in zip(new, *best_splits(measure(snapshot(), new), growth, cells)):
            value[node], gain[node], feature[node], threshold[node] = float(v), float(g) if depth[node] < limit else -math.inf, int(f), int(b)
        new = []
        while len(front) < budget:
            best = max(front, key=gain.__getitem__)
            if gain[best] <= 1e-9:
                break
            if left[best] == best:
                ahead = sorted((n for n in front if gain[n] > 1e-9), key=gain.__getitem__, reverse=True)
                for node in ahead[: None if budget == math.inf else budget - len(front)]:
                    if left[node] == node:
                        new += [len(left), len(left) + 1]
                        left[node], right[node] = new[-2:]
                        for child in new[-2:]:
                            left.append(child), right.append(child), feature.append(0), threshold.append(0), value.append(0.0), gain.append(0.0), depth.append(depth[node] + 1)
                break
            front.remove(best)
            front += [left[best], right[best]]
    return _kept(snapshot(), set(front))


def _kept(tree: Trees, leaves: set[int]) -> Trees:
    """The tree that ends at the given leaves."""
    order = [0]
    for node in order:
        if node not in leaves:
            order += [int(tree.left[node]), int(tree.right[node])]
    place = {node: i for i, node in enumerate(order)}
    child = lambda side: np.array([place[n] if n in leaves else place[int(side[n])] for n in order])
    return Trees(0.0, tree.roots, child(tree.left), child(tree.right), tree.feature[order], tree.threshold[order], tree.value[order])


def bin_limits(sample: np.ndarray) -> np.ndarray:
    """Upper limits of each feature's bins but the last, halfway between values; unused ones are infinite."""
    out = np.full((sample.shape[1], BINS - 1), np.inf)
    for j, column in enumerate(sample.T):
        values = np.unique(column)
        if len(values) > BINS:
            values = np.unique(np.quantile(column, np.linspace(0, 1, BINS), method="nearest"))
        out[j, : len(values) - 1] = values[:-1] / 2 + values[1:] / 2
    return out


def binned(x: np.ndarray, limits: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(limits[j], x[:, j]) for j in range(x.shape[1])], axis=1).astype(np.uint8)


class Held:
    """Rows in the memory of one task."""

    def __init__(self, rows: Rows):
        self.rows = rows

    def total(self, measure: Callable[[Rows], np.ndarray]) -> np.ndarray:
        return measure(self.rows)

    def advance(self, tree: Trees) -> None:
        self.rows.margin = self.rows.margin + tree.margin(self.rows.bins)


STORED = "bins binary, label double, draw long, margin double"


def _stored_rows(batch: pa.RecordBatch, trees: Sequence[Trees]) -> Rows:
    bins = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
    margin = np.asarray(batch.column(3))
    return Rows(bins, np.asarray(batch.column(1)), np.asarray(batch.column(2)), sum((t.margin(bins) for t in trees), margin))


def _stored_batch(rows: Rows) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows.bins], pa.binary()), *[pa.array(a) for a in (rows.label, rows.draw, rows.margin)]], names=["bins", "label", "draw", "margin"])


class Spread:
    """Rows of a large table. The last few trees are applied anew in each pass."""

    def __init__(self, table: DataFrame):
        self.table, self.trees = materialize(table), []

    def total(self, measure: Callable[[Rows], np.ndarray]) -> np.ndarray:
        trees = self.trees
        return summed(self.table, self.table.rdd.getNumPartitions(), lambda batch: measure(_stored_rows(batch, trees)))

    def advance(self, tree: Trees) -> None:
        self.trees = [*self.trees, tree]
        if len(self.trees) == STORED_EVERY:
            trees, old = self.trees, self.table

            def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                return (_stored_batch(_stored_rows(b, trees)) for b in batches if b.num_rows)

            self.table, self.trees = materialize(old.mapInArrow(moved, STORED)), []
            self.table.count()
            old.unpersist()


def boosted_trees(table: Held | Spread, limits: np.ndarray, growth: Growth) -> Trees:
    """All rounds. ``table`` holds binned rows with a margin of 0."""
    ones, n = table.total(lambda rows: np.array([rows.label.sum(), len(rows.label)], dtype=float))
    # A class without rows still gets a finite start.
    base = math.log((ones + 1e-6) / (n - ones + 1e-6))
    start = Trees(0.0, *[np.zeros(1, dtype=int)] * 5, np.full(1, base))
    table.advance(start)
    varied = np.flatnonzero(np.isfinite(limits[:, 0]))
    trees = []
    for k in range(growth.rounds if len(varied) else 0):
        rng = np.random.default_rng([growth.seed, k])
        columns = np.sort(rng.choice(varied, max(1, round(growth.column_share * len(varied))), replace=False)) if growth.column_share < 1 else varied
        cells = Cells.of(columns, limits)

        def measure(tree: Trees, wanted: Sequence[int]) -> np.ndarray:
            return table.total(lambda rows: leaf_sums(rows, tree, wanted, cells, drawn(rows.draw, growth.row_share, growth.seed + k))).reshape(len(wanted), 3, -1)

        tree = grown(measure, growth, cells)
        trees.append(replace(tree, threshold=limits[tree.feature, tree.threshold]))
        table.advance(tree)
    return joined(trees, base)


def fit_boosted(train: DataFrame, growth: Growth) -> BoostedModel:
    """Fit on rows with a features vector and a 0/1 label.

    The limits of the bins come from at most about BINNED_FROM rows. Equal rows are drawn
    together where a round takes a share of the rows.
    """
    rows = train.select(vector_to_array(FEATURES).alias("x"), F.col("label").cast("double").alias("label")).select("x", "label", F.xxhash64("x").alias("draw"))
    matrix = lambda column: np.asarray(column.flatten(), dtype=float).reshape(len(column), -1)

    def prepared(x: np.ndarray, label: np.ndarray, draw: np.ndarray, limits: np.ndarray) -> Rows:
        return Rows(binned(x, limits), label, draw, np.zeros(len(label)))

    if train.rdd.getNumPartitions() == 1:

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [b for b in batches if b.num_rows]
            if held:
                x, label, draw = (np.concatenate([f(b.column(i)) for b in held]) for i, f in enumerate((matrix, np.asarray, np.asarray)))
                limits = bin_limits(x[np.argsort(draw, kind="stable")[:BINNED_FROM]])
                yield pa.RecordBatch.from_pydict({"trees": [boosted_trees(Held(prepared(x, label, draw, limits)), limits, growth).to_json()]})

        found = rows.mapInArrow(run, "trees string").first()
        if found is None:
            raise ValueError("no rows to learn from")
        return BoostedModel(trees=found[0])

    n = rows.count()
    if not n:
        raise ValueError("no rows to learn from")
    # By hash, so that a task that runs again picks the same rows.
    share = min(1.0, BINNED_FROM / n)
    sample = rows.where(F.pmod(F.xxhash64("draw"), F.lit(1_000_000)) < math.ceil(share * 1_000_000)).select("x").toPandas()["x"]
    limits = bin_limits(np.stack(sample.to_numpy()))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_stored_batch(prepared(matrix(b.column(0)), np.asarray(b.column(1)), np.asarray(b.column(2)), limits)) for b in batches if b.num_rows)

    return BoostedModel(trees=boosted_trees(Spread(rows.mapInArrow(spread, STORED)), limits, growth).to_json())


class BoostedModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees as a stage of an MLlib pipeline; adds the vector column ``probability``."""

    trees = Param(Params._dummy(), "trees", "the trees' nodes as JSON text", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, trees: str | None = None):
        super().__init__()
        if trees is not None:
            self._set(trees=trees)

    def fitted(self) -> Trees:
        return Trees.from_json(self.getOrDefault("trees"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fitted = self.fitted()

        @F.pandas_udf("double")
        def score(features: pd.Series) -> pd.Series:
            parts = [features.iloc[at : at + SCORED_ROWS] for at in range(0, len(features), SCORED_ROWS)]
            return pd.Series(np.concatenate([chance(fitted.margin(np.stack(p.to_numpy()))) for p in parts] or [np.zeros(0)]))

        p = score(vector_to_array(FEATURES))
        return dataset.withColumn("probability", p).withColumn("probability", array_to_vector(F.array(1 - F.col("probability"), F.col("probability"))))


def boosted_scores(data: DataFrame, boosters: Sequence[tuple[int, Trees]], parts: Sequence[tuple[int, int, int]], label: str = "TARGET") -> DataFrame:
    """(model, label, score) for the rows of each booster's fold of ``data``.

    ``boosters`` has each one's fold. ``parts`` lists (model, booster, rounds): the
    first rounds of a booster are a booster of that many rounds.
    """
    wanted: dict[int, list[tuple[int, int]]] = {}
    for model, booster, rounds in parts:
        wanted.setdefault(booster, []).append((model, rounds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SCORED_ROWS):
                part = batch.slice(at, SCORED_ROWS)
                labels, folds = np.asarray(part.column(0)), np.asarray(part.column(1))
                x = np.asarray(part.column(2).flatten()).reshape(len(part), -1)
                for booster, models in wanted.items():
                    fold, trees = boosters[booster]
                    rows = np.flatnonzero(folds == fold)
                    if not len(rows):
                        continue
                    steps = trees.steps(x[rows])
                    for model, rounds in models:
                        margin = steps[:, min(rounds, steps.shape[1]) - 1] if steps.shape[1] else np.full(len(rows), trees.base)
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), model)), pa.array(labels[rows]), pa.array(chance(margin))], names=["model", label, "score"])

    return data.select(F.col(label).cast("long"), F.col("fold").cast("long"), vector_to_array(FEATURES)).mapInArrow(run, f"model long, `{label}` long, score double")
