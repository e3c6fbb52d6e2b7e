"""Default-risk classifiers: fitting, cross-validation, search, tuning runs.

Inputs are the filled 70/30 parts of the labelled feature matrix (the
tables train_test_export writes); features are every column except the key,
``index`` and ``TARGET``.
"""

from __future__ import annotations

import json
import logging
import os
import uuid
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from scorewright.operators import classify, search
from scorewright.operators.evaluate import best_threshold, roc_auc, threshold_sweep
from scorewright.operators.frame import FeatureFrame
from scorewright.operators.oversample import missing_rows, synthetic_rows
from scorewright.operators.sample import class_counts, stratified_folds, undersample
from scorewright.plans.common import KEY, LABEL
from scorewright.plans.matrix import prepared_split
from scorewright.plans.sampling import NEAR_BY
from scorewright.session import case_sensitive, materialize, stored
from scorewright.sources.sinks import default_output_dir
from scorewright.sources.tables import INDEX

FOLD_SEED = 13
BALANCE_SEED = 42

DEFAULTS = {
    "logistic": {"C": 1.0, "class_weight": None, "fit_intercept": True},
    "forest": {"n_estimators": 100, "max_depth": None, "min_samples_leaf": 1, "bootstrap": True},
    "boosted": {"n_estimators": 100, "max_depth": 6, "learning_rate": 0.3},
    "leaf_budget": {"n_estimators": 100, "learning_rate": 0.1, "num_leaves": 31, "min_child_samples": 20},
}

# Logistic search spaces. The four solvers minimise the same objective, so
# the solver choice is not a dimension.
LOGISTIC_GRID = {"C": [0.1, 1.0, 10.0], "class_weight": [None, "balanced"], "fit_intercept": [True, False]}
LOGISTIC_SPACE = {
    "C": ("uniform", 0.1, 9.9),
    "class_weight": ("choice", [None, "balanced"]),
    "fit_intercept": ("choice", [True, False]),
}

# Forest grid; the minimum split size {2, 5, 10} has no MLlib counterpart.
FOREST_GRID = {
    "n_estimators": [100, 200, 300], "max_depth": [None, 5, 10, 20], "bootstrap": [True, False],
    "min_samples_leaf": [1, 2, 4],
}
FOREST_GRID_UNMAPPED = ["min_samples_split"]

# Boosting grid; the two regularisation terms keep their defaults.
BOOSTED_GRID = {
    "colsample_bytree": [0.8, 1.0], "gamma": [0.0, 0.1, 0.2], "learning_rate": [0.1, 0.2, 0.3],
    "max_depth": [None, 5, 10, 20], "n_estimators": [100, 200, 300], "subsample": [0.7, 1.0],
}
BOOSTED_GRID_UNMAPPED = ["reg_alpha", "reg_lambda"]

# Shared tree-ensemble spaces; each family keeps the parameters it accepts.
TREE_RANDOM_SPACE = {
    "bootstrap": ("choice", [True, False]),
    "colsample_bytree": ("uniform", 0.8, 0.2),
    "gamma": ("uniform", 0.0, 0.2),
    "learning_rate": ("uniform", 0.01, 0.2),
    "max_depth": ("int", 3, 21),
    "min_samples_leaf": ("int", 1, 5),
    "min_samples_split": ("int", 2, 11),
    "n_estimators": ("int", 100, 301),
    "reg_alpha": ("uniform", 0.0, 0.2),
    "reg_lambda": ("uniform", 1.0, 0.2),
    "subsample": ("uniform", 0.7, 0.2),
}
TREE_BAYES_SPACE = {
    "bootstrap": ("choice", [True, False]),
    "colsample_bytree": ("uniform", 0.1, 0.9),
    "gamma": ("uniform", 0.0, 0.5),
    "learning_rate": ("uniform", 0.0001, 0.1999),
    "max_depth": ("int", 2, 9),
    "max_features": ("choice", [1, 5, 10, 15, 20, 30]),
    "max_leaf_nodes": ("choice", [5, 8, 10, 12, 15, 20, 30, 40, 50, 60]),
    "min_child_samples": ("int", 1, 21),
    "min_samples_leaf": ("int", 1, 21),
    "min_samples_split": ("int", 2, 21),
    "n_estimators": ("int", 100, 301),
    "num_leaves": ("int", 10, 31),
    "reg_alpha": ("uniform", 0.0, 2.0),
    "reg_lambda": ("uniform", 1.0, 29.0),
    "subsample": ("uniform", 0.01, 0.99),
}
ACCEPTED = {
    "forest": {"bootstrap", "max_depth", "max_features", "max_leaf_nodes", "min_samples_leaf", "min_samples_split", "n_estimators"},
    "boosted": {"colsample_bytree", "gamma", "learning_rate", "max_depth", "n_estimators", "reg_alpha", "reg_lambda", "subsample"},
    "leaf_budget": {"colsample_bytree", "learning_rate", "max_depth", "min_child_samples", "n_estimators", "num_leaves",
                    "reg_alpha", "reg_lambda", "subsample"},
}
SEARCHES = ("grid", "random", "bayes")
BALANCES = ("undersample", "smote")

# The default tuning runs, in order: each family with Bayesian search and undersampling, in debug size.
DEFAULT_RUNS = [
    ("logistic", "bayes", "undersample", True),
    ("forest", "bayes", "undersample", True),
    ("boosted", "bayes", "undersample", True),
    ("leaf_budget", "bayes", "undersample", True),
    ("forest", "bayes", "undersample", True),
]


def feature_columns(frame: FeatureFrame) -> list[str]:
    return [c for c, n in frame.features if n not in (INDEX, LABEL)]


def assembled(frame: FeatureFrame) -> DataFrame:
    """Key, label (0 where the table has none) and feature vector of each row; ``frame`` has no gaps."""
    cols = feature_columns(frame)
    label = frame.column(LABEL).cast("long") if LABEL in frame.names else F.lit(0).cast("long")
    rows = classify.assemble(frame.df.select(KEY, label.alias(LABEL), *cols), cols)
    return rows.select(KEY, LABEL, "label", classify.FEATURES)


def fold_rows(frame: FeatureFrame) -> DataFrame:
    """Assembled rows with stratified folds."""
    return stratified_folds(assembled(frame), LABEL, KEY, 5, FOLD_SEED)


def model_data(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, list[str], FeatureFrame, FeatureFrame]:
    """Assembled training rows (with stratified folds) and held-out rows.

    Also returns the feature columns and the two filled parts.
    """
    tr, te = prepared_split(spark, folder)
    return stored(fold_rows(tr)), stored(assembled(te)), feature_columns(tr), tr, te


def _fit_default(spark: SparkSession, folder: str, family: str) -> DataFrame:
    train, test, _, _, _ = model_data(spark, folder)
    model = classify.fit(family, DEFAULTS[family], train)
    return classify.predict(model, test)


def logistic_default_model(spark: SparkSession, folder: str) -> DataFrame:
    """L2 logistic regression (C = 1) fitted on the training part, scored on held-out rows."""
    return _fit_default(spark, folder, "logistic")


def random_forest_default_model(spark: SparkSession, folder: str) -> DataFrame:
    """A 100-tree bootstrap forest fitted on the training part, scored on held-out rows."""
    return _fit_default(spark, folder, "forest")


def boosted_default_model(spark: SparkSession, folder: str) -> DataFrame:
    """100 rounds of depth-6 boosting (step 0.3), scored on held-out rows."""
    return _fit_default(spark, folder, "boosted")


def leaf_budget_boosted_model(spark: SparkSession, folder: str) -> DataFrame:
    """100 rounds of leaf-budget boosting (31 leaves, at least 20 rows in each), scored on held-out rows."""
    return _fit_default(spark, folder, "leaf_budget")


def _fold_rows(spark: SparkSession, trial: dict, with_train: bool) -> DataFrame:
    rows = [(k, n, t, a) for k, (a, n, t) in enumerate(trial["folds"])]
    df = spark.createDataFrame(rows, "fold long, rows long, train_rows long, auc double")
    return df if with_train else df.drop("train_rows")


def cross_validated_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold ROC AUC of the default logistic classifier on the training part."""
    train, _, _, _, _ = model_data(spark, folder)
    trial = search.cross_validate("logistic", [DEFAULTS["logistic"]], train, balance=None)[0]
    return _fold_rows(spark, trial, False)


def balanced_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold AUC with undersampling inside each training fold only."""
    train, _, _, _, _ = model_data(spark, folder)
    trial = search.cross_validate("logistic", [DEFAULTS["logistic"]], train, balance="undersample")[0]
    return _fold_rows(spark, trial, True)


LOGISTIC_TRIALS = StructType([
    StructField("candidate", LongType()), StructField("C", DoubleType()), StructField("class_weight", StringType()),
    StructField("fit_intercept", BooleanType()), StructField("mean_auc", DoubleType()), StructField("is_best", BooleanType()),
])


def _logistic_trials(spark: SparkSession, trials: Sequence[dict], with_candidate: bool) -> DataFrame:
    best = search.best_index(trials)
    rows = [
        (i, float(t["params"]["C"]), t["params"]["class_weight"] or "none", bool(t["params"]["fit_intercept"]),
         t["mean_auc"], i == best)
        for i, t in enumerate(trials)
    ]
    df = spark.createDataFrame(rows, LOGISTIC_TRIALS)
    return df if with_candidate else df.drop("candidate")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for what one run writes, beside the exports."""
    return os.path.join(default_output_dir(spark), f"{name}-{uuid.uuid4().hex}")


def refit_best(spark: SparkSession, family: str, trials: Sequence[dict], data: tuple, out_dir: str | None = None):
    """Fit the best candidate on all training rows and store it; returns the model.

    ``data`` is what ``model_data`` returns.
    """
    train, _, cols, frame, _ = data
    model = classify.fit(family, trials[search.best_index(trials)]["params"], train)
    store_model(model, frame, cols, os.path.join(out_dir or new_folder(spark, "best_model"), "model"))
    return model


def logistic_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """All 12 logistic settings by cross-validated AUC; the best is refitted."""
    data = model_data(spark, folder)
    trials = search.cross_validate("logistic", search.grid(LOGISTIC_GRID), data[0])
    refit_best(spark, "logistic", trials, data)
    return _logistic_trials(spark, trials, False)


def random_search(spark: SparkSession, folder: str, debug: bool = False, seed: int = 42) -> DataFrame:
    """Seeded random logistic settings (100, or 10 in debug mode) by cross-validated AUC."""
    data = model_data(spark, folder)
    train = data[0]
    trials = search.cross_validate("logistic", search.random_candidates(LOGISTIC_SPACE, 10 if debug else 100, seed), train)
    refit_best(spark, "logistic", trials, data)
    return _logistic_trials(spark, trials, True)


def _trial_log(spark: SparkSession, out_dir: str | None, name: str):
    """Record each finished trial as its own JSON line file, in a new folder unless one is given."""
    out_dir = out_dir or new_folder(spark, "trials")

    def record(i: int, trial: dict) -> None:
        line = json.dumps({"candidate": i, "params": trial["params"], "mean_auc": trial["mean_auc"]}, sort_keys=True)
        spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("overwrite").text(
            os.path.join(out_dir, name, f"candidate={i}")
        )

    return record


def bayes_search(spark: SparkSession, folder: str, debug: bool = False, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Sequential model-based logistic search (200, or 10 in debug mode)."""
    data = model_data(spark, folder)
    train = data[0]
    trials = search.bayes_search(
        "logistic", LOGISTIC_SPACE, train, 10 if debug else 200, seed=seed, on_trial=_trial_log(train.sparkSession, out_dir, "bayes_search_trials")
    )
    refit_best(spark, "logistic", trials, data)
    return _logistic_trials(spark, trials, True)


def _tree_params(family: str, drawn: dict) -> dict:
    return {k: v for k, v in sorted(drawn.items()) if k in ACCEPTED[family]}


def _tree_trials(spark: SparkSession, family: str, trials: Sequence[dict]) -> DataFrame:
    best = search.best_index(trials)
    rows = [(family, i, json.dumps(t["params"], sort_keys=True), t["mean_auc"], i == best) for i, t in enumerate(trials)]
    return spark.createDataFrame(rows, "family string, candidate long, params string, mean_auc double, is_best boolean")


def tree_random_search(spark: SparkSession, folder: str, family: str = "forest", debug: bool = False, seed: int = 42) -> DataFrame:
    """Seeded random tree-ensemble settings (100, or 10 in debug) for one family."""
    if family not in ACCEPTED:
        raise ValueError(f"unknown tree family {family!r}")
    data = model_data(spark, folder)
    train = data[0]
    cands = [_tree_params(family, c) for c in search.random_candidates(TREE_RANDOM_SPACE, 10 if debug else 100, seed)]
    trials = search.cross_validate(family, cands, train)
    refit_best(spark, family, trials, data)
    return _tree_trials(spark, family, trials)


def tree_bayes_search(
    spark: SparkSession, folder: str, family: str = "forest", debug: bool = False, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """Sequential model-based tree-ensemble search (200, or 10 in debug) for one family.

    Each family keeps the parameters it accepts from the shared space; every
    trial is recorded under ``out_dir`` as it finishes.
    """
    if family not in ACCEPTED:
        raise ValueError(f"unknown tree family {family!r}")
    data = model_data(spark, folder)
    train = data[0]
    trials = search_settings(family, "bayes", train, debug, seed, out_dir)
    refit_best(spark, family, trials, data)
    return _tree_trials(spark, family, trials)


def tree_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """All 72 forest settings by cross-validated AUC (the split-size grid has no counterpart)."""
    logging.getLogger(__name__).warning(
        "grid parameters without an MLlib counterpart, not searched: %s", ", ".join(FOREST_GRID_UNMAPPED)
    )
    data = model_data(spark, folder)
    train = data[0]
    cands = search.grid(FOREST_GRID)
    trials = search.cross_validate("forest", cands, train)
    refit_best(spark, "forest", trials, data)
    best = search.best_index(trials)
    rows = [
        (int(t["params"]["n_estimators"]), t["params"]["max_depth"], bool(t["params"]["bootstrap"]),
         int(t["params"]["min_samples_leaf"]), t["mean_auc"], i == best)
        for i, t in enumerate(trials)
    ]
    return spark.createDataFrame(
        rows, "n_estimators long, max_depth long, bootstrap boolean, min_samples_leaf long, mean_auc double, is_best boolean"
    )


def boosted_candidates(family: str) -> list[dict]:
    """Every boosting setting that ``family`` accepts, in the order of its JSON text."""
    accepted = {k: v for k, v in BOOSTED_GRID.items() if k in ACCEPTED[family]}
    return sorted(search.grid(accepted), key=lambda c: json.dumps(c, sort_keys=True))


def boosted_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """All 432 depth-bounded and 144 leaf-budget boosting settings by cross-validated AUC.

    The best of each family is refitted on all training rows and stored. These
    are 2,880 fits of up to 300 rounds: a job for a cluster.
    """
    logging.getLogger(__name__).warning(
        "grid parameters that keep their defaults, not searched: %s", ", ".join(BOOSTED_GRID_UNMAPPED)
    )
    data = model_data(spark, folder)
    found = []
    for family in ("boosted", "leaf_budget"):
        trials = search.cross_validate(family, boosted_candidates(family), data[0])
        refit_best(spark, family, trials, data)
        found.append(_tree_trials(spark, family, trials).drop("candidate"))
    return found[0].unionByName(found[1])


def search_settings(family: str, method: str, train: DataFrame, debug: bool, seed: int = 42, out_dir: str | None = None) -> list[dict]:
    if family not in classify.FAMILIES:
        raise ValueError(f"unknown classifier family {family!r}")
    if method not in SEARCHES:
        raise ValueError(f"unknown search method {method!r}")
    n = 10 if debug else (100 if method == "random" else 200)
    if family == "logistic":
        if method == "grid":
            return search.cross_validate(family, search.grid(LOGISTIC_GRID), train)
        if method == "random":
            return search.cross_validate(family, search.random_candidates(LOGISTIC_SPACE, n, seed), train)
        return search.bayes_search(family, LOGISTIC_SPACE, train, n, seed=seed, on_trial=_trial_log(train.sparkSession, out_dir, "trials"))
    if method == "grid":
        return search.cross_validate(family, search.grid(FOREST_GRID) if family == "forest" else boosted_candidates(family), train)
    if method == "random":
        cands = [_tree_params(family, c) for c in search.random_candidates(TREE_RANDOM_SPACE, n, seed)]
        return search.cross_validate(family, cands, train)
    space = {k: v for k, v in TREE_BAYES_SPACE.items() if k in ACCEPTED[family]}
    return search.bayes_search(family, space, train, n, seed=seed, on_trial=_trial_log(train.sparkSession, out_dir, "trials"))


def oversample(train: DataFrame, near_by: Sequence[int]) -> DataFrame:
    """Assembled rows plus synthetic ones (null key) until both classes are equally large.

    Neighbours are near by the features at the positions ``near_by``; all
    features are interpolated.
    """
    small, lacking = missing_rows(class_counts(train, "label"))
    values = vector_to_array(F.col(classify.FEATURES))
    minority = train.where(F.col("label") == small).select(KEY, F.array(*[values[i] for i in near_by]).alias("point"), values.alias("values"))
    made = synthetic_rows(minority, KEY, lacking, BALANCE_SEED).select(
        F.lit(None).cast("long").alias(KEY), F.lit(int(small)).cast("long").alias(LABEL), F.lit(small).alias("label"),
        array_to_vector(F.col("values")).alias(classify.FEATURES),
    )
    return train.select(KEY, LABEL, "label", classify.FEATURES).unionByName(made)


def tuning_run(
    spark: SparkSession, train: DataFrame, test: DataFrame, cols: list[str], frame: FeatureFrame,
    family: str, method: str, balance: str, debug: bool, out_dir: str | None = None,
):
    """Search, refit the best on all training rows after rebalancing them, and evaluate.

    The search rebalances inside each training fold and scores untouched rows.
    Returns (metrics, model, balanced rows).
    """
    if balance not in BALANCES:
        raise ValueError(f"unknown balance method {balance!r}")
    if balance == "smote":
        columns = {n: c for c, n in frame.features}
        balanced = materialize(oversample(train, [cols.index(columns[n]) for n in NEAR_BY]))
    else:
        balanced = materialize(undersample(train, "label", KEY, BALANCE_SEED))
    trials = search_settings(family, method, train, debug, out_dir=out_dir)
    best = trials[search.best_index(trials)]
    model = classify.fit(family, best["params"], balanced)
    scored_train = classify.predict(model, balanced).withColumnRenamed("probability", "score")
    scored_test = classify.predict(model, test).withColumnRenamed("probability", "score")
    both = scored_train.withColumn("g", F.lit("train")).unionByName(scored_test.withColumn("g", F.lit("test")))
    aucs = {r["g"]: r["auc"] for r in roc_auc(both, "TARGET", "score", by="g").collect()}
    accs = {
        r["g"]: r["a"]
        for r in both.groupBy("g").agg(F.avg((F.col("prediction") == F.col(LABEL)).cast("double")).alias("a")).collect()
    }
    metrics = {
        "candidates": len(trials),
        "best_params": json.dumps(best["params"], sort_keys=True),
        "auc_train": aucs.get("train"), "auc_test": aucs.get("test"), "auc_test_cv": best["mean_auc"],
        "accuracy_train": accs.get("train"), "accuracy_test": accs.get("test"),
    }
    if out_dir:
        store_model(model, frame, cols, os.path.join(out_dir, "model"))
        threshold_sweep(scored_train, "TARGET", "score").write.mode("overwrite").parquet(os.path.join(out_dir, "threshold_sweep"))
    return metrics, model, balanced


TUNING_RESULT = (
    "run long, family string, search string, balance string, candidates long, best_params string, auc_train double, "
    "auc_test double, auc_test_cv double, accuracy_train double, accuracy_test double"
)


def tune_and_evaluate(spark: SparkSession, folder: str, runs: Sequence[tuple] = tuple(DEFAULT_RUNS), out_dir: str | None = None) -> DataFrame:
    """The tuning job: one result row per (family, search, balance, debug) run.

    Each run's best model (with its input schema), its metrics and the
    threshold sweep of its training scores are written under ``out_dir``.
    """
    for family, method, balance, _ in runs:
        if family not in classify.FAMILIES or method not in SEARCHES or balance not in BALANCES:
            raise ValueError(f"unknown run {(family, method, balance)!r}")
    train, test, cols, frame, _ = model_data(spark, folder)
    base = out_dir or os.path.join(default_output_dir(spark), "tuning")
    rows = []
    for i, (family, method, balance, debug) in enumerate(runs):
        m, _, _ = tuning_run(spark, train, test, cols, frame, family, method, balance, debug, os.path.join(base, f"run={i}"))
        rows.append((i, family, method, balance, m["candidates"], m["best_params"], m["auc_train"], m["auc_test"],
                     m["auc_test_cv"], m["accuracy_train"], m["accuracy_test"]))
    result = spark.createDataFrame(rows, TUNING_RESULT)
    result.write.mode("overwrite").parquet(os.path.join(base, "runs"))
    return result


def store_model(model, frame: FeatureFrame, cols: list[str], path: str) -> None:
    """Store a model with the real feature names and types it expects."""
    names = {c: n for c, n in frame.features}
    wide = frame.df.select(*[F.col(c).alias(names[c]) for c in cols])
    classify.save_with_schema(model, [names[c] for c in cols], wide.schema, path)


def _first_run(spark: SparkSession, folder: str, out_dir: str | None = None):
    train, test, cols, tr, te = model_data(spark, folder)
    family, method, balance, debug = DEFAULT_RUNS[0]
    _, model, balanced = tuning_run(spark, train, test, cols, tr, family, method, balance, debug, out_dir)
    return model, train, test, balanced, cols, tr, te


def batch_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out probabilities and labels from the first tuning run's refitted model."""
    model, _, test, _, _, _, _ = _first_run(spark, folder)
    return classify.predict(model, test)


def persisted_predict(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Store the tuned model with its input schema, reload it in a new session and score.

    The held-out rows are passed under their real feature names; input whose
    columns or types differ from the stored schema is rejected before scoring.
    """
    model, _, _, _, cols, tr, te = _first_run(spark, folder)
    path = model_dir or os.path.join(default_output_dir(spark), "persisted_model")
    store_model(model, tr, cols, path)
    fresh = spark.newSession()
    rows = te.wide().withColumn(LABEL, F.col(LABEL).cast("long"))
    with case_sensitive(fresh), case_sensitive(spark):
        return classify.load_and_predict(fresh, path, rows)


def model_threshold_selection(spark: SparkSession, folder: str, scored_rows: str = "balanced_train") -> DataFrame:
    """Best F-beta threshold of the first tuning run's scores on balanced training or held-out rows."""
    if scored_rows not in ("balanced_train", "held_out"):
        raise ValueError(f"unknown scored rows {scored_rows!r}")
    model, _, test, balanced, _, _, _ = _first_run(spark, folder)
    rows = balanced if scored_rows == "balanced_train" else test
    scored = classify.predict(model, rows).withColumnRenamed("probability", "score")
    return best_threshold(threshold_sweep(scored, LABEL, "score")).select(F.lit(scored_rows).alias("scored_rows"), "*")
