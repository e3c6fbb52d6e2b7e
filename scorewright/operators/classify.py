"""Classifiers for default prediction, batch scoring and persistence.

Linear models and forests are MLlib's; boosted trees come from ``boosting``. Every fit and every score is a distributed job; only parameters and
metrics reach the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorewright.operators.boosting import FEATURES, Growth, fit_boosted

WEIGHT = "_weight"
MAX_DEPTH = 30  # deepest tree MLlib accepts; stands for "unlimited"
BOOSTERS = ("boosted", "leaf_budget")
FAMILIES = ("logistic", "forest", *BOOSTERS)
# Feature values in a partition of training rows. Every step of a fit is a job
# over all partitions, so small tables go into few.
PARTITION_VALUES = 4_000_000


def assemble(df: DataFrame, columns: Sequence[str], label: str = "TARGET") -> DataFrame:
    """Add the feature vector and a double label; inputs must hold no nulls."""
    vec = VectorAssembler(inputCols=list(columns), outputCol=FEATURES, handleInvalid="error")
    return vec.transform(df).withColumn("label", F.col(label).cast("double"))


def with_balanced_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Weight each row n / (2 * rows of its class), as 'balanced' class weights do."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    expr = F.lit(1.0)
    for c, k in counts.items():
        expr = F.when(F.col(label) == F.lit(c), F.lit(n / (len(counts) * k))).otherwise(expr)
    return df.withColumn(WEIGHT, expr)


def tree_depth(params: Mapping) -> int:
    """The depth limit of a setting; a leaf budget caps it at floor(log2(budget))."""
    depth = params.get("max_depth")
    depth = MAX_DEPTH if depth is None else min(int(depth), MAX_DEPTH)
    budget = params.get("max_leaf_nodes") or params.get("num_leaves")
    return min(depth, max(1, int(math.floor(math.log2(int(budget)))))) if budget else depth


def estimator(family: str, params: Mapping, rows: int):
    """An MLlib estimator for one family and one parameter set.

    Logistic: ``C`` maps to an L2 penalty of 1 / (C * rows) on unscaled
    features (MLlib optimises on standardised features internally either
    way). Forest: ``max_depth`` None means the deepest tree MLlib allows; a leaf
    budget ``max_leaf_nodes`` caps the depth at floor(log2(budget)).
    """
    p = dict(params)
    if family == "logistic":
        C = float(p.get("C", 1.0))
        lr = LogisticRegression(
            featuresCol=FEATURES, labelCol="label", regParam=1.0 / (C * max(rows, 1)), elasticNetParam=0.0,
            standardization=False, fitIntercept=bool(p.get("fit_intercept", True)), maxIter=100, family="binomial",
        )
        if p.get("class_weight") == "balanced":
            lr.setWeightCol(WEIGHT)
        return lr
    depth = tree_depth(p)
    seed = int(p.get("random_state", 42))
    if family == "forest":
        strategy = str(int(p["max_features"])) if p.get("max_features") else "sqrt"
        return RandomForestClassifier(
            featuresCol=FEATURES, labelCol="label", numTrees=int(p.get("n_estimators", 100)), maxDepth=depth,
            minInstancesPerNode=int(p.get("min_samples_leaf", 1)), bootstrap=bool(p.get("bootstrap", True)),
            featureSubsetStrategy=strategy, seed=seed,
        )
    raise ValueError(f"unknown classifier family {family!r}")


def growth(family: str, params: Mapping) -> Growth:
    """How the trees of a boosted setting grow: bounded by depth, or by a budget of leaves."""
    p = {k: v for k, v in params.items() if v is not None}
    budget = family == "leaf_budget"
    return Growth(
        rounds=int(p.get("n_estimators", 100)), rate=float(p.get("learning_rate", 0.1 if budget else 0.3)),
        leaves=int(p.get("num_leaves", 31)) if budget else None, depth=int(p["max_depth"]) if "max_depth" in p else None,
        leaf_rows=int(p.get("min_child_samples", 20 if budget else 1)), leaf_curvature=1e-3 if budget else 1.0,
        least_gain=float(p.get("gamma", 0.0)), l1=float(p.get("reg_alpha", 0.0)), l2=float(p.get("reg_lambda", 0.0 if budget else 1.0)),
        row_share=float(p.get("subsample", 1.0)), column_share=float(p.get("colsample_bytree", 1.0)), seed=int(p.get("random_state", 42)),
    )


def partitions_for(rows: int, width: int) -> int:
    return max(1, math.ceil(rows * width / PARTITION_VALUES))


def fit(family: str, params: Mapping, train: DataFrame, rows: int | None = None):
    """Fit one classifier on assembled rows."""
    if rows is None:
        rows = train.count()
    if family in BOOSTERS:
        first = train.select(FEATURES).first()
        return fit_boosted(train.coalesce(partitions_for(rows, len(first[0]) if first else 1)), growth(family, params))
    if family == "logistic" and params.get("class_weight") == "balanced":
        train = with_balanced_weights(train)
    return estimator(family, params, rows).fit(train)


def predict(model, df: DataFrame, key: str = "SK_ID_CURR", label: str = "TARGET") -> DataFrame:
    """Probability of class 1 and the hard label (probability > 0.5)."""
    scored = model.transform(df)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        key, F.col(label).cast("long").alias(label), p.alias("probability"),
        (p > F.lit(0.5)).cast("long").alias("prediction"),
    )


def save_with_schema(model, columns: Sequence[str], schema: StructType, path: str) -> None:
    """Store a fitted model as a pipeline, with the input schema it expects."""
    spark = SparkSession.getActiveSession()
    # Feature names are data and may hold dots; the stored assembler reads
    # positional columns that the loader maps the checked names onto.
    positional = [f"_x{i}" for i in range(len(columns))]
    pipeline = PipelineModel(stages=[VectorAssembler(inputCols=positional, outputCol=FEATURES), model])
    pipeline.write().overwrite().save(f"{path}/model")
    fields = StructType([schema[c] for c in columns])
    spark.createDataFrame([(fields.json(),)], "schema string").coalesce(1).write.mode("overwrite").text(f"{path}/input_schema")


class SchemaMismatch(ValueError):
    """Input columns or types differ from what the stored model expects."""


def load_and_predict(spark: SparkSession, path: str, df: DataFrame, key: str = "SK_ID_CURR", label: str = "TARGET") -> DataFrame:
    """Load a stored model, check the input schema, then score ``df``."""
    expected = StructType.fromJson(json.loads(spark.read.text(f"{path}/input_schema").first()[0]))
    for field in expected.fields:
        if field.name not in set(df.columns):
            raise SchemaMismatch(f"input lacks feature {field.name!r}")
        if df.schema[field.name].dataType != field.dataType:
            raise SchemaMismatch(f"feature {field.name!r} is {df.schema[field.name].dataType}, expected {field.dataType}")
    model = PipelineModel.load(f"{path}/model")
    rows = df.select(
        F.col(f"`{key}`"), F.col(f"`{label}`"),
        *[F.col(f"`{f.name}`").alias(f"_x{i}") for i, f in enumerate(expected.fields)],
    )
    return predict(model, rows, key, label)
