"""Evaluation of a (label, score) table: cuts, counts, costs, curves, AUC.

Everything is aggregated on the executors; only one row per threshold,
bucket or metric is ever formed.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BETA_SQUARED = 10.0
FP_COST = 1
FN_COST = 10


def threshold_cut(df: DataFrame, score: str = "score", threshold: float = 0.5) -> DataFrame:
    """Add ``predicted``: 1 when score >= threshold (not strictly greater)."""
    return df.withColumn("predicted", (F.col(score) >= F.lit(threshold)).cast("long"))


def confusion_counts(df: DataFrame, label: str = "TARGET", predicted: str = "predicted") -> DataFrame:
    """One row: tn, fp, fn, tp with 1 as the positive class."""
    y, p = F.col(label) == 1, F.col(predicted) == 1
    return df.agg(
        F.count_if(~y & ~p).alias("tn"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(y & p).alias("tp"),
    )


def cost(fp: Column, fn: Column, fp_cost: float = FP_COST, fn_cost: float = FN_COST) -> Column:
    return fp * F.lit(fp_cost) + fn * F.lit(fn_cost)


def fbeta(tp: Column, fp: Column, fn: Column, beta_squared: float = BETA_SQUARED) -> Column:
    """(1+b2)tp / ((1+b2)tp + b2 fn + fp); 0 when the denominator is 0."""
    num = F.lit(1.0 + beta_squared) * tp
    den = num + F.lit(beta_squared) * fn + fp
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def precision(tp: Column, fp: Column) -> Column:
    return F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(1.0))


def recall(tp: Column, fn: Column) -> Column:
    return F.when(tp + fn > 0, tp / (tp + fn)).otherwise(F.lit(1.0))


def accuracy(tp: Column, tn: Column, n: Column) -> Column:
    return F.when(n > 0, (tp + tn) / n)


def _score_buckets(df: DataFrame, score: str, bins: int) -> DataFrame:
    """Tag each row with an approximate-quantile bucket of its score.

    The bucket boundaries (at most ``bins`` values) are the only thing
    collected to the driver.
    """
    probs = [i / bins for i in range(1, bins)]
    row = df.agg(F.percentile_approx(F.col(score).cast("double"), probs, 10 * bins).alias("q")).collect()[0]
    edges = sorted({float(x) for x in (row["q"] or []) if x is not None})
    splits = [float("-inf"), *edges, float("inf")]
    if len(splits) < 3:
        return df.withColumn("_bucket", F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=score, outputCol="_bucket", handleInvalid="keep").transform(
        df.withColumn(score, F.col(score).cast("double"))
    )


def roc_auc(
    df: DataFrame, label: str = "TARGET", score: str = "score", bins: int = 1000, by: str | None = None
) -> DataFrame:
    """Exact ROC AUC (ties count one half), with n_pos and n_neg; per ``by`` group if given.

    Equal to the Mann-Whitney statistic. Rows are spread over quantile
    buckets of the score; cumulative negatives come from bucket offsets plus a
    running count inside each bucket, so no task sees more than one bucket.
    The result is exact whatever the bucket boundaries are.
    """
    keys = [by] if by else []
    tagged = _score_buckets(df.where(F.col(score).isNotNull()), score, bins)
    per_score = tagged.groupBy(*keys, "_bucket", score).agg(
        F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_n")
    )
    per_bucket = per_score.groupBy(*keys, "_bucket").agg(F.sum("_n").alias("_bn"))
    # One row per (group, bucket): at most ``bins`` rows per group in this window.
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "_bucket", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.join(offsets, [*keys, "_bucket"]).withColumn(
        "_below", F.col("_off") + F.coalesce(F.sum("_n").over(inside), F.lit(0))
    )
    totals = ranked.groupBy(*keys).agg(
        F.sum(F.col("_p") * (F.col("_below") + F.col("_n") * F.lit(0.5))).alias("_u"),
        F.sum("_p").alias("n_pos"),
        F.sum("_n").alias("n_neg"),
    )
    return _auc_row(totals, keys)


def _auc_row(totals: DataFrame, keys: list[str] | None = None) -> DataFrame:
    pos = F.coalesce(F.col("n_pos"), F.lit(0)).cast("long")
    neg = F.coalesce(F.col("n_neg"), F.lit(0)).cast("long")
    auc = F.when((pos > 0) & (neg > 0), F.col("_u") / (pos.cast("double") * neg.cast("double")))
    return totals.select(*(keys or []), auc.cast("double").alias("auc"), pos.alias("n_pos"), neg.alias("n_neg"))


def binned_roc_auc(df: DataFrame, label: str = "TARGET", score: str = "score", bins: int = 1000) -> DataFrame:
    """ROC AUC on a curve coarsened to about ``bins`` quantile points.

    Rows in one bucket count as tied, so the error is at most half the
    largest bucket's share of negatives.
    """
    tagged = _score_buckets(df.where(F.col(score).isNotNull()), score, bins)
    per_bucket = tagged.groupBy("_bucket").agg(
        F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_n")
    )
    # One row per bucket: at most ``bins`` rows in this window.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_bucket.withColumn("_below", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    totals = ranked.agg(
        F.sum(F.col("_p") * (F.col("_below") + F.col("_n") * F.lit(0.5))).alias("_u"),
        F.sum("_p").alias("n_pos"),
        F.sum("_n").alias("n_neg"),
    )
    return _auc_row(totals)


def threshold_sweep(
    df: DataFrame,
    label: str = "TARGET",
    score: str = "score",
    steps: int = 100,
    beta_squared: float = BETA_SQUARED,
    fp_cost: float = FP_COST,
    fn_cost: float = FN_COST,
) -> DataFrame:
    """Metrics at thresholds i / (steps - 1), i = 0..steps-1, positive when score >= t.

    Each row falls in the highest threshold it reaches (computed by comparing
    with the threshold values themselves, so boundaries are exact); counts at
    each threshold are running totals over at most ``steps + 1`` bins.
    """
    last = steps - 1
    s = F.col(score).cast("double")
    i0 = F.least(F.greatest(F.floor(s * F.lit(float(last))), F.lit(-1)), F.lit(last)).cast("long")
    up = F.when((i0 < last) & ((i0 + 1).cast("double") / F.lit(float(last)) <= s), i0 + 1).otherwise(i0)
    b = F.when((up >= 0) & (up.cast("double") / F.lit(float(last)) > s), up - 1).otherwise(up)
    bins = (
        df.where(F.col(score).isNotNull())
        .select(b.alias("_i"), F.col(label))
        .groupBy("_i")
        .agg(F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_n"))
    )
    grid = df.sparkSession.range(steps).select(F.col("id").alias("_i"), F.lit(0).cast("long").alias("_p"), F.lit(0).cast("long").alias("_n"))
    merged = grid.unionByName(bins).groupBy("_i").agg(F.sum("_p").alias("_p"), F.sum("_n").alias("_n"))
    # At most steps + 1 rows in these windows.
    everything = Window.partitionBy()
    at_or_above = Window.orderBy(F.col("_i").desc()).rowsBetween(Window.unboundedPreceding, 0)
    counts = merged.select(
        "_i",
        F.sum("_p").over(at_or_above).alias("tp"),
        F.sum("_n").over(at_or_above).alias("fp"),
        F.sum("_p").over(everything).alias("_P"),
        F.sum("_n").over(everything).alias("_N"),
    ).where(F.col("_i") >= 0)
    tp, fp = F.col("tp").cast("double"), F.col("fp").cast("double")
    fn = (F.col("_P") - F.col("tp")).cast("double")
    tn = (F.col("_N") - F.col("fp")).cast("double")
    n = (F.col("_P") + F.col("_N")).cast("double")
    curve = counts.select(
        (F.col("_i").cast("double") / F.lit(float(last))).alias("threshold"),
        fbeta(tp, fp, fn, beta_squared).alias("fbeta_score"),
        precision(tp, fp).alias("precision"),
        recall(tp, fn).alias("recall"),
        cost(fp, fn, fp_cost, fn_cost).cast("double").alias("_cost"),
        accuracy(tp, tn, n).alias("accuracy"),
    )
    top = F.max("_cost").over(everything)
    return curve.select(
        "threshold", "fbeta_score", "precision", "recall",
        F.when(top > 0, F.col("_cost") / top).otherwise(F.lit(0.0)).alias("cost"),
        "accuracy",
    )


def best_threshold(curve: DataFrame) -> DataFrame:
    """The sweep row with the highest F-beta; the lowest threshold wins ties."""
    return curve.orderBy(F.col("fbeta_score").desc(), F.col("threshold").asc()).limit(1)
