"""How far distributions of many features have moved between two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.session import materialize

RANGES = 100


def distribution_shift(before: DataFrame, after: DataFrame, ranges: int = RANGES) -> DataFrame:
    """(feature, before_mean, after_mean, ks) from two tables of (feature, value), of all features at once.

    ks is the largest difference between the shares of values up to v, over all
    v: the exact two-sample Kolmogorov-Smirnov statistic. Rows are first counted
    per feature and value. A feature's values are cut into ranges, so running
    differences start from the totals of the ranges below and no task needs a
    whole feature. Null values are left out; a feature without values in one of
    the tables has no mean there, and a null ks.
    """
    side = lambda df, a, b: df.select("feature", F.col("value").cast("double").alias("value"), F.lit(a).alias("a"), F.lit(b).alias("b"))
    cells = side(before, 1, 0).unionByName(side(after, 0, 1)).where("value IS NOT NULL")
    counts = materialize(cells.groupBy("feature", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    totals = counts.groupBy("feature").agg(
        F.sum("a").alias("n_a"), F.sum("b").alias("n_b"),
        (F.sum(F.col("value") * F.col("a")) / F.nullif(F.sum("a"), F.lit(0))).alias("before_mean"),
        (F.sum(F.col("value") * F.col("b")) / F.nullif(F.sum("b"), F.lit(0))).alias("after_mean"),
        F.percentile_approx("value", [i / ranges for i in range(1, ranges)], 10 * ranges).alias("edges"),
    )
    # A row per feature.
    placed = counts.join(F.broadcast(totals), "feature").select(
        "feature", "value", F.size(F.filter("edges", lambda e: e < F.col("value"))).alias("range"),
        (F.col("a") / F.col("n_a") - F.col("b") / F.col("n_b")).alias("difference"),
    )
    below = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # At most ``ranges`` rows per feature in this window.
    starts = placed.groupBy("feature", "range").agg(F.sum("difference").alias("inside")).select("feature", "range", F.coalesce(F.sum("inside").over(below), F.lit(0.0)).alias("start"))
    upto = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = placed.join(starts, ["feature", "range"]).select("feature", F.abs(F.col("start") + F.sum("difference").over(upto)).alias("apart"))
    # Rounding can take a sum a little above 1, and equal shares a little above 0.
    largest = running.groupBy("feature").agg(F.least(F.round(F.max("apart"), 12), F.lit(1.0)).alias("ks"))
    return totals.join(largest, "feature", "left").select("feature", "before_mean", "after_mean", "ks")
