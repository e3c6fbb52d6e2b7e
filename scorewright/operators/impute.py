"""Fill statistics and imputation fitted on one table, applied to others.

Statistics are computed over a long (group, value) table, so many features are
handled by one distributed job instead of one pass each. Medians of a wide matrix
come from its rows as they are (``medians``).

Exact medians never hold a large group in one task: only values near the
middle are ranked, the others are counted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.scalar import finite_or_null, is_infinite
from scorewright.operators.frame import FeatureFrame, chunked_unpivot
from scorewright.operators.medians import wide_medians


def long_values(df: DataFrame, columns: Sequence[str], by: str = "column_name", value: str = "value") -> DataFrame:
    """Unpivot the listed columns into (by, value double) rows."""
    return chunked_unpivot(df, [], [F.col(f"`{c}`").cast("double").alias(c) for c in columns], by, value)


def exact_medians(values: DataFrame, by: str, value: str, accuracy: int = 20_000) -> DataFrame:
    """Exact median of ``value`` per ``by`` group over non-null values.

    For an even count the median is the mean of the two middle values.
    Groups without values are absent from the result. Only values near the
    middle are ranked: ``percentile_approx`` brackets them (its rank error is
    at most n / accuracy), and those below and above are only counted.
    """
    vals = values.where(F.col(value).isNotNull()).select(by, F.col(value).cast("double").alias("_v"))
    margin = 2.0 / accuracy
    stats = vals.groupBy(by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_q"),
    ).select(by, "_n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    side = (
        F.when(F.col("_v") < F.col("_lo"), F.lit(-1))
        .when(F.col("_v") > F.col("_hi"), F.lit(1))
        .otherwise(F.lit(0))
    )
    # One row per group in ``stats``.
    hist = (
        vals.join(F.broadcast(stats), by)
        .select(by, "_n", side.alias("_side"), F.when(side == 0, F.col("_v")).alias("_v"))
        .groupBy(by, "_n", "_side", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    order = Window.partitionBy(by).orderBy("_side", "_v")
    hist = hist.withColumn("_end", F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    hist = hist.withColumn("_start", F.col("_end") - F.col("_c"))
    k1 = F.floor((F.col("_n") - 1) / 2)
    k2 = F.floor(F.col("_n") / 2)

    def covers(k: Column) -> Column:
        return (F.col("_start") <= k) & (k < F.col("_end"))

    picked = hist.where(covers(k1) | covers(k2)).groupBy(by).agg(
        F.max(F.when(covers(k1), F.col("_side"))).alias("_s1"),
        F.max(F.when(covers(k2), F.col("_side"))).alias("_s2"),
        F.max(F.when(covers(k1), F.col("_v"))).alias("_a"),
        F.max(F.when(covers(k2), F.col("_v"))).alias("_b"),
    )
    ok = (F.col("_s1") == 0) & (F.col("_s2") == 0)
    return picked.select(
        by,
        F.when(ok, (F.col("_a") + F.col("_b")) / 2).otherwise(
            F.raise_error(F.lit("median bracket missed the middle values"))
        ).cast("double").alias("median"),
    )


def smallest_modes(values: DataFrame, by: str, value: str) -> DataFrame:
    """Most frequent non-null value per group, the smallest on ties."""
    hist = values.where(F.col(value).isNotNull()).groupBy(by, value).agg(F.count(F.lit(1)).alias("_c"))
    best = hist.groupBy(by).agg(F.max(F.struct(F.col("_c"), (-F.col(value)).alias("_neg"))).alias("_m"))
    return best.select(by, (-F.col("_m._neg")).cast("double").alias("mode"))


def fill_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: non-null count, mean, exact median and smallest mode."""
    vals = long_values(df, columns)
    base = vals.groupBy("column_name").agg(
        F.count("value").alias("non_null"), F.avg("value").alias("mean")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(base, "column_name", "left")
        .join(exact_medians(vals, "column_name", "value"), "column_name", "left")
        .join(smallest_modes(vals, "column_name", "value"), "column_name", "left")
        .select("column_name", F.coalesce("non_null", F.lit(0)).alias("non_null"), "mean", "median", "mode")
    )


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per column: exact non-null count and a median within 1/accuracy in rank."""
    vals = long_values(df, columns)
    base = vals.groupBy("column_name").agg(
        F.count("value").alias("non_null"),
        F.percentile_approx("value", 0.5, accuracy).alias("approx_median"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(base, "column_name", "left").select(
        "column_name", F.coalesce("non_null", F.lit(0)).alias("non_null"), F.col("approx_median").cast("double")
    )


METHODS = ("mean", "median", "mode")


def fit_fills(values: DataFrame, by: str, value: str) -> DataFrame:
    """Mean, exact median and smallest mode of each group's finite values."""
    finite = values.select(by, finite_or_null(F.col(value)).alias(value)).where(F.col(value).isNotNull())
    means = finite.groupBy(by).agg(F.avg(value).alias("mean"))
    return means.join(exact_medians(finite, by, value), by).join(smallest_modes(finite, by, value), by)


def filled(value: str, infinite: str = "missing", missing: str = "median") -> Column:
    """``value`` with infinities and gaps (null or NaN) replaced by the row's fitted statistics.

    ``infinite`` is one of METHODS, "missing" (treat them as gaps) or "none"
    (keep them); ``missing`` is one of METHODS or "none".
    """
    if infinite not in (*METHODS, "missing", "none") or missing not in (*METHODS, "none"):
        raise ValueError(f"unknown imputation methods {infinite!r}, {missing!r}")
    gap = F.lit(None).cast("double") if missing == "none" else F.col(missing)
    x = F.col(value)
    replaced = x if infinite == "none" else gap if infinite == "missing" else F.col(infinite)
    return F.when(x.isNull() | F.isnan(x), gap).when(is_infinite(x), replaced).otherwise(x)


def fit_median_fills(frame: FeatureFrame, features: Sequence[str]) -> dict[str, float]:
    """Exact median of each feature's finite values; features without any are absent.

    Only one value per feature reaches the driver.
    """
    cols = {n: c for c, n in frame.features}
    by_col = wide_medians(frame.df, [cols[n] for n in features])
    return {n: by_col[cols[n]] for n in features if cols[n] in by_col}


def apply_fills(frame: FeatureFrame, fills: Mapping[str, float], untouched: Sequence[str] = ()) -> FeatureFrame:
    """Replace null and infinite cells with the fitted fill; drop features without one.

    ``untouched`` features pass through unchanged.
    """
    keep = set(untouched)
    # SQL text: hundreds of features take one call each to build, not a dozen.
    out, cols = [], [f"`{c}`" for c in frame.df.columns if not c.startswith("_f")]
    for c, n in frame.features:
        if n in keep:
            out.append((c, n))
            cols.append(c)
        elif n in fills:
            # NaN is greater than infinity.
            cols.append(f"if(abs(double({c})) < double('Infinity'), double({c}), {float(fills[n])!r}D) AS {c}")
            out.append((c, n))
    return FeatureFrame(frame.df.selectExpr(*cols), frame.key, out)
