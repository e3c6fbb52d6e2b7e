"""Seeded, partitioning-independent stratified sampling.

Rows of each class are put in a fixed pseudo-random order: by
``xxhash64(seed, key)``, ties broken by key. That order depends only on
the seed and the keys, never on partitioning, file layout or reruns.
Positions in it are computed without a window over a whole class: rows are
counted per (class, hash bucket), bucket offsets come from that small
table, and ranking happens only inside each bucket.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSITION = "_pos"


def class_positions(df: DataFrame, label: str, key: str, seed: int, bucket_bits: int = 12) -> DataFrame:
    """Add ``_pos``: the row's 0-based position within its class in seeded order."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    tagged = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - bucket_bits))
    counts = tagged.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, "_b", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    # At most (classes x 2^bucket_bits) rows.
    within = Window.partitionBy(label, "_b").orderBy("_h", key)
    return (
        tagged.join(F.broadcast(offsets), [label, "_b"])
        .withColumn(POSITION, F.col("_off") + F.row_number().over(within) - 1)
        .drop("_h", "_b", "_off")
    )


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class; one small aggregation."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def largest_remainder(counts: Mapping, total: int) -> dict:
    """Share ``total`` among classes in proportion to ``counts``.

    Each class gets the floor of its exact share; the classes with the largest
    remainders get one more until the total is reached (ties by class).
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    exact = {c: Fraction(counts[c] * total, n) for c in counts}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quota.values())
    for c in sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))[:left]:
        quota[c] += 1
    return quota


def _quota_column(label: str, quota: Mapping) -> F.Column:
    expr = F.lit(0)
    for c, q in quota.items():
        expr = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(expr)
    return expr


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.3, seed: int = 13) -> DataFrame:
    """Add ``part`` ('train' or 'test'); the test part has ceil(share * n) rows."""
    counts = class_counts(df, label)
    quota = largest_remainder(counts, math.ceil(Fraction(str(test_share)) * sum(counts.values())))
    pos = class_positions(df, label, key, seed)
    part = F.when(F.col(POSITION) < _quota_column(label, quota), F.lit("test")).otherwise(F.lit("train"))
    return pos.withColumn("part", part).drop(POSITION)


def stratified_folds(df: DataFrame, label: str, key: str, folds: int = 5, seed: int = 13) -> DataFrame:
    """Add ``fold`` in 0..folds-1; per class the fold sizes differ by at most one."""
    pos = class_positions(df, label, key, seed)
    return pos.withColumn("fold", (F.col(POSITION) % F.lit(folds)).cast("long")).drop(POSITION)


def undersample(df: DataFrame, label: str, key: str, seed: int = 42) -> DataFrame:
    """Keep every row of the smallest class and as many rows of each other class."""
    counts = class_counts(df, label)
    if not counts:
        return df
    m = min(counts.values())
    return class_positions(df, label, key, seed).where(F.col(POSITION) < F.lit(m)).drop(POSITION)
