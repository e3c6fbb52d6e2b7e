"""Table audits: shape and missing cells, and orphaned child rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """One row per column: table rows and null cells (a NaN counts as null)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, (DoubleType, FloatType)) else c.isNull()
        aggs.append(F.count_if(missing).alias(f"_n{i}"))
    wide = df.agg(*aggs)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, f in enumerate(df.schema.fields)])
    ).alias("_c")
    return wide.select(F.lit(table).alias("table_name"), pairs, F.col("_rows").alias("rows")).select(
        "table_name", "_c.column_name", "rows", "_c.nulls"
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def orphans(child: DataFrame, key: str, parents: list[DataFrame]) -> DataFrame:
    """Rows of ``child`` whose ``key`` is in none of ``parents`` (null keys included).

    The missing keys are found first, so a key with very many rows counts once.
    """
    missing = child.select(key).distinct()
    for p in parents:
        missing = missing.join(p.select(key), key, "left_anti")
    missing = missing.select(F.col(key).alias("_missing"))
    return child.join(missing, F.col(key).eqNullSafe(F.col("_missing"))).drop("_missing")


def orphan_counts(orphan_rows: DataFrame, table: str, key: str) -> DataFrame:
    return orphan_rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), F.col(key).alias("key_value"), "rows"
    )
