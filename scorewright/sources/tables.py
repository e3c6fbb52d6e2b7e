"""Readers for the credit tables.

``read_table`` reads ``{folder}/{name}.parquet`` (a file or a folder of part
files) under the declared schema. ``with_row_index`` numbers rows 0, 1, ... in
stored order without funnelling the table through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.sources.schemas import SCHEMAS

INDEX = "index"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the credit tables under its declared schema."""
    schema = SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(folder, name))
    if fmt == "csv":
        from scorewright.sources.csv import read_csv_table

        return read_csv_table(spark, f"{folder.rstrip('/')}/{name}.csv", schema)
    raise ValueError(f"unknown format {fmt!r}")


def with_row_index(df: DataFrame, name: str = INDEX) -> DataFrame:
    """Add the 0-based stored position of each row as column ``name``.

    Stored order is: files by path name, then file splits by start offset,
    then rows within a split. Each split is read in order by one task, so a
    row's position is the number of rows in earlier splits plus its offset
    inside its own split. The per-split counts form a table with one row per
    input split (small next to the data), whose running total is joined back.
    ``df`` must come straight from a file scan.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_ix_file"),
        F.col("_metadata.file_block_start").alias("_ix_block"),
        F.monotonically_increasing_id().alias("_ix_row"),
    )
    splits = tagged.groupBy("_ix_file", "_ix_block").agg(
        F.count(F.lit(1)).alias("_ix_rows"), F.min("_ix_row").alias("_ix_first")
    )
    ordered = Window.orderBy("_ix_file", "_ix_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "_ix_file",
        "_ix_block",
        "_ix_first",
        F.coalesce(F.sum("_ix_rows").over(ordered), F.lit(0)).alias("_ix_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), ["_ix_file", "_ix_block"])
        .withColumn(name, F.col("_ix_offset") + F.col("_ix_row") - F.col("_ix_first"))
        .drop("_ix_file", "_ix_block", "_ix_row", "_ix_first", "_ix_offset")
    )


def read_indexed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its stored position as ``index``."""
    return with_row_index(read_table(spark, folder, name))


def head_rows(df_indexed: DataFrame, n: int, name: str = INDEX) -> DataFrame:
    """The first ``n`` rows in stored order (the quick-run cut)."""
    return df_indexed.where(F.col(name) < F.lit(n))
