"""Named-table and CSV sinks for exported feature tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scorewright.session import case_sensitive
from scorewright.sources.csv import write_csv_table


def save_table(df: DataFrame, name: str, key: str | None = None) -> None:
    """Replace the named table with ``df`` (never append); ``key`` goes first."""
    if key is not None:
        df = df.select(key, *[f"`{c}`" for c in df.columns if c != key])
    with case_sensitive(df.sparkSession):
        df.write.mode("overwrite").format("parquet").saveAsTable(name)


def read_saved(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def default_output_dir(spark: SparkSession) -> str:
    """Exports go beside the session's table warehouse unless a folder is given."""
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "exports")


def export(df: DataFrame, name: str, out_dir: str | None = None) -> None:
    """Save ``df`` as the named table and as CSV files under ``out_dir/name``."""
    spark = df.sparkSession
    save_table(df, name)
    with case_sensitive(spark):
        write_csv_table(df, os.path.join(out_dir or default_output_dir(spark), name))
