"""Shared pieces of the credit recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.sources.tables import read_table

KEY = "SK_ID_CURR"
LABEL = "TARGET"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def stand_in_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A ready-made score for exercising the evaluation operators.

    ``1 - EXT_SOURCE_2`` (the external score is higher for safer applicants)
    against ``TARGET``; applicants without the external score are left out.
    """
    app = load(spark, folder, "application_train")
    return app.where(F.col("EXT_SOURCE_2").isNotNull()).select(
        KEY, F.col(LABEL), (F.lit(1.0) - F.col("EXT_SOURCE_2")).alias("score")
    )
