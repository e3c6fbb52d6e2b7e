"""CSV ingest under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read header-first, comma-separated UTF-8 CSV under ``schema``.

    Quoted fields may hold commas, doubled quotes and line breaks. Empty
    fields and the token ``NA`` read as null, ``inf`` and ``-inf`` as
    infinite doubles. A row that does not parse fails the read.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", ",")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "NA")
        .option("positiveInf", "inf")
        .option("negativeInf", "-inf")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as header-first CSV part files that ``read_csv_table`` reads back."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
