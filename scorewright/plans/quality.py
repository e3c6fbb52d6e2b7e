"""Input-quality jobs: missing cells, empty columns, orphans, child counts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators.audit import null_counts, orphan_counts, orphans, union_all
from scorewright.operators.join import key_complement, key_lookup
from scorewright.plans.common import KEY, LABEL, load
from scorewright.sources.sinks import default_output_dir
from scorewright.sources.schemas import TABLES

CHILDREN = ["bureau", "previous_application", "pos_cash_balance", "installments_payments", "credit_card_balance"]
MONTHLY = ["pos_cash_balance", "installments_payments", "credit_card_balance"]


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and null cells of every column of the eight input tables."""
    return union_all([null_counts(load(spark, folder, t), t) for t in TABLES])


def all_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Input columns without a single value (tables with rows only)."""
    audit = null_audit(spark, folder)
    return audit.where((F.col("rows") > 0) & (F.col("nulls") == F.col("rows"))).select("table_name", "column_name", "rows")


def applicants_with_bureau(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled applicants with at least one external credit."""
    return key_lookup(load(spark, folder, "application_train"), load(spark, folder, "bureau"), KEY).select(KEY, LABEL)


def applicants_without_bureau(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled applicants with no external credit."""
    return key_complement(load(spark, folder, "application_train"), load(spark, folder, "bureau"), KEY).select(KEY, LABEL)


def _orphan_sets(spark: SparkSession, folder: str) -> list[tuple[str, str, DataFrame]]:
    apps = [load(spark, folder, "application_train"), load(spark, folder, "application_test")]
    prev = load(spark, folder, "previous_application")
    out = [(t, KEY, orphans(load(spark, folder, t), KEY, apps)) for t in CHILDREN]
    out.append(("bureau_balance", "SK_ID_BUREAU", orphans(load(spark, folder, "bureau_balance"), "SK_ID_BUREAU", [load(spark, folder, "bureau")])))
    out += [(t, "SK_ID_PREV", orphans(load(spark, folder, t), "SK_ID_PREV", [prev])) for t in MONTHLY]
    return out


def orphan_child_rows(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Per table, key column and missing parent key: the number of orphan rows.

    The orphan rows themselves are written to ``quarantine_dir``, by default a
    new folder beside the exports, as one Parquet table per (table, key column).
    """
    sets = _orphan_sets(spark, folder)
    base = quarantine_dir or os.path.join(default_output_dir(spark), f"quarantine-{uuid.uuid4().hex}")
    counts = []
    for table, key, rows in sets:
        path = os.path.join(base, f"{table}__{key}")
        rows.write.parquet(path)
        counts.append(orphan_counts(spark.read.schema(rows.schema).parquet(path), table, key))
    return union_all(counts)


def applicant_child_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant of both tables: rows held in each child table (null if none)."""
    apps = load(spark, folder, "application_train").select(KEY, F.lit("train").alias("table")).unionByName(
        load(spark, folder, "application_test").select(KEY, F.lit("test").alias("table"))
    )
    names = {
        "bureau": "bureau_rows", "previous_application": "previous_rows", "pos_cash_balance": "pos_rows",
        "installments_payments": "instalment_rows", "credit_card_balance": "card_rows",
    }
    counts = {t: load(spark, folder, t).groupBy(KEY).agg(F.count(F.lit(1)).alias(n)) for t, n in names.items()}
    months = load(spark, folder, "bureau_balance").groupBy("SK_ID_BUREAU").agg(F.count(F.lit(1)).alias("_m"))
    bb = (
        load(spark, folder, "bureau").select(KEY, "SK_ID_BUREAU")
        .join(months, "SK_ID_BUREAU")
        .groupBy(KEY)
        .agg(F.sum("_m").alias("bureau_balance_rows"))
    )
    out = apps.join(counts["bureau"], KEY, "left").join(bb, KEY, "left")
    for t in ["previous_application", "pos_cash_balance", "installments_payments", "credit_card_balance"]:
        out = out.join(counts[t], KEY, "left")
    return out.select(KEY, "table", "bureau_rows", "bureau_balance_rows", "previous_rows", "pos_rows", "instalment_rows", "card_rows")


# Reference queries (standard SQL over the input tables).

_ORPHAN_PARTS = [
    f"""SELECT '{t}' AS table_name, 'SK_ID_CURR' AS key_column, SK_ID_CURR AS key_value, count(*) AS rows FROM {t} c
        WHERE NOT EXISTS (SELECT 1 FROM application_train a WHERE a.SK_ID_CURR = c.SK_ID_CURR)
          AND NOT EXISTS (SELECT 1 FROM application_test a WHERE a.SK_ID_CURR = c.SK_ID_CURR) GROUP BY SK_ID_CURR"""
    for t in CHILDREN
] + [
    """SELECT 'bureau_balance', 'SK_ID_BUREAU', SK_ID_BUREAU, count(*) FROM bureau_balance c
       WHERE NOT EXISTS (SELECT 1 FROM bureau b WHERE b.SK_ID_BUREAU = c.SK_ID_BUREAU) GROUP BY SK_ID_BUREAU"""
] + [
    f"""SELECT '{t}', 'SK_ID_PREV', SK_ID_PREV, count(*) FROM {t} c
        WHERE NOT EXISTS (SELECT 1 FROM previous_application p WHERE p.SK_ID_PREV = c.SK_ID_PREV) GROUP BY SK_ID_PREV"""
    for t in MONTHLY
]
ORPHAN_CHILD_ROWS_SQL = " UNION ALL ".join(_ORPHAN_PARTS)

APPLICANTS_WITH_BUREAU_SQL = """
SELECT SK_ID_CURR, TARGET FROM application_train a WHERE EXISTS (SELECT 1 FROM bureau b WHERE b.SK_ID_CURR = a.SK_ID_CURR)
"""
APPLICANTS_WITHOUT_BUREAU_SQL = """
SELECT SK_ID_CURR, TARGET FROM application_train a WHERE NOT EXISTS (SELECT 1 FROM bureau b WHERE b.SK_ID_CURR = a.SK_ID_CURR)
"""

APPLICANT_CHILD_COUNTS_SQL = """
WITH apps AS (SELECT SK_ID_CURR, 'train' AS "table" FROM application_train
              UNION ALL SELECT SK_ID_CURR, 'test' FROM application_test),
b AS (SELECT SK_ID_CURR, count(*) AS n FROM bureau GROUP BY 1),
bb AS (SELECT b.SK_ID_CURR, count(*) AS n FROM bureau b JOIN bureau_balance m ON m.SK_ID_BUREAU = b.SK_ID_BUREAU GROUP BY 1),
p AS (SELECT SK_ID_CURR, count(*) AS n FROM previous_application GROUP BY 1),
pc AS (SELECT SK_ID_CURR, count(*) AS n FROM pos_cash_balance GROUP BY 1),
i AS (SELECT SK_ID_CURR, count(*) AS n FROM installments_payments GROUP BY 1),
cc AS (SELECT SK_ID_CURR, count(*) AS n FROM credit_card_balance GROUP BY 1)
SELECT apps.SK_ID_CURR, apps."table", b.n AS bureau_rows, CAST(bb.n AS BIGINT) AS bureau_balance_rows,
       p.n AS previous_rows, pc.n AS pos_rows, i.n AS instalment_rows, cc.n AS card_rows
FROM apps LEFT JOIN b USING (SK_ID_CURR) LEFT JOIN bb USING (SK_ID_CURR) LEFT JOIN p USING (SK_ID_CURR)
     LEFT JOIN pc USING (SK_ID_CURR) LEFT JOIN i USING (SK_ID_CURR) LEFT JOIN cc USING (SK_ID_CURR)
"""


def _null_audit_sql() -> str:
    from scorewright.sources.schemas import SCHEMAS
    from pyspark.sql.types import DoubleType

    parts = []
    for t, schema in SCHEMAS.items():
        for f in schema.fields:
            cond = f'"{f.name}" IS NULL' + (f' OR isnan("{f.name}")' if isinstance(f.dataType, DoubleType) else "")
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {cond}) AS nulls FROM {t}"
            )
    return " UNION ALL ".join(parts)


NULL_AUDIT_SQL = _null_audit_sql()
ALL_NULL_COLUMNS_SQL = f"SELECT table_name, column_name, rows FROM ({NULL_AUDIT_SQL}) AS a WHERE rows > 0 AND nulls = rows"
