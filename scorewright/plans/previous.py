"""Earlier applications with this lender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.scalar import ratio, sentinel_to_null
from scorewright.functions import sqltext as sq
from scorewright.operators.aggregate import category_shares, drop_null_keys, spec_statistics
from scorewright.operators.encode import fit_levels, levels_of, string_columns
from scorewright.operators.frame import FeatureFrame
from scorewright.plans.common import KEY, load

# Day offsets where 365243 stands for "no date".
DATE_COLUMNS = [
    "DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION", "DAYS_LAST_DUE", "DAYS_TERMINATION",
]

PREVIOUS_SPEC = {
    "AMT_ANNUITY": ["min", "max", "mean"],
    "AMT_APPLICATION": ["min", "max", "mean"],
    "AMT_CREDIT": ["min", "max", "mean"],
    "AMT_DOWN_PAYMENT": ["min", "max", "mean"],
    "AMT_GOODS_PRICE": ["min", "max", "mean"],
    "HOUR_APPR_PROCESS_START": ["min", "max", "mean"],
    "RATE_DOWN_PAYMENT": ["min", "max", "mean"],
    "DAYS_DECISION": ["min", "max", "mean"],
    "APP_CREDIT_PERC": ["min", "max", "mean", "var"],
    "CNT_PAYMENT": ["mean", "sum"],
}

STATUS = "NAME_CONTRACT_STATUS"
# Segments: applications whose NAME_CONTRACT_STATUS is exactly this value.
SEGMENTS = {"APPROVED_": "Approved", "REFUSED_": "Refused"}


def previous_rows(prev: DataFrame) -> DataFrame:
    """Dates without the placeholder, plus the application-to-credit ratio."""
    dates = {c: sentinel_to_null(c) for c in DATE_COLUMNS}
    return prev.withColumns(dates).withColumn("APP_CREDIT_PERC", ratio("AMT_APPLICATION", "AMT_CREDIT"))


def previous_frame(prev: DataFrame, numeric: bool = True, segments: bool = True, shares: bool = True, fitted: dict | None = None) -> FeatureFrame:
    rows = previous_rows(prev)
    named = []
    if numeric:
        named += spec_statistics(rows, PREVIOUS_SPEC, "PREV_")
    if segments:
        for prefix, value in SEGMENTS.items():
            named += spec_statistics(rows, PREVIOUS_SPEC, prefix, where=F.col(STATUS).eqNullSafe(F.lit(value)))
    if shares:
        named += category_shares(levels_of(fitted) if fitted else fit_levels(prev, string_columns(prev)), "PREV_")
    return FeatureFrame.from_aggregate(drop_null_keys(rows, KEY), KEY, named)


def previous_row_features(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier applications with cleaned date offsets and the credit ratio."""
    rows = previous_rows(load(spark, folder, "previous_application"))
    return rows.select("SK_ID_PREV", KEY, *DATE_COLUMNS, "APP_CREDIT_PERC")


def segment_rows(prev: DataFrame, status: str = "Approved") -> DataFrame:
    """Applications in one decision segment; case and spaces matter."""
    return prev.where(F.col(STATUS) == F.lit(status))


def approved_previous(spark: SparkSession, folder: str, status: str = "Approved") -> DataFrame:
    """Earlier applications whose decision status equals ``status`` exactly."""
    prev = load(spark, folder, "previous_application")
    return segment_rows(prev, status).select("SK_ID_PREV", KEY, STATUS)


def previous_numeric_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant: amount, timing and ratio statistics over earlier applications."""
    return previous_frame(load(spark, folder, "previous_application"), segments=False, shares=False).wide()


def previous_segment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant: the same statistics over approved and over refused applications."""
    return previous_frame(load(spark, folder, "previous_application"), numeric=False, shares=False).wide()


def previous_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant and level: share of earlier applications in each level."""
    frame = previous_frame(load(spark, folder, "previous_application"), numeric=False, segments=False)
    return frame.long().withColumnRenamed("value", "share")


def previous_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant: every earlier-application feature, one row per feature."""
    return previous_frame(load(spark, folder, "previous_application")).long("previous")


# Reference queries (standard SQL over the input tables).

_PREV_FLOATING = {"AMT_ANNUITY", "AMT_APPLICATION", "AMT_CREDIT", "AMT_DOWN_PAYMENT", "AMT_GOODS_PRICE",
                  "RATE_DOWN_PAYMENT", "APP_CREDIT_PERC"}
_PREV_DOUBLES = [f"{c}_{s.upper()}" for c, stats in PREVIOUS_SPEC.items() for s in stats
                 if s in ("mean", "var") or c in _PREV_FLOATING]
_PREV_STRINGS = [
    "NAME_CONTRACT_TYPE", "WEEKDAY_APPR_PROCESS_START", "FLAG_LAST_APPL_PER_CONTRACT", "NAME_CASH_LOAN_PURPOSE",
    "NAME_CONTRACT_STATUS", "NAME_PAYMENT_TYPE", "CODE_REJECT_REASON", "NAME_CLIENT_TYPE", "NAME_GOODS_CATEGORY",
    "NAME_PORTFOLIO", "NAME_PRODUCT_TYPE", "CHANNEL_TYPE", "NAME_SELLER_INDUSTRY", "NAME_YIELD_GROUP",
    "PRODUCT_COMBINATION",
]

_PREV_ROWS = f"""
prev AS (
  SELECT * REPLACE (
    {", ".join(f"CASE WHEN {c} = 365243 THEN NULL ELSE {c} END AS {c}" for c in DATE_COLUMNS)}),
    {sq.ratio("AMT_APPLICATION", "AMT_CREDIT")} AS APP_CREDIT_PERC
  FROM previous_application
)"""

PREVIOUS_ROW_FEATURES_SQL = f"""
WITH {_PREV_ROWS}
SELECT SK_ID_PREV, SK_ID_CURR, {", ".join(DATE_COLUMNS)}, CAST(APP_CREDIT_PERC AS DOUBLE) AS APP_CREDIT_PERC
FROM prev
"""

APPROVED_PREVIOUS_SQL = """
SELECT SK_ID_PREV, SK_ID_CURR, NAME_CONTRACT_STATUS FROM previous_application WHERE NAME_CONTRACT_STATUS = 'Approved'
"""

PREVIOUS_NUMERIC_FEATURES_SQL = f"""
WITH {_PREV_ROWS}
SELECT SK_ID_CURR, {", ".join(sq.spec_select(PREVIOUS_SPEC, "PREV_", _PREV_FLOATING))}
FROM prev WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""

PREVIOUS_SEGMENT_FEATURES_SQL = f"""
WITH {_PREV_ROWS},
keys AS (SELECT DISTINCT SK_ID_CURR FROM prev WHERE SK_ID_CURR IS NOT NULL),
app AS (SELECT SK_ID_CURR, {", ".join(sq.spec_select(PREVIOUS_SPEC, "APPROVED_", _PREV_FLOATING))}
        FROM prev WHERE NAME_CONTRACT_STATUS = 'Approved' AND SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR),
ref AS (SELECT SK_ID_CURR, {", ".join(sq.spec_select(PREVIOUS_SPEC, "REFUSED_", _PREV_FLOATING))}
        FROM prev WHERE NAME_CONTRACT_STATUS = 'Refused' AND SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR)
SELECT keys.SK_ID_CURR, app.* EXCLUDE (SK_ID_CURR), ref.* EXCLUDE (SK_ID_CURR)
FROM keys LEFT JOIN app ON app.SK_ID_CURR = keys.SK_ID_CURR LEFT JOIN ref ON ref.SK_ID_CURR = keys.SK_ID_CURR
"""

PREVIOUS_CATEGORY_SHARES_SQL = sq.shares_sql("previous_application", _PREV_STRINGS, "PREV_")

PREVIOUS_FEATURES_SQL = " UNION ALL ".join(
    [
        sq.long_from_wide(PREVIOUS_NUMERIC_FEATURES_SQL, "previous"),
        sq.long_from_wide(PREVIOUS_SEGMENT_FEATURES_SQL, "previous"),
        f"SELECT 'previous' AS \"table\", SK_ID_CURR, feature, share AS value FROM ({PREVIOUS_CATEGORY_SHARES_SQL}) AS s",
    ]
)
