"""External credit history: bureau credits and their monthly balances.

Months are rolled up per credit first (grandchild to child), joined to the
credits, and rolled up per applicant in one aggregation that also carries
the active and closed segment statistics and all category shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions import sqltext as sq
from scorewright.functions.scalar import NAN_LEVEL, indicator
from scorewright.operators.aggregate import category_shares, drop_null_keys, spec_statistics
from scorewright.operators.encode import fit_levels, levels_of, string_columns
from scorewright.operators.frame import FeatureFrame
from scorewright.plans.common import KEY, load

CREDIT = "SK_ID_BUREAU"

# Statistics of each credit's months, per credit.
BALANCE_SPEC = {"MONTHS_BALANCE": ["min", "max", "size"]}

# Per-applicant statistics of the credits, repeated for each segment.
BUREAU_SPEC = {
    "DAYS_CREDIT": ["min", "max", "mean", "var"],
    "DAYS_CREDIT_ENDDATE": ["min", "max", "mean"],
    "DAYS_CREDIT_UPDATE": ["mean"],
    "CREDIT_DAY_OVERDUE": ["max", "mean"],
    "AMT_CREDIT_MAX_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM_LIMIT": ["mean", "sum"],
    "AMT_ANNUITY": ["max", "mean"],
    "CNT_CREDIT_PROLONG": ["sum"],
    "MONTHS_BALANCE_MIN": ["min"],
    "MONTHS_BALANCE_MAX": ["max"],
    "MONTHS_BALANCE_SIZE": ["mean", "sum"],
}

# Segments: credits whose CREDIT_ACTIVE is exactly this value.
SEGMENTS = {"ACTIVE_": "Active", "CLOSED_": "Closed"}

SEGMENT_COLUMN = "CREDIT_ACTIVE"
STATUS = "STATUS"


def balance_rollup(balance: DataFrame, status_levels: list[str] | None = None) -> DataFrame:
    """Per credit: first and last month, month count and optional status shares."""
    aggs = [c.alias(n) for n, c in spec_statistics(balance, BALANCE_SPEC, "")]
    if status_levels is not None:
        # Levels are data and may differ in case only, so columns are numbered; the last one is for nulls.
        for i, level in enumerate([*status_levels, None]):
            aggs.append(F.avg(indicator(STATUS, level)).cast("double").alias(f"_status{i}"))
    return drop_null_keys(balance, CREDIT).groupBy(CREDIT).agg(*aggs)


def status_levels(balance: DataFrame) -> list[str]:
    return fit_levels(balance, [STATUS])[STATUS]


def bureau_frame(
    bureau: DataFrame,
    balance: DataFrame,
    numeric: bool = True,
    segments: bool = True,
    shares: bool = True,
    status: bool = True,
    fitted: dict | None = None,
) -> FeatureFrame:
    """Per-applicant bureau features, in one aggregation over the credits.

    ``fitted`` holds vocabularies fitted beforehand (``bureau`` and
    ``bureau_balance`` entries of ``encode.fit_many``).
    """
    if status:
        levels = levels_of(fitted["bureau_balance"])[STATUS] if fitted else status_levels(balance)
    else:
        levels = None
    credits = bureau.join(balance_rollup(balance, levels), CREDIT, "left")
    named = []
    if numeric:
        named += spec_statistics(credits, BUREAU_SPEC, "BURO_")
    if shares:
        cats = levels_of(fitted["bureau"]) if fitted else fit_levels(bureau, string_columns(bureau))
        named += category_shares(cats, "BURO_")
    if status:
        for i, level in enumerate([*levels, NAN_LEVEL]):
            named.append((f"BURO_{STATUS}_{level}_MEAN_MEAN", F.avg(f"_status{i}")))
    if segments:
        for prefix, value in SEGMENTS.items():
            seg = F.col(SEGMENT_COLUMN).eqNullSafe(F.lit(value))
            named += spec_statistics(credits, BUREAU_SPEC, prefix, where=seg)
    return FeatureFrame.from_aggregate(drop_null_keys(credits, KEY), KEY, named)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, folder, "bureau"), load(spark, folder, "bureau_balance")


def bureau_balance_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per external credit: earliest and latest reported month and month count."""
    return balance_rollup(load(spark, folder, "bureau_balance"))


def bureau_numeric_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant: statistics of all external credits and their months."""
    frame = bureau_frame(*_inputs(spark, folder), segments=False, shares=False, status=False)
    return frame.wide()


def bureau_segment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant: the bureau statistics over active and over closed credits."""
    bureau, balance = _inputs(spark, folder)
    credits = bureau.join(balance_rollup(balance), CREDIT, "left")
    named = []
    for prefix, value in SEGMENTS.items():
        seg = F.col(SEGMENT_COLUMN).eqNullSafe(F.lit(value))
        named += spec_statistics(credits, BUREAU_SPEC, prefix, where=seg)
    return FeatureFrame.from_aggregate(drop_null_keys(credits, KEY), KEY, named).wide()


def bureau_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant and level: share of credits in each category level."""
    bureau = load(spark, folder, "bureau")
    cats = fit_levels(bureau, string_columns(bureau))
    frame = FeatureFrame.from_aggregate(drop_null_keys(bureau, KEY), KEY, category_shares(cats, "BURO_"))
    return frame.long().withColumnRenamed("value", "share")


def bureau_status_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant: mean over credits of each credit's share of months per status."""
    frame = bureau_frame(*_inputs(spark, folder), numeric=False, segments=False, shares=False)
    return frame.long().withColumnRenamed("value", "share")


def bureau_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant: every bureau feature, one row per (applicant, feature)."""
    return bureau_frame(*_inputs(spark, folder)).long("bureau")


# Reference queries (standard SQL over the input tables).

_BUREAU_FLOATING = {
    "AMT_CREDIT_MAX_OVERDUE", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_OVERDUE",
    "AMT_CREDIT_SUM_LIMIT", "AMT_ANNUITY",
}
_BUREAU_DOUBLES = [
    f"{p}{c}_{s.upper()}" for p in ("",) for c, stats in BUREAU_SPEC.items() for s in stats
    if s in ("mean", "var") or c in _BUREAU_FLOATING
]

BUREAU_BALANCE_ROLLUP_SQL = """
SELECT SK_ID_BUREAU, min(MONTHS_BALANCE) AS MONTHS_BALANCE_MIN, max(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX,
       count(*) AS MONTHS_BALANCE_SIZE
FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL GROUP BY SK_ID_BUREAU
"""

_CREDITS_WITH_MONTHS = f"""
months AS ({BUREAU_BALANCE_ROLLUP_SQL}),
credits AS (
  SELECT b.*, m.MONTHS_BALANCE_MIN, m.MONTHS_BALANCE_MAX, m.MONTHS_BALANCE_SIZE
  FROM bureau b LEFT JOIN months m ON m.SK_ID_BUREAU = b.SK_ID_BUREAU
)"""

BUREAU_NUMERIC_FEATURES_SQL = f"""
WITH {_CREDITS_WITH_MONTHS}
SELECT SK_ID_CURR, {", ".join(sq.spec_select(BUREAU_SPEC, "BURO_", _BUREAU_FLOATING))}
FROM credits WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""

BUREAU_SEGMENT_FEATURES_SQL = f"""
WITH {_CREDITS_WITH_MONTHS},
keys AS (SELECT DISTINCT SK_ID_CURR FROM bureau WHERE SK_ID_CURR IS NOT NULL),
act AS (SELECT SK_ID_CURR, {", ".join(sq.spec_select(BUREAU_SPEC, "ACTIVE_", _BUREAU_FLOATING))}
        FROM credits WHERE CREDIT_ACTIVE = 'Active' AND SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR),
clo AS (SELECT SK_ID_CURR, {", ".join(sq.spec_select(BUREAU_SPEC, "CLOSED_", _BUREAU_FLOATING))}
        FROM credits WHERE CREDIT_ACTIVE = 'Closed' AND SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR)
SELECT keys.SK_ID_CURR, act.* EXCLUDE (SK_ID_CURR), clo.* EXCLUDE (SK_ID_CURR)
FROM keys LEFT JOIN act ON act.SK_ID_CURR = keys.SK_ID_CURR LEFT JOIN clo ON clo.SK_ID_CURR = keys.SK_ID_CURR
"""


BUREAU_CATEGORY_SHARES_SQL = sq.shares_sql("bureau", ["CREDIT_ACTIVE", "CREDIT_CURRENCY", "CREDIT_TYPE"], "BURO_")

BUREAU_STATUS_SHARES_SQL = """
WITH lv AS (SELECT DISTINCT STATUS AS v FROM bureau_balance WHERE STATUS IS NOT NULL UNION ALL SELECT NULL),
per_credit AS (SELECT SK_ID_BUREAU, count(*) AS n FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL GROUP BY 1),
hits AS (SELECT SK_ID_BUREAU, STATUS AS v, count(*) AS m FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL GROUP BY 1, 2),
credit_share AS (
  SELECT p.SK_ID_BUREAU, lv.v, CAST(coalesce(h.m, 0) AS DOUBLE) / p.n AS s
  FROM per_credit p CROSS JOIN lv LEFT JOIN hits h ON h.SK_ID_BUREAU = p.SK_ID_BUREAU AND h.v IS NOT DISTINCT FROM lv.v
),
per_applicant AS (
  SELECT b.SK_ID_CURR, cs.v, avg(cs.s) AS share
  FROM bureau b JOIN credit_share cs ON cs.SK_ID_BUREAU = b.SK_ID_BUREAU
  WHERE b.SK_ID_CURR IS NOT NULL GROUP BY 1, 2
),
keys AS (SELECT DISTINCT SK_ID_CURR FROM bureau WHERE SK_ID_CURR IS NOT NULL)
SELECT keys.SK_ID_CURR, 'BURO_STATUS_' || coalesce(lv.v, 'nan') || '_MEAN_MEAN' AS feature,
       CAST(pa.share AS DOUBLE) AS share
FROM keys CROSS JOIN lv LEFT JOIN per_applicant pa ON pa.SK_ID_CURR = keys.SK_ID_CURR AND pa.v IS NOT DISTINCT FROM lv.v
"""


BUREAU_FEATURES_SQL = " UNION ALL ".join(
    [
        sq.long_from_wide(BUREAU_NUMERIC_FEATURES_SQL, "bureau"),
        sq.long_from_wide(BUREAU_SEGMENT_FEATURES_SQL, "bureau"),
        f"SELECT 'bureau' AS \"table\", SK_ID_CURR, feature, share AS value FROM ({BUREAU_CATEGORY_SHARES_SQL}) AS s",
        f"SELECT 'bureau' AS \"table\", SK_ID_CURR, feature, share AS value FROM ({BUREAU_STATUS_SHARES_SQL}) AS s",
    ]
)
