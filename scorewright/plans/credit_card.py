"""Monthly card statements: five statistics of every column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from scorewright.functions.scalar import NAN_LEVEL, nan_to_null
from scorewright.functions import sqltext as sq
from scorewright.operators.aggregate import drop_null_keys, spec_statistics
from scorewright.operators.encode import fit_levels, levels_of, string_columns
from scorewright.operators.frame import FeatureFrame
from scorewright.plans.common import KEY, load

CARD_STATS = ["min", "max", "mean", "sum", "var"]
DROPPED = ("SK_ID_PREV", KEY)
MISSING = NAN_LEVEL.upper()


def numeric_columns(cc: DataFrame) -> list[str]:
    return [f.name for f in cc.schema.fields if isinstance(f.dataType, NumericType) and f.name not in DROPPED]


def upper_level(column: str) -> Column:
    """A row's level: the value in upper case, which a missing one has too."""
    return F.coalesce(F.upper(F.col(f"`{column}`")), F.lit(MISSING))


def card_levels(cc: DataFrame, fitted: dict | None = None) -> dict[str, list[str]]:
    """The levels of each string column, MISSING always among them.

    Levels fitted elsewhere may differ in case only; here they are one.
    """
    columns = string_columns(cc)
    if fitted is None:
        return {c: sorted({*v, MISSING}) for c, v in fit_levels(cc.select(*[upper_level(c).alias(c) for c in columns]), columns).items()}
    known = [(c, level) for c, values in levels_of(fitted).items() for level in values]
    if not known:
        return {c: [MISSING] for c in columns}
    # Spark's own upper case, as rows get it: a row per level.
    rows = cc.sparkSession.createDataFrame(known, "name string, level string").select("name", F.upper("level").alias("level")).collect()
    return {c: sorted({MISSING, *(r["level"] for r in rows if r["name"] == c)}) for c in columns}


def status_statistics(levels: dict[str, list[str]]) -> list[tuple[str, str, object]]:
    """(feature, statistic, expression) for each status indicator."""
    out = []
    for column, values in levels.items():
        for level in values:
            ind = (upper_level(column) == F.lit(level)).cast("long")
            feature = f"CC_{column.upper()}_{level}"
            out += [
                (feature, "MIN", F.min(ind)),
                (feature, "MAX", F.max(ind)),
                (feature, "MEAN", F.avg(ind)),
                (feature, "SUM", F.coalesce(F.sum(ind), F.lit(0).cast("long"))),
                (feature, "VAR", nan_to_null(F.var_samp(ind))),
            ]
    return out


def card_frame(cc: DataFrame, numeric: bool = True, status: bool = True, fitted: dict | None = None) -> FeatureFrame:
    named = []
    if numeric:
        named += spec_statistics(cc, {c: CARD_STATS for c in numeric_columns(cc)}, "CC_")
    if status:
        for feature, stat, expr in status_statistics(card_levels(cc, fitted)):
            named.append((f"{feature}_{stat}", expr))
    if numeric:
        named.append(("CC_COUNT", F.count(F.lit(1))))
    return FeatureFrame.from_aggregate(drop_null_keys(cc, KEY), KEY, named)


def credit_card_numeric_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant: five statistics of every numeric statement column and the count."""
    return card_frame(load(spark, folder, "credit_card_balance"), status=False).wide()


def credit_card_status_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant and contract status: statistics of the status indicator."""
    cc = load(spark, folder, "credit_card_balance")
    stats = status_statistics(card_levels(cc))
    features = sorted({f for f, _, _ in stats}, key=[f for f, _, _ in stats].index)
    aggs = [expr.alias(f"_s{i}") for i, (_, _, expr) in enumerate(stats)]
    wide = drop_null_keys(cc, KEY).groupBy(KEY).agg(*aggs)
    rows = []
    for feature in features:
        idx = [i for i, (f, _, _) in enumerate(stats) if f == feature]
        rows.append(
            F.struct(
                F.lit(feature).alias("feature"),
                *[F.col(f"_s{i}").alias(stats[i][1].lower()) for i in idx],
            )
        )
    return wide.select(KEY, F.explode(F.array(*rows)).alias("_r")).select(
        KEY, "_r.feature", "_r.min", "_r.max", F.col("_r.mean").cast("double").alias("mean"), "_r.sum", "_r.var"
    )


def credit_card_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant: every card feature, one row per feature."""
    return card_frame(load(spark, folder, "credit_card_balance")).long("card")


# Reference queries (standard SQL over the input tables).

_CC_NUMERIC = [
    "MONTHS_BALANCE", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "AMT_DRAWINGS_ATM_CURRENT", "AMT_DRAWINGS_CURRENT",
    "AMT_DRAWINGS_POS_CURRENT", "AMT_INST_MIN_REGULARITY", "AMT_PAYMENT_CURRENT", "AMT_PAYMENT_TOTAL_CURRENT",
    "AMT_TOTAL_RECEIVABLE", "CNT_DRAWINGS_CURRENT", "CNT_INSTALMENT_MATURE_CUM", "SK_DPD", "SK_DPD_DEF",
]
_CC_LONG = {"MONTHS_BALANCE", "CNT_DRAWINGS_CURRENT", "SK_DPD", "SK_DPD_DEF"}
_CC_SPEC = {c: CARD_STATS for c in _CC_NUMERIC}

CREDIT_CARD_NUMERIC_FEATURES_SQL = f"""
SELECT SK_ID_CURR, {", ".join(sq.spec_select(_CC_SPEC, "CC_", set(_CC_NUMERIC) - _CC_LONG))}, count(*) AS CC_COUNT
FROM credit_card_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""

CREDIT_CARD_STATUS_STATS_SQL = """
WITH lv AS (SELECT DISTINCT upper(NAME_CONTRACT_STATUS) AS v FROM credit_card_balance WHERE NAME_CONTRACT_STATUS IS NOT NULL
            UNION SELECT 'NAN'),
ind AS (
  SELECT c.SK_ID_CURR, lv.v, CAST(coalesce(upper(c.NAME_CONTRACT_STATUS), 'NAN') = lv.v AS BIGINT) AS x
  FROM credit_card_balance c CROSS JOIN lv WHERE c.SK_ID_CURR IS NOT NULL
)
SELECT SK_ID_CURR, 'CC_NAME_CONTRACT_STATUS_' || v AS feature, min(x) AS "min", max(x) AS "max",
       CAST(avg(x) AS DOUBLE) AS "mean", CAST(sum(x) AS BIGINT) AS "sum",
       CAST(var_samp(x) AS DOUBLE) AS "var"
FROM ind GROUP BY SK_ID_CURR, v
"""

CREDIT_CARD_FEATURES_SQL = " UNION ALL ".join(
    [
        sq.long_from_wide(CREDIT_CARD_NUMERIC_FEATURES_SQL, "card"),
        f"""SELECT 'card' AS "table", SK_ID_CURR, feature || '_' || upper(stat) AS feature, value
            FROM ({CREDIT_CARD_STATUS_STATS_SQL}) AS s
            UNPIVOT INCLUDE NULLS (value FOR stat IN ("min", "max", "mean", "sum", "var"))""",
    ]
)
