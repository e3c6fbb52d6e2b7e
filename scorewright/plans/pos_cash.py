"""Monthly snapshots of point-of-sale and cash loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions import sqltext as sq
from scorewright.operators.aggregate import category_shares, drop_null_keys, spec_statistics
from scorewright.operators.encode import fit_levels, levels_of, string_columns
from scorewright.operators.frame import FeatureFrame
from scorewright.plans.common import KEY, load

POS_SPEC = {
    "MONTHS_BALANCE": ["max", "mean", "size"],
    "SK_DPD": ["max", "mean"],
    "SK_DPD_DEF": ["max", "mean"],
}


def pos_frame(pos: DataFrame, numeric: bool = True, shares: bool = True, fitted: dict | None = None) -> FeatureFrame:
    named = []
    if numeric:
        named += spec_statistics(pos, POS_SPEC, "POS_")
        named.append(("POS_COUNT", F.count(F.lit(1))))
    if shares:
        named += category_shares(levels_of(fitted) if fitted else fit_levels(pos, string_columns(pos)), "POS_")
    return FeatureFrame.from_aggregate(drop_null_keys(pos, KEY), KEY, named)


def pos_cash_numeric_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant: arrears and month statistics over all snapshots."""
    return pos_frame(load(spark, folder, "pos_cash_balance"), shares=False).wide()


def pos_status_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant: share of snapshots in each contract status."""
    frame = pos_frame(load(spark, folder, "pos_cash_balance"), numeric=False)
    return frame.long().withColumnRenamed("value", "share")


def pos_cash_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant: every point-of-sale feature, one row per feature."""
    return pos_frame(load(spark, folder, "pos_cash_balance")).long("pos")


# Reference queries (standard SQL over the input tables).

POS_CASH_NUMERIC_FEATURES_SQL = """
SELECT SK_ID_CURR, max(MONTHS_BALANCE) AS POS_MONTHS_BALANCE_MAX, avg(MONTHS_BALANCE) AS POS_MONTHS_BALANCE_MEAN,
       count(*) AS POS_MONTHS_BALANCE_SIZE, max(SK_DPD) AS POS_SK_DPD_MAX, avg(SK_DPD) AS POS_SK_DPD_MEAN,
       max(SK_DPD_DEF) AS POS_SK_DPD_DEF_MAX, avg(SK_DPD_DEF) AS POS_SK_DPD_DEF_MEAN, count(*) AS POS_COUNT
FROM pos_cash_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""

POS_STATUS_SHARES_SQL = sq.shares_sql("pos_cash_balance", ["NAME_CONTRACT_STATUS"], "POS_")

POS_CASH_FEATURES_SQL = " UNION ALL ".join(
    [
        sq.long_from_wide(POS_CASH_NUMERIC_FEATURES_SQL, "pos"),
        f"SELECT 'pos' AS \"table\", SK_ID_CURR, feature, share AS value FROM ({POS_STATUS_SHARES_SQL}) AS s",
    ]
)
