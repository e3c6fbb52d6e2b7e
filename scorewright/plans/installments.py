"""Instalment payments: repayment ratio, shortfall, lateness and earliness.

Rows are grouped by applicant only, never through the earlier application.
One bulk applicant may hold a large share of all payment rows; every
statistic is algebraic (or a distinct count over a small domain), so
map-side partial aggregation keeps that key from landing on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.scalar import positive_part, ratio
from scorewright.functions import sqltext as sq
from scorewright.operators.aggregate import category_shares, drop_null_keys, spec_statistics
from scorewright.operators.encode import fit_levels, levels_of, string_columns
from scorewright.operators.frame import FeatureFrame
from scorewright.plans.common import KEY, load

INSTALMENT_SPEC = {
    "NUM_INSTALMENT_VERSION": ["nunique"],
    "DPD": ["max", "mean", "sum"],
    "DBD": ["max", "mean", "sum"],
    "PAYMENT_PERC": ["max", "mean", "sum", "var"],
    "PAYMENT_DIFF": ["max", "mean", "sum", "var"],
    "AMT_INSTALMENT": ["max", "mean", "sum"],
    "AMT_PAYMENT": ["min", "max", "mean", "sum"],
    "DAYS_ENTRY_PAYMENT": ["max", "mean", "sum"],
}


def payment_gaps(ins: DataFrame) -> DataFrame:
    """Per payment row: paid share, shortfall, days late and days early."""
    late = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    return ins.withColumns(
        {
            "PAYMENT_PERC": ratio("AMT_PAYMENT", "AMT_INSTALMENT"),
            "PAYMENT_DIFF": F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT"),
            "DPD": positive_part(late),
            "DBD": positive_part(-late),
        }
    )


def installment_frame(ins: DataFrame, fitted: dict | None = None) -> FeatureFrame:
    rows = payment_gaps(ins)
    named = spec_statistics(rows, INSTALMENT_SPEC, "INSTAL_")
    extra = string_columns(ins)
    if extra:
        named += category_shares(levels_of(fitted) if fitted else fit_levels(ins, extra), "INSTAL_")
    named.append(("INSTAL_COUNT", F.count(F.lit(1))))
    return FeatureFrame.from_aggregate(drop_null_keys(rows, KEY), KEY, named)


def instalment_payment_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per payment row: PAYMENT_PERC, PAYMENT_DIFF, DPD and DBD."""
    rows = payment_gaps(load(spark, folder, "installments_payments"))
    return rows.select("SK_ID_PREV", KEY, "NUM_INSTALMENT_NUMBER", "PAYMENT_PERC", "PAYMENT_DIFF", "DPD", "DBD")


def installment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant: repayment statistics over all payment rows."""
    return installment_frame(load(spark, folder, "installments_payments")).wide()


# Reference queries (standard SQL over the input tables).

_INS_FLOATING = {"PAYMENT_PERC", "PAYMENT_DIFF", "AMT_INSTALMENT", "AMT_PAYMENT"}

_GAPS = f"""
gaps AS (
  SELECT *, {sq.ratio("AMT_PAYMENT", "AMT_INSTALMENT")} AS PAYMENT_PERC,
         AMT_INSTALMENT - AMT_PAYMENT AS PAYMENT_DIFF,
         CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT ELSE 0 END AS DPD,
         CASE WHEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT > 0 THEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT ELSE 0 END AS DBD
  FROM installments_payments
)"""

INSTALMENT_PAYMENT_GAPS_SQL = f"""
WITH {_GAPS}
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, PAYMENT_PERC, PAYMENT_DIFF, CAST(DPD AS BIGINT) AS DPD,
       CAST(DBD AS BIGINT) AS DBD
FROM gaps
"""

INSTALLMENT_FEATURES_SQL = f"""
WITH {_GAPS}
SELECT SK_ID_CURR, {", ".join(sq.spec_select(INSTALMENT_SPEC, "INSTAL_", _INS_FLOATING))}, count(*) AS INSTAL_COUNT
FROM gaps WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""
