"""Fill values for missing applicant data, and applying them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from scorewright.operators.frame import FeatureFrame
from scorewright.operators.impute import METHODS, apply_fills, approx_medians, fill_statistics, filled, fit_fills, fit_median_fills
from scorewright.plans.application import RATIOS, TABLE_NAMES, application_frame, core_features, kept_applicants
from scorewright.plans.common import KEY, LABEL, load
from scorewright.session import materialize

IMPUTED = ["DAYS_EMPLOYED", *RATIOS]


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = (KEY, LABEL)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def application_fill_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, exact median and smallest mode of every numeric applicant column."""
    app = load(spark, folder, "application_train")
    return fill_statistics(app, numeric_columns(app))


def approx_fill_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate medians of every numeric applicant column."""
    app = load(spark, folder, "application_train")
    return approx_medians(app, numeric_columns(app))


def impute_application_features(spark: SparkSession, folder: str) -> DataFrame:
    """Employment days and ratios with gaps and infinities filled by train medians.

    Fill values come from the labelled applicants only; a feature without any
    finite labelled value is dropped from both tables.
    """
    frames = {}
    for t in TABLE_NAMES:
        core = core_features(kept_applicants(spark, folder, t))
        frames[t] = FeatureFrame.from_columns(KEY, [F.col(KEY)], [(c, F.col(c)) for c in IMPUTED], core)
    fills = fit_median_fills(frames["train"], IMPUTED)
    parts = []
    for t, frame in frames.items():
        parts.append(apply_fills(frame, fills).wide().select(F.lit(t).alias("table"), "*"))
    out = parts[0].unionByName(parts[1])
    return out.select("table", KEY, *[F.col(c).cast("double") for c in IMPUTED if c in fills])


def impute_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded applicant features filled by mean, by median and by mode, side by side.

    The statistics come from finite values of labelled applicants only. A
    feature without any, or in one table only, is left out.
    """
    frames = {t: application_frame(kept_applicants(spark, folder, t)) for t in TABLE_NAMES}
    common = [n for n in frames["train"].names if n in set(frames["test"].names)]
    cells = materialize(frames["train"].keep(common).long("train").unionByName(frames["test"].keep(common).long("test")))
    fills = fit_fills(cells.where(F.col("table") == "train"), "feature", "value")
    # One row per feature.
    known = cells.join(F.broadcast(fills), "feature")
    return known.select("table", KEY, "feature", *[filled("value", missing=m).alias(f"{m}_value") for m in METHODS])


# Reference queries (standard SQL over the input tables).

_APP_NUMERIC = [
    "CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "REGION_POPULATION_RELATIVE",
    "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_REGISTRATION", "DAYS_ID_PUBLISH", "OWN_CAR_AGE", "CNT_FAM_MEMBERS",
    "REGION_RATING_CLIENT", "HOUR_APPR_PROCESS_START", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3",
    "COMMONAREA_MODE", "FLAG_DOCUMENT_3", "AMT_REQ_CREDIT_BUREAU_YEAR",
]

APPLICATION_FILL_STATISTICS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count("{c}") AS non_null,
        CAST(avg(CAST("{c}" AS DOUBLE)) AS DOUBLE) AS mean,
        CAST(median(CAST("{c}" AS DOUBLE)) AS DOUBLE) AS median,
        CAST((SELECT CAST("{c}" AS DOUBLE) FROM application_train WHERE "{c}" IS NOT NULL
                   GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 1) AS DOUBLE) AS mode
        FROM application_train"""
    for c in _APP_NUMERIC
)
