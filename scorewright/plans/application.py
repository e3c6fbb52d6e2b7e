"""Applicant tables: row position, codes, indicators, cleaned days and ratios.

Each applicant table is encoded on its own (its own codes and levels), with
two small fit jobs per table: first-appearance codes of the two-valued
columns and the one-hot vocabulary of the other string columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from scorewright.functions import sqltext as sq
from scorewright.functions.names import clean_name_column
from scorewright.functions.scalar import NO_DATE, not_equal_keep_null, ratio, sentinel_to_null
from scorewright.operators.encode import (
    codes_of,
    factorize,
    fit_many,
    levels_of,
    fit_first_appearance,
    fit_levels,
    level_counts,
    one_hot,
    string_columns,
)
from scorewright.operators.frame import FeatureFrame
from scorewright.plans.common import KEY, load
from scorewright.sources.tables import INDEX, read_indexed

# Columns coded 0, 1, ... by first appearance instead of one-hot encoded.
BINARY_COLUMNS = ["CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY"]
# Gender placeholder; applicants carrying it are dropped.
GENDER_PLACEHOLDER = "XNA"

RATIOS = {
    "DAYS_EMPLOYED_PERC": ("DAYS_EMPLOYED", "DAYS_BIRTH"),
    "INCOME_CREDIT_PERC": ("AMT_INCOME_TOTAL", "AMT_CREDIT"),
    "INCOME_PER_PERSON": ("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS"),
    "ANNUITY_INCOME_PERC": ("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
    "PAYMENT_RATE": ("AMT_ANNUITY", "AMT_CREDIT"),
}

TABLE_NAMES = {"train": "application_train", "test": "application_test"}


def drop_placeholder_gender(app: DataFrame) -> DataFrame:
    """Drop applicants whose gender is exactly the placeholder; keep nulls."""
    return app.where(not_equal_keep_null("CODE_GENDER", GENDER_PLACEHOLDER))


def kept_applicants(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Applicants of ``table`` ('train' or 'test') in stored order with ``index``."""
    return drop_placeholder_gender(read_indexed(spark, folder, TABLE_NAMES[table]))


def core_columns(kept: DataFrame, codes: dict[str, dict[str, int]]) -> dict[str, object]:
    """Codes, cleaned employment days and the five ratios, as expressions."""
    cols = {c: factorize(c, codes[c]) for c in BINARY_COLUMNS}
    cols["DAYS_EMPLOYED"] = sentinel_to_null("DAYS_EMPLOYED", NO_DATE)
    days = cols["DAYS_EMPLOYED"]
    for name, (num, den) in RATIOS.items():
        cols[name] = ratio(days if num == "DAYS_EMPLOYED" else num, den)
    return cols


def core_features(kept: DataFrame) -> DataFrame:
    """application core features of already filtered, indexed applicants."""
    codes = fit_first_appearance(kept, BINARY_COLUMNS, INDEX)
    cols = core_columns(kept, codes)
    return kept.select(KEY, INDEX, *[c.alias(n) for n, c in cols.items()])


def application_frame(kept: DataFrame, with_nan: bool = False, fitted: dict | None = None) -> FeatureFrame:
    """Every applicant column as a numeric feature, keyed by SK_ID_CURR.

    Features, in order: ``index``, the original numeric columns (``TARGET``
    included) with cleaned ``DAYS_EMPLOYED``, the three codes, one indicator
    per category level (uncleaned ``{column}_{level}``) and the five ratios.
    """
    categorical = string_columns(kept, exclude=BINARY_COLUMNS)
    if fitted is None:
        fitted = fit_many([("app", kept, [*BINARY_COLUMNS, *categorical], INDEX)])["app"]
    codes = codes_of({c: fitted[c] for c in BINARY_COLUMNS})
    core = core_columns(kept, codes)
    named: list[tuple[str, object]] = [(INDEX, F.col(INDEX))]
    for f in kept.schema.fields:
        if isinstance(f.dataType, NumericType) and f.name not in (KEY, INDEX):
            named.append((f.name, core.get(f.name, F.col(f.name))))
    named += [(c, core[c]) for c in BINARY_COLUMNS]
    named += one_hot(levels_of({c: fitted[c] for c in categorical}), with_nan=with_nan)
    named += [(n, core[n]) for n in RATIOS]
    return FeatureFrame.from_columns(KEY, [F.col(KEY)], named, kept)


def application_core_features(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled applicants: index, codes, cleaned employment days and five ratios."""
    return core_features(kept_applicants(spark, folder, "train"))


def xna_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants of both tables kept after the placeholder-gender filter."""
    parts = [
        drop_placeholder_gender(load(spark, folder, name)).select(F.lit(t).alias("table"), KEY, "CODE_GENDER")
        for t, name in TABLE_NAMES.items()
    ]
    return parts[0].unionByName(parts[1])


def applicant_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each applicant's 0-based stored position within its own table."""
    parts = [
        read_indexed(spark, folder, name).select(F.lit(t).alias("table"), KEY, INDEX)
        for t, name in TABLE_NAMES.items()
    ]
    return parts[0].unionByName(parts[1])


def vocabulary(kept: DataFrame) -> DataFrame:
    """Indicator columns of the one-hot encoding with raw and cleaned names."""
    categorical = string_columns(kept, exclude=BINARY_COLUMNS)
    levels = level_counts(kept, categorical).select(F.col("column").alias("source_column"), "level")
    named = levels.withColumn("raw_name", F.concat(F.col("source_column"), F.lit("_"), F.col("level")))
    named = named.withColumn("clean_name", clean_name_column(F.col("raw_name")))
    same = Window.partitionBy(F.lower(F.col("clean_name")))
    return named.withColumn("collides", F.count(F.lit(1)).over(same) > 1)


def one_hot_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The one-hot indicator names of the labelled applicant categories."""
    return vocabulary(drop_placeholder_gender(load(spark, folder, "application_train")))


def common_one_hot_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Category levels present in both applicant tables, with row counts."""
    counts = {}
    for t, name in TABLE_NAMES.items():
        kept = drop_placeholder_gender(load(spark, folder, name))
        counts[t] = level_counts(kept, string_columns(kept, exclude=BINARY_COLUMNS)).withColumnRenamed(
            "rows", f"{t}_rows"
        )
    return (
        counts["train"]
        .join(counts["test"], ["column", "level"])
        .select(F.col("column").alias("source_column"), "level", "train_rows", "test_rows")
    )


def application_features(spark: SparkSession, folder: str) -> DataFrame:
    """Both applicant tables encoded as numeric features, each on its own."""
    parts = [application_frame(kept_applicants(spark, folder, t)).long(t) for t in TABLE_NAMES]
    return parts[0].unionByName(parts[1])


# Reference queries (standard SQL over the input tables). Queries whose
# output depends on stored row order have none; tests read that order
# directly from the files.

_CATEGORICAL = [
    "NAME_CONTRACT_TYPE", "NAME_TYPE_SUITE", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS",
    "NAME_HOUSING_TYPE", "OCCUPATION_TYPE", "WEEKDAY_APPR_PROCESS_START", "ORGANIZATION_TYPE",
]
_KEPT = "CODE_GENDER IS DISTINCT FROM 'XNA'"

XNA_FILTER_SQL = f"""
SELECT 'train' AS "table", SK_ID_CURR, CODE_GENDER FROM application_train WHERE {_KEPT}
UNION ALL
SELECT 'test' AS "table", SK_ID_CURR, CODE_GENDER FROM application_test WHERE {_KEPT}
"""


def _clean_sql(expr: str) -> str:
    for old, new in [(",", "_"), (":", "_"), ("-", "_"), ("/", "_"), ("(", ""), (")", ""), ("+", ""),
                     ('"', ""), (" ", "_"), ("__", "_")]:
        expr = f"replace({expr}, {sq.lit(old)}, {sq.lit(new)})"
    return expr


def _levels_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {sq.lit(c)} AS source_column, {c} AS level, count(*) AS n FROM {table} "
        f"WHERE {_KEPT} AND {c} IS NOT NULL GROUP BY {c}"
        for c in _CATEGORICAL
    )


ONE_HOT_VOCABULARY_SQL = f"""
WITH lv AS ({_levels_sql("application_train")}),
named AS (
  SELECT source_column, level, source_column || '_' || level AS raw_name,
         {_clean_sql("source_column || '_' || level")} AS clean_name
  FROM lv
)
SELECT source_column, level, raw_name, clean_name,
       count(*) OVER (PARTITION BY lower(clean_name)) > 1 AS collides
FROM named
"""

COMMON_ONE_HOT_LEVELS_SQL = f"""
WITH tr AS ({_levels_sql("application_train")}), te AS ({_levels_sql("application_test")})
SELECT tr.source_column, tr.level, CAST(tr.n AS BIGINT) AS train_rows, CAST(te.n AS BIGINT) AS test_rows
FROM tr JOIN te ON tr.source_column = te.source_column AND tr.level = te.level
"""


def applicant_table_export(spark: SparkSession, folder: str, name: str = "applicants") -> DataFrame:
    """Store the labelled applicants as a named table (replacing it) and read it back."""
    from scorewright.sources.sinks import read_saved, save_table

    save_table(load(spark, folder, "application_train"), name, key=KEY)
    return read_saved(spark, name).select(KEY, "TARGET", "CODE_GENDER")


APPLICANT_TABLE_EXPORT_SQL = "SELECT SK_ID_CURR, TARGET, CODE_GENDER FROM application_train"
