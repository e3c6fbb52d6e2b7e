"""The applicant feature matrix and its exports.

Five child tables are each reduced to one row per applicant (one shuffle
each) and left-joined onto both applicant tables by SK_ID_CURR. Every child
aggregate is hash-partitioned on that key, so the joins reuse the
partitioning and only the applicant side is exchanged. The same child
aggregates feed the labelled and the unlabelled tables within one plan.

Exports impute with exact medians fitted on the labelled (or training) rows
only, drop features without any value, and write a named table plus CSV
files with the key, ``index`` and ``TARGET`` first and the other features
by code point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.names import clean_name, stored_order
from scorewright.functions.scalar import is_infinite
from scorewright.operators.frame import FeatureFrame
from scorewright.operators.impute import apply_fills, fit_median_fills
from scorewright.operators.encode import fit_many, string_columns
from scorewright.operators.join import assert_unique
from scorewright.operators.sample import stratified_split
from scorewright.plans.application import BINARY_COLUMNS, TABLE_NAMES, application_frame, drop_placeholder_gender
from scorewright.plans.bureau import bureau_frame
from scorewright.plans.common import KEY, LABEL
from scorewright.plans.credit_card import card_frame
from scorewright.plans.installments import installment_frame
from scorewright.plans.pos_cash import pos_frame
from scorewright.plans.previous import previous_frame
from scorewright.session import stored
from scorewright.sources.schemas import TABLES
from scorewright.sources.sinks import export
from scorewright.sources.tables import INDEX, head_rows, read_indexed, read_table

DEBUG_ROWS = 10_000
INDEX_AND_LABEL = (INDEX, LABEL)


def read_inputs(spark: SparkSession, folder: str, head: int | None = None) -> dict[str, DataFrame]:
    """The eight tables; with ``head``, each cut to its first rows in stored order.

    Applicant tables carry their stored position as ``index``.
    """
    out = {}
    for name in TABLES:
        if name in TABLE_NAMES.values():
            df = read_indexed(spark, folder, name)
            out[name] = head_rows(df, head) if head else df
        elif head:
            out[name] = head_rows(read_indexed(spark, folder, name), head).drop(INDEX)
        else:
            out[name] = read_table(spark, folder, name)
    return out


CHILD_TABLES = ["bureau", "bureau_balance", "previous_application", "pos_cash_balance", "installments_payments", "credit_card_balance"]


def child_frames(inputs: dict[str, DataFrame], fitted: dict) -> list[FeatureFrame]:
    return [
        bureau_frame(inputs["bureau"], inputs["bureau_balance"], fitted=fitted),
        previous_frame(inputs["previous_application"], fitted=fitted["previous_application"]),
        pos_frame(inputs["pos_cash_balance"], fitted=fitted["pos_cash_balance"]),
        installment_frame(inputs["installments_payments"], fitted=fitted["installments_payments"]),
        card_frame(inputs["credit_card_balance"], fitted=fitted["credit_card_balance"]),
    ]


def _check_names(frame: FeatureFrame, table: str) -> None:
    seen: set[str] = set()
    for n in frame.names:
        if n in seen:
            raise ValueError(f"{table}: two features are named {n!r} after name cleaning")
        seen.add(n)


def feature_frames(
    inputs: dict[str, DataFrame], tables: Sequence[str] = tuple(TABLE_NAMES), materialized: bool = True, labelled_codes: bool = False
) -> dict[str, FeatureFrame]:
    """Wide feature tables of the labelled ('train') and unlabelled ('test') applicants.

    Only the applicant tables asked for are built; if there are several, the
    child tables' features are computed once for all. With ``labelled_codes``
    the labelled table's codes hold for the unlabelled one too, where other
    values get -1; else each table has codes of its own.

    Fails if an applicant table repeats SK_ID_CURR; the child sides are
    grouped by SK_ID_CURR and unique by construction.
    """
    kept = {}
    for t in tables:
        name = TABLE_NAMES[t]
        # The applicant tables are read by several fit jobs; compute their
        # stored positions once.
        kept[t] = stored(drop_placeholder_gender(inputs[name]))
        assert_unique(kept[t], KEY, name)
    items = [(t, kept[t], string_columns(kept[t]), INDEX) for t in tables]
    items += [(c, inputs[c], string_columns(inputs[c]), None) for c in CHILD_TABLES]
    fitted = fit_many(items)
    if labelled_codes:
        fitted["test"] |= {c: fitted["train"][c] for c in BINARY_COLUMNS}
    children = child_frames(inputs, fitted)
    if len(tables) > 1:
        children = [c.with_df(stored(c.df)) for c in children]
    frames = {}
    for t in tables:
        frame = application_frame(kept[t], fitted=fitted[t])
        for child in children:
            frame = frame.left_join(child)
        frame = frame.rename(clean_name)
        _check_names(frame, t)
        if materialized:
            frame = frame.with_df(stored(frame.df))
        frames[t] = frame
    return frames


def _long_both(frames: dict[str, FeatureFrame]) -> DataFrame:
    return frames["train"].long("train").unionByName(frames["test"].long("test"))


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (table, applicant, feature) of the joined feature matrix."""
    return _long_both(feature_frames(read_inputs(spark, folder)))


def debug_feature_matrix(spark: SparkSession, folder: str, rows: int = DEBUG_ROWS) -> DataFrame:
    """The feature matrix built from the first ``rows`` rows of each input table."""
    return _long_both(feature_frames(read_inputs(spark, folder, head=rows)))


def _features(frame: FeatureFrame, skip: Sequence[str] = INDEX_AND_LABEL) -> list[str]:
    return [n for n in frame.names if n not in skip]


def _stored(frame: FeatureFrame, label: bool) -> DataFrame:
    pinned = (INDEX, LABEL) if label else (INDEX,)
    order = stored_order([KEY, *frame.names], KEY, pinned)
    lookup = {n: c for c, n in frame.features}
    return frame.df.select(F.col(KEY), *[F.col(lookup[n]).alias(n) for n in order[1:]])


def impute_full(frame: FeatureFrame) -> tuple[FeatureFrame, dict[str, float], list[str]]:
    """Fill infinities and gaps with medians of the table itself."""
    features = _features(frame)
    fills = fit_median_fills(frame, features)
    filled = apply_fills(frame, fills, untouched=INDEX_AND_LABEL)
    return filled, fills, [f for f in features if f not in fills]


def run_feature_export(
    spark: SparkSession,
    folder: str,
    mode: str = "full",
    debug: bool = False,
    out_dir: str | None = None,
    write: bool = True,
) -> DataFrame:
    """The feature export job: ``full``, ``split`` (70/30) or ``drift`` pair.

    Returns one row per (table, applicant, feature) of what was written. The
    full export also writes features_df_report: rows, columns, and how many
    cells were filled, infinite or dropped.
    Debug runs cut every input to its first rows and add ``_debug`` to every
    written name.
    """
    if mode not in ("full", "split", "drift"):
        raise ValueError(f"unknown export mode {mode!r}")
    suffix = "_debug" if debug else ""
    tables = ("train", "test") if mode == "drift" else ("train",)
    frames = feature_frames(read_inputs(spark, folder, head=DEBUG_ROWS if debug else None), tables)
    train = frames["train"]

    if mode == "full":
        filled, fills, _ = impute_full(train)
        filled = filled.with_df(stored(filled.df))
        if write:
            export(_stored(filled, True), "features_df" + suffix, out_dir)
            size = [("rows", filled.df.count()), ("columns", len(filled.names) + 1)]
            report = spark.createDataFrame(size, "kind string, cells long").union(imputation_counts(train, fills))
            export(report.withColumnRenamed("cells", "n"), "features_df_report" + suffix, out_dir)
        return filled.long("train")

    if mode == "split":
        tr, te = split_parts(train)
        if write:
            export(_stored(tr, True), "train_df" + suffix, out_dir)
            export(_stored(te, True), "test_df" + suffix, out_dir)
        return tr.long("train").unionByName(te.long("test"))

    tr, te = filled_pair(train, frames["test"])
    if write:
        export(_stored(tr, False), "full_train_df" + suffix, out_dir)
        export(_stored(te, False), "full_test_df" + suffix, out_dir)
    return tr.long("train").unionByName(te.long("test"))


def filled_pair(train: FeatureFrame, test: FeatureFrame, label: bool = False) -> tuple[FeatureFrame, FeatureFrame]:
    """The features that both tables have, filled with medians of the labelled one; that keeps TARGET with ``label``."""
    common = [n for n in train.names if n != LABEL and n in set(test.names)]
    fills = fit_median_fills(train.keep(common), common)
    kept = train.keep([LABEL, *common] if label else common)
    return apply_fills(kept, fills, untouched=(LABEL,)), apply_fills(test.keep(common), fills)


def split_parts(train: FeatureFrame) -> tuple[FeatureFrame, FeatureFrame]:
    """Stratified 70/30 split, filled with medians of the training part only.

    Features without a finite training value are dropped from both parts.
    """
    label = train.df.select(KEY, train.column(LABEL).alias(LABEL))
    parts = stratified_split(label, LABEL, KEY).select(KEY, F.col("part").alias("_part"))
    # Joined and written once; after that the parts differ by a filter only.
    rows = stored(train.df.join(parts, KEY))
    tr, te = (train.with_df(rows.where(F.col("_part") == part).drop("_part")) for part in ("train", "test"))
    fills = fit_median_fills(tr, _features(tr))
    tr = apply_fills(tr, fills, untouched=INDEX_AND_LABEL)
    te = apply_fills(te, fills, untouched=INDEX_AND_LABEL)
    return tr.with_df(stored(tr.df)), te.with_df(stored(te.df))


def prepared_split(spark: SparkSession, folder: str, debug: bool = False) -> tuple[FeatureFrame, FeatureFrame]:
    """The filled training and held-out parts that train_test_export writes."""
    frames = feature_frames(read_inputs(spark, folder, head=DEBUG_ROWS if debug else None), ("train",))
    return split_parts(frames["train"])


def full_feature_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Labelled feature matrix filled with its own medians; written as features_df."""
    return run_feature_export(spark, folder, "full", out_dir=out_dir)


def train_test_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """70/30 split filled from the training part; written as train_df and test_df."""
    return run_feature_export(spark, folder, "split", out_dir=out_dir)


def drift_pair_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Labelled (without label) and unlabelled applicants on shared filled features."""
    return run_feature_export(spark, folder, "drift", out_dir=out_dir)


def feature_column_order(spark: SparkSession, folder: str) -> DataFrame:
    """Stored column order of the full export: key, index, TARGET, then by code point."""
    frames = feature_frames(read_inputs(spark, folder), ("train",))
    train = frames["train"]
    filled, _, _ = impute_full(train)
    order = stored_order([KEY, *filled.names], KEY, INDEX_AND_LABEL)
    return spark.createDataFrame([(n, i) for i, n in enumerate(order)], "column_name string, position long")


def remaining_missing(filled: FeatureFrame) -> DataFrame:
    """(kind, cells): how many cells of a filled matrix are still null, NaN or infinite."""
    v = F.col("value")
    cells = F.count_if(v.isNull() | F.isnan(v) | is_infinite(v))
    return filled.long().agg(cells.alias("cells")).select(F.lit("remaining_missing").alias("kind"), "cells")


def imputation_counts(train: FeatureFrame, fills: dict[str, float]) -> DataFrame:
    """(kind, cells): cells filled, infinities replaced and cells of dropped features.

    Counted over the long form of the matrix: one aggregation per kind, never
    an expression per feature.
    """
    features = _features(train)
    kept = train.df.sparkSession.createDataFrame([(n, n in fills) for n in features], "feature string, kept boolean")
    # One row per feature: its size is the schema width.
    tagged = train.keep(features).long().join(F.broadcast(kept), "feature")
    v = F.col("value")
    counts = tagged.agg(
        F.count_if(F.col("kept") & (v.isNull() | F.isnan(v))).alias("missing_filled"),
        F.count_if(F.col("kept") & is_infinite(v)).alias("infinite_replaced"),
        F.count_if(~F.col("kept")).alias("dropped"),
    )
    return counts.unpivot([], ["missing_filled", "infinite_replaced", "dropped"], "kind", "cells")


def imputation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Cells filled, replaced, dropped and still missing after the full export's imputation."""
    train = feature_frames(read_inputs(spark, folder), ("train",))["train"]
    features = _features(train)
    fills = fit_median_fills(train, features)
    return imputation_counts(train, fills).union(remaining_missing(apply_fills(train.keep(features), fills)))
