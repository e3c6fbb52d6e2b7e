"""Instalment features kept current as payment files arrive.

A Structured Streaming file source reads each new file once; every
micro-batch is reduced to per-applicant partial sums, merged into the
stored state, and the applicants it touched are upserted into the feature
table. Outputs are versioned by batch id: a batch replayed after a stop
reads the state committed before it and overwrites its own version, so no
file is lost or counted twice.

Kept features: INSTAL_COUNT, INSTAL_DPD_SUM, INSTAL_AMT_PAYMENT_SUM,
INSTAL_PAYMENT_PERC_MEAN and INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE. Distinct
versions are kept as (applicant, version) pairs, so the distinct count
stays exact.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.scalar import nan_to_null
from scorewright.plans.installments import payment_gaps
from scorewright.sources.schemas import INSTALLMENTS_PAYMENTS

KEY = "SK_ID_CURR"
VERSION = "NUM_INSTALMENT_VERSION"


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Committed batch versions under ``path`` (those with a success marker)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _latest_before(spark: SparkSession, path: str, batch_id: int) -> str | None:
    earlier = [v for v in _versions(spark, path) if v < batch_id]
    return os.path.join(path, f"batch={earlier[-1]}") if earlier else None


def features_from_state(sums: DataFrame, versions: DataFrame) -> DataFrame:
    nunique = versions.groupBy(KEY).agg(F.count(VERSION).alias("INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE"))
    return sums.join(nunique, KEY, "left").select(
        KEY,
        "INSTAL_COUNT",
        "INSTAL_DPD_SUM",
        "INSTAL_AMT_PAYMENT_SUM",
        nan_to_null(F.when(F.col("_perc_n") > 0, F.col("_perc_sum") / F.col("_perc_n"))).alias("INSTAL_PAYMENT_PERC_MEAN"),
        F.coalesce("INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE", F.lit(0)).cast("long").alias("INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE"),
    )


def merge_batch(spark: SparkSession, state_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch into the stored state and upsert changed applicants."""
    rows = payment_gaps(batch).where(F.col(KEY).isNotNull())
    part = rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("INSTAL_COUNT"),
        F.coalesce(F.sum("DPD"), F.lit(0)).cast("long").alias("INSTAL_DPD_SUM"),
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("INSTAL_AMT_PAYMENT_SUM"),
        F.coalesce(F.sum("PAYMENT_PERC"), F.lit(0.0)).alias("_perc_sum"),
        F.count("PAYMENT_PERC").alias("_perc_n"),
    )
    pairs = rows.where(F.col(VERSION).isNotNull()).select(KEY, VERSION).distinct()
    sums_dir, pairs_dir, feats_dir = (os.path.join(state_dir, n) for n in ("sums", "versions", "features"))
    prev_sums = _latest_before(spark, sums_dir, batch_id)
    prev_pairs = _latest_before(spark, pairs_dir, batch_id)
    prev_feats = _latest_before(spark, feats_dir, batch_id)
    if prev_sums:
        part = part.unionByName(spark.read.parquet(prev_sums))
    sums = part.groupBy(KEY).agg(*[F.sum(c).alias(c) for c in part.columns if c != KEY])
    if prev_pairs:
        pairs = pairs.unionByName(spark.read.parquet(prev_pairs)).distinct()
    sums.write.mode("overwrite").parquet(os.path.join(sums_dir, f"batch={batch_id}"))
    pairs.write.mode("overwrite").parquet(os.path.join(pairs_dir, f"batch={batch_id}"))
    sums = spark.read.parquet(os.path.join(sums_dir, f"batch={batch_id}"))
    pairs = spark.read.parquet(os.path.join(pairs_dir, f"batch={batch_id}"))
    changed = batch.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    fresh = features_from_state(sums.join(changed, KEY, "left_semi"), pairs.join(changed, KEY, "left_semi"))
    if prev_feats:
        fresh = spark.read.parquet(prev_feats).join(changed, KEY, "left_anti").unionByName(fresh)
    fresh.write.mode("overwrite").parquet(os.path.join(feats_dir, f"batch={batch_id}"))


def run_installment_stream(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Process every file not yet seen under ``source_dir``; return the feature table.

    ``state_dir`` must be shared storage; it holds the stream checkpoint,
    the merged state and the versioned feature table.
    """
    stream = (
        spark.readStream.schema(INSTALLMENTS_PAYMENTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: merge_batch(spark, state_dir, df, batch_id))
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_features(spark, state_dir)


def current_features(spark: SparkSession, state_dir: str) -> DataFrame:
    feats_dir = os.path.join(state_dir, "features")
    versions = _versions(spark, feats_dir)
    if not versions:
        return spark.createDataFrame(
            [], "SK_ID_CURR long, INSTAL_COUNT long, INSTAL_DPD_SUM long, INSTAL_AMT_PAYMENT_SUM double, "
            "INSTAL_PAYMENT_PERC_MEAN double, INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE long"
        )
    return spark.read.parquet(os.path.join(feats_dir, f"batch={versions[-1]}"))
