"""Session construction and lineage control."""

from __future__ import annotations

import contextlib
import os
import uuid
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "scorewright",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    On a cluster leave ``master`` unset and let ``spark-submit`` decide; size
    ``shuffle_partitions`` to the data (a few hundred MB per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage for the jobs that reuse it.

    With a checkpoint folder configured (``spark.checkpoint.dir``, which must
    be shared storage on a cluster) the rows are written there, so a lost
    executor never forces a recomputation from the raw tables. Without one the
    rows are persisted in memory and on disk; Spark recomputes lost blocks
    from lineage.
    """
    if checkpoint_dir(df.sparkSession):
        # Writing checkpoint files recomputes the plan unless it is cached;
        # cache it for the duration of the write only.
        df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return df.checkpoint(eager=True)
        finally:
            df.unpersist()
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder for intermediate files, in the session's checkpoint folder or else beside its tables."""
    base = checkpoint_dir(spark) or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "scratch")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame) -> DataFrame:
    """Compute a wide table once, write it to a new scratch folder and read it from there.

    Later jobs read the columns they need only, and small partitions are put
    together on the way. ``materialize`` keeps partitions and whole rows as they are.
    """
    path = scratch_dir(df.sparkSession, "wide")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def case_sensitive(spark: SparkSession) -> Iterator[None]:
    """Resolve column names case-sensitively inside the block.

    Category levels such as ``Married`` and ``married`` give indicator columns
    whose names differ only in case; writing them side by side needs this.
    """
    key = "spark.sql.caseSensitive"
    previous = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, previous)
