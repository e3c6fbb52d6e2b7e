"""Key joins: enrichment with validation, key lookup and complement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A side of a one-to-one join repeats a key."""


def assert_unique(df: DataFrame, key: str, what: str = "table") -> None:
    """Fail if ``key`` repeats; one aggregation over the key column only."""
    dup = df.select(key).groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{what}: {key}={dup[0][key]} occurs {dup[0]['count']} times")


def validated_left_join(left: DataFrame, right: DataFrame, key: str, check_left: bool = True, check_right: bool = True) -> DataFrame:
    """Left join that fails if either side repeats the key.

    Skip the check on a side that was just grouped by the key: it is unique
    by construction.
    """
    if check_left:
        assert_unique(left, key, "left side")
    if check_right:
        assert_unique(right, key, "right side")
    return left.join(right, key, "left")


def key_lookup(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs in ``keys`` (semi join: never multiplies rows)."""
    return df.join(keys.select(key), key, "left_semi")


def key_complement(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose key never occurs in ``keys`` (anti join)."""
    return df.join(keys.select(key), key, "left_anti")
