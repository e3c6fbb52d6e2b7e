"""Wide feature tables whose feature names need not be valid column names.

Feature names come from data (category levels), so two may differ only in
case, hold dots or exceed what a downstream tool accepts. A ``FeatureFrame``
stores each feature under a generated column name and keeps the ordered list
of real names beside it; nothing ever resolves a feature by its real name.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_counter = itertools.count()


def fresh_column() -> str:
    """A column name no other frame uses."""
    return f"_f{next(_counter)}"


def chunked_unpivot(
    df: DataFrame, ids: list[Column], values: list[Column], variable: str, value: str, chunk: int = 90
) -> DataFrame:
    """``unpivot`` in chunks of at most ``chunk`` value columns, unioned.

    Each chunk's Expand stays under Spark's whole-stage codegen field limit
    (100 by default); one Expand over hundreds of columns would compile a
    separate projection per column instead.
    """
    parts = []
    for start in range(0, len(values), chunk):
        parts.append(df.unpivot(ids, values[start:start + chunk], variable, value))
    if not parts:
        raise ValueError("nothing to unpivot")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class FeatureFrame:
    df: DataFrame
    key: str
    features: list[tuple[str, str]] = field(default_factory=list)  # (column, feature name)

    @classmethod
    def from_columns(cls, key: str, keys: Iterable[Column], named: Iterable[tuple[str, Column]], source: DataFrame) -> FeatureFrame:
        """Project ``source`` onto key columns plus named feature expressions."""
        features, cols = [], list(keys)
        for name, expr in named:
            col = fresh_column()
            cols.append(expr.alias(col))
            features.append((col, name))
        return cls(source.select(*cols), key, features)

    @classmethod
    def from_aggregate(cls, df: DataFrame, key: str, named: Iterable[tuple[str, Column]]) -> FeatureFrame:
        """One ``groupBy(key).agg`` of all named aggregate expressions."""
        features, aggs = [], []
        for name, expr in named:
            col = fresh_column()
            aggs.append(expr.alias(col))
            features.append((col, name))
        return cls(df.groupBy(key).agg(*aggs), key, features)

    @property
    def names(self) -> list[str]:
        return [n for _, n in self.features]

    def column(self, name: str) -> Column:
        for col, n in self.features:
            if n == name:
                return F.col(col)
        raise KeyError(name)

    def rename(self, fn: Callable[[str], str]) -> FeatureFrame:
        return FeatureFrame(self.df, self.key, [(c, fn(n)) for c, n in self.features])

    def keep(self, names: Iterable[str]) -> FeatureFrame:
        """Only the listed features, in the listed order."""
        lookup = {n: c for c, n in self.features}
        chosen = [(lookup[n], n) for n in names]
        extra = [c for c in self.df.columns if not c.startswith("_f")]
        return FeatureFrame(self.df.select(*extra, *[c for c, _ in chosen]), self.key, chosen)

    def with_df(self, df: DataFrame) -> FeatureFrame:
        return FeatureFrame(df, self.key, list(self.features))

    def left_join(self, other: FeatureFrame) -> FeatureFrame:
        """Attach ``other``'s features by key; unmatched rows get nulls."""
        right = other.df.select(other.key, *[c for c, _ in other.features])
        if other.key != self.key:
            right = right.withColumnRenamed(other.key, self.key)
        return FeatureFrame(
            self.df.join(right, self.key, "left"), self.key, self.features + other.features
        )

    def wide(self, extra: Iterable[str] = ()) -> DataFrame:
        """The table with real feature names (for export, not for resolution)."""
        cols = [F.col(self.key)] + [F.col(c) for c in extra]
        cols += [F.col(c).alias(n) for c, n in self.features]
        return self.df.select(*cols)

    def long(self, table: str | None = None, extra: Iterable[str] = (), chunk: int = 90) -> DataFrame:
        """One row per (key, feature) with a double ``value``."""
        ids = ([F.lit(table).alias("table")] if table is not None else []) + [F.col(self.key)]
        ids += [F.col(c) for c in extra]
        values = [F.col(c).cast("double").alias(n) for c, n in self.features]
        return chunked_unpivot(self.df, ids, values, "feature", "value", chunk)
