"""Exact medians of hundreds of columns, from wide rows as they are.

Each pass sums up every column in a few hundred intervals, each with the number of
values in it. Summaries of partitions join into one of the same size. They tell
for certain between which two values the middle ranks lie; the next pass
looks between those only. A thousand million rows take about four passes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorewright.operators.sums import summed

INTERVALS = 256
MAX_PASSES = 64


def summary(first: np.ndarray, last: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Intervals (column, place, [first, last, count]), joined until INTERVALS are left per column.

    Those at -inf and inf stand for values outside the range that is looked at,
    and keep places of their own. So do the least and the greatest value: each pass
    settles the ends of its range, however often they occur.
    """
    order = np.argsort(first, axis=1, kind="stable")
    first, last, count = (np.take_along_axis(a, order, axis=1) for a in (first, last, count))
    finite = np.isfinite(first)
    least = last == np.where(finite, first, np.inf).min(axis=1, keepdims=True)
    greatest = first == np.where(finite, last, -np.inf).max(axis=1, keepdims=True)
    inner = np.where(finite & ~least & ~greatest, count, 0)
    middle = (inner.cumsum(axis=1) - inner / 2) / np.maximum(inner.sum(axis=1, keepdims=True), 1)
    place = 2 + np.minimum((middle * INTERVALS).astype(int), INTERVALS - 1)
    place[greatest], place[least] = INTERVALS + 2, 1
    place[first == -np.inf], place[first == np.inf] = 0, INTERVALS + 3
    cell = (place + np.arange(len(first))[:, None] * (INTERVALS + 4)).ravel()
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    out = np.zeros((len(first) * (INTERVALS + 4), 3))
    out[:, :2] = np.inf
    out[cell[starts]] = np.stack([np.minimum.reduceat(first.ravel(), starts), np.maximum.reduceat(last.ravel(), starts), np.add.reduceat(count.ravel(), starts)], axis=1)
    return out.reshape(len(first), INTERVALS + 4, 3)


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    both = np.concatenate([x.reshape(-1, INTERVALS + 4, 3) for x in (a, b)], axis=1)
    return summary(*np.moveaxis(both, 2, 0)).ravel()


def bounds(found: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values between which each column's value of the given rank (from 0) lies."""
    out = []
    for side in (0, 1):
        order = np.argsort(found[:, :, side], axis=1, kind="stable")
        reached = np.take_along_axis(found[:, :, 2], order, axis=1).cumsum(axis=1) > rank[:, None]
        out.append(np.take_along_axis(np.take_along_axis(found[:, :, side], order, axis=1), reached.argmax(axis=1)[:, None], axis=1)[:, 0])
    return out[0], out[1]


def wide_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Exact median of each column's finite values; columns without any are absent.

    For an even count the median is the mean of the two middle values. ``df`` is
    read several times, so it should be stored or persisted.
    """
    if not columns:
        return {}
    rows = df.selectExpr(*[f"double(`{c}`)" for c in columns])
    partitions = rows.rdd.getNumPartitions()
    low, high = np.full(len(columns), -np.finfo(float).max), np.full(len(columns), np.finfo(float).max)
    for _ in range(MAX_PASSES):

        def measure(batch: pa.RecordBatch) -> np.ndarray:
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            known = np.isfinite(x)
            x = np.where(x < low[:, None], -np.inf, np.where(x > high[:, None], np.inf, x))
            x[~known] = np.inf
            return summary(x, x, known.astype(float)).ravel()

        found = summed(rows, partitions, measure, joined)
        if found is None:
            return {}
        found = found.reshape(len(columns), -1, 3)
        n = found[:, :, 2].sum(axis=1)
        (a, a_last), (b_first, b) = bounds(found, (n - 1) // 2), bounds(found, n // 2)
        if ((a == a_last) & (b_first == b) | (n == 0)).all():
            return {c: float(x / 2 + y / 2 if abs(x) > 1e300 else (x + y) / 2) for c, x, y, k in zip(columns, a, b, n) if k}
        low, high = np.where(n > 0, a, 0), np.where(n > 0, b, 0)
    raise RuntimeError("the medians' ranges did not close")
