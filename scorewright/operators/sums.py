"""Sums of numpy arrays over all rows of a table."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Partial sums that the driver adds up itself; more are added up by tasks first.
SUMS_AT_ONCE = 8


def summed(
    rows: DataFrame, partitions: int, measure: Callable[[pa.RecordBatch], np.ndarray], add: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add
) -> np.ndarray | None:
    """The sum of ``measure`` over all batches of ``rows``, which have so many partitions; None without rows.

    ``add`` may join two flat arrays in another way, in any order.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = measure(batch)
                total = found if total is None else add(total, found)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"sums": pa.array([np.ascontiguousarray(total, dtype=float).tobytes()], pa.binary())})

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for raw in batch.column(0):
                found = np.frombuffer(raw.as_py())
                total = found if total is None else add(total, found)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"sums": pa.array([np.ascontiguousarray(total, dtype=float).tobytes()], pa.binary())})

    sums = rows.mapInArrow(partial, "sums binary")
    while partitions > SUMS_AT_ONCE:
        partitions = math.ceil(math.sqrt(partitions))
        sums = sums.repartition(partitions).mapInArrow(joined, "sums binary")
    found = [np.frombuffer(r[0]) for r in sums.collect()]
    return reduce(add, found) if found else None
