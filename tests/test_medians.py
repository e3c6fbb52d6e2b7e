import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewright.operators import medians
from scorewright.operators.medians import wide_medians


@pytest.fixture(scope="module")
def columns():
    rng = np.random.default_rng(3)
    odd = [None, math.inf, -math.inf, math.nan]
    return {
        "even": rng.normal(size=3000).tolist(),
        "wide": np.exp(rng.normal(size=3000) * 100).tolist(),
        "ties": rng.integers(0, 3, 3000).astype(float).tolist(),
        "sorted": [float(i) for i in range(3000)],
        "two": [0.0] * 1500 + [1.0] * 1500,
        "nearly_half": [0.0] * 1499 + [1.0] * 1501,
        "just_over_half": [0.0] * 1501 + [1.0] * 1499,
        "rare_between": [0.0] * 1499 + [0.5] * 3 + [1.0] * 1498,
        "gaps": [odd[i % 4] if i % 3 else -float(i) for i in range(3000)],
        "empty": [odd[i % 4] for i in range(3000)],
        "one": [5.0] + [None] * 2999,
    }


def finite(values):
    return sorted(v for v in values if v is not None and math.isfinite(v))


def test_equal_to_sorting_all_values(spark, columns):
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns)).repartition(3).cache()
    assert wide_medians(df, list(columns)) == {c: statistics.median(finite(v)) for c, v in columns.items() if finite(v)}


def test_joined_summaries_lose_no_value_and_hold_each_rank(monkeypatch, columns):
    monkeypatch.setattr(medians, "INTERVALS", 4)
    x = np.array([[math.inf if v is None or not math.isfinite(v) else v for v in values] for values in columns.values()])
    parts = [medians.summary(p, p, np.isfinite(p).astype(float)).ravel() for p in np.array_split(x, 20, axis=1)]
    found = parts[0]
    for part in parts[1:]:
        found = medians.joined(found, part)
    found = found.reshape(len(x), -1, 3)
    for j, values in enumerate(map(finite, columns.values())):
        assert found[j, :, 2].sum() == len(values)
        for rank in range(0, len(values), 97):
            low, high = medians.bounds(found, np.full(len(x), rank))
            assert low[j] <= values[rank] <= high[j]


def test_no_rows_or_columns(spark):
    assert wide_medians(spark.range(0).select(F.col("id").alias("a")), ["a"]) == {}
    assert wide_medians(spark.range(3), []) == {}
