from collections import defaultdict

import pytest

from scorewright.llm.mixture import mix_documents, source_mixture
from scorewright.llm.storage import table


def filled(sizes, budget=1.5, most=2.0):
    """Targets by repeated sharing: fill sources at their limit, share the rest again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, free, target = budget * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if most * sizes[s] <= level * weight[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        left, free = left - sum(target[s] for s in full), free - full
    return target


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_targets_are_met(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = source_mixture(spark, folder).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, source_mixture(spark, folder).collect()))
    assert len(rows) == table(spark, folder, "documents").count()
    size, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        size[r.source] += r["size"]
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r["size"])
        assert 0 <= r.taken <= 2 * r["size"]
    want = filled(size)
    for r in rows:
        assert r.source_size == size[r.source] and r.target == pytest.approx(want[r.source])
    for s in size:
        assert abs(taken[s] - want[s]) <= longest[s] + 1e-6


def test_rows_are_repeated_as_planned(spark):
    schema = "doc_id long, text string, source string, size string"
    rows = [(i, "a b c " * (i % 7), "big" if i % 3 else None, "clash") for i in range(300)] + [(900, None, "empty", ""), (900, None, "empty", "")]
    docs = spark.createDataFrame(rows, schema)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    total = sum(len((r.text or "").split()) for r in mixed.collect())
    assert total == pytest.approx(1.5 * sum(len((t or "").split()) for _, t, _, _ in rows), rel=0.05)
    assert mix_documents(spark.createDataFrame([], schema)).count() == 0
