import math

import numpy as np
import pytest

from scorewright.llm.similar_vectors import nearest, nearest_embeddings
from scorewright.llm.storage import table

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, k=20):
    known = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            x = [math.floor(64 * float(c)) for c in v]
            known[i] = min(known.get(i, x), x)
    out = []
    for q in known:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(known[q], x)), i) for i, x in known.items() if i != q)
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_results_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [(r.vec_id, r.embedding) for r in table(spark, folder, "embeddings").collect()]
    assert sorted(map(tuple, nearest_embeddings(spark, folder).collect())) == brute_force(rows)


def test_ties_repeats_and_odd_vectors(spark):
    rnd = np.random.default_rng(2)
    common = rnd.normal(size=16).tolist()
    rows = [(i, common if i % 3 else rnd.normal(size=16).tolist(), "clash") for i in range(3000)]
    rows += [(5000, None, ""), (5020, [], ""), (5040, [1.0, None], ""), (5060, [float("nan")], ""), (5080, [float("inf")], ""), (5100, [0.0] * 16, ""), (20, common, ""), (None, common, ""), (5120, [1e5, -1e5], "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    # Vectors come back as 32-bit floats.
    stored = [(r.vec_id, r.embedding) for r in docs.collect()]
    assert sorted(map(tuple, nearest(docs).collect())) == brute_force(stored)
    assert nearest(docs.limit(0)).count() == 0
    assert nearest(docs.where("vec_id = 40")).count() == 0
