import random
import re

import numpy as np
import pytest

from scorewright.llm.components import components
from scorewright.llm.near_duplicates import document_near_duplicates, drop_near_duplicates, near_duplicates, sketches
from scorewright.llm.storage import table
from scorewright.llm.words import mix

SCHEMA = "doc_id long, text string, component_id string"


def brute_force(rows, width, percent):
    """Smallest reachable doc_id of each row, comparing all pairs of texts."""
    sets = []
    for _, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()})
    postings = {}
    for i, s in enumerate(sets):
        for x in s:
            postings.setdefault(x, []).append(i)
    label = [i for i, _ in rows]
    links = []
    for i, s in enumerate(sets):
        common = {}
        for x in s:
            for j in postings[x]:
                common[j] = common.get(j, 0) + 1
        links += [(i, j) for j, n in common.items() if j > i and 100 * n >= percent * (len(s) + len(sets[j]) - n)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(label[i], label[j])
            changed |= label[i] != low or label[j] != low
            label[i] = label[j] = low
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, label))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_groups_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [(r.doc_id, r.text) for r in table(spark, folder, "documents").collect()]
    got = document_near_duplicates(spark, folder).collect()
    assert sorted(tuple(r[:3]) for r in got) == brute_force(rows, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


@pytest.mark.parametrize("block", [16, 512])
def test_large_group_is_split_without_losing_links(spark, monkeypatch, block):
    monkeypatch.setattr("scorewright.llm.near_duplicates.BLOCK", block)
    rnd = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(1300):
        copy = list(base)
        for _ in range(rnd.choice([0, 1, 2, 5, 9])):
            copy[rnd.randrange(120)] = f"x{rnd.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "One"), (2004, "one"), (2005, "one two"), (2006, "long " * 30_000)]
    got = near_duplicates(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(7), 3, 85).collect()
    assert sorted(tuple(r[:3]) for r in got) == brute_force(rows, 3, 85)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(3, text, "a"), (3, text, "a"), (1, text + " end", "b"), (None, text, "c"), (None, None, "c"), (7, None, "d")], SCHEMA)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(1, text + " end"), (0, text), (0, ""), (7, "")])
    assert drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_unique_text_stays_beside_a_near_copy_of_the_same_id(spark):
    text, other = " ".join(f"w{i}" for i in range(50)), " ".join(f"v{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text, "a"), (2, text + " end", "b"), (2, other, "c")], SCHEMA)
    assert sorted((r.doc_id, r.text) for r in drop_near_duplicates(docs).collect()) == [(1, text), (2, other)]


def test_sketch_estimates_similarity():
    a, b = mix(np.arange(0, 900, dtype=np.uint64)), mix(np.arange(100, 1000, dtype=np.uint64))
    s = sketches([a, b, a[:1]], 128)
    assert abs((s[0] == s[1]).mean() - 0.8) < 0.12
    assert (s != np.uint64(0xFFFFFFFFFFFFFFFF)).all()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_filter_keeps_wanted_rows_and_few_others(spark):
    from scorewright.llm.near_duplicates import _likely

    docs = spark.range(20_000).selectExpr("id - 5 as doc_id", "'x' as text")
    kept = {r.doc_id for r in _likely(docs, docs.where("doc_id % 7 = 0")).collect()}
    wanted = {i for i in range(-5, 19_995) if i % 7 == 0}
    assert wanted <= kept and len(kept - wanted) < 50
