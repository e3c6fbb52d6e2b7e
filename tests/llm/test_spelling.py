import re
from collections import Counter

import pytest

from scorewright.llm.spelling import latin_words, near_words, spelling_variants, trie_nodes
from scorewright.llm.storage import table


def near(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def by_hand(texts, min_length=5, min_count=3, times=2):
    counts = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)] += 1
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    out = {}
    for w, n in words.items():
        others = [v for v in words if abs(len(v) - len(w)) < 2 and near(v, w)]
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form = best if best and words[best] >= times * n else None
        out[w] = [form, None, n, len(others), words[form] if form else None]
    for w in out:
        root = w
        while out[root][0]:
            root = out[root][0]
        out[w][1] = root
    return {w: tuple(v) for w, v in out.items()}


def found(df):
    rows = df.collect()
    out = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_variants_equal_a_comparison_of_all_words(spark, request, which):
    docs = table(spark, request.getfixturevalue(which), "documents").orderBy("doc_id").limit(30)
    # Shorter words too, so that there are many neighbours.
    assert found(spelling_variants(docs, 2, 2)) == by_hand([r.text for r in docs.collect()], 2, 2)


def test_chains_repeated_letters_and_odd_rows(spark):
    # Made-up words: a chain of forms, letters in a row, ties, letters outside ASCII.
    counts = {"letter": 40, "leter": 12, "leterr": 5, "lettter": 3, "letteR": 2, "Élanvital": 9, "élanvital": 4, "aaaaa": 8, "aaaa": 9, "aaaaaa": 4, "bbbba": 3, "bbbbb": 3, "rare1word": 1, "÷×÷×÷": 3}
    texts = [" ".join(f"{w}." for w, n in counts.items() for _ in range(n)), None, "", "東letter東", "x" * 200_000]
    docs = spark.createDataFrame([(i if i else None, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    got = found(spelling_variants(docs))
    assert got == by_hand(texts)
    assert got["leterr"][:2] == ("leter", "letter")
    assert spelling_variants(docs.limit(0)).count() == 0


def test_trie_nodes_across_parts_number_prefixes(spark):
    words = sorted({w for i in range(3000) for w in (f"{i:b}", f"{i:o}x")})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = trie_nodes(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(r.word for r in rows) == words
    pairs = {(r.word[:i], n) for r in rows for i, n in enumerate(r.nodes)}
    assert all(len(r.nodes) == len(r.word) + 1 for r in rows)
    assert len(pairs) == len({p for p, _ in pairs}) == len({n for _, n in pairs})


def test_most_frequent_near_word_wins_then_the_first(spark):
    counted = spark.createDataFrame([("hallo", 5), ("hello", 5), ("hullo", 9), ("hell", 9), ("world", 2)], "word string, n long")
    got = {r.word: (r.n_near, r.near, r.near_n) for r in near_words(counted).collect()}
    assert got == {"hallo": (2, "hullo", 9), "hello": (3, "hell", 9), "hullo": (2, "hallo", 5), "hell": (1, "hello", 5)}


def test_latin_words():
    assert latin_words("Ab-cÉİd Āx×y") == [b"ab", "cÉ".encode("latin-1"), b"d", "x×y".encode("latin-1")]
