import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scorewright.llm.host_quality import document_quality, judge_documents
from scorewright.llm.storage import table

SCHEMA = "doc_id long, text string, source string, n_words string"


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_counts_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    texts = Counter((r.doc_id, expected(r.text)) for r in table(spark, folder, "documents").collect())
    got = document_quality(spark, folder).collect()
    assert Counter((r.doc_id, tuple(r[1:7])) for r in got) == texts
    assert not any(r.kept and r.base_failed for r in got)


def test_odd_texts_and_clashing_columns(spark):
    # Made-up texts: nulls, blanks, overlapping repeats, line ends, accents, and a very long text.
    texts = [None, "", " \n\t", "a b c d e a b c d e", "x x x x x x x", "a\n\na\na ", "é#ü | <b> z\n", "w " * 40_000, " ".join(map(str, range(20_000)))]
    rows = [(i, t, None if i % 2 else "h", "clash") for i, t in enumerate(texts)] * 2
    got = judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, *r[1:7]) for r in got) == sorted((i, *expected(t)) for i, t, _, _ in rows)
    assert judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bad_host_is_rejected_and_small_host_is_shrunk(spark):
    good = " ".join(f"w{i}" for i in range(40))
    rows = [(i, good, f"good{i % 20}", "") for i in range(1000)]
    rows += [(2000 + i, "too short" if i % 10 else good, "bad", "") for i in range(200)]
    rows += [(3000, "too short", "tiny", ""), (3001, good, "tiny", "")]
    got = judge_documents(spark.createDataFrame(rows, SCHEMA))
    kept = {r.host: r.kept for r in got.where("NOT base_failed").groupBy("host").agg(F.min("kept").alias("kept")).collect()}
    assert not kept.pop("bad") and all(kept.values())
