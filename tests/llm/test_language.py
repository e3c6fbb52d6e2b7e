import tracemalloc

import numpy as np
import pytest

from scorewright.llm.language import document_languages, drop_unknown_languages, learn_pieces
from scorewright.llm.storage import table

SCHEMA = "doc_id long, text string, lang string, lang_pred string"


def test_forward_pass_sums_all_segmentations():
    model = learn_pieces(["▁a", "▁", "a", "b", "ab", "ba", "aba"], ["x", "y"], ["ab", "aba", "bab"], np.array([[5.0, 1], [2, 2], [0, 7]]))
    pieces = sorted({"▁a", "▁", "a", "b", "ab", "ba", "aba"})

    def total(text, lang):
        if not text:
            return 1.0
        return sum(model.probabilities[k, lang] * total(text[len(p) :], lang) for k, p in enumerate(pieces) if text.startswith(p))

    for word in ["a", "abab", "babaab"]:
        assert np.exp(model.log_probabilities([word]))[0] == pytest.approx([total("▁" + word, 0), total("▁" + word, 1)])
    assert np.isfinite(model.log_probabilities(["q" * 500])).all()


def test_held_out_documents_are_recognised(spark, sf001):
    truth = {r.doc_id: r.lang for r in table(spark, sf001, "documents").collect()}
    rows = [r for r in document_languages(spark, sf001).collect() if r.held_out and r.lang_pred != "und"]
    assert len(rows) > 150
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark, odd):
    assert document_languages(spark, odd).count() == table(spark, odd, "documents").count()
    # Made-up texts in two made-up languages.
    rows = [(i, "kala mala " * 30 if i % 2 else "zorx brix " * 30, "a" if i % 2 else "b", "clash") for i in range(40)]
    rows += [(100, None, "a", ""), (101, "", "a", ""), (102, "12 34 %", "b", ""), (103, "kala", None, ""), (None, "kala mala", "a", ""), (105, "kala" * 40_000, "a", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = drop_unknown_languages(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(40), 103, None, 105}
    assert drop_unknown_languages(docs.limit(0)).count() == 0


def test_long_words_are_learned_whole():
    word = "x" * 30 + "y" * 30
    model = learn_pieces(["▁", "x", "y"], ["a", "b"], [word, "x"], np.array([[9.0, 0], [0, 9]]))
    y = sorted(["▁", "x", "y"]).index("y")
    assert model.probabilities[y, 0] > 20 * model.probabilities[y, 1]


def test_judging_many_words_takes_little_memory():
    model = learn_pieces(["▁", "x", "y"], ["a", "b"], ["xy", "x"], np.array([[9.0, 0], [0, 9]]))
    words = [f"{'xy' * 12}{i}" for i in range(20_000)]
    tracemalloc.start()
    model.log_probabilities(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 15_000_000
