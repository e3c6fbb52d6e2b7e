import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from scorewright.llm.secrets import document_secrets, encoded, find_secrets, train_network
from scorewright.llm.storage import table


def expected(text):
    text, out = text or "", []
    for m in re.finditer(r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text):
        out += [(m.start(), 0, f"assign:{m.start()}:{m.end()}")] * (len(m[2]) >= 8)
    out += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    out += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    kinds = Counter(k for _, k, _ in out)
    spans = ",".join(s for _, _, s in sorted(out))
    return kinds[0], kinds[1], kinds[2], hashlib.sha256(spans.encode()).hexdigest(), spans


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_base_findings_match_patterns(spark, request, which):
    folder = request.getfixturevalue(which)
    want = Counter((r.doc_id, *expected(r.text)[:4]) for r in table(spark, folder, "documents").collect())
    got = document_secrets(spark, folder).collect()
    assert Counter(tuple(r[:5]) for r in got) == want


def test_network_finds_unnamed_secrets_and_spares_others(spark):
    # Made-up credentials and harmless long strings.
    rng = np.random.default_rng(1)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"))
    secret = lambda: "".join(rng.choice(letters, 28))
    dull = lambda i: f"chapter-{i}-section-{i % 7}-overview"
    rows = [(i, f"é the token = {secret()} works") for i in range(300)] + [(300 + i, f"read {dull(i)} first") for i in range(300)]
    rows += [(1000 + i, f"use {secret()} here") for i in range(50)] + [(2000, None), (2001, ""), (2002, "x" * 200_000), (2003, "PASSWORD:'abc' toKen : 12345678"), (2004, "\u017fecret=abcdefgh1")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, findings string")
    got = {r.doc_id: r.findings for r in find_secrets(docs).collect()}
    assert len(got) == len(rows)
    for i, text in rows[:600] + rows[650:]:
        base = [f for f in got[i] if f.kind != "model"]
        assert ",".join(f"{f.kind}:{f.start}:{f.stop}" for f in base) == expected(text)[4]
    unnamed = [got[i] for i, _ in rows[600:650]]
    assert np.mean([[(f.kind, f.start, f.stop) for f in fs] == [("model", 4, 32)] for fs in unnamed]) > 0.8
    assert np.mean([not got[i] for i in range(300, 600)]) > 0.97
    assert find_secrets(docs.limit(0)).count() == 0


def test_threshold_keeps_the_wanted_recall():
    findings = [encoded(f"id {'9f3a' * 5 + str(i)} x", 3, 24) if i % 2 else encoded(f"id {'word-' * 4 + str(i)} x", 3, 24) for i in range(300)]
    truth = np.arange(300) % 2 == 1
    net = train_network(findings, truth)
    assert (net.probabilities([f for f, t in zip(findings, truth) if t]) >= net.threshold).mean() > 0.95


def test_recall_holds_where_harmless_strings_resemble_secrets():
    # Made-up strings: most secrets are drawn like the harmless ids.
    rng = np.random.default_rng(3)
    drawn = lambda letters: "".join(rng.choice(list(letters), 24))
    truth = np.arange(1200) % 4 == 1
    values = [drawn("0123456789abcdef") if not t or rng.random() < 0.7 else drawn("GHJKLMNPQRSTUVWXYZ23456789") for t in truth]
    findings = [encoded(f"id {v} x", 3, 27) for v in values]
    net = train_network(findings, truth)
    assert (net.probabilities([f for f, t in zip(findings, truth) if t]) >= net.threshold).mean() > 0.95


def test_small_tables_have_a_network(spark):
    # Made-up credentials without a telling name, in a table without named ones.
    keys = ["q7RkV2mXz9LpT4wNc8YbJ3hG", "Zt5Wd8sKfP1xQv6MnB0rHj4C", "u3EoA9yGi7NlS2kDb5XwRz8T"]
    rows = [(i, f"use {k} here") for i, k in enumerate(keys)] + [(10, "read chapter-12-section-3-overview first"), (11, "open /home/reports/summer_2024/index now")]
    got = {r.doc_id: [(f.kind, f.start, f.stop) for f in r.findings] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: [("model", 4, 28)], 1: [("model", 4, 28)], 2: [("model", 4, 28)], 10: [], 11: []}


def test_scores_equal_a_direct_convolution_at_any_length():
    from scorewright.llm.secrets import BATCH, CODES, FILTERS, WIDTH, Network

    rng = np.random.default_rng(2)
    net = Network(rng.normal(size=(WIDTH, CODES, FILTERS)), rng.normal(size=FILTERS) - 3, rng.normal(size=FILTERS + 1))
    # Made-up codes: shorter than the kernel, around a window's length, and a very long one.
    findings = [rng.integers(1, CODES, n).astype(np.uint8).tobytes() for n in (1, 4, 5, 6, 511, 512, 513, 1020, 1021, 3000, 40_000)] + [b"ab"] * BATCH

    def direct(finding):
        codes = np.frombuffer(finding, dtype=np.uint8).tolist() + [0] * max(0, WIDTH - len(finding))
        best = np.max([net.bias + sum(net.kernel[k][codes[i + k]] for k in range(WIDTH)) for i in range(len(codes) - WIDTH + 1)], axis=0)
        return np.maximum(best, 0) @ net.output[:-1] + net.output[-1]

    assert np.allclose(net.raw(findings), [direct(f) for f in findings])


def test_a_very_long_candidate_is_judged(spark):
    # Made-up text: a million letters and digits in one word, as in an embedded image.
    docs = spark.createDataFrame([(1, "image " + "aB3x" * 250_000), (2, "plain words")], "doc_id long, text string")
    assert {r.doc_id for r in find_secrets(docs).collect()} == {1, 2}
