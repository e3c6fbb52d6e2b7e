import re

import pytest

from scorewright.llm.pseudonyms import document_pseudonyms, permute, pseudonymise, pseudonymise_text
from scorewright.llm.storage import table

KEY = b"k" * 32
# Made-up personal data for the test.
VALID = [
    "jo.Doe+x@mail7.example.com", "16.155.205.171", "+1 (722) 555-8977", "722-555-8977", "4111 1111 1111 1111", "5500005555555559",
    "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "078-05-1120", "1984-02-29", "02/28/1984", "28.02.1984", "+44 20 7946 0958",
    "+33 1 23 45 67 89", "+33 6 12 34 56 78", "+33.1.23.45.67.89", "+4930123456",
]
INVALID = ["4111 1111 1111 1112", "300.1.2.3", "127.0.0.1", "1983-02-29", "000-12-3456", "version 1.2.3", "a@b", "12345", "x4111111111111111", "+33 1 23 45", "+3312345678901234"]


@pytest.mark.parametrize("value", VALID)
def test_valid_values_change_within_their_format(value):
    new = pseudonymise_text(f"see {value}, or {value}.", KEY)
    one, two = re.fullmatch(r"see (.+), or (.+)\.", new).groups()
    assert one == two != value
    shape = lambda s: re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", s)))
    assert shape(one) == shape(value)
    # A pseudonym is valid too, so it would be found again.
    assert pseudonymise_text(one, KEY) != one
    assert pseudonymise_text(value, b"other") != one


@pytest.mark.parametrize("value", INVALID)
def test_invalid_values_stay(value):
    assert pseudonymise_text(f"see {value}, ok", KEY) == f"see {value}, ok"


# Made-up card numbers next to security codes, expiry dates and other values.
@pytest.mark.parametrize("text, values", [
    ("4111 1111 1111 1111 123", ["4111 1111 1111 1111"]),
    ("4111111111111111 12/27", ["4111111111111111"]),
    ("12 4111111111111111", ["4111111111111111"]),
    ("12-4111-1111-1111-1111", ["4111-1111-1111-1111"]),
    ("99 98 97 4111 1111 1111 1111 123", ["4111 1111 1111 1111"]),
    ("4111111111111111 12/27/2024", ["4111111111111111", "12/27/2024"]),
    ("12 34 722-555-8977 4111111111111111", ["722-555-8977", "4111111111111111"]),
])
def test_values_next_to_other_numbers_change(text, values):
    new = pseudonymise_text(f"see {text}, ok", KEY)
    want = f"see {text}, ok"
    for v in values:
        want = want.replace(v, pseudonymise_text(v, KEY))
    assert new == want and not [v for v in values if v in new]


@pytest.mark.parametrize("size", [1, 2, 7, 1000, 4097])
def test_network_is_a_permutation(size):
    assert sorted(permute(i, size, KEY, "t") for i in range(size)) == list(range(size))


def test_documents_lose_their_personal_data_and_nothing_else(spark, sf001):
    before = {r.doc_id: r for r in table(spark, sf001, "documents").collect()}
    after = document_pseudonyms(spark, sf001).collect()
    assert len(after) == len(before)
    personal = re.compile(r"[\w.]+@[\w.]+\w|\b\d+\.\d+\.\d+\.\d+\b|\+1 \(\d{3}\) \d{3}-\d{4}|\b4\d{15}\b")
    changed = 0
    for r in after:
        old = before[r.doc_id]
        assert (r.lang, r.source, r.n_chars) == (old.lang, old.source, old.n_chars)
        values = personal.findall(old.text or "")
        assert not [v for v in values if v in r.text]
        if values:
            changed += 1
        rest = re.compile(personal.pattern + r"|\b\d{13,19}\b")
        assert rest.sub("", r.text) == rest.sub("", old.text)
    assert changed > 10


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "a@b.example.com", None), (4, "9" * 100_000 + " " + "a" * 100_000 + "@", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, replaced string")
    got = pseudonymise(docs, "k").collect()
    assert [(r.doc_id, r.replaced) for r in got] == [(a, c) for a, _, c in rows]
    assert got[0].text is None and got[1].text == "" and got[2].text != rows[2][1] and got[3].text == rows[3][1]
    assert pseudonymise(docs.limit(0), "k").count() == 0
