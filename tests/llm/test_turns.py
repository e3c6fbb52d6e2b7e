import hashlib
import itertools
import re

import numpy as np
import pytest

from scorewright.llm import turns as module
from scorewright.llm.storage import table
from scorewright.llm.turns import Conversation, Steps, repair_reports, repaired_turns


def faults(rows):
    out, seen = [], set()
    for role, text in rows:
        body = re.sub(r"[\x20\x09-\x0D]", "", text)
        out.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows):
    """The best repair among all sequences of edits with at most two insertions in one place."""
    found, inserts = faults(rows), [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    options = []
    for (role, text), fault in zip(rows, found):
        edits = [("D", 3, [])]
        if fault not in ("blank", "duplicate"):
            more = fault == "truncated"
            edits += [("K", more, [(role, text)]), *(("R", 2 + more, [(r, text)]) for r in ("user", "assistant"))]
        options.append([("I" * len(i) + e, c + 2 * len(i), [*((r, "") for r in i), *t]) for i in inserts for e, c, t in edits])
    options.append([("I" * len(i), 2 * len(i), [(r, "") for r in i]) for i in inserts])
    best = None
    for chosen in itertools.product(*options):
        cost = sum(c for _, c, _ in chosen)
        if best and cost > best[0]:
            continue
        result = [t for _, _, ts in chosen for t in ts]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in result)):
            option = (cost, "".join(e for e, _, _ in chosen), result)
            best = min(best, option, key=lambda o: o[:2]) if best else option
    return best


def sha(result):
    return hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest()


def report(rows, steps=None):
    c = Conversation(steps or Steps())
    for i, (role, text) in enumerate(rows):
        c.add(i, role, text)
    return c.report()


def test_repairs_equal_a_search_over_all_edits():
    rng, steps = np.random.default_rng(7), Steps()
    # Made-up turns: sound, cut short, blank, and in roles unknown or empty.
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", " ", ""], ["Yes.", "No!", "Well", " \n", "Why? ", "So."]
    for length in (0, 1, 2, 3):
        for _ in range({0: 1, 1: 60, 2: 250, 3: 120}[length]):
            rows = [(str(rng.choice(roles)), str(rng.choice(texts))) for _ in range(length)]
            cost, audit, result = cheapest(rows)
            assert report(rows, steps)[5:] == (cost, audit, sha(result)), rows


def test_long_conversations_spill_and_give_the_same(monkeypatch):
    rng = np.random.default_rng(8)
    rows = [(str(rng.choice(["system", "user", "assistant"])), f"Line {rng.integers(900)}{rng.choice(['.', ''])}") for _ in range(3000)]
    whole = report(rows)
    monkeypatch.setattr(module, "HELD_STEPS", 70)
    monkeypatch.setattr(module, "HELD_DIGESTS", 50)
    assert report(rows) == whole
    kinds = faults(rows)
    assert whole[1:4] == tuple(kinds.count(k) for k in ("blank", "duplicate", "truncated"))


def test_the_number_of_layers_is_bounded():
    rng, steps = np.random.default_rng(9), Steps()
    report([(str(rng.choice(["system", "user", "assistant", "tool"])), str(rng.choice(["", f"{i}.", f"{i}"]))) for i in range(50_000)], steps)
    assert len(steps.back) < 2000


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_tables(spark, request, which):
    rows = table(spark, request.getfixturevalue(which), "conversations")
    reports = repair_reports(rows)
    got = {r.conv_id: r for r in reports.collect()}
    by_id = {}
    for r in rows.collect():
        by_id.setdefault(r.conv_id, []).append((r.turn is not None, r.turn or 0, " " if r.role is None else r.role, " " if r.text is None else r.text))
    assert set(got) == set(by_id)
    back = {}
    for r in repaired_turns(rows, reports).orderBy("turn").collect():
        back.setdefault(r.conv_id, []).append((r.role, r.text))
    for i, turns in by_id.items():
        turns.sort()
        said, r = [t[2:] for t in turns], got[i]
        found, initials, numbers = faults(said), [a[:1] for a, _ in said], {t[1] for t in turns if t[0]}
        assert (r.blank, r.duplicate, r.truncated) == tuple(found.count(k) for k in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert sha(back.get(i, [])) == r.repaired_sha256
        assert re.fullmatch("(s?(ua)+)?", "".join(a[:1] for a, _ in back.get(i, [])))
        assert sum(e != "I" for e in r.audit) == len(said)


def test_odd_rows(spark):
    # Made-up turns: nulls in every column, ties, a very long text, another column called audit.
    rows = [(None, 0, "user", "Hi.", 1), (None, 1, "assistant", "Yes.", 1), (1, None, None, None, 1), (1, 5, "user", "Long " * 100_000, 1), (1, 5, "user", "A.", 1), (0, 2, "user", "Hi.", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int")
    got = {r.conv_id: r for r in repair_reports(turns).collect()}
    assert (got[None].audit, got[None].cost, got[None].gaps) == ("KK", 0, 0)
    assert (got[1].blank, got[1].truncated, got[1].gaps, got[1].illegal) == (1, 1, 0, 2)
    assert (got[0].audit, got[0].cost) == ("KI", 2)
    assert repair_reports(turns.limit(0)).count() == 0
    assert repaired_turns(turns, repair_reports(turns)).where("conv_id IS NULL").count() == 2
