import re
from collections import Counter

import pytest

from scorewright.llm.storage import table
from scorewright.llm.url_filter import RULES, Rule, Segmenter, judge_addresses, page_texts, page_verdicts


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def ruled(host, path, rules=RULES):
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return (best.name, best.verdict) if best else (None, None)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_parts_and_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    want = Counter()
    for r in table(spark, folder, "pages").collect():
        host, path = parts(r.url)
        want[(r.page_id, host, path, ruled(host, path)[0])] += 1
    got = page_verdicts(spark, folder).collect()
    assert Counter(tuple(r[:4]) for r in got) == want
    assert all(r.verdict == (ruled(r.host, r.path)[1] or r.verdict) and r.verdict in ("allow", "block") for r in got)


def test_segmenter_finds_words():
    s = Segmenter({"cheap": 50, "casino": 40, "win": 60, "in": 500, "a": 900})
    assert s.split("cheapcasinowin") == ("cheap", "casino", "win")
    assert s.tokens("www.zzyx9.org", "/A-win/77") == ["host:www", "host:zzyx", "host:0", "host:org", "path:a", "path:win", "path:0"]


def test_unlisted_names_follow_their_words(spark):
    # Made-up addresses: listed hosts teach, the last rows are judged by their words.
    rules = [Rule("bad", "/", "block"), Rule("good", "/", "allow")]
    rows = [(i, f"http://casino{w}.bad/x", "clash") for i, w in enumerate(["win", "bonus", "jackpot", "king"] * 5)]
    rows += [(100 + i, f"http://news{w}.good/x", "clash") for i, w in enumerate(["paper", "daily", "world", "letter"] * 5)]
    rows += [(200, "http://casinopaper.org/x", ""), (201, "http://newsking.org/x", ""), (202, None, ""), (203, "no address", ""), (204, "x://" + "a" * 50_000, ""), (205, "s://H\n/p#?", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    names = spark.createDataFrame([("casino news win bonus jackpot king paper daily world letter",)] * 5 + [(None,)], "text string")
    got = {r.page_id: r for r in judge_addresses(pages, names, rules).collect()}
    assert (got[200].verdict, got[201].verdict) == ("block", "allow")
    assert (got[202].host, got[203].path, got[205].host, got[205].path) == ("", "", "h\n", "/p")
    assert len(got) == len(rows)
    assert judge_addresses(pages.limit(0), names.limit(0)).count() == 0


def test_rare_words_count_among_many(spark):
    # Made-up words and addresses: 60,000 words are more frequent than those in the names.
    letters = "bcdfghjklm"
    many = " ".join("q" + "".join(letters[int(d)] for d in f"{i:05d}") for i in range(60_000))
    names = spark.createDataFrame([(many,), (many,), ("casino paper wins daily",)], "text string")
    rules = [Rule("bad", "/", "block"), Rule("good", "/", "allow")]
    rows = [(i, f"http://casino.bad/{i}") for i in range(9)] + [(10 + i, f"http://paper.good/{i}") for i in range(9)]
    rows += [(100, "http://casinowins.org/"), (101, "http://paperdaily.org/")]
    got = {r.page_id: r for r in judge_addresses(spark.createDataFrame(rows, "page_id long, url string"), names, rules).collect()}
    assert got[100].block_probability > 0.8 and got[101].block_probability < 0.2


def test_words_come_from_whole_pages(spark, tmp_path):
    # Made-up pages: the words in their hosts are in no title.
    html = "<title>Start</title><style>p{}</style><script>var t='</p>'</script><!-- <p>ad --><P class=x>casino wins<br>paper&amp;daily</p> 1 < 2"
    rows = [(i, f"http://casino.example.net/es/{i}", html) for i in range(9)] + [(10 + i, f"http://paper.example.com/{i}", html) for i in range(9)]
    rows += [(100, "http://casinowins.org/", html), (101, "http://paperdaily.org/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert page_texts(pages).first().text.split() == ["Start", "casino", "wins", "paper", "daily", "1", "<", "2"]
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r.block_probability for r in page_verdicts(spark, str(tmp_path)).collect()}
    assert got[100] > 0.6 and got[101] < 0.4


def test_most_allowed_pages_would_be_allowed_without_their_rule(spark):
    """The model tells pages apart at any size of input."""
    import numpy as np

    # Made-up addresses: cookery is allowed, gambling blocked, by rules on the top domain.
    good, bad = ["cook", "bread", "soup", "garden"], ["casino", "bets", "pills", "jackpot"]
    rng = np.random.default_rng(3)
    rows = [(f"http://{''.join(rng.choice(w, 2))}.{d}/{rng.choice(w)}", " ".join(good + bad)) for w, d in ((good, "com"), (bad, "net"), (good, "org"), (bad, "info")) for _ in range(40)]
    rules = [Rule("com", "/", "allow"), Rule("net", "/", "block")]
    for times in (1, 5):
        pages = spark.createDataFrame([(i, u, t) for i, (u, t) in enumerate(rows * times)], "page_id long, url string, text string")
        got = judge_addresses(pages, pages, rules).where("rule IS NULL").collect()
        right = [(r.verdict == "allow") == r.host.endswith("org") for r in got]
        assert np.mean(right) > 0.95
