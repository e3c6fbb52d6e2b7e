import gzip
import hashlib
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scorewright.llm.archives import archived_pages, normalise_archives, read_archives, with_revisits, write_archives
from scorewright.llm.storage import table


def expected(pages):
    first = defaultdict(list)
    payloads = [(i, (html or "").encode()) for i, html in pages]
    for i, p in payloads:
        first[p].append(i)
    out = Counter()
    for i, p in payloads:
        low = min((x for x in first[p] if x is not None), default=None) if len(p) >= 100 else i
        out[(i, len(p), hashlib.sha256(p).hexdigest(), "response" if low == i else "revisit", None if low == i else low)] += 1
    return out


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_pages_survive_the_round_trip(spark, request, which):
    folder = request.getfixturevalue(which)
    pages = [(r.page_id, r.html) for r in table(spark, folder, "pages").collect()]
    assert Counter(tuple(r[:5]) for r in archived_pages(spark, folder).collect()) == expected(pages)


def test_members_stand_alone_and_index_finds_them(spark, tmp_path):
    # Made-up pages: shared, short, empty and long payloads, line ends and odd addresses.
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20_000
    rows = [(5, "http://a/ b\r\nX: y", long, "clash"), (3, None, long, ""), (4, "u", "short", ""), (6, "u", "short", ""), (7, "u", None, ""), (8, "ü", "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").coalesce(1)
    ranges = normalise_archives(write_archives(with_revisits(pages), f"file://{tmp_path}/w"), range_bytes=1)
    got = read_archives(ranges)
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got.collect()) == expected([(i, h) for i, _, h, _ in rows])
    assert {r.page_id: r.payload for r in got.where(F.col("payload").isNotNull()).collect()}[3].decode() == long
    (path,) = {r.path for r in ranges.collect()}
    data = open(path.removeprefix("file://"), "rb").read()
    lines = [x.split(" ", 2) for x in open(path.removeprefix("file://") + ".index").read().splitlines()]
    assert len(lines) == len(rows)
    for offset, length, name in lines:
        assert f"WARC-Record-ID: {name}".encode() in gzip.decompress(data[int(offset) : int(offset) + int(length)])
    assert os.listdir(tmp_path / "w")
    assert read_archives(normalise_archives(write_archives(with_revisits(pages.limit(0)), f"file://{tmp_path}/e"))).count() == 0
