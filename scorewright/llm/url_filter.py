"""URL verdicts from rules, and from the words in names where no rule fits.

Host names run words together ("cheapcasinowins"). A Viterbi search over word
frequencies splits them, so that a name nobody has listed still shows its
words. Addresses that rules judge teach a multinomial naive Bayes model which
words speak for blocking; it judges the rest.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.storage import saved, table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LONGEST_WORD = 24
LONGEST_NAME = 256
# Numbers, and runs of letters. Longer runs are split in parts, which bounds the search.
NAME = rf"(\p{{Nd}}+|[\p{{L}}\p{{Nl}}\p{{No}}]{{1,{LONGEST_NAME}}})"
# Words are counted in this many hashed places, so the model's size is fixed.
PLACES = 1 << 16
CLASSES = ("allow", "block")
# What isn't text in a page: comments, scripts, styles, tags and character references. As in browsers, what is left open lasts to the end.
MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|<[a-z/!?][^>]*(?:>|\z)|&#?\w{1,32};"


@dataclass(frozen=True)
class Rule:
    """Fits a host and its subdomains where the address's path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lowered) and path; both empty without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Name and verdict of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


class Segmenter:
    """Splits names into words by the most probable segmentation.

    An unknown word's probability falls tenfold with each letter, so it is
    taken whole unless known words explain it better. ``counts`` needs no more
    than the words inside the names to split if ``total`` counts all words.
    """

    def __init__(self, counts: dict[str, int], total: int | None = None):
        total = total or sum(counts.values()) or 1
        self.costs = {w: math.log(total / n) for w, n in counts.items()}
        self.unknown = math.log(total) - math.log(10)

    def split(self, name: str) -> tuple[str, ...]:
        best, cut = [0.0], [0]
        for j in range(1, len(name) + 1):
            cost, i = min((best[i] + self.costs.get(name[i:j], self.unknown + math.log(10) * (j - i)), i) for i in range(max(0, j - LONGEST_WORD), j))
            best.append(cost)
            cut.append(i)
        words, j = [], len(name)
        while j:
            words.append(name[cut[j] : j])
            j = cut[j]
        return tuple(reversed(words))

    def tokens(self, host: str, path: str) -> list[str]:
        """The words of host and path, told apart; numbers count as one word."""
        out = []
        for kind, text in (("host", host), ("path", path)):
            for run in re.findall(r"\d+|[^\W\d_]+", text.lower()):
                # Longer runs are split in parts, which bounds the search.
                parts = [run[i : i + LONGEST_NAME] for i in range(0, len(run), LONGEST_NAME)]
                out += [f"{kind}:{w}" for p in parts for w in (("0",) if p[0].isdigit() else self.split(p))]
        return out


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, count) of every word of a text column."""
    words = texts.select(F.explode(F.regexp_extract_all(F.lower(F.col("text")), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word"))
    return words.groupBy("word").count()


def address_names(host: Column, path: Column) -> Column:
    """The names in an address, each as a host and a path of which one is empty; numbers count as 0."""

    def names(text: Column) -> Column:
        return F.transform(F.regexp_extract_all(F.lower(text), F.lit(NAME), F.lit(1)), lambda n: F.when(n.rlike(r"^\p{Nd}"), "0").otherwise(n))

    hosts = F.transform(names(host), lambda n: F.struct(n.alias("host"), F.lit("").alias("path")))
    return F.concat(hosts, F.transform(names(path), lambda n: F.struct(F.lit("").alias("host"), n.alias("path"))))


def _substrings(text: Column) -> Column:
    """The distinct substrings of a text that isn't empty, up to the longest word's length."""
    from_start = lambda i: F.transform(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length(text) - i + 1)), lambda n: F.substring(text, i, n))
    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), F.length(text)), from_start)))


def _places(tokens: list[str]) -> list[int]:
    return [zlib.crc32(t.encode("utf-8", "surrogatepass")) % PLACES for t in tokens]


def split_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """``names`` (distinct host and path) with the hashed places of the words in each.

    Every name meets just the counted words that it contains, so the count of
    different words has no limit.
    """
    total = words.agg(F.sum("count")).first()[0]
    inside = names.select("host", "path", F.explode(_substrings(F.concat("host", "path"))).alias("word"))
    found = inside.join(words, "word").groupBy("host", "path").agg(F.collect_list(F.struct("word", "count")).alias("found"))

    @F.arrow_udf("array<int>")
    def places(hosts: pa.Array, paths: pa.Array, found: pa.Array) -> pa.Array:
        rows = zip(hosts.to_pylist(), paths.to_pylist(), found.to_pylist())
        return pa.array([_places(Segmenter({w["word"]: w["count"] for w in ws or ()}, total).tokens(h, p)) for h, p, ws in rows], pa.list_(pa.int32()))

    return names.join(found, ["host", "path"], "left").withColumn("places", places("host", "path", "found")).drop("found")


def learn_verdicts(names: DataFrame, rows: dict[str, int]) -> np.ndarray:
    """How much each hashed word speaks for blocking: the difference of its log probabilities.

    ``names`` has the places of each name's words and how many allowed and
    blocked addresses it is in, ``rows`` the addresses of each verdict. The
    last number is the difference of the verdicts themselves.
    """
    counted = names.where("allow + block > 0").select(F.explode("places").alias("place"), *CLASSES)
    # At most one row per place reaches the driver.
    found = counted.groupBy("place").agg(*[F.sum(c).alias(c) for c in CLASSES]).toPandas()
    # Smoothed over the places that occur; a word that no judged address has says nothing.
    sums = found[list(CLASSES)].to_numpy(dtype=float) + 1
    seen = np.log(sums) - np.log(np.maximum(sums.sum(axis=0), 1))
    weights = np.zeros(PLACES + 1)
    weights[found["place"].astype(int)] = seen[:, 1] - seen[:, 0]
    weights[-1] = math.log(rows.get("block", 0) + 1) - math.log(rows.get("allow", 0) + 1)
    return weights


def judge_addresses(pages: DataFrame, names: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_probability) for every row of ``pages``.

    ``names`` has a column text with ordinary words of the pages' languages.
    The longest fitting rule decides. Without one the words do: the address is
    blocked if they make that more probable than not. An address that is null
    or has no host has no words and follows the more frequent verdict.
    """
    host, path = address_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("found", longest_rule(rules, F.col("host"), F.col("path")))
    parts = saved(parts.select(F.monotonically_increasing_id().alias("row"), "page_id", "host", "path", F.col("found.name").alias("rule"), F.col("found.verdict").alias("ruled")), "addresses")
    named = parts.select("row", "ruled", F.explode(address_names(F.col("host"), F.col("path"))).alias("name")).select("row", "ruled", "name.*")
    distinct = named.groupBy("host", "path").agg(*[F.count_if(F.col("ruled") == c).alias(c) for c in CLASSES])
    split = saved(split_names(saved(distinct, "names"), saved(word_counts(names), "words")), "split-names")
    weights = learn_verdicts(split, {r["ruled"]: r["count"] for r in parts.groupBy("ruled").count().collect()})

    @F.arrow_udf("double")
    def weight(places: pa.Array) -> pa.Array:
        return pa.array([float(weights[p].sum()) for p in places.to_pylist()], pa.float64())

    weighed = named.join(split.select("host", "path", weight("places").alias("weight")), ["host", "path"])
    # Sorted, so that the sum doesn't depend on the order in which rows arrive.
    sums = weighed.groupBy("row").agg(F.array_sort(F.collect_list("weight")).alias("weights"))
    total = F.aggregate(F.coalesce("weights", F.array().cast("array<double>")), F.lit(float(weights[-1])), lambda a, b: a + b)
    scored = parts.join(sums, "row", "left").withColumn("block_probability", 1 / (1 + F.exp(-total)))
    verdict = F.coalesce("ruled", F.when(F.col("block_probability") > 0.5, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_probability")


def page_texts(pages: DataFrame) -> DataFrame:
    """The whole text of every page, title included, without markup."""
    return pages.select(F.regexp_replace(F.col("html").cast("string"), MARKUP, " ").alias("text"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on the address of every page; the pages' texts supply the words."""
    pages = table(spark, folder, "pages")
    return judge_addresses(pages, page_texts(pages))
