"""Groups of spelling variants: words that differ by one letter, and what each is a variant of.

1. All texts' words are counted.
2. The words form two tries, one read forwards and one read backwards, and every
   node of both gets a number. Sorted words pass by one at a time, so a task
   holds one path of the trie and never the trie.
3. Leaving out a letter splits a word into a prefix and a suffix, which is a
   pair of node numbers. Words that share the pair differ in just that letter;
   the word that consists of exactly this prefix and suffix lacks it. So equal
   pairs of integers are the exact neighbours, without a distance to compute,
   and no pair has more words than the alphabet has letters, and one.
4. A word's form is its most frequent neighbour if that is much more frequent.
   Following forms leads to the root of a group of variants.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.storage import saved

MIN_LENGTH = 5
MIN_COUNT = 3
# How much more frequent a word's form is.
TIMES = 2
HELD_WORDS = 500_000

# Latin-1 letters, A-Z as a-z; everything else separates words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def latin_words(text: str) -> list[bytes]:
    """Maximal runs of A-Z, a-z and the code points from 192 to 255, in Latin-1, with A-Z lowered."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words of ``docs`` that are long and frequent enough. Null texts have no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(latin_words(text.as_py() or ""))
                if len(counts) >= HELD_WORDS:
                    yield listed(counts)
                    counts = Counter()
        yield listed(counts)

    def listed(counts: Counter) -> pa.RecordBatch:
        kept = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], names=["word", "n"])

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _common(a: str, b: str) -> int:
    """How many letters two words begin with in common."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def trie_nodes(words: DataFrame) -> DataFrame:
    """(word, nodes) for distinct words: the numbers of the trie nodes of its prefixes, shortest first.

    Two words have equal numbers at a position just if they begin alike up to
    there. The empty prefix is node 0.
    """
    ordered = words.select("word").repartitionByRange("word").sortWithinPartitions("word")
    ordered = saved(ordered.withColumn("part", F.spark_partition_id()), "trie-words")
    # The nodes that words of several parts share are prefixes of the words on
    # both sides of a boundary: a few for each part.
    ends = ordered.groupBy("part").agg(F.min("word").alias("first"), F.max("word").alias("last")).orderBy("part").collect()
    shared = {"": 0}
    for left, right in zip(ends, ends[1:]):
        for i in range(1, _common(left["last"], right["first"]) + 1):
            shared.setdefault(right["first"][:i], -len(shared))
    longest = max(map(len, shared))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, path, count = None, "", [0], 0
        for batch in batches:
            nodes = []
            for p, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if p != part:
                    part, last, path, count = p, "", [0], 0
                kept = _common(last, word)
                path = path[: kept + 1]
                for i in range(kept + 1, len(word) + 1):
                    node = shared.get(word[:i]) if i <= longest else None
                    if node is None:
                        count += 1
                        node = part << 40 | count
                    path.append(node)
                last = word
                nodes.append(path)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(nodes, pa.list_(pa.int64()))], names=["word", "nodes"])

    return ordered.select("part", "word").repartition("part").sortWithinPartitions("part", "word").mapInArrow(number, "word string, nodes array<long>")


def near_words(counted: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) for each word of ``counted`` (word, n) with a near word.

    Near are words that differ by one inserted, deleted or replaced letter;
    near is the most frequent of them, the first in code-point order on ties.
    """
    backwards = trie_nodes(counted.select(F.reverse("word").alias("word"))).select(F.reverse("word").alias("word"), F.reverse("nodes").alias("suffixes"))
    nodes = counted.join(trie_nodes(counted).withColumnRenamed("nodes", "prefixes"), "word").join(backwards, "word")
    # suffixes[i] begins at letter i. Of equal letters in a row, leaving out any
    # gives the same word, so only the first one counts as left out.
    letter = lambda i: F.substring(F.col("word"), i + 1, F.lit(1))
    gaps = F.transform(
        F.sequence(F.lit(0), F.length("word") - 1),
        lambda i: F.struct(F.get("prefixes", i).alias("left"), F.get("suffixes", i + 1).alias("right"), F.lit(True).alias("gap"), ((i == 0) | (letter(i) != letter(i - 1))).alias("first")),
    )
    whole = F.transform(
        F.sequence(F.lit(0), F.length("word")),
        lambda i: F.struct(F.get("prefixes", i).alias("left"), F.get("suffixes", i).alias("right"), F.lit(False).alias("gap"), F.lit(False).alias("first")),
    )
    pairs = nodes.select("word", "n", F.explode(F.concat(gaps, whole)).alias("pair")).select("word", "n", "pair.*")
    # Most frequent first, then by word.
    member = F.struct((-F.col("n")).alias("rank"), "word", "gap", "first")
    met = pairs.groupBy("left", "right").agg(F.array_sort(F.collect_list(member)).alias("members")).where(F.size("members") > 1)
    replaced, inserted = F.filter("members", lambda m: m["gap"]), F.filter("members", lambda m: m["first"])
    met = met.select("members", replaced.alias("replaced"), inserted.alias("inserted"), F.filter("members", lambda m: ~m["gap"]).alias("lacking"))
    best = lambda members: F.struct(members["rank"].alias("rank"), members["word"].alias("word"))

    def neighbours(m):
        other = F.when(F.get("replaced", F.lit(0))["word"] == m["word"], F.get("replaced", F.lit(1))).otherwise(F.get("replaced", F.lit(0)))
        lacking = F.when(m["first"], F.get("lacking", F.lit(0)))
        count = F.when(m["gap"], F.size("replaced") - 1 + F.when(m["first"], F.size("lacking")).otherwise(0)).otherwise(F.size("inserted"))
        options = F.when(m["gap"], F.array(other, lacking)).otherwise(F.array(F.get("inserted", F.lit(0))))
        known = F.transform(F.filter(options, lambda o: o.isNotNull()), best)
        return F.struct(m["word"].alias("word"), count.alias("count"), F.array_min(known).alias("best"))

    found = met.select(F.explode(F.transform("members", neighbours)).alias("f")).select("f.*").where("count > 0")
    top = found.groupBy("word").agg(F.sum("count").alias("n_near"), F.min("best").alias("best"))
    return top.select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.rank")).alias("near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each row of ``forms`` (word, form): the last word that forms lead to.

    Each pass doubles the steps taken. Forms must not lead in a circle.
    """
    reached = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every long and frequent enough word of ``docs``.

    n counts the word in all texts, n_near its near words. Its form is the most
    frequent near word if that occurs ``times`` (above 1) as often or more, else null; root is
    where forms lead to, the word itself without one. Null and empty texts have
    no words, repeated rows count each.
    """
    counted = saved(word_counts(docs, min_length, min_count), "words")
    near = saved(near_words(counted), "near-words")
    fits = F.col("near_n") >= times * F.col("n")
    joined = counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(fits, F.col("near")).alias("form"), F.when(fits, F.col("near_n")).alias("form_n")
    )
    joined = saved(joined, "forms")
    found = joined.join(roots(joined.where("form IS NOT NULL")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
