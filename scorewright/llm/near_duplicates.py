"""Near-duplicate documents by fast similarity sketching, banding and exact checks.

1. Every text becomes its set of hashed word shingles; texts with equal sets
   form one class, which goes on as a single member.
2. A class gets a sketch: in each round, every shingle is thrown into one of
   the sketch's bins and each bin keeps its least value; a round only fills
   bins that are still empty, and in the second half of the rounds each bin is
   offered every shingle, so all bins get filled. Two sketches agree in a bin
   with probability equal to the sets' similarity, and the share of equal bins
   is concentrated around it.
3. Classes that agree in all bins of a band are gathered under the band's
   smallest class, its head. A gathering is dealt out in blocks of bounded size,
   each with the head, and within a block all sets are intersected exactly. What
   a block connects to the head is connected to all that other blocks do, so
   only the rest still has to be compared with other blocks. A task returns only
   enough links to span what it found connected.
4. The links' connected components are the groups of near-duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.components import components
from scorewright.llm.storage import saved, table
from scorewright.llm.words import mix, shingle_sets
from scorewright.llm.workers import forget

BANDS = 25
ROWS_PER_BAND = 5
# Sets and shingles in a block, about.
BLOCK = 512
BLOCK_SHINGLES = 2_000_000
# A gathering's size meets its members in so many tasks.
SPREAD = 16
# Bits of the filter that keeps other texts from moving with the members'; 8 MB at any size of corpus.
FILTER_BITS = 1 << 26
SLICE_ROWS = 250

SKETCHED = "doc_id long, text_hash long, n_shingles long, set_id binary, bands array<long>"


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """Fast similarity sketches of non-empty sets of 64-bit hashes, one row per set."""
    rounds = 2 * bins
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(len(sets) * bins, empty, dtype=np.uint64)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    values = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    for r in range(rounds):
        if not len(values):
            break
        drawn = mix(values + np.uint64((r + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        if r < bins:
            at = ((drawn >> np.uint64(40)) * np.uint64(bins) >> np.uint64(24)).astype(np.int64)
        else:
            at = r - bins
        # Values of a later round are above all values of an earlier one.
        np.minimum.at(out, owner * bins + at, np.uint64(r << 40) + (drawn & np.uint64(0xFFFFFFFFFF)))
        open_sets = (out.reshape(-1, bins) == empty).any(axis=1)
        if not open_sets.all():
            going = open_sets[owner]
            values, owner = values[going], owner[going]
    return out.reshape(-1, bins)


def _band_keys(sketch: np.ndarray, bands: int, rows: int) -> np.ndarray:
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(sketch), 1))
    parts = sketch.reshape(len(sketch), bands, rows)
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def _set_id(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def sketch_documents(docs: DataFrame, width: int, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """(doc_id, text_hash, n_shingles, set_id, bands) per row; set_id is null without shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                sets = shingle_sets(part.column(2), width)
                keys = iter(_band_keys(sketches([s for s in sets if len(s)], bands * rows), bands, rows).tolist())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(1),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_set_id(s) if len(s) else None for s in sets], pa.binary()),
                        pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "text_hash", "n_shingles", "set_id", "bands"],
                )

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text")).mapInArrow(run, SKETCHED)


def _linked_within(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> tuple[list[tuple[int, int]], list[int]]:
    """Links that span the components of sets with intersection >= percent of union, and each set's component.

    With two blocks present, only pairs across them count: pairs inside a
    block are another task's.
    """
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    last = np.append(first[1:], len(values))
    across = blocks.min() != blocks.max()
    # Across blocks, the smaller one asks.
    asking = min((np.flatnonzero(blocks == b) for b in (blocks.min(), blocks.max())), key=len)
    links = []
    for i in asking.tolist():
        at = np.searchsorted(values[first], sets[i])
        a, b = first[at], last[at]
        a, b = a[b - a > 1], b[b - a > 1]
        if not len(a):
            continue
        # All members of the posting lists from a to b, one after the other.
        lengths = b - a
        steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        common = np.bincount(owner[np.repeat(a, lengths) + steps], minlength=len(sets))
        near = 100 * common >= percent * (sizes[i] + sizes - common)
        if across:
            near &= blocks != blocks[i]
        else:
            near[: i + 1] = False
        for j in np.flatnonzero(near).tolist():
            x, y = find(i), find(j)
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((i, j))
    return links, [find(i) for i in range(len(sets))]


def _compared(dealt: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the sets dealt to each (head, low, high), which are one or two blocks of a gathering.

    Returns links (head, a, b), and with a null b each set that its block
    doesn't connect to the head.
    """

    def run(rows: pa.Table) -> pa.Table:
        forget()
        rows = rows.combine_chunks()
        head = rows["head"][0].as_py()
        sets, ids, blocks, seen = [], [], [], set()
        for at in range(0, rows.num_rows, SLICE_ROWS):
            part = rows.slice(at, SLICE_ROWS)
            columns = [part[c].to_pylist() for c in ("node", "set_id", "block")]
            for s, node, wanted, b in zip(shingle_sets(part["text"].combine_chunks(), width), *columns):
                # Another text under the same doc_id has another set.
                if node not in seen and _set_id(s) == wanted:
                    seen.add(node)
                    sets.append(s)
                    ids.append(node)
                    blocks.append(b)
        found = []
        if len(sets) > 1:
            links, component = _linked_within(sets, np.array(blocks), percent)
            found = [(ids[i], ids[j]) for i, j in links]
            if head in seen:
                joined = component[ids.index(head)]
                found += [(i, None) for i, c in zip(ids, component) if c != joined]
        return pa.table({"head": pa.array([head] * len(found), pa.int64()), "a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return dealt.join(texts, "node").groupBy("head", "low", "high").applyInArrow(run, "head long, a long, b long")


def _likely(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``wanted``, and some others, without moving any row.

    Each wanted doc_id sets a bit of a bitmap of fixed size. On corpora that
    fill the bitmap, more of the others stay.
    """
    bit = (F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1).alias("bit")
    place = lambda rows: rows.withColumn("bucket", F.bitmap_bucket_number("bit")).withColumn("position", F.bitmap_bit_position("bit"))
    maps = place(wanted.select(bit)).groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("bits"))
    byte = F.conv(F.hex(F.substring(F.col("bits"), (F.col("position") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(byte, cast(position % 8 as int)) & 1") == 1
    return place(docs.select("*", bit)).join(F.broadcast(maps), "bucket").withColumn("byte", byte).where(is_set).select(*docs.columns)


def _with_size(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """``members`` joined with their head's row of ``sizes``, a large gathering's in several tasks."""
    copies = sizes.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return members.withColumn("_share", F.pmod(F.xxhash64("node"), F.lit(SPREAD)).cast("int")).join(copies, ["head", "_share"]).drop("_share")


def link_classes(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes that span all exactly confirmed similarities.

    ``classes`` has a number (node) for each set, its set_id, the doc_id of one
    document that holds it, n_shingles and bands.
    """
    spread = classes.select("node", F.explode("bands").alias("band"))
    shared = spread.groupBy("band").agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1").select("band", "head")
    gathered = saved(spread.join(shared, "band").select("head", "node").distinct(), "gathered")
    named = saved(gathered.select("node").distinct().join(classes.select("node", "set_id", "doc_id", "n_shingles"), "node"), "members")
    members = gathered.join(named.select("node", "n_shingles"), "node")
    # All comparisons read the texts of members, which move once.
    held = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = saved(named.join(_likely(held, named), "doc_id").select("node", "set_id", "text"), "member-texts")

    def in_blocks(chosen=F.lit(True)):
        rows, shingles = F.count_if(chosen) / BLOCK, F.sum(F.when(chosen, F.col("n_shingles")).otherwise(0)) / BLOCK_SHINGLES
        return F.ceil(F.greatest(rows, shingles)).cast("int")

    place = lambda blocks: F.pmod(F.xxhash64(F.lit(1), "node"), F.col(blocks)).cast("int")

    # First each block by itself, with the head.
    counts = members.groupBy("head").agg(in_blocks().alias("blocks"))
    own = F.when(F.col("node") == F.col("head"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(place("blocks")))
    dealt = _with_size(members, counts).select("head", "node", F.explode(own).alias("low"))
    first = saved(_compared(dealt.withColumns({"high": F.col("low"), "block": F.col("low")}), texts, width, percent), "block-links")
    links = first.where("b IS NOT NULL").select("a", "b")

    # Then what isn't connected to the head, with all other blocks of its gathering.
    parted = counts.where("blocks > 1").select("head")
    apart = saved(first.where("b IS NULL").join(parted, "head", "left_semi").select("head", F.col("a").alias("node"), F.lit(True).alias("apart")), "apart")
    if apart.isEmpty():
        return links
    told = members.join(apart, ["head", "node"], "left").withColumn("apart", F.col("apart").isNotNull())
    sizes = told.groupBy("head").agg(in_blocks(F.col("apart")).alias("open"), in_blocks(~F.col("apart")).alias("done")).where("open > 0")
    others = F.sequence(F.lit(0), F.when(F.col("apart"), F.col("open") + F.col("done")).otherwise(F.col("open")) - 1)
    dealt = (
        _with_size(told, sizes)
        .withColumn("block", F.when(F.col("apart"), place("open")).otherwise(F.col("open") + place("done")))
        .withColumn("other", F.explode(others))
        .select("node", "head", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    return links.union(_compared(dealt, texts, width, percent).where("b IS NOT NULL").select("a", "b"))


def _judged(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """What near_duplicates returns, with the hash of each row's text."""
    sketched = saved(sketch_documents(docs, width), "sketches")
    classes = sketched.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    classes = saved(classes.withColumn("node", F.monotonically_increasing_id()), "classes")
    roots = components(link_classes(docs, classes, width, percent))
    joined = classes.select("node", "set_id", "doc_id").join(roots, "node", "left").select("set_id", "doc_id", F.coalesce("root", "node").alias("root"))
    joined = saved(joined, "class-roots")
    smallest = joined.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("n"))
    found = joined.join(smallest, "root").select("set_id", "component_id")
    by_set = sketched.select("doc_id", "text_hash", "n_shingles", "set_id").join(found, "set_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return by_set.select("doc_id", "text_hash", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents link if their sets of ``width``-word shingles overlap by
    ``percent`` of their union or more. component_id is the smallest doc_id
    reachable by links; the document of that id is kept. Texts without words
    link with nothing. Rows with equal doc_id and text share a component; rows
    with equal doc_id and other text are linked by their own text. A null
    doc_id takes no part: its component_id is null and it is kept.
    """
    return _judged(docs, width, percent).drop("text_hash")


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without all but one document of each group; all columns stay.

    Of rows that repeat the kept doc_id with the same text, one stays. Rows with
    equal doc_id and other text go or stay by their own text.
    """
    judged = saved(_judged(docs, width, percent).where("doc_id IS NOT NULL").groupBy("doc_id", "text_hash").agg(F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("n")), "judged")
    named = lambda rows: rows.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text"))
    same = lambda rows: (docs["doc_id"] == rows["_id"]) & (F.xxhash64(docs["text"].cast("string")) == rows["_text"])
    gone, repeated = named(judged.where("NOT kept")), named(judged.where("kept AND n > 1"))
    rest = docs.join(gone, same(gone), "left_anti")
    if repeated.isEmpty():
        return rest
    # Only rows that are repeated are compared by their whole text.
    once = rest.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return rest.join(repeated, same(repeated), "left_anti").unionByName(once)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85% or more."""
    return near_duplicates(table(spark, folder, "documents"), width=3, percent=85)
