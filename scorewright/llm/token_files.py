"""Token ids of a corpus in ORC files, in the order of the document ids.

Documents are dealt into ranges of doc_id, and each range is tokenised and
written as a file of its own. ORC stores the ids of a stripe as run-length
encoded integers, with row indexes and Bloom filters on doc_id beside them, so
stripes are read in parallel and a search for some documents skips all others.
A small table of the files' sizes places every document in the corpus as a
whole.
"""

from __future__ import annotations

import gc
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.storage import shared_folder, table
from scorewright.llm.workers import kept

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
STRIPE_BYTES = 64 << 20
INDEX_ROWS = 1000
# Texts that are tokenised together, and rows in a batch of ids.
SLICE_ROWS = 2000
BATCH_ROWS = 500
# Words that a tokenizer keeps, and the longest of them.
CACHED_WORDS = 600_000
LONGEST_CACHED = 64

WHITE = "\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
DOUBLE_WHITE = f"[{WHITE}]{{2}}"
INNER_SPACE = re.compile(f"(?<=[^{WHITE}])\x20(?=[^{WHITE}])")
SPACED_LETTERS = re.compile("\x20[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")
# How the vocabulary writes a space.
SPACE_BYTE = "Ġ"

STORED = "doc_id long, part long, part_start long, n_tokens long, ids array<int>"


class SpacedTokenizer:
    """Token ids of texts, for byte-level tokenizers that join a space to the word after it.

    Such a tokenizer never merges across a space between two words, so each
    word is encoded once, together with its space, and texts are put together
    from kept ids. They are the ids that encoding a text whole gives.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # For words of letters only, which need no other cuts than those at spaces.
        self.merges = Tokenizer.from_file(path)
        self.merges.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False), pre_tokenizers.Split(SPACE_BYTE, "merged_with_next")])
        vocabulary = self.tokenizer.get_vocab()
        self.opening = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opening[[i for piece, i in vocabulary.items() if piece.startswith(SPACE_BYTE)]] = True
        self.known: dict[str, bytes] = {}  # words, with the space or line break before them

    def _learn(self, words: list[str]) -> None:
        # Full stops and commas behind a letter or digit are pieces of their own.
        stems = {w: s for w in words if w.endswith((".", ",")) and (s := w.rstrip(".,")) and s[-1].isalnum()}
        new = {w for w in words if w not in stems}.union(stems.values(), {w[len(s) :] for w, s in stems.items()}).difference(self.known)
        letters = set(filter(SPACED_LETTERS.fullmatch, new))
        spaced = {w for w in new.difference(letters) if len(w) > 1 and w[0] == " " and " " not in w[1:]}
        for tokenizer, group in ((self.merges, letters), (self.tokenizer, spaced)):
            if group:
                # One call for all: a piece that begins with a space begins a word.
                ids = np.array(tokenizer.encode_batch_fast(["".join(group)], add_special_tokens=False)[0].ids, dtype="<u4")
                raw, at = ids.tobytes(), [*(4 * np.flatnonzero(self.opening[ids])).tolist(), 4 * len(ids)]
                self.known.update(zip(group, [raw[a:b] for a, b in zip(at, at[1:])]))
        rest = list(new.difference(letters, spaced))
        self.known.update(zip(rest, [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]))
        self.known.update((w, self.known[s] + self.known[w[len(s) :]]) for w, s in stems.items())

    def ids(self, texts: pa.Array | list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        texts = pa.array(texts, pa.string())
        if not len(texts):
            return []
        # Texts are cut at a character that none of them has.
        cut = next(c for c in map(chr, chain(range(9), range(0xE000, 0x110000))) if not pc.any(pc.match_substring(texts, c)).as_py())
        # Runs of white space stay with the words around them.
        runs = pc.match_substring_regex(texts, DOUBLE_WHITE)
        marked = pc.replace_substring(pc.replace_substring(texts, " ", cut + " "), "\n", cut + "\n")
        if pc.any(runs).as_py():
            marked = pc.replace_with_mask(marked, runs, pa.array([INNER_SPACE.sub(cut + " ", t) for t in texts.filter(runs).to_pylist()], pa.string()))
        cuts = pc.split_pattern(marked, cut)
        # Each distinct word is looked up once.
        found = cuts.flatten().dictionary_encode()
        words, at = found.dictionary.to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy()
        if len(self.known) > CACHED_WORDS:
            # The words of these texts stay known, frequent ones among them.
            self.known = {w: self.known[w] for w in words if w in self.known}
        held = list(map(self.known.get, words))
        new = [w for w, h in zip(words, held) if h is None]
        self._learn(new)
        learned = map(self.known.__getitem__, new)
        held = [next(learned) if h is None else h for h in held]
        sizes = np.fromiter(map(len, held), np.int32, len(held)) // 4
        pool, starts, counts = np.frombuffer(b"".join(held), dtype="<u4"), np.cumsum(sizes, dtype=np.int32) - sizes, sizes[at]
        ends = np.cumsum(counts, dtype=np.int32)
        ids = pool[np.repeat(starts[at] - ends + counts, counts) + np.arange(ends[-1], dtype=np.int32)]
        for w in new:
            if len(w) > LONGEST_CACHED:
                stem = w.rstrip(".,")
                for part in (w, stem, w[len(stem) :]):
                    self.known.pop(part, None)
        return np.split(ids, ends[cuts.offsets.to_numpy()[1:-1] - 1])


def _arrays(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list column from one array per row."""
    bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(rows).view(np.int32) if rows else np.zeros(0, np.int32), kind))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Write each document's ids and ``end_id`` under ``path``, a new folder, by ascending doc_id.

    A null or empty text is ``end_id`` alone. Rows with a null doc_id come
    first; repeated rows are written each, beside each other. ``path/ids`` has a
    file for each range of ids, ``path/parts`` the place of each file's first id
    in the corpus.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, start = kept(SpacedTokenizer, tokenizer_path), TaskContext.get().partitionId(), 0
        gc.disable()  # millions of words and no cycles: looking for these takes a fifth of the time
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(at, SLICE_ROWS)
                whole = tokenizer.ids(rows.column(1).fill_null(""))
                for k in range(0, len(whole), BATCH_ROWS):
                    found = [np.append(ids, np.uint32(end_id)) for ids in whole[k : k + BATCH_ROWS]]
                    sizes = np.array([len(f) for f in found], dtype=np.int64)
                    starts = start + np.cumsum(sizes) - sizes
                    start += int(sizes.sum())
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).slice(k, BATCH_ROWS), pa.array(np.full(len(found), part, dtype=np.int64)), pa.array(starts), pa.array(sizes), _arrays(found, pa.int32())],
                        names=["doc_id", "part", "part_start", "n_tokens", "ids"],
                    )
        gc.enable()

    text = F.col("text").cast("string")
    # Many equal doc_ids can still lie in several ranges, by their text.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    settings = {
        "compression": "zstd", "orc.stripe.size": STRIPE_BYTES, "orc.row.index.stride": INDEX_ROWS, "orc.create.index": "true",
        "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
    }
    ordered.mapInArrow(encode, STORED).write.options(**settings).orc(f"{path}/ids")
    sizes = docs.sparkSession.read.schema(STORED).orc(f"{path}/ids").groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()
    # One row per file.
    offsets, total = [], 0
    for part, n in sorted((r["part"], r["n"]) for r in sizes):
        offsets.append((part, total))
        total += n
    docs.sparkSession.createDataFrame(offsets, "part long, before long").coalesce(1).write.orc(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of all documents, or of those in ``doc_ids``.

    start counts the ids of all documents before. Row indexes and Bloom filters
    keep a search for few documents from reading the others' ids.
    """
    stored = spark.read.schema(STORED).orc(f"{path}/ids")
    if doc_ids is not None:
        stored = stored.where(F.col("doc_id").isin(list(doc_ids)))
    parts = spark.read.schema("part long, before long").orc(f"{path}/parts")
    # A row per file.
    return stored.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def with_checksums(stored: DataFrame) -> DataFrame:
    """``read_token_files`` with ids_crc32, of the ids as little-endian 32-bit integers, in place of the ids."""

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        raw = np.frombuffer(ids.values.buffers()[1], dtype="<i4") if len(ids.values) else np.zeros(0, "<i4")
        raw = raw[ids.values.offset :]
        bounds = ids.offsets.to_pylist()
        return pa.array([zlib.crc32(raw[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64())

    return stored.select("doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32"))


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents, and read back where each lies, with a checksum of its ids."""
    path = shared_folder(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return with_checksums(read_token_files(spark, path))
