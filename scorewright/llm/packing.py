"""Packing tokenised documents into training sequences with little padding.

Documents are dealt at random over partitions and tokenised there. A partition
works through its documents in groups of bounded size: a document is cut into
pieces of at most one sequence, and the pieces go, longest first, each into the
first sequence of the group with room for it. A tournament tree over the
sequences' free room finds that sequence in logarithmic time. Groups know
nothing of each other, so memory is bounded and a lost task repeats alone.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.storage import table
from scorewright.llm.workers import kept

CAPACITY = 4096
END_ID = 2
GROUP_TOKENS = 4_000_000
SEED = 29
CACHED_WORDS = 1_000_000
PART_CHARS = 1 << 20
# Ends the last piece of every word in the vocabulary.
WORD_END = "</w>"
VOCABULARY = "word_bpe_49k.json"


class WordTokenizer:
    """Token ids of texts, for tokenizers that ignore case and split letters from marks and spaces.

    With these, a word's ids don't depend on its neighbours, and a run of
    letters is one unit for the merges. So each spelling is encoded once, many
    new runs of letters in one call, and texts are put together from kept ids.
    They are the ids that encoding a text whole gives.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = Tokenizer.from_file(path)
        self.merges.normalizer = normalizers.Sequence([])
        self.merges.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closing[[i for piece, i in vocabulary.items() if piece.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {"": b""}
        self.letters: dict[str, bytes] = {}

    def _parts(self, text: str) -> Iterator[str]:
        """The text in bounded parts, broken at spaces."""
        at = 0
        while len(text) - at > PART_CHARS:
            to = text.find(" ", at + PART_CHARS)
            if to < 0:
                break
            yield text[at:to]
            at = to
        yield text[at:] if at else text

    def _whole(self, word: str) -> bytes:
        if word not in self.known:
            self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return self.known[word]

    def _learn(self, words: set[str]) -> None:
        """Keep the ids of new words."""
        split = []
        for word in words:
            stem = word.rstrip(".,")
            lower = stem.lower()
            # Final sigma depends on its place, and some letters have another normal form.
            if lower.isalpha() and (stem.isascii() or "Σ" not in stem and unicodedata.is_normalized("NFC", stem)):
                split.append((word, lower, word[len(stem) :]))
            else:
                self._whole(word)
        new = list({lower for _, lower, _ in split}.difference(self.letters))
        if new:
            ids = np.array(self.merges.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, dtype="<u4")
            raw, at = ids.tobytes(), 0
            for stem, to in zip(new, (4 * np.flatnonzero(self.closing[ids]) + 4).tolist()):
                self.letters[stem] = raw[at:to]
                at = to
        for word, lower, marks in split:
            self.known[word] = self.letters[lower] + self._whole(marks) if marks else self.letters[lower]

    def ids(self, text: str) -> np.ndarray:
        found = []
        try:
            # These characters have no other form, so their case can go at once.
            text = text.lower() if text.encode("latin-1") else text
        except UnicodeEncodeError:
            pass
        for part in self._parts(text):
            for space in "\t\n\x0b\x0c\r":
                part = part.replace(space, " ")
            words = part.split(" ")
            new = set(words).difference(self.known)
            if new:
                if len(self.known) > CACHED_WORDS:
                    self.known, self.letters, new = {"": b""}, {}, set(words) - {""}
                self._learn(new)
            found.append(b"".join(map(self.known.__getitem__, words)))
        return np.frombuffer(b"".join(found), dtype="<u4")


def first_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """For each item its bin and its offset there, placing the longest first.

    Bins are leaves of a tournament tree whose inner nodes hold the most room
    below them; the way down keeps left wherever the item fits.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need, node = lengths[i], 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def _packed(group: list[tuple[int | None, np.ndarray]], capacity: int, first: int, checksums: bool) -> tuple[pa.RecordBatch, int]:
    """The pieces of a group of documents, and how many sequences they fill."""
    pieces = [(doc, start, ids) for doc, ids in group for start in range(0, len(ids), capacity)]
    parts = [ids[start : start + capacity] for _, start, ids in pieces]
    lengths = [len(p) for p in parts]
    bins, offsets = first_fit_decreasing(lengths, capacity)
    totals = np.bincount(bins, weights=lengths).astype(np.int64)
    whole = np.array([n if n & (n - 1) == 0 else capacity for n in totals.tolist()])
    ids = pa.array([zlib.crc32(p.tobytes()) for p in parts], pa.int64()) if checksums else pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32()))
    columns = {
        "doc_id": pa.array([d for d, _, _ in pieces], pa.int64()),
        "start": pa.array([s for _, s, _ in pieces], pa.int64()),
        "length": pa.array(lengths, pa.int64()),
        "ids_crc32" if checksums else "ids": ids,
        "doc_tokens": pa.array([len(i) for _, _, i in pieces], pa.int64()),
        "sequence_id": pa.array([first + b for b in bins], pa.int64()),
        "offset": pa.array(offsets, pa.int64()),
        "padded_length": pa.array(whole[bins], pa.int64()),
    }
    return pa.RecordBatch.from_pydict(columns), len(totals)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID, checksums: bool = False, seed: int = SEED) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset, padded_length.

    A document is its text's ids and ``end_id``; a null or empty text is that id
    alone. Each id lies in exactly one piece, and a sequence's pieces follow
    each other without gaps. A sequence is padded to ``capacity``
    (padded_length), unless its length is a power of two. Repeated rows are
    packed each. With ``checksums``, ids_crc32 of the ids as little-endian
    32-bit integers takes the place of the ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # With the words that earlier tasks have met.
        tokenizer = kept(WordTokenizer, tokenizer_path)
        group, tokens, first = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(tokenizer.ids(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                group.append((doc.as_py(), ids))
                tokens += len(ids)
                if tokens >= GROUP_TOKENS:
                    packed, n = _packed(group, capacity, first, checksums)
                    yield packed
                    group, tokens, first = [], 0, first + n
        if group:
            yield _packed(group, capacity, first, checksums)[0]

    ids = "ids_crc32 long" if checksums else "ids array<int>"
    # The row's place in the table tells copies of a document apart, so they rarely share a sequence.
    chance = F.xxhash64(F.lit(seed), F.col("doc_id"), F.monotonically_increasing_id())
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), chance.alias("chance")).repartition("chance")
    # A fixed order makes a repeated task pack its documents as before.
    return dealt.sortWithinPartitions("chance", "doc_id").select("doc_id", "text").mapInArrow(
        run, f"doc_id long, start long, length long, {ids}, doc_tokens long, sequence_id long, offset long, padded_length long"
    )


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None, **options) -> DataFrame:
    """``pack_documents`` with the word vocabulary in ``tokenizer_dir``, by default TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), **options)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    return pack_corpus(table(spark, folder, "documents"), checksums=True)
