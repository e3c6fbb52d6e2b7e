"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces of the
product of the pieces' probabilities, which a forward pass computes without
listing the ways. The piece probabilities are fitted to labelled documents by
expectation maximisation over the same sums. A text's language is the one under
which its words are most probable.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.storage import saved, table
from scorewright.llm.words import mix
from scorewright.llm.workers import forget

VOCABULARY = "piece_bpe_32k.model"
UNKNOWN = "und"
# Labelled documents to learn from, per language at most.
SAMPLE_DOCUMENTS = 400
PASSES = 3
START = "▁"
LONGEST = 30
CHUNK_WORDS = 20_000
# Texts and words that a task judges at once: its memory, beside that of other tasks.
SLICE_ROWS = 250
JUDGED_WORDS = 5000
# Words that a task remembers the probabilities of.
KNOWN_WORDS = 400_000
LETTERS = re.compile(r"[^\W\d_]+")

_POWERS = np.cumprod(np.r_[np.uint64(1), np.full(LONGEST + 1, 0x9DDFEA08EB382D69, dtype=np.uint64)], dtype=np.uint64)
_INVERSES = np.cumprod(np.r_[np.uint64(1), np.full(LONGEST + 1, pow(0x9DDFEA08EB382D69, -1, 1 << 64), dtype=np.uint64)], dtype=np.uint64)


def _prefix_hashes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lengths, and for each word the hash of every prefix; a slice's hash follows from two."""
    codes = np.array(words, dtype=f"<U{LONGEST + 1}").view(np.uint32).reshape(len(words), -1)
    sums = np.zeros((len(words), codes.shape[1] + 1), dtype=np.uint64)
    np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * _POWERS[: codes.shape[1]], axis=1, out=sums[:, 1:])
    return np.array([len(w) for w in words]), sums


def word_parts(words: list[str]) -> list[tuple[str, int]]:
    """Every word behind a start sign, long ones in parts, each with its word's number; the longest first."""
    parts = [(START + w, k) for k, w in enumerate(words) if len(w) <= LONGEST]
    parts += [((START if at == 0 else "") + w[at : at + LONGEST], k) for k, w in enumerate(words) if len(w) > LONGEST for at in range(0, len(w), LONGEST)]
    return sorted(parts, key=lambda p: -len(p[0]))


@dataclass
class PieceModel:
    """Piece probabilities per language, and the forward pass over them.

    ``probabilities`` has a row for each piece, one for a character that no
    piece covers, and a last one of zeros for what isn't a piece.
    """

    languages: list[str]
    hashes: np.ndarray
    rows: np.ndarray
    longest: int
    probabilities: np.ndarray

    def _piece(self, sums: np.ndarray, i: int, j: int) -> np.ndarray:
        wanted = (sums[:, j] - sums[:, i]) * _INVERSES[i]
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        missing = len(self.probabilities) - (2 if j - i == 1 else 1)
        return np.where(self.hashes[at] == wanted, self.rows[at], missing)

    def _forward(self, lengths: np.ndarray, sums: np.ndarray, keep: list | None = None) -> np.ndarray:
        """alpha[word, j, language]: the sum over all segmentations of the first j characters.

        Words come longest first, so those that reach a position are the first few.
        """
        alpha = np.zeros((len(lengths), int(lengths.max()) + 1, len(self.languages)))
        alpha[:, 0] = 1
        for j in range(1, alpha.shape[1]):
            n = int(np.searchsorted(-lengths, -j, side="right"))
            for i in range(max(0, j - self.longest), j):
                piece = self._piece(sums[:n], i, j)
                alpha[:n, j] += alpha[:n, i] * self.probabilities[piece]
                if keep is not None:
                    keep.append((i, j, n, piece))
        return alpha

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """One row per word, one column per language. Long words count in parts."""
        units = word_parts(words)
        out = np.zeros((len(words), len(self.languages)))
        for at in range(0, len(units), JUDGED_WORDS):
            part = units[at : at + JUDGED_WORDS]
            lengths, sums = _prefix_hashes([w for w, _ in part])
            alpha = self._forward(lengths, sums)
            np.add.at(out, [k for _, k in part], np.log(alpha[np.arange(len(part)), lengths]))
        return out

    def expected_counts(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations; counts[word, language]."""
        used = np.zeros_like(self.probabilities)
        units = word_parts(words)
        for at in range(0, len(units), CHUNK_WORDS):
            part = [k for _, k in units[at : at + CHUNK_WORDS]]
            lengths, sums = _prefix_hashes([w for w, _ in units[at : at + CHUNK_WORDS]])
            edges: list = []
            alpha = self._forward(lengths, sums, edges)
            beta = np.zeros_like(alpha)
            beta[np.arange(len(part)), lengths] = counts[part] / alpha[np.arange(len(part)), lengths]
            for i, j, n, piece in reversed(edges):
                through = beta[:n, j] * self.probabilities[piece]
                np.add.at(used, piece, alpha[:n, i] * through)
                beta[:n, i] += through
        return used


def learn_pieces(pieces: list[str], languages: list[str], words: list[str], counts: np.ndarray, passes: int = PASSES) -> PieceModel:
    """Fit a model to how often each word occurs in each language (counts[word, language])."""
    pieces = sorted({p.lower() for p in pieces if LETTERS.fullmatch(p.removeprefix(START)) or p == START})
    _, sums = _prefix_hashes(pieces)
    lengths = np.array([len(p) for p in pieces])
    hashes = sums[np.arange(len(pieces)), lengths]
    order = np.argsort(hashes)
    start = np.full((len(pieces) + 2, len(languages)), 1.0 / len(pieces))
    start[-2:] = [[1e-7], [0]]
    model = PieceModel(languages, hashes[order], order, int(lengths.max()), start)
    for _ in range(passes):
        used = model.expected_counts(words, counts) + 0.1
        model.probabilities = used / used[:-1].sum(axis=0)
        model.probabilities[-2:] = [[1e-7], [0]]
    return model


def letter_words(text: str | None) -> list[str]:
    """Lower-case runs of letters; none if the text has no letter."""
    found = LETTERS.findall(text.lower()) if text else []
    return found if any(c.isalpha() for w in found for c in w) else []


def train(labelled: DataFrame, vocabulary_path: str, sample: int = SAMPLE_DOCUMENTS) -> PieceModel | None:
    """Learn from at most about ``sample`` documents per language (text, lang).

    The documents are chosen by a hash of their text, in numbers that don't
    grow with the corpus. Null languages are ignored. None without any words.
    """
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=vocabulary_path)
    labelled = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("lang IS NOT NULL")
    # A number per language: texts are chosen where they are.
    shares = {r["lang"]: sample / r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not shares:
        return None
    draw = F.shiftrightunsigned(F.xxhash64("text"), 1) / F.lit(float(1 << 63))
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    chosen = labelled.where(draw < share[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(lang, w) for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for w in letter_words(text)]
            yield pa.RecordBatch.from_pydict({"lang": pa.array([a for a, _ in pairs], pa.string()), "word": pa.array([b for _, b in pairs], pa.string())})

    found = saved(chosen.mapInArrow(count, "lang string, word string").groupBy("lang", "word").count(), "language-words").toPandas()
    if not len(found):
        return None
    languages, words = sorted(found["lang"].unique()), sorted(found["word"].unique())
    counts = np.zeros((len(words), len(languages)))
    counts[np.searchsorted(words, found["word"]), np.searchsorted(languages, found["lang"])] = found["count"]
    pieces = [vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size())]
    # Each language weighs the same, however much of it the sample holds.
    return learn_pieces(pieces, languages, words, counts / counts.sum(axis=0) * counts.sum() / len(languages))


def identify(docs: DataFrame, model: PieceModel | None) -> DataFrame:
    """The columns of ``docs`` and lang_pred, lang_score; such columns of its own are replaced.

    lang_score is the language's probability given that the text is in one of
    the learned languages. Null texts and texts without letters are ``und``
    with score 0, as is everything without a model.
    """

    @F.arrow_udf("struct<lang_pred:string,lang_score:double>")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forget()
        index: dict[str, int] = {}
        known = np.zeros((0, len(model.languages) if model else 0))
        for texts in batches:
            found, scores = [], []
            for at in range(0, len(texts), SLICE_ROWS):
                tokens = [letter_words(t) if model else [] for t in texts[at : at + SLICE_ROWS].to_pylist()]
                if len(index) > KNOWN_WORDS:
                    index, known = {}, known[:0]
                codes = [[index.setdefault(w, len(index)) for w in doc] for doc in tokens]
                new = list(islice(reversed(index), len(index) - len(known)))[::-1]
                if new:
                    known = np.concatenate([known, model.log_probabilities(new)])
                for doc in codes:
                    if not doc:
                        found.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    total = known[doc].sum(axis=0)
                    best = int(total.argmax())
                    found.append(model.languages[best])
                    scores.append(float(1 / np.exp(np.maximum(total - total[best], -700)).sum()))
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "lang_score"])

    result = docs.withColumn("_language", judged(F.col("text").cast("string")))
    return result.withColumns({"lang_pred": F.col("_language.lang_pred"), "lang_score": F.col("_language.lang_score")}).drop("_language")


def _held_out() -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def identify_documents(docs: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """Learn from the labelled three quarters of ``docs``, then predict the language of all."""
    path = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return identify(docs, train(docs.where(~_held_out()), path))


def drop_unknown_languages(docs: DataFrame, min_score: float = 0.5, vocabulary_dir: str | None = None) -> DataFrame:
    """The documents whose text is in one of the learned languages; columns stay as they are."""
    found = identify_documents(docs.select(F.struct("*").alias("row"), "doc_id", "text", "lang"), vocabulary_dir)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= min_score)).select("row.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    return identify_documents(docs).select("doc_id", _held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
