"""Vectorised word hashing over Arrow text columns.

Words are maximal runs of bytes other than space and the five ASCII control
characters from tab to carriage return. Every word of a batch is hashed with a
handful of numpy passes over the raw UTF-8 buffer, so a text costs a few
nanoseconds a byte and no Python object per word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 17


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection), so that every bit depends on all."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word bytes, a random value per byte (A-Z as a-z), powers of a base and of its inverse."""
    is_word = np.ones(256, dtype=bool)
    is_word[list(SPACES)] = False
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    values = mix(folded + np.uint64(0x9E3779B97F4A7C15))
    base = 0x9DDFEA08EB382D69
    inverse = pow(base, -1, 1 << 64)

    def powers(b: int) -> np.ndarray:
        steps = np.full(SLICE_BYTES + 1, b, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return is_word, values, powers(base), powers(inverse)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word, A-Z taken as a-z.

    Returns the hashes of all words in order, and for each text the position
    of its first word (one more entry closes the last text). Null and empty
    texts have no words.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    is_word, values, powers, inverses = _tables()
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = (int(bounds[0]), int(bounds[-1])) if len(texts) else (0, 0)
    if last == first:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    raw = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[first:last]
    inner = bounds - first
    inside = is_word[raw]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    # A text's end also ends its last word.
    begins = inner[:-1][inner[:-1] < len(raw)]
    opens[begins] = inside[begins]
    ends = inner[1:][inner[1:] > 0] - 1
    closes[ends] = inside[ends]
    start, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        origin = int(start[at])
        to = max(at + 1, int(np.searchsorted(stop, origin + SLICE_BYTES, side="right")))
        if int(stop[to - 1]) - origin > SLICE_BYTES:  # one word longer than a slice
            hashes[at] = _long_word(values[raw[origin : int(stop[at])]], powers)
            at += 1
            continue
        part = values[raw[origin : int(stop[to - 1])]]
        part *= powers[: len(part)]
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(part, dtype=np.uint64)])
        a, b = start[at:to] - origin, stop[at:to] - origin
        hashes[at:to] = (sums[b] - sums[a]) * inverses[a]
        at = to
    return mix(hashes), np.searchsorted(start, inner).astype(np.int64)


def _long_word(values: np.ndarray, powers: np.ndarray) -> np.uint64:
    total = np.zeros(1, dtype=np.uint64)
    for i in range(0, len(values), SLICE_BYTES):
        part = values[i : i + SLICE_BYTES]
        total = mix(total) + np.sum(part * powers[: len(part)], dtype=np.uint64)
    return total[0]


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The distinct hashed ``width``-word shingles of each text, sorted.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    hashes, firsts = word_hashes(texts)
    n = len(hashes)
    weights = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    full = np.zeros(max(0, n - width + 1), dtype=np.uint64)
    for k in range(width):
        full += hashes[k : k + len(full)] * weights[k]
    full = mix(full)
    out = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(full[a : b - width + 1]))
        elif b > a:
            out.append(mix(np.sum(hashes[a:b] * weights[: b - a], dtype=np.uint64, keepdims=True)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
