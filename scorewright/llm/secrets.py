"""Secrets in texts: fixed patterns, and a character network for what these miss.

Patterns find credentials with a telling name or form. Any other long mixture
of letters and digits is a candidate, which a small convolutional network reads
together with the characters around it. The patterns' own findings teach it
what a secret looks like, both in place and put into the surroundings of other
candidates, so that telling names aren't all it learns. Other candidates teach
what isn't a secret, but for those that look like one by themselves. A fixed set
of examples joins them, so that small tables have a network too. Its scores
are calibrated on labelled findings that it has not learned from, and the
threshold is the highest that still finds the wanted share of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.storage import saved, table

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
BEFORE, AFTER = 24, 8

# Findings to learn from, of each label at most, and the longest of them. All are judged, however long.
SAMPLE_FINDINGS = 2000
LONGEST_LEARNED = 1000
# Characters that the network reads at once.
WINDOW = 512
# Examples of each form that join them.
EXAMPLES = 30
RECALL = 0.98
WIDTH, FILTERS, STEPS, BATCH, RATE = 5, 24, 400, 64, 0.01
# Printable ASCII, one code for the rest, and the same again for the surroundings; 0 is empty.
CODES = 2 * 96 + 1

SCANNED = "doc_id long, base array<struct<kind:string,start:int,stop:int>>, candidates array<struct<start:int,stop:int,codes:binary,secret:boolean>>"


def base_findings(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, stop) of each pattern's leftmost matches that don't overlap, by start."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def encoded(text: str, start: int, stop: int) -> bytes:
    """Codes of a candidate and its surroundings."""
    window = text[max(0, start - BEFORE) : stop + AFTER].encode("ascii", "replace")
    codes = np.frombuffer(window, dtype=np.uint8).astype(np.int64)
    codes = np.where((codes >= 32) & (codes < 127), codes - 31, 96)
    at = min(start, BEFORE)
    codes[:at] += 96
    codes[at + stop - start :] += 96
    return codes.astype(np.uint8).tobytes()


def scan_text(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[int, int, bytes, bool]]]:
    """Base findings, and candidates with their codes and whether a base finding covers part of them."""
    long = [w for w in text.split() if len(w) >= 16]
    if not long and ":" not in text and "=" not in text:
        return [], []
    base, candidates = base_findings(text), []
    if any(re.search("[0-9]", w) for w in long):
        for m in CANDIDATE.finditer(text):
            if re.search("[0-9]", m[0]):
                candidates.append((*m.span(), encoded(text, *m.span()), any(a < m.end() and b > m.start() for _, a, b in base)))
    return base, candidates


@dataclass
class Network:
    """One convolution over characters, its maximum over the text, and a logistic output.

    A character's code picks a row of ``kernel``, so no characters are expanded
    into vectors.
    """

    kernel: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 1.0

    def _pooled(self, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps = codes.shape[1] - WIDTH + 1
        sums = self.bias + sum(self.kernel[k][codes[:, k : k + steps]] for k in range(WIDTH))
        # What fills up short findings doesn't count.
        sums[np.arange(steps) > np.maximum(lengths - WIDTH, 0)[:, None]] = -np.inf
        at = sums.argmax(axis=1)
        return np.maximum(np.take_along_axis(sums, at[:, None], axis=1)[:, 0], 0), at

    def raw(self, findings: list[bytes]) -> np.ndarray:
        """Scores of findings.

        Long ones pass in windows that overlap, so that no step of the
        convolution is missed; the maximum over these is the whole's.
        """
        step = WINDOW - WIDTH + 1
        windows = [(f[at : at + WINDOW], i) for i, f in enumerate(findings) for at in range(0, max(1, len(f) - WIDTH + 1), step)]
        windows.sort(key=lambda w: len(w[0]))
        pooled = np.zeros((len(findings), len(self.bias)))
        for at in range(0, len(windows), BATCH):
            part = windows[at : at + BATCH]
            np.maximum.at(pooled, [i for _, i in part], self._pooled(*padded([w for w, _ in part]))[0])
        return pooled @ self.output[:-1] + self.output[-1]

    def probabilities(self, findings: list[bytes]) -> np.ndarray:
        a, b = self.scale
        return 1 / (1 + np.exp(-np.clip(a * self.raw(findings) + b, -30, 30)))


def padded(findings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The codes of findings, filled up to the longest, and their lengths."""
    codes = np.zeros((len(findings), max(WIDTH, *map(len, findings))), dtype=np.int64)
    for row, f in zip(codes, findings):
        row[: len(f)] = np.frombuffer(f, dtype=np.uint8)
    return codes, np.array([len(f) for f in findings])


def _split(finding: bytes) -> tuple[bytes, bytes, bytes]:
    """What stands before a candidate, the candidate, and what stands after it."""
    inside = np.flatnonzero(np.frombuffer(finding, dtype=np.uint8) <= 96)
    return finding[: inside[0]], finding[inside[0] : inside[-1] + 1], finding[inside[-1] + 1 :]


def _fit(findings: list[bytes], secret: np.ndarray, rng: np.random.Generator) -> Network:
    """Cross-entropy by Adam steps, on as many secrets as others."""
    weights = [rng.normal(0, 0.1, (WIDTH, CODES, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.1, FILTERS + 1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    sides = [np.flatnonzero(secret == s) for s in (False, True)]
    for step in range(1, STEPS + 1):
        rows = np.concatenate([rng.choice(side, BATCH // 2) for side in sides])
        codes, lengths = padded([findings[i] for i in rows])
        pooled, at = Network(*weights)._pooled(codes, lengths)
        error = (1 / (1 + np.exp(-(pooled @ weights[2][:-1] + weights[2][-1]))) - secret[rows]) / len(rows)
        back = error[:, None] * weights[2][:-1] * (pooled > 0)
        kernel = np.zeros_like(weights[0])
        for k in range(WIDTH):
            np.add.at(kernel[k], (np.take_along_axis(codes, at + k, axis=1), np.arange(FILTERS)), back)
        for w, g, (m, v) in zip(weights, (kernel, back.sum(axis=0), np.append(error @ pooled, error.sum())), moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Network(*weights)


def train_network(findings: list[bytes], secret: np.ndarray, recall: float = RECALL, seed: int = 5) -> Network | None:
    """Fit on two thirds of the findings; calibrate and set the threshold on the rest.

    None if no finding is clearly harmless.
    """
    rng = np.random.default_rng(seed)
    held = np.arange(len(findings)) % 3 == 2
    values = [_split(f)[1] for f in findings]
    # Others that look like a secret by themselves may be secrets without a
    # name. Each half is judged by a network that has learned from the other.
    half, clear = rng.random(len(findings)) < 0.5, secret.copy()
    for side in (half, ~half):
        if secret[~side].any() and not secret[~side].all():
            alone = _fit([v for v, s in zip(values, side) if not s], secret[~side], rng)
            clear[side] |= alone.probabilities([v for v, s in zip(values, side) if s]) < 0.5
    others = [f for f, s, c in zip(findings, secret, clear) if c and not s] or [b""]
    moved = []
    for i in np.flatnonzero(secret):
        before, _, after = _split(o) if (o := others[rng.integers(len(others))]) else (b"", b"", b"")
        moved.append(before + values[i] + after)
    findings = [f for f, c in zip(findings, clear) if c] + moved
    held = np.append(held[clear], held[secret])
    secret = np.append(secret[clear], np.ones(len(moved), dtype=bool))
    if secret[~held].all():
        return None
    net = _fit([f for f, h in zip(findings, held) if not h], secret[~held], rng)
    score, truth = net.raw([f for f, h in zip(findings, held) if h]), secret[held].astype(float)
    a, b = 1.0, 0.0
    for _ in range(500):  # logistic calibration by gradient steps
        error = 1 / (1 + np.exp(-np.clip(a * score + b, -30, 30))) - truth
        a, b = a - 0.05 * float((error * score).mean() + 0.01 * (a - 1)), b - 0.05 * float(error.mean())
    net.scale = (a, b)
    known = np.sort(net.probabilities([f for f, h, s in zip(findings, held, secret) if h and s]))
    net.threshold = float(known[int((1 - recall) * len(known))])
    return net


def example_findings() -> dict[bytes, bool]:
    """Labelled findings that are the same for every table.

    Secrets are random keys behind a telling name: letters and digits, capitals
    and digits, base64, and short hexadecimal ones. Harmless are dated titles,
    file paths, numbered sections, versioned packages and long numbers.
    """
    rng = np.random.default_rng(11)
    digits, small = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    drawn = lambda letters, least, most: "".join(rng.choice(list(letters), rng.integers(least, most + 1)))
    word = lambda: str(rng.choice(["report", "summer", "archive", "customer", "release", "overview", "index", "market", "weather", "library", "garden", "history"]))
    number = lambda most: str(rng.integers(1, most))
    keys = [small + small.upper() + digits, small.upper() + digits, small + small.upper() + digits + "+/", "abcdef" + digits]
    names = ["password", "secret", "token", "api_key"]
    texts = [f"the {rng.choice(names)} = {drawn(k, 20, 31)}0 is set" for k in keys for _ in range(EXAMPLES)]
    for _ in range(EXAMPLES):
        texts += [
            f"read {word()}-{word()}-20{number(90)}-{number(13)}-{number(29)} first",
            f"open /{word()}/{word()}/{word()}_{number(1000)} there",
            f"see {word()}-{number(50)}-{word()}-{number(50)}-{word()} for more",
            f"with {word()}-{word()}-v{number(20)}-{number(20)}-{word()} installed",
            f"order {drawn(digits, 16, 20)} was sent",
        ]
    return {codes: secret for t in texts for _, _, codes, secret in scan_text(t)[1]}


def _labelled_sample(scanned: DataFrame, most: int) -> tuple[list[bytes], np.ndarray]:
    """The examples and at most about ``most`` distinct findings of each label, picked by hash."""
    found = scanned.select(F.explode("candidates").alias("c")).select("c.codes", "c.secret").distinct()
    sizes = {r["secret"]: r["count"] for r in found.groupBy("secret").count().collect()}
    share = F.when(F.col("secret"), most / sizes.get(True, 1)).otherwise(most / sizes.get(False, 1))
    rows = found.where(F.shiftrightunsigned(F.xxhash64("codes"), 1) / float(1 << 63) < share).where(F.length("codes") <= LONGEST_LEARNED).collect()
    labelled = [*example_findings().items(), *((bytes(r["codes"]), r["secret"]) for r in rows)]
    labelled.sort(key=lambda f: hashlib.sha256(f[0]).digest())
    return [f for f, _ in labelled], np.array([s for _, s in labelled], dtype=bool)


def find_secrets(docs: DataFrame, sample: int = SAMPLE_FINDINGS, recall: float = RECALL) -> DataFrame:
    """(doc_id, findings) for every row: findings of kind, start and stop, by start, then kind.

    Positions count code points. The network adds findings of kind ``model``
    that no pattern's finding overlaps. Null and empty texts have no findings,
    and repeated rows have theirs each.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [scan_text(t or "") for t in part.column(1).to_pylist()]
                base = [[dict(zip(("kind", "start", "stop"), f)) for f in b] for b, _ in found]
                candidates = [[dict(zip(("start", "stop", "codes", "secret"), f)) for f in c] for _, c in found]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(base, schema[0]), pa.array(candidates, schema[1])], names=["doc_id", "base", "candidates"])

    schema = (
        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])),
        pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("codes", pa.binary()), ("secret", pa.bool_())])),
    )
    scanned = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(scan, SCANNED), "secrets")
    findings, secret = _labelled_sample(scanned, sample)
    net = train_network(findings, secret, recall)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            open_ones = [(i, c) for i, r in enumerate(rows) for c in r["candidates"] if not c["secret"]]
            if net is not None and open_ones:
                for (i, c), p in zip(open_ones, net.probabilities([c["codes"] for _, c in open_ones])):
                    if p >= net.threshold:
                        rows[i]["base"].append({"kind": "model", "start": c["start"], "stop": c["stop"]})
            found = [sorted(r["base"], key=lambda f: (f["start"], KINDS.index(f["kind"]))) for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, schema[0])], names=["doc_id", "findings"])

    return scanned.mapInArrow(judge, "doc_id long, findings array<struct<kind:string,start:int,stop:int>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = find_secrets(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    listed = lambda fs: F.array_join(F.transform(fs, lambda f: F.concat_ws(":", f["kind"], f["start"], f["stop"])), ",")
    base = F.filter("findings", lambda f: f["kind"] != "model")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]], F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"), count("model").alias("n_model")
    )
