"""Quality rules per document, and verdicts on the hosts that documents come from.

Each document is held against simple rules on its own text. A host whose
documents mostly fail is rejected as a whole. Because a host with three
documents tells little, its failure rate is drawn towards the rate of all hosts
by a beta prior fitted to the hosts themselves. Everything is built-in Spark
functions; a text never leaves its row, and only one narrow row per document is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.storage import let, saved, table, words

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_SYMBOLS_PERCENT = 50
MAX_DUPLICATE_LINES_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.5
PRIOR_WEIGHT_RANGE = (2.0, 1000.0)


def repeated_words(tokens: Column) -> Column:
    """How many words stand in a five-word window that the text holds at least twice."""

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

        def total(starts: Column) -> Column:
            steps = F.transform(starts, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return let(let(placed, repeated), total)

    any_repeat = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)
    return F.when(F.size(tokens) > WINDOW, let(windows(tokens), any_repeat)).otherwise(0).cast("long")


def document_rules(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """One row per document: its counts and whether it fails the rules.

    A null text counts as empty. A duplicate line has a word and equals an
    earlier line of the same text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "doc_id",
        F.col(host_col).cast("string").alias("host"),
        let(
            words(F.col("text")),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                repeated_words(w).alias("n_repeat_words"),
            ),
        ).alias("w"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("l"),
    )
    n = F.col("w.n_words")
    base_failed = (n < MIN_WORDS) | (100 * F.col("w.n_repeat_words") > MAX_REPEAT_PERCENT * n)
    failed = base_failed | (100 * F.col("n_symbols") > MAX_SYMBOLS_PERCENT * n) | (100 * F.col("l.dup") > MAX_DUPLICATE_LINES_PERCENT * F.col("l.n"))
    return counted.select(
        "doc_id", "host", "w.n_words", "w.word_chars", "n_symbols", F.col("l.dup").alias("n_dup_lines"), "w.n_repeat_words",
        base_failed.alias("base_failed"), failed.alias("failed"),
    )


def host_verdicts(rules: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """(host, host_documents, host_failure_rate, host_kept) from rows with host and failed.

    The rate is the posterior mean under a beta prior whose mean and weight
    are fitted by moments to the raw rates of all hosts. Null hosts have none.
    """
    hosts = saved(
        rules.where("host IS NOT NULL").groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("bad")),
        "hosts",
    )
    # One row of sums over the hosts, whatever their number.
    size, bad, square, hosts_n = hosts.agg(
        F.sum("n"), F.sum("bad"), F.sum(F.col("bad") * F.col("bad") / F.col("n")), F.count(F.lit(1))
    ).first()
    low, high = PRIOR_WEIGHT_RANGE
    mean, weight = 0.5, low
    if size:
        mean = (bad + 0.5) / (size + 1.0)
        # Spread of the rates between hosts, less what sampling alone explains.
        spread = (square - size * mean * mean) / size - mean * (1 - mean) * hosts_n / size
        weight = min(high, max(low, mean * (1 - mean) / spread - 1)) if spread > 0 else high
    rate = (F.col("bad") + mean * weight) / (F.col("n") + weight)
    return hosts.select("host", F.col("n").alias("host_documents"), rate.alias("host_failure_rate"), (rate <= max_rate).alias("host_kept"))


def judge_documents(docs: DataFrame, host_col: str = "source", max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per document: counts, base_failed, and kept after its host's verdict.

    Documents of a null host are judged by their own text alone. Repeated rows
    are judged each. An empty table gives an empty result. Columns other than
    doc_id, text and the host are ignored, whatever their names.
    """
    rules = saved(document_rules(docs, host_col), "document-rules")
    return rules.join(host_verdicts(rules, max_rate), "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))).alias("kept"),
        "host", "host_documents", "host_failure_rate",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and the final verdict for every document of a corpus."""
    return judge_documents(table(spark, folder, "documents"))
