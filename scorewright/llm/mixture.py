"""Mixing sources to target weights under a limit on repetition.

Each source gets a share of a word budget by its weight. No source is used more
than a set number of times over: what it cannot take is shared out among the
others by weight, until every target is feasible. Within a source all documents
are taken the same whole number of times, and a seeded choice of them once
more, so that the words taken meet the target to within one document. Built-in
Spark functions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.llm.storage import saved, table, words

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET = 1.5
MAX_EPOCHS = 2.0
SEED = 17
# The seeded order of a source's documents is first summed in this many steps.
STEP_BITS = 12


def _draw(seed: int) -> Column:
    """A document's place in the seeded order: 63 random bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, max_epochs: float) -> DataFrame:
    """(source, source_size, target) from one row per source with its size.

    Water-filling in closed form: in the order of limit by weight, a source is
    full if its share of what those before it leave over reaches its limit.
    The windows see one row per source, never documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    rest = (F.lit(budget) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    leveled = (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("level", rest)
        .withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    )
    level = F.min_by(F.when(~F.col("full"), F.col("level")), F.when(~F.col("full"), F.col("limit") / F.col("weight"))).over(everything)
    return leveled.withColumn("level", level).select(
        "source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", F.col("level") * F.col("weight"))).alias("target")
    )


def plan_mixture(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget: float = BUDGET,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """What each source gives, and the size of each document.

    Returns (source, source_size, target, whole, cut) and (doc_id, source,
    size, draw): a document is taken ``whole`` times, and once more if its
    ``draw`` is at most ``cut``.
    """
    sized = saved(docs.select("doc_id", F.col("source").cast("string").alias("source"), F.size(words(F.col("text"))).cast("long").alias("size"), _draw(seed).alias("draw")), "sizes")
    steps = saved(sized.groupBy("source", F.shiftright("draw", 63 - STEP_BITS).alias("step")).agg(F.sum("size").alias("size")), "size-steps")
    targets = source_targets(steps.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + F.lit(1e-9))).otherwise(0)
    plan = saved(targets.withColumn("whole", whole).withColumn("part", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))), "targets")

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    upto = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    summed = steps.withColumn("upto", F.sum("size").over(upto)).alias("s")
    p = plan.alias("p")
    # The one step of each source in which the wanted part is reached.
    reached = (
        summed.join(p, same(summed, p))
        .where("p.part > 0 AND s.upto >= p.part AND s.upto - s.size < p.part")
        .select("s.source", "s.step", "p.part", (F.col("s.upto") - F.col("s.size")).alias("before"))
    )
    d, r = sized.alias("d"), saved(reached, "steps-reached").alias("r")
    inside = Window.partitionBy("source").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        d.join(r, same(d, r) & (F.shiftright(d["draw"], 63 - STEP_BITS) == r["step"]))
        .select("d.source", "d.draw", "d.doc_id", "d.size", "r.part", "r.before", "r.step")
        .withColumn("upto", F.col("before") + F.sum("size").over(inside))
        .groupBy("source")
        # Take the document that crosses the target if that comes nearer to it.
        .agg(F.coalesce(F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("part"), F.col("draw"))), F.shiftleft(F.min("step"), 63 - STEP_BITS) - 1).alias("cut"))
        .alias("c")
    )
    full = p.join(cuts, same(p, cuts), "left").select("p.source", "p.source_size", "p.target", "p.whole", F.coalesce("c.cut", F.lit(-1)).alias("cut"))
    return saved(full, "mixture"), sized


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mixture takes it.

    Documents of a null source form a source of their own. Texts that are null
    or without words have size 0 and weigh nothing; they are taken like others.
    Rows with equal doc_id are taken alike. All columns are kept.
    """
    plan, _ = plan_mixture(docs, **options)
    plan = plan.select(F.col("source").alias("_source"), F.col("whole").alias("_whole"), F.col("cut").alias("_cut"))
    taken = F.col("_whole") + (_draw(options.get("seed", SEED)) <= F.col("_cut")).cast("long")
    rows = docs.join(plan, docs["source"].cast("string").eqNullSafe(plan["_source"]), "left")
    once_each = F.explode(F.when(taken > 0, F.sequence(F.lit(1), taken.cast("int"))))
    return rows.withColumn("_copy", once_each).select(*[docs[c] for c in docs.columns])


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its source's target and how many of its words the mix takes."""
    plan, sized = plan_mixture(table(spark, folder, "documents"))
    s, p = sized.alias("s"), plan.alias("p")
    copies = F.col("p.whole") + (F.col("s.draw") <= F.col("p.cut")).cast("long")
    return s.join(p, s["source"].eqNullSafe(p["source"])).select("s.doc_id", "s.size", "p.source_size", "p.target", (F.col("s.size") * copies).alias("taken"), "s.source", copies.alias("copies"))
