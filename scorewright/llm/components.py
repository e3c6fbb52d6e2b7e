"""Connected components of a graph of links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node it can reach.

    Each pass gives a node the smallest root among its neighbours, then the
    root of that root, so long chains shrink by more than half a pass. Tables
    are written between passes. Minima are aggregated before the shuffle, and
    Spark splits the join of a node that very many others link to.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    roots = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("root")), "roots")
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        closer = roots.join(near, roots["node"] == near["a"]).select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("above"), F.col("root").alias("top"))
        moved = saved(closer.join(above, closer["root"] == above["above"]).select("node", "old", F.col("top").alias("root")), "roots")
        roots = moved.select("node", "root")
        if moved.where("old <> root").isEmpty():
            return roots
