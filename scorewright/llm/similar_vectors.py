"""Exact top-k search by inner product over an impact-ordered index.

Vectors are quantised to integers. A block of vectors is indexed by posting
segments: the vectors that have one value in one dimension. Queries take the
segments in order of descending absolute value, adding each segment's share to
its vectors' scores. Once what is left cannot lift any but a few vectors into a
query's result, which the Cauchy-Schwarz inequality proves from the length of
the unread rest, the search stops and scores those few exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.llm.storage import saved, table

SCALE = 64
TOP = 20
EVERY = 20
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048
TILE = 64
# Shares of the postings after which to try the proof, and members per query that are few.
PROOF_AT = (0.6, 0.75, 0.9)
FEW = 200


class ImpactIndex:
    """Posting segments of a block of vectors (one row each), largest impacts first."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        rows, dims = np.nonzero(vectors)
        values = vectors[rows, dims]
        order = np.lexsort((dims, values, -np.abs(values)))
        self.rows, dims, values = rows[order], dims[order], values[order]
        new = np.flatnonzero((np.diff(values) != 0) | (np.diff(dims) != 0)) + 1
        self.starts = np.r_[0, new, len(values)] if len(values) else np.zeros(1, dtype=np.int64)
        self.dims, self.values = dims[self.starts[:-1]], values[self.starts[:-1]]
        # Segments before which to try the proof, and each vector's unread length then.
        self.rests = {}
        for share in PROOF_AT:
            at = int(np.searchsorted(self.starts, share * len(values)))
            if 0 < at < len(self.dims):
                unread = slice(self.starts[at], None)
                squares = np.bincount(self.rows[unread], weights=values[unread].astype(float) ** 2, minlength=len(vectors))
                self.rests[at] = np.sqrt(squares)

    def scores(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, exact score) of all that may be among a query's k best.

        ``own`` is the row of each query's own vector, or -1.
        """
        n, least = len(self.vectors), -(1 << 62)
        sums = np.zeros((n, len(queries)), dtype=queries.dtype)
        length = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        mine = np.flatnonzero(own >= 0)
        by_dim = np.ascontiguousarray(queries.T)

        def possible(slack: np.ndarray | None) -> np.ndarray:
            low = sums.astype(float) if slack is None else sums - slack
            low[own[mine], mine] = least
            bar = np.partition(low, n - k, axis=0)[n - k] if n > k else np.full(len(queries), least)
            may = (low if slack is None else low + 2 * slack) >= bar
            may[own[mine], mine] = False
            return may

        for s, (dim, value) in enumerate(zip(self.dims.tolist(), self.values.tolist())):
            if s in self.rests:
                # A little more than the bound, for rounding.
                may = possible(self.rests[s][:, None] * length * (1 + 1e-9) + 1e-6)
                if may.sum() <= FEW * len(queries):
                    break
            sums[self.rows[self.starts[s] : self.starts[s + 1]]] += value * by_dim[dim]
        else:
            may = possible(None)
        query, row = np.nonzero(may.T)
        return query, row, np.einsum("ij,ij->i", queries[query], self.vectors[row])


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, x): floor(scale * component); vectors with null or non-finite components go."""
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    x = F.transform("embedding", lambda v: F.floor(F.lit(float(scale)) * v.cast("double")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select("vec_id", x.alias("x")).groupBy("vec_id").agg(F.min("x").alias("x"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of up to ``width`` integers; what a shorter vector lacks is 0."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def nearest(vectors: DataFrame, every: int = EVERY, k: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best inner products of each query.

    Queries are the vectors whose vec_id is divisible by ``every``; all vectors
    but its own compete, ties going to the smaller vec_id. Queries and vectors
    meet in blocks of bounded size. Repeated vec_ids count once, with their
    smallest vector. Scores must fit 64 bits.
    """
    known = saved(quantised(vectors), "vectors")
    count, asked = known.agg(F.count(F.lit(1)), F.count_if(F.col("vec_id") % every == 0)).first()
    blocks, groups = -(-count // BLOCK_VECTORS) or 1, -(-asked // BLOCK_QUERIES) or 1
    place = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), F.col("vec_id")), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    searched = known.select("vec_id", "x", F.lit(False).alias("asks"), place(blocks, 1).alias("block"), each(groups).alias("group"))
    asking = known.where(F.col("vec_id") % every == 0).select("vec_id", "x", F.lit(True).alias("asks"), each(blocks).alias("block"), place(groups, 2).alias("group"))

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        asks = rows["asks"].to_numpy()
        ids = rows["vec_id"].to_numpy()
        sizes = np.diff(rows["x"].combine_chunks().offsets.to_numpy())
        x = _matrix(rows["x"], int(sizes.max()))
        most = float(np.abs(x).max(initial=0))
        x = x.astype(np.int32 if most * most * x.shape[1] < 2**31 else np.int64)
        queries, query_ids, ids = x[asks], ids[asks], ids[~asks]
        found = []
        if len(ids) and len(queries):
            index = ImpactIndex(x[~asks])
            own = np.searchsorted(ids, query_ids)
            own = np.where(ids[np.minimum(own, len(ids) - 1)] == query_ids, np.minimum(own, len(ids) - 1), -1)
            for at in range(0, len(queries), TILE):
                query, row, score = index.scores(queries[at : at + TILE], own[at : at + TILE], k)
                order = np.lexsort((row, -score.astype(np.int64), query))
                query, row, score = query[order], row[order], score[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < k
                found.append((query_ids[at + query[best]], ids[row[best]], score[best].astype(np.int64)))
        columns = [np.concatenate(c) if found else np.zeros(0, dtype=np.int64) for c in (zip(*found) if found else ((), (), ()))]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), [pa.array(c, pa.int64()) for c in columns])))

    best = searched.union(asking).groupBy("block", "group").applyInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(table(spark, folder, "embeddings"))
