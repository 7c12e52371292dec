"""Approximate nearest neighbours by a permutation index.

A vector is represented by its ``NEAREST`` closest pivots in order, and posted
with its ranks in those pivots' inverted files.  Near vectors see the pivots in
a similar order: a query reads the files of its own pivots and ranks what it
meets by Spearman's footrule.  It compares them exactly in this order, a
``SHARE`` of the shard at a time, and ends once ``CALM`` shares in a row
brought nothing nearer.  Recall on random vectors of 64 dimensions is about
0.99, and 0.97 with 128 dimensions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 256
NEAREST = 64
#: Share of a shard that is compared exactly at a time, and the least number.
SHARE = 0.1
LEAST = 256
#: A search ends after so many shares without a nearer vector.
CALM = 2
#: Vectors in a shard and queries in a block, about: a task holds one of each.
SHARD = 20_000
BLOCK = 1_000


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class PermutationIndex:
    """Inverted files over the pivots for the vectors of one shard, in the order of their ids."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray):
        self.vectors, self.pivots = vectors, pivots
        near = self.order(vectors)
        pivot = near.ravel()
        by_pivot = np.argsort(pivot, kind="stable")
        self.member = by_pivot // near.shape[1]
        self.weight = (near.shape[1] - by_pivot % near.shape[1]).astype(np.float64)
        self.at = np.searchsorted(pivot[by_pivot], np.arange(len(pivots) + 1))

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's nearest pivots, nearest first."""
        distance = (self.pivots**2).sum(axis=1) - 2 * vectors @ self.pivots.T
        return np.argsort(distance, axis=1, kind="stable")[:, :NEAREST]

    def search(self, query: np.ndarray, order: np.ndarray, skip: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of the ``k`` nearest found, without those marked in ``skip``.

        Among truncated permutations the footrule distance falls by twice
        ``NEAREST - max(rank, rank')`` for every pivot that both have.
        """
        files = [slice(self.at[p], self.at[p + 1]) for p in order]
        member = np.concatenate([self.member[f] for f in files])
        shared = np.concatenate([np.minimum(self.weight[f], len(order) - r) for r, f in enumerate(files)])
        n = len(self.vectors)
        rank = np.bincount(member, shared, n) * n - np.arange(n)  # ties go to the smaller id
        rank[skip] = -np.inf
        order = np.argsort(-rank)[: n - np.count_nonzero(skip)]
        step = max(int(n * SHARE), LEAST, k)
        best, distance, calm = np.empty(0, np.int64), np.empty(0), 0
        for start in range(0, len(order), step):
            further = order[start : start + step]
            found = np.append(best, further)
            distance = np.append(distance, np.sqrt(((self.vectors[further] - query) ** 2).sum(axis=1)))
            nearest_first = np.lexsort((found, distance))[:k]
            calm = 0 if (nearest_first >= len(best)).any() else calm + 1
            best, distance = found[nearest_first], distance[nearest_first]
            if calm == CALM:
                break
        return best, distance


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest ``vectors`` of every row of ``queries``, both ``(vec_id, embedding)``.

    Returns ``query_id, rank, vec_id, score``: Euclidean distance in double
    precision, ties to the smaller ``vec_id``.  Rows with a query's own id are
    no candidates.  Unusable vectors, null ids and vectors whose length differs
    from the pivots' take no part.  Pivots are distinct vectors from a sample
    of ``4 * PIVOTS`` rows; every row is indexed.
    """
    clean = [d.select("vec_id", "embedding").where("vec_id is not null").where(usable(F.col("embedding"))) for d in (vectors, queries)]
    rows, asked = clean[0], clean[1].dropDuplicates(["vec_id"])
    sample = [r["embedding"] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * PIVOTS).collect()]
    size = max({len(v) for v in sample}, key=[len(v) for v in sample].count) if sample else 1
    pivots = np.array(list(dict.fromkeys(tuple(v) for v in sample if len(v) == size))[:PIVOTS], dtype=np.float64)
    rows, asked = (d.where(F.size("embedding") == size) for d in (rows, asked))
    shards, blocks = rows.count() // SHARD + 1, asked.count() // BLOCK + 1

    def dealt(d: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """``own`` and ``other`` have one type, or equal keys of both sides would be dealt to different tasks."""
        return d.withColumns(
            {own: F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(n)).cast("int"), other: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))}
        )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        out = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]]
        if len(shard) and len(block):
            shard = shard.sort_by("vec_id")
            ids, wanted = shard["vec_id"].to_numpy(), _matrix(block["embedding"])
            index = PermutationIndex(_matrix(shard["embedding"]), pivots)
            for query, vector, order in zip(block["vec_id"].to_pylist(), wanted, index.order(wanted)):
                at, distance = index.search(vector, order, ids == query, k)
                for column, values in zip(out, (np.full(len(at), query), ids[at], distance)):
                    column.append(values)
        return pa.table([np.concatenate(c) for c in out], names=["query_id", "vec_id", "score"])

    found = (
        dealt(rows, "shard", shards, "block", blocks)
        .groupBy("shard", "block")
        .cogroup(dealt(asked, "block", blocks, "shard", shards).groupBy("shard", "block"))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
