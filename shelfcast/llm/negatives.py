"""Hard negatives for contrastive training, by the threshold algorithm.

A shard of vectors keeps one list per dimension, sorted by that component.  An
anchor reads every list from the end that its own component's sign prefers, and
scores each vector it meets in full.  What it hasn't met can't score more than
the anchor's product with the components it has read to.  It stops once this
threshold falls strictly below the last place wanted, so that ties are never
missed.  All scores are whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard and anchors in a block, about: a task holds one of each.
SHARD = 20_000
BLOCK = 4_000
POSITIVES = 5
NEGATIVES = 3
#: A negative scores at least and at most so many percent of its positive.
LOWEST, HIGHEST = 50, 95
#: Components are scaled by this and rounded down.
SCALE = 256
_FIRST_DEPTH = 16
_MANY = 0.2


class SortedLists:
    """Candidates in the order of their ids, with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable").T.copy()
        self.real = self.vectors.astype(np.float64)
        self.largest = float(np.abs(self.real).max(initial=0))

    def scores(self, anchor: np.ndarray, places: np.ndarray | None = None) -> np.ndarray:
        """Inner products with the candidates at ``places``, or with all; in floating point, which is faster, while that is exact."""
        some = slice(None) if places is None else places
        if self.largest * float(np.abs(anchor.astype(np.float64)).sum()) < 2**53:
            return (self.real[some] @ anchor.astype(np.float64)).astype(np.int64)
        return self.vectors[some] @ anchor

    def search(self, anchor: np.ndarray, allowed: np.ndarray, enough: Callable[[np.ndarray, np.ndarray, float], bool]) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``allowed`` candidates met until ``enough(places, scores, threshold)``.

        Once a search has met ``_MANY`` of all candidates, scoring the rest at once is less work than reading on.
        """
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        used = np.concatenate([up, down])
        met = np.zeros(len(self.ids), bool)
        found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        depth, n = 0, len(self.ids)
        while len(used) and np.count_nonzero(met) < _MANY * n:
            further = min(max(2 * depth, _FIRST_DEPTH), n)
            new = np.zeros(n, bool)
            new[self.lists[up, n - further : n - depth]] = True
            new[self.lists[down, depth:further]] = True
            new &= ~met
            met |= new
            new = np.flatnonzero(new & allowed)
            found, scores = np.append(found, new), np.append(scores, self.scores(anchor, new))
            depth = further
            last = np.concatenate([self.lists[up, n - depth], self.lists[down, depth - 1]])
            threshold = int(self.vectors[last, used] @ anchor[used])
            if depth == n or enough(found, scores, threshold):
                return found, scores
        found = np.flatnonzero(allowed)
        return found, self.scores(anchor)[found]


def _best(found: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` highest scores, ties to the smaller place."""
    if len(found) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= least)
        return some[np.lexsort((found[some], -scores[some]))[:k]]
    return np.lexsort((found, -scores))[:k]


def best_scores(lists: SortedLists, anchor: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` allowed candidates that score highest."""

    def enough(found: np.ndarray, scores: np.ndarray, threshold: int) -> bool:
        return len(found) >= k and threshold < np.partition(scores, len(scores) - k)[len(scores) - k]

    found, scores = lists.search(anchor, allowed, enough)
    best = _best(found, scores, k)
    return found[best], scores[best]


def best_in_windows(
    lists: SortedLists, anchor: np.ndarray, allowed: np.ndarray, positives: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each positive's score, the ``k`` allowed candidates that score highest among ``LOWEST`` to ``HIGHEST`` percent of it."""
    low, high = -(-LOWEST * positives // 100), HIGHEST * positives // 100

    def enough(found: np.ndarray, scores: np.ndarray, threshold: int) -> bool:
        for a, b in zip(low, high):
            if a <= b and threshold >= a:
                inside = scores[(scores >= a) & (scores <= b)]
                if len(inside) < k or threshold >= np.partition(inside, len(inside) - k)[len(inside) - k]:
                    return False
        return True

    found, scores = lists.search(anchor, allowed, enough) if (low <= high).any() else (np.empty(0, np.int64),) * 2
    out = []
    for a, b in zip(low, high):
        inside = np.flatnonzero((scores >= a) & (scores <= b))
        best = inside[_best(found[inside], scores[inside], k)]
        out.append((found[best], scores[best]))
    return out


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors as rows of ``size`` whole numbers; shorter ones end in zeros."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), size), np.int64)
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out


def _widest(*tables: pa.Table) -> int:
    return max(int(t["vector"].combine_chunks().value_lengths().to_numpy().max()) for t in tables)


def _positives(shard: pa.Table, block: pa.Table) -> pa.Table:
    out = [(np.empty(0, np.int64),) * 3]
    if len(shard) and len(block):
        size = _widest(shard, block)
        lists = SortedLists(shard["vec_id"].to_numpy(), shard["label"].to_numpy(), _matrix(shard["vector"], size))
        for anchor_id, anchor in zip(block["vec_id"].to_numpy(), _matrix(block["vector"], size)):
            found, scores = best_scores(lists, anchor, lists.ids != anchor_id, POSITIVES)
            out.append((np.full(len(found), anchor_id), lists.ids[found], scores))
    return pa.table([np.concatenate(c) for c in zip(*out)], names=["anchor_id", "positive_id", "positive_score"])


def _negatives(shard: pa.Table, block: pa.Table) -> pa.Table:
    out = [(np.empty(0, np.int64),) * 5]
    if len(shard) and len(block):
        size = _widest(shard, block)
        lists = SortedLists(shard["vec_id"].to_numpy(), shard["label"].to_numpy(), _matrix(shard["vector"], size))
        anchors = zip(*(block[c].to_pylist() for c in ("vec_id", "label", "positives")), _matrix(block["vector"], size))
        for anchor_id, label, positives, anchor in anchors:
            wanted = np.array([p["positive_score"] for p in positives], np.int64)
            windows = best_in_windows(lists, anchor, lists.labels != label, wanted, NEGATIVES)
            for positive, (found, scores) in zip(positives, windows):
                same = np.ones(len(found), np.int64)
                out.append((same * anchor_id, same * positive["positive_id"], same * positive["positive_score"], lists.ids[found], scores))
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    return pa.table([np.concatenate(c) for c in zip(*out)], names=names)


def labelled_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector``: usable rows of ``vectors(vec_id, embedding, label)``, components as whole numbers.

    Rows with a null id, label or vector, or with a component that is null or
    not finite, are left out.  Of rows that share a ``vec_id`` the smallest by
    label, then vector, stays.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    whole = F.transform(x, lambda c: F.floor(c * SCALE))
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row")
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(one).select("vec_id", "row.*")


def hard_negatives(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """Vectors of another label that an anchor scores nearly as high as one of its positives.

    Both inputs are ``vec_id, label, vector`` as from :func:`labelled_vectors`,
    without repeated ids; the anchors are rows of ``vectors``.  Scores are inner products,
    exact while they fit into 64 bits; a shorter vector counts as if it ended in
    zeros.  An anchor's positives are the ``POSITIVES`` other vectors of its
    label that score highest.  For each, the ``NEGATIVES`` highest scores of
    other labels among ``LOWEST`` to ``HIGHEST`` percent of the positive's are
    returned: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Ties go to the smaller id.  Every anchor is held against every shard, in blocks.
    """
    shards, blocks = vectors.count() // SHARD + 1, anchors.count() // BLOCK + 1
    # Both sides of a cogroup need keys of one type: equal numbers of other types are dealt to other tasks.
    own_shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard")
    own_block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block")
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    dealt = vectors.select("*", own_shard).select("*", every_block)

    by = ["shard", "block", "label"]
    met = (
        dealt.groupBy(*by)
        .cogroup(anchors.select("*", own_block).select("*", every_shard).groupBy(*by))
        .applyInArrow(_positives, "anchor_id long, positive_id long, positive_score long")
    )
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = (
        met.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= POSITIVES)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    )
    asking = anchors.join(positives, "vec_id").select("*", own_block).select("*", every_shard)
    asking = asking.toDF(*asking.columns)  # new column identities: both sides stem from the same vectors
    found = (
        dealt.groupBy("shard", "block")
        .cogroup(asking.groupBy("shard", "block"))
        .applyInArrow(_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEGATIVES)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
