"""Documents that share most of their word shingles: an exact Jaccard join by T-occurrence search.

1. Each document becomes a set of hashed five-word shingles.  Equal sets are
   one *class*, so copies cost nothing further.
2. In the hash order of their union, two sets with a Jaccard similarity of
   0.75 or more have two neighbouring common shingles somewhere, because at
   least three of four shingles are common.  Every set is posted under its
   first ``KEYS`` neighbouring pairs.  A linked pair misses all of them with a
   probability below 1e-15, and never if the sets have fewer pairs.
   Connected postings form *blocks*: a link never leaves its block.
3. Inside a block an inverted index answers, for each set, which others occur
   at least T times in its lists.  As in DivideSkip, short lists are merged
   into counts, and the long ones are only probed for candidates that can
   still reach T.  Large blocks are cut into tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import components
from shelfcast.llm.saved import saved
from shelfcast.llm.sieve import Sieve
from shelfcast.llm.words import mix, shingle_sets

PERCENT = 75
KEYS = 64
TILE = 4096
NO_ID = 2**63 - 1


def _set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a sorted set."""
    at = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return int(mix(np.sum(mix(shingles ^ mix(at)), dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def _keys(shingles: np.ndarray) -> np.ndarray:
    head = shingles[: KEYS + 1]
    return mix(head[:-1] * np.uint64(3) + mix(head[1:])).view(np.int64)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's set; of rows with equal sets in a partition, only the first has the set's keys."""
    known = set()
    for batch in batches:
        ids, sizes, keys = [], [], []
        for s in shingle_sets(batch["text"]):
            ids.append(_set_id(s) if len(s) else None)
            sizes.append(len(s))
            keys.append(None if ids[-1] in known else _keys(s))
            known.add(ids[-1])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_id"], pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "text_id", "set_id", "n_shingles", "keys"],
        )


def needed_overlap(a: np.ndarray | int, b: np.ndarray | int, percent: int = PERCENT):
    """The smallest intersection with which sets of sizes ``a`` and ``b`` link."""
    return -((-percent * (a + b)) // (100 + percent))


class Inverted:
    """Inverted lists of the shingles that two or more members share.

    Lists that hold a sixteenth of the members or more also get a row of
    ``present``, so that a probe of them is a lookup; those rows take at most
    sixteen bytes for each posting.
    """

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray):
        self.sizes = sizes
        order = np.argsort(shingles, kind="stable")
        self.owner = np.repeat(np.arange(len(sizes)), sizes)[order]
        values = shingles[order]
        self.at = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))
        self.length = np.diff(self.at)
        self.list_of = np.empty(len(shingles), np.int64)
        self.list_of[order] = np.repeat(np.arange(len(self.length)), self.length)
        self.ends = np.cumsum(sizes)
        long = np.flatnonzero((self.length > 1) & (self.length * 16 >= len(sizes)))
        self.row = np.full(len(self.length), -1)
        self.row[long] = np.arange(len(long))
        self.present = np.zeros((len(long), len(sizes)), np.uint8)
        for row, k in enumerate(long):
            self.present[row, self.postings(k)] = 1

    def postings(self, k: int) -> np.ndarray:
        return self.owner[self.at[k] : self.at[k + 1]]

    def similar(self, q: int, percent: int = PERCENT) -> np.ndarray:
        """Members, ``q`` included, whose sets link with that of member ``q``.

        ``q``'s lists are merged into counts, shortest first, until ``T - 1``
        are left: a member in none of the merged lists can't reach T.  The
        long lists that remain are probed for the members found.
        """
        size = int(self.sizes[q])
        lists = self.list_of[self.ends[q] - size : self.ends[q]]
        lists = lists[self.length[lists] > 1]
        least = -(-percent * size // 100)  # a smaller overlap links with no set of any size
        if len(lists) < least:
            return np.array([q])
        lists = lists[np.argsort(self.length[lists], kind="stable")]
        merged, long = np.split(lists, [len(lists) - least + 1])
        found, seen = np.unique(np.concatenate([self.postings(k) for k in merged]), return_counts=True)
        needed = needed_overlap(size, self.sizes[found], percent)
        able = seen + len(long) >= needed
        found, seen, needed = found[able], seen[able], needed[able]
        rows = self.row[long]
        seen = seen + self.present[rows[rows >= 0]][:, found].sum(axis=0, dtype=np.int64)
        for k in long[rows < 0]:
            probed = self.postings(k)
            seen += probed[np.minimum(np.searchsorted(probed, found), len(probed) - 1)] == found
        return found[seen >= needed]


def _search(table: pa.Table) -> pa.Table:
    """Links inside one tile: per set the copies linked with it, and a set that stands for its group."""
    crossed = table["i"][0].as_py() != table["j"][0].as_py()
    ids, once = np.unique(table["set_id"].to_numpy(), return_index=True)
    table = table.take(pa.array(once))
    copies, part = table["copies"].to_numpy(), table["part"].to_numpy()
    sets = list(shingle_sets(table["text"]))
    index = Inverted(np.concatenate(sets).view(np.int64), np.array([len(s) for s in sets]))
    group = np.arange(len(ids))
    links = np.zeros(len(ids), np.int64)
    for q in range(len(ids)):
        found = index.similar(q)
        found = found[part[found] != part[q]] if crossed else found[found != q]
        if len(found):
            links[q] = copies[found].sum()
            joined = np.unique(group[np.append(found, q)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    return pa.table({"set_id": ids, "links": links, "group_id": ids[group]})


def _tiles(members: DataFrame) -> DataFrame:
    """Deal a block's sets into parts of about ``TILE`` and pair each part with every part of the block."""
    part = F.pmod(F.xxhash64("set_id", F.lit(7)), F.col("parts"))
    return (
        members.withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("i", F.least("part", "other"))
        .withColumn("j", F.greatest("part", "other"))
        .drop("other", "parts")
    )


def similar_documents(docs: DataFrame) -> DataFrame:
    """Groups of documents connected by links; a link is a Jaccard similarity of 0.75 or more.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``n_shingles`` (set size), ``component_id`` (the
    smallest doc_id reachable by links) and ``n_links`` (documents linked
    directly, copies included).  A null or empty text has no shingles and is
    its own component.  Repeated rows count as copies of each other.  A null
    doc_id keeps its row but never names a component.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = saved(
        texts.withColumn("text_id", F.xxhash64("text")).mapInArrow(
            _described, "doc_id long, text_id long, set_id long, n_shingles long, keys array<long>"
        )
    )
    sample = F.min(F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text_id"))
    classes = saved(
        rows.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), sample.alias("sample"))
    )
    # Keys are dealt once: the smallest set of a key is found where the key's sets already are.
    low = F.min("set_id").over(Window.partitionBy("key")).alias("low")
    blocks = components(rows.select("set_id", F.explode("keys").alias("key")).select("set_id", low))
    parts = blocks.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("long").alias("parts"))
    members = saved(
        blocks.join(parts, "component")
        .join(classes, blocks["node"] == classes["set_id"])
        .select(F.col("component").alias("block"), "parts", "set_id", "copies", "sample.*")
    )
    # Texts are moved as they are, since they pack better than their shingles, and only those of members.
    named = texts.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    wanted = named.where(Sieve(members.select("doc_id")).passes(F.col("doc_id"))).withColumn("text_id", F.xxhash64("text"))
    sets = wanted.join(members, ["doc_id", "text_id"]).select("block", "parts", "set_id", "copies", "text")
    found = saved(
        _tiles(sets).groupBy("block", "i", "j").applyInArrow(_search, "set_id long, links long, group_id long")
    )
    groups = components(found.select("set_id", "group_id")).toDF("set_id", "group_id")
    links = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    known = (
        classes.join(links, "set_id", "left")
        .join(groups, "set_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "set_id"))
    )
    lowest = known.groupBy("group_id").agg(F.min("first_id").alias("component_id"))
    named = known.join(lowest, "group_id").select("set_id", "component_id", "copies", "links")
    return rows.join(named, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without documents that have a similar one with a smaller doc_id in their group.

    Rows with a null doc_id stay.  Rows that repeat a doc_id stay or go together.
    """
    gone = saved(similar_documents(docs).where("doc_id <> component_id").select("doc_id").distinct())
    touched = Sieve(gone).passes(F.col("doc_id").cast("long"))
    return docs.where(~touched).union(docs.where(touched).join(gone, "doc_id", "left_anti").select(docs.columns))
