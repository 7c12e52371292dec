"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.saved import saved


def _to_smallest(edges: DataFrame, down: bool) -> DataFrame:
    """Point neighbours at the smallest node around each node.

    ``down`` false: a node's larger neighbours move to the smallest neighbour.
    ``down`` true: a node and its smaller neighbours do.  The smallest is found
    by an aggregate and joined back, so a hub's edges can be split over tasks.
    """
    if down:
        around = edges.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
        low = around.groupBy("v").agg(F.min("u").alias("m"))
        moved = around.join(low, "v").select(F.col("u").alias("a"), F.col("m").alias("b"))
        out = moved.union(low.select("v", "m"))
    else:
        around = edges.select("a", "b").union(edges.select("b", "a")).toDF("v", "u")
        low = around.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        out = around.where("u > v").join(low, "v").select(F.col("u").alias("a"), F.col("m").alias("b"))
    return out.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Edges with a null end are ignored; nodes that only have edges to
    themselves aren't listed.  Each round is saved, so lineage stays short,
    and rounds end once every edge points at its component's smallest node.
    """
    now = saved(edges.toDF("a", "b").where("a <> b").distinct())
    before = None
    while True:
        mark = now.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct()
            )
        before = mark
        now = saved(_to_smallest(_to_smallest(now, down=False), down=True))
