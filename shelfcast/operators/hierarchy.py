"""Crossed category/department x state/store hierarchy.

Nodes come from nine grouping sets: ``{}``, ``{cat_id}`` or ``{cat_id,
dept_id}`` crossed with ``{}``, ``{state_id}`` or ``{state_id, store_id}``.
Rolled-up keys are null and ``level`` encodes which keys are rolled up
(8 cat + 4 dept + 2 state + 1 store), so leaves have level 0 and the grand
total 15.  ``node_id`` is a non-null identity used for joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import node_id
from shelfcast.sources.tables import LEAF_KEYS

NODE_KEYS = ["cat_id", "dept_id", "state_id", "store_id"]
NODE_COLS = NODE_KEYS + ["level"]

_PRODUCT_SETS = [[], ["cat_id"], ["cat_id", "dept_id"]]
_GEO_SETS = [[], ["state_id"], ["state_id", "store_id"]]
GROUPING_SETS = [p + g for p in _PRODUCT_SETS for g in _GEO_SETS]


def level_of(kept: list[str]) -> int:
    return sum(w for k, w in zip(NODE_KEYS, (8, 4, 2, 1)) if k not in kept)


def with_node_id(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "node_id", node_id(F.col("level"), *[F.col(k) for k in NODE_KEYS])
    )


def rollup(df: DataFrame, sums: dict[str, Column], index: str = "month") -> DataFrame:
    """Sum leaf rows to every node of the hierarchy, per ``index``."""
    level = (
        F.grouping("cat_id") * 8
        + F.grouping("dept_id") * 4
        + F.grouping("state_id") * 2
        + F.grouping("store_id")
    ).cast("int")
    grouped = df.groupingSets(
        [[index, *s] for s in GROUPING_SETS], index, *NODE_KEYS
    ).agg(level.alias("level"), *[c.alias(n) for n, c in sums.items()])
    return grouped.select(*NODE_KEYS, "level", index, *sums.keys())


def node_rates(rates: DataFrame) -> DataFrame:
    """Every node's monthly ``daily_sales`` and ``daily_qty`` (sums over its leaves)."""
    return rollup(
        rates,
        {
            "daily_sales": F.sum("daily_sales").cast("double"),
            "daily_qty": F.sum("daily_qty").cast("double"),
        },
    )


def node_month_totals(leaf_month: DataFrame) -> DataFrame:
    """Every node's monthly ``qty_sold`` and ``sales_amount``."""
    return rollup(
        leaf_month,
        {
            "qty_sold": F.sum("qty_sold").cast("bigint"),
            "sales_amount": F.sum("sales_amount").cast("decimal(38,2)"),
        },
    )


def membership(leaves: DataFrame) -> DataFrame:
    """Node x leaf summing table: one row per node and leaf under it.

    ``leaves`` holds distinct leaf keys.  Each leaf is expanded in place to its
    nine ancestors (itself included); ``n_leaves`` comes from a partial
    aggregate joined back on the small node table.
    """
    ancestors = F.array(
        *[
            F.struct(
                *[
                    (F.col(k) if k in kept else F.lit(None).cast("string")).alias(k)
                    for k in NODE_KEYS
                ],
                F.lit(level_of(kept)).alias("level"),
            )
            for kept in GROUPING_SETS
        ]
    )
    rows = leaves.select(
        *[F.col(k).alias(f"leaf_{k}") for k in LEAF_KEYS], F.inline(ancestors)
    )
    rows = with_node_id(rows)
    counts = rows.groupBy("node_id").agg(F.count(F.lit(1)).alias("n_leaves"))
    return rows.join(F.broadcast(counts), "node_id").select(
        *NODE_COLS,
        *[f"leaf_{k}" for k in LEAF_KEYS],
        "n_leaves",
        "node_id",
        node_id(F.lit(0), *[F.col(f"leaf_{k}") for k in NODE_KEYS]).alias("leaf_node_id"),
    )


def series(node_rate: DataFrame) -> DataFrame:
    """Long node series: one row per node, measure (``sales``/``qty``) and month, value ``y``."""
    long = node_rate.select(
        *NODE_COLS,
        "month",
        F.inline(
            F.array(
                F.struct(F.lit("sales").alias("measure"), F.col("daily_sales").alias("y")),
                F.struct(F.lit("qty").alias("measure"), F.col("daily_qty").alias("y")),
            )
        ),
    )
    return with_node_id(long)
