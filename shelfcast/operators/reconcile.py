"""Forecast reconciliation: bottom-up and minimum-trace (OLS and WLS).

Bottom-up is relational: leaf forecasts join the node x leaf membership table
and are summed per node.

Minimum trace moves all forecasts of one step by the least weighted amount that
makes them add up.  Every aggregate node gives one constraint: its own value
less those of its leaves is zero.  A leaf is in at most eight of them, so the
system is summed up by joins and aggregates, and only aggregate x aggregate
sums meet in one task to be solved; the leaves' forecasts never do.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.columns import node_id
from shelfcast.operators.hierarchy import NODE_COLS


def complete_steps(base: DataFrame, n_nodes: int, group: list[str]) -> DataFrame:
    """Keep only the steps at which every one of the ``n_nodes`` hierarchy nodes has a base row."""
    counts = base.groupBy(*group, "h").agg(F.countDistinct("node_id").alias("_n"))
    ok = counts.where(F.col("_n") == n_nodes).select(*group, "h")
    return base.join(F.broadcast(ok), [*group, "h"], "left_semi")


def bottom_up(base: DataFrame, member: DataFrame, group: list[str]) -> DataFrame:
    """Each node's mean and variance are the sums over its leaves' base forecasts.

    Only nodes whose leaves all have a base row at that step are emitted.
    """
    leaf = base.where(F.col("level") == 0).select(
        *group, "h", "month", F.col("node_id").alias("leaf_node_id"), "mean", "variance"
    )
    links = member.select(*NODE_COLS, "node_id", "leaf_node_id", "n_leaves")
    j = leaf.join(links, "leaf_node_id")
    agg = j.groupBy(*group, *NODE_COLS, "node_id", "h").agg(
        F.first("month").alias("month"),
        F.count(F.lit(1)).alias("_n"),
        F.first("n_leaves").alias("n_leaves"),
        F.sum("mean").alias("_mean"),
        F.count("mean").alias("_nm"),
        F.sum("variance").alias("_var"),
        F.count("variance").alias("_nv"),
    )
    return agg.where(F.col("_n") == F.col("n_leaves")).select(
        *group,
        *NODE_COLS,
        "node_id",
        "h",
        "month",
        F.when(F.col("_nm") == F.col("_n"), F.col("_mean")).alias("mean"),
        F.when(F.col("_nv") == F.col("_n"), F.col("_var")).alias("variance"),
    )


def _solve_constraints(pdf: pd.DataFrame, group: list[str]) -> pd.DataFrame:
    """Solve one step's constraints; returns ``inverse``, ``spread`` and ``lift`` for the pairs in ``pdf``."""
    names, at = np.unique(pdf[["one", "other"]].to_numpy(dtype=str), return_inverse=True)
    one, other = at.reshape(-1, 2).T

    def square(column: str) -> np.ndarray:
        out = np.zeros((len(names), len(names)))
        out[one, other] = pdf[column].to_numpy(dtype=float)
        return out

    weights = square("weights")
    out = pdf[[*group, "h", "one", "other"]]
    if not np.isfinite(weights).all():
        return out.head(0).assign(inverse=0.0, spread=0.0, lift=0.0)
    inverse = np.linalg.inv(weights)
    spread = inverse @ square("variances") @ inverse
    lift = inverse @ np.diag(square("gaps"))
    return out.assign(inverse=inverse[one, other], spread=spread[one, other], lift=lift[one])


def min_trace(base: DataFrame, member: DataFrame, group: list[str]) -> DataFrame:
    """Minimum-trace reconciliation of ``base`` per ``group`` (e.g. measure, model).

    ``base`` carries each node's ``weight`` (1 everywhere for OLS, the residual
    variance for WLS) and only complete steps (see :func:`complete_steps`);
    ``member`` links every node to its leaves.  Where a weight is missing or not
    positive, the group has no result; where a mean or variance is missing at a
    step, all of that step's are null.
    """
    step = [*group, "h"]
    above = member.where(F.col("level") != 0).select("node_id", "leaf_node_id")
    signs = above.select(F.col("leaf_node_id").alias("node_id"), F.struct(F.col("node_id").alias("id"), F.lit(-1.0).alias("sign")).alias("c"))
    own = above.select("node_id", F.struct(F.col("node_id").alias("id"), F.lit(1.0).alias("sign")).alias("c")).distinct()
    constraints = signs.unionByName(own).groupBy("node_id").agg(F.collect_list("c").alias("constraints"))

    missing = F.lit(float("nan"))
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(missing)
    rows = base.select(*group, *NODE_COLS, "node_id", "h", "month", "mean", "variance", weight.alias("weight")).checkpoint()
    both = rows.join(constraints, "node_id").select("*", F.explode("constraints").alias("a")).select("*", F.explode("constraints").alias("b"))
    pairs = both.select(*rows.columns, F.col("a.id").alias("one"), F.col("b.id").alias("other"), F.col("a.sign").alias("s"), (F.col("a.sign") * F.col("b.sign")).alias("ss"))
    sums = pairs.groupBy(*step, "one", "other").agg(
        F.sum(F.col("ss") * F.col("weight")).alias("weights"),
        F.sum(F.col("ss") * F.coalesce("variance", missing)).alias("variances"),
        F.sum(F.when(F.col("one") == F.col("other"), F.col("s") * F.coalesce("mean", missing)).otherwise(0.0)).alias("gaps"),
    )
    keys = sums.select(*step, "one", "other").schema
    solved = sums.groupBy(*step).applyInPandas(
        lambda pdf: _solve_constraints(pdf, group),
        T.StructType([*keys, *[T.StructField(c, T.DoubleType()) for c in ("inverse", "spread", "lift")]]),
    )
    lift = F.sum(F.when(F.col("one") == F.col("other"), F.col("s") * F.col("lift")).otherwise(0.0))
    moves = pairs.select(*step, "node_id", "one", "other", "s", "ss").join(solved, [*step, "one", "other"]).groupBy(*step, "node_id").agg(
        lift.alias("_lift"), F.sum(F.col("ss") * F.col("inverse")).alias("_own"), F.sum(F.col("ss") * F.col("spread")).alias("_all")
    )
    w = F.col("weight")
    mean = F.col("mean") - w * F.col("_lift")
    variance = F.col("variance") * (1 - 2 * w * F.col("_own")) + w * w * F.col("_all")
    return rows.join(moves, [*step, "node_id"]).select(
        *group, *NODE_COLS, "node_id", "h", "month", F.nanvl(mean, F.lit(None)).alias("mean"), F.nanvl(variance, F.lit(None)).alias("variance")
    )


def _with_parents(rows: DataFrame) -> DataFrame:
    """Each node's rows once per parent: one key coarser by product, and one by geography."""
    none = F.lit(None).cast("string")
    level = F.col("level")
    has_dept, has_cat = level.bitwiseAND(4) == 0, level.bitwiseAND(8) == 0
    has_store, has_state = level.bitwiseAND(1) == 0, level.bitwiseAND(2) == 0
    by_product = node_id(
        level + F.when(has_dept, 4).otherwise(8), F.when(has_dept, F.col("cat_id")), none, F.col("state_id"), F.col("store_id")
    )
    by_place = node_id(
        level + F.when(has_store, 1).otherwise(2), F.col("cat_id"), F.col("dept_id"), F.when(has_store, F.col("state_id")), none
    )
    parents = F.array(
        F.struct(F.lit("product").alias("side"), F.when(has_cat, by_product).alias("parent_id")),
        F.struct(F.lit("place").alias("side"), F.when(has_state, by_place).alias("parent_id")),
    )
    return rows.select("*", F.inline(parents)).where(F.col("parent_id").isNotNull())


def coherence(forecasts: DataFrame, nodes: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Largest gap between a parent's mean and its children's sum, per measure, model and step.

    ``nodes`` lists every node of the hierarchy.  A parent is compared with a
    set of children only where all of them, and the parent, have a mean.
    """
    step = ["measure", "model", "h"]
    sums = _with_parents(forecasts).groupBy(*step, "parent_id", "side").agg(
        F.count("mean").alias("present"), F.sum("mean").alias("total")
    )
    wanted = _with_parents(nodes).groupBy("parent_id", "side").agg(F.count(F.lit(1)).alias("children"))
    parents = forecasts.select(*step, "month", F.col("node_id").alias("parent_id"), "mean")
    pairs = parents.join(sums, [*step, "parent_id"], "left").join(wanted, ["parent_id", "side"], "left")
    gap = F.when(F.col("present") == F.col("children"), F.abs(F.col("mean") - F.col("total")))
    within = gap <= tolerance * F.greatest(F.lit(1.0), F.abs("mean"))
    return pairs.groupBy(*step, "month").agg(
        F.count(gap).alias("comparisons"), F.max(gap).alias("max_gap"), F.min(within).alias("coherent")
    ).select("measure", "model", "h", "month", "comparisons", "max_gap", "coherent")
