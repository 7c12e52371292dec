"""Minimum-trace reconciliation of hierarchies with any number of items.

The forecasts of all nodes move by the least weighted amount that makes them
add up.  No system has a row for each node.  A product (an item, a department,
a category, or all) is known by its stores' values: their means and a stores x
stores covariance.

- Going up, each item merges what its own nodes say; a department adds up its
  items and merges its own nodes, and so on to the top.
- Going down, each product passes on how far its total had to move, and every
  item takes its part.

Items are dealt in blocks within their department, so a task holds a block of
items and one matrix, however many items there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.item_nodes import ITEM_NODE_COLS

ITEMS_PER_BLOCK = 500
#: Size of the imaginary step that carries derivatives: far below rounding, so values stay exact.
STEP = 1e-30

_KEPT = [*ITEM_NODE_COLS, "base", "weight", "grows"]
_RESULT = (
    "cat_id string, dept_id string, item_id string, state_id string, store_id string, level int, "
    "base array<double>, weight double, grows boolean, rates array<double>, variance double, growth double"
)


class Places:
    """Stores and the places above them: rows of ``sums`` add stores up to stores, states and all."""

    def __init__(self, stores: list[tuple[str, str]]):
        self.size = len(stores)
        states = sorted({state for state, _ in stores})
        names = [*stores, *[(s, None) for s in states], (None, None)]
        self.at = {name: i for i, name in enumerate(names)}
        self.sums = np.array([[state in (None, s) and store in (None, t) for s, t in stores] for state, store in names], float)

    def find(self, rows: pd.DataFrame) -> np.ndarray:
        pairs = zip(rows["state_id"], rows["store_id"])
        return np.array([self.at[tuple(None if pd.isna(k) else k for k in pair)] for pair in pairs], int)


def _said(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Base forecasts and weights; the weight of a growing variance carries a step."""
    base = np.array(rows["base"].tolist(), float).reshape(len(rows), -1)
    return base, rows["weight"].to_numpy(float) * (1 - 1j * STEP * rows["grows"].to_numpy(float))


def _merge(mean, cov, sums, base, weight):
    """Merge stores known by ``mean`` and ``cov`` with forecasts of their ``sums``; also gives the pull and its stiffness."""
    across = sums @ cov
    solved = np.linalg.solve(across @ sums.T + np.diag(weight), np.hstack([sums, base - sums @ mean]))
    stiff, pull = sums.T @ solved[:, : sums.shape[1]], (sums.T @ solved[:, sums.shape[1] :]).real
    return mean + (cov @ pull).real, cov - cov @ stiff @ cov, pull, stiff


def _item(rows: pd.DataFrame, places: Places):
    """An item's stores, and their mean and covariance after merging all of the item's own nodes."""
    at = places.find(rows)
    base, weight = _said(rows)
    own = at < places.size
    stores, above = at[own], at[~own]
    mean, cov, _, _ = _merge(base[own], np.diag(weight[own]), places.sums[np.ix_(above, stores)], base[~own], weight[~own])
    return at, stores, mean, cov


def _results(rows: pd.DataFrame, sums, mean, cov, pull, stiff) -> pd.DataFrame:
    """Reconciled rates and variances of a product's nodes, given the pull from above."""
    across = sums @ cov
    spread = ((across - across @ stiff @ cov) * sums).sum(axis=1)
    rates = sums @ (mean + (cov @ pull).real)
    return rows[_KEPT].assign(rates=list(rates), variance=spread.real, growth=-spread.imag / STEP)


def _pack(mean: np.ndarray, cov: np.ndarray) -> np.ndarray:
    return np.concatenate([mean.ravel(), cov.real.ravel(), cov.imag.ravel() / STEP])


def _unpack(packed, size: int) -> tuple[np.ndarray, np.ndarray]:
    packed = np.asarray(packed, float)
    mean, real, step = np.split(packed, [len(packed) - 2 * size**2, len(packed) - size**2])
    return mean.reshape(size, -1), real.reshape(size, size) + 1j * STEP * step.reshape(size, size)


def _added(parts: DataFrame) -> DataFrame:
    """The sum of all ``packed`` arrays of each ``product``, by position."""
    cells = parts.select("product", F.posexplode("packed").alias("pos", "x")).groupBy("product", "pos").agg(F.sum("x").alias("x"))
    return cells.groupBy("product").agg(F.array_sort(F.collect_list(F.struct("pos", "x"))).getField("x").alias("packed")).checkpoint()


def reconcile_items(nodes: DataFrame) -> DataFrame:
    """Add reconciled ``rates`` to every node, their ``variance`` at the first step, and its ``growth`` with each further step.

    ``nodes`` has each node's keys and ``level``, its forecasts ``base`` (an
    array with a value for each step), its ``weight``, which is the variance of
    its first step, and ``grows``: whether its variance is the step times that,
    or stays.  Every item has a node for each of its stores, their states and
    all places, and so has every product above.
    """
    name = F.array(*[F.coalesce(k, F.lit("")) for k in ("cat_id", "dept_id", "item_id")])
    depth = sum(F.col(k).isNotNull().cast("int") for k in ("cat_id", "dept_id", "item_id"))
    parent = F.transform(name, lambda x, i: F.when(i < F.col("depth") - 1, x).otherwise(""))
    nodes = nodes.withColumn("depth", depth).select(
        *_KEPT, "depth", F.to_json(name).alias("product"), F.to_json(parent).alias("parent")
    )
    items = nodes.where("depth = 3")
    sizes = items.where("state_id is null").groupBy("parent").agg(F.ceil(F.count(F.lit(1)) / ITEMS_PER_BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("product"), F.col("blocks"))
    # The sizes have a row for each department.
    items = items.join(F.broadcast(sizes), "parent").withColumn("block", block).drop("blocks").checkpoint()
    upper = nodes.where("depth < 3").checkpoint()
    stores = upper.where("depth = 0 and store_id is not null").select("state_id", "store_id").collect()  # one row for each store
    places = Places(sorted(map(tuple, stores)))
    n = places.size

    def add_items(rows: pd.DataFrame) -> pd.DataFrame:
        steps = len(rows["base"].iloc[0])
        mean, cov = np.zeros((n, steps)), np.zeros((n, n), complex)
        for _, one in rows.groupby("product"):
            _, at, m, c = _item(one, places)
            mean[at] += m
            cov[np.ix_(at, at)] += c
        return pd.DataFrame({"product": [rows["parent"].iloc[0]], "packed": [_pack(mean, cov)]})

    def merged(rows: pd.DataFrame, total: pd.DataFrame):
        sums = places.sums[places.find(rows)]
        return sums, _unpack(total["packed"].iloc[0], n), _said(rows)

    def pass_up(rows: pd.DataFrame, total: pd.DataFrame) -> pd.DataFrame:
        sums, known, said = merged(rows, total)
        mean, cov, _, _ = _merge(*known, sums, *said)
        return pd.DataFrame({"product": [rows["parent"].iloc[0]], "packed": [_pack(mean, cov)]})

    def pass_down(rows: pd.DataFrame, total: pd.DataFrame) -> pd.DataFrame:
        """Results of a product's nodes; the first row also has the pull on its children."""
        sums, (mean, cov), said = merged(rows, total)
        after, less, pull, stiff = _merge(mean, cov, sums, *said)
        far, hard = _unpack(total["above"].iloc[0], n) if total["above"].iloc[0] is not None else (0 * pull, 0 * stiff)
        out = _results(rows, sums, after, less, far, hard)
        rest = np.eye(n) - stiff @ cov
        below = _pack(pull + (rest @ far).real, stiff + rest @ hard @ rest.T)
        return out.assign(product=rows["product"], packed=[below] + [None] * (len(rows) - 1))

    def share_out(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        pull, stiff = _unpack(above["above"].iloc[0], n)
        out = []
        for _, one in rows.groupby("product"):
            at, own, mean, cov = _item(one, places)
            out.append(_results(one, places.sums[np.ix_(at, own)], mean, cov, pull[own], stiff[np.ix_(own, own)]))
        return pd.concat(out)

    packed = "product string, packed array<double>"
    totals = {2: _added(items.groupBy("parent", "block").applyInPandas(add_items, packed))}
    for depth in (2, 1):
        level = upper.where(F.col("depth") == depth).groupBy("product")
        totals[depth - 1] = _added(level.cogroup(totals[depth].groupBy("product")).applyInPandas(pass_up, packed))

    results, above = [], None
    for depth in (0, 1, 2):
        rows, total = upper.where(F.col("depth") == depth), totals[depth]
        if above is None:
            total = total.withColumn("above", F.lit(None).cast("array<double>"))
        else:
            total = total.join(rows.select("product", "parent").distinct(), "product").join(above, "parent").drop("parent")
        found = rows.groupBy("product").cogroup(total.groupBy("product")).applyInPandas(pass_down, f"{_RESULT}, {packed}").checkpoint()
        results.append(found.drop("product", "packed"))
        above = found.where("packed is not null").select(F.col("product").alias("parent"), F.col("packed").alias("above"))
    blocks = items.select("parent", "block").distinct().join(above, "parent").select(F.col("parent").alias("of"), F.col("block").alias("part"), "above")
    shared = items.groupBy("parent", "block").cogroup(blocks.groupBy("of", "part")).applyInPandas(share_out, _RESULT)
    for found in results:
        shared = shared.unionByName(found)
    return shared
