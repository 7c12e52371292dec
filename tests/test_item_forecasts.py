"""Coherent item forecasts against one dense solve over all nodes, and their laws on the test tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import crossed, item_nodes
from shelfcast.plans import reports

KEYS = "cat_id string, dept_id string, item_id string, state_id string, store_id string"


def _nodes(spark, leaves, seed=5):
    """Nodes over ``leaves`` with random forecasts for three steps, weights and families."""
    draw = np.random.default_rng(seed)
    rows = [(*leaf, [1.0]) for leaf in leaves]
    keys = [tuple(r) for r in item_nodes.roll_up(spark.createDataFrame(rows, f"{KEYS}, y array<double>"), 1).drop("y").collect()]
    said = [(*k, draw.normal(50, 20, 3).tolist(), float(draw.uniform(0.01, 90)), bool(draw.integers(2))) for k in keys]
    return said, spark.createDataFrame(said, f"{KEYS}, level int, base array<double>, weight double, grows boolean")


def _dense(said, leaves):
    sums = np.array([[all(k in (None, v) for k, v in zip(row[:5], leaf)) for leaf in leaves] for row in said], float)
    base, weight, grows = (np.array([r[i] for r in said], float) for i in (6, 7, 8))
    a = sums @ np.linalg.solve(sums.T @ (sums / weight[:, None]), sums.T / weight)
    return a @ base, (a * a) @ weight, (a * a) @ (weight * grows)


def test_equals_a_dense_solve(spark, monkeypatch):
    monkeypatch.setattr(crossed, "ITEMS_PER_BLOCK", 2)
    stores = [("n", "n1"), ("n", "n2"), ("s", "s1")]
    items = [("a", "a1", f"i{i}") for i in range(5)] + [("a", "a2", "i5"), ("b", "b1", "i6"), ("b", "b1", "i7")]
    # Some items aren't sold everywhere, and store s1 has nothing of department b1.
    leaves = [(*i, *s) for n, i in enumerate(items) for m, s in enumerate(stores) if (n + m) % 4 and not (i[0] == "b" and m == 2)]
    said, nodes = _nodes(spark, leaves)
    rates, variance, growth = _dense(said, leaves)
    got = {tuple(r)[:5]: r for r in crossed.reconcile_items(nodes).collect()}
    assert len(got) == len(said)
    for i, row in enumerate(said):
        one = got[row[:5]]
        assert one.rates == pytest.approx(rates[i].tolist(), rel=1e-9, abs=1e-9)
        assert (one.variance, one.growth) == pytest.approx((variance[i], growth[i]), rel=1e-9)


def test_naive_choice_takes_the_better_family(spark):
    season = [float(10 * (i % 12)) for i in range(30)]
    steady = [5.0] * 20 + [9.0] * 10
    rows = [(*"abcde", 0, season), (*"abcdf", 0, steady)]
    nodes = spark.createDataFrame(rows, f"{KEYS}, level int, y array<double>")
    got = {r.store_id: r for r in item_nodes.naive_choice(nodes, 30, 6, 2).collect()}
    assert (got["e"].family, got["e"].base, got["e"].weight) == ("Seasonal_naive", [60, 70], 1e-8)
    assert (got["f"].family, got["f"].base) == ("Naive", [9, 9])
    assert got["f"].weight == pytest.approx(16 / 29)


@pytest.fixture(scope="module")
def forecast(spark, sf0001):
    return reports.item_coherent_forecast(spark, sf0001).checkpoint()


def test_levels_add_up(forecast):
    leaves = forecast.where("level = 0")
    assert leaves.select("month").distinct().count() == 7
    for keys in (["month"], ["month", "state_id"], ["month", "cat_id", "dept_id"], ["month", "item_id"]):
        kept = F.lit(True)
        for k in item_nodes.ITEM_NODE_KEYS:
            above = k in keys or (k in ("cat_id", "dept_id") and "item_id" in keys)
            kept = kept & (F.col(k).isNotNull() if above else F.col(k).isNull())
        total = {tuple(r)[:-1]: r[-1] for r in leaves.groupBy(*keys).agg(F.sum("rate")).collect()}
        nodes = {tuple(r)[:-1]: r[-1] for r in forecast.where(kept).select(*keys, "rate").collect()}
        assert nodes == pytest.approx(total, rel=1e-9, abs=1e-7)


def test_adjustments_of_a_leaf_and_its_sums_cancel(forecast):
    rows = forecast.where(F.col("month") == dt.date(2016, 9, 1)).collect()
    leaf = next(r for r in rows if r.level == 0)
    own = [r for r in rows if all(r[k] in (None, leaf[k]) for k in item_nodes.ITEM_NODE_KEYS)]
    parts = [(r.base - r.rate) / r.weight for r in own]
    assert len(own) == 12 and abs(sum(parts)) < 1e-6 * max(map(abs, parts))


def test_intervals_nest(spark, sf0001):
    rows = reports.item_forecast_intervals(spark, sf0001)
    bad = "variance <= 0 or lower > upper or lower < 0 or upper < 0"
    keys = [*item_nodes.ITEM_NODE_COLS, "month"]
    ordered = F.array_sort(F.collect_list(F.struct("level_pct", "lower", "upper"))).alias("r")
    wide = rows.groupBy(*keys).agg(ordered, F.max(F.expr(bad)).alias("bad"), F.count("*").alias("n"))
    nested = "forall(sequence(1, 4), i -> r[i].lower <= r[i - 1].lower and r[i].upper >= r[i - 1].upper)"
    assert wide.where(f"bad or n <> 5 or not {nested}").count() == 0
