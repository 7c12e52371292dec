"""Planning reports on small hand-made tables, and their laws on the test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import bridge, demand, feed, hierarchy, nowcast, outlook, reconcile
from shelfcast.plans import jobs, reports
from shelfcast.sources.tables import LEAF_KEYS

D = dt.date
LEAF = "state_id string, store_id string, cat_id string, dept_id string"


def test_demand_class_of_sparse_even_sales(spark):
    rows = [("a", "s", "d", [0, 4, 0, 4, None, 4]), ("b", "s", "d", [0, None, 0, 0, 0, 0]), ("c", "s", "d", [1, 9, 1, 9, 1, 9])]
    packed = spark.createDataFrame(rows, "item_id string, store_id string, dept_id string, units array<int>")
    got = {r.item_id: r for r in demand.demand_classes(packed).collect()}
    assert tuple(got["a"])[3:] == (4, 3, 1.333333333, 0.0, "intermittent")
    assert tuple(got["b"])[3:] == (0, 0, None, None, "no_demand")
    assert got["c"].adi == 1 and got["c"].cv2 == pytest.approx(0.64) and got["c"].demand_class == "erratic"


def test_restatements_example(spark):
    rows = [("s", "i", D(2020, 1, 1), 1, 5, 1), ("s", "i", D(2020, 1, 1), 2, 9, 2), ("s", "i", D(2020, 1, 1), 3, 3, 3), ("s", "i", D(2020, 1, 2), 4, 4, 1)]
    valid = spark.createDataFrame(rows, "store_id string, item_id string, sale_date date, rec_id long, qty int, arrived_at int")
    assert tuple(feed.restatement_impact(valid).first())[2:] == (2, 1, 9, 7, -2, 2)


def test_bridge_effects_sum_to_the_change(spark):
    now, before = D(2021, 3, 1), D(2020, 3, 1)
    rows = [
        ("a", before, 10, 2, 16.0), ("a", now, 12, 0, 36.0),  # price 2 -> 3
        ("b", before, 0, 0, 0.0), ("b", now, 5, 0, 5.0),  # new
        ("c", before, 4, 0, 8.0), ("c", now, 0, 0, 0.0),  # dropped
    ]
    months = spark.createDataFrame(rows, "item_id string, month date, qty_sold long, unpriced_qty long, sales double").select(
        "*", F.col("sales").cast("decimal(38,2)").alias("sales_amount"), *[F.lit(k[0]).alias(k) for k in LEAF_KEYS]
    )
    (got,) = bridge.revenue_change(months).collect()
    assert (float(got.sales_before), float(got.sales_now)) == (24, 41)
    assert [got[e] for e in bridge.EFFECTS] == [12, 4, 4, 5, -8]


def test_full_year_example(spark):
    sold = spark.createDataFrame(
        [("x", "x1", "c", "c1", D(2019, 5, 1), 100, 0.0), ("x", "x1", "c", "c1", D(2020, 5, 1), 40, 0.0)],
        f"{LEAF}, month date, qty_sold long, sales_amount double",
    )
    ahead = spark.createDataFrame([("x", "x1", "c", "c1", 80, None)], f"{LEAF}, qty_amount long, sales_amount long")
    got = outlook.full_year(sold, ahead, 2020).collect()
    assert len(got) == 18
    assert all((r.full_year, round(r.change, 9)) == (120, 0.2) for r in got if r.measure == "qty")
    assert all((r.full_year, r.change) == (0, None) for r in got if r.measure == "sales")


def test_item_shares_example(spark):
    rows = [(i, "x1", "c1", D(2020, 1, 1), q, 0) for i, q in (("a", 30), ("b", 10), ("c", -5))]
    months = spark.createDataFrame(
        rows, "item_id string, store_id string, dept_id string, month date, qty_sold long, sales_amount long"
    ).withColumns({"cat_id": F.lit("c"), "state_id": F.lit("x")})
    ahead = spark.createDataFrame(
        [("x1", "c1", D(2020, 2, 1), 50, 9)], "store_id string, dept_id string, key_date date, qty_amount long, sales_amount long"
    )
    got = {r.item_id: r for r in outlook.item_forecasts(months, ahead, D(2019, 2, 1)).collect()}
    assert [got[i].qty_amount for i in "abc"] == [37.5, 12.5, 0]
    assert [round(got[i].sales_amount, 9) for i in "abc"] == [3, 3, 3]


def test_steady_sales_end_the_month_as_expected(spark):
    rows = [("x", "x1", "c", "c1", D(2021, 4, 1) + dt.timedelta(days=i), 10) for i in range(81)]  # up to 20 June
    got = {r.as_of: r for r in nowcast.month_end(spark.createDataFrame(rows, f"{LEAF}, date date, units long")).collect()}
    assert min(got) == D(2021, 5, 26)
    assert tuple(got[D(2021, 6, 20)])[5:] == (D(2021, 6, 1), 200, 300, None, None)
    assert (got[D(2021, 5, 31)].estimate, got[D(2021, 5, 31)].actual, got[D(2021, 5, 31)].error_pct) == (310, 310, 0)


def test_coherence_finds_the_gap(spark):
    leaves = [("x", "x1", "c", "c1", 40.0), ("x", "x1", "c", "c2", 48.0)]
    rates = spark.createDataFrame(leaves, f"{LEAF}, y double").withColumn("month", F.lit(D(2020, 1, 1)))
    nodes = hierarchy.with_node_id(hierarchy.rollup(rates, {"mean": F.sum("y")}))
    fc = nodes.withColumns({"measure": F.lit("qty"), "model": F.lit("m"), "h": F.lit(1)})
    (good,) = reconcile.coherence(fc, nodes).collect()
    assert (good.comparisons, good.max_gap, good.coherent) == (14, 0, True)
    (bad,) = reconcile.coherence(fc.withColumn("mean", F.when(F.col("level") == 4, 100.0).otherwise(F.col("mean"))), nodes).collect()
    assert bad.max_gap == 12 and not bad.coherent
    (part,) = reconcile.coherence(fc.where("level > 0"), nodes).collect()
    assert part.comparisons < 14 and part.max_gap == 0


def test_year_end_reports_add_up(spark, sf0001):
    published = jobs.forecast_year_end_naive(spark, sf0001)
    total = published.agg(F.sum("qty_amount").alias("q")).first().q
    nodes = reports.full_year_outlook(spark, sf0001).where("measure = 'qty'").groupBy(
        F.col("level")
    ).agg(F.sum("forecast_rest").alias("q")).collect()
    assert len(nodes) == 9 and all(r.q == total for r in nodes)
    items = reports.item_forecast_year_end(spark, sf0001)
    assert items.agg(F.sum("qty_amount").alias("q")).first().q == pytest.approx(total)


def test_clean_panel_and_repair_rules(spark, sf0001):
    panel = jobs.clean_leaf_panel(spark, sf0001).cache()
    assert panel.where("qty_sold <> bround(qty_sold) or sales_amount <> bround(sales_amount)").count() == 0
    rules = reports.anomaly_repair_rules(spark, sf0001)
    qty = rules.where("measure = 'qty'").select(*LEAF_KEYS, "month", "repaired_inside")
    joined = panel.join(qty, [*LEAF_KEYS, "month"])
    assert joined.count() == qty.count() and joined.where("qty_sold <> repaired_inside").count() == 0
    wrong = "direction = -1 and observed >= band_low or direction = 1 and observed <= band_high"
    assert rules.where(wrong).count() == 0


def test_interval_query_has_each_column_once(spark, sf0001):
    got = jobs.prediction_intervals(spark, sf0001)
    assert got.columns == [*hierarchy.NODE_COLS, "measure", "h", "month", "level_pct", "mean", "lower", "upper"]
    assert got.where("lower > mean or upper < mean").count() == 0
