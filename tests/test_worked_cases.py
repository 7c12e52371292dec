"""Small hand-built cases with known answers, including odd rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.functions.columns import INF, month_index, per_day, ratio, round_even
from shelfcast.operators import anomaly, evaluate, hierarchy, naive, panel, publish, reconcile
from shelfcast.operators.decompose import stl

D = dt.date


def _series(spark, values, start=D(2020, 1, 1), node="n", measure="m", level=0):
    rows = []
    for i, v in enumerate(values):
        mi = start.year * 12 + start.month - 1 + i
        rows.append(("c", "d", "s", "t", level, node, measure, D(mi // 12, mi % 12 + 1, 1), float(v)))
    return spark.createDataFrame(
        rows,
        "cat_id string, dept_id string, state_id string, store_id string, level int, node_id string, "
        "measure string, month date, y double",
    )


def test_round_half_even_and_negative_zero(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-0.4,), (None,)], "x double")
    got = [r[0] for r in df.select(round_even(F.col("x"))).collect()]
    assert got[:3] == [2.0, 4.0, 0.0] and math.copysign(1, got[2]) == 1 and got[3] is None


def test_per_day_rates(spark):
    df = spark.createDataFrame([(50, 20), (70, 20), (5, 0)], "t long, d int")
    got = [r[0] for r in df.select(per_day(F.col("t"), F.col("d"))).collect()]
    assert got == [2.0, 4.0, None]


def test_ratio_rules(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (3.0, 2.0), (None, 1.0)], "a double, b double")
    got = [r[0] for r in df.select(ratio(F.col("a"), F.col("b"))).collect()]
    assert got[0] == INF and got[1] is None and got[2] == 1.5 and got[3] is None


def test_naive_forecast_example(spark):
    s = _series(spark, [10, 12, 11, 15])
    fc = naive.naive(s, F.lit(D(2020, 4, 1)), 3).orderBy("h").collect()
    assert [r.mean for r in fc] == [15, 15, 15]
    assert [round(r.variance, 9) for r in fc] == [7, 14, 21]
    assert fc[0].month == D(2020, 5, 1)


def test_naive_skips_gaps_in_residuals(spark):
    # months 1, 2 and 4 only: the 2->4 step is not a consecutive residual
    s = _series(spark, [10, 12, 0, 20]).where(F.col("month") != D(2020, 3, 1))
    fc = naive.naive(s, F.lit(D(2020, 4, 1)), 1).collect()
    assert fc[0].mean == 20 and fc[0].variance == 4


def test_seasonal_naive_example_period_4(spark):
    s = _series(spark, [10, 20, 30, 40, 12, 22, 28, 42])
    fc = naive.seasonal_naive(s, F.lit(D(2020, 8, 1)), 5, period=4).orderBy("h").collect()
    assert [r.mean for r in fc] == [12, 22, 28, 42, 12]
    assert [r.variance for r in fc] == [4, 4, 4, 4, 8]


def test_seasonal_naive_needs_a_full_season(spark):
    s = _series(spark, list(range(12)))
    assert naive.seasonal_naive(s, F.lit(D(2021, 12, 1)), 3).count() == 0


def test_horizon_zero_gives_no_rows(spark):
    s = _series(spark, [1, 2, 3])
    assert naive.naive(s, F.lit(D(2020, 12, 1)), 0).count() == 0


def test_accuracy_example(spark):
    s = _series(spark, [10, 20, 30, 40, 12, 22, 28, 42, 10, 25])
    fc = naive.seasonal_naive(s, F.lit(D(2020, 8, 1)), 2, period=4).withColumn("model", F.lit("x"))
    sc = evaluate.accuracy(fc, s, F.lit(D(2020, 8, 1)), period=4).collect()[0]
    assert sc.rmse == pytest.approx(2.549510, abs=1e-6)
    assert sc.mase == pytest.approx(1.25)
    assert sc.mape == pytest.approx(16.0)


def test_mape_zero_actuals(spark):
    s = _series(spark, [0, 10]).withColumn("month", F.add_months("month", 12))
    fc1 = spark.createDataFrame(
        [("n", "m", "x", D(2021, 1, 1), 0.0), ("n", "m", "x", D(2021, 2, 1), 12.0)],
        "node_id string, measure string, model string, month date, mean double",
    )
    for k in ("cat_id", "dept_id", "state_id", "store_id"):
        fc1 = fc1.withColumn(k, F.lit(k[0]))
    fc1 = fc1.withColumn("level", F.lit(0))
    got = evaluate.accuracy(fc1, s, F.lit(D(2020, 12, 1))).collect()[0]
    assert got.mape == pytest.approx(20.0)
    fc2 = fc1.withColumn("mean", F.when(F.col("mean") == 0, 1.0).otherwise(F.col("mean")))
    got2 = evaluate.accuracy(fc2, s, F.lit(D(2020, 12, 1))).collect()[0]
    assert got2.mape == INF


def test_best_model_tie_and_null(spark):
    rows = [("ETS_bu", 5.0), ("ETS_base", 5.0), ("Naive_base", 7.0), ("ARIMA_base", None), ("Z", INF)]
    df = spark.createDataFrame(
        [("c", "d", "s", "t", 0, "m", m, v, 1.0, 1.0) for m, v in rows],
        "cat_id string, dept_id string, state_id string, store_id string, level int, measure string, "
        "model string, mape double, rmse double, mase double",
    )
    best = evaluate.best_model(df).collect()
    assert len(best) == 1 and best[0].model == "ETS_base"


def _three_node_base(spark, means, variances, weights=None):
    rows = []
    keys = [(None, None, None, None, 15, "total"), ("c", "a", "s", "t", 0, "A"), ("c", "b", "s", "t", 0, "B")]
    for (cat, dept, st, sto, lv, nid), m, v, w in zip(keys, means, variances, weights or [1, 1, 1]):
        rows.append((cat, dept, st, sto, lv, nid, "m", 1, D(2021, 1, 1), float(m), float(v), float(w)))
    return spark.createDataFrame(
        rows,
        "cat_id string, dept_id string, state_id string, store_id string, level int, node_id string, "
        "measure string, h int, month date, mean double, variance double, weight double",
    )


def _three_node_links(spark):
    links = [("total", "A", 15), ("total", "B", 15), ("A", "A", 0), ("B", "B", 0)]
    return spark.createDataFrame(links, "node_id string, leaf_node_id string, level int")


def test_min_trace_ols_example(spark):
    base = _three_node_base(spark, [100, 40, 48], [4, 1, 3])
    out = {r.node_id: r for r in reconcile.min_trace(base, _three_node_links(spark), ["measure"]).collect()}
    assert out["total"].mean == pytest.approx(96) and out["A"].mean == pytest.approx(44)
    assert out["B"].mean == pytest.approx(52)
    assert out["total"].variance == pytest.approx(20 / 9)
    assert out["A"].variance == pytest.approx(11 / 9) and out["B"].variance == pytest.approx(17 / 9)


def test_min_trace_wls_example(spark):
    base = _three_node_base(spark, [100, 40, 48], [4, 1, 3], [4, 1, 3])
    out = {r.node_id: r for r in reconcile.min_trace(base, _three_node_links(spark), ["measure"]).collect()}
    assert out["total"].mean == pytest.approx(94) and out["A"].mean == pytest.approx(41.5)
    assert out["B"].mean == pytest.approx(52.5)
    assert out["total"].variance == pytest.approx(2) and out["A"].variance == pytest.approx(0.875)
    assert out["B"].variance == pytest.approx(1.875)


def test_min_trace_matches_dense_formula_on_random_hierarchy(spark):
    rng = np.random.default_rng(3)
    leaves = [(s, t, c, d) for c, d in [("x", "x1"), ("x", "x2"), ("y", "y1")] for s, t in [("p", "p1"), ("q", "q1"), ("q", "q2")]]
    member = hierarchy.membership(spark.createDataFrame(leaves, "state_id string, store_id string, cat_id string, dept_id string"))
    links = member.toPandas()
    under = links.assign(one=1.0).pivot(index="node_id", columns="leaf_node_id", values="one").fillna(0.0)
    s, names = under.to_numpy(), list(under.index)
    w, v, yhat = rng.uniform(0.5, 2, len(s)), rng.uniform(1, 9, len(s)), rng.normal(10, 3, len(s))
    p = s @ np.linalg.solve(s.T @ (s / w[:, None]), s.T / w)
    values = spark.createDataFrame(
        [(n, "qty", 1, dt.date(2016, 1, 1), *map(float, x)) for n, *x in zip(names, yhat, v, w)],
        "node_id string, measure string, h int, month date, mean double, variance double, weight double",
    )
    base = member.select(*hierarchy.NODE_COLS, "node_id").distinct().join(values, "node_id")
    got = reconcile.min_trace(base, member, ["measure"]).toPandas().set_index("node_id").loc[names]
    assert np.allclose(got["mean"], p @ yhat)
    assert np.allclose(got["variance"], p**2 @ v)


def test_bottom_up_example(spark):
    base = _three_node_base(spark, [100, 40, 48], [4, 1, 3]).drop("weight")
    leaves = spark.createDataFrame([("s", "t", "c", "a"), ("s", "t", "c", "b")], "state_id string, store_id string, cat_id string, dept_id string")
    member = hierarchy.membership(leaves)
    base = hierarchy.with_node_id(base.drop("node_id"))
    out = reconcile.bottom_up(base, member, ["measure"])
    tot = out.where(F.col("level") == 15).collect()[0]
    assert tot.mean == 88 and tot.variance == 4


def test_membership_every_leaf_nine_times(spark):
    leaves = spark.createDataFrame(
        [("s", "s1", "c", "c1"), ("s", "s2", "c", "c1"), ("t", "t1", "d", "d1")],
        "state_id string, store_id string, cat_id string, dept_id string",
    )
    m = hierarchy.membership(leaves)
    per_leaf = m.groupBy("leaf_store_id", "leaf_dept_id").count().collect()
    assert all(r["count"] == 9 for r in per_leaf)
    assert m.where(F.col("level") == 15).select("n_leaves").first()[0] == 3


def test_rollup_levels_and_totals(spark):
    rates = spark.createDataFrame(
        [("s", "s1", "c", "c1", D(2020, 1, 1), 1.0, 2.0), ("s", "s2", "c", "c2", D(2020, 1, 1), 3.0, 4.0),
         ("t", "t1", "d", "d1", D(2020, 1, 1), 5.0, 6.0)],
        "state_id string, store_id string, cat_id string, dept_id string, month date, daily_sales double, daily_qty double",
    )
    r = hierarchy.node_rates(rates)
    by_level = {row.level: row for row in r.groupBy("level").agg(F.sum("daily_sales").alias("s")).collect()}
    assert set(by_level) == {0, 1, 3, 4, 5, 7, 12, 13, 15}
    assert all(row.s == 9.0 for row in by_level.values())


def test_intervals_and_monthly_totals(spark):
    fc = spark.createDataFrame([(D(2021, 1, 1), 10.0, 100.0), (D(2021, 2, 1), -1.0, 0.0)], "month date, mean double, variance double")
    days = spark.createDataFrame([(D(2021, 1, 1), 20), (D(2021, 2, 1), 20)], "month date, days int")
    out = publish.to_monthly_totals(publish.intervals(fc), days)
    rows = {(r.month, r.level_pct): r for r in out.collect()}
    jan50, jan90 = rows[(D(2021, 1, 1), 50)], rows[(D(2021, 1, 1), 90)]
    assert (jan50.point, jan50.lower, jan50.upper) == (200, 65, 335)
    assert (jan90.lower, jan90.upper) == (0, 529)
    feb = rows[(D(2021, 2, 1), 70)]
    assert (feb.point, feb.lower, feb.upper) == (-20, 0, 0)


def test_anomaly_fences_example(spark):
    rem = [-2, -1, -1, 0, 0, 0, 1, 1, 2, 20]
    rows = [("k", D(2020, 1 + i, 1), 100.0 + r, 60.0, 40.0, float(r), True) for i, r in enumerate(rem)]
    df = spark.createDataFrame(rows, "key string, month date, observed double, season double, trend double, remainder double, decomposed boolean")
    flagged = anomaly.repair(anomaly.flag(df, ["key"])).orderBy("month").collect()
    assert flagged[0].remainder_l1 == pytest.approx(-3.375) and flagged[0].remainder_l2 == pytest.approx(3.625)
    assert [r.anomaly for r in flagged] == [False] * 9 + [True]
    assert flagged[-1].observed_clean == 103.0
    assert all(r.observed_clean == r.observed for r in flagged[:-1])


def test_stl_components_add_up_and_find_spike():
    rng = np.random.default_rng(0)
    t = np.arange(60)
    y = 50 + 0.5 * t + 10 * np.sin(2 * np.pi * t / 12) + rng.normal(0, 1, 60)
    y[30] += 80
    s, tr, r = stl(t, y)
    assert np.allclose(s + tr + r, y)
    assert np.allclose(s[:12], s[12:24])
    assert int(np.argmax(np.abs(r))) == 30


def test_fill_gaps_inserts_inside_span_only(spark):
    df = spark.createDataFrame(
        [("A", D(2020, 1, 1), 5.0, 1.0), ("A", D(2020, 3, 1), 7.0, 2.0), ("B", D(2020, 2, 1), 1.0, 1.0)],
        "k string, month date, total double, rate double",
    )
    out = panel.fill_gaps(df, ["k"], ["rate"], flag="filled").orderBy("k", "month").collect()
    assert len(out) == 4
    ins = [r for r in out if r.filled][0]
    assert ins.k == "A" and ins.month == D(2020, 2, 1) and ins.rate == 0.0 and ins.total is None


def test_panel_rejects_repeated_key(spark):
    df = spark.createDataFrame([("A", D(2020, 1, 1)), ("A", D(2020, 1, 1))], "k string, month date")
    assert panel.key_violations(df, ["k"]).count() == 1
    with pytest.raises(ValueError):
        panel.assert_panel(df, ["k"])


def test_month_index_consecutive(spark):
    df = spark.createDataFrame([(D(2020, 12, 1),), (D(2021, 1, 1),)], "d date")
    a, b = [r[0] for r in df.select(month_index(F.col("d"))).collect()]
    assert b - a == 1
