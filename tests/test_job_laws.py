"""Jobs checked against each other: what one returns must follow from what another does."""

from __future__ import annotations

import datetime as dt
import functools
from collections import Counter, defaultdict

import pytest

from shelfcast.plans import jobs
from shelfcast.plans.pipeline import Run


@pytest.fixture(scope="module")
def rows(spark, sf0001):
    """Collected rows of a job over the smallest tables, each job run once."""
    return functools.cache(lambda name: [r.asDict() for r in getattr(jobs, name)(spark, sf0001).collect()])


def _node(r) -> tuple:
    return r["cat_id"], r["dept_id"], r["state_id"], r["store_id"], r["measure"]


def _leaf(r) -> tuple:
    return r["store_id"], r["dept_id"], r["month"]


def test_forecast_variances_follow_from_residuals(rows):
    sigma2 = {(_node(r), r["family"]): r["sigma2"] for r in rows("residual_weights")}
    for r in rows("naive_forecast"):
        assert r["variance"] == pytest.approx(r["h"] * sigma2[_node(r), "Naive"])


def test_winner_counts_add_up(rows):
    won = Counter((r["measure"], r["model"]) for r in rows("best_model_per_leaf"))
    leaves = Counter(r["measure"] for r in rows("best_model_per_leaf"))
    assert {(r["measure"], r["model"]): r["leaves"] for r in rows("winner_counts")} == won
    assert all(r["share"] == pytest.approx(r["leaves"] / leaves[r["measure"]]) for r in rows("winner_counts"))


def test_node_totals_follow_from_their_candidate(spark, sf0001, rows):
    """One family reconciled alone gives the same totals as all candidates together."""
    run = jobs.run_for(spark, sf0001)
    model = run.naive_candidates(run.last_month, run.year_end_horizon).where("model = 'Seasonal_naive_mint'").collect()
    days = {r["month"]: r["days"] for r in run.working_days.collect()}
    want = {(_node(r), r["month"]): r["mean"] * days[r["month"]] for r in model}
    got = rows("node_forecast_totals")
    assert len(got) == 5 * len(want)
    assert all(abs(r["point"] - want[_node(r), r["month"]]) <= 0.5 + 1e-6 for r in got)


def test_a_resumed_run_publishes_the_same_forecast(spark, sf0001, rows):
    want = {tuple(r.items()) for r in rows("forecast_year_end_naive")}
    assert {tuple(r.items()) for r in rows("forecast_run_resumable")} == want
    built = []
    original = Run.naive_year_end
    Run.naive_year_end = lambda self: built.append(self) or original(self)
    try:
        assert jobs.forecast_run_resumable(spark, sf0001).count() == len(want)
    finally:
        Run.naive_year_end = original
    assert built == []  # every stage was finished before


def test_both_origins_at_once_equal_one_by_one(spark, sf0001, rows):
    """The published point forecasts are those of each leaf's winner, forecast from the last month alone."""
    run = jobs.run_for(spark, sf0001)
    alone = run.naive_candidates(run.last_month, run.year_end_horizon).where("level = 0").collect()
    mean = {(*_leaf(r), r["measure"], r["model"]): r["mean"] for r in alone}
    winner = {(r["store_id"], r["dept_id"], r["measure"]): r["model"] for r in rows("best_model_per_leaf")}
    days = {r["month"]: r["days"] for r in run.working_days.collect()}
    published = rows("forecast_year_end_naive")
    assert {r["key_date"].month for r in published} == set(range(run.last_month.month + 1, 13))
    for r in published:
        for measure, column in (("sales", "sales_amount"), ("qty", "qty_amount")):
            model = winner[r["store_id"], r["dept_id"], measure]
            want = mean[r["store_id"], r["dept_id"], r["key_date"], measure, model] * days[r["key_date"]]
            assert abs(r[column] - want) <= 0.5 + 1e-6


def test_feed_months_extend_the_history(rows):
    history = {_leaf(r): r for r in rows("leaf_daily_rates")}
    extended = {_leaf(r): r for r in rows("extended_leaf_rates")}
    assert all(extended[k] == r for k, r in history.items() if k[2] < dt.date(2016, 5, 1))
    assert max(k[2] for k in extended) == dt.date(2016, 12, 1)
    filled = rows("fill_item_month_gaps")
    series = defaultdict(set)
    for r in filled:
        series[r["item_id"], r["store_id"]].add(r["month"].year * 12 + r["month"].month)
    assert all(len(m) == max(m) - min(m) + 1 for m in series.values())
    assert sum(r["qty_sold"] for r in filled) == sum(r["qty_sold"] for r in extended.values())


def test_reports_of_one_decomposition_agree(rows):
    parts = defaultdict(dict)
    for r in rows("decomposition_report"):
        parts[_leaf(r)][r["component"]] = r["value"]
    assert all(p["observed"] == pytest.approx(p["trend"] + p["season"] + p["remainder"]) for p in parts.values())
    cleaned = defaultdict(dict)
    for r in rows("observed_vs_cleaned_report"):
        cleaned[_leaf(r)][r["series"]] = r["value"]
    flagged = 0
    for r in rows("anomaly_report"):
        both = cleaned[_leaf(r)]
        assert r["observed"] == both["observed"] == pytest.approx(parts[_leaf(r)]["observed"])
        if r["direction"]:
            flagged += 1
            assert r["recomposed_l1"] - 0.5 <= both["cleaned"] <= r["recomposed_l2"] + 0.5
        else:
            assert abs(both["cleaned"] - both["observed"]) <= 0.5
    assert flagged


def test_wider_intervals_hold_more_actuals(rows):
    covered = defaultdict(list)
    for r in sorted(rows("interval_coverage"), key=lambda r: r["level_pct"]):
        covered[r["measure"], r["key_date"]].append(r["coverage"])
    assert covered and all(len(c) == 5 and c == sorted(c) for c in covered.values())
