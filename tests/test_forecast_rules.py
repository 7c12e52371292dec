"""Rules of the ingest, the readers and the scoring, on small tables made for each test."""

from __future__ import annotations

import datetime as dt

from shelfcast.operators import evaluate, ingest
from shelfcast.plans import jobs
from shelfcast.sources import tables


def _tables(spark, rows):
    """Three days across a month's end in one retail week; made up for the test."""
    days = ["d_1", "d_2", "d_3"]
    wide = spark.createDataFrame(rows, tables.wide_sales_schema(days))
    dates = [dt.date(2015, 1, 30), dt.date(2015, 1, 31), dt.date(2015, 2, 1)]
    calendar = spark.createDataFrame(
        [(d, t, 11501, "", 1, t.month, t.year, None, None, None, None) for d, t in zip(days, dates)],
        tables.CALENDAR_SCHEMA,
    )
    prices = spark.createDataFrame([], tables.PRICE_SCHEMA)
    return tables.SalesTables(wide, days, calendar, prices)


def test_copies_and_null_cells_count_once(spark):
    keys = ("I_1", "D", "C", "S_1", "S")
    rows = [("a", *keys, 4, None, 7)] * 3 + [("b", *keys[:3], "S_2", "S", None, None, 5)]
    got = ingest.weekly_units(_tables(spark, rows)).select("id", "month", "qty").collect()
    jan, feb = dt.date(2015, 1, 1), dt.date(2015, 2, 1)
    assert {tuple(r) for r in got} == {("a", jan, 4), ("a", feb, 7), ("b", jan, None), ("b", feb, 5)}


def test_calendar_csv_is_read_by_header_name(spark, tmp_path):
    path = str(tmp_path / "calendar.csv")
    (tmp_path / "calendar.csv").write_text("date,wm_yr_wk,weekday,wday,month,year,d,event_name_1,event_type_1,event_name_2,event_type_2\n2011-01-29,11101,Saturday,1,1,2011,d_1,,,,\n")
    row = tables.read_calendar(spark, path, "csv").first()
    assert (row["d"], row["date"], row["wm_yr_wk"]) == ("d_1", dt.date(2011, 1, 29), 11101)


def test_node_without_actuals_keeps_its_row(spark):
    node = "cat_id string, dept_id string, state_id string, store_id string, level int, node_id string, measure string"
    at = ("C", "D", "S", "S_1", 0)
    series = spark.createDataFrame([(*at, "n1", "qty", dt.date(2015, 1, 1), 3.0)], f"{node}, month date, y double")
    steps = [(*at, n, "qty", dt.date(2015, 1, 1), 2.0, "Naive") for n in ("n1", "n2")]
    forecasts = spark.createDataFrame(steps, f"{node}, month date, mean double, model string")
    got = {r["node_id"]: r["rmse"] for r in evaluate.accuracy(forecasts, series, dt.date(2015, 1, 1)).collect()}
    assert got == {"n1": 1.0, "n2": None}


def test_prediction_interval_columns(spark, sf0001):
    df = jobs.prediction_intervals(spark, sf0001)
    assert df.columns[-4:] == ["level_pct", "mean", "lower", "upper"]
    assert len(set(df.columns)) == len(df.columns)
    assert df.where("lower > mean or upper < mean").count() == 0
