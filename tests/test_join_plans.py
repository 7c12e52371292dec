"""Joins of tables that both grow never pass through the driver, however small Spark takes them to be."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import elasticity, feed, ingest
from shelfcast.sources.tables import CALENDAR_SCHEMA, FEED_SCHEMA, PRICE_SCHEMA, load_tables, wide_sales_schema


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    days = [f"d_{k}" for k in range(1, 15)]
    start = dt.date(2011, 1, 29)
    calendar = [(d, start + dt.timedelta(k), 1 + k // 7, "", 1, 1, 2011, None, None, None, None) for k, d in enumerate(days)]
    rows = {
        "store_item_days": ([("a", "i", "d", "c", "s", "t", *range(14))], wide_sales_schema(days)),
        "calendar_days": (calendar, CALENDAR_SCHEMA),
        "week_prices": ([("s", "i", 1, Decimal(2)), ("s", "i", 2, Decimal(3))], PRICE_SCHEMA),
    }
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, (data, schema) in rows.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return load_tables(spark, folder)


def feed_months(tables):
    days = tables.prices.select("store_id", "item_id", F.lit(dt.date(2011, 1, 30)).alias("sale_date"), F.lit(1).alias("qty"))
    return feed.priced_feed_months(days, tables.calendar, tables.prices, tables.wide)


@pytest.mark.parametrize(
    "job", [ingest.item_months, ingest.priced_daily_units, ingest.price_week_gaps, feed_months, elasticity.price_response]
)
def test_prices_are_never_broadcast(tables, capsys, job):
    capsys.readouterr()
    job(tables).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan
    assert not re.search(r"BroadcastHashJoin \[store_id", plan)


def test_item_months_are_priced(tables):
    got = {r["month"]: (r["qty_sold"], r["sales_amount"]) for r in ingest.item_months(tables).collect()}
    assert got == {dt.date(2011, 1, 1): (3, Decimal(6)), dt.date(2011, 2, 1): (88, Decimal(3 * 70 + 2 * 18))}


def test_all_weeks_share_one_short_sum(tables, spark):
    def terms(days):
        calendar = tables.calendar.limit(0)
        wide = spark.createDataFrame([], wide_sales_schema(days))
        months = ingest.item_months(replace(tables, wide=wide, day_cols=days, calendar=calendar))
        return months._jdf.queryExecution().analyzed().toString().count("coalesce(")

    spark.conf.set("spark.sql.debug.maxToStringFields", 10_000)
    try:
        assert terms([f"d_{k}" for k in range(1, 15)]) == terms([f"d_{k}" for k in range(1, 150)])
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")


@pytest.mark.parametrize("job", [ingest.item_months, ingest.priced_daily_units])
def test_tasks_follow_the_number_of_prices(tables, capsys, monkeypatch, job):
    monkeypatch.setattr("shelfcast.sources.tables.TOGETHER", 1)
    capsys.readouterr()
    copies = tables.prices.crossJoin(tables.spark.range(200)).drop("id")
    job(replace(tables, prices=copies)).explain()
    dealt = re.findall(r"Exchange hashpartitioning\(store_id\S+ item_id\S+ (\d+)\)", capsys.readouterr().out)
    assert dealt == ["401", "401"]  # one for each of 400 prices, and one more


def test_weeks_are_never_shuffled(tables, capsys):
    capsys.readouterr()
    ingest.priced_item_months(tables).explain()
    dealt = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)
    assert len(dealt) == 2  # wide rows and prices, each once by store and item
    assert not any("wm_yr_wk" in keys or "month" in keys for keys in dealt)


def test_feed_tasks_grow_with_the_records(spark, monkeypatch):
    monkeypatch.setattr(feed, "TOGETHER", 10)
    day = dt.date(2020, 1, 2)
    rows = [(k, "S1", f"item {k}", day, 1, dt.datetime(2020, 1, 3), "file") for k in range(95)]
    records = spark.createDataFrame(rows, FEED_SCHEMA)
    found = feed.classify(records, spark.createDataFrame([(day,)], "date date"), records, dt.date(2020, 1, 1))
    assert found.rdd.getNumPartitions() == 10
    assert found.where("reason is null").count() == 95
