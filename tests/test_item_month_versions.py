"""Versioned item months: each version equals a full merge of what was known, and only changed months are written."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import feed
from shelfcast.plans import jobs
from shelfcast.sources import month_parts

COLUMNS = ["item_id", "dept_id", "cat_id", "store_id", "state_id", "month", "qty_sold", "sales_amount"]


def _merged(run, known_at=None) -> set:
    """History and feed merged at once, from the records that had arrived by ``known_at``."""
    records = feed.valid_records(jobs.classified_feed(run))
    if known_at:
        records = records.where(F.col("arrived_at") < F.lit(dt.datetime.combine(known_at + dt.timedelta(days=1), dt.time())))
    t = run.tables
    new = feed.priced_feed_months(feed.resolve_days(records), t.calendar, t.prices, t.wide)
    return {tuple(r) for r in feed.merge_item_months(run.item_months, new).select(*COLUMNS).collect()}


def _files(folder) -> set:
    return {str(p) for p in Path(folder).rglob("*.parquet")}


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory):
    """The smallest tables, with a feed that ends in August at first."""
    out = tmp_path_factory.mktemp("tables")
    for name in ("store_item_days", "calendar_days", "week_prices"):
        shutil.copy(f"{sf0001}/{name}.parquet", out)
    return out


def _deliver(spark, sf0001, folder, until: str) -> None:
    records = spark.read.parquet(f"{sf0001}/unit_feed.parquet").where(F.col("arrived_at") < until)
    records.orderBy(F.rand(1)).write.mode("overwrite").parquet(f"{folder}/unit_feed.parquet")


def test_versions_grow_with_the_feed(spark, sf0001, folder):
    table = f"{jobs.stage_root(spark, str(folder))}/item_month_versions"

    def versions() -> dict:
        return {(r["version"], r["month"]): r for r in jobs.item_month_versions(spark, str(folder)).collect()}

    _deliver(spark, sf0001, folder, "2016-08-20")
    first, early = versions(), _files(table)
    _deliver(spark, sf0001, folder, "2017-12-31")
    second, files = versions(), _files(table)
    assert early < files
    assert versions() == second and _files(table) == files  # nothing new, nothing written

    run = jobs.run_for(spark, str(folder))
    known = {r["version"]: r["known_at"] for r in second.values()}
    for version in (2, max(known)):
        got = {tuple(r) for r in month_parts.read_version(spark, table, version).select(*COLUMNS).collect()}
        assert got == _merged(run, known[version])
    assert {tuple(r) for r in jobs.feed_item_months(spark, str(folder)).collect()} == _merged(run)

    done = max(v for v, _ in first) - 1  # the last version was still open when August ended early
    assert {k: v for k, v in first.items() if k[0] <= done} == {k: v for k, v in second.items() if k[0] <= done}
    assert all(r["written_in"] == 0 for r in second.values() if r["month"] < dt.date(2016, 5, 1))
    for (version, month), row in second.items():
        if row["written_in"] < version:  # a part that wasn't written again is that of the version before
            assert row[3:] == second[version - 1, month][3:]
