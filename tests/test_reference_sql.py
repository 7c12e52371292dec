"""Every job that has reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from shelfcast.plans import jobs, reports
from shelfcast.plans import sql as reference_sql

NAMES = reference_sql.available()
JOBS = {**vars(jobs), **vars(reports)}


# These have a row for each day of every series, so DuckDB compares them too.
DAILY = {"unpivot_daily_units", "priced_daily_units"}


@pytest.mark.parametrize("name", sorted(DAILY))
def test_daily_rows_match_reference_sql(spark, sf0001, name, tmp_path):
    JOBS[name](spark, sf0001).write.parquet(f"{tmp_path}/rows")
    con = duck(sf0001)
    con.execute(f"CREATE TABLE want AS {reference_sql.load(name)}")
    con.execute(f"CREATE TABLE got AS SELECT * FROM read_parquet('{tmp_path}/rows/*.parquet')")
    assert con.execute("SELECT count(*) FROM want").fetchone()[0] > 50_000
    for a, b in (("want", "got"), ("got", "want")):
        assert con.execute(f"SELECT * FROM {a} EXCEPT ALL SELECT * FROM {b} LIMIT 3").fetchall() == []


# These have a row for each day of every leaf, so the smallest tables give enough.
LONG = {"month_end_nowcast"}


@pytest.mark.parametrize("name", sorted(set(NAMES) - DAILY))
def test_job_matches_reference_sql(spark, sf001, sf0001, name):
    folder = sf0001 if name in LONG else sf001
    df = JOBS[name](spark, folder)
    rows = duck(folder).execute(reference_sql.load(name)).fetchall()
    assert_same(df, rows)


def test_all_reference_sql_names_are_jobs():
    for name in NAMES:
        assert callable(JOBS.get(name)), name
