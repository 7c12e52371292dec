"""CSV exports: typed import by column name, and the profile of every column."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfcast.operators.profile import column_profile
from shelfcast.plans.imports import import_csv
from shelfcast.sources.tables import CALENDAR_SCHEMA, load_tables

SALES = 'd_2,state_id,store_id,extra,cat_id,dept_id,item_id,id,d_1\n'
CALENDAR = ",".join(reversed(CALENDAR_SCHEMA.names)) + "\n"
PRICES = "sell_price,wm_yr_wk,item_id,store_id\n"


def _exports(folder, sales=SALES, rows='NA,S,S_1,x,C,C_1,"a ""b"", c\r\nd", i1,3\n-5,S,S_1,x,"",NA,é,i1,\n') -> str:
    """Small made-up exports: quotes, commas, line breaks, white space, empty texts and missing values."""
    (folder / "store_item_days.csv").write_text(sales + rows, newline="")
    (folder / "calendar_days.csv").write_text(CALENDAR + "NA,NA,NA,NA,2011,1,1,Saturday,11101,2011-01-29,d_1\n")
    (folder / "week_prices.csv").write_text(PRICES + "10.5,11101,i,S_1\n9.25,11102,i,S_1\n")
    return str(folder)


def test_texts_and_missing_values_survive(spark, tmp_path):
    tables = load_tables(spark, _exports(tmp_path), "csv")
    rows = [tuple(r) for r in tables.wide.collect()]
    assert rows == [
        (" i1", 'a "b", c\r\nd', "C_1", "C", "S_1", "S", 3, None),
        ("i1", "é", None, "", "S_1", "S", None, -5),
    ]
    assert tables.calendar.first()["date"] == dt.date(2011, 1, 29)
    assert {r["sell_price"] for r in tables.prices.collect()} == {Decimal("10.50"), Decimal("9.25")}


def test_import_reports_every_column(spark, tmp_path):
    report = import_csv(spark, _exports(tmp_path), f"{tmp_path}/tables").collect()
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in report}
    assert len(report) == len(got) == 8 + 11 + 4
    assert got["store_item_days", "item_id"] == (2, 0, 'a "b", c\r\nd', "é")
    assert got["store_item_days", "cat_id"] == (2, 0, "", "C")
    assert got["store_item_days", "d_1"] == (2, 1, "3", "3")
    assert got["calendar_days", "date"] == (1, 0, "2011-01-29", "2011-01-29")
    assert got["calendar_days", "event_name_1"] == (1, 1, None, None)
    assert got["week_prices", "sell_price"] == (2, 0, "9.25", "10.50")


def test_a_missing_column_is_named(spark, tmp_path):
    with pytest.raises(ValueError, match="store_item_days.* dept_id"):
        import_csv(spark, _exports(tmp_path, SALES.replace("dept_id", "department")), f"{tmp_path}/tables")


def test_profile_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a int, b string, c decimal(18,2), e double")
    assert sorted(tuple(r) for r in column_profile(empty).collect()) == [(c, 0, 0, None, None) for c in "abce"]
    odd = spark.createDataFrame([(-1, "b", Decimal("-0.05"), None), (2, "B", None, 1.5)], empty.schema)
    assert sorted(tuple(r) for r in column_profile(odd).collect()) == [
        ("a", 2, 0, "-1", "2"),
        ("b", 2, 0, "B", "b"),
        ("c", 2, 1, "-0.05", "-0.05"),
        ("e", 2, 1, "1.5", "1.5"),
    ]
