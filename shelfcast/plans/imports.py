"""Importing CSV exports into typed tables."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.profile import column_profile
from shelfcast.sources import stage
from shelfcast.sources.tables import load_tables


def import_csv(spark: SparkSession, exports: str, target: str) -> DataFrame:
    """Save the sales, calendar and price exports in folder ``exports`` as typed tables under ``target``.

    Columns are found by name, in any order.  Returns what each column of the
    saved tables holds: ``table_name, column_name, rows, nulls, lowest, highest``.
    """
    found = load_tables(spark, exports, "csv")
    tables = {"store_item_days": found.wide, "calendar_days": found.calendar, "week_prices": found.prices}
    reports = []
    for name, table in tables.items():
        saved = stage.publish(table, f"{target}/{name}")
        reports.append(column_profile(saved).select(F.lit(name).alias("table_name"), "*"))
    return functools.reduce(DataFrame.union, reports)
