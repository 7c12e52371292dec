"""Input tables of the forecasting workload, read with declared schemas.

The wide sales table has six key columns and one integer column per day
(``d_1`` ... ``d_N``).  Only the list of day columns is taken from the file's
header; every type is declared, so a scan never infers types.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Key columns of the wide sales table, in file order.
WIDE_KEYS = ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"]
# Item-level key used by monthly stage tables.
ITEM_KEYS = ["item_id", "dept_id", "cat_id", "store_id", "state_id"]
#: Prices dealt to one task, about.
TOGETHER = 250_000
# A leaf of the hierarchy: one department in one store.
LEAF_KEYS = ["state_id", "store_id", "cat_id", "dept_id"]

_DAY = re.compile(r"^d_(\d+)$")

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("d", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("wm_yr_wk", T.IntegerType()),
        T.StructField("weekday", T.StringType()),
        T.StructField("wday", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("event_name_1", T.StringType()),
        T.StructField("event_type_1", T.StringType()),
        T.StructField("event_name_2", T.StringType()),
        T.StructField("event_type_2", T.StringType()),
    ]
)

PRICE_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("wm_yr_wk", T.IntegerType()),
        T.StructField("sell_price", T.DecimalType(18, 2)),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("rec_id", T.LongType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("batch_file", T.StringType()),
    ]
)


def day_columns(names: list[str]) -> list[str]:
    """Day columns ``d_N`` of a header, ordered by N."""
    days = [(int(m.group(1)), n) for n in names if (m := _DAY.match(n))]
    return [n for _, n in sorted(days)]


def wide_sales_schema(day_cols: list[str]) -> T.StructType:
    fields = [T.StructField(c, T.StringType()) for c in WIDE_KEYS]
    fields += [T.StructField(c, T.IntegerType()) for c in day_cols]
    return T.StructType(fields)


# NA and nothing between two commas are no value, "" is an empty text.  Quoted texts may hold
# commas, doubled quotes and line breaks.  A value that doesn't fit its type stops the import.
_CSV = {
    "header": True,
    "nullValue": "NA",
    "emptyValue": "",
    "multiLine": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


def _reader(spark: SparkSession, fmt: str):
    return spark.read.format(fmt).options(**(_CSV if fmt == "csv" else {}))


def _load(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read with declared types; CSV columns are found by their names in the header, in any order.

    A file that lacks a column stops with its name; further columns are ignored.
    """
    if fmt != "csv":
        return _reader(spark, fmt).schema(schema).load(path)
    types = {f.name: f.dataType for f in schema}
    header = _reader(spark, fmt).load(path).columns
    missing = [c for c in types if c not in header]
    if missing:
        raise ValueError(f"{path} lacks the column{'s' * (len(missing) > 1)} {', '.join(missing)}")
    found = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header])
    # Every file of a folder must have the columns of the first, in its order.
    return _reader(spark, fmt).schema(found).option("enforceSchema", False).load(path).select(*schema.names)


def read_wide_sales(spark: SparkSession, path: str, fmt: str = "parquet") -> tuple[DataFrame, list[str]]:
    """Read the wide sales table; returns the DataFrame and its ordered day columns.

    The header is read once to learn the day columns (for Parquet this reads
    only the footer); the scan itself uses the declared schema.
    """
    days = day_columns(_reader(spark, fmt).load(path).columns)
    if not days:
        raise ValueError(f"no day columns d_N in {path}")
    return _load(spark, path, fmt, wide_sales_schema(days)), days


def read_calendar(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _load(spark, path, fmt, CALENDAR_SCHEMA)


def read_prices(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _load(spark, path, fmt, PRICE_SCHEMA)


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _load(spark, path, fmt, FEED_SCHEMA)


@dataclass(frozen=True)
class SalesTables:
    """The raw inputs of one run."""

    wide: DataFrame
    day_cols: list[str]
    calendar: DataFrame
    prices: DataFrame
    feed: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.wide.sparkSession

    @cached_property
    def price_tasks(self) -> int:
        """Tasks that prices, and the wide rows they meet, are dealt to: a task's share doesn't grow with the tables."""
        return max(self.prices.count() // TOGETHER + 1, self.spark.sparkContext.defaultParallelism)


def load_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> SalesTables:
    """Load ``store_item_days``, ``calendar_days`` and ``week_prices`` from a folder, and ``unit_feed`` if it is there."""

    def path(name: str) -> str:
        return f"{folder.rstrip('/')}/{name}.{fmt}"

    wide, days = read_wide_sales(spark, path("store_item_days"), fmt)
    try:
        feed = read_feed(spark, path("unit_feed"), fmt)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        feed = None
    return SalesTables(
        wide=wide,
        day_cols=days,
        calendar=read_calendar(spark, path("calendar_days"), fmt),
        prices=read_prices(spark, path("week_prices"), fmt),
        feed=feed,
    )
