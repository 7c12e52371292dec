"""Resolve the till feed while records stream in.

Records may arrive any number of days late, be delivered again (same
``rec_id``) or be restated (new ``rec_id``, later arrival wins), and the job
may be stopped and restarted at any point.  The design:

* the feed is read once, as a file stream with a declared schema; every
  micro-batch is classified against the calendar and the known series;
* valid records are appended to a record log and quarantined ones to a side
  table, one folder per micro-batch;
* readers resolve the log as they would a delivered feed: a copy (same
  ``rec_id``) counts once, the latest arrival wins its day, however late.

The stream keeps no state but its source offsets, in the checkpoint, so a
restarted query resumes where it stopped and nothing grows with the days seen.
A replayed batch writes a new attempt folder with the same records, which
count once like any copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import feed
from shelfcast.sources.tables import FEED_SCHEMA

def _write_batch_once(df: DataFrame, folder: str, batch_id: int) -> None:
    target = f"{folder}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)


def start_resolution(
    spark: SparkSession,
    feed_path: str,
    calendar: DataFrame,
    wide: DataFrame,
    last_history_date,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the streaming resolution of ``feed_path``; returns the StreamingQuery.

    ``out_dir`` holds ``checkpoint``, ``records`` (valid records per batch) and
    ``quarantine`` (set-aside records per batch).
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    series = wide.select("item_id", "store_id").distinct().checkpoint()

    def sink(batch: DataFrame, batch_id: int) -> None:
        classified = feed.classify(batch, calendar, series, last_history_date).persist()
        _write_batch_once(feed.valid_records(classified), f"{out_dir}/records", batch_id)
        _write_batch_once(feed.quarantine(classified), f"{out_dir}/quarantine", batch_id)
        classified.unpersist()

    writer = reader.parquet(feed_path).writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """The resolved day table: the latest arrival per store, item and day among all logged records."""
    log = spark.read.parquet(f"{out_dir}/records")
    records = log.groupBy(*feed.DAY_KEY, "rec_id").agg(F.first("qty").alias("qty"), F.first("arrived_at").alias("arrived_at"))
    return feed.resolve_days(records)


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine").drop("batch", "attempt").dropDuplicates(["rec_id"])


def item_months(days: DataFrame) -> DataFrame:
    """Resolved units per store, item and month, with the days reported and the last arrival."""
    return days.groupBy("store_id", "item_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("qty").cast("bigint").alias("qty_sold"),
        F.count(F.lit(1)).cast("int").alias("days_reported"),
        F.max("arrived_at").alias("last_arrived"),
    )


def store_days(days: DataFrame) -> DataFrame:
    """Resolved units per store and day: items reported, items with positive units, restated items."""
    return days.groupBy("store_id", "sale_date").agg(
        F.sum("qty").cast("bigint").alias("units"),
        F.count(F.lit(1)).cast("int").alias("items"),
        F.count(F.when(F.col("qty") > 0, 1)).cast("int").alias("items_positive"),
        F.count(F.when(F.col("versions") > 1, 1)).cast("int").alias("restated"),
    )
