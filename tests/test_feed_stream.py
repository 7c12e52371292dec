"""The streaming feed job matches the batch resolution, also after a stop and restart."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators import feed
from shelfcast.plans.pipeline import Run
from shelfcast.sources.tables import load_tables
from shelfcast.streaming import feed_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_restart_equals_batch(spark, sf0001):
    tables = load_tables(spark, sf0001)
    last = Run(tables).last_date
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Deliver the feed in four parts.  The last one also repeats records of the first and restates some of
    # its days; these rows are made up for the test.
    staged = f"{work}/staged"
    parts = tables.feed.withColumn("_part", F.ntile(4).over(Window.orderBy("rec_id")))
    first = parts.where("_part = 1 and qty is not null").withColumn("_part", F.lit(4)).orderBy("rec_id").limit(40)
    later = F.col("arrived_at") + F.expr("interval 90 days")
    restated = first.limit(15).withColumns({"rec_id": F.col("rec_id") + 1_000_000_000, "qty": F.col("qty") + 1, "arrived_at": later})
    parts = parts.unionByName(first).unionByName(restated.select(*parts.columns)).checkpoint()
    delivered = parts.drop("_part")
    parts.write.partitionBy("_part").parquet(staged)
    files = [sorted(glob.glob(f"{staged}/_part={i}/*.parquet")) for i in range(1, 5)]
    inbox = f"{work}/inbox"
    os.makedirs(inbox)

    def deliver(k):
        for j, src in enumerate(files[k]):
            shutil.copy(src, f"{inbox}/part-{k}-{j}.parquet")

    out = f"{work}/out"
    for k in (0, 1):
        deliver(k)
    feed_stream.start_resolution(spark, inbox, tables.calendar, tables.wide, last, out, 1).awaitTermination()
    # stopped; more files arrive, then the job restarts from its checkpoint
    for k in (2, 3):
        deliver(k)
    feed_stream.start_resolution(spark, inbox, tables.calendar, tables.wide, last, out, 1).awaitTermination()
    streamed = feed_stream.current_days(spark, out)

    batch = feed.resolve_days(feed.valid_records(feed.classify(delivered, tables.calendar, tables.wide, last)))
    assert _rows(streamed) == _rows(batch.select(*streamed.columns))
    assert _rows(feed_stream.store_days(streamed)) == _rows(feed_stream.store_days(batch))
    quarantined = feed.quarantine(feed.classify(delivered, tables.calendar, tables.wide, last))
    assert feed_stream.quarantined(spark, out).count() == quarantined.count()
