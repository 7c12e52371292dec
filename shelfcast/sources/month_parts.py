"""A table of monthly parts with many versions, of which each writes only the parts that changed.

A part holds all rows of one month.  The manifest lists, for every version, the
part of each month and what it sums to; a version points at earlier parts
wherever nothing changed.  The manifest is itself published as a whole after
all parts are written, so readers see the versions before a run or those
after it, and every version stays readable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources import stage
from shelfcast.sources.tables import ITEM_KEYS

MANIFEST = (
    "version int, known_at date, mark string, month date, item_rows long, qty_sold long, "
    "sales_amount decimal(38,2), written_in int, path string"
)


@dataclass(frozen=True)
class Arrivals:
    """What arrived until ``known_at``: a ``mark`` that changes with its records."""

    known_at: dt.date | None
    mark: str


def manifest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """One row for each version and month in it; at most versions times months."""
    return stage.read_latest(spark, f"{table_dir}/manifest")


def read_version(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame:
    """The item months of one version, by default the newest."""
    rows = manifest(spark, table_dir).select("version", "path").collect()
    wanted = max(r["version"] for r in rows) if version is None else version
    return spark.read.parquet(*[r["path"] for r in rows if r["version"] == wanted])


def _write(rows: DataFrame, folder: str) -> dict[tuple[int, dt.date], dict]:
    """Write ``rows`` as a folder for each ``written_in`` and month; returns what each part sums to."""
    # Rows are dealt by part, and large parts are split.
    dealt = rows.withColumn("part", F.col("month")).hint("rebalance", "written_in", "part")
    dealt.write.partitionBy("written_in", "part").parquet(folder)
    sums = rows.sparkSession.read.parquet(folder).groupBy("written_in", "month").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum("qty_sold").alias("qty_sold"),
        F.sum("sales_amount").cast("decimal(38,2)").alias("sales_amount"),
    )
    return {
        (r["written_in"], r["month"]): {**r.asDict(), "path": f"{folder}/written_in={r['written_in']}/part={r['month']}"}
        for r in sums.collect()
    }


def refresh(
    spark: SparkSession,
    table_dir: str,
    arrivals: list[Arrivals],
    history: Callable[[], DataFrame],
    changes: Callable[[], DataFrame],
) -> DataFrame:
    """Bring the table up to date and return its manifest; if nothing new arrived, nothing is written.

    ``arrivals`` has an entry for each version, the first for the history.
    ``history()`` gives the item months of version 0, ``changes()`` what each
    later version adds to them: item keys, ``month``, ``version``, ``qty_sold``
    and ``sales_amount``.  Versions stay as they are up to the first whose mark
    differs from the saved one; from there on only months with a new or
    different row are written again.
    """
    saved = manifest(spark, table_dir)
    old = [r.asDict() for r in saved.collect()] if saved is not None else []
    marks = {r["version"]: (r["known_at"], r["mark"]) for r in old}
    same = 0
    while same < len(arrivals) and marks.get(same) == (arrivals[same].known_at, arrivals[same].mark):
        same += 1
    if same == len(arrivals) == len(marks):
        return saved
    run = f"{table_dir}/parts/{stage.new_version()}"
    columns = [*ITEM_KEYS, "month", "qty_sold", "sales_amount"]
    written = {}
    if same == 0:
        written = _write(history().select(*columns, F.lit(0).alias("written_in")), f"{run}-history")
        old, base = [], {month: part for (_, month), part in written.items()}
        same = 1
    else:
        old = [r for r in old if r["version"] < same]
        base = {r["month"]: r for r in old if r["version"] == same - 1}

    if same < len(arrivals):
        new = changes().where(F.col("version") >= same).checkpoint()
        touched = [r["month"] for r in new.select("month").distinct().collect()]
        known = [base[m]["path"] for m in touched if m in base]
        rows = new.select(*columns, "version")
        if known:
            before = spark.read.parquet(*known).select(*columns, F.lit(same - 1).alias("version"))
            rows = rows.unionByName(before)
        # Each item month's sums by version, from the version that first has it.
        steps = rows.groupBy(*ITEM_KEYS, "month").agg(F.collect_list(F.struct("version", "qty_sold", "sales_amount")).alias("steps"))
        steps = steps.withColumn("since", F.array_min(F.transform("steps", lambda s: s["version"]))).checkpoint()
        moved = F.filter("steps", lambda s: (s["version"] == F.col("since")) | (s["qty_sold"] != 0) | (s["sales_amount"] != 0))
        changed = (
            steps.select("month", F.explode(moved).alias("step"))
            .select("month", F.col("step.version").alias("written_in"))
            .where(F.col("written_in") >= same)
            .distinct()
        )

        def until(field: str, kind: str) -> Column:
            steps = F.filter("steps", lambda s: s["version"] <= F.col("written_in"))
            return F.aggregate(steps, F.lit(0).cast(kind), lambda total, s: (total + s[field]).cast(kind)).alias(field)

        now = (
            steps.join(F.broadcast(changed), "month")  # at most versions times months
            .where("written_in >= since")
            .select(*ITEM_KEYS, "month", until("qty_sold", "long"), until("sales_amount", "decimal(38,2)"), "written_in")
        )
        written |= _write(now, f"{run}-feed")

    state, out = dict(base), list(old)
    for version, arrived in enumerate(arrivals):
        if version < same and old:
            continue
        state |= {month: part for (at, month), part in written.items() if at == version}
        about = {"version": version, "known_at": arrived.known_at, "mark": arrived.mark}
        out += [{**part, **about, "month": month} for month, part in state.items()]
    names = [c.split()[0] for c in MANIFEST.split(", ")]
    table = spark.createDataFrame([tuple(r[n] for n in names) for r in out], MANIFEST)
    return stage.publish(table.coalesce(1), f"{table_dir}/manifest")
