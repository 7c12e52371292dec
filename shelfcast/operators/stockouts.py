"""Stretches without a sale of items that usually sell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.ingest import day_index
from shelfcast.sources.tables import SalesTables

#: Days before a gap that tell what usually sells.
BEFORE = 28


def stockout_gaps(tables: SalesTables, least_lost: float = 7.0) -> DataFrame:
    """Runs of days without a sale that lost at least ``least_lost`` units, per item and store.

    Days count from the first sale on; days without a value, and days on which
    nothing sold anywhere, are left out.  Gaps are found inside each item's
    row, and copies of a row are removed when only its gaps are left.
    """
    units = F.array(*tables.day_cols)
    sold = tables.wide.select(F.posexplode(units).alias("pos", "qty")).where("qty > 0").select("pos").distinct()
    opened = sold.join(day_index(tables), "pos").select("pos", "date").collect()  # one row for each day column
    dates = {r["pos"]: r["date"] for r in opened}
    named = (f"date'{dates[i]}'" if i in dates else "null" for i in range(len(tables.day_cols)))
    calendar = F.expr(f"array({', '.join(named)})")

    paired = F.zip_with(units, calendar, lambda q, d: F.struct(q.alias("qty"), d.alias("date")))
    days = F.array_sort(F.filter(paired, lambda x: x.qty.isNotNull() & x.date.isNotNull()), lambda a, b: F.datediff(a.date, b.date))
    sales = F.filter(F.transform("days", lambda x, i: F.when(x.qty > 0, i + 1)), lambda i: i.isNotNull())
    rows = tables.wide.select("id", "item_id", "store_id", "dept_id", days.alias("days")).withColumn("sales", sales)

    # A gap lies between a sale, at ``last``, and the next one, or the end.
    after = F.size("days") + 1
    runs = F.transform("sales", lambda at, i: F.struct(at.alias("last"), F.coalesce(F.get("sales", i + 1), after).alias("next")))

    def gap(run):
        start = F.greatest(F.get("sales", F.lit(0)), run.last - (BEFORE - 1))
        size = run.last - start + 1
        total = F.aggregate(F.slice("days", start, size), F.lit(0.0), lambda s, x: s + x.qty)
        return F.struct(
            F.get("days", run.last).date.alias("first_day"),
            F.get("days", run.next - 2).date.alias("last_day"),
            (run.next - run.last - 1).alias("days"),
            (total / size).alias("usual"),
            (run.next < after).alias("ended"),
        )

    gaps = F.transform(F.filter(runs, lambda run: run.next - run.last > 1), gap)
    found = rows.select("id", "item_id", "store_id", "dept_id", gaps.alias("gaps")).dropDuplicates(["id"])
    lost = F.col("usual") * F.col("days")
    return (
        found.select("item_id", "store_id", "dept_id", F.inline("gaps"))
        .withColumn("lost_units", lost)
        .where(F.round("lost_units", 9) >= least_lost)
        .select("item_id", "store_id", "dept_id", "first_day", "last_day", "days", "usual", "lost_units", "ended")
    )
