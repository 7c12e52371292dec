"""A bounded sample of labelled texts to learn from, drawn by the hash of each text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_key(text: Column) -> Column:
    """A 64-bit hash that stands for a text and decides whether it is drawn."""
    return F.xxhash64(text, F.lit("drawn"))


def drawn(rows: DataFrame, label: str, per_label: int, total: int, usual: int) -> Column:
    """Whether a row of ``rows`` is in a sample of about ``per_label`` different texts for each value of ``label``.

    ``rows`` has ``label``, ``key`` (see :func:`text_key`) and ``size``, the text's length.  If there are
    more than ``total / per_label`` labels, each gets fewer texts, so that the sample stays near ``total``.
    Texts of up to ``usual`` characters come first; longer ones only fill up what is missing.
    """
    long = F.col("size") > usual
    known = rows.groupBy(label, long.alias("long")).agg(F.approx_count_distinct("key", 0.02).alias("n"))
    few = F.sum(F.when(~F.col("long"), F.col("n")).otherwise(0)).alias("few")
    counts = known.groupBy(label).agg(few, F.sum(F.when(F.col("long"), F.col("n")).otherwise(0)).alias("many"))
    labels = counts.count()
    each = min(per_label, total / max(labels, 1))
    shares = {}
    for row in counts.orderBy(F.desc(F.col("few") + F.col("many")), label).limit(total).collect():
        missing = max(each - row["few"], 0)
        shares[row[label]] = (each / max(row["few"], 1), missing / max(row["many"], 1))
    place = F.pmod("key", F.lit(1 << 30)) / float(1 << 30)
    if not shares:
        return F.lit(False)
    pairs = [F.lit(x) for k, (a, b) in shares.items() for x in (k, F.array(F.lit(float(a)), F.lit(float(b))))]
    share = F.try_element_at(F.create_map(*pairs), F.col(label))
    return F.coalesce(place < F.when(long, share[1]).otherwise(share[0]), F.lit(False))
