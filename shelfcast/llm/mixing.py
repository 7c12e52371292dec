"""Sample documents so that sources, languages and topics reach target shares of the tokens.

Iterative proportional fitting works on the table of cells (source x language x
topic): their token weights are scaled to one dimension's targets after the
other until all hold.  A document's probability is its cell's raked share over
its observed share, times a scale common to all cells at which ``KEPT`` of all
tokens or more are sampled.  A cell that would need more than it has is taken
whole, and the others make up for what it lacks.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.saved import saved

#: Target shares are the observed ones to this power, scaled to sum to 1: below 1, small groups gain.
POWER = 0.9
#: Least share of all tokens that is sampled, however small the smallest cell is.
KEPT = 0.6
TOLERANCE = 1e-4
MOST_SWEEPS = 40
DIMENSIONS = ["mix_source", "mix_lang", "mix_topic"]
NONE = "(none)"


def topic(text: Column) -> Column:
    """A document's kind by the marks of its text: legal notes, contacts and links, tables, or prose."""
    return (
        F.when(text.contains("License") | text.contains("Copyright"), "legal")
        .when(text.contains("://") | text.contains("@"), "contact")
        .when(text.contains(" | "), "table")
        .otherwise("prose")
    )


def _described(docs: DataFrame) -> DataFrame:
    """``docs`` with each one's cell, its tokens (words, at least 1) and a fixed draw from 0 to 1."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumns(
        {
            "mix_source": F.coalesce(F.col("source").cast("string"), F.lit(NONE)),
            "mix_lang": F.coalesce(F.col("lang").cast("string"), F.lit(NONE)),
            "mix_topic": topic(text),
            "mix_tokens": F.greatest(F.regexp_count(text, F.lit(r"\S+")), F.lit(1)).cast("long"),
            "mix_draw": F.pmod(F.xxhash64("doc_id", text, F.lit("mix")), F.lit(1 << 40)) / float(1 << 40),
        }
    )


def rake(cells: DataFrame, dimensions: list[str], power: float = POWER) -> DataFrame:
    """``cells`` with ``weight``: shares of ``tokens`` raked until each dimension's targets hold.

    Each value's target is its share of all tokens to ``power``, scaled to sum
    to 1.  Stops when a sweep changes no weight by more than ``TOLERANCE``, or
    after ``MOST_SWEEPS``, which can happen where empty cells rule the targets
    out.
    """
    now = cells.withColumn("weight", F.col("tokens").cast("double"))
    for d in dimensions:
        shares = cells.groupBy(d).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("share"))
        total = shares.agg(F.sum("share").alias("total"))
        now = now.join(shares.crossJoin(total).select(d, (F.col("share") / F.col("total")).alias(f"{d}_target")), d)
    now = saved(now)
    for _ in range(MOST_SWEEPS):
        change = F.lit(0.0)
        for d in dimensions:
            now = now.withColumn(f"{d}_factor", F.col(f"{d}_target") / F.sum("weight").over(Window.partitionBy(d)))
            now = now.withColumn("weight", F.col("weight") * F.col(f"{d}_factor"))
            change = F.greatest(change, F.abs(F.col(f"{d}_factor") - 1))
        now = saved(now.withColumn("change", change))
        if (now.agg(F.max("change")).first()[0] or 0.0) <= TOLERANCE:
            break
        now = now.drop("change", *(f"{d}_factor" for d in dimensions))
    return now.select(*dimensions, "tokens", "weight")


def common_scale(cells: DataFrame, kept: float = KEPT) -> float:
    """The factor on ``weight / tokens`` at which probabilities of at most 1 keep the share ``kept`` of all tokens or more.

    Each pass takes the cells that reach 1 whole and spreads the rest of the
    sample over the others, which can only add to those taken whole.  In the end
    all others grow alike until the first of them is whole too.
    """
    scale, whole = 0.0, -1
    while True:
        full = F.col("weight") * scale >= F.col("tokens")
        now = cells.agg(
            F.count_if(full).alias("whole"),
            F.sum("tokens").alias("tokens"),
            F.sum(F.when(full, F.col("tokens")).otherwise(0)).alias("taken"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
            F.max(F.when(~full, F.col("weight") / F.col("tokens"))).alias("most"),
        ).first()
        if not now["open"]:
            return scale
        if now["whole"] <= whole:
            return 1 / now["most"]
        whole, scale = now["whole"], (kept * now["tokens"] - now["taken"]) / now["open"]


def _probabilities(described: DataFrame) -> DataFrame:
    cells = saved(described.groupBy(*DIMENSIONS).agg(F.sum("mix_tokens").alias("tokens")))
    raked = saved(rake(cells, DIMENSIONS))
    probability = F.least(F.col("weight") * common_scale(raked) / F.col("tokens"), F.lit(1.0))
    return raked.select(*DIMENSIONS, probability.alias("mix_probability"))


def mixture(docs: DataFrame) -> DataFrame:
    """Every document's cell, tokens, probability and whether it is in the sample.

    Reads ``doc_id, text, source, lang``.  A null source or language is a group
    of its own, a null text counts as one token.  Draws depend on the id and the
    text alone, so repeated rows are drawn together.
    """
    slim = saved(_described(docs).select("doc_id", *DIMENSIONS, "mix_tokens", "mix_draw"))
    return slim.join(_probabilities(slim), DIMENSIONS).select(
        "doc_id",
        F.col("mix_source").alias("source"),
        F.col("mix_lang").alias("lang"),
        F.col("mix_topic").alias("topic"),
        F.col("mix_tokens").alias("tokens"),
        F.col("mix_probability").alias("probability"),
        (F.col("mix_draw") < F.col("mix_probability")).alias("sampled"),
    )


def sample_mixture(docs: DataFrame) -> DataFrame:
    """The sampled documents with all their columns."""
    described = _described(docs)
    return (
        described.join(_probabilities(described), DIMENSIONS)
        .where("mix_draw < mix_probability")
        .select(*(described[c] for c in docs.columns))
    )
