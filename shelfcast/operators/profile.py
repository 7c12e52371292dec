"""What every column of a table holds, found in one pass however many columns there are."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_number(name: str, kind: T.DataType) -> Column | None:
    """The column as a long that keeps its order, or None for texts."""
    if isinstance(kind, T.IntegralType):
        return F.col(name).cast("long")
    if isinstance(kind, T.DateType):
        return F.unix_date(name).cast("long")
    if isinstance(kind, T.DecimalType) and kind.precision <= 18:
        return (F.col(name) * F.lit(10**kind.scale)).cast("long")
    return None


def _shown(number: Column, kind: T.DataType) -> Column:
    """The text of a value of type ``kind`` from its number."""
    if isinstance(kind, T.DateType):
        return F.date_from_unix_date(number.cast("int")).cast("string")
    if isinstance(kind, T.DecimalType):
        return (number.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-kind.scale))).cast(kind).cast("string")
    return number.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """``column_name, rows, nulls, lowest, highest`` of every column of ``df``.

    Numbers and dates are ordered by value, texts by their UTF-8 bytes; columns
    of other types count as their text.  Each row is turned into one array
    with an entry for each column, and entries are added up before they are shuffled.
    """
    numbers = {f.name: n for f in df.schema if (n := _as_number(f.name, f.dataType)) is not None}
    texts = [f.name for f in df.schema if f.name not in numbers]
    none = F.lit(None)
    parts = []
    if texts:
        values = F.array(*[F.col(c).cast("string") for c in texts])
        parts.append(F.transform(values, lambda x, i: F.struct(i.alias("place"), x.alias("text"), none.cast("long").alias("number"))))
    if numbers:
        values = F.array(*numbers.values())
        parts.append(
            F.transform(values, lambda x, i: F.struct((i + len(texts)).alias("place"), none.cast("string").alias("text"), x.alias("number")))
        )
    found = df.select(F.inline(F.concat(*parts))).groupBy("place").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count("text") - F.count("number")).alias("nulls"),
        *[f(c).alias(f"{end}_{c}") for end, f in (("lowest", F.min), ("highest", F.max)) for c in ("text", "number")],
    )
    columns = [(place, name, df.schema[name].dataType.simpleString()) for place, name in enumerate([*texts, *numbers])]
    names = df.sparkSession.createDataFrame(columns, "place int, column_name string, kind string")
    kinds = {df.schema[c].dataType.simpleString(): df.schema[c].dataType for c in numbers}

    def end(which: str) -> Column:
        out = F.col(f"{which}_text")
        for name, kind in kinds.items():
            out = F.when(F.col("kind") == name, _shown(F.col(f"{which}_number"), kind)).otherwise(out)
        return out.alias(which)

    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "nulls")]
    return names.join(found, "place", "left").select("column_name", *counts, end("lowest"), end("highest"))
