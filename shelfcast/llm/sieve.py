"""A bitmap of bounded size that tells which 64-bit keys a table can't hold.

It keeps rows without a partner out of a shuffle.  It has about sixteen bits for
each key, but never more than ``2 ** MOST_BITS``: with very many keys it lets more
rows pass, but never stops one that has a partner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.words import mix

#: 16 MB.
MOST_BITS = 27


def _places(keys: np.ndarray, size: int) -> np.ndarray:
    return (mix(keys.view(np.uint64) + np.uint64(1)) >> np.uint64(64 - size)).astype(np.int64)


class Sieve:
    """Built from a table's only column, a non-null ``long``."""

    def __init__(self, keys: DataFrame):
        self.size = size = min(max((16 * keys.count()).bit_length(), 12), MOST_BITS)

        def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                place = _places(batch.column(0).to_numpy(), size)
                bit = np.uint64(1) << (place % 64).astype(np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(place // 64), pa.array(bit.view(np.int64))], ["word", "bits"])

        found = keys.mapInArrow(bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        self.words = np.zeros(1 << size - 6, np.uint64)
        self.words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        place = _places(keys, self.size)
        return self.words[place // 64] >> (place % 64).astype(np.uint64) & np.uint64(1) > 0

    def passes(self, key: Column) -> Column:
        """Whether the table may hold ``key``; a null key never passes."""

        @F.arrow_udf("boolean")
        def check(keys: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(keys.to_numpy()))

        return key.isNotNull() & check(F.coalesce(key, F.lit(0)).cast("long"))
