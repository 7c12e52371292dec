"""Pack documents into training sequences by first-fit decreasing in randomised groups.

A document longer than a sequence first fills whole sequences.  What is left of
each is placed, longest first, into the first sequence that has room; a
tournament tree over the free room finds it in logarithmic time.  Finally the
emptiest sequences are taken apart and cut to fill the gaps of the others, so
at most one sequence of a group isn't full.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.subwords import document_ids

LENGTH = 2048
#: Characters in a group, about.
GROUP_CHARS = 8_000_000


class RoomTree:
    """A tournament tree: each inner node has the larger free room of its two halves."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.best = [room] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Take ``size`` from the first bin with that much room; returns the bin."""
        best, node = self.best, 1
        while node < self.leaves:
            node *= 2
            if best[node] < size:
                node += 1
        found = node - self.leaves
        best[node] -= size
        while node > 1:
            node //= 2
            best[node] = max(best[2 * node], best[2 * node + 1])
        return found


def pack_sizes(sizes: list[int], length: int = LENGTH) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces ``(document, start, size)`` for documents of the given sizes."""
    full = [[(d, a, length)] for d, n in enumerate(sizes) for a in range(0, n - length + 1, length)]
    rest = sorted(((n % length, d) for d, n in enumerate(sizes) if n % length), key=lambda x: (-x[0], x[1]))
    tree = RoomTree(len(rest), length)
    bins: dict[int, list[tuple[int, int, int]]] = {}
    for size, d in rest:
        bins.setdefault(tree.place(size), []).append((d, sizes[d] - size, size))
    fill = {b: sum(p[2] for p in pieces) for b, pieces in bins.items()}
    order = sorted(bins, key=lambda b: (-fill[b], b))
    k = 0
    while k < len(order) - 1:
        room = length - fill[order[k]]
        if not room:
            k += 1
            continue
        last = order[-1]
        d, start, size = bins[last].pop()
        moved = min(size, room)
        bins[order[k]].append((d, start + size - moved, moved))
        fill[order[k]] += moved
        fill[last] -= moved
        if moved < size:
            bins[last].append((d, start, size - moved))
        if not fill[last]:
            order.pop()
    return full + [bins[b] for b in order]


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Pieces of all documents and their places in sequences of at most ``LENGTH`` ids.

    Returns per piece ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32``, ``doc_tokens`` (the document's ids, its end id
    included), ``sequence_id`` and ``offset`` in the sequence.  A null text is
    empty and has only the end id.  Groups are drawn by row, so repeated rows
    and a frequent doc_id spread out.
    """

    def pack(table: pa.Table) -> pa.Table:
        ids = list(document_ids(table["text"], vocabulary))
        group = table["pack_group"][0].as_py()
        rows, start, length, sums, sequence, offset = ([] for _ in range(6))
        for k, pieces in enumerate(pack_sizes([len(x) for x in ids])):
            done = 0
            for d, a, n in pieces:
                rows.append(d)
                start.append(a)
                length.append(n)
                sums.append(zlib.crc32(ids[d][a : a + n].astype("<u4")))
                sequence.append((group << 32) + k)
                offset.append(done)
                done += n
        at = pa.array(rows, pa.int64())
        whole = pa.array([len(ids[d]) for d in rows], pa.int64())
        numbers = [pa.array(x, pa.int64()) for x in (start, length, sums)]
        places = [pa.array(x, pa.int64()) for x in (sequence, offset)]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        return pa.table([table["doc_id"].take(at), *numbers, whole, *places], names=names)

    size = docs.agg(F.sum(F.length(F.col("text").cast("string")) + 1)).first()[0] or 0
    groups = int(size // GROUP_CHARS) + 1
    dealt = docs.select(
        "doc_id",
        F.col("text").cast("string").alias("text"),
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("pack_group"),
    )
    return dealt.groupBy("pack_group").applyInArrow(
        pack,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, ids_crc32 long,"
        " doc_tokens long, sequence_id long, offset long",
    )
