"""Near-duplicate documents by SimHash, compared in bit slices.

1. Every three-word shingle is hashed (XXH64).  A fingerprint has a bit set if
   more than half of the document's shingle hashes have it.
2. Two fingerprints link if at most ``RADIUS`` bits differ.  Cut into
   ``RADIUS + 1`` blocks or more, linked ones agree on all blocks but
   ``RADIUS``, so fingerprints only meet where such blocks are equal.
3. Where they meet, 64 fingerprints are compared at once: bit planes store them
   vertically, a carry-save counter adds up the differing bits of all 64, and
   a word is abandoned once every distance in it exceeds the radius.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import components
from shelfcast.llm.saved import saved
from shelfcast.llm.words import slices, word_spans

SHINGLE = 3
SEED = 42
#: One less than a power of two, so that a full counter means that a distance is within it.
RADIUS = 3
#: Fingerprints that one task compares with each other, about.
TOGETHER = 65_536
#: Fingerprints that agree on their blocks are cut into tiles of about this size.
TILE = 8_192
#: Fingerprints that meet by chance, at most, before more blocks are used.
MEETING = 64
#: Words of 64 distances that are counted at once.
_ACTIVE = 1 << 19

_U = np.uint64
_ALL = _U(2**64 - 1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# The five primes of XXH64.
_P1, _P2, _P3, _P4, _P5 = (
    _U(0x9E3779B185EBCA87),
    _U(0xC2B2AE3D27D4EB4F),
    _U(0x165667B19E3779F9),
    _U(0x85EBCA77C2B2AE63),
    _U(0x27D4EB2F165667C5),
)


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return x << _U(by) | x >> _U(64 - by)


def xxh64(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """XXH64 of many byte ranges of ``data``; ranges of one size are hashed together."""
    padded = np.append(data, np.zeros(8, np.uint8))
    lane = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each place on
    out = np.empty(len(starts), np.uint64)
    order = np.argsort(sizes, kind="stable")
    ends = np.flatnonzero(np.diff(sizes[order], append=-1)) + 1
    view = memoryview(data)
    for a, b in zip(np.append(0, ends[:-1]), ends):
        own = order[a:b]
        size, at = int(sizes[own[0]]), starts[own]
        if size >= 32 or len(own) < 16:
            out[own] = [xxhash.xxh64_intdigest(view[s : s + size], SEED) for s in at.tolist()]
            continue
        h = np.full(len(own), _U((SEED + int(_P5) + size) % 2**64))
        done = 0
        for done in range(8, size + 1, 8):
            h = _turn(h ^ _turn(lane[at + (done - 8)] * _P2, 31) * _P1, 27) * _P1 + _P4
        if size - done >= 4:
            h = _turn(h ^ (lane[at + done] & _U(0xFFFFFFFF)) * _P1, 23) * _P2 + _P3
            done += 4
        for k in range(done, size):
            h = _turn(h ^ data[at + k] * _P5, 11) * _P1
        h = (h ^ h >> _U(33)) * _P2
        h = (h ^ h >> _U(29)) * _P3
        out[own] = h ^ h >> _U(32)
    return out


def shingle_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every row's lower-cased shingles, words joined by one space, and where each row's begin."""
    starts, ends, first = word_spans(data, offsets)
    sizes, counts = ends - starts, np.diff(first)
    begins = np.cumsum(sizes + 1) - sizes - 1
    joined = np.full(int(sizes.sum()) + len(sizes), 0x20, np.uint8)
    letter = np.ones(len(joined), bool)
    letter[begins + sizes] = False
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] = 1
    inside[ends] -= 1  # words that touch at a row's end stay inside
    joined[letter] = _LOWER[data[np.cumsum(inside[:-1], dtype=np.int8) > 0]]
    runs = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    at = np.arange(len(sizes))
    own = np.flatnonzero(at < np.repeat(first[:-1] + runs, counts))
    last = np.minimum(own + SHINGLE - 1, np.repeat(first[1:], counts)[own] - 1)
    return xxh64(joined, begins[own], begins[last] + sizes[last] - begins[own]), np.append(0, np.cumsum(runs))


def majority(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A fingerprint for each row: the bits that more than half of its codes have; 0 for a row without codes."""
    out = np.zeros(len(first) - 1, np.uint64)
    if not len(codes):
        return out
    most = 1 << 15  # four 16-bit sums share a word
    cuts = np.unique(np.append(first[:-1], np.arange(0, len(codes), most)))
    cuts = cuts[cuts < len(codes)]
    row = np.searchsorted(first, cuts, "right") - 1
    half = np.diff(first) / 2
    for k in range(16):
        sums = np.add.reduceat(codes >> _U(k) & _U(0x0001000100010001), cuts)
        for bit in range(k, 64, 16):
            counts = np.bincount(row, (sums >> _U(bit - k) & _U(0xFFFF)).astype(np.float64), len(out))
            out |= (counts > half).astype(np.uint64) << _U(bit)
    return out


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = np.zeros(batch.num_rows, np.uint64)
        for row, data, offsets in slices(batch["text"]):
            codes[row : row + len(offsets) - 1] = majority(*shingle_codes(data, offsets))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(codes.view(np.int64))], ["doc_id", "code"])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint as a signed 64-bit number, for each row of ``docs``."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_fingerprints, "doc_id long, code long")


def merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[k]`` and ``b[k]``; ``group`` names each member's smallest one."""
    while len(a):
        x, y = group[a], group[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (group != group[group]).any():
            group[:] = group[group]


class BitSlices:
    """Fingerprints stored vertically: ``planes[bit]`` has that bit of 64 members in each word."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.words = -(-len(codes) // 64)
        bits = np.zeros(self.words * 64, np.uint8)
        self.planes = np.empty((64, self.words), np.uint64)
        for bit in range(64):
            bits[: len(codes)] = codes >> _U(bit) & _U(1)
            self.planes[bit] = np.packbits(bits, bitorder="little").view("<u8")

    def near(self, member: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(member, word, mask)`` of the given pairs in which a later member lies within the radius."""
        far = np.where(word == member // 64, (_U(2) << (member % 64).astype(np.uint64)) - _U(1), _U(0))
        if len(self.codes) % 64:
            far |= np.where(word == self.words - 1, _ALL << _U(len(self.codes) % 64), _U(0))
        code = self.codes[member]
        counter = [np.zeros(len(word), np.uint64) for _ in range(RADIUS.bit_length())]
        for bit in range(64):
            carry = self.planes[bit][word] ^ (_U(0) - (code >> _U(bit) & _U(1)))
            for k in range(len(counter)):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            far |= carry
            if bit % 4 == 3:
                left = np.flatnonzero(far != _ALL)
                if len(left) < 0.8 * len(far):
                    member, word, far, code = member[left], word[left], far[left], code[left]
                    counter = [c[left] for c in counter]
        left = np.flatnonzero(far != _ALL)
        return member[left], word[left], ~far[left]

    def groups(self, end: np.ndarray) -> np.ndarray:
        """Each member's group of connected ones; ``end`` is the place up to which a member is compared."""
        group = np.arange(len(self.codes))
        member = np.arange(len(self.codes))
        first, count = member // 64, (end - 1) // 64 - member // 64 + 1
        done = np.cumsum(count)
        a = 0
        while a < len(member):
            b = max(a + 1, int(np.searchsorted(done, done[a] - count[a] + _ACTIVE)))
            own = np.repeat(member[a:b], count[a:b])
            word = np.arange(len(own)) - np.repeat(done[a:b] - count[a:b] - (done[a] - count[a]), count[a:b]) + first[own]
            found, where, mask = self.near(own, word)
            for k in range(0, len(found), 1 << 14):
                bits = np.unpackbits(mask[k : k + (1 << 14)].view(np.uint8), bitorder="little")
                at = np.flatnonzero(bits)
                merge(group, found[k + at // 64], where[k + at // 64] * 64 + at % 64)
            a = b
        return group


def _linked(table: pa.Table) -> pa.Table:
    """Join the fingerprints that lie within the radius; each is named with the first of its group."""
    blocks, codes = table["blocks"].to_numpy(), table["code"].to_numpy()
    order = np.lexsort((codes, blocks, table["kind"].to_numpy()))
    codes = codes[order]
    new = np.append(True, (np.diff(blocks[order]) != 0) | (np.diff(table["kind"].to_numpy()[order]) != 0))
    at = np.flatnonzero(new)
    end = np.repeat(np.append(at[1:], len(codes)), np.diff(np.append(at, len(codes))))
    group = BitSlices(codes.view(np.uint64)).groups(end)
    moved = np.flatnonzero(group != np.arange(len(group)))
    return pa.table({"a": codes[moved], "b": codes[group[moved]]})


def block_masks(n: int, radius: int = RADIUS) -> list[int]:
    """Signed masks of blocks; fingerprints within ``radius`` agree under one of them at least.

    The number of blocks grows with ``n``, the number of fingerprints, so that few of them agree by chance.
    """
    blocks = radius + 1
    while n >> 64 * (blocks - radius) // blocks > MEETING:
        blocks += 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in itertools.combinations(parts, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_pairs(codes: DataFrame) -> DataFrame:
    """``(a, b)``: edges that connect all fingerprints of ``codes(code)`` that are linked; ``code`` has no repeats."""
    n = codes.count()
    masks = block_masks(n)
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col("code").bitwiseAND(F.lit(m)).alias("blocks")) for k, m in enumerate(masks)])
    posted = codes.select("code", F.inline(kinds))
    crowds = posted.groupBy("kind", "blocks").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles")).where("tiles > 1")
    dealt = posted.join(crowds, ["kind", "blocks"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    buckets = n * len(masks) // TOGETHER + 1
    usual = F.col("tiles") == 1
    tile = F.pmod(F.xxhash64("code"), F.col("tiles"))
    return (
        dealt.withColumn("tile", tile)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .groupBy(
            F.when(usual, -1).otherwise(F.col("kind")).alias("crowd"),
            F.when(usual, F.pmod(F.xxhash64("kind", "blocks"), F.lit(buckets))).otherwise(F.col("blocks")).alias("bucket"),
            F.least("tile", "other").alias("i"),
            F.greatest("tile", "other").alias("j"),
        )
        .applyInArrow(_linked, "a long, b long")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each row's SimHash fingerprint and the group of documents it is linked into.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest doc_id reachable by links of at most ``RADIUS`` differing bits.  A
    null text, or one without words, has fingerprint zero and links like any
    other.  Repeated rows link with each other.  A null doc_id keeps its row
    but never names a group.
    """
    rows = saved(fingerprints(docs))
    classes = saved(rows.groupBy("code").agg(F.min("doc_id").alias("first_id")))
    groups = components(near_pairs(classes.select("code"))).toDF("code", "group")
    known = classes.join(groups, "code", "left").withColumn("group", F.coalesce("group", "code"))
    lowest = known.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = known.join(lowest, "group").select("code", "component_id")
    digits = F.lower(F.lpad(F.hex("code"), 16, "0"))
    return rows.join(named, "code").select("doc_id", digits.alias("fingerprint"), "component_id")
