"""Words and word shingles of whole texts as hash arrays, vectorised over Arrow columns.

Words are runs of characters other than space and the ASCII controls tab to
carriage return; ``A``-``Z`` count as lower case.  A column is walked in
slices of about a megabyte, so memory doesn't depend on the batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE = 5
_LOOKED_UP = 1 << 16

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# One odd random value for each byte; capitals share the value of their lower-case letter.
_VALUE = np.random.default_rng(20110129).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_VALUE[65:91] = _VALUE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def give_back() -> None:
    """Return freed memory to the system: Python workers outlive their tasks, and several share an executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Kept(dict):
    """What a process has worked out for itself: functions are sent to tasks without it."""

    def __reduce__(self):
        return _Kept, ()


def _powers(base: np.uint64, n: int, known: dict = _Kept()) -> np.ndarray:
    """``base ** 0 ... base ** (n - 1)``; those for a usual slice are kept."""
    if base not in known or n > len(known[base]):
        out = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        out[0] = 1
        np.multiply.accumulate(out, out=out)
        if n > SLICE_BYTES + 1:
            return out
        known[base] = out
    return known[base][:n]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, UTF-8 bytes, row offsets)`` for runs of rows of about ``most`` bytes; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
    if len(data) > most:
        give_back()


def word_spans(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first)``: byte spans of all words, and where each row's words begin among them.

    ``between`` marks the byte values that separate words.
    """
    word = ~between[data]
    joined = np.zeros(len(data) + 1, dtype=bool)
    joined[1:-1] = word[1:] & word[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(word & ~joined[:-1])
    ends = np.flatnonzero(word & ~joined[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's lower-cased bytes."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    # The steps share one array, as it has eight bytes for each of the text's; looking values up needs as much for a while.
    for a in range(0, len(data), _LOOKED_UP):
        part = data[a : a + _LOOKED_UP]
        np.take(_VALUE, part, out=total[a + 1 : a + 1 + len(part)], mode="clip")
    total[1:] *= _powers(_BASE, len(data))
    np.cumsum(total, out=total)
    return mix((total[ends] - total[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)`` of all runs of ``size`` words within each row; a shorter row is one run as a whole."""
    counts = np.diff(first)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    out = np.zeros(len(words), np.uint64)
    row_end = np.repeat(first[1:], counts)
    at = np.arange(len(words))
    for k in range(size):
        out = out * _BASE + np.where(at + k < row_end, padded[k : k + len(words)], np.uint64(0))
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    keep = at < np.repeat(first[:-1] + runs, counts)
    return mix(out[keep]), np.concatenate([[0], np.cumsum(runs)])


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row, in row order."""
    for _, data, offsets in slices(texts):
        starts, ends, first = word_spans(data, offsets)
        hashes, at = shingle_hashes(word_hashes(data, starts, ends), first, size)
        for a, b in zip(at[:-1], at[1:]):
            yield np.unique(hashes[a:b])
