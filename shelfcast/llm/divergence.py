"""How far the sources of each language differ in their words, by sorting pointers to word starts.

In every task, pointers to the word starts of whole texts are sorted by the
text they point at, eight bytes at a time: only words that agree so far are
compared further.  Each run of equal words gives its number of documents and
its occurrences per source, so that only counts are shuffled.  Sources are then
compared through their smoothed shares of the words that enough documents
have; all arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.saved import saved
from shelfcast.llm.words import slices, word_spans

#: A word counts in a language if so many of its documents have it.
LEAST_DOCUMENTS = 10
#: Words listed for each source.
TOP_WORDS = 10
#: Shares are whole numbers of this part.
SCALE = 1_000_000_000
#: Shares (sources times words) that one task compares, about.
CELLS = 4_000_000
_SLICE = 8 << 20

# Words are runs of Latin letters and non-ASCII characters.
_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def sort_pointers(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the words at ``starts``, and which places in it begin a run of equal words.

    A multikey quicksort whose characters are eight bytes long.  ``data`` has no zero bytes inside words.
    """
    lane = np.ndarray(len(data) + 1, ">u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))

    def characters(words: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(sizes[words] - depth, 0, 8).astype(np.uint64)
        read = lane[np.minimum(starts[words] + depth, len(data))].astype(np.uint64)
        cut = (np.uint64(8) - left) * np.uint64(8)
        return np.where(left > 0, read >> cut << cut, np.uint64(0))

    keys = characters(np.arange(len(starts)), 0)
    order = np.argsort(keys)
    keys = keys[order]
    begins = np.append(True, keys[1:] != keys[:-1])[: len(order)]
    at, depth = np.arange(len(order)), 8
    while len(at):
        run = np.cumsum(begins[at]) - 1
        goes_on = np.bincount(run, sizes[order[at]] > depth) > 0
        at = at[(goes_on & (np.bincount(run) > 1))[run]]
        run = np.cumsum(begins[at])
        words = order[at]
        keys = characters(words, depth)
        inner = np.lexsort((keys, run))
        order[at], keys = words[inner], keys[inner]
        begins[at[1:]] |= keys[1:] != keys[:-1]
        depth += 8
    return order, begins


def _counted(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """``(words, groups, documents, occurrences)`` of each word and group of rows."""
    starts, ends, first = word_spans(data, offsets, _BETWEEN)
    data = _LOWER[data]
    order, begins = sort_pointers(data, starts, ends - starts)
    word = np.cumsum(begins) - 1
    rows = len(offsets) - 1
    by_group = np.argsort(group, kind="stable")
    place = np.empty(rows, np.int64)
    place[by_group] = np.arange(rows)
    seen = np.sort(word * rows + np.repeat(place, np.diff(first))[order])
    document = np.flatnonzero(np.diff(seen, prepend=-1))
    word, owner = seen[document] // rows, group[by_group[seen[document] % rows]]
    new = np.flatnonzero((np.diff(word, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    heads = order[begins]
    sizes = (ends - starts)[heads]
    places = np.append(0, np.cumsum(sizes))
    letters = data[np.arange(places[-1]) + np.repeat(starts[heads] - places[:-1], sizes)]
    texts = pa.Array.from_buffers(pa.large_string(), len(heads), [None, pa.py_buffer(places), pa.py_buffer(letters)])
    occurrences = np.diff(np.append(document[new], len(seen)))
    return texts.take(pa.array(word[new])), owner[new], np.diff(np.append(new, len(document))), occurrences


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, source = (batch[name].dictionary_encode() for name in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * max(len(source.dictionary), 1) + source.indices.to_numpy()
        for row, data, offsets in slices(batch["text"], _SLICE):
            words, groups, documents, occurrences = _counted(data, offsets, group[row : row + len(offsets) - 1])
            names = [lang.dictionary.take(pa.array(groups // len(source.dictionary))), source.dictionary.take(pa.array(groups % len(source.dictionary)))]
            yield pa.RecordBatch.from_arrays(
                [*names, words.cast(pa.string()), pa.array(documents), pa.array(occurrences)],
                ["lang", "source", "term", "documents", "n"],
            )


def word_counts(docs: DataFrame) -> DataFrame:
    """Documents and occurrences of every word per ``lang`` and ``source``, added up within tasks only."""
    return docs.mapInArrow(_counts, "lang string, source string, term string, documents long, n long")


def share(n: Column, total: Column, words: Column) -> Column:
    """A word's smoothed share of ``total`` occurrences of ``words`` different words, as a whole number of ``SCALE``."""
    whole = F.greatest(total + 2 * words, F.lit(1)).cast("decimal(20,0)")
    return F.call_function("div", (n + 2).cast("decimal(20,0)") * F.lit(SCALE), whole) + 1


def _compared(shares: pa.Table, sources: pa.Table) -> pa.Table:
    """The divergence of each pair of sources over one part of a language's words."""
    sources = sources.sort_by("source")
    names, unseen = sources["source"].combine_chunks(), sources["unseen"].to_numpy()
    table = unseen[:, None][:, :0]
    if len(shares):
        terms = shares["term"].combine_chunks().dictionary_encode()
        table = np.repeat(unseen[:, None], len(terms.dictionary), axis=1)
        table[pc.index_in(shares["source"].combine_chunks(), names).to_numpy(), terms.indices.to_numpy()] = shares["p"].to_numpy()
    one, other, value = [], [], []
    for k in range(len(names) - 1):
        gap = table[k] - table[k + 1 :]
        value.append((gap * gap // (table[k] + table[k + 1 :])).sum(axis=1))
        one.append(np.full(len(gap), k))
        other.append(np.arange(k + 1, len(names)))
    one, other, value = (np.concatenate([np.empty(0, np.int64), *x]) for x in (one, other, value))
    lang = pa.repeat(sources["lang"][0], len(one)) if len(names) else pa.array([], pa.string())
    return pa.table({"lang": lang, "one": names.take(pa.array(one)), "other": names.take(pa.array(other)), "value": value})


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_WORDS) -> DataFrame:
    """How far each source's words are from those of the other sources of its language, and which words stand out.

    Reads ``text``, ``lang`` and ``source``; null is read as empty text.  Returns
    ``lang, source, part, item, value, rank``.  Part ``pair`` ranks the other
    sources of the language by the triangular divergence of their word shares,
    part ``term`` the ``top`` words that the source uses more than its language.
    Only words that ``least`` documents of the language have count; a source
    without such words still has its pairs.  Repeated rows count as documents
    of their own, and an empty table has no rows.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = word_counts(texts).groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))
    terms = saved(
        counts.groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("n").alias("all_n"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("documents") >= least)
        .drop("documents")
    )
    used = terms.select("lang", "term", "all_n", F.inline("sources"))
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("words"), F.sum("all_n").alias("all_total"))
    sources = texts.select("lang", "source").distinct()
    crowd = sources.groupBy("lang").agg(F.count(F.lit(1)).alias("crowd"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = saved(
        sources.join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .join(crowd, "lang")
        .na.fill(0, ["total", "words", "all_total"])
        .withColumn("parts", F.floor(F.col("words") * F.col("crowd") / CELLS) + 1)
    )
    n, total, words = F.col("n"), F.col("total"), F.col("words")
    shares = saved(
        used.join(groups, ["lang", "source"]).select(
            "lang",
            "source",
            "term",
            share(n, total, words).alias("p"),
            share(F.col("all_n"), F.col("all_total"), words).alias("q"),
            F.pmod(F.xxhash64("term"), F.col("parts")).alias("part"),
        )
    )

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    standing_out = (
        shares.where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
        .withColumn("rank", F.row_number().over(by_value))
        .where(F.col("rank") <= top)
    )
    unseen = groups.select(
        "lang", "source", share(F.lit(0), total, words).alias("unseen"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    )
    pairs = (
        shares.groupBy("lang", "part")
        .cogroup(unseen.groupBy("lang", "part"))
        .applyInArrow(_compared, "lang string, one string, other string, value long")
        .groupBy("lang", "one", "other")
        .agg(F.sum("value").alias("value"))
    )
    both = F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("one").alias("item")))
    ranked = pairs.select("lang", "value", F.inline(both)).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank")
    )
    return ranked.unionByName(standing_out)
