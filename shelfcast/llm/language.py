"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to ``ORDER`` bytes with the
counts of what followed them.  A byte costs ``-log2 p`` bits; where the
longest known context never saw it, the coder pays that context's escape and
goes on with the next shorter one, down to 8 bits for any byte.  Escapes use
method C: a context with ``n`` sightings of ``q`` different bytes escapes with
probability ``q / (n + q)``.  Statistics are frozen after training, so a
text's code length doesn't depend on what was scored before it.  The language
with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.examples import drawn, text_key
from shelfcast.llm.lookup import Lookup
from shelfcast.llm.words import slices

ORDER = 4
#: Texts learned for each language, about, and for all of them.
TEXTS_PER_LANGUAGE = 200
MOST_TEXTS = 10_000
#: Longer texts are only learned from if there are too few others.
USUAL = 10_000
UNKNOWN = "und"


def contexts(data: np.ndarray, offsets: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Each byte with the ``order`` bytes before it, packed; a text begins after line feeds."""
    out = data.astype(np.uint64)
    for back in range(1, order + 1):
        before = np.full(len(data), 10, np.uint64)
        before[back:] = data[:-back]
        for k in range(back):
            first = offsets[:-1] + k
            before[first[first < offsets[1:]]] = 10
        out |= before << np.uint64(8 * back)
    return out


class ByteTrees:
    """The context trees of all languages, merged: one row of code lengths for each known byte in context."""

    def __init__(self, texts: dict[str, list[str]], order: int = ORDER):
        self.languages = sorted(texts)
        self.order = order
        grams = {}
        for language in self.languages:
            _, data, offsets = next(slices(pa.array(texts[language], pa.string()), 1 << 62))
            grams[language] = contexts(data, offsets, order)
        self.bits, self.escapes, self.seen, self.known = [], [], [], []
        for k in range(order + 1):
            self._add_order(k, grams)

    def _add_order(self, k: int, grams: dict[str, np.ndarray]) -> None:
        mask = np.uint64(2 ** (8 * k + 8) - 1)
        counted = [np.unique(grams[x] & mask, return_counts=True) for x in self.languages]
        keys = np.unique(np.concatenate([c[0] for c in counted]))
        above = np.unique(keys >> np.uint64(8))
        shorter = self.cost(keys & (mask >> np.uint64(8)), k - 1)
        bits = np.empty((len(keys), len(self.languages)), np.float32)
        escapes = np.zeros((len(above), len(self.languages)), np.float32)
        for column, (own, count) in enumerate(counted):
            context = np.searchsorted(above, own >> np.uint64(8))
            n = np.bincount(context, count, len(above))
            q = np.bincount(context, minlength=len(above))
            met = q > 0
            escapes[met, column] = -np.log2(q[met] / (n + q)[met])
            bits[:, column] = shorter[:, column] + escapes[np.searchsorted(above, keys >> np.uint64(8)), column]
            bits[np.searchsorted(keys, own), column] = -np.log2(count / (n + q)[context])
        self.known.append(Lookup(keys))
        self.bits.append(bits)
        self.seen.append(Lookup(above))
        self.escapes.append(escapes)

    def cost(self, grams: np.ndarray, k: int | None = None) -> np.ndarray:
        """Bits for each byte in its context of ``k`` bytes, a column for each language."""
        k = self.order if k is None else k
        if k < 0:
            return np.full((len(grams), len(self.languages)), 8, np.float32)
        at = self.known[k].find(grams)
        out = self.bits[k][at]
        new = np.flatnonzero(at < 0)
        if len(new):
            missed = grams[new]
            context = self.seen[k].find(missed >> np.uint64(8))
            escape = np.where(context[:, None] < 0, np.float32(0), self.escapes[k][context])
            out[new] = escape + self.cost(missed & np.uint64(2 ** (8 * k) - 1), k - 1)
        return out

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits of each whole text in each language; a long text is summed slice by slice."""
        out = np.zeros((len(texts), len(self.languages)))
        for row, data, offsets in slices(texts):
            grams = contexts(data, offsets, self.order)
            full = np.flatnonzero(np.diff(offsets))
            step = 1 << 19
            for a in range(0, len(data), step):
                cost = self.cost(grams[a : a + step])
                some = full[(offsets[full] < a + step) & (offsets[full + 1] > a)]
                out[row + some] += np.add.reduceat(cost, np.maximum(offsets[some] - a, 0), axis=0, dtype=np.float64)
        return out


def learn_languages(examples: DataFrame) -> ByteTrees | None:
    """Context trees from a sample of ``examples(text, lang)``; None if there is nothing to learn from.

    About ``TEXTS_PER_LANGUAGE`` different texts of each language are taken by the hash
    of their text, each whole; fewer if there are very many languages.  Null languages and empty texts aren't.
    """
    fit = examples.where("lang is not null and length(text) > 0").select(
        "lang", "text", text_key(F.col("text")).alias("key"), F.length("text").alias("size")
    )
    texts: dict[str, list[str]] = {}
    for row in fit.where(drawn(fit, "lang", TEXTS_PER_LANGUAGE, MOST_TEXTS, USUAL)).select("lang", "text").distinct().collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return ByteTrees({k: sorted(v) for k, v in texts.items()}) if texts else None


def predict_language(docs: DataFrame, trees: ByteTrees | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs``, from its whole ``text`` alone.

    ``score`` is the winner's posterior probability under equal priors.  A text
    that is null or has no letter is ``und`` with score 0; so is every text if
    nothing was learned.  Equal code lengths go to the first language by name.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch["letters"].to_numpy(zero_copy_only=False)
            best, score = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
            if trees and len(known):
                bits = trees.code_lengths(batch["text"])
                likely = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000))
                best = np.where(known, np.array(trees.languages, object)[bits.argmin(axis=1)], UNKNOWN)
                score = np.where(known, 1 / likely.sum(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(best, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    text = F.col("text").cast("string")
    letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", text.alias("text"), letters).mapInArrow(
        predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    )
