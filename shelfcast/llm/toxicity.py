"""Toxic spans by a linear-chain conditional random field (CRF).

Only whole documents are labelled, so token labels come from them first: a
word or word stem that toxic documents use far more often than chance, and
clean ones hardly ever, marks its tokens in toxic documents.  The CRF learns
from those tokens.  Its weights are one for each marked or frequent feature, a
bias and the transitions between clean and toxic; chains are runs of up to
``CHAIN`` words.  Forward-backward gives each word's marginal probability.  A
document's score is its likeliest toxic word's, and neighbouring words of 0.5
or more form the offending spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.examples import drawn, text_key
from shelfcast.llm.lookup import Lookup
from shelfcast.llm.saved import saved
from shelfcast.llm.words import give_back, slices, word_hashes, word_spans

CHAIN = 64
#: Word stems are the first so many bytes of longer words.
STEMS = (4, 5, 6, 7, 8)
#: Texts learned from for each label, about.
TEXTS_PER_LABEL = 1_000
#: Longer texts are only learned from if there are too few others.
USUAL = 2_500
STEPS = 80
#: Bytes of text that are scored at once.
SLICE = 1 << 20
#: A feature marks toxic words if its share of toxic texts is at least so many times that of clean ones.
PRECISE = 20

_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of each word and of its stems, a row for each kind; 0 where a word has no such stem."""
    out = [word_hashes(data, starts, ends)]
    for size in STEMS:
        stems = word_hashes(data, starts, np.minimum(starts + size, ends)) ^ np.uint64(0x5555555555555555)
        out.append(np.where(ends - starts > size, stems, np.uint64(0)))
    return np.stack(out)


def _chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each word's chain and place in it, and the number of chains; chains don't cross documents."""
    counts = np.diff(first)
    place = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    chains = -(-counts // CHAIN)
    before = np.cumsum(chains) - chains
    return np.repeat(before, counts) + place // CHAIN, place % CHAIN, int(chains.sum())


def marginals(odds: np.ndarray, length: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over padded chains of two states.

    ``odds[t, chain]`` is the weight of toxic against clean at step ``t``;
    ``stay[i, j]`` that of moving from state i to j.  Returns each step's
    probability of toxic, and the expected number of each move.
    """
    steps, chains = odds.shape
    ahead = np.empty((steps, 2, chains))
    behind = np.ones((steps, 2, chains))
    now = np.stack([np.ones(chains), odds[0]]) if steps else None
    for t in range(steps):
        if t:
            now = stay.T @ ahead[t - 1]
            now[1] *= odds[t]
        ahead[t] = now / now.sum(axis=0)
    for t in range(steps - 2, -1, -1):
        later = behind[t + 1].copy()
        later[1] *= odds[t + 1]
        later = stay @ later
        behind[t] = np.where(t + 1 < length, later / later.sum(axis=0), 1)
    both = ahead * behind
    toxic = both[:, 1] / both.sum(axis=1)
    moves = np.zeros((2, 2))
    if steps > 1:
        after = behind[1:].copy()
        after[:, 1] *= odds[1:]
        pair = ahead[:-1, :, None] * stay[None, :, :, None] * after[:, None]
        pair /= pair.sum(axis=(1, 2), keepdims=True)
        moves = (pair * (np.arange(1, steps)[:, None] < length)[:, None, None]).sum(axis=(0, 3))
    return toxic, moves


class ToxicTagger:
    """A trained CRF: feature weights, bias and transitions."""

    def __init__(self, texts: list[str], toxic: list[bool]):
        _, data, offsets = next(slices(pa.array(texts, pa.string()), 1 << 62))
        starts, ends, first = word_spans(data, offsets, _BETWEEN)
        features = _features(data, starts, ends)
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        bad = np.array(toxic, dtype=bool)
        keys, ids = np.unique(features, return_inverse=True)
        pairs = np.unique(ids.reshape(features.shape) * len(texts) + owner)
        used, by_bad = pairs // len(texts), bad[pairs % len(texts)]
        n = np.bincount(used, minlength=len(keys))
        a = np.bincount(used, by_bad, len(keys))
        expected = n * bad.mean()
        surprise = np.where(a > expected, a * np.log(np.maximum(a, 1) / np.maximum(expected, 1e-9)) - (a - expected), 0)
        marked = (surprise > np.log(len(keys) + 1)) & (a * (1 - bad.mean()) >= PRECISE * (n - a) * bad.mean())
        kept = np.flatnonzero((marked | (n >= max(20, 0.02 * len(texts)))) & (keys > 0))
        column = np.full(len(keys), len(kept), np.int32)
        column[kept] = np.arange(len(kept))
        at = ids.reshape(features.shape)
        labels = marked[at].any(axis=0) & bad[owner]
        self.keys = Lookup(keys[kept])
        self._fit(column[at], labels.astype(float), first, len(kept))

    def _fit(self, at: np.ndarray, labels: np.ndarray, first: np.ndarray, features: int) -> None:
        chain, place, chains = _chains(first)
        length = np.bincount(chain, minlength=chains)
        follows = place > 0
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[:-1][follows[1:]].astype(int), labels[1:][follows[1:]].astype(int)), 1)
        self.weights, self.bias, self.moves = np.zeros(features + 1), -4.0, np.zeros((2, 2))
        size = np.zeros(features + 6) + 1e-8
        for _ in range(STEPS):
            odds = np.ones((CHAIN, chains))
            odds[place, chain] = np.exp(self.weights[at].sum(axis=0) + self.bias)
            p, moved = marginals(odds, length, np.exp(self.moves))
            gap = labels - p[place, chain]
            slope = sum(np.bincount(kind, gap, features + 1) for kind in at)
            slope = np.concatenate([slope - 0.1 * self.weights, [gap.sum()], (seen - moved).ravel() - 0.1 * self.moves.ravel()])
            size += slope**2
            step = slope / np.sqrt(size)
            self.weights += step[: features + 1]
            self.weights[-1] = 0
            self.bias += step[features + 1]
            self.moves += step[features + 2 :].reshape(2, 2)

    def tag(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(p, starts, ends, first)``: each word's probability of being toxic, its bytes, and each row's first word."""
        starts, ends, first = word_spans(data, offsets, _BETWEEN)
        if not len(starts):
            return np.empty(0), starts, ends, first
        weights = sum(self.weights[self.keys.find(kind)] for kind in _features(data, starts, ends))
        chain, place, chains = _chains(first)
        odds = np.ones((CHAIN, chains))
        odds[place, chain] = np.exp(weights + self.bias)
        p, _ = marginals(odds, np.bincount(chain, minlength=chains), np.exp(self.moves))
        return p[place, chain], starts, ends, first


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic`` of about ``TEXTS_PER_LABEL`` different texts for each label of ``labels(doc_id, toxic)``.

    Ids are drawn first, so that only the texts drawn are moved.  Null labels and empty texts are left out.
    """
    slim = docs.select("doc_id", text_key(F.col("text")).alias("key"), F.length("text").alias("size")).where("size > 0")
    known = saved(slim.join(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id"))
    some = known.where(drawn(known, "toxic", TEXTS_PER_LABEL, 2 * TEXTS_PER_LABEL, USUAL))
    ids = some.groupBy("toxic", "key").agg(F.min("doc_id").alias("doc_id"))
    texts = docs.select("doc_id", "text", text_key(F.col("text")).alias("key"))
    return saved(texts.join(F.broadcast(ids), ["doc_id", "key"]).select("text", "toxic"))  # about two thousand ids


def learn_toxicity(examples: DataFrame) -> ToxicTagger | None:
    """A tagger from ``examples(text, toxic)``; None unless both labels occur.

    About ``TEXTS_PER_LABEL`` different texts of each label are drawn by their
    hash, each whole; null labels and empty texts aren't.
    """
    fit = examples.where("toxic in (0, 1) and length(text) > 0").select(
        "toxic", "text", text_key(F.col("text")).alias("key"), F.length("text").alias("size")
    )
    chosen = fit.where(drawn(fit, "toxic", TEXTS_PER_LABEL, 2 * TEXTS_PER_LABEL, USUAL)).select("text", "toxic")
    rows = sorted((r["text"], r["toxic"] == 1) for r in chosen.distinct().collect())
    if len({label for _, label in rows}) < 2:
        return None
    tagger = ToxicTagger([text for text, _ in rows], [label for _, label in rows])
    give_back()
    return tagger


def _spans(p, starts, ends, first, data) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of toxic words as code point offsets in their row, and each row's number of runs."""
    hot = np.flatnonzero(p >= 0.5)
    row = np.searchsorted(first, hot, "right") - 1
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(hot) > 1) | (np.diff(row) > 0)])) if len(hot) else hot
    last = np.append(begins[1:], len(hot)) - 1 if len(hot) else hot
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)]) if len(hot) else np.zeros(1, int)
    return points[starts[hot[begins]]], points[ends[hot[last]]], row[begins], points


def score_toxicity(docs: DataFrame, tagger: ToxicTagger | None) -> DataFrame:
    """``doc_id, score, spans`` for each row of ``docs``, from its whole ``text`` alone.

    ``spans`` lists the offending ``(start, end)`` code points.  A null text, or
    one without words, scores 0, as does every text if nothing was learned.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            spans = [[] for _ in range(batch.num_rows)]
            for row, data, offsets in slices(batch["text"], SLICE) if tagger else ():
                p, starts, ends, first = tagger.tag(data, offsets)
                some = np.flatnonzero(np.diff(first))
                if len(some):
                    scores[row + some] = np.maximum.reduceat(p, first[some])
                begins, stops, rows, points = _spans(p, starts, ends, first, data)
                for a, b, r in zip(begins, stops, rows):
                    spans[row + r].append({"start": a - points[offsets[r]], "end": b - points[offsets[r]]})
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores), pa.array(spans, pa.list_(span))], ["doc_id", "score", "spans"]
            )

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        score,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, spans array<struct<start:long,end:long>>",
    )


def without_toxic(docs: DataFrame, tagger: ToxicTagger | None) -> DataFrame:
    """``docs`` without the rows that score 0.5 or more, judged row by row from their text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for row, data, offsets in slices(texts, SLICE) if tagger else ():
            p, _, _, first = tagger.tag(data, offsets)
            some = np.flatnonzero(np.diff(first))
            if len(some):
                scores[row + some] = np.maximum.reduceat(p, first[some])
        return pa.array(scores)

    return docs.where(score(F.col("text").cast("string")) < 0.5)
