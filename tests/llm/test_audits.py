"""Word divergence, SimHash groups and hard negatives against brute force, on small tables made for each test."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from shelfcast.llm import divergence, negatives, simhash

SCHEMA = "doc_id long, text string, lang string, source string, code string, term string, n string"


def _draw(draw: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(draw.choices(letters, k=draw.randint(1, 12))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, texts that differ in a word, odd characters and spaces, empty, null and long ones."""
    draw = random.Random(11)
    base = _draw(draw, 900)
    near = [" ".join("changed" if k == at else w for k, w in enumerate(base.split())) for at in range(0, 900, 30)]
    odd = ["", None, " \t\n ", "one", "One TWO", "one two", "É. x's ١٢ \x1c ß—.", "a\x0bb\x1fc  d", "word" * 40, "x " * 70_000]
    return [base, base.upper(), *near, *odd, *[_draw(draw, draw.randint(1, 60), "abc") for _ in range(150)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en" if k % 3 else None, f"s{k % 4}" if k % 5 else None, "x", "y", "z") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "a lone text", "en", "s1", "x", "y", "z"), rows[0]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    codes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))


def test_near_duplicates_match_brute_force(docs, nothing):
    rows = docs.select("doc_id", "text").collect()
    codes = [_fingerprint(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if (codes[a] ^ codes[b]).bit_count() <= 3 and group[a] != group[b]:
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    lowest = defaultdict(lambda: 10**9)
    for g, r in zip(group, rows):
        lowest[g] = min(lowest[g], 10**9 if r["doc_id"] is None else r["doc_id"])
    want = [(str(r["doc_id"]), f"{c:016x}", lowest[g]) for r, c, g in zip(rows, codes, group)]
    got = simhash.near_duplicates(docs).collect()
    assert sorted(want) == sorted((str(r["doc_id"]), r["fingerprint"], r["component_id"] if r["component_id"] is not None else 10**9) for r in got)
    assert len({g for g in group}) < len(set(codes)) < len(rows)
    assert simhash.near_duplicates(nothing).count() == 0


def test_hashes_of_all_lengths():
    data = np.random.default_rng(0).integers(33, 127, 5_000, dtype=np.uint8)
    sizes = np.repeat(np.arange(0, 45), 20)
    starts = np.random.default_rng(1).integers(0, 4_900, len(sizes))
    want = [xxhash.xxh64_intdigest(data[a : a + n].tobytes(), 42) for a, n in zip(starts, sizes)]
    assert simhash.xxh64(data, starts, sizes).tolist() == want


@pytest.mark.parametrize("n", [10, 1 << 40])
def test_fingerprints_meet_whichever_bits_differ(n):
    masks = simhash.block_masks(n)
    for bits in itertools.combinations(range(64), 3):
        changed = sum(1 << b for b in bits)
        assert any(changed & m % 2**64 == 0 for m in masks)


def test_crowded_fingerprints_are_connected(spark, monkeypatch):
    """Fingerprints that all agree on a block, many more than fit into a tile."""
    monkeypatch.setattr(simhash, "TILE", 100)
    draw = random.Random(4)
    codes = list({draw.getrandbits(12) | 7 << 40 for _ in range(700)})
    edges = simhash.near_pairs(spark.createDataFrame([(c,) for c in codes], "code long")).collect()
    at = {c: k for k, c in enumerate(codes)}
    got, want = np.arange(len(codes)), np.arange(len(codes))
    simhash.merge(got, np.array([at[e["a"]] for e in edges]), np.array([at[e["b"]] for e in edges]))
    pairs = [(a, b) for a, b in itertools.combinations(range(len(codes)), 2) if (codes[a] ^ codes[b]).bit_count() <= 3]
    simhash.merge(want, *np.array(pairs).T)
    assert (got == want).all()
    assert all((e["a"] ^ e["b"]).bit_count() > 0 for e in edges)


def _divergence(rows, least, top=10):
    """The same report from plain counters."""
    rows = [(r["text"] or "", r["lang"] or "", r["source"] or "") for r in rows]
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(terms)
        seen[lang].update(set(terms))
    out = []
    for lang in {r[1] for r in rows}:
        kept = [t for t, n in seen[lang].items() if n >= least]
        sources = sorted({r[2] for r in rows if r[1] == lang})
        own = {s: {t: counts[lang, s][t] for t in kept} for s in sources}
        own[None] = {t: sum(own[s][t] for s in sources) for t in kept}
        p = {s: {t: 1 + 10**9 * (n + 2) // (sum(c.values()) + 2 * len(kept)) for t, n in c.items()} for s, c in own.items()}

        def f(a, b):
            return (a - b) ** 2 // (a + b)

        for s in sources:
            pairs = [(sum(f(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(f(p[s][t], p[None][t]), t) for t in kept if own[s][t] and p[s][t] > p[None][t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, k + 1) for k, (value, item) in enumerate(items[:most])]
    return sorted(out)


@pytest.mark.parametrize("cells", [divergence.CELLS, 40])
def test_divergence_matches_counters(docs, nothing, monkeypatch, cells):
    monkeypatch.setattr(divergence, "CELLS", cells)
    for least in (10, 10_000):
        got = divergence.source_divergence(docs, least).select("lang", "source", "part", "item", "value", "rank").collect()
        assert sorted(map(tuple, got)) == _divergence(docs.collect(), least)
    assert divergence.source_divergence(nothing).count() == 0


def test_pointers_are_sorted_by_their_words():
    words = ["abcdefgh", "abcdefghi", "abcdefgh", "b", "abcdefghijklmnopq", "abcdefghijklmnopqr", "abcdefghi", "a", "b", "z" * 5_000, "z" * 5_000]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    sizes = np.array([len(w) for w in words])
    order, begins = divergence.sort_pointers(data, np.cumsum(sizes) - sizes, sizes)
    assert [words[k] for k in order] == sorted(words)
    assert begins.sum() == len(set(words))


def _mined(rows):
    """Hard negatives by scoring every pair."""
    rows = sorted(rows)
    out = []
    for a, label, x in (r for r in rows if r[0] % 50 == 0):
        scored = sorted((-int(np.dot(x, y)), b, other) for b, other, y in rows if b != a)
        positives = [(-s, b) for s, b, other in scored if other == label][:5]
        for score, positive in positives:
            inside = [(-s, b) for s, b, other in scored if other != label and 50 * score <= -100 * s <= 95 * score]
            out += [(a, positive, k + 1, b, score, s) for k, (s, b) in enumerate(inside[:3])]
    return sorted(out)


@pytest.mark.parametrize("shard", [negatives.SHARD, 700])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(negatives, "SHARD", shard)
    monkeypatch.setattr(negatives, "BLOCK", 20)
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(3_000, 6)).round(2)
    vectors[100:400] = vectors[50]  # a group of copies
    vectors[450] = 0
    rows = [(k, v.tolist(), int(draw.integers(0, 4))) for k, v in enumerate(vectors)]
    odd = [(5_000, None, 1), (5_050, [1.0] * 6, None), (5_100, [None] * 6, 1), (5_150, [float("nan")] * 6, 1), (None, [1.0] * 6, 1), (5_200, [], 1)]
    table = spark.createDataFrame([*rows, rows[7], *odd], "vec_id long, embedding array<double>, label int")
    usable = negatives.labelled_vectors(table)
    want = [(k, label, np.floor(np.array(v) * 256).astype(int)) for k, v, label in rows] + [(5_200, 1, np.zeros(6, int))]
    assert usable.count() == len(want)
    got = negatives.hard_negatives(usable, usable.where("vec_id % 50 = 0")).collect()
    assert sorted(map(tuple, got)) == _mined(want)
    assert negatives.hard_negatives(usable.limit(0), usable.limit(0)).count() == 0


def test_hard_negatives_are_whole_when_tasks_are_not_merged(spark):
    draw = np.random.default_rng(6)
    rows = [(k, draw.normal(size=8).tolist(), int(draw.integers(0, 4))) for k in range(1_000)]
    vectors = negatives.labelled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        got = negatives.hard_negatives(vectors, vectors.where("vec_id % 50 = 0")).select("anchor_id", "positive_id").distinct().collect()
    finally:
        spark.conf.unset(setting)
    assert Counter(r["anchor_id"] for r in got) == {k: negatives.POSITIVES for k in range(0, 1_000, 50)}


def test_sorted_access_stops_early():
    draw = np.random.default_rng(3)
    vectors = draw.integers(-100, 100, (20_000, 3))
    lists = negatives.SortedLists(np.arange(20_000), np.zeros(20_000), vectors)
    met = []

    def enough(found, scores, threshold):
        met.append(len(found))
        return len(found) >= 5 and threshold < np.sort(scores)[-5]

    lists.search(np.array([50, -80, 10]), np.ones(20_000, bool), enough)
    assert met[-1] < 5_000


def test_a_search_that_meets_many_vectors_scores_the_rest_at_once():
    draw = np.random.default_rng(3)
    vectors = draw.integers(-100, 100, (5_000, 64))
    lists = negatives.SortedLists(np.arange(5_000), np.zeros(5_000), vectors)
    asked = []
    found, scores = lists.search(vectors[7], np.arange(5_000) != 7, lambda *met: bool(asked.append(met)))
    assert len(asked) < 5
    assert found.tolist() == [k for k in range(5_000) if k != 7]
    assert scores.tolist() == (vectors[found] @ vectors[7]).tolist()
    huge = negatives.SortedLists(np.arange(2), np.zeros(2), np.array([[2**40 + 1, 1], [3, 0]]))
    assert huge.scores(np.array([2**20 + 1, 1])).tolist() == [(2**40 + 1) * (2**20 + 1) + 1, 3 * (2**20 + 1)]
