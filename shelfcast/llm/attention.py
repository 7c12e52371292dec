"""A small causal self-attention language model over sub-word ids, in NumPy.

The ``HEAD`` most frequent ids have a class each; all others share one, inside
which an id has its share of the corpus.  A position attends to itself and the
positions before it in its window.  Windows hold ``2 * STRIDE`` positions and
move on by ``STRIDE``, so that each id is predicted once, from at least
``STRIDE`` ids before it.  A text begins after a run of start marks.
"""

from __future__ import annotations

import numpy as np

HEAD = 63
STRIDE = 16
WIDTH = 16
HIDDEN = 32
STEPS = 700
BATCH = 128

_START = HEAD + 1
_BEFORE = STRIDE + 1
_FUTURE = np.triu(np.full((STRIDE, 2 * STRIDE), -1e9, np.float32), STRIDE + 1)


def windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(begin, place, target)`` for texts laid out after ``_BEFORE`` start marks each, padded to whole strides.

    ``begin`` is where each window starts in the layout, ``place`` where each
    id goes, and ``target`` the number of its prediction.
    """
    blocks = -(-sizes // STRIDE)
    room = blocks * STRIDE + _BEFORE
    start = np.cumsum(room) - room
    ahead = np.cumsum(blocks) - blocks
    within = np.arange(blocks.sum()) - np.repeat(ahead, blocks)
    begin = np.repeat(start, blocks) + within * STRIDE
    own = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return begin, np.repeat(start + _BEFORE, sizes) + own, np.repeat(ahead * STRIDE, sizes) + own


class AttentionModel:
    """Learned tables and weights; trained on construction."""

    def __init__(self, texts: list[np.ndarray], counts: np.ndarray, seed: int = 11):
        common = np.argsort(-counts, kind="stable")[:HEAD]
        self.classes = np.full(len(counts), HEAD)
        self.classes[common] = np.arange(len(common))
        rest = (counts + 1.0) * (self.classes == HEAD)
        self.within = np.where(self.classes == HEAD, np.log10(np.maximum(rest, 1) / rest.sum()), 0)
        draw = np.random.default_rng(seed)
        shapes = {
            "query": (HEAD + 2, WIDTH), "key": (HEAD + 2, WIDTH), "value": (HEAD + 2, WIDTH), "embed": (HEAD + 2, WIDTH),
            "near": (STRIDE, 2 * STRIDE), "up": (WIDTH, HIDDEN), "bend": (HIDDEN,), "down": (HIDDEN, WIDTH),
            "out": (WIDTH, HEAD + 1), "bias": (HEAD + 1,),
        }
        self.w = {k: draw.normal(0, 0.0 if k in ("near", "bend", "bias") else 0.2, v).astype(np.float32) for k, v in shapes.items()}
        self._train(texts, draw)

    def _laid_out(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        begin, place, target = windows(sizes)
        line = np.full((begin[-1] if len(begin) else 0) + 2 * STRIDE + _BEFORE, _START)
        line[place] = self.classes[ids]
        return line, begin, target

    def _forward(self, x: np.ndarray) -> dict[str, np.ndarray]:
        w, last = self.w, x[:, STRIDE:]
        q, k, v = w["query"][last], w["key"][x], w["value"][x]
        a = q @ k.transpose(0, 2, 1)
        a *= np.float32(WIDTH**-0.5)
        a += w["near"] + _FUTURE
        np.exp(np.minimum(a, 30, out=a), out=a)
        a /= a.sum(axis=2, keepdims=True)
        h = (a @ v).reshape(-1, WIDTH)
        h += w["embed"][last.ravel()]
        u = h @ w["up"]
        u += w["bend"]
        np.maximum(u, 0, out=u)
        f = u @ w["down"]
        f += h
        e = f @ w["out"]
        e += w["bias"]
        np.exp(np.clip(e, -30, 30, out=e), out=e)
        return {"q": q, "k": k, "v": v, "a": a, "h": h, "u": u, "f": f, "e": e, "sum": e @ np.ones(e.shape[1], e.dtype)}

    def _train(self, texts: list[np.ndarray], draw: np.random.Generator) -> None:
        if not texts:
            return
        sizes = np.array([len(t) for t in texts])
        line, begin, target = self._laid_out(np.concatenate(texts), sizes)
        real = np.zeros(len(begin) * STRIDE, bool)
        real[target] = True
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        size = {k: np.zeros_like(v) for k, v in self.w.items()}
        for step in range(1, STEPS + 1):
            some = draw.integers(0, len(begin), BATCH)
            x = line[begin[some, None] + np.arange(2 * STRIDE)]
            y = line[begin[some, None] + np.arange(STRIDE + 1, 2 * STRIDE + 1)].ravel()
            known = real.reshape(-1, STRIDE)[some].ravel()
            slope = self._slopes(x, np.where(known, y, 0), known)
            rate = 0.006 * min(1, step / 50) * (1 - step / (STEPS + 1)) ** 0.5
            for k, g in slope.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                size[k] = 0.99 * size[k] + 0.01 * g * g
                self.w[k] -= np.float32(rate) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(size[k] / (1 - 0.99**step)) + 1e-8)

    def _slopes(self, x: np.ndarray, y: np.ndarray, known: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, s = self.w, self._forward(x)
        out = s["e"] / s["sum"][:, None]
        out[np.arange(len(y)), y] -= 1
        out *= (known / max(known.sum(), 1)).astype(np.float32)[:, None]
        f = out @ w["out"].T
        u = (f @ w["down"].T) * (s["u"] > 0)
        h = f + u @ w["up"].T
        c = h.reshape(len(x), STRIDE, WIDTH)
        a = c @ s["v"].transpose(0, 2, 1)
        a = s["a"] * (a - (a * s["a"]).sum(axis=2, keepdims=True))
        scaled = a * np.float32(WIDTH**-0.5)
        one = np.eye(HEAD + 2, dtype=np.float32)[x.ravel()]
        late = one.reshape(*x.shape, -1)[:, STRIDE:].reshape(-1, HEAD + 2)
        return {
            "query": late.T @ (scaled @ s["k"]).reshape(-1, WIDTH),
            "key": one.T @ (scaled.transpose(0, 2, 1) @ s["q"]).reshape(-1, WIDTH),
            "value": one.T @ (s["a"].transpose(0, 2, 1) @ c).reshape(-1, WIDTH),
            "embed": late.T @ h,
            "near": a.sum(axis=0),
            "up": s["h"].T @ u,
            "bend": u.sum(axis=0),
            "down": s["u"].T @ f,
            "out": s["f"].T @ out,
            "bias": out.sum(axis=0),
        }

    def log10(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The log10 probability of each id, given the ids before it in its text."""
        line, begin, target = self._laid_out(ids, sizes)
        out = np.empty(len(begin) * STRIDE, np.float32)
        step = 64  # activations stay in a core's cache
        for a in range(0, len(begin), step):
            x = line[begin[a : a + step, None] + np.arange(2 * STRIDE + 1)]
            s = self._forward(x[:, :-1])
            y = np.minimum(x[:, STRIDE + 1 :].ravel(), HEAD)
            out[a * STRIDE : a * STRIDE + len(y)] = np.log10(s["e"][np.arange(len(y)), y] / s["sum"])
        return out[target] + self.within[ids]
