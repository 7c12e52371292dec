"""Sub-word ids of whole texts, with each distinct word encoded once per Python worker.

The tokenizer first cuts a text into runs of letters, single digits and runs of
other signs, dropping white space, and then encodes each piece alone.  So a
text's ids are those of its words in a row, and closing punctuation after a
letter or digit stands alone too.  Words are known by a 64-bit hash of their
lower-cased bytes; their ids are gathered from a table for whole columns at
once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from shelfcast.llm.lookup import Lookup
from shelfcast.llm.words import mix, slices, word_hashes, word_spans

VOCABULARY = "word_bpe_49k.json"
#: The id that ends a document.
END = 1
#: A worker forgets its words when it knows more than this (about 50 bytes each).
MOST_WORDS = 2_000_000

_LETTER = "a-zß-öø-ÿ"
_PIECES = re.compile(rf"[{_LETTER}]+|[0-9]|'s|'t|'re|'ve|'m|'ll|'d|[^{_LETTER}0-9]+")
_USUAL = re.compile("[!-~À-ÖØ-öø-ÿ]+")

_CLOSING = np.zeros(256, dtype=bool)
_CLOSING[[ord(c) for c in ".,;:!?"]] = True
_SOLID = np.zeros(256, dtype=bool)
_SOLID[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


def units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first, cut)``: words with closing punctuation cut off, and the numbers of the words cut."""
    starts, ends, first = word_spans(data, offsets)
    close = ends.copy()
    for _ in range(3):  # longer runs of punctuation stay with their word
        close -= (close - 1 > starts) & _CLOSING[data[close - 1]]
    before = data[close - 1]
    western = (before >= 0x80) & (before != 0x97) & (before != 0xB7) & (data[np.maximum(close - 2, 0)] == 0xC3)
    close = np.where((_SOLID[before] | western) & (close > starts), close, ends)
    cut = np.flatnonzero(close < ends)
    return np.insert(starts, cut + 1, close[cut]), np.insert(close, cut + 1, ends[cut]), first, cut


def whole_words(keys: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each whole word from those of its parts, and the number of each word's first part."""
    words = np.arange(len(keys) - len(cut))
    at = words + np.searchsorted(cut, words)
    whole = keys[at]
    whole[cut] = mix(whole[cut] * np.uint64(5) + keys[at[cut] + 1])
    return whole, at


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class _Written(dict):
    """How the vocabulary writes each character."""

    def __missing__(self, char: int) -> str:
        self[char] = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(char))[0][0]
        return self[char]


class Encoder:
    """Ids of known words, and a tokenizer for new ones."""

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        self.model = self.full.model
        self.written = _Written()
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)
        self.old, self.new = Lookup(self.keys), Lookup(self.keys)

    def word(self, word: str) -> list[int]:
        """The ids of a text without white space."""
        if word.isascii() and word.isalpha():
            return [t.id for t in self.model.tokenize(word.lower())]
        if "<|" in word or not _USUAL.fullmatch(word):
            return self.full.encode(word, add_special_tokens=False).ids
        return [t.id for p in _PIECES.findall(word.lower()) for t in self.model.tokenize(p.translate(self.written))]

    def _find(self, keys: np.ndarray) -> np.ndarray:
        at = self.old.find(keys)
        missed = np.flatnonzero(at < 0)
        later = self.new.find(keys[missed])
        at[missed] = np.where(later < 0, -1, later + len(self.old.keys) - 1)
        return at

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        found = [self.word(w.decode()) for w in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.keys = np.concatenate([self.keys, keys])
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32, sizes.sum())])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        known = len(self.old.keys) - 1
        if len(self.keys) > 1.5 * known:
            self.old, self.new = Lookup(self.keys), Lookup(self.keys[:0])
        else:
            self.new = Lookup(self.keys[known:])

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(first row, ids, word places, word hashes, first words)`` slice by slice, without end ids.

        ``word places`` has each word's first id and the number of ids;
        ``first words`` each row's first word and the number of words.
        """
        for row, data, offsets in slices(texts):
            starts, ends, first, cut = units(data, offsets)
            keys = word_hashes(data, starts, ends)
            at = self._find(keys)
            missed = np.flatnonzero(at < 0)
            if len(missed):
                if len(self.keys) > MOST_WORDS:
                    self._forget()
                    missed = np.arange(len(keys))
                fresh, one = np.unique(keys[missed], return_index=True)
                one = missed[one]
                self._learn(fresh, [data[a:b].tobytes() for a, b in zip(starts[one], ends[one])])
                at[missed] = self._find(keys[missed])
            sizes = self.ends[at + 1] - self.ends[at]
            done = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.ids[np.arange(done[-1]) + np.repeat(self.ends[at] - done[:-1], sizes)]
            words, parts = whole_words(keys, cut)
            yield row, ids, done[np.append(parts, len(keys))], words, first


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder for each worker process, kept between tasks."""
    return Encoder(path)


def document_ids(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    """The ids of each whole text with the end id, in row order."""
    for _, ids, places, _, first in encoder(path).encode(texts):
        offsets = places[first]
        for a, b in zip(offsets[:-1], offsets[1:]):
            yield np.append(ids[a:b], np.uint32(END))
