"""Token ids of many texts at once, for tokenizers that treat white-space separated words on their own.

Each distinct word of a slice of texts is encoded once.  That gives the same
ids as encoding whole texts if the tokenizer drops white space and never joins
characters across it, as byte-pair vocabularies with word ends do.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from dqsieve.llm.texts import Words, distinct, join_words

WORD_TOKENIZER = "word_bpe_49k.json"
# A control character that stands between words while many are encoded in one call.
MARK = "\x01"
CHUNK = 64
# Words encoded in one go, which bounds the memory that this takes.
AT_ONCE = 16_384
# Words that a process remembers; beyond that it forgets them all and goes on.
REMEMBERED = 1_000_000


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


@lru_cache(maxsize=2)
def load(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def encode_words(words: list[bytes], path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in a row, and how many each has."""
    tokenizer = load(path)
    text = [w.decode("utf-8", "replace") for w in words]
    odd = {i: tokenizer.encode(w, add_special_tokens=False).ids for i, w in enumerate(text) if MARK in w}
    for i in odd:
        text[i] = ""
    mark, = tokenizer.encode(MARK, add_special_tokens=False).ids
    joined = [f" {MARK} ".join([*text[i:i + CHUNK], ""]) for i in range(0, len(text), CHUNK)]
    ids: list[int] = []
    for found in tokenizer.encode_batch_fast(joined, add_special_tokens=False):
        ids += found.ids
    own = np.array(ids, np.uint32)
    ends = np.flatnonzero(own == mark)
    size = np.diff(ends, prepend=-1) - 1
    own = np.delete(own, ends)
    for i, x in odd.items():  # words that hold the mark themselves
        own = np.insert(own, int(size[:i].sum()), x)
        size[i] = len(x)
    return own, size


class WordIds:
    """Ids of the words that this process has met, found by the words' hashes.

    ``encode`` takes ``Words`` and the indices of some, and returns all their
    ids in a row and how many each has.
    """

    def __init__(self, encode, remembered: int = REMEMBERED):
        self.encode, self.remembered = encode, remembered
        self.forget()

    def forget(self) -> None:
        self.hashes, self.begins, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def find(self, words: Words, one: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` the words ``one`` (distinct, with these hashes) begin, and how many ids each has."""
        if len(self.hashes) > self.remembered:
            self.forget()
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        new = np.ones(len(order), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[order][inside]
        if new.any():
            chosen = order[new]
            parts = [self.encode(words, one[chosen[i:i + AT_ONCE]]) for i in range(0, len(chosen), AT_ONCE)]
            ids, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
            self.begins = np.insert(self.begins, at[new], len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, at[new], sizes)
            self.hashes = np.insert(self.hashes, at[new], hashes[chosen])
            self.ids = np.concatenate([self.ids, ids])
        at = np.searchsorted(self.hashes, hashes)
        return self.begins[at], self.sizes[at]


@lru_cache(maxsize=2)
def known(path: str) -> WordIds:
    return WordIds(lambda words, chosen: encode_words(join_words(words, chosen).split(b" ")[1:-1], path))


def token_counts(words: Words, path: str) -> np.ndarray:
    """Number of tokens of each text."""
    hashes = words.hashes()
    one, place = distinct(words, hashes)
    sizes = known(path).find(words, one, hashes[one])[1]
    return np.diff(np.concatenate(([0], np.cumsum(sizes[place])))[words.first])


def token_ids(words: Words, memory: WordIds, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, each text closed by the id ``end`` if there is one, and where each text begins."""
    hashes = words.hashes()
    one, place = distinct(words, hashes)
    begins, sizes = memory.find(words, one, hashes[one])
    ids, closed = memory.ids, end is not None
    if closed:
        ids = np.append(ids, np.uint32(end))
        begins, sizes = np.append(begins, len(memory.ids)), np.append(sizes, 1)
        place = np.insert(place, words.first[1:], len(one))
    own = sizes[place]
    stops = np.cumsum(own)
    out = ids[np.repeat(begins[place] - (stops - own), own) + np.arange(int(stops[-1]) if len(stops) else 0)]
    return out, np.concatenate(([0], stops))[words.first + closed * np.arange(len(words.first))]
