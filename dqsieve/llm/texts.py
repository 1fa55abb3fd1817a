"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

Texts reach a task as Arrow columns.  The functions here find the words of a
whole slice of texts and hash them without a Python step per word.  A word is
a run of bytes other than the ASCII white space ``0x20`` and ``0x09-0x0D``;
every such byte is a character of its own in UTF-8, so no decoding is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096

_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Every ASCII character but letters and digits, for words without punctuation.
NOT_ALNUM = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32

# A random odd multiplier, its inverse modulo 2**64, and a random value per byte.
_STEP = 0x9E6C_63D0_876A_3F2D
_BACK = pow(_STEP, -1, 1 << 64)
_BYTE = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, dtype=_U) * _U(2) + _U(1)
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = x ^ (x >> _U(31))
    x = x * _U(0x7FB5D329728EA185)
    x = x ^ (x >> _U(27))
    x = x * _U(0x81DADEF4BC2DD44D)
    return x ^ (x >> _U(33))


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, _U)
        have[0] = 1
        _POWERS[base] = have = np.cumprod(have, dtype=_U)
    return have[:n]


def slices(batches, column: str = "text", limit: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, done + limit, side="right"))
            stop = min(max(stop, start + 1), start + rows, batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and the offset where each text begins (one more than texts); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


@dataclass
class Words:
    """Words of a slice of texts: word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``first[t]:first[t + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``fold_case`` hashes A-Z as a-z.

        Words are hashed a few megabytes at a time: a span's hash does not
        depend on its place, and the running sums take many bytes for each byte.
        """
        cuts = np.searchsorted(self.starts, np.arange(0, len(self.data) + SLICE_BYTES, SLICE_BYTES)).tolist()
        parts = [np.zeros(0, _U)]
        for a, b in pairwise(cuts):
            if a < b:
                begin, end = self.starts[a], self.ends[b - 1]
                parts.append(hash_spans(self.data[begin:end], self.starts[a:b] - begin, self.ends[a:b] - begin, fold_case))
        return np.concatenate(parts)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(texts: pa.Array, separators: np.ndarray = _SPACE) -> Words:
    """The words of each text; ``separators`` tells for each byte whether it ends a word."""
    data, offsets = text_bytes(texts)
    word = ~separators[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = offsets[1:-1]
    inner = inner[inner < len(data)]
    begins[inner] = word[inner]  # a text's first byte begins a word whatever precedes it
    stops = word.copy()
    stops[:-1] &= ~word[1:]
    inner = inner[inner > 0] - 1
    stops[inner] = word[inner]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each span of bytes, from running sums over all bytes."""
    values = _BYTE[_FOLD] if fold_case else _BYTE
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(values[data] * _powers(_STEP, len(data)), out=sums[1:])
    own = (sums[ends] - sums[starts]) * _powers(_BACK, len(data) + 1)[starts]
    return mix(own + (ends - starts).astype(_U))


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` neighbouring words within a text, and the index of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    total = np.zeros(n, _U)
    for k in range(size):
        total += hashes[k:k + n] * _U(pow(_STEP, k + 1, 1 << 64))
    whole = np.ones(n, bool)
    for k in range(1, size):  # a window that begins within size - 1 words of a later text's first word crosses into it
        at = first[1:-1] - k
        whole[at[(at >= 0) & (at < n)]] = False
    at = np.flatnonzero(whole)
    return mix(total[at]), at


def distinct(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of one occurrence of each distinct hash, and for every word the place of its hash in that list."""
    coded = pa.array(hashes).dictionary_encode()
    place = coded.indices.to_numpy()
    one = np.empty(len(coded.dictionary), np.int64)
    one[place] = np.arange(len(place))
    return one, place


def join_words(words: Words, chosen: np.ndarray, separator: bytes = b" ") -> bytes:
    """The chosen words' bytes, each with one separator byte before it, and one at the end."""
    sizes = words.ends[chosen] - words.starts[chosen] + 1
    ends = np.cumsum(sizes)
    source = np.repeat(words.starts[chosen] - 1 - (ends - sizes), sizes) + np.arange(int(ends[-1]) if len(ends) else 0)
    first = ends - sizes
    source[first] = 0
    out = words.data[source] if len(source) else np.zeros(0, np.uint8)
    out[first] = separator[0]
    return out.tobytes() + separator


def per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the marks (one per byte or word) lie in each text, which begin at ``offsets``."""
    return np.diff(np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))[offsets])
