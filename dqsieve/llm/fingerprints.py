"""Document fingerprints by one-permutation MinHash.

Every run of five words is hashed once.  The hash's top bits choose a bin and
the bin keeps its smallest hash.  An empty bin copies a filled one, tried in an
order that depends on the bin alone, so two texts choose alike (optimal
densification).  Of each bin only the lowest bits are stored; comparing two
fingerprints corrects for bits that agree by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqsieve.llm.texts import find_words, mix, slices, windows

SHINGLE_WORDS = 5
BIN_BITS = 9
BINS = 1 << BIN_BITS
STORED_BITS = 4
TRIES = 4096

_U = np.uint64
_EMPTY = _U((1 << 64) - 1)


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word runs, and the text of each; a text with fewer words is one run."""
    words = find_words(texts)
    hashes = words.hashes(fold_case=True)
    runs, at = windows(hashes, words.first, size)
    owner = np.searchsorted(words.first, at, side="right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    total = words.counts[short].astype(_U)
    for k in range(size - 1):
        more = words.counts[short] > k
        total[more] = mix(total[more] + hashes[words.first[short[more]] + k])
    return np.concatenate([runs, total]), np.concatenate([owner, short])


def _tries() -> np.ndarray:
    """For each try, the bin that each empty bin looks at."""
    if not hasattr(_tries, "table"):
        _tries.table = np.random.default_rng(611).integers(0, BINS, (TRIES, BINS), dtype=np.int16)
    return _tries.table


def densify(bins: np.ndarray) -> None:
    """Fill the empty bins of each row that has a filled one, in place."""
    filled = bins != _EMPTY
    row, column = np.nonzero(~filled & filled.any(1)[:, None])
    for choice in _tries():
        if not len(row):
            return
        source = choice[column].astype(np.int64)
        hit = filled[row, source]
        bins[row[hit], column[hit]] = bins[row[hit], source[hit]]
        row, column = row[~hit], column[~hit]
    bins[row, column] = bins[row, filled[row].argmax(1)]  # texts with one or two runs may need more tries than there are


def fingerprint(texts: pa.Array) -> np.ndarray:
    """One row of packed bits for each text, and a last byte that is 0 if the text has no words."""
    runs, owner = _shingles(texts, SHINGLE_WORDS)
    bins = np.full((len(texts), BINS), _EMPTY)
    np.minimum.at(bins.reshape(-1), owner * BINS + (runs >> _U(64 - BIN_BITS)).astype(np.int64), runs & _U((1 << 64 - BIN_BITS) - 1))
    densify(bins)
    low = (bins & _U((1 << STORED_BITS) - 1)).astype(np.uint8)
    packed = low[:, ::2] << STORED_BITS | low[:, 1::2]
    has_words = (bins[:, :1] != _EMPTY).astype(np.uint8)
    return np.concatenate([packed * has_words, has_words], 1)


@F.arrow_udf(T.BinaryType())
def fingerprint_of(texts: pa.Array) -> pa.Array:
    """Fingerprint of each text; equal texts have equal ones.  Null and empty texts share one that is like no other."""
    parts = [fingerprint(p.column("text")) for p in slices([pa.record_batch([texts], ["text"])], rows=1024)]
    return pa.array([row.tobytes() for part in parts for row in part], pa.binary())


@F.arrow_udf(T.DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimated share of common word runs among all of two texts, from 0 to 1, by their fingerprints; null if one is null."""
    usable = np.array([a.is_valid and b.is_valid for a, b in zip(left, right, strict=True)], bool)
    a, b = (np.frombuffer(b"".join(x.filter(pa.array(usable)).to_pylist()), np.uint8).reshape(-1, BINS * STORED_BITS // 8 + 1)
            for x in (left, right))
    other = a[:, :-1] ^ b[:, :-1]
    same = ((other >> STORED_BITS == 0).sum(1) + (other & (1 << STORED_BITS) - 1 == 0).sum(1)) / BINS
    chance = 0.5 ** STORED_BITS
    like = np.clip((same - chance) / (1 - chance), 0, 1)
    out = np.full(len(left), np.nan)
    out[usable] = np.where(a[:, -1] & b[:, -1], like, a[:, -1] == b[:, -1])
    return pa.array(out, mask=~usable)
