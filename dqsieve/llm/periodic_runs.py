"""Find stretches of a text that repeat the same words over and over, and collapse them.

A run is a stretch of words with a period q (words q apart are equal) that is
several periods long and that no neighbouring word extends.  Runs show where
suffixes of a text agree: the suffixes at the run's first word and one period
later share all of the run but its first period.

Suffixes are sorted by doubling the length that is compared.  Neighbours in
that order are then united from the longest common prefix downwards, each
class keeping its positions in order.  Two positions that become neighbours
within a class, no further apart than their common prefix is long, begin a
run; a shorter period would have put a position between them before.

Only texts that hold some stretch of words twice are sorted at all.  A text is
worked on whole, in one task, with about 100 bytes of memory for each word.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqsieve.llm.texts import Words, find_words, join_words, slices, windows

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repeating_texts(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """The texts that hold some stretch of ``size`` words at two places."""
    found, at = windows(hashes, first, size)
    text = np.searchsorted(first, at, side="right") - 1
    order = np.lexsort((found, text))
    same = (found[order][1:] == found[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.unique(text[order][1:][same])


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``words`` in the order of the suffixes there, and each one's common prefix with the one before."""
    n = len(words)
    ranks = [np.unique(words, return_inverse=True)[1]]
    while int(ranks[-1].max()) < n - 1:
        own, step = ranks[-1].astype(np.int64), 1 << (len(ranks) - 1)
        after = np.zeros(n, np.int64)
        after[:n - step] = own[step:] + 1
        ranks.append(np.unique(own * (n + 1) + after, return_inverse=True)[1].astype(np.int32))
    order = np.argsort(ranks[-1])
    common = np.zeros(n, np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        step = 1 << level
        whole = np.flatnonzero(np.maximum(a, b) <= n - step)
        same = whole[ranks[level][a[whole]] == ranks[level][b[whole]]]
        a[same] += step
        b[same] += step
        common[same + 1] += step
    return order, common


def find_runs(words: np.ndarray, min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in one text, given as one number for each word."""
    order, common = sorted_suffixes(words)
    least = -(-min_words * (min_periods - 1) // min_periods)  # what the suffixes of the shortest run share
    joints = np.flatnonzero(common >= least)
    joints = joints[np.argsort(-common[joints], kind="stable")]
    parent = {int(r): int(r) for r in np.union1d(joints, joints - 1)}
    places = {r: [int(order[r])] for r in parent}
    runs = []

    def root(r: int) -> int:
        while parent[r] != r:
            parent[r] = r = parent[parent[r]]
        return r

    def meet(i: int, j: int, shared: int) -> None:
        period = j - i
        if shared >= (min_periods - 1) * period and shared + period >= min_words and (i == 0 or words[i - 1] != words[j - 1]):
            runs.append((i, shared + period, period))

    for joint, shared in zip(joints.tolist(), common[joints].tolist(), strict=True):
        into, gone = root(joint - 1), root(joint)
        if len(places[into]) < len(places[gone]):
            into, gone = gone, into
        large, small = places[into], places.pop(gone)
        parent[gone] = into
        for n, x in enumerate(small):
            k = bisect_left(large, x)
            if k and (n == 0 or small[n - 1] < large[k - 1]):
                meet(large[k - 1], x, shared)
            if k < len(large) and (n == len(small) - 1 or small[n + 1] > large[k]):
                meet(x, large[k], shared)
        if len(small) * 16 < len(large):
            for x in small:
                insort(large, x)
        else:
            large += small
            large.sort()
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(words: Words, runs: list[list]) -> list[bytes]:
    """Each text's words, joined by one space, without those after the first period of a run."""
    change = np.zeros(len(words.starts) + 1, np.int32)
    for begin, found in zip(words.first.tolist(), runs, strict=False):
        for start, length, period in found:
            change[begin + start + period] += 1
            change[begin + start + length] -= 1
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    joined = join_words(words, kept)
    ends = np.concatenate(([0], np.cumsum(words.ends[kept] - words.starts[kept] + 1)))[np.searchsorted(kept, words.first)].tolist()
    return [joined[a + 1:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def collapse_runs(documents: DataFrame, min_words: int = 24, min_periods: int = 3, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """The runs of each document, and its text without their repetitions.

    Columns: ``doc_id``; ``n_words``; ``runs``, an array of (``start``,
    ``length``, ``period``) in words, by start and period, of every run of at
    least ``min_words`` words and ``min_periods`` periods; ``text``, the words
    joined by one space, of each run only the first period.

    A null or empty text has no words, no runs and an empty text.  Equal or
    null ids and repeated rows give one row each.  Other columns are ignored.
    An empty table gives an empty result.
    """
    shared = -(-min_words * (min_periods - 1) // min_periods)

    def search(batches):
        for part in slices(batches):
            words = find_words(part.column("text"))
            hashes = words.hashes()
            runs: list[list] = [[] for _ in range(part.num_rows)]
            for text in repeating_texts(hashes, words.first, shared).tolist():
                runs[text] = find_runs(hashes[words.first[text]:words.first[text + 1]], min_words, min_periods)
            named = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found] for found in runs]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(named, RUNS),
                 pa.array(collapsed(words, runs), pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "text"])

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string")
