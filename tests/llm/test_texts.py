"""The numpy word scan against Python's own splitting."""

import re

import numpy as np
import pyarrow as pa
import pytest

from dqsieve.llm import texts
from dqsieve.llm.texts import find_words, slices, windows

# Made-up texts with odd white space, empty and null texts, and words that touch across texts.
TEXTS = ["ab cd", "", "cd\tAB\n", None, " ", "é x  y\x0bz", "cd", "\r\n", "ab cd ab cd", "x"]


def expected(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string(), pa.binary()])
def test_words_of_each_text(kind):
    column = pa.array(TEXTS, pa.string()).cast(kind)
    found = find_words(column.slice(1))
    for t, text in enumerate(TEXTS[1:]):
        span = range(found.first[t], found.first[t + 1])
        assert [found.data[found.starts[i]:found.ends[i]].tobytes().decode() for i in span] == expected(text)


def test_equal_words_have_equal_hashes_wherever_they_stand():
    found = find_words(pa.array(TEXTS))
    words = [w for t in TEXTS for w in expected(t)]
    for fold in (False, True):
        by_word = {}
        for w, h in zip(words, found.hashes(fold).tolist(), strict=True):
            by_word.setdefault(re.sub("[A-Z]", lambda m: m[0].lower(), w) if fold else w, set()).add(h)
        assert all(len(x) == 1 for x in by_word.values())
        assert len(set.union(*by_word.values())) == len(by_word)


def test_windows_stay_within_a_text():
    found = find_words(pa.array(TEXTS))
    for size in (1, 2, 3):
        hashes, at = windows(found.hashes(), found.first, size)
        shingles = [tuple(w[i:i + size]) for w in map(expected, TEXTS) for i in range(len(w) - size + 1)]
        assert len(hashes) == len(shingles)
        assert len(set(hashes.tolist())) == len(set(shingles))
        assert np.all(np.diff(at) > 0)


def test_slices_hold_every_row_once():
    batch = pa.record_batch([pa.array(TEXTS), pa.array(range(len(TEXTS)))], ["text", "n"])
    for limit in (1, 5, 1000):
        parts = list(slices([batch, batch.slice(0, 0)], limit=limit, rows=4))
        assert [x for p in parts for x in p.column("n").to_pylist()] == list(range(len(TEXTS)))


def test_hashes_do_not_depend_on_the_slice_they_are_taken_in(monkeypatch):
    # Made-up words, one of them longer than a slice.
    words = texts.find_words(pa.array(["ab Cd é  " * 9, None, "", "x" * 50 + " ab", " "]))
    whole = texts.hash_spans(words.data, words.starts, words.ends, True)
    for size in (1, 7, 64):
        monkeypatch.setattr(texts, "SLICE_BYTES", size)
        assert words.hashes(fold_case=True).tolist() == whole.tolist()
