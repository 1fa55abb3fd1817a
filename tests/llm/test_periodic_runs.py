"""Runs of repeated words against a search that tries every start and period."""

import random

import numpy as np
import pytest

from dqsieve.llm.periodic_runs import collapse_runs, find_runs, sorted_suffixes


def plain_runs(words, min_words, min_periods):
    found, n = {}, len(words)
    for period in range(1, n // min_periods + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(min_words, min_periods * period):
                found.setdefault((start, length), period)  # smaller periods come first
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up(draw):
    """Made-up words: random ones, and stretches that repeat, some inside others."""
    words = []
    while len(words) < draw.randint(1, 90):
        piece = [draw.randint(0, draw.choice((1, 2, 5))) for _ in range(draw.randint(1, 9))]
        words += piece * draw.choice((1, 1, 2, 4, 7))
        if draw.random() < 0.2:
            words += words[-20:] * 3
    return words


def test_suffix_order():
    draw = random.Random(3)
    for _ in range(100):
        words = made_up(draw)
        order, common = sorted_suffixes(np.array(words))
        assert order.tolist() == sorted(range(len(words)), key=lambda i: words[i:])
        for a, b, shared in zip(order[:-1].tolist(), order[1:].tolist(), common[1:].tolist(), strict=True):
            assert words[a:a + shared] == words[b:b + shared]
            assert words[a:a + shared + 1] != words[b:b + shared + 1]


@pytest.mark.parametrize(("min_words", "min_periods"), [(24, 3), (6, 3), (2, 2), (10, 4)])
def test_runs_equal_a_plain_search(min_words, min_periods):
    draw = random.Random(min_words)
    found = 0
    for _ in range(400):
        words = made_up(draw)
        runs = find_runs(np.array(words), min_words, min_periods)
        assert runs == plain_runs(words, min_words, min_periods)
        found += len(runs)
    assert found > 100


def test_documents(spark):
    rng = random.Random(8)
    texts = [None, "", "  \n", "a " * 23, "a " * 24, " é 漢 " * 13 + "\tend", "word " * 100_000,
             " ".join(f"w{i % 701}" for i in range(40_000)), " ".join(map(str, made_up(rng) * 9))]
    rows = [(i, t, [0]) for i, t in enumerate(texts)] + [(3, "x " * 30, None), (3, "x " * 30, None), (None, "y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs array<int>")
    found = collapse_runs(docs).collect()
    assert len(found) == len(rows)
    by_text = {r.doc_id: r for r in found if r.doc_id != 3}
    for i, text, _ in rows:
        if i == 3:
            continue
        words, row = (text or "").split(), by_text[i]
        expected = [(0, 100_000, 1)] if i == 6 else [(0, 40_000, 701)] if i == 7 else plain_runs(words, 24, 3)
        assert [tuple(r) for r in row.runs] == expected and row.n_words == len(words)
        lost = {k for s, n, p in expected for k in range(s + p, s + n)}
        assert row.text == " ".join(w for k, w in enumerate(words) if k not in lost)
    assert sorted(r.text for r in found if r.doc_id == 3) == ["a " * 22 + "a", "x", "x"]
    assert collapse_runs(docs.limit(0)).count() == 0
