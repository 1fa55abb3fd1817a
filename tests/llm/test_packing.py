"""Packing: exact ids, every token once, full sequences, and the curve's steps."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from dqsieve.llm.packing import hilbert_key, pack
from dqsieve.llm.texts import find_words
from dqsieve.llm.tokens import known, load, token_counts, token_ids, tokenizer_path

# Made-up texts: odd white space, case, accents built from two characters, special tokens spelt out.
TEXTS = ["Hello World, it's 42!", "", None, "a\tb c d", "é ́x É", "x<|endoftext|>y <|startoftext|> <|", "çà ΣΑΣ İ",
         "don 't won't  ", "漢字 かな 😀 a\x01b \x01", "same words same words " * 400]


def whole(text):
    return load(tokenizer_path()).encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_whole_texts():
    words = find_words(pa.array(TEXTS))
    ids, at = token_ids(words, known(tokenizer_path()), 1)
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] == [[*whole(t), 1] for t in TEXTS]
    assert token_counts(words, tokenizer_path()).tolist() == [len(whole(t)) for t in TEXTS]


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3)])
def test_curve_visits_neighbours(axes, bits):
    points = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_key(points, bits)
    assert sorted(keys.tolist()) == list(range(len(points)))
    steps = np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1)
    assert (steps == 1).all()


def test_every_token_lies_in_one_piece(spark):
    rows = [(i, t, "k") for i, t in enumerate(TEXTS * 3)] + [(None, "no id", "k"), (4, "equal id", "k"), (4, "equal id", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    pieces = pack(docs, length=256).collect()
    by_text, sequences = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(ids)))
        by_text.setdefault(p.doc_id, []).append((p.start, ids, p.doc_tokens))
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= 256 and at & (at - 1) == 0  # full, or a power of two
    for i, text, _ in rows:
        if i is not None and i != 4:
            parts = sorted(by_text[i])
            assert [x for _, ids, _ in parts for x in ids] == [*whole(text), 1]
            assert {total for *_, total in parts} == {len(whole(text)) + 1}
    assert sum(len(p.ids) // 4 for p in pieces) == sum(len(whole(t)) + 1 for _, t, _ in rows)
    assert pack(docs.limit(0)).count() == 0
