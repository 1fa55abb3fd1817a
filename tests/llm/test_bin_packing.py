"""Whole documents in few sequences: exact ids, cuts only where needed, and the two-for-one exchange."""

import random
from itertools import combinations_with_replacement

import numpy as np
import pytest

from dqsieve.llm.bin_packing import Choice, next_sequence, pack_whole
from dqsieve.llm.tokens import load, tokenizer_path


def test_best_two_equals_trying_all_pairs():
    draw = random.Random(5)
    for _ in range(300):
        sizes = [draw.randint(1, 30) for _ in range(draw.randint(0, 8))]
        choice = Choice(30)
        for size in sizes:
            choice.put(size, None)
        room, over = draw.randint(1, 30), draw.randint(0, 10)
        sums = [a + b for a, b in combinations_with_replacement(sorted(set(sizes)), 2)
                if (a != b or sizes.count(a) > 1) and over < a + b <= room]
        pair = choice.best_two(room, over)
        assert (sum(pair) if pair else None) == max(sums, default=None)
        assert choice.largest(room) == max([s for s in sizes if s <= room], default=0)


def test_shortest_document_gives_way_to_two():
    choice = Choice(10)
    for size in (6, 3, 2, 2):
        choice.put(size, size)
    assert sorted(size for size, _ in next_sequence(choice)) == [2, 2, 6]  # greedy alone stops at 6 + 3
    assert [size for size, _ in next_sequence(choice)] == [3]


def test_few_sequences():
    draw = random.Random(1)
    sizes = [min(int(draw.lognormvariate(5.8, 1.0)) + 1, 2048) for _ in range(4000)]
    choice, made = Choice(2048), 0
    for size in sizes:
        choice.put(size, None)
    while choice.tokens:
        assert sum(size for size, _ in next_sequence(choice)) <= 2048
        made += 1
    assert made <= -(-sum(sizes) // 2048) + 2


@pytest.mark.parametrize("length", [16, 256])
def test_pieces_hold_every_token_once(spark, length):
    # Made-up texts: null, empty, odd characters, long ones, and repeated rows.
    texts = [None, "", " \n ", "é x 漢字 😀", "one two three " * 50, "same words " * 3, "A b C " * 2000]
    rows = [(i, t, "k") for i, t in enumerate(texts * 4)] + [(None, "no id", "k"), (3, "again", "k"), (3, "again", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string")
    found = pack_whole(docs, length).collect()
    whole = {t: [*load(tokenizer_path()).encode(t or "", add_special_tokens=False).ids, 0] for t in {r[1] for r in rows}}
    sequences, pieces = {}, {}
    for p in found:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(ids)))
        pieces.setdefault(p.doc_id, []).append((p.piece, p.start, ids))
        assert p.start == p.piece * length
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= length
    for i, text, _ in rows:
        if i is not None and i != 3:
            parts = sorted(pieces[i])
            assert [x for *_, ids in parts for x in ids] == whole[text]
            assert [n for n, *_ in parts] == list(range(-(-len(whole[text]) // length)))
    assert sum(len(p.ids) // 4 for p in found) == sum(len(whole[t]) for _, t, _ in rows)
    assert pack_whole(docs.limit(0)).count() == 0
