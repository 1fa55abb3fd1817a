"""Piece ids equal the library's, whole or cut anywhere by the scan, and decoding restores each text."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from dqsieve.llm.piece_scan import PIECE_MODEL, decoder, encoder, load, units
from dqsieve.llm.tokens import token_ids

# Made-up texts: runs of spaces, characters without a piece, null characters, and long texts without spaces.
TEXTS = ["", None, " ", "Hello world", "  two  spaces ", "tab\tline\n", "é① 漢字 😀", "straightforward" * 20, "=" * 500, "a\x00b ",
         "no" * 90 + " then words " + "zx" * 77, "International representation", " " * 70 + "x", "漢字かな交じり文" * 30]
MARKED = ["a▁b ▁ ▁▁c", "▁"]  # a literal space mark, which the library does not restore


@pytest.fixture(scope="module")
def loaded():
    return load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def ids_of(texts, loaded, **options):
    ids, at = token_ids(units(pa.array(texts, pa.string()), loaded[0], **options), loaded[1])
    return ids, at, [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)]


@pytest.mark.parametrize("span", [1, 3, 16, 50])
def test_ids_equal_the_library_with_any_chunk_length(loaded, span):
    pieces = loaded[0]
    assert ids_of(TEXTS, loaded, giant=0, span=span)[2] == [pieces.model.encode(t or "") for t in TEXTS]


def test_giant_texts(loaded):
    draw = random.Random(6)
    words = ["".join(draw.choices("etaoinshrdluéß漢=\n", k=draw.randint(1, 12))) for _ in range(5000)]
    texts = [" ".join(draw.choices(words, k=400_000)), "".join(draw.choices(words, k=15_000)), "=" * 100_000]
    assert len(texts[0]) > 2_000_000
    ids, at, found = ids_of(texts, loaded)
    assert found == [loaded[0].model.encode(t) for t in texts]
    assert [t.decode() for t in loaded[0].decode(ids, at)] == texts


def test_decoding_restores_every_text(loaded):
    texts = TEXTS + MARKED
    for options in ({}, {"giant": 0, "span": 2}):
        ids, at, _ = ids_of(texts, loaded, **options)
        assert [t.decode() for t in loaded[0].decode(ids, at)] == [t or "" for t in texts]
    assert not len(ids_of(["", None], loaded)[0])


def test_round_trip(spark):
    texts = TEXTS + MARKED + ["same", "same"]
    rows = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = rows.withColumn("ids", encoder()("text")).withColumn("back", decoder()("ids")).collect()
    assert len(found) == len(texts) and all(r.back == r.text for r in found)
    assert rows.limit(0).withColumn("ids", encoder()("text")).count() == 0


def test_ids_of_supplied_documents(spark, sf_small, loaded):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("text")
    for row in docs.withColumn("ids", encoder()("text")).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == loaded[0].model.encode(row.text)
