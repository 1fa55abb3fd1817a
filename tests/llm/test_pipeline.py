"""The corpus pipeline on small documents with known faults."""

import numpy as np
import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents in two invented languages; every fifth holds a made-up insult."""
    rng, out = np.random.default_rng(8), str(tmp_path_factory.mktemp("tables"))
    syllables = {"xa": ["ba", "lo", "mi", "tur"], "xb": ["sch", "eng", "ü", "wer"]}
    rows = []
    for i in range(400):
        lang = ("xa", "xb")[i % 2]
        words = ["".join(rng.choice(syllables[lang], rng.integers(1, 5))) for _ in range(150)]
        if i % 5 == 0:
            words[int(rng.integers(0, 150))] = "flarp"
        rows.append((i, " ".join(words[:75]) + "\nShared line of every text\n" + " ".join(words[75:]), lang, "s", 1))
    rows += [(1000, rows[1][1], "xa", "s", 1), (1001, None, None, None, None), (1002, "", "xa", "s", 0), (1003, "12 34", "xa", "s", 5)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


def test_each_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").cache()
    steps = dict(corpus_pipeline.STAGES)
    clean = steps["toxicity"](spark, docs, folder).cache()
    assert clean.columns == docs.columns
    left = {r.doc_id for r in clean.collect()}
    assert not [i for i in left if i < 400 and i % 5 == 0]
    assert len(left) >= 318
    known = steps["language ID"](spark, clean, folder).cache()
    assert known.columns == docs.columns and known.count() >= 314
    assert not {1001, 1002, 1003} & {r.doc_id for r in known.collect()}
    lines = steps["line dedup"](spark, known, folder).cache()
    texts = [r.text for r in lines.collect()]
    assert lines.columns == docs.columns and len(texts) == known.count()
    assert sum("Shared line" in t for t in texts) == 1
    assert all(r.n_chars == len(r.text) for r in lines.collect())
    single = steps["SimHash near-dedup"](spark, known.unionByName(known.where("doc_id = 1")), folder)
    assert single.columns == docs.columns
    ids = [r.doc_id for r in single.collect()]
    assert len(ids) == len(set(ids)) and 1 in ids and 1000 not in ids and len(ids) >= 310


def test_whole_run(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() >= 310
    assert packed.where("offset < 0 or octet_length(ids) > 4 * 2048").count() == 0


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
