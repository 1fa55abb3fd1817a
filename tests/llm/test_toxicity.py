"""The toxicity network: gradients against differences, held-out accuracy and odd rows."""

import numpy as np
import pyarrow as pa
import pytest

from dqsieve.llm import toxicity
from dqsieve.llm.texts import NOT_ALNUM, distinct, find_words
from dqsieve.llm.toxicity import fit_sample, score

# Made-up words that stand in for insults.
BAD = ["grobnik", "flarp", "zuckwort"]


def invented(rng, toxic):
    words = ["".join(rng.choice(["ba", "lo", "mi", "tur", "en", "sa"], rng.integers(1, 4))) for _ in range(int(rng.integers(20, 250)))]
    if toxic:
        for at in rng.integers(0, len(words), 2):
            words[at] = str(rng.choice(BAD)).capitalize() + ","
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    return [(i, invented(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(1200)]


def test_gradients_match_differences():
    rng = np.random.default_rng(6)
    model = toxicity.ToxicityModel(np.zeros(1, np.uint64), toxicity._start_weights(rng, 1))
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    vectors, ids = rng.normal(size=(9, toxicity.SIZE)), rng.integers(0, 9, (4, toxicity.WINDOW))
    length, label = np.array([toxicity.WINDOW, 1, 5, 30]), np.array([1.0, 0, 1, 0])

    def loss():
        logit = model.forward(model.project(vectors), ids, length)[0]
        return np.mean(np.logaddexp(0, logit) - label * logit)

    grad, d_vectors = toxicity.gradients(model, vectors, ids, length, label)
    for name, weight, found in [*((k, model.weights[k], g) for k, g in grad.items()), ("vectors", vectors, d_vectors)]:
        for at in rng.integers(0, weight.size, 6):
            old, step = weight.flat[at], 1e-2
            weight.flat[at] = old + step
            up = loss()
            weight.flat[at] = old - step
            slope = (up - loss()) / (2 * step)
            weight.flat[at] = old
            assert abs(slope - found.flat[at]) < 2e-4 + 0.02 * abs(slope), name


def test_windows_cover_every_word():
    words = find_words(pa.array(["a " * n for n in (0, 1, 47, 48, 49, 84, 85, 500)]), NOT_ALNUM)
    cut = toxicity.cut_windows(words, np.arange(len(words.starts)))
    assert sorted(set(cut.words.ravel().tolist())) == list(range(len(words.starts)))
    assert all(words.first[o] <= row.min() and row.max() < words.first[o + 1] for o, row in zip(cut.owner, cut.words, strict=True))


def test_held_out_accuracy(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_sample(docs.select("doc_id", "text"), docs.where("doc_id < 900").select("doc_id", "toxic"))
    found = score(docs.where("doc_id >= 900"), model).toPandas()
    right = (found.score >= 0.7) == (found.doc_id % 4 == 0)
    assert len(found) == 300 and right.mean() > 0.98
    odd = [(1, None), (2, ""), (3, "!! ??"), (None, "x"), (5, "ba lo " * 90_000 + "flarp flarp"), (5, "ba"), (5, "ba")]
    found = score(spark.createDataFrame([(i, t, 0) for i, t in odd], "doc_id long, text string, score int"), model).collect()
    assert len(found) == len(odd) and all(0 <= r.score <= 1 for r in found)
    assert [r.score for r in found if r.doc_id in (1, 2, 3)] == [0, 0, 0]
    assert max(r.score for r in found if r.doc_id == 5) >= 0.7
    assert score(docs.limit(0), model).count() == 0


def test_labels_of_one_class_or_none(spark, rows):
    docs = spark.createDataFrame(rows[:20], "doc_id long, text string, toxic int")
    for labels in (docs.where("toxic = 0"), docs.limit(0), docs.selectExpr("doc_id", "cast(null as int) toxic")):
        found = score(docs, fit_sample(docs.select("doc_id", "text"), labels.select("doc_id", "toxic"))).toPandas()
        assert len(found) == 20 and (found.score < 0.7).all()
