"""Fingerprints: likeness against exact shares of common word runs."""

import numpy as np

from dqsieve.llm.fingerprints import fingerprint_of, likeness


def exact(a, b, size=5):
    runs = [{tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set() for w in (a.lower().split(), b.lower().split())]
    return len(runs[0] & runs[1]) / len(runs[0] | runs[1]) if runs[0] | runs[1] else 1.0


def test_likeness_is_close_to_exact(spark):
    rng = np.random.default_rng(9)
    pairs = []
    for n in (3, 20, 90, 400, 3000):
        for keep in (0.0, 0.5, 0.9, 1.0):
            a = [f"w{x}" for x in rng.integers(0, 10**6, n)]
            pairs.append((" ".join(a), " ".join(a[:round(n * keep)] + [f"v{x}" for x in rng.integers(0, 10**6, n - round(n * keep))])))
    pairs += [("", ""), ("", "word"), ("One two", "one  TWO\n"), ("a b", "a b c"), ("a", "b")]
    rows = spark.createDataFrame(pairs, "a string, b string").withColumn("x", fingerprint_of("a")).withColumn("y", fingerprint_of("b"))
    found = rows.select("a", "b", likeness("x", "y").alias("like")).collect()
    for r in found:
        assert abs(r.like - exact(r.a, r.b)) < 0.1
        if exact(r.a, r.b) == 1:
            assert r.like == 1


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, "x"), ("", "x"), (" \n", "x"), ("same text", "x"), ("same text", "x")], "text string, key string")
    found = [r.f for r in rows.select(fingerprint_of("text").alias("f")).collect()]
    assert found[0] == found[1] == found[2] != found[3] == found[4]
    assert rows.limit(0).select(fingerprint_of("text")).count() == 0
    null = rows.select(likeness(fingerprint_of("text"), F_null()).alias("like")).collect()
    assert all(r.like is None for r in null)


def F_null():
    from pyspark.sql import functions as F

    return F.lit(None).cast("binary")
