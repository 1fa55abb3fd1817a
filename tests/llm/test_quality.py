"""Quality rules: measures against plain loops, and the limit on rejected good documents."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from dqsieve.llm import quality


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if count[r] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)),
            len(repeated), len(re.findall("[A-Z]", text))]


# Made-up texts with repeats, symbols, odd white space, and lines that touch across texts.
TEXTS = ["a b c a b c", None, "", "x\n", "x", "x\nx\n x\nx", "a a a a", "a a a", "É# *b*\r\n|c|", "\n\n", "a b c d a b c", "same\n\nsame\t\nsame",
         "one two three " * 50, "a b", "c a b c"]


def test_measures():
    found = quality.measure(pa.array(TEXTS))
    assert [[int(found[m][i]) for m in quality.MEASURES] for i in range(len(TEXTS))] == [by_hand(t) for t in TEXTS]


def test_exact_binomial_test():
    assert quality.proves_below(0, 299, 0.01, 0.05) and not quality.proves_below(0, 298, 0.01, 0.05)
    assert not quality.proves_below(3, 300, 0.01, 0.05)


def test_cutoffs_seldom_reject_more_than_allowed():
    """Bad cutoffs are tempting here, as bad values overlap the good ones; the true rate must still hold."""
    rng, broken = np.random.default_rng(10), 0
    for _ in range(200):
        cutoff = quality.choose_cutoff(rng.exponential(size=600), rng.exponential(size=300) + 4, 0.05, 0.05)
        broken += np.exp(-cutoff) > 0.05
    assert broken <= 20


def test_judge(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(3000):  # made-up texts; the bad ones are full of symbols
        words = [f"{w}{'#*' if i % 5 == 0 else ''}" for w in rng.choice(["ba", "lomi", "turen", "sa", "mituba"], 60)]
        rows.append((i, " ".join(words), "xa", int(i % 5 > 0)))
    rows += [(5000, None, "xa", None), (5001, "few ## ## ##", None, None), (5002, "## ## ##", "rare", 1), (None, "ba", "xa", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")
    labels = docs.selectExpr("doc_id", "n_words quality")
    found = {r.doc_id: r.rejected_by for r in quality.judge(docs, labels).collect()}
    assert len(found) == len(rows)
    bad = [bool(found[i]) for i in range(0, 3000, 5)]
    good = [bool(found[i]) for i in range(3000) if i % 5]
    assert np.mean(bad) > 0.95 and np.mean(good) < 0.05
    assert not any(found[i] for i in (5000, 5001, 5002, None))
    assert quality.judge(docs.limit(0), labels).count() == 0
    assert {tuple(r.rejected_by) for r in quality.judge(docs, labels.limit(0)).collect()} == {()}


def test_small_stratum_among_many_labels(spark):
    """A stratum with enough labels of its own has rules, however many labels the others have."""
    rows = spark.range(60_000).selectExpr(  # made-up texts; the bad ones are full of symbols
        "id doc_id", "if(id % 50 = 0, 'small', 'large') lang", "int(id % 400 > 0 and id % 7 > 0) quality")
    docs = rows.selectExpr("doc_id", "lang", "if(quality = 1, 'ba lomi turen sa', 'ba ## lomi ## sa') text")
    found = quality.judge(docs, rows.select("doc_id", "quality")).join(rows, "doc_id").groupBy("lang", "quality").agg(
        F.avg((F.size("rejected_by") > 0).cast("int")).alias("rejected")).collect()
    assert {(r.lang, r.quality): r.rejected for r in found} == {
        ("small", 0): 1, ("small", 1): 0, ("large", 0): 1, ("large", 1): 0}
