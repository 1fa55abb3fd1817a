"""Character language models: probabilities equal to a plain model's, held-out accuracy and odd rows."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dqsieve.llm import language_id
from dqsieve.llm.language_id import Characters, fit, fit_sample, identify

# Made-up languages: each draws words from its own syllables, some of them shared.
SYLLABLES = {"xa": ["ba", "lo", "mi", "tur", "é"], "xb": ["ba", "sch", "eng", "lo", "ü"], "xc": ["ba", "ción", "que", "mi"]}


def invented(rng, language, n):
    return " ".join("".join(rng.choice(SYLLABLES[language], rng.integers(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    return [(i, invented(rng, lang, int(rng.integers(8, 120))), lang) for i, lang in enumerate(rng.choice(list(SYLLABLES), 3000))]


def test_probabilities_sum_to_one(rows):
    """After any characters of a word, the known ones, its end and an unknown one share a probability of 1."""
    texts = pa.array([r[1] for r in rows[:200]])
    model = fit(texts)
    for before in ("b", "ba", "balo", "zz", "schü", "ciónque"):
        total = 0.0
        for c in [*sorted(set("".join(texts.to_pylist()))), "?"]:
            chars = Characters(f" {before}{c}{' ' * (c != ' ')}".encode(), language_id.ORDER)
            chars.order[np.arange(len(chars.order)) != len(before) + 1] = 0
            total += float(np.exp(model.word_scores(chars, 1)[0]))
        assert abs(total - 1) < 1e-9


def plain_model(texts, order):
    """Interpolated Kneser-Ney by the book: a function from a word to its log probability."""
    occurs = [Counter() for _ in range(order + 2)]
    for word in " ".join(texts).lower().split():
        word = f" {word} "
        for end in range(2, len(word) + 1):
            for n in range(1, min(end, order + 1) + 1):
                occurs[n][word[end - n:end]] += 1
    counts = [Counter()]
    for n in range(1, order + 1):
        before = Counter(gram[1:] for gram in occurs[n + 1])
        counts.append(Counter({g: c if n == order or (g[0] == " " and n > 1) else before[g] for g, c in occurs[n].items()}))
    discounts, totals, kinds = [0], [Counter() for _ in counts], [Counter() for _ in counts]
    for n in range(1, order + 1):
        once, twice = (sum(c == k for c in counts[n].values()) for k in (1, 2))
        discounts.append(min(max(once / (once + 2 * twice), 0.1), 0.95) if once else 0.5)
        for gram, c in counts[n].items():
            totals[n][gram[:-1]] += c
            kinds[n][gram[:-1]] += 1

    def chance(gram):
        n = len(gram)
        shorter = chance(gram[1:]) if n > 1 else 1 / (len(counts[1]) + 1)
        total = totals[n][gram[:-1]]
        if not total:
            return shorter
        return (max(counts[n][gram] - discounts[n], 0) + discounts[n] * kinds[n][gram[:-1]] * shorter) / total

    return lambda word: sum(np.log(chance(f" {word} "[max(0, end - order):end])) for end in range(2, len(word) + 3))


def test_scores_equal_a_plain_model(rows):
    texts = [r[1] for r in rows[:150]]
    model, plain = fit(pa.array(texts)), plain_model(texts, language_id.ORDER)
    words = sorted({w for t in texts[:20] for w in t.split()})[:60] + ["b", "zz", "bazb", "miturmiturmitur", "éé"]
    found = model.word_scores(Characters((" " + " ".join(words) + " ").encode(), language_id.ORDER), len(words))
    assert found == pytest.approx([plain(w) for w in words], abs=1e-9)


def test_held_out_accuracy_and_rejection(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = fit_sample(docs.where("doc_id < 2700"))
    found = identify(docs.where("doc_id >= 2700"), models).toPandas()
    truth = {i: lang for i, _, lang in rows}
    assert np.mean([truth[i] == x for i, x in zip(found.doc_id, found.language, strict=True)]) > 0.98
    assert found.accepted.mean() > 0.98
    assert found.score.between(0, 1).all()
    strange = spark.createDataFrame([(1, "zqxj wvkk pfff zzqq " * 9)], "doc_id long, text string")
    assert not identify(strange, models).first().accepted


def test_one_language_rejects_others(spark):
    """The limit comes from all texts that were not counted, so one language suffices and one odd text does not decide."""
    rng = np.random.default_rng(5)
    strange = "zqxj wvkk pfff zzqq " * 9  # made-up gibberish, once labelled as the language
    rows = [(i, invented(rng, "xa", 20), "xa") for i in range(4000)] + [(4000, strange, "xa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify(docs, fit_sample(docs)).toPandas().set_index("doc_id").accepted
    assert not found[4000]
    assert found.mean() > 0.998


def test_rare_labels_leave_rejection_on(spark, rows):
    """Labels with a single text each are learnt, and the other languages' texts still set the limit."""
    rare = [(10_000 + i, f"ba lo mi {i}", f"rare{i}") for i in range(8)]
    models = fit_sample(spark.createDataFrame(rows + rare, "doc_id long, text string, lang string"))
    assert len(models.languages) == len(SYLLABLES) + len(rare)
    assert models.limit < np.inf


def test_odd_rows(spark, rows):
    docs = spark.createDataFrame(rows + [(None, "ba", None), (5000, None, "xa")], "doc_id long, text string, lang string")
    models = fit_sample(docs)
    odd = [(1, None), (2, ""), (3, " \n"), (4, "12 | 34 !"), (None, "bloß ção"), (6, "balo " * 60_000), (6, "x"), (6, "x")]
    found = identify(spark.createDataFrame([(i, t, "q") for i, t in odd], "doc_id long, text string, language string"), models).collect()
    assert len(found) == len(odd)
    assert {r.language for r in found if r.doc_id in (1, 2, 3, 4)} == {"und"}
    assert all(r.language in SYLLABLES for r in found if r.doc_id in (None, 6))
    assert identify(docs.limit(0), models).count() == 0
    nothing = fit_sample(docs.limit(0))
    assert {r.language for r in identify(docs.limit(3), nothing).collect()} == {"und"}
