"""Quality rules whose cutoffs limit how many good documents they reject.

Each rule rejects a document if one of its measures is above a cutoff.  The
cutoffs come from labelled documents, for each stratum (the language, say) on
its own.  Starting from a cutoff that rejects nothing, ever stricter ones are
tested: one is allowed if an exact binomial test shows that it rejects less
than the rule's share of the good documents.  The first that fails ends the
row, so trying many cutoffs costs no certainty; the confidence is split over
all rules and strata.  Among the allowed cutoffs, the one that rejects most bad
documents for the good ones that it costs is taken.  A stratum with too few
labels to prove anything has no rules.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqsieve.llm.texts import find_words, hash_spans, mix, per_text, slices, windows
from dqsieve.session import materialize

SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper"]
# What the rules look at: high values are bad.
RULES = {
    "symbols": "try_divide(n_symbols, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "capitals": "try_divide(n_upper, word_chars)",
    "long_words": "try_divide(word_chars, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
}
FALSE_REJECTION = 0.05
ERROR = 0.05
# A cutoff must reject bad documents this many times as often as good ones.
WORTH = 10
# Cutoffs to choose from in each factor e of a rule's values: they lie 0.2 % apart, so their number does not grow with the labels.
STEPS = 500

_U = np.uint64


def _among(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chars))


_SYMBOL, _UPPER = _among(SYMBOLS), _among(bytes(range(ord("A"), ord("Z") + 1)))


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs more than once, and whether it occurred before."""
    coded = pa.array(keys).dictionary_encode()
    place = coded.indices.to_numpy()
    first = np.full(len(coded.dictionary), len(keys))
    np.minimum.at(first, place, np.arange(len(keys)))
    return np.bincount(place, minlength=len(first))[place] > 1, first[place] < np.arange(len(keys))


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts in ``MEASURES`` for each text."""
    words = find_words(texts)
    data, offsets, n = words.data, words.offsets, len(texts)
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, words.starts, 1)
    np.add.at(inside, words.ends, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0

    runs, at = windows(words.hashes(), words.first, 3)
    owner = words.owner()
    again = at[_repeated(mix(runs + mix(owner[at].astype(_U))))[0]]
    repeat = np.zeros(len(words.starts), bool)
    for k in range(3):
        repeat[again + k] = True

    breaks = np.flatnonzero(data == 0x0A)
    starts, ends = np.sort(np.concatenate([offsets[:-1], breaks + 1])), np.sort(np.concatenate([offsets[1:], breaks]))
    full = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends = starts[full], ends[full]
    text = np.searchsorted(offsets, starts, side="right") - 1
    before = _repeated(mix(hash_spans(data, starts, ends) + mix(text.astype(_U))))[1]
    return {
        "n_words": words.counts,
        "word_chars": per_text(inside & (data & 0xC0 != 0x80), offsets),
        "n_symbols": per_text(_SYMBOL[data], offsets),
        "n_lines": np.bincount(text, minlength=n),
        "n_dup_lines": np.bincount(text[before], minlength=n),
        "n_repeat_words": per_text(repeat, words.first),
        "n_upper": per_text(_UPPER[data], offsets),
    }


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def measures_of(texts: pa.Array) -> pa.Array:
    """The counts in ``MEASURES`` of each whole text; all are 0 for null and empty texts."""
    parts = [measure(p.column("text")) for p in slices([pa.record_batch([texts], ["text"])])]
    columns = [np.concatenate([np.zeros(0, np.int64), *(p[m] for p in parts)]).astype(np.int64) for m in MEASURES]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], MEASURES)


@cache
def most_rejected(total: int, rate: float, error: float) -> int:
    """The largest number of ``total`` that ``proves_below`` accepts, -1 if there is none."""
    chance = 0.0
    for k in range(total + 1):
        chance += math.exp(math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
                           + k * math.log(rate) + (total - k) * math.log1p(-rate))
        if chance > error:
            return k - 1
    return total


def proves_below(rejected: int, total: int, rate: float, error: float) -> bool:
    """Whether at most ``rejected`` of ``total`` would occur with at most probability ``error`` if the true rate were ``rate``."""
    return rejected <= most_rejected(total, rate, error)


def choose_cutoff(good: np.ndarray, bad: np.ndarray, rate: float, error: float, n_good=1, n_bad=1) -> float:
    """The cutoff above which a rule rejects; infinite if no useful one is proven.

    ``good`` and ``bad`` are values of documents; ``n_good`` and ``n_bad`` tell how many documents have each.
    """
    values, place = np.unique(np.concatenate([good, bad]), return_inverse=True)
    if not len(values):
        return math.inf
    n_good = np.bincount(place[:len(good)], np.broadcast_to(n_good, len(good)), len(values))
    n_bad = np.bincount(place[len(good):], np.broadcast_to(n_bad, len(bad)), len(values))
    lost, found = n_good.sum() - np.cumsum(n_good), n_bad.sum() - np.cumsum(n_bad)
    gain = found / max(n_bad.sum(), 1) - WORTH * lost / max(n_good.sum(), 1)
    gain[lost > most_rejected(int(n_good.sum()), rate, error)] = 0.0
    best = len(values) - 1 - int(np.argmax(gain[::-1]))
    return float(values[best]) if gain[best] > 0 else math.inf


def fit_cutoffs(labelled: DataFrame, stratum: str) -> dict[str, dict[str, float]]:
    """Cutoffs by stratum and rule, from rows with the columns in ``MEASURES``, ``stratum`` and ``quality`` (1: good).

    Every row counts.  Spark counts them between neighbouring cutoffs; a
    cutoff is the largest value below the next, so the counts above it are exact.
    """
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.coalesce(F.expr(rule), F.lit(0.0)).alias("value"))
                                for name, rule in RULES.items()]))
    counts = labelled.where(F.col(stratum).isNotNull() & F.col("quality").isin(0, 1) & (F.col("n_words") > 0)) \
        .select(F.col(stratum).alias("stratum"), "quality", rules.alias("of")).select("stratum", "quality", "of.*") \
        .groupBy("stratum", "rule", F.floor(F.ln("value") * STEPS).alias("step")) \
        .agg(F.max("value").alias("value"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")) \
        .drop("step").toArrow().to_pandas()
    rate, error = FALSE_REJECTION / len(RULES), ERROR / (len(RULES) * max(1, counts.stratum.nunique()))
    cutoffs: dict[str, dict[str, float]] = {}
    for (name, rule), g in counts.groupby(["stratum", "rule"]):
        value = g.value.to_numpy()
        cutoffs.setdefault(name, {})[rule] = choose_cutoff(value, value, rate, error, g.good.to_numpy(), g.bad.to_numpy())
    return cutoffs


def judge(documents: DataFrame, labels: DataFrame, stratum: str = "lang", accept=None, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """Columns ``doc_id``, those in ``MEASURES``, ``stratum`` and ``rejected_by``, the names of the rules against each document.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad).  The cutoffs
    are chosen on all labelled documents; ``accept``, a condition on the
    measures, leaves out those that other rules reject anyway.  The measures
    are written once, for the cutoffs and the verdicts.  Every document is judged.  One whose stratum
    is null, or has no proven cutoff, is rejected by no rule; nor is a text
    without words.  Rows with equal ids are judged each on its own.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                            F.col(stratum).cast("string").alias("stratum"))
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    measured = materialize(rows.select("doc_id", "stratum", measures_of("text").alias("m")).select("doc_id", "stratum", "m.*"), "text-measures")
    counted = measured.join(marks.withColumnRenamed("doc_id", "id"), F.col("doc_id") == F.col("id"))
    cutoffs = fit_cutoffs(counted if accept is None else counted.where(accept), "stratum")
    table = [(name, rule, cut) for name, own in cutoffs.items() for rule, cut in own.items() if cut < math.inf]
    session = documents.sparkSession
    wide = session.createDataFrame(table, "of string, rule string, cutoff double").groupBy("of").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    against = F.array(*[F.when(F.expr(rule) > F.col("cutoffs")[name], F.lit(name)) for name, rule in RULES.items()])
    return measured.join(F.broadcast(wide), F.col("stratum") == F.col("of"), "left") \
        .select("doc_id", *MEASURES, "stratum", F.array_compact(against).alias("rejected_by"))
