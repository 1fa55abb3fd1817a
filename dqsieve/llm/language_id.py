"""Language identification by interpolated Kneser-Ney character models.

Each language has a character n-gram model of its words, smoothed by
interpolated Kneser-Ney.  A text gets the language whose model needs the
fewest nats per character.  Each language is fitted in a task of its own and
keeps its n-grams in sorted arrays of hashes, one for each order: a few
megabytes for each language.  A text is scored through its distinct words.

A text is rejected if even its best language needs more nats per character
than that of nearly all labelled texts that were not counted.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqsieve.llm.texts import distinct, find_words, join_words, mix, slices

UNKNOWN = "und"
ORDER = 5
# Bounds of the labelled sample that the models are fitted on.
SAMPLE_PER_LANGUAGE, COUNTED_PER_LANGUAGE = 1000, 800
# Of a language with few texts, this share is counted; the others are needed to find the limit of rejection.
COUNTED_SHARE = 0.4
SAMPLE_CHARS = 50_000
# Share of labelled texts that rejection may lose.
FALSE_REJECTION = 0.001
# The limit of rejection is found among this many steps a nat.
STEPS = 1000
# A text's nats are averaged together with this many characters at the language's mean, which steadies short texts.
PRIOR_CHARS = 30

_U = np.uint64
_SPACE = 0x20


def _is_letter(codes: np.ndarray) -> np.ndarray:
    seen = np.flatnonzero(np.bincount(codes))
    table = np.zeros(int(codes.max(initial=0)) + 1, bool)
    table[[c for c in seen.tolist() if chr(c).isalpha()]] = True
    return table[codes]


class Characters:
    """The characters of distinct words, each word between spaces, with a key for the n-gram that ends at each of them."""

    def __init__(self, joined: bytes, order: int):
        text = joined.decode("utf-8", "replace").lower()
        self.codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        space = self.codes == _SPACE
        at = np.arange(len(self.codes))
        start = np.maximum.accumulate(np.where(space, at, 0))
        before = np.concatenate(([0], start[:-1])) if len(at) else at
        self.depth = at - before  # characters since the word's leading space; a closing space counts as the word's last
        self.word = np.cumsum(space) - 1 - space
        self.keys = [np.zeros(len(at), _U)]
        total = np.zeros(len(at), _U)
        for n in range(1, order + 1):
            total[n - 1:] += (self.codes[:max(0, len(at) - n + 1)].astype(_U) + _U(1)) * _U(pow(0xD1342543DE82EF95, n, 1 << 64))
            self.keys.append(mix(total + _U(n)))
        self.order = np.minimum(self.depth + 1, order)
        self.order[:1] = 0  # the first space closes no word

        self._link(order)

    def _link(self, order: int) -> None:
        """Find the distinct n-grams, and for each the places of its last characters and of its first ones among the shorter."""
        self.distinct, self.suffix, self.context, begin = [], [None], [None], 0
        self.place = np.zeros(len(self.codes), np.int64)  # of the longest n-gram at a character, among all lengths from 0
        for n, keys in enumerate(self.keys):
            coded = pa.array(keys).dictionary_encode()
            found, own = coded.dictionary.to_numpy(), coded.indices.to_numpy()
            example = np.empty(len(found), np.int64)
            example[own] = np.arange(len(own))
            if n:
                self.suffix.append(shorter[example])
                self.context.append(shorter[example - 1])
            here = self.order == n
            self.place[here] = begin + own[here]
            begin, shorter = begin + len(found), own
            self.distinct.append(found)


def _lookup(table: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    """The values of the wanted keys in a sorted table."""
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1) if len(table) else np.zeros(len(wanted), np.int64)
    return np.where(table[at] == wanted, values[at], default) if len(table) else np.full(len(wanted), default)


@dataclass
class LanguageModel:
    """One language: by order from 1, sorted keys with log probabilities, and contexts with the log weight of the shorter one."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    floor: float  # log probability of a character never seen

    def word_scores(self, chars: Characters, n_words: int) -> np.ndarray:
        """Log probability of each word."""
        scores = [np.full(len(chars.distinct[0]), self.floor)]
        for n, (grams, contexts) in enumerate(zip(self.grams, self.contexts, strict=True), 1):
            own = _lookup(*grams, chars.distinct[n], np.nan)
            backoff = _lookup(*contexts, chars.distinct[n - 1], 0.0)[chars.context[n]] + scores[-1][chars.suffix[n]]
            scores.append(np.where(np.isnan(own), backoff, own))
        used = chars.order > 0
        return np.bincount(chars.word[used], np.concatenate(scores)[chars.place[used]], n_words)


@dataclass
class LanguageModels:
    languages: list[str]
    models: list[LanguageModel]
    mean: np.ndarray | None = None                  # usual nats per character, per language
    limit: float = np.inf                           # most nats per character above the mean that are accepted
    sharpness: float = 10.0

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nats per character per language, number of characters, and whether there is a letter, for each text."""
        words, n = find_words(texts), len(texts)
        if not len(words.starts):
            return np.zeros((n, len(self.languages))), np.zeros(n), np.zeros(n, bool)
        one, place = distinct(words, words.hashes())
        chars = Characters(join_words(words, one), ORDER)
        scores = np.stack([m.word_scores(chars, len(one)) for m in self.models], 1)
        size = np.bincount(chars.word[chars.order > 0], minlength=len(one))
        letters = np.bincount(chars.word[_is_letter(chars.codes)], minlength=len(one)) > 0
        owner = words.owner()
        total = np.bincount(owner, size[place], n)
        nats = np.stack([np.bincount(owner, scores[place, k], n) for k in range(scores.shape[1])], 1)
        return -nats / np.maximum(total, 1)[:, None], total, np.bincount(owner, letters[place], n) > 0

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: the language's index (-1: none), a score from 0 to 1, and whether it is accepted."""
        best, score, excess = self.compare(texts)
        return best, score, excess <= self.limit

    def compare(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: the language's index (-1: none), a score from 0 to 1, and the nats per character above the mean (NaN: no letter)."""
        nats, size, letters = self.entropies(texts)
        best = np.argmin(nats, 1)
        odds = np.exp(-self.sharpness * (nats - nats.min(1, keepdims=True)))
        excess = (nats[np.arange(len(best)), best] - self.mean[best]) * size / (size + PRIOR_CHARS)
        return np.where(letters, best, -1), np.where(letters, 1 / odds.sum(1), 0.0), np.where(letters, excess, np.nan)


def fit(texts: pa.Array) -> LanguageModel:
    """The model of one language, from the n-grams of its texts."""
    words = find_words(texts)
    one, place = distinct(words, words.hashes())
    chars = Characters(join_words(words, one), ORDER)
    use = np.bincount(place, minlength=len(one))

    found, longer = {}, None
    for n in range(ORDER, 0, -1):  # counts, from the longest n-grams: shorter ones count what precedes them
        at = np.flatnonzero(chars.order >= n)
        keys, first, own = np.unique(chars.keys[n][at], return_index=True, return_inverse=True)
        count, example = np.bincount(own, use[chars.word[at]], len(keys)), at[first]
        if longer is not None:
            kinds = np.bincount(np.searchsorted(keys, chars.keys[n][longer]), minlength=len(keys))
            count = np.where(chars.depth[example] >= n, kinds, count)
        found[n], longer = (keys, example, count), example

    characters = max(len(found[1][0]), 1)
    grams, contexts, lower, lower_keys = [], [], None, None
    for n in range(1, ORDER + 1):
        keys, example, count = found[n]
        heads, head = np.unique(chars.keys[n - 1][example - 1], return_inverse=True)
        once, twice = int((count == 1).sum()), int((count == 2).sum())
        discount = min(max(once / (once + 2 * twice), 0.1), 0.95) if once else 0.5
        total, kinds = np.bincount(head, count, len(heads)), np.bincount(head, minlength=len(heads))
        shorter = 1 / (characters + 1) if n == 1 else lower[np.searchsorted(lower_keys, chars.keys[n - 1][example])]
        spread = discount * kinds / total
        lower, lower_keys = (count - discount) / total[head] + spread[head] * shorter, keys
        grams.append((keys, np.log(lower)))
        contexts.append((heads, np.log(spread)))
    return LanguageModel(grams, contexts, -np.log(characters + 1))


def calibrate(models: LanguageModels, nats: np.ndarray, label: np.ndarray, aside: np.ndarray) -> None:
    """Set each language's mean from all texts, and the scores' sharpness from those marked ``aside``.

    ``nats`` has a row for each text and a column for each language.
    """
    own = nats[np.arange(len(label)), label]
    models.mean = np.array([np.median(own[label == k]) if (label == k).any() else 0.0 for k in range(len(models.languages))])
    held = np.flatnonzero(aside)
    if len(held):
        gap = nats[held] - nats[held].min(1, keepdims=True)
        loss = lambda s: np.mean(s * gap[np.arange(len(held)), label[held]] + np.log(np.exp(-s * gap).sum(1)))
        models.sharpness = min((1.0, 2.0, 5.0, 10.0, 20.0, 50.0), key=loss)


def rejection_limit(held: DataFrame, models: LanguageModels) -> float:
    """The limit that loses at most ``FALSE_REJECTION`` of texts like those in ``held``; infinite if these are too few to tell."""
    shared = held.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("double")
    def excess(texts: pa.Array) -> pa.Array:
        parts = [shared.value.compare(p.column("text"))[2] for p in slices([pa.record_batch([texts], ["text"])])]
        return pa.array(np.concatenate([np.zeros(0), *parts]), from_pandas=True)

    counts = held.select(excess.asNondeterministic()("text").alias("excess")).groupBy(F.ceil(F.col("excess") * STEPS)) \
        .agg(F.max("excess").alias("excess"), F.count("excess").alias("n")).collect()
    shared.destroy()
    steps = sorted((r.excess, r.n) for r in counts if r.n)
    upto = np.cumsum([n for _, n in steps])
    rank = int(np.ceil((upto[-1] + 1) * (1 - FALSE_REJECTION))) if steps else 1
    return float(steps[np.searchsorted(upto, rank)][0]) if steps and rank <= upto[-1] else np.inf


def fit_sample(labelled: DataFrame) -> LanguageModels:
    """Models for every value of ``lang`` in ``labelled`` (``doc_id``, ``text``, ``lang``).

    They are fitted on a sample: about ``SAMPLE_PER_LANGUAGE`` whole texts of
    each language, chosen by a hash of the id, among texts of at most
    ``SAMPLE_CHARS`` characters.  ``COUNTED_PER_LANGUAGE`` of them are counted,
    but at most ``COUNTED_SHARE`` of a language's texts; the others calibrate the
    scores.  All labelled texts that are not counted set the limit of rejection;
    fewer than about ``1 / FALSE_REJECTION`` cannot prove one.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.char_length("text") <= SAMPLE_CHARS))
    sizes = {r.lang: r.n for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModels([], [], np.zeros(0))
    def below(wanted: int, most: float):
        share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(most, wanted / n))])
        return F.pmod(F.xxhash64(F.lit("language sample"), "doc_id"), F.lit(1_000_000)) / 1_000_000 < share[F.col("lang")]

    chosen = below(COUNTED_PER_LANGUAGE, COUNTED_SHARE)
    rows = usable.where(below(SAMPLE_PER_LANGUAGE, 1.0)).select("text", "lang", (~chosen).alias("aside"))

    def fit_one(sample: pa.Table) -> pa.Table:
        counted = sample.filter(pc.invert(sample["aside"]))
        texts = (counted if len(counted) else sample)["text"].combine_chunks()
        return pa.table({"lang": sample["lang"][:1], "all": [not len(counted)], "model": [pickle.dumps(fit(texts))]})

    fitted = sorted(rows.groupBy("lang").applyInArrow(fit_one, "lang string, all boolean, model binary").collect())
    models = LanguageModels([r.lang for r in fitted], [pickle.loads(r.model) for r in fitted], np.zeros(len(fitted)))
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("array<double>")
    def nats(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices([pa.record_batch([texts], ["text"])]):
            found, _, letters = shared.value.entropies(part.column("text"))
            out += [x if there else None for x, there in zip(found.tolist(), letters.tolist(), strict=True)]
        return pa.array(out, pa.list_(pa.float64()))

    measured = rows.select("lang", "aside", nats("text").alias("nats")).collect()
    shared.destroy()
    measured = [r for r in measured if r.nats is not None]
    if measured:
        whole = {r.lang for r in fitted if r["all"]}
        calibrate(models, np.array([r.nats for r in measured]), np.searchsorted(models.languages, [r.lang for r in measured]),
                  np.array([r.aside and r.lang not in whole for r in measured]))
    counted = (F.char_length("text") <= SAMPLE_CHARS) & chosen
    # Languages that had no text but those aside are left out: theirs were counted.
    held = labelled.where(F.col("lang").isin([r.lang for r in fitted if not r["all"]]) & ~F.coalesce(counted, F.lit(False)))
    models.limit = rejection_limit(held, models)
    return models


def identifier(spark: SparkSession, models: LanguageModels):
    """A column function from texts to ``language``, ``score`` and ``accepted``.

    It is marked as not deterministic, though it is: otherwise Spark runs it
    once for a filter on ``accepted`` and again for the columns kept.
    """
    names = pa.array([*models.languages, UNKNOWN])
    shared = spark.sparkContext.broadcast(models)

    @F.arrow_udf("language string, score double, accepted boolean")
    def language(texts: pa.Array) -> pa.Array:
        found = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, bool))]
        for part in slices([pa.record_batch([texts], ["text"])]):
            if shared.value.languages:
                found.append(shared.value.classify(part.column("text")))
            else:
                found.append((np.full(part.num_rows, -1), np.zeros(part.num_rows), np.zeros(part.num_rows, bool)))
        best, score, accepted = (np.concatenate(x) for x in zip(*found, strict=True))
        chosen = pc.take(names, pa.array(np.where(best < 0, len(names) - 1, best)))
        return pa.StructArray.from_arrays([chosen, pa.array(score), pa.array(accepted)], ["language", "score", "accepted"])

    return language.asNondeterministic()


def identify(documents: DataFrame, models: LanguageModels, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``language``, ``score`` and ``accepted`` for every row of ``documents``.

    A text without a letter (null and empty ones too) is ``und`` with score 0
    and not accepted; so is every text if there are no models.  The score is
    the chosen language's share among all, from 0 to 1.  Equal rates go to the
    language first in the alphabet.  Repeated rows are returned as often as
    they occur.
    """
    found = identifier(documents.sparkSession, models)(F.col(text_column))
    return documents.select(F.col(id_column).cast("long").alias("doc_id"), found.alias("found")).select("doc_id", "found.*")
