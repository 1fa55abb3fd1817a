"""Toxicity of documents by a bidirectional gated recurrent network, trained in numpy.

A text is read in overlapping windows of words.  A word enters as the sum of a
vector of its own, if the training texts had it often enough, and the mean of
the vectors of its character trigrams, so that unknown spellings still say
something.  Two gated recurrent layers read a window forwards and backwards;
attention pools their states into one score.  A document's score is that of
its worst window, calibrated on labelled texts that were kept aside.

Labels mark documents, not windows.  Training therefore takes from a toxic
document the window that looks worst so far, and from a clean one the windows
that look worst and some others, and chooses anew after each round.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqsieve.llm.texts import NOT_ALNUM, Words, distinct, find_words, join_words, mix, slices

WINDOW, STRIDE = 48, 36
SIZE, HIDDEN = 8, 8
CHAR_BUCKETS = 1 << 14
MIN_DOCUMENTS = 3
# Bounds of the labelled sample: documents of each class, and characters of each.
SAMPLE_PER_CLASS = 2000
SAMPLE_CHARS = 20_000
ROUNDS, STEPS, BATCH, RATE = 4, 60, 256, 0.02
BLOCK = 2048


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Windows:
    """Words of all windows of a slice of texts: ``words[w, t]`` indexes the distinct words, ``length[w]`` are real."""

    words: np.ndarray
    length: np.ndarray
    owner: np.ndarray


def cut_windows(words: Words, place: np.ndarray) -> Windows:
    counts = words.counts
    n = np.where(counts > 0, np.maximum(0, -(-(counts - WINDOW) // STRIDE)) + 1, 0)
    owner = np.repeat(np.arange(len(counts)), n)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    length = np.minimum(counts[owner], WINDOW)
    start = words.first[owner] + np.minimum(nth * STRIDE, counts[owner] - length)
    at = start[:, None] + np.minimum(np.arange(WINDOW), length[:, None] - 1)
    return Windows(place[at] if len(at) else np.zeros((0, WINDOW), np.int64), length, owner)


@dataclass
class ToxicityModel:
    vocabulary: np.ndarray                # sorted hashes of the known words
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    scale: float = 1.0
    shift: float = 0.0

    def word_inputs(self, words: Words, one: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For distinct words: row in the vocabulary (last: unknown), trigram buckets, and where each word's trigrams end."""
        row = np.minimum(np.searchsorted(self.vocabulary, hashes[one]), len(self.vocabulary) - 1)
        row = np.where(self.vocabulary[row] == hashes[one], row, len(self.vocabulary))
        text = np.frombuffer(join_words(words, one).lower(), np.uint8).astype(np.uint32)
        grams = text[:-2] << np.uint32(16) | text[1:-1] << np.uint32(8) | text[2:]
        ends = np.cumsum(words.ends[one] - words.starts[one] + 1)
        buckets = (grams * np.uint32(2654435761)) >> np.uint32(18)
        return row, buckets.astype(np.int64), np.minimum(ends, len(buckets))

    def vectors(self, inputs) -> np.ndarray:
        row, buckets, ends = inputs
        sums = np.zeros((len(buckets) + 1, SIZE), np.float32)
        np.cumsum(self.weights["chars"][buckets], 0, out=sums[1:])
        starts = np.concatenate(([0], ends[:-1]))
        mean = (sums[ends] - sums[starts]) / np.maximum(ends - starts, 1)[:, None]
        return self.weights["words"][row] + mean.astype(np.float32)

    def forward(self, projected: np.ndarray, ids: np.ndarray, length: np.ndarray, trace: list | None = None):
        """Logit of each window; ``trace`` collects what training needs."""
        u, h = self.weights["recurrent"], HIDDEN
        state = np.zeros((2, len(ids), h), np.float32)
        states = np.empty((WINDOW, 2, len(ids), h), np.float32)
        for t in range(WINDOW):
            back = WINDOW - 1 - t
            x = np.stack([projected[0][ids[:, t]], projected[1][ids[:, back]]])
            own = state @ u
            gates = sigmoid(x[..., :2 * h] + own[..., :2 * h])
            z, r = gates[..., :h], gates[..., h:]
            new = np.tanh(x[..., 2 * h:] + r * own[..., 2 * h:])
            real = np.stack([t < length, back < length])[..., None]
            before, state = state, np.where(real, new + z * (state - new), state)
            states[t] = state
            if trace is not None:
                trace.append((before, z, r, new, own[..., 2 * h:], real))
        both = np.concatenate([states[:, 0], states[::-1, 1]], -1)  # word, window, unit
        focus = both @ self.weights["attention"]
        focus = np.where(np.arange(WINDOW)[:, None] < length, focus, -1e9)
        focus = np.exp(focus - focus.max(0))
        focus /= focus.sum(0)
        pooled = np.einsum("tb,tbh->bh", focus, both)
        return pooled @ self.weights["out"] + self.weights["bias"][0], both, focus, pooled

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.weights["input"] + self.weights["gate_bias"][:, None]

    def window_logits(self, vectors: np.ndarray, windows: Windows) -> np.ndarray:
        projected = self.project(vectors)
        parts = [self.forward(projected, windows.words[i:i + BLOCK], windows.length[i:i + BLOCK])[0]
                 for i in range(0, len(windows.words), BLOCK)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def score(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1 for each text; a text without words has 0."""
        out = np.full(len(texts), -np.inf)
        words = find_words(texts, NOT_ALNUM)
        if len(words.starts):
            hashes = words.hashes(fold_case=True)
            one, place = distinct(words, hashes)
            windows = cut_windows(words, place)
            np.maximum.at(out, windows.owner, self.window_logits(self.vectors(self.word_inputs(words, one, hashes)), windows))
        return np.where(np.isfinite(out), sigmoid(self.scale * np.where(np.isfinite(out), out, 0) + self.shift), 0.0)


def _sum_rows(at: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum the rows that go to the same place among ``n``."""
    order = np.argsort(at, kind="stable")
    places, first = np.unique(at[order], return_index=True)
    out = np.zeros((n, rows.shape[1]), np.float32)
    out[places] = np.add.reduceat(rows[order], first, 0)
    return out


def pick(inputs, used: np.ndarray):
    """``word_inputs`` of some of the distinct words."""
    row, buckets, ends = inputs
    starts = np.concatenate(([0], ends[:-1]))[used]
    sizes = ends[used] - starts
    stop = np.cumsum(sizes)
    at = np.repeat(starts - stop + sizes, sizes) + np.arange(int(stop[-1]))
    return row[used], buckets[at], stop


def gradients(model: ToxicityModel, vectors: np.ndarray, ids: np.ndarray, length: np.ndarray, label: np.ndarray):
    """Gradient of the mean log loss for each weight, and for each word vector (rows of ``vectors``, which ``ids`` index)."""
    w, h = model.weights, HIDDEN
    trace: list = []
    logit, both, focus, pooled = model.forward(model.project(vectors), ids, length, trace)
    d = ((sigmoid(logit) - label) / len(label)).astype(np.float32)
    grad = {"bias": np.array([d.sum()]), "out": pooled.T @ d}
    d_pooled = d[:, None] * w["out"]
    d_focus = np.einsum("bh,tbh->tb", d_pooled, both)
    d_focus = focus * (d_focus - (focus * d_focus).sum(0))
    grad["attention"] = np.einsum("tb,tbh->h", d_focus, both)
    d_both = focus[..., None] * d_pooled + d_focus[..., None] * w["attention"]
    d_states = np.stack([d_both[..., :h], d_both[::-1, :, h:]], 1)
    grad["recurrent"] = np.zeros_like(w["recurrent"])
    d_x = np.empty((2, WINDOW, len(ids), 3 * h), np.float32)
    d_state = np.zeros_like(d_states[0])
    for t in range(WINDOW - 1, -1, -1):
        before, z, r, new, own, real = trace[t]
        d_state += d_states[t]
        d_new = np.where(real, d_state, 0)
        d_z = d_new * (before - new) * z * (1 - z)
        d_in = d_new * (1 - z) * (1 - new * new)
        d_r = d_in * own * r * (1 - r)
        d_own = np.concatenate([d_z, d_r, d_in * r], -1)
        grad["recurrent"] += before.swapaxes(1, 2) @ d_own
        d_state = np.where(real, d_new * z, d_state) + d_own @ w["recurrent"].swapaxes(1, 2)
        step = np.concatenate([d_z, d_r, d_in], -1)
        d_x[0, t], d_x[1, WINDOW - 1 - t] = step
    d_projected = np.stack([_sum_rows(ids.T.ravel(), x.reshape(-1, 3 * h), len(vectors)) for x in d_x])
    grad["gate_bias"] = d_projected.sum(1)
    grad["input"] = vectors.T @ d_projected
    return grad, (d_projected @ w["input"].swapaxes(1, 2)).sum(0)


def _start_weights(rng, n_words: int) -> dict[str, np.ndarray]:
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    return {"words": draw(n_words + 1, SIZE) * 0.1, "chars": draw(CHAR_BUCKETS, SIZE) * 0.1, "input": draw(2, SIZE, 3 * HIDDEN),
            "recurrent": draw(2, HIDDEN, 3 * HIDDEN), "gate_bias": np.zeros((2, 3 * HIDDEN), np.float32),
            "attention": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}


def _calibrate(model: ToxicityModel, logit: np.ndarray, label: np.ndarray) -> None:
    """Fit a logistic curve from logits to labels, with labels drawn in a little from 0 and 1."""
    positive = label.sum()
    target = np.where(label > 0, (positive + 1) / (positive + 2), 1 / (len(label) - positive + 2))
    x, beta, start = np.stack([logit, np.ones(len(logit))], 1), np.array([1.0, 0.0]), np.array([1.0, 0.0])
    loss = lambda b: np.sum(np.logaddexp(0, x @ b) - target * (x @ b)) + 0.5 * np.sum((b - start) ** 2)
    for _ in range(50):
        p = sigmoid(x @ beta)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (p - target) + beta - start)
        while np.abs(step).max() > 1e-6 and loss(beta - step) > loss(beta):
            step = step / 2
        beta = beta - step
    model.scale, model.shift = max(float(beta[0]), 1e-3), float(beta[1])


def fit(texts: pa.Array, labels: np.ndarray, aside: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Train on labelled texts (1: toxic); texts marked ``aside`` only calibrate.

    Without texts of both classes the model gives every text with words the share of toxic labels.
    """
    rng = np.random.default_rng(seed)
    words = find_words(texts, NOT_ALNUM)
    train = ~aside
    if len(set(labels[train].tolist())) < 2:
        model = ToxicityModel(np.zeros(1, np.uint64), _start_weights(rng, 1), scale=0.0)
        share = (labels.sum() + 0.1) / (len(labels) + 1)
        model.shift = float(np.log(share / (1 - share)))
        return model
    hashes = words.hashes(fold_case=True)
    one, place = distinct(words, hashes)
    owner = words.owner()
    held = np.unique(np.stack([place, owner])[:, train[owner]], axis=1)  # each word once for each training text
    toxic = np.bincount(held[0], labels[held[1]], len(one))
    documents = np.bincount(held[0], minlength=len(one))
    known = np.flatnonzero(documents >= MIN_DOCUMENTS)
    known = known[np.argsort(hashes[one[known]])]
    model = ToxicityModel(hashes[one[known]] if len(known) else np.zeros(1, np.uint64))
    w = model.weights = _start_weights(rng, len(model.vocabulary))
    n1, n = labels[train].sum(), train.sum()
    clean = documents - toxic
    odds = np.log((toxic + 0.5) / (n1 + 1)) - np.log((clean + 0.5) / (n - n1 + 1))
    odds *= documents / (documents + 10)
    w["words"][:len(known), 0] = odds[known] / 2  # a start: how much more often toxic texts have the word

    windows = cut_windows(words, place)
    inputs = model.word_inputs(words, one, hashes)
    looks = odds[windows.words].max(1) if len(windows.words) else np.zeros(0)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    usable = train[windows.owner]
    step = 0
    for turn in range(ROUNDS):
        if turn:
            looks = model.window_logits(model.vectors(inputs), windows)
        order = np.lexsort((-looks, windows.owner))
        order = order[usable[order]]
        worst = order[np.concatenate(([True], np.diff(windows.owner[order]) != 0))]
        mine = labels[windows.owner[worst]] > 0
        pools = worst[mine], worst[~mine], np.flatnonzero(usable & (labels[windows.owner] == 0))
        for _ in range(STEPS):
            step += 1
            batch = np.concatenate([rng.choice(p, k) for p, k in zip(pools, (BATCH // 2, BATCH // 4, BATCH // 4), strict=True)])
            used, ids = np.unique(windows.words[batch], return_inverse=True)
            own = pick(inputs, used)
            grad, d_vectors = gradients(model, model.vectors(own), ids.reshape(-1, WINDOW), windows.length[batch],
                                        (np.arange(len(batch)) < BATCH // 2).astype(np.float32))
            sizes = np.diff(own[2], prepend=0)
            grad["words"] = _sum_rows(own[0], d_vectors, len(w["words"]))
            grad["chars"] = _sum_rows(own[1], np.repeat(d_vectors / np.maximum(sizes, 1)[:, None], sizes, 0), CHAR_BUCKETS)
            grad["words"][-1] = 0  # an unknown word has no vector of its own
            for k, g in grad.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w[k] -= (RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    looks = np.full(len(labels), -np.inf)
    np.maximum.at(looks, windows.owner, model.window_logits(model.vectors(inputs), windows))
    judge = np.isfinite(looks) & (aside if len(set(labels[aside & np.isfinite(looks)].tolist())) > 1 else True)
    _calibrate(model, looks[judge], labels[judge])
    return model


def fit_sample(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on ``documents`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``: 0 or 1) covers.

    About ``SAMPLE_PER_CLASS`` whole texts of each class are used, chosen by a
    hash of the id, among texts of at most ``SAMPLE_CHARS`` characters.
    Rows with a null label are ignored; an id labelled both ways is toxic.
    """
    marks = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()) \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r.toxic: r.n for r in marks.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    draw = F.pmod(F.xxhash64(F.lit("toxicity sample"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, SAMPLE_PER_CLASS / max(sizes.get(1, 0), SAMPLE_PER_CLASS)) \
        .otherwise(SAMPLE_PER_CLASS / max(sizes.get(0, 0), SAMPLE_PER_CLASS))
    chosen = marks.where(draw < share).select(F.col("doc_id").alias("id"), "toxic")
    rows = documents.where(F.char_length("text") <= SAMPLE_CHARS) \
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("id")) \
        .select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    ids = rows["doc_id"].to_numpy()
    return fit(rows["text"].combine_chunks() if len(ids) else pa.array([], pa.string()),
               rows["toxic"].to_numpy().astype(np.float64), mix(ids.astype(np.uint64)) % np.uint64(5) == 0)


def scorer(spark: SparkSession, model: ToxicityModel):
    """A column function from texts to scores; a null text has score 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxic(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(p.column("text")) for p in slices([pa.record_batch([texts], ["text"])])]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return toxic


def score(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns ``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) for every row of ``documents``.

    Every overlapping window of every text is scored; null texts, and texts
    without a letter or digit, have score 0.  Repeated rows are returned as
    often as they occur.
    """
    return documents.select(F.col(id_column).cast("long").alias("doc_id"),
                            scorer(documents.sparkSession, model)(F.col(text_column)).alias("score"))
