"""Scores of texts by a word n-gram model with Katz backoff, counted over the whole corpus.

Counts are discounted by Good-Turing; what that frees in each context goes to
the words never seen there, in proportion to the next shorter context, so the
probabilities after any context sum to 1.

Neither the counts nor the texts fit anywhere at once.  The texts are written
as blocks of a few million tokens.  Each block asks for what it needs: its
distinct n-grams, sorted by hash, go to the shards of the hash range, together
with how often the block's training texts hold them.  A shard adds up the
counts of all blocks and answers each one.  Backoff weights are summed and
answered the same way, one order after the other.  A frequent word costs one
entry for each block.  There are as many shards as the number of blocks asks
for, so no task holds more than a block or a shard of a size that stays the
same however large the corpus is.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqsieve.llm.texts import find_words, slices, windows
from dqsieve.session import materialize

BLOCK_TOKENS = 1_100_000
# A block is worked through in parts of so many tokens, as each step takes many bytes for a token.
PART_TOKENS = 1 << 17
# Words are found and hashed in slices of so many bytes of text, for the same reason.
SLICE_BYTES = 1 << 19
# A shard adds up at most about as many n-grams as so many blocks hold.
BLOCKS_PER_SHARD = 2
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Counts up to this one are discounted by Good-Turing, larger ones by LARGE_DISCOUNT.
TURING = 5
LARGE_DISCOUNT = 0.1

_U = np.uint64
# Stands for a null id inside blocks.
NO_ID = -(1 << 63)
_START, _END = _U(0x5354_4152_5421_0001), _U(0x454E_4421_0000_0002)
_ASK = "shard long, level long, block long, keys binary, first binary, second binary"
ASK_TYPE = pa.schema([("shard", pa.int64()), ("level", pa.int64()), ("block", pa.int64()),
                      ("keys", pa.binary()), ("first", pa.binary()), ("second", pa.binary())])
_ANSWER = "block long, level long, shard long, first binary, second binary"


def _put(values: np.ndarray) -> bytes:
    """Bytes of the values, all first bytes before all second ones, which compresses better."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _get(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _rows(table: pa.Table | pa.RecordBatch) -> list[dict]:
    """The table's rows, with binary values as views of its memory instead of copies."""
    columns = [[v.as_buffer() if pa.types.is_binary(v.type) else v.as_py() for v in column] for column in table.columns]
    return [dict(zip(table.column_names, values, strict=True)) for values in zip(*columns, strict=True)]


class Block:
    """Tokens of some texts: each text's words between a start and an end."""

    def __init__(self, row: dict):
        self.id, self.docs = row["block"], np.frombuffer(row["docs"], np.int64)
        sizes, self.train = np.frombuffer(row["sizes"], np.int32), np.frombuffer(row["train"], bool)
        self.first = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        self.tokens = _get(row["vocabulary"], _U)[_get(row["tokens"], np.int32)]
        self.owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)

    def grams(self, level: int):
        """Hash of each n-gram and the position of its last token, for a few texts at a time."""
        cuts = np.searchsorted(self.first, np.arange(0, len(self.tokens), PART_TOKENS))
        for a, b in pairwise(np.unique(np.append(cuts, len(self.first) - 1)).tolist()):
            begin, tokens = self.first[a], self.tokens[self.first[a]:self.first[b]]
            if level == 1:
                yield tokens, np.arange(begin, begin + len(tokens))
            else:
                keys, at = windows(tokens, self.first[a:b + 1] - begin, level)
                yield keys, at + begin + level - 1

    def distinct(self, level: int) -> np.ndarray:
        """Sorted hashes of the n-grams, each once."""
        return _distinct(np.concatenate([_distinct(keys) for keys, _ in self.grams(level)]))


def _write_blocks(batches):
    number, held, size = TaskContext.get().partitionId() << 32, [], 0

    def row():
        docs, sizes, train, tokens = (np.concatenate(x) for x in zip(*held, strict=True))
        coded = pa.array(tokens).dictionary_encode()
        words = coded.dictionary.to_numpy()
        order = np.argsort(words)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        return pa.RecordBatch.from_pylist([{
            "block": number, "docs": docs.tobytes(), "sizes": sizes.astype(np.int32).tobytes(), "train": train.tobytes(),
            "vocabulary": _put(words[order]), "tokens": _put(place[coded.indices.to_numpy()])}])

    for part in slices(batches, limit=SLICE_BYTES):
        words = find_words(part.column("text"))
        sizes = words.counts + 2
        ends = np.cumsum(sizes)
        tokens, inner = np.empty(int(ends[-1]), _U), np.ones(int(ends[-1]), bool)
        inner[ends - sizes] = inner[ends - 1] = False
        tokens[ends - sizes], tokens[ends - 1], tokens[inner] = _START, _END, words.hashes(fold_case=True)
        held.append((part.column("row").to_numpy(), sizes, part.column("train").to_numpy(zero_copy_only=False), tokens))
        size += len(tokens)
        if size >= BLOCK_TOKENS:
            yield row()
            number, held, size = number + 1, [], 0
    if held:
        yield row()


def _by_shard(block: int, level: int, shards: int, keys: np.ndarray, first: np.ndarray, second: np.ndarray | None = None):
    """Rows for the shards that sorted ``keys`` belong to."""
    edges = np.array([(s << 64) // shards for s in range(1, shards)], _U)
    bounds = np.concatenate(([0], np.searchsorted(keys, edges), [len(keys)]))
    for s in np.flatnonzero(np.diff(bounds)).tolist():
        own = slice(bounds[s], bounds[s + 1])
        yield {"shard": s, "level": level, "block": block, "keys": _put(keys[own]), "first": _put(first[own]),
               "second": _put(second[own]) if second is not None else b""}


def _batches(rows, size: int = 64):
    """Record batches of a few rows each, none if there are no rows."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held)


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys


def _add_counts(table: pa.Table) -> pa.Table:
    """Total count of each n-gram for every block that asked; for one of them, that it speaks for the n-gram."""
    rows = sorted(_rows(table), key=lambda r: r["block"])
    all_keys = _distinct(np.concatenate([_get(r["keys"], _U) for r in rows]))
    total, free, out = np.zeros(len(all_keys), np.int64), np.ones(len(all_keys), bool), []
    places = [np.searchsorted(all_keys, _get(r["keys"], _U)).astype(np.int32) for r in rows]
    for row, at in zip(rows, places, strict=True):
        total[at] += _get(row["first"], np.uint32)
    for row, at in zip(rows, places, strict=True):
        mine = free[at] & (total[at] > 0)
        free[at[mine]] = False
        out.append({"block": row["block"], "level": row["level"], "shard": row["shard"],
                    "first": _put(total[at]), "second": np.packbits(mine).tobytes()})
    real = total[(all_keys != _START) & (total > 0)]
    facts = np.concatenate([np.bincount(np.minimum(real, TURING + 2), minlength=TURING + 3), [len(real), real.sum()]])
    out.append({"block": -1, "level": rows[0]["level"], "shard": rows[0]["shard"], "first": facts.astype(np.int64).tobytes(), "second": b""})
    return pa.Table.from_pylist(out)


def _add_weights(table: pa.Table) -> pa.Table:
    """For each context, what discounts freed over the share of shorter contexts that it goes to."""
    rows = _rows(table)
    all_keys = _distinct(np.concatenate([_get(r["keys"], _U) for r in rows]))
    freed, taken = np.zeros(len(all_keys)), np.zeros(len(all_keys))
    places = [np.searchsorted(all_keys, _get(r["keys"], _U)).astype(np.int32) for r in rows]
    for row, at in zip(rows, places, strict=True):
        freed[at] += _get(row["first"], np.float64)
        taken[at] += _get(row["second"], np.float64)
    weight = freed / np.maximum(1 - taken, 1e-12)
    return pa.Table.from_pylist([{"block": r["block"], "level": -r["level"], "shard": r["shard"], "first": _put(weight[at]), "second": b""}
                                 for r, at in zip(rows, places, strict=True)])


def discounts(of: np.ndarray) -> np.ndarray:
    """What each count from 0 to TURING + 1 (that and larger ones) loses; ``of[r]`` n-grams have the count ``r``.

    Where the counts of counts are too irregular for Good-Turing, a count loses one half.
    """
    r = np.arange(1, TURING + 1)
    last = (TURING + 1) * of[TURING + 1] / max(of[1], 1)
    keep = ((r + 1) * of[2:TURING + 2] / np.maximum(r * of[1:TURING + 1], 1) - last) / (1 - last if last != 1 else 1)
    usable = (keep > 0) & (keep < 1) & (of[1:TURING + 1] > 0)
    return np.concatenate([[0], np.where(usable, r * (1 - keep), 0.5), [LARGE_DISCOUNT]])


class Grams:
    """A block's n-grams of one order: sorted hashes, counts in the whole corpus, and which one ends at each token (-1: none)."""

    def __init__(self, block: Block, level: int, answers: list[dict]):
        self.keys = block.distinct(level)
        self.totals = np.concatenate([_get(r["first"], np.int64) for r in answers])
        self.own = np.concatenate([np.unpackbits(np.frombuffer(r["second"], np.uint8), count=len(r["first"]) // 8) for r in answers]) > 0
        self.place = np.full(len(block.tokens), -1, np.int32)
        for keys, at in block.grams(level):
            self.place[at] = np.searchsorted(self.keys, keys)

    def ends(self):
        """Positions of the tokens that end an n-gram, a part of the block at a time."""
        for begin in range(0, len(self.place), PART_TOKENS):
            yield np.flatnonzero(self.place[begin:begin + PART_TOKENS] >= 0) + begin

    def count(self, at: np.ndarray) -> np.ndarray:
        """How often the corpus holds the n-grams that end at these positions."""
        return self.totals[self.place[at]]

    def contexts(self, block: Block) -> np.ndarray:
        """Places in ``keys`` of the n-grams that another token follows and training texts hold."""
        follows = self.place >= 0
        follows[block.first[1:] - 1] = False
        used = np.zeros(len(self.keys), bool)
        used[self.place[follows]] = True
        return np.flatnonzero(used & (self.totals > 0))


class Model:
    """What is known of the whole corpus: for each order the discounts, and the number and sum of the counts."""

    def __init__(self, facts: dict[int, np.ndarray]):
        self.lost = {level: discounts(f) for level, f in facts.items()}
        self.kinds, self.total = int(facts[1][-2]), int(facts[1][-1])
        of = facts[1][:TURING + 3]
        freed = (self.lost[1][1:TURING + 1] * of[1:TURING + 1]).sum() + LARGE_DISCOUNT * of[TURING + 1:].sum()
        self.unknown = freed / self.total if self.total else 1.0

    def kept(self, level: int, count: np.ndarray) -> np.ndarray:
        return count - self.lost[level][np.minimum(count, TURING + 1)]

    def probabilities(self, block: Block, answers: dict[int, list[dict]], order: int):
        """Probability of each token after up to ``order - 1`` others, and the n-grams of orders 1, ``order - 1`` and ``order``."""
        chance = np.zeros(len(block.tokens))
        words = grams = Grams(block, 1, answers[1])
        for at in words.ends():
            count = words.count(at)
            chance[at] = np.where(count > 0, self.kept(1, count) / max(self.total, 1), self.unknown)
        shorter = None
        for level in range(2, order + 1):
            shorter, grams = grams, Grams(block, level, answers[level])
            if -level not in answers:
                continue
            weight = np.zeros(len(shorter.keys))
            weight[shorter.contexts(block)] = np.concatenate([_get(r["first"], np.float64) for r in answers[-level]])
            for at in grams.ends():
                at = at[shorter.count(at - 1) > 0]
                count, context = grams.count(at), shorter.count(at - 1)
                backed_off = weight[shorter.place[at - 1]] / context * chance[at]
                chance[at] = np.where(count > 0, self.kept(level, count) / context, backed_off)
        return chance, words, shorter, grams


def _answers(table: pa.Table) -> dict[int, list[dict]]:
    out: dict[int, list[dict]] = {}
    for row in sorted(_rows(table), key=lambda r: r["shard"]):
        out.setdefault(row["level"], []).append(row)
    return out


def _keep(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a written table; the shuffle files behind it go as soon as it is written."""
    conf = rows.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows, name)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def _weigher(model: Model, level: int, shards: int):
    """For one block: what its share of the n-grams adds to the backoff weight of each context that it needs."""
    def weigh(left: pa.Table, right: pa.Table) -> pa.Table:
        block = Block(_rows(left)[0])
        # Weights of this order are still unknown, so the chances are those of the order below.
        chance, _, shorter, grams = model.probabilities(block, _answers(right), level)
        example = np.zeros(len(grams.keys), np.int32)
        for at in grams.ends():
            example[grams.place[at]] = at
        at = example[grams.own]
        context = shorter.place[at - 1]
        freed = np.bincount(context, model.lost[level][np.minimum(grams.count(at), TURING + 1)], len(shorter.keys))
        taken = np.bincount(context, chance[at], len(shorter.keys))
        used = shorter.contexts(block)
        return pa.Table.from_pylist(list(_by_shard(block.id, level, shards, shorter.keys[used], freed[used], taken[used])), ASK_TYPE)

    return weigh


def score(documents: DataFrame, train, order: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``trained``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for every row.

    The tokens of a text are its words, A-Z in lower case, and one end.
    ``train`` is a condition on ``documents``: the rows where it holds are
    counted.  ``score`` is the model's log10 probability of the text, an
    unknown word being the event of any unknown word.  ``base_score`` is that
    of single tokens with one added to each count, ``n_known`` the number of
    tokens with a count, ``train_tokens`` the number counted.  Null and empty
    texts have only the end.  Repeated rows count, and are returned, as often
    as they occur.  If no row is counted, every token is unknown.
    """
    rows = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("row"), F.col(text_column).alias("text"),
                            F.coalesce(train, F.lit(False)).alias("train"))
    blocks = _keep(rows.mapInArrow(
        _write_blocks, "block long, docs binary, sizes binary, train binary, vocabulary binary, tokens binary"), "token-blocks")
    shards = -(-blocks.count() // BLOCKS_PER_SHARD) or 1

    def ask(batches):
        for batch in batches:
            for row in _rows(batch):
                block = Block(row)
                for level in range(1, order + 1):
                    keys = block.distinct(level)
                    count = np.zeros(len(keys), np.uint32)
                    for grams, at in block.grams(level):
                        counted, times = np.unique(grams[block.train[block.owner[at]]], return_counts=True)
                        count[np.searchsorted(keys, counted)] += times.astype(np.uint32)
                    yield from _batches(_by_shard(block.id, level, shards, keys, count))

    counts = _keep(blocks.mapInArrow(ask, _ASK).groupBy("shard", "level").applyInArrow(_add_counts, _ANSWER), "ngram-counts")
    facts = {level: np.zeros(TURING + 5, np.int64) for level in range(1, order + 1)}
    for row in counts.where("block = -1").select("level", "first").toLocalIterator():  # one short row for each shard
        facts[row.level] += np.frombuffer(row["first"], np.int64)
    model, answers = Model(facts), counts.where("block >= 0")

    for level in range(2, order + 1):
        asked = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_weigher(model, level, shards), _ASK)
        answers = answers.unionByName(_keep(asked.groupBy("shard", "level").applyInArrow(_add_weights, _ANSWER), "backoff-weights"))

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        block = Block(_rows(left)[0])
        chance, words, *_ = model.probabilities(block, _answers(right), order)
        count = words.totals[words.place]
        chance[block.first[:-1]] = 1  # the start is given
        real = np.ones(len(chance), bool)
        real[block.first[:-1]] = False
        n, owner = len(block.docs), block.owner
        base = np.log10((count + 1) / (model.total + model.kinds + 1))
        return pa.table({
            "row": block.docs, "trained": block.train, "n_tokens": np.diff(block.first) - 1,
            "n_known": np.bincount(owner[real & (count > 0)], minlength=n), "train_tokens": np.full(n, model.total),
            "base_score": np.bincount(owner[real], base[real], n), "score": np.bincount(owner, np.log10(chance), n)})

    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        finish, "row long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumn("row", F.nullif("row", F.lit(NO_ID))).withColumnRenamed("row", "doc_id")
