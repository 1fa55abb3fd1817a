"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn.  Turns can be kept, given another role or
deleted, and empty turns can be inserted.

A weighted grammar describes the repairs of a stretch of turns.  Its symbols
say what kind of turn comes last before the stretch and what comes last after
it; a symbol is one edit, or two symbols side by side that agree on what lies
between them.  For every symbol a stretch keeps its cheapest repair, with any
insertions already made.  Since every symbol can be split at any place,
stretches are joined side by side, and grow twice as long with each step.

Spark sorts all turns by conversation and number and cuts them into blocks, so
that a very long conversation is parsed by many tasks.  Only the blocks'
cheapest repairs, without texts, meet in one place for each conversation.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqsieve.session import materialize

# What may follow what; "-" stands for the start.  Repaired conversations end in "-" or "a".
LEGAL = ("su", "ua", "au")
FOLLOWS = ("-s", "-u", *LEGAL)
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
NEW_ROLES = {"u": "user", "a": "assistant"}
WHITE_SPACE = " \t\n\x0b\x0c\r"

BLOCK_TURNS, BLOCK_CHARS = 256, 1 << 20

Cells = dict[str, tuple[int, str]]


def cheapest(*tables: Cells) -> Cells:
    best: Cells = {}
    for table in tables:
        for symbol, repair in table.items():
            if symbol not in best or repair < best[symbol]:
                best[symbol] = repair
    return best


def side_by_side(left: Cells, right: Cells) -> Cells:
    """Cheapest repairs of two neighbouring stretches together; among equal costs the edits' first in the alphabet."""
    best: Cells = {}
    for one, (cost, edits) in left.items():
        for other, (more, then) in right.items():
            if one[1] == other[0]:
                symbol, repair = one[0] + other[1], (cost + more, edits + then)
                if symbol not in best or repair < best[symbol]:
                    best[symbol] = repair
    return best


def _insertions() -> Cells:
    """Repairs of an empty stretch: any number of inserted turns."""
    one = {step: (INSERT_COST, "I") for step in FOLLOWS if step[1] in NEW_ROLES}
    closed: Cells = {state * 2: (0, "") for state in "-sua"}
    while (longer := cheapest(closed, side_by_side(closed, one))) != closed:
        closed = longer
    return closed


INSERTIONS = _insertions()


@lru_cache(maxsize=64)
def turn_cells(kind: str) -> Cells:
    """Cheapest repairs of one turn.

    ``kind`` is "x" if the turn must be deleted, else the role's initial, or
    "?" for an unknown role; a capital, or "!", stands for a truncated text.
    """
    options = [{state * 2: (DELETE_COST, "D") for state in "-sua"}]
    if kind != "x":
        more = TRUNCATED_COST if kind.isupper() or kind == "!" else 0
        options.append({step: (REROLE_COST + more, "R") for step in FOLLOWS if step[1] in NEW_ROLES})
        options.append({step: (more, "K") for step in FOLLOWS if step[1] == kind.lower()})
    return side_by_side(INSERTIONS, cheapest(*options))


def join_all(stretches: list[Cells]) -> Cells:
    """Cheapest repairs of neighbouring stretches, joined in pairs until one is left."""
    while len(stretches) > 1:
        odd = stretches[-1:] if len(stretches) % 2 else []
        stretches = [side_by_side(a, b) for a, b in zip(stretches[::2], stretches[1::2], strict=False)] + odd
    return stretches[0]


@lru_cache(maxsize=20_000)
def parse(kinds: str) -> Cells:
    return join_all([turn_cells(kind) for kind in kinds])


def whole_repair(stretches: list[Cells]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation that consists of these stretches."""
    found = side_by_side(join_all(stretches), INSERTIONS)
    return min(found[symbol] for symbol in ("--", "-a") if symbol in found)


class Block:
    """Neighbouring turns of one conversation."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.kinds, self.kept, self.chars = [], [], 0
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = self.low = self.high = None

    def add(self, turn, role: str, text: str, again: bool) -> None:
        initial, core = role[:1], text.strip(WHITE_SPACE)
        if self.kinds:
            self.illegal += self.last + initial not in LEGAL
        else:
            self.first = initial
        self.last = initial
        if turn is not None:
            self.low = turn if self.low is None else self.low
            self.turns += turn != self.high
            self.high = turn
        truncated = bool(core) and core[-1] not in ".!?"
        if not core or again:
            self.blank += not core
            self.duplicate += bool(core)
            self.kinds.append("x")
            return
        self.truncated += truncated
        known = initial if initial in ("s", "u", "a") else "?"
        self.kinds.append((known.upper() if known != "?" else "!") if truncated else known)
        self.kept.append({"role": role, "text": text})
        self.chars += len(text)

    def row(self, number: int) -> tuple:
        cells = [{"symbol": s, "cost": c, "edits": e} for s, (c, e) in parse("".join(self.kinds)).items()]
        return (self.conversation, TaskContext.get().partitionId(), number, "".join(self.kinds), self.kept, cells, self.blank,
                self.duplicate, self.truncated, self.illegal, self.first, self.last, self.low, self.high, self.turns)


BLOCK_COLUMNS = """part int, block int, kinds string, kept array<struct<role:string,text:string>>,
    cells array<struct<symbol:string,cost:long,edits:string>>, blank long, duplicate long, truncated long, illegal long,
    first string, last string, low long, high long, turns long"""


def _schema(conversation: T.DataType, columns: str) -> T.StructType:
    return T.StructType([T.StructField("conv_id", conversation), *T.StructType.fromDDL(columns).fields])


def _as_batches(rows, schema: T.StructType, size: int = 512):
    """Arrow batches of tuples."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow, held = to_arrow_schema(schema), []

    def batch():
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), arrow, strict=True)], schema=arrow)

    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch()
            held = []
    if held:
        yield batch()


def blocks_of(conversations: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """Blocks of neighbouring turns, with the cheapest repairs of each, as a written table."""
    rows = conversations.select(
        F.col(id_column).alias("conv_id"), F.col(turn_column).cast("long").alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    # Equal rows are counted before they are sorted, so that no task gets all copies of one turn.
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("times"))
    said = [F.xxhash64("role", "text").alias("h1"), F.xxhash64(F.lit(1), "text", "role").alias("h2")]
    order = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    first = rows.groupBy("conv_id", *said).agg(F.min(order).alias("at"), F.count("*").alias("n")).where("n > 1") \
        .select(F.col("conv_id").alias("c"), F.col("h1").alias("a"), F.col("h2").alias("b"), "at")
    found = rows.select("*", *said).join(first, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("h1") == F.col("a"))
                                         & (F.col("h2") == F.col("b")), "left")
    found = found.select("conv_id", "turn", "role", "text", "times", F.coalesce(order > F.col("at"), F.lit(False)).alias("again"))
    keys = ["conv_id", "turn", "role"]
    n = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = _schema(rows.schema["conv_id"].dataType, BLOCK_COLUMNS)

    def cut(batches):
        def turns():
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

        def blocks():
            number = 0
            for conversation, own in groupby(turns(), key=lambda t: t[0]):
                block = Block(conversation)
                for _, turn, role, text, times, again in own:
                    for copy in range(times):
                        if len(block.kinds) == BLOCK_TURNS or block.chars > BLOCK_CHARS:
                            yield block.row(number)
                            number, block = number + 1, Block(conversation)
                        block.add(turn, role, text, again or copy > 0)
                yield block.row(number)
                number += 1

        return _as_batches(blocks(), schema, 64)

    ordered = found.repartitionByRange(n, *keys, F.left("text", F.lit(32))).sortWithinPartitions(*keys, "text")
    return materialize(ordered.mapInArrow(cut, schema), "turn-blocks")


REPAIR_COLUMNS = """gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,
    cuts array<struct<part:int,block:int,edits:string,place:long>>"""


def _join_blocks(conversation, blocks: list[dict]) -> tuple:
    """One conversation's faults and cheapest repair, and the part of the repair that falls to each block."""
    cost, edits = whole_repair([{c["symbol"]: (c["cost"], c["edits"]) for c in b["cells"]} for b in blocks])
    illegal, turns, low, high, last = 0, 0, None, None, None
    cuts, at = [], 0
    place = -((len(edits) - edits.count("D")) % 2)  # a system turn has place -1, users have even places
    for block in blocks:
        illegal += block["illegal"] + (last is not None and last + block["first"] not in LEGAL)
        last = block["last"]
        if block["low"] is not None:
            turns += block["turns"] - (block["low"] == high)
            low, high = block["low"] if low is None else low, block["high"]
        stop, left = at, block["size"]
        while left:
            left -= edits[stop] != "I"
            stop += 1
        if block is blocks[-1]:
            stop = len(edits)
        own = edits[at:stop]
        cuts.append({"part": block["part"], "block": block["block"], "edits": own, "place": place})
        place, at = place + len(own) - own.count("D"), stop
    gaps = 0 if low is None else high - low + 1 - turns
    return (conversation, gaps, *(sum(b[k] for b in blocks) for k in ("blank", "duplicate", "truncated")), illegal, cost, edits, cuts)


def repair(conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
           text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of each conversation, and the repaired turns.

    Turns are taken by number (null first), then role and text.  A turn's
    first fault counts: *blank* (white space only), *duplicate* (role and text
    seen earlier in the conversation) or *truncated* (no ``.``, ``!`` or ``?``
    at its end).  Costs: keep 0, another role (user or assistant) 1, delete 2,
    insert 5; a truncated turn that stays 5 more.  Blank and duplicate turns
    are always deleted.

    The first table has one row for each conversation: ``conv_id``; ``gaps``,
    how many numbers are missing between its turns; ``blank``, ``duplicate``
    and ``truncated`` turns; ``illegal``, neighbouring turns whose roles may not
    follow each other; ``cost``; ``audit``, the edits in order (K, R, D, I), of
    equally cheap ones the first in the alphabet; and ``cuts``, which links the
    edits to the parsed blocks.  The second has the repaired turns: ``conv_id``,
    ``place`` (-1 for a system turn, then from 0), ``role`` and ``text``.

    A role counts by its first letter.  Null roles and texts are empty ones.
    Turns with a null id form one conversation.  Other columns are ignored.
    Empty tables give empty results.
    """
    blocks = blocks_of(conversations, id_column, turn_column, role_column, text_column)
    kind = blocks.schema["conv_id"].dataType
    schema = _schema(kind, REPAIR_COLUMNS)

    def combine(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        return _as_batches((_join_blocks(c, list(own)) for c, own in groupby(rows, key=lambda r: r["conv_id"])), schema)

    slim = blocks.withColumn("size", F.length("kinds")).drop("kept", "kinds")
    slim = slim.repartition("conv_id").sortWithinPartitions("conv_id", "part", "block")
    repairs = materialize(slim.mapInArrow(combine, schema), "repairs")
    turn_schema = _schema(kind, "place long, role string, text string")

    def edited(batches):
        def turns():
            for batch in batches:
                for row in batch.to_pylist():
                    kinds, kept, place = iter(row["kinds"]), iter(row["kept"]), row["place"]
                    for edit in row["edits"]:
                        turn = next(kept) if edit != "I" and next(kinds) != "x" else {"text": ""}
                        if edit != "D":
                            role = turn["role"] if edit == "K" else NEW_ROLES["ua"[place % 2]]
                            yield row["conv_id"], place, role, turn["text"]
                            place += 1

        return _as_batches(turns(), turn_schema)

    cuts = repairs.select(F.explode("cuts").alias("cut")).select("cut.*")
    turns = blocks.select("conv_id", "part", "block", "kinds", "kept").join(cuts, ["part", "block"]).mapInArrow(edited, turn_schema)
    return repairs, turns
