"""Pack documents into as few token sequences as possible, cutting only those longer than a sequence.

A sequence is filled greedily, each time with the longest document that still
fits.  If room is left, its shortest document gives way to two documents whose
lengths together fill the wider gap more tightly, and so on while that helps.
The lengths that are still there are the bits of one number, so the longest
document that fits, and the best two, are found by a few bit operations.

Spark deals the documents evenly over its tasks, so that each task has short
and long ones to combine; a task packs them as they come.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqsieve.llm.texts import find_words, slices
from dqsieve.llm.tokens import known, token_ids, tokenizer_path

END_OF_TEXT = 0
# Tokens that a task holds, to choose from, before it lays out sequences.
CHOICE = 8_000_000


class Choice:
    """Pieces that no sequence holds yet, by their length (1 to ``longest``)."""

    def __init__(self, longest: int):
        self.longest, self.tokens = longest, 0
        self.pieces: list[list] = [[] for _ in range(longest + 1)]
        self.there = self.mirrored = 0  # bit n, and bit longest - n, tell whether there is a piece of length n

    def put(self, size: int, piece) -> None:
        self.pieces[size].append(piece)
        self.there |= 1 << size
        self.mirrored |= 1 << (self.longest - size)
        self.tokens += size

    def take(self, size: int):
        piece = self.pieces[size].pop()
        if not self.pieces[size]:
            self.there ^= 1 << size
            self.mirrored ^= 1 << (self.longest - size)
        self.tokens -= size
        return piece

    def largest(self, room: int) -> int:
        """Length of the longest piece that fits; 0 if none does."""
        return max((self.there & ((2 << room) - 1)).bit_length() - 1, 0)

    def best_two(self, room: int, over: int) -> tuple[int, int] | None:
        """Lengths of two pieces with the greatest sum of at most ``room``, if that is above ``over``."""
        for total in range(room, over, -1):
            first = self.there & (self.mirrored >> (self.longest - total))
            if total % 2 == 0 and len(self.pieces[total // 2]) == 1:
                first &= ~(1 << (total // 2))  # one piece is not two
            if first:
                one = first.bit_length() - 1
                return one, total - one
        return None


def next_sequence(choice: Choice) -> list[tuple[int, object]]:
    """Take the pieces of one sequence, with their lengths."""
    chosen, room = [], choice.longest
    while size := choice.largest(room):
        chosen.append((size, choice.take(size)))
        room -= size
    while room:
        shortest, piece = chosen[-1]
        pair = choice.best_two(room + shortest, shortest)
        if pair is None:
            break
        chosen.pop()
        chosen += [(size, choice.take(size)) for size in pair]
        choice.put(shortest, piece)
        room += shortest - sum(pair)
        chosen.sort(key=lambda c: -c[0])
    return chosen


def pack_whole(documents: DataFrame, length: int = 2048, tokenizer: str | None = None, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``length`` tokens.

    Columns: ``doc_id``; ``piece``, from 0; ``start``, the document's tokens
    before the piece; ``ids``, its token ids as little-endian 32-bit numbers;
    ``sequence_id``; ``offset``, the piece's place in the sequence.  Every
    document ends with the id 0.  Only a document of more than ``length``
    tokens is cut, into pieces of ``length`` tokens and a shorter last one.

    Null and empty texts have only the closing token.  Repeated rows, equal or
    null ids are packed as often as they occur.  Other columns are ignored.  An
    empty table gives an empty result.
    """
    path = tokenizer_path(tokenizer)

    def fill(batches):
        choice, sequence = Choice(length), TaskContext.get().partitionId() << 36

        def lay_out(until: int):
            nonlocal sequence
            found = []
            while choice.tokens > until:
                offset = 0
                for size, (doc, number, ids) in next_sequence(choice):
                    found.append((doc, number, number * length, ids.tobytes(), sequence, offset))
                    offset += size
                sequence += 1
                if len(found) >= 4096 or choice.tokens <= until:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), (
                            pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64()), strict=True)],
                        ["doc_id", "piece", "start", "ids", "sequence_id", "offset"])
                    found = []

        for part in slices(batches):
            ids, at = token_ids(find_words(part.column("text")), known(path), END_OF_TEXT)
            for doc, begin, stop in zip(part.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
                for number, start in enumerate(range(begin, stop, length)):
                    own = np.array(ids[start:min(start + length, stop)], "<u4")  # a copy, so that the slice can go
                    choice.put(len(own), (doc, number, own))
            if choice.tokens > CHOICE:
                yield from lay_out(CHOICE // 2)
        yield from lay_out(0)

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.hint("rebalance").mapInArrow(
        fill, "doc_id long, piece int, start long, ids binary, sequence_id long, offset long")
