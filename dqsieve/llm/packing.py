"""Pack documents into token sequences along a space-filling curve.

Each document becomes the mean of pseudo-random vectors of its words, three
numbers that lie close for documents with the same vocabulary.  A Hilbert
curve through that space gives a sort key that keeps neighbours together.
Spark range-sorts the documents by the key; every partition then tokenises its
stretch of the curve and fills sequences one after the other, so that a
sequence holds documents of the same kind.

Documents are cut where a sequence is full.  What is left at the end of a
partition is laid into sequences whose lengths are powers of two, so nothing
is padded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqsieve.llm.texts import find_words, slices
from dqsieve.llm.tokens import known, token_ids, tokenizer_path

AXES, BITS = 3, 16
END_OF_TEXT = 1

_U = np.uint64


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each point (one row each, whole numbers below ``2**bits``).

    Each level of the curve reads one bit of every axis, then turns and
    mirrors the remaining bits as that cell's part of the curve runs.
    """
    x = points.astype(_U).T.copy()
    for level in range(bits - 1, 0, -1):
        low = _U((1 << level) - 1)
        for axis in range(len(x)):
            inside = (x[axis] >> _U(level)) & _U(1) == 1
            swap = np.where(inside, _U(0), (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> _U(level)) & _U(1) == 1, _U((1 << level) - 1), _U(0))
    x ^= turned
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = key << _U(1) | (x[axis] >> _U(level)) & _U(1)
    return key


def curve_keys(texts: pa.Array) -> np.ndarray:
    """Hilbert key of each text; texts without words lie at the middle of the space."""
    words = find_words(texts)
    hashes, counts = words.hashes(fold_case=True), np.maximum(words.counts, 1)
    points = np.empty((len(texts), AXES))
    for axis in range(AXES):
        value = ((hashes >> _U(21 * axis)) & _U((1 << 21) - 1)).astype(np.float64) / (1 << 20) - 1
        points[:, axis] = np.diff(np.concatenate(([0.0], np.cumsum(value)))[words.first]) / counts
    return hilbert_key(((points + 1) / 2 * ((1 << BITS) - 1)).round().clip(0, (1 << BITS) - 1), BITS).view(np.int64)


class Sequences:
    """Lays pieces of documents into sequences, in the order they come."""

    def __init__(self, length: int, first_id: int):
        self.length, self.next_id, self.filled = length, first_id, 0
        self.open: list[tuple] = []  # pieces of the sequence that is not full yet

    def add(self, docs: list, ids: np.ndarray, at: np.ndarray) -> list[tuple]:
        """Pieces of all sequences that these documents fill."""
        done = []
        for doc, begin, stop in zip(docs, at[:-1].tolist(), at[1:].tolist(), strict=True):
            start = begin
            while start < stop:
                size = min(stop - start, self.length - self.filled)
                self.open.append((doc, start - begin, ids[start:start + size], stop - begin, self.next_id, self.filled))
                self.filled += size
                start += size
                if self.filled == self.length:
                    done += self.open
                    self.open, self.filled, self.next_id = [], 0, self.next_id + 1
        self.open = [(*p[:2], p[2].copy(), *p[3:]) for p in self.open]  # let go of the batch
        return done

    def close(self) -> list[tuple]:
        """The pieces left over, in sequences whose lengths are powers of two."""
        pieces, left, self.open = self.open, self.filled, []
        done = []
        room = filled = 0
        for doc, start, ids, total, *_ in pieces:
            while len(ids):
                if filled == room:
                    self.next_id += bool(room)
                    room, filled = 1 << (left.bit_length() - 1), 0
                    left -= room
                size = min(len(ids), room - filled)
                done.append((doc, start, ids[:size], total, self.next_id, filled))
                start, ids, filled = start + size, ids[size:], filled + size
        return done


def pack(documents: DataFrame, length: int = 2048, tokenizer: str | None = None, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``length`` tokens.

    Columns: ``doc_id``; ``start``, the document's tokens before the piece;
    ``ids``, its token ids as little-endian 32-bit numbers; ``doc_tokens``,
    all tokens of the document, the closing one included; ``sequence_id``;
    ``offset``, the piece's place in the sequence.  Every token lies in one
    piece.  Null and empty texts have only the closing token.  Equal texts lie
    side by side, in the order of their ids; repeated rows are packed as often
    as they occur.
    """
    path = tokenizer_path(tokenizer)

    @F.arrow_udf("long")
    def curve_key(texts: pa.Array) -> pa.Array:
        parts = [curve_keys(p.column("text")) for p in slices([pa.record_batch([texts], ["text"])])]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64))

    def fill(batches):
        sequences = Sequences(length, TaskContext.get().partitionId() << 36)

        def rows(pieces):
            doc, start, ids, total, sequence, offset = zip(*pieces, strict=True) if pieces else [()] * 6
            return pa.record_batch([
                pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary()),
                pa.array(total, pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for part in slices(batches):
            ids, at = token_ids(find_words(part.column("text")), known(path), END_OF_TEXT)
            yield rows(sequences.add(part.column("doc_id").to_pylist(), ids, at))
        yield rows(sequences.close())

    n = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    ordered = rows.withColumn("key", curve_key("text")).repartitionByRange(n, "key", "doc_id").sortWithinPartitions("key", "doc_id")
    return ordered.select("doc_id", "text").mapInArrow(
        fill, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
