"""Near-duplicate documents by SimHash, compared at the anchors of a covering code.

A fingerprint has 64 bits; a bit is 1 if it is set in more than half of the
hashes of the text's word shingles.  To find all pairs within four bits
without comparing all pairs, the 64 bits are cut into six blocks and seen
through six windows of three blocks each, chosen so that two fingerprints
within four bits differ by at most one bit in some window.  In a window, the
codewords of the Hamming code over 31 bits are the anchors: every value lies
within one bit of exactly one anchor (covering radius 1), so a fingerprint is
copied to each anchor within 1 + 1 bits, and two that are near meet at the
anchor that covers either of them.  That is about 100 small rows for each
distinct fingerprint, over some 2**27 anchors a window.

Equal fingerprints are merged first, so a text that a third of all documents
repeat counts once.  The fingerprints at one anchor are linked as trees, never
as all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dqsieve.llm.components import components
from dqsieve.llm.texts import slices, text_bytes
from dqsieve.session import materialize

SEED = 42
MAX_BITS = 4
# Widths of the six blocks, and the windows that cover any four differing bits.
BLOCKS = (11, 11, 11, 11, 10, 10)
WINDOWS = ((0, 1, 2), (0, 1, 3), (0, 4, 5), (1, 4, 5), (2, 3, 4), (2, 3, 5))
CODE_BITS = 31
# Anchors with more fingerprints than this are searched outward from a start instead of pair by pair.
FEW = 8

_U = np.uint64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one text (UTF-8): words in ASCII lower case, shingles with repeats, joined by a space.

    A text with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle_words])).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], SEED)
                       for s, e in zip(starts, (ends[shingle_words - 1:] - 1).tolist(), strict=True)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    n, even = len(bits), len(bits) // 255 * 255
    ones = bits[even:].sum(0, dtype=np.int64) + bits[:even].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Columns ``doc_id`` and ``fingerprint`` (the 64 bits as a long) for every row; a null text counts as empty."""
    def run(batches):
        for part in slices(batches):
            data, at = text_bytes(part.column("text"))
            whole = data.tobytes()
            found = [fingerprint(whole[s:e], shingle_words) for s, e in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            yield pa.record_batch([part.column("doc_id"), pa.array(np.array(found, _U).view(np.int64))],
                                  ["doc_id", "fingerprint"])

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _window(values: np.ndarray, blocks: tuple[int, ...]) -> np.ndarray:
    """The bits of ``blocks`` side by side, first block lowest."""
    out, at = np.zeros(len(values), _U), 0
    for b in blocks:
        part = (values >> _U(sum(BLOCKS[:b]))) & _U((1 << BLOCKS[b]) - 1)
        out, at = out | part << _U(at), at + BLOCKS[b]
    return out


def _syndrome(values: np.ndarray) -> np.ndarray:
    """Which of the low 31 bits (1-31) must flip to reach the Hamming codeword; 0 at a codeword."""
    out = np.zeros(len(values), _U)
    for k in range(5):
        mask = sum(1 << (j - 1) for j in range(1, CODE_BITS + 1) if j >> k & 1)
        out |= (np.bitwise_count(values & _U(mask)).astype(_U) & _U(1)) << _U(k)
    return out


def _flip(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Flip bit ``bits`` (1-31) of each value; 0 flips none."""
    return values ^ np.where(bits > 0, _U(1) << (np.maximum(bits, _U(1)) - _U(1)), _U(0))


def anchors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor that each fingerprint is copied to: the anchors' keys, and the index of the fingerprint."""
    keys, owners = [], []
    for w, blocks in enumerate(WINDOWS):
        seen, width = _window(values, blocks), sum(BLOCKS[b] for b in blocks)
        s = _syndrome(seen)
        own = _flip(seen, s)
        mark = _U(w << 40)
        keys.append(own | mark)
        owners.append(np.arange(len(values)))
        for raw in range(CODE_BITS, width):  # bits outside the code
            keys.append((own ^ _U(1 << raw)) | mark)
            owners.append(np.arange(len(values)))
        for j in range(1, CODE_BITS + 1):  # anchors two bits away flip j and its partner
            partner = s ^ _U(j)
            at = np.flatnonzero((s > 0) & (partner > _U(j)))
            keys.append(_flip(seen[at] ^ _U(1 << (j - 1)), partner[at]) | mark)
            owners.append(at)
    return np.concatenate(keys), np.concatenate(owners)


def link_group(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all values of a group that ``max_bits`` steps connect: a tree per connected part."""
    rest, a, b = values, [], []
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            x = front.pop()
            near = np.bitwise_count(rest ^ x) <= max_bits
            if near.any():
                found = rest[near]
                a.append(np.full(len(found), x))
                b.append(found)
                front.extend(found)
                rest = rest[~near]
    return (np.concatenate(a), np.concatenate(b)) if a else (values[:0], values[:0])


def link_sorted(keys: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between near values that share a key; equal keys must be neighbours."""
    bounds = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    size = np.diff(bounds)
    room = np.repeat(np.where(size <= FEW, bounds[1:], 0), size)
    a, b = [], []
    at = np.arange(len(keys))
    for step in range(1, FEW):
        at = at[at + step < room[at]]
        if not len(at):
            break
        near = at[np.bitwise_count(values[at] ^ values[at + step]) <= max_bits]
        a.append(values[near])
        b.append(values[near + step])
    for g in np.flatnonzero(size > FEW):
        x, y = link_group(values[bounds[g]:bounds[g + 1]], max_bits)
        a.append(x)
        b.append(y)
    return (np.concatenate(a), np.concatenate(b)) if a else (values[:0], values[:0])


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (long columns ``a``, ``b``) that connect all fingerprints joined by steps of at most ``max_bits`` bits.

    ``distinct`` has one long column, ``fingerprint``, without repeats.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the windows cover distances of 0 to {MAX_BITS} bits")

    def copy(batches):
        for part in batches:
            values = part.column("fingerprint").to_numpy().view(_U)
            keys, owner = anchors(values)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(values[owner].view(np.int64))], ["anchor", "fingerprint"])

    def link(batches):
        keys, values = np.zeros(0, np.int64), np.zeros(0, _U)
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def out(keys, values):
            a, b = link_sorted(keys, values, max_bits)
            both = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1) if len(a) else np.zeros((2, 0), _U)
            return pa.record_batch([pa.array(x.view(np.int64)) for x in np.ascontiguousarray(both)], ["a", "b"])

        for part in batches:
            k, v = part.column("anchor").to_numpy(), part.column("fingerprint").to_numpy().view(_U)
            if not len(k):
                continue
            cut = int(np.searchsorted(k, k[-1]))  # the last anchor may go on in the next batch
            if cut:
                held.append((k[:cut], v[:cut]))
                keys, values = (np.concatenate(x) for x in zip(*held, strict=True))
                yield out(keys, values)
                held = []
            held.append((k[cut:], v[cut:]))
        if held:
            keys, values = (np.concatenate(x) for x in zip(*held, strict=True))
            yield out(keys, values)

    copies = distinct.mapInArrow(copy, "anchor long, fingerprint long")
    n = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = copies.repartition(n, "anchor").sortWithinPartitions("anchor")
    return met.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int, max_bits: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row of ``documents``.

    ``component_id`` is the smallest id reachable over documents whose
    fingerprints differ in at most ``max_bits`` bits.  Null and empty texts
    have fingerprint 0 and are linked like any other.  A null id takes part
    with its fingerprint but never names a component, unless all ids of the
    component are null.  Repeated rows are returned as often as they occur.
    """
    rows = materialize(fingerprints(documents, shingle_words, id_column, text_column), "fingerprints")
    least = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    linked = components(near_links(least.select("fingerprint"), max_bits))
    rooted = least.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    whole = rooted.join(named, "root").select("fingerprint", "component_id")
    return rows.join(whole, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(documents: DataFrame, shingle_words: int, max_bits: int, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """``documents`` with one row of each group of near duplicates: one with the group's smallest id.

    Rows with a null id belong to no group and all stay.
    """
    doc = F.col(id_column)
    named = documents.where(doc.isNotNull())
    keepers = near_duplicates(named, shingle_words, max_bits, id_column, text_column) \
        .where("doc_id = component_id").select(F.col("doc_id").alias(id_column)).distinct()
    # The input's columns travel in a struct, so that none can clash with the row's number.
    row = F.col("row")
    first = Window.partitionBy(row[id_column]).orderBy(F.xxhash64(row[text_column]))
    kept = named.join(keepers, id_column, "left_semi").select(F.struct(*documents.columns).alias("row")) \
        .withColumn("nth", F.row_number().over(first)).where("nth = 1").select("row.*")
    return kept.unionByName(documents.where(doc.isNull()))
