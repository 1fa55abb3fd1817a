"""SentencePiece ids of whole texts, with giant ones split by a max-plus scan, and exact decoding.

The vocabulary was built by merging pairs, and such a segmentation is the only
one in which any two neighbouring pieces, put together and segmented again,
come out as the same two.  So neighbours score 0 if they do, and minus infinity
otherwise, and the ids of a text follow from its best path.

No piece has a space after another character, so a text falls into units
(spaces and what follows them).  The library segments each distinct unit once.

A text of more than ``GIANT`` characters is cut into chunks wherever the cuts
fall, inside a unit or in a document without any space.  The piece at a cut is
the state there.  Each chunk yields a matrix that tells which states at its end
follow from which at its start.  The matrices are multiplied in the (max, +)
sense, which is associative, by a parallel prefix scan.  That fixes the pieces
at all cuts, and what lies between them is then segmented independently.

A character without a piece is spelt in bytes, so decoding gives back every
text.  That includes the mark that stands for a space in vocabularies, which
the library would turn into a space.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqsieve.llm.texts import Words, slices, text_bytes
from dqsieve.llm.tokens import WordIds, token_ids

PIECE_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
GIANT, SPAN = 16_384, 4096
# Pairs of neighbours that a process remembers; beyond that it forgets them all and goes on.
REMEMBERED_PAIRS = 500_000

_LOW = -np.inf
State = tuple[int, int]  # a piece's first position and the one after it


class Pieces:
    """A vocabulary: segmentation of stretches of text, and the bytes of every id."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes, self.byte_ids, self.known = [], {}, set()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.bytes.append(b"")
            else:
                self.known.add(piece.replace(SPACE_MARK, " "))
                self.bytes.append(piece.replace(SPACE_MARK, " ").encode())
        self.longest, self.pairs = max(map(len, self.known)), {}
        self.sizes = np.array([len(b) for b in self.bytes])
        self.ends, self.all_bytes = np.cumsum(self.sizes), np.frombuffer(b"".join(self.bytes), np.uint8)

    def ids(self, text: str) -> list[int]:
        """Ids of a stretch of text, without the space that the library puts before every text."""
        if SPACE_MARK in text:
            parts = [self.ids(part) for part in text.split(SPACE_MARK)]
            mark = [self.byte_ids[b] for b in SPACE_MARK.encode()]
            return parts[0] + [i for part in parts[1:] for i in mark + part]
        if not text.startswith(" "):
            return self.model.encode("\n" + text)[2:]  # no piece holds a line break, so the rest stands alone
        return self.model.encode(text[1:]) if len(text) > 1 else [self.model.piece_to_id(SPACE_MARK)]

    def may_follow(self, one: str, other: str) -> bool:
        """Whether two pieces, put together and segmented again, come out as the same two."""
        found = self.pairs.get((one, other))
        if found is None:
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            found = self.pairs[one, other] = self.ids(one + other) == self.ids(one) + self.ids(other)
        return found

    def reach(self, text: str, start: list[State], stop: int) -> dict[State, int]:
        """Pieces that end at ``stop`` or hang over it, with a bit for each state in ``start`` from which they follow."""
        waiting: dict[int, list[tuple[str, int]]] = {}
        for n, (a, b) in enumerate(start):
            waiting.setdefault(b, []).append((text[a:b], 1 << n))
        found = {(a, b): 1 << n for n, (a, b) in enumerate(start) if b >= stop}
        for at in range(min(waiting), stop):
            before = waiting.pop(at, None)
            if not before:
                continue
            for size in range(1, min(self.longest, len(text) - at) + 1):
                piece = text[at:at + size]
                if size > 1 and piece not in self.known:
                    continue
                bits = 0
                for earlier, from_where in before:
                    if from_where & ~bits and (not earlier or self.may_follow(earlier, piece)):
                        bits |= from_where
                if bits and at + size >= stop:
                    found[at, at + size] = bits
                elif bits:
                    waiting.setdefault(at + size, []).append((piece, bits))
        return found

    def states(self, text: str, cut: int) -> list[State]:
        """Every piece that may lie at a cut: it begins before the cut, and ends there or later."""
        return [(a, b) for a in range(max(0, cut - self.longest), cut) for b in range(cut, min(a + self.longest, len(text)) + 1)
                if b == a + 1 or text[a:b] in self.known]

    def joints(self, text: str, span: int = SPAN) -> list[int]:
        """Positions, one near every ``span`` characters, where the text can be cut without changing its pieces."""
        found, cuts, n = [], list(range(span, len(text), span)), 0
        while n < len(cuts):
            begin, end = _unit_at(text, cuts[n])
            inside = [c for c in cuts[n:n + max(1, -(-(end - cuts[n]) // span))] if c < end]
            found += self._scan(text, begin, end, inside) if begin < cuts[n] else [cuts[n]]
            n += max(1, len(inside)) if begin < cuts[n] else 1
        return sorted(set(found))

    def _scan(self, text: str, begin: int, end: int, cuts: list[int]) -> list[int]:
        """Where the pieces at the cuts end, in one unit of text."""
        text = text[:end]
        states = [[(begin, begin)], *(self.states(text, c) for c in cuts)]
        width = max(map(len, states))
        matrix = np.full((len(states), width, width), _LOW)
        for n, (here, stop) in enumerate(zip(states, [*cuts, end], strict=True)):
            there = {s: k for k, s in enumerate(states[n + 1])} if n < len(cuts) else None
            for state, bits in self.reach(text, here, stop).items():
                k = 0 if there is None else there[state]  # all pieces that end the unit are one state
                for row in range(len(here)):
                    if bits >> row & 1:
                        matrix[n, row, k] = 0
        prefix, step = matrix.copy(), 1
        while step < len(prefix):
            prefix[step:] = max_plus(prefix[:-step], prefix[step:])
            step *= 2
        state, ends = 0, []
        for n in range(len(cuts), 0, -1):
            state = int(np.argmax(prefix[n - 1, 0] + matrix[n, :, state]))
            ends.append(states[n][state][1])
        return ends

    def encode(self, words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the chosen units in a row, and how many each has."""
        found = [self.ids(words.data[s:e].tobytes().decode()) for s, e in zip(words.starts[chosen], words.ends[chosen], strict=True)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum())), sizes

    def decode(self, ids: np.ndarray, at: np.ndarray) -> list[bytes]:
        """The texts whose ids lie between the offsets ``at``."""
        sizes = self.sizes[ids]
        stops = np.cumsum(sizes)
        out = self.all_bytes[np.repeat((self.ends - self.sizes)[ids] - (stops - sizes), sizes) + np.arange(int(stops[-1]) if len(stops) else 0)]
        edge = np.concatenate(([0], stops))[at].tolist()
        whole = out.tobytes()
        return [whole[a + 1:b] for a, b in zip(edge[:-1], edge[1:], strict=True)]  # without the space put before every text


def _unit_at(text: str, cut: int) -> tuple[int, int]:
    """The unit that holds the character before a cut, or the cut itself twice if a unit begins there."""
    if text[cut] == " " and text[cut - 1] != " ":
        return cut, cut
    last = text.rfind(" ", 0, cut)
    begin = last
    while begin > 0 and text[begin - 1] == " ":
        begin -= 1
    end = cut
    while end < len(text) and text[end] == " ":  # the cut lies among the unit's own spaces
        end += 1
    end = text.find(" ", end)
    return max(begin, 0), len(text) if end < 0 else end


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of two rows of matrices, with max for sum and + for product."""
    out = np.full_like(a, _LOW)
    for k in range(a.shape[1]):
        np.maximum(out, a[:, :, k, None] + b[:, None, k, :], out=out)
    return out


@lru_cache(maxsize=2)
def load(path: str) -> tuple[Pieces, WordIds]:
    pieces = Pieces(path)
    return pieces, WordIds(pieces.encode, remembered=800_000)


def units(texts: pa.Array, pieces: Pieces, giant: int = GIANT, span: int = SPAN) -> Words:
    """Each text, after one more space, cut before every run of spaces, and giant ones at the scan's joints; empty texts have none."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    data = np.insert(data, offsets[:-1], 0x20)
    offsets = offsets + np.arange(len(offsets))
    begins = data == 0x20
    begins[1:] &= data[:-1] != 0x20
    begins[offsets[:-1]] = sizes > 0
    for n in np.flatnonzero(sizes > giant).tolist():
        text = data[offsets[n]:offsets[n + 1]].tobytes().decode()
        at, before = int(offsets[n]), 0
        for joint in pieces.joints(text, span) if len(text) > giant else ():
            at += len(text[before:joint].encode())
            before = joint
            if joint < len(text):
                begins[at] = True
    begins[offsets[:-1][sizes == 0]] = False
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    ends = np.append(starts[1:], len(data))
    if len(starts):
        owner = np.searchsorted(offsets, starts, side="right") - 1
        ends = np.minimum(ends, offsets[owner + 1])
    return Words(data, offsets, starts, ends[:len(starts)], first)


def encoder(path: str | None = None):
    """A column function from texts to piece ids, as little-endian 32-bit numbers; a null text stays null, an empty one has no ids.

    Whole texts are encoded, as ``sentencepiece`` does.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)

    @F.arrow_udf(T.BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        out, (pieces, memory) = [], load(path)
        for part in slices([pa.record_batch([texts], ["text"])]):
            ids, at = token_ids(units(part.column("text"), pieces), memory)
            whole, edge = ids.astype("<u4").tobytes(), (4 * at).tolist()
            out += [whole[a:b] for a, b in zip(edge[:-1], edge[1:], strict=True)]
        return pa.array(out, pa.binary(), mask=texts.is_null().to_numpy(zero_copy_only=False))

    return encode


def decoder(path: str | None = None):
    """A column function from piece ids back to the text; null stays null."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)

    @F.arrow_udf(T.StringType())
    def decode(encoded: pa.Array) -> pa.Array:
        out = []
        for part in slices([pa.record_batch([encoded], ["text"])]):
            data, at = text_bytes(part.column("text"))
            out += load(path)[0].decode(np.frombuffer(data.tobytes(), "<u4"), at // 4)
        return pa.array(out, pa.binary(), mask=encoded.is_null().to_numpy(zero_copy_only=False)).cast(pa.string())

    return decode
