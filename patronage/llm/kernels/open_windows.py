"""Online best-fit packing of token ids into a bounded number of open sequences (windows)."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, batched
from operator import attrgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from patronage.llm.kernels.tokens import ID_TYPE, Encoder

_PIECE_FIELDS = ("doc_id", "doc_tokens", "start", "length", "offset")
SEQUENCE_SCHEMA = pa.schema(
    {
        "leftover": pa.bool_(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)
_TOKENS_PER_BATCH = 1 << 20
_BY_REMAINING_CAPACITY = attrgetter("room")


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Self, Self]:
        """Split into the first `length` tokens and the remainder."""
        tail = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), tail


@dataclass
class OpenSequence:
    """A sequence being filled, with `room` tokens of remaining capacity."""

    room: int
    pieces: list[Piece] = field(default_factory=list)
    leftover: bool = False

    def add(self, piece: Piece) -> Self:
        """Append a piece that fits, copying its ids so the full document can be freed."""
        self.pieces.append(piece._replace(ids=piece.ids.copy()))
        self.room -= len(piece.ids)
        return self


@dataclass(frozen=True)
class SequencePacker:
    """Packs pieces into sequences of `length` tokens, keeping at most `n_open` open at a time."""

    length: int
    n_open: int
    max_padding: int

    def pack(self, pieces: Iterable[Piece]) -> Iterator[OpenSequence]:
        """Pack pieces by best fit, emitting the fullest window if `n_open` are open and none fits."""
        windows: list[OpenSequence] = []
        for piece in pieces:
            while len(piece.ids) > self.length:
                head, piece = piece.cut(self.length)
                yield OpenSequence(self.length).add(head)
            if len(windows) == self.n_open and windows[-1].room < len(piece.ids):
                fullest = windows.pop(0)
                if fullest.room > self.max_padding:
                    head, piece = piece.cut(fullest.room)
                    fullest.add(head)
                yield fullest
            best_fit = bisect_left(windows, len(piece.ids), key=_BY_REMAINING_CAPACITY)
            window = (
                windows.pop(best_fit)
                if best_fit < len(windows)
                else OpenSequence(self.length)
            ).add(piece)
            if window.room:
                insort(windows, window, key=_BY_REMAINING_CAPACITY)
            else:
                yield window
        yield from self._merge(windows)

    def _merge(self, windows: list[OpenSequence]) -> Iterator[OpenSequence]:
        """Fill the fullest windows from the emptiest, so at most one exceeds `max_padding`."""
        while windows:
            fullest = windows.pop(0)
            while windows and fullest.room > self.max_padding:
                emptiest = windows[-1]
                head, tail = emptiest.pieces.pop().cut(fullest.room)
                fullest.add(head)
                emptiest.room += len(head.ids)
                if len(tail.ids):
                    emptiest.pieces.append(tail)
                elif not emptiest.pieces:
                    windows.pop()
            fullest.leftover = fullest.room > self.max_padding
            yield fullest

    def sequences(self, pieces: Iterable[Piece]) -> Iterator[pa.RecordBatch]:
        """Pack pieces and yield record batches with one row per sequence."""
        for windows in batched(
            self.pack(pieces), max(1, _TOKENS_PER_BATCH // self.length)
        ):
            yield pa.record_batch(
                list(zip(*map(_sequence_to_row, windows))), SEQUENCE_SCHEMA
            )


def _sequence_to_row(window: OpenSequence) -> tuple:
    offsets = list(accumulate((len(piece.ids) for piece in window.pieces), initial=0))
    pieces = [
        (piece.doc_id, piece.doc_tokens, piece.start, len(piece.ids), offset)
        for piece, offset in zip(window.pieces, offsets)
    ]
    return (
        window.leftover,
        offsets[-1],
        b"".join(piece.ids for piece in window.pieces),
        pieces,
    )


def iter_document_pieces(
    encoder: Encoder, eos_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Piece]:
    """Tokenize each document and yield it as a single piece ending in `eos_id`."""
    eos = np.array([eos_id], ID_TYPE)
    for batch in batches:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["content"])
        ):
            yield Piece(doc_id, len(ids) + 1, 0, np.concatenate([ids, eos]))


def iter_sequence_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
    """Unpack sequences into their pieces."""
    for batch in batches:
        for packed, pieces in zip(
            batch["ids"].to_pylist(), batch["pieces"].to_pylist()
        ):
            ids = np.frombuffer(packed, ID_TYPE)
            for doc_id, doc_tokens, start, length, offset in map(dict.values, pieces):
                yield Piece(doc_id, doc_tokens, start, ids[offset : offset + length])
