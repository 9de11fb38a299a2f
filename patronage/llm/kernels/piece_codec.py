"""Encode and decode Arrow batches with a SentencePiece vocabulary, verified against the library."""

import re
from array import array
from collections.abc import Iterable
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from patronage.kernels.arrays import spans
from patronage.llm.kernels import piece_vocabulary as kinds
from patronage.llm.kernels.agenda import BpeMerger
from patronage.llm.kernels.batches import sizes_to_offsets, byte_lengths, slice_by_size
from patronage.llm.kernels.piece_vocabulary import (
    SPACE_MARK,
    WITHOUT_NORMALIZATION,
    Vocabulary,
)

# The cache resets above CACHE_SIZE segments. Segments over CACHED_BYTES are not worth caching.
CACHE_SIZE, CACHED_BYTES = 1 << 20, 40
PORTION_BYTES = 1 << 21

# During decoding, lone surrogates are placeholders for control pieces and non-ASCII bytes.
_CONTROL = "\ud800"
_RAW_BYTES = re.compile("[\udc80-\udcff]+")
_REPLACE_RAW = dict.fromkeys(range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}")


class SentencePieceCodec:
    """A SentencePiece BPE codec that pre-tokenizes text into segments and caches their token ids.

    Text is split between characters that are never adjacent in a piece, since no merge can cross
    there. The segments are mostly words, and BPE runs once per distinct segment. Every segment, and
    one full text in `check_every`, is verified against the sentencepiece library. Lookup tables are
    built lazily, so only the model file is sent to the executors.
    """

    def __init__(self, model: bytes, check_every: int):
        self.model, self.check_every = model, check_every
        self.cache: dict[bytes, bytes] = {}

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The model's pieces and options."""
        return Vocabulary.parse(self.model)

    def encode(self, contents: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as a list of token ids."""
        row_slices = slice_by_size(byte_lengths(contents), PORTION_BYTES)
        chunks = [self._encode(contents[row_slice]) for row_slice in row_slices]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids, skipping null ids and treating null lists as empty."""
        ids = id_lists.flatten().drop_null().to_numpy()
        n_pieces = len(self.vocabulary.pieces)
        if ids.min(initial=0) < 0 or ids.max(initial=0) >= n_pieces:
            raise ValueError(f"ids must lie between 0 and {n_pieces - 1}")
        rows = [
            row.values.drop_null().to_numpy() if row.is_valid else ids[:0]
            for row in id_lists
        ]
        texts = [self._decode(row) for row in rows]
        sample = [row.tolist() for row in rows[:: self.check_every]]
        _verify_against_library(
            sample, texts[:: self.check_every], map(self._library.decode, sample)
        )
        return pa.array(texts, pa.string())

    def _encode(self, contents: pa.Array) -> pa.Array:
        texts = [content.decode(errors="replace") for content in contents.to_pylist()]
        normalized = [self._normalize(text).encode() for text in texts]
        data = np.frombuffer(b"".join(normalized), np.uint8)
        bounds = sizes_to_offsets(list(map(len, normalized)))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separates.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[bounds] = True
        splits = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(splits) - 1, buffers)
        segments = segments.dictionary_encode()

        distinct_ids, sizes = self._look_up(
            segments.dictionary.to_numpy(False).tolist()
        )
        indices = segments.indices.to_numpy()
        ids = distinct_ids[spans(sizes_to_offsets(sizes)[indices], sizes[indices])]
        id_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes[indices])[np.searchsorted(splits, bounds)], ids
        )

        sample = texts[:: self.check_every]
        actual = (
            row.values.to_numpy().tolist() for row in id_lists[:: self.check_every]
        )
        _verify_against_library(sample, actual, map(self._library.encode, sample))
        return id_lists

    def _normalize(self, text: str) -> str:
        """Normalize text, using the library for character maps (e.g. NFKC) and space trimming."""
        if self.vocabulary.maps_characters or self.vocabulary.trims_spaces:
            text = self._library.normalize(text)
        elif text and self.vocabulary.adds_prefix:
            text = " " + text
        return text.replace(SPACE_MARK, " ")

    def _look_up(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct segments via the cache, returning concatenated ids and token counts."""
        results = list(map(self.cache.get, segments))
        if len(self.cache) > CACHE_SIZE:
            self.cache = {
                segment: ids for segment, ids in zip(segments, results) if ids
            }
        cache_misses = [i for i, ids in enumerate(results) if ids is None]
        texts = [segments[i].decode() for i in cache_misses]
        encoded = list(map(self._merger.encode, texts))
        _verify_against_library(
            texts, encoded, self._bare_library.encode(texts, num_threads=1)
        )
        for i, ids in zip(cache_misses, encoded):
            results[i] = array("i", ids).tobytes()
            if len(segments[i]) <= CACHED_BYTES:
                self.cache[segments[i]] = results[i]
        sizes = (
            np.fromiter(map(len, results), np.int64, len(results)) // np.intc().itemsize
        )
        return np.frombuffer(b"".join(results), np.intc), sizes

    def _decode(self, ids: np.ndarray) -> str:
        vocab = self.vocabulary
        surfaces = self._surfaces[ids].tolist()
        for i, piece_id in enumerate(
            ids if vocab.adds_prefix or vocab.trims_spaces else ()
        ):
            if vocab.kinds[piece_id] not in (kinds.BYTE, kinds.UNKNOWN):
                surfaces[i] = surfaces[i].removeprefix(" ")
            if surfaces[i] != _CONTROL and (surfaces[i] or not vocab.trims_spaces):
                break
        return _RAW_BYTES.sub(_decode_utf8_lossy, "".join(surfaces)).replace(
            _CONTROL, ""
        )

    @cached_property
    def _merger(self) -> BpeMerger:
        return BpeMerger(self.vocabulary)

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _bare_library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model + WITHOUT_NORMALIZATION)

    @cached_property
    def _separates(self) -> np.ndarray:
        """A lookup table of whether text can be split between each pair of bytes."""
        can_split = np.ones((256, 256), bool)
        if not self._merger.byte_ids:
            # Consecutive unknown characters share one id, so only split before a known character.
            can_split &= [
                byte < 0x80 and chr(byte) in self._merger.ids for byte in range(256)
            ]
        can_split[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self._merger.costs for pair in pairwise(piece.encode())
        }:
            can_split[pair] = False
        return can_split.ravel()

    @cached_property
    def _surfaces(self) -> np.ndarray:
        vocab = self.vocabulary
        surfaces = np.array(self.vocabulary.pieces, object)
        for piece, piece_id in vocab.ids_of(kinds.BYTE).items():
            surfaces[piece_id] = bytes.fromhex(piece[3:5]).decode(
                errors="surrogateescape"
            )
        surfaces[np.equal(vocab.kinds, kinds.CONTROL)] = _CONTROL
        surfaces[np.equal(vocab.kinds, kinds.UNKNOWN)] = vocab.unknown_surface
        return surfaces


def _decode_utf8_lossy(raw: re.Match) -> str:
    """Decode escaped bytes as UTF-8, emitting one replacement character per invalid byte."""
    data = raw[0].encode(errors="surrogateescape")
    return data.decode(errors="surrogateescape").translate(_REPLACE_RAW)


def _verify_against_library(
    inputs: Iterable, actual: Iterable, expected: Iterable
) -> None:
    for input_value, actual_value, expected_value in zip(inputs, actual, expected):
        if actual_value != expected_value:
            raise RuntimeError(
                f"the sentencepiece library disagrees on {input_value[:80]!r}"
            )
