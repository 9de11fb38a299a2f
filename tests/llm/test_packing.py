from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronage.llm import packing
from patronage.llm.kernels.open_windows import SequencePacker, Piece
from patronage.llm.kernels.tokens import Encoder
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0    　aé1.'😀", "'s", "<|endoftext|>", "the"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(packing.get_default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


def packed_lengths(packer, lengths):
    pieces = (Piece(n, length, 0, np.zeros(length)) for n, length in enumerate(lengths))
    return [
        [len(piece.ids) for piece in window.pieces] for window in packer.pack(pieces)
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()))
def test_cached_encoder_matches_reference_tokenizer(tokenizer, encoder, texts):
    encoded = encoder.encode(pa.array([text.encode() for text in texts], pa.binary()))
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in encoded] == [encoding.ids for encoding in expected]


def test_packer_uses_best_fit_and_emits_fullest_window_first():
    packer = SequencePacker(length=10, n_open=2, max_padding=10)
    assert packed_lengths(packer, [5, 7, 2, 6, 4, 23]) == [
        [7, 2],
        [6, 4],
        [10],
        [10],
        [5, 3],
    ]


@given(st.lists(st.integers(1, 16)), st.integers(1, 5))
def test_emitted_windows_match_brute_force_best_fit(lengths, n_open):
    open_sizes, closed_sizes = [], []
    for length in lengths:
        candidates = [size for size in open_sizes if size + length <= 16]
        if candidates:
            open_sizes.remove(max(candidates))
        elif len(open_sizes) == n_open:
            closed_sizes.append(max(open_sizes))
            open_sizes.remove(closed_sizes[-1])
        size = max(candidates, default=0) + length
        (closed_sizes if size == 16 else open_sizes).append(size)
    window_sizes = list(
        map(sum, packed_lengths(SequencePacker(16, n_open, max_padding=16), lengths))
    )
    assert window_sizes == closed_sizes + sorted(open_sizes, reverse=True)


@given(st.lists(st.integers(1, 50)), st.integers(1, 5), st.integers(0, 4))
def test_at_most_one_window_exceeds_max_padding(lengths, n_open, max_padding):
    window_sizes = list(
        map(sum, packed_lengths(SequencePacker(16, n_open, max_padding), lengths))
    )
    assert sum(window_sizes) == sum(lengths) and all(0 < n <= 16 for n in window_sizes)
    assert sum(n < 16 - max_padding for n in window_sizes) <= 1


def test_every_token_is_packed_exactly_once(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "FAN_IN", 3)
    rows = [
        (n, generate_text(n, n % 90)) for n in range(300)
    ] + make_edge_case_documents()
    docs = with_conflicting_columns(documents(spark, rows, n_partitions=12))
    sequences = packing.pack_documents(
        docs, length=256, n_open=4, max_padding=4
    ).collect()
    actual = Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            indexed_tokens = enumerate(
                ids[offset : (offset := offset + piece.length)], piece.start
            )
            actual.update(
                (piece.doc_id, piece.doc_tokens, *entry) for entry in indexed_tokens
            )
        assert offset == len(ids) == sequence.n_tokens <= 256
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *entry) for entry in enumerate(ids))
    assert actual == expected
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.n_tokens < 252 for sequence in sequences) <= 1


def test_empty_input(spark):
    assert packing.pack_documents(documents(spark, [])).isEmpty()
