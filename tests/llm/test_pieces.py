import random
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from patronage.llm import jobs
from patronage.llm.kernels import piece_codec
from patronage.llm.kernels import piece_vocabulary as kinds
from patronage.llm.kernels.piece_codec import SentencePieceCodec
from patronage.llm.pieces import SentencePieceTokenizer, get_default_model_path
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan

FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\n",
    "\t",
    "\0",
    "the",
    "ing",
    "a",
    "é",
    "漢",
    "😀",
    "<s>",
    "<0x41>",
    "7",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_default_model_path())


@pytest.fixture(scope="module")
def codec():
    return SentencePieceCodec(
        Path(get_default_model_path()).read_bytes(), check_every=1
    )


def field(number, value):
    if isinstance(value, float):
        return bytes([number * 8 + 5]) + struct.pack("<f", value)
    if isinstance(value, int):
        return bytes([number * 8, value])
    return bytes([number * 8 + 2, len(value)]) + value


def make_test_model(adds_prefix=True, trims_spaces=False, model_type=2):
    """Build a serialized SentencePiece model with tied scores and every piece type except BYTE."""
    pieces = [
        ("<unk>", 0, kinds.UNKNOWN),
        ("<s>", 0, kinds.CONTROL),
        ("bc", -1, kinds.UNUSED),
    ]
    pieces += [(piece, 0, kinds.USER_DEFINED) for piece in ("[x]", "[x]]", "c▁c")]
    pieces += [
        (piece, -2, kinds.NORMAL) for piece in ("aa", "ab", "▁a", "▁▁", "abc", "a[x]")
    ]
    pieces += [(piece, -3, kinds.NORMAL) for piece in ("aaa", "▁ab", *"abc▁")]
    serialized = (
        field(1, p.encode()) + field(2, float(s)) + field(3, kind)
        for p, s, kind in pieces
    )
    normalizer = field(3, int(adds_prefix)) + field(4, int(trims_spaces))
    options = field(2, field(3, model_type)) + field(3, normalizer)
    return b"".join(field(1, piece) for piece in serialized) + options


def encode_texts(codec, texts):
    return codec.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()


def decoded(codec, id_lists):
    return codec.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6)).map("".join))
)
def test_encode_matches_sentencepiece(codec, library, texts):
    assert encode_texts(codec, texts) == [library.encode(text) for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.sampled_from([0, 1, 28705, 198, 172, 31999]))
    )
)
def test_decode_matches_sentencepiece(codec, library, id_lists):
    assert decoded(codec, id_lists) == [library.decode(ids) for ids in id_lists]


@pytest.mark.parametrize("trims_spaces", [False, True])
@pytest.mark.parametrize("adds_prefix", [False, True])
def test_piece_types_and_options_match_sentencepiece(
    monkeypatch, adds_prefix, trims_spaces
):
    monkeypatch.setattr(piece_codec, "CACHE_SIZE", 20)
    monkeypatch.setattr(piece_codec, "PORTION_BYTES", 300)
    model = make_test_model(adds_prefix, trims_spaces)
    rng = random.Random(0)
    codec = SentencePieceCodec(model, check_every=7)
    library = SentencePieceProcessor(model_proto=model)
    texts = [
        "".join(rng.choices([*"aabc  ▁?é]", "[x]"], k=n % 15)) for n in range(3000)
    ]
    assert encode_texts(codec, texts) == library.encode(texts)
    id_lists = [rng.choices(range(len(library)), k=n % 5) for n in range(3000)]
    assert decoded(codec, id_lists) == [library.decode(ids) for ids in id_lists]


def test_mismatch_with_sentencepiece_raises():
    codec = SentencePieceCodec(make_test_model(), check_every=1000)
    codec._merger.costs["ab"] = 0.0
    with pytest.raises(RuntimeError, match="disagrees"):
        encode_texts(codec, ["a", "baab"])


def test_rejects_non_bpe_models(spark, tmp_path):
    (tmp_path / "unigram.model").write_bytes(make_test_model(model_type=1))
    with pytest.raises(ValueError, match="merge-type"):
        SentencePieceTokenizer(spark, str(tmp_path / "unigram.model"))


def test_round_trips_edge_case_rows_and_very_long_word(spark, library):
    rows = [*make_edge_case_documents(), (1, "a" * 200_001), (2, " " * 999)]
    tokenizer = SentencePieceTokenizer(spark)
    docs = with_conflicting_columns(documents(spark, rows))
    actual = tokenizer.decode(tokenizer.encode(docs)).select(
        "doc_id", "ids", "decoded", "row"
    )
    expected = [
        (n, library.encode(text or ""), text or "", "theirs") for n, text in rows
    ]
    assert_same_rows(actual, expected)
    assert tokenizer.encode(docs.limit(0)).isEmpty()
    null_ids_df = spark.createDataFrame([(None,), ([None, 264],)], "ids array<bigint>")
    assert_same_rows(tokenizer.decode(null_ids_df).select("decoded"), [("",), ("a",)])


def test_round_trip_job_uses_one_python_eval_and_no_shuffle(spark, data_dir, library):
    expected = []
    for row in jobs.read_table(spark, data_dir, "documents").collect():
        ids = library.encode(row.text or "")
        texts = ",".join(map(str, ids)), library.decode(ids)
        expected.append(
            (row.doc_id, len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    report = jobs.piece_round_trip(spark, data_dir)
    plan = physical_plan(report)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert_same_rows(report, expected)
