import gzip
from base64 import b32encode
from hashlib import sha1

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from patronage.llm import jobs
from patronage.llm.kernels.warc_format import WarcWriter, dechunk, parse_files
from patronage.llm.warc import read_warc, write_warc
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan

PAGES = pa.schema({"page_id": pa.int64(), "html": pa.string(), "url": pa.string()})


def pages(rows):
    return pa.Table.from_pylist([dict(zip(PAGES.names, row)) for row in rows], PAGES)


def segments(page_id):
    payload = generate_text(page_id, 60).encode()
    writer = WarcWriter(
        "2020-01-01T00:00:00Z", segment_bytes=100, chunk_bytes=33, gzip_level=1
    )
    return list(
        writer.records(str(page_id), page_id, "u", sha1(payload).hexdigest(), payload)
    )


def test_payloads_round_trip_when_segments_span_files(spark, tmp_path):
    edge_case_text = "WARC/1.1\r\n\r\n0\r\n\r\n😀\x00"
    rows = [
        (
            n,
            generate_text(n, 30 * n) + edge_case_text,
            f"http://example.org/{n} \r\nX: é",
        )
        for n in range(9)
    ]
    output_dir = tmp_path / "archives"
    df = with_conflicting_columns(spark.createDataFrame(pages(rows)))
    write_warc(df, str(output_dir), segment_bytes=200, chunk_bytes=77, file_bytes=600)
    files = list(output_dir.glob("part-*.warc.gz"))
    assert len(files) > 10
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    expected = [
        (n, html.encode(), f"http://example.org/{n}%20%0D%0AX:%20é")
        for n, html, _ in rows
    ]
    assert_same_rows(
        read_warc(spark, str(output_dir)).select("page_id", "payload", "url"), expected
    )


def test_reports_corruption_per_record(spark, tmp_path):
    # The archives are deliberately corrupted.
    valid, missing_middle, missing_last, bad_length, bad_framing, bad_digest = map(
        segments, range(6)
    )
    del missing_middle[2], missing_last[-1]
    bad_length[-1] = bad_length[-1].replace(b"Total-Length: ", b"Total-Length: 1")
    bad_framing[1] = bad_framing[1].replace(b"\r\n21\r\n", b"\r\n22\r\n")
    bad_digest[1] = bad_digest[1][:-30] + bad_digest[1][-30:].swapcase()
    records = (
        valid[::-1]
        + missing_middle
        + missing_last
        + bad_length
        + bad_framing
        + bad_digest
        + valid[:2]
    )
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]) + valid[0][:-20])
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    rows_by_id = {row.page_id: row for row in read_warc(spark, str(tmp_path)).collect()}
    assert "a.warc is damaged" in rows_by_id.pop(None).problem
    assert [(rows_by_id[n].problem, rows_by_id[n].payload) for n in range(6)] == [
        (None, generate_text(0, 60).encode()),
        ("missing or conflicting segments", None),
        ("missing or conflicting segments", None),
        ("wrong total length", None),
        ("broken chunk framing", None),
        ("wrong payload digest", None),
    ]


def test_parser_reassembles_only_records_contained_in_one_file():
    complete, reversed_order, split = map(segments, range(3))
    archive = b"".join(complete + reversed_order[::-1] + split[:2])
    [batch] = parse_files([pa.record_batch({"path": ["a.warc"], "content": [archive]})])
    assert batch["n_segments"].to_pylist() == [
        len(complete),
        len(reversed_order),
        None,
        None,
    ]
    assert batch["content"].to_pylist()[:2] == [
        generate_text(n, 60).encode() for n in range(2)
    ]


def test_parses_archives_once_and_ignores_duplicate_segments(spark, tmp_path):
    complete, split = map(segments, range(2))
    (tmp_path / "a.warc").write_bytes(b"".join(complete + split[:2]))
    (tmp_path / "b.warc").write_bytes(b"".join(split[2:] + complete[:2]))
    result_df = read_warc(
        spark, str(tmp_path), "page_id", F.length("payload").alias("size"), "problem"
    )
    assert result_df.columns == ["page_id", "size", "problem"]
    assert "binaryFile" not in physical_plan(result_df)
    assert_same_rows(
        result_df, [(n, len(generate_text(n, 60).encode()), None) for n in range(2)]
    )


def test_archives_are_not_renamed_when_suffix_is_none(spark, tmp_path):
    write_warc(
        spark.createDataFrame(pages([(1, "abc")])), f"{tmp_path}/out", suffix=None
    )
    assert not list(tmp_path.glob("out/*.warc.gz"))
    assert_same_rows(
        read_warc(spark, f"{tmp_path}/out", "page_id", "payload"), [(1, b"abc")]
    )


@pytest.mark.parametrize(
    ("body", "data"),
    [
        (
            b"A;name=value\r\n0123456789\r\n1\r\n!\r\n0\r\nExpires: never\r\n\r\n",
            b"0123456789!",
        ),
        (b"0\r\n\r\n", b""),
        (b"3\r\nabc\r\n", None),
        (b"-1\r\n\r\n0\r\n\r\n", None),
    ],
)
def test_chunk_framing(body, data):
    assert dechunk(body) == data


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "rows", [[], make_edge_case_documents() + [(n, "common") for n in range(40, 0, -1)]]
)
def test_duplicate_payloads_become_revisit_records_of_smallest_id(
    spark, tmp_path, rows
):
    pq.write_table(pages(rows), tmp_path / "pages.parquet")
    canonical_ids, expected = {}, []
    for page_id, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", canonical_ids[payload])
            if payload in canonical_ids
            else ("response", None)
        )
        digest = b32encode(sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref, None))
        canonical_ids.setdefault(payload, page_id)
    assert_same_rows(
        jobs.warc_round_trip(spark, str(tmp_path)).drop("n_segments"), expected
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    df = spark.createDataFrame(
        pages([(1, "abc"), (1, "abc"), (2, "abcd"), (3, "abcd")])
    )
    write_warc(df, f"{tmp_path}/out", min_revisit_bytes=4, segment_bytes=20)
    result_df = read_warc(spark, f"{tmp_path}/out").select("page_id", "record_type")
    assert_same_rows(
        result_df, [(1, "response"), (1, "response"), (2, "response"), (3, "revisit")]
    )
