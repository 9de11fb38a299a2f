"""Integration tests for the jobs and the pipeline on the sample corpus."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from patronage.llm import jobs, jobs_sql, packing
from patronage.sources.tables import read_stored_parquet
from tests.llm import test_quality, test_repeats, test_secret_scan
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize("job", [jobs.near_duplicate_components, jobs.nearest_vectors])
def test_job_matches_reference_sql(spark, data_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(
            getattr(jobs_sql, job.__name__.upper())
        ).to_arrow_table()
    actual = job(spark, data_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_secret_spans(spark, data_dir, texts):
    rows = jobs.secret_spans(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.n_random for row in rows)
    for row in rows:
        spans = test_secret_scan.find_pattern_spans(texts[row.doc_id])
        formatted = [f"{k}:{a}:{b}" for k, a, b in spans]
        counts = Counter(span[0] for span in spans)
        assert row[1:4] == (counts["assign"], counts["access"], counts["hex"])
        assert row.base_sha256 == sha256(",".join(formatted).encode()).hexdigest()
        assert set(formatted) <= set(row.spans.split(","))


def test_document_quality(spark, data_dir, texts):
    rows = jobs.document_quality(spark, data_dir).collect()
    assert all(row[1:6] == test_quality.brute_force(texts[row.doc_id]) for row in rows)
    assert sum(row.kept for row in rows) > 0.95 * sum(
        not row.base_failed for row in rows
    )


def test_repeated_passages(spark, data_dir, texts):
    expected = [
        (
            n,
            size := len(texts[n].encode()),
            size - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for n, deduped, spans in test_repeats.brute_force(list(texts.items()), 100)
    ]
    assert_same_rows(jobs.repeated_passages(spark, data_dir), expected)


def test_document_shards(spark, data_dir, texts):
    shard_sizes = Counter()
    for row in jobs.document_shards(spark, data_dir).collect():
        text = texts[row.doc_id].encode()
        assert (
            row[1:4] == (len(text) + 1, zlib.crc32(text), "bytes")
            and row.grown_shard is None
        )
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())


def test_source_mix(spark, data_dir):
    rows = jobs.source_mix(spark, data_dir).toPandas()
    sources = rows.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(rows["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()


def test_language_accuracy_on_holdout_set(spark, data_dir):
    labels = jobs.read_table(spark, data_dir, "documents").select("doc_id", "lang")
    rows = jobs.document_languages(spark, data_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.lang_pred != "und"]
    assert np.mean([row.lang_pred == row.lang for row in eval_rows]) > 0.95


def test_packed_pieces(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(packing.get_default_tokenizer_path())
    ids = {
        n: [*tokenizer.encode(t, add_special_tokens=False).ids, 1]
        for n, t in texts.items()
    }
    pieces = jobs.packed_pieces(spark, data_dir).collect()
    for piece in pieces:
        piece_tokens = ids[piece.doc_id][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_tokens, "<u4"))
    n_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert len({piece.sequence_id for piece in pieces}) * 2048 < 1.02 * n_tokens


def run_with_failing_stages(spark, work_dir, *failing_stages):
    """Run the pipeline with the named stages patched to raise InterruptedError."""

    def fail(*args):
        raise InterruptedError

    stages = [
        (name, fail if name in failing_stages else stage)
        for name, stage in corpus_pipeline.STAGES
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, str(work_dir), str(work_dir))


def test_pipeline_applies_every_stage_and_skips_completed_stages_on_resume(
    spark, tmp_path
):
    rows = [(n, generate_text(n, 100), "en", f"source{n % 3}") for n in range(60)]
    # The password is a dummy test value.
    rows += [
        (60, apply_random_edits(generate_text(0, 100), 0, 1)),
        (61, "1 2 3"),
        (62, "my password=swordfish ok"),
    ]
    docs = with_conflicting_columns(documents(spark, rows + make_edge_case_documents()))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(InterruptedError):
        run_with_failing_stages(spark, tmp_path, "mixing")
    sequences = run_with_failing_stages(
        spark, tmp_path, "language_id", "near_duplicates", "secrets"
    ).collect()
    stages = [
        read_stored_parquet(spark, f"{tmp_path}/corpus/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(stage.dtypes == docs.dtypes for stage in stages[:-1])
    raw, identified, deduped, redacted, mixed = (
        Counter(row.doc_id for row in stage.collect()) for stage in (docs, *stages[:-1])
    )
    assert raw - identified == Counter([61, 901, 902, 903, None])
    assert identified - deduped == Counter([60, 906, None]) and redacted == deduped
    assert stages[2].where("doc_id = 62").first()[1:5:3] == ("my [REDACTED] ok", 16)
    assert max(mixed.values()) > 1
    assert (
        Counter(p.doc_id for s in sequences for p in s.pieces if p.start == 0) == mixed
    )

    docs.limit(1).write.parquet(f"{tmp_path}/documents.parquet", "append")
    with pytest.raises(InterruptedError):
        run_with_failing_stages(spark, tmp_path, "language_id")


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
