from importlib.util import find_spec

import numpy as np
import pyarrow as pa
import pytest

from patronage.llm import frames
from patronage.llm.jaccard_join import JaccardJoin
from patronage.llm.kernels import key_blocks
from tests.llm.corpus import documents, apply_random_edits, generate_text
from tests.support import assert_same_rows, session_settings


def test_flush_row_count_is_bounded_with_seven_million_buckets():
    n_buckets = 7_000_000
    n_entries = key_blocks.ENTRIES_PER_BATCH
    keys = np.random.default_rng(0).integers(0, 2**64, n_entries, np.uint64)
    entries = key_blocks.Entries(keys, np.arange(n_entries), np.zeros(n_entries, int))
    coarse_span, fine_span = frames.compute_bucket_spans(n_buckets)
    [blocks] = key_blocks.pack([entries], n_buckets, coarse_span)
    assert len(blocks) < 3000
    refined = pa.Table.from_batches(key_blocks.refine([blocks[:1]], fine_span))
    buckets = (keys >> 32) % n_buckets
    assert (
        refined["bucket"].to_pylist()
        == np.unique(buckets[buckets < coarse_span]).tolist()
    )


def test_multi_stage_shuffle_colocates_matching_keys(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_FAN_OUT", 2)
    rows = [
        (n, apply_random_edits(generate_text(n // 2, 200), n, 1)) for n in range(40)
    ]
    components = (
        JaccardJoin(documents(spark, rows))
        .components()
        .select("doc_id", "component_id")
    )
    assert_same_rows(components, [(n, n - n % 2) for n in range(40)])


def test_small_batches_preserves_session_config(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with session_settings(spark, {config_key: "9m"}):
        with frames.small_batches(spark):
            assert spark.conf.get(config_key) == "9m"
        spark.conf.unset(config_key)
        with frames.small_batches(spark):
            assert spark.conf.get(config_key) == "4m"
        assert spark.conf.get(config_key, None) is None


def test_package_is_not_importable_on_workers(spark):
    probe = spark.sparkContext.parallelize([0], 1).map(
        lambda _: find_spec("patronage") is None
    )
    if not probe.first():
        pytest.skip(
            "the package is installed, so the tests cannot show that workers do without it"
        )
