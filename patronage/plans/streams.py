"""Streaming jobs. Each processes the files that have arrived since its last run, then stops.

Use the same `output_dir` for every run of a job, and set `landing_dir` to where files arrive.
Without `landing_dir`, the job backfills by replaying the stored extract in delivery batches.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.lookup import Lookup
from patronage.parallel import run_concurrently
from patronage.plans.stages import PipelineStages
from patronage.programme.visits import VISIT_COLUMNS
from patronage.sources.batch_store import BatchStore
from patronage.sources.extracts import ExtractReader
from patronage.streaming import arrivals, cohort, ingest, merchants, visits
from patronage.streaming.runner import run_available_now
from patronage.workspace import output_folder


def stream_extract_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest each postings file exactly once, quarantine invalid lines, and report per file."""
    store = BatchStore(spark, output_folder(spark, output_dir, "stream_extract_ingest"))
    if landing_dir:
        line_stream = arrivals.stream_landing_lines(spark, landing_dir)
    else:
        extracts = ExtractReader(spark, data_dir)
        line_stream = arrivals.replay_lines(
            extracts, "points", f"{store.folder}/backfill"
        )
    run_available_now(ingest.ingest_postings(line_stream, store))
    return ingest.build_load_report(store)


def stream_partner_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Maintain the table of distinct partner visits, handling late and duplicate postings."""
    stages = PipelineStages(spark, data_dir)
    store = BatchStore(spark, output_folder(spark, output_dir, "stream_partner_visits"))
    run_available_now(
        visits.maintain_visits(*_load_visit_inputs(stages, store, landing_dir), store)
    )
    return store.read(visits.VISITS).select(*VISIT_COLUMNS)


def stream_brand_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Maintain brand ratings, recomputing all of a member's ratings on each new visit."""
    stages = PipelineStages(spark, data_dir)
    store = BatchStore(spark, output_folder(spark, output_dir, "stream_brand_ratings"))
    run_available_now(
        visits.maintain_ratings(*_load_visit_inputs(stages, store, landing_dir), store)
    )
    return store.read(visits.RATINGS)


def stream_daily_brand_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Maintain daily visit, member and point totals per brand, with no cutoff for late data."""
    stages = PipelineStages(spark, data_dir)
    store = BatchStore(
        spark, output_folder(spark, output_dir, "stream_daily_brand_visits")
    )
    run_available_now(
        visits.maintain_daily_totals(
            *_load_visit_inputs(stages, store, landing_dir), store
        )
    )
    return store.read(visits.DAILY_TOTALS)


def stream_top_merchants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Normalize incoming descriptions and maintain the published list of top merchants."""
    stages = PipelineStages(spark, data_dir)
    store = BatchStore(spark, output_folder(spark, output_dir, "stream_top_merchants"))
    inputs = run_concurrently(
        spark,
        lambda: _read_postings_stream(stages, store, landing_dir),
        lambda: stages.cohort,
        lambda: stages.rules,
    )
    run_available_now(merchants.maintain_top_merchants(*inputs, store))
    return store.read(merchants.TOP_MERCHANTS)


def stream_active_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Maintain the active cohort table as monthly status rows arrive."""
    stages = PipelineStages(spark, data_dir)
    store = BatchStore(spark, output_folder(spark, output_dir, "stream_active_cohort"))
    quarter = F.expr("activity_period DIV 100 * 10 + (activity_period % 100 + 2) DIV 3")
    status_stream = _read_extract_stream(
        stages, "quality_activity", quarter, store, landing_dir
    )
    run_available_now(
        cohort.maintain_cohort(
            status_stream, Lookup(stages.members.on_file(), "member_id"), store
        )
    )
    return store.read(cohort.COHORT)


def _load_visit_inputs(
    stages: PipelineStages, store: BatchStore, landing_dir: str | None
) -> list:
    return run_concurrently(
        stages.spark,
        lambda: _read_postings_stream(stages, store, landing_dir),
        lambda: stages.cohort,
        lambda: stages.outlets,
    )


def _read_postings_stream(
    stages: PipelineStages, store: BatchStore, landing_dir: str | None
) -> DataFrame:
    return _read_extract_stream(
        stages, "point_postings", F.trunc("load_date", "quarter"), store, landing_dir
    )


def _read_extract_stream(
    stages: PipelineStages,
    extract_name: str,
    batch_key: Column,
    store: BatchStore,
    landing_dir: str | None,
) -> DataFrame:
    if landing_dir:
        return arrivals.stream_landing_rows(stages.spark, landing_dir, extract_name)
    return arrivals.replay_rows(
        stages.extracts, extract_name, batch_key, f"{store.folder}/backfill"
    )
