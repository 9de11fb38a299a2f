"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from patronage.operators.lookup import Lookup
from patronage.parallel import run_concurrently
from patronage.plans import brands, files, merchants, postings
from patronage.workspace import pin
from tests.support import physical_plan


@pytest.fixture
def plans(monkeypatch):
    """Record the physical plan of every checkpointed DataFrame."""
    recorded_plans = []
    checkpoint = DataFrame.checkpoint

    def checkpoint_spy(df):
        recorded_plans.append(physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_spy)
    return recorded_plans


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", [postings.dense_ids, postings.sorted_postings_export])
def test_row_numbering_avoids_single_partition_shuffle(spark, awkward_dir, plans, job):
    final_plan = physical_plan(job(spark, awkward_dir))
    assert "rangepartitioning" in plans[0] and "SinglePartition" not in "".join(
        [*plans, final_plan]
    )


def test_partner_visits_pushes_down_filters_and_prunes_columns(spark, awkward_dir):
    plan = physical_plan(brands.partner_visits(spark, awkward_dir), "formatted")
    [filters], [schema] = (
        re.findall(f"{name}: .*", plan) for name in ("PushedFilters", "ReadSchema")
    )
    assert (
        "EqualTo(point_type_id,1282)" in filters and "GreaterThan(points,0)" in filters
    )
    assert "description" not in schema and "load_date" not in schema


@pytest.mark.parametrize("job", [files.csv_scan, files.catalog_load])
def test_raw_text_is_parsed_in_single_scan(spark, awkward_dir, plans, job):
    job(spark, awkward_dir)
    [scan_plan] = (plan for plan in plans if "FileScan text" in plan)
    assert [plan for plan in plans if "regexp_extract_all" in plan] == [scan_plan]


@pytest.mark.usefixtures("as_if_large")
def test_merchant_ratings_samples_postings_once(spark, awkward_dir, plans):
    merchants.merchant_ratings(spark, awkward_dir)
    assert sum("Sample" in plan and "FileScan" in plan for plan in plans) == 1


def test_lookup_reuses_existing_checkpoint(spark, plans):
    assert Lookup(pin(spark.range(3)), "id").n_rows == 3 and len(plans) == 1


def test_run_concurrently_propagates_local_properties(spark):
    sc = spark.sparkContext
    pool_property = "spark.scheduler.pool"
    sc.setLocalProperty(pool_property, "nightly")
    try:
        results = run_concurrently(
            spark, lambda: 1, lambda: sc.getLocalProperty(pool_property)
        )
    finally:
        sc.setLocalProperty(pool_property, None)
    assert results == [1, "nightly"]
