"""Compute member ratings from the stored extracts combined with newly delivered files."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.lookup import Lookup
from patronage.operators.selection import union_all
from patronage.parallel import run_concurrently
from patronage.plans.stages import PipelineStages
from patronage.programme import visits
from patronage.programme.settings import ProgrammeConfig
from patronage.sources import deliveries, lines
from patronage.sources.catalog import Catalog
from patronage.sources.schemas import DELIVERED_POSTING_COLUMNS
from patronage.sources.tables import store_parquet
from patronage.sources.versions import publish
from patronage.workspace import output_folder


class _ExtractsWithDeliveries(PipelineStages):
    """Pipeline stages that append delivered postings and prefer delivered over stored locations."""

    def __init__(self, spark: SparkSession, data_dir: str, files_dir: str, **options):
        super().__init__(spark, data_dir, **options)
        raw_lines = lines.scan_extracts(spark, files_dir)
        posting_lines = raw_lines.filter("extract_name = 'points'").drop("extract_name")
        self.checked, self.locations = run_concurrently(
            spark,
            lambda: deliveries.validate_postings(posting_lines),
            lambda: Catalog(raw_lines.filter("extract_name = 'locations'")),
        )

    @property
    def postings(self) -> DataFrame:
        posting_dfs = super().postings, self.checked.accepted
        return union_all(*(df.select(*DELIVERED_POSTING_COLUMNS) for df in posting_dfs))

    @cached_property
    def outlets(self) -> Lookup:
        columns = "location_code", "brand_code"
        stored_df = self.extracts["partner_locations"].selectExpr(
            *columns, "array(1, row_order)"
        )
        new_df = visits.deduplicate_locations(self.locations).selectExpr(
            *columns, "array(0L) row_order"
        )
        return visits.build_outlet_brand_lookup(new_df.union(stored_df))


def delivery_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
    programme: ProgrammeConfig = ProgrammeConfig(require_is_active=True),
    text_na: bool = False,
) -> DataFrame:
    """Write brand and merchant ratings that include newly delivered files.

    `files_dir` contains the `points` and `locations` subdirectories and defaults to the archived
    deliveries. `NA` in those files is always read as null; `text_na` enables the same for stored
    CSV extracts. Invalid lines are quarantined. The `brand` and `merchant` output subdirectories
    can each be used as a `ratings_dir`.
    """
    job_dir = output_folder(spark, output_dir, "delivery_ratings")
    if files_dir is None:
        archive = PipelineStages(spark, data_dir).extracts["extract_lines"]
        delivery_lines = archive.filter("extract_name IN ('points', 'locations')")
        files_dir = publish(
            spark, f"{job_dir}/files", partial(lines.restore_files, delivery_lines)
        )
    stages = _ExtractsWithDeliveries(
        spark, data_dir, files_dir, programme=programme, text_na=text_na
    )
    run_concurrently(
        spark,
        lambda: store_parquet(stages.checked.rejected, f"{job_dir}/quarantine/points"),
        lambda: store_parquet(
            stages.locations.rejected(), f"{job_dir}/quarantine/locations"
        ),
        stages.cohort_and_outlets,
    )

    def write_ratings(name: str, ratings: DataFrame, item_col: str) -> DataFrame:
        df = store_parquet(ratings, f"{job_dir}/{name}").withColumnRenamed(
            item_col, "item_name"
        )
        return df.selectExpr(f"'{name}' AS rating_set", "*")

    rating_dfs = run_concurrently(
        spark,
        lambda: write_ratings("brand", stages.brand_ratings, "brand_code"),
        lambda: write_ratings("merchant", stages.merchant_ratings, "merchant"),
    )
    return union_all(*rating_dfs)
