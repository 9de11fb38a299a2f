"""Jobs that ingest delivered text files and export tables as text.

Deliveries are archived line by line in the `extract_lines` extract. Jobs that read files take a
`files_dir`; if it is omitted, they restore the archive to files and load those.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.numeric import snap_to_zero
from patronage.models import splits
from patronage.models.matrix import CELL_KEY
from patronage.models.popularity import PopularityModel
from patronage.operators.selection import union_all
from patronage.plans.stages import PipelineStages
from patronage.programme.members import is_card_holder
from patronage.programme.visits import deduplicate_locations
from patronage.sources import deliveries, lines
from patronage.sources.catalog import Catalog
from patronage.sources.extracts import ExtractReader
from patronage.sources.schemas import EXTRACT_SCHEMAS
from patronage.sources.tables import store_csv, store_parquet
from patronage.sources.triplets import store_triplets
from patronage.sources.versions import publish
from patronage.workspace import output_folder, pin


def catalog_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Register extracts with headers (one per subdirectory) as views and return load counts."""
    job_dir = output_folder(spark, output_dir, "catalog_load")
    files_dir = files_dir or _restore_archive(
        _read_lines_with_headers(spark, data_dir), job_dir
    )
    catalog = Catalog(lines.scan_extracts(spark, files_dir))
    catalog.register()
    return catalog.summary()


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of extracts with headers, using all values rather than a sample."""
    return Catalog(_read_lines_with_headers(spark, data_dir)).inferred_columns


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Parse postings files into typed rows and quarantine invalid lines."""
    job_dir = output_folder(spark, output_dir, "csv_scan")
    files_dir = files_dir or _restore_archive(
        ExtractReader(spark, data_dir).archived_lines("points"), job_dir
    )
    validation = deliveries.validate_postings(
        lines.scan_text(spark.read, files_dir), delimiter
    )
    store_parquet(validation.rejected, f"{job_dir}/quarantine")
    return validation.accepted


def extract_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each invalid postings line with its position and rejection reason, for the sender."""
    archived_lines = ExtractReader(spark, data_dir).archived_lines("points")
    parsed_df = pin(deliveries.parse_postings(lines.drop_headers(archived_lines)))
    rejected_df = deliveries.CheckedLines.of(parsed_df).rejected
    return store_parquet(
        rejected_df, output_folder(spark, output_dir, "extract_validation")
    )


def file_order_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate delivered locations by code, keeping the first by file name and line number."""
    return deduplicate_locations(
        Catalog(ExtractReader(spark, data_dir).archived_lines("locations"))
    )


def card_holders_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read card holders from the enrollment files; unparseable values become null."""
    catalog = Catalog(ExtractReader(spark, data_dir).archived_lines("enrollment"))
    return catalog.table("enrollment", EXTRACT_SCHEMAS["enrollment"]).filter(
        is_card_holder()
    )


def csv_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extract: str = "customer_detail",
) -> DataFrame:
    """Export an extract losslessly as CSV with a header, then read it back."""
    df = ExtractReader(spark, data_dir)[extract]
    return store_csv(df, output_folder(spark, output_dir, f"csv_sink/{extract}.csv"))


def triplet_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Read headerless `user item rating` files and quarantine invalid lines."""
    job_dir = output_folder(spark, output_dir, "triplet_scan")
    files_dir = files_dir or _restore_archive(
        ExtractReader(spark, data_dir).archived_lines("triplets"), job_dir
    )
    validation = deliveries.validate_triplets(lines.scan_text(spark.read, files_dir))
    store_parquet(validation.rejected, f"{job_dir}/quarantine")
    return validation.accepted


def triplet_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write train and test ratings as triplet files in separate directories and read them back."""
    job_dir = output_folder(spark, output_dir, "triplet_sink")
    split = splits.hold_out_cells(PipelineStages(spark, data_dir).cells)
    split_dfs = [
        store_triplets(split.role(role), f"{job_dir}/{role}").withColumn(
            "split_role", F.lit(role)
        )
        for role in ("train", "test")
    ]
    return union_all(*split_dfs)


def prediction_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write popularity predictions as text, then join them to held-out ratings on user and item."""
    split = splits.hold_out_cells(PipelineStages(spark, data_dir).cells)
    train = split.role("train")
    test = split.role("test")
    job_dir = output_folder(spark, output_dir, "prediction_roundtrip")
    predictions = store_triplets(
        PopularityModel.fit(train).predict(test, train), job_dir, "prediction"
    )
    squared_error = snap_to_zero((F.col("rating") - F.col("prediction")) ** 2)
    return test.join(predictions, CELL_KEY, "left").withColumn(
        "squared_error", squared_error
    )


def _read_lines_with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExtractReader(spark, data_dir)["extract_lines"].filter(
        "extract_name <> 'triplets'"
    )


def _restore_archive(archive: DataFrame, job_dir: str) -> str:
    return publish(
        archive.sparkSession, f"{job_dir}/files", partial(lines.restore_files, archive)
    )
