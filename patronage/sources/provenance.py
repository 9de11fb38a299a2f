"""Input fingerprints for checking that a job's existing output was built from the same inputs."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources.folders import make_folder, subfolders


def fingerprint(*values: object) -> str:
    """Return a short hash of settings, paths and other fingerprints."""
    return sha256(repr(values).encode()).hexdigest()[:20]


def fingerprint_rows(df: DataFrame) -> str:
    """Fingerprint a DataFrame's contents, independent of row order."""
    return fingerprint(
        *df.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38)"))).first()
    )


def fingerprint_files(spark: SparkSession, paths: list[str]) -> str:
    """Fingerprint files under `paths` by path, size and modification time, without opening them."""
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return fingerprint_rows(files.select("path", "length", "modificationTime"))


def record_or_verify_inputs(
    spark: SparkSession, folder: str, input_fingerprint: str
) -> None:
    """Record the input fingerprint for `folder`, or raise if a different one is already recorded."""
    recorded_fingerprints = subfolders(spark, f"{folder}/_inputs")
    if not recorded_fingerprints:
        make_folder(spark, f"{folder}/_inputs/{input_fingerprint}")
    elif recorded_fingerprints != [input_fingerprint]:
        raise ValueError(
            f"{folder} holds work on other inputs or settings; use a new output_dir"
        )
