"""Read and write headerless `user item value` files, the exchange format of factorization tools."""

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.versions import publish

_CSV_OPTIONS = {"sep": " ", "nullValue": "NA"}


def store_triplets(
    df: DataFrame, folder: str, value_column: str = "rating"
) -> DataFrame:
    """Write `df` as triplets, superseding the previous version, and read it back."""
    spark = df.sparkSession
    triplets = df.select("user_id", "item_id", value_column)
    path = publish(spark, folder, triplets.write.options(**_CSV_OPTIONS).csv)
    return read_triplets(spark, path, value_column)


def read_triplets(
    spark: SparkSession, path: str, value_column: str = "rating"
) -> DataFrame:
    """Read triplet files known to be valid. For deliveries, use `deliveries.validate_triplets`."""
    schema = f"user_id bigint, item_id bigint, {value_column} double"
    return spark.read.options(**_CSV_OPTIONS).csv(path, schema, mode="FAILFAST")
