"""Row selection operators: deduplication, latest-period filtering, top-N and key intersection."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.ordering import SortOrder


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def keep_first(
    df: DataFrame, key: str, order: list[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by `key`, keeping the first row in ascending `order` and adding per-key aggregates.

    Nulls in the retained row are preserved. Rows with a null key form a single group.
    """
    value_cols = [name for name in df.columns if name != key]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order)).alias("_first")
    agg_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    deduplicated = df.groupBy(key).agg(first_row, *agg_cols)
    return deduplicated.select(key, "_first.*", *aggregates).select(
        *df.columns, *aggregates
    )


def filter_to_max(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` equals its global maximum."""
    return df.filter(F.col(column) == df.select(F.max(column)).scalar())


def top_rows(df: DataFrame, order: SortOrder, limit: int, rank_col: str) -> DataFrame:
    """Return the top `limit` rows by `order`, ranked from 1. The limit runs before the window."""
    top_df = df.orderBy(*order).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*"
    )


def top_per_group(
    df: DataFrame, keys: list[str], order: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the top `limit` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so large groups are truncated map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def intersect_keys(key: str, *dfs: DataFrame) -> DataFrame:
    """Return the distinct non-null keys present in every DataFrame.

    Using one aggregation instead of a chain of joins requires only a single shuffle, and partial
    aggregation deduplicates the keys within each partition first.
    """
    tagged_keys = union_all(
        *(df.select(key, F.lit(1 << bit).alias("_frame")) for bit, df in enumerate(dfs))
    )
    key_bitmasks = (
        tagged_keys.dropna(subset=[key])
        .groupBy(key)
        .agg(F.bit_or("_frame").alias("_frames"))
    )
    return key_bitmasks.filter(F.bit_count("_frames") == len(dfs)).select(key)
