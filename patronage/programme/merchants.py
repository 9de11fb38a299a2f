"""Derive visits to the top merchants from free-text card transaction descriptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.text import PARTNER_PREFIX, Rule, merchant_label, apply_rules
from patronage.kernels.overlap import count_shared
from patronage.operators.lookup import Lookup, Skew
from patronage.operators.ordering import with_running_totals
from patronage.operators.selection import top_rows
from patronage.parallel import spread
from patronage.workspace import pin

TOP_MERCHANTS = 150
# Inclusive range of posting counts within which members are considered comparable.
ACTIVITY_BAND = (100, 200)


def count_by_description(postings: DataFrame) -> DataFrame:
    """Count postings per distinct description, including null."""
    return postings.groupBy("description").agg(F.count("*").alias("n_postings"))


def map_descriptions_to_merchants(
    postings: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return each distinct description with its `merchant_name` and `n_postings`.

    Descriptions are heavily duplicated, so aggregating first avoids most regex evaluation.
    """
    merchant_name = apply_rules(F.col("description"), rules).alias("merchant_name")
    counts = spread(count_by_description(postings), "description")
    return counts.select("description", merchant_name, "n_postings")


def name_counts(mapped_descriptions: DataFrame) -> DataFrame:
    """Sum `n_postings` per merchant name from the output of `map_descriptions_to_merchants`."""
    return mapped_descriptions.groupBy("merchant_name").agg(
        F.sum("n_postings").alias("n_postings")
    )


def rank_names(
    counts: DataFrame, limit: int = TOP_MERCHANTS, count_col: str = "n_postings"
) -> DataFrame:
    """Rank the `limit` most frequent merchant names, breaking ties by name with nulls last."""
    order_by = [F.desc(count_col), F.asc_nulls_last("merchant_name")]
    return top_rows(counts, order_by, limit, "merchant_rank")


def build_top_merchant_lookup(
    postings: DataFrame, rules: Sequence[Rule], limit: int = TOP_MERCHANTS
) -> Lookup:
    """Build a lookup from description to `merchant_name` for the top merchants."""
    mapped_descriptions = pin(map_descriptions_to_merchants(postings, rules))
    top_names = rank_names(name_counts(mapped_descriptions), limit).select(
        F.col("merchant_name").alias("top_name")
    )
    top_descriptions = mapped_descriptions.join(
        F.broadcast(top_names), F.expr("merchant_name <=> top_name"), "semi"
    )
    return Lookup(top_descriptions.drop("n_postings"), "description", null_safe=True)


def label_transactions(
    postings: DataFrame,
    descriptions: Lookup,
    outlets: Lookup,
    partner_prefix: str = PARTNER_PREFIX,
    skewed_like: Skew = None,
) -> DataFrame:
    """Filter to postings that match `descriptions` and label each with its merchant or brand."""
    matched_postings = descriptions.join(postings, skewed_like=skewed_like)
    label = merchant_label(F.col("merchant_name"), F.col("brand_code"), partner_prefix)
    return outlets.join(matched_postings, "left", skewed_like=skewed_like).withColumn(
        "merchant", label
    )


def count_postings_per_member(transactions: DataFrame) -> DataFrame:
    """Count postings per member, including duplicates."""
    return transactions.groupBy("member_id").agg(F.count("*").alias("n_postings"))


def in_band(
    transactions: DataFrame, band: tuple[int, int] = ACTIVITY_BAND
) -> DataFrame:
    """Return members whose `n_postings`, including duplicates, is within the activity band."""
    return count_postings_per_member(transactions).filter(
        F.col("n_postings").between(*band)
    )


def compute_activity_distribution(
    transactions: DataFrame, band: tuple[int, int] = ACTIVITY_BAND
) -> DataFrame:
    """Count members per posting count, with cumulative member and posting totals."""
    posting_counts = count_postings_per_member(transactions)
    histogram = posting_counts.groupBy("n_postings").agg(
        F.count("*").alias("n_members")
    )
    cumulative = with_running_totals(
        histogram,
        ["n_postings"],
        members_up_to=F.col("n_members"),
        postings_up_to=F.col("n_members") * F.col("n_postings"),
    )
    return cumulative.withColumn("in_band", F.col("n_postings").between(*band))


def compute_member_overlap(transactions: DataFrame) -> DataFrame:
    """Compute member overlap and Jaccard similarity for merchant pairs that share a member.

    Label cardinality is bounded by the top merchant list. Each task computes the Gram matrix of its
    binary member-label matrix, which avoids exploding members into merchant pairs.
    """
    member_merchants = (
        transactions.filter("merchant IS NOT NULL")
        .select("member_id", "merchant")
        .distinct()
    )
    label_sets = member_merchants.groupBy("member_id").agg(
        F.collect_list("merchant").alias("labels")
    )
    partial_counts = label_sets.select("labels").mapInArrow(
        count_shared, "x string, y string, n bigint"
    )
    pair_counts = pin(partial_counts.groupBy("x", "y").agg(F.sum("n").alias("n")))

    member_counts = pair_counts.filter("x = y").select("x", "n")
    return (
        pair_counts.filter("x < y")
        .toDF("merchant_x", "merchant_y", "members_both")
        .join(member_counts.toDF("merchant_x", "members_x"), "merchant_x")
        .join(member_counts.toDF("merchant_y", "members_y"), "merchant_y")
        .select("merchant_x", "merchant_y", "members_x", "members_y", "members_both")
        .withColumn(
            "jaccard", F.expr("members_both / (members_x + members_y - members_both)")
        )
    )
