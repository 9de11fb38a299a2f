"""Individual pipeline steps, for exploring the extracts or debugging unexpected results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions import text
from patronage.models import evaluation, matrix, neighbors, splits
from patronage.models.profiles import Profiles
from patronage.operators.lookup import (
    Lookup,
    left_join_many,
    suffix_overlapping_columns,
)
from patronage.operators.ordering import number_rows
from patronage.operators.selection import keep_first, top_rows
from patronage.plans.stages import PipelineStages
from patronage.programme import merchants, ratings, visits
from patronage.sources.catalog import Catalog
from patronage.sources.extracts import ExtractReader


def points_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the member, timestamp and points earned or spent from each posting."""
    return PipelineStages(spark, data_dir).postings.select(
        "member_id", "point_ts", "points"
    )


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the delivery delay in days to each posting."""
    delay = F.datediff("load_date", F.to_date("point_ts"))
    return PipelineStages(spark, data_dir).postings.withColumn("delay_days", delay)


def postings_by_location_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the postings' `source_id` to `location_code` to match the partner locations table."""
    return PipelineStages(spark, data_dir).postings.withColumnRenamed(
        "source_id", "location_code"
    )


def partner_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all point-earning partner postings, including incomplete and duplicate rows."""
    return (
        PipelineStages(spark, data_dir)
        .postings.filter(visits.is_partner_posting())
        .filter("points > 0")
    )


def all_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-earning card purchases and partner postings for all members, active or not."""
    return visits.filter_earning_postings(PipelineStages(spark, data_dir).postings)


def complete_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings with no null values."""
    return PipelineStages(spark, data_dir).postings.dropna()


def distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of member, points, source and timestamp."""
    return PipelineStages(spark, data_dir).postings.select(*visits.VISIT_KEY).distinct()


def first_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's first posting by load date, breaking ties on the remaining columns."""
    order_by = [
        "load_date",
        "point_ts",
        "points",
        "source_id",
        "point_type_id",
        "description",
    ]
    return keep_first(PipelineStages(spark, data_dir).postings, "member_id", order_by)


def posting_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each posting's channel as `card` for card purchases or `other` for everything else."""
    channel = F.when(visits.is_card_purchase(), "card").otherwise("other")
    return PipelineStages(spark, data_dir).postings.withColumn("channel", channel)


def cohort_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active cohort's postings, regardless of type or sign."""
    stages = PipelineStages(spark, data_dir)
    return stages.cohort.keep(stages.postings)


def outlet_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings that match a known outlet, with the outlet's brand."""
    stages = PipelineStages(spark, data_dir)
    return stages.outlets.join(stages.postings)


def branded_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join postings to their outlet's brand, keeping one row per posting."""
    stages = PipelineStages(spark, data_dir)
    return stages.outlets.join(stages.postings, "left")


def postings_with_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each member's postings to their total posting count."""
    postings = PipelineStages(spark, data_dir).postings
    return Lookup(merchants.count_postings_per_member(postings), "member_id").join(
        postings
    )


def home_and_outlet_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by member city (`city_x`) and outlet city (`city_y`).

    Members and outlets are not deduplicated, so a posting counts once per matching pair of rows.
    """
    extracts = ExtractReader(spark, data_dir)
    member_cities, outlet_cities = suffix_overlapping_columns(
        extracts["customer_detail"].select("member_id", "city"),
        extracts["partner_locations"].selectExpr("location_code AS source_id", "city"),
    )
    postings = extracts["point_postings"]
    with_outlet_city = Lookup(outlet_cities, "source_id").join(postings)
    joined_df = Lookup(member_cities, "member_id").join(
        with_outlet_city, skewed_like=postings
    )
    return joined_df.groupBy("city_x", "city_y").agg(F.count("*").alias("n_postings"))


def postings_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per member."""
    return merchants.count_postings_per_member(PipelineStages(spark, data_dir).postings)


def regular_members(
    spark: SparkSession, data_dir: str, band: tuple[int, int] = merchants.ACTIVITY_BAND
) -> DataFrame:
    """Return the members whose total posting count is within the inclusive range `band`."""
    return postings_per_member(spark, data_dir).filter(
        F.col("n_postings").between(*band)
    )


def members_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all members by descending posting count, which puts house accounts first."""
    order_by = [F.desc("n_postings"), F.asc_nulls_last("member_id")]
    return number_rows(postings_per_member(spark, data_dir), order_by, "activity_rank")


def email_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute rows of members who tend to open email."""
    return ExtractReader(spark, data_dir)["member_attributes"].filter("opens_email")


def member_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join member balances, enrollment and attributes, regardless of monthly status."""
    return PipelineStages(spark, data_dir).members.accounts()


def enrollment_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join enrollment rows to member details."""
    extracts = ExtractReader(spark, data_dir)
    return left_join_many(
        extracts["enrollment"], extracts["customer_detail"], "member_id"
    )


def delivered_member_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered enrollment record's member ID and closure reason as integers or null."""
    catalog = Catalog(ExtractReader(spark, data_dir).archived_lines("enrollment"))
    return catalog.table(
        "enrollment", {"member_id": "bigint", "account_close_key": "int"}
    )


def latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest activity month, which defines the active cohort."""
    status = ExtractReader(spark, data_dir)["quality_activity"]
    return status.select(F.max("activity_period").alias("activity_period"))


def visits_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per active member and brand."""
    return PipelineStages(spark, data_dir).brand_counts


def visit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and distinct brands per active member."""
    return visits.aggregate_member_visits(PipelineStages(spark, data_dir).brand_counts)


def visit_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brand ratings for all active members, without eligibility thresholds."""
    return ratings.compute_brand_ratings(
        PipelineStages(spark, data_dir).brand_counts, min_visits=1, min_brands=1
    )


def labelled_brand_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brand ratings keyed by matrix labels such as `u12` and `m3`, without member IDs."""
    return PipelineStages(spark, data_dir).brand_ratings.select(
        text.id_label("u", "user_id").alias("user_label"),
        text.id_label("m", "item_id").alias("item_label"),
        "rating",
    )


def audience_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand ratings of reachable members, to be scored for a mailing."""
    stages = PipelineStages(spark, data_dir)
    return stages.brand_ratings.join(stages.members.reachable(), "member_id", "semi")


def top_raw_descriptions(
    spark: SparkSession, data_dir: str, limit: int = merchants.TOP_MERCHANTS
) -> DataFrame:
    """Return the most frequent descriptions before any cleaning."""
    counts = merchants.count_by_description(PipelineStages(spark, data_dir).postings)
    order_by = [F.desc("n_postings"), F.asc_nulls_last("description")]
    return top_rows(counts, order_by, limit, "description_rank")


def after_alias_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the merchant alias rules to each raw description."""
    return _apply_rules_of_kind(spark, data_dir, text.ALIAS_KIND)


def after_punctuation_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove only punctuation from each description."""
    return _apply_rules_of_kind(spark, data_dir, "punctuation")


def after_token_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove only province, city and noise tokens from each description."""
    return _apply_rules_of_kind(spark, data_dir, "token")


def after_space_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated spaces in each description, with no other cleaning."""
    return _apply_rules_of_kind(spark, data_dir, "spaces")


def merchant_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top merchants' postings by merchant name, brand and assigned label."""
    transactions = PipelineStages(spark, data_dir).merchant_transactions
    grouped = transactions.groupBy("merchant_name", "brand_code", "merchant")
    return grouped.agg(F.count("*").alias("n_postings"))


def matrix_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users, items and ratings in the catalogue rating matrix."""
    summary = matrix.summary(PipelineStages(spark, data_dir).rating_matrix)
    return summary.select("n_users", "n_items", "n_ratings")


def mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global mean of the catalogue rating matrix, the baseline for every model."""
    return PipelineStages(spark, data_dir).rating_matrix.select(
        F.avg("rating").alias("mean_rating")
    )


def catalogue_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the popularity model's error on each held-out catalogue rating."""
    split = splits.hold_out_users(PipelineStages(spark, data_dir).cells)
    predictions = evaluation.predict_popular(split).drop("model")
    error = F.col("prediction") - F.col("rating")
    scored_df = evaluation.join_ground_truth(split.role("unknown"), predictions)
    return scored_df.withColumns({"error": error, "squared_error": error**2})


def catalogue_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the popularity model's overall error metrics on the catalogue rating matrix."""
    return evaluation.compute_accuracy(catalogue_errors(spark, data_dir))


def neighbors_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's nearest neighbors for all three similarity measures in a single search."""
    profiles = Profiles.of(PipelineStages(spark, data_dir).cells)
    return neighbors.nearest_neighbors(profiles, profiles)


def chance_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's cosine similarity to a random user, as a baseline for unrelated users."""
    return _compute_random_pair_similarity(spark, data_dir, "cosine")


def chance_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of rated items between each user and a random user."""
    return _compute_random_pair_similarity(spark, data_dir, "jaccard")


def chance_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's Pearson correlation with a random user."""
    return _compute_random_pair_similarity(spark, data_dir, "pearson")


def _apply_rules_of_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    stages = PipelineStages(spark, data_dir)
    mapped_df = merchants.map_descriptions_to_merchants(
        stages.postings, text.filter_rules_by_kind(stages.rules, kind)
    )
    return mapped_df.withColumnRenamed("merchant_name", "text")


def _compute_random_pair_similarity(
    spark: SparkSession, data_dir: str, measure: str
) -> DataFrame:
    """Order users randomly and score each against the next; the last user has no successor."""
    cells = PipelineStages(spark, data_dir).cells
    users = splits.with_random_rank(
        cells.select("user_id").distinct(), ["user_id"], splits.USER_SEED
    )
    successors = users.selectExpr(
        "user_id AS neighbor_id", "draw_rank - 1 AS draw_rank"
    )
    pairs = users.join(successors, "draw_rank")
    scores = neighbors.compute_pair_similarities(pairs, Profiles.of(cells), [measure])
    return scores.withColumnRenamed(measure, "similarity")
