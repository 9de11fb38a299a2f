"""Jobs that clean card descriptions, rank and rate merchants, and maintain the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession

from patronage.plans.stages import PipelineStages
from patronage.programme import (
    estimates,
    merchants,
    ratings,
    rule_mining,
    rule_upkeep,
    visits,
)
from patronage.programme.merchants import ACTIVITY_BAND, TOP_MERCHANTS
from patronage.programme.settings import DEFAULT_PROGRAMME, ProgrammeConfig
from patronage.sources.tables import store_csv
from patronage.workspace import output_folder


def canonical_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw description to a canonical merchant name using the ordered rewrite rules."""
    stages = PipelineStages(spark, data_dir)
    return merchants.map_descriptions_to_merchants(stages.postings, stages.rules)


def top_merchants(
    spark: SparkSession, data_dir: str, limit: int = TOP_MERCHANTS
) -> DataFrame:
    """Return the cleaned merchant names with the most earning postings in the active cohort."""
    stages = PipelineStages(spark, data_dir)
    counts = merchants.name_counts(
        merchants.map_descriptions_to_merchants(stages.earning, stages.rules)
    )
    return merchants.rank_names(counts, limit)


def merchant_transactions(
    spark: SparkSession, data_dir: str, limit: int = TOP_MERCHANTS
) -> DataFrame:
    """Return earning postings at the top merchants, with partner postings labelled by brand."""
    return PipelineStages(spark, data_dir, limit).merchant_transactions


def activity_band(
    spark: SparkSession, data_dir: str, band: tuple[int, int] = ACTIVITY_BAND
) -> DataFrame:
    """Return distinct merchant visits for members whose posting count is within `band`."""
    return PipelineStages(spark, data_dir, activity_band=band).band_visits


def activity_histogram(
    spark: SparkSession, data_dir: str, band: tuple[int, int] = ACTIVITY_BAND
) -> DataFrame:
    """Compute the exact distribution of postings per member, for choosing the activity band."""
    return merchants.compute_activity_distribution(
        PipelineStages(spark, data_dir).merchant_transactions, band
    )


def merchant_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = TOP_MERCHANTS,
    band: tuple[int, int] = ACTIVITY_BAND,
    min_visits: int = ratings.MIN_MERCHANT_VISITS,
    max_visits: int | None = None,
    programme: ProgrammeConfig = DEFAULT_PROGRAMME,
    text_na: bool = False,
) -> DataFrame:
    """Export members' implicit ratings (0 to 10) for the top merchants as CSV."""
    stages = PipelineStages(
        spark, data_dir, limit, band, programme=programme, text_na=text_na
    )
    ratings_df = ratings.compute_merchant_ratings(
        stages.band_visits, min_visits, max_visits
    )
    indexed_ratings = ratings.with_matrix_ids(ratings_df, "merchant")
    return store_csv(
        indexed_ratings, output_folder(spark, output_dir, "merchant_ratings")
    )


def merchant_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise member overlap among the top merchants and partner brands."""
    return merchants.compute_member_overlap(
        PipelineStages(spark, data_dir).merchant_transactions
    )


def description_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group descriptions that match after stripping digits, punctuation, locations and noise codes."""
    stages = PipelineStages(spark, data_dir)
    return rule_upkeep.group_by_cleaned_name(stages.postings, stages.rules)


def rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the descriptions and postings each rule changes, to find unused or overly broad rules."""
    stages = PipelineStages(spark, data_dir)
    rule_trace = rule_upkeep.trace_rules(stages.postings, stages.rules)
    return rule_upkeep.count_changes_per_rule(
        rule_trace, stages.extracts["merchant_rules"]
    )


def unruled_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants that still have multiple name variants as candidates for new rules."""
    stages = PipelineStages(spark, data_dir)
    rule_trace = rule_upkeep.trace_rules(stages.earning, stages.rules)
    return rule_upkeep.find_fragmented_stems(rule_trace, stages.rules)


def merchant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cleaned card description to its most likely merchant."""
    return _card_name_groups(PipelineStages(spark, data_dir))


def merchant_rule_mining(
    spark: SparkSession, data_dir: str, min_names: int = rule_mining.MIN_NAMES
) -> DataFrame:
    """Propose rules that merge long-tail card descriptions by merchant, highest impact first.

    The first four columns can be appended directly to `merchant_rules`. The others show each
    rule's impact and whether it would also match another merchant's names.
    """
    stages = PipelineStages(spark, data_dir)
    return rule_mining.propose_rules(_card_name_groups(stages), stages.rules, min_names)


def approx_top_merchants(
    spark: SparkSession, data_dir: str, limit: int = TOP_MERCHANTS
) -> DataFrame:
    """Estimate the most frequent cleaned names in fixed memory, regardless of cardinality."""
    stages = PipelineStages(spark, data_dir)
    return estimates.estimate_top_names(stages.earning, stages.rules, limit)


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active members per merchant, by month and overall (month 0)."""
    stages = PipelineStages(spark, data_dir)
    return estimates.estimate_member_reach(stages.earning, stages.rules)


def _card_name_groups(stages: PipelineStages) -> DataFrame:
    purchases = stages.postings.filter(visits.is_card_purchase())
    counts = merchants.name_counts(
        merchants.map_descriptions_to_merchants(purchases, stages.rules)
    )
    return rule_mining.group_names(counts, stages.rules)
