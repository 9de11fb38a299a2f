"""Reports for maintaining the merchant rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.text import (
    ALIAS_KIND,
    Rule,
    filter_rules_by_kind,
    apply_rules_with_trace,
    clean_text,
)
from patronage.operators.ordering import number_rows
from patronage.parallel import spread
from patronage.programme.merchants import count_by_description
from patronage.workspace import pin


def trace_rules(postings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each distinct description with `n_postings`, `merchant_name` and `changed_by`.

    `changed_by` lists the `rule_order` of every rule whose output differed from its input.
    """
    counts = _non_null_description_counts(postings)
    traced = counts.withColumn(
        "trace", apply_rules_with_trace(F.col("description"), rules)
    )
    # Materialize so that downstream filters are not pushed down, which would run the rules twice.
    flattened = pin(traced).select(*counts.columns, "trace.*")
    return flattened.withColumnRenamed("text", "merchant_name")


def count_changes_per_rule(traced: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Count the descriptions and postings each rule changes; zero counts indicate an unused rule."""
    changes = traced.select(F.explode("changed_by").alias("rule_order"), "n_postings")
    counts = _count_descriptions(changes, "rule_order")
    return (
        rule_table.select("rule_order", "rule_kind")
        .join(counts, "rule_order", "left")
        .fillna(0)
    )


def group_by_cleaned_name(postings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count descriptions and postings per cleaned name, applying only the generic rules."""
    counts = _non_null_description_counts(postings)
    cleaned = counts.withColumn("scrubbed", clean_text(F.col("description"), rules))
    return _count_descriptions(cleaned, "scrubbed")


def filter_unaliased(traced: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the traced descriptions that no alias rule changes."""
    alias_orders = F.lit(
        [rule.rule_order for rule in filter_rules_by_kind(rules, ALIAS_KIND)]
    ).cast("array<bigint>")
    return traced.filter(~F.arrays_overlap("changed_by", alias_orders))


def find_fragmented_stems(traced: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Find unaliased cleaned names that map to multiple merchants, ranked by posting count."""
    stem = F.trim(clean_text(F.col("description"), rules)).alias("stem")
    name_counts = (
        filter_unaliased(traced, rules).groupBy(stem, "merchant_name").sum("n_postings")
    )
    stem_counts = name_counts.groupBy("stem").agg(
        F.count_if(F.col("stem") != "").alias("n_names"),
        F.sum("sum(n_postings)").alias("n_postings"),
    )
    fragmented = stem_counts.filter("n_names > 1")
    ranked = number_rows(fragmented, [F.desc("n_postings"), "stem"], "stem_rank")
    return ranked.select("stem_rank", *fragmented.columns)


def _non_null_description_counts(postings: DataFrame) -> DataFrame:
    return spread(
        count_by_description(postings.filter("description IS NOT NULL")), "description"
    )


def _count_descriptions(descriptions: DataFrame, group_key: str) -> DataFrame:
    return descriptions.groupBy(group_key).agg(
        F.count("*").alias("n_descriptions"), F.sum("n_postings").alias("n_postings")
    )
