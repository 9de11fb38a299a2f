from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from patronage.functions.text import Rule, apply_rules
from patronage.plans import brands, members, members_sql, merchants
from patronage.plans.stages import PipelineStages
from patronage.programme import rule_mining
from patronage.programme.merchants import name_counts, map_descriptions_to_merchants
from patronage.sources.extracts import MAX_RULES
from tests.support import assert_matches_sql, assert_same_rows, write_extracts


def test_brand_ratings_match_hand_computed_values(spark, tmp_path):
    visit_counts = {
        10: (2, 1, 1),
        20: (5, 5, 0),
        30: (1, 1, 1),
        40: (1, 3, 12),
        50: (1, 1, 0),
    }
    start_time = datetime(2025, 1, 1)
    delivery_date = date(2025, 1, 2)
    postings = [
        (
            member,
            5,
            location,
            1282,
            start_time + timedelta(seconds=visit),
            None,
            delivery_date,
        )
        for member, counts in visit_counts.items()
        for location, count in enumerate(counts, start=1)
        for visit in range(count)
    ]
    extracts_dir = write_extracts(
        tmp_path,
        point_postings=[
            *postings,
            postings[0],
            (50, 5, 3, 1282, None, None, delivery_date),
        ],
        account_balance=[(member, 0) for member in visit_counts],
        enrollment=[(member, 0, True, True, True) for member in visit_counts],
        member_attributes=[(member, True, True, 0, 0) for member in visit_counts] * 2,
        quality_activity=[
            (member, 202501, True, True, True, True) for member in visit_counts
        ],
        partner_locations=[
            (code, code, brand, None, None) for code, brand in enumerate("ABC", 1)
        ],
    )
    ratings = {10: (5.0, 2.5, 2.5), 30: (3.33, 3.33, 3.33), 40: (0.62, 1.88, 7.5)}
    expected = [
        (member, brand, ratings[member][item - 1], user, item)
        for user, member in enumerate(ratings, start=1)
        for item, brand in enumerate("ABC", start=1)
    ]
    assert_same_rows(brands.brand_ratings(spark, extracts_dir), expected)


def test_active_cohort_can_require_is_active(spark, awkward_dir):
    is_active_sql = "SELECT member_id FROM member_attributes WHERE is_active"
    cohort_df = members.active_cohort(spark, awkward_dir, require_is_active=True)
    assert_matches_sql(
        cohort_df, f"{members_sql.ACTIVE_COHORT} INTERSECT {is_active_sql}", awkward_dir
    )


def test_universal_dataset_can_deduplicate_locations(spark, awkward_dir):
    wide_df = members.universal_dataset(spark, awkward_dir, dedupe_locations=True)
    assert_matches_sql(wide_df, members_sql.DEDUPED_UNIVERSAL_DATASET, awkward_dir)
    assert_matches_sql(
        spark.table("customer_detail"), "FROM customer_detail", awkward_dir
    )


@pytest.mark.parametrize("job", [merchants.canonical_merchant, merchants.rule_impact])
def test_merchant_jobs_support_max_rule_count(spark, tmp_path, job):
    rules = [(i, "alias", f"^{i}$", str(i + 1)) for i in range(MAX_RULES)]
    posting = 1, 1, 0, 1, None, "0", date(2025, 1, 1)
    result_df = job(
        spark, write_extracts(tmp_path, point_postings=[posting], merchant_rules=rules)
    )
    if job is merchants.canonical_merchant:
        assert_same_rows(result_df, [("0", str(MAX_RULES), 1)])
    else:
        assert_same_rows(result_df, [(i, "alias", 1, 1) for i in range(MAX_RULES)])


@pytest.fixture(scope="module")
def long_tail():
    """Map synthetic card transaction descriptions to their canonical merchant names."""
    canonical_names = [
        f"{owner} {category}"
        for owner in ("ALDO", "BALDO", "CÉLIA")
        for category in ("CAFE", "麵館")
    ]
    templates = [
        "{} 12 PORT ELM",
        "{} 4410 HILLTOP",
        "{} PORT ELM ",
        " {} HILLTOP",
        "PAY *{}",
        "77 {}",
        "{}*AB12345",
    ]
    aliases = {
        template.format(name): name
        for name in canonical_names
        for template in templates
    }
    aliases |= {name.title(): name for name in canonical_names} | {
        name: name for name in canonical_names
    }
    return aliases | {
        "beans online 9": "BEANS",
        "BEANS": "BEANS",
        "ALDO": "ALDO",
        "ALDO 5": "ALDO",
    }


def test_mined_rules_merge_names_by_merchant(spark, long_tail):
    rows = [
        (name, 9 if name == merchant else 1) for name, merchant in long_tail.items()
    ]
    rows += [(None, 1), (" *", 1)]
    counts_df = spark.createDataFrame(rows, "merchant_name string, n_postings long")
    existing_rules = [Rule(7, "alias", "BEANS.+", "BEANS")]
    groups_df = rule_mining.group_names(counts_df, existing_rules)
    assert dict(groups_df.select("merchant_name", "merchant").collect()) == long_tail

    proposed_rules = sorted(
        rule_mining.propose_rules(groups_df, existing_rules).collect()
    )
    assert [row.rule_order for row in proposed_rules] == list(range(8, 16))
    conflicts = [
        (row.replacement, row.n_conflicts) for row in proposed_rules if row.n_conflicts
    ]
    assert conflicts == [("ALDO", 18)]
    conflict_free_rules = [
        Rule(*row[:4]) for row in proposed_rules if not row.n_conflicts
    ]
    cleaned_df = groups_df.select(
        "merchant_name", apply_rules(F.col("merchant_name"), conflict_free_rules)
    )
    assert dict(cleaned_df.collect()) == long_tail | {"ALDO 5": "ALDO 5"}


def test_mined_rules_match_their_examples(spark, data_dir):
    proposed_df = merchants.merchant_rule_mining(spark, data_dir)
    assert proposed_df.filter("NOT regexp_like(example, find_regex)").isEmpty()
    assert proposed_df.filter("n_conflicts = 0").count() > 0.9 * proposed_df.count()


def test_mining_recovers_held_out_manual_rules(spark, data_dir):
    stages = PipelineStages(spark, data_dir)
    held_out = [
        "DORNEYS",
        "HOAGLY",
        "MOONPERKS",
        "PELLOS",
        "REMEDA MAX",
        "THE MALT SHED",
        "YORVS",
    ]
    remaining_rules = [
        rule
        for rule in stages.rules
        if rule.find_regex.removesuffix(" .+") not in held_out
    ]
    counts_df = name_counts(
        map_descriptions_to_merchants(stages.postings, remaining_rules)
    )
    groups_df = rule_mining.group_names(counts_df, remaining_rules)
    expected_name = apply_rules(F.col("merchant_name"), stages.rules)
    affected_df = groups_df.filter(
        expected_name.isin(held_out) & (expected_name != F.col("merchant_name"))
    )
    postings_by_match = dict(
        affected_df.groupBy(expected_name == F.col("merchant"))
        .sum("n_postings")
        .collect()
    )
    assert postings_by_match[True] > 0.9 * sum(
        postings_by_match.values()
    ), postings_by_match


@pytest.mark.usefixtures("as_if_large")
def test_mining_handles_edge_cases_and_empty_input(spark, awkward_dir, empty_dir):
    shop_rules_df = merchants.merchant_rule_mining(spark, awkward_dir).filter(
        "replacement LIKE 'SHOP%'"
    )
    assert {row.replacement for row in shop_rules_df.collect()} == {
        "SHOP A",
        "SHOP B",
        "SHOP C",
    }
    assert merchants.merchant_rule_mining(spark, empty_dir).isEmpty()
