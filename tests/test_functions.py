import random
import re
from contextlib import suppress
from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from patronage.functions.fields import csv_fields, try_cast_field
from patronage.functions.numeric import share_to_rating
from patronage.functions.text import Rule, merchant_label, apply_rules
from patronage.sources.extracts import ExtractReader
from tests.support import write_extracts


def apply_to_texts(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def apply_rule(spark, pattern, replacement, texts):
    rules = [Rule(1, "alias", pattern, replacement)]
    return apply_to_texts(spark, lambda text: apply_rules(text, rules), texts)


def test_share_to_rating_rounds_exact_fraction_half_to_even(spark):
    shares_df = spark.range(1, 401).selectExpr(
        "explode(sequence(0, id)) AS part", "id AS whole"
    )
    ratings_df = shares_df.withColumn(
        "rating", share_to_rating(F.col("part"), F.col("whole"))
    )
    for part, whole, rating in ratings_df.collect():
        assert rating == float(round(Fraction(10 * part, whole), 2))


def test_sample_rules_preserve_order_and_known_quirks(spark, data_dir):
    cases = {
        "BRINDLE CUP #1234 TARVELTON ON": "BRINDLE CUP",
        "KGCBRINDLE CUP QPS": "BRINDLE CUP",
        "MCGRUBBIN'S #40 QPS": "MCGRUBBINS",
        "MCGRUBBIN'S": "MCGRUBBINSS",
        "VOR-MART MEGACENTER#3045": "VORMART",
        "URBO 123": "DORNEYS",
        "GRAND HRBR FOODHALL 1540": "GRAND HARBOUR FOODHALL1540",
        "WAYPASS VENDING BURLOWE": "WAYPASS-URBO",
        "9-TWELVE 33 CALDRITH": "9TWELVE CALDRITH",
        "CAFE ON MAIN": "CAFEMAIN",
        "CORNER SHOP 12 OSKAWIN": "CORNER SHOP 12 ",
        None: None,
    }
    rules = ExtractReader(spark, data_dir).merchant_rules()
    assert apply_to_texts(spark, lambda text: apply_rules(text, rules), cases) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "pattern", [".+ a", ".+a.+", ".+?a", ".+ab|b", ".+b|", ".+a\\s"]
)
def test_leading_wildcard_guard_does_not_change_matches(spark, pattern):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab \né", k=rng.randrange(14))) for _ in range(1500)]
    actual = apply_rule(spark, pattern, "X", texts)
    assert actual == [re.sub(pattern, "X", text) for text in texts]


def test_leading_wildcards_handle_very_long_strings(spark):
    text = " KIOSK" + "🙂x" * 500_000
    assert apply_rule(spark, ".+ KIOSK", "K", [text]) == [text]


def test_replacements_are_literal(spark):
    assert apply_rule(spark, "(a)", r"$1\n", ["bab"]) == [r"b$1\nb"]


def test_invalid_pattern_raises(spark, tmp_path):
    with pytest.raises(Exception, match="INVALID_PARAMETER_VALUE"):
        apply_rule(spark, "(a", "", ["text"])
    unused_rule_dir = write_extracts(
        tmp_path, merchant_rules=[(1, "alias", "+NEVER SEEN", "")]
    )
    with pytest.raises(Exception, match="INVALID_PARAMETER_VALUE"):
        ExtractReader(spark, unused_rule_dir).merchant_rules()


def test_literal_prefilter_has_no_false_negatives():
    rng = random.Random(0)
    tokens = [
        *"aabb .+|()?*^$",
        r"\s",
        r"\d",
        r"\.",
        r"\*",
        r"\|",
        r"\b",
        "[ab]",
        "{0}",
        "(?i)",
    ]
    texts = ["".join(rng.choices("abA .*|1", k=rng.randrange(6))) for _ in range(200)]
    for _ in range(20_000):
        pattern = "".join(rng.choices(tokens, k=rng.randrange(6)))
        literals = Rule(1, "alias", pattern, "").clues()
        with suppress(re.error):
            for text in filter(re.compile(pattern).search, texts):
                assert any(literal in text for literal in literals), (pattern, text)


def test_apply_rules_matches_sequential_regex_substitution(spark):
    rng = random.Random(0)
    patterns = ["ab", "[ac]b", "b.+c", "(a|c )", "c?a", r"b\s", "^a", " +", "é|ca"]
    rules = [
        Rule(order, "alias", rng.choice(patterns), rng.choice(["", "a", "bc", "c é"]))
        for order in range(-5, 20)
    ]
    expected = texts = [
        "".join(rng.choices("abc é", k=rng.randrange(12))) for _ in range(500)
    ]
    for rule in rules:
        expected = [
            re.sub(rule.find_regex, rule.replacement, text) for text in expected
        ]
    assert (
        apply_to_texts(spark, lambda text: apply_rules(text, rules), texts) == expected
    )


def test_prefilter_uses_longest_literal_per_alternative():
    assert Rule(1, "token", "( AB | MB)", "").clues() == [" AB ", " MB"]
    assert Rule(1, "alias", r"ZPL\*\sTUNES.+|.+ KIOSK \d+", "").clues() == [
        "TUNES",
        " KIOSK ",
    ]


def test_partner_postings_are_labelled_by_brand(spark):
    cases = [
        ("DINE Points Earned", "ASTER", "ASTER"),
        ("DINE Points Earned", None, "DINE Points Earned"),
        ("OLD NAG", None, "OLD NAG"),
        ("SHOP", "ASTER", "SHOP ASTER"),
        (None, "ASTER", "ASTER"),
        ("", None, ""),
        (None, None, None),
    ]
    df = spark.createDataFrame(cases, "name string, brand string, label string")
    labelled_df = df.withColumn("label", merchant_label(F.col("name"), F.col("brand")))
    assert list(map(tuple, labelled_df.collect())) == cases


def split_by_hand(line):
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == ",":
            state = "start"
            fields.append("")
        elif char == '"' and state != "plain":
            state, fields[-1] = "quoted", fields[-1] + '"' * (state == "closed")
        elif char == '"' or state == "closed":
            return None
        else:
            state, fields[-1] = "plain", fields[-1] + char
    return None if state == "quoted" else fields


def test_csv_fields_matches_reference_parser(spark):
    rng = random.Random(0)
    lines = [
        "".join(rng.choices('""",,a \\🙂', k=rng.randrange(10))) for _ in range(5000)
    ]
    assert apply_to_texts(spark, csv_fields, lines) == list(map(split_by_hand, lines))


@pytest.mark.parametrize(
    ("type_name", "fitting", "unfit"),
    [
        (
            "int",
            {"-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", " 1", "1\n", "+1", "1.0"],
        ),
        (
            "double",
            {"1": 1.0, "-2.5E+1": -25.0},
            ["1.", ".5", "NaN", "1e999", "1,5", "1f"],
        ),
        ("boolean", {"tRUE": True, "False": False}, ["t", "1", "yes", "true "]),
        ("string", {" NA": " NA", "na": "na"}, []),
        (
            "timestamp_ntz",
            {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)},
            [
                "2025-02-29 00:00:00",
                "2025-01-01",
                "2025-1-1 0:0:0",
                "2025-01-01 00:00:00Z",
            ],
        ),
    ],
)
def test_try_cast_field_parses_strictly(spark, type_name, fitting, unfit):
    expected = fitting | dict.fromkeys([*unfit, "", "NA", None])
    actual = apply_to_texts(
        spark, lambda text: try_cast_field(text, type_name), expected
    )
    assert actual == list(expected.values())
