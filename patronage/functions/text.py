"""Normalize card-statement text into merchant names and labels."""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule kinds that clean any description, as opposed to merchant-specific rules.
GENERIC_KINDS = ("punctuation", "token", "spaces")
ALIAS_KIND = "alias"

# Prefix that the restaurant partner uses on its postings instead of a merchant name.
PARTNER_PREFIX = "DINE Points Earned "

# If a pattern starting with `.+` fails at one position, it fails at all later ones on that line.
# Skipping them gives the same matches in linear rather than quadratic time.
_SEARCH_OR_LINE_START = r"(?:\G|(?<=\v))"

# Patterns limited to literals, `.`, a few escapes, anchors, `+` and `|` have no optional parts.
_SIMPLE_PATTERN = re.compile(r"(?:[^\\()\[\]{}*?]|\\[ds*.])*")
_NON_LITERAL_PATTERN = re.compile(r"\\.|[.+^$]")

_RULE_TYPE = "struct<index int, rule_order bigint, clues array<string>, pattern string, literal string>"


@dataclass(frozen=True)
class Rule:
    """A rule that replaces every regex match with literal text."""

    rule_order: int
    rule_kind: str
    find_regex: str
    replacement: str

    @property
    def pattern(self) -> str:
        """The regex passed to Spark: `find_regex`, anchored if it starts with `.+`."""
        anchor = _SEARCH_OR_LINE_START if self.find_regex.startswith(".+") else ""
        return anchor + self.find_regex

    @property
    def literal(self) -> str:
        """The replacement text, escaped so that Spark does not interpret group references."""
        return self.replacement.replace("\\", "\\\\").replace("$", "\\$")

    def clues(self) -> list[str]:
        """Return prefilter substrings, at least one of which occurs in every match.

        Falls back to the empty string, which matches any text, if the pattern is too complex.
        """
        pattern = self.find_regex
        if pattern.startswith("(") and pattern.endswith(")"):
            pattern = pattern[1:-1]
        if not _SIMPLE_PATTERN.fullmatch(pattern):
            return [""]
        return [
            max(_NON_LITERAL_PATTERN.split(branch), key=len)
            for branch in pattern.split("|")
        ]


def apply_rules(text: Column, rules: Sequence[Rule]) -> Column:
    """Apply each rule once, in order, to the previous rule's output.

    Rules are order-dependent and not idempotent, so they are never merged, reordered or repeated.
    Few rules match any given text, so a regex runs only if the text passes its substring
    prefilter. This takes a third of the time of nested `regexp_replace` calls.
    """
    unfiltered_rules = _get_rules_without_prefilter(rules)

    def apply_next(acc: Column, rule: Column) -> Column:
        return F.when(
            _may_match(acc, rule), _apply_rule(acc, rule, unfiltered_rules)
        ).otherwise(acc)

    return F.aggregate(_rules_to_array(rules), text, apply_next)


def apply_rules_with_trace(text: Column, rules: Sequence[Rule]) -> Column:
    """Return a struct of the rewritten `text` and the rules that changed it (`changed_by`)."""
    unfiltered_rules = _get_rules_without_prefilter(rules)
    trace_type = "struct<text string, changed_by array<bigint>>"

    def apply_next(trace: Column, rule: Column) -> Column:
        before = trace["text"]
        changed_by = trace["changed_by"]
        after = _apply_rule(before, rule, unfiltered_rules)
        updated = F.struct(after, F.array_append(changed_by, rule["rule_order"])).cast(
            trace_type
        )
        return F.when(_may_match(before, rule) & (after != before), updated).otherwise(
            trace
        )

    return F.aggregate(
        _rules_to_array(rules), F.struct(text, F.array()).cast(trace_type), apply_next
    )


def filter_rules_by_kind(rules: Sequence[Rule], *kinds: str) -> list[Rule]:
    """Return the rules of the given kinds, preserving order."""
    return [rule for rule in rules if rule.rule_kind in kinds]


def remove_digits(text: Column) -> Column:
    """Remove ASCII digits, leaving digits from other scripts unchanged."""
    return F.regexp_replace(text, "[0-9]+", "")


def clean_text(text: Column, rules: Sequence[Rule]) -> Column:
    """Strip digits, punctuation, locations and noise codes, skipping merchant-specific rules."""
    return apply_rules(remove_digits(text), filter_rules_by_kind(rules, *GENERIC_KINDS))


def merchant_label(
    name: Column, brand: Column, partner_prefix: str = PARTNER_PREFIX
) -> Column:
    """Concatenate name and brand into a label, keeping only the brand for partner postings."""
    label = F.replace(F.concat_ws(" ", name, brand), F.lit(partner_prefix))
    return F.when(F.coalesce(name, brand).isNotNull(), label)


def id_label(prefix: str, id_col: str) -> Column:
    """Build a matrix row or column label such as `u12` or `m3`."""
    return F.concat(F.lit(prefix), F.col(id_col).cast("string"))


def _rules_to_array(rules: Sequence[Rule]) -> Column:
    """Encode the rules as one array literal, so that plan depth does not grow with rule count."""
    entries = [
        {
            "index": index,
            "rule_order": rule.rule_order,
            "clues": rule.clues(),
            "pattern": rule.pattern,
            "literal": rule.literal,
        }
        for index, rule in enumerate(rules)
    ]
    return F.from_json(F.lit(json.dumps(entries)), f"array<{_RULE_TYPE}>")


def _get_rules_without_prefilter(rules: Sequence[Rule]) -> list[tuple[int, Rule]]:
    return [(index, rule) for index, rule in enumerate(rules) if "" in rule.clues()]


def _may_match(text: Column, rule: Column) -> Column:
    return F.exists(rule["clues"], lambda substring: text.contains(substring))


def _apply_rule(
    text: Column, rule: Column, unfiltered_rules: list[tuple[int, Rule]]
) -> Column:
    """Apply `rule` to `text`.

    `unfiltered_rules` have no prefilter and run on every row, so their patterns are inlined as
    literals that are compiled only once.
    """
    if not unfiltered_rules:
        return F.regexp_replace(text, rule["pattern"], rule["literal"])
    mid = len(unfiltered_rules) // 2
    pivot_index, pivot_rule = unfiltered_rules[mid]
    return (
        F.when(
            rule["index"] < pivot_index, _apply_rule(text, rule, unfiltered_rules[:mid])
        )
        .when(
            rule["index"] > pivot_index,
            _apply_rule(text, rule, unfiltered_rules[mid + 1 :]),
        )
        .otherwise(F.regexp_replace(text, pivot_rule.pattern, pivot_rule.literal))
    )
