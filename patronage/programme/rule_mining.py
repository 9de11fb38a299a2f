"""Group the long tail of cleaned names by merchant and propose alias rules for them.

Card descriptions have the form `[prefix] NAME [store number] [place]`. Parsing them needs no list
of places or payment processors, because those words are shared by many unrelated merchants. The
remaining words form the stem, which serves as a grouping key and avoids pairwise comparison.
"""

from collections.abc import Sequence
from unicodedata import normalize

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import total
from patronage.functions.text import ALIAS_KIND, Rule, apply_rules
from patronage.operators.lookup import Lookup
from patronage.operators.ordering import number_rows
from patronage.parallel import spread
from patronage.workspace import pin

# A word marks the start or end of a name if at least this share of its occurrences are first or last.
EDGE_SHARE = 0.3
# Minimum count and share of occurrences as a place or prefix for a word to be classified as one.
MIN_USES = 4
MIN_SHARE = 0.1
# Minimum number of name variants for a merchant to need a rule.
MIN_NAMES = 2

_SEPARATOR = r"[^\pL\pM\pN]"
# Three or more digits form a separate token, even when attached to a word.
_ATTACHED_NUMBER = r"\pN{3,}"
_ACCENTED = "".join(
    char for char in map(chr, range(0xC0, 0x180)) if normalize("NFD", char) != char
)
_UNACCENTED = "".join(normalize("NFD", char)[0] for char in _ACCENTED)


def group_names(name_counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `stem` and most likely `merchant` for each `merchant_name`.

    Accents are ignored, and a name that missed the rules only because of case is assigned to the
    merchant they would have produced. A group's canonical name is its most frequent stem-only name.
    """
    name = F.col("merchant_name")
    rewritten_name = F.when(F.upper(name) == name, name).otherwise(
        apply_rules(F.upper(name), rules)
    )
    word_columns = {
        "words": _normalize_words(name),
        "ruled_words": _normalize_words(rewritten_name),
    }
    names = pin(spread(name_counts, "merchant_name").withColumns(word_columns)).filter(
        "words <> ''"
    )
    texts = names.select(
        F.explode(F.array("words", "ruled_words")).alias("words")
    ).distinct()
    stems = Lookup(_extract_stems(texts), "words")
    rewritten_stems = Lookup(stems.table.toDF("ruled_words", "family"), "ruled_words")
    stemmed = pin(rewritten_stems.join(stems.join(names), skewed_like=names))

    # There is one rule per stem, so all names with the same stem must map to the same merchant.
    frequency_key = F.struct("n_postings", "merchant_name")
    family = F.translate(F.max_by("family", frequency_key), _ACCENTED, _UNACCENTED)
    families = stemmed.groupBy("stem").agg(family.alias("family"))
    with_family = Lookup(families, "stem").join(stemmed.drop("family"))
    is_stem_only = F.translate("words", _ACCENTED, _UNACCENTED) == F.col("family")
    canonical_name = F.coalesce(
        F.trim(F.max(F.when(is_stem_only, frequency_key))["merchant_name"]), "family"
    )
    canonical_names = with_family.groupBy("family").agg(
        canonical_name.alias("merchant")
    )
    with_merchant = Lookup(canonical_names, "family").join(with_family)
    return with_merchant.select("merchant_name", "n_postings", "stem", "merchant")


def propose_rules(
    groups: DataFrame, rules: Sequence[Rule], min_names: int = MIN_NAMES
) -> DataFrame:
    """Propose aliases to append to `rules`, one per stem of a merchant with at least `min_names` names.

    Rules affecting the most postings come first. `n_conflicts` counts the names of other merchants
    that a rule would also match; only conflict-free rules are safe to adopt without review.
    """
    groups = pin(groups)
    fragmented_merchants = (
        groups.groupBy("merchant").count().filter(F.col("count") >= min_names)
    )
    proposals = (
        Lookup(fragmented_merchants, "merchant")
        .keep(groups.filter("merchant_name <> merchant"))
        .groupBy("stem", F.col("merchant").alias("replacement"))
        .agg(
            F.count("*").alias("n_names"),
            total("n_postings").alias("n_postings"),
            F.max_by("merchant_name", F.struct("n_postings", "merchant_name")).alias(
                "example"
            ),
        )
    )
    with_conflicts = proposals.join(_count_conflicts(groups), "stem", "left").fillna(
        {"n_conflicts": 0}
    )
    next_order = max((rule.rule_order for rule in rules), default=0) + 1
    ranked = number_rows(
        with_conflicts, [F.desc("n_postings"), "stem"], "rule_order", next_order
    )

    stem_pattern = F.replace("stem", F.lit(" "), F.lit(f"{_SEPARATOR}+"))
    boundary = f"({_SEPARATOR}|{_ATTACHED_NUMBER})"
    pattern = F.format_string(f"(?isu)^(.*{boundary})?%s({boundary}.*)?$", stem_pattern)
    return ranked.select(
        "rule_order",
        F.lit(ALIAS_KIND).alias("rule_kind"),
        pattern.alias("find_regex"),
        "replacement",
        "n_names",
        "n_postings",
        "n_conflicts",
        "example",
    )


def _normalize_words(text: Column) -> Column:
    spaced_text = F.regexp_replace(F.upper(text), _ATTACHED_NUMBER, " $0 ")
    return F.trim(F.regexp_replace(spaced_text, f"{_SEPARATOR}+", " "))


def _extract_stems(texts: DataFrame) -> DataFrame:
    """Return each distinct `words` value with its `stem`.

    The `head` is the text before the store number. The stem is the head with place words stripped
    from both ends and prefixes stripped from the start.
    """
    segments = F.split(
        F.regexp_replace("words", r"^(?:\pN+ )++", ""), r" \pN+(?: |$)", 2
    )
    parts = pin(
        texts.select(
            "words", segments[0].alias("head"), F.get(segments, 1).alias("tail")
        )
    )
    heads = parts.select("head").distinct()
    head_words = pin(
        heads.selectExpr(
            "md5(head) AS head_id", "split(head, ' ') AS words"
        ).selectExpr(
            "head_id", "size(words) AS n_words", "posexplode(words) AS (position, word)"
        )
    )
    tail_words = parts.selectExpr(
        "md5(head) AS head_id", "explode(split(tail, ' ')) AS word"
    )
    spans = (
        Lookup(_classify_word_roles(head_words, tail_words.distinct()), "word")
        .join(head_words)
        .filter("NOT is_place")
        .groupBy("head_id")
        .agg(
            F.expr("min(position) FILTER (WHERE NOT is_prefix) AS first"),
            F.expr("max(position) AS last"),
        )
    )
    stem_expr = "coalesce(array_join(slice(split(head, ' '), first + 1, last - first + 1), ' '), head)"
    with_spans = Lookup(spans, "head_id").join(
        parts.withColumn("head_id", F.md5("head")), "left"
    )
    return with_spans.selectExpr("words", f"{stem_expr} AS stem")


def _classify_word_roles(head_words: DataFrame, tail_words: DataFrame) -> DataFrame:
    """Flag words as places (after a store number or a name's end) or prefixes (before its start)."""
    boundary_flags = head_words.groupBy("word").agg(
        F.expr(f"avg(int(position = 0)) >= {EDGE_SHARE} AS opens"),
        F.expr(f"avg(int(position = n_words - 1)) >= {EDGE_SHARE} AS closes"),
    )
    head_window = "PARTITION BY head_id ORDER BY position"
    head_occurrences = (
        Lookup(boundary_flags, "word")
        .join(head_words)
        .selectExpr(
            "word",
            f"count_if(closes) OVER ({head_window}) > int(closes) AS is_place",
            f"position = 0 AND lead(opens) OVER ({head_window}) AS is_prefix",
        )
    )
    tail_occurrences = tail_words.selectExpr(
        "word", "true AS is_place", "false AS is_prefix"
    )
    role_flags = [
        F.expr(
            f"count_if({role}) >= greatest({MIN_USES}, {MIN_SHARE} * count(*)) AS {role}"
        )
        for role in ("is_place", "is_prefix")
    ]
    return (
        head_occurrences.unionByName(tail_occurrences).groupBy("word").agg(*role_flags)
    )


def _count_conflicts(groups: DataFrame) -> DataFrame:
    """For each stem, count the names of other merchants that contain it as a word n-gram."""
    stem_merchants = Lookup(
        groups.selectExpr("stem", "merchant AS owner").distinct(), "stem"
    )
    stem_lengths = stem_merchants.table.select(
        F.collect_set(F.size(F.split("stem", " ")))
    ).scalar()
    ngrams = "transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))"
    name_ngrams = (
        spread(groups, "merchant_name")
        .select(
            "merchant",
            F.split(_normalize_words(F.col("merchant_name")), " ").alias("words"),
        )
        .withColumn("lengths", stem_lengths)
        .withColumn("n", F.expr("explode(filter(lengths, n -> n <= size(words)))"))
        .selectExpr("merchant", f"explode(array_distinct({ngrams})) AS stem")
    )
    conflicts = stem_merchants.join(name_ngrams).filter("owner <> merchant")
    return conflicts.groupBy("stem").agg(F.count("*").alias("n_conflicts"))
