"""Finding and redacting credentials, with built-in expressions only.

Three patterns find the well-known shapes. Beyond them, any long token counts as a secret unless the
randomness battery shows that it has structure. A corpus has very many such tokens, so the level of
the tests is set by false-discovery control. The texts are scanned twice and never shuffled.
"""

from codecs import BOM_UTF32_BE

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm import frames, randomness
from patronage.llm.array_functions import let, matches

ASSIGNMENT_PATTERN = """(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "(?<![0-9a-f])[0-9a-f]{24,}"
# The kinds of span, in the order in which those with one start are listed.
SECRET_KINDS = ("assign", "access", "hex", "random")

# The p-values are counted in this many steps per factor of ten, down to one in a trillion.
_STEPS, _DECADES = 20, 12
# Numbers, and words or paths without a digit or an inner capital, are never taken for keys.
_ENCODED_TOKEN_PATTERN = "[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]"
_UUID_PATTERN = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"


def find_secrets(
    docs: DataFrame, min_length: int = 20, miss_rate: float = 0.01
) -> DataFrame:
    """Add `secrets`: the `kind`, `start` and exclusive `end` of each span, in code points.

    Spans are ordered by start and then by kind, and those of different kinds may overlap. Tokens of
    `min_length` characters or more are of kind `random`, unless the battery dismisses them. At most
    `miss_rate` of the dismissed tokens are expected to be random after all. Within a dismissed
    token, UUIDs and equally long runs of letters and digits are tested on their own.

    A null or empty text has no spans, and texts of any length are scanned whole. Repeated rows get
    the same spans, and a repeated token is one test. Other columns stay, but `secrets` is replaced.
    An empty table stays empty.
    """
    limits = compute_rejection_thresholds(docs, min_length, miss_rate)
    limit_of = F.create_map(
        *(F.lit(part) for entry in limits.items() for part in entry)
    )

    def is_random(match: Column) -> Column:
        def passes(test: Column) -> Column:
            limit = limit_of.cast("map<string, int>")[test.stratum]
            return test.isNotNull() & F.coalesce(test.surprise < limit, F.lit(True))

        return let(_score_token(match.value), passes)

    def keys_in(token: Column) -> Column:
        def placed(piece: Column) -> Column:
            moved = piece.withField("start", token.start + piece.start)
            return moved.withField("end", token.start + piece.end)

        pieces = F.transform(
            matches(token.value, _subtoken_pattern(min_length)), placed
        )
        keys = F.filter(F.array_distinct(F.concat(F.array(token), pieces)), is_random)
        return let(
            keys,
            lambda own: F.when(F.get(own, 0) == token, F.array(token)).otherwise(own),
        )

    def is_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.value, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def scan(text: Column) -> Column:
        return _sort_spans(
            F.filter(matches(text, ASSIGNMENT_PATTERN), is_long_enough),
            matches(text, ACCESS_KEY_PATTERN),
            matches(text, HEX_STRING_PATTERN),
            F.flatten(F.transform(matches(text, _token_pattern(min_length)), keys_in)),
        )

    return frames.with_struct_fields(
        docs, F.struct(let(_sanitized_text(), scan).alias("secrets"))
    )


def redact_secrets(docs: DataFrame, mask: str = "[REDACTED]", **options) -> DataFrame:
    """The documents with each stretch of secrets replaced by `mask`; other texts stay as they are.

    The options and the odd cases are those of `find_secrets`. No column is added.
    """
    found = find_secrets(frames.wrap_row(docs, text=F.col("text")), **options)
    redacted = let(
        F.col("secrets"),
        lambda spans: F.when(F.size(spans) > 0, _mask_spans(spans, mask)).otherwise(
            F.col("text")
        ),
    )
    return frames.replace_fields(found, text=redacted)


def compute_rejection_thresholds(
    docs: DataFrame, min_length: int, miss_rate: float
) -> dict[str, int]:
    """Per encoding and length band, the surprise from which on a token is dismissed, if any.

    This is the Benjamini-Hochberg procedure on a histogram of all distinct tokens' p-values. Long
    tokens give far stronger evidence, so each doubling of length is a family of its own, lest they
    loosen the limit for short keys. One row per family is collected, a few hundred at most.
    """
    found = F.regexp_extract_all(
        _sanitized_text(), F.lit(_token_pattern(min_length)), 0
    )
    pieces = F.regexp_extract_all("whole", F.lit(_subtoken_pattern(min_length)), 0)
    tested = F.explode(F.array_append(pieces, F.col("whole"))).alias("token")
    tokens = docs.select(F.explode(found).alias("whole")).select(tested).distinct()
    tests = tokens.select(F.inline(F.array(_score_token(F.col("token")))))
    histogram = tests.groupBy("stratum", "surprise").count()
    family = Window.partitionBy("stratum")
    rank = F.sum("count").over(family.orderBy(F.desc("surprise")))
    ranked = histogram.withColumn(
        "allowed", miss_rate * rank / F.sum("count").over(family)
    )
    dismissed = ranked.filter(
        F.pow(10, -F.col("surprise") / _STEPS) <= F.col("allowed")
    )
    return dict(dismissed.groupBy("stratum").agg(F.min("surprise")).collect())


def _sanitized_text() -> Column:
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def _token_pattern(min_length: int) -> str:
    return rf"(?<![\w+/-])[\w+/-]{{{min_length},}}"


def _subtoken_pattern(min_length: int) -> str:
    """What may be a key behind a prefix or in a path: a UUID, or a run of letters and digits."""
    return rf"{_UUID_PATTERN}|(?<![A-Za-z0-9])[A-Za-z0-9]{{{min_length},}}"


def _score_token(token: Column) -> Column:
    """A token's family and its p-value in whole steps below 1; null if it cannot be a key."""
    digits = F.when(
        token.rlike(rf"\A{_UUID_PATTERN}\z"), F.replace(token, F.lit("-"))
    ).otherwise(token)
    return let(digits, _score_characters)


def _score_characters(token: Column) -> Column:
    def tested(encoding: Column) -> Column:
        p_value = F.greatest(
            randomness.randomness_p_value(token, encoding), F.lit(10.0**-_DECADES)
        )
        result = F.struct(
            F.concat_ws(":", encoding, F.floor(F.log2(F.length(token)))).alias(
                "stratum"
            ),
            F.floor(-_STEPS * F.log10(p_value)).alias("surprise"),
        )
        return F.when(encoding.isNotNull(), result)

    return F.when(
        token.rlike(_ENCODED_TOKEN_PATTERN),
        let(randomness.detect_encoding(token), tested),
    )


def _sort_spans(*by_kind: Column) -> Column:
    def ranked(found: Column, rank: int) -> Column:
        tag = F.lit(rank).alias("rank")
        return F.transform(
            found,
            lambda match: F.struct(
                match.start.alias("start"), tag, match.end.alias("end")
            ),
        )

    def named(span: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[span.rank]
        return F.struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    return F.transform(
        F.sort_array(F.concat(*map(ranked, by_kind, range(len(SECRET_KINDS))))), named
    )


def _mask_spans(spans: Column, mask: str) -> Column:
    """With starts and ends sorted apart, text is clear exactly from an end to the next start."""
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(spans.end), 0).alias("start"),
        F.array_append(F.sort_array(spans.start), F.length(_sanitized_text())).alias(
            "end"
        ),
    )
    clear = F.filter(
        gaps, lambda gap, i: (gap.start < gap.end) | (i == 0) | (i == F.size(spans))
    )

    # In UTF-32 an excerpt is found without counting characters from the start of the text.
    def excerpt(wide: Column, gap: Column) -> Column:
        part = F.substring(wide, 4 * gap.start + 1, 4 * (gap.end - gap.start))
        return F.decode(F.concat(F.lit(BOM_UTF32_BE), part), "UTF-32")

    return let(
        F.encode(_sanitized_text(), "UTF-32"),
        lambda wide: F.array_join(
            F.transform(clear, lambda gap: excerpt(wide, gap)), mask
        ),
    )
