"""Statistical tests for whether a token was drawn at random from its encoding's alphabet."""

from math import sqrt
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.llm.array_functions import let, total

# The character classes that make up each encoding's alphabet, smallest alphabet first.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits, "-_"),
}
# Correlation between the runs score and the serial correlation score for uniform random values.
_SHARED = 0.75


def detect_encoding(token: Column) -> Column:
    """Return the encoding with the smallest alphabet that covers the token, or null."""
    candidates = (
        F.when(F.btrim(token, F.lit("".join(char_classes))) == "", name)
        for name, char_classes in ENCODINGS.items()
    )
    return F.coalesce(*candidates)


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Return the p-value under the null hypothesis of a random token of this length and encoding.

    Fisher's method combines four tests: uniformity between character classes, uniformity within
    them, a runs test on the two halves of the alphabet, and lag-1 serial correlation.
    """
    map_entries = (
        F.lit(item)
        for name, char_classes in ENCODINGS.items()
        for item in (name, list(char_classes))
    )

    def sum_neg_log_p(char_classes: Column) -> Column:
        levels = let(
            F.array_join(char_classes, ""),
            lambda alphabet: _standardize_characters(token, alphabet),
        )
        return -(
            _uniformity_log_p(token, char_classes) + let(levels, _independence_log_p)
        )

    # Chi-squared survival function with eight degrees of freedom, at Fisher's statistic 2x.
    return let(
        let(F.create_map(*map_entries)[encoding], sum_neg_log_p),
        lambda x: F.exp(-x) * (1 + x * (1 + x / 2 * (1 + x / 3))),
    )


def _uniformity_log_p(token: Column, char_classes: Column) -> Column:
    """Sum the log p-values of the two independent components of Pearson's chi-squared."""
    token_length = F.length(token)
    characters = F.split(F.array_join(char_classes, ""), "")

    def class_term(char_class: Column) -> Column:
        other_chars = F.call_function("translate", token, char_class, F.lit(""))
        return F.pow(token_length - F.length(other_chars), 2) / F.length(char_class)

    def log_p(class_sum: Column) -> Column:
        char_sum = total(
            characters, lambda c: F.pow(token_length - F.length(F.replace(token, c)), 2)
        )
        inverse_expected = F.size(characters) / token_length
        n_classes = F.size(char_classes)
        within_log_p = _chi_squared_log_p(
            (char_sum - class_sum) * inverse_expected, F.size(characters) - n_classes
        )
        return within_log_p + _chi_squared_log_p(
            class_sum * inverse_expected - token_length, n_classes - 1
        )

    return let(total(char_classes, class_term), log_p)


def _chi_squared_log_p(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the log upper-tail probability using the Wilson-Hilferty approximation."""

    def z_score(n: Column) -> Column:
        return (F.cbrt(statistic / n) - 1 + 2 / (9 * n)) / F.sqrt(2 / (9 * n))

    return _log_upper_tail_p(let(degrees_of_freedom, z_score))


def _standardize_characters(token: Column, alphabet: Column) -> Column:
    """Map characters to alphabet positions, scaled to mean 0 and variance 1 for random tokens."""
    alphabet_size = F.length(alphabet)
    mean = (alphabet_size + 1) / 2
    stddev = F.sqrt((alphabet_size * alphabet_size - 1) / 12)
    return F.transform(
        F.split(token, ""), lambda c: (F.position(c, alphabet) - mean) / stddev
    )


def _independence_log_p(levels: Column) -> Column:
    """Sum the log p-values of the runs test and the residual serial correlation test.

    A run ends at each sign change, so the runs score is the serial correlation of the signs.
    """

    def log_p(runs_score: Column) -> Column:
        residual = (_serial_correlation_score(levels) - _SHARED * runs_score) / sqrt(
            1 - _SHARED**2
        )
        return _log_two_tailed_p(F.abs(runs_score)) + _log_two_tailed_p(F.abs(residual))

    return let(
        let(
            F.transform(levels, lambda level: F.signum(level)),
            _serial_correlation_score,
        ),
        log_p,
    )


def _serial_correlation_score(levels: Column) -> Column:
    n_pairs = F.size(levels) - 1
    products = F.zip_with(
        F.slice(levels, 1, n_pairs), F.slice(levels, 2, n_pairs), lambda a, b: a * b
    )
    return total(products) / F.sqrt(n_pairs)


def _log_two_tailed_p(z: Column) -> Column:
    """Approximate log P(|Z| > z) using Abramowitz and Stegun formula 7.1.25."""

    def log_erfc(x: Column) -> Column:
        t = 1 / (1 + 0.47047 * x)
        return F.log(t * (0.3480242 + t * (-0.0958798 + t * 0.7478556))) - x * x

    return let(z / sqrt(2), log_erfc)


def _log_upper_tail_p(z_score: Column) -> Column:
    def log_tail(z: Column) -> Column:
        one_tailed_log_p = _log_two_tailed_p(F.abs(z)) - F.log(F.lit(2.0))
        return let(
            one_tailed_log_p,
            lambda log_p: F.when(z >= 0, log_p).otherwise(F.log1p(-F.exp(log_p))),
        )

    return let(z_score, log_tail)
