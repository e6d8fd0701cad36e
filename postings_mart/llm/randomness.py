"""Statistical randomness tests for candidate secret keys, implemented as Spark expressions.

Each string is assigned the narrowest encoding that contains all its characters, then compared with uniform,
independent draws from that alphabet. Each test score is approximately standard normal under that null hypothesis.
"""

import math
from collections.abc import Sequence
from statistics import fmean, pstdev
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from postings_mart.functions.basics import nested_literal, let
from postings_mart.llm.common.arrays import total

# The character classes of each encoding, narrowest encoding first.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits, ascii_uppercase, ascii_lowercase, "+/"),
    "base64url": (digits, ascii_uppercase, ascii_lowercase, "-_"),
}
TESTS = ("uniformity", "classes", "runs", "serial")

# Approximate minimum that words and identifiers add per character to the sum of squared scores, keyed by the number
# of letters in the encoding. In single-case encodings, words interleaved with digits mix classes much as keys do.
STRUCTURE_PER_CHARACTER = {6: 0.6, 26: 0.1, 52: 0.4}

# English letter frequencies for a to z, per 1,000 letters.
LETTER_FREQUENCIES = (
    82,
    15,
    28,
    43,
    127,
    22,
    20,
    61,
    70,
    2,
    8,
    40,
    24,
    67,
    75,
    19,
    1,
    60,
    63,
    91,
    28,
    10,
    24,
    2,
    20,
    1,
)
# Mean and standard deviation of a letter's standardized log frequency in natural text. English has 0.7 and 0.5;
# the margin allows for source code and other languages.
WRITTEN_COMMONNESS, WRITTEN_SPREAD = 0.55, 0.65

_ENCODING_TYPE = (
    "struct<name string, alphabet string, class_numbers string, places array<double>, shares array<double>, "
    "two_alike double, three_alike double, structure double, spells_words boolean>"
)


def _standardize(values: Sequence[float]) -> list[float]:
    """Shift and scale the values to zero mean and unit variance."""
    mean, stddev = fmean(values), pstdev(values)
    return [(value - mean) / stddev for value in values]


def _describe_encoding(name: str, classes: tuple[str, ...]) -> dict:
    alphabet = "".join(classes)
    class_probs = [len(chars) / len(alphabet) for chars in classes]
    n_letters = sum(map(str.isalpha, alphabet))
    return {
        "name": name,
        "alphabet": alphabet,
        "class_numbers": "".join(
            str(class_id) * len(chars) for class_id, chars in enumerate(classes)
        ),
        "places": [
            rank for chars in classes for rank in _standardize(range(len(chars)))
        ],
        "shares": class_probs,
        "two_alike": sum(prob**2 for prob in class_probs),
        "three_alike": sum(prob**3 for prob in class_probs),
        "structure": STRUCTURE_PER_CHARACTER[n_letters],
        "spells_words": n_letters >= len(ascii_lowercase),
    }


def infer_encoding(value: Column) -> Column:
    """Return metadata for the narrowest encoding that contains all the value's characters, or null if none does."""
    encodings = nested_literal(
        [_describe_encoding(*entry) for entry in ENCODINGS.items()],
        f"array<{_ENCODING_TYPE}>",
    )
    return F.get(
        F.filter(
            encodings, lambda encoding: F.btrim(value, encoding["alphabet"]) == ""
        ),
        0,
    )


def _count_occurrences(value: Column, character: Column) -> Column:
    return F.octet_length(value) - F.octet_length(
        F.replace(value, character, F.lit(""))
    )


def _chi_squared_term(value: Column, character: Column, prob: Column) -> Column:
    expected = F.octet_length(value) * prob
    return F.pow(_count_occurrences(value, character) - expected, 2) / expected


def _normal_score(chi_squared: Column, degrees_of_freedom: Column) -> Column:
    """Convert a chi-squared statistic to a z-score with the cube-root transformation of Wilson and Hilferty (1931)."""
    variance = 2 / (9 * degrees_of_freedom)
    return (F.cbrt(chi_squared / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)


def _uniformity_score(value: Column, alphabet: Column) -> Column:
    """Score character counts with a chi-squared test. Natural language is skewed towards a few letters."""
    terms = F.transform(
        F.split(alphabet, ""),
        lambda char: _chi_squared_term(value, char, 1 / F.length(alphabet)),
    )
    return _normal_score(total(terms), F.length(alphabet) - 1)


def _class_balance_score(classes: Column, class_probs: Column) -> Column:
    """Score class counts (digits, uppercase, etc.) with a chi-squared test, which has power even on short strings."""
    terms = F.transform(
        class_probs,
        lambda prob, class_id: _chi_squared_term(
            classes, class_id.cast("string"), prob
        ),
    )
    return _normal_score(total(terms), F.size(class_probs) - 1)


def _runs_score(classes: Column, encoding: Column) -> Column:
    """Score character classes with a runs test. Identifiers change class too rarely, patterns too often."""
    n_pairs = F.octet_length(classes) - 1
    p_same = encoding["two_alike"]
    transitions = F.regexp_count(classes, F.lit("0+|1+|2+|3+")) - 1
    variance = n_pairs * p_same * (1 - p_same) + 2 * (n_pairs - 1) * (
        encoding["three_alike"] - p_same * p_same
    )
    return (transitions - n_pairs * (1 - p_same)) / F.sqrt(variance)


def _serial_correlation_score(value: Column, encoding: Column) -> Column:
    """Score the lag-1 autocorrelation of character ranks, which detects sequences such as "1234".

    Characters are ranked within their class; ranking across the whole alphabet would duplicate the runs test.
    """

    def get_rank(character: Column) -> Column:
        return F.element_at(
            encoding["places"], F.instr(encoding["alphabet"], character)
        )

    def sum_adjacent_products(ranks: Column) -> Column:
        return total(
            F.transform(
                ranks,
                lambda rank, index: rank
                * F.coalesce(F.get(ranks, index + 1), F.lit(0.0)),
            )
        )

    # Split into chunks that overlap by one character to bound array size for long values.
    chunks = F.regexp_extract_all(value, F.lit("(?=(.{2,4097})).{1,4096}"), 1)
    sums = F.transform(
        chunks,
        lambda chunk: let(
            F.transform(F.split(chunk, ""), get_rank), sum_adjacent_products
        ),
    )
    return total(sums) / F.sqrt(F.octet_length(value) - 1)


def run_randomness_tests(value: Column, encoding: Column) -> Column:
    """Return a struct with one score per test in `TESTS`. The value must have at least two characters."""

    def compute_scores(classes: Column) -> Column:
        return F.struct(
            _uniformity_score(value, encoding["alphabet"]).alias("uniformity"),
            _class_balance_score(classes, encoding["shares"]).alias("classes"),
            _runs_score(classes, encoding).alias("runs"),
            _serial_correlation_score(value, encoding).alias("serial"),
        )

    return let(
        F.call_function(
            "translate", value, encoding["alphabet"], encoding["class_numbers"]
        ),
        compute_scores,
    )


def _sum_of_squares(scores: Column) -> Column:
    return sum(scores[test] * scores[test] for test in TESTS)


def p_random(scores: Column) -> Column:
    """Return the p-value under the randomness hypothesis: the chi-squared upper tail with four degrees of freedom."""
    half_chi_squared = _sum_of_squares(scores) / 2
    return F.exp(-half_chi_squared) * (1 + half_chi_squared)


def _letter_frequency_score(letters: Column) -> Column:
    """Sum the letters' standardized log frequencies to measure skew from uniform towards natural language."""
    weights = nested_literal(
        _standardize([math.log(freq) for freq in LETTER_FREQUENCIES]), "array<double>"
    )
    alphabet = nested_literal(list(ascii_lowercase), "array<string>")
    return total(
        F.zip_with(
            alphabet,
            weights,
            lambda letter, weight: weight * _count_occurrences(letters, letter),
        )
    )


def _normal_tail(z: Column) -> Column:
    """Approximate the standard normal CDF (Börjesson and Sundberg, 1979). Stays accurate far into the tails."""
    tail_prob = (
        F.exp(-z * z / 2)
        / math.sqrt(2 * math.pi)
        / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
    )
    return F.when(z < 0, tail_prob).otherwise(1 - tail_prob)


def p_natural_text(scores: Column, value: Column, encoding: Column) -> Column:
    """Return the probability that a word or identifier of the same length and encoding looks at least this random.

    The tests have little power on short strings, so passing them is weak evidence. The longer natural text is,
    the further its `scores` move from 0 and its letters skew towards common ones. The deviations from these two
    expectations are combined with Stouffer's method, each weighted by its expected shift for natural text.
    """
    random_norm = math.sqrt(len(TESTS) - 1)
    natural_norm = F.sqrt(
        encoding["structure"] * F.octet_length(value) + random_norm**2
    )
    structure_z = F.sqrt(_sum_of_squares(scores)) - natural_norm
    structure_weight = natural_norm - random_norm

    def combine_z_scores(letters: Column) -> Column:
        sqrt_n = F.sqrt(F.octet_length(letters))
        freq_weight = WRITTEN_COMMONNESS * sqrt_n / WRITTEN_SPREAD
        freq_z = (
            _letter_frequency_score(letters)
            / F.greatest(sqrt_n, F.lit(1.0))
            / WRITTEN_SPREAD
            - freq_weight
        )
        return (structure_weight * structure_z + freq_weight * freq_z) / F.hypot(
            structure_weight, freq_weight
        )

    letters = F.when(
        encoding["spells_words"], F.lower(F.regexp_replace(value, "[^A-Za-z]+", ""))
    ).otherwise("")
    return let(let(letters, combine_z_scores), _normal_tail)
