"""Extract salary amounts from descriptions whose HTML entities have been decoded.

Matches are interpreted literally for consistency with previously stored values: '£40-50k' parses as
40 to 50000, and 'up to 25 days' as 25. A pattern yields no result if its matched number contains a space.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postings_mart.functions.basics import first_matching_rule, let
from postings_mart.functions.patterns import has_substring, to_java_regex

# Salary patterns. Each capture group matches one number, such as '45,000' or '45k'.
FIGURE = r"((?:\d{1,3}(?:[, ]\d{3})+|\d+)k?)"
AMOUNT = rf"£?\s?{FIGURE}"
RANGE_SEPARATOR = r"\s*(?:to|-|–|—)\s*"
SALARY_LABEL = r"(?:salary|compensation|package|pay|remuneration)[\s:]*+(?:circa|approx\.?|approximately)?\s*"
# Range patterns in priority order, each mapped to its prefilter keywords.
RANGE_PATTERNS = {
    rf"{SALARY_LABEL}{AMOUNT}{RANGE_SEPARATOR}{AMOUNT}": (
        "salary",
        "compensation",
        "package",
        "pay",
        "remuneration",
    ),
    rf"£\s?{FIGURE}{RANGE_SEPARATOR}{AMOUNT}": ("£",),
    rf"between\s+{AMOUNT}\s+and\s+{AMOUNT}": ("between",),
    rf"from\s+{AMOUNT}\s+(?:to|up to)\s+{AMOUNT}": ("from",),
}
SINGLE_BOUND_PATTERNS = {
    "up_to": r"up to\s+£?\s?(\d{1,3}(?:[ ,]\d{3})?k?)",
    "from": r"from\s+£?\s?(\d{1,3}(?:[ ,]\d{3})?k?)",
}
HEADLINE_PATTERN = r"[-/]\s*£\s?(\d{1,3}(?:[, ]\d{3})*k?)"
HEADLINE_LENGTH = 200

# An unlabelled GBP amount counts as a salary only if it is at least MIN_SALARY or has a 'k' suffix,
# and its context window contains no duration, multiplier or percentage.
MIN_SALARY = 10_000
NON_SALARY_PATTERN = r"\d\s*(day|week|month|year|x|times|%|percent)"
CHARACTERS_BEFORE, CHARACTERS_AFTER = 20, 30

GBP_HINTS = ("£", "gbp", "per annum")


def figure_value(amount_text: Column) -> Column:
    """Parse an amount such as '45,000' or '45k' as a double. Return null if it is empty or contains a space."""
    return F.replace(
        F.replace(amount_text, F.lit(",")), F.lit("k"), F.lit("e3")
    ).try_cast("double")


def _parse_plausible_salary(amount_text: Column) -> Column:
    value = figure_value(amount_text)
    return F.when(
        (value >= MIN_SALARY) | (amount_text.endswith("k") & (value != 0)), value
    )


def stated_range(lowered: Column) -> Column:
    """Return the 1-based index (`rule`) and sorted bounds (`value`) of the first pattern that yields a range."""

    def extract_bounds(raw_pattern: str) -> Column:
        pattern = to_java_regex(raw_pattern)
        match = F.when(
            has_substring(lowered, RANGE_PATTERNS[raw_pattern]),
            F.regexp_extract(lowered, pattern, 0),
        )
        values = F.array_compact(
            F.transform(
                F.split(F.regexp_replace(match, pattern, "$1/$2"), "/"), figure_value
            )
        )
        return let(values, lambda pair: F.when(F.size(pair) == 2, F.sort_array(pair)))

    return first_matching_rule(
        {
            index: extract_bounds(raw_pattern)
            for index, raw_pattern in enumerate(RANGE_PATTERNS, 1)
        }
    )


def extract_single_amount(text: Column, lowered: Column) -> Column:
    """Return the first matching single-amount `rule` ('up_to', 'from' or 'headline') and its amount (`value`)."""
    rules = {
        rule: figure_value(F.regexp_extract(lowered, to_java_regex(pattern), 1))
        for rule, pattern in SINGLE_BOUND_PATTERNS.items()
    }
    headline = F.regexp_extract(
        F.lower(F.substring(text, 1, HEADLINE_LENGTH)),
        to_java_regex(HEADLINE_PATTERN),
        1,
    )
    return first_matching_rule(
        rules | {"headline": let(headline, _parse_plausible_salary)}
    )


def extract_gbp_amounts(text: Column) -> Column:
    """Extract all GBP amounts that are plausible salaries, in order of appearance."""
    amount_pattern = rf".{{{CHARACTERS_BEFORE}}}£\s?{FIGURE}"
    # At each pound sign, use a lookbehind to capture the amount with its context window.
    context_pattern = rf"(?s)£(?<=(?=({amount_pattern}.{{0,{CHARACTERS_AFTER}}})).{{{CHARACTERS_BEFORE + 1}}})"
    contexts = F.regexp_extract_all(
        F.concat(F.lit("#" * CHARACTERS_BEFORE), text),
        F.lit(to_java_regex(context_pattern)),
        1,
    )

    def extract_salary(context: Column) -> Column:
        amount_text = F.regexp_extract(
            context, to_java_regex(f"(?s)^{amount_pattern}"), 1
        )
        return F.when(
            ~context.rlike(to_java_regex(f"(?iu){NON_SALARY_PATTERN}")),
            let(amount_text, _parse_plausible_salary),
        )

    return F.array_compact(F.transform(contexts, extract_salary))


def extract_salary_bounds(decoded_text: Column) -> Column:
    """Return a (`method`, `low`, `high`) struct, trying a range, a single amount, then the first two GBP amounts."""

    def apply_rules(text: Column, lowered: Column) -> Column:
        single_amount = extract_single_amount(text, lowered)["value"]
        return first_matching_rule(
            {
                "range": stated_range(lowered)["value"],
                "single": let(
                    single_amount,
                    lambda amount: F.when(amount.isNotNull(), F.array(amount)),
                ),
                "scan": let(
                    extract_gbp_amounts(text),
                    lambda amounts: F.when(F.size(amounts) > 0, F.slice(amounts, 1, 2)),
                ),
            }
        )

    return let(
        let(
            decoded_text,
            lambda text: let(F.lower(text), lambda lowered: apply_rules(text, lowered)),
        ),
        lambda match: F.struct(
            match["rule"].alias("method"),
            F.array_min(match["value"]).alias("low"),
            F.array_max(match["value"]).alias("high"),
        ),
    )


def currency_hint(decoded_text: Column) -> Column:
    return let(
        F.lower(decoded_text),
        lambda lowered: F.when(has_substring(lowered, GBP_HINTS), "GBP"),
    )
