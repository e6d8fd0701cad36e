"""Infer the pay period (hourly, daily, weekly, monthly or annual) and annualize amounts."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from postings_mart.functions.basics import (
    first_matching_rule,
    first_matching_label,
    let,
)
from postings_mart.functions.patterns import (
    has_substring,
    has_word,
    first_char_lookahead,
    to_java_regex,
)
from postings_mart.functions.salary import figure_value

# Unit patterns that appear next to a number for each pay period, in priority order.
PERIOD_UNITS = {
    "per hour": (r"per\s*hour", r"ph\b", "p/h", "/hour", "hourly", r"\bhour\s*rate"),
    "per day": (r"per\s*day", r"pd\b", "p/d", "/day", r"day\s*rate", "daily"),
    "per week": (r"per\s*week", r"pw\b", "p/w", "/week"),
    "per month": (r"per\s*month", "pcm", r"p\.c\.m", "/month", "monthly"),
}
YEARLY_WORDS = ("per annum", "p.a", "per year", "per annual")
NUMBER_START = r"(?=[£p\d])\b[£p]?"
WHOLE_NUMBER = r"\d++(?:,\d{3})*+"

# Thresholds for inferring the pay period from an amount.
HIGHEST_HOURLY = 50
HIGHEST_DAILY = 5000
LOWEST_YEARLY = 5001
DAILY_SPANS = ((51, 200), (201, 5000))


def _mentions_period(wording: Column, period: str) -> Column:
    units = PERIOD_UNITS[period]
    unit_pattern = f"(?:{'|'.join(units)})"
    suffix_pattern = to_java_regex(
        rf"{NUMBER_START}({WHOLE_NUMBER}\.?\d*)\s*{unit_pattern}"
    )
    prefix_pattern = to_java_regex(
        rf"{first_char_lookahead(units)}(?={unit_pattern})\b{unit_pattern}\s*[£p]?({WHOLE_NUMBER})"
    )
    if period not in ("per hour", "per day"):
        return wording.rlike(suffix_pattern) | wording.rlike(prefix_pattern)
    amount_before_unit, amount_after_unit = (
        figure_value(F.regexp_extract(wording, pattern, 1))
        for pattern in (suffix_pattern, prefix_pattern)
    )
    return (amount_before_unit < HIGHEST_DAILY) | (amount_after_unit < HIGHEST_DAILY)


def _may_mention_period(wording: Column) -> Column:
    """Prefilter with one cheap regex so that most postings skip eight expensive ones.

    Matches a digit followed by a unit, or preceded by a unit's last two characters or by repeated whitespace.
    """
    units = [
        unit.removesuffix(r"\b") for units in PERIOD_UNITS.values() for unit in units
    ]
    suffixes = dict.fromkeys(unit[-2:] for unit in units)
    return wording.rlike(
        to_java_regex(
            rf"\d(\.?\s*({'|'.join(units)})|(?<=({'|'.join(suffixes)}|\s\s)\s?[£p]?\d))"
        )
    )


def stated_period(wording: Column) -> Column:
    """Extract the period from a unit next to a number or an annual keyword, ignoring excessive hourly or daily rates."""
    explicit_period = first_matching_label(
        {period: _mentions_period(wording, period) for period in PERIOD_UNITS}
    )
    is_annual = wording.contains("annually") | (
        has_substring(wording, YEARLY_WORDS) & has_word(wording, YEARLY_WORDS)
    )
    return F.coalesce(
        F.when(_may_mention_period(wording), explicit_period),
        F.when(is_annual, "per annum"),
    )


def _infer_period_from_bounds(salary_min: Column, salary_max: Column) -> Column:
    conditions = {
        "per annum": F.greatest(salary_min, salary_max) >= LOWEST_YEARLY,
        "per hour": salary_min <= HIGHEST_HOURLY,
        "per day": salary_min <= HIGHEST_DAILY,
    }
    return F.when(salary_min > 0, first_matching_label(conditions))


def _infer_period_from_first_number(wording: Column) -> Column:
    def classify_amount(amount: Column) -> Column:
        is_daily = amount.between(*DAILY_SPANS[0]) | amount.between(*DAILY_SPANS[1])
        return first_matching_label(
            {
                "per hour": amount <= HIGHEST_HOURLY,
                "per day": is_daily,
                "per annum": amount >= LOWEST_YEARLY,
            }
        )

    first_number = figure_value(
        F.regexp_extract(wording, rf"{WHOLE_NUMBER}(?:\.\d+)?", 0)
    )
    return F.when(
        wording.rlike(to_java_regex(rf"{NUMBER_START}\d")),
        let(first_number, classify_amount),
    )


def infer_pay_period(wording: Column, salary_min: Column, salary_max: Column) -> Column:
    """Return a struct of the pay period (`value`) and the matching `rule`: 'stated', 'amount' or 'first_number'.

    Return null if the posting has no text, both salary bounds are zero, or no rule matches.
    """
    is_unpaid = salary_min.eqNullSafe(0) & salary_max.eqNullSafe(0)
    rules = {
        "stated": stated_period(wording),
        "amount": _infer_period_from_bounds(salary_min, salary_max),
        "first_number": _infer_period_from_first_number(wording),
    }
    return F.when((wording != " ") & ~is_unpaid, first_matching_rule(rules))


def annualize_amount(
    amount: Column, period: Column, periods_per_year: Mapping[str, float]
) -> Column:
    factors = (
        F.when(period == name, count) for name, count in periods_per_year.items()
    )
    return amount * F.coalesce(*factors, F.lit(1))
