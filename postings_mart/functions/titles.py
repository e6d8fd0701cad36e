"""Classify job titles by relevance, role, job type and seniority."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from postings_mart.functions.basics import (
    first_matching_rule,
    first_matching_label,
    let,
)
from postings_mart.functions.patterns import (
    has_cue,
    has_substring,
    has_word,
    to_java_regex,
)
from postings_mart.functions.text import or_empty
from postings_mart.settings import TitleRules

# Title patterns for each seniority level, highest first.
SENIORITY_CUES = {
    "executive": (
        "chief",
        "c-level",
        "cto",
        "cio",
        "cdo",
        "ceo",
        "cfo",
        "vp",
        "vice president",
    ),
    "director": ("director", "head of"),
    "manager": ("manager", "mgr", "management"),
    "lead": ("lead", "principal", "staff"),
    "senior": ("senior", "sr", "snr"),
    "junior": ("junior", "jr", "graduate", "grad", "associate"),
    "entry": ("entry.?level", "trainee", "intern", "apprentice"),
}
# The lookbehind ensures a match is only attempted from the first digit of a number.
YEARS_OF_EXPERIENCE = r"(\d(?<!\d\d)\d*+)\+?\s*(years?|yrs?)\s+(of\s+)?experience"
# Minimum years of experience for each level.
YEARS_BY_LEVEL = {"senior": 10, "mid": 2, "junior": 0}

# Title substrings for each job type, in order of precedence.
JOB_TYPES = {
    "data engineering": ("data engineer",),
    "ml/ai": ("machine learning", "ml"),
    "data science": ("scientist",),
    "analytics": ("analyst",),
    "bi/visualisation": ("power bi", "bi "),
    "architecture": ("architect",),
}


def title_verdict(title: Column | str, rules: TitleRules) -> Column:
    """Return 'kept' or the rejection reason: 'no_title', 'excluded' or 'not_included'."""
    text = F.lower(or_empty(title))
    reasons = {
        "no_title": text == "",
        "excluded": has_word(text, [term.lower() for term in rules.exclude]),
    }
    if rules.include:
        reasons["not_included"] = ~has_word(
            text, [term.lower() for term in rules.include]
        )
    return first_matching_label(reasons, "kept")


def passes_title_filter(title: Column | str, rules: TitleRules) -> Column:
    return title_verdict(title, rules) == "kept"


def role_category(title: Column | str, roles: Mapping[str, Sequence[str]]) -> Column:
    """Return the first category with a keyword in the lowercased title, or 'Other' if none matches."""
    text = F.lower(title)
    return first_matching_label(
        {role: has_word(text, keywords) for role, keywords in roles.items()}, "Other"
    )


def job_type(title: Column | str) -> Column:
    """Map a title to a broad job type by substring match. Return null for a blank title."""
    text = F.lower(title)
    conditions = {
        label: has_substring(text, substrings)
        for label, substrings in JOB_TYPES.items()
    }
    return F.when(F.trim(title) != "", first_matching_label(conditions, "other"))


def infer_seniority(title: Column | str, wording: Column) -> Column:
    """Infer seniority (`value`) and its source (`rule`) from the title, then required experience, defaulting to mid."""

    def classify_title(text: Column) -> Column:
        return first_matching_label(
            {level: has_cue(text, cues) for level, cues in SENIORITY_CUES.items()}
        )

    def classify_years(years: Column) -> Column:
        return first_matching_label(
            {level: years >= min_years for level, min_years in YEARS_BY_LEVEL.items()}
        )

    required_years = F.regexp_extract(
        wording, to_java_regex(YEARS_OF_EXPERIENCE), 1
    ).try_cast("double")
    return first_matching_rule(
        {
            "title": let(F.lower(title), classify_title),
            "experience": let(required_years, classify_years),
            "default": F.lit("mid"),
        }
    )
