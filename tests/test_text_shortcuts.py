"""Tests that the optimized text rules match naive reference implementations on random combinations of cues."""

import re
import time
from random import Random

import pytest
from pyspark.sql import functions as F

from postings_mart.functions import pay_period, salary
from postings_mart.functions.patterns import has_substring, has_word, whole_word_pattern
from postings_mart.functions.skill_levels import IMPORTANCE, PROFICIENCY
from postings_mart.functions.working_terms import WORK_MODE_CUES, work_mode
from postings_mart.operators import features, skills
from postings_mart.operators.json_fields import field, with_fields
from postings_mart.queries.context import FIXED_SETTINGS
from postings_mart.schemas import POSTCODE_AREAS, RAW_JOBS, SKILL_ALIASES, SKILL_TERMS
from tests.postings import make_landing_row, make_posting
from tests.support import make_df, values

SEPARATORS = [
    "",
    "",
    " ",
    " ",
    " ",
    " ",
    "  ",
    "\xa0",
    "\n \n",
    ".",
    "-",
    "_",
    "é",
    "𝐀",
    "🚲",
]


def generate_random_texts(
    vocabulary: str, count: int, tokens_per_text: int = 6
) -> list[str]:
    rng, tokens = Random(7), vocabulary.split("|")
    return [
        "".join(
            rng.choice(tokens) + rng.choice(SEPARATORS) for _ in range(tokens_per_text)
        )
        for _ in range(count)
    ]


def test_stated_period_matches_reference(spark):
    def reference_period(text: str) -> str | None:
        matched_periods = (
            period
            for period, units in pay_period.PERIOD_UNITS.items()
            for template in (
                r"\b[£p]?(\d+(?:,\d{3})*\.?\d*)\s*(?:%s)",
                r"\b(?:%s)\s*[£p]?(\d+(?:,\d{3})*)",
            )
            for number in re.findall(template % "|".join(units), text)[:1]
            if period in ("per week", "per month")
            or float(number.replace(",", "")) < 5000
        )
        annual_match = re.search(
            r"\b(per annum|p\.a\.?|per year|per annual)\b|annually", text
        )
        return next(matched_periods, annual_match and "per annum")

    units = "per|hour|ph|p/h|/hour|hourly|rate|day|pd|p/d|daily|/week|pw|pcm|p.c.m|month|per annum|p.a"
    texts = generate_random_texts(units + "|£|p|12|40|5|6,000", 20_000)
    assert values(spark, pay_period.stated_period(F.col("text")), texts) == list(
        map(reference_period, texts)
    )


def test_work_mode_matches_reference(spark):
    def reference_work_mode(text: str) -> str:
        matched_modes = (
            mode
            for mode, cues in WORK_MODE_CUES.items()
            if re.search(rf"\b({'|'.join(cues)})\b", text)
        )
        return next(matched_modes, "unknown")

    texts = generate_random_texts(
        "hybrid|2|days|in|the|office|remote|home|based|at|on|site|part|100%|first|role|x",
        20_000,
    )
    assert values(spark, work_mode(F.col("text")), texts) == list(
        map(reference_work_mode, texts)
    )


def test_whole_word_and_substring_searches_match_reference(spark):
    terms = [
        "data",
        "data protection",
        "database",
        "bi",
        "c++",
        ".net",
        "é",
        "r",
        "a_1",
    ]
    texts = generate_random_texts("|".join(terms) + "|dat|x|y|7", 5000, 2)
    expected_word_matches = [
        any(re.search(rf"\b{re.escape(term)}\b", text) for term in terms)
        for text in texts
    ]
    assert values(spark, has_word(F.col("text"), terms), texts) == expected_word_matches
    expected_substring_matches = [
        any(term in text for term in terms[1:4]) for text in texts
    ]
    assert (
        values(spark, has_substring(F.col("text"), terms[1:4]), texts)
        == expected_substring_matches
    )


def test_title_pattern_is_under_twice_total_term_length():
    assert len(whole_word_pattern(FIXED_SETTINGS.titles.exclude)) < 2 * len(
        "".join(FIXED_SETTINGS.titles.exclude)
    )


def test_json_number_is_preserved_verbatim_with_or_without_other_numbers(spark):
    numbers = [
        sign + integer_part + fraction + exponent
        for sign in ("", "-")
        for integer_part in ("0", "10", "9999999", "10000000", "9" * 25)
        for fraction in (
            "",
            ".0",
            ".5",
            ".00",
            ".50",
            ".05",
            ".001",
            ".120",
            ".0001",
            ".12345678901234567891",
        )
        for exponent in ("", "e3", "E+2", "e-05")
    ]
    rows = [
        (number, f'{{"n":{number}{suffix}')
        for number in numbers
        for suffix in ("}", ' \n,"a":1}')
    ]
    parsed_df = with_fields(
        spark.createDataFrame(rows, "written string, text string"), "text", "n"
    )
    assert parsed_df.filter(~field("n").eqNullSafe(F.col("written"))).collect() == []


def test_gbp_amounts_match_reference(spark):
    def reference_amounts(text: str) -> list[float]:
        raw_amounts = [
            match[1]
            for match in re.finditer(rf"£\s?{salary.FIGURE}", text)
            if not re.search(
                salary.NON_SALARY_PATTERN,
                text[max(match.start() - 20, 0) : match.end() + 30].lower(),
            )
        ]
        amounts = [
            (float(re.sub("[,k]", "", raw)), raw.endswith("k"))
            for raw in raw_amounts
            if " " not in raw
        ]
        return [
            amount * 1000**in_thousands
            for amount, in_thousands in amounts
            if amount >= (1 if in_thousands else 10_000)
        ]

    texts = generate_random_texts(
        "£|£45,000|£7k|£7K|£0k|£9999|£12 000|500|3 Days|5%|and then|🚲🚲🚲🚲|a good deal more",
        10_000,
        12,
    )
    assert values(spark, salary.extract_gbp_amounts(F.col("text")), texts) == list(
        map(reference_amounts, texts)
    )


@pytest.mark.parametrize("inline_terms", [0, 1000], ids=["by join", "in row"])
def test_skill_mentions_match_reference(spark, monkeypatch, inline_terms):
    def reference_level(scale, term: str, text: str) -> str:
        placeholders = {
            "skill": re.escape(term.lower()),
            "gap": f"[^.]{{0,{scale.longest_gap}}}",
        }
        matched_levels = (
            name
            for name, cues in scale.cues.items()
            if re.search("|".join(cues).format(**placeholders), text.lower())
        )
        return next(matched_levels, "unknown")

    monkeypatch.setattr(skills, "MAX_INLINE_TERMS", inline_terms)
    terms = [
        "SQL",
        "sql tuning",
        "c++",
        ".net",
        "node.js",
        "数据组",
        "+++",
        "ideal",
        "expert",
    ]
    cues = "|ideally|is required|bonus|a plus|advanced|basic|knowledge of|" + "x" * 45
    texts = generate_random_texts("|".join(terms) + cues, 3000, 10)
    expected = [
        (
            row_id,
            term,
            reference_level(IMPORTANCE, term, text),
            reference_level(PROFICIENCY, term, text),
        )
        for row_id, text in enumerate(texts)
        for term in terms
        if re.search(rf"\b{re.escape(term)}\b", text, re.IGNORECASE)
    ]

    terms_df = make_df(
        spark,
        SKILL_TERMS,
        [{"term_id": 1, "category": "any", "term": term} for term in terms],
    )
    landing_df = make_df(
        spark,
        RAW_JOBS,
        [
            make_landing_row(n, make_posting(n, jobDescription=text))
            for n, text in enumerate(texts)
        ],
    )
    dictionary = skills.skill_dictionary(terms_df, make_df(spark, SKILL_ALIASES, []))
    mentions_df = skills.skill_mentions(
        with_fields(landing_df, "raw_json", "jobDescription"), dictionary
    )
    assert sorted(
        mentions_df.select(
            "row_id", "term", "importance_level", "proficiency_level"
        ).collect()
    ) == sorted(expected)


def test_cue_matching_is_fast_on_long_repetitive_text(spark):
    prefixes = [
        "9" * 50_000,
        "salary" + " " * 50_000,
        "🚲" * 50_000,
        "based in " + "a " * 25_000,
        "Some words. " * 100_000,
    ]
    texts = [
        f"{prefix}; wfh, 12 years experience, £400-£450 per day" for prefix in prefixes
    ]
    landing_df = make_df(
        spark,
        RAW_JOBS,
        [
            make_landing_row(n, make_posting(n, jobDescription=text))
            for n, text in enumerate(texts)
        ],
    )
    staged_df = features.staging_rows(
        features.eligible_postings(landing_df, FIXED_SETTINGS.titles),
        make_df(spark, POSTCODE_AREAS, []),
        FIXED_SETTINGS,
    )

    start_time = time.monotonic()
    actual = staged_df.select(
        "work_location_type", "seniority_level", "salary_min"
    ).collect()
    assert actual == [("remote", "senior", 400 * 260)] * len(prefixes)
    assert time.monotonic() - start_time < 60
