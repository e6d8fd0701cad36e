"""Tests for each text rule, using synthetic inputs and manually derived expected values."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from postings_mart.functions import (
    dates,
    descriptions,
    json_values,
    pay_period,
    salary,
    text,
    titles,
    working_terms,
)
from postings_mart.functions.skill_levels import IMPORTANCE, PROFICIENCY
from postings_mart.settings import PERIODS_PER_YEAR, ROLE_CATEGORIES, TitleRules
from tests.support import parse_utc, values


def assert_rule_outputs(spark: SparkSession, rule, examples: dict) -> None:
    assert dict(zip(examples, values(spark, rule(F.col("text")), examples))) == examples


def struct_to_array(struct: Column, *fields: str) -> Column:
    return F.array(*(struct[name] for name in fields))


def test_title_filter_status(spark):
    examples = {
        "DATA Analyst": "kept",
        "Big-Data/BI Lead": "kept",
        "Data  Protection Officer": "kept",
        "Data Protection Officer": "excluded",
        "Trainee Chef": "excluded",
        "Database Admin": "not_included",
        "Dataé Chef": "not_included",
        "𝐀data": "not_included",
        "data_lead": "not_included",
        " ": "not_included",
        "": "no_title",
        None: "no_title",
    }
    assert_rule_outputs(
        spark, lambda title: titles.title_verdict(title, TitleRules()), examples
    )


def test_title_terms_match_literally_and_empty_lists_do_not_filter(spark):
    rules = TitleRules(include=[], exclude=["A.B", r"\b"])
    assert_rule_outputs(
        spark,
        lambda title: titles.passes_title_filter(title, rules),
        {"Chef": True, "axb": True, "a.b": False, r"x\b": False},
    )


def test_role_category_uses_category_order_not_word_order(spark):
    examples = {
        "Analyst Developer": "Engineering",
        "BI Architect": "Analyst",
        "Researcher": "Other",
        None: "Other",
    }
    assert_rule_outputs(
        spark, lambda title: titles.role_category(title, ROLE_CATEGORIES), examples
    )
    assert_rule_outputs(
        spark, lambda title: titles.role_category(title, {}), {"Analyst": "Other"}
    )


def test_job_type_matches_substrings(spark):
    examples = {
        "HTML Developer": "ml/ai",
        "BI Lead": "bi/visualisation",
        "Lead BI": "other",
        " ": None,
    }
    assert_rule_outputs(spark, titles.job_type, examples)


def test_seniority(spark):
    examples = {
        "Head of Data": ["director", "title"],
        "Lead Senior Engineer": ["lead", "title"],
        "Sr. Analyst, 1 year experience": ["senior", "title"],
        "Entrylevel Clerk": ["entry", "title"],
        "10+ years of experience": ["senior", "experience"],
        "2\xa0yrs experience, not 12 years experience": ["mid", "experience"],
        "1 year experience": ["junior", "experience"],
        f"{'9' * 50} years experience": ["senior", "experience"],
        None: ["mid", "default"],
    }
    assert_rule_outputs(
        spark,
        lambda title: struct_to_array(
            titles.infer_seniority(title, F.lower(title)), "value", "rule"
        ),
        examples,
    )


def test_work_mode(spark):
    examples = {
        "fully remote role": "remote",
        "remote role with flexible working": "hybrid",
        "3\xa0days in the office": "hybrid",
        "team based in leeds": "office",
        "home\nbased": "unknown",
        "hybrids": "unknown",
        "x " * 50_000 + "wfh": "remote",
    }
    assert_rule_outputs(spark, working_terms.work_mode, examples)


def test_posting_text_overrides_job_board_employment_fields(spark):
    def format_employment_terms(posting_text: Column) -> Column:
        terms = working_terms.infer_employment_terms(
            posting_text, F.lit("Temporary"), F.lit(False), F.lit(None).cast("boolean")
        )
        return F.concat_ws(
            " ", terms["contract_type"], terms["full_time"], terms["part_time"]
        )

    examples = {
        "": "temporary false false",
        "permanent": "permanent true false",
        "permanent, part-time": "permanent false true",
        "ftc interim, fulltime or parttime": "fixed term true true",
    }
    assert_rule_outputs(spark, format_employment_terms, examples)


def test_salary_bounds(spark):
    examples = {
        "Salary: £50,000 - £40,000": [40000, 50000],
        "£40-50k": [40, 50000],
        "BETWEEN £30K and £35k": [30000, 35000],
        "Pay: £45 000 to £50 000": [None, None],
        "up to £50000": [500, 500],
        "up to 25 days holiday": [25, 25],
        "Lead Engineer - £75,000 a 5 day week": [75000, 75000],
        "x" * 200 + " - £75,000 a 5 day week": [None, None],
        "Bonus £60,000 within 2 weeks": [None, None],
        "£90,000 or £70,000 or £10k or £9,999": [70000, 90000],
        "5%" + "🚲" * 18 + "£60,000": [None, None],
        "5%" + "🚲" * 19 + "£60,000": [60000, 60000],
        "£60,000" + "🚲" * 28 + "5%": [None, None],
        "£60,000" + "🚲" * 29 + "5%": [60000, 60000],
        None: [None, None],
    }
    assert_rule_outputs(
        spark,
        lambda decoded_text: struct_to_array(
            salary.extract_salary_bounds(decoded_text), "low", "high"
        ),
        examples,
    )


def test_html_entities_are_decoded_once(spark):
    examples = {
        "&pound;5&nbsp;&#x1F6B2;&#163;": "£5\xa0🚲£",
        "&amp;pound;": "&pound;",
        "&poundx &#150; &#0;": "£x – �",
        f"&#1;&#{'0' * 5000}65;&#{'9' * 5000}": "\x01A\N{REPLACEMENT CHARACTER}",
        "<b>R&D &nosuch;": "<b>R&D &nosuch;",
        None: None,
    }
    assert_rule_outputs(spark, text.decode_entities, examples)


def test_stated_pay_period(spark):
    examples = {
        "£12.50 per hour": "per hour",
        "day rate £450": "per day",
        "900pw": "per week",
        "£3,000 pcm": "per month",
        "£6,000 per day, then £400 per day": None,
        "£6,000 per day, daily £400": "per day",
        "5 phones p.a.": "per annum",
    }
    assert_rule_outputs(spark, pay_period.stated_period, examples)


def test_pay_period_is_inferred_from_amount(spark):
    null_amount = F.lit(None).cast("double")
    salary_examples = {
        "50": "per hour",
        "50.5": "per day",
        "5000": "per day",
        "5000.5": None,
        "5001": "per annum",
        "-1": None,
    }
    assert_rule_outputs(
        spark,
        lambda salary_min: pay_period.infer_pay_period(
            F.lit("job "), salary_min.cast("double"), null_amount
        )["value"],
        salary_examples,
    )
    text_examples = {
        "50": "per hour",
        "50.5": None,
        "200.5": None,
        "201": "per day",
        "5,001": "per annum",
        "x9": None,
    }
    assert_rule_outputs(
        spark,
        lambda posting_text: pay_period.infer_pay_period(
            posting_text, null_amount, null_amount
        )["value"],
        text_examples,
    )


def test_monthly_pay_is_annualized_only_when_configured(spark):
    annual_amounts = {
        "per hour": 19500,
        "per day": 2600,
        "per week": 520,
        "per month": 10,
        None: 10,
    }
    assert_rule_outputs(
        spark,
        lambda period: pay_period.annualize_amount(F.lit(10), period, PERIODS_PER_YEAR),
        annual_amounts,
    )
    assert_rule_outputs(
        spark,
        lambda period: pay_period.annualize_amount(
            F.lit(10), period, {"per month": 12}
        ),
        {"per month": 120},
    )


def test_skill_cues_match_within_max_gap_in_same_sentence(spark):
    importance_examples = {
        f"ideally{'🚲' * 100}c++": "preferred",
        f"ideally{'x' * 101}c++": "unknown",
        "ideally. c++": "unknown",
        "bonus: c++\n  is required": "essential",
        "bonus: cc": "unknown",
    }
    assert_rule_outputs(
        spark,
        lambda context: IMPORTANCE.level(F.lit("c++"), context),
        importance_examples,
    )
    proficiency_examples = {
        "essential knowledge of sql": "intermediate",
        "deep understanding of sql": "expert",
        "basic nosql": "basic",
    }
    assert_rule_outputs(
        spark,
        lambda context: PROFICIENCY.level(F.lit("sql"), context),
        proficiency_examples,
    )


def test_detects_truncated_descriptions(spark):
    padding = "x" * 300
    examples = {
        "x" * 199: True,
        "x" * 200: False,
        "🚲" * 453: True,
        f"{padding} DOWNLOAD": True,
        f"{padding} already": False,
    }
    assert_rule_outputs(
        spark,
        descriptions.needs_detail,
        examples | {f"{padding}…": True, f"{padding * 2}…": False},
    )


def test_date_parsing_is_independent_of_time_zone(as_if_large):
    valid_dates = {
        "2025-12-04": parse_utc("2025-12-04"),
        "20251204T10:00": parse_utc("2025-12-04T10:00"),
        "2025-12-04 10:00+01:30": parse_utc("2025-12-04T08:30"),
        "2025-12-04T10:00:05.9999999999Z": parse_utc("2025-12-04T10:00:05.999999"),
        "4/1/2026": parse_utc("2026-01-04"),
        "2026-03-01T10:00+19:00": parse_utc("2026-02-28T15:00"),
        "20260301 10:00:30-23:59": parse_utc("2026-03-02T09:59:30"),
        "2026-03-01T10:00-00:30": parse_utc("2026-03-01T10:30"),
    }
    invalid_dates = [
        "2025",
        "2025-12",
        "2025-1204",
        "31/02/2026",
        "03/27/2026",
        "2025-12-04\n",
        "2025-12-04T24:00",
        "0000-01-01",
        "2025-12-04T10:00+24:00",
        "2025-12-04T10:00+01:60",
    ]
    assert_rule_outputs(
        as_if_large,
        dates.parse_instant,
        valid_dates | dict.fromkeys([*invalid_dates, "today", "", None]),
    )


def test_json_value_casts(spark):
    integer_examples = {
        " +7 ": 7,
        "2147483648": None,
        "1.0": None,
        "7\n": None,
        "٧": None,
        "": None,
    }
    assert_rule_outputs(
        spark, lambda value: json_values.as_integer(value, "int"), integer_examples
    )
    assert_rule_outputs(
        spark,
        json_values.as_amount,
        {"4.5E4": 45000, "45,000": None, "NaN": None, "5d": None, "1e999": None},
    )
    assert_rule_outputs(
        spark, json_values.as_flag, {" YES": True, "off": False, "2": None}
    )


def test_canonical_json(spark):
    examples = {
        '{ "b": 45000.00, "a": [2, {"y": null, "x": 1e3}] }': '{"a":[2,{"x":1000.0,"y":null}],"b":45000.0}',
        '{"t": "é\\/🚲\\u000a"}': r'{"t":"\u00e9/\ud83d\udeb2\n"}',
        '{"n": [0.00001, 0.0001, 1e16, -0, -0.0, -1e999]}': '{"n":[1e-05,0.0001,1e+16,0,-0.0,-Infinity]}',
    }
    assert_rule_outputs(spark, json_values.canonical_json, examples)


def test_capitalizes_after_any_separator(spark):
    assert_rule_outputs(
        spark,
        text.capitalized,
        {"st-orlen o'tarrow": "St-Orlen O'Tarrow", "évren 2nd_way": "Évren 2nd_Way"},
    )
