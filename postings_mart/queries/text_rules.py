"""Queries that apply each text rule to every landing row, including rows with duplicate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postings_mart.functions import salary, titles, working_terms
from postings_mart.functions.basics import let
from postings_mart.functions.json_values import as_flag
from postings_mart.functions.pay_period import stated_period
from postings_mart.functions.text import decode_entities
from postings_mart.operators import features, profiles, skills
from postings_mart.operators.json_fields import field, with_fields
from postings_mart.operators.locations import with_standard_location
from postings_mart.plans.rules import load_skill_dictionary
from postings_mart.queries.context import FIXED_SETTINGS
from postings_mart.schemas import POSTCODE_AREAS, RAW_JOBS, RULE_PROFILES
from postings_mart.settings import Settings
from postings_mart.sources.inputs import Inputs


def _read_landed_postings(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    return with_fields(
        Inputs(spark, data_dir).read_spread(RAW_JOBS),
        "raw_json",
        *features.TEXT_FIELDS,
        *fields
    )


def _postings_with_decoded_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_landed_postings(spark, data_dir).withColumn(
        "decoded", decode_entities(field("jobDescription"))
    )


def _postings_with_pay(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    typed_postings = features.with_typed_fields(
        _read_landed_postings(spark, data_dir, *features.TYPED_FIELDS)
    )
    return features.with_pay(typed_postings, settings.periods_per_year)


def _skill_mentions(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return skills.skill_mentions(
        _read_landed_postings(spark, data_dir),
        skill_dictionary(spark, data_dir, settings),
    )


def title_filter(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Return each title's include/exclude filter status, giving the reason if it is rejected."""
    status = titles.title_verdict("title", settings.titles)
    return (
        Inputs(spark, data_dir)
        .read(RAW_JOBS)
        .select("row_id", "title", status.alias("verdict"))
    )


def role_category(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Assign each title the first role category with a matching keyword."""
    role = titles.role_category(field("jobTitle"), settings.roles)
    return _read_landed_postings(spark, data_dir).select(
        "row_id", role.alias("job_role_category")
    )


def seniority_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer seniority from the title, falling back to the required years of experience."""
    seniority = titles.infer_seniority(field("jobTitle"), features.posting_text())
    classified = _read_landed_postings(spark, data_dir).withColumn("found", seniority)
    return classified.selectExpr(
        "row_id", "found.value AS seniority_level", "found.rule AS basis"
    )


def work_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each posting as hybrid, remote, office or unknown from its title and description."""
    mode = working_terms.work_mode(features.posting_text())
    return _read_landed_postings(spark, data_dir).select(
        "row_id", mode.alias("work_location_type")
    )


def employment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer contract type and working hours from the text, falling back to the job board's fields."""
    terms = working_terms.infer_employment_terms(
        features.posting_text(),
        field("contractType"),
        as_flag(field("fullTime")),
        as_flag(field("partTime")),
    )
    postings = _read_landed_postings(
        spark, data_dir, "contractType", "fullTime", "partTime"
    )
    return postings.withColumn("terms", terms).select("row_id", "terms.*")


def standard_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize locations by mapping remote variants to a single label and postcodes to cities."""
    inputs = Inputs(spark, data_dir)
    raw_jobs = inputs.read(RAW_JOBS)
    postcode_areas = inputs.read(POSTCODE_AREAS)
    standardized = with_standard_location(
        raw_jobs, F.col("location_name"), postcode_areas, ["row_id"]
    )
    return standardized.select("row_id", "standard_name", "rule")


def description_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode HTML entities in each description and flag the rows that changed."""
    changed = ~F.col("decoded").eqNullSafe(field("jobDescription"))
    return _postings_with_decoded_text(spark, data_dir).select(
        "row_id", "decoded", changed.alias("changed")
    )


def salary_range_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the salary range from each description, with the number of the matching pattern."""
    extracted = _postings_with_decoded_text(spark, data_dir).withColumn(
        "found", let(F.lower("decoded"), salary.stated_range)
    )
    return extracted.selectExpr(
        "row_id",
        "found.rule AS pattern_no",
        "found.value[0] AS salary_min",
        "found.value[1] AS salary_max",
    )


def salary_single_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a single salary bound or headline amount from each description, with the matching rule."""
    amount = let(
        F.lower("decoded"),
        lambda lower_text: salary.extract_single_amount(F.col("decoded"), lower_text),
    )
    extracted = _postings_with_decoded_text(spark, data_dir).withColumn("found", amount)
    return extracted.selectExpr("row_id", "found.rule", "found.value AS amount")


def salary_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract salary bounds from a range, a single amount or a scan of GBP amounts, plus a currency hint."""
    decoded = F.col("decoded")
    salary_columns = {
        "found": salary.extract_salary_bounds(decoded),
        "currency": salary.currency_hint(decoded),
    }
    return (
        _postings_with_decoded_text(spark, data_dir)
        .withColumns(salary_columns)
        .selectExpr(
            "row_id",
            "found.method",
            "found.low AS salary_min",
            "found.high AS salary_max",
            "currency",
        )
    )


def pay_period_stated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pay period explicitly stated in each posting's text."""
    period = let(features.posting_text(), stated_period)
    return _read_landed_postings(spark, data_dir).select(
        "row_id", period.alias("stated_period")
    )


def pay_period(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Infer the pay period from the text, falling back to the magnitude of the salary amounts."""
    return _postings_with_pay(spark, data_dir, settings).select(
        "row_id", "salary_type", "basis"
    )


def annual_salary(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Return original and annualized salaries, falling back to the description if the job board provides none."""
    salaries = _postings_with_pay(spark, data_dir, settings)
    return salaries.select(
        "row_id", "salary_type", "base_min", "base_max", "salary_min", "salary_max"
    )


def skill_dictionary(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Return each dictionary term with its canonical skill and category."""
    return load_skill_dictionary(Inputs(spark, data_dir), settings)


def skill_extraction(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Extract skills from each description using the skill dictionary."""
    return skills.extract_skills(
        _read_landed_postings(spark, data_dir),
        skill_dictionary(spark, data_dir, settings),
    )


def skill_importance(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Classify each skill mention as essential, preferred or nice to have."""
    return _skill_mentions(spark, data_dir, settings).select(
        "row_id", "term", "skill", "importance_level"
    )


def skill_proficiency(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Return the required proficiency level for each skill mention."""
    return _skill_mentions(spark, data_dir, settings).select(
        "row_id", "term", "skill", "proficiency_level"
    )


def rule_profile_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse user-entered settings into normalized rule rows. Log malformed settings and use their defaults."""
    parsed = profiles.parse_profiles(Inputs(spark, data_dir).read(RULE_PROFILES))
    for profile in (
        parsed.select("profile_name", "malformed")
        .filter("size(malformed) > 0")
        .toLocalIterator()
    ):
        profiles.warn_if_malformed(profile)
    return profiles.rule_terms(parsed)


def filter_profile_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Report the current jobs that each profile's title filter would add or drop relative to the default filter."""
    inputs = Inputs(spark, data_dir)
    return profiles.compare_title_filters(
        inputs.read(RAW_JOBS), inputs.read(RULE_PROFILES), settings
    )
