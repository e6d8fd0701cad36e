"""Flatten landed postings into staging rows. The text rules are row-level and need no shuffle.

Expressions that do not depend on settings are cached: building them takes a second, which a streaming query
would otherwise spend in every micro-batch.
"""

from collections.abc import Mapping
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postings_mart.functions.basics import let
from postings_mart.functions.json_values import as_amount, as_flag, as_integer
from postings_mart.functions.pay_period import infer_pay_period, annualize_amount
from postings_mart.functions.salary import extract_salary_bounds
from postings_mart.functions.text import decode_entities, build_search_text
from postings_mart.functions.titles import (
    passes_title_filter,
    role_category,
    infer_seniority,
)
from postings_mart.functions.working_terms import infer_employment_terms, work_mode
from postings_mart.operators.dedup import latest_rows
from postings_mart.operators.json_fields import FIELDS, field, with_fields
from postings_mart.operators.locations import with_standard_location
from postings_mart.schemas import JOB_KEY, RAW_JOBS, STAGING
from postings_mart.settings import Settings, TitleRules

TEXT_FIELDS = ("jobTitle", "jobDescription")
# Output column and parser for each non-string posting field.
TYPED_FIELDS = {
    "employerId": ("employer_id", partial(as_integer, kind="bigint")),
    "minimumSalary": ("minimum_salary", as_amount),
    "maximumSalary": ("maximum_salary", as_amount),
    "applications": ("applications", partial(as_integer, kind="int")),
    "fullTime": ("full_time", as_flag),
    "partTime": ("part_time", as_flag),
}
STAGED_FIELDS = (
    *TEXT_FIELDS,
    *TYPED_FIELDS,
    "employerName",
    "locationName",
    "jobUrl",
    "contractType",
)
LANDING_TIMESTAMP_COLUMNS = ("posted_at", "expires_at", "ingested_at")
STAGED_COLUMNS = tuple(column for column in STAGING.columns if column != STAGING.row_id)


def has_text() -> Column:
    return field("jobTitle").isNotNull() & field("jobDescription").isNotNull()


def posting_text() -> Column:
    return build_search_text(field("jobTitle"), field("jobDescription"))


def _is_eligible(title_rules: TitleRules) -> Column:
    return has_text() & passes_title_filter(field("jobTitle"), title_rules)


def eligible_postings(
    landing: DataFrame, title_rules: TitleRules, fields: tuple[str, ...] = STAGED_FIELDS
) -> DataFrame:
    """Parse landing rows for staging, keeping those with a description and a title that passes `title_rules`."""
    return with_fields(landing, "raw_json", *fields).filter(_is_eligible(title_rules))


def latest_eligible_postings(
    landing: DataFrame, title_rules: TitleRules, fields: tuple[str, ...] = STAGED_FIELDS
) -> DataFrame:
    """Return each job's latest row, without its raw JSON, if it passes the `eligible_postings` filter.

    The parsed fields of ineligible rows are nulled before deduplication to avoid shuffling them.
    """
    parsed = with_fields(landing, "raw_json", *fields).withColumn(
        FIELDS, F.when(_is_eligible(title_rules), F.col(FIELDS))
    )
    return latest_rows(parsed, RAW_JOBS, *LANDING_TIMESTAMP_COLUMNS, FIELDS).filter(
        F.col(FIELDS).isNotNull()
    )


def with_typed_fields(postings: DataFrame) -> DataFrame:
    """Add the numeric and boolean columns. Fields that fail to parse become null and are listed in `bad_fields`."""
    typed = postings.withColumns(
        {column: parse(field(name)) for name, (column, parse) in TYPED_FIELDS.items()}
    )
    bad_fields = (
        F.when(field(name).isNotNull() & F.isnull(column), name)
        for name, (column, _) in TYPED_FIELDS.items()
    )
    return typed.withColumn("bad_fields", F.array_compact(F.array(*bad_fields)))


@cache
def _quoted_pay() -> Column:
    """Build a struct of the quoted salary bounds and their `period`.

    A board-reported 0 is kept as a bound but ignored when inferring the period.
    """
    board_bounds = {"low": F.col("minimum_salary"), "high": F.col("maximum_salary")}

    def resolve_pay(text_bounds: Column) -> Column:
        quoted_bounds = (
            F.coalesce(amount, text_bounds[bound]).alias(bound)
            for bound, amount in board_bounds.items()
        )
        inference_bounds = (
            F.when(amount != 0, amount).otherwise(text_bounds[bound])
            for bound, amount in board_bounds.items()
        )
        return F.struct(
            *quoted_bounds,
            infer_pay_period(F.col("wording"), *inference_bounds).alias("period")
        )

    return let(extract_salary_bounds(F.col("decoded")), resolve_pay)


def with_pay(
    typed_postings: DataFrame, periods_per_year: Mapping[str, float]
) -> DataFrame:
    """Add the quoted pay (`base_min`, `base_max`), its period, the inference rule (`basis`) and annualized amounts.

    The description is searched only when the job board does not provide two non-zero bounds.
    """
    has_both_bounds = (F.col("minimum_salary") != 0) & (F.col("maximum_salary") != 0)
    text_columns = {
        "decoded": decode_entities(
            F.when(has_both_bounds, None).otherwise(field("jobDescription"))
        ),
        "wording": posting_text(),
    }
    low = F.col("pay.low")
    high = F.col("pay.high")
    period = F.col("pay.period.value")
    pay_columns = {
        "base_min": low,
        "base_max": high,
        "salary_type": period,
        "basis": F.col("pay.period.rule"),
        "salary_min": annualize_amount(low, period, periods_per_year),
        "salary_max": annualize_amount(high, period, periods_per_year),
    }
    return (
        typed_postings.withColumns(text_columns)
        .withColumn("pay", _quoted_pay())
        .withColumns(pay_columns)
        .drop("decoded", "pay")
    )


@cache
def _labels_from_text() -> dict[str, Column]:
    text = F.col("wording")
    return {
        "work_location_type": work_mode(text),
        "seniority_level": infer_seniority(field("jobTitle"), text)["value"],
        "terms": infer_employment_terms(
            text, field("contractType"), F.col("full_time"), F.col("part_time")
        ),
    }


def staging_rows(
    postings: DataFrame, areas: DataFrame, settings: Settings
) -> DataFrame:
    """Build staging rows from `eligible_postings` output, including the landing `row_id` and any `bad_fields`."""
    with_location = with_standard_location(
        postings, field("locationName"), areas, JOB_KEY
    )
    labelled = with_pay(
        with_typed_fields(with_location), settings.periods_per_year
    ).withColumns(_labels_from_text())
    output_columns = {
        "job_title": field("jobTitle"),
        "employer_name": field("employerName"),
        "location_name": F.col("standard_name"),
        "job_url": field("jobUrl"),
        "job_description": field("jobDescription"),
        "updated_at": F.lit(settings.now),
        "job_role_category": role_category(field("jobTitle"), settings.roles),
        "contract_type": F.col("terms.contract_type"),
        "full_time": F.col("terms.full_time"),
        "part_time": F.col("terms.part_time"),
    }
    return labelled.withColumns(output_columns).select(
        *STAGED_COLUMNS, "row_id", "bad_fields"
    )
