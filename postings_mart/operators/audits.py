"""Audits that compare stored rows with the values the text rules derive from the current landing table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postings_mart.functions.pay_period import annualize_amount
from postings_mart.functions.text import normalize_label
from postings_mart.operators.dedup import latest_rows
from postings_mart.operators.features import (
    LANDING_TIMESTAMP_COLUMNS,
    STAGED_FIELDS,
    eligible_postings,
    staging_rows,
    with_pay,
    with_typed_fields,
)
from postings_mart.operators.json_fields import (
    with_column_computed_once,
    field,
    with_fields,
)
from postings_mart.operators.lookup import lookup_join
from postings_mart.operators.skills import with_matches
from postings_mart.schemas import (
    JOB_KEY,
    JOB_SKILLS,
    LABEL_COLUMNS,
    RAW_JOBS,
    SKILL_KEY,
    STAGED_JOBS,
)
from postings_mart.settings import Settings
from postings_mart.sources.scratch import materialize


def label_drift(
    landing: DataFrame, staged: DataFrame, areas: DataFrame, settings: Settings
) -> DataFrame:
    """Count the jobs that restaging would change, by label, old value and new value. Ignores case and padding."""
    labels = F.array(
        *(normalize_label(F.col(label).cast("string")) for label in LABEL_COLUMNS)
    )
    postings = eligible_postings(
        latest_rows(landing, RAW_JOBS, "raw_json", *LANDING_TIMESTAMP_COLUMNS),
        settings.titles,
    )
    derived = staging_rows(postings, areas, settings).select(
        *JOB_KEY, labels.alias("derived")
    )
    return (
        latest_rows(staged, STAGED_JOBS, labels.alias("stored"))
        .join(derived, list(JOB_KEY))
        .select(
            F.inline(
                F.arrays_zip(
                    F.lit(list(LABEL_COLUMNS)).alias("label"), "stored", "derived"
                )
            )
        )
        .filter("stored IS DISTINCT FROM derived")
        .groupBy("label", "stored", "derived")
        .agg(F.count("*").alias("jobs"))
    )


def pay_period_conflicts(landing: DataFrame, settings: Settings) -> DataFrame:
    """Return jobs whose board-reported and inferred pay periods differ, with the annualized minimum for each.

    Staging annualizes pay using only the inferred period, so these salaries are the most likely to be wrong.
    """
    postings = eligible_postings(
        latest_rows(landing, RAW_JOBS, "raw_json"),
        settings.titles,
        (*STAGED_FIELDS, "salaryType"),
    )
    with_board_period = postings.withColumn(
        "board_period", normalize_label(field("salaryType"))
    ).dropna(subset="board_period")
    annualized = with_pay(
        with_typed_fields(with_board_period), settings.periods_per_year
    )
    board_salary_min = annualize_amount(
        F.col("base_min"), F.col("board_period"), settings.periods_per_year
    )
    return (
        with_column_computed_once(
            annualized, "conflicts", F.col("salary_type") != F.col("board_period")
        )
        .filter("conflicts")
        .select(
            *JOB_KEY,
            "board_period",
            "salary_type",
            "basis",
            "salary_min",
            board_salary_min.alias("board_salary_min")
        )
    )


def stale_skills(
    landing: DataFrame, skills: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return the skill rows of landed jobs that extraction would no longer produce.

    The `reason` is 'left_text' (no longer matched in the description) or 'not_in_dictionary'.
    Loads never delete skill rows, so stale rows are still counted in every demand report.
    """
    postings = with_fields(
        latest_rows(landing, RAW_JOBS, "raw_json"), "raw_json", "jobDescription"
    )
    extracted_skills = with_matches(postings, dictionary).select(
        *JOB_KEY, F.col("matches.skill").alias("found")
    )
    dictionary_skills = materialize(
        dictionary.filter("usable")
        .select("skill", F.lit("left_text").alias("reason"))
        .distinct()
    )
    stored_skills = lookup_join(
        latest_rows(skills, JOB_SKILLS, "extracted_at"),
        dictionary_skills,
        ["skill"],
        spread_by=JOB_KEY,
    )
    return (
        stored_skills.join(extracted_skills, list(JOB_KEY))
        .filter("array_contains(found, skill) IS NOT TRUE")
        .fillna("not_in_dictionary", "reason")
        .select("skill_row_id", *SKILL_KEY, "extracted_at", "reason")
    )
