"""Build the fact tables of the star schema. Dimension joins never duplicate or drop fact rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postings_mart.functions.dates import is_expired
from postings_mart.functions.measures import (
    midpoint_band_start,
    job_measures,
    salary_midpoint,
)
from postings_mart.operators.dedup import latest_rows, keep_latest
from postings_mart.operators.dimensions import (
    KeyTables,
    dim_salaryband,
    job_labels,
    location_id,
    assign_surrogate_key,
    salary_bands,
    skill_labels,
)
from postings_mart.operators.features import (
    eligible_postings,
    with_pay,
    with_typed_fields,
)
from postings_mart.operators.lookup import lookup_join
from postings_mart.schemas import JOB_KEY, RAW_JOBS
from postings_mart.settings import Settings
from postings_mart.sources.scratch import checkpointed

FACT_JOBS_COLUMNS = (
    "job_id",
    "job_title",
    "job_url",
    "employer_id",
    "location_id",
    "source_name",
    "seniority_label",
    "contract_type",
    "working_pattern",
    "salary_type",
    "employer_key",
    "location_key",
    "source_key",
    "seniority_key",
    "contract_key",
    "salarytype_key",
    "salaryband_key",
    "ageband_key",
    "demandband_key",
    "salary_min",
    "salary_max",
    "salary_average",
    "applications",
    "apps_per_day",
    "days_open",
    "days_to_expiry",
    "is_active",
    "is_ending_soon",
    "is_low_competition_ending_soon",
    "posted_date",
    "expires_date",
    "ingested_at",
    "updated_at",
    "staging_id",
    "employer_name",
    "location_name",
    "work_location_type",
    "job_description",
)


def _with_surrogate_keys(facts: DataFrame, keys: KeyTables, row_id: str) -> DataFrame:
    """Look up each surrogate key by its natural key (the key table's other columns). Nulls never match."""
    joined = facts
    for key_name, key_table in keys.items():
        natural_key = [column for column in key_table.columns if column != key_name]
        joined = lookup_join(
            joined, key_table, natural_key, spread_by=[row_id], keys=facts
        )
    return joined


def fact_jobs(jobs: DataFrame, keys: KeyTables, settings: Settings) -> DataFrame:
    """Build one fact row per staged row, using the key tables for `job_members`.

    An employer id with several surrogate keys resolves to the lowest one.
    """
    location_name, work_mode = (
        F.lower(F.trim(column)) for column in ("location_name", "work_location_type")
    )
    facts = jobs.withColumns(
        job_labels(settings.default_source)
        | job_measures(settings.today)
        | {
            "location_id": location_id(location_name, work_mode),
            "band_start": midpoint_band_start(),
        }
        | {bound: F.col(bound).cast("double") for bound in ("salary_min", "salary_max")}
    )
    employer_keys = (
        keys["employer_key"]
        .groupBy("employer_id")
        .agg(F.min("employer_key").alias("employer_key"))
    )
    return _with_surrogate_keys(
        facts, {**keys, "employer_key": employer_keys}, "staging_id"
    ).select(*FACT_JOBS_COLUMNS)


def fact_job_skill(skills: DataFrame, keys: KeyTables) -> DataFrame:
    """Return the latest row per job and normalized skill, joined to the key tables for `skill_members`."""
    labels = skill_labels()
    rows = skills.withColumns(labels).select(
        *JOB_KEY, *labels, "extracted_at", "skill_row_id"
    )
    latest = keep_latest(
        rows.dropna(subset="skill_name"), [*JOB_KEY, "skill_name"], ["skill_row_id"]
    )
    facts = _with_surrogate_keys(latest, keys, "skill_row_id")
    return facts.select(
        *JOB_KEY, "skill_key", "importance_key", "proficiency_key", "extracted_at"
    )


def bridge_job_skill(
    skills: DataFrame, jobs: DataFrame, skill_keys: DataFrame
) -> DataFrame:
    """Return distinct (job id, skill key) pairs for staged jobs. Jobs with the same id share skills across boards."""
    pairs = skills.select(
        "job_id", skill_labels()["skill_name"].alias("skill_name")
    ).distinct()
    staged_pairs = pairs.join(jobs.select("job_id").distinct(), "job_id")
    return lookup_join(
        staged_pairs, skill_keys, ["skill_name"], spread_by=["job_id"], how="inner"
    ).select("job_id", "skill_key")


def fact_salary_audit(landing: DataFrame, settings: Settings) -> DataFrame:
    """Return each active job's pay before (`_old`) and after annualization, with its salary band."""
    latest = latest_rows(landing, RAW_JOBS, "raw_json", "expires_at")
    active = latest.filter(~is_expired(F.col("expires_at"), settings.now))
    annualized = with_pay(
        with_typed_fields(eligible_postings(active, settings.titles)),
        settings.periods_per_year,
    )
    amounts = checkpointed(
        annualized.selectExpr(
            *JOB_KEY,
            "salary_type",
            "base_min AS salary_min_old",
            "base_max AS salary_max_old",
            "(base_min + base_max) / 2 AS salary_average_old",
            "salary_min",
            "salary_max",
        ).withColumn("salary_average", salary_midpoint())
    )
    # The top band is capped, so there are at most 55 bands to broadcast.
    bands = F.broadcast(
        dim_salaryband(assign_surrogate_key(salary_bands(amounts), "salaryband_key"))
    )
    banded = amounts.withColumn("band_start", midpoint_band_start()).join(
        bands, "band_start", "left"
    )
    return banded.select(*amounts.columns, "salaryband_key", "band_label")
