"""Queries that run a load or cleanup job on the input tables and return its output."""

import logging
from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postings_mart.functions.dates import utc_date
from postings_mart.operators.features import STAGED_COLUMNS
from postings_mart.operators.landing import (
    DATE_COLUMNS,
    HEADER_FIELDS,
    version_history,
    with_description,
)
from postings_mart.operators.lookup import hashed
from postings_mart.operators.upsert import ACTION
from postings_mart.plans import (
    backfill,
    daily,
    landing,
    maintenance,
    repairs,
    reports,
    rules,
    staging,
)
from postings_mart.plans.publishing import skills_by_job
from postings_mart.queries.context import (
    FIXED_SETTINGS,
    create_scratch_warehouse,
    with_skill_row_count,
)
from postings_mart.schemas import (
    BLOCKED_JOBS,
    FETCH_RUNS,
    JOB_KEY,
    JOB_SKILLS,
    LAYERS,
    RAW_JOBS,
    SKILL_KEY,
    STAGED_JOBS,
    STAGING,
    Table,
    conform_to_schema,
)
from postings_mart.settings import Settings
from postings_mart.sources.inputs import Inputs
from postings_mart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The expressions for the member, jobs and share columns of each default report.
_SUMMARY_COLUMNS = {
    "skill_counts": ("skill", "jobs", "job_share"),
    "category_coverage": ("category", "jobs", "coverage"),
    "salary_band_distribution": ("band_label", "postings", "posting_share"),
    "employer_market": ("string(employer_id)", "jobs", "market_share"),
    "location_market": ("place", "jobs", "flexible_share"),
}


def _read_staging(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(STAGING.name).select(*STAGING.columns)


def _with_staged_columns(jobs: DataFrame, warehouse: Warehouse, how: str) -> DataFrame:
    return with_skill_row_count(
        jobs.join(_read_staging(warehouse), list(JOB_KEY), how), warehouse
    )


def daily_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Run the daily ingest and return the staging table with each job's skill row count."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, *LAYERS)
    daily.daily_ingest(warehouse, inputs, settings)
    return with_skill_row_count(_read_staging(warehouse), warehouse)


def two_day_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Run two consecutive daily ingests and return the staging table after each.

    Yesterday's ingest loads the fetch runs started before it; today's loads the rest.
    """
    inputs = Inputs(spark, data_dir)
    yesterday = settings.now - timedelta(days=1)
    root = create_scratch_warehouse(inputs, *LAYERS).root

    def run_day(day_no: int, **overrides) -> DataFrame:
        warehouse = Warehouse(spark, root)
        daily.daily_ingest(warehouse, inputs, replace(settings, **overrides))
        return with_skill_row_count(_read_staging(warehouse), warehouse).select(
            F.lit(day_no).alias("day_no"), "*"
        )

    return run_day(1, now=yesterday, runs_before=yesterday).union(
        run_day(2, runs_from=yesterday)
    )


def changed_only_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Ingest only new and changed postings, and return each job's status, landing row and staged row."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, *LAYERS)
    _, statuses = daily.ingest_changes(warehouse, inputs, settings)
    landed = warehouse.read(RAW_JOBS.name).join(statuses, list(JOB_KEY), "left")
    jobs = landed.selectExpr(
        *JOB_KEY, "status", "content_hash", "ingested_at AS landed_at"
    )
    return _with_staged_columns(jobs, warehouse, "full").fillna("not_loaded", "status")


def profile_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FIXED_SETTINGS,
    profile: str = "engineering",
) -> DataFrame:
    """Run the daily ingest with a stored rule profile and return staging with each job's skills.

    Returns an empty DataFrame if the profile does not exist.
    """
    inputs = Inputs(spark, data_dir)
    try:
        settings = rules.apply_profile(settings, inputs, profile)
    except rules.UnknownProfile as error:
        log.warning("%s, so nothing is loaded", error)
        return conform_to_schema(
            spark.range(0), STAGING.columns | {"skills": "array<string>"}
        )
    warehouse = create_scratch_warehouse(inputs, *LAYERS)
    daily.daily_ingest(warehouse, inputs, settings)
    skills = (
        skills_by_job(warehouse)
        .groupBy(*JOB_KEY)
        .agg(F.sort_array(F.collect_set("skill")).alias("skills"))
    )
    jobs_with_skills = _read_staging(warehouse).join(
        hashed(skills), list(JOB_KEY), "left"
    )
    return jobs_with_skills.selectExpr(
        *STAGING.columns, "coalesce(skills, array()) AS skills"
    )


def warehouse_reports(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Run the daily ingest, publish the default market reports and return each row's member, job count and share."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, *LAYERS)
    daily.daily_ingest(warehouse, inputs, settings)
    reports.publish_reports(warehouse, settings, list(_SUMMARY_COLUMNS))
    summaries = (
        warehouse.read(name).selectExpr(f"'{name}'", *columns)
        for name, columns in _SUMMARY_COLUMNS.items()
    )
    return reduce(DataFrame.union, summaries).toDF("report", "member", "jobs", "share")


def description_repair(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Repair truncated descriptions from job details and return each landed job's outcome, landing row and staged row."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, *LAYERS)
    _, outcomes = repairs.repair_descriptions(warehouse, inputs, settings)
    landed = with_description(warehouse.read(RAW_JOBS.name)).join(
        outcomes, list(JOB_KEY), "left"
    )
    jobs = landed.fillna("not_needed", "outcome").selectExpr(
        *JOB_KEY,
        "outcome",
        "job_description AS landed_description",
        "content_hash",
        "ingested_at AS landed_at",
    )
    return _with_staged_columns(jobs, warehouse, "left")


def skill_level_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Backfill skill levels from the current descriptions and return the skill table with the action for each row."""
    inputs = Inputs(spark, data_dir)
    result = repairs.backfill_skill_levels(
        create_scratch_warehouse(inputs, RAW_JOBS, JOB_SKILLS), inputs, settings
    )
    return result.rows.select(
        JOB_SKILLS.row_id,
        *SKILL_KEY,
        "category",
        "extracted_at",
        *repairs.LEVELS,
        ACTION,
    )


def excluded_jobs_purge(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Purge jobs excluded by the blocklist or title rules.

    Returns each stored job's verdict with its retained and deleted row counts.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, *LAYERS)
    _, verdicts = maintenance.purge_excluded(
        warehouse, inputs.read(BLOCKED_JOBS), settings
    )
    total_rows_expr = " + ".join(table.name for table in LAYERS)
    before_purge = verdicts.selectExpr(
        *JOB_KEY, "verdict", f"{total_rows_expr} AS former_rows"
    )
    return (
        before_purge.join(
            maintenance.rows_per_job(warehouse, settings), list(JOB_KEY), "left"
        )
        .fillna(0)
        .selectExpr(
            *JOB_KEY,
            "verdict",
            "raw_jobs AS landing_rows",
            "staged_jobs AS staged_rows",
            "job_skills AS skill_rows",
            f"former_rows - ({total_rows_expr}) AS removed_rows",
        )
    )


def landing_load(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Load the search pages and return the landing table with the upsert action for each row."""
    inputs = Inputs(spark, data_dir)
    result = landing.load_landing(
        create_scratch_warehouse(inputs, RAW_JOBS), inputs, settings
    )
    return with_description(result.rows).select(
        *JOB_KEY,
        *HEADER_FIELDS,
        *DATE_COLUMNS,
        "job_description",
        "content_hash",
        "ingested_at",
        ACTION,
    )


def ingest_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Backfill an empty warehouse for half the date range, resume for the full range and return the landing table."""
    inputs = Inputs(spark, data_dir)
    run_date = utc_date("started_at")
    start, end = (
        bound or settings.today
        for bound in inputs.read(FETCH_RUNS)
        .select(F.min(run_date), F.max(run_date))
        .first()
    )
    midpoint = start + (end - start) // 2
    root = create_scratch_warehouse(inputs).root
    for cutoff in (midpoint, end):
        warehouse = Warehouse(spark, root)
        backfill.backfill(
            warehouse,
            inputs,
            settings,
            start,
            cutoff,
            days_per_step=(midpoint - start).days + 1,
        )
    landed = with_description(warehouse.read(RAW_JOBS.name))
    jobs = landed.select(
        *JOB_KEY, "title", "expires_at", "job_description", "ingested_at"
    )
    return backfill.runs_per_job(warehouse).join(jobs, list(JOB_KEY))


def posting_changes(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Classify each job as new, changed, unchanged or not fetched by comparing its content hash with landing."""
    inputs = Inputs(spark, data_dir)
    return landing.list_changes(
        create_scratch_warehouse(inputs, RAW_JOBS), inputs, settings
    )


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions of each job retained in landing, with their validity periods."""
    return version_history(Inputs(spark, data_dir).read(RAW_JOBS))


def landing_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each landed posting's numeric and boolean fields, listing invalid fields instead of failing the run."""
    inputs = Inputs(spark, data_dir)
    return staging.validate_landed_values(
        create_scratch_warehouse(inputs), inputs.read_spread(RAW_JOBS)
    )


def staging_rebuild(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Rebuild the flat job table from landed JSON and return it with all text-derived features."""
    inputs = Inputs(spark, data_dir)
    return staging.rebuild_staging(
        create_scratch_warehouse(inputs, RAW_JOBS), inputs, settings
    ).rows.select(*STAGED_COLUMNS)


def staging_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Upsert landing into staging without deleting expired jobs, and return the staging table."""
    inputs = Inputs(spark, data_dir)
    with create_scratch_warehouse(inputs, RAW_JOBS, STAGED_JOBS).commit() as commit:
        result = staging.upsert_jobs(
            commit, inputs, replace(settings, sweep_expired=False)
        )
    return result.rows.select(*STAGED_JOBS.columns, ACTION)


def job_skills_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Upsert the skills extracted from landed postings and return the skill table."""
    inputs = Inputs(spark, data_dir)
    with create_scratch_warehouse(inputs, RAW_JOBS, JOB_SKILLS).commit() as commit:
        result = staging.upsert_skills(commit, inputs, settings)
    return result.rows.select(
        *SKILL_KEY, "category", "matched_pattern", "extracted_at", ACTION
    )


def restage_with_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Return the jobs, role categories and skills that each rule profile would stage."""
    inputs = Inputs(spark, data_dir)
    return staging.restage_with_profiles(
        create_scratch_warehouse(inputs, RAW_JOBS), inputs, settings
    ).rows


def expired_cleanup(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Delete expired jobs from staging and return the remaining rows with the deleted row count."""
    warehouse = create_scratch_warehouse(Inputs(spark, data_dir), STAGED_JOBS)
    deleted_count = (
        F.lit(maintenance.delete_expired(warehouse, settings))
        .cast("bigint")
        .alias("deleted_rows")
    )
    return warehouse.read(STAGED_JOBS.name).select(
        "staging_id", *JOB_KEY, "job_title", "expires_at", deleted_count
    )


def duplicate_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate landing, staging and skills, and return the retained row and removed row count for each key."""
    results = maintenance.remove_duplicates(
        create_scratch_warehouse(Inputs(spark, data_dir), *LAYERS)
    )

    def select_retained_rows(table: Table) -> DataFrame:
        skill_expr = "skill" if "skill" in table.key else "string(NULL) AS skill"
        columns = (
            f"'{table.name}' AS table_name",
            f"{table.row_id} AS kept_id",
            *JOB_KEY,
            skill_expr,
            "removed_rows",
        )
        return results[table.name].rows.selectExpr(*columns)

    return reduce(DataFrame.union, map(select_retained_rows, LAYERS))
