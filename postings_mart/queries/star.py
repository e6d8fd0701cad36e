"""Queries for the dimension and fact tables of the star schema."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postings_mart.functions import measures
from postings_mart.operators import dimensions, facts
from postings_mart.plans import star_schema
from postings_mart.queries.context import (
    EARLIER_TIMESTAMP,
    FIXED_SETTINGS,
    create_scratch_warehouse,
)
from postings_mart.schemas import JOB_SKILLS, RAW_JOBS, STAGED_JOBS
from postings_mart.settings import Settings
from postings_mart.sources.inputs import Inputs
from postings_mart.sources.scratch import materialize


def _skill_keys(skills: DataFrame) -> DataFrame:
    return dimensions.assign_surrogate_key(
        dimensions.skill_members(skills).keys["skill_key"].members_in(skills),
        "skill_key",
    )


def star_schema_build(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Build all 17 tables and return one row per table with its row count and unmatched fact row count."""
    warehouse = create_scratch_warehouse(
        Inputs(spark, data_dir), STAGED_JOBS, JOB_SKILLS
    )
    return star_schema.build_star_schema(warehouse, warehouse, settings)


def fact_jobs(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Write and return the job fact table: every staged row with nine dimension keys and all measures."""
    inputs = Inputs(spark, data_dir)
    jobs = inputs.read(STAGED_JOBS)
    key_tables = dimensions.build_key_tables(
        dimensions.job_members(jobs, settings.default_source)
    )
    with create_scratch_warehouse(inputs).commit() as commit:
        return commit.replace(
            "fact_jobs", facts.fact_jobs(jobs, key_tables, settings)
        ).rows


def fact_job_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the job-skill fact table, with skill, importance and proficiency keys."""
    inputs = Inputs(spark, data_dir)
    skills = inputs.read(JOB_SKILLS)
    key_tables = dimensions.build_key_tables(dimensions.skill_members(skills))
    with create_scratch_warehouse(inputs).commit() as commit:
        return commit.replace(
            "fact_job_skill", facts.fact_job_skill(skills, key_tables)
        ).rows


def bridge_job_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between staged job IDs and skill keys."""
    inputs = Inputs(spark, data_dir)
    skills = inputs.read(JOB_SKILLS)
    return facts.bridge_job_skill(
        skills, inputs.read(STAGED_JOBS), materialize(_skill_keys(skills))
    )


def fact_salary_audit(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Build the salary audit fact table for active postings, with original and annualized amounts."""
    return star_schema.refresh_salary_audit(
        create_scratch_warehouse(Inputs(spark, data_dir), RAW_JOBS), settings
    ).rows


def job_measures(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Compute age, expiry, demand and salary measures for each staged row."""
    columns = measures.job_measures(settings.today)
    return (
        Inputs(spark, data_dir)
        .read(STAGED_JOBS)
        .withColumns(columns)
        .select("staging_id", *columns)
    )


def dim_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the employer dimension from distinct ID and name pairs, with sequential surrogate keys."""
    return dimensions.assign_surrogate_key(
        dimensions.employers(Inputs(spark, data_dir).read(STAGED_JOBS)), "employer_key"
    )


def dim_employer_extend(
    spark: SparkSession, data_dir: str, published_at: datetime = EARLIER_TIMESTAMP
) -> DataFrame:
    """Build the employer dimension as of `published_at`, then add new employers while preserving existing keys."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs)
    jobs = inputs.read(STAGED_JOBS)
    star_schema.extend_employers(
        warehouse, jobs.filter(F.col("ingested_at") < published_at)
    )
    return star_schema.extend_employers(warehouse, jobs).rows


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension: one row per location and work mode, with a hashed ID and surrogate key."""
    jobs = Inputs(spark, data_dir).read(STAGED_JOBS)
    return dimensions.dim_location(
        jobs,
        materialize(
            dimensions.assign_surrogate_key(dimensions.locations(jobs), "location_key")
        ),
    )


def dim_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contract dimension: one row per contract type and working pattern."""
    return dimensions.assign_surrogate_key(
        dimensions.contracts(Inputs(spark, data_dir).read(STAGED_JOBS)), "contract_key"
    )


def dim_salaryband(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the salary band dimension from the GBP 10,000 bands present in the data, capped at the top band."""
    bands = dimensions.salary_bands(Inputs(spark, data_dir).read(STAGED_JOBS))
    return dimensions.dim_salaryband(
        dimensions.assign_surrogate_key(bands, "salaryband_key")
    )


def dim_labels(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Return the members of the source, seniority, pay period, importance and proficiency dimensions."""
    inputs = Inputs(spark, data_dir)
    job_members = dimensions.job_members(
        inputs.read(STAGED_JOBS), settings.default_source
    )
    return dimensions.label_dimensions(
        job_members, dimensions.skill_members(inputs.read(JOB_SKILLS))
    )


def dim_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the skill dimension, with a surrogate key and hashed ID per skill."""
    return dimensions.dim_skill(_skill_keys(Inputs(spark, data_dir).read(JOB_SKILLS)))


def dim_jobtype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the job type dimension from titles, with a posting count per type."""
    return dimensions.assign_surrogate_key(
        dimensions.job_types(Inputs(spark, data_dir).read(STAGED_JOBS)), "jobtype_key"
    )


def dim_job_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the job text dimension with the title and description of each staged row."""
    return dimensions.dim_job_text(Inputs(spark, data_dir).read(STAGED_JOBS))
