"""Queries that replay an input table through a streaming job and return the job's final table.

The input arrives in several out-of-order batches. The job is restarted for each batch and resumes from
its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from postings_mart.operators.landing import HEADER_FIELDS, with_description
from postings_mart.operators.lookup import hashed
from postings_mart.plans.publishing import read_deduplicated
from postings_mart.queries.context import (
    FIXED_SETTINGS,
    create_scratch_warehouse,
    with_skill_row_count,
)
from postings_mart.schemas import (
    JOB_DETAILS,
    JOB_KEY,
    JOB_SKILLS,
    LANDING,
    LAYERS,
    RAW_JOBS,
    SEARCH_PAGES,
    STAGING,
)
from postings_mart.settings import Settings
from postings_mart.sources.inputs import Inputs
from postings_mart.streaming import daily, pages, skill_demand, staging
from postings_mart.streaming.replay import replay


def stream_page_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Append each fetched posting exactly once as its page file arrives."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs)
    for page_stream in replay(inputs, SEARCH_PAGES):
        pages.ingest_pages(warehouse, page_stream, settings)
    return warehouse.read(pages.FETCHED_POSTINGS)


def stream_landing_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Upsert streamed pages into the landing table; `page_id` is null for rows the stream did not upsert."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, RAW_JOBS)
    for page_stream in replay(inputs, SEARCH_PAGES):
        pages.upsert_landing(warehouse, page_stream, inputs, settings)
    landed = with_description(read_deduplicated(warehouse, LANDING))
    return landed.select(
        *JOB_KEY,
        "page_id",
        *HEADER_FIELDS,
        "posted_at",
        "expires_at",
        "job_description",
    )


def stream_staging_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Upsert streamed landing rows into staging and return each job with its landing row ID and skill count."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs)
    for landing_stream in replay(inputs, RAW_JOBS):
        staging.upsert_staging(warehouse, landing_stream, inputs, settings)
    staged = warehouse.read(STAGING.name).join(
        warehouse.read(staging.STAGED_VERSIONS.name), list(JOB_KEY)
    )
    return with_skill_row_count(staged, warehouse).selectExpr(
        *JOB_KEY,
        "staged_row_id AS row_id",
        "job_title",
        "location_name",
        "salary_min",
        "salary_max",
        "salary_type",
        "work_location_type",
        "seniority_level",
        "job_role_category",
        "contract_type",
        "expires_at",
        "skill_rows",
    )


def stream_daily_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Ingest streamed pages into staging and return each job with its current version's page ID and skill count."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, *LAYERS)
    for page_stream in replay(inputs, SEARCH_PAGES):
        daily.ingest_stream(warehouse, page_stream, inputs, settings)
    fetches = hashed(warehouse.read(daily.STREAMED_FETCHES.name))
    staged = warehouse.read(STAGING.name).join(fetches, list(JOB_KEY), "left")
    return with_skill_row_count(
        staged.select(*STAGING.columns, "staged.page_id"), warehouse
    )


def stream_repeat_suppression(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Deduplicate streamed postings, keeping one row per posting version."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs)
    for page_stream in replay(inputs, SEARCH_PAGES):
        pages.deduplicate_posting_versions(warehouse, page_stream, settings)
    return warehouse.read(pages.POSTING_VERSIONS)


def stream_detail_enrichment(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Match truncated postings to detail responses fetched up to a day later, using a stream-stream join."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs)
    for page_stream, detail_stream in zip(
        replay(inputs, SEARCH_PAGES), replay(inputs, JOB_DETAILS)
    ):
        pages.match_details(warehouse, page_stream, detail_stream, settings)
    return warehouse.read(pages.DETAIL_MATCHES)


def stream_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count distinct jobs per skill and day as skill rows arrive."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs)
    for skill_stream in replay(inputs, JOB_SKILLS):
        skill_demand.count_skill_demand(warehouse, skill_stream)
    return warehouse.read(skill_demand.DAILY_SKILL_DEMAND)
