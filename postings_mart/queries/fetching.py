"""Queries on fetched search pages and the postings they contain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postings_mart.functions.descriptions import is_truncated, needs_detail
from postings_mart.functions.json_values import canonical_json, content_hash
from postings_mart.operators import admission, enrichment, landing, pages
from postings_mart.operators.json_fields import FIELDS
from postings_mart.plans.landing import quarantine_pages
from postings_mart.queries.context import FIXED_SETTINGS, create_scratch_warehouse
from postings_mart.schemas import (
    BLOCKED_JOBS,
    FETCH_RUNS,
    JOB_DETAILS,
    JOB_KEY,
    POSTING_KEY,
    SEARCH_PAGES,
)
from postings_mart.settings import Settings
from postings_mart.sources.inputs import Inputs
from postings_mart.sources.scratch import checkpointed, materialize, new_scratch_path


def _read_postings(
    spark: SparkSession, data_dir: str, settings: Settings, *fields: str
) -> DataFrame:
    return pages.fetched_postings(
        Inputs(spark, data_dir).read_spread(SEARCH_PAGES), settings.fields, *fields
    )


def _page_summaries(inputs: Inputs, settings: Settings) -> DataFrame:
    return checkpointed(
        pages.page_summaries(
            pages.parse_pages(inputs.read(SEARCH_PAGES), settings.fields)
        )
    )


def page_postings(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Read JSON page files, quarantine failed pages and return the postings from the valid ones.

    Pages stored as Parquet are first converted to JSON files, the format a fetcher writes.
    """
    inputs = json_inputs = Inputs(spark, data_dir)
    if inputs.format_of(SEARCH_PAGES) != "json":
        json_inputs = Inputs(spark, new_scratch_path(spark, "page-files"))
        json_inputs.write(SEARCH_PAGES, inputs.read_spread(SEARCH_PAGES), "json")
    postings, failed = pages.split_titles_and_failed_pages(
        json_inputs.read(SEARCH_PAGES), settings.fields
    )
    with create_scratch_warehouse(json_inputs).commit() as commit:
        quarantine_pages(commit, failed)
    return postings.select(
        *POSTING_KEY, "run_id", "page_no", *JOB_KEY, "job_title", "total_results"
    )


def failed_pages(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Return the fetched pages that are unusable, each with its failure reason."""
    parsed = pages.parse_pages(
        Inputs(spark, data_dir).read(SEARCH_PAGES), settings.fields
    )
    return pages.quarantined_pages(parsed).select(
        "page_id", "run_id", "page_no", "http_status", "fault"
    )


def missing_pages(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """List the expected pages missing from each run so they can be refetched."""
    inputs = Inputs(spark, data_dir)
    return pages.missing_pages(
        _page_summaries(inputs, settings), inputs.read(FETCH_RUNS)
    )


def page_window(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Return each run's in-range pages, based on its reported total, result limit and first empty page."""
    inputs = Inputs(spark, data_dir)
    return pages.page_window(_page_summaries(inputs, settings), inputs.read(FETCH_RUNS))


def lookback_postings(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Return the postings within the lookback window of the run that fetched them."""
    inputs = Inputs(spark, data_dir)
    return pages.within_lookback(
        inputs.read_spread(SEARCH_PAGES), inputs.read(FETCH_RUNS), settings.fields
    )


def posting_admission(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Label each posting with 'admitted' or the first filter that rejects it: title, expiry, blocklist or missing id."""
    postings = _read_postings(
        spark, data_dir, settings, settings.fields.expires, *admission.TITLE_FIELDS
    )
    screened = materialize(
        admission.screen_postings(postings, settings).select(
            *POSTING_KEY, *JOB_KEY, "verdict"
        )
    )
    classified = admission.apply_blocklist(
        screened, Inputs(spark, data_dir).read(BLOCKED_JOBS)
    )
    return classified.select(*POSTING_KEY, *JOB_KEY, "verdict")


def truncated_descriptions(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Flag whether each posting's description is truncated and whether it needs a detail lookup."""
    text = F.col("text")
    indicators = {
        "text_length": F.length(text),
        "is_truncated": is_truncated(text),
        "needs_detail": needs_detail(text),
    }
    postings = _read_postings(spark, data_dir, settings, "jobDescription").withColumn(
        "text", enrichment.posting_description()
    )
    return postings.withColumns(indicators).select(*POSTING_KEY, "job_id", *indicators)


def detail_enrichment(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Return each posting's terms and description, enriching truncated postings from the latest detail response."""
    postings = _read_postings(
        spark, data_dir, settings, "jobDescription", *enrichment.DETAIL_FIELDS.values()
    )
    merged_columns = enrichment.merged_fields()
    details = Inputs(spark, data_dir).read(JOB_DETAILS)
    enriched = enrichment.with_details(
        postings.select(*POSTING_KEY, *JOB_KEY, FIELDS), details
    )
    return enriched.withColumns(merged_columns).select(
        *POSTING_KEY, "job_id", "outcome", *merged_columns
    )


def run_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Count the postings remaining per run after each step from fetching to staging."""
    inputs = Inputs(spark, data_dir)
    runs = inputs.read(FETCH_RUNS)
    screened = admission.parse_and_screen_pages(
        inputs.read_spread(SEARCH_PAGES), runs, inputs.read(BLOCKED_JOBS), settings
    )
    return admission.run_funnel(screened, runs, inputs.read(JOB_DETAILS), settings)


def landing_rows(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Return the latest fetched posting per job as typed columns, unfiltered, with its occurrence count."""
    latest = landing.latest_postings(
        _read_postings(spark, data_dir, settings), occurrences=F.count("*")
    )
    typed = landing.with_header(latest, settings.fields)
    return typed.select(
        *JOB_KEY,
        *POSTING_KEY,
        *landing.HEADER_FIELDS,
        *landing.DATE_COLUMNS,
        "occurrences"
    )


def posting_dates(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Parse each posting's three dates from ISO or day-first format; unparseable dates become null."""
    typed = landing.with_header(
        _read_postings(spark, data_dir, settings), settings.fields
    )
    return typed.select(*POSTING_KEY, *landing.DATE_COLUMNS)


def posting_content_hash(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Compute the SHA-256 of each posting's canonical JSON, comparable with the hashes stored in landing."""
    digest = content_hash(canonical_json("posting")).alias("content_hash")
    return _read_postings(spark, data_dir, settings).select(*POSTING_KEY, digest)
