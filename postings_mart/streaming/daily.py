"""A single streaming job that loads search pages into the landing, staging and skill tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postings_mart.operators.admission import (
    TitleTest,
    filter_by_posting_keys,
    parse_and_screen_pages,
)
from postings_mart.operators.features import eligible_postings
from postings_mart.operators.lookup import hashed, prefilter_by_keys
from postings_mart.plans.landing import (
    UNSTAGED_SINCE,
    land,
    landing_updates,
    quarantine_writes,
)
from postings_mart.plans.maintenance import delete_expired
from postings_mart.plans.publishing import read_deduplicated
from postings_mart.plans.staging import merge_jobs, merge_skills, stage, stage_landing
from postings_mart.plans.title_model import title_test
from postings_mart.schemas import (
    BLOCKED_JOBS,
    FETCH_ORDER,
    JOB_DETAILS,
    JOB_KEY,
    JOB_SKILLS,
    LANDING,
    STAGING,
    Table,
    conform_to_schema,
)
from postings_mart.session import run_concurrently
from postings_mart.settings import Settings
from postings_mart.sources.inputs import Inputs
from postings_mart.sources.scratch import materialize
from postings_mart.sources.warehouse import Commit, Snapshot, Warehouse
from postings_mart.streaming.runner import update_tables

_FETCH_ORDER_TYPE = "struct<fetched_at:timestamp,page_id:bigint,pos:int>"

# Tracks the last fetch written to landing and to staging for each streamed job. They differ when the latest posting
# is ineligible for staging. Rows are retained after an expired job is deleted, so an older page cannot reinsert it.
STREAMED_FETCHES = Table(
    "streamed_fetches",
    {
        "source_name": "string",
        "job_id": "string",
        "landed": _FETCH_ORDER_TYPE,
        "staged": _FETCH_ORDER_TYPE,
    },
)


def _fetch_order_struct() -> Column:
    return F.struct(*FETCH_ORDER)


def _get_fetch_progress(
    commit: Commit, versions: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return each job's latest fetches in the batch, along with its previously `landed` and `staged` fetches."""
    join_keys = list(JOB_KEY)
    latest = versions.groupBy(*join_keys).agg(
        F.max(_fetch_order_struct()).alias("latest")
    )
    latest_eligible = postings.groupBy(*join_keys).agg(
        F.max(_fetch_order_struct()).alias("latest_eligible")
    )
    landing = read_deduplicated(commit, LANDING, *FETCH_ORDER).select(
        *join_keys, _fetch_order_struct().alias("stored")
    )
    progress = (
        latest.join(hashed(latest_eligible), join_keys, "left")
        .join(
            hashed(prefilter_by_keys(landing, versions, join_keys)), join_keys, "left"
        )
        .join(
            hashed(
                prefilter_by_keys(
                    commit.read(STREAMED_FETCHES.name), versions, join_keys
                )
            ),
            join_keys,
            "left",
        )
    )
    # Landing rows written by another job have already been staged, so only a newer posting may replace them.
    return progress.withColumns(
        {
            "landed": F.col("stored"),
            "staged": F.expr("IF(landed <=> stored, staged, stored)"),
        }
    )


def ingest_batch(
    inputs: Inputs,
    settings: Settings,
    title_filter: TitleTest,
    commit: Commit,
    pages: DataFrame,
) -> None:
    """Upsert each job's latest posting into landing and staging if it is newer, and merge skills from all versions."""
    screened = parse_and_screen_pages(
        pages, None, inputs.read(BLOCKED_JOBS), settings, title_filter
    )
    details = prefilter_by_keys(inputs.read(JOB_DETAILS), screened.admitted, JOB_KEY)
    versions = materialize(
        landing_updates(screened.every_admitted(), details, settings, one_per_job=False)
    )
    postings = materialize(
        eligible_postings(
            conform_to_schema(versions, LANDING.columns), settings.titles
        ).drop("raw_json")
    )
    progress = materialize(_get_fetch_progress(commit, versions, postings))

    def filter_newer(df: DataFrame, fetch_col: str, stored_col: str) -> DataFrame:
        newer_keys = progress.filter(
            f"{stored_col} IS NULL OR {fetch_col} > {stored_col}"
        ).select(f"{fetch_col}.*")
        return filter_by_posting_keys(df, newer_keys)

    fetches = progress.selectExpr(
        *JOB_KEY,
        "greatest(landed, latest) AS landed",
        "greatest(staged, latest_eligible) AS staged",
    )
    to_stage = filter_newer(postings, "latest_eligible", "staged")
    writes = {
        "landing": partial(
            land, commit, filter_newer(versions, "latest", "landed"), staged_too=True
        ),
        "jobs": partial(merge_jobs, commit, to_stage, inputs, settings, rewrite=False),
        "skills": partial(
            merge_skills, commit, postings, inputs, settings, rewrite=False
        ),
        "fetches": partial(commit.merge, STREAMED_FETCHES.name, fetches, JOB_KEY),
    }
    run_concurrently(commit.spark, writes | quarantine_writes(commit, screened))


def _has_unstaged(snapshot: Snapshot) -> bool:
    return snapshot.marks.get(UNSTAGED_SINCE, 0) is not None


def ingest_stream(
    warehouse: Warehouse, pages: DataFrame, inputs: Inputs, settings: Settings
) -> None:
    """Load new page files into landing, staging and skills and delete expired jobs, with one commit per batch.

    Landing rows left unstaged by other jobs are staged first, in the first batch's commit. That batch refreshes or
    deletes the expired ones, so only their skills are extracted. An updated posting is staged under its job's
    existing id, and a late-arriving older page contributes only its skills.
    """
    if LANDING.name not in warehouse:
        with warehouse.commit() as commit:
            commit.marks[UNSTAGED_SINCE] = None
    incremental_settings = replace(settings, restage_all=False)
    title_filter = title_test(warehouse, inputs, settings)

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        if _has_unstaged(commit):
            stage_landing(commit, inputs, incremental_settings, sweep_later=True)
        ingest_batch(inputs, settings, title_filter, commit, batch)

    update_tables(
        warehouse,
        [STREAMED_FETCHES, LANDING, STAGING, JOB_SKILLS],
        pages,
        process_batch,
    )
    if _has_unstaged(warehouse):
        stage(warehouse, inputs, incremental_settings)
    delete_expired(warehouse, settings)
