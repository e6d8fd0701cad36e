"""Incrementally update the staging and skill tables from a stream of landing rows."""

from functools import partial

from pyspark.sql import DataFrame

from postings_mart.operators.dedup import latest_rows
from postings_mart.operators.lookup import prefilter_by_keys
from postings_mart.plans.staging import merge_jobs, merge_skills, prepare_for_staging
from postings_mart.schemas import JOB_KEY, JOB_SKILLS, LANDING, STAGING, Table
from postings_mart.session import run_concurrently
from postings_mart.settings import Settings
from postings_mart.sources.inputs import Inputs
from postings_mart.sources.scratch import materialize
from postings_mart.sources.warehouse import Commit, Warehouse
from postings_mart.streaming.runner import update_tables

# Tracks the landing row last staged for each job. Rows are retained after an expired job is deleted, so an older
# version cannot reinsert it.
STAGED_VERSIONS = Table(
    "staged_versions",
    {"source_name": "string", "job_id": "string", "staged_row_id": "bigint"},
)


def stage_batch(
    inputs: Inputs, settings: Settings, commit: Commit, postings: DataFrame
) -> None:
    """Stage each job's latest posting if it is newer, delete expired jobs, and merge skills from all postings."""
    postings = materialize(postings)
    join_keys = list(JOB_KEY)
    staged_versions = prefilter_by_keys(
        commit.read(STAGED_VERSIONS.name), postings, join_keys
    )
    latest = latest_rows(postings, LANDING).join(staged_versions, join_keys, "left")
    to_stage = latest.filter("staged_row_id IS NULL OR row_id > staged_row_id")
    new_versions = to_stage.selectExpr(*join_keys, "row_id AS staged_row_id")
    writes = {
        "jobs": partial(merge_jobs, commit, to_stage, inputs, settings, rewrite=False),
        "skills": partial(
            merge_skills, commit, postings, inputs, settings, rewrite=False
        ),
        "versions": partial(
            commit.merge, STAGED_VERSIONS.name, new_versions, join_keys
        ),
    }
    run_concurrently(commit.spark, writes)


def upsert_staging(
    warehouse: Warehouse, landing_stream: DataFrame, inputs: Inputs, settings: Settings
) -> None:
    """Upsert landing rows into staging, keeping each job's eligible row with the highest id regardless of arrival order."""
    postings = prepare_for_staging(landing_stream, settings)
    update_tables(
        warehouse,
        [STAGING, JOB_SKILLS, STAGED_VERSIONS],
        postings,
        partial(stage_batch, inputs, settings),
    )
