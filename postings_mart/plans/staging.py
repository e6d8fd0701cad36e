"""Transform the landing table into the flat job table and the skill table."""

import logging
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postings_mart.functions.dates import is_expired
from postings_mart.operators.features import (
    LANDING_TIMESTAMP_COLUMNS,
    TEXT_FIELDS,
    TYPED_FIELDS,
    latest_eligible_postings,
    eligible_postings,
    has_text,
    staging_rows,
    with_typed_fields,
)
from postings_mart.operators.json_fields import FIELDS, with_fields
from postings_mart.operators.profiles import restage
from postings_mart.operators.skills import job_skill_rows
from postings_mart.plans.landing import UNSTAGED_SINCE
from postings_mart.plans.publishing import record_max_id, upsert_table
from postings_mart.plans.rules import load_skill_dictionary
from postings_mart.schemas import (
    JOB_KEY,
    JOB_SKILLS,
    LANDING,
    POSTCODE_AREAS,
    RULE_PROFILES,
    SKILL_ALIASES,
    SKILL_TERMS,
    STAGING,
)
from postings_mart.session import run_concurrently
from postings_mart.settings import Settings
from postings_mart.sources.inputs import Inputs
from postings_mart.sources.scratch import materialize, releases_scratch
from postings_mart.sources.warehouse import Commit, Snapshot, Warehouse, WriteResult

log = logging.getLogger(__name__)

UNREADABLE_VALUES = "unreadable_values"
TYPED_VALUES = "typed_values"
QUARANTINED_POSTINGS = "quarantined_postings"
PROFILE_JOBS = "profile_jobs"


def prepare_for_staging(landing: DataFrame, settings: Settings) -> DataFrame:
    """Parse the eligible landing rows and select the columns the staging transform needs."""
    return eligible_postings(landing, settings.titles).select(
        *JOB_KEY, LANDING.row_id, *LANDING_TIMESTAMP_COLUMNS, FIELDS
    )


def _landed_postings(snapshot: Snapshot, settings: Settings) -> DataFrame:
    landing = snapshot.read(LANDING.name)
    if snapshot.is_keyed(LANDING.name):
        return prepare_for_staging(landing, settings)
    return latest_eligible_postings(landing, settings.titles)


@releases_scratch
def rebuild_staging(
    warehouse: Warehouse, inputs: Inputs, settings: Settings
) -> WriteResult:
    """Fully refresh staging from landing, reusing landing row ids and dropping jobs with no eligible landing row.

    The `dropped` metric counts those jobs. To apply new rules while preserving existing jobs and ids, use `stage`.
    Unparseable values do not fail the run: they are staged as null and recorded in a separate table.
    """
    rows = staging_rows(
        _landed_postings(warehouse, settings), inputs.read(POSTCODE_AREAS), settings
    )
    with warehouse.commit() as commit:
        commit.ensure(STAGING)
        previous_job_keys = commit.read(STAGING.name).select(*JOB_KEY).distinct()
        staged = commit.replace(
            STAGING.name,
            rows.withColumnRenamed(LANDING.row_id, STAGING.row_id).select(
                *STAGING.columns, "bad_fields"
            ),
            key=JOB_KEY,
            audit=["bad_fields"],
            figures={"last_id": F.max(STAGING.row_id)},
        )
        record_max_id(commit, STAGING, staged.figures["last_id"])
        invalid_rows = staged.rows.filter("size(bad_fields) > 0").select(
            *JOB_KEY, "bad_fields"
        )
        parse_errors = commit.replace(UNREADABLE_VALUES, invalid_rows)
        dropped_count = previous_job_keys.join(
            staged.rows, list(JOB_KEY), "left_anti"
        ).count()
    log.info("staged %d jobs", staged.count)
    if dropped_count:
        log.warning(
            "the rebuild dropped %d staged jobs that have no eligible landing row",
            dropped_count,
        )
    if parse_errors.count:
        log.warning(
            "%d staged jobs have unreadable values; see the table %s",
            parse_errors.count,
            UNREADABLE_VALUES,
        )
    return replace(
        staged,
        figures={
            "staged": staged.count,
            "dropped": dropped_count,
            "unreadable": parse_errors.count,
        },
    )


def merge_jobs(
    commit: Commit,
    postings: DataFrame,
    inputs: Inputs,
    settings: Settings,
    *,
    rewrite: bool,
    sweep_later: bool = False,
) -> WriteResult:
    """Transform eligible postings and upsert them into staging.

    If `settings.sweep_expired` is set, expired jobs are deleted in the same write. They make up most of a long
    history, so their text fields are neither searched nor shuffled. With `sweep_later` they are retained with
    only their ids and timestamps, for a later merge in the same commit to update or delete.
    """
    expired = None
    if settings.sweep_expired:
        expired = is_expired(F.col("expires_at"), settings.now)
        postings = postings.withColumn(FIELDS, F.when(~expired, F.col(FIELDS)))
    rows = staging_rows(postings, inputs.read(POSTCODE_AREAS), settings)
    metrics = {"unreadable": F.count_if(F.size("bad_fields") > 0)}
    delete_condition = None if sweep_later else expired
    return upsert_table(
        commit,
        STAGING,
        rows,
        keep=["ingested_at"],
        delete_where=delete_condition,
        rewrite=rewrite,
        figures=metrics,
    )


def merge_skills(
    commit: Commit,
    postings: DataFrame,
    inputs: Inputs,
    settings: Settings,
    *,
    rewrite: bool,
) -> WriteResult:
    """Upsert the skills of eligible postings. Existing rows keep their levels and are never deleted."""
    rows = job_skill_rows(
        postings, load_skill_dictionary(inputs, settings), settings.now
    )
    return upsert_table(
        commit,
        JOB_SKILLS,
        rows,
        keep=["importance_level", "proficiency_level"],
        rewrite=rewrite,
    )


def upsert_jobs(commit: Commit, inputs: Inputs, settings: Settings) -> WriteResult:
    """Upsert landed postings into the staging table only. Existing rows keep their id and first ingestion time."""
    return merge_jobs(
        commit, _landed_postings(commit, settings), inputs, settings, rewrite=True
    )


def upsert_skills(commit: Commit, inputs: Inputs, settings: Settings) -> WriteResult:
    """Extract skills from landed postings and upsert them into the skill table only."""
    return merge_skills(
        commit, _landed_postings(commit, settings), inputs, settings, rewrite=True
    )


def stage_postings(
    commit: Commit,
    postings: DataFrame,
    inputs: Inputs,
    settings: Settings,
    *,
    rewrite: bool = False,
    sweep_later: bool = False,
) -> dict[str, int]:
    """Merge postings into the staging and skill tables, parsing each once, and return the row counts.

    Expects one posting per job, in the format returned by `prepare_for_staging`.
    """
    parsed = materialize(postings)
    writes = {
        "jobs": partial(
            merge_jobs,
            commit,
            parsed,
            inputs,
            settings,
            rewrite=rewrite,
            sweep_later=sweep_later,
        ),
        "skills": partial(
            merge_skills, commit, parsed, inputs, settings, rewrite=rewrite
        ),
    }
    results = run_concurrently(commit.spark, writes)
    job_metrics = results["jobs"].figures
    skill_metrics = results["skills"].figures
    return {
        "staged": job_metrics["inserted"] + job_metrics["updated"],
        "unreadable": job_metrics["unreadable"],
        "expired": job_metrics["deleted"],
        "skill_matches": skill_metrics["inserted"] + skill_metrics["updated"],
    }


def stage_landing(
    commit: Commit, inputs: Inputs, settings: Settings, *, sweep_later: bool = False
) -> dict[str, int]:
    """Run the `stage` step within an existing commit."""
    postings = _landed_postings(commit, settings)
    restage_all = settings.restage_all or UNSTAGED_SINCE not in commit.marks
    if not restage_all:
        watermark = commit.marks[UNSTAGED_SINCE]
        is_pending = (
            F.lit(False)
            if watermark is None
            else F.col("ingested_at") >= datetime.fromtimestamp(watermark, UTC)
        )
        postings = postings.filter(is_pending)
    counts = stage_postings(
        commit, postings, inputs, settings, rewrite=restage_all, sweep_later=sweep_later
    )
    commit.marks[UNSTAGED_SINCE] = None
    return counts


@releases_scratch
def stage(warehouse: Warehouse, inputs: Inputs, settings: Settings) -> dict[str, int]:
    """Atomically update the staging and skill tables from landing.

    All of landing is reprocessed, so rule changes apply to existing rows. With `restage_all` disabled, only rows
    landed since the last staging run are processed, so the cost is that of one load rather than the full history.
    """
    with warehouse.commit() as commit:
        return stage_landing(commit, inputs, settings)


def append_staged_rows(warehouse: Warehouse, rows: DataFrame) -> WriteResult:
    """Append rows to staging unchanged. Columns missing from an older table schema are first added as nulls."""
    with warehouse.commit() as commit:
        commit.ensure(STAGING)
        result = commit.append(STAGING.name, rows)
        record_max_id(
            commit,
            STAGING,
            commit.read(STAGING.name).select(F.max(STAGING.row_id)).first()[0],
        )
    return result


def validate_landed_values(warehouse: Warehouse, landing: DataFrame) -> DataFrame:
    """Cast the numeric and boolean fields of landed postings, and quarantine invalid rows with their raw JSON."""
    typed = with_typed_fields(
        with_fields(landing, "raw_json", *TEXT_FIELDS, *TYPED_FIELDS)
    )
    output_columns = [
        "row_id",
        *(column for column, _ in TYPED_FIELDS.values()),
        "bad_fields",
    ]
    quarantine_json = F.when(has_text() & (F.size("bad_fields") > 0), F.col("raw_json"))
    with warehouse.commit() as commit:
        validated = commit.replace(
            TYPED_VALUES,
            typed.select(
                *output_columns,
                has_text().alias("has_text"),
                quarantine_json.alias("raw_json"),
            ),
            audit=["raw_json"],
            figures={"without_text": F.count_if(~F.col("has_text"))},
        )
        invalid_rows = validated.rows.dropna(subset="raw_json").select(
            "row_id", "bad_fields", "raw_json"
        )
        quarantined = commit.replace(QUARANTINED_POSTINGS, invalid_rows)
    log.info(
        "%d rows lack a title or description; %d have bad values",
        validated.figures["without_text"],
        quarantined.count,
    )
    return validated.rows.filter("has_text").select(*output_columns)


@releases_scratch
def restage_with_profiles(
    warehouse: Warehouse, inputs: Inputs, settings: Settings
) -> WriteResult:
    """Transform landing with each rule profile and write the results to a table partitioned by profile."""
    rule_tables = (
        inputs.read(table) for table in (RULE_PROFILES, SKILL_TERMS, SKILL_ALIASES)
    )
    restaged = restage(warehouse.read(LANDING.name), *rule_tables, settings)
    with warehouse.commit() as commit:
        return commit.replace(PROFILE_JOBS, restaged, partition_by="profile_name")
