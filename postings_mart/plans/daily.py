"""Scheduled ingestion from landed search pages into the staging and skill tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postings_mart.functions.basics import first_matching_label
from postings_mart.plans.landing import (
    land,
    landing_counts,
    landing_updates,
    load_intake,
    load_landing,
    set_aside,
)
from postings_mart.plans.monitoring import write_quality_reports
from postings_mart.plans.publishing import read_deduplicated
from postings_mart.plans.staging import stage, stage_postings, prepare_for_staging
from postings_mart.schemas import (
    FETCH_RUNS,
    JOB_DETAILS,
    JOB_KEY,
    LANDING,
    SEARCH_PAGES,
    Table,
    conform_to_schema,
    ddl,
)
from postings_mart.session import run_concurrently
from postings_mart.settings import Settings
from postings_mart.sources.inputs import Inputs, create_local_dataframe
from postings_mart.sources.scratch import (
    materialize,
    releases_scratch,
    materialize_and_clean_up,
    get_scratch_root,
)
from postings_mart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_LOG = "ingest_log"
STATUSES = ("new", "changed", "unchanged")


def ingest_changes(
    warehouse: Warehouse, inputs: Inputs, settings: Settings
) -> tuple[dict[str, int], DataFrame]:
    """Incrementally land and stage new and changed postings, detected by content hash.

    All three tables are updated in one commit. If landing were committed first, a restart would treat the changed
    postings as unchanged and never stage them. Returns the counts and the `status` of each loaded job.
    """
    counts = dict.fromkeys(STATUSES, 0)

    def ingest() -> DataFrame:
        intake = load_intake(warehouse, inputs, settings)
        incoming = landing_updates(
            intake.latest_admitted(), inputs.read(JOB_DETAILS), settings
        )
        with warehouse.commit() as commit:
            commit.ensure(LANDING)
            stored_hashes = read_deduplicated(
                commit, LANDING, "content_hash"
            ).selectExpr(*JOB_KEY, "content_hash AS stored_hash")
            conditions = {
                "new": F.isnull("stored_hash"),
                "unchanged": F.col("stored_hash") == F.col("content_hash"),
            }
            status = first_matching_label(conditions, "changed").alias("status")
            with_status = materialize(
                incoming.join(stored_hashes, list(JOB_KEY), "left").select(
                    *incoming.columns, status
                )
            )
            changes = with_status.filter("status != 'unchanged'").drop("status")
            postings = prepare_for_staging(
                conform_to_schema(changes, LANDING.columns), settings
            )
            actions = {
                "statuses": lambda: dict(
                    with_status.groupBy("status").count().collect()
                ),
                "rejects": partial(set_aside, commit, intake),
                "landing": lambda: landing_counts(
                    land(commit, changes, staged_too=True)
                ),
                "staging": partial(stage_postings, commit, postings, inputs, settings),
            }
            for metrics in run_concurrently(warehouse.spark, actions).values():
                counts.update(metrics)
        return with_status.select(*JOB_KEY, "status")

    statuses = materialize_and_clean_up(warehouse.spark, ingest)
    return counts, statuses


@releases_scratch
def daily_ingest(
    warehouse: Warehouse, inputs: Inputs, settings: Settings
) -> dict[str, int]:
    """Load landing, restage it, drop expired jobs, write the reports, and return the run's counts.

    With `skip_unchanged`, only new and changed postings are landed and staged. Every step is atomic and
    idempotent, so a run that fails at any point can safely be retried.
    """
    inputs.require(FETCH_RUNS, SEARCH_PAGES)
    log.info(
        "ingest as of %s, with scratch space in %s",
        settings.now,
        get_scratch_root(warehouse.spark),
    )

    if settings.skip_unchanged:
        counts, _ = ingest_changes(warehouse, inputs, settings)
    else:
        counts = dict(load_landing(warehouse, inputs, settings).figures) | stage(
            warehouse, inputs, settings
        )
    if settings.monitor:
        write_quality_reports(warehouse)

    columns = {"ran_at": "timestamp"} | dict.fromkeys(counts, "bigint")
    log_entry = create_local_dataframe(
        warehouse.spark, [(settings.now.isoformat(), *counts.values())], ddl(columns)
    )
    with warehouse.commit() as commit:
        commit.ensure(Table(RUN_LOG, columns))
        commit.merge(RUN_LOG, log_entry, ["ran_at"])
    log.info("ingest finished: %s", counts)
    return counts
