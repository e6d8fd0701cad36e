"""Backfill of historical fetch runs, each evaluated as of its own start time."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postings_mart.functions.dates import utc_date
from postings_mart.operators.admission import TitleTest, parse_and_screen_pages
from postings_mart.operators.lookup import lookup_join
from postings_mart.plans.landing import land, landing_updates, quarantine_writes
from postings_mart.plans.title_model import title_test
from postings_mart.schemas import (
    BLOCKED_JOBS,
    FETCH_ORDER,
    FETCH_RUNS,
    JOB_DETAILS,
    JOB_KEY,
    LANDING,
    SEARCH_PAGES,
    Table,
)
from postings_mart.session import run_concurrently
from postings_mart.settings import Settings
from postings_mart.sources.inputs import Inputs
from postings_mart.sources.scratch import releases_scratch
from postings_mart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_ORDER = ("started_at", "run_id")
FINISHED_RUNS = Table("finished_runs", {"run_id": "bigint", "started_at": "timestamp"})
RUN_LOADS = Table(
    "run_loads", FINISHED_RUNS.columns | {"source_name": "string", "job_id": "string"}
)


@releases_scratch
def _load_runs(
    warehouse: Warehouse,
    inputs: Inputs,
    settings: Settings,
    runs: DataFrame,
    pages: DataFrame,
    title_filter: TitleTest,
) -> int:
    """Load runs in one batch, keeping each job's posting from its latest run, as a sequential replay would."""
    run_start = F.col("started_at")
    run_pages = lookup_join(
        pages, runs.select(*RUN_ORDER), ["run_id"], spread_by=["page_id"], how="inner"
    )
    intake = parse_and_screen_pages(
        run_pages, runs, inputs.read(BLOCKED_JOBS), settings, title_filter, run_start
    )
    latest = intake.latest_admitted((*RUN_ORDER, *FETCH_ORDER))
    updates = landing_updates(
        latest, inputs.read(JOB_DETAILS), settings, loaded_at=run_start
    )
    with warehouse.commit() as commit:
        writes = {
            "landing": partial(
                land, commit, updates, newer_by=("ingested_at", "run_id")
            ),
            "loads": partial(
                commit.append,
                RUN_LOADS.name,
                intake.admitted.select(*RUN_LOADS.columns).distinct(),
            ),
            "runs": partial(
                commit.append, FINISHED_RUNS.name, runs.select(*FINISHED_RUNS.columns)
            ),
        }
        return run_concurrently(
            warehouse.spark, writes | quarantine_writes(commit, intake)
        )["runs"].count


def backfill(
    warehouse: Warehouse,
    inputs: Inputs,
    settings: Settings,
    first_day: date,
    last_day: date,
    days_per_step: int = 7,
) -> int:
    """Load the pending runs that started between `first_day` and `last_day` inclusive, and return their count.

    Expiry is evaluated as of each run's start time, and later runs overwrite earlier ones regardless of load
    order. Each step commits its rows atomically with its record of finished runs, so a restart never skips,
    reprocesses or double-counts a run.
    """
    if first_day > last_day or days_per_step < 1:
        raise ValueError(
            "a backfill needs first_day up to last_day, and at least one day per step"
        )
    with warehouse.commit() as commit:
        for table in (LANDING, FINISHED_RUNS, RUN_LOADS):
            commit.ensure(table)

    run_date = utc_date("started_at")
    pending_runs = (
        inputs.read(FETCH_RUNS)
        .filter(run_date.between(first_day, last_day))
        .join(warehouse.read(FINISHED_RUNS.name), "run_id", "left_anti")
        .withColumn(
            "step", F.floor(F.datediff(run_date, F.lit(first_day)) / days_per_step)
        )
    )
    title_filter = title_test(warehouse, inputs, settings)
    finished_count = 0
    for step, min_id, max_id in sorted(
        pending_runs.groupBy("step").agg(F.min("run_id"), F.max("run_id")).collect()
    ):
        pages = inputs.read_spread(SEARCH_PAGES).filter(
            F.col("run_id").between(min_id, max_id)
        )
        finished_count += _load_runs(
            warehouse,
            inputs,
            settings,
            pending_runs.filter(F.col("step") == step),
            pages,
            title_filter,
        )
        log.info("backfill: %d runs finished", finished_count)
    return finished_count


def runs_per_job(warehouse: Warehouse) -> DataFrame:
    """Return the first run, last run and number of runs that loaded each backfilled job."""
    return (
        warehouse.read(RUN_LOADS.name)
        .groupBy(*JOB_KEY)
        .agg(
            F.min_by("run_id", F.struct(*RUN_ORDER)).alias("first_run_id"),
            F.max_by("run_id", F.struct(*RUN_ORDER)).alias("last_run_id"),
            F.count("*").alias("runs"),
        )
    )
