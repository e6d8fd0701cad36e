"""Table maintenance: removing expired jobs, excluded jobs and duplicate rows."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postings_mart.functions.basics import first_matching_label
from postings_mart.functions.dates import is_expired
from postings_mart.functions.titles import passes_title_filter
from postings_mart.operators.dedup import find_duplicate_keys, deduplicate_wide_rows
from postings_mart.operators.lookup import lookup_join
from postings_mart.operators.quality import Layers, duplicate_report
from postings_mart.plans.publishing import record_max_id, rewrite_table
from postings_mart.schemas import JOB_KEY, LAYERS, STAGING, Table, conform_to_schema
from postings_mart.session import run_concurrently
from postings_mart.settings import Settings
from postings_mart.sources.scratch import (
    materialize,
    releases_scratch,
    materialize_and_clean_up,
)
from postings_mart.sources.warehouse import (
    DELETED,
    Commit,
    Snapshot,
    Warehouse,
    WriteResult,
)

log = logging.getLogger(__name__)

# The `verdict` values that cause a job to be purged from each table.
PURGE_REASONS = {
    "raw_jobs": ("blocked",),
    "staged_jobs": ("blocked", "title"),
    "job_skills": ("blocked", "title"),
}


def read_layers(snapshot: Snapshot) -> Layers:
    return Layers(*(snapshot.read(table.name) for table in LAYERS))


def delete_expired(warehouse: Warehouse, settings: Settings) -> int:
    """Delete staged rows that expired before `settings.now` and return the count. Landing and skills are unchanged."""
    if not settings.sweep_expired:
        log.info("the expiry cleanup is turned off")
        return 0
    staged = warehouse.read(STAGING.name)
    expired = is_expired(F.col("expires_at"), settings.now)
    expired_count, max_id = staged.select(
        F.count_if(expired), F.max(STAGING.row_id)
    ).first()
    if expired_count:
        with warehouse.commit() as commit:
            record_max_id(commit, STAGING, max_id)
            rewrite_table(commit, STAGING, staged.filter(~expired))
    log.info("deleted %d expired jobs", expired_count)
    return expired_count


def count_duplicates(warehouse: Warehouse) -> dict[str, int]:
    """Count the rows that `remove_duplicates` would remove from each table, without writing anything."""
    duplicate_counts = dict(
        duplicate_report(read_layers(warehouse))
        .select("table_name", "extra_rows")
        .collect()
    )
    log.info("rows with a repeated key: %s", duplicate_counts)
    return duplicate_counts


def _deduplicate_table(commit: Commit, table: Table) -> WriteResult:
    df = commit.read(table.name)
    duplicate_keys = (
        None if commit.is_keyed(table.name) else find_duplicate_keys(df, table)
    )
    if duplicate_keys is None or duplicate_keys.isEmpty():
        commit.vouch(table.name, table.key)
        return WriteResult(
            df.selectExpr("*", "0L AS removed_rows"), df.count(), {"removed": 0}
        )

    deduplicated = deduplicate_wide_rows(
        df, table, duplicate_keys, removed_rows=F.count("*") - 1
    ).fillna(0, "removed_rows")
    result = commit.replace(
        table.name,
        deduplicated,
        key=table.key,
        partition_by=table.partition_by,
        audit=["removed_rows"],
        figures={"removed": F.sum("removed_rows")},
    )
    key_count = result.rows.select(*table.key).distinct().count()
    if key_count != result.count:
        raise RuntimeError(
            f"{table.name} was written with {result.count} rows for {key_count} keys"
        )
    log.info(
        "%s: removed %d rows, %d remain",
        table.name,
        result.figures["removed"],
        result.count,
    )
    return result


@releases_scratch
def remove_duplicates(warehouse: Warehouse) -> dict[str, WriteResult]:
    """Atomically deduplicate landing, staging and skills, keeping the most recently written row per key.

    Duplicates are detected from the key columns alone, and tables without duplicates are not rewritten. The
    output files are validated for key uniqueness before they are committed.
    """
    with warehouse.commit() as commit:
        writes = {
            table.name: partial(_deduplicate_table, commit, table) for table in LAYERS
        }
        return run_concurrently(warehouse.spark, writes)


def rows_per_job(snapshot: Snapshot, settings: Settings) -> DataFrame:
    """Count each job's rows, in one column per table; `title_kept` flags whether its staged title passes the filter."""

    def read_layer_keys(table: Table) -> DataFrame:
        df = snapshot.read(table.name).withColumn("layer", F.lit(table.name))
        if table.name != STAGING.name:
            return df.select(*JOB_KEY, "layer")
        return df.select(
            *JOB_KEY,
            "layer",
            STAGING.row_id,
            passes_title_filter("job_title", settings.titles).alias("title_kept"),
        )

    all_layers = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(read_layer_keys, LAYERS),
    )
    counts = (
        F.count_if(F.col("layer") == table.name).alias(table.name) for table in LAYERS
    )
    return all_layers.groupBy(*JOB_KEY).agg(
        *counts, F.max_by("title_kept", STAGING.row_id).alias("title_kept")
    )


def _delete_jobs(commit: Commit, table: Table, jobs: DataFrame) -> None:
    df = commit.read(table.name)
    record_max_id(commit, table, df.select(F.max(table.row_id)).first()[0])
    if not commit.buckets(table.name):
        retained_rows = lookup_join(
            df, jobs, JOB_KEY, spread_by=[table.row_id], how="left_anti"
        )
        rewrite_table(commit, table, retained_rows.select(*df.columns))
        return
    keys_to_delete = df.select(*table.key).join(jobs, list(JOB_KEY), "left_semi")
    changes = conform_to_schema(
        keys_to_delete.repartition(commit.buckets(table.name), *table.key),
        commit.columns(table.name),
    )
    commit.merge(
        table.name,
        changes.withColumn(DELETED, F.lit(True)),
        table.key,
        partition_by=table.partition_by,
    )


def purge_excluded(
    warehouse: Warehouse, blocklist: DataFrame, settings: Settings
) -> tuple[dict[str, dict], DataFrame]:
    """Apply the blocklist and title rules to stored jobs, atomically across all three tables.

    Blocked jobs are deleted from every table. Jobs whose current staged title fails the filter remain in landing,
    so they can be restaged under different rules. Returns the deleted row counts by verdict and table, and each
    job's `verdict` with its row counts before the purge.
    """
    deleted_counts = {}

    def purge() -> DataFrame:
        blocked_ids = (
            blocklist.select("job_id").distinct().withColumn("is_blocked", F.lit(True))
        )
        verdict = first_matching_label(
            {"blocked": F.col("is_blocked"), "title": ~F.col("title_kept")}, "kept"
        )
        flagged_jobs = rows_per_job(warehouse, settings).join(
            blocked_ids, "job_id", "left"
        )
        jobs = materialize(flagged_jobs.withColumn("verdict", verdict))
        count_columns = [table.name for table in LAYERS]
        for reason, *row_counts in (
            jobs.filter("verdict != 'kept'")
            .groupBy("verdict")
            .sum(*count_columns)
            .collect()
        ):
            deleted_counts[reason] = {
                table: count
                for table, count in zip(count_columns, row_counts)
                if reason in PURGE_REASONS[table]
            }
        with warehouse.commit() as commit:
            deletions = {}
            for table in LAYERS:
                if any(counts.get(table.name) for counts in deleted_counts.values()):
                    jobs_to_delete = materialize(
                        jobs.filter(
                            F.col("verdict").isin(*PURGE_REASONS[table.name])
                        ).select(*JOB_KEY)
                    )
                    deletions[table.name] = partial(
                        _delete_jobs, commit, table, jobs_to_delete
                    )
            run_concurrently(warehouse.spark, deletions)
        log.info("purged rows: %s", deleted_counts)
        return jobs.select(*JOB_KEY, "verdict", *count_columns)

    verdicts = materialize_and_clean_up(warehouse.spark, purge)
    return deleted_counts, verdicts
