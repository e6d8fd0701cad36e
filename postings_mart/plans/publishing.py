"""Upserts into warehouse tables, shared by the batch and streaming jobs."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from postings_mart.operators.dedup import (
    latest_rows,
    find_duplicate_keys,
    deduplicate_wide_rows,
)
from postings_mart.operators.lookup import hashed
from postings_mart.operators.upsert import ACTION, upsert
from postings_mart.schemas import JOB_KEY, JOB_SKILLS, STAGING, Table, conform_to_schema
from postings_mart.sources.buckets import bucket_count
from postings_mart.sources.inputs import Inputs
from postings_mart.sources.scratch import materialize
from postings_mart.sources.warehouse import (
    DELETED,
    Commit,
    Snapshot,
    Warehouse,
    WriteResult,
)

log = logging.getLogger(__name__)


def register_input_tables(
    warehouse: Warehouse, inputs: Inputs, tables: Sequence[Table]
) -> None:
    """Bootstrap the warehouse by registering previously loaded tables from the input folder, without copying them."""
    with warehouse.commit() as commit:
        for table in tables:
            if inputs.format_of(table) != "parquet":
                raise FileNotFoundError(
                    f"there is no table to adopt at {inputs.path(table)}"
                )
            if table.name not in commit:
                commit.adopt(table.name, inputs.path(table), table.columns)


def read_deduplicated(snapshot: Snapshot, table: Table, *columns: str) -> DataFrame:
    """Read one row per key, pruned to the key, id and `columns` if given. Known-unique tables skip the shuffle."""
    df = snapshot.read(table.name)
    if columns:
        df = df.select(*table.key, table.row_id, *columns)
    return df if snapshot.is_keyed(table.name) else latest_rows(df, table)


def skills_by_job(snapshot: Snapshot) -> DataFrame:
    """Read skill rows co-partitioned with the staged jobs, so grouping and joining by job share one shuffle.

    A table that may contain duplicate keys is not repartitioned, because it must be deduplicated first.
    """
    df = snapshot.read(JOB_SKILLS.name)
    num_buckets = snapshot.buckets(STAGING.name)
    return (
        df.repartition(num_buckets, *JOB_KEY)
        if num_buckets and snapshot.is_keyed(JOB_SKILLS.name)
        else df
    )


def record_max_id(commit: Commit, table: Table, row_id: int | None) -> None:
    """Update the table's id high-water mark so that the ids of deleted rows are never reused."""
    mark_key = f"last_id/{table.name}"
    commit.marks[mark_key] = max(commit.marks.get(mark_key, 0), row_id or 0)


def _get_max_id(commit: Commit, table: Table) -> Column | int:
    high_water_mark = commit.marks.get(f"last_id/{table.name}")
    if high_water_mark is not None:
        return high_water_mark
    return (
        commit.read(table.name)
        .select(F.greatest(F.max(table.row_id), F.lit(0)))
        .scalar()
    )


def rewrite_table(
    commit: Commit, table: Table, df: DataFrame, **options
) -> WriteResult:
    """Overwrite a table with `df`, preserving its layout. `df` must not introduce additional keys."""
    key = table.key if commit.is_keyed(table.name) else ()
    layout = {
        "key": key,
        "buckets": commit.buckets(table.name),
        "partition_by": table.partition_by,
    }
    return commit.replace(table.name, df, **layout, **options)


def upsert_table(
    commit: Commit,
    table: Table,
    updates: DataFrame,
    *,
    keep: Sequence[str] = (),
    newer_by: Sequence[str] = (),
    new_id_on: Sequence[str] = (),
    delete_where: Column | None = None,
    rewrite: bool = False,
    figures: Mapping[str, Column] | None = None,
) -> WriteResult:
    """Upsert one row per key into a table, creating the table and any missing columns first.

    Updated rows retain their id, the `keep` columns and any columns missing from `updates`. Rows that then match
    `delete_where` are deleted, whether updated or not. Extra columns in `updates` and each row's `action` are
    written for auditing only. The result's `figures` include the inserted, updated and deleted row counts.

    The first upsert buckets the table by its key. Later upserts leave existing rows in place: only the
    preserved columns are shuffled, and only changed rows are written. The whole table is rewritten if a column
    type changes or if `rewrite` is set, which is useful when most rows change.
    """
    commit.ensure(table)
    columns = commit.columns(table.name) | table.columns
    audit_columns = {
        column: dtype for column, dtype in updates.dtypes if column not in columns
    }
    merge_schema = columns | audit_columns | {DELETED: "boolean"}
    keep = [
        column for column in columns if column in keep or column not in updates.columns
    ]
    should_delete = F.lit(False) if delete_where is None else delete_where
    num_buckets = commit.buckets(table.name) or bucket_count(commit.spark)
    full_rewrite = (
        rewrite
        or not commit.buckets(table.name)
        or columns != commit.columns(table.name)
    )

    target = commit.read(table.name)
    unaffected_rows = None
    if not commit.is_keyed(table.name):
        target = deduplicate_wide_rows(
            target, table, find_duplicate_keys(target, table)
        )
    target = target.withColumn(DELETED, should_delete)
    if commit.buckets(table.name):
        updates = materialize(updates)
        update_keys = hashed(updates.select(*table.key, F.lit(True).alias("touched")))
        flagged_rows = target.join(update_keys, list(table.key), "left")
        unaffected_rows = flagged_rows.filter(f"touched IS NULL AND NOT {DELETED}")
        required_columns = (
            columns
            if full_rewrite and newer_by
            else [*table.key, *keep, *newer_by, *new_id_on]
        )
        target = flagged_rows.filter(f"touched OR {DELETED}").select(
            *dict.fromkeys([*required_columns, DELETED])
        )
    merged = upsert(
        conform_to_schema(target, merge_schema),
        conform_to_schema(updates.withColumn(DELETED, should_delete), merge_schema),
        table.key,
        keep=keep,
        newer_by=newer_by,
        row_id=table.row_id,
        last_id=_get_max_id(commit, table),
        new_id_on=new_id_on,
        buckets=num_buckets,
    )

    observation = Observation()
    metric_exprs = {
        action: F.count_if(F.col(ACTION) == action)
        for action in ("inserted", "updated")
    }
    metric_exprs |= {
        "deleted": F.count_if(DELETED),
        "last_id": F.max(table.row_id),
        **(figures or {}),
    }
    merged = merged.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    if full_rewrite:
        retained_rows = merged.filter(~F.col(DELETED))
        if unaffected_rows is not None:
            retained_rows = retained_rows.union(
                conform_to_schema(unaffected_rows, merge_schema).withColumn(
                    ACTION, F.lit("kept")
                )
            )
        layout = {
            "key": table.key,
            "buckets": num_buckets,
            "partition_by": table.partition_by,
        }
        result = commit.replace(
            table.name,
            retained_rows.drop(DELETED),
            **layout,
            audit=[*audit_columns, ACTION],
        )
    else:
        changes = merged.filter(f"{ACTION} != 'kept' OR {DELETED}")
        result = commit.merge(
            table.name, changes, table.key, partition_by=table.partition_by
        )

    metrics = observation.get
    record_max_id(commit, table, metrics.pop("last_id"))
    log.info("upsert into %s: %s", table.name, metrics)
    return replace(result, figures=metrics)
