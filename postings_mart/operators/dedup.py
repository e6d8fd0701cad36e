"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postings_mart.operators.lookup import fits_broadcast
from postings_mart.schemas import Table
from postings_mart.sources.scratch import materialize


def keep_latest(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key, ordered by `order_by`, with any `aggregates` over all rows for that key.

    Uses an aggregation instead of a window: each task emits one row per key, so a hot key with millions of
    duplicates costs no more to shuffle than any other. Select only the columns you need beforehand.
    """
    value_columns = [column for column in rows.columns if column not in key]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("latest")
    grouped = rows.groupBy(*key).agg(
        latest, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return grouped.select(*key, "latest.*", *aggregates)


def latest_rows(rows: DataFrame, table: Table, *columns: str | Column) -> DataFrame:
    """Return the last written row per table key. If `columns` are given, keep only those, the key and the row id."""
    projected = rows.select(*table.key, table.row_id, *columns) if columns else rows
    return keep_latest(projected, table.key, [table.row_id])


def find_duplicate_keys(rows: DataFrame, table: Table) -> DataFrame:
    """Return each duplicate key as the struct `repeated_key`, with its count in `copies`. Reads only key columns."""
    counts = (
        rows.groupBy(*table.key).agg(F.count("*").alias("copies")).filter("copies > 1")
    )
    return materialize(
        counts.select(F.struct(*table.key).alias("repeated_key"), "copies")
    )


def deduplicate_wide_rows(
    rows: DataFrame, table: Table, duplicate_keys: DataFrame, **aggregates: Column
) -> DataFrame:
    """Deduplicate like `latest_rows`, but shuffle only duplicate rows if `duplicate_keys` can be broadcast.

    `duplicate_keys` is the result of `find_duplicate_keys`. `aggregates` behave as in `keep_latest`, but may be
    null for keys with no duplicates.
    """
    if not fits_broadcast(duplicate_keys):
        return keep_latest(rows, table.key, [table.row_id], **aggregates).select(
            *rows.columns, *aggregates
        )
    is_duplicate = F.struct(*table.key) == F.col("repeated_key")
    unique_rows, duplicate_rows = (
        rows.join(F.broadcast(duplicate_keys), is_duplicate, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(
        keep_latest(duplicate_rows, table.key, [table.row_id], **aggregates),
        allowMissingColumns=True,
    )
