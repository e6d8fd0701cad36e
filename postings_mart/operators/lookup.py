"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from postings_mart.sources.scratch import checkpointed

ROWS_PER_SALT = 10_000
MAX_SALTS = 100_000
MAX_HOT_KEYS = 10_000

# Spark estimates Parquet data by its compressed size, and keys can be dozens of times larger uncompressed.
# Only an estimate this small is enough on its own to show that the rows fit in driver memory.
MAX_TRUSTED_ESTIMATE_BYTES = 256 * 2**10
BYTES_PER_FIELD = 8


def estimated_bytes(table: DataFrame) -> int:
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _broadcast_limit(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _is_small_by_estimate(table: DataFrame) -> bool:
    return estimated_bytes(table) <= min(
        MAX_TRUSTED_ESTIMATE_BYTES, _broadcast_limit(table)
    )


def _measure_uncompressed_bytes(table: DataFrame) -> int:
    row_bytes = F.octet_length(F.struct("*").cast("string")) + BYTES_PER_FIELD * len(
        table.columns
    )
    return table.select(row_bytes.alias("bytes")).agg(F.sum("bytes")).first()[0] or 0


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`; in doubt they are measured."""
    limit = _broadcast_limit(table)
    return _is_small_by_estimate(table) or (
        estimated_bytes(table) <= limit and _measure_uncompressed_bytes(table) <= limit
    )


def hashed(keys: DataFrame) -> DataFrame:
    """Mark narrow rows as the build side of a hash join, to avoid sorting or shuffling the bucketed side."""
    return (
        F.broadcast(keys) if _is_small_by_estimate(keys) else keys.hint("shuffle_hash")
    )


def sort_merged(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join unless the table is tiny. It can spill, so it is safe for wide, highly compressed rows."""
    return table if _is_small_by_estimate(table) else table.hint("merge")


def collect_if_small(table: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect a rule table, or return None if it exceeds `max_rows`, in which case the caller must join instead."""
    rows = table.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def prefilter_by_keys(
    table: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys of a small batch with a broadcast semi join, before any shuffle.

    If the batch's keys are too large to broadcast, the table is returned unfiltered.
    """
    keys = batch_df.select(*key)
    return (
        table.join(F.broadcast(keys), list(key), "left_semi")
        if fits_broadcast(keys)
        else table
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` that has one row, or a few, per join key.

    A small table is broadcast. Otherwise hot keys, including null, are detected first. Their rows are
    salted with a hash of `spread_by`, and their lookup rows are replicated once per salt; all other
    keys join normally. `keys` is an optional, cheaper source of the join key values in `rows`.
    """
    on = list(on)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), on, how)

    # Equal keys of different types hash differently, so cast both sides to their common type first.
    key_schema = rows.select(*on).union(table.select(*on)).schema
    key_hash = F.xxhash64(
        *(F.col(column.name).cast(column.dataType) for column in key_schema)
    )
    key_counts = (
        (rows if keys is None else keys).groupBy(key_hash.alias("hot_key")).count()
    )
    hot_key_counts = (
        key_counts.filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    required_salts = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    hot_keys = F.broadcast(
        checkpointed(hot_key_counts.select("hot_key", required_salts.alias("salts")))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, key_hash == F.col("hot_key"), "left")
            .withColumn("salt", salt)
            .drop("hot_key", "salts")
        )

    num_salts = F.coalesce("salts", F.lit(1))
    salted_rows = add_salt(rows, F.pmod(F.xxhash64(*spread_by), num_salts))
    replicated_table = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_rows.join(replicated_table, [*on, "salt"], how).drop("salt")
