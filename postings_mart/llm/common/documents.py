"""Helpers for document columns, bounded sampling, and joining decisions back to full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postings_mart.operators.lookup import lookup_join, collect_if_small
from postings_mart.sources.inputs import create_local_dataframe

MAX_LABELS = 500


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Coerce a column to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def text_hash() -> Column:
    """Hash the text to distinguish documents with duplicate or null IDs."""
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


def document_key() -> Column:
    """Build a join key shared only by duplicate rows. Unlike a plain ID, the struct matches even if the ID is null."""
    return F.struct(doc_id(), text_hash())


def deterministic_uniform(seed: int, *columns: str | Column) -> Column:
    """A number strictly between 0 and 1 that depends only on the values, so a retried task draws it again."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / 2**52


def join_decisions_by_key(
    docs: DataFrame, key: Column, decisions: DataFrame, how: str, all_keys: DataFrame
) -> DataFrame:
    """Pack each document into a `row` struct and join it to `decisions`, which has one row per `key`.

    `all_keys` holds every document's key, so hot keys can be detected without scanning the text twice. Rows with
    a hot key are duplicates, so they are salted by source partition ID, which is stable across retries.
    """
    packed = docs.select(
        key.alias("key"),
        F.struct("*").alias("row"),
        F.spark_partition_id().alias("origin"),
    )
    return lookup_join(
        packed, decisions, ["key"], spread_by=["origin"], how=how, keys=all_keys
    ).drop("origin")


def balanced_sample(
    df: DataFrame, max_rows: int, seed: int
) -> tuple[DataFrame, dict[str, int]]:
    """Sample up to `max_rows` by `doc_id` hash, roughly balanced by `label`. Also return input counts per label."""
    labelled = df.withColumn("label", F.col("label").cast("string")).filter(
        "label IS NOT NULL"
    )
    counts = collect_if_small(labelled.groupBy("label").count(), MAX_LABELS)
    if counts is None:
        raise ValueError(f"a classifier takes at most {MAX_LABELS} different labels")
    with_counts = labelled.join(
        F.broadcast(
            create_local_dataframe(
                df.sparkSession, counts, "label string, peers bigint"
            )
        ),
        "label",
    )
    # `turn` is a row's expected rank within its label. Filter on it first to drop rows before the shuffle.
    ranked = with_counts.withColumn(
        "turn", deterministic_uniform(seed, "doc_id") * F.col("peers")
    )
    candidates = ranked.filter(F.col("turn") * len(counts) < 2 * max_rows)
    return candidates.orderBy("turn", *df.columns).limit(max_rows).select(
        *df.columns
    ), dict(counts)
