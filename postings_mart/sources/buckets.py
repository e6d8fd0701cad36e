"""Read and write Parquet in Spark's native bucketed layout, so joins on the bucket key avoid a shuffle.

Spark only supports bucketing through catalog tables, so an external table is registered for the duration
of each call. Dropping it does not delete the data files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Spark's default limit is 100,000.
MAX_BUCKETS = 1 << 16
# Parquet tries dictionary encoding on every column of every file. A small dictionary fits categorical
# values and quickly falls back to plain encoding for free text.
PARQUET_OPTIONS = {"parquet.dictionary.page.size": str(64 * 2**10)}


def bucket_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, rounded up to a power of two and capped at `MAX_BUCKETS`."""
    return min(
        1 << (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length(),
        MAX_BUCKETS,
    )


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"postings_mart_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(
    df: DataFrame,
    path: str,
    key: Sequence[str],
    num_buckets: int,
    partition_by: str | None,
) -> None:
    """Write buckets to a new directory. Input not partitioned by the key produces one file per task and bucket."""
    with _temporary_table(df.sparkSession) as table_name:
        writer = df.write.options(**PARQUET_OPTIONS).bucketBy(num_buckets, *key)
        writer.saveAsTable(table_name, "parquet", partitionBy=partition_by, path=path)


@lru_cache(maxsize=64)
def read_buckets(
    spark: SparkSession, path: str, schema: str, key: tuple[str, ...], num_buckets: int
) -> DataFrame:
    """Read all partitions of a directory that `write_buckets` has finished writing."""
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet OPTIONS (recursiveFileLookup true) "
            f"CLUSTERED BY ({', '.join(key)}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)
