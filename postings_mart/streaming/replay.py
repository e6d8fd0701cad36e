"""Replay a stored table through a streaming job, for example to rebuild its state from an archive."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postings_mart.operators.lookup import estimated_bytes
from postings_mart.schemas import Table
from postings_mart.sources import files
from postings_mart.sources.inputs import Inputs
from postings_mart.sources.scratch import new_scratch_path

NUM_DELIVERIES = 3
MIN_PARTITION_BYTES = 2**20
MAX_PARTITION_BYTES = 256 * 2**20


def _create_sized_session(df: DataFrame) -> SparkSession:
    """Clone the session, setting the shuffle partition count from the estimated size of `df`.

    Spark never coalesces state store partitions, and each one writes files in every micro-batch.
    """
    spark = df.sparkSession
    size_bytes = estimated_bytes(df)
    session = spark.newSession()
    for option, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(option, value)
    parallelism = min(
        size_bytes // MIN_PARTITION_BYTES + 1, spark.sparkContext.defaultParallelism
    )
    session.conf.set(
        "spark.sql.shuffle.partitions",
        max(parallelism, size_bytes // MAX_PARTITION_BYTES + 1),
    )
    return session


def replay(
    inputs: Inputs, table: Table, num_chunks: int = NUM_DELIVERIES
) -> Iterator[DataFrame]:
    """Copy a table into a new input folder in chunks, yielding a stream over that folder after each chunk.

    Rows are hash-partitioned into chunks by id, so they arrive in no particular order.
    """
    spark, df = inputs.spark, inputs.read(table)
    replay_inputs = Inputs(
        _create_sized_session(df), new_scratch_path(spark, f"replay-{table.name}")
    )
    chunk_id = F.pmod(F.xxhash64(table.row_id), F.lit(num_chunks))
    df.withColumn("turn", chunk_id).write.partitionBy("turn").parquet(
        f"{replay_inputs.folder}/waiting"
    )
    files.make_folder(spark, replay_inputs.path(table))
    for index in range(num_chunks):
        pending_path = f"{replay_inputs.folder}/waiting/turn={index}"
        if files.exists(spark, pending_path):
            files.move(spark, pending_path, f"{replay_inputs.path(table)}/{index}")
        yield replay_inputs.stream(table)
