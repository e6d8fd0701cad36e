"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from postings_mart.sources import files

_folders_to_clean_up: ContextVar[list[str]] = ContextVar("folders_to_release")


@cache
def _get_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="postings-mart-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a single-machine session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


def new_scratch_path(spark: SparkSession, prefix: str, below: str | None = None) -> str:
    """Return a unique folder path under `below`, which defaults to the scratch root."""
    folder = f"{below or get_scratch_root(spark)}/{prefix}-{uuid4().hex}"
    _folders_to_clean_up.get([]).append(folder)
    return folder


@contextmanager
def released_afterwards(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders and checkpoints created within the block."""
    created_folders: list[str] = []
    token = _folders_to_clean_up.set(created_folders)
    try:
        yield
    finally:
        _folders_to_clean_up.reset(token)
        for folder in created_folders:
            fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)


def releases_scratch[**Arguments, Result](
    job: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Decorate a job to clean up its scratch data on exit.

    The job must take a warehouse as its first argument, and its result must reference only committed data.
    """

    @wraps(job)
    def wrapper(warehouse, *args, **kwargs) -> Result:
        with released_afterwards(warehouse.spark):
            return job(warehouse, *args, **kwargs)

    return wrapper


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, preserving their contents and partitioning."""
    spark = rows.sparkSession
    folder = files.absolute(spark, get_scratch_root(spark))
    if not (spark.sparkContext.getCheckpointDir() or "").startswith(folder):
        spark.sparkContext.setCheckpointDir(folder)
    checkpointed_df = rows.checkpoint()
    _folders_to_clean_up.get([]).append(
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def _stored(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write `rows` to Parquet and read them back, giving later steps column pruning and accurate size statistics."""
    return _stored(rows, new_scratch_path(rows.sparkSession, "rows"), **options)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete its intermediate scratch data."""
    path = new_scratch_path(spark, "rows")
    with released_afterwards(spark):
        return _stored(compute(), path)


def materialize_partitions(
    rows: DataFrame, column: str, partition_values: Iterable[str]
) -> dict[str, DataFrame]:
    """Materialize `rows` in one write partitioned by `column`, and return a DataFrame per partition value."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.partitionBy(column).parquet(path)
    empty_df = rows.drop(column).limit(0)
    folders = {value: f"{path}/{column}={value}" for value in partition_values}
    return {
        value: (
            spark.read.schema(empty_df.schema).parquet(folder)
            if files.exists(spark, folder)
            else empty_df
        )
        for value, folder in folders.items()
    }
