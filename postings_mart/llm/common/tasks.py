"""Run NumPy code in Spark tasks on chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sized
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import postings_mart
from postings_mart.llm.common.ragged import slices_by_weight
from postings_mart.sources import files
from postings_mart.sources.scratch import get_scratch_root

type Columns = Mapping[str, Sized]

CHUNK_BYTES = 2 << 20
_ROW_BYTES = 64

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was already provided as a zip through --py-files."""
    package_dir = Path(postings_mart.__file__).parent
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = files.absolute(
            spark, f"{get_scratch_root(spark)}/{package_dir.name}-{uuid4().hex}.zip"
        )
        files.publish(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of rows with about `chunk_bytes` bytes in `column`. Oversized rows are never split."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        yield from (
            batch[row_slice] for row_slice in slices_by_weight(row_sizes, chunk_bytes)
        )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `func` with `mapInArrow`, casting the named columns it yields to `schema`. Missing columns are null."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            num_rows = len(next(iter(columns.values())))
            if num_rows:
                arrays = [
                    pa.array(columns.get(field.name, pa.nulls(num_rows)), field.type)
                    for field in arrow_schema
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of rows with about `chunk_bytes` bytes of `text`."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, chunk_bytes)), schema
    )
