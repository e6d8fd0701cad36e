"""Deterministic, atomic writes of ID-sorted rows to sharded files in a custom format.

Rows are range-partitioned by ID into shards of similar size. Each task streams its partition to temporary files,
rolling over at the size limit. Once all tasks succeed, the files are renamed and then the manifest is published.
Readers open only files listed in the manifest. Tasks access the output folder through PyArrow filesystems.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postings_mart.functions.basics import nested_literal
from postings_mart.llm.common.documents import deterministic_uniform
from postings_mart.llm.common.tasks import Columns, map_batches, shuffle_partitions
from postings_mart.operators.lookup import lookup_join
from postings_mart.operators.ranking import running_total
from postings_mart.sources import files
from postings_mart.sources.scratch import (
    materialize,
    new_scratch_path,
    released_afterwards,
)

MANIFEST = "manifest"
MANIFEST_SCHEMA = "file string, bytes bigint, sha256 string, records bigint, units bigint, first_id long, last_id long"

SHARD_BYTES = 512 << 20
MIN_SHARDS = 24
MAX_SHARDS = 50_000
SAMPLES_PER_SHARD = 40
_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class RecordBlock:
    """Encoded records that are never split across files. `units` is a format-specific count, such as tokens."""

    content: bytes
    records: int
    units: int
    first_id: int | None
    last_id: int | None


@dataclass(frozen=True)
class FileFormat:
    """A file suffix, a function from file label to header, and an encoder from sorted rows to record blocks."""

    suffix: str
    header: Callable[[str], bytes]
    encode: Callable[[Iterator[pa.RecordBatch]], Iterable[RecordBlock]]


def find_hot_keys(weights: DataFrame) -> DataFrame:
    """Return a `key` struct for each duplicated (`id`, `tie`) pair whose total `bytes` exceeds `SHARD_BYTES`."""
    key_stats = weights.groupBy("id", "tie").agg(
        F.count("*").alias("rows"), F.sum("bytes").alias("bytes")
    )
    hot_keys = key_stats.filter((F.col("rows") > 1) & (F.col("bytes") > SHARD_BYTES))
    return materialize(hot_keys.select(F.struct("id", "tie").alias("key")))


def salt_hot_keys(rows: DataFrame, hot_keys: DataFrame, *order_by: str) -> DataFrame:
    """Salt `tie` with a zero-based row number, `repeat`, so that keys from `find_hot_keys` can span partitions.

    Other rows keep their `tie` and get a null `repeat`. Rows with equal `order_by` values must be interchangeable.
    """
    if hot_keys.isEmpty():
        return rows.withColumn("repeat", F.lit(None).cast("bigint"))
    keyed = rows.withColumns(
        {"key": F.struct("id", "tie"), "origin": F.spark_partition_id()}
    )
    other_rows, hot_rows = (
        lookup_join(keyed, hot_keys, ["key"], spread_by=["origin"], how=how)
        for how in ("left_anti", "left_semi")
    )
    numbered = running_total(hot_rows, F.lit(1), [*order_by, "origin"], ["key"])
    salt = F.col("running_total") - 1
    # Halve the hash so that adding the salt cannot overflow.
    salted = numbered.withColumns(
        {"repeat": salt, "tie": F.shiftright("tie", 1) + salt}
    )
    return salted.unionByName(other_rows, allowMissingColumns=True).select(
        *rows.columns, "repeat"
    )


def compute_range_bounds(
    weights: DataFrame, num_shards: int | None = None
) -> list[dict]:
    """Compute (`id`, `tie`) bounds that split rows of `id`, `tie` and `bytes` into ranges of similar byte size.

    `tie` is a content hash used as a tiebreaker, so rows with a hot or null ID can span several ranges.
    Spark's range partitioner resamples on every run. Sampling by hash instead makes the bounds
    depend only on the data. The default is one range per `SHARD_BYTES`.
    """
    total_bytes = weights.agg(F.sum("bytes")).first()[0] or 0
    if num_shards is None:
        num_shards = min(
            max(math.ceil(total_bytes / SHARD_BYTES), MIN_SHARDS), MAX_SHARDS
        )
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(
            f"shards must lie between 1 and {MAX_SHARDS}, not {num_shards}"
        )
    sample_size = num_shards * SAMPLES_PER_SHARD
    sampled = weights.filter(
        deterministic_uniform(0, "id", "tie") * total_bytes / sample_size
        < F.col("bytes")
    )
    keys = sampled.select("id", "tie").distinct().toArrow()
    keys = keys.sort_by(
        [("id", "ascending"), ("tie", "ascending")], null_placement="at_start"
    )
    bound_indices = sorted(
        {len(keys) * shard // num_shards for shard in range(1, num_shards)} - {0}
    )
    return keys.take(pa.array(bound_indices, pa.int64())).to_pylist()


def _range_partition_id(bounds: Sequence[dict]) -> Column:
    """Count the bounds at or below the row's (`id`, `tie`) using binary search. Null struct fields sort first."""
    bounds_array = nested_literal(list(bounds), "array<struct<id bigint, tie bigint>>")
    steps = nested_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def advance(low: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, low + step - 1) <= F.struct("id", "tie"), low + step
        ).otherwise(low)

    return F.aggregate(steps, F.lit(0), advance)


def range_partition_and_sort(
    rows: DataFrame, bounds: Sequence[dict], *then_by: str
) -> DataFrame:
    """Range-partition by `bounds` and sort each partition by `id` (nulls first), `tie` and the `then_by` columns."""
    partitioned = rows.withColumn("shard", _range_partition_id(bounds)).repartitionById(
        len(bounds) + 1, "shard"
    )
    return partitioned.sortWithinPartitions("id", "tie", *then_by).drop("shard", "tie")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, *_ = urlsplit(uri)
    path = uri.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    )


def _write_temp_files(
    batches: Iterator[pa.RecordBatch],
    file_format: FileFormat,
    drafts: str,
    max_file_bytes: int,
) -> Iterator[Columns]:
    filesystem, temp_dir = _resolve_filesystem(drafts)
    blocks = iter(file_format.encode(batches))
    block, file_index = next(blocks, None), 0
    while block:
        label = f"part-{TaskContext.get().partitionId():05d}-{file_index:07d}"
        header = file_format.header(label)
        temp_name = uuid4().hex
        digest = hashlib.sha256(header)
        entry = {
            "bytes": len(header),
            "records": 0,
            "units": 0,
            "first_id": block.first_id,
        }
        with filesystem.open_output_stream(
            f"{temp_dir}/{temp_name}", compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            stream.write(header)
            while block and (
                not entry["records"]
                or entry["bytes"] + len(block.content) <= max_file_bytes
            ):
                stream.write(block.content)
                digest.update(block.content)
                entry["bytes"] += len(block.content)
                entry["records"] += block.records
                entry["units"] += block.units
                entry["last_id"] = block.last_id
                block = next(blocks, None)
        file_name = f"{label}-{digest.hexdigest()[:16]}{file_format.suffix}"
        entry |= {"file": file_name, "sha256": digest.hexdigest(), "draft": temp_name}
        yield {column: [value] for column, value in entry.items()}
        file_index += 1


def _commit_temp_files(
    batches: Iterator[pa.RecordBatch], drafts: str, folder: str
) -> Iterator[Columns]:
    """Move temporary files into place. Names include a content digest, so retries can safely skip existing files."""
    (filesystem, temp_dir), (_, target_dir) = _resolve_filesystem(
        drafts
    ), _resolve_filesystem(folder)
    for entries in map(pa.RecordBatch.to_pydict, batches):
        for temp_name, file_name in zip(entries["draft"], entries["file"]):
            if not filesystem.get_file_info(f"{target_dir}/{file_name}").is_file:
                filesystem.move(f"{temp_dir}/{temp_name}", f"{target_dir}/{file_name}")
        yield entries


def require_unpublished(spark: SparkSession, folder: str) -> None:
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds published files")


def write_shards(
    sorted_rows: DataFrame, folder: str, file_format: FileFormat, max_file_bytes: int
) -> DataFrame:
    """Write the output of `range_partition_and_sort` and return the manifest. File names sort in ID order.

    A file exceeds `max_file_bytes` only if it contains a single record block.
    """
    spark = sorted_rows.sparkSession
    folder = files.absolute(spark, folder)
    with released_afterwards(spark):
        temp_dir = new_scratch_path(spark, "drafts", below=folder)
        files.make_folder(spark, temp_dir)
        write = partial(
            _write_temp_files,
            file_format=file_format,
            drafts=temp_dir,
            max_file_bytes=max_file_bytes,
        )
        staged = materialize(
            map_batches(sorted_rows, write, f"{MANIFEST_SCHEMA}, draft string")
        )
        committed = map_batches(
            staged,
            partial(_commit_temp_files, drafts=temp_dir, folder=folder),
            MANIFEST_SCHEMA,
        )
        committed.write.json(f"{temp_dir}/{MANIFEST}")
        files.move(spark, f"{temp_dir}/{MANIFEST}", f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per published file, with its full URI in `address`."""
    folder = files.absolute(spark, folder)
    entries = spark.read.json(f"{folder}/{MANIFEST}", MANIFEST_SCHEMA, mode="FAILFAST")
    return entries.withColumn("address", F.concat(F.lit(f"{folder}/"), "file"))


def read_shards(
    manifest: DataFrame, decode: Callable[[dict], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `decode` to each manifest entry, failing if a file's record count does not match the manifest."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            num_records = 0
            for columns in decode(entry):
                num_records += len(next(iter(columns.values())))
                yield columns
            if num_records != entry["records"]:
                raise ValueError(
                    f"{entry['address']} is damaged: {num_records} records instead of {entry['records']}"
                )

    return map_batches(
        manifest.repartition(shuffle_partitions(manifest.sparkSession)),
        read_partition,
        schema,
    )
