"""Parquet tables with atomic multi-table commits.

Spark cannot atomically replace one plain Parquet folder, let alone several. Each write therefore goes to a
new folder, and a versioned JSON manifest lists the folders that make up each table. A job that fails before
publishing its manifest has no visible effect, and readers keep the snapshot they opened. Nothing is
overwritten or deleted. A warehouse supports one writer at a time.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postings_mart.operators.lookup import hashed
from postings_mart.schemas import Table, conform_to_schema, ddl
from postings_mart.sources import files
from postings_mart.sources.buckets import read_buckets, write_buckets

# Tombstone flag: a change set row with this flag set deletes its key from the table.
DELETED = "is_deleted"
MAX_CHANGE_SETS = 8
MAX_CHANGED_SHARE = 0.25

_PARTITION = "part"


@dataclass(frozen=True)
class WriteResult:
    """The rows of one write, read back from storage, with the metrics observed while writing."""

    rows: DataFrame
    count: int
    figures: Mapping[str, Any]


def _partition_label(value: Column) -> Column:
    """Encode a value as a safe partition folder name.

    Spark's default naming turns '' into null and is unsafe for long values or ones that differ only in case.
    """
    text = F.coalesce(value.cast("string"), F.lit(""))
    sanitized = F.regexp_replace(F.substring(text, 1, 40), "[^A-Za-z0-9]", "_")
    return F.concat_ws("-", sanitized, F.hex(F.crc32(text.cast("binary"))))


class Snapshot:
    """A point-in-time view of a warehouse's tables and progress markers.

    Table metadata holds the `columns`, an optional unique `key`, the base data folders (`parts`) and the
    change set folders (`changes`). If `buckets` is set, the table is bucketed by key into that many buckets.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict, marks: dict):
        self.spark = spark
        self.root = root
        self.tables = tables
        self.marks = marks

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def columns(self, name: str) -> dict[str, str]:
        return dict(self.tables[name]["columns"])

    def is_keyed(self, name: str) -> bool:
        """Return whether the table has a declared unique key."""
        return name in self and bool(self.tables[name]["key"])

    def buckets(self, name: str) -> int | None:
        return self.tables.get(name, {}).get("buckets")

    def read(self, name: str, **filters: Any) -> DataFrame:
        """Read a table. Equality filters such as `read("raw_jobs", source_name="x")` prune partitions where possible."""
        if name not in self:
            raise LookupError(f"{self.root} has no table {name}")
        table = self.tables[name]
        df = self._unless_changed(
            name,
            self._read_parts(table["parts"], table["columns"], filters),
            0,
            filters,
        )
        if table["changes"]:
            df = df.union(
                self._net_changes(name, filters).filter(~F.col(DELETED)).drop(DELETED)
            )
        for column, value in filters.items():
            df = df.filter(F.col(column).eqNullSafe(value))
        return df

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name for use in `spark.sql`."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def _unless_changed(
        self, name: str, rows: DataFrame, start_index: int, filters: Mapping[str, Any]
    ) -> DataFrame:
        """Drop rows whose key is in any change set from `start_index` on. Bucketed rows need no shuffle or sort."""
        table = self.tables[name]
        if not table["changes"][start_index:]:
            return rows
        key_schema = {column: table["columns"][column] for column in table["key"]}
        changed_keys = self._read_parts(
            table["changes"][start_index:],
            key_schema,
            {c: v for c, v in filters.items() if c in key_schema},
        )
        return rows.join(hashed(changed_keys), table["key"], "left_anti").select(
            *rows.columns
        )

    def _net_changes(self, name: str, filters: Mapping[str, Any]) -> DataFrame:
        columns = self.tables[name]["columns"] | {DELETED: "boolean"}
        change_sets = (
            self._read_parts([part], columns, filters)
            for part in self.tables[name]["changes"]
        )
        latest_changes = (
            self._unless_changed(name, df, next_index, filters)
            for next_index, df in enumerate(change_sets, 1)
        )
        return reduce(DataFrame.union, latest_changes)

    def _read_parts(
        self, parts: list[dict], columns: Mapping[str, str], filters: Mapping
    ) -> DataFrame:
        scans, paths_by_schema = [], defaultdict(list)
        for part in parts:
            path = part.get("adopted") or f"{self.root}/{part['folder']}"
            if part.get("buckets") and part["partition_by"] not in filters:
                bucket_spec = ddl(part["columns"]), tuple(part["key"]), part["buckets"]
                scans.append(
                    read_buckets(
                        self.spark, files.absolute(self.spark, path), *bucket_spec
                    )
                )
                continue
            if not part["partition_by"]:
                paths_by_schema[ddl(part["columns"])].append(path)
                continue
            scan = self.spark.read.schema(
                ddl(part["columns"] | {_PARTITION: "string"})
            ).parquet(path)
            if part["partition_by"] in filters:
                scan = scan.filter(
                    F.col(_PARTITION)
                    == _partition_label(F.lit(filters[part["partition_by"]]))
                )
            scans.append(scan)
        scans += [
            self.spark.read.schema(schema).parquet(*paths)
            for schema, paths in paths_by_schema.items()
        ]
        return reduce(
            DataFrame.union,
            (
                conform_to_schema(scan, columns)
                for scan in scans or [self.spark.range(0)]
            ),
        )


class Commit(Snapshot):
    """A transaction whose writes are published atomically. Reads through it include its uncommitted writes."""

    def ensure(self, table: Table) -> None:
        """Create the table if it does not exist and add any missing columns, without rewriting data."""
        if table.name not in self:
            self._define(table.name, table.columns, (), [])
        for column, dtype in table.columns.items():
            self.tables[table.name]["columns"].setdefault(column, dtype)

    def adopt(self, name: str, path: str, columns: Mapping[str, str]) -> None:
        """Register existing Parquet files as a table without copying or modifying them."""
        part = {
            "adopted": files.absolute(self.spark, path),
            "columns": dict(columns),
            "partition_by": None,
        }
        self._define(name, columns, (), [part])

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        key: Sequence[str] = (),
        buckets: int | None = None,
        partition_by: str | None = None,
        audit: Sequence[str] = (),
        figures: Mapping[str, Column] | None = None,
    ) -> WriteResult:
        """Overwrite the table with `rows`. If `key` is given, the caller guarantees that it is unique.

        The `audit` columns record how this write affected each row. They are stored in the data files but
        excluded from the table schema.
        """
        part, result = self._write(name, rows, partition_by, key, buckets, figures)
        columns = {
            column: dtype for column, dtype in rows.dtypes if column not in audit
        }
        self._define(name, columns, key, [part], buckets)
        return result

    def vouch(self, name: str, key: Sequence[str]) -> None:
        """Declare `key` as the table's unique key. The caller must already have verified its uniqueness."""
        self.tables[name]["key"] = list(key)

    def append(self, name: str, rows: DataFrame) -> WriteResult:
        """Append rows without checking for duplicate keys, adding any new columns to the schema."""
        self.ensure(Table(name, dict(rows.dtypes)))
        if self.tables[name]["changes"]:
            self.replace(name, self.read(name))
        part, result = self._write(name, rows)
        if result.count:
            self.tables[name]["parts"].append(part)
            self.tables[name] |= {"key": [], "buckets": None}
        return result

    def merge(
        self,
        name: str,
        changes: DataFrame,
        key: Sequence[str],
        *,
        partition_by: str | None = None,
    ) -> WriteResult:
        """Upsert `changes`, which must have one row per key, writing only a change set.

        Change sets are merged on read. Once there are too many, they are compacted into a single set,
        or into the base data if they have grown to a large enough fraction of it.
        """
        if name not in self:
            self.ensure(Table(name, dict(changes.drop(DELETED).dtypes)))
        table = self.tables[name]
        if not table["parts"] and not table["changes"]:
            table["key"] = list(key)
        if table["key"] != list(key):
            raise ValueError(
                f"{name} is not known to be unique by {list(key)}; replace it first"
            )
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        part, result = self._write(name, changes, partition_by, key, self.buckets(name))
        if result.count:
            table["changes"].append(part)
        if len(table["changes"]) > MAX_CHANGE_SETS:
            changed_count, base_count = (
                sum(part["rows"] for part in table[section])
                for section in ("changes", "parts")
            )
            if changed_count > MAX_CHANGED_SHARE * base_count:
                self.replace(
                    name,
                    self.read(name),
                    key=key,
                    buckets=self.buckets(name),
                    partition_by=partition_by,
                )
            else:
                compacted, _ = self._write(
                    name,
                    self._net_changes(name, {}),
                    partition_by,
                    key,
                    self.buckets(name),
                )
                table["changes"] = [compacted]
        return result

    def _define(
        self,
        name: str,
        columns: Mapping[str, str],
        key: Sequence[str],
        parts: list[dict],
        buckets: int | None = None,
    ) -> None:
        metadata = {"columns": dict(columns), "key": list(key), "buckets": buckets}
        self.tables[name] = metadata | {"parts": parts, "changes": []}

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        key: Sequence[str] = (),
        buckets: int | None = None,
        figures: Mapping[str, Column] | None = None,
    ) -> tuple[dict, WriteResult]:
        part = {
            "folder": f"{name}/{uuid4().hex}",
            "columns": dict(rows.dtypes),
            "partition_by": partition_by,
        }
        if partition_by:
            rows = rows.withColumn(_PARTITION, _partition_label(F.col(partition_by)))
        observation = Observation()
        metric_exprs = {"rows": F.count("*"), **(figures or {})}
        observed_df = rows.observe(
            observation, *(expr.alias(metric) for metric, expr in metric_exprs.items())
        )
        path = files.absolute(self.spark, f"{self.root}/{part['folder']}")
        partition_col = _PARTITION if partition_by else None
        if buckets:
            part |= {"key": list(key), "buckets": buckets}
            write_buckets(observed_df, path, key, buckets, partition_col)
        else:
            observed_df.write.parquet(path, partitionBy=partition_col)
        metrics = observation.get
        part["rows"] = metrics.pop("rows")
        return part, WriteResult(
            self._read_parts([part], part["columns"], {}), part["rows"], metrics
        )


def _read_latest_manifests(spark: SparkSession, root: str, count: int) -> list[dict]:
    paths = files.list_matching_paths(spark, root, "_versions/*.json", count)
    return [json.loads(files.read_bytes(spark, path)) for path in paths]


class Warehouse(Snapshot):
    """The latest snapshot under `root` at the time of opening. It advances only through its own commits."""

    def __init__(self, spark: SparkSession, root: str):
        root = str(root).rstrip("/")
        if not root.strip():
            raise ValueError("a warehouse needs a folder")
        (manifest,) = _read_latest_manifests(spark, root, 1) or [
            {"version": 0, "tables": {}, "marks": {}}
        ]
        super().__init__(spark, root, manifest["tables"], manifest["marks"])
        self.version = manifest["version"]

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List data folders that no retained version references. They are safe to delete while no job is writing."""
        referenced_folders = {
            part.get("folder")
            for manifest in _read_latest_manifests(
                self.spark, self.root, max(keep_versions, 1)
            )
            for table in manifest["tables"].values()
            for part in table["parts"] + table["changes"]
        }
        data_paths = files.list_matching_paths(
            self.spark, self.root, "[^_]*/" + "[0-9a-f]" * 32
        )
        return [
            path
            for path in data_paths
            if "/".join(path.split("/")[-2:]) not in referenced_folders
        ]

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Atomically commit the block's writes on exit. Nothing is committed if the block raises."""
        pending = Commit(
            self.spark, self.root, deepcopy(self.tables), deepcopy(self.marks)
        )
        version = self.version + 1
        yield pending
        if (pending.tables, pending.marks) == (self.tables, self.marks):
            return
        manifest = {
            "version": version,
            "tables": pending.tables,
            "marks": pending.marks,
        }
        try:
            files.publish(
                self.spark,
                f"{self.root}/_versions/{version:012d}.json",
                json.dumps(manifest).encode(),
            )
        except FileExistsError as error:
            raise RuntimeError(
                f"another job has changed {self.root} since it was opened"
            ) from error
        self.version, self.tables, self.marks = version, pending.tables, pending.marks
