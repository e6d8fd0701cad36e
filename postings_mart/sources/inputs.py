"""Batch and streaming readers for input tables, using their declared schemas."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postings_mart.functions.basics import nested_literal
from postings_mart.schemas import BLOCKED_JOBS, JOB_DETAILS, Table, ddl
from postings_mart.sources import files
from postings_mart.sources.starter_rules import STARTER_ROWS

log = logging.getLogger(__name__)

# Page files have one JSON line per page. The response is stored as a string in body_json, so a malformed response
# still matches the schema. An unparseable line means the file itself is corrupt, and fails the job.
FORMATS = {
    "parquet": {},
    "json": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
        "mode": "FAILFAST",
    },
}

_DEFAULT_ROWS = STARTER_ROWS | {BLOCKED_JOBS.name: [], JOB_DETAILS.name: []}


@dataclass(frozen=True)
class Inputs:
    """A folder with a file or subfolder `<table>.parquet` or `<table>.json` for each input table.

    Missing rule tables default to the starter rules. Missing job details and blocked jobs tables are treated as empty.
    """

    spark: SparkSession
    folder: str

    def path(self, table: Table, file_format: str = "parquet") -> str:
        return f"{self.folder}/{table.name}.{file_format}"

    def format_of(self, table: Table) -> str | None:
        return next(
            (fmt for fmt in FORMATS if files.exists(self.spark, self.path(table, fmt))),
            None,
        )

    def require(self, *tables: Table) -> None:
        missing = [table.name for table in tables if not self.format_of(table)]
        if missing:
            raise FileNotFoundError(
                f"{self.folder} lacks the tables: {', '.join(missing)}"
            )

    def read(self, table: Table) -> DataFrame:
        file_format = self.format_of(table)
        if file_format:
            return self.spark.read.load(
                self.path(table, file_format),
                file_format,
                ddl(table.columns),
                **FORMATS[file_format],
            )
        if table.name not in _DEFAULT_ROWS:
            self.require(table)
        if table.name in STARTER_ROWS:
            log.info(
                "%s has no table %s, so the starter rules apply",
                self.folder,
                table.name,
            )
        else:
            log.warning(
                "%s has no table %s, so it counts as empty", self.folder, table.name
            )
        return create_local_dataframe(
            self.spark, _DEFAULT_ROWS[table.name], ddl(table.columns)
        )

    def read_spread(self, table: Table) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning only if it has too few partitions to use the cores."""
        df = self.read(table)
        num_cores = self.spark.sparkContext.defaultParallelism
        return (
            df
            if 2 * df.rdd.getNumPartitions() > num_cores
            else df.repartition(num_cores, table.row_id)
        )

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, discovering new files recursively under its subfolder."""
        self.require(table)
        file_format = self.format_of(table)
        rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        options = {"recursiveFileLookup": "true", **FORMATS[file_format], **rate_limit}
        return self.spark.readStream.load(
            self.path(table, file_format), file_format, ddl(table.columns), **options
        )

    def write(self, table: Table, df: DataFrame, file_format: str = "parquet") -> None:
        """Append rows to an input table as new files, as a fetcher would."""
        df.write.options(**FORMATS[file_format]).save(
            self.path(table, file_format), file_format, "append"
        )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike `createDataFrame`, it runs no Python task and has a known size."""
    column_names = StructType.fromDDL(schema).names
    records = nested_literal(
        [dict(zip(column_names, row)) for row in rows], f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))
