"""Helpers for building small tables and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from postings_mart.queries.statements import statement
from postings_mart.schemas import Table

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(columns: Mapping[str, str], rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema. Columns omitted from a row are null."""
    return spark.createDataFrame(arrow_table(table.columns, rows))


def write_table(
    folder: Path, table: Table, rows: Iterable[dict], name: str | None = None
) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table.columns, rows), folder / f"{name or table.name}.parquet"
    )


def _arrow_to_dicts(table: pa.Table) -> list[dict]:
    def normalize_timezone(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return [
        {name: normalize_timezone(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_rows(df: DataFrame) -> list[dict]:
    return _arrow_to_dicts(df.toArrow())


def values(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> list:
    """Evaluate an expression on a `text` column built from `texts` and return the results in input order."""
    table = arrow_table({"text": "string"}, ({"text": text} for text in texts))
    return [
        row["value"]
        for row in collect_rows(
            spark.createDataFrame(table).select(expression.alias("value"))
        )
    ]


class Database:
    """DuckDB views over a directory's Parquet files, which tests can replace between steps."""

    def __init__(self, data_dir: str | Path):
        self._connection = duckdb.connect()
        for path in Path(data_dir).glob("*.parquet"):
            self._connection.read_parquet(str(path)).create_view(path.stem)

    def rows(self, sql: str) -> list[dict]:
        return _arrow_to_dicts(self._connection.sql(sql).to_arrow_table())

    def replace(self, name: str, content: str | pa.Table) -> None:
        """Replace a table's contents with an Arrow table or the materialized result of a SQL query."""
        relation = (
            self._connection.sql(content)
            if isinstance(content, str)
            else self._connection.from_arrow(content)
        )
        relation.to_table(backing_table := f"stored_{uuid4().hex}")
        self._connection.table(backing_table).create_view(name)


def sql_rows(sql: str, data_dir: str | Path) -> list[dict]:
    return Database(data_dir).rows(sql)


def run_reference_query(name: str, data_dir: str | Path) -> list[dict]:
    return sql_rows(statement(name), data_dir)


def drop_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a tolerance."""

    def sort_rows(rows: DataFrame | list[dict]) -> list[dict]:
        def sort_key(row: dict) -> str:
            non_float_fields = {
                name: value
                for name, value in row.items()
                if not isinstance(value, float)
            }
            return json.dumps(non_float_fields, sort_keys=True, default=str)

        return sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return type(left) is type(right) and left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert (
            row.keys() == expected_row.keys()
        ), f"columns differ: {row.keys() ^ expected_row.keys()}"
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not values_match(row[name], expected_row[name])
        }
        assert not mismatches, f"(found, expected): {mismatches} in {expected_row}"
