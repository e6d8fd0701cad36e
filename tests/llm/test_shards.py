"""Tests for the sharded writers under data skew and worker failure. All rows are synthetic and failures are simulated."""

import os
import subprocess
import sys
from pathlib import Path
from random import Random

import pytest

from postings_mart.llm import queries
from postings_mart.llm.common import shards
from postings_mart.llm.token_files import read_token_files, write_token_files
from postings_mart.llm.warc import read_archives, write_archives
from tests.llm.corpus import documents, generate_text

ROWS, SHARDS = 1200, 12


def make_skewed_rows(hot_id: int | None) -> list[dict]:
    rng = Random(16)
    return [
        {"doc_id": n if n % 3 else hot_id, "text": generate_text(rng, 30)}
        for n in range(ROWS)
    ]


def sorted_doc_ids(rows: list[dict]) -> list[int | None]:
    return sorted(
        (row["doc_id"] for row in rows), key=lambda doc_id: (doc_id is not None, doc_id)
    )


@pytest.mark.parametrize("hot_id", [None, 600])
def test_token_files_distribute_hot_key_across_shards(spark, tmp_path, hot_id):
    rows = make_skewed_rows(hot_id)
    tokenizer_file = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    manifest_df = write_token_files(
        documents(spark, rows), str(tmp_path), tokenizer_file, 1, shard_count=SHARDS
    )
    assert max(entry.records for entry in manifest_df.collect()) < 2 * ROWS / SHARDS
    records = read_token_files(spark, str(tmp_path)).collect()
    assert [
        row.doc_id for row in sorted(records, key=lambda row: row.start)
    ] == sorted_doc_ids(rows)


@pytest.mark.parametrize("hot_id", [None, 600])
def test_archives_distribute_hot_key_across_shards(spark, tmp_path, hot_id):
    rows = make_skewed_rows(hot_id) * 2
    pages_df = documents(spark, rows).selectExpr(
        "doc_id AS page_id", "source AS url", "text AS html"
    )
    manifest_df = write_archives(
        pages_df, str(tmp_path), queries.CAPTURED_AT, shard_count=SHARDS
    )
    assert (
        max(entry.records for entry in manifest_df.collect()) < 2 * len(rows) / SHARDS
    )
    records = sorted(
        read_archives(spark, str(tmp_path)).collect(),
        key=lambda row: (row.file, row.offset),
    )
    assert [row.page_id for row in records] == sorted_doc_ids(rows)
    assert [row.refers_to_record for row in records[1::2]] == [
        row.record_id for row in records[::2]
    ]


def make_skewed_duplicate_rows(hot_id: int | None) -> list[dict]:
    text = generate_text(Random(17), 30)
    return [
        row | {"text": text} if row["doc_id"] == hot_id else row
        for row in make_skewed_rows(hot_id)
    ]


def test_token_files_distribute_duplicate_rows_across_shards(
    spark, as_if_large, tmp_path, monkeypatch
):
    rows = make_skewed_duplicate_rows(None)
    tokenizer_file = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)

    def write_and_read(session, name: str) -> tuple[int, list]:
        folder = str(tmp_path / name)
        manifest_df = write_token_files(
            documents(session, rows), folder, tokenizer_file, 1, shard_count=SHARDS
        )
        records = sorted(
            read_token_files(session, folder).collect(), key=lambda row: row.start
        )
        return max(entry.records for entry in manifest_df.collect()), records

    _, expected = write_and_read(spark, "light")
    monkeypatch.setattr(shards, "SHARD_BYTES", 10_000)
    max_records_per_file, records = write_and_read(as_if_large, "heavy")
    assert max_records_per_file < 2 * ROWS / SHARDS and records == expected


def test_archives_distribute_duplicate_pages_across_shards(
    spark, as_if_large, tmp_path, monkeypatch
):
    urls = [
        None,
        "https://example.com/a",
        "https://example.com/b",
        "https://example.com/c",
    ]
    rows = [
        row | {"source": urls[n % 4]}
        for n, row in enumerate(make_skewed_duplicate_rows(600))
    ]

    def write_and_read(
        session, name: str, rows: list[dict]
    ) -> tuple[dict[str, int], list]:
        pages_df = documents(session, rows).selectExpr(
            "doc_id AS page_id", "source AS url", "text AS html"
        )
        manifest_df = write_archives(
            pages_df, str(tmp_path / name), queries.CAPTURED_AT, shard_count=SHARDS
        )
        records_df = read_archives(session, str(tmp_path / name)).orderBy(
            "file", "offset"
        )
        return (
            dict(manifest_df.select("file", "records").collect()),
            records_df.drop("file", "offset").collect(),
        )

    _, expected = write_and_read(spark, "light", rows)
    monkeypatch.setattr(shards, "SHARD_BYTES", 10_000)
    records_per_file, records = write_and_read(as_if_large, "heavy", rows)
    assert max(records_per_file.values()) < 2 * ROWS / SHARDS and records == expected
    assert write_and_read(spark, "reversed", rows[::-1]) == (records_per_file, records)


def test_output_is_byte_identical_after_workers_crash_mid_write(tmp_path):
    command = [sys.executable, "-m", "tests.llm.dying_workers", str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parents[2], check=True, timeout=300)
    baseline_files, retried_files = (
        {
            path.name: path.is_file() and path.read_bytes()
            for path in (tmp_path / name).iterdir()
        }
        for name in ("calm", "troubled")
    )
    assert len(list(tmp_path.glob("died-*"))) == 2
    assert retried_files == baseline_files and len(baseline_files) > 4
