"""Validate each built-in query against its reference SQL, or in plain Python where SQL is insufficient."""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from postings_mart.cli import QUERIES
from tests.load_checks import (
    LOAD_CHECKS,
    index_by_job,
    latest_merged_hashes,
    expected_landing_hashes,
    posting_hash,
)
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_reference_query,
    drop_columns,
)


def _check_posting_content_hash(rows: list[dict], folder: Path) -> None:
    expected = [
        {
            "page_id": row["page_id"],
            "pos": row["pos"],
            "content_hash": posting_hash(json.loads(row["posting"])),
        }
        for row in run_reference_query("fetched", folder)
    ]
    assert_same_rows(rows, expected)


def _check_stream_repeat_suppression(rows: list[dict], folder: Path) -> None:
    rows_with_id = [
        row
        for row in run_reference_query("fetched", folder)
        if row["job_id"] is not None
    ]
    versions = {
        (row["source_name"], row["job_id"], posting_hash(json.loads(row["posting"])))
        for row in rows_with_id
    }
    assert sorted(tuple(row.values()) for row in rows) == sorted(versions)


def _check_posting_changes(rows: list[dict], folder: Path) -> None:
    new = latest_merged_hashes(run_reference_query("fetched", folder), folder)
    old = {
        job: row["content_hash"]
        for job, row in index_by_job(
            run_reference_query("current_landing", folder)
        ).items()
    }
    statuses = dict.fromkeys(old, "not_fetched") | dict.fromkeys(new, "new")
    statuses |= {
        job: "unchanged" if old[job] == new[job] else "changed"
        for job in old.keys() & new.keys()
    }
    expected = [
        (*job, old.get(job), new.get(job), status) for job, status in statuses.items()
    ]
    assert sorted(tuple(row.values()) for row in rows) == sorted(expected)


def _check_landing_load(rows: list[dict], folder: Path) -> None:
    stored_hashes = {
        job: row["content_hash"]
        for job, row in index_by_job(
            run_reference_query("current_landing", folder)
        ).items()
    }
    hashes = stored_hashes | expected_landing_hashes(folder)
    expected = [
        row | {"content_hash": hashes[job]}
        for job, row in index_by_job(
            run_reference_query("loaded_landing", folder)
        ).items()
    ]
    assert_same_rows(rows, drop_columns(expected, "raw_json"))


def _assert_same_ignoring_new_ids(
    rows: list[dict], expected: list[dict], folder: Path
) -> None:
    existing_ids = {
        row["staging_id"] for row in run_reference_query("job_measures", folder)
    }
    ids = [row["staging_id"] for row in rows]
    assert None not in ids and len(set(ids)) == len(ids)
    assert_same_rows(
        [
            row if row["staging_id"] in existing_ids else row | {"staging_id": None}
            for row in rows
        ],
        expected,
    )


def _check_approx_skill_reach(rows: list[dict], folder: Path) -> None:
    exact_by_skill = {
        row["skill"]: row for row in run_reference_query("exact_skill_reach", folder)
    }
    assert sorted(row["skill"] for row in rows) == sorted(exact_by_skill)
    for row in rows:
        expected = exact_by_skill[row["skill"]]
        assert row["skill_rows"] == expected["skill_rows"]
        for metric in ("jobs", "employers"):
            assert row[f"{metric}_estimate"] == pytest.approx(
                expected[metric], rel=0.05, abs=2
            )


def _check_approx_salary_quantiles(rows: list[dict], folder: Path) -> None:
    salaries_by_group = {
        (row["role"], row["work_mode"]): row["pay"]
        for row in run_reference_query("sorted_pay", folder)
    }
    assert sorted((row["role"], row["work_mode"]) for row in rows) == sorted(
        salaries_by_group
    )
    for row in rows:
        salaries = [
            round(value, 3)
            for value in salaries_by_group[row["role"], row["work_mode"]]
        ]
        assert row["postings"] == len(salaries)
        quantiles = {
            percentile: round(row[f"p{percentile}"], 3)
            for percentile in (10, 25, 50, 75, 90)
        }
        assert list(quantiles.values()) == sorted(quantiles.values())
        for percentile, value in quantiles.items():
            ranks = range(
                bisect_left(salaries, value) + 1, bisect_right(salaries, value) + 1
            )
            assert any(
                abs(rank - percentile * len(salaries) / 100) <= 0.01 * len(salaries) + 1
                for rank in ranks
            )


CUSTOM_CHECKS = LOAD_CHECKS | {
    "posting_content_hash": _check_posting_content_hash,
    "stream_repeat_suppression": _check_stream_repeat_suppression,
    "posting_changes": _check_posting_changes,
    "landing_load": _check_landing_load,
    "staging_upsert": lambda rows, folder: _assert_same_ignoring_new_ids(
        rows, run_reference_query("merged_staging", folder), folder
    ),
    "daily_ingest": lambda rows, folder: _assert_same_ignoring_new_ids(
        rows, run_reference_query("ingested_staging", folder), folder
    ),
    "approx_skill_reach": _check_approx_skill_reach,
    "approx_salary_quantiles": _check_approx_salary_quantiles,
}


def check_query(spark: SparkSession, name: str, folder: Path) -> list[dict]:
    rows = collect_rows(QUERIES[name](spark, str(folder)))
    if name in CUSTOM_CHECKS:
        CUSTOM_CHECKS[name](rows, folder)
    else:
        assert_same_rows(rows, run_reference_query(name, folder))
    return rows


def run_checks_concurrently(
    request: pytest.FixtureRequest, spark: SparkSession, folder: Path
) -> Iterator[dict[str, Future]]:
    """Run a test module's selected query checks in a thread pool, since a single query leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check_query, spark, name, folder) for name in query_names}
    pool.shutdown(cancel_futures=True)
