"""Builders for small search pages and landing rows. All postings are synthetic."""

import json
from pathlib import Path

from pyspark.sql import SparkSession

from postings_mart.schemas import FETCH_RUNS, SEARCH_PAGES
from postings_mart.sources.inputs import Inputs
from tests.support import parse_utc, write_table


def make_posting(job_id: int | None, title: str = "Data Analyst", **fields) -> dict:
    return {
        "jobId": job_id,
        "jobTitle": title,
        "jobDescription": "Python is essential.",
        **fields,
    }


def page(
    page_id: int, *postings: dict, fetched: str = "2026-03-10", **overrides
) -> dict:
    """Build a search page row, defaulting to page 1 of a run whose run_id equals page_id."""
    body = json.dumps({"totalResults": len(postings), "results": postings})
    row = {
        "page_id": page_id,
        "run_id": page_id,
        "source_name": "board_a",
        "page_no": 1,
        "http_status": 200,
    }
    return row | {"fetched_at": parse_utc(fetched), "body_json": body} | overrides


def run(run_id: int, started: str = "2026-03-10") -> dict:
    return {"run_id": run_id, "started_at": parse_utc(started)}


def make_landing_row(row_id: int, posting: dict, expires: str | None = None) -> dict:
    row = {
        "row_id": row_id,
        "source_name": "board_a",
        "job_id": str(posting["jobId"]),
        "raw_json": json.dumps(posting),
    }
    return row | {
        "content_hash": "0" * 64,
        "ingested_at": parse_utc("2026-03-01"),
        "expires_at": expires and parse_utc(expires),
    }


def make_inputs(
    spark: SparkSession, folder: Path, *pages: dict, runs: list[dict] | None = None
) -> Inputs:
    write_table(folder, SEARCH_PAGES, pages)
    write_table(folder, FETCH_RUNS, runs or [run(page["run_id"]) for page in pages])
    return Inputs(spark, str(folder))
