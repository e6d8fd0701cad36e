"""Streams resume from their saved progress, and a batch that is run twice changes nothing."""

import shutil
from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path

import pytest

from postings_mart.plans.daily import daily_ingest
from postings_mart.plans.publishing import register_input_tables
from postings_mart.queries.context import FIXED_SETTINGS
from postings_mart.schemas import (
    JOB_DETAILS,
    JOB_SKILLS,
    RAW_JOBS,
    SEARCH_PAGES,
    STAGED_JOBS,
)
from postings_mart.sources.inputs import Inputs
from postings_mart.sources.warehouse import Warehouse
from postings_mart.streaming import daily, pages, skill_demand, staging
from tests.postings import make_inputs, make_landing_row, page, make_posting
from tests.support import parse_utc, collect_rows, write_table


@pytest.fixture
def inbox(spark, tmp_path) -> Inputs:
    return Inputs(spark, str(tmp_path / "inbox"))


@pytest.fixture
def deliver(inbox):
    numbers = count()

    def deliver(table, *rows):
        write_table(Path(inbox.path(table)), table, rows, name=f"file-{next(numbers)}")
        return inbox.stream(table)

    return deliver


def uncommit_last_batch(warehouse: Warehouse) -> None:
    """As if the job had died after publishing a batch, but before Spark had noted it as done."""
    streams = list(Path(warehouse.root).glob("_streams/*/commits"))
    assert streams
    for commits in streams:
        last = max(int(path.name) for path in commits.iterdir() if path.name.isdigit())
        for name in (str(last), f".{last}.crc"):
            (commits / name).unlink()


def read_sorted_rows(warehouse: Warehouse, name: str, *columns: str) -> list:
    return sorted(
        Warehouse(warehouse.spark, warehouse.root).read(name).select(*columns).collect()
    )


def test_postings_are_appended_exactly_once(warehouse, deliver):
    pages.ingest_pages(
        warehouse,
        deliver(SEARCH_PAGES, page(1, make_posting(1)), page(2, body_json="{")),
        FIXED_SETTINGS,
    )
    uncommit_last_batch(warehouse)
    pages.ingest_pages(
        warehouse,
        deliver(SEARCH_PAGES, page(3, make_posting(1), make_posting(2))),
        FIXED_SETTINGS,
    )

    assert read_sorted_rows(warehouse, pages.FETCHED_POSTINGS, "page_id", "pos") == [
        (1, 0),
        (3, 0),
        (3, 1),
    ]
    assert read_sorted_rows(
        warehouse, pages.QUARANTINED_STREAM_PAGES, "page_id", "fault"
    ) == [(2, "not_a_json_object")]


@pytest.mark.parametrize(
    "lost",
    ["_streams", "offsets commits sources"],
    ids=["all of it", "since the start"],
)
def test_lost_progress_stops_the_stream_instead_of_skipping_files(
    spark, warehouse, deliver, tmp_path, lost
):
    pages.ingest_pages(
        warehouse, deliver(SEARCH_PAGES, page(1, make_posting(1))), FIXED_SETTINGS
    )
    shutil.copytree(
        warehouse.root, tmp_path / "copy", ignore=shutil.ignore_patterns(*lost.split())
    )
    arrived = deliver(SEARCH_PAGES, page(2, make_posting(2)))
    for _ in range(2):
        with pytest.raises(Exception, match="progress of fetched_postings is lost"):
            pages.ingest_pages(
                Warehouse(spark, str(tmp_path / "copy")), arrived, FIXED_SETTINGS
            )


def test_pages_flow_into_staging_after_a_batch_run(
    spark, warehouse, inbox, deliver, tmp_path
):
    first = page(
        1, make_posting(1, "Data A"), make_posting(2, "Data A"), fetched="2026-03-05"
    )
    daily_ingest(
        warehouse,
        make_inputs(spark, tmp_path / "batch", first),
        replace(FIXED_SETTINGS, monitor=False),
    )
    ids = read_sorted_rows(warehouse, STAGED_JOBS.name, "job_id", "staging_id")

    changed = page(
        2,
        make_posting(1, "Data B"),
        make_posting(3, "Data C", jobDescription=None),
        make_posting(None),
    )
    daily.ingest_stream(
        warehouse,
        deliver(SEARCH_PAGES, changed, page(3, http_status=500)),
        inbox,
        FIXED_SETTINGS,
    )
    uncommit_last_batch(warehouse)
    late = page(
        4,
        *(make_posting(job, "Data Old", jobDescription="Tableau") for job in (1, 2, 3)),
        fetched="2026-03-01",
    )
    daily.ingest_stream(warehouse, deliver(SEARCH_PAGES, late), inbox, FIXED_SETTINGS)

    assert read_sorted_rows(warehouse, RAW_JOBS.name, "title") == [
        ("Data A",),
        ("Data B",),
        ("Data C",),
    ]
    staged = read_sorted_rows(
        warehouse, STAGED_JOBS.name, "job_id", "staging_id", "job_title"
    )
    assert [row.job_title for row in staged] == ["Data B", "Data A", "Data Old"]
    assert [row[:2] for row in staged[:2]] == ids
    assert (
        read_sorted_rows(warehouse, JOB_SKILLS.name, "skill")
        == [("python",)] * 2 + [("tableau",)] * 3
    )
    assert read_sorted_rows(warehouse, "quarantined_pages", "page_id") == [(3,)]
    assert read_sorted_rows(warehouse, "postings_without_id", "page_id", "pos") == [
        (2, 2)
    ]


def test_catching_up_does_not_transform_what_the_first_batch_sweeps(
    spark, warehouse, inbox, deliver
):
    history = [
        make_landing_row(job, make_posting(job, "Data Old"), expires="2026-03-02")
        for job in (1, 2)
    ]
    write_table(
        Path(inbox.folder),
        RAW_JOBS,
        [*history, make_landing_row(3, make_posting(3, "Data Live"))],
    )
    register_input_tables(warehouse, inbox, [RAW_JOBS])
    daily.ingest_stream(
        warehouse,
        deliver(SEARCH_PAGES, page(1, make_posting(2, "Data New"))),
        inbox,
        FIXED_SETTINGS,
    )

    staged = collect_rows(
        warehouse.read(STAGED_JOBS.name)
        .select("job_title", "ingested_at")
        .orderBy("job_title")
    )
    assert staged == [
        {"job_title": title, "ingested_at": parse_utc("2026-03-01")}
        for title in ("Data Live", "Data New")
    ]
    assert read_sorted_rows(warehouse, JOB_SKILLS.name, "job_id") == [
        ("1",),
        ("2",),
        ("3",),
    ]
    ever_written = spark.read.parquet(
        f"{warehouse.root}/{STAGED_JOBS.name}", recursiveFileLookup=True
    )
    assert ever_written.filter("job_title = 'Data Old'").isEmpty()


def test_a_change_in_streamed_landing_reaches_streamed_staging(
    warehouse, inbox, deliver
):
    for page_id, title in enumerate(["Data Analyst", "Senior Data Analyst"]):
        pages.upsert_landing(
            warehouse,
            deliver(SEARCH_PAGES, page(page_id, make_posting(1, title))),
            inbox,
            FIXED_SETTINGS,
        )
        staging.upsert_staging(
            warehouse,
            deliver(RAW_JOBS, *collect_rows(warehouse.read(RAW_JOBS.name))),
            inbox,
            FIXED_SETTINGS,
        )
        assert read_sorted_rows(warehouse, STAGED_JOBS.name, "job_title") == [(title,)]


def test_a_late_page_does_not_overwrite_newer_content(warehouse, inbox, deliver):
    deliver(
        SEARCH_PAGES,
        page(
            1,
            make_posting(1, "Data B"),
            make_posting(2, "Data B"),
            fetched="2026-03-02",
        ),
    )
    deliver(
        SEARCH_PAGES,
        page(
            2,
            make_posting(1, "Data A"),
            make_posting(3, "Data A"),
            fetched="2026-03-01",
        ),
    )
    deliver(
        SEARCH_PAGES,
        page(
            3, make_posting(2, "Data C"), make_posting(3, "Chef"), fetched="2026-03-03"
        ),
    )
    pages.upsert_landing(
        warehouse, inbox.stream(SEARCH_PAGES, files_per_batch=1), inbox, FIXED_SETTINGS
    )
    assert read_sorted_rows(warehouse, RAW_JOBS.name, "job_id", "title") == [
        ("1", "Data B"),
        ("2", "Data C"),
        ("3", "Data A"),
    ]

    version = warehouse.version
    uncommit_last_batch(warehouse)
    pages.upsert_landing(warehouse, inbox.stream(SEARCH_PAGES), inbox, FIXED_SETTINGS)
    assert warehouse.version == version


def test_a_swept_job_keeps_its_skills_and_is_not_brought_back_by_an_older_version(
    warehouse, inbox, deliver
):
    first = deliver(
        RAW_JOBS,
        make_landing_row(5, make_posting(1), "2026-03-01"),
        make_landing_row(6, make_posting(2), "2026-03-16"),
        make_landing_row(7, make_posting(3)),
    )
    staging.upsert_staging(warehouse, first, inbox, FIXED_SETTINGS)
    assert read_sorted_rows(warehouse, STAGED_JOBS.name, "job_id") == [("2",), ("3",)]

    uncommit_last_batch(warehouse)
    older = deliver(
        RAW_JOBS, make_landing_row(1, make_posting(1, jobDescription="Tableau"))
    )
    staging.upsert_staging(
        warehouse, older, inbox, replace(FIXED_SETTINGS, now=parse_utc("2026-03-17"))
    )
    assert read_sorted_rows(warehouse, STAGED_JOBS.name, "job_id") == [("3",)]
    skills = [("1", "python"), ("1", "tableau"), ("2", "python"), ("3", "python")]
    assert read_sorted_rows(warehouse, JOB_SKILLS.name, "job_id", "skill") == skills


def test_a_repeat_is_suppressed_after_a_restart_and_changed_content_passes(
    warehouse, deliver
):
    pages.deduplicate_posting_versions(
        warehouse,
        deliver(
            SEARCH_PAGES, page(1, make_posting(1), make_posting(1), make_posting(2))
        ),
        FIXED_SETTINGS,
    )
    uncommit_last_batch(warehouse)
    reordered = dict(reversed(make_posting(1).items()))
    pages.deduplicate_posting_versions(
        warehouse,
        deliver(
            SEARCH_PAGES,
            page(2, reordered, make_posting(2, "BI"), fetched="2020-01-01"),
        ),
        FIXED_SETTINGS,
    )
    assert read_sorted_rows(warehouse, pages.POSTING_VERSIONS, "job_id") == [
        ("1",),
        ("2",),
        ("2",),
    ]


def test_detail_answers_match_within_a_day_whichever_side_comes_first(
    warehouse, deliver
):
    def answer(call_id: int, job_id: str, time: str) -> dict:
        return {
            "call_id": call_id,
            "source_name": "board_a",
            "job_id": job_id,
            "fetched_at": parse_utc(time),
        }

    noon = "2026-03-10T12:00"
    too_early = "2026-03-10T11:59:59"
    just_in_time = "2026-03-11T12:00"
    too_late = "2026-03-11T12:00:00.000001"
    for arrived, answers in (
        (
            page(1, make_posting(1), fetched=noon),
            [answer(1, "2", noon), answer(2, "1", too_early)],
        ),
        (
            page(2, make_posting(2), fetched=noon),
            [
                answer(1, "2", noon),
                answer(3, "1", just_in_time),
                answer(4, "1", too_late),
            ],
        ),
    ):
        sides = deliver(SEARCH_PAGES, arrived), deliver(JOB_DETAILS, *answers)
        pages.match_details(warehouse, *sides, FIXED_SETTINGS)
    assert read_sorted_rows(warehouse, pages.DETAIL_MATCHES, "page_id", "call_id") == [
        (1, 3),
        (2, 1),
    ]
    assert read_sorted_rows(warehouse, pages.DETAIL_CALLS, "call_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_late_skill_rows_count_on_their_own_day(warehouse, deliver):
    def row(job_id: str, skill: str, day: int) -> dict:
        return {
            "source_name": "board_a",
            "job_id": job_id,
            "skill": skill,
            "extracted_at": parse_utc(f"2026-03-{day:02}T23:00"),
        }

    first = [row("1", "sql", 1), row("1", "sql", 10)]
    second = [row("2", " SQL", 1), row("1", "SQL", 10), row("1", "sql", 8)]
    for rows in (first, second):
        skill_demand.count_skill_demand(warehouse, deliver(JOB_SKILLS, *rows))
        uncommit_last_batch(warehouse)
    expected = [(date(2026, 3, 1), 2), (date(2026, 3, 8), 1), (date(2026, 3, 10), 1)]
    assert (
        read_sorted_rows(
            warehouse, skill_demand.DAILY_SKILL_DEMAND, "extracted_date", "jobs"
        )
        == expected
    )
