"""Tests for batch job guarantees: safe restarts, quarantined rows, settings and data quality checks."""

import json
from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from postings_mart.operators import facts
from postings_mart.plans import (
    backfill,
    maintenance,
    monitoring,
    repairs,
    staging,
    star_schema,
)
from postings_mart.plans.daily import daily_ingest
from postings_mart.plans.publishing import register_input_tables
from postings_mart.queries.context import FIXED_SETTINGS
from postings_mart.schemas import (
    BLOCKED_JOBS,
    FETCH_RUNS,
    JOB_DETAILS,
    JOB_SKILLS,
    LABEL_COLUMNS,
    LAYERS,
    RAW_JOBS,
    REJECTED_TITLES,
    SEARCH_PAGES,
    STAGED_JOBS,
)
from postings_mart.settings import TitleRules
from postings_mart.sources import files
from postings_mart.sources.inputs import Inputs
from postings_mart.sources.scratch import get_scratch_root
from postings_mart.sources.warehouse import Warehouse
from tests.postings import make_inputs, make_landing_row, page, make_posting, run
from tests.support import (
    assert_same_rows,
    parse_utc,
    make_df,
    collect_rows,
    write_table,
)


class SimulatedCrash(Exception):
    pass


def fail_every_other_commit(monkeypatch):
    original_publish = files.publish
    call_counter = count()

    def flaky_publish(*args):
        if next(call_counter) % 2:
            raise SimulatedCrash
        original_publish(*args)

    monkeypatch.setattr(files, "publish", flaky_publish)


def read_column_by_job(warehouse, table, column) -> dict:
    return {
        row["job_id"]: row[column]
        for row in collect_rows(warehouse.read(table.name).select("job_id", column))
    }


@pytest.fixture
def odd(spark, odd_tables) -> Inputs:
    return Inputs(spark, str(odd_tables))


@pytest.fixture
def adopted(warehouse, odd) -> Warehouse:
    register_input_tables(warehouse, odd, LAYERS)
    return warehouse


def test_incremental_staging_processes_only_new_and_backfilled_rows(
    spark, warehouse, tmp_path
):
    settings = replace(FIXED_SETTINGS, monitor=False, restage_all=False)
    initial_inputs = make_inputs(
        spark,
        tmp_path / "today",
        page(1, make_posting(1), make_posting(2, expirationDate="15/03/2026")),
    )
    assert daily_ingest(warehouse, initial_inputs, settings)["staged"] == 2

    next_day_settings = replace(settings, now=parse_utc("2026-03-16"))
    counts = daily_ingest(
        warehouse,
        make_inputs(spark, tmp_path / "later", page(2, make_posting(3))),
        next_day_settings,
    )
    assert (counts["staged"], counts["skill_matches"], counts["expired"]) == (1, 1, 1)

    backfill_inputs = make_inputs(spark, tmp_path / "past", page(3, make_posting(4)))
    backfill.backfill(
        warehouse,
        backfill_inputs,
        next_day_settings,
        date(2026, 3, 10),
        date(2026, 3, 10),
    )
    staging.stage(warehouse, backfill_inputs, next_day_settings)
    assert read_column_by_job(warehouse, STAGED_JOBS, "job_title").keys() == {
        "1",
        "3",
        "4",
    }
    assert read_column_by_job(warehouse, JOB_SKILLS, "skill").keys() == {
        "1",
        "2",
        "3",
        "4",
    }


def test_ingest_with_missing_inputs_fails_before_writing(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="fetch_runs, search_pages"):
        daily_ingest(warehouse, Inputs(spark, str(tmp_path)), FIXED_SETTINGS)
    assert warehouse.version == 0


def test_backfill_resumes_after_crash_and_handles_out_of_order_dates(
    spark, warehouse, tmp_path, monkeypatch
):
    pages = [
        page(
            n,
            make_posting(1, f"Data {n}"),
            make_posting(2, f"BI {n}", expirationDate="2026-03-02"),
        )
        for n in range(1, 5)
    ]
    inputs = make_inputs(
        spark, tmp_path, *pages, runs=[run(n, f"2026-03-0{n}") for n in range(1, 5)]
    )

    def run_backfill(start_day: int, end_day: int) -> int:
        return backfill.backfill(
            warehouse,
            inputs,
            FIXED_SETTINGS,
            date(2026, 3, start_day),
            date(2026, 3, end_day),
            days_per_step=2,
        )

    assert run_backfill(4, 4) == 1
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_every_other_commit(patch)
        run_backfill(1, 4)
    assert (run_backfill(1, 4), run_backfill(1, 4)) == (1, 0)
    assert read_column_by_job(warehouse, RAW_JOBS, "title") == {
        "1": "Data 4",
        "2": "BI 2",
    }
    assert sorted(backfill.runs_per_job(warehouse).drop("source_name").collect()) == [
        ("1", 1, 4, 4),
        ("2", 1, 2, 2),
    ]


def test_rebuild_applies_custom_rules_and_reports_invalid_values(
    spark, warehouse, tmp_path
):
    rows = [
        make_landing_row(1, make_posting(1, "Head Chef", applications="9+")),
        make_landing_row(2, make_posting(2)),
        make_landing_row(3, {"jobId": 3}),
    ]
    write_table(tmp_path, RAW_JOBS, rows)
    inputs = Inputs(spark, str(tmp_path))
    register_input_tables(warehouse, inputs, [RAW_JOBS])

    staging.rebuild_staging(
        warehouse,
        inputs,
        replace(
            FIXED_SETTINGS, titles=TitleRules(["chef"]), roles={"Kitchen": ["chef"]}
        ),
    )
    assert read_column_by_job(warehouse, STAGED_JOBS, "job_role_category") == {
        "1": "Kitchen"
    }
    assert warehouse.read(STAGED_JOBS.name).columns == list(STAGED_JOBS.columns)
    assert warehouse.read(staging.UNREADABLE_VALUES).collect() == [
        ("board_a", "1", ["applications"])
    ]

    staging.validate_landed_values(warehouse, inputs.read(RAW_JOBS))
    assert warehouse.read(staging.QUARANTINED_POSTINGS).collect() == [
        (1, ["applications"], rows[0]["raw_json"])
    ]


def test_skill_upsert_preserves_existing_ids_and_levels(adopted, odd):
    columns = ("skill_row_id", *JOB_SKILLS.key, "importance_level", "proficiency_level")
    rows_before = set(adopted.read(JOB_SKILLS.name).select(*columns).collect())
    with adopted.commit() as commit:
        merged = staging.upsert_skills(commit, odd, FIXED_SETTINGS)
    assert merged.figures["updated"] and merged.figures["inserted"]
    assert (
        set(merged.rows.filter("action != 'inserted'").select(*columns).collect())
        <= rows_before
    )
    assert merged.rows.select("skill_row_id").distinct().count() == merged.count


def test_restage_warns_on_malformed_profiles_and_supports_reading_by_profile(
    adopted, odd, caplog
):
    result = staging.restage_with_profiles(adopted, odd, FIXED_SETTINGS)
    assert (
        "profile 'broken': skill_groups is malformed" in caplog.text
        and "'plain'" not in caplog.text
    )
    assert_same_rows(
        adopted.read(staging.PROFILE_JOBS, profile_name=""),
        result.rows.filter("profile_name = ''"),
    )


def test_expiry_cleanup_is_optional_and_idempotent(adopted):
    other_tables = {
        table.name: adopted.tables[table.name] for table in (RAW_JOBS, JOB_SKILLS)
    }
    rows_before = collect_rows(adopted.read(STAGED_JOBS.name))
    unexpired_rows = [
        row
        for row in rows_before
        if not row["expires_at"] or row["expires_at"] >= FIXED_SETTINGS.now
    ]

    assert (
        maintenance.delete_expired(
            adopted, replace(FIXED_SETTINGS, sweep_expired=False)
        )
        == 0
    )
    assert (
        maintenance.delete_expired(adopted, FIXED_SETTINGS)
        == len(rows_before) - len(unexpired_rows)
        > 0
    )
    assert maintenance.delete_expired(adopted, FIXED_SETTINGS) == 0
    assert_same_rows(adopted.read(STAGED_JOBS.name), unexpired_rows)
    assert other_tables.items() <= adopted.tables.items()


def test_duplicate_count_is_read_only_and_deduplication_is_idempotent(adopted):
    duplicate_counts = maintenance.count_duplicates(adopted)
    assert all(duplicate_counts.values()) and adopted.version == 1

    assert {
        name: result.figures["removed"]
        for name, result in maintenance.remove_duplicates(adopted).items()
    } == duplicate_counts
    assert not any(maintenance.count_duplicates(adopted).values())
    paths_before = set(Path(adopted.root).rglob("*"))
    assert not any(
        result.figures["removed"]
        for result in maintenance.remove_duplicates(adopted).values()
    )
    assert set(Path(adopted.root).rglob("*")) == paths_before
    assert [adopted.read(table.name).columns for table in LAYERS] == [
        list(table.columns) for table in LAYERS
    ]


def test_quality_reports_warn_without_modifying_source_tables(adopted, caplog):
    tables_before = dict(adopted.tables)
    monitoring.write_quality_reports(adopted)
    assert "look cut" in caplog.text and "cleanup is recommended" in caplog.text
    assert tables_before.items() <= adopted.tables.items()


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda fact_df: fact_df.withColumn("source_key", F.lit(999)), "dim_source"),
        (lambda fact_df: fact_df.filter("staging_id > 0"), "staged rows"),
    ],
)
def test_star_schema_is_not_published_when_validation_fails(
    adopted, monkeypatch, damage, complaint
):
    original_fact_jobs = facts.fact_jobs
    monkeypatch.setattr(
        facts, "fact_jobs", lambda *args: damage(original_fact_jobs(*args))
    )
    with pytest.raises(RuntimeError, match=complaint):
        star_schema.build_star_schema(adopted, adopted, FIXED_SETTINGS)
    assert Warehouse(adopted.spark, adopted.root).tables.keys() == {
        table.name for table in LAYERS
    }


def test_salary_audit_supports_reading_by_band(adopted):
    audit_df = star_schema.refresh_salary_audit(adopted, FIXED_SETTINGS).rows
    for key in (1, None):
        band_rows = collect_rows(
            adopted.read(star_schema.SALARY_AUDIT, salaryband_key=key)
        )
        assert band_rows
        assert_same_rows(
            band_rows, audit_df.filter(F.col("salaryband_key").eqNullSafe(key))
        )


def test_employer_surrogate_keys_are_stable(spark, warehouse):
    def add_employers(*employer_ids: int) -> list:
        jobs_df = make_df(
            spark,
            STAGED_JOBS,
            [{"employer_id": n, "employer_name": "Firm"} for n in employer_ids],
        )
        return sorted(
            star_schema.extend_employers(warehouse, jobs_df)
            .rows.drop("employer_name")
            .collect()
        )

    assert add_employers() == []
    assert add_employers(50) == [(1, 50, True)]
    assert add_employers(30, 10) == [(1, 50, False), (2, 10, True), (3, 30, True)]
    assert add_employers(30, 10) == [(1, 50, False), (2, 10, False), (3, 30, False)]


def test_ingest_skips_unchanged_postings_and_cleans_up_scratch_files(
    spark, warehouse, tmp_path
):
    settings = replace(FIXED_SETTINGS, skip_unchanged=True)
    scratch_root = Path(get_scratch_root(spark))
    scratch_before = set(scratch_root.rglob("part-*"))
    daily_ingest(
        warehouse,
        make_inputs(
            spark, tmp_path / "first", page(1, make_posting(1), make_posting(2))
        ),
        settings,
    )
    assert set(scratch_root.rglob("part-*")) <= scratch_before

    next_day_inputs = make_inputs(
        spark,
        tmp_path / "second",
        page(2, make_posting(1), make_posting(2, "BI Lead"), make_posting(3)),
    )
    next_day_settings = replace(settings, now=parse_utc("2026-03-16"), monitor=False)
    counts = daily_ingest(warehouse, next_day_inputs, next_day_settings)
    assert [
        counts[name] for name in ("new", "changed", "unchanged", "landed", "staged")
    ] == [1, 1, 1, 2, 2]
    assert read_column_by_job(warehouse, STAGED_JOBS, "updated_at") == {
        "1": FIXED_SETTINGS.now,
        "2": next_day_settings.now,
        "3": next_day_settings.now,
    }

    tables_before = {table.name: warehouse.tables[table.name] for table in LAYERS}
    assert daily_ingest(warehouse, next_day_inputs, next_day_settings)["unchanged"] == 3
    assert tables_before.items() <= warehouse.tables.items()


def test_description_repair_skill_level_backfill_and_purge(spark, warehouse, tmp_path):
    inputs = make_inputs(
        spark,
        tmp_path,
        page(1, make_posting(1), make_posting(2), make_posting(3, "BI Lead")),
    )
    daily_ingest(warehouse, inputs, replace(FIXED_SETTINGS, monitor=False))
    staging_ids = read_column_by_job(warehouse, STAGED_JOBS, "staging_id")

    full_text = "Python would be a plus. " * 30
    write_table(
        tmp_path,
        JOB_DETAILS,
        [{"source_name": "board_a", "job_id": "1", "job_description": full_text}],
    )
    assert repairs.repair_descriptions(warehouse, inputs, FIXED_SETTINGS)[0] == {
        "enriched": 1,
        "no_detail": 2,
        "staged": 1,
    }
    assert (
        read_column_by_job(warehouse, STAGED_JOBS, "job_description")["1"]
        == full_text.strip()
    )

    assert repairs.backfill_skill_levels(warehouse, inputs, FIXED_SETTINGS).figures == {
        "rated": 3
    }
    levels = read_column_by_job(warehouse, JOB_SKILLS, "importance_level")
    assert levels == {"1": "nice_to_have", "2": "essential", "3": "essential"}

    blocked_df = make_df(spark, BLOCKED_JOBS, [{"job_id": "2"}] * 2)
    strict_settings = replace(FIXED_SETTINGS, titles=TitleRules(["data"]))
    assert maintenance.purge_excluded(warehouse, blocked_df, strict_settings)[0] == {
        "blocked": {"raw_jobs": 1, "staged_jobs": 1, "job_skills": 1},
        "title": {"staged_jobs": 1, "job_skills": 1},
    }
    assert [
        sorted(read_column_by_job(warehouse, table, "source_name")) for table in LAYERS
    ] == [["1", "3"], ["1"], ["1"]]
    assert read_column_by_job(warehouse, STAGED_JOBS, "staging_id") == {
        "1": staging_ids["1"]
    }
    assert maintenance.purge_excluded(warehouse, blocked_df, strict_settings)[0] == {}


def test_append_evolves_staging_schema_and_rebuild_reports_dropped_rows(
    spark, warehouse, tmp_path
):
    def make_staged_df(staging_id: int, **labels):
        row = {
            "staging_id": staging_id,
            "source_name": "board_a",
            "job_id": str(staging_id),
            **labels,
        }
        return make_df(spark, STAGED_JOBS, [row])

    with warehouse.commit() as commit:
        commit.replace(STAGED_JOBS.name, make_staged_df(1).drop(*LABEL_COLUMNS))
        commit.replace(
            RAW_JOBS.name,
            make_df(spark, RAW_JOBS, [make_landing_row(9, make_posting(2))]),
        )
    staging.append_staged_rows(warehouse, make_staged_df(2, seniority_level="lead"))
    assert read_column_by_job(warehouse, STAGED_JOBS, "seniority_level") == {
        "1": None,
        "2": "lead",
    }

    rebuilt = staging.rebuild_staging(
        warehouse, Inputs(spark, str(tmp_path)), FIXED_SETTINGS
    )
    assert rebuilt.figures == {"staged": 1, "dropped": 1, "unreadable": 0}
