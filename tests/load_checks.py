"""Validate queries that chain several loads by running each step's reference SQL in order against DuckDB tables."""

import hashlib
import json
import re
from collections.abc import Callable
from pathlib import Path

from postings_mart.queries.context import FIXED_SETTINGS
from postings_mart.queries.statements import statement
from postings_mart.schemas import RAW_JOBS
from tests.support import (
    Database,
    arrow_table,
    assert_same_rows,
    run_reference_query,
    drop_columns,
)

DETAIL_FIELDS = {
    "contractType": "contract_type",
    "fullTime": "full_time",
    "partTime": "part_time",
    "salaryType": "salary_type",
}
NOW = "TIMESTAMPTZ '2026-03-15 00:00:00+00'"
JOB_KEY_SQL = "source_name, job_id"
SKILL_COUNTS_SQL = (
    f"(SELECT {JOB_KEY_SQL}, count(*) AS skills FROM job_skills GROUP BY ALL)"
)


def posting_hash(posting: dict) -> str:
    return hashlib.sha256(
        json.dumps(posting, sort_keys=True, separators=(",", ":")).encode()
    ).hexdigest()


def index_by_job(rows: list[dict]) -> dict[tuple, dict]:
    return {(row["source_name"], row["job_id"]): row for row in rows}


def _merge_details(posting_json: str, enrichment: dict) -> dict:
    if enrichment["outcome"] != "enriched":
        return json.loads(posting_json)
    description_patch = (
        {}
        if enrichment["job_description"] is None
        else {"jobDescription": enrichment["job_description"]}
    )
    return (
        json.loads(posting_json)
        | {name: enrichment[column] for name, column in DETAIL_FIELDS.items()}
        | description_patch
    )


def latest_merged_hashes(postings: list[dict], folder: Path) -> dict[tuple, str]:
    enrichments = {
        (row["page_id"], row["pos"]): row
        for row in run_reference_query("detail_enrichment", folder)
    }
    sorted_postings = sorted(
        postings, key=lambda row: (row["fetched_at"], row["page_id"], row["pos"])
    )
    latest = index_by_job([row for row in sorted_postings if row["job_id"] is not None])
    merged = {
        job_key: _merge_details(row["posting"], enrichments[row["page_id"], row["pos"]])
        for job_key, row in latest.items()
    }
    return {job_key: posting_hash(posting) for job_key, posting in merged.items()}


def expected_landing_hashes(folder: Path) -> dict[tuple, str]:
    window_page_ids = {
        row["page_id"] for row in run_reference_query("page_window", folder)
    }
    window_postings = [
        row
        for row in run_reference_query("shaped_postings", folder)
        if row["page_id"] in window_page_ids
    ]
    return latest_merged_hashes(
        [row for row in window_postings if row["verdict"] == "admitted"], folder
    )


def _load_landing(db: Database, rewrite_sql: Callable[[str], str] = str) -> None:
    columns = "row_number() OVER () AS row_id, * EXCLUDE (action, job_description), '' AS content_hash"
    db.replace(
        "raw_jobs",
        rewrite_sql(f"SELECT {columns} FROM ({statement('loaded_landing')})"),
    )


def _merge_staging(
    db: Database,
    rewrite_sql: Callable[[str], str] = str,
    new_ids: int = 10**15,
    sweep: bool = True,
) -> None:
    skill_columns = "row_number() OVER () AS skill_row_id, * EXCLUDE (action), '' AS importance_level, '' AS proficiency_level"
    db.replace(
        "job_skills",
        rewrite_sql(f"SELECT {skill_columns} FROM ({statement('job_skills_upsert')})"),
    )
    job_columns = f"* EXCLUDE (action) REPLACE (coalesce(staging_id, {new_ids} + row_number() OVER ()) AS staging_id)"
    retention_filter = f"NOT {sweep} OR expires_at IS NULL OR expires_at >= {NOW}"
    db.replace(
        "staged_jobs",
        rewrite_sql(
            f"SELECT {job_columns} FROM ({statement('merged_staging')}) WHERE {retention_filter}"
        ),
    )


def _with_skill_counts(db: Database, jobs_relation: str = "staged_jobs") -> list[dict]:
    columns = "* EXCLUDE (skills), coalesce(skills, 0) AS skill_rows"
    return db.rows(
        f"SELECT {columns} FROM {jobs_relation} LEFT JOIN {SKILL_COUNTS_SQL} USING ({JOB_KEY_SQL})"
    )


def _assert_same_up_to_new_ids(rows: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match: existing staging IDs must be equal, and new IDs must map one-to-one."""
    assert_same_rows(
        drop_columns(rows, "staging_id"), drop_columns(expected, "staging_id")
    )
    actual_ids = {
        (row.get("day_no"), row["source_name"], row["job_id"]): row["staging_id"]
        for row in rows
    }
    id_pairs = {
        (
            actual_ids[row.get("day_no"), row["source_name"], row["job_id"]],
            row["staging_id"],
        )
        for row in expected
    }
    assert (
        len(id_pairs)
        == len({actual_id for actual_id, _ in id_pairs})
        == len({expected_id for _, expected_id in id_pairs})
    )
    assert all(
        actual_id == expected_id or actual_id is not None and expected_id > 10**15
        for actual_id, expected_id in id_pairs
    )


def _check_two_day_ingest(rows: list[dict], folder: Path) -> None:
    db, expected = Database(folder), []
    db.replace("all_runs", "FROM fetch_runs")
    for day_no, run_date, operator in [(1, "2026-03-14", "<"), (2, "2026-03-15", ">=")]:

        def replace_run_date(sql: str, run_date: str = run_date) -> str:
            return sql.replace("2026-03-15", run_date)

        db.replace(
            "fetch_runs",
            f"FROM all_runs WHERE started_at {operator} TIMESTAMPTZ '2026-03-14 00:00:00+00'",
        )
        _load_landing(db, replace_run_date)
        _merge_staging(db, replace_run_date, new_ids=day_no * 10**15)
        expected += [{"day_no": day_no} | row for row in _with_skill_counts(db)]
    _assert_same_up_to_new_ids(rows, expected)


def _check_changed_only_ingest(rows: list[dict], folder: Path) -> None:
    existing = index_by_job(run_reference_query("current_landing", folder))
    incoming_hashes = expected_landing_hashes(folder)
    landed = {
        job_key: ("not_loaded", row["content_hash"], row["ingested_at"])
        for job_key, row in existing.items()
    }
    for job_key, digest in incoming_hashes.items():
        if job_key in existing and existing[job_key]["content_hash"] == digest:
            landed[job_key] = "unchanged", *landed[job_key][1:]
        else:
            landed[job_key] = (
                "changed" if job_key in existing else "new",
                digest,
                FIXED_SETTINGS.now,
            )
    columns = dict.fromkeys(
        ["source_name", "job_id", "status", "content_hash"], "string"
    ) | {"landed_at": "timestamp"}

    db = Database(folder)
    db.replace(
        "landed",
        arrow_table(
            columns,
            (
                dict(zip(columns, job_key + values))
                for job_key, values in landed.items()
            ),
        ),
    )
    _load_landing(db)
    changes_sql = "FROM landed WHERE status IN ('new', 'changed')"
    db.replace(
        "raw_jobs", f"FROM raw_jobs SEMI JOIN ({changes_sql}) USING ({JOB_KEY_SQL})"
    )
    _merge_staging(db)
    joined_rows = _with_skill_counts(
        db, f"(FROM landed FULL JOIN staged_jobs USING ({JOB_KEY_SQL}))"
    )
    _assert_same_up_to_new_ids(
        rows, [row | {"status": row["status"] or "not_loaded"} for row in joined_rows]
    )


def _check_profile_ingest(rows: list[dict], folder: Path) -> None:
    db = Database(folder)
    rules = db.rows(
        f"FROM ({statement('rule_profile_terms')}) WHERE profile_name = 'engineering'"
    )

    def build_title_predicate(setting: str) -> str:
        terms = "|".join(
            re.escape(rule["term"]) for rule in rules if rule["setting"] == setting
        )
        return rf"regexp_matches(lower(title), '(^|[^\pL\pN_])({terms})([^\pL\pN_]|$)')"

    def replace_title_filter(sql: str) -> str:
        status_sql = f"if({build_title_predicate('title_include')} AND NOT {build_title_predicate('title_exclude')}, 'kept', 'dropped')"
        return sql.replace(statement("title_verdict"), status_sql)

    existing_skills = db.rows(
        f"SELECT {JOB_KEY_SQL}, list(skill) AS skills FROM job_skills GROUP BY ALL"
    )
    _load_landing(db, replace_title_filter)
    restaged = index_by_job(
        db.rows(
            f"FROM ({statement('restage_with_profiles')}) WHERE profile_name = 'engineering'"
        )
    )
    _merge_staging(db, replace_title_filter)
    expected = index_by_job(db.rows("FROM staged_jobs"))
    existing = index_by_job(existing_skills)
    for job_key, row in expected.items():
        row["job_role_category"] = restaged.get(job_key, row)["job_role_category"]
        row["skills"] = sorted(
            {
                skill
                for lookup in (existing, restaged)
                if job_key in lookup
                for skill in lookup[job_key]["skills"]
            }
        )
    _assert_same_up_to_new_ids(rows, list(expected.values()))


def _check_warehouse_reports(rows: list[dict], folder: Path) -> None:
    db, expected = Database(folder), []
    _load_landing(db)
    _merge_staging(db)
    for report, member_col, count_col, share_col in [
        ("skill_counts", "skill", "jobs", "job_share"),
        ("category_coverage", "category", "jobs", "coverage"),
        ("salary_band_distribution", "band_label", "postings", "posting_share"),
        ("employer_market", "employer_id", "jobs", "market_share"),
        ("location_market", "place", "jobs", "flexible_share"),
    ]:
        columns = f"'{report}' AS report, {member_col}::VARCHAR AS member, {count_col} AS jobs, {share_col} AS share"
        expected += db.rows(f"SELECT {columns} FROM ({statement(report)})")
    assert_same_rows(rows, expected)


def _check_description_repair(rows: list[dict], folder: Path) -> None:
    db = Database(folder)
    db.replace("raw_jobs", statement("current_landing"))
    json_objects_sql = (
        f"FROM ({statement('landed_texts')}) WHERE json_type(posting) = 'OBJECT'"
    )
    fetched_sql = f"SELECT *, row_id AS page_id, 0 AS pos {json_objects_sql}"
    enrichments = db.rows(
        statement("detail_enrichment").replace(statement("fetched"), fetched_sql)
    )
    enrichment_by_row_id = {
        enrichment["page_id"]: enrichment for enrichment in enrichments
    }
    landed = []
    for row in db.rows("FROM raw_jobs"):
        enrichment = enrichment_by_row_id.get(
            row["row_id"], {"outcome": "not_needed", "job_description": None}
        )
        if enrichment["outcome"] == "enriched":
            posting = _merge_details(row["raw_json"], enrichment)
            row |= {
                "raw_json": json.dumps(posting),
                "content_hash": posting_hash(posting),
                "ingested_at": FIXED_SETTINGS.now,
            }
        landed.append(
            row
            | {
                "outcome": enrichment["outcome"],
                "landed_description": enrichment["job_description"],
            }
        )

    columns = RAW_JOBS.columns | {"outcome": "string", "landed_description": "string"}
    db.replace("landed", arrow_table(columns, landed))
    db.replace("raw_jobs", "FROM landed WHERE outcome = 'enriched'")
    _merge_staging(db, sweep=False)
    landed_sql = f"(SELECT {JOB_KEY_SQL}, outcome, landed_description, content_hash, ingested_at AS landed_at FROM landed)"
    _assert_same_up_to_new_ids(
        rows,
        _with_skill_counts(
            db, f"(FROM {landed_sql} LEFT JOIN staged_jobs USING ({JOB_KEY_SQL}))"
        ),
    )


def _check_stream_daily_ingest(rows: list[dict], folder: Path) -> None:
    db = Database(folder)
    merged_fields = DETAIL_FIELDS | {"jobDescription": "job_description"}
    patch = ", ".join(
        f"'{name}', {column}"
        for name, column in merged_fields.items()
        if name != "salaryType"
    )
    versions_sql = f"""
        SELECT row_number() OVER (ORDER BY fetched_at NULLS FIRST, page_id, pos) AS row_id, * FROM (
            SELECT * EXCLUDE (row_id) FROM ({statement("current_landing")})
            UNION ALL BY NAME
            SELECT {JOB_KEY_SQL}, posted_at, expires_at, fetched_at, page_id, pos,
                   json_merge_patch(posting, json_object({patch}))::VARCHAR AS raw_json
            FROM ({statement("shaped_postings")}) WHERE verdict = 'admitted')"""
    db.replace("raw_jobs", versions_sql)
    source_pages_sql = "SELECT row_id, page_id FROM raw_jobs"
    db.replace(
        "versions",
        f"FROM ({statement('transformed_rows')}) JOIN ({source_pages_sql}) USING (row_id)",
    )
    extracted_skills_sql = (
        f"({statement('skill_extraction')}) SEMI JOIN versions USING (row_id)"
    )
    db.replace(
        "job_skills",
        f"SELECT {JOB_KEY_SQL}, skill FROM job_skills UNION SELECT {JOB_KEY_SQL}, skill FROM {extracted_skills_sql}",
    )
    latest_sql = f"SELECT * EXCLUDE (row_id) FROM versions QUALIFY row_id = max(row_id) OVER (PARTITION BY {JOB_KEY_SQL})"
    merged_sql = statement("merged_staging").replace(
        statement("staging_rebuild"), latest_sql
    )
    expected = _with_skill_counts(
        db, f"(FROM ({merged_sql}) WHERE expires_at IS NULL OR expires_at >= {NOW})"
    )

    # A job deleted as expired between batches is reinserted with a new staging ID and first ingestion time.
    ignored_columns = ("staging_id", "ingested_at", "action")
    assert_same_rows(
        drop_columns(rows, *ignored_columns), drop_columns(expected, *ignored_columns)
    )
    ever_expired_sql = f"SELECT {JOB_KEY_SQL} FROM (FROM versions UNION ALL BY NAME FROM staged_jobs) WHERE expires_at < {NOW}"
    ever_expired = index_by_job(db.rows(ever_expired_sql))
    actual = index_by_job(rows)
    assert len({row["staging_id"] for row in rows} - {None}) == len(rows)
    for job_key, row in index_by_job(expected).items():
        if row["staging_id"] is not None and job_key not in ever_expired:
            assert (actual[job_key]["staging_id"], actual[job_key]["ingested_at"]) == (
                row["staging_id"],
                row["ingested_at"],
            )


LOAD_CHECKS = {
    "two_day_ingest": _check_two_day_ingest,
    "changed_only_ingest": _check_changed_only_ingest,
    "profile_ingest": _check_profile_ingest,
    "warehouse_reports": _check_warehouse_reports,
    "description_repair": _check_description_repair,
    "stream_daily_ingest": _check_stream_daily_ingest,
}
