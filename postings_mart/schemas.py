"""Schema definitions for the input tables and the tables maintained by the load jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

JOB_KEY = ("source_name", "job_id")
SKILL_KEY = (*JOB_KEY, "skill")

# Unique key of a fetched posting, and the sort order that determines the latest fetch.
POSTING_KEY = ("page_id", "pos")
FETCH_ORDER = ("fetched_at", *POSTING_KEY)


@dataclass(frozen=True)
class Table:
    """A table's columns and SQL types. For duplicate `key` values, the row with the highest `row_id` is current."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    row_id: str | None = None
    partition_by: str | None = None


def ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and cast the given columns, filling any missing from `df` with nulls."""
    if df.dtypes == list(columns.items()):
        return df
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_columns.get(name, 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in columns.items()
        )
    )


def _parse_columns(schema_ddl: str) -> dict[str, str]:
    return dict(column.split() for column in schema_ddl.split(", "))


FETCH_RUNS = Table(
    "fetch_runs",
    _parse_columns(
        "run_id bigint, keywords string, started_at timestamp, page_size int, max_results int, "
        "posted_by_days int"
    ),
    row_id="run_id",
)
SEARCH_PAGES = Table(
    "search_pages",
    _parse_columns(
        "page_id bigint, run_id bigint, source_name string, page_no int, fetched_at timestamp, "
        "http_status int, body_json string"
    ),
    row_id="page_id",
)
JOB_DETAILS = Table(
    "job_details",
    _parse_columns(
        "call_id bigint, source_name string, job_id string, fetched_at timestamp, contract_type string, "
        "full_time boolean, part_time boolean, salary_type string, job_description string"
    ),
    JOB_KEY,
    "call_id",
)
RAW_JOBS = Table(
    "raw_jobs",
    _parse_columns(
        "row_id bigint, source_name string, job_id string, title string, employer string, "
        "location_name string, posted_at timestamp, expires_at timestamp, date_modified timestamp, "
        "raw_json string, content_hash string, ingested_at timestamp"
    ),
    JOB_KEY,
    "row_id",
    partition_by="source_name",
)
LABEL_COLUMNS = _parse_columns(
    "work_location_type string, seniority_level string, job_role_category string, contract_type string, "
    "full_time boolean, part_time boolean, salary_type string"
)
STAGED_JOBS = Table(
    "staged_jobs",
    _parse_columns(
        "staging_id bigint, source_name string, job_id string, job_title string, employer_name string, "
        "employer_id bigint, location_name string, salary_min decimal(18,2), salary_max decimal(18,2), "
        "job_url string, applications int, job_description string, posted_at timestamp, "
        "expires_at timestamp, ingested_at timestamp, updated_at timestamp"
    )
    | LABEL_COLUMNS,
    JOB_KEY,
    "staging_id",
)
JOB_SKILLS = Table(
    "job_skills",
    _parse_columns(
        "skill_row_id bigint, source_name string, job_id string, category string, skill string, "
        "matched_pattern string, extracted_at timestamp, importance_level string, proficiency_level string"
    ),
    SKILL_KEY,
    "skill_row_id",
)
BLOCKED_JOBS = Table("blocked_jobs", _parse_columns("job_id string"))
REJECTED_TITLES = Table(
    "rejected_titles", _parse_columns("title_id bigint, title string")
)
SKILL_TERMS = Table(
    "skill_terms", _parse_columns("term_id bigint, category string, term string")
)
SKILL_ALIASES = Table(
    "skill_aliases", _parse_columns("variation string, canonical string")
)
POSTCODE_AREAS = Table(
    "postcode_areas", _parse_columns("area_prefix string, city string")
)
RULE_PROFILES = Table(
    "rule_profiles",
    _parse_columns(
        "profile_name string, title_include string, title_exclude string, skill_groups string, "
        "skill_patterns string, alias_pairs string, role_categories string"
    ),
)

# Loads also record each posting's lineage, so a late-arriving page cannot overwrite a newer one.
LANDING = replace(
    RAW_JOBS,
    columns=RAW_JOBS.columns
    | _parse_columns("run_id bigint, fetched_at timestamp, page_id bigint, pos int"),
)
# Amounts parsed from text can have any magnitude and precision, so loads store salaries as doubles.
STAGING = replace(
    STAGED_JOBS,
    columns=STAGED_JOBS.columns
    | _parse_columns("salary_min double, salary_max double"),
)

# The three layers whose keys are expected to be unique.
LAYERS = (RAW_JOBS, STAGED_JOBS, JOB_SKILLS)
