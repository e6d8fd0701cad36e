"""Build and publish the star schema used for reporting."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postings_mart.operators import dimensions, facts
from postings_mart.schemas import JOB_SKILLS, LANDING, STAGING
from postings_mart.session import run_concurrently
from postings_mart.settings import Settings
from postings_mart.sources.inputs import create_local_dataframe
from postings_mart.sources.scratch import releases_scratch
from postings_mart.sources.warehouse import Snapshot, Warehouse, WriteResult

log = logging.getLogger(__name__)

SALARY_AUDIT = "fact_salary_audit"
STABLE_EMPLOYERS = "dim_employer_stable"

# Maps each fact table's foreign keys to the dimensions they reference.
FOREIGN_KEYS = {
    "fact_jobs": {
        "employer_key": "dim_employer",
        "location_key": "dim_location",
        "source_key": "dim_source",
        "seniority_key": "dim_seniority",
        "contract_key": "dim_contract",
        "salarytype_key": "dim_salarytype",
        "salaryband_key": "dim_salaryband",
        "ageband_key": "dim_ageband",
        "demandband_key": "dim_demandband",
    },
    "fact_job_skill": {
        "skill_key": "dim_skill",
        "importance_key": "dim_skill_importance",
        "proficiency_key": "dim_skill_proficiency",
    },
}


def check_fact_keys(tables: Snapshot) -> dict[str, int]:
    """Count null foreign keys per dimension. Raises if a non-null key is missing from its dimension."""
    key_dfs, default_counts = [], {}
    for fact, foreign_keys in FOREIGN_KEYS.items():
        fact_keys = tables.read(fact).selectExpr(
            *(
                f"bigint({key}) AS {dimension}"
                for key, dimension in foreign_keys.items()
            )
        )
        key_dfs.append(
            fact_keys.unpivot([], None, "dimension", "key").withColumn(
                "in_fact", F.lit(True)
            )
        )
        for key, dimension in foreign_keys.items():
            key_dfs.append(
                tables.read(dimension).selectExpr(
                    f"'{dimension}'", f"bigint({key})", "false"
                )
            )
            default_counts[dimension] = 0

    key_stats = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("dimension", "key")
        .agg(
            F.count_if("in_fact").alias("uses"),
            F.bool_and("in_fact").alias("undefined"),
        )
        .groupBy("dimension")
        .agg(
            F.expr("sum(IF(key IS NULL, uses, 0)) AS unmatched"),
            F.expr("count_if(undefined AND key IS NOT NULL) AS dangling"),
        )
        .collect()
    )
    orphan_counts = {row.dimension: row.dangling for row in key_stats if row.dangling}
    if orphan_counts:
        raise RuntimeError(
            f"facts use keys that their dimensions lack: {orphan_counts}"
        )
    return default_counts | {row.dimension: row.unmatched for row in key_stats}


@releases_scratch
def build_star_schema(
    source: Snapshot, target: Warehouse, settings: Settings
) -> DataFrame:
    """Atomically overwrite the fourteen dimensions, two fact tables and the skill bridge table.

    The written tables are validated before the commit, so a build that fails validation is never published.
    Returns one summary row per table.
    """
    jobs = source.read(STAGING.name)
    skills = source.read(JOB_SKILLS.name)
    job_members = dimensions.job_members(jobs, settings.default_source)
    skill_members = dimensions.skill_members(skills)
    key_tables = dimensions.build_key_tables(
        job_members, skill_members, dimensions.job_type_members(jobs)
    )
    tables = {
        "fact_jobs": facts.fact_jobs(
            jobs, {key: key_tables[key] for key in job_members.keys}, settings
        ),
        "fact_job_skill": facts.fact_job_skill(
            skills, {key: key_tables[key] for key in skill_members.keys}
        ),
        "bridge_job_skill": facts.bridge_job_skill(
            skills, jobs, key_tables["skill_key"]
        ),
    } | dimensions.all_dimensions(jobs, key_tables)

    with target.commit() as commit:
        writes = {
            name: partial(commit.replace, name, df) for name, df in tables.items()
        }
        results = run_concurrently(target.spark, writes)
        checks = run_concurrently(
            target.spark,
            {"unmatched": partial(check_fact_keys, commit), "staged": jobs.count},
        )
        if results["fact_jobs"].count != checks["staged"]:
            raise RuntimeError(
                f"fact_jobs has {results['fact_jobs'].count} rows for {checks['staged']} staged rows"
            )
    log.info("published %d tables over %d jobs", len(results), checks["staged"])
    summary = [
        (name, result.count, checks["unmatched"].get(name))
        for name, result in results.items()
    ]
    return create_local_dataframe(
        target.spark,
        summary,
        "table_name string, row_count bigint, unmatched_fact_rows bigint",
    )


@releases_scratch
def refresh_salary_audit(warehouse: Warehouse, settings: Settings) -> WriteResult:
    """Overwrite the salary audit fact table, partitioned by band. Skewed partitions are split into several files."""
    audit = facts.fact_salary_audit(warehouse.read(LANDING.name), settings)
    with warehouse.commit() as commit:
        return commit.replace(
            SALARY_AUDIT,
            audit.hint("rebalance", "salaryband_key"),
            partition_by="salaryband_key",
        )


@releases_scratch
def extend_employers(warehouse: Warehouse, jobs: DataFrame) -> WriteResult:
    """Publish an employer dimension with stable surrogate keys: each call assigns keys to new employers only."""
    members = dimensions.employers(jobs)
    if STABLE_EMPLOYERS in warehouse:
        dim_employer = dimensions.extend_dimension(
            warehouse.read(STABLE_EMPLOYERS), members, "employer_key"
        )
    else:
        dim_employer = dimensions.assign_surrogate_key(
            members, "employer_key"
        ).withColumn("is_new", F.lit(True))
    with warehouse.commit() as commit:
        return commit.replace(STABLE_EMPLOYERS, dim_employer, audit=["is_new"])
