"""Fixed timestamps and scratch warehouse helpers shared by the queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postings_mart.operators.lookup import hashed
from postings_mart.plans.publishing import register_input_tables
from postings_mart.schemas import JOB_KEY, JOB_SKILLS, Table
from postings_mart.settings import Settings
from postings_mart.sources.inputs import Inputs
from postings_mart.sources.scratch import new_scratch_path
from postings_mart.sources.warehouse import Warehouse

# Default settings with a fixed current time, so query results do not depend on the run date.
FIXED_SETTINGS = Settings(now=datetime(2026, 3, 15, tzinfo=UTC))

# Cutoff for queries that compare an earlier state with the current one: the earlier state is the rows loaded before it.
EARLIER_TIMESTAMP = datetime(2026, 2, 1, tzinfo=UTC)


def create_scratch_warehouse(inputs: Inputs, *tables: Table) -> Warehouse:
    """Create a warehouse in the scratch space, seeded with the given input tables."""
    warehouse = Warehouse(inputs.spark, new_scratch_path(inputs.spark, "warehouse"))
    register_input_tables(warehouse, inputs, tables)
    return warehouse


def with_skill_row_count(jobs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add a `skill_rows` column with each job's row count in the skill table."""
    counts = (
        warehouse.read(JOB_SKILLS.name)
        .groupBy(*JOB_KEY)
        .agg(F.count("*").alias("skill_rows"))
    )
    return (
        jobs.join(hashed(counts), list(JOB_KEY), "left")
        .fillna(0, "skill_rows")
        .select(*jobs.columns, "skill_rows")
    )
