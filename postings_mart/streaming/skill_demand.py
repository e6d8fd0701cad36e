"""Aggregate daily skill demand from a stream of skill rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postings_mart.functions.dates import utc_date
from postings_mart.operators.skill_demand import clean_skills
from postings_mart.schemas import SKILL_KEY, Table
from postings_mart.sources.warehouse import Commit, Warehouse
from postings_mart.streaming.runner import deduplicate_arrow_batches, update_tables

DAILY_SKILL_DEMAND = "daily_skill_demand"


def count_skill_demand(warehouse: Warehouse, skills: DataFrame) -> None:
    """Count distinct jobs per skill and UTC day, upserting only the changed counts in each batch.

    Rows count toward their event date, however late they arrive.
    """
    mentions = deduplicate_arrow_batches(
        clean_skills(skills).select(
            utc_date("extracted_at").alias("extracted_date"), *SKILL_KEY
        )
    )
    counts = (
        mentions.dropDuplicates()
        .groupBy("extracted_date", "skill")
        .agg(F.count("*").alias("jobs"))
    )

    def process_batch(commit: Commit, updated_counts: DataFrame) -> None:
        commit.merge(DAILY_SKILL_DEMAND, updated_counts, ["extracted_date", "skill"])

    update_tables(
        warehouse,
        [Table(DAILY_SKILL_DEMAND, dict(counts.dtypes))],
        counts,
        process_batch,
        "update",
    )
