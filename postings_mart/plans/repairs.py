"""Repair truncated descriptions and backfill skill levels in stored rows, without rerunning searches."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postings_mart.functions.basics import let
from postings_mart.functions.descriptions import needs_detail
from postings_mart.functions.json_values import content_hash
from postings_mart.functions.skill_levels import IMPORTANCE, PROFICIENCY
from postings_mart.operators.enrichment import (
    merged_json,
    posting_description,
    with_details,
)
from postings_mart.operators.features import LANDING_TIMESTAMP_COLUMNS
from postings_mart.operators.json_fields import FIELDS, with_fields
from postings_mart.operators.lookup import lookup_join
from postings_mart.operators.skills import skill_mentions
from postings_mart.plans.publishing import (
    read_deduplicated,
    rewrite_table,
    upsert_table,
)
from postings_mart.plans.rules import load_skill_dictionary
from postings_mart.plans.staging import stage_postings, prepare_for_staging
from postings_mart.schemas import JOB_DETAILS, JOB_KEY, JOB_SKILLS, LANDING
from postings_mart.session import run_concurrently
from postings_mart.settings import Settings
from postings_mart.sources.inputs import Inputs
from postings_mart.sources.scratch import (
    materialize,
    releases_scratch,
    materialize_and_clean_up,
)
from postings_mart.sources.warehouse import Warehouse, WriteResult

log = logging.getLogger(__name__)

LEVELS = {"importance_level": IMPORTANCE, "proficiency_level": PROFICIENCY}


def _truncated_postings(warehouse: Warehouse, details: DataFrame) -> DataFrame:
    """Return landed postings that need details, with the lookup `outcome` and, if enriched, the merged `raw_json`."""
    landed = read_deduplicated(
        warehouse, LANDING, "raw_json", *LANDING_TIMESTAMP_COLUMNS
    )
    parsed = with_fields(landed, "raw_json", "jobDescription")
    truncated = parsed.filter(
        F.col(FIELDS).isNotNull() & let(posting_description(), needs_detail)
    )
    joined = with_details(truncated, details, one_per_job=True)
    repairable = joined.withColumn(
        "posting", F.when(F.col("outcome") == "enriched", F.col("raw_json"))
    )
    return repairable.withColumn("raw_json", merged_json()).select(
        *landed.columns, "outcome"
    )


def repair_descriptions(
    warehouse: Warehouse, inputs: Inputs, settings: Settings
) -> tuple[dict[str, int], DataFrame]:
    """Enrich truncated postings in landing with their detail responses and restage them, skipping expiry cleanup.

    Landing, staging and skills are updated in one commit, because a restart would skip postings already repaired
    in landing. Returns the counts and each truncated posting's `outcome`: 'enriched' or 'no_detail'.
    """
    counts = {"enriched": 0, "no_detail": 0}

    def repair() -> DataFrame:
        truncated = materialize(
            _truncated_postings(warehouse, inputs.read(JOB_DETAILS))
        )
        updated_columns = {
            "content_hash": content_hash("raw_json"),
            "ingested_at": F.lit(settings.now),
        }
        repaired = truncated.filter("outcome = 'enriched'").withColumns(updated_columns)
        no_expiry_settings = replace(settings, sweep_expired=False)
        with warehouse.commit() as commit:
            actions = {
                "outcomes": truncated.groupBy("outcome").count().collect,
                "landing": partial(
                    upsert_table,
                    commit,
                    LANDING,
                    repaired.select(*JOB_KEY, "raw_json", *updated_columns),
                ),
                "staging": partial(
                    stage_postings,
                    commit,
                    prepare_for_staging(repaired, settings),
                    inputs,
                    no_expiry_settings,
                ),
            }
            results = run_concurrently(warehouse.spark, actions)
        counts.update(dict(results["outcomes"]), staged=results["staging"]["staged"])
        log.info("description repair: %s", counts)
        return truncated.select(*JOB_KEY, "outcome")

    outcomes = materialize_and_clean_up(warehouse.spark, repair)
    return counts, outcomes


@releases_scratch
def backfill_skill_levels(
    warehouse: Warehouse, inputs: Inputs, settings: Settings
) -> WriteResult:
    """Recompute stored skill levels from each job's current description, using the highest across mentions.

    Rows whose skill is not in the description keep their existing levels. Each row's `action` is 'rated' or 'kept'.
    """
    skill_name = F.lower(F.trim("skill")).alias("skill_name")
    postings = with_fields(
        read_deduplicated(warehouse, LANDING, "raw_json"), "raw_json", "jobDescription"
    )
    max_levels = (
        scale.strongest(F.col(level)).alias(level) for level, scale in LEVELS.items()
    )
    mentions = skill_mentions(postings, load_skill_dictionary(inputs, settings))
    new_levels = materialize(
        mentions.groupBy(*JOB_KEY, skill_name).agg(F.struct(*max_levels).alias("found"))
    )

    stored = warehouse.read(JOB_SKILLS.name)
    joined = lookup_join(
        stored.select("*", skill_name),
        new_levels,
        [*JOB_KEY, "skill_name"],
        spread_by=[JOB_SKILLS.row_id],
    )
    rated = joined.withColumns(
        {level: F.coalesce(f"found.{level}", level) for level in LEVELS}
    )
    output = rated.select(
        *stored.columns, F.expr("IF(found IS NULL, 'kept', 'rated') AS action")
    )
    if warehouse.buckets(JOB_SKILLS.name):
        output = output.repartition(warehouse.buckets(JOB_SKILLS.name), *JOB_SKILLS.key)
    with warehouse.commit() as commit:
        metric_exprs = {"rated": F.expr("count_if(action = 'rated')")}
        result = rewrite_table(
            commit, JOB_SKILLS, output, audit=["action"], figures=metric_exprs
        )
    log.info("rated %d of %d skill rows", result.figures["rated"], result.count)
    return result
