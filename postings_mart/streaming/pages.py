"""Streaming jobs that consume search pages."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postings_mart.functions.basics import let
from postings_mart.functions.descriptions import needs_detail
from postings_mart.functions.json_values import canonical_json, content_hash
from postings_mart.functions.text import or_empty, stripped
from postings_mart.operators.admission import TITLE_FIELDS, screen_postings
from postings_mart.operators.enrichment import posting_description
from postings_mart.operators.landing import latest_postings
from postings_mart.operators.lookup import lookup_join, prefilter_by_keys
from postings_mart.operators.pages import (
    fetched_postings,
    split_titles_and_failed_pages,
)
from postings_mart.plans.landing import land, landing_updates
from postings_mart.plans.title_model import title_test
from postings_mart.schemas import (
    BLOCKED_JOBS,
    FETCH_ORDER,
    JOB_DETAILS,
    JOB_KEY,
    LANDING,
    POSTING_KEY,
    SEARCH_PAGES,
    Table,
)
from postings_mart.session import run_concurrently
from postings_mart.settings import Settings
from postings_mart.sources.inputs import Inputs
from postings_mart.sources.scratch import materialize
from postings_mart.sources.warehouse import Commit, Warehouse
from postings_mart.streaming.runner import deduplicate_arrow_batches, update_tables

FETCHED_POSTINGS = "fetched_postings"
QUARANTINED_STREAM_PAGES = "quarantined_stream_pages"
POSTING_VERSIONS = "posting_versions"
DETAIL_MATCHES = "detail_matches"
CUT_POSTINGS = "cut_postings"
DETAIL_CALLS = "detail_calls"

DETAIL_MATCH_WINDOW = timedelta(hours=24)


def ingest_pages(warehouse: Warehouse, pages: DataFrame, settings: Settings) -> None:
    """Append the postings from new page files exactly once, and quarantine failed pages."""
    lineage_columns = {
        column: LANDING.columns[column]
        for column in (*POSTING_KEY, "run_id", "source_name", "fetched_at")
    }
    postings_table = Table(
        FETCHED_POSTINGS, lineage_columns | {"job_id": "string", "job_title": "string"}
    )
    quarantine_table = Table(
        QUARANTINED_STREAM_PAGES, SEARCH_PAGES.columns | {"fault": "string"}
    )

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        postings, failed_pages = split_titles_and_failed_pages(batch, settings.fields)
        commit.append(postings_table.name, postings.select(*postings_table.columns))
        commit.append(quarantine_table.name, failed_pages)

    update_tables(warehouse, [postings_table, quarantine_table], pages, process_batch)


def upsert_landing(
    warehouse: Warehouse, pages: DataFrame, inputs: Inputs, settings: Settings
) -> None:
    """Upsert postings into landing by fetch order, so late-arriving pages never overwrite newer data."""
    fields = settings.fields
    title_filter = title_test(warehouse, inputs, settings)

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        blocked = inputs.read(BLOCKED_JOBS).distinct()
        latest = materialize(
            latest_postings(batch).join(blocked, "job_id", "left_anti")
        )
        details = prefilter_by_keys(inputs.read(JOB_DETAILS), latest, JOB_KEY)
        land(commit, landing_updates(latest, details, settings), newer_by=FETCH_ORDER)

    screened = screen_postings(
        fetched_postings(pages, fields, fields.expires, *TITLE_FIELDS),
        settings,
        title_filter,
    )
    accepted = screened.filter("verdict = 'passed'").select(
        *JOB_KEY, "run_id", *FETCH_ORDER, "posting"
    )
    update_tables(warehouse, [LANDING], accepted, process_batch)


def deduplicate_posting_versions(
    warehouse: Warehouse, pages: DataFrame, settings: Settings
) -> None:
    """Append each distinct posting version once. The state store holds one compact key per version."""
    postings = fetched_postings(pages, settings.fields).dropna(subset="job_id")
    versions = postings.select(
        *JOB_KEY, content_hash(canonical_json("posting")).alias("content_hash")
    )

    def process_batch(commit: Commit, new_versions: DataFrame) -> None:
        commit.append(POSTING_VERSIONS, new_versions)

    update_tables(
        warehouse,
        [Table(POSTING_VERSIONS, dict(versions.dtypes))],
        deduplicate_arrow_batches(versions).dropDuplicates(),
        process_batch,
    )


def _summarize_matches(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        *POSTING_KEY,
        "call_id",
        *JOB_KEY,
        "contract_type",
        "answer_length > own_length AS description_replaced",
        "greatest(answer_length, own_length) AS text_length",
    )


def _join_detail_calls(truncated: DataFrame, calls: DataFrame) -> DataFrame:
    """Join truncated postings to detail calls. A day bin in the join key limits the range check to nearby responses."""

    def time_bin(timestamp: Column) -> Column:
        return F.floor(F.unix_seconds(timestamp) / DETAIL_MATCH_WINDOW.total_seconds())

    fetched_at = F.col("fetched_at")
    answered_at = F.col("answered_at")
    binned_calls = calls.withColumn(
        "period", F.explode(F.array(time_bin(answered_at) - 1, time_bin(answered_at)))
    )
    binned_postings = truncated.withColumn("period", time_bin(fetched_at))
    candidates = lookup_join(
        binned_postings,
        binned_calls,
        [*JOB_KEY, "period"],
        spread_by=POSTING_KEY,
        how="inner",
    )
    return _summarize_matches(
        candidates.filter(
            answered_at.between(fetched_at, fetched_at + F.lit(DETAIL_MATCH_WINDOW))
        )
    )


def match_details(
    warehouse: Warehouse, pages: DataFrame, details: DataFrame, settings: Settings
) -> None:
    """Join each truncated posting to its job's detail responses from the next 24 hours, and append the matches.

    Either side may arrive first, with no lateness limit. Each is stored once in its own table, as keys and text
    lengths, and a batch's new rows are joined to the other side's table. The streaming query itself is stateless.
    """
    truncated = (
        fetched_postings(pages, settings.fields, "jobDescription")
        .filter(F.col("job_id").isNotNull() & let(posting_description(), needs_detail))
        .select(
            *POSTING_KEY,
            *JOB_KEY,
            "fetched_at",
            F.length(posting_description()).alias("own_length"),
        )
    )
    detail_length = F.length(stripped(or_empty("job_description"))).alias(
        "answer_length"
    )
    calls = details.select(
        "call_id",
        *JOB_KEY,
        F.col("fetched_at").alias("answered_at"),
        "contract_type",
        detail_length,
    )

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        incoming = materialize(batch)
        new_postings = incoming.filter("call_id IS NULL").select(*truncated.columns)
        stored_postings, stored_calls = (
            prefilter_by_keys(commit.read(name), incoming, JOB_KEY)
            for name in (CUT_POSTINGS, DETAIL_CALLS)
        )
        incoming_calls = (
            incoming.filter("call_id IS NOT NULL").select(*calls.columns).distinct()
        )
        new_calls = materialize(
            incoming_calls.join(stored_calls, "call_id", "left_anti")
        )
        matches = _join_detail_calls(
            new_postings, stored_calls.unionByName(new_calls)
        ).union(_join_detail_calls(stored_postings, new_calls))
        to_append = {
            DETAIL_MATCHES: matches,
            CUT_POSTINGS: new_postings,
            DETAIL_CALLS: new_calls,
        }
        run_concurrently(
            commit.spark,
            {name: partial(commit.append, name, df) for name, df in to_append.items()},
        )

    combined = truncated.unionByName(calls, allowMissingColumns=True)
    schema_templates = {
        DETAIL_MATCHES: _summarize_matches(combined),
        CUT_POSTINGS: truncated,
        DETAIL_CALLS: calls,
    }
    update_tables(
        warehouse,
        [Table(name, dict(df.dtypes)) for name, df in schema_templates.items()],
        combined,
        process_batch,
    )
