"""Tests for the physical plans that most affect performance on large tables."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame

from postings_mart.operators import (
    admission,
    dimensions,
    facts,
    features,
    pages,
    quality,
    skills,
)
from postings_mart.operators.dedup import latest_rows
from postings_mart.operators.lookup import (
    estimated_bytes,
    fits_broadcast,
    hashed,
    sort_merged,
)
from postings_mart.plans.daily import daily_ingest
from postings_mart.plans.maintenance import read_layers
from postings_mart.plans.reports import REPORTS, ReportContext
from postings_mart.plans.rules import load_skill_dictionary
from postings_mart.queries import fetching
from postings_mart.queries.context import FIXED_SETTINGS
from postings_mart.schemas import (
    LAYERS,
    POSTCODE_AREAS,
    RAW_JOBS,
    SEARCH_PAGES,
    STAGED_JOBS,
)
from postings_mart.sources import scratch, warehouse
from postings_mart.sources.inputs import Inputs
from tests.postings import make_inputs, page, make_posting


@pytest.fixture
def inputs(spark, odd_tables) -> Inputs:
    session = spark.newSession()
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return Inputs(session, str(odd_tables))


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_staging_parses_and_matches_each_posting_once_without_shuffle(inputs, plan_of):
    postings_df = features.eligible_postings(
        inputs.read(RAW_JOBS), FIXED_SETTINGS.titles
    )
    plan = plan_of(
        features.staging_rows(postings_df, inputs.read(POSTCODE_AREAS), FIXED_SETTINGS)
    )
    assert count_shuffles(plan) == 0 and "BatchEvalPython" not in plan
    assert [
        plan.count(fragment)
        for fragment in ("from_json", "ArrowEvalPython", "percent", "anywhere in")
    ] == [1, 1, 1, 1]


def test_skill_extraction_has_no_shuffle_or_join(inputs, plan_of):
    postings_df = features.eligible_postings(
        inputs.read(RAW_JOBS), FIXED_SETTINGS.titles
    )
    plan = plan_of(
        skills.extract_skills(
            postings_df, load_skill_dictionary(inputs, FIXED_SETTINGS)
        )
    )
    assert (
        count_shuffles(plan) == 0
        and "Join" not in plan
        and plan.count("array_intersect") == 1
    )


def test_verdict_filter_does_not_repeat_json_parsing(inputs, plan_of):
    postings_df = pages.fetched_postings(
        inputs.read(SEARCH_PAGES),
        FIXED_SETTINGS.fields,
        "expirationDate",
        "jobTitle",
        "title",
    )
    screened_df = admission.screen_postings(postings_df, FIXED_SETTINGS)
    assert plan_of(screened_df.filter("verdict = 'passed'")).count(
        "from_json"
    ) == plan_of(screened_df).count("from_json")


def test_deduplication_uses_partial_aggregation_before_shuffle(inputs, plan_of):
    plan = plan_of(latest_rows(inputs.read(RAW_JOBS), RAW_JOBS, "title"))
    assert (
        plan.index("Exchange") < plan.index("partial_max_by") and "raw_json" not in plan
    )


def test_fact_joins_broadcast_small_dimensions(inputs, plan_of):
    jobs_df = inputs.read(STAGED_JOBS)
    key_tables = dimensions.build_key_tables(
        dimensions.job_members(jobs_df, FIXED_SETTINGS.default_source)
    )
    plan = plan_of(facts.fact_jobs(jobs_df, key_tables, FIXED_SETTINGS))
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 7


def test_large_highly_compressed_table_is_not_broadcast(spark, plan_of):
    df = spark.range(600_000).selectExpr(
        "'board_a' AS source_name", "string(id DIV 5) AS job_id", "id % 5 AS skill"
    )
    keys_df = scratch.materialize(df)
    assert estimated_bytes(keys_df) < 2 * 2**20
    assert not fits_broadcast(keys_df) and fits_broadcast(
        keys_df.filter("job_id LIKE '%00'")
    )
    for apply_join_hint in (hashed, sort_merged):
        assert "Broadcast" not in plan_of(
            df.join(apply_join_hint(keys_df), keys_df.columns, "left_semi")
        )


def test_duplicate_report_reads_only_key_columns(inputs, plan_of):
    plan = plan_of(quality.duplicate_report(quality.Layers(*map(inputs.read, LAYERS))))
    scanned_columns = {
        column
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
        for column in schema.split(",")
    }
    assert scanned_columns == {"source_name:string", "job_id:string", "skill:string"}


def test_job_dimension_members_use_single_scan(inputs, plan_of):
    plan = plan_of(
        dimensions.job_members(
            inputs.read(STAGED_JOBS), FIXED_SETTINGS.default_source
        ).stacked()
    )
    assert plan.count("FileScan") == 1 and "job_description" not in plan


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames written to scratch storage or bucketed tables."""
    captured_dfs = []

    def spy_on(module, name: str) -> None:
        original_write = getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda df, *args: captured_dfs.append(df) or original_write(df, *args),
        )

    spy_on(scratch, "_stored")
    spy_on(warehouse, "write_buckets")
    return captured_dfs


def get_shuffled_bucketed_columns(df: DataFrame) -> set[str]:
    """Return the columns that reach a shuffle or sort from a bucketed table scan, as named at that shuffle or sort."""
    shuffled_columns = set()

    def visit(node) -> bool:
        """Return whether this node outputs bucketed table rows that have not been shuffled."""
        children = node.children()
        if children.isEmpty():
            return "postings_mart_" in node.nodeName()
        has_bucketed_input = any(
            [visit(children.apply(i)) for i in range(children.size())]
        )
        if has_bucketed_input and node.nodeName() in ("Exchange", "Sort"):
            shuffled_columns.update(node.schema().fieldNames())
        return has_bucketed_input and node.nodeName() != "Exchange"

    plan = df._jdf.queryExecution().executedPlan()
    visit(plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan)
    return shuffled_columns


def test_subsequent_ingests_avoid_shuffling_stored_text_and_parse_landing_once(
    as_if_large, tmp_path, plan_of, written
):
    mart = warehouse.Warehouse(as_if_large, str(tmp_path / "warehouse"))
    for day in (1, 2, 3):
        written.clear()
        daily_inputs = make_inputs(
            as_if_large,
            tmp_path / str(day),
            page(day, make_posting(day), make_posting(0, f"Data {day}")),
        )
        daily_ingest(mart, daily_inputs, replace(FIXED_SETTINGS, monitor=False))

    as_if_large.conf.set("spark.sql.debug.maxToStringFields", "1000")
    scans = re.findall(
        r"FileScan parquet \S+postings_mart_\w+\[(.*?)\]",
        "".join(map(plan_of, written)),
    )
    assert (
        sum("raw_json" in columns for columns in scans) == 3
    ), "one scan for each day's files"
    assert (
        sum("job_description" in columns for columns in scans) == 1
    ), "only to copy the untouched rows"
    assert not any(
        {"raw_json", "json_fields", "job_description"}
        & get_shuffled_bucketed_columns(df)
        for df in written
    )


def test_reports_shuffle_skills_once_and_count_duplicates_without_key_shuffle(
    as_if_large, tmp_path, plan_of
):
    mart = warehouse.Warehouse(as_if_large, str(tmp_path / "warehouse"))
    daily_ingest(
        mart,
        make_inputs(as_if_large, tmp_path / "pages", page(1, make_posting(1))),
        replace(FIXED_SETTINGS, monitor=False),
    )

    def count_key_shuffles(report_df: DataFrame) -> int:
        return plan_of(report_df).count("Exchange hashpartitioning(source_name")

    for name in ("category_coverage", "location_market"):
        assert (
            count_key_shuffles(REPORTS[name](ReportContext(mart, None, FIXED_SETTINGS)))
            == 1
        )
    assert not re.search(
        "Exchange hashpartitioning.*job_id",
        plan_of(quality.duplicate_report(read_layers(mart))),
    )


@pytest.mark.parametrize(
    "query",
    [fetching.page_postings, fetching.posting_admission, fetching.detail_enrichment],
)
def test_pages_are_parsed_once(as_if_large, odd_tables, plan_of, written, query):
    result_df = query(as_if_large, str(odd_tables))
    assert sum("from_json" in plan_of(df) for df in (*written, result_df)) == 1
