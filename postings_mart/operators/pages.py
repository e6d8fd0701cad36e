"""Parse search pages into postings and select which of a run's pages to include."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType, VariantType

from postings_mart.functions.basics import first_matching_label, let
from postings_mart.functions.dates import parse_instant, utc_date
from postings_mart.functions.json_values import (
    NUMBER_MARK,
    is_object,
    preserve_number_literals,
    numbers_restored,
    parse_object,
)
from postings_mart.functions.patterns import has_substring
from postings_mart.operators.dedup import keep_latest
from postings_mart.operators.json_fields import (
    FIELDS,
    with_column_computed_once,
    field,
    with_fields,
)
from postings_mart.operators.lookup import lookup_join
from postings_mart.operators.ranking import running_total
from postings_mart.schemas import POSTING_KEY, SEARCH_PAGES
from postings_mart.settings import FieldNames
from postings_mart.sources.scratch import materialize

DEFAULT_PAGE_SIZE = 50
DEFAULT_LOOKBACK_DAYS = 1
HIGHEST_PAGE_NO = 2**31 - 1
PAGES_PER_BLOCK = 65_536


def _parse_total(value: Column) -> Column:
    """Parse a JSON integer or a string of digits as a bigint. Return null for any other value."""
    variant_type = F.schema_of_variant(value)
    text = value.try_cast("string")
    is_integer = (variant_type == "BIGINT") | (
        (variant_type == "STRING") & text.rlike(rf"^(\d+|{NUMBER_MARK}-0)\z")
    )
    return F.when(is_integer, numbers_restored(text).try_cast("bigint"))


def _parse_envelope(field_names: FieldNames, element_type: DataType) -> Column:
    schema = (
        StructType()
        .add(field_names.results, ArrayType(element_type))
        .add(field_names.total, VariantType())
    )
    return parse_object(preserve_number_literals("body_json"), schema)


def _mask_string_elements(results: Column, field_names: FieldNames) -> Column:
    """Null out JSON string elements on pages where they could be mistaken for objects.

    Read as text, a string that starts with a brace looks like an object. Such pages are rare and are
    parsed again as variants to check the element types.
    """

    def null_if_string(text: Column, variant: Column) -> Column:
        return F.when(~F.schema_of_variant(variant).eqNullSafe("STRING"), text)

    variants = F.coalesce(
        _parse_envelope(field_names, VariantType())["content"][field_names.results],
        F.array(),
    )
    needs_reparse = has_substring(F.col("body_json"), ('"{', '"\\u007'))
    return F.when(
        needs_reparse, F.zip_with(results, variants, null_if_string)
    ).otherwise(results)


def parse_pages(pages: DataFrame, field_names: FieldNames) -> DataFrame:
    """Add `fault` (null for a valid page) and each valid page's `total_results`, `results` and `items` count."""
    status = F.col("http_status")
    envelope = F.col("envelope")
    # A body that does not match the envelope schema is still valid as long as it is a JSON object.
    is_json_object = is_object(envelope) | let(
        parse_object("body_json", StructType()), is_object
    )
    fault_conditions = {
        "no_answer": status.isNull(),
        "http_error": status != 200,
        "no_body": F.isnull("body_json"),
        "not_a_json_object": ~is_json_object,
    }
    content = F.when(F.isnull("fault"), envelope["content"])
    extracted_cols = {
        "total_results": _parse_total(content[field_names.total]),
        "results": F.transform(
            _mask_string_elements(content[field_names.results], field_names),
            numbers_restored,
        ),
        "items": F.coalesce(F.array_size(content[field_names.results]), F.lit(0)),
    }
    parsed_pages = with_column_computed_once(
        pages, "envelope", _parse_envelope(field_names, StringType())
    )
    return (
        parsed_pages.withColumn("fault", first_matching_label(fault_conditions))
        .withColumns(extracted_cols)
        .drop("envelope")
    )


def quarantined_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the invalid pages with all their original columns and their `fault`."""
    return parsed_pages.filter(F.col("fault").isNotNull()).select(
        *SEARCH_PAGES.columns, "fault"
    )


def explode_postings(
    parsed_pages: DataFrame, field_names: FieldNames, *fields: str
) -> DataFrame:
    """Return one row per object in `results`, with its `pos`, JSON text (`posting`), `job_id` and the given fields."""
    elements = parsed_pages.select(
        "*", F.posexplode_outer("results").alias("pos", "posting")
    )
    postings = elements.filter(F.col("posting").startswith("{")).drop(
        "body_json", "results", "fault"
    )
    return with_fields(postings, "posting", field_names.job_id, *fields).withColumn(
        "job_id", field(field_names.job_id)
    )


def fetched_postings(
    pages: DataFrame, field_names: FieldNames, *fields: str
) -> DataFrame:
    return explode_postings(parse_pages(pages, field_names), field_names, *fields)


def explode_page_elements(
    parsed_pages: DataFrame, field_names: FieldNames, *fields: str
) -> DataFrame:
    """Like `explode_postings`, but keep every page and every element, flagging postings with `is_posting`.

    Only failed pages keep their body. Once materialized, the result feeds both the postings and the quarantine.
    """
    pruned_pages = parsed_pages.withColumn(
        "body_json", F.when(F.col("fault").isNotNull(), F.col("body_json"))
    )
    elements = pruned_pages.select(
        "*", F.posexplode_outer("results").alias("pos", "posting")
    ).drop("results")
    posting_cols = {
        "job_id": field(field_names.job_id),
        "is_posting": F.col("posting").startswith("{"),
    }
    return with_fields(elements, "posting", field_names.job_id, *fields).withColumns(
        posting_cols
    )


def split_titles_and_failed_pages(
    pages: DataFrame, field_names: FieldNames
) -> tuple[DataFrame, DataFrame]:
    """Parse the pages once and return the postings, with `job_id` and `job_title`, and the pages to quarantine."""
    elements = explode_page_elements(
        parse_pages(pages, field_names), field_names, "jobTitle"
    ).withColumn("job_title", field("jobTitle"))
    materialized = materialize(elements.drop("posting", FIELDS))
    return materialized.filter("is_posting"), quarantined_pages(materialized)


def page_summaries(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per run and page number, with its `attempts` count and, if `is_good`, its latest valid response."""
    responses = parsed_pages.select(
        "run_id",
        "page_no",
        F.col("fault").isNull().alias("is_good"),
        "page_id",
        "items",
        "total_results",
    )
    return keep_latest(
        responses, ["run_id", "page_no"], ["is_good", "page_id"], attempts=F.count("*")
    )


def _run_extents(summaries: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run with whether page 1 is valid, its expected page count and its first empty page after page 1."""
    run_stats = (
        summaries.filter("is_good")
        .groupBy("run_id")
        .agg(
            F.expr("bool_or(page_no = 1) AS has_first"),
            F.expr("max(total_results) FILTER (WHERE page_no = 1) AS total"),
            F.expr(
                "min(page_no) FILTER (WHERE page_no > 1 AND items = 0) AS first_empty"
            ),
        )
    )
    expected_pages_sql = f"(greatest(total, 1) - 1) DIV IF(page_size >= 1, page_size, {DEFAULT_PAGE_SIZE}) + 1"
    return runs.join(run_stats, "run_id", "left").withColumn(
        "expected_pages", F.expr(expected_pages_sql)
    )


def missing_pages(summaries: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the expected pages that have no valid response, marked 'failed' if attempted and 'absent' otherwise.

    Page numbers are repartitioned in blocks before being exploded, so a run that reports a very large total
    is still spread across tasks.
    """
    last_page_sql = f"least(expected_pages, {HIGHEST_PAGE_NO})"
    expected_pages = (
        _run_extents(summaries, runs)
        .selectExpr(
            "run_id",
            "expected_pages",
            f"explode(sequence(1, {last_page_sql}, {PAGES_PER_BLOCK}L)) AS block",
        )
        .repartition(
            runs.sparkSession.sparkContext.defaultParallelism, "run_id", "block"
        )
        .selectExpr(
            "*",
            f"explode(sequence(block, least(block + {PAGES_PER_BLOCK - 1}, {last_page_sql}))) AS page_no",
        )
        .withColumn("page_no", F.col("page_no").cast("int"))
    )
    return (
        expected_pages.join(summaries, ["run_id", "page_no"], "left")
        .filter("is_good IS NOT TRUE")
        .selectExpr(
            "run_id",
            "page_no",
            "expected_pages",
            "coalesce(attempts, 0) AS attempts",
            "IF(is_good IS NULL, 'absent', 'failed') AS reason",
        )
    )


def page_window(summaries: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the pages to include for each run, with the item count of the preceding pages as `items_before`.

    A run needs a valid page 1 and extends to its expected page count. It ends early at an empty page, or once
    the preceding pages hold `max_results` items. Pages are never truncated.
    """
    extents = _run_extents(summaries, runs).filter("has_first")
    limits = extents.selectExpr(
        "run_id", "max_results", "least(expected_pages, first_empty - 1) AS last_page"
    )
    valid_pages = lookup_join(
        summaries.filter("is_good"),
        limits,
        ["run_id"],
        spread_by=["page_no"],
        how="inner",
    )
    output_cols = ["run_id", "page_no", "page_id", "items"]
    pages_in_range = valid_pages.filter("page_no BETWEEN 1 AND last_page").select(
        *output_cols, "max_results"
    )
    return (
        running_total(pages_in_range, F.col("items"), ["page_no"], ["run_id"])
        .withColumn("items_before", F.expr("running_total - items"))
        .filter("coalesce(max_results, 0) <= 0 OR items_before < max_results")
        .select(*output_cols, "items_before")
    )


def within_lookback(
    pages: DataFrame, runs: DataFrame, field_names: FieldNames
) -> DataFrame:
    """Return the postings dated at most `lookback_days` before their run. A lookback of 0 disables the filter."""
    postings = fetched_postings(pages, field_names, field_names.posted).select(
        *POSTING_KEY,
        "run_id",
        "job_id",
        parse_instant(field(field_names.posted)).alias("posted_at"),
    )
    lookbacks = runs.select(
        "run_id",
        utc_date("started_at").alias("run_date"),
        F.coalesce("posted_by_days", F.lit(DEFAULT_LOOKBACK_DAYS)).alias(
            "lookback_days"
        ),
    )
    lookback_days = F.col("lookback_days")
    return (
        lookup_join(
            postings,
            lookbacks,
            ["run_id"],
            spread_by=POSTING_KEY,
            how="inner",
            keys=pages,
        )
        .filter(
            (lookback_days <= 0)
            | (F.datediff("run_date", utc_date("posted_at")) <= lookback_days)
        )
        .select(*postings.columns, lookback_days)
    )
