"""Enrich postings that have truncated descriptions using detail service responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postings_mart.functions.basics import first_matching_label, let
from postings_mart.functions.descriptions import needs_detail
from postings_mart.functions.json_values import as_flag, canonical_json
from postings_mart.functions.text import or_empty, stripped
from postings_mart.operators.dedup import latest_rows
from postings_mart.operators.json_fields import field
from postings_mart.operators.lookup import lookup_join, sort_merged
from postings_mart.schemas import JOB_DETAILS, JOB_KEY, POSTING_KEY
from postings_mart.sources.scratch import materialize

# Maps each detail response column to the posting field it overwrites.
DETAIL_FIELDS = {
    "contract_type": "contractType",
    "full_time": "fullTime",
    "part_time": "partTime",
    "salary_type": "salaryType",
}


def posting_description() -> Column:
    """Return the stripped description used for length checks, or an empty string if it is missing."""
    return stripped(or_empty(field("jobDescription")))


def latest_details(details: DataFrame) -> DataFrame:
    """Return the latest response for each job as a `detail` struct and a stripped `detail_text`."""
    detail = F.struct(
        *(F.col(column).alias(name) for column, name in DETAIL_FIELDS.items())
    )
    detail_text = stripped(or_empty("job_description"))
    return latest_rows(
        details, JOB_DETAILS, detail.alias("detail"), detail_text.alias("detail_text")
    ).drop("call_id")


def with_details(
    postings: DataFrame, details: DataFrame, *, one_per_job: bool = False
) -> DataFrame:
    """Add the lookup `outcome`, and the `detail` and `detail_text` to merge into each posting.

    Only postings with a truncated description are enriched, and `detail_text` is used only if it is longer
    than the original. Requires the parsed jobDescription field. Unless `one_per_job` is set, the postings are
    materialized first, so they are computed once and only the truncated ones are joined.
    """
    responses = latest_details(details)
    flagged = postings.withColumn("is_cut", let(posting_description(), needs_detail))
    if one_per_job:
        joined = flagged.join(sort_merged(responses), list(JOB_KEY), "left")
    else:
        materialized = materialize(flagged)
        truncated_with_details = lookup_join(
            materialized.filter("is_cut"), responses, JOB_KEY, spread_by=POSTING_KEY
        )
        joined = truncated_with_details.unionByName(
            materialized.filter("NOT is_cut"), allowMissingColumns=True
        )
    outcome = first_matching_label(
        {"not_needed": ~F.col("is_cut"), "no_detail": F.col("detail").isNull()},
        "enriched",
    )
    is_enriched = F.col("outcome") == "enriched"
    detail_columns = {
        "detail": F.when(is_enriched, F.col("detail")),
        "detail_text": F.when(
            is_enriched & (F.length("detail_text") > F.length(posting_description())),
            F.col("detail_text"),
        ),
    }
    return (
        joined.withColumn("outcome", outcome).withColumns(detail_columns).drop("is_cut")
    )


def merged_fields() -> dict[str, Column]:
    """Return the merged detail columns and description. Requires `with_details` and those fields to be parsed."""
    detail = F.col("detail")

    def merge_field(column: str, name: str) -> Column:
        original = (
            as_flag(field(name))
            if JOB_DETAILS.columns[column] == "boolean"
            else field(name)
        )
        return F.when(detail.isNotNull(), detail[name]).otherwise(original)

    columns = {
        column: merge_field(column, name) for column, name in DETAIL_FIELDS.items()
    }
    return columns | {
        "job_description": F.coalesce("detail_text", field("jobDescription"))
    }


def merged_json() -> Column:
    """Return the merged posting as canonical JSON, preserving unknown fields. Requires `with_details`."""
    detail = F.col("detail")
    detail_text = F.col("detail_text")
    json_options = {"ignoreNullFields": "false"}
    json_with_description = F.to_json(
        detail.withField("jobDescription", detail_text), json_options
    )
    return canonical_json(
        "posting",
        F.when(detail_text.isNotNull(), json_with_description).otherwise(
            F.to_json(detail, json_options)
        ),
    )
