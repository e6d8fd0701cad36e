"""Post-load data quality reports. Issues are logged as warnings and never fail a job or modify a checked table."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postings_mart.operators import quality
from postings_mart.plans.maintenance import read_layers
from postings_mart.session import run_concurrently
from postings_mart.sources.scratch import checkpointed, releases_scratch
from postings_mart.sources.warehouse import Commit, Warehouse, WriteResult

log = logging.getLogger(__name__)

SOURCE_REPORT = "report_sources"

# Warning messages for each report, keyed by the SQL aggregate that counts the violations.
WARNINGS = {
    SOURCE_REPORT: {
        "count_if(truncation_warning)": "the descriptions of %d sources look cut at a fixed length",
        "count_if(cleanup_recommended)": "%d sources have repeated keys; a duplicate cleanup is recommended",
    },
    "report_employers": {
        "sum(ids_in_jobs - ids_in_dimension)": "%d employer ids have no name and no dimension row"
    },
}


def _publish_report(commit: Commit, name: str, report: DataFrame) -> WriteResult:
    warnings = WARNINGS.get(name, {})
    result = commit.replace(
        name,
        report,
        figures={count_expr: F.expr(count_expr) for count_expr in warnings},
    )
    for count_expr, count in result.figures.items():
        if count:
            log.warning(warnings[count_expr], count)
    return result


@releases_scratch
def write_quality_reports(
    warehouse: Warehouse, *, detailed: bool = True
) -> dict[str, WriteResult]:
    """Publish the per-source report and, if `detailed`, the description, duplicate and employer reports."""
    layers = read_layers(warehouse)
    lengths = checkpointed(quality.description_lengths(layers.staged))
    reports = {SOURCE_REPORT: quality.source_report(layers, lengths)}
    if detailed:
        reports |= {
            "report_duplicates": quality.duplicate_report(layers),
            "report_description_lengths": quality.length_profile(lengths),
            "report_truncation": quality.truncation_risk(lengths),
            "report_employers": quality.employer_consistency(layers.staged),
        }
    with warehouse.commit() as commit:
        writes = {
            name: partial(_publish_report, commit, name, report)
            for name, report in reports.items()
        }
        return run_concurrently(warehouse.spark, writes)
