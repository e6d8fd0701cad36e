"""Filter fetched postings for loading and count the postings that pass each stage per run."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postings_mart.functions.basics import first_matching_label, let
from postings_mart.functions.dates import is_expired, parse_instant
from postings_mart.functions.descriptions import needs_detail
from postings_mart.functions.text import first_non_empty
from postings_mart.functions.titles import passes_title_filter
from postings_mart.operators.dedup import keep_latest
from postings_mart.operators.enrichment import latest_details, posting_description
from postings_mart.operators.json_fields import (
    FIELDS,
    with_column_computed_once,
    field,
    with_fields,
)
from postings_mart.operators.lookup import hashed, lookup_join
from postings_mart.operators.pages import (
    explode_page_elements,
    page_summaries,
    page_window,
    parse_pages,
    quarantined_pages,
)
from postings_mart.schemas import FETCH_ORDER, JOB_KEY, POSTING_KEY
from postings_mart.settings import Settings
from postings_mart.sources.scratch import materialize

TITLE_FIELDS = ("jobTitle", "title")

type TitleTest = Callable[[Column], Column]


def posting_title() -> Column:
    return first_non_empty(*map(field, TITLE_FIELDS))


def screen_postings(
    postings: DataFrame,
    settings: Settings,
    title_filter: TitleTest | None = None,
    now: Column | None = None,
) -> DataFrame:
    """Add a `verdict` column based on each posting's own fields: 'title', 'expired' or 'passed'.

    `title_filter` overrides the configured title term lists, and `now` overrides `settings.now`.
    """
    title_filter = title_filter or (
        lambda title: passes_title_filter(title, settings.titles)
    )
    as_of = settings.now if now is None else now
    rejection_rules = {
        "title": ~let(posting_title(), title_filter),
        "expired": let(
            parse_instant(field(settings.fields.expires)),
            lambda expiry: is_expired(expiry, as_of),
        ),
    }
    return with_column_computed_once(
        postings, "verdict", first_matching_label(rejection_rules, "passed")
    )


def apply_blocklist(screened: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Resolve the 'passed' verdict to 'blocked', 'no_id' or 'admitted'. `screened` should be materialized."""
    blocked_ids = (
        blocklist.select("job_id").distinct().withColumn("is_blocked", F.lit(True))
    )
    id_verdict = first_matching_label(
        {"blocked": F.col("is_blocked"), "no_id": F.col("job_id").isNull()}, "admitted"
    )
    verdict = F.when(F.col("verdict") == "passed", id_verdict).otherwise(
        F.col("verdict")
    )
    return (
        lookup_join(screened, blocked_ids, ["job_id"], spread_by=POSTING_KEY)
        .withColumn("verdict", verdict)
        .drop("is_blocked")
    )


def filter_by_posting_keys(rows: DataFrame, posting_keys: DataFrame) -> DataFrame:
    """Return the rows whose posting key (page and position) appears in `posting_keys`."""
    return rows.join(
        hashed(posting_keys.select(*POSTING_KEY)), list(POSTING_KEY), "left_semi"
    )


@dataclass(frozen=True)
class IngestBatch:
    """A parsed batch of pages: the failed pages, the retained pages and their `postings` with verdicts.

    Filtering and deduplication run on the narrow `postings` rows. The JSON payload stays in `passed` and is
    retrieved only for the selected postings.
    """

    failed_pages: DataFrame
    kept_pages: DataFrame
    postings: DataFrame
    passed: DataFrame

    @property
    def admitted(self) -> DataFrame:
        return self.postings.filter("verdict = 'admitted'")

    def latest_admitted(self, order_by: Sequence[str] = FETCH_ORDER) -> DataFrame:
        """Return the latest admitted posting for each job, with its JSON."""
        latest_keys = keep_latest(
            self.admitted.select(*JOB_KEY, *order_by), JOB_KEY, order_by
        )
        return filter_by_posting_keys(self.passed, latest_keys)

    def every_admitted(self) -> DataFrame:
        """Return all admitted postings, including duplicates, with their JSON."""
        return filter_by_posting_keys(self.passed, self.admitted)

    def without_id(self) -> DataFrame:
        """Return the postings rejected only for a missing job id, with their JSON."""
        rejected = self.postings.filter("verdict = 'no_id'")
        missing_id_postings = filter_by_posting_keys(
            self.passed.filter("job_id IS NULL"), rejected
        )
        return missing_id_postings.select(
            *POSTING_KEY, "run_id", "source_name", "posting"
        )


def parse_and_screen_pages(
    pages: DataFrame,
    runs: DataFrame | None,
    blocklist: DataFrame,
    settings: Settings,
    title_filter: TitleTest | None = None,
    now: Column | None = None,
) -> IngestBatch:
    """Parse and screen the pages in one materialized pass that all DataFrames in the result share.

    The pass keeps a row for every page, but keeps JSON only for failed pages and postings that pass screening.
    `runs` determines which pages are retained; if it is None, all pages are.
    """
    field_names = settings.fields
    elements = explode_page_elements(
        parse_pages(pages, field_names), field_names, field_names.expires, *TITLE_FIELDS
    )
    masked_columns = {
        "verdict": F.when(F.col("is_posting"), F.col("verdict")),
        "posting": F.when(F.col("verdict") == "passed", F.col("posting")),
    }
    with_verdicts = screen_postings(elements, settings, title_filter, now).withColumns(
        masked_columns
    )
    materialized = materialize(with_verdicts.drop("is_posting", FIELDS))

    screened = materialized.filter("verdict IS NOT NULL").drop(
        "http_status", "body_json", "fault", "total_results", "items"
    )
    kept_pages = materialized.filter("coalesce(pos, 0) = 0")
    postings = screened.drop("posting")
    if runs is not None:
        kept_pages = page_window(page_summaries(kept_pages), runs)
        postings = postings.join(kept_pages.select("page_id"), "page_id", "left_semi")
    classified = materialize(apply_blocklist(postings, blocklist))
    return IngestBatch(
        quarantined_pages(materialized),
        kept_pages,
        classified,
        screened.filter("verdict = 'passed'"),
    )


def run_funnel(
    batch: IngestBatch, runs: DataFrame, details: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per run with its page count and the posting count after each stage, from fetch to staging."""
    staging_flags = F.struct(
        passes_title_filter(field("jobTitle"), settings.titles).alias("title_kept"),
        field("jobDescription").isNotNull().alias("described"),
    )
    posting_flags = with_fields(
        batch.passed, "posting", "jobTitle", "jobDescription"
    ).select(
        *POSTING_KEY,
        let(posting_description(), needs_detail).alias("is_cut"),
        staging_flags.alias("state"),
    )
    passes_filters = F.col("verdict").isin("no_id", "admitted")
    flagged = batch.postings.withColumn("passes", passes_filters).join(
        posting_flags, list(POSTING_KEY), "left"
    )
    job_counts = flagged.groupBy("run_id", *JOB_KEY).agg(
        F.count("*").alias("fetched"),
        F.expr("count_if(verdict != 'title') AS title_kept"),
        F.expr("count_if(passes OR verdict = 'blocked') AS active"),
        F.expr("count_if(passes) AS not_blocked"),
        F.expr("count_if(passes AND is_cut) AS cut"),
        F.max_by(
            "state", F.when(F.col("verdict") == "admitted", F.struct(*FETCH_ORDER))
        ).alias("landed"),
    )
    responses = latest_details(details).select(
        *JOB_KEY, (F.col("detail_text") != "").alias("answer_has_text")
    )
    stage_counts = (
        lookup_join(job_counts, responses, JOB_KEY, spread_by=["run_id"])
        .groupBy("run_id")
        .agg(
            *(
                F.sum(stage).alias(stage)
                for stage in ("fetched", "title_kept", "active", "not_blocked")
            ),
            F.expr("sum(cut) FILTER (WHERE answer_has_text IS NOT NULL) AS enriched"),
            F.expr("sum(cut) FILTER (WHERE answer_has_text IS NULL) AS enrich_failed"),
            F.expr("count(landed) AS landed"),
            F.expr(
                "count_if(landed.title_kept AND (landed.described OR answer_has_text)) AS staged"
            ),
        )
    )
    page_counts = batch.kept_pages.groupBy("run_id").agg(F.count("*").alias("pages"))
    return (
        runs.select("run_id")
        .join(page_counts, "run_id", "left")
        .join(stage_counts, "run_id", "left")
        .fillna(0)
    )
