"""Detect and remove documents that overlap with a benchmark, using a positional index of the corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postings_mart.llm.common.documents import document_key, join_decisions_by_key
from postings_mart.llm.phrase_index import DOCUMENT_KEY, PhraseIndex
from postings_mart.sources.scratch import (
    materialize,
    new_scratch_path,
    materialize_and_clean_up,
)


def compute_overlap(
    index: PhraseIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_words`, `n_hit` and sorted distinct `item_ids` for each indexed document.

    `n_hit` counts the words covered by a match of any `window` consecutive words of a benchmark item; see
    `PhraseIndex.search`. Items with a null id count toward `n_hit` but are omitted from `item_ids`.
    """
    preceding_rows = (
        Window.partitionBy(*DOCUMENT_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_rows)), F.lit(0)
    )
    hits = (
        index.search(benchmark, window, slop)
        .withColumn("fresh", new_hit_count)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sum("fresh").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return index.documents.join(hits, list(DOCUMENT_KEY), "left").selectExpr(
        "doc_id",
        "text_hash",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Run `compute_overlap` on a temporary index that is built in scratch space and deleted afterwards.

    Returns one row per input row, including duplicates and rows with a null id. Null text counts as zero words,
    and an empty benchmark produces no matches.
    """
    spark = docs.sparkSession

    def build_report() -> DataFrame:
        return compute_overlap(
            PhraseIndex.build(docs, new_scratch_path(spark, "index")),
            benchmark,
            window,
            slop,
        )

    return materialize_and_clean_up(spark, build_report)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows that have no overlap with the benchmark."""
    report = measure_contamination(docs, benchmark, window, slop).select(
        F.struct("doc_id", "text_hash").alias("key"), "n_hit"
    )
    contaminated_keys = materialize(report.filter("n_hit > 0").select("key").distinct())
    return join_decisions_by_key(
        docs, document_key(), contaminated_keys, "left_anti", report
    ).select("row.*")
