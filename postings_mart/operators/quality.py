"""Data quality checks on the landing, staging and skill tables. All rows are counted, including duplicates."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postings_mart.functions.basics import first_matching_label
from postings_mart.functions.descriptions import (
    ADEQUATE_LENGTH,
    MIN_COMPLETE_LENGTH,
    SNIPPET_LENGTH,
)
from postings_mart.operators.ranking import row_numbers
from postings_mart.schemas import JOB_KEY, LAYERS, SKILL_KEY
from postings_mart.sources.inputs import create_local_dataframe

# Description lengths in characters: nearly empty, longer than a search snippet, and common truncation limits.
VERY_SHORT_LENGTH = 50
ENRICHED_LENGTH_THRESHOLD = 450
SUSPICIOUS_LENGTHS = (450, 453, 500, 1000, 2000, 3000, 5000)
SUSPICIOUS_PERCENT = 5

# Number of lengths reported per source. Only lengths whose count exceeds the threshold below qualify.
TOP_LENGTHS = 10
COMMON_LENGTH_COUNT_THRESHOLD = 5
DUPLICATE_SAMPLES = 3


class Layers(NamedTuple):
    landing: DataFrame
    staged: DataFrame
    skills: DataFrame


def _all_keys(layers: Layers, *columns: str) -> DataFrame:
    """Union the keys of all rows in the three tables. `skill` is null for the two job tables."""
    layer_pairs = zip(LAYERS, layers)
    key_dfs = (
        df.select(F.lit(table.name).alias("table_name"), *table.key, *columns)
        for table, df in layer_pairs
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), key_dfs
    )


def _key_counts(layers: Layers) -> DataFrame:
    """Count rows per key. Each table is aggregated separately to avoid shuffling bucketed tables."""
    counts = (
        df.groupBy(*table.key).agg(F.count("*").alias("copies"))
        for table, df in zip(LAYERS, layers)
    )
    return _all_keys(Layers(*counts), "copies")


def duplicate_groups(layers: Layers) -> DataFrame:
    """Return every duplicate key, with its rank (`place`) within its table by number of copies."""
    duplicates = _key_counts(layers).filter("copies > 1")
    ranked = row_numbers(
        duplicates, "place", [F.desc("copies"), *SKILL_KEY], ["table_name"]
    )
    return ranked.select("table_name", "place", *SKILL_KEY, "copies")


def duplicate_report(layers: Layers) -> DataFrame:
    """Return row, key and duplicate counts and the most duplicated keys for each table, including empty tables."""
    key_counts = _key_counts(layers)
    totals = key_counts.groupBy("table_name").agg(
        F.expr("sum(copies) AS total_rows"),
        F.expr("count(*) AS unique_keys"),
        F.expr("count_if(copies > 1) AS duplicate_keys"),
    )
    # When filtering on row_number, Spark keeps only each task's top rows before the shuffle.
    rank_window = Window.partitionBy("table_name").orderBy(F.desc("copies"), *SKILL_KEY)
    sample_text = F.concat_ws(":", F.concat_ws("/", *SKILL_KEY), "copies")
    samples = (
        key_counts.filter("copies > 1")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= DUPLICATE_SAMPLES)
        .groupBy("table_name")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", sample_text.alias("text"))))[
                "text"
            ].alias("samples")
        )
    )
    return (
        create_local_dataframe(
            key_counts.sparkSession,
            [(table.name,) for table in LAYERS],
            "table_name string",
        )
        .join(totals.join(samples, "table_name", "left"), "table_name", "left")
        .fillna(0)
        .selectExpr(
            *totals.columns,
            "total_rows - unique_keys AS extra_rows",
            "total_rows = unique_keys AS is_clean",
            "coalesce(samples, array()) AS samples",
        )
    )


def layer_reconciliation(layers: Layers) -> DataFrame:
    """Return each job's row counts in the three tables and the first discrepancy found between the layers."""
    count_aliases = zip(LAYERS, ("landing_rows", "staged_rows", "skill_rows"))
    finding_conditions = {
        "orphan_skills": "skill_rows > 0 AND staged_rows = 0",
        "not_staged": "staged_rows = 0",
        "not_landed": "landing_rows = 0",
        "no_skills": "skill_rows = 0",
    }
    return (
        _all_keys(layers)
        .groupBy(*JOB_KEY)
        .agg(
            *(
                F.count_if(F.col("table_name") == table.name).alias(name)
                for table, name in count_aliases
            )
        )
        .withColumn(
            "finding",
            first_matching_label(
                {
                    finding: F.expr(condition)
                    for finding, condition in finding_conditions.items()
                },
                "complete",
            ),
        )
    )


def employer_consistency(jobs: DataFrame) -> DataFrame:
    """Check that every employer id has a name, and therefore a dimension row, and count ids with multiple names."""
    name_counts = jobs.groupBy("employer_id", "employer_name").count()
    employer_stats = name_counts.groupBy("employer_id").agg(
        F.expr("sum(count) AS postings"),
        F.expr("IF(employer_id IS NULL, 0, count(employer_name)) AS names"),
    )
    return employer_stats.selectExpr(
        "count(employer_id) AS ids_in_jobs",
        "count_if(names > 0) AS ids_in_dimension",
        "count(employer_id) = count_if(names > 0) AS consistent",
        "count_if(names > 1) AS ids_with_several_names",
        "coalesce(sum(postings) FILTER (WHERE names = 0), 0) AS rows_without_employer",
    )


def description_lengths(jobs: DataFrame) -> DataFrame:
    """Count `postings` per source and `text_length`. This histogram is the input to all description reports."""
    length = F.length("job_description").alias("text_length")
    return jobs.groupBy("source_name", length).agg(F.count("*").alias("postings"))


def length_profile(length_counts: DataFrame) -> DataFrame:
    """Count missing, short and adequate descriptions per source. Null descriptions are treated as length 0."""
    length_conditions = {
        "no_description": "text_length = 0",
        "very_short": f"text_length < {VERY_SHORT_LENGTH}",
        "short_text": f"text_length < {MIN_COMPLETE_LENGTH}",
        "adequate": f"text_length >= {ADEQUATE_LENGTH}",
    }
    return (
        length_counts.fillna(0, "text_length")
        .groupBy("source_name")
        .agg(
            F.sum("postings").alias("total_jobs"),
            *(
                F.expr(f"sum(IF({condition}, postings, 0))").alias(name)
                for name, condition in length_conditions.items()
            ),
            F.min("text_length").alias("min_length"),
            F.max("text_length").alias("max_length"),
            F.expr(
                "(2 * sum(text_length * postings) + sum(postings)) DIV (2 * sum(postings)) AS avg_length"
            ),
        )
    )


def truncation_risk(length_counts: DataFrame) -> DataFrame:
    """Return each source's most common description lengths, flagging likely truncation limits as `suspicious`.

    The window functions process one row per distinct length, regardless of how many postings a source has.
    """
    source_window = Window.partitionBy("source_name")
    postings = F.col("postings")
    length = F.col("text_length")
    is_frequent = (
        postings * 100 > F.sum(postings).over(source_window) * SUSPICIOUS_PERCENT
    )
    truncation_indicators = {
        "suspicious": length.isin(*SUSPICIOUS_LENGTHS) & is_frequent,
        "stuck_at_453": F.sum(
            F.when(length == SNIPPET_LENGTH, postings).otherwise(0)
        ).over(source_window),
    }
    return (
        length_counts.withColumns(truncation_indicators)
        .filter(length.isNotNull() & (postings > COMMON_LENGTH_COUNT_THRESHOLD))
        .withColumn(
            "place", F.row_number().over(source_window.orderBy(postings.desc(), length))
        )
        .filter(F.col("place") <= TOP_LENGTHS)
        .select("source_name", length, postings, "place", *truncation_indicators)
    )


def source_report(layers: Layers, length_counts: DataFrame) -> DataFrame:
    """Return enrichment and skill totals, plus truncation and duplicate key flags, for each source in any table."""
    description_stats = length_counts.groupBy("source_name").agg(
        F.expr("sum(postings) AS total_jobs"),
        F.expr(
            f"sum(postings) FILTER (WHERE text_length > {ENRICHED_LENGTH_THRESHOLD}) AS enriched_jobs"
        ),
        F.expr(
            "sum(postings) FILTER (WHERE coalesce(text_length, 0) = 0) AS missing_descriptions"
        ),
    )
    skill_stats = layers.skills.groupBy("source_name").agg(
        F.count_distinct("skill").alias("unique_skills"),
        F.count_distinct("job_id").alias("jobs_with_skills"),
        F.count("*").alias("skill_matches"),
    )
    truncation_flags = (
        truncation_risk(length_counts)
        .groupBy("source_name")
        .agg(F.bool_or("suspicious").alias("looks_cut"))
    )
    sources = (
        _key_counts(layers)
        .groupBy("source_name")
        .agg(F.expr("max(copies) > 1 AS cleanup_recommended"))
    )
    joined = reduce(
        lambda acc, df: acc.join(df, "source_name", "left"),
        (description_stats, skill_stats, truncation_flags),
        sources,
    )
    return joined.fillna(0).selectExpr(
        *description_stats.columns,
        "try_divide(100 * enriched_jobs, total_jobs) AS enrichment_pct",
        *skill_stats.columns[1:],
        "looks_cut IS TRUE AS truncation_warning",
        "cleanup_recommended",
    )
