"""Build training token files from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input schema. Usage:

    spark-submit corpus_pipeline.py --inputs /data/corpus --output /data/tokens
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postings_mart.llm import decontamination, mixing, quality_rules, simhash
from postings_mart.llm.queries import SOURCE_WEIGHTS, read_table, round_trip_tokens
from postings_mart.session import start_session
from postings_mart.sources.scratch import (
    new_scratch_path,
    released_afterwards,
    materialize_and_clean_up,
)


def filter_by_quality(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality_rules.drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each SimHash group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, input_dir, "benchmark"), window=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 5, 2, 1 and at most three copies per document. Copies keep their id."""
    return mixing.mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_copies=3
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, input_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write the token files and return the location, length and checksum of each document copy."""
    return round_trip_tokens(docs, folder=token_dir)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlap),
    ("source_mix", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, input_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared scratch directory.

    Token files are written to `token_dir` (default: a new scratch path). Intermediate results are deleted at the end.
    """
    token_dir = token_dir or new_scratch_path(spark, "tokens")
    *selection_stages, (_, final_stage) = STAGES

    def run_stages() -> DataFrame:
        docs = read_table(spark, input_dir, "documents")
        for _, stage in selection_stages:
            docs = materialize_and_clean_up(
                spark, partial(stage, spark, docs, input_dir)
            )
        return final_stage(spark, docs, input_dir, token_dir)

    return materialize_and_clean_up(spark, run_stages)


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--inputs",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token files"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or start_session()
    with released_afterwards(spark):
        run(spark, args.inputs, args.output).selectExpr(
            "count(*) AS documents", "sum(n_tokens) AS tokens"
        ).show()


if __name__ == "__main__":
    main()
