"""Predefined corpus queries. Each applies one operator to full tables in a directory and summarizes the result.

Queries write their files to a new scratch directory. Classifiers are trained on 80% of the documents, with the
rest held out for evaluation.
"""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postings_mart.llm import (
    chat,
    decontamination,
    language_id,
    mixing,
    quality_rules,
    secret_scan,
    simhash,
    token_files,
    toxicity,
    toxicity_training,
    warc,
)
from postings_mart.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SOURCE_WEIGHTS = (5, 2, 1)
CAPTURED_AT = datetime(2026, 3, 15, tzinfo=UTC)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_holdout() -> Column:
    return F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, true)")


def round_trip_tokens(
    docs: DataFrame, tokenizer_dir: str | None = None, folder: str | None = None
) -> DataFrame:
    """Write token files to `folder` and read them back. `tokenizer_dir` defaults to the TOKENIZER_DIR env var."""
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "tokens")
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    token_files.write_token_files(docs, folder, tokenizer_file, END_OF_DOCUMENT)
    tokens = token_files.read_token_files(spark, folder)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's offset in the token files, its token count and the CRC-32 of its token ids."""
    return round_trip_tokens(read_table(spark, data_dir, "documents"), tokenizer_dir)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's dominant language, that language's share, and the number of single-language spans."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language_id.identify_languages(
        docs, language_id.train_language_model(docs.filter(~_is_holdout()))
    )
    with_holdout_flag = predictions.withColumn("held_out", _is_holdout())
    return with_holdout_flag.selectExpr(
        "doc_id", "held_out", "lang AS lang_pred", "score", "size(spans) AS n_runs"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix, cycling source weights 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixing.expand_plan_to_rows(plan).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "round(rate, 6) AS rate",
        "copies",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC archives and return each page's payload size, digest and revisit target."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir, CAPTURED_AT)
    records = warc.read_archives(spark, archive_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its predicted label at a 0.5 threshold."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_training.train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_holdout())
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with its loss mask as start:end spans."""
    examples = chat.render_per_participant(read_table(spark, data_dir, "conversations"))
    loss_turns = F.filter("turns", lambda turn: turn["in_loss"])
    mask = F.array_join(
        F.transform(
            loss_turns, lambda turn: F.concat_ws(":", turn["start"], turn["end"])
        ),
        ",",
    )
    return examples.select(
        "conv_id",
        "part",
        "assistant",
        F.size("turns").alias("n_turns"),
        "text",
        mask.alias("mask"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a digest of the known-format spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    known_spans = F.filter("spans", lambda span: span["kind"] != secret_scan.RANDOM)
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, secret_scan.FORMATS),
        F.sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and its component's smallest id (Hamming distance <= 4)."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five measures per document, whether it is too short or repetitive, and whether it passes all rules."""
    report = (
        quality_rules.n_words,
        quality_rules.word_chars,
        quality_rules.n_symbols,
        quality_rules.n_dup_lines,
        quality_rules.n_repeat_words,
    )
    evaluated = quality_rules.evaluate_quality(
        read_table(spark, data_dir, "documents"), report=report
    )
    too_short = quality_rules.TOO_SHORT.rejects(F.col("n_words"))
    repetitive = quality_rules.REPETITIVE.rejects(
        F.col("n_repeat_words"), F.col("n_words")
    )
    flag_columns = {
        "base_failed": too_short | repetitive,
        "kept": F.isnull("rejected_by"),
    }
    return evaluated.withColumns(flag_columns).drop("rejected_by")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.measure_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
