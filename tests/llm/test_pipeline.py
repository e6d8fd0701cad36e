from collections import Counter
from pathlib import Path
from random import Random

import corpus_pipeline
from postings_mart.llm.token_files import read_token_files
from postings_mart.sources.scratch import materialize, get_scratch_root
from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    documents,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import arrow_table

BENCHMARK_TEXT = generate_text(Random(15), 20, "vo")
BENCHMARK = arrow_table(
    {"item_id": "bigint", "text": "string"}, [{"item_id": 1, "text": BENCHMARK_TEXT}]
)


def test_each_stage_processes_previous_stage_output(as_if_large, tmp_path):
    rng = Random(16)
    clean_texts = [generate_text(rng, 300) for _ in range(40)]
    bad_text_by_stage = {
        "quality_rules": clean_texts[0].replace(" ", " | "),
        "near_dedup": clean_texts[1].title(),
        "decontamination": BENCHMARK_TEXT,
    }
    rows = [
        row | {"source": "ab"[row["doc_id"] % 2]}
        for row in make_document_rows([*clean_texts, *bad_text_by_stage.values()])
    ]
    docs_df, folder = documents(
        as_if_large, rows + make_edge_case_documents()
    ), write_corpus(tmp_path, benchmark=BENCHMARK)

    *selection_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in selection_stages:
        input_df, docs_df = docs_df, materialize(stage(as_if_large, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        text_counts = Counter(row.text for row in docs_df.collect())
        if name in bad_text_by_stage:
            assert bad_text_by_stage.pop(name) not in text_counts and {
                *clean_texts,
                *bad_text_by_stage.values(),
            } <= set(text_counts)
    assert 1 < max(text_counts.values()) <= 3

    tokenized_rows = tokenize(as_if_large, docs_df, folder).collect()
    assert Counter(row.doc_id for row in tokenized_rows) == Counter(
        row.doc_id for row in docs_df.collect()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    folder = write_corpus(
        tmp_path, documents=arrow_table(DOCUMENT_COLUMNS, []), benchmark=BENCHMARK
    )
    result_df = corpus_pipeline.run(spark, folder)
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )


def test_cli_writes_token_files_and_cleans_up_scratch_files(
    spark, given_tables, tmp_path, capsys
):
    scratch_root = Path(get_scratch_root(spark))
    existing_files = set(scratch_root.rglob("part-*"))
    corpus_pipeline.main(
        ["--inputs", str(given_tables / "sf0.001"), "--output", str(tmp_path)]
    )
    assert set(scratch_root.rglob("part-*")) <= existing_files
    (token_count,) = (
        read_token_files(spark, str(tmp_path)).selectExpr("sum(n_tokens)").first()
    )
    assert token_count and str(token_count) in capsys.readouterr().out
