from collections import Counter
from random import Random

from postings_mart.llm import phrase_index, queries
from postings_mart.llm.decontamination import measure_contamination, drop_contaminated
from postings_mart.llm.phrase_index import PhraseIndex
from postings_mart.llm.statements import BENCHMARK_OVERLAP_SQL
from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    documents,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import arrow_table, assert_same_rows, sql_rows


def make_benchmark_table(items):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return arrow_table({"item_id": "bigint", "text": "string"}, rows)


def find_contaminated_positions(
    doc_words: list[str], item_words: list[str], window: int | None, slop: int
) -> set[int]:
    width = min(len(item_words), window or len(item_words))
    positions = set()
    for phrase in (
        item_words[n : n + width] for n in range(len(item_words) - width + 1)
    ):
        for start in (n for n, word in enumerate(doc_words) if word == phrase[0]):
            candidate_positions = iter(
                range(start, min(start + width + slop, len(doc_words)))
            )
            matched_positions = [
                next((n for n in candidate_positions if doc_words[n] == word), None)
                for word in phrase
            ]
            if None not in matched_positions:
                positions.update(range(start, matched_positions[-1] + 1))
    return positions


def test_phrase_and_proximity_search_matches_brute_force(
    as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(phrase_index, "SEGMENT_BYTES", 600)
    monkeypatch.setattr(phrase_index, "QUERY_BLOCK_BYTES", 500)
    rng = Random(6)
    texts = [rng.choices("aaabbcde", k=rng.randrange(40)) for _ in range(60)]
    items = [rng.choices("aabbcdef", k=rng.randint(1, 7)) for _ in range(25)]
    index = PhraseIndex.build(
        documents(as_if_large, make_document_rows(map(" ".join, texts))),
        str(tmp_path / "index"),
    )
    benchmark_df = as_if_large.createDataFrame(
        make_benchmark_table(enumerate(map(" ".join, items)))
    )

    for window, slop in [(None, 0), (3, 0), (4, 2)]:
        matches = index.search(benchmark_df, window, slop).collect()
        assert sorted(
            (m.doc_id, m.item_id, position)
            for m in matches
            for position in range(m.start, m.end)
        ) == [
            (doc_id, item_id, position)
            for doc_id, doc_words in enumerate(texts)
            for item_id, item_words in enumerate(items)
            for position in sorted(
                find_contaminated_positions(doc_words, item_words, window, slop)
            )
        ]


def test_query_handles_edge_case_rows(as_if_large, tmp_path):
    item_words = generate_text(Random(7), 30).split()
    overlapping_docs = [
        item_words[:9],
        item_words[9:],
        ["zz", *item_words[3:13], "zz"],
        [f"{word.upper()}," for word in item_words],
        item_words[:15] + item_words,
    ]
    rows = make_document_rows(map(" ".join, overlapping_docs)) + [
        row for row in make_edge_case_documents() if (row["doc_id"] or 0) > 0
    ]
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[5:])),
        (2, "two, words"),
        (2, "école"),
        (3, None),
        (4, "..."),
    ] * 2
    folder = write_corpus(
        tmp_path,
        documents=arrow_table(DOCUMENT_COLUMNS, rows),
        benchmark=make_benchmark_table(items),
    )
    expected = sql_rows(BENCHMARK_OVERLAP_SQL, folder)
    hits = {row["doc_id"]: row["n_hit"] for row in expected if row["n_hit"]}
    assert hits == {1: 21, 2: 10, 3: 30, 4: 45, 9004: 2, 9006: 1}
    assert_same_rows(queries.benchmark_overlap(as_if_large, folder), expected)


def test_duplicate_and_null_id_rows_are_filtered_by_text(as_if_large):
    *clean_rows, duplicate_row, _, contaminated_null_id_row, clean_null_id_row = (
        rows
    ) = make_edge_case_documents()
    benchmark_df = as_if_large.createDataFrame(
        make_benchmark_table(
            [(1, duplicate_row["text"]), (None, contaminated_null_id_row["text"])]
        )
    )
    docs_df = documents(as_if_large, rows)
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(row.text for row in filtered_df.collect()) == Counter(
        row["text"] for row in [*clean_rows, clean_null_id_row]
    )


def test_empty_benchmark_produces_no_matches(spark):
    report_df = measure_contamination(
        documents(spark, make_document_rows(["some words", None])),
        spark.createDataFrame(make_benchmark_table([])),
    )
    assert sorted(report_df.select("n_words", "n_hit", "item_ids").collect()) == [
        (0, 0, []),
        (2, 0, []),
    ]


def test_query_on_sample_data(spark, given_tables):
    folder = str(given_tables / "sf0.01")
    expected = sql_rows(BENCHMARK_OVERLAP_SQL, folder)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, folder), expected)
