import re
from collections import Counter
from random import Random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from postings_mart.llm import quality_rules, queries
from postings_mart.llm.quality_rules import (
    RULES,
    Profile,
    Rule,
    Texts,
    order_rules_by_efficiency,
    first_rejection,
)
from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    split_words,
    write_corpus,
)
from tests.support import arrow_table, assert_same_rows, collect_rows, drop_columns

TEXT_FRAGMENTS = ["a ", "a ", "a ", "é#", "\n", "\t", "😀 "]


def compute_expected_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                n + k
                for n, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(5)
            }
        ),
    }


def expected_row(row: dict) -> dict:
    metrics = compute_expected_metrics(row["text"])
    failed = (
        metrics["n_words"] < 10
        or 100 * metrics["n_repeat_words"] > 20 * metrics["n_words"]
    )
    return {"doc_id": row["doc_id"], **metrics, "base_failed": failed}


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), min_size=1
    )
)
def test_metrics_match_python_reference(texts):
    batch = Texts(pa.array(["cut off", *texts])[1:])
    for name in compute_expected_metrics(""):
        assert getattr(quality_rules, name)(batch).tolist() == [
            compute_expected_metrics(text)[name] for text in texts
        ]


def test_each_rule_rejects_matching_text_regardless_of_order():
    # The low-quality examples are synthetic.
    clean_words = generate_text(Random(4), 60).split()
    text_by_rule = {
        None: " ".join(clean_words),
        "too_short": " ".join(clean_words[:9]),
        "repetitive": " ".join(clean_words * 2),
        "symbols": " | ".join(clean_words),
        "word_length": " ".join(word * 6 for word in clean_words),
        "few_letters": " ".join(map(str, range(1000, 1060))),
        "shouting": " ".join(clean_words).upper(),
        "repeated_lines": "".join(
            f"home\nnews\nshop\n{word}{n}\n" for n, word in enumerate(clean_words)
        ),
        "echoes": " ".join(f"{word} {word}" for word in clean_words),
    }
    for rules in (RULES, RULES[::-1]):
        assert first_rejection(
            Texts(pa.array(text_by_rule.values())), rules, {}
        ).to_pylist() == list(text_by_rule)


def test_later_metrics_skip_rejected_rows():
    evaluated_texts = []

    def spy_metric(batch):
        evaluated_texts.extend(batch.cells.to_pylist())
        return batch.utf8.lengths

    rules = [
        quality_rules.TOO_SHORT,
        Rule("never", (spy_metric,), lambda size: size < 0),
    ]
    first_rejection(Texts(pa.array(["short", "word " * 10])), rules, {})
    assert evaluated_texts == ["word " * 10]


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    too_short, repetitive, symbols = RULES[:3]
    failures = {
        frozenset(["repetitive"]): 50,
        frozenset(["too_short", "symbols"]): 20,
        frozenset(): 900,
    }
    profile = Profile({"n_words": 1, "n_symbols": 1, "n_repeat_words": 9}, failures)
    assert order_rules_by_efficiency(RULES[:3], profile) == [
        too_short,
        repetitive,
        symbols,
    ]
    assert order_rules_by_efficiency(
        RULES[:3], profile, [quality_rules.n_repeat_words]
    ) == [repetitive, too_short, symbols]


def test_handles_edge_case_rows(as_if_large, tmp_path):
    rows = make_edge_case_documents()
    folder = write_corpus(tmp_path, documents=arrow_table(DOCUMENT_COLUMNS, rows))
    results = collect_rows(queries.quality_verdicts(as_if_large, folder))
    assert_same_rows(drop_columns(results, "kept"), [expected_row(row) for row in rows])

    docs_df = documents(as_if_large, rows)
    filtered_df = quality_rules.drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row["doc_id"] for row in results if row["kept"]
    )
    assert sum(quality_rules.profile_rules(docs_df).failures.values()) == len(rows)
    assert quality_rules.evaluate_quality(docs_df.limit(0)).collect() == []


def test_sample_size_does_not_affect_filter_results(spark):
    docs_df = documents(spark, make_edge_case_documents())
    expected = Counter(
        row.doc_id for row in quality_rules.drop_low_quality(docs_df).collect()
    )
    for sample_size in (0, 4):
        passed_df = quality_rules.evaluate_quality(
            docs_df, sample_size=sample_size
        ).filter("rejected_by IS NULL")
        for result_df in passed_df, quality_rules.drop_low_quality(
            docs_df, sample_size=sample_size
        ):
            assert Counter(row.doc_id for row in result_df.collect()) == expected


def test_query_on_sample_data(spark, given_tables):
    folder = given_tables / "sf0.01"
    results = collect_rows(queries.quality_verdicts(spark, str(folder)))
    assert_same_rows(
        drop_columns(results, "kept"),
        [expected_row(row) for row in read_table_rows(folder, "documents")],
    )
    assert not any(row["kept"] and row["base_failed"] for row in results)
    quality_labels = {
        row["doc_id"]: row["quality"] == 1 for row in read_table_rows(folder, "labels")
    }
    labelled_rows = [
        row
        for row in results
        if row["doc_id"] in quality_labels and not row["base_failed"]
    ]
    is_correct = [row["kept"] == quality_labels[row["doc_id"]] for row in labelled_rows]
    assert sum(is_correct) >= 0.99 * len(is_correct)
