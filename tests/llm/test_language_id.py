from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from postings_mart.llm import queries
from postings_mart.llm.common.ragged import Ragged, lengths_to_offsets
from postings_mart.llm.crf import forward_backward
from postings_mart.llm.language_id import identify_languages, train_language_model
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(9)
    languages = ["ka"] * 300 + ["vo"] * 30 + ["ел"] * 3
    rows = [
        {"doc_id": n, "text": generate_text(rng, 80, lang), "lang": lang}
        for n, lang in enumerate(languages)
    ]
    rows_without_letters = [
        {"doc_id": 800, "text": "123", "lang": "digits"},
        {"doc_id": 801, "text": None, "lang": "none"},
    ]
    return train_language_model(
        documents(spark, rows + rows_without_letters + make_edge_case_documents()),
        sample_size=50,
        steps=60,
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = Ragged(rng.normal(size=(10, 3)), lengths_to_offsets([2, 0, 5, 1, 2]))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((10, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(scores.offsets):
        positions, paths = np.arange(start, end), [
            np.array(path, int) for path in product(range(3), repeat=end - start)
        ]
        weights = np.exp(
            [
                scores.values[positions, path].sum()
                + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(scores, transitions), (marginals, transition_counts)
    ):
        assert actual == pytest.approx(expected)


def test_model_learns_rare_languages_and_favours_self_transitions(model):
    assert model.languages == sorted(SYLLABLES)
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_segments_code_switched_text_into_language_spans(spark, model):
    rng = Random(10)
    segments = [
        (language, generate_text(rng, num_words, language))
        for language, num_words in [("vo", 8), ("ел", 40), ("ka", 5)]
    ]
    text = "😀 " + ", ".join(segment for _, segment in segments).upper()
    (prediction,) = identify_languages(
        documents(spark, make_document_rows([text])), model
    ).collect()
    assert [
        (span.lang, text[span.start : span.end].lower()) for span in prediction.spans
    ] == segments
    assert prediction.lang == "ел"
    assert prediction.score == pytest.approx(
        sum(map(str.isalpha, segments[1][1])) / sum(map(str.isalpha, text)), abs=0.02
    )


def test_handles_edge_case_rows(as_if_large, model):
    rows = make_edge_case_documents() + make_document_rows(["́"])
    predictions = identify_languages(documents(as_if_large, rows), model).collect()
    assert [row.doc_id for row in predictions] == [row["doc_id"] for row in rows]
    assert [row.lang != "und" for row in predictions] == [
        any(map(str.isalpha, row["text"] or "")) for row in rows
    ]
    assert all(0 <= row.score <= 1 for row in predictions)


def test_handles_empty_training_and_inference_input(spark, model):
    empty_df = documents(spark, [])
    predictions_df = identify_languages(
        documents(spark, make_document_rows(["words"])), train_language_model(empty_df)
    )
    assert predictions_df.collect() == [(0, "und", 0.0, [])]
    assert identify_languages(empty_df, model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, given_tables):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(given_tables / "sf0.01", "documents")
    }
    predictions = queries.document_languages(
        spark, str(given_tables / "sf0.01")
    ).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and sum(is_correct) >= 0.98 * len(is_correct) > 100
    )
