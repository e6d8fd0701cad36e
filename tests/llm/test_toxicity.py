"""Tests for toxicity scoring. All insults and surrounding sentences are synthetic."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from postings_mart.llm import queries
from postings_mart.llm.common.words import to_code_points
from postings_mart.llm.fuzzy_lexicon import FuzzyLexicon, Term
from postings_mart.llm.toxicity import score_toxicity
from postings_mart.llm.toxicity_training import PRIOR_CUE_FACTORS, train_toxicity_model
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def edit_distance(term: Term, word: str) -> int:
    prev_row, row = [], list(range(len(word) + 1))
    for i, term_char in enumerate(term.letters, 1):
        prev_prev_row, prev_row, row = prev_row, row, [i]
        for j, word_char in enumerate(word):
            row.append(
                min(
                    prev_row[j] + (term_char != word_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
            if (
                i > 1
                and j
                and (term_char, word_char) == (word[j - 1], term.letters[i - 2])
            ):
                row[-1] = min(row[-1], prev_prev_row[j - 1] + 1)
    return min(row) if term.is_stem else row[-1]


def predict_toxic(spark, model, texts) -> list[bool]:
    return [
        row.score >= 0.5
        for row in score_toxicity(
            documents(spark, make_document_rows(texts)), model
        ).collect()
    ]


@pytest.fixture(scope="module")
def model(as_if_large):
    rng = Random(11)

    def generate_toxic_text() -> str:
        insults = rng.choices(
            ["nitwit", "blockhead", "grob" + generate_text(rng, 1)], k=3
        )
        return " ".join(f"{generate_text(rng, 20)} {insult}" for insult in insults)

    duplicate_text = f"{generate_text(rng, 40, 'vo')} nitwit blockhead"
    texts = (
        [generate_toxic_text() for _ in range(60)]
        + [duplicate_text] * 40
        + [f"{generate_text(rng, 60)} grub" for _ in range(300)]
    )
    labels = [(n, int(n < 100)) for n in range(400)] + [
        (0, 0),
        (None, 1),
        (9000, 0),
        (9001, None),
        (777, 1),
        (-7, 0),
    ]
    labels_df = with_conflicting_columns(
        as_if_large.createDataFrame(labels, LABELS_SCHEMA)
    )
    return train_toxicity_model(
        documents(as_if_large, make_document_rows(texts) + make_edge_case_documents()),
        labels_df,
    )


@given(
    st.lists(
        st.builds(Term, st.text("abé", min_size=1, max_size=10), st.booleans()),
        max_size=6,
    ),
    st.lists(st.text("abé", min_size=1, max_size=40), max_size=20),
)
def test_fuzzy_lexicon_matches_nearest_term(terms, words):
    for word, term_index, edits in zip(
        words, *FuzzyLexicon(terms).match(to_code_points(words))
    ):
        distances = [(edit_distance(term, word), n) for n, term in enumerate(terms)]
        candidates = [
            (distance, n) for distance, n in distances if distance <= terms[n].max_edits
        ]
        assert (edits, term_index) == min(candidates, default=(3, -1))


def test_learns_words_and_stems_without_overfitting_to_duplicates(model):
    assert set(model.lexicon.terms) == {
        Term("nitwit"),
        Term("blockhead"),
        Term("grob", is_stem=True),
    }


def test_flags_misspelled_insults_but_not_quotations(spark, model):
    expected_by_text = {
        "You n1twit, you BLOKHED!": True,
        "what a nitwiit and a bl*ckhe@d, a real grobling": True,
        'He said "nitwit" and then "what a blockhead", which was rude.': False,
        "Er schrieb „nitwit“ und « blockhead ».": False,
        'The "first" nitwit blockhead grobling and the "last" one': True,
        "grub grub grub grub": False,
    }
    actual = score_toxicity(
        documents(spark, make_document_rows(expected_by_text)), model
    ).collect()
    assert [row.score >= 0.5 for row in actual] == list(expected_by_text.values())
    mentions = [
        (m.start, m.end, m.word, m.term, m.edits, m.context) for m in actual[0].mentions
    ]
    assert mentions == [
        (4, 10, "nitwit", "nitwit", 0, 1.5),
        (16, 23, "blokhed", "blockhead", 2, 1.5),
    ]
    assert [(m.quoted, m.reported, m.addressed) for m in actual[2].mentions] == [
        (1, 1, 0),
        (1, 0, 0),
    ]


def test_flags_insults_with_transposed_or_repeated_letters(spark, model):
    (actual,) = score_toxicity(
        documents(spark, make_document_rows(["you nitiwt, you niiiitwiiit www 1000"])),
        model,
    ).collect()
    assert [(m.start, m.end, m.word, m.edits) for m in actual.mentions] == [
        (4, 10, "nitiwt", 1),
        (16, 27, "nitwit", 0),
    ]
    assert actual.score >= 0.5


@pytest.mark.parametrize("quoting_is_toxic", [False, True])
def test_quotation_cue_factor_is_learned_from_labels(spark, quoting_is_toxic):
    """The insult appears quoted more often than unquoted, so only its context distinguishes the documents."""
    rng = Random(15)

    def pad_with_text(phrase: str) -> str:
        return f"{generate_text(rng, 15)} {phrase} {generate_text(rng, 15)}"

    examples = (
        [("nitwit", True)] * 80
        + [('"nitwit"', quoting_is_toxic)] * 160
        + [("", False)] * 240
    )
    labels_df = spark.createDataFrame(
        [(n, int(toxic)) for n, (_, toxic) in enumerate(examples)], LABELS_SCHEMA
    )
    trained_model = train_toxicity_model(
        documents(
            spark, make_document_rows(pad_with_text(phrase) for phrase, _ in examples)
        ),
        labels_df,
    )
    unseen_texts = [
        pad_with_text(phrase) for phrase in ("nitwit", "„nitwit“", '"fine"')
    ]
    assert predict_toxic(spark, trained_model, unseen_texts) == [
        True,
        quoting_is_toxic,
        False,
    ]
    assert (
        trained_model.cue_factors["quoted"] > PRIOR_CUE_FACTORS["quoted"]
    ) == quoting_is_toxic


def test_scores_edge_case_rows_and_empty_input(as_if_large, model):
    rows = make_edge_case_documents()
    actual = score_toxicity(documents(as_if_large, rows), model).collect()
    assert [row.doc_id for row in actual] == [row["doc_id"] for row in rows]
    assert all(0 < row.score < 0.5 for row in actual)
    assert score_toxicity(documents(as_if_large, []), model).collect() == []


@pytest.mark.parametrize("terms", [[], [Term("nitwit")]])
def test_model_without_labels_uses_only_seed_terms(spark, terms):
    seed_model = train_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA), terms
    )
    actual = score_toxicity(
        documents(spark, make_document_rows(["you nitwit, you nittwit", "hello"])),
        seed_model,
    ).collect()
    assert [row.score >= 0.5 for row in actual] == [bool(terms), False]


def test_held_out_precision_and_recall_on_provided_tables(spark, given_tables):
    """Low-quality documents count only towards precision, as some retain the label of the text they replaced."""
    labels = {
        row["doc_id"]: row for row in read_table_rows(given_tables / "sf0.1", "labels")
    }
    predictions = (
        queries.toxicity_scores(spark, str(given_tables / "sf0.1"))
        .filter("held_out")
        .collect()
    )
    labelled_predictions = [
        labels[row.doc_id] | {"predicted": row.predicted}
        for row in predictions
        if row.doc_id in labels
    ]
    recall_hits = [
        row["predicted"]
        for row in labelled_predictions
        if row["toxic"] and row["quality"]
    ]
    precision_hits = [row["toxic"] for row in labelled_predictions if row["predicted"]]
    assert sum(recall_hits) >= 0.95 * len(recall_hits) > 50
    assert sum(precision_hits) >= 0.95 * len(precision_hits)
