from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from postings_mart.llm import mixing, queries
from postings_mart.llm.entropy_balancing import (
    NUM_BANDS,
    SLACK,
    add_balanced_rates,
    solve_tilts,
)
from postings_mart.llm.mixing import mix, plan_mix, assign_cyclic_weights
from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    split_words,
    write_corpus,
)
from tests.support import arrow_table


def compute_expected_targets(rows: list[dict]) -> tuple[Counter, dict]:
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 3 * sizes[source]
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        }
        if not capped_targets:
            return sizes, targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        targets, weights = targets | capped_targets, {
            source: weights[source] for source in weights.keys() - capped_targets.keys()
        }


@pytest.mark.parametrize(
    ("favoured", "others", "forced_drift"),
    [
        ([500, 250, 250], [700, 800, 1600], 0),
        ([800, 150, 50], [200, 900, 2000], (1600 + 300) / 1100 - 1),
    ],
    ids=["within reach", "ruled out by the cap"],
)
def test_rates_meet_targets_and_preserve_length_distribution(
    spark, favoured, others, forced_drift
):
    word_counts = np.zeros((4, NUM_BANDS), int)
    word_counts[:3, 4:7] = [favoured, others, [100, 100, 100]]
    targets = [2200.0, 1300.0, 900.0, 0.0]
    sources_df = spark.createDataFrame(
        zip(targets, word_counts.tolist()), "target double, words array<bigint>"
    ).coalesce(2)
    rates = np.array(
        [
            row.rates
            for row in add_balanced_rates(sources_df, 3)
            .orderBy("target", ascending=False)
            .collect()
        ]
    )
    tilts = solve_tilts(sources_df, 3)

    assert (word_counts * rates).sum(axis=1) == pytest.approx(
        targets
    ) and rates.max() <= 3
    assert rates[1, 4:7] / np.exp(tilts[4:7]) == pytest.approx(rates[1, 0])
    drift = (word_counts * rates).sum(axis=0)[4:7] / word_counts.sum(axis=0)[4:7] - 1
    assert drift == pytest.approx(-SLACK * tilts[4:7], abs=1e-3)
    assert np.abs(drift).max() == pytest.approx(forced_drift, abs=0.05)


def test_handles_edge_case_rows_with_skewed_and_capped_sources(spark, as_if_large):
    rng = Random(8)
    sources = ["Zeta"] * 150 + ["éta"] * 60 + ["beta"] * 2
    rows = [
        {"doc_id": n, "text": generate_text(rng, rng.randint(5, 400)), "source": s}
        for n, s in enumerate(sources)
    ]
    rows += [
        *make_edge_case_documents(),
        {"doc_id": 500, "text": None, "source": "silent"},
    ]
    docs_df = documents(as_if_large, rows)
    plan = plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1))).collect()

    sizes, targets = compute_expected_targets(rows)
    assert sum(row.rows for row in plan) == len(rows)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            abs(row.copies - row.rate * row.rows) < 1 and row.copies <= 3 * row.rows
            for row in source_rows
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert (
            abs(sampled_size - target) <= max(row.size for row in source_rows) / 2 + 1
        )

    reversed_df = documents(spark, rows[::-1])
    mixed_df = mix(reversed_df, assign_cyclic_weights(reversed_df, (5, 2, 1)))
    assert mixed_df.dtypes == docs_df.dtypes
    expected = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def make_rows_with_duplicates() -> list[dict]:
    """Return 10-word documents: 100 with the same ID and text from one source, and 110 distinct ones from another."""
    rng = Random(3)
    text = generate_text(rng, 10)
    duplicate_rows = [
        {"doc_id": None, "text": text, "lang": str(n % 7), "source": "a"}
        for n in range(100)
    ]
    return duplicate_rows + [
        {"doc_id": n, "text": generate_text(rng, 10), "source": "b"} for n in range(110)
    ]


def test_source_with_only_duplicates_meets_target(as_if_large, tmp_path, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_BLOCK", 8)
    rows = make_rows_with_duplicates()
    folder = write_corpus(tmp_path, documents=arrow_table(DOCUMENT_COLUMNS, rows))
    actual = queries.source_mix(as_if_large, folder).collect()
    assert compute_expected_targets(rows)[1] == {"a": 1500, "b": 600}
    assert Counter(row.taken for row in actual if row.doc_id is None) == {
        10: 50,
        20: 50,
    }
    assert Counter(row.taken for row in actual if row.doc_id is not None) == {
        0: 50,
        10: 60,
    }


def test_duplicate_sampling_is_independent_of_input_order(spark, as_if_large):
    rows, mixes = make_rows_with_duplicates(), []
    for docs_df in documents(as_if_large, rows), documents(spark, rows[::-1]):
        mixed_df = mix(docs_df, assign_cyclic_weights(docs_df, (5, 2)), share=0.5)
        assert mixed_df.dtypes == docs_df.dtypes
        mixes.append(Counter(mixed_df.collect()))
    assert mixes[0] == mixes[1]
    assert Counter(row.source for row in mixes[0].elements()) == {"a": 75, "b": 30}


def test_query_on_sample_data(spark, given_tables):
    rows_by_id = {
        row["doc_id"]: row
        for row in read_table_rows(given_tables / "sf0.01", "documents")
    }
    sizes, targets = compute_expected_targets(list(rows_by_id.values()))
    actual = queries.source_mix(spark, str(given_tables / "sf0.01")).collect()
    sampled_sizes = defaultdict(int)
    assert sorted(row.doc_id for row in actual) == sorted(rows_by_id)
    for row in actual:
        source = rows_by_id[row.doc_id]["source"]
        assert (row.size, row.source_size) == (
            len(split_words(rows_by_id[row.doc_id]["text"])),
            sizes[source],
        )
        assert row.target == pytest.approx(targets[source]) and row.taken in {
            row.size * n for n in range(4)
        }
        sampled_sizes[source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.05)
