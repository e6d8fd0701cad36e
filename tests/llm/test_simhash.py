from collections import Counter
from random import Random

import pytest
from xxhash import xxh64_intdigest

from postings_mart.llm import queries, simhash
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import assert_same_rows


def fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    hashes = [
        xxh64_intdigest(" ".join(words[n : n + 4]).encode(), 42)
        for n in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes: set[int], is_linked) -> set[frozenset[int]]:
    components: list[set[int]] = []
    for node in nodes:
        adjacent = [
            group
            for group in components
            if any(is_linked(node, other) for other in group)
        ]
        components = [group for group in components if group not in adjacent] + [
            {node}.union(*adjacent)
        ]
    return set(map(frozenset, components))


def expected_components(rows: list[dict]) -> list[tuple]:
    fingerprints = [(row["doc_id"], fingerprint(row["text"])) for row in rows]
    component_ids = {}
    for group in find_connected_components(
        {value for _, value in fingerprints}, lambda a, b: (a ^ b).bit_count() <= 4
    ):
        ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in group and doc_id is not None
        ]
        component_ids |= dict.fromkeys(group, min(ids, default=None))
    return [(doc_id, value, component_ids[value]) for doc_id, value in fingerprints]


@pytest.mark.parametrize(
    ("distance", "bucket_variants"),
    [(0, 10**6), (1, 10**6), (3, 10**6), (4, 10**6), (4, 2000)],
)
def test_links_connect_exactly_the_fingerprints_within_hamming_distance(
    spark, monkeypatch, distance, bucket_variants
):
    monkeypatch.setattr(simhash, "MAX_BUCKET_VARIANTS", bucket_variants)
    rng, fingerprints = Random(distance), set()
    for size in [120] + [4] * 60:
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
            for _ in range(size)
        }
    signed_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint bigint"
    )

    links = [
        frozenset(node % 2**64 for node in link)
        for link in simhash.link_fingerprints(signed_df, distance).collect()
    ]
    distinct_links = set(links)
    assert len(links) == len(distinct_links) and all(
        (a ^ b).bit_count() <= distance for a, b in links
    )
    expected = find_connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= distance
    )
    assert (
        find_connected_components(fingerprints, lambda a, b: {a, b} in distinct_links)
        == expected
    )


def test_deduplicates_edge_case_rows_and_large_duplicate_group(as_if_large):
    rng = Random(2)
    original = generate_text(rng, 400)
    rows = make_edge_case_documents() + make_document_rows(
        [original.upper()] * 30
        + [f"{original} {generate_text(rng, n)}" for n in range(30)]
    )
    docs_df = documents(as_if_large, rows)
    expected = expected_components(rows)

    actual = simhash.find_near_duplicate_groups(docs_df).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(expected)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    canonical_ids = [
        doc_id for doc_id, _, component in set(expected) if doc_id == component
    ]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        canonical_ids
    )


def test_query_matches_reference_on_provided_tables(spark, given_tables):
    expected = [
        {"doc_id": doc_id, "fingerprint": f"{value:016x}", "component_id": component}
        for doc_id, value, component in expected_components(
            read_table_rows(given_tables / "sf0.01", "documents")
        )
    ]
    assert any(row["doc_id"] != row["component_id"] for row in expected)
    assert_same_rows(
        queries.near_duplicates(spark, str(given_tables / "sf0.01")), expected
    )
