"""Tests for secret scanning. All keys and passwords in this module are fake."""

import base64
import hashlib
import re
from random import Random

import pytest
from pyspark.sql import functions as F

from postings_mart.functions.basics import let
from postings_mart.llm import queries, randomness
from postings_mart.llm.secret_scan import compute_fdr_thresholds, find_secrets
from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    documents,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    write_corpus,
)
from tests.support import arrow_table, assert_same_rows, collect_rows

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def compute_expected_scan(row: dict) -> dict:
    spans = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, row["text"] or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = {f"n_{kind}": sum(span[3] == kind for span in spans) for kind in PATTERNS}
    digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
    return {
        "doc_id": row["doc_id"],
        **counts,
        "base_sha256": digest,
        "spans": serialized_spans,
    }


def drop_random_spans(rows: list[dict]) -> list[dict]:
    return [
        row
        | {
            "spans": ",".join(
                s for s in row["spans"].split(",") if not s.startswith("random")
            )
        }
        for row in rows
    ]


def random_key(rng: Random, encoding: str, length: int) -> str:
    return "".join(rng.choices("".join(randomness.ENCODINGS[encoding]), k=length))


def test_random_string_scores_are_approximately_standard_normal(spark):
    rng = Random(13)
    keys = [
        (random_key(rng, encoding, 120),)
        for encoding in randomness.ENCODINGS
        for _ in range(100)
    ]
    scores = let(
        randomness.infer_encoding(F.col("key")),
        lambda encoding: randomness.run_randomness_tests(F.col("key"), encoding),
    )
    table = (
        spark.createDataFrame(keys, "key string")
        .select(F.inline(F.array(scores)))
        .toArrow()
    )
    for test in randomness.TESTS:
        assert table[test].to_numpy().mean() == pytest.approx(0, abs=0.15)
        assert table[test].to_numpy().std() == pytest.approx(1, abs=0.15)


def test_detects_random_keys_and_ignores_non_secrets(spark):
    rng = Random(14)
    keys = [
        random_key(rng, encoding, length)
        for encoding in randomness.ENCODINGS
        for length in (32, 40, 64, 500) * 5
    ]
    non_secrets = [
        "AbstractSingletonProxyFactoryBean",
        "internationalization_and_localization",
        "usr/local/lib/python3/site-packages",
        "0123456789abcdef0123456789abcdef",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "a1b2c3d4e5f6a7b8c9d0e1f2a3b4c5d6",
        "X" * 40,
        "31415926535897932384626433832795",
        "mixed/alphabets+with-every_sign",
        base64.b64encode(b"a plain sentence, said again and again. " * 8).decode(),
        *(generate_text(rng, 6).replace(" ", "") for _ in range(200)),
    ]
    texts = [f"é😀 {value}." for value in keys + non_secrets]
    spans_by_id = {
        row.doc_id: row.spans
        for row in find_secrets(
            documents(spark, make_document_rows(texts)), formats={}
        ).collect()
    }
    assert sum(
        spans_by_id[n] == [(3, 3 + len(key), "random")] for n, key in enumerate(keys)
    ) >= 0.95 * len(keys)
    assert not [texts[n] for n in range(len(keys), len(texts)) if spans_by_id[n]]


def test_controls_false_discovery_rate_under_class_imbalance(spark):
    rng = Random(17)
    words = sorted({word for name in dir(F) for word in re.findall("[a-z]{2,}", name)})
    styles = [
        lambda parts: "".join(map(str.title, parts)),
        lambda parts: "".join(map(str.title, parts)) + str(rng.randrange(3000)),
        lambda parts: "_".join(parts).upper(),
        lambda parts: f"{'/'.join(parts)}/V{rng.randrange(20)}",
        lambda parts: f"{'-'.join(parts).title()}-{rng.randrange(1990, 2030)}",
        lambda parts: "".join(f"{part}{rng.randrange(100)}" for part in parts),
        "_".join,
        "".join,
    ]
    keys = [
        random_key(rng, encoding, length)
        for encoding in randomness.ENCODINGS
        for length in (24, 32, 40, 64) * 5
    ]
    identifiers = [
        style(rng.choices(words, k=rng.randint(4, 7))) for style in styles * 1000
    ]
    result_df = find_secrets(
        documents(spark, make_document_rows(keys + identifiers)),
        formats={},
        false_discovery_rate=0.05,
    )
    is_key = [
        row.doc_id < len(keys) for row in result_df.filter("size(spans) > 0").collect()
    ]
    assert is_key.count(False) <= 0.05 * len(is_key)
    assert is_key.count(True) >= 0.85 * len(keys)


def test_computes_step_up_threshold_per_stratum(spark):
    rows = (
        [("keys", 14)] * 9
        + [("keys", 0)]
        + [("words", 14), ("words", 40)]
        + [("words", 0)] * 98
        + [("none", 10)]
    )
    candidates_df = spark.createDataFrame(rows, "stratum string, decibels int")
    assert compute_fdr_thresholds(candidates_df, 0.05) == {"keys": 14, "words": 40}


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark):
    texts = ['😀 Token = "abcdef"', "password = abcde", f"secret={'a' * 24}"]
    spans_by_id = {
        row.doc_id: row.spans
        for row in find_secrets(documents(spark, make_document_rows(texts))).collect()
    }
    assert spans_by_id == {
        0: [(2, 17, "assign")],
        1: [],
        2: [(0, 31, "assign"), (7, 31, "hex")],
    }


def test_handles_edge_case_rows(as_if_large, tmp_path):
    texts = [
        '😀 PassWord = "hunter22" and api_key:short, APIKEY\': abc.def=ghi',
        "token: token: abcdefgh token=token=abcdefgh ſecret=abcdefgh",
        f"secret=AKIA{'0' * 30} AKIA{'X' * 15} AKIA{'X' * 16}",
        f"{'a' * 23} {'a' * 24} token={'0f' * 20}",
        " é ".join(f"{n:024x}" for n in range(3000)),
    ]
    rows = make_document_rows(texts) + make_edge_case_documents()
    folder = write_corpus(tmp_path, documents=arrow_table(DOCUMENT_COLUMNS, rows))
    actual = collect_rows(queries.secret_spans(as_if_large, folder))
    assert_same_rows(
        drop_random_spans(actual), [compute_expected_scan(row) for row in rows]
    )
    assert find_secrets(documents(as_if_large, [])).collect() == []


def test_query_on_sample_data(spark, given_tables):
    actual = collect_rows(queries.secret_spans(spark, str(given_tables / "sf0.01")))
    expected = [
        compute_expected_scan(row)
        for row in read_table_rows(given_tables / "sf0.01", "documents")
    ]
    assert_same_rows(drop_random_spans(actual), expected)
    random_match_ids, hex_match_ids = (
        {row["doc_id"] for row in actual if kind in row["spans"]}
        for kind in ("random", "hex")
    )
    assert (
        random_match_ids <= hex_match_ids
        and len(random_match_ids) >= 0.9 * len(hex_match_ids) > 0
    )
