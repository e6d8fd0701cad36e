"""Check that queries return one well-defined row per input row when every column except the ID is null."""

import pytest

from postings_mart.llm import queries
from tests.llm.corpus import CONFLICTING_COLUMNS, DOCUMENT_COLUMNS, write_corpus
from tests.support import arrow_table, collect_rows

TABLES = {
    "documents": DOCUMENT_COLUMNS,
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}
EXPECTED = {
    queries.token_ids: {"n_tokens": 1},
    queries.document_languages: {"lang_pred": "und", "score": 0},
    queries.source_mix: {"size": 0, "source_size": 0, "target": 0, "taken": 0},
    queries.archived_pages: {
        "payload_bytes": 0,
        "record_type": "response",
        "refers_to": None,
    },
    queries.toxicity_scores: {"predicted": 0},
    queries.chat_perspectives: {
        "assistant": "unknown",
        "text": "<|im_start|>assistant\n<|im_end|>\n",
        "mask": "22:32",
    },
    queries.secret_spans: {"n_hex": 0, "spans": ""},
    queries.near_duplicates: {"fingerprint": "0" * 16, "component_id": 0},
    queries.quality_verdicts: {"n_words": 0, "base_failed": True, "kept": False},
    queries.benchmark_overlap: {"n_words": 0, "n_items": 0, "contaminated": False},
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    def make_null_table(columns: dict[str, str]):
        return arrow_table(
            dict.fromkeys(CONFLICTING_COLUMNS, "string") | columns,
            [{next(iter(columns)): n} for n in range(3)],
        )

    return write_corpus(
        tmp_path_factory.mktemp("blank"),
        **{name: make_null_table(columns) for name, columns in TABLES.items()}
    )


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_defaults_for_null_columns(spark, folder, query):
    rows = collect_rows(query(spark, folder))
    assert [{column: row[column] for column in EXPECTED[query]} for row in rows] == [
        EXPECTED[query]
    ] * 3
