import os
import zlib
from collections import Counter
from itertools import accumulate, chain
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from postings_mart.llm import queries, stream_vbyte
from postings_mart.llm.token_files import read_token_files, write_token_files
from postings_mart.llm.tokenizing import TextEncoder
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, collect_rows

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    ".",
    ",",
    "'s",
    "a",
    "The",
    "qzx",
    "internationalisation",
    "\0",
    "\u0301",
    "<|endoftext|>",
]


def tokenizer_file(name: str = queries.TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def encode_documents(
    rows: list[dict], tokenizer_path: Path, end_id: int
) -> list[list[int]]:
    texts = [row["text"] or "" for row in rows]
    return [
        [*e.ids, end_id]
        for e in Tokenizer.from_file(str(tokenizer_path)).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@given(st.lists(st.one_of(*(st.integers(0, 256**width - 1) for width in (1, 2, 3, 4)))))
def test_stream_vbyte_round_trip(numbers):
    assert (
        stream_vbyte.decode(
            stream_vbyte.encode(np.array(numbers, np.uint32)), len(numbers)
        ).tolist()
        == numbers
    )


def test_control_bytes_come_before_the_data_bytes():
    assert (
        stream_vbyte.encode(np.array([1, 256, 65536, 2**24])).hex(" ")
        == "e4 01 00 01 00 00 01 00 00 00 01"
    )


@pytest.fixture(scope="module")
def encoders() -> tuple[TextEncoder, Tokenizer]:
    return TextEncoder(
        tokenizer_file().read_text(encoding="utf-8")
    ), Tokenizer.from_file(str(tokenizer_file()))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_word_by_word_encoding_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    assert encoder.works_word_by_word
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected


def test_encoding_matches_tokenizer_for_letters_at_any_word_position(encoders):
    encoder, tokenizer = encoders
    letters = [*filter(str.isalpha, map(chr, range(0x600)))]
    text = " ".join(
        f"{letter} a{letter} {letter}{Random(letter).choice(letters)}{letter}z."
        for letter in letters
    )
    assert (
        encoder.encode(pa.array([text])).values.tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    ("name", "end_id"), [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_rows_round_trip_through_token_files(
    as_if_large, tmp_path, name, end_id
):
    rows = make_edge_case_documents() + make_document_rows(
        generate_text(Random(n), 50) for n in range(60)
    )
    docs_df = documents(as_if_large, rows)
    manifest_df = write_token_files(
        docs_df,
        str(tmp_path),
        tokenizer_file(name),
        end_id,
        shard_count=3,
        max_file_bytes=3000,
    )
    actual = sorted(
        collect_rows(read_token_files(as_if_large, str(tmp_path))),
        key=lambda row: row["start"],
    )

    expected = encode_documents(rows, tokenizer_file(name), end_id)
    stored = Counter(
        (row["doc_id"], tuple(np.frombuffer(row["ids"], "<u4").tolist()))
        for row in actual
    )
    assert stored == Counter(
        (row["doc_id"], tuple(ids)) for row, ids in zip(rows, expected)
    )
    sorted_doc_ids = sorted(row["doc_id"] for row in rows if row["doc_id"] is not None)
    assert [row["doc_id"] for row in actual] == [None, None, *sorted_doc_ids]
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(row["n_tokens"] for row in actual[:-1]),
    ]

    token_counts = Counter(chain.from_iterable(expected))
    ranked_tokens = np.frombuffer(
        (tmp_path / manifest_df.first().file).read_bytes(), "<u4", len(token_counts), 12
    ).tolist()
    assert ranked_tokens == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    assert manifest_df.count() > 3


def test_empty_table_round_trip_returns_no_rows(spark):
    assert queries.round_trip_tokens(documents(spark, [])).collect() == []


def test_reader_raises_on_corrupt_file(spark, tmp_path):
    write_token_files(
        documents(spark, make_document_rows(["some words to store"])),
        str(tmp_path),
        tokenizer_file(),
        1,
    )
    (file,) = tmp_path.glob("*.tok")
    # Simulate corruption by overwriting the last byte.
    file.write_bytes(file.read_bytes()[:-1] + b"\xff")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_query_matches_reference_on_provided_tables(spark, given_tables):
    rows = sorted(
        read_table_rows(given_tables / "sf0.01", "documents"),
        key=lambda row: row["doc_id"],
    )
    encoded_docs = encode_documents(rows, tokenizer_file(), queries.END_OF_DOCUMENT)
    expected = [
        {
            "doc_id": row["doc_id"],
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(np.array(ids, "<u4")),
        }
        for row, ids, start in zip(
            rows, encoded_docs, accumulate(map(len, encoded_docs), initial=0)
        )
    ]
    assert_same_rows(queries.token_ids(spark, str(given_tables / "sf0.01")), expected)
