"""Helpers for building small test corpora. All texts are synthetic."""

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import arrow_table

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "place",
    "salt",
    "size",
    "score",
    "label",
    "turn",
    "copies",
    "text_hash",
    "id",
    "a.b",
    "col",
)

SYLLABLES = {
    "ka": ("ka", "ri", "to", "mu", "shi", "ne", "ko"),
    "vo": ("vor", "zen", "ül", "bracht", "gel", "wid", "öd"),
    "ел": ("ел", "на", "про", "сти", "ко", "ва", "жи"),
}


def generate_text(rng: Random, num_words: int, language: str = "ka") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_documents() -> list[dict]:
    """Return rows covering null, empty, blank and very long texts, unusual characters, null and extreme IDs, and duplicates."""
    rng = Random(0)
    texts = [
        None,
        "",
        " \t\n\v\f\r ",
        "one",
        "Two  WORDS",
        "12 345 ... !!!",
        "ÉCOLE école İstanbul ΟΔΟΣ é ́alone no break wide　space next\x85line unit\x1fsplit nul\x00byte",
        "😀 emoji 𝒜stral 漢字かな交じり文 it's 'tis <|endoftext|> a<|startoftext|>b "
        + generate_text(rng, 20),
        "same line\r\nsame line\r\n\n \n \nsame line\nother\nother",
        "x" * 70_000,
        generate_text(rng, 40_000),
    ]
    rows = [
        {"doc_id": 9000 + n, "text": text, "source": [None, "", "web"][n % 3]}
        for n, text in enumerate(texts)
    ]
    rows[3]["doc_id"], rows[5]["doc_id"] = -(2**63), 2**63 - 1
    duplicate_row = {
        "doc_id": -7,
        "text": generate_text(rng, 30),
        "lang": "ka",
        "source": "web",
    }
    null_id_rows = [
        {"doc_id": None, "text": generate_text(rng, 30), "source": "web"}
        for _ in range(2)
    ]
    return [
        dict.fromkeys(DOCUMENT_COLUMNS) | row
        for row in (*rows, duplicate_row, duplicate_row, *null_id_rows)
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(arrow_table(DOCUMENT_COLUMNS, rows))
    )


def make_document_rows(texts: Iterable[str | None]) -> list[dict]:
    return [{"doc_id": n, "text": text} for n, text in enumerate(texts)]


def read_table_rows(folder: Path, table_name: str) -> list[dict]:
    return pq.read_table(folder / f"{table_name}.parquet").to_pylist()


def write_corpus(folder: Path, **tables: pa.Table) -> str:
    for table_name, table in tables.items():
        pq.write_table(table, folder / f"{table_name}.parquet")
    return str(folder)
