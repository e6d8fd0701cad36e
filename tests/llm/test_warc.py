import gzip
import hashlib
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PythonException

from postings_mart.llm import queries
from postings_mart.llm.common import shards
from postings_mart.llm.statements import ARCHIVED_PAGES_SQL
from postings_mart.llm.warc import read_archives, write_archives
from tests.llm.corpus import generate_text, with_conflicting_columns, write_corpus
from tests.support import arrow_table, assert_same_rows, collect_rows, sql_rows

COLUMNS = {"page_id": "bigint", "url": "string", "html": "string"}


def make_synthetic_pages() -> list[dict]:
    """Build pages where a third share a payload and others fall on either side of the revisit size threshold."""
    rng = Random(1)
    shared_body = generate_text(rng, 80)
    edge_cases = [
        None,
        "",
        "a" * 99,
        "a" * 99,
        "é" * 50,
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0",
    ]
    bodies = [
        shared_body if n % 3 == 1 else generate_text(rng, 80) for n in range(90)
    ] + [*edge_cases, generate_text(rng, 30_000)]
    urls = [
        None,
        "",
        "https://example.com/a b\r\nWARC-Type: forged",
        "https://example.com/é",
    ]
    return [
        {"page_id": 50 - n, "url": urls[n % 4], "html": html}
        for n, html in enumerate(bodies)
    ]


def make_pages_df(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(arrow_table(COLUMNS, rows)))


def archives(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def test_archives_are_sorted_size_limited_complete_and_deterministic(
    spark, as_if_large, tmp_path
):
    rows = make_synthetic_pages()
    options = {"shard_count": 12, "max_file_bytes": 8000}
    manifest_df = write_archives(
        make_pages_df(spark, rows),
        str(tmp_path / "a b"),
        queries.CAPTURED_AT,
        **options,
    )
    write_archives(
        make_pages_df(as_if_large, rows[::-1]).repartition(3),
        str(tmp_path / "b"),
        queries.CAPTURED_AT,
        **options,
    )
    written = archives(tmp_path / "a b")
    assert written == archives(tmp_path / "b")
    assert {path.name for path in (tmp_path / "b").iterdir()} == {*written, "manifest"}

    entries = manifest_df.collect()
    assert {e.file: e.sha256 for e in entries} == {
        name: hashlib.sha256(b).hexdigest() for name, b in written.items()
    }
    assert len(entries) > 5 and all(
        entry.bytes <= 8000 or entry.records == 1 for entry in entries
    )

    records = sorted(
        collect_rows(read_archives(spark, str(tmp_path / "a b"))),
        key=lambda row: (row["file"], row["offset"]),
    )
    records_by_id = {record["record_id"]: record for record in records}
    for record, row in zip(records, rows[::-1], strict=True):
        response = records_by_id[record["refers_to_record"] or record["record_id"]]
        assert (record["page_id"], response["payload"]) == (
            row["page_id"],
            (row["html"] or "").encode(),
        )
        member = gzip.decompress(
            written[record["file"]][record["offset"] :][: record["length"]]
        )
        assert member.startswith(
            f"WARC/1.1\r\nWARC-Type: {record['record_type']}\r\n".encode()
        )
        assert b"\r\nWARC-Type: forged" not in member


def test_duplicate_rows_and_null_ids_get_separate_records(spark, tmp_path):
    rows = [
        {"page_id": page_id, "html": letter * 100}
        for page_id, letter in zip([4, 4, None, None, None], "aaabb")
    ]
    write_archives(make_pages_df(spark, rows), str(tmp_path), queries.CAPTURED_AT)
    records = read_archives(spark, str(tmp_path)).collect()
    assert len({record.record_id for record in records}) == 5
    assert Counter(
        (record.page_id, record.record_type, record.refers_to) for record in records
    ) == {
        (4, "response", None): 1,
        (4, "revisit", 4): 1,
        (None, "revisit", 4): 1,
        (None, "response", None): 1,
        (None, "revisit", None): 1,
    }

    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, rows), str(tmp_path), queries.CAPTURED_AT)
    # Simulate corruption by truncating an archive.
    name, content = archives(tmp_path).popitem()
    (tmp_path / name).write_bytes(content[:-10])
    with pytest.raises(PythonException, match="damaged"):
        read_archives(spark, str(tmp_path)).collect()


def test_failed_write_leaves_no_files(spark, tmp_path):
    def fail_after_first_block(batches):
        yield shards.RecordBlock(b"first", 1, 1, 0, 0)
        raise OSError("the disk is full")

    failing_format = shards.FileFormat(".bin", str.encode, fail_after_first_block)
    with pytest.raises(Exception, match="the disk is full"):
        shards.write_shards(
            spark.range(1, numPartitions=1),
            str(tmp_path),
            failing_format,
            max_file_bytes=1,
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("rows", [make_synthetic_pages(), []], ids=["odd", "empty"])
def test_query_matches_reference_on_synthetic_pages(as_if_large, tmp_path, rows):
    folder = write_corpus(tmp_path, pages=arrow_table(COLUMNS, rows))
    assert_same_rows(
        queries.archived_pages(as_if_large, folder),
        sql_rows(ARCHIVED_PAGES_SQL, folder),
    )


def test_query_matches_reference_on_provided_tables(spark, given_tables):
    folder = str(given_tables / "sf0.01")
    assert_same_rows(
        queries.archived_pages(spark, folder), sql_rows(ARCHIVED_PAGES_SQL, folder)
    )
