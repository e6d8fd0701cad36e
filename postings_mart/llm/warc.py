"""Read and write web pages as WARC 1.1 archives (ISO 28500), deduplicating payloads that reach a minimum size.

Each record is a separate gzip member, which allows random access by offset. Headers, digests and record ids
depend only on the rows and the capture time, so the same pages produce byte-identical files regardless of
input partitioning. Page ids are stored in the extension fields WARC-Page-ID and WARC-Refers-To-Page-ID.
"""

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postings_mart.llm.common import shards
from postings_mart.llm.common.tasks import CHUNK_BYTES, Columns, iter_chunks
from postings_mart.operators.lookup import lookup_join
from postings_mart.sources.scratch import materialize, released_afterwards

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION_LEVEL = 6
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to bigint, refers_to_record string, "
    "payload_bytes bigint, payload_digest string, file string, offset bigint, length bigint, payload binary"
)

_HEADER_BYTES = 400
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 16 << 10
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def _encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_HEADER_TERMINATOR)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _record_id(*key_parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, '/'.join(map(str, key_parts))).urn}>"


def _target_uri(page_id: int | None, url: str | None) -> str:
    if not url:
        return f"urn:page:{'unknown' if page_id is None else page_id}"
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)


def _encode_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    header = _encode_header(
        VERSION,
        {**fields, "WARC-Block-Digest": _digest(block), "Content-Length": len(block)},
    )
    return gzip.compress(
        header + block + _HEADER_TERMINATOR, COMPRESSION_LEVEL, mtime=0
    )


def _info_record(date: str, label: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, label),
        "WARC-Date": date,
    }
    block = b"software: postings-mart\r\nformat: WARC File Format 1.1\r\n"
    return _encode_gzip_member(
        fields | {"Content-Type": "application/warc-fields"}, block
    )


def _page_record(
    page: dict, duplicate_index: int, original: dict | None, date: str
) -> bytes:
    """Encode a response record, or a revisit record if `original` is given.

    `duplicate_index` distinguishes rows with the same id and payload.
    """
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page["id"], page["digest"], duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["id"], page["url"]),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    block = _encode_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(page["html"]),
        },
    )
    if not original:
        return _encode_gzip_member(fields, block + page["html"])
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, original["id"], page["digest"], 0),
        "WARC-Refers-To-Target-URI": _target_uri(original["id"], original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["id"],
    }
    return _encode_gzip_member(fields | revisit_fields, block)


def _encode_records(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[shards.RecordBlock]:
    """Encode sorted page rows as WARC records.

    Pages with a duplicated payload are preceded by a reference row that identifies the `original`. Duplicate
    rows are numbered here, unless they can span range partitions, in which case `repeat` is precomputed.
    """
    rows = (
        row
        for chunk in iter_chunks(batches, CHUNK_BYTES, "html")
        for row in chunk.to_pylist()
    )
    for (page_id, _), group in groupby(rows, itemgetter("id", "digest")):
        original, duplicate_index = None, 0
        for row in group:
            if row["original"]:
                original = row["original"]
                continue
            duplicate_index = (
                duplicate_index if row["repeat"] is None else row["repeat"]
            )
            is_revisit = original and (duplicate_index > 0 or original["id"] != page_id)
            record = _page_record(
                row, duplicate_index, original if is_revisit else None, date
            )
            yield shards.RecordBlock(record, 1, len(row["html"]), page_id, page_id)
            duplicate_index += 1


def _revisit_references(digests_df: DataFrame) -> DataFrame:
    """For each `id` with a duplicated payload, return the id and URL of the first page with that payload."""
    original = F.min(F.struct(F.isnull("id").alias("lacks_id"), "id", "url")).alias(
        "original"
    )
    originals_df = (
        digests_df.groupBy("digest")
        .agg(original, F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    pages_df = digests_df.select("id", "tie", "digest")
    return lookup_join(
        pages_df,
        materialize(originals_df),
        ["digest"],
        spread_by=["id", "tie"],
        how="inner",
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 100,
    shard_count: int | None = None,
    max_file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row in ascending page id order and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes a response
    record and the others become revisit records. Duplicates are detected by digest, and the revisit references are
    co-located with their pages in the same shuffle that sorts them. Files roll over before their compressed size
    would exceed `max_file_bytes`.

    Null `html` is written as an empty payload. A missing URL becomes urn:page:<id>, and whitespace in URLs is
    percent-encoded. Each duplicate row gets its own record, a revisit of the first. Pages with a null id sort first
    and serve as originals only for each other. Empty input produces an empty manifest. Fails if `folder` is
    already published.
    """
    spark = pages.sparkSession
    if captured_at.utcoffset() is None:
        raise ValueError("captured_at needs a time zone")
    shards.require_unpublished(spark, folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records_df = pages.select(
        F.col("page_id").cast("bigint").alias("id"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        F.sha2(payload, 256).alias("digest"),
        payload.alias("html"),
    ).withColumn("tie", F.xxhash64("digest"))

    with released_afterwards(spark):
        digests_df = materialize(
            records_df.withColumn("size", F.length("html")).drop("html")
        )
        digests_df = digests_df.withColumn("bytes", F.col("size") + _HEADER_BYTES)
        hot_keys = shards.find_hot_keys(digests_df)
        digests_df, records_df = (
            shards.salt_hot_keys(df, hot_keys, "url") for df in (digests_df, records_df)
        )
        refs_df = _revisit_references(
            digests_df.filter(F.col("size") >= min_revisit_bytes)
        ).withColumn("html", F.lit(b""))
        union_df = records_df.unionByName(refs_df, allowMissingColumns=True).withColumn(
            "is_page", F.isnull("original")
        )
        bounds = shards.compute_range_bounds(digests_df, shard_count)
        sorted_df = shards.range_partition_and_sort(
            union_df, bounds, "digest", "is_page", "url"
        ).drop("is_page")
        file_format = shards.FileFormat(
            ".warc.gz", partial(_info_record, date), partial(_encode_records, date=date)
        )
        return shards.write_shards(sorted_df, folder, file_format, max_file_bytes)


def _iter_gzip_members(path: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in a file."""
    with shards.open_file(path) as stream:
        offset, buffer = 0, b""
        while buffer := buffer or stream.read(_READ_BYTES):
            decompressor, parts, length = zlib.decompressobj(wbits=31), [], 0
            while not decompressor.eof:
                buffer = buffer or stream.read(_READ_BYTES)
                if not buffer:
                    raise ValueError(
                        f"{path} is damaged: it ends within the record at byte {offset}"
                    )
                parts.append(decompressor.decompress(buffer))
                length += len(buffer) - len(decompressor.unused_data)
                buffer = decompressor.unused_data
            yield offset, length, b"".join(parts)
            offset += length


def _parse_page_record(record: bytes, path: str) -> dict | None:
    fields, body = _split_header(record)
    block = body[: int(fields["Content-Length"])]
    record_type = fields["WARC-Type"]
    if record_type not in ("response", "revisit"):
        return None
    http_fields, payload = _split_header(block)
    expected_digest = fields["WARC-Payload-Digest"]
    if (
        _digest(block) != fields["WARC-Block-Digest"]
        or record_type == "response"
        and _digest(payload) != expected_digest
    ):
        raise ValueError(f"{path} is damaged: a record does not match its digest")
    page_id = fields.get("WARC-Page-ID")
    refers_to = fields.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": record_type,
        "record_id": fields["WARC-Record-ID"],
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_bytes": int(http_fields["Content-Length"]),
        "payload_digest": expected_digest.removeprefix("sha256:"),
        "payload": payload if record_type == "response" else None,
    }


def _decode_archive(entry: dict, payloads: bool) -> Iterator[Columns]:
    columns, buffered_bytes = {}, 0
    for offset, length, record in _iter_gzip_members(entry["address"]):
        if page := _parse_page_record(record, entry["address"]):
            if not payloads:
                del page["payload"]
            for name, value in (
                page | {"file": entry["file"], "offset": offset, "length": length}
            ).items():
                columns.setdefault(name, []).append(value)
            buffered_bytes += len(record)
        if buffered_bytes >= CHUNK_BYTES:
            yield columns
            columns, buffered_bytes = {}, 0
    if columns:
        yield columns


def read_archives(
    spark: SparkSession, folder: str, *, payloads: bool = True
) -> DataFrame:
    """Read the published archives into a DataFrame with `RECORD_SCHEMA`, one row per page record.

    Revisit records report the size and digest of the full payload but have a null `payload`. With `payloads=False`,
    this applies to every record. All digests are verified, and a corrupt or missing file fails the job.
    """
    decode = partial(_decode_archive, payloads=payloads)
    return shards.read_shards(
        shards.read_manifest(spark, folder), decode, RECORD_SCHEMA
    )
