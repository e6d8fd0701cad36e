"""Read and write compact binary token files, with each token id stored as a 1-4 byte frequency rank.

The 256 most frequent tokens in the corpus take one byte and the next 65,280 take two. All integers are
little-endian, and each file is self-contained:

    file    "TOKRANK1", uint32 rank count, uint32 token id per rank, blocks
    block   uint32 document count, uint32 count of leading null ids, uint64 body size, uint32 body CRC-32, body
    body    int64 doc_id per document, uint32 token count per document, Stream VByte-encoded token ranks
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postings_mart.llm import stream_vbyte
from postings_mart.llm.common import shards
from postings_mart.llm.common.documents import doc_id, text_hash, sanitize_text
from postings_mart.llm.common.ragged import Ragged, lengths_to_offsets
from postings_mart.llm.common.tasks import (
    CHUNK_BYTES,
    Columns,
    iter_chunks,
    map_batches,
)
from postings_mart.llm.tokenizing import TextEncoder
from postings_mart.operators.ranking import running_total
from postings_mart.sources.scratch import materialize, released_afterwards

MAGIC = b"TOKRANK1"
BLOCK_BYTES = 512 << 10

_FILE_HEAD = struct.Struct("<8sI")
_BLOCK_HEAD = struct.Struct("<IIQI")


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast,
    end_id: int,
    id_count: int,
    width: np.dtype,
) -> Iterator[Columns]:
    """Yield one row of packed token ids per document, then one row per token with its count in this task."""
    token_counts = np.zeros(id_count, np.int64)
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        encoded = encoder.value.encode(chunk["text"])
        terminated = np.insert(
            encoded.values.astype(width), encoded.offsets[1:], end_id
        )
        ids = Ragged(terminated, lengths_to_offsets(encoded.lengths + 1))
        token_counts += np.bincount(ids.values, minlength=id_count)
        sizes = ids.lengths * width.itemsize
        yield {
            "id": chunk["doc_id"],
            "tie": chunk["text_hash"],
            "ids": ids.to_binary(),
            "bytes": sizes,
        }
    seen_ids = np.flatnonzero(token_counts)
    yield {"token": seen_ids, "uses": token_counts[seen_ids]}


def _rank_tokens(counts_df: DataFrame) -> np.ndarray:
    """Collect the observed token ids in descending frequency. The result is bounded by the vocabulary size."""
    totals = counts_df.groupBy("token").agg(F.sum("uses").alias("uses")).toArrow()
    return (
        totals.sort_by([("uses", "descending"), ("token", "ascending")])["token"]
        .to_numpy()
        .astype("<u4")
    )


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], rank_of: np.ndarray, width: np.dtype
) -> Iterator[shards.RecordBlock]:
    for block in iter_chunks(batches, BLOCK_BYTES, "ids"):
        ids = Ragged.from_binary(block["ids"], width)
        doc_ids = block["id"].fill_null(0).to_numpy().astype("<i8")
        body = (
            doc_ids.tobytes()
            + ids.lengths.astype("<u4").tobytes()
            + stream_vbyte.encode(rank_of.take(ids.values))
        )
        content = (
            _BLOCK_HEAD.pack(
                len(ids), block["id"].null_count, len(body), zlib.crc32(body)
            )
            + body
        )
        yield shards.RecordBlock(
            content,
            len(ids),
            len(ids.values),
            block["id"][0].as_py(),
            block["id"][-1].as_py(),
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    *,
    shard_count: int | None = None,
    max_file_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, write the ids in ascending `doc_id` order and return the manifest.

    Texts are read and tokenized once, and ranks are based on corpus-wide counts. Only ids are shuffled.
    A null or empty text is encoded as just `end_id`. Duplicate rows are kept and written consecutively, and
    null ids sort first. Empty input produces an empty manifest. Fails if `folder` is already published.
    """
    spark = docs.sparkSession
    if end_id < 0:
        raise ValueError(f"end_id cannot be negative: {end_id}")
    shards.require_unpublished(spark, folder)
    encoder = TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    id_count = max(encoder.id_count, end_id + 1)
    width = np.min_scalar_type(id_count - 1)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    tokenize = partial(
        _tokenize,
        encoder=broadcast_encoder,
        end_id=end_id,
        id_count=id_count,
        width=width,
    )

    with released_afterwards(spark):
        texts_df = docs.select(doc_id(), text_hash(), sanitize_text())
        schema = (
            "id bigint, tie bigint, ids binary, bytes bigint, token int, uses bigint"
        )
        staged_df = materialize(
            map_batches(texts_df, tokenize, schema), compression="zstd"
        )
        ranked_ids = _rank_tokens(staged_df.filter("token IS NOT NULL"))
        rank_of = np.zeros(id_count, np.uint32)
        rank_of[ranked_ids] = np.arange(len(ranked_ids))

        tokenized_df = staged_df.filter("token IS NULL")
        tokenized_df = shards.salt_hot_keys(
            tokenized_df, shards.find_hot_keys(tokenized_df)
        )
        bounds = shards.compute_range_bounds(tokenized_df, shard_count)
        sorted_df = shards.range_partition_and_sort(
            tokenized_df.select("id", "tie", "ids"), bounds, "ids"
        )
        header = _FILE_HEAD.pack(MAGIC, len(ranked_ids)) + ranked_ids.tobytes()
        encode = partial(_encode_blocks, rank_of=rank_of, width=width)
        file_format = shards.FileFormat(".tok", lambda _: header, encode)
        return shards.write_shards(sorted_df, folder, file_format, max_file_bytes)


def _decode_file(entry: dict) -> Iterator[Columns]:
    start = entry["start"]
    with shards.open_file(entry["address"]) as stream:
        magic, rank_count = _FILE_HEAD.unpack(stream.read(_FILE_HEAD.size))
        if magic != MAGIC:
            raise ValueError(f"{entry['address']} is not a token file")
        rank_to_id = np.frombuffer(stream.read(4 * rank_count), "<u4")
        while header := stream.read(_BLOCK_HEAD.size):
            doc_count, null_id_count, body_size, checksum = _BLOCK_HEAD.unpack(header)
            body = stream.read(body_size)
            if zlib.crc32(body) != checksum:
                raise ValueError(
                    f"{entry['address']} is damaged: a block fails its checksum"
                )
            doc_ids = np.frombuffer(body, "<i8", doc_count)
            offsets = lengths_to_offsets(
                np.frombuffer(body, "<u4", doc_count, doc_ids.nbytes)
            )
            ids = Ragged(
                rank_to_id.take(
                    stream_vbyte.decode(memoryview(body)[12 * doc_count :], offsets[-1])
                ),
                offsets,
            )
            yield {
                "doc_id": pa.array(doc_ids, mask=np.arange(doc_count) < null_id_count),
                "start": start + offsets[:-1],
                "n_tokens": ids.lengths,
                "ids": ids.to_binary(),
            }
            start += len(ids.values)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with `doc_id`, `start`, `n_tokens` and `ids` (packed little-endian uint32).

    `start` is the document's token offset within the corpus. A corrupt or missing file fails the job.
    """
    cumulative_df = running_total(
        shards.read_manifest(spark, folder), F.col("units"), ["file"]
    )
    manifest_df = cumulative_df.withColumn(
        "start", F.col("running_total") - F.col("units")
    )
    return shards.read_shards(
        manifest_df,
        _decode_file,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
