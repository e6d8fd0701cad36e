"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance r only if some variant is within ceil(r / 2) bits of both. Each
fingerprint therefore emits all variants within that radius, and fingerprints that share a variant are verified.

A distance of 4 means 2,081 variants per fingerprint, which as rows would be larger than the texts. The shuffle key
is therefore the variant's low bits, its *bucket*: a fingerprint is shuffled once per bucket, 79 times in total,
and the receiving task enumerates the remaining bits. Buckets too large for one task are split on additional bits
before the shuffle, so neither a large corpus nor skew from a dense cluster of near-duplicates overloads a task.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postings_mart.functions.basics import nested_literal
from postings_mart.llm.common.documents import (
    doc_id,
    document_key,
    join_decisions_by_key,
    text_hash,
    sanitize_text,
)
from postings_mart.llm.common.ragged import Ragged, slices_by_weight, duplicate_indices
from postings_mart.llm.common.tasks import (
    Columns,
    map_batches,
    map_chunks,
    shuffle_partitions,
)
from postings_mart.operators.components import connected_components
from postings_mart.operators.lookup import lookup_join
from postings_mart.sources.scratch import materialize, materialize_and_clean_up

BITS = 64
SEED = 42
MAX_DISTANCE = 6
# Bucket key widths, in bits. At the widest, a bucket covers 16 variants, and the number of fingerprints per variant
# is bounded by the size of a Hamming ball.
BUCKET_BITS = (12, 24, 36, 48, 60)
MAX_BUCKET_VARIANTS = 2_000_000
_VARIANTS_PER_SORT = 100_000

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_BYTE_OFFSETS = np.arange(0, 8 * 256, 256)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).reshape(-1),
        minlength=8 * 256,
    )
    majority = 2 * byte_counts.reshape(8, 256) @ _BITS_OF_BYTE > len(hashes)
    return int.from_bytes(
        np.packbits(majority, bitorder="little"), "little", signed=True
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return `doc_id`, `text_hash` and a signed 64-bit SimHash `fingerprint` for each row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 of over half
    of all shingles, including duplicates. A text shorter than a shingle is one shingle; one with no words gives 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")

    def fingerprint_chunk(chunk: pa.RecordBatch) -> Columns:
        fingerprints = [
            _fingerprint(text, shingle_words) for text in chunk["text"].to_pylist()
        ]
        return {
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "fingerprint": fingerprints,
        }

    texts = docs.select(
        doc_id(), text_hash(), sanitize_text().cast("binary").alias("text")
    )
    return map_chunks(
        texts, fingerprint_chunk, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def _flip_masks(bits: range, max_flips: int) -> list[int]:
    """Return every bitmask with at most `max_flips` of the given bits set."""
    return [
        sum(1 << bit for bit in subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]


def _flips_used(width: int) -> Column:
    return F.expr(f"bit_count((fingerprint & {(1 << width) - 1}) ^ bucket)")


def _variants_in_bucket(width: int, reach: int) -> Column:
    n_masks = [math.comb(BITS - width, count) for count in range(reach + 1)]
    return nested_literal(
        [sum(n_masks[: reach - used + 1]) for used in range(reach + 1)], "array<bigint>"
    )[_flips_used(width)]


def _expand_buckets(
    rows: DataFrame, width: int, new_width: int, reach: int
) -> DataFrame:
    """Explode each fingerprint into every `new_width`-bit bucket reachable with its remaining bit flips."""
    masks_by_flips_used = [
        _flip_masks(range(width, new_width), reach - used) for used in range(reach + 1)
    ]
    masks = nested_literal(masks_by_flips_used, "array<array<bigint>>")
    exploded = rows.select(
        "fingerprint", "bucket", F.explode(masks[_flips_used(width)]).alias("flip")
    )
    new_bits = (1 << new_width) - (1 << width)
    return exploded.selectExpr(
        "fingerprint", f"bucket | ((fingerprint & {new_bits}) ^ flip) AS bucket"
    )


def _assign_buckets(distinct: DataFrame, reach: int) -> Iterator[tuple[int, DataFrame]]:
    """Yield each bucket width in use with its (`fingerprint`, `bucket`) rows, covering every variant exactly once."""
    partitioned = distinct.select("fingerprint").repartition(
        shuffle_partitions(distinct.sparkSession), "fingerprint"
    )
    rows = partitioned.withColumn("bucket", F.lit(0).cast("bigint"))
    for prev_width, width in pairwise((0, *BUCKET_BITS)):
        rows = _expand_buckets(rows, prev_width, width, reach)
        bucket_sizes = rows.groupBy("bucket").agg(
            F.sum(_variants_in_bucket(width, reach)).alias("variants")
        )
        oversized = materialize(
            bucket_sizes.filter(F.col("variants") > MAX_BUCKET_VARIANTS).select(
                "bucket"
            )
        )
        if width == BUCKET_BITS[-1] or oversized.isEmpty():
            yield width, rows
            return
        yield width, lookup_join(
            rows, oversized, ["bucket"], spread_by=["fingerprint"], how="left_anti"
        )
        rows = lookup_join(
            rows, oversized, ["bucket"], spread_by=["fingerprint"], how="left_semi"
        )


def _verified_links(
    variants: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Columns:
    """Build edges from fingerprints that share a variant to a single hub, instead of between all pairs.

    The hub is the smallest fingerprint within `max_distance // 2` bits of the variant. A pair shares many variants,
    but is emitted only at the one obtained by flipping the hub's lowest differing bits. Connectivity is preserved:
    if a third fingerprint is the hub there, it is smaller than both and near both, and the same holds for its pairs.
    """
    inner_radius = max_distance // 2
    is_outer = np.bitwise_count(variants ^ fingerprints) > inner_radius
    order = np.lexsort((fingerprints, is_outer, variants))
    variants = variants[order]
    fingerprints = fingerprints[order]
    hubs = fingerprints[np.searchsorted(variants, variants)]
    diff = remaining = hubs ^ fingerprints
    for _ in range(inner_radius):
        remaining = remaining & (remaining - np.uint64(1))
    is_edge = (
        (hubs < fingerprints)
        & (np.bitwise_count(diff) <= max_distance)
        & (variants == fingerprints ^ remaining)
    )
    endpoints = hubs[is_edge].view(np.int64), fingerprints[is_edge].view(np.int64)
    return {"high": np.maximum(*endpoints), "low": np.minimum(*endpoints)}


def _link_collisions(
    batches: Iterator[pa.RecordBatch], width: int, reach: int, max_distance: int
) -> Iterator[Columns]:
    masks = [
        np.array(_flip_masks(range(width, BITS), reach - used), np.uint64)
        for used in range(reach + 1)
    ]
    for batch in batches:
        for buckets in map(
            batch.__getitem__,
            slices_by_weight(batch["variants"].to_numpy(), _VARIANTS_PER_SORT),
        ):
            members = Ragged.from_lists(buckets["members"])
            fingerprints = members.values.view(np.uint64)
            bases = (
                fingerprints >> width << width
                | buckets["bucket"].to_numpy().view(np.uint64)[members.owners]
            )
            n_flips = np.bitwise_count(bases ^ fingerprints)
            variants = np.concatenate(
                [bases[n_flips == n, None] ^ flips for n, flips in enumerate(masks)],
                axis=None,
            )
            collisions = duplicate_indices(variants)
            if len(collisions):
                sources = np.concatenate(
                    [
                        fingerprints[n_flips == n].repeat(len(flips))
                        for n, flips in enumerate(masks)
                    ]
                )
                yield _verified_links(
                    variants[collisions], sources[collisions], max_distance
                )


def link_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`high`, `low`) of distinct fingerprints within `max_distance`, enough to connect all such pairs."""
    reach = math.ceil(max_distance / 2)

    def build_edges(width: int, rows: DataFrame) -> DataFrame:
        n_variants = F.sum(_variants_in_bucket(width, reach)).alias("variants")
        buckets = rows.groupBy("bucket").agg(
            F.collect_list("fingerprint").alias("members"), n_variants
        )
        link_batches = partial(
            _link_collisions, width=width, reach=reach, max_distance=max_distance
        )
        return map_batches(buckets, link_batches, "high bigint, low bigint")

    return reduce(
        DataFrame.union,
        (build_edges(width, rows) for width, rows in _assign_buckets(distinct, reach)),
    )


def cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add `component_id` and `is_first` to the materialized output of `compute_fingerprints`.

    Fingerprints are deduplicated before the search.
    """
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(link_fingerprints(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = lookup_join(distinct, roots, ["fingerprint"], spread_by=["first"])
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    canonical = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    assignments = lookup_join(
        with_roots.drop("first"), canonical, ["root"], spread_by=["fingerprint"]
    ).drop("root")
    return lookup_join(
        fingerprints, assignments, ["fingerprint"], spread_by=["doc_id"]
    ).select(
        *fingerprints.columns,
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's `compute_fingerprints` columns, `component_id` and whether it `is_first` in its group.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the smallest id in the
    connected component. All texts without words share a group. Duplicate rows get the same result. A row with a null
    id is linked normally and sorts last in its group; `component_id` is null if every id in the group is null.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must lie between 0 and {MAX_DISTANCE}, not {max_distance}"
        )
    fingerprints = compute_fingerprints(docs, shingle_words)
    return materialize_and_clean_up(
        docs.sparkSession,
        lambda: cluster_fingerprints(materialize(fingerprints), max_distance),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, even if that row has exact duplicates."""
    key = F.struct("doc_id", "text_hash").alias("key")
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance).select(
        key, "is_first"
    )
    duplicates = materialize(
        groups.groupBy("key", "is_first").count().filter("NOT is_first OR count > 1")
    )
    deduped = join_decisions_by_key(
        docs, document_key(), duplicates.select("key"), "left_anti", groups
    ).select("row")
    duplicate_canonical_keys = duplicates.filter("is_first").select("key")
    if not duplicate_canonical_keys.isEmpty():
        copies = join_decisions_by_key(
            docs, document_key(), duplicate_canonical_keys, "left_semi", groups
        )
        deduped = deduped.union(
            copies.groupBy("key")
            .agg(F.min_by("row", F.to_json("row")).alias("row"))
            .select("row")
        )
    return deduped.select("row.*")
