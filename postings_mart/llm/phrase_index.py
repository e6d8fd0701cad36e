"""A positional inverted index of a corpus, stored as Parquet, with exact phrase and proximity search.

The corpus is indexed in segments of a few megabytes of whole documents. Each segment has one row per term, with
that term's positions in ascending order, and one row per document. As a result, building the index needs no
shuffle, posting lists are bounded by the segment size, and segments can be searched independently.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each document is preceded
by a sentinel position holding the empty term, which prevents matches across document boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postings_mart.llm.common.documents import doc_id, text_hash, sanitize_text
from postings_mart.llm.common.ragged import (
    Ragged,
    lengths_to_offsets,
    slices_by_weight,
    concat_ranges,
)
from postings_mart.llm.common.tasks import (
    Columns,
    iter_chunks,
    map_batches,
    ship_library,
)
from postings_mart.llm.common.words import ascii_lower, split_at
from postings_mart.operators.lookup import lookup_join
from postings_mart.operators.ranking import running_total
from postings_mart.sources.scratch import materialize

SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
SEGMENT_BYTES = 4 << 20
QUERY_BLOCK_BYTES = 4 << 20
DOCUMENT_START = ""
DOCUMENT_KEY = ("segment", "doc_no")

_CANDIDATE_BATCH_SIZE = 1 << 20
_ITEM_BYTES = 32
_INDEX_SCHEMA = "segment bigint, term string, positions array<int>, doc_no bigint, doc_id bigint, text_hash bigint, n_words bigint"
_MATCH_COLUMNS = ("segment", "doc_no", "item_no", "start", "end")


def _dictionary_encode_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    codes, terms = split_at(ascii_lower(Ragged.from_binary(texts)), SEPARATORS).coded()
    return codes, terms.to_binary().cast(pa.string())


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[Columns]:
    for chunk_index, chunk in enumerate(iter_chunks(batches, segment_bytes)):
        segment_id = TaskContext.get().partitionId() << 32 | chunk_index
        codes, terms = _dictionary_encode_words(chunk["text"])
        doc_nos = np.arange(len(codes))
        doc_starts = codes.offsets[:-1] + doc_nos
        postings = concat_ranges(doc_starts + 1, codes.lengths)
        postings |= codes.values.astype(np.int64) << 32
        postings.sort()
        posting_lists = Ragged(
            postings.astype(np.int32), lengths_to_offsets(np.bincount(codes.values))
        )
        yield {
            "segment": np.full(len(terms), segment_id),
            "term": terms,
            "positions": posting_lists.to_lists(),
        }
        yield {
            "segment": [segment_id],
            "term": [DOCUMENT_START],
            "positions": [doc_starts.tolist()],
        }
        yield {
            "segment": np.full(len(codes), segment_id),
            "doc_no": doc_nos,
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "n_words": codes.lengths,
        }


@dataclass(frozen=True)
class _Phrases:
    """A dictionary-encoded block of query items, with each phrase's start offset, length and item number."""

    terms: pa.Array
    codes: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    item_nos: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int | None) -> Self:
        codes, terms = _dictionary_encode_words(items["text"].combine_chunks())
        lengths = codes.lengths if window is None else np.minimum(codes.lengths, window)
        phrase_counts = np.where(lengths > 0, codes.lengths - lengths + 1, 0)
        starts = Ragged(
            concat_ranges(codes.offsets[:-1], phrase_counts),
            lengths_to_offsets(phrase_counts),
        )
        lengths = lengths[starts.owners]
        item_nos = items["item_no"].to_numpy()[starts.owners]
        # Deduplicate phrases within each item to avoid redundant searches.
        phrase_ids, unique_phrases = Ragged(
            codes.values[concat_ranges(starts.values, lengths)],
            lengths_to_offsets(lengths),
        ).distinct()
        _, unique_indices = np.unique(
            starts.owners * len(unique_phrases) + phrase_ids, return_index=True
        )
        return cls(
            terms,
            codes.values,
            starts.values[unique_indices],
            lengths[unique_indices],
            item_nos[unique_indices],
        )


class _Segment:
    """A segment's posting lists for a query block's terms, packed into one sorted array of (term, position)."""

    def __init__(self, rows: pa.Table, terms: pa.Array):
        codes = (
            pc.index_in(rows["term"], terms)
            .fill_null(len(terms))
            .to_numpy()
            .astype(np.int64)
        )
        order = np.argsort(codes)
        posting_lists = Ragged.from_lists(
            rows["positions"].take(order).combine_chunks()
        )
        self.counts = np.zeros(len(terms) + 1, np.int64)
        self.counts[codes[order]] = posting_lists.lengths
        self.positions = Ragged(posting_lists.values, lengths_to_offsets(self.counts))
        self.postings = (codes[order] << 32).repeat(
            posting_lists.lengths
        ) | posting_lists.values
        # The empty sentinel term has the highest code, so binary searches in `postings` stay in bounds.
        self.doc_starts = posting_lists.values[self.positions.offsets[-2] :]

    def next_position(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `min_positions`, or a value beyond all positions if none."""
        base = terms.astype(np.int64) << 32
        return (
            self.postings[np.searchsorted(self.postings, base + min_positions)] - base
        )

    def doc_no(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_starts, positions, "right") - 1

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the row indices and first and last positions of matches, given one row of term codes per phrase."""
        frequency_order = np.argsort(self.counts[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        for batch in slices_by_weight(
            self.counts[rarest_terms] * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            anchors = self.positions.take(rarest_terms[batch])
            rows = (anchors.owners + batch.start).repeat(slop + 1)
            first = (anchors.values[:, None] - np.arange(slop + 1)).reshape(
                -1
            ) - frequency_order[rows, 0]
            rows, first = rows[first > 0], first[first > 0]
            for offsets in frequency_order.T[1:]:
                expected_positions = first + offsets[rows]
                within_slop = (
                    self.next_position(phrases[rows, offsets[rows]], expected_positions)
                    <= expected_positions + slop
                )
                rows = rows[within_slop]
                first = first[within_slop]
            # Every term is within `slop` of its expected position. Scan the phrase to verify the term order.
            is_match = self.next_position(phrases[rows, 0], first) == first
            last = first
            for offset in range(1, phrases.shape[1]):
                last = np.minimum(
                    self.next_position(phrases[rows, offset], last + 1),
                    first + offset + slop + 1,
                )
            is_match &= (last - first < phrases.shape[1] + slop) & (
                self.doc_no(first) == self.doc_no(last)
            )
            yield rows[is_match], first[is_match], last[is_match]


def _merge_overlapping_spans(
    items: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the overlapping spans of each item."""
    order = np.lexsort((first, items))
    items = items[order]
    first = first[order]
    last = last[order]
    item_offsets = np.cumsum(np.diff(items, prepend=items[:1]) != 0) << 32
    running_max_end = np.maximum.accumulate(item_offsets + last)
    group_starts = np.flatnonzero(
        item_offsets + first > np.concatenate([[-1], running_max_end])[:-1]
    )
    return (
        items[group_starts],
        first[group_starts],
        np.maximum.reduceat(last, group_starts),
    )


def _search_segment(rows: pa.Table, phrases: _Phrases, slop: int) -> pa.Table:
    segment = _Segment(rows, phrases.terms)
    cumulative_missing = lengths_to_offsets(segment.counts[phrases.codes] == 0)
    candidates = np.flatnonzero(
        cumulative_missing[phrases.firsts + phrases.lengths]
        == cumulative_missing[phrases.firsts]
    )
    spans = [np.zeros((3, 0), np.int64)]
    for batch in slices_by_weight(phrases.lengths[candidates], _CANDIDATE_BATCH_SIZE):
        lengths = phrases.lengths[candidates[batch]]
        for length in np.unique(lengths):
            phrase_indices = candidates[batch][lengths == length]
            phrase_codes = phrases.codes[
                phrases.firsts[phrase_indices, None] + np.arange(length)
            ]
            for matched_rows, first, last in segment.occurrences(phrase_codes, slop):
                spans.append(
                    _merge_overlapping_spans(
                        phrases.item_nos[phrase_indices[matched_rows]], first, last
                    )
                )
    item_nos, first, last = _merge_overlapping_spans(*np.concatenate(spans, axis=1))
    doc_nos = segment.doc_no(first)
    doc_starts = segment.doc_starts[doc_nos]
    columns = [
        np.full(len(first), rows["segment"][0].as_py()),
        doc_nos,
        item_nos,
        first - doc_starts - 1,
        last - doc_starts,
    ]
    return pa.table(columns, _MATCH_COLUMNS)


class PhraseIndex:
    """A phrase index persisted in a folder. Build it once and reuse it across searches."""

    def __init__(self, spark: SparkSession, folder: str):
        self._rows = spark.read.schema(_INDEX_SCHEMA).parquet(folder)

    @classmethod
    def build(cls, docs: DataFrame, folder: str) -> Self:
        """Index every word of every row. Null text has no words, and duplicate rows are indexed separately."""
        build_segments = partial(_build_inverted_index, segment_bytes=SEGMENT_BYTES)
        rows = map_batches(
            docs.select(doc_id(), text_hash(), sanitize_text()),
            build_segments,
            _INDEX_SCHEMA,
        )
        # With dictionary encoding disabled, Parquet v2 delta-encodes the ascending positions.
        rows.write.options(
            **{"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}
        ).parquet(folder)
        return cls(docs.sparkSession, folder)

    @property
    def documents(self) -> DataFrame:
        """One row per indexed input row, keyed by `segment` and `doc_no`."""
        return self._rows.filter("doc_no IS NOT NULL").drop("term", "positions")

    @property
    def postings(self) -> DataFrame:
        return self._rows.filter("term IS NOT NULL").select(
            "segment", "term", "positions"
        )

    def search(
        self, items: DataFrame, window: int | None = None, slop: int = 0
    ) -> DataFrame:
        """Find phrase matches in the indexed documents for `items`, given as rows of `item_id` and `text`.

        A phrase is a whole item or, if `window` is set, any `window` consecutive words of it. A shorter item is a
        single phrase, and an item with no words is ignored. A match contains the phrase's words in order, with at
        most `slop` other words in between. Candidates come from the positions of the phrase's rarest term and are
        filtered by checking the other terms at their expected offsets, from least to most frequent.

        Returns the `documents` columns plus `item_id`, `start` and `end`, with overlapping matches of an item merged
        into one span. Offsets are 0-based word positions, and `end` is exclusive. Items are broadcast in blocks of
        `QUERY_BLOCK_BYTES`, and only the posting lists for a block's terms are shuffled.
        """
        if slop < 0 or window is not None and window < 1:
            raise ValueError("window must be at least 1, and slop at least 0")
        ship_library(items.sparkSession)
        item_bytes = F.octet_length("text") + _ITEM_BYTES
        with_totals = running_total(
            items.select("item_id", sanitize_text()).distinct(),
            item_bytes,
            ["item_id", F.md5("text")],
        )
        numbered = materialize(
            with_totals.select(
                "item_id",
                "text",
                (F.col("running_total") - item_bytes).alias("item_no"),
            )
        )
        block_col = F.expr(f"item_no div {QUERY_BLOCK_BYTES}")
        block_ids = [
            block_id for (block_id,) in numbered.select(block_col).distinct().collect()
        ] or [0]
        query_blocks = (
            _Phrases.of(numbered.filter(block_col == block_id).toArrow(), window)
            for block_id in block_ids
        )
        block_matches = [self._search_block(phrases, slop) for phrases in query_blocks]
        matches = lookup_join(
            reduce(DataFrame.union, block_matches),
            numbered.drop("text"),
            ["item_no"],
            spread_by=DOCUMENT_KEY,
        )
        return self.documents.join(matches, list(DOCUMENT_KEY)).select(
            *self.documents.columns, "item_id", "start", "end"
        )

    def _search_block(self, phrases: _Phrases, slop: int) -> DataFrame:
        spark = self._rows.sparkSession
        terms = spark.createDataFrame(
            pa.table(
                {"term": pa.concat_arrays([phrases.terms, pa.array([DOCUMENT_START])])}
            )
        )
        broadcast_phrases = spark.sparkContext.broadcast(phrases)
        segment_postings = self.postings.join(
            F.broadcast(terms), "term", "left_semi"
        ).groupBy("segment")
        schema = ", ".join(f"{column} bigint" for column in _MATCH_COLUMNS)
        matches = materialize(
            segment_postings.applyInArrow(
                lambda rows: _search_segment(rows, broadcast_phrases.value, slop),
                schema,
            )
        )
        broadcast_phrases.destroy()
        return matches
