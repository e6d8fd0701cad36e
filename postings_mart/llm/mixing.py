"""Resample sources to target weights by choosing the number of copies of each document in a training mix.

Weights are converted to word targets, entropy balancing turns the targets into a sampling rate per document, and
rates are rounded to integer copy counts. Rates are tilted by document length to preserve the corpus's length
distribution, even when upweighted sources have unusually long or short texts. Texts are read once; all other steps
use only ids and sizes.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postings_mart.functions.basics import nested_literal
from postings_mart.llm.common.documents import (
    doc_id,
    join_decisions_by_key,
    text_hash,
    deterministic_uniform,
    sanitize_text,
)
from postings_mart.llm.common.ragged import Ragged
from postings_mart.llm.common.tasks import Columns, map_chunks, shuffle_partitions
from postings_mart.llm.common.words import split_at
from postings_mart.llm.entropy_balancing import NUM_BANDS, add_balanced_rates
from postings_mart.operators.lookup import lookup_join
from postings_mart.operators.ranking import row_numbers, running_total
from postings_mart.sources.scratch import materialize, materialize_and_clean_up

DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash", "source")
ROWS_PER_BLOCK = 100_000


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _length_band() -> Column:
    return F.log2(F.greatest("size", F.lit(1))).cast("int")


def _join_on_source(rows: DataFrame, source_lookup: DataFrame) -> DataFrame:
    """Join a lookup table with one row per source, using a null-safe join key."""
    keyed_lookup = source_lookup.withColumn("origin", F.struct("source")).drop("source")
    return lookup_join(
        rows.withColumn("origin", F.struct("source")),
        keyed_lookup,
        ["origin"],
        spread_by=DOCUMENT_KEY_COLUMNS,
    ).drop("origin")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return `source` and `weight` rows, cycling through `pattern` with sources in code point order, null last."""
    numbered = row_numbers(
        docs.select(_source()).distinct(), "place", [F.asc_nulls_last("source")]
    )
    weight = nested_literal(list(pattern), "array<double>")[
        ((F.col("place") - 1) % len(pattern)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each distinct document's word count (`size`), row count (`rows`) and total word count (`words`)."""

    def count_words(chunk: pa.RecordBatch) -> Columns:
        words = split_at(Ragged.from_binary(chunk["text"]))
        return {name: chunk[name] for name in DOCUMENT_KEY_COLUMNS} | {
            "size": words.by_text.lengths
        }

    texts = docs.select(doc_id(), text_hash(), _source(), sanitize_text())
    sizes = map_chunks(
        texts,
        count_words,
        "doc_id bigint, text_hash bigint, source string, size bigint",
    )
    return sizes.groupBy(*DOCUMENT_KEY_COLUMNS, "size").agg(
        F.count("*").alias("rows"), F.sum("size").alias("words")
    )


def _aggregate_sources(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per source with its `weight`, `source_size` and `words` per length band."""
    band_counts = sizes.groupBy("source", _length_band().alias("band")).agg(
        F.sum("words").alias("words")
    )
    source_weights = weights.select(
        _source(), F.nanvl(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")
    )
    band_sums = [
        F.sum(F.when(F.col("band") == band, F.col("words")).otherwise(0))
        for band in range(NUM_BANDS)
    ]
    return (
        band_counts.unionByName(source_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.greatest(F.max("weight"), F.lit(0.0)).alias("weight"),
            F.coalesce(F.sum("words"), F.lit(0)).alias("source_size"),
            F.array(*band_sums).alias("words"),
        )
    )


def _allocate_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by weight, iteratively capping sources and redistributing their excess."""
    max_words = F.col("source_size") * max_copies
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (share * total_words - capped_words) / uncapped_weight
            <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, max_words.cast("double"))
            )
        words_per_weight = (share * total_words - capped_words) / uncapped_weight


def _select_gap_fillers(ranked: DataFrame) -> DataFrame:
    """Select extra documents (`fillers`) to cover each source's remaining shortfall after sampling.

    The highest-ranked unselected document in each size bucket is a candidate, giving at most 252 per source.
    Candidates are packed greedily, largest first, and the smallest remaining one is added if that brings the total
    closer to the target.
    """
    candidate_sql = "IF(turn IS NULL OR fits, NULL, struct(turn, struct(size, struct(doc_id, text_hash) AS key) AS offer))"
    size_buckets = ranked.groupBy("source", "short", F.floor(4 * F.log2("size"))).agg(
        F.expr(f"min({candidate_sql}).offer AS offer"),
        F.expr("sum(IF(fits, size, 0)) AS taken"),
    )
    candidates = size_buckets.groupBy("source", "short").agg(
        F.expr("short - sum(taken) AS gap"),
        F.expr("sort_array(collect_list(offer), false) AS offers"),
    )
    packing_sql = """reduce(
        offers,
        struct(gap, slice(offers.key, 1, 0) AS keys, get(offers, -1) AS spare),
        (bin, offer) -> IF(
            offer.size <= bin.gap,
            struct(bin.gap - offer.size AS gap, array_append(bin.keys, offer.key) AS keys, bin.spare AS spare),
            struct(bin.gap AS gap, bin.keys AS keys, offer AS spare)),
        bin -> IF(bin.spare.size < 2 * bin.gap, array_append(bin.keys, bin.spare.key), bin.keys))"""
    return candidates.select("source", F.expr(packing_sql).alias("fillers"))


def _round_copy_counts(rated: DataFrame, seed: int) -> DataFrame:
    """Add `copies`: `rate` times `rows`, rounded down or up to keep each source's word count close to its target.

    Documents are ranked in a random order that favours large fractional parts (Pareto sampling; Rosén, 1997), and
    are rounded up while their cumulative size fits within the source's shortfall. A few smaller documents then fill
    the remaining gap.
    """
    expected_copies = F.col("rate") * F.col("rows")
    rated = rated.withColumn("whole", F.floor(expected_copies))
    shortfall = F.first("target") - F.sum(F.col("whole") * F.col("size"))
    shortfalls = materialize(
        rated.groupBy("source").agg(F.round(shortfall).cast("bigint").alias("short"))
    )

    draw = deterministic_uniform(seed, *DOCUMENT_KEY_COLUMNS)
    fraction = expected_copies - F.col("whole")
    ranking_key = F.try_divide(draw * (1 - fraction), (1 - draw) * fraction)
    candidates = _join_on_source(rated.withColumn("turn", ranking_key), shortfalls)
    order = [F.asc_nulls_last("turn"), "doc_id", "text_hash"]
    ranked = running_total(candidates, F.col("size"), order, ["source"])
    ranked = materialize(
        ranked.withColumn("fits", F.expr("turn IS NOT NULL AND running_total <= short"))
    )

    with_fillers = _join_on_source(ranked, materialize(_select_gap_fillers(ranked)))
    should_round_up = F.col("fits") | F.array_contains(
        "fillers", F.struct("doc_id", "text_hash")
    )
    return with_fillers.withColumn(
        "copies", F.col("whole") + should_round_up.cast("int")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix, given `weights` rows of `source` and `weight`.

    A budget of `share` times the total word count is split across sources by weight. Each target is capped at
    `max_copies` times the source's word count, and the excess is redistributed to the other sources. Each source
    ends up within half the size of one of its documents of its target.

    Returns one row per distinct `doc_id`, `text_hash` and `source`, with `rows`, `size`, `source_size`, `target`,
    `rate` and `copies`. Duplicate rows are all counted, and `copies` is their combined total. Null is a valid id or
    source, and null text has size 0. Sources without a positive weight are excluded; if a source has several weights,
    the maximum is used. The result depends only on the input rows and `seed`.
    """
    if share < 0 or max_copies < 1:
        raise ValueError("share must be at least 0, and max_copies at least 1")

    def build_plan() -> DataFrame:
        sizes = materialize(_compute_document_sizes(docs))
        sources = _allocate_targets(
            materialize(_aggregate_sources(sizes, weights)), share, max_copies
        )
        rated = _join_on_source(
            sizes,
            materialize(
                add_balanced_rates(sources, max_copies).drop("words", "weight")
            ),
        )
        rounded = _round_copy_counts(
            rated.withColumn("rate", F.col("rates")[_length_band()]).drop("rates"), seed
        )
        return rounded.select(
            *DOCUMENT_KEY_COLUMNS,
            "rows",
            "size",
            "source_size",
            "target",
            "rate",
            "copies",
        )

    return materialize_and_clean_up(docs.sparkSession, build_plan)


def _distribute_copies(numbered: DataFrame) -> DataFrame:
    """Split a document's `copies` across its `rows` by 1-based row `number`, so that counts differ by at most 1."""
    return numbered.withColumn("copies", F.expr("int((copies + number - 1) div rows)"))


def expand_plan_to_rows(plan: DataFrame) -> DataFrame:
    """Expand the plan to one row per input row with its own `copies`. Hot keys are repartitioned to avoid skew."""
    block_starts = F.sequence(F.lit(1), "rows", F.lit(ROWS_PER_BLOCK))
    blocks = plan.withColumn("first", F.explode(block_starts))
    is_hot = F.col("rows") > ROWS_PER_BLOCK
    hot_blocks = blocks.filter(is_hot).repartition(
        shuffle_partitions(plan.sparkSession), *DOCUMENT_KEY_COLUMNS, "first"
    )
    row_range = F.sequence(
        "first", F.least(F.col("first") + ROWS_PER_BLOCK - 1, "rows")
    )
    numbered = (
        blocks.filter(~is_hot)
        .union(hot_blocks)
        .withColumn("number", F.explode(row_range))
    )
    return _distribute_copies(numbered).drop("rows", "first", "number")


def _number_duplicates(selected: DataFrame) -> DataFrame:
    """Add a row `number` within each `key`. The input partition id acts as a salt to spread identical rows."""
    salted = selected.withColumns(
        {"content": F.xxhash64(F.to_json("row")), "origin": F.spark_partition_id()}
    )
    numbered = running_total(salted, F.lit(1), ["content", "origin"], ["key"])
    return numbered.select(*selected.columns, F.col("running_total").alias("number"))


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample rows according to `plan_mix`, leaving ids and all other columns unchanged.

    Copies are split as evenly as possible across duplicate rows, so no row is emitted more than `max_copies` times.
    """
    plan = plan_mix(docs, weights, share, max_copies, seed).withColumn(
        "key", F.struct(*DOCUMENT_KEY_COLUMNS)
    )
    join_key = F.struct(doc_id(), text_hash(), _source())
    divides_evenly = F.col("copies") % F.col("rows") == 0

    def join_to_docs(plan_subset: DataFrame) -> DataFrame:
        return join_decisions_by_key(
            docs,
            join_key,
            plan_subset.select("key", "rows", "copies"),
            "inner",
            expand_plan_to_rows(plan),
        )

    selected = join_to_docs(
        plan.filter(divides_evenly).filter("copies > 0")
    ).withColumn("number", F.lit(1))
    uneven_plan = plan.filter(~divides_evenly)
    if not uneven_plan.isEmpty():
        selected = selected.union(
            _number_duplicates(materialize(join_to_docs(materialize(uneven_plan))))
        )
    sampled = _distribute_copies(selected).filter("copies > 0")
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
