"""Test the generic operators against plain Python equivalents on skewed data."""

from collections import Counter
from itertools import accumulate, pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from postings_mart.operators.components import connected_components
from postings_mart.operators.dedup import keep_latest
from postings_mart.operators.lookup import fits_broadcast, lookup_join, collect_if_small
from postings_mart.operators.ranking import (
    RANGE_PARTITION_ID,
    exact_median,
    with_range_partition_id,
    rank_by_count,
    row_numbers,
    running_total,
)

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def skewed(as_if_large):
    """Return skewed rows as a list and a DataFrame: about 50% have key 0 and 10% have a null key."""
    rng = Random(3)
    rows = [
        (
            row_id,
            rng.choice([0] * 5 + [None] + rng.sample(range(1, 200), 4)),
            rng.randrange(500),
        )
        for row_id in range(NUM_ROWS)
    ]
    return (
        rows,
        as_if_large.createDataFrame(rows, "id int, key int, amount int").checkpoint(),
    )


def max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_keep_latest_preserves_nulls_in_latest_row(spark):
    df = spark.createDataFrame(
        [("a", 1, "old"), ("a", 2, None), ("b", 1, "only")],
        "key string, no int, text string",
    )
    latest_df = keep_latest(df, ["key"], ["no"], copies=F.count("*"))
    assert sorted(latest_df.collect()) == [("a", 2, None, 2), ("b", 1, "only", 1)]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_reduces_skew_and_matches_plain_join(skewed, how):
    _, df = skewed
    lookup_df = df.sparkSession.range(150).selectExpr(
        "int(id) AS key", "id * 2 AS double_key"
    )
    assert not fits_broadcast(lookup_df)

    joined_df = lookup_join(df, lookup_df, ["key"], spread_by=["id"], how=how)
    baseline_df = df.join(lookup_df, "key", how)
    assert Counter(joined_df.collect()) == Counter(baseline_df.collect())
    assert (
        max_partition_size(joined_df) < 0.3 * NUM_ROWS < max_partition_size(baseline_df)
    )


def test_lookup_join_matches_hot_keys_when_key_types_differ(skewed):
    rows, df = skewed
    lookup_df = df.sparkSession.range(200).selectExpr("id AS key")
    joined_df = lookup_join(df, lookup_df, ["key"], spread_by=["id"], how="inner")
    assert joined_df.count() == sum(key is not None for _, key, _ in rows)


def test_only_small_tables_are_broadcast_or_collected(spark):
    assert fits_broadcast(spark.range(1000)) and not fits_broadcast(spark.range(10**9))
    assert len(collect_if_small(spark.range(3), 3)) == 3
    assert collect_if_small(spark.range(10**9), 3) is None


def test_large_group_spans_range_partitions(skewed):
    _, df = skewed
    partition_sizes = (
        with_range_partition_id(df, ["key", "id"])
        .groupBy(RANGE_PARTITION_ID)
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 0.3 * NUM_ROWS


def test_running_totals_accumulate_across_partitions(skewed):
    rows, df = skewed
    expected = {}
    for key in {key for _, key, _ in rows}:
        ids, amounts = zip(
            *((row_id, amount) for row_id, row_key, amount in rows if row_key == key)
        )
        expected |= {
            row_id: (total, sum(amounts))
            for row_id, total in zip(ids, accumulate(amounts))
        }
    actual = running_total(df, F.col("amount"), ["id"], ["key"]).collect()
    assert {row.id: (row.running_total, row.group_total) for row in actual} == expected


def test_row_numbers_follow_global_order(skewed):
    rows, df = skewed
    actual = (
        row_numbers(df, "place", [F.desc("amount"), "id"])
        .select("place", "id")
        .collect()
    )
    assert sorted(actual) == [
        (row_number, row[0])
        for row_number, row in enumerate(sorted(rows, key=lambda r: (-r[2], r[0])), 1)
    ]


def test_ties_have_equal_rank(skewed):
    rows, df = skewed
    amounts_desc = sorted((amount for _, _, amount in rows), reverse=True)
    actual = rank_by_count(df, "amount", "rank").collect()
    assert {row.id: row["rank"] for row in actual} == {
        row_id: amounts_desc.index(amount) + 1 for row_id, _, amount in rows
    }


def test_medians_are_exact(skewed):
    rows, df = skewed
    expected = {
        key: median(amount for _, row_key, amount in rows if row_key == key)
        for key in {row[1] for row in rows}
    }
    assert dict(exact_median(df, "amount", ["key"], "middle").collect()) == expected


def test_connected_components_on_path_star_and_cycle_graphs(as_if_large):
    node_ids = Random(5).sample(range(-500, 500), 300)
    path = node_ids[:60]
    star = node_ids[60:280]
    cycle = node_ids[280:]
    edges = [
        *pairwise(path),
        *((max(star), node) for node in star),
        *pairwise(cycle + cycle[:2]),
    ]
    edges_df = as_if_large.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high bigint, low bigint"
    )
    expected = [
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert sorted(connected_components(edges_df).collect()) == sorted(expected)
