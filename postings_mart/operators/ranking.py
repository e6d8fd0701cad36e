"""Running totals, row numbers, ranks and medians that avoid sorting an entire group in a single task.

Rows are range-partitioned by group and sort order, so a large group spans many partitions. Each partition is
processed independently, then offset by the group's subtotals from the other partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postings_mart.sources.scratch import checkpointed

RANGE_PARTITION_ID = "slice_no"


def with_range_partition_id(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Add each row's range partition id. Range bounds are sampled, so the result is checkpointed to keep ids stable."""
    return checkpointed(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_PARTITION_ID, F.spark_partition_id()
        )
    )


def running_total(
    df: DataFrame,
    amount: Column,
    order_by: Sequence[str | Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `running_total`, the sum of `amount` up to and including each row, and `group_total`."""
    group_key = F.struct(*group_cols) if group_cols else F.lit(0)
    partitioned = with_range_partition_id(
        df.withColumn("group_id", group_key), [*group_cols, *order_by]
    )

    group_window = Window.partitionBy("group_id")
    preceding_window = group_window.orderBy(RANGE_PARTITION_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a partition's first and last groups can span other partitions, so this has at most two rows per partition.
    offsets = (
        partitioned.groupBy("group_id", RANGE_PARTITION_ID)
        .agg(F.sum(amount).alias("held"))
        .select(
            "group_id",
            RANGE_PARTITION_ID,
            F.sum("held").over(preceding_window).alias("held_before"),
            (F.sum("held").over(group_window) - F.col("held")).alias("held_elsewhere"),
            F.count("*").over(group_window).alias("slices"),
        )
        .filter("slices > 1")
    )
    if partitioned.rdd.getNumPartitions() <= 1:
        offsets = offsets.limit(0)

    partition_window = Window.partitionBy("group_id", RANGE_PARTITION_ID).orderBy(
        *order_by
    )
    partition_running_total = F.sum(amount).over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    partition_total = F.sum(amount).over(
        partition_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return (
        partitioned.withColumns(
            {"so_far": partition_running_total, "in_all": partition_total}
        )
        .join(F.broadcast(offsets), ["group_id", RANGE_PARTITION_ID], "left")
        .select(
            *df.columns,
            F.expr("so_far + coalesce(held_before, 0) AS running_total"),
            F.expr("in_all + coalesce(held_elsewhere, 0) AS group_total"),
        )
    )


def row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str | Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each group from 1. The sort order must not have ties."""
    return (
        running_total(df, F.lit(1), order_by, group_cols)
        .drop("group_total")
        .withColumnRenamed("running_total", output_col)
    )


def rank_by_count(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Rank rows by `count_col` descending, with ties sharing a rank as in SQL RANK. Reads `df` twice."""
    tie_counts = df.groupBy(count_col).agg(F.count("*").alias("tied"))
    ranks = running_total(tie_counts, F.col("tied"), [F.desc(count_col)])
    # Counts that sum to n have fewer than sqrt(2n) distinct values, which bounds the size of this broadcast.
    return df.join(
        F.broadcast(
            ranks.select(
                count_col, F.expr("running_total - tied + 1").alias(output_col)
            )
        ),
        count_col,
    )


def exact_median(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    output_col: str,
    weight: Column | None = None,
) -> DataFrame:
    """Return the median of each group's non-null values, averaging the middle two for an even count."""
    frequency = F.count("*") if weight is None else F.sum(weight)
    histogram = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(frequency.alias("times"))
    )
    return (
        running_total(histogram, F.col("times"), [value_col], group_cols)
        .filter("group_total BETWEEN 2 * (running_total - times) AND 2 * running_total")
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias(output_col))
    )
