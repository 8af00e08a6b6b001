"""Ranking, running totals and sliding windows over groups of any size.

A standard window processes an entire group in one task. These operators do so only when every group is small
enough; otherwise they range-partition the sorted rows and propagate totals across partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyforge.operators.skew import get_hot_key_threshold, find_hot_keys
from tallyforge.workspace import materialize

Order = Sequence[Column | str]


def top_k(
    df: DataFrame, order: Order, k: int, by: Sequence[str] = (), rank: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows overall or per group, ranked from 1.

    Each task keeps only its local top ``k`` per group before the shuffle, so large groups do not cause skew.
    """
    if not by:
        return (
            df.orderBy(*order)
            .limit(k)
            .withColumn(rank, F.row_number().over(Window.orderBy(*order)))
        )
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(F.col(rank) <= k)


def _window_totals(
    df: DataFrame, by: Sequence[str], order: Order, columns: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = {
        f"running_{name}": F.sum(name).over(running_frame) for name in columns
    }
    return df.withColumns(
        running_totals
        | {f"total_{name}": F.sum(name).over(full_frame) for name in columns}
    )


def _cross_partition_offsets(
    partitioned: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the offsets that convert partition-local totals to group totals for groups spanning partitions.

    Only the first and last group of a range partition can span partitions, so each yields at most two rows.
    """
    subtotals = partitioned.groupBy("_range", *by).agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    subtotals = _window_totals(
        subtotals.withColumn("pieces", F.lit(1)), by, ["_range"], [*columns, "pieces"]
    )
    total_columns = {
        f"{prefix}_{name}": name for prefix in ("running", "total") for name in columns
    }
    offsets = F.struct(
        *[
            (F.col(total) - F.col(subtotal)).alias(total)
            for total, subtotal in total_columns.items()
        ]
    )
    return subtotals.filter("total_pieces > 1").select(
        F.struct("_range", *by).alias("_piece"), offsets.alias("_carry")
    )


def _range_partitioned_totals(
    df: DataFrame, by: Sequence[str], order: Order, columns: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both downstream plans the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    )
    local_df = _window_totals(partitioned, ["_range", *by], order, columns).withColumn(
        "_piece", F.struct("_range", *by)
    )
    offsets = _cross_partition_offsets(partitioned, by, columns)
    total_columns = offsets.schema["_carry"].dataType.names
    adjusted = {
        name: F.col(name) + F.coalesce(F.col("_carry")[name], F.lit(0))
        for name in total_columns
    }
    return (
        local_df.join(F.broadcast(offsets), "_piece", "left")
        .withColumns(adjusted)
        .drop("_piece", "_range", "_carry")
    )


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: Order, columns: Sequence[str]
) -> DataFrame:
    """Add ``running_NAME`` (inclusive cumulative sum) and ``total_NAME`` (group total) for non-null columns.

    ``order`` must be unique within each group.
    """
    compute_totals = (
        _range_partitioned_totals if find_hot_keys(df, by) else _window_totals
    )
    return compute_totals(df, by, order, columns)


def with_position(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Add each row's zero-based ``position`` within its group and the ``group_size``."""
    counted = with_running_totals(df.withColumn("_one", F.lit(1)), by, order, ["_one"])
    return counted.select(
        *df.columns,
        (F.col("running__one") - 1).alias("position"),
        F.col("total__one").alias("group_size"),
    )


def with_sliding_window(
    df: DataFrame,
    by: Sequence[str],
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    before: int,
    after: int = 0,
) -> DataFrame:
    """Add window expressions over at most ``before`` preceding and ``after`` following rows.

    ``df`` comes from :func:`with_position`, and ``columns`` builds the expressions from an ordered
    window. Groups are processed in overlapping blocks, with boundary rows replicated to adjacent blocks.
    """
    block_size = max(get_hot_key_threshold(df), before + after, 1)

    def get_block_id(offset: int) -> Column:
        return F.floor(F.greatest(F.col("position") + offset, F.lit(0)) / block_size)

    replicated = df.withColumn(
        "_block", F.explode(F.sequence(get_block_id(-after), get_block_id(before)))
    )
    windowed = replicated.withColumns(
        dict(columns(Window.partitionBy(*by, "_block").orderBy("position")))
    )
    return windowed.filter(F.col("_block") == get_block_id(0)).drop("_block")


def with_previous(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Add ``previous``, the lag of ``column`` (unique per group) in ascending order; null for a group's first row."""
    if not find_hot_keys(df, by):
        return df.withColumn(
            "previous", F.lag(column).over(Window.partitionBy(*by).orderBy(column))
        )
    lagged = with_sliding_window(
        with_position(df, by, [column]),
        by,
        lambda w: {"previous": F.lag(column).over(w)},
        1,
    )
    return lagged.select(*df.columns, "previous")
