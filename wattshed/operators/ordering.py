"""Ranks, running totals, lags and exact quantiles for groups of any size.

A window function processes each group in a single task, and a global ranking does the same with
the whole table. These operators instead range-partition the rows into partitions of similar size,
apply the window within each partition, and then correct the few groups that span a partition
boundary. Only the first and last group of a partition can span a boundary, so the corrections
contain at most two rows per partition and are safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from wattshed.functions.numbers import floor_div
from wattshed.operators.frames import null_safe_join
from wattshed.runtime import materialize

Order = Sequence[Column | str]
Position = Callable[[Column], Column]


def _range_partition(df: DataFrame, within: Sequence[str], order: Order) -> DataFrame:
    """Range-partition the rows, add the partition id, and materialize so the sampled boundaries stay fixed."""
    return materialize(
        df.repartitionByRange(*within, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )


def with_running_totals(
    df: DataFrame,
    order: Order,
    running: Mapping[str, Column],
    within: Sequence[str] = (),
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add cumulative sums that include the current row (``running``) and group totals (``totals``).

    ``order`` must be unique within each group. The summed values must not be null.
    """
    sum_inputs = {**running, **(totals or {})}
    partition_keys = ["_slice", *within]
    partitioned_df = _range_partition(df, within, order)

    local_window = Window.partitionBy(*partition_keys).orderBy(*order)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums_df = partitioned_df.withColumns(
        {
            name: F.sum(col).over(running_window if name in running else total_window)
            for name, col in sum_inputs.items()
        }
    )

    # This window processes one row per range partition of a group, regardless of the group's size.
    group_window = Window.partitionBy(*within)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*(F.sum(col).alias(name) for name, col in sum_inputs.items()))
        .select(
            *partition_keys,
            count("*").over(group_window).alias("_pieces"),
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in running),
                *(
                    (F.sum(name).over(group_window) - F.col(name)).alias(name)
                    for name in totals or ()
                ),
            ).alias("_elsewhere"),
        )
        .filter("_pieces > 1")
    )
    return (
        null_safe_join(local_sums_df, broadcast(offsets_df), partition_keys)
        .withColumns(
            {
                name: expr(f"{name} + coalesce(_elsewhere.{name}, 0)")
                for name in sum_inputs
            }
        )
        .withColumns(
            {
                name: F.col(name).cast(local_sums_df.schema[name].dataType)
                for name in sum_inputs
            }
        )
        .drop("_slice", "_pieces", "_elsewhere")
    )


def with_rank(
    df: DataFrame, order: Order, output_col: str = "rank_no", within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number sorted by ``order``, either globally or per ``within`` group."""
    return with_running_totals(df, order, {output_col: lit(1)}, within)


def with_previous(
    df: DataFrame, value_col: str, order: str, within: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``value_col`` from the group's previous row. ``order`` must be non-null and unique within each group."""
    partition_keys = ["_slice", *within]
    partitioned_df = _range_partition(df, within, [order])
    # Wrap the value in a struct to distinguish a null previous value from no previous row in this partition.
    wrapped = struct(F.col(value_col).alias("value"))
    lagged_df = partitioned_df.withColumn(
        output_col,
        lag(wrapped).over(Window.partitionBy(*partition_keys).orderBy(order)),
    )
    boundary_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(max_by(value_col, order).alias(value_col))
        .select(
            *partition_keys,
            lag(wrapped)
            .over(Window.partitionBy(*within).orderBy("_slice"))
            .alias("_carried"),
        )
        .filter("_carried is not null")
    )
    joined_df = null_safe_join(lagged_df, broadcast(boundary_df), partition_keys)
    return joined_df.withColumn(
        output_col, coalesce(output_col, "_carried")["value"]
    ).drop("_slice", "_carried")


def percentile_position(percent: int) -> Position:
    """Return a function giving the position ``ceil(percent / 100 * n)`` in ``n`` sorted values, in exact arithmetic."""
    return lambda n: floor_div(n * percent + 99, 100)


def order_statistics(
    df: DataFrame,
    value_col: str,
    positions: Mapping[str, Position],
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the non-null count ``n`` and the exact k-th smallest values for each group.

    ``positions`` maps each output column to a function from ``n`` to the 1-based position ``k``.
    """
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*within, value_col)
        .agg(count("*").alias("_copies"))
    )
    count_col = F.col("_copies")
    running_df = with_running_totals(
        counts_df, [value_col], {"_reached": count_col}, within, totals={"n": count_col}
    )
    agg_exprs = (
        F.min(when(F.col("_reached") >= k(F.col("n")), F.col(value_col))).alias(name)
        for name, k in positions.items()
    )
    return running_df.groupBy(*within).agg(
        coalesce(F.max("n"), lit(0)).alias("n"), *agg_exprs
    )
