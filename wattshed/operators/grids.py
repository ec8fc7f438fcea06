"""Regular time grids: allocating intervals to time buckets and gap-filling empty buckets.

Buckets are indexed by ``functions.clock.time_bucket``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lead, lit, when

from wattshed.functions.clock import HOUR, bucket_start
from wattshed.functions.numbers import floor_div
from wattshed.runtime import repartition_for_compute

RANGE_BLOCK_SIZE = 4096


def explode_range(
    df: DataFrame,
    first: Column | int,
    last: Column | int,
    output_col: str,
    spread: bool = False,
) -> DataFrame:
    """Repeat each row for every integer in the inclusive range ``first..last``; an empty range drops the row.

    The range is exploded in blocks to avoid building large arrays. ``spread`` repartitions
    the blocks across the cluster, which helps when a small input explodes into a large grid.
    """
    blocks_df = df.withColumns(
        {"_first": lit(first).cast("bigint"), "_last": lit(last).cast("bigint")}
    ).withColumn(
        "_block",
        expr(
            f"explode(if(_first <= _last, sequence(_first, _last, {RANGE_BLOCK_SIZE}), null))"
        ),
    )
    if spread:
        blocks_df = repartition_for_compute(blocks_df, *df.columns, "_block")
    range_values = expr(
        f"explode(sequence(_block, least(_block + {RANGE_BLOCK_SIZE - 1}, _last)))"
    )
    return blocks_df.withColumn(output_col, range_values).drop(
        "_first", "_last", "_block"
    )


def allocate_intervals(
    df: DataFrame, start: Column, end: Column, width: int, share_cols: Mapping[str, str]
) -> DataFrame:
    """Split intervals across the time buckets of ``width`` seconds that they overlap.

    ``start`` and ``end`` are epoch seconds, with ``end`` exclusive. Each row is repeated per bucket
    (``cell``) with its ``overlap_seconds``. ``share_cols`` maps output columns to the amount columns
    to prorate by overlap, so that the shares sum to the original amount.
    """
    intervals_df = df.withColumns(
        {"_start": start, "_end": end}
        | {
            f"_{share}": col(amount).cast("double")
            for share, amount in share_cols.items()
        }
    )
    last_bucket = when(col("_end") > col("_start"), floor_div(col("_end") - 1, width))
    return (
        explode_range(
            intervals_df, floor_div(col("_start"), width), last_bucket, "cell"
        )
        .withColumn(
            "overlap_seconds",
            expr(
                f"int(least(_end, (cell + 1) * {width}) - greatest(_start, cell * {width}))"
            ),
        )
        .withColumns(
            {
                share: expr(f"_{share} * overlap_seconds / (_end - _start)")
                for share in share_cols
            }
        )
        .drop("_start", "_end", *(f"_{share}" for share in share_cols))
    )


def build_hourly_series(
    sessions: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    energy_col: str,
) -> DataFrame:
    """Build gap-filled ``load_kwh`` and ``active_sessions`` per ``event_hour``, from each series' first hour to its last.

    Sessions are aggregated by hour before windowing over a series, so the size of a window
    partition depends on the series' time span rather than its session count.
    """
    hourly_df = (
        allocate_intervals(sessions, start, end, HOUR, {"share_kwh": energy_col})
        .groupBy(*keys, "cell")
        .agg(F.sum("share_kwh").alias("load_kwh"), count("*").alias("active_sessions"))
    )
    fill_end = coalesce(
        lead("cell").over(Window.partitionBy(*keys).orderBy("cell")) - 1, "cell"
    )
    return explode_range(hourly_df, col("cell"), fill_end, "hour").select(
        *keys,
        bucket_start(col("hour"), HOUR).alias("event_hour"),
        expr("if(hour = cell, load_kwh, 0)").alias("load_kwh"),
        expr("if(hour = cell, active_sessions, 0)").alias("active_sessions"),
    )
