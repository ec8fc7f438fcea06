"""Window expressions over hourly time series.

A series has at most one row per ``event_hour``, so a window partition is bounded by the
length of the history (8,760 rows a year) regardless of station traffic.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from wattshed.functions.clock import HOURS_PER_WEEK

HORIZONS = (1, 6, 24)


class HourlySeries:
    """Builds window expressions over hourly series partitioned by the ``keys`` columns.

    Offsets are row-based, so they equal hours only where the series has no gaps; check with ``unbroken``.
    """

    def __init__(self, *keys: str) -> None:
        self.keys = keys
        self._window = f"partition by {', '.join(keys)} order by event_hour"

    def _shifted(self, column: str, hours: int) -> str:
        if hours == 0:
            return column
        return f"{'lead' if hours > 0 else 'lag'}({column}, {abs(hours)}) over ({self._window})"

    def earlier(self, column: str, hours: int) -> Column:
        """Return the lag of ``column`` by the given number of hours."""
        return expr(self._shifted(column, -hours))

    def later(self, column: str, hours: int) -> Column:
        """Return the lead of ``column`` by the given number of hours."""
        return expr(self._shifted(column, hours))

    def latest_known(self, column: str) -> Column:
        """Return the last non-null value before the current row."""
        return expr(
            f"last({column}, true) over ({self._window} rows between unbounded preceding and 1 preceding)"
        )

    def lags(self, column: str, hours: Iterable[int]) -> dict[str, Column]:
        """Return a ``lag_k`` column for each offset ``k`` in ``hours``."""
        return {f"lag_{k}": self.earlier(column, k) for k in hours}

    def earlier_rows(self) -> Column:
        """Return the number of preceding rows in the series."""
        return expr(f"row_number() over ({self._window}) - 1")

    def trailing(self, agg_expr: str, hours: int) -> Column:
        """Apply a SQL aggregate over the preceding hours, excluding the current row."""
        return expr(
            f"{agg_expr} over ({self._window} rows between {hours} preceding and 1 preceding)"
        )

    def sum_ahead(self, column: str, hours: int) -> Column:
        """Sum ``column`` over a forward window of ``hours`` rows, starting at the current row."""
        return expr(
            f"sum({column}) over ({self._window} rows between current row and {hours - 1} following)"
        )

    def unbroken(self, hours: int) -> Column:
        """Return whether the series has no gaps from the current row to ``hours`` later (earlier if negative)."""
        return expr(
            f"{self._shifted('event_hour', hours)} <=> timestampadd(HOUR, {hours}, event_hour)"
        )

    def weekly_mean(self, column: str, weeks: int) -> Column:
        """Return the mean of the non-null values at the same hour 1 to ``weeks`` weeks earlier."""
        weekly_lags = [
            self._shifted(column, -HOURS_PER_WEEK * week)
            for week in range(1, weeks + 1)
        ]
        sum_expr = " + ".join(f"coalesce({lag}, 0)" for lag in weekly_lags)
        count_expr = " + ".join(f"int({lag} is not null)" for lag in weekly_lags)
        return expr(f"try_divide({sum_expr}, {count_expr})")

    def with_future_hours(
        self,
        df: DataFrame,
        is_last: Column,
        hours: int,
        static_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Append future hours after the ``is_last`` rows, numbered by ``step`` from 1; existing rows have step 0.

        New rows inherit only the keys and ``static_cols``. Computing features over the result
        produces forecast inputs with the same expressions that were used for training.
        """
        keep_cols = {*self.keys, *static_cols, "event_hour"}
        exploded_df = df.withColumn(
            "_steps", when(is_last, hours).otherwise(0)
        ).selectExpr("*", "explode(sequence(0, _steps)) as step")
        select_exprs = (
            name if name in keep_cols else f"if(step = 0, {name}, null) as {name}"
            for name in df.columns
        )
        return exploded_df.selectExpr(*select_exprs, "step").withColumn(
            "event_hour", expr("timestampadd(HOUR, step, event_hour)")
        )

    def targets_inside_split(self, column: str) -> dict[str, Column]:
        """Return ``target_hH`` columns: the sum over the next H hours, null unless all are in the row's ``split``."""
        return {
            f"target_h{hours}": when(
                self.later("split", hours - 1) == col("split"),
                self.sum_ahead(column, hours),
            )
            for hours in HORIZONS
        }

    def with_trailing_statistics(
        self, df: DataFrame, column: str, window_sizes: Sequence[int]
    ) -> DataFrame:
        """Add rolling ``mean_n``, population ``std_n`` and ``max_n`` over the ``n`` preceding hours.

        Each window size must be a multiple of the previous one, because its statistics are combined
        from blocks of that size: a week takes seven terms per row instead of 168. The results are
        valid only for rows with at least ``n`` hours of history.
        """
        block_size, base_lag, block_stats = (
            1,
            1,
            {"mean": column, "std": "0d", "max": column},
        )
        for size in window_sizes:
            if size % block_size or size <= block_size:
                raise ValueError(
                    f"window size {size} is not a larger multiple of {block_size}"
                )
            blocks = range(size // block_size)
            lagged_stats = {
                f"_{name}{n}": self.earlier(stat_expr, base_lag + n * block_size)
                for name, stat_expr in block_stats.items()
                for n in blocks
            }
            # Center on the latest block's mean so the standard deviation of a constant series is exactly 0.
            sum_offsets = " + ".join(f"(_mean{n} - _mean0)" for n in blocks)
            sum_squares = " + ".join(
                f"pow(_mean{n} - mean_{size}, 2) + pow(_std{n}, 2)" for n in blocks
            )
            df = df.withColumns(lagged_stats).selectExpr(
                *df.columns,
                f"_mean0 + ({sum_offsets}) / {len(blocks)} as mean_{size}",
                f"sqrt(({sum_squares}) / {len(blocks)}) as std_{size}",
                f"greatest({', '.join(f'_max{n}' for n in blocks)}) as max_{size}",
            )
            block_size, base_lag, block_stats = (
                size,
                0,
                {name: f"{name}_{size}" for name in block_stats},
            )
        return df
