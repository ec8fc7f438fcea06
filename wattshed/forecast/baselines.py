"""Seasonal baselines, day-ahead backtests and per-station model selection.

A backtest has one row per ``station_id``, date ``dt``, ``step`` and ``model``, with ``split``,
``actual_kwh`` and ``predicted_kwh``. All windows and aggregations are keyed by station first, so
the features, backtest and model selection share a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    expr,
    lit,
    ntile,
    struct,
    when,
)

from wattshed.forecast.features import FORECAST_STEPS
from wattshed.functions.metrics import error_metrics
from wattshed.functions.text import custom_sort_key

BASELINES = {
    "hour": "last_known_kwh",
    "day": "lag_24",
    "week": "lag_168",
    "8week": "baseline_8week",
}
CANDIDATE_MODELS = (*BASELINES, "global", "station")
FALLBACK_MODEL = "8week"
RECENT_DAYS = 7
TEST_BLOCKS = 3
BACKTEST_COLUMNS = (
    "station_id",
    "dt",
    "step",
    "model",
    "split",
    "actual_kwh",
    "predicted_kwh",
)

RESIDUAL_EXPR = "actual_kwh - predicted_kwh"
INTERVAL_QUANTILES = "array(0.1, 0.9)"
# The prediction interval always contains the point forecast and is never negative.
INTERVAL_BOUND_EXPRS = (
    "least(load_kwh, greatest(0, load_kwh + coalesce(p10, 0))) as lower_kwh",
    "greatest(load_kwh, load_kwh + coalesce(p90, 0)) as upper_kwh",
)


def select_backtest_hours(features: DataFrame) -> DataFrame:
    """Filter features to complete validation and test days, adding ``dt``, ``step`` and ``actual_kwh``."""
    return (
        features.filter("split in ('validation', 'test')")
        .selectExpr(
            "*",
            "date(event_hour) as dt",
            "hour(event_hour) + 1 as step",
            "load_kwh as actual_kwh",
        )
        .withColumn(
            "day_hours", count("*").over(Window.partitionBy("station_id", "dt"))
        )
        .filter(f"day_hours = {FORECAST_STEPS}")
        .drop("day_hours")
    )


def baseline_forecasts(features: DataFrame) -> DataFrame:
    """Unpivot the baselines into one row per forecast hour and ``model``, with its ``predicted_kwh``."""
    last_known_kwh = expr("min_by(lag_1, step) over (partition by station_id, dt)")
    stack_args = ", ".join(
        f"'{model}', {source_col}" for model, source_col in BASELINES.items()
    )
    return features.withColumn("last_known_kwh", last_known_kwh).selectExpr(
        "*", f"stack({len(BASELINES)}, {stack_args}) as (model, predicted_kwh)"
    )


def backtest(features: DataFrame) -> DataFrame:
    """Backtest the four baselines as day-ahead forecasts issued at the start of each day."""
    return baseline_forecasts(select_backtest_hours(features)).select(*BACKTEST_COLUMNS)


def with_recent_flag(backtest_df: DataFrame) -> DataFrame:
    """Flag each station's latest test days as ``recent``."""
    recency_window = Window.partitionBy("station_id", "split").orderBy(desc("dt"))
    return backtest_df.withColumn(
        "recent",
        (col("split") == "test") & (dense_rank().over(recency_window) <= RECENT_DAYS),
    )


def with_model_selection(backtest_df: DataFrame) -> DataFrame:
    """Flag each station's model with the lowest validation MAE as ``selected``; ties go to the simpler model."""
    validation_mae = expr(
        "avg(if(split = 'validation', abs(predicted_kwh - actual_kwh), null)) over (partition by station_id, model)"
    )
    sort_key = when(
        col("error").isNotNull(),
        struct(
            F.round("error", 6), custom_sort_key("model", CANDIDATE_MODELS), "model"
        ),
    )
    best_model = coalesce(
        F.min(sort_key).over(Window.partitionBy("station_id"))["model"],
        lit(FALLBACK_MODEL),
    )
    return (
        backtest_df.withColumn("error", validation_mae)
        .withColumn("selected", col("model") == best_model)
        .drop("error")
    )


def model_errors(selection_df: DataFrame) -> DataFrame:
    """Compute error metrics per station, split and model from the output of ``with_model_selection``."""
    return selection_df.groupBy("station_id", "split", "model").agg(
        count("*").alias("n"),
        *error_metrics("actual_kwh", "predicted_kwh"),
        F.max("selected").alias("selected"),
    )


def residual_intervals(selection_df: DataFrame) -> DataFrame:
    """Compute the p10 and p90 of the selected model's validation residuals (one per day) by station and step."""
    return (
        selection_df.filter("selected and split = 'validation'")
        .groupBy("station_id", "step", "model")
        .agg(
            count("*").alias("n"),
            expr(f"percentile({RESIDUAL_EXPR}, {INTERVAL_QUANTILES}) as band"),
        )
        .selectExpr(
            "station_id", "step", "model", "n", "band[0] as p10", "band[1] as p90"
        )
    )


def interval_coverage(selection_df: DataFrame) -> DataFrame:
    """Compute each station's test-set coverage of prediction intervals fitted on validation days; the target is 0.8."""
    quantiles_expr = f"""percentile(if(split = 'validation', {RESIDUAL_EXPR}, null), {INTERVAL_QUANTILES})
               over (partition by station_id, step)"""
    return (
        selection_df.filter("selected")
        .withColumn("band", expr(quantiles_expr))
        .filter("split = 'test' and band is not null")
        .selectExpr(
            "station_id",
            "model",
            "actual_kwh",
            "predicted_kwh as load_kwh",
            "band[0] as p10",
            "band[1] as p90",
        )
        .selectExpr("*", *INTERVAL_BOUND_EXPRS)
        .groupBy("station_id", "model")
        .agg(
            count("*").alias("n"),
            expr(
                "avg(double(actual_kwh between lower_kwh - 1e-9 and upper_kwh + 1e-9)) as coverage"
            ),
            expr("avg(double(actual_kwh > upper_kwh + 1e-9)) as above_share"),
            expr("avg(upper_kwh - lower_kwh) as mean_width_kwh"),
        )
    )


def stability_blocks(selection_df: DataFrame) -> DataFrame:
    """Compute the selected model's error metrics over three consecutive blocks of each station's test days."""
    block_no = ntile(TEST_BLOCKS).over(
        Window.partitionBy("station_id", "step").orderBy("dt")
    )
    return (
        selection_df.filter("selected and split = 'test'")
        .withColumn("block_no", block_no)
        .groupBy("station_id", "block_no", "model")
        .agg(
            F.min("dt").alias("first_day"),
            F.max("dt").alias("last_day"),
            count("*").alias("n"),
            *error_metrics("actual_kwh", "predicted_kwh"),
        )
    )
