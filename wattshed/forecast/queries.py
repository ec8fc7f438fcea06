"""Entry points for the forecasting jobs. Each takes a SparkSession and a directory of input tables.

Jobs that depend on stored features or models build them in a new lake first.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wattshed.config import DEFAULT_SETTINGS, Settings
from wattshed.feed.inputs import CleanFeed, RawFeed
from wattshed.feed.load import hourly_load
from wattshed.feed.queries import station_hourly_load
from wattshed.forecast import (
    baselines,
    direct_models,
    features,
)
from wattshed.runtime import run_concurrently, materialize
from wattshed.sources.lake import Lake


class _ForecastInputs(NamedTuple):
    lake: Lake
    feed: CleanFeed
    hourly: DataFrame


def _build_features(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return features.build_feature_table(
        station_hourly_load(spark, data_dir), settings.splits
    )


def _select_baselines(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return baselines.with_model_selection(
        baselines.backtest(_build_features(spark, data_dir, settings))
    )


def _create_lake_with_features(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Lake:
    lake = Lake(spark, settings)
    features.write_features(lake, station_hourly_load(spark, data_dir))
    return lake


def _prepare_inputs(
    spark: SparkSession, data_dir: str, settings: Settings
) -> _ForecastInputs:
    lake = Lake(spark, settings)
    feed = RawFeed.from_tables(spark, data_dir).clean()
    hourly_df = materialize(hourly_load(feed))
    features.write_features(lake, hourly_df)
    return _ForecastInputs(lake, feed, hourly_df)


def load_feature_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the versioned table of 40 leakage-free features per station and hour."""
    return features.write_features(
        Lake(spark, settings), station_hourly_load(spark, data_dir)
    )


def direct_load_targets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build 1, 6 and 24 hour energy targets per feature row, excluding windows that cross gaps or splits."""
    return features.build_direct_targets(_build_features(spark, data_dir, settings))


def load_training_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build training samples for sequence models: gap-free 168-hour histories with targets and baselines."""
    return features.build_training_windows(_build_features(spark, data_dir, settings))


def baseline_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest four seasonal baselines as day-ahead forecasts."""
    return baselines.with_recent_flag(
        baselines.backtest(_build_features(spark, data_dir, settings))
    )


def baseline_selection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each baseline's errors per station and select the best on the validation split."""
    return baselines.model_errors(_select_baselines(spark, data_dir, settings))


def forecast_residual_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute empirical prediction intervals for each station's selected baseline, per forecast step."""
    return baselines.residual_intervals(_select_baselines(spark, data_dir, settings))


def forecast_interval_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute how often each station's prediction interval covers the actual load on the test split."""
    return baselines.interval_coverage(_select_baselines(spark, data_dir, settings))


def backtest_stability_blocks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each station's forecast error over three consecutive blocks of test days."""
    return baselines.stability_blocks(_select_baselines(spark, data_dir, settings))


def train_direct_load_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train the 1, 6 and 24 hour models, and select the model or the baseline per station."""
    return direct_models.train(_create_lake_with_features(spark, data_dir, settings))


def score_feature_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train and save the three direct models, then score the full feature history with them."""
    lake = _create_lake_with_features(spark, data_dir, settings)
    direct_models.train(lake)
    return direct_models.score_history(lake)
