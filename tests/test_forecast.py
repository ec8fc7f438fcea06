"""Tests for features, tree models, recursive forecasting and release checks on synthetic time series."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.support import assert_same_rows, at, create_df, collect_sorted_tuples
from wattshed.config import BoostingSettings, SplitDates
from wattshed.forecast import features
from wattshed.forecast.features import FEATURES, OBSERVED_COLUMNS
from wattshed.operators.boosting import fit_and_save
from wattshed.runtime import materialize

START = at("2026-03-01")
SPLITS = SplitDates(date(2026, 3, 13), date(2026, 3, 15), date(2026, 3, 17))


@pytest.fixture(scope="module")
def hourly(spark):
    """Hourly data for two stations spanning a DST transition. Station 2 has one hour with missing snapshots."""
    rng = np.random.default_rng(3)
    rows = [
        (
            station,
            START + timedelta(hours=n),
            max(0.0, 10 * math.sin(n * math.tau / 24) + rng.normal()),
            int((station, n) == (2, 300)),
        )
        for station in (1, 2)
        for n in range(400)
    ]
    df = create_df(
        spark,
        "station_id bigint, event_hour timestamp_ntz, load_kwh double, missing_snapshots int",
        *rows,
    )
    return df.withColumns(
        {"facility_type": lit(1), "device_count": lit(4)}
        | {name: col("load_kwh") / 9 for name in OBSERVED_COLUMNS}
    )


@pytest.fixture(scope="module")
def table(hourly):
    return materialize(features.build_feature_table(hourly, SPLITS))


def perturb_hours_from(hourly, start_time):
    return hourly.withColumns(
        {
            name: expr(f"if(event_hour >= '{start_time}', 999, {name})")
            for name in ("load_kwh", *OBSERVED_COLUMNS)
        }
    )


def test_features_do_not_leak_current_or_future_hours(hourly, table):
    def select_through_cutoff(df):
        return df.filter("event_hour <= '2026-03-12 05:00:00'").drop("load_kwh")

    assert_same_rows(
        select_through_cutoff(
            features.build_feature_table(
                perturb_hours_from(hourly, "2026-03-12 05:00:00"), SPLITS
            )
        ),
        select_through_cutoff(table),
    )


def test_inference_features_match_training_features_using_only_history(hourly, table):
    inference_df = features.build_inference_features(
        perturb_hours_from(hourly, "2026-03-14 06:00:00"), at("2026-03-14 05:00")
    )
    assert inference_df.count() == 48
    assert_same_rows(
        inference_df.filter("step = 1").select(*FEATURES),
        table.filter("event_hour = '2026-03-14 06:00:00'").select(*FEATURES),
    )
    assert features.build_inference_features(
        hourly, START + timedelta(hours=166)
    ).isEmpty()
    assert features.build_inference_features(
        hourly, START + timedelta(hours=400)
    ).isEmpty()


def test_inference_features_use_earlier_weeks_only_for_baseline(hourly, table):
    # Inject a string that cannot be cast, so that building a feature from these hours fails.
    malformed_df = hourly.withColumn(
        "orders", expr("if(event_hour <= '2026-03-09 05:00:00', 'x', string(orders))")
    )
    inference_df = features.build_inference_features(
        malformed_df, at("2026-03-16 05:00")
    )
    assert_same_rows(
        inference_df.filter("step = 1").select(*FEATURES, "baseline_8week"),
        table.filter("event_hour = '2026-03-16 06:00:00'").select(
            *FEATURES, "baseline_8week"
        ),
    )


def test_targets_do_not_span_gaps_or_splits(table):
    targets_df = features.build_direct_targets(table).filter(
        "horizon = 6 and station_id = 2"
    )
    splits = dict(collect_sorted_tuples(targets_df, "event_hour", "split"))
    assert [
        n for n in range(290, 310) if START + timedelta(hours=n) not in splits
    ] == list(range(295, 301))
    assert (splits[at("2026-03-12 18:00")], splits[at("2026-03-12 19:00")]) == (
        "train",
        "excluded",
    )


@pytest.mark.parametrize(
    ("rows", "least", "partitions"), [(1000, 4, 4), (1000, 7, 7), (1_300_000, 4, 6)]
)
def test_training_partition_count_scales_to_limit_partition_size(
    lake, monkeypatch, rows, least, partitions
):
    original_fit = GBTRegressor.fit
    partition_sizes = []

    def spy_fit(regressor, train_df):
        partition_sizes.extend(
            size for _, size in train_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(regressor, train_df)

    monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
    hourly_df = lake.spark.range(rows).selectExpr(
        "id % 500 as station_id",
        f"timestampadd(HOUR, id div 500, timestamp_ntz'{START}') as event_hour",
    )
    label = expr("double(station_id)")
    settings = BoostingSettings(trees=1, depth=1, partitions=least)
    with lake.new_version("model") as version:
        fit_and_save(
            version,
            "next_hour",
            hourly_df,
            ["station_id"],
            label,
            features.KEY_COLUMNS,
            settings,
        )
    assert max(partition_sizes) <= 250_000
    assert (len(partition_sizes), sum(partition_sizes)) == (partitions, rows)
