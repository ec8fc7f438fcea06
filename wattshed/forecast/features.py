"""Forecasting features, targets and training windows. Features use only earlier hours to prevent leakage."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lag,
    lit,
    month,
    pmod,
    struct,
    to_date,
    when,
    zeroifnull,
)

from wattshed.config import SplitDates
from wattshed.feed.inputs import WEATHER_VALUE_COLUMNS
from wattshed.functions.clock import (
    HOUR,
    HOURS_PER_WEEK,
    time_bucket,
    encode_cyclic,
    time_literal,
)
from wattshed.operators.series import HORIZONS, HourlySeries
from wattshed.sources.lake import Lake, filter_date_range

LOAD_FEATURES_PATH = "features/load"
FORECAST_STEPS = 24
BASELINE_WEEKS = 8
TRAIN_STRIDE = 6
KEY_COLUMNS = ("station_id", "event_hour")
SERIES = HourlySeries("station_id")

LAGS = (1, 2, 3, 6, 12, 24, 48, 168)
WINDOWS = (6, 24, 168)
OBSERVED_COLUMNS = (
    "utilization",
    "fault_rate",
    "queue_count",
    "orders",
    "users",
    *WEATHER_VALUE_COLUMNS,
)

KNOWN_FEATURES = (
    *("station_id", "facility_type", "device_count"),
    *(
        "hour_of_day",
        "weekday",
        "month_no",
        "hour_sin",
        "hour_cos",
        "week_sin",
        "week_cos",
    ),
)
HISTORY_FEATURES = (
    *(f"lag_{hours}" for hours in LAGS),
    *(
        f"{statistic}_{hours}"
        for hours in WINDOWS
        for statistic in ("mean", "std", "max", "trend")
    ),
)
OBSERVED_FEATURES = tuple(f"observed_{name}" for name in OBSERVED_COLUMNS)
FEATURES = KNOWN_FEATURES + HISTORY_FEATURES + OBSERVED_FEATURES


def _long_lookback_columns() -> dict[str, Column]:
    """Return the only columns with a lookback over one week: ``baseline_8week`` and the ``earlier_hours`` count."""
    return {
        "baseline_8week": SERIES.weekly_mean("load_kwh", BASELINE_WEEKS),
        "earlier_hours": SERIES.earlier_rows(),
    }


def _with_features(hourly_df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Add the features to a gap-free hourly series, computing ``extra_columns`` in the same pass."""
    hour = F.hour("event_hour")
    weekday = F.weekday("event_hour")
    columns = (
        {"hour_of_day": hour, "weekday": weekday, "month_no": month("event_hour")}
        | encode_cyclic("hour", hour, 24)
        | encode_cyclic("week", weekday, 7)
        | SERIES.lags("load_kwh", LAGS)
        | {
            f"observed_{name}": zeroifnull(SERIES.earlier(f"double({name})", 1))
            for name in OBSERVED_COLUMNS
        }
        | extra_columns
    )
    trends = {
        f"trend_{hours}": expr(f"(lag_1 - lag_{hours}) / {hours - 1}")
        for hours in WINDOWS
    }
    return (
        SERIES.with_trailing_statistics(hourly_df, "load_kwh", WINDOWS)
        .withColumns(columns)
        .withColumns(trends)
    )


def build_feature_table(hourly_df: DataFrame, splits: SplitDates) -> DataFrame:
    """Return the 40 features, load and split for each hour with no missing snapshots and a week of history."""
    event_date = to_date("event_hour")
    split = (
        when(event_date < splits.train_end, "train")
        .when(event_date < splits.validation_end, "validation")
        .when(event_date < splits.test_end, "test")
        .otherwise("demo")
    )
    valid_df = _with_features(hourly_df, **_long_lookback_columns()).filter(
        f"missing_snapshots = 0 and earlier_hours >= {HOURS_PER_WEEK}"
    )
    return valid_df.withColumn("split", split).selectExpr(
        *KEY_COLUMNS, *FEATURES[1:], "load_kwh", "baseline_8week", "split"
    )


def select_lookback_hours(
    hourly_df: DataFrame, origin: datetime, hours: int
) -> DataFrame:
    """Select the last ``hours`` hours up to and including ``origin``, scanning only those dates of a stored table."""
    start_time = origin - timedelta(hours=hours - 1)
    pruned_df = filter_date_range(
        hourly_df, "event_hour", start_time.date(), origin.date()
    )
    return pruned_df.filter(
        col("event_hour").between(time_literal(start_time), time_literal(origin))
    )


def build_inference_features(hourly_df: DataFrame, origin: datetime) -> DataFrame:
    """Build the features known at ``origin`` for the next 24 hours. Only step 1 has the full feature set.

    Stations without a full week of history up to the origin are excluded. Older weeks are used only for the baseline.
    """
    history_df = select_lookback_hours(
        hourly_df, origin, BASELINE_WEEKS * HOURS_PER_WEEK
    )
    is_origin = col("event_hour") == time_literal(origin)
    extended_df = SERIES.with_future_hours(
        history_df, is_origin, FORECAST_STEPS, ("facility_type", "device_count")
    )
    in_feature_window = coalesce(SERIES.later("step", HOURS_PER_WEEK) > 0, lit(True))
    feature_window_df = extended_df.withColumns(
        _long_lookback_columns() | {"in_reach": in_feature_window}
    ).filter("in_reach")
    return (
        _with_features(feature_window_df)
        .filter(f"step > 0 and earlier_hours - (step - 1) >= {HOURS_PER_WEEK}")
        .withColumn("dt", lit((origin + timedelta(hours=1)).date()))
        .selectExpr("dt", "step", "event_hour", *FEATURES, "baseline_8week")
    )


def with_direct_targets(features_df: DataFrame) -> DataFrame:
    """Add ``target_hH``, ``baseline_hH`` and ``split_hH`` for each horizon H; null where the window has a gap."""
    columns = {}
    for hours in HORIZONS:
        is_contiguous = SERIES.unbroken(hours - 1)
        within_split = (SERIES.later("split", hours - 1) == col("split")) & (
            col("split") != "demo"
        )
        columns |= {
            f"target_h{hours}": when(
                is_contiguous, SERIES.sum_ahead("load_kwh", hours)
            ),
            f"baseline_h{hours}": when(
                is_contiguous, SERIES.sum_ahead("baseline_8week", hours)
            ),
            f"split_h{hours}": when(
                is_contiguous, when(within_split, col("split")).otherwise("excluded")
            ),
        }
    return features_df.withColumns(columns)


def unpivot_horizons_sql(**columns: str) -> str:
    """Build SQL that unpivots to one row per ``horizon``, substituting the horizon for ``{hours}`` in each column."""
    rows = (
        ", ".join((str(hours), *(sql.format(hours=hours) for sql in columns.values())))
        for hours in HORIZONS
    )
    return (
        f"stack({len(HORIZONS)}, {', '.join(rows)}) as (horizon, {', '.join(columns)})"
    )


def build_direct_targets(features_df: DataFrame) -> DataFrame:
    """Return one energy target per feature row and horizon, dropping target windows that have gaps."""
    unpivot_sql = unpivot_horizons_sql(
        target_kwh="target_h{hours}",
        baseline_kwh="baseline_h{hours}",
        split="split_h{hours}",
    )
    return (
        with_direct_targets(features_df)
        .selectExpr(*KEY_COLUMNS, "device_count", unpivot_sql)
        .filter("split is not null")
        .selectExpr(
            *(*KEY_COLUMNS, "horizon"),
            "timestampadd(HOUR, horizon - 1, event_hour) as target_end",
            *("target_kwh", "baseline_kwh"),
            "target_kwh / device_count as label_per_device",
            "split",
        )
    )


def build_training_windows(features_df: DataFrame) -> DataFrame:
    """Build gap-free one-week windows of per-device load, with 1, 6 and 24 hour targets and weekly baselines.

    Forecast origins are selected first. Their histories are then sliced from arrays of 168 rows each,
    which avoids building a history for rows that are filtered out.
    """
    # Feature rows have gaps, so look up previous weeks by time range rather than row offset.
    hour_of_week_window = (
        Window.partitionBy("station_id", pmod("hour_no", HOURS_PER_WEEK))
        .orderBy("hour_no")
        .rangeBetween(-BASELINE_WEEKS * HOURS_PER_WEEK, -HOURS_PER_WEEK)
    )
    device_load_df = features_df.select(
        *KEY_COLUMNS,
        "split",
        "device_count",
        expr("load_kwh / device_count as value"),
        time_bucket("event_hour", HOUR).alias("hour_no"),
    ).withColumn("usual", avg("value").over(hour_of_week_window))
    is_valid_origin = (
        SERIES.unbroken(-HOURS_PER_WEEK)
        & SERIES.unbroken(FORECAST_STEPS - 1)
        & (SERIES.later("split", FORECAST_STEPS - 1) == col("split"))
        & ((col("split") != "train") | (SERIES.earlier_rows() % TRAIN_STRIDE == 0))
    )
    origin_struct = struct(
        *("event_hour", "split", "device_count"),
        expr(f"place % {HOURS_PER_WEEK} + 1 as history_start"),
        *("targets", "baselines"),
    )
    weekly_df = (
        device_load_df.withColumns(
            {
                "place": SERIES.earlier_rows(),
                "usable": is_valid_origin & (col("split") != "demo"),
                "targets": array(
                    *(SERIES.sum_ahead("value", hours) for hours in HORIZONS)
                ),
                "baselines": array(
                    *(SERIES.sum_ahead("usual", hours) for hours in HORIZONS)
                ),
            }
        )
        .groupBy("station_id", expr(f"place div {HOURS_PER_WEEK} as week"))
        .agg(
            expr("sort_array(collect_list(struct(place, value))).value as loads"),
            collect_list(when(col("usable"), origin_struct)).alias("origins"),
        )
    )
    two_week_loads = concat(
        lag("loads").over(Window.partitionBy("station_id").orderBy("week")), "loads"
    )
    history_sql = f"slice(two_weeks, history_start, {HOURS_PER_WEEK}) as history"
    return (
        weekly_df.withColumn("two_weeks", two_week_loads)
        .select("station_id", "two_weeks", inline("origins"))
        .selectExpr(
            *KEY_COLUMNS, "split", "device_count", history_sql, "targets", "baselines"
        )
    )


def write_features(lake: Lake, hourly_df: DataFrame) -> DataFrame:
    """Write a new feature table version partitioned by split, with feature names and split dates in its pointer."""
    with lake.new_version(LOAD_FEATURES_PATH, share_unchanged=True) as version:
        stored_df = version.write(
            "features",
            build_feature_table(hourly_df, lake.settings.splits),
            by=["split"],
        )
        version.note(features=FEATURES, splits=asdict(lake.settings.splits))
    return stored_df
