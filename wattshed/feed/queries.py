"""Entry points for the feed jobs. Each takes a SparkSession and a directory of input tables.

Jobs that persist output write to the lake configured in ``settings``, which defaults to a new lake
in the Spark session's shared directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattshed.config import DEFAULT_SETTINGS, Settings
from wattshed.feed import copies, dashboard, load
from wattshed.feed.checks import (
    SESSION_AMOUNT_COLUMNS,
    SESSION_TIME_COLUMNS,
    typed_sessions,
)
from wattshed.feed.inputs import CleanFeed, RawFeed
from wattshed.operators.frames import union_all
from wattshed.runtime import run_concurrently, materialize
from wattshed.sources import delivery
from wattshed.sources.lake import Lake

VALIDATION_COLUMNS = ("quality_flags", "accepted")


def _clean(spark: SparkSession, data_dir: str) -> CleanFeed:
    return RawFeed.from_tables(spark, data_dir).clean()


def _read_sessions(
    spark: SparkSession, data_dir: str, stored: bool = True
) -> DataFrame:
    return RawFeed.from_tables(spark, data_dir).sessions(stored)


def _network_load(feed: RawFeed) -> DataFrame:
    return load.network_load(
        *run_concurrently(feed.spark, feed.stations, feed.weather, feed.sessions)
    )


def ingest_raw_feed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the feed as CSV and ingest it into the raw layer twice; the second run is a no-op."""
    lake = Lake(spark, settings)
    delivery_dir = delivery.export_delivery(spark, data_dir)
    delivery.ingest_delivery(lake, delivery_dir)
    return delivery.ingest_delivery(lake, delivery_dir)


def typed_session_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the session CSV with its schema, setting malformed values to null and keeping the raw text for auditing."""
    delivery_dir = delivery.export_delivery(spark, data_dir, ["session"])
    raw_df = delivery.read_validated_csv(
        spark, f"{delivery_dir}/session.csv", "session"
    )
    parsed_cols = (*SESSION_AMOUNT_COLUMNS, *SESSION_TIME_COLUMNS)
    null_count_expr = " + ".join(f"int({name} is null)" for name in parsed_cols)
    return typed_sessions(
        delivery.serialize_raw_values(delivery.cast_to_schema(raw_df, "session"))
    ).selectExpr(
        "session_id",
        "user_id",
        "station_id",
        *parsed_cols,
        f"{null_count_expr} as unread_cells",
        *delivery.PROVENANCE_COLUMNS,
    )


def check_feed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all station and weather rows with their quality flags and the corrected weekday."""
    feed = RawFeed.from_tables(spark, data_dir)
    validated_dfs = [
        feed.checked("station").selectExpr(
            "'station' as table_name", "station_id", *VALIDATION_COLUMNS
        ),
        feed.checked("weather").selectExpr(
            "'weather' as table_name", "dt", "weekday", *VALIDATION_COLUMNS
        ),
    ]
    return union_all(validated_dfs).select(
        "table_name", "station_id", "dt", "weekday", *VALIDATION_COLUMNS
    )


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions with their quality flags, plus duration and average power for accepted rows."""
    value_cols = (
        "session_id",
        "user_id",
        "station_id",
        "created",
        "ended",
        "kwh_total",
        "charging_fees",
    )
    derived_cols = ("duration_seconds", "average_power_kw", "weekday")
    return (
        RawFeed.from_tables(spark, data_dir)
        .checked("session")
        .select(*value_cols, *VALIDATION_COLUMNS, *derived_cols)
    )


def clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all snapshots with their quality flags, plus corrected charger counts for accepted rows."""
    value_cols = (
        "station_id",
        "record_time",
        "in_use",
        "idle_raw",
        "fault_raw",
        "idle",
        "fault",
        "telemetry_kwh",
    )
    return (
        RawFeed.from_tables(spark, data_dir)
        .checked("snapshot")
        .select(*value_cols, *VALIDATION_COLUMNS)
    )


def clean_bms_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each battery reading against its session, physical ranges and the previous reading."""
    value_cols = (
        "session_id",
        "record_time",
        "soc",
        "charge_current_abs_a",
        "available_energy_kwh",
    )
    return (
        RawFeed.from_tables(spark, data_dir)
        .checked("bms")
        .select(*value_cols, *VALIDATION_COLUMNS)
    )


def import_feed_reconcile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Import the feed into typed tables, rerun the import over them, and reconcile the result with the source."""
    lake = Lake(spark, settings)
    copies.import_feed(lake, data_dir)
    return copies.import_feed(lake, data_dir)


def sample_feed_by_station(
    spark: SparkSession,
    data_dir: str,
    station_ids: Sequence[int] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write a development sample of stations (three by default) with referential integrity, and list its rows."""
    return copies.write_sample(Lake(spark, settings), data_dir, station_ids)


def session_quarter_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each session's energy and fees to quarter hours, with running totals."""
    return load.session_allocation(_read_sessions(spark, data_dir, stored=False))


def energy_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile session energy with its quarter-hour allocation and report the maximum per-session error."""
    sessions = _read_sessions(spark, data_dir)
    return load.compute_energy_balance(sessions, load.session_allocation(sessions))


def station_quarter_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled quarter-hour energy, revenue and charger state per station."""
    return load.quarter_load(_clean(spark, data_dir))


def station_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly energy, orders, utilization and weather per station."""
    return load.hourly_load(_clean(spark, data_dir))


def district_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly load and capacity-weighted utilization per district."""
    return load.district_load(station_hourly_load(spark, data_dir))


def station_daily_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily energy, revenue, utilization and peak and valley shares per station."""
    return load.daily_operation(station_hourly_load(spark, data_dir))


def build_load_layer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the four load tables after validating energy conservation."""
    return load.write_load_layer(Lake(spark, settings), _clean(spark, data_dir))


def station_day_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily maximum fault and queue counts, latest state, health score and rank."""
    return dashboard.rank_station_days(RawFeed.from_tables(spark, data_dir).snapshots())


def network_power_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's hourly profile of mean station power, with its peak."""
    return dashboard.build_power_profile(
        RawFeed.from_tables(spark, data_dir).snapshots()
    )


def weekday_profile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day hourly mean station power, with a backtested prediction interval and a warning threshold."""
    feed = _clean(spark, data_dir)
    return dashboard.power_outlook(feed.snapshots, dashboard.get_available_dates(feed))


def operations_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the operations event feed with the latest date's top faults and queues."""
    feed = _clean(spark, data_dir)
    dates = dashboard.get_available_dates(feed)
    status = dashboard.get_latest_station_days(feed, dates)
    forecast = dashboard.power_outlook(feed.snapshots, dates)
    return dashboard.build_event_feed(feed, dates, status, forecast)


def daily_dashboard_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the daily dashboard and return its headline KPIs."""
    return dashboard.export_dashboard(Lake(spark, settings), _clean(spark, data_dir))
