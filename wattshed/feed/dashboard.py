"""Daily operations dashboard: station status, events, next-day power forecast and headline KPIs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lag,
    lit,
    struct,
    to_date,
    weekday,
    when,
    zeroifnull,
)

from wattshed.config import MapCentres
from wattshed.feed.inputs import CleanFeed
from wattshed.functions.geo import plot_position, point
from wattshed.functions.numbers import clamp, percent_change, rounded_percent
from wattshed.operators.frames import records_to_df, union_all, with_scalars
from wattshed.operators.ordering import with_rank
from wattshed.runtime import run_concurrently
from wattshed.sources.documents import collect_records, write_document
from wattshed.sources.lake import Lake, filter_date_range

DAILY_DASHBOARD_PATH = "exports/daily_dashboard"
TOP_STATION_COUNT = 10
FAULT_EVENTS, QUEUE_EVENTS, EVENTS = 3, 4, 8
EVENT_SCHEMA = """
    event_no int, urgency string, station_id bigint, station_name string, event_time timestamp_ntz,
    amount bigint"""

PROFILE_WEEKS = 8
BACKTEST_DAYS = 14
# The band is an 80% normal prediction interval based on the backtest MAPE, clamped to these limits.
BAND_WIDTH = 1.28
BAND_LIMITS = (0.10, 0.28)
ASSUMED_MAPE = 0.12


def get_available_dates(feed: CleanFeed) -> list[date]:
    """Return the sorted dates that have both sessions and snapshots."""
    session_dates = feed.sessions.selectExpr("date(created) as dt").distinct()
    snapshot_dates = feed.snapshots.selectExpr("date(record_time) as dt").distinct()
    return sorted(row.dt for row in session_dates.join(snapshot_dates, "dt").collect())


def _filter_by_dates(df: DataFrame, time_col: str, dates: list[date]) -> DataFrame:
    return filter_date_range(
        df, time_col, min(dates, default=None), max(dates, default=None)
    ).filter(to_date(time_col).isin(dates))


def _station_rank_order() -> list[Column]:
    return [desc("health"), desc("utilization"), asc("station_id")]


def aggregate_station_days(snapshots: DataFrame) -> DataFrame:
    """Aggregate snapshots by station and date.

    Includes utilization, the maximum fault and queue counts with the time each was first reached,
    the latest charger state and a health score.
    """

    def first_max_time_expr(col_name: str) -> str:
        # Counts are integers and a day has fewer than 10**5 seconds, so this orders by count, then earliest time.
        sort_key = f"{col_name} * 100000L - pmod(unix_timestamp(record_time), 86400)"
        return f"if(max({col_name}) > 0, max_by(record_time, {sort_key}), null)"

    penalty_expr = """200 * fault_rate + 30d * max_fault / device_count + least(2.5 * avg_queue, 15)
                   + 50 * greatest(0, utilization - 0.85)"""
    load_level_expr = """case when max_fault > 0 then 'fault' when utilization >= 0.7 or max_queue > 0 then 'busy'
               else 'normal' end"""
    return (
        snapshots.groupBy(
            "station_id", to_date("record_time").alias("dt"), "device_count"
        )
        .agg(
            expr("int(count(*)) as samples"),
            expr("sum(in_use) / sum(device_count) as utilization"),
            expr("sum(fault) / sum(device_count) as fault_rate"),
            expr("avg(queue_count) as avg_queue"),
            expr("max(fault) as max_fault"),
            expr("max(queue_count) as max_queue"),
            expr(f"{first_max_time_expr('fault')} as max_fault_time"),
            expr(f"{first_max_time_expr('queue_count')} as max_queue_time"),
            *(
                expr(f"max_by({name}, record_time) as last_{name}")
                for name in ("in_use", "idle", "fault")
            ),
        )
        .withColumn(
            "health",
            clamp(expr(f"bround(round(100 - ({penalty_expr}), 6))"), 0, 100).cast(
                "int"
            ),
        )
        .withColumn("load_level", expr(load_level_expr))
        .drop("device_count")
    )


def rank_station_days(snapshots: DataFrame) -> DataFrame:
    """Return ``aggregate_station_days`` with stations ranked within each date."""
    return with_rank(
        aggregate_station_days(snapshots), _station_rank_order(), within=["dt"]
    )


def build_power_profile(snapshots: DataFrame) -> DataFrame:
    """Return one row per date with the mean station power for each of its 24 hours, null if there are no snapshots."""
    hourly_power = snapshots.groupBy(
        to_date("record_time").alias("dt"), F.hour("record_time").alias("hour_of_day")
    ).agg(avg("charging_power_kw").alias("kw"))
    return hourly_power.groupBy("dt").agg(
        array(
            *(expr(f"max(if(hour_of_day = {hour}, kw, null))") for hour in range(24))
        ).alias("hourly_kw"),
        expr("min_by(hour_of_day, struct(0 - round(kw, 6), hour_of_day)) as peak_hour"),
        F.max("kw").alias("peak_kw"),
    )


def power_outlook(snapshots: DataFrame, dates: list[date]) -> DataFrame:
    """Forecast hourly mean station power for the day after the last of ``dates``, using same-weekday history."""
    latest_date = dates[-1] if dates else None
    calendar = [*dates, latest_date + timedelta(days=1)] if dates else []
    hourly_grid = records_to_df(
        snapshots.sparkSession, ({"dt": day} for day in calendar), "dt date"
    ).withColumn("hour_of_day", expr("explode(sequence(0, 23))"))
    readings = _filter_by_dates(snapshots, "record_time", dates).selectExpr(
        "date(record_time) as dt",
        "hour(record_time) as hour_of_day",
        "charging_power_kw",
    )
    hour_window = Window.partitionBy("hour_of_day").orderBy("dt")
    weekday_window = (
        Window.partitionBy("hour_of_day", weekday("dt"))
        .orderBy("dt")
        .rowsBetween(-PROFILE_WEEKS, -1)
    )
    predictions = (
        union_all([hourly_grid, readings])
        .groupBy("dt", "hour_of_day")
        .agg(avg("charging_power_kw").alias("kw"))
        .withColumn("latest_kw", lag("kw").over(hour_window))
        .withColumn("predicted_kw", zeroifnull(avg("kw").over(weekday_window)))
        .withColumn(
            "backtested",
            col("dt").isin(dates[-BACKTEST_DAYS:])
            & (count("*").over(weekday_window) > 0),
        )
    )
    # There are only 24 values per day regardless of network size, so the full history fits in one row.
    forecast_struct = when(
        col("dt") > lit(latest_date),
        struct("dt", "hour_of_day", "predicted_kw", "latest_kw"),
    )
    summary = predictions.agg(
        collect_list(forecast_struct).alias("hours"),
        expr(
            "avg(if(backtested and kw > 1, abs(kw - predicted_kw) / kw, null)) as mape"
        ),
        expr(
            "get(sort_array(collect_list(kw)), int(95 * count(kw) div 100)) as threshold_kw"
        ),
    )
    peak_hour_expr = "array_min(transform(hours, h -> struct(-h.predicted_kw, h.hour_of_day as hour))).hour as peak_hour"
    relative_margin = clamp(
        BAND_WIDTH * coalesce("mape", lit(ASSUMED_MAPE)), *BAND_LIMITS
    )
    return summary.selectExpr(
        "inline(hours)", "mape", "threshold_kw", peak_hour_expr
    ).select(
        col("dt").alias("forecast_day"),
        "hour_of_day",
        "predicted_kw",
        (col("predicted_kw") * (1 - relative_margin)).alias("lower_kw"),
        (col("predicted_kw") * (1 + relative_margin)).alias("upper_kw"),
        "latest_kw",
        "mape",
        "threshold_kw",
        expr("hour_of_day = peak_hour as is_peak"),
    )


def get_latest_station_days(feed: CleanFeed, dates: list[date]) -> DataFrame:
    """Return ``aggregate_station_days`` for the latest date, joined with the station attributes."""
    return aggregate_station_days(
        _filter_by_dates(feed.snapshots, "record_time", dates[-1:])
    ).join(feed.stations, "station_id")


def build_event_feed(
    feed: CleanFeed, dates: list[date], status: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Build the operations event feed: top faults and queues, the latest session count and the forecast peak hour."""

    def collect_top_events(
        urgency: str, metric: str, tiebreaker: Column, limit: int
    ) -> list[dict]:
        top_stations = (
            status.filter(col(metric) > 0)
            .orderBy(desc(metric), tiebreaker, "station_id")
            .limit(limit)
        )
        columns = (f"'{urgency}' as urgency", "station_id", "station_name")
        return collect_records(
            top_stations.selectExpr(
                *columns, f"{metric}_time as event_time", f"{metric} as amount"
            )
        )

    def collect_info_events(df: DataFrame) -> list[dict]:
        return collect_records(df.withColumn("urgency", lit("info"))) if dates else []

    event_groups = run_concurrently(
        status.sparkSession,
        lambda: collect_top_events("urgent", "max_fault", asc("health"), FAULT_EVENTS),
        lambda: collect_top_events(
            "warning", "max_queue", desc("utilization"), QUEUE_EVENTS
        ),
        lambda: collect_info_events(
            _filter_by_dates(feed.sessions, "created", dates[-1:]).selectExpr(
                "count(*) as amount"
            )
        ),
        lambda: collect_info_events(
            forecast.filter("is_peak").selectExpr("hour_of_day as amount")
        ),
    )
    events = [event for group in event_groups for event in group][:EVENTS]
    return records_to_df(
        status.sparkSession,
        (event | {"event_no": n} for n, event in enumerate(events, 1)),
        EVENT_SCHEMA,
    )


def headline(feed: CleanFeed, dates: list[date]) -> DataFrame:
    """Compute the latest date's KPIs and their change from the previous available date.

    Returns no rows if there are fewer than two dates.
    """
    comparison_dates = dates[-2:] if len(dates) >= 2 else []
    previous_date, latest_date = (
        lit(day).cast("date") for day in comparison_dates or (None, None)
    )

    def sum_by_date(name: str, value_expr: str) -> list[Column]:
        date_by_alias = {name: latest_date, f"{name}_before": previous_date}
        return [
            F.sum(when(col("dt") == day, expr(value_expr))).alias(alias)
            for alias, day in date_by_alias.items()
        ]

    sessions = _filter_by_dates(feed.sessions, "created", comparison_dates).withColumn(
        "dt", to_date("created")
    )
    station_days = (
        _filter_by_dates(feed.snapshots, "record_time", comparison_dates)
        .groupBy("station_id", to_date("record_time").alias("dt"))
        .agg(
            expr("max_by(in_use + idle, record_time) as online"),
            *(
                expr(f"sum({name}) as {name}")
                for name in ("in_use", "fault", "device_count")
            ),
        )
    )
    users = feed.sessions.groupBy("user_id").agg(
        bool_or(to_date("created") == latest_date).alias("active")
    )
    kpis = with_scalars(
        sessions.agg(
            *sum_by_date("revenue", "charging_fees"),
            *sum_by_date("energy", "kwh_total"),
            *sum_by_date("orders", "1"),
        ),
        station_days.agg(
            *(
                total
                for name in ("online", "in_use", "fault", "device_count")
                for total in sum_by_date(name, name)
            )
        ),
        feed.stations.selectExpr("sum(device_count) as devices"),
        users.selectExpr("count(*) as total_users", "count_if(active) as day_users"),
    )
    change_cols = (
        percent_change(col(n), col(f"{n}_before")).alias(f"{n}_change")
        for n in ("revenue", "energy", "orders")
    )
    return kpis.filter(lit(bool(comparison_dates))).select(
        latest_date.alias("data_day"),
        previous_date.alias("previous_day"),
        col("revenue").cast("decimal(28,6)"),
        col("energy").cast("decimal(28,6)").alias("energy_kwh"),
        "orders",
        *change_cols,
        "online",
        expr("online - online_before as online_delta"),
        "devices",
        rounded_percent(col("in_use"), col("device_count"))
        .cast("decimal(4,1)")
        .alias("utilization_pct"),
        rounded_percent(col("fault"), col("device_count"))
        .cast("decimal(4,1)")
        .alias("fault_pct"),
        "total_users",
        "day_users",
    )


def peak_advice(forecast: DataFrame, status: DataFrame) -> DataFrame:
    """Summarize the forecast peak, charger availability and the station to inspect first."""
    predicted_kw, latest_kw = (
        col(name).try_cast("decimal(28,6)") for name in ("predicted_kw", "latest_kw")
    )
    peak = forecast.filter("is_peak").select(
        col("hour_of_day").alias("peak_hour"),
        col("predicted_kw").alias("peak_kw"),
        percent_change(predicted_kw, latest_kw).alias("change_from_latest_pct"),
        expr("predicted_kw > threshold_kw as above_threshold"),
    )
    charger_summary = status.selectExpr(
        "sum(last_idle) as idle_chargers",
        "sum(last_fault) as faulty_chargers",
        "min_by(station_name, struct(-max_fault, health, station_id)) filter (where max_fault > 0) as inspect_first",
    )
    return with_scalars(peak, charger_summary)


def build_station_map(
    stations: DataFrame, status: DataFrame, centres: MapCentres
) -> DataFrame:
    """Return every station with its status and a synthetic map position, as the feed has no coordinates."""

    def to_point(coordinates: tuple[float, float]) -> Column:
        return point(*(lit(float(degrees)) for degrees in coordinates))

    district_centres = (
        when(col("district") == name, to_point(coordinates))
        for name, coordinates in centres.districts.items()
    )
    position = plot_position(
        coalesce(*district_centres, to_point(centres.default)), col("station_id")
    )
    station_state = status.select(
        "station_id", "health", "load_level", "last_in_use", "last_idle", "last_fault"
    )
    return stations.withColumn("position", position).join(
        station_state, "station_id", "left"
    )


def export_dashboard(lake: Lake, feed: CleanFeed) -> DataFrame:
    """Write the dashboard as a single JSON document and return its headline KPIs."""
    dates = get_available_dates(feed)
    with lake.new_version(DAILY_DASHBOARD_PATH) as version:
        kpis, status, forecast = run_concurrently(
            lake.spark,
            lambda: version.write("headline", headline(feed, dates)),
            lambda: version.write(
                "station_status", get_latest_station_days(feed, dates)
            ),
            lambda: version.write(
                "power_outlook", power_outlook(feed.snapshots, dates)
            ),
        )
        sections = {
            "headline": kpis,
            "best_stations": status.orderBy(*_station_rank_order()).limit(
                TOP_STATION_COUNT
            ),
            "events": build_event_feed(feed, dates, status, forecast),
            "power_outlook": forecast.orderBy("hour_of_day"),
            "peak_advice": peak_advice(forecast, status),
            "map": build_station_map(feed.stations, status, lake.settings.map_centres),
        }
        write_document(version, "dashboard", sections, max(dates, default=None))
    return kpis
