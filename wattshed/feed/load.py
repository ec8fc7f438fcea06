"""Load tables: session energy allocated to time buckets and combined with station snapshots.

Each table unions a dense time grid with its measurements and aggregates by bucket (``cell``). This
fills gaps in a single shuffle, and a busy station's sessions are partially aggregated before it.
"""

from __future__ import annotations

from datetime import date, datetime, time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    to_date,
    try_divide,
)

from wattshed.feed.inputs import WEATHER_VALUE_COLUMNS, CleanFeed
from wattshed.functions.clock import (
    DAY,
    HOUR,
    QUARTER_HOUR_SECONDS,
    datetime_to_bucket,
    time_bucket,
    bucket_start,
    epoch_seconds,
    tariff_band,
)
from wattshed.functions.numbers import floor_div
from wattshed.operators.frames import records_to_df, union_all
from wattshed.operators.grids import allocate_intervals, explode_range
from wattshed.runtime import run_concurrently, map_concurrently
from wattshed.sources.lake import Lake

LOAD_PATH = "load"
QUARTERS_PER_HOUR = HOUR // QUARTER_HOUR_SECONDS
CONSERVATION_TOLERANCE = 1e-6
STATE_COLUMNS = ("in_use", "idle", "fault", "queue_count", "charging_power_kw")


class EnergyConservationError(ArithmeticError):
    """Raised when a session's allocated energy does not sum to its total."""


class Span(NamedTuple):
    """An inclusive range of quarter-hour bucket indices, shared by all stations' time series."""

    first: int
    last: int

    def on(self, day: date | None) -> Span:
        """Return the intersection of the span with ``day``."""
        if day is None:
            return EMPTY_SPAN
        midnight_bucket = datetime_to_bucket(
            datetime.combine(day, time()), QUARTER_HOUR_SECONDS
        )
        overlap = Span(
            max(self.first, midnight_bucket),
            min(self.last, midnight_bucket + DAY // QUARTER_HOUR_SECONDS - 1),
        )
        return overlap if overlap.first <= overlap.last else EMPTY_SPAN

    def cells(self, width: int) -> tuple[int, int]:
        """Return the indices of the first and last ``width``-second buckets that overlap the span."""
        return (
            self.first * QUARTER_HOUR_SECONDS // width,
            self.last * QUARTER_HOUR_SECONDS // width,
        )

    def bounds(self) -> tuple[Column, Column]:
        """Return the inclusive start and exclusive end as timestamps suitable for Parquet predicate pushdown."""
        return bucket_start(lit(self.first), QUARTER_HOUR_SECONDS), bucket_start(
            lit(self.last + 1), QUARTER_HOUR_SECONDS
        )


EMPTY_SPAN = Span(0, -1)


def allocated(sessions: DataFrame, width: int) -> DataFrame:
    """Explode sessions into ``width``-second buckets (``cell``) with prorated ``load_kwh`` and ``revenue``."""
    prorated_cols = {"load_kwh": "kwh_total", "revenue": "charging_fees"}
    return allocate_intervals(
        sessions, epoch_seconds("created"), epoch_seconds("ended"), width, prorated_cols
    )


def session_allocation(sessions: DataFrame) -> DataFrame:
    """Allocate each session's energy and fees to quarter hours, with running totals.

    Allocation is uniform over time, so running totals are derived from elapsed time without a window function.
    """
    elapsed_fraction = f"least((cell + 1) * {QUARTER_HOUR_SECONDS} - unix_timestamp(created), duration_seconds) / duration_seconds"
    return allocated(sessions, QUARTER_HOUR_SECONDS).select(
        "session_id",
        "station_id",
        bucket_start(col("cell"), QUARTER_HOUR_SECONDS).alias("record_time"),
        "overlap_seconds",
        col("load_kwh").alias("allocated_kwh"),
        col("revenue").alias("allocated_fees"),
        expr(f"double(kwh_total) * ({elapsed_fraction})").alias("running_kwh"),
        expr(f"double(charging_fees) * ({elapsed_fraction})").alias("running_fees"),
    )


def compute_energy_balance(sessions: DataFrame, allocation: DataFrame) -> DataFrame:
    """Return one row reconciling settled and allocated energy, with the maximum per-session relative error."""
    entries = union_all(
        [
            sessions.selectExpr(
                "session_id", "double(kwh_total) as settled", "0d as allocated"
            ),
            allocation.selectExpr(
                "session_id", "0d as settled", "allocated_kwh as allocated"
            ),
        ]
    )
    balances = entries.groupBy("session_id").agg(
        F.sum("settled").alias("settled"), F.sum("allocated").alias("allocated")
    )
    return balances.selectExpr(
        "count(*) as sessions",
        "coalesce(sum(settled), 0) as settled_kwh",
        "coalesce(sum(allocated), 0) as allocated_kwh",
        "coalesce(max(abs(allocated - settled) / greatest(settled, 1e-12)), 0) as worst_relative_error",
    )


def get_load_span(sessions: DataFrame, weather: DataFrame) -> Span:
    """Return the smallest span covering all sessions and weather dates, or ``EMPTY_SPAN`` if both are empty."""
    intervals = union_all(
        [
            sessions.select(
                epoch_seconds("created").alias("start"),
                epoch_seconds("ended").alias("end"),
            ),
            weather.selectExpr(
                f"unix_date(dt) * {DAY}L as start",
                f"(unix_date(dt) + 1) * {DAY}L as end",
            ),
        ]
    )
    first, last = intervals.agg(
        floor_div(F.min("start"), QUARTER_HOUR_SECONDS),
        floor_div(F.max("end") - 1, QUARTER_HOUR_SECONDS),
    ).first()
    return EMPTY_SPAN if first is None else Span(first, last)


def get_day_span(feed: CleanFeed, day: date | None) -> Span:
    """Clip ``get_load_span`` to ``day``. Sessions are scanned only if ``day`` is outside the weather date range."""
    weather_span = get_load_span(feed.sessions.limit(0), feed.weather).on(day)
    return (
        get_load_span(feed.sessions, feed.weather).on(day)
        if weather_span == EMPTY_SPAN
        else weather_span
    )


def filter_sessions_by_span(sessions: DataFrame, span: Span) -> DataFrame:
    """Return the sessions that overlap ``span``."""
    start, end = span.bounds()
    return sessions.filter((col("ended") > start) & (col("created") < end))


def _build_bucket_parts(
    feed: CleanFeed, span: Span, width: int, state_cols: tuple[str, ...]
) -> list[DataFrame]:
    """Return the span's dense grid, session allocations and snapshot ``state_cols``, keyed by station and bucket."""
    start, end = span.bounds()
    allocation = allocated(filter_sessions_by_span(feed.sessions, span), width).filter(
        col("cell").between(*span.cells(width))
    )
    snapshots = feed.snapshots.filter(
        (col("record_time") >= start) & (col("record_time") < end)
    )
    return [
        explode_range(
            feed.stations.select("station_id"), *span.cells(width), "cell", spread=True
        ),
        allocation.select("station_id", "cell", "load_kwh", "revenue"),
        snapshots.select(
            "station_id", time_bucket("record_time", width).alias("cell"), *state_cols
        ),
    ]


def quarter_load(feed: CleanFeed, span: Span | None = None) -> DataFrame:
    """Compute energy, revenue and charger state for every station and quarter hour in the span."""
    span = span or get_load_span(feed.sessions, feed.weather)
    state_cols = (
        "in_use",
        "idle",
        "fault",
        "fault_raw",
        "queue_count",
        "charging_power_kw",
        "telemetry_kwh",
    )
    return (
        union_all(_build_bucket_parts(feed, span, QUARTER_HOUR_SECONDS, state_cols))
        .groupBy("station_id", "cell")
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) as {name}")
                for name in ("load_kwh", "revenue")
            ),
            *(expr(f"max({name}) as {name}") for name in state_cols),
        )
        .withColumn("record_time", bucket_start(col("cell"), QUARTER_HOUR_SECONDS))
        .selectExpr(
            "station_id",
            "record_time",
            "load_kwh",
            "revenue",
            *state_cols,
            "in_use is null as snapshot_missing",
        )
    )


def hourly_load(feed: CleanFeed, span: Span | None = None) -> DataFrame:
    """Compute energy, orders, utilization and weather for every station and hour in the span.

    Sessions are allocated directly to hours, which gives the same totals as ``quarter_load`` with a
    quarter of the rows. A session counts as an order only in the hour in which it starts.
    """
    span = span or get_load_span(feed.sessions, feed.weather)
    start, end = span.bounds()
    order_counts = (
        feed.sessions.filter((col("created") >= start) & (col("created") < end))
        .groupBy("station_id", time_bucket("created", HOUR).alias("cell"))
        .agg(count("*").alias("orders"), count_distinct("user_id").alias("users"))
    )
    parts = [
        *_build_bucket_parts(feed, span, HOUR, (*STATE_COLUMNS, "telemetry_kwh")),
        order_counts,
    ]
    quarters_in_span = f"least((cell + 1) * {QUARTERS_PER_HOUR}, {span.last + 1}) - greatest(cell * {QUARTERS_PER_HOUR}, {span.first})"
    return (
        union_all(parts)
        .groupBy("station_id", "cell")
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) as {name}")
                for name in ("load_kwh", "revenue", "orders", "users")
            ),
            *(expr(f"avg({name}) as {name}") for name in STATE_COLUMNS),
            F.sum("telemetry_kwh").alias("telemetry_kwh"),
            count("in_use").alias("snapshots"),
        )
        .withColumn("event_hour", bucket_start(col("cell"), HOUR))
        .join(feed.stations, "station_id")
        .join(feed.weather, expr("date(event_hour) = dt"), "left")
        .selectExpr(
            *(
                "station_id",
                "event_hour",
                "load_kwh",
                "revenue",
                "telemetry_kwh",
                *STATE_COLUMNS,
            ),
            f"int({quarters_in_span} - snapshots) as missing_snapshots",
            *("orders", "users", "district", "facility_type", "device_count"),
            "in_use / device_count as utilization",
            "fault / device_count as fault_rate",
            *WEATHER_VALUE_COLUMNS,
        )
    )


def network_load(
    stations: DataFrame, weather: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute network-wide totals of the energy, revenue and orders in ``hourly_load``, without reading snapshots."""
    span = get_load_span(sessions, weather)
    nonzero_station_count = stations.agg(count("*").alias("stations")).filter(
        "stations > 0"
    )
    parts = [
        explode_range(nonzero_station_count, *span.cells(HOUR), "cell"),
        allocated(sessions, HOUR).select("cell", "load_kwh", "revenue"),
        sessions.select(
            time_bucket("created", HOUR).alias("cell"), lit(1).alias("orders")
        ),
    ]
    grouped_by_hour = union_all(parts).groupBy(
        bucket_start(col("cell"), HOUR).alias("event_hour")
    )
    return grouped_by_hour.agg(
        *(
            expr(f"coalesce(sum({name}), 0) as {name}")
            for name in ("load_kwh", "revenue", "orders")
        )
    )


def district_load(hourly_df: DataFrame) -> DataFrame:
    """Aggregate hourly load by district. Utilization is capacity-weighted, including stations with no snapshots."""
    sum_cols = (
        "load_kwh",
        "revenue",
        "telemetry_kwh",
        "in_use",
        "idle",
        "fault",
        "queue_count",
        "orders",
    )
    return hourly_df.groupBy("district", "event_hour").agg(
        *(expr(f"sum({name}) as {name}") for name in sum_cols),
        expr("sum(device_count) as device_capacity"),
        expr("sum(users) as user_events"),
        expr("sum(in_use) / sum(device_count) as utilization"),
        expr("sum(fault) / sum(device_count) as fault_rate"),
        *(
            expr(f"max({name}) as {name}")
            for name in ("missing_snapshots", *WEATHER_VALUE_COLUMNS)
        ),
    )


def daily_operation(hourly_df: DataFrame) -> DataFrame:
    """Compute daily totals and averages per station, with the share of energy in the peak and valley tariff bands."""
    bands = ("peak", "valley")
    return (
        hourly_df.withColumn("band", tariff_band("event_hour"))
        .groupBy("station_id", to_date("event_hour").alias("dt"))
        .agg(
            *(
                expr(f"sum({name}) as {name}")
                for name in ("load_kwh", "revenue", "orders")
            ),
            *(expr(f"avg({name}) as {name}") for name in ("utilization", "fault_rate")),
            expr("avg(queue_count) as avg_queue"),
            *(
                expr(f"sum(if(band = '{band}', load_kwh, 0)) as {band}_kwh")
                for band in bands
            ),
        )
        .withColumns(
            {f"{band}_share": try_divide(f"{band}_kwh", "load_kwh") for band in bands}
        )
    )


def validate_energy_conservation(
    lake: Lake, sessions: DataFrame, allocation: DataFrame
) -> dict:
    """Write the energy balance to the audit directory and raise if any session's energy is not conserved."""
    balance = compute_energy_balance(sessions, allocation).first().asDict()
    balance["conserved"] = balance["worst_relative_error"] < CONSERVATION_TOLERANCE
    lake.write_audit("energy_conservation", balance)
    if not balance["conserved"]:
        raise EnergyConservationError(
            f"a session's energy is off by a share of {balance['worst_relative_error']}"
        )
    return balance


def write_load_layer(lake: Lake, feed: CleanFeed) -> DataFrame:
    """Validate energy conservation, write the four load tables partitioned by date, and summarize the written data."""
    spark = lake.spark
    balance, span = run_concurrently(
        spark,
        lambda: validate_energy_conservation(
            lake, feed.sessions, session_allocation(feed.sessions)
        ),
        lambda: get_load_span(feed.sessions, feed.weather),
    )
    with lake.new_version(LOAD_PATH, share_unchanged=True) as version:

        def write_hourly_and_rollups() -> None:
            hourly_df = version.write(
                "station_hourly_load", hourly_load(feed, span), by_date="event_hour"
            )
            run_concurrently(
                spark,
                lambda: version.write(
                    "district_hourly_load",
                    district_load(hourly_df),
                    by_date="event_hour",
                ),
                lambda: version.write(
                    "station_daily_operation", daily_operation(hourly_df), by_date="dt"
                ),
            )

        run_concurrently(
            spark,
            lambda: version.write(
                "station_quarter_load", quarter_load(feed, span), by_date="record_time"
            ),
            write_hourly_and_rollups,
        )
        version.note(conservation=balance)

    def summarize_table(table: str) -> dict:
        totals = version.read(table).selectExpr(
            "count(*) as row_count",
            "count(distinct dt) as dates",
            "coalesce(sum(load_kwh), 0) as load_kwh",
            "coalesce(sum(revenue), 0) as revenue",
        )
        return totals.first().asDict() | {
            "table_name": table,
            "conserved": balance["conserved"],
        }

    schema = "table_name string, row_count bigint, dates bigint, load_kwh double, revenue double, conserved boolean"
    return records_to_df(
        spark, map_concurrently(spark, version.tables, summarize_table).values(), schema
    )


def read_hourly_load(lake: Lake) -> DataFrame:
    """Read the current hourly load table, including its ``dt`` partition column."""
    return lake.current(LOAD_PATH).read("station_hourly_load")
