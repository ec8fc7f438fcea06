"""The app's simple day-ahead forecast of hourly network load and per-station charger availability."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    hour,
    inline,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from wattshed.booking.codes import OrderStatus, PileStatus
from wattshed.booking.stations import pile_count
from wattshed.functions.clock import add_hours, lookup_by_hour, is_weekend, time_literal
from wattshed.functions.numbers import finite_or_null, non_negative
from wattshed.operators.frames import with_scalars

FORECAST_STEPS = 24
HISTORY_DAYS = 14
NEGLIGIBLE_KWH = 0.01
FORECAST_WEIGHT = 0.6

# Demand multipliers for weekends and hour ranges, and the fallback load profile in kWh used when
# there is no history.
WEEKEND_FACTOR = 1.15
HOUR_FACTORS = {(0, 5): 0.50, (7, 9): 1.10, (17, 20): 1.20}
TYPICAL_KWH = {(0, 5): 2.0, (7, 9): 22.0, (10, 16): 14.0, (17, 20): 30.0}
TYPICAL_OTHER_KWH = 8.0


def forecast_network_load(orders: DataFrame, now: datetime) -> DataFrame:
    """Forecast 24 hours of load from two-week hourly means, with demand factors and a three-hour moving average."""
    recent_orders = orders.filter(f"status = {OrderStatus.FINISHED}").filter(
        col("start_time") >= time_literal(now - timedelta(days=HISTORY_DAYS))
    )
    hourly_energy = recent_orders.groupBy(hour("start_time").alias("hour")).agg(
        F.sum("energy").cast("double").alias("kwh")
    )
    profile = hourly_energy.agg(
        map_from_entries(collect_list(struct("hour", "kwh"))).alias("kwh_by_hour")
    )

    def forecast_step(step: Column) -> Column:
        time = add_hours(time_literal(now), step)
        base = zeroifnull(try_element_at("kwh_by_hour", hour(time))) / HISTORY_DAYS
        kwh = (
            base
            * when(is_weekend(time), WEEKEND_FACTOR).otherwise(1.0)
            * lookup_by_hour(time, HOUR_FACTORS, 1.0)
        )
        return struct(
            step.alias("step"),
            time.alias("forecast_time"),
            base.alias("base_kwh"),
            kwh.alias("kwh"),
        )

    moving_average = f"""transform(steps, (own, place) ->
        (coalesce(get(steps, place - 1).kwh, 0) + own.kwh + steps[(place + 1) % {FORECAST_STEPS}].kwh) / if(place = 0, 2, 3))"""
    fallback_kwh = lookup_by_hour("forecast_time", TYPICAL_KWH, TYPICAL_OTHER_KWH)
    return (
        profile.select(
            transform(expr(f"sequence(1, {FORECAST_STEPS})"), forecast_step).alias(
                "steps"
            )
        )
        .withColumn("smoothed", expr(moving_average))
        .selectExpr(
            "inline(steps)",
            "smoothed",
            f"array_max(smoothed) <= {NEGLIGIBLE_KWH} as is_default",
        )
        .withColumn(
            "load_kwh",
            when(col("is_default"), fallback_kwh).otherwise(expr("smoothed[step - 1]")),
        )
        .select("step", "forecast_time", "base_kwh", "load_kwh", "is_default")
    )


def forecast_availability(stations: DataFrame, forecast: DataFrame) -> DataFrame:
    """Allocate the network forecast to stations by operational power and blend it with current availability."""

    def add_operational_power(acc: Column, pile: Column) -> Column:
        is_faulty = pile["status"].eqNullSafe(PileStatus.FAULT.value)
        return acc + when(is_faulty, 0.0).otherwise(
            non_negative(finite_or_null(pile["power_kw"]))
        )

    capacity = stations.select(
        "station_id",
        pile_count().alias("chargers"),
        pile_count(PileStatus.IDLE).alias("idle_now"),
        zeroifnull(aggregate("piles", lit(0.0), add_operational_power)).alias(
            "power_kw"
        ),
    )
    steps = forecast.agg(collect_list(struct("step", "load_kwh")).alias("steps"))
    idle_rate = f"({FORECAST_WEIGHT} * (chargers - busy_piles) + (1d - {FORECAST_WEIGHT}) * idle_now) / chargers"
    return (
        with_scalars(
            capacity, steps, capacity.selectExpr("sum(power_kw) as network_kw")
        )
        .select("*", inline("steps"))
        .withColumn(
            "station_kwh", expr("if(power_kw > 0, load_kwh * power_kw / network_kw, 0)")
        )
        .withColumn(
            "busy_piles",
            expr(
                "least(chargers, station_kwh / greatest(try_divide(power_kw, chargers), 0.1))"
            ),
        )
        .selectExpr(
            "station_id",
            "step",
            "station_kwh",
            "busy_piles",
            f"if(power_kw > 0, {idle_rate}, 0) as idle_rate",
        )
    )
