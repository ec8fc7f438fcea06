"""Time-of-use tariffs: the persisted tariff table and the effective price for each order."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    lit,
    pmod,
    struct,
    transform,
    zeroifnull,
)

from wattshed.booking.codes import Band, OrderStatus
from wattshed.functions.clock import DAY, MINUTES_PER_DAY, epoch_seconds
from wattshed.functions.numbers import MONEY_TYPE, clamp, floor_div
from wattshed.functions.parsing import parse_clock
from wattshed.operators.frames import union_all
from wattshed.sources.lake import Lake

TARIFFS_PATH = "booking/tariffs"
NO_BAND = -1
FALLBACK_PRICE = "1.00"

# Default schedule: interval boundaries in minutes since midnight, the band for each interval,
# each band's multiplier on the station's base price, and the service fee per kWh.
DEFAULT_BAND_BOUNDARIES = (0, 420, 600, 720, 1020, 1260, 1380, 1440)
DEFAULT_BANDS = (
    Band.VALLEY,
    Band.FLAT,
    Band.PEAK,
    Band.FLAT,
    Band.PEAK,
    Band.FLAT,
    Band.VALLEY,
)
BAND_FACTORS = {Band.VALLEY: "0.8", Band.FLAT: "1.0", Band.PEAK: "1.3"}
DEFAULT_SERVICE_FEE = "0.10"


def _parse_rule(rule: Column, place: Column) -> Column:
    start = parse_clock(rule["start_time"])
    end = parse_clock(rule["end_time"])
    is_usable = rule["price"].isNotNull() & (start < MINUTES_PER_DAY) & (start != end)
    # Structs compare field by field, so field order defines precedence: the minimum rule applies.
    return struct(
        start.alias("start_minute"),
        (place + 1).alias("rule_no"),
        end.alias("end_minute"),
        rule["band"].alias("band"),
        rule["price"].cast(MONEY_TYPE).alias("price"),
        zeroifnull(rule["service_fee"]).cast(MONEY_TYPE).alias("service_fee"),
        coalesce(is_usable, lit(False)).alias("usable"),
        rule.alias("as_listed"),
    )


def explode_price_rules(stations: DataFrame) -> DataFrame:
    """Return one row per price rule, with its times as minutes since midnight and a ``usable`` flag."""
    return stations.select("station_id", inline(transform("price_rules", _parse_rule)))


def split_rules_at_midnight(rules: DataFrame) -> DataFrame:
    """Convert usable rules to intraday intervals, splitting any rule that crosses midnight in two."""
    intervals_sql = f"""stack(2, start_minute, if(end_minute < start_minute, {MINUTES_PER_DAY}, end_minute),
                         0, if(end_minute < start_minute, end_minute, 0)) as (start_minute, end_minute)"""
    return (
        rules.filter("usable")
        .selectExpr(
            "station_id",
            "rule_no",
            intervals_sql,
            "band",
            "price",
            "service_fee",
            "false as inserted",
        )
        .filter("start_minute < end_minute")
    )


def build_missing_default_tariffs(stations: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Build the default schedule for stations with a base price but no price rules and no rows in ``tariffs``."""
    schedule_sql = ", ".join(
        f"{rule_no}, {start}, {end}, {band}, cast(price * {BAND_FACTORS[band]} as {MONEY_TYPE})"
        for rule_no, ((start, end), band) in enumerate(
            zip(pairwise(DEFAULT_BAND_BOUNDARIES), DEFAULT_BANDS), 1
        )
    )
    return (
        stations.filter(
            "coalesce(array_size(price_rules), 0) = 0 and price is not null"
        )
        .join(tariffs, "station_id", "left_anti")
        .selectExpr(
            "station_id",
            f"stack({len(DEFAULT_BANDS)}, {schedule_sql}) as (rule_no, start_minute, end_minute, band, price)",
            f"cast({DEFAULT_SERVICE_FEE} as {MONEY_TYPE}) as service_fee",
            "true as inserted",
        )
    )


def upsert_tariffs(lake: Lake, stations: DataFrame) -> DataFrame:
    """Write the price rules to the tariff table, inserting the default schedule for stations without any.

    Defaults inserted by a previous run are preserved until the station defines its own rules.
    Unusable rules are written to a quarantine table.
    """
    rules = explode_price_rules(stations)
    tariffs = split_rules_at_midnight(rules)
    if lake.has(TARIFFS_PATH):
        existing_defaults = (
            lake.current(TARIFFS_PATH).read("tariffs").filter("inserted")
        )
        stations_with_rules = stations.filter("array_size(price_rules) > 0")
        tariffs = union_all(
            [
                tariffs,
                existing_defaults.join(stations_with_rules, "station_id", "left_anti"),
            ]
        )
    with lake.new_version(TARIFFS_PATH) as version:
        written_tables = version.write_all(
            {
                "tariffs": union_all(
                    [
                        tariffs,
                        build_missing_default_tariffs(
                            stations, tariffs.filter("inserted")
                        ),
                    ]
                ),
                "quarantine": rules.filter("not usable").select(
                    "station_id", "rule_no", "as_listed.*"
                ),
            }
        )
    return written_tables["tariffs"]


def build_daily_schedules(stations: DataFrame) -> DataFrame:
    """Split each station's day into disjoint ``from_second..to_second`` segments with their effective prices.

    Overlaps, gaps and fallbacks are resolved once per station, so pricing an order only requires
    a join on the station.
    """
    boundaries_sql = f"concat(array(0, {MINUTES_PER_DAY}), coalesce(concat(rules.start_minute, rules.end_minute), array()))"
    # Offsets are minutes from the rule's start, wrapping around midnight.
    last_offset_sql = (
        f"pmod(rule.end_minute - 1 - rule.start_minute, {MINUTES_PER_DAY})"
    )
    covers_segment_sql = (
        f"pmod(cut - rule.start_minute, {MINUTES_PER_DAY}) <= {last_offset_sql}"
    )
    rules = F.filter(transform("price_rules", _parse_rule), lambda rule: rule["usable"])
    return (
        stations.select(
            "station_id",
            expr("if(price > 0, price, null) as base_price"),
            rules.alias("rules"),
        )
        .withColumn("cuts", expr(f"sort_array(array_distinct({boundaries_sql}))"))
        .selectExpr("*", "posexplode(slice(cuts, 1, size(cuts) - 1)) as (place, cut)")
        .withColumn(
            "covering", expr(f"array_min(filter(rules, rule -> {covers_segment_sql}))")
        )
        .withColumn("chosen", expr("coalesce(covering, array_min(rules))"))
        .withColumn(
            "by_rule", expr("coalesce(chosen.price + chosen.service_fee > 0, false)")
        )
        .selectExpr(
            "station_id",
            "cut * 60 as from_second",
            "cuts[place + 1] * 60 as to_second",
            f"""cast(if(by_rule, chosen.price + chosen.service_fee, coalesce(base_price, {FALLBACK_PRICE})) as {MONEY_TYPE})
                as unit_price""",
            """case when by_rule then nvl2(covering, 'rule', 'first_rule')
                    else nvl2(base_price, 'station', 'default') end as price_source""",
            "if(by_rule, chosen.band, null) as band",
        )
    )


def look_up_unit_prices(orders: DataFrame, stations: DataFrame) -> DataFrame:
    """Look up the effective price at each order's start time and compare it with the order's price snapshot."""
    started_orders = orders.filter("start_time is not null").withColumn(
        "second", pmod(epoch_seconds("start_time"), DAY)
    )
    schedules = build_daily_schedules(stations).withColumnRenamed(
        "station_id", "priced_station"
    )
    join_condition = expr(
        "station_id = priced_station and second >= from_second and second < to_second"
    )
    return (
        started_orders.join(schedules, join_condition, "left")
        .withColumn("unit_price", expr(f"coalesce(unit_price, {FALLBACK_PRICE})"))
        .selectExpr(
            "order_id",
            "unit_price",
            "coalesce(price_source, 'default') as price_source",
            "band",
            "price_snapshot <=> unit_price as matches_snapshot",
        )
    )


def reprice_by_band(orders: DataFrame, stations: DataFrame) -> DataFrame:
    """Reprice finished orders, prorating energy by the seconds spent in each tariff band.

    Time spent in a daily segment is the difference of two cumulative totals, so the work per
    order does not grow with the number of days it spans.
    """

    def cumulative_segment_seconds(epoch: Column) -> Column:
        segment_length = col("to_second") - col("from_second")
        return floor_div(epoch, DAY) * segment_length + clamp(
            pmod(epoch, DAY) - col("from_second"), 0, segment_length
        )

    fallback_segment = {
        "from_second": 0,
        "to_second": DAY,
        "band": NO_BAND,
        "unit_price": float(FALLBACK_PRICE),
    }
    return (
        orders.filter(f"status = {OrderStatus.FINISHED} and energy is not null")
        .withColumns(
            {"start": epoch_seconds("start_time"), "end": epoch_seconds("end_time")}
        )
        .filter("end > start")
        .join(build_daily_schedules(stations), "station_id", "left")
        .withColumn("unit_price", col("unit_price").cast("double"))
        .fillna(fallback_segment)
        .withColumn(
            "seconds",
            cumulative_segment_seconds(col("end"))
            - cumulative_segment_seconds(col("start")),
        )
        .filter("seconds > 0")
        .withColumn("kwh", expr("double(energy) * seconds / (end - start)"))
        .groupBy("order_id", "band")
        .agg(
            F.sum("seconds").alias("band_seconds"),
            F.sum("kwh").alias("energy_kwh"),
            expr("sum(kwh * unit_price) as cost"),
        )
    )
