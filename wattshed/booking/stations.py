"""Station inventory, search, coordinate conversion, deduplication and charger status recovery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    min_by,
    posexplode,
    when,
)

from wattshed.booking.codes import OrderStatus, PileStatus
from wattshed.functions import geo
from wattshed.functions.numbers import MONEY_TYPE, finite_or_null
from wattshed.functions.text import contains_ignore_case, name_before_bracket
from wattshed.operators.ordering import with_rank
from wattshed.sources.lake import Lake

PILES_PATH = "booking/piles"


def explode_piles(stations: DataFrame, *station_columns: str) -> DataFrame:
    """Return one row per charger, keyed by ``station_id`` and ``pile_no`` (its 1-based position in ``piles``)."""
    exploded = stations.select(
        "station_id", *station_columns, posexplode("piles").alias("place", "pile")
    )
    return exploded.selectExpr(
        "station_id", *station_columns, "place + 1 as pile_no", "pile.*"
    )


def pile_count(status: PileStatus | None = None) -> Column:
    """Count a station's chargers, optionally filtered by ``status``."""
    piles_expr = (
        "piles"
        if status is None
        else f"filter(piles.status, status -> status = {status})"
    )
    return expr(f"coalesce(array_size({piles_expr}), 0)")


def pile_counts() -> dict[str, Column]:
    """Return the count expressions for ``piles``, ``idle_piles``, ``busy_piles`` and ``fault_piles``."""
    return {"piles": pile_count()} | {
        f"{status.name.lower()}_piles": pile_count(status) for status in PileStatus
    }


def summarize_inventory(stations: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each station's charger counts by status, availability and revenue from finished orders."""
    sales = (
        orders.filter(f"status = {OrderStatus.FINISHED}")
        .groupBy("station_id")
        .agg(F.count("*").alias("finished_orders"), F.sum("amount").alias("revenue"))
    )
    counts = pile_counts()
    return (
        stations.select(
            "station_id",
            "station_name",
            *(count.alias(name) for name, count in counts.items()),
        )
        .join(sales, "station_id", "left")
        .selectExpr(
            *("station_id", "station_name", *counts),
            "coalesce(try_divide(100d * (piles - fault_piles), piles), 0) as online_pct",
            "coalesce(try_divide(100d * busy_piles, piles), 0) as occupancy_pct",
            "coalesce(finished_orders, 0) as finished_orders",
            f"cast(coalesce(revenue, 0) as {MONEY_TYPE}) as revenue",
        )
    )


def rank_by_revenue(stations: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the output of ``summarize_inventory`` with each station's revenue rank."""
    return with_rank(
        summarize_inventory(stations, orders), [desc("revenue"), "station_id"]
    )


def search_nearby(
    stations: DataFrame,
    longitude: float,
    latitude: float,
    search_text: str = "",
    available_only: bool = True,
) -> DataFrame:
    """Find stations whose name or address contains ``search_text``, ranked by distance, idle chargers and price."""
    matches = stations.filter(
        contains_ignore_case("station_name", search_text)
        | contains_ignore_case("address", search_text)
    ).select(
        "station_id",
        "station_name",
        "price",
        pile_count(PileStatus.IDLE).alias("idle_piles"),
        geo.distance_km(col("longitude"), col("latitude"), longitude, latitude).alias(
            "distance_km"
        ),
    )
    if available_only:
        matches = matches.filter("idle_piles > 0")
    # The three rankings differ only in their leading sort key, so one sort over three groups computes them all.
    leading_keys = {"by_distance": "0", "by_idle": "-idle_piles", "by_price": "price"}
    stack_args = ", ".join(
        f"'{name}', cast({key} as {MONEY_TYPE})" for name, key in leading_keys.items()
    )
    ranked = with_rank(
        matches.selectExpr(
            "*", f"stack({len(leading_keys)}, {stack_args}) as (ordering, first_key)"
        ),
        [
            asc_nulls_last("first_key"),
            F.round("distance_km", 6).asc_nulls_last(),
            "station_id",
        ],
        within=["ordering"],
    )
    return ranked.groupBy(*matches.columns).agg(
        *(
            expr(f"max(if(ordering = '{name}', rank_no, null)) as {name}")
            for name in leading_keys
        )
    )


def convert_positions_to_wgs84(stations: DataFrame) -> DataFrame:
    """Convert station coordinates from GCJ-02 to WGS-84, including the round-trip result for verification."""
    has_valid_coordinates = (
        finite_or_null("longitude").isNotNull() & finite_or_null("latitude").isNotNull()
    )
    gcj02_point = when(
        has_valid_coordinates, geo.point(col("longitude"), col("latitude"))
    )
    return (
        stations.select("station_id", gcj02_point.alias("stored"))
        .withColumns(
            {
                "shifted": geo.gcj02_applies(col("stored")),
                "wgs": geo.gcj02_to_wgs84(col("stored")),
            }
        )
        .withColumn(
            "back",
            when(col("shifted"), geo.gcj02_shift(col("wgs"))).otherwise(col("stored")),
        )
        .selectExpr(
            "station_id",
            *(
                f"{point}.{axis} as {point}_{axis}"
                for point in ("wgs", "back")
                for axis in ("longitude", "latitude")
            ),
            "shifted",
        )
    )


def deduplicate_by_name(stations: DataFrame) -> DataFrame:
    """Deduplicate stations with coordinates by normalized name, keeping the lowest id and listing the dropped ids."""
    return (
        stations.withColumn("clean_name", name_before_bracket("station_name"))
        .filter("clean_name != '' and longitude is not null and latitude is not null")
        .groupBy("clean_name")
        .agg(
            F.min("station_id").alias("station_id"),
            min_by("longitude", "station_id").alias("longitude"),
            min_by("latitude", "station_id").alias("latitude"),
            expr(
                "array_remove(sort_array(collect_list(station_id)), min(station_id)) as dropped_ids"
            ),
        )
    )


def recover_piles(piles: DataFrame, orders: DataFrame) -> DataFrame:
    """Reset busy chargers with no open order to idle, and check usage counters against settled orders."""
    is_settled = f"status in ({OrderStatus.FINISHED}, {OrderStatus.ABNORMAL})"
    measures = {
        "active_orders": f"count_if(status = {OrderStatus.CHARGING})",
        "settled_orders": f"count_if({is_settled})",
        "settled_minutes": f"sum(if({is_settled}, sim_minutes, 0))",
    }
    usage = orders.groupBy("station_id", "pile_no").agg(
        *(expr(sql).alias(name) for name, sql in measures.items())
    )
    return (
        piles.drop(*measures, "status_before", "counters_match")
        .join(usage, ["station_id", "pile_no"], "left")
        .fillna(0, list(measures))
        .withColumn("status_before", col("status"))
        .withColumn(
            "status",
            expr(
                f"if(status = {PileStatus.BUSY} and active_orders = 0, {PileStatus.IDLE}, status)"
            ),
        )
        .withColumn(
            "counters_match",
            expr(
                "settled_orders <=> total_count and settled_minutes <=> total_duration"
            ),
        )
    )


def write_recovered_piles(lake: Lake, piles: DataFrame, orders: DataFrame) -> DataFrame:
    """Write the recovered chargers, and return each one's old and new status with its usage checks."""
    with lake.new_version(PILES_PATH) as version:
        stored = version.write("piles", recover_piles(piles, orders))
    check_columns = (
        "active_orders",
        "settled_orders",
        "settled_minutes",
        "counters_match",
    )
    return stored.selectExpr(
        "station_id",
        "pile_no",
        "status_before",
        "status as status_after",
        *check_columns,
    )
