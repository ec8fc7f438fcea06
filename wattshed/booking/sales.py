"""Sales and network summary metrics, exported as a single dashboard document."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, desc, expr, to_date, when

from wattshed.booking.codes import OrderStatus, UserStatus
from wattshed.booking.outlook import forecast_network_load
from wattshed.booking.stations import summarize_inventory, pile_counts
from wattshed.functions.clock import time_literal
from wattshed.functions.numbers import ENERGY, total
from wattshed.operators.frames import with_scalars
from wattshed.sources.documents import write_document
from wattshed.sources.lake import Lake

SALES_DASHBOARD_PATH = "exports/sales_dashboard"
MONTH = timedelta(days=30)
WEEK = timedelta(days=7)


def summary(
    orders: DataFrame, stations: DataFrame, users: DataFrame, now: datetime
) -> DataFrame:
    """Return one row with revenue for today and the last week and month, plus order, network and user metrics."""
    is_finished = expr(f"status = {OrderStatus.FINISHED}")
    in_month, in_week = (
        is_finished & (col("end_time") >= time_literal(now - period))
        for period in (MONTH, WEEK)
    )
    amount = col("amount")
    daily_totals = orders.groupBy(to_date("end_time").alias("dt")).agg(
        F.sum(when(is_finished, amount)).alias("total_revenue"),
        F.sum(when(in_month, amount)).alias("month_revenue"),
        total(when(in_week, amount)).alias("revenue"),
        bool_or(in_week).alias("in_week"),
        expr(f"count_if(status = {OrderStatus.CHARGING})").alias("active_orders"),
        count_if(is_finished).alias("finished_orders"),
        F.sum("energy").alias("energy_kwh"),
    )
    sales_metrics = daily_totals.agg(
        total(when(col("dt") == now.date(), col("total_revenue"))).alias(
            "today_revenue"
        ),
        *(total(name).alias(name) for name in ("month_revenue", "total_revenue")),
        expr(
            "sort_array(collect_list(if(in_week, struct(dt, revenue), null))) as daily_revenue"
        ),
        *(
            total(name, "bigint").alias(name)
            for name in ("active_orders", "finished_orders")
        ),
        total("energy_kwh", ENERGY).alias("energy_kwh"),
    )
    network_metrics = stations.agg(
        F.count("*").alias("stations"),
        expr("avg(double(price)) as mean_price"),
        *(total(count, "bigint").alias(name) for name, count in pile_counts().items()),
    )
    user_metrics = users.agg(
        F.count("*").alias("users"),
        expr(f"count_if(status = {UserStatus.FROZEN}) as frozen_users"),
        total("balance").alias("user_balance"),
    )
    return with_scalars(sales_metrics, network_metrics, user_metrics)


def export_sales(
    lake: Lake, orders: DataFrame, stations: DataFrame, users: DataFrame, now: datetime
) -> DataFrame:
    """Write the sales document, replacing the previous version, and return its summary."""
    with lake.new_version(SALES_DASHBOARD_PATH) as version:
        metrics = version.write("summary", summary(orders, stations, users, now))
        sections = {
            "summary": metrics,
            "station_revenue": summarize_inventory(stations, orders).orderBy(
                desc("revenue"), "station_id"
            ),
            "forecast": forecast_network_load(orders, now),
        }
        write_document(version, "dashboard", sections, now)
    return metrics
