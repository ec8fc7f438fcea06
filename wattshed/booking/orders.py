"""Order settlement audit, outcome summary and paginated history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number, zeroifnull

from wattshed.booking.codes import FinishType, OrderStatus, TargetType, labels
from wattshed.booking.stations import pile_count, explode_piles
from wattshed.functions.numbers import ENERGY, MONEY_TYPE, total
from wattshed.functions.text import label
from wattshed.operators.frames import null_safe_join
from wattshed.operators.ordering import with_running_totals
from wattshed.operators.rules import matching_condition_names, repeated_keys
from wattshed.runtime import materialize

PAGE_SIZE = 20
ADMIN_LIST_SIZE = 500

AUDIT_RULES = {
    "amount_mismatch": "abs(amount - expected_amount) > 0.02",
    "excess_refund": "refund_amount > amount + 0.01",
    "over_target": f"""target_value > 0 and target_value < case target_type when {TargetType.ENERGY} then energy
                       when {TargetType.AMOUNT} then amount when {TargetType.MINUTES} then sim_minutes end""",
    "several_active": f"status = {OrderStatus.CHARGING} and charges_twice",
    "unknown_user": "has_account is null",
    "unknown_pile": "pile_no not between 1 and coalesce(piles, 0)",
}


def audit_orders(orders: DataFrame, stations: DataFrame, users: DataFrame) -> DataFrame:
    """Return the orders that violate ``AUDIT_RULES``, with the violated rule names in ``findings``."""
    multi_order_users = repeated_keys(
        orders.filter(f"status = {OrderStatus.CHARGING}"), ["user_id"]
    )
    # Combine the user flags first so orders need only one join on user_id, which Spark can split if fleets skew it.
    user_flags = users.selectExpr("user_id", "true as has_account").join(
        multi_order_users.selectExpr("user_id", "true as charges_twice"),
        "user_id",
        "full",
    )
    return (
        orders.join(
            stations.select("station_id", pile_count().alias("piles")),
            "station_id",
            "left",
        )
        .join(user_flags, "user_id", "left")
        .withColumn(
            "expected_amount",
            expr(
                "cast(if(price_snapshot > 0, energy * price_snapshot, null) as decimal(22,2))"
            ),
        )
        .select(
            "order_id",
            "user_id",
            "amount",
            "expected_amount",
            matching_condition_names(AUDIT_RULES).alias("findings"),
        )
        .filter("size(findings) > 0")
    )


def summarize_outcomes(orders: DataFrame) -> DataFrame:
    """Aggregate order count, energy, amount and refunds by status, finish type and target type."""
    return orders.groupBy(
        label("status", labels(OrderStatus)).alias("status_label"),
        label("finish_type", labels(FinishType)).alias("finish_label"),
        label("target_type", labels(TargetType)).alias("target_label"),
    ).agg(
        count("*").alias("orders"),
        total("energy", ENERGY).alias("energy_kwh"),
        total("amount").alias("amount"),
        total("refund_amount").alias("refunds"),
    )


def paginate_order_history(
    orders: DataFrame,
    stations: DataFrame,
    user_id: int | None = None,
    page_no: int | None = None,
    page_size: int = PAGE_SIZE,
    admin_list_size: int = ADMIN_LIST_SIZE,
) -> DataFrame:
    """Paginate each user's orders at known chargers, newest first, with 0-based page numbers and page totals.

    With a ``user_id``, only that user's orders are sorted; for other users, only the newest per status are shuffled.
    """
    chargers = explode_piles(stations, "station_name").selectExpr(
        "station_id", "pile_no", "station_name", "code as pile_code", "1 as listed"
    )
    enriched_orders = orders.join(chargers, ["station_id", "pile_no"], "left").select(
        "order_id",
        "user_id",
        "status",
        "station_name",
        "pile_code",
        "energy",
        "amount",
        "listed",
    )
    # Spark applies a rank limit before the shuffle, so each task sends only its newest orders per status.
    admin_list_cutoffs = materialize(
        enriched_orders.filter("listed = 1")
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("status").orderBy(desc("order_id"))),
        )
        .filter(col("place") <= admin_list_size)
        .groupBy("status")
        .agg(F.min("order_id").alias("oldest_listed"))
    )
    selected_orders = (
        enriched_orders
        if user_id is None
        else enriched_orders.filter(col("user_id") == user_id)
    )
    numbered = with_running_totals(
        selected_orders,
        [desc("order_id")],
        {"place": zeroifnull("listed")},
        ["user_id"],
        totals={"user_orders": lit(1)},
    )
    page_window = "over (partition by user_id, page_no)"
    return (
        null_safe_join(numbered.filter("listed = 1"), admin_list_cutoffs, ["status"])
        .withColumn("page_no", expr(f"(place - 1) div {page_size}"))
        .filter(lit(True) if page_no is None else col("page_no") == page_no)
        .selectExpr(
            *("order_id", "user_id", "status", "station_name", "pile_code", "page_no"),
            f"int((place - 1) % {page_size} + 1) as row_no",
            f"cast(sum(coalesce(energy, 0)) {page_window} as {ENERGY}) as page_energy",
            f"cast(sum(coalesce(amount, 0)) {page_window} as {MONEY_TYPE}) as page_amount",
            "user_orders",
            "order_id >= oldest_listed as in_admin_list",
        )
    )
