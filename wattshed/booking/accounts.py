"""Accounts: wallet ledgers and the user directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, posexplode

from wattshed.booking.codes import OrderStatus
from wattshed.functions.numbers import MONEY_TYPE
from wattshed.functions.text import contains_ignore_case, custom_sort_key
from wattshed.operators.frames import union_all
from wattshed.operators.ordering import with_running_totals

ENTRY_KINDS = ("recharge", "charge", "refund")


def build_ledger(users_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Build each user's wallet ledger with running balances and their differences from the app's stored balances."""
    recharges_df = users_df.select(
        "user_id", "balance", posexplode("recharges").alias("place", "top_up")
    ).selectExpr(
        "user_id",
        "balance",
        "top_up.create_time as entry_time",
        "place + 1L as ref_no",
        "'recharge' as kind",
        "top_up.amount as delta",
        "top_up.balance_after",
    )
    payments_df = orders_df.join(
        users_df.select("user_id", "balance"), "user_id"
    ).selectExpr(
        "user_id",
        "balance",
        "coalesce(end_time, start_time) as entry_time",
        "order_id as ref_no",
        "stack(2, 'charge', -amount, 'refund', refund_amount) as (kind, delta)",
    )
    entries_df = with_running_totals(
        union_all([recharges_df, payments_df]).filter("delta != 0"),
        order=["entry_time", custom_sort_key("kind", ENTRY_KINDS), "ref_no"],
        running={"entry_no": lit(1), "running_balance": col("delta")},
        within=["user_id"],
        totals={"entries": lit(1)},
    )
    amount_exprs = {
        "delta": "delta",
        "running_balance": "running_balance",
        "recharge_gap": "balance_after - running_balance",
        "closing_gap": "if(entry_no = entries, balance - running_balance, null)",
    }
    return entries_df.selectExpr(
        "user_id",
        "entry_no",
        "entry_time",
        "kind",
        "ref_no",
        *(
            f"cast({expr} as {MONEY_TYPE}) as {name}"
            for name, expr in amount_exprs.items()
        ),
    )


def search_directory(
    users_df: DataFrame, orders_df: DataFrame, search_term: str
) -> DataFrame:
    """Return accounts whose nickname or masked phone contains ``search_term``, with their plates and latest orders."""
    sorted_vehicles_sql = """sort_array(transform(vehicles, (car, place) ->
                                 struct(coalesce(car.is_default, 0), place, car.plate_number as plate)), false)"""
    matched_users_df = users_df.filter(
        contains_ignore_case("nickname", search_term, ascii_case_only=True)
        | contains_ignore_case("phone_masked", search_term, ascii_case_only=True)
    ).selectExpr(
        "user_id",
        "nickname",
        "phone_masked",
        f"coalesce({sorted_vehicles_sql}.plate, array()) as plates",
    )
    latest_orders_df = orders_df.groupBy("user_id").agg(
        F.max("order_id").alias("latest_order_id"),
        max_by("status", "order_id").alias("latest_status"),
        F.expr(
            f"max(if(status = {OrderStatus.CHARGING}, order_id, null)) as open_order_id"
        ),
    )
    return matched_users_df.join(latest_orders_df, "user_id", "left")
