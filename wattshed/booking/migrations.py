"""One-off data migrations for the account tables.

Each migration reads a folder of input tables and atomically publishes the changed tables as a new
version, whose ``folder`` can be used as input to the next migration or to any other job.
Migrations are idempotent, so they are safe to restart: a rerun either reads the old tables and
applies the migration, or reads the migrated tables and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    sort_array,
    when,
    zeroifnull,
)

from wattshed.booking.codes import OrderStatus
from wattshed.functions.numbers import MONEY_TYPE, total
from wattshed.functions.parsing import full_match
from wattshed.functions.text import mask_phone, salted_hash
from wattshed.runtime import materialize
from wattshed.sources.lake import Lake
from wattshed.sources.tables import read_table

MERGED_ACCOUNTS_PATH = "booking/merged_accounts"
PROTECTED_PHONES_PATH = "booking/protected_phones"
RELEASED_FUNDS_PATH = "booking/released_funds"
USER_OWNED_TABLES = ("orders", "reservations")
PHONE_HASH_PATTERN = "[0-9a-f]{64}"


def find_duplicate_accounts(users: DataFrame) -> DataFrame:
    """Map each duplicate account to its ``survivor_id``, the oldest account with the same masked phone."""
    masked = users.filter("phone_masked != ''").select("phone_masked", "user_id")
    phone_groups = masked.groupBy("phone_masked").agg(
        F.min("user_id").alias("survivor_id"), count("*").alias("accounts")
    )
    matched = masked.join(
        materialize(phone_groups.filter("accounts > 1")), "phone_masked"
    )
    return matched.filter("user_id != survivor_id").select("user_id", "survivor_id")


def merge_users(users: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Merge duplicates into the surviving accounts, summing balances and combining top-ups chronologically."""
    duplicate_totals = (
        users.join(duplicates, "user_id")
        .groupBy(col("survivor_id").alias("user_id"))
        .agg(
            total("balance").alias("more_balance"),
            flatten(collect_list("recharges")).alias("more_recharges"),
        )
    )
    all_recharges = "concat(coalesce(recharges, array()), more_recharges)"
    sorted_recharges = f"sort_array(transform({all_recharges}, top_up -> struct(top_up.create_time, top_up as entry))).entry"
    return (
        users.join(duplicates, "user_id", "left_anti")
        .join(duplicate_totals, "user_id", "left")
        .withColumn(
            "balance",
            (zeroifnull("balance") + zeroifnull("more_balance")).cast(MONEY_TYPE),
        )
        .withColumn(
            "recharges",
            expr(f"if(array_size(more_recharges) > 0, {sorted_recharges}, recharges)"),
        )
        .select(*users.columns)
    )


def remap_user_ids(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Replace each duplicate account's ``user_id`` with its ``survivor_id``."""
    return (
        df.join(duplicates, "user_id", "left")
        .withColumn("user_id", coalesce("survivor_id", "user_id"))
        .select(*df.columns)
    )


def summarize_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account with its balance and its order, reservation and top-up counts."""
    accounts = read_table(spark, data_dir, "app_users")
    for table in USER_OWNED_TABLES:
        counts = (
            read_table(spark, data_dir, f"app_{table}")
            .groupBy("user_id")
            .agg(count("*").alias(table))
        )
        accounts = accounts.join(counts, "user_id", "left")
    return accounts.selectExpr(
        *("user_id", "phone", "phone_masked", "nickname", "balance"),
        *(f"coalesce({table}, 0) as {table}" for table in USER_OWNED_TABLES),
        "coalesce(array_size(recharges), 0L) as recharges",
    )


def merge_accounts(lake: Lake, data_dir: str) -> DataFrame:
    """Write users, orders and reservations with duplicate accounts merged, and summarize the surviving accounts."""
    users = read_table(lake.spark, data_dir, "app_users")
    with lake.new_version(MERGED_ACCOUNTS_PATH) as version:
        duplicates = version.write("duplicates", find_duplicate_accounts(users))
        tables = {"app_users": merge_users(users, duplicates)}
        for table in USER_OWNED_TABLES:
            tables[f"app_{table}"] = remap_user_ids(
                read_table(lake.spark, data_dir, f"app_{table}"), duplicates
            )
        version.write_inputs(tables, based_on=data_dir)
    merged_ids = duplicates.groupBy(col("survivor_id").alias("owner")).agg(
        sort_array(collect_list("user_id")).alias("ids")
    )
    accounts = summarize_accounts(lake.spark, version.folder).join(
        merged_ids, expr("user_id = owner"), "left"
    )
    return accounts.selectExpr(
        "user_id",
        "phone_masked",
        "nickname",
        "coalesce(ids, array()) as merged_ids",
        "balance",
        *USER_OWNED_TABLES,
        "recharges",
    )


def hash_and_mask_phones(users: DataFrame, salt: str) -> DataFrame:
    """Replace plaintext phone numbers with a salted hash and a mask, flagging the changed rows as ``migrated``."""
    phone = col("phone")
    migrated = col("migrated")
    return users.withColumn(
        "migrated", ~full_match(phone, PHONE_HASH_PATTERN)
    ).withColumns(
        {
            "phone": when(migrated, salted_hash(phone, salt)).otherwise(phone),
            "phone_masked": when(migrated, mask_phone(phone)).otherwise(
                col("phone_masked")
            ),
        }
    )


def protect_phones(lake: Lake, data_dir: str, salt: str) -> DataFrame:
    """Write the accounts with phone numbers hashed and masked, and return the stored phone columns."""
    users = hash_and_mask_phones(read_table(lake.spark, data_dir, "app_users"), salt)
    with lake.new_version(PROTECTED_PHONES_PATH) as version:
        stored = version.write_inputs({"app_users": users}, based_on=data_dir)
    return stored["app_users"].select("user_id", "phone", "phone_masked", "migrated")


def release_deposits(lake: Lake, data_dir: str) -> DataFrame:
    """Refund the deposits on open orders, net of the billed amount, and return the affected wallets."""
    users, orders = (
        read_table(lake.spark, data_dir, table) for table in ("app_users", "app_orders")
    )
    has_deposit = f"status = {OrderStatus.CHARGING} and freeze_amount > 0"
    deposits = (
        orders.filter(has_deposit)
        .groupBy("user_id")
        .agg(
            count("*").alias("held_orders"),
            total(expr("freeze_amount - coalesce(amount, 0)")).alias("released"),
        )
        .join(
            users.selectExpr(
                "user_id",
                f"cast(coalesce(balance, 0) as {MONEY_TYPE}) as balance_before",
            ),
            "user_id",
        )
    )
    new_balance = expr(
        f"cast(nvl2(released, greatest(0, balance_before + released), balance) as {MONEY_TYPE})"
    )
    with lake.new_version(RELEASED_FUNDS_PATH) as version:
        releases = version.write("releases", deposits)
        credited_users = users.join(releases, "user_id", "left").withColumn(
            "balance", new_balance
        )
        unfrozen_orders = orders.withColumn(
            "freeze_amount", expr(f"if({has_deposit}, 0.00, freeze_amount)")
        )
        stored = version.write_inputs(
            {
                "app_users": credited_users.select(*users.columns),
                "app_orders": unfrozen_orders,
            },
            based_on=data_dir,
        )
    return releases.join(
        stored["app_users"].selectExpr("user_id", "balance as balance_after"), "user_id"
    )
