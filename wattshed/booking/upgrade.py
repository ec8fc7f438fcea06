"""Full upgrade of the app database: five sequential migrations, each reading the output of earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from wattshed.booking import migrations, stations, tariffs
from wattshed.booking.codes import PileStatus
from wattshed.functions.numbers import MONEY_TYPE
from wattshed.operators.frames import with_scalars
from wattshed.sources.lake import Lake, DatasetVersion
from wattshed.sources.tables import file_name, read_table

UPGRADED_DATABASE_PATH = "booking/upgraded"


def run_migrations(
    lake: Lake, data_dir: str, salt: str, piles: DataFrame | None = None
) -> DataFrame:
    """Run the migrations, commit their tables as one version of ``UPGRADED_DATABASE_PATH`` and return account changes.

    Phone numbers are migrated first because the new masks determine which accounts merge, and deposits are
    released before balances are summed. No migration mutates its input, so a rerun never credits an account twice.
    If given, ``piles`` overrides the chargers listed in the stations table.
    """
    spark = lake.spark
    app_stations = read_table(lake.spark, data_dir, "app_stations")
    phone_changes = migrations.protect_phones(lake, data_dir, salt)
    deposit_releases = migrations.release_deposits(
        lake, lake.current(migrations.PROTECTED_PHONES_PATH).folder
    )
    tariffs.upsert_tariffs(lake, app_stations)
    migrations.merge_accounts(lake, lake.current(migrations.RELEASED_FUNDS_PATH).folder)
    merged_version = lake.current(migrations.MERGED_ACCOUNTS_PATH)
    chargers = stations.explode_piles(app_stations) if piles is None else piles
    stations.write_recovered_piles(
        lake, chargers, read_table(spark, merged_version.folder, "app_orders")
    )

    with lake.new_version(UPGRADED_DATABASE_PATH) as version:
        version.write_inputs({}, based_on=merged_version.folder)
        for table in ("app_users", "app_orders", "app_reservations"):
            version.adopt(file_name(table), merged_version)
        version.adopt("tariffs", lake.current(tariffs.TARIFFS_PATH))
        version.adopt("piles", lake.current(stations.PILES_PATH))
    return (
        phone_changes.join(deposit_releases, "user_id", "left")
        .join(merged_version.read("duplicates"), "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(survivor_id, user_id) as survivor_id",
            "migrated",
            f"cast(coalesce(balance_after - balance_before, 0) as {MONEY_TYPE}) as credited",
        )
    )


def summarize_upgrade(
    account_changes: DataFrame, upgraded_version: DatasetVersion
) -> DataFrame:
    """Enrich the account changes with each surviving account's summary and the upgraded database's totals."""
    surviving_accounts = migrations.summarize_accounts(
        account_changes.sparkSession, upgraded_version.folder
    ).drop("nickname")
    return with_scalars(
        account_changes.join(surviving_accounts, "user_id", "left"),
        upgraded_version.read("tariffs").agg(count("*").alias("tariff_rows")),
        upgraded_version.read("piles").selectExpr(
            f"count_if(status = {PileStatus.IDLE}) as idle_piles"
        ),
    )
