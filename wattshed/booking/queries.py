"""Entry points for the booking app's jobs. Each takes a SparkSession and a folder of input tables.

Jobs never read the system clock: ``now`` is the time at which the app's tables were exported.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wattshed.booking import (
    accounts,
    migrations,
    orders,
    outlook,
    reservations,
    sales,
    stations,
    tariffs,
    upgrade,
)
from wattshed.config import DEFAULT_SETTINGS, Settings
from wattshed.sources.lake import Lake
from wattshed.sources.tables import read_table

EXPORT_TIME = datetime(2026, 9, 11, 17, 55)
DEMO_SALT = "demo-salt"


def _read(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, f"app_{table}") for table in tables]


def merge_duplicate_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge accounts that share a masked phone number into the oldest, including balances and related records."""
    return migrations.merge_accounts(Lake(spark, settings), data_dir)


def protect_phone_numbers(
    spark: SparkSession,
    data_dir: str,
    salt: str = DEMO_SALT,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Replace plaintext phone numbers with a salted hash and a mask. Use a secret ``salt`` for real accounts."""
    return migrations.protect_phones(Lake(spark, settings), data_dir, salt)


def release_frozen_funds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refund the deposits on open orders to their users' wallets, exactly once."""
    return migrations.release_deposits(Lake(spark, settings), data_dir)


def upgrade_app_database(
    spark: SparkSession,
    data_dir: str,
    salt: str = DEMO_SALT,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run all five migrations in order, rerun them on their own output, and return each account's outcome."""
    lake = Lake(spark, settings)
    changes = upgrade.run_migrations(lake, data_dir, salt)
    first_pass = lake.current(upgrade.UPGRADED_DATABASE_PATH)
    upgrade.run_migrations(lake, first_pass.folder, salt, first_pass.read("piles"))
    return upgrade.summarize_upgrade(
        changes, lake.current(upgrade.UPGRADED_DATABASE_PATH)
    )


def wallet_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's running balance and reconcile it against the stored balances."""
    return accounts.build_ledger(*_read(spark, data_dir, "users", "orders"))


def user_directory_search(
    spark: SparkSession, data_dir: str, search_text: str = "vel"
) -> DataFrame:
    """Search accounts by nickname or masked phone, and return them with their cars and latest order."""
    return accounts.search_directory(
        *_read(spark, data_dir, "users", "orders"), search_text
    )


def default_tariff_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert station price rules into the tariff table, using the default schedule for stations without any."""
    return tariffs.upsert_tariffs(
        Lake(spark, settings), *_read(spark, data_dir, "stations")
    )


def order_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's recorded price with the price in effect at its start time."""
    return tariffs.look_up_unit_prices(*_read(spark, data_dir, "orders", "stations"))


def order_tariff_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice finished orders across the tariff bands they overlap."""
    return tariffs.reprice_by_band(*_read(spark, data_dir, "orders", "stations"))


def settlement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that violate the app's billing, refund, target or referential integrity rules."""
    return orders.audit_orders(*_read(spark, data_dir, "orders", "stations", "users"))


def order_outcome_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, energy, amount and refunds by status, finish type and target type."""
    return orders.summarize_outcomes(*_read(spark, data_dir, "orders"))


def order_history_pages(
    spark: SparkSession,
    data_dir: str,
    user_id: int | None = None,
    page_no: int | None = None,
) -> DataFrame:
    """Return paginated order histories, newest first, optionally filtered by user and page."""
    return orders.paginate_order_history(
        *_read(spark, data_dir, "orders", "stations"), user_id, page_no
    )


def recover_pile_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reset busy chargers with no open order to idle, and validate the chargers' usage counters."""
    stations_df, orders_df = _read(spark, data_dir, "stations", "orders")
    return stations.write_recovered_piles(
        Lake(spark, settings), stations.explode_piles(stations_df), orders_df
    )


def station_inventory_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's charger counts by status, availability, revenue and revenue rank."""
    return stations.rank_by_revenue(*_read(spark, data_dir, "stations", "orders"))


def nearby_stations(
    spark: SparkSession,
    data_dir: str,
    longitude: float = 123.45,
    latitude: float = 41.70,
    search_text: str = "plaza",
) -> DataFrame:
    """Find stations with an idle charger that match ``search_text``, ranked by distance, idle chargers and price."""
    return stations.search_nearby(
        *_read(spark, data_dir, "stations"), longitude, latitude, search_text
    )


def station_coordinates_wgs84(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert station coordinates from the GCJ-02 datum to WGS-84."""
    return stations.convert_positions_to_wgs84(*_read(spark, data_dir, "stations"))


def station_name_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stations by normalized name."""
    return stations.deduplicate_by_name(*_read(spark, data_dir, "stations"))


def reservation_list(
    spark: SparkSession,
    data_dir: str,
    status: int | None = None,
    kind: int | None = None,
) -> DataFrame:
    """List reservations newest first with labels, names and queue position, optionally filtered by status and kind."""
    return reservations.build_admin_list(
        *_read(spark, data_dir, "reservations", "stations", "users"), status, kind
    )


def reservation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of open reservations on the same charger that overlap or belong to the same user."""
    return reservations.find_conflicts(*_read(spark, data_dir, "reservations"))


def free_booking_slots(
    spark: SparkSession, data_dir: str, day: date = date(2026, 9, 12)
) -> DataFrame:
    """Return each operational charger's booked intervals and free half-hour slots on ``day``."""
    return reservations.free_slots(
        *_read(spark, data_dir, "reservations", "stations"), day
    )


def reservation_sweep(
    spark: SparkSession,
    data_dir: str,
    now: datetime = EXPORT_TIME,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Expire overdue reservations, promote the next in each queue, send due reminders and renumber the queues."""
    return reservations.sweep_reservations(
        Lake(spark, settings), *_read(spark, data_dir, "reservations", "stations"), now
    )


def reservation_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match active appointments to the orders that fulfil them."""
    return reservations.match_appointments_to_orders(
        *_read(spark, data_dir, "reservations", "orders")
    )


def hour_profile_forecast(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Forecast the booking network's load over the next 24 hours."""
    return outlook.forecast_network_load(*_read(spark, data_dir, "orders"), now)


def station_idle_outlook(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Forecast each station's charger idle rate over the next 24 hours."""
    return outlook.forecast_availability(
        *_read(spark, data_dir, "stations"), hour_profile_forecast(spark, data_dir, now)
    )


def sales_dashboard_export(
    spark: SparkSession,
    data_dir: str,
    now: datetime = EXPORT_TIME,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the sales and network summary as one document."""
    return sales.export_sales(
        Lake(spark, settings),
        *_read(spark, data_dir, "orders", "stations", "users"),
        now,
    )
