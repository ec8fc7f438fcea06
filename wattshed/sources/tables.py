"""Schema definitions and the Parquet reader for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattshed.runtime import SKEW_JOIN_CONF, set_defaults
from wattshed.sources.files import FileSystem

BASED_ON = "based_on"

SCHEMAS = {
    "feed_stations": """
        station_id bigint, district string, facility_type int, station_name string, address string,
        device_count int, open_time string, update_time date""",
    "feed_weather": """
        dt date, weekday int, holiday int, temp_high double, temp_low double, sky_condition int,
        precipitation double""",
    "feed_sessions": """
        session_id bigint, kwh_total string, charging_fees string, created string, ended string,
        start_hour int, end_hour int, charge_time_hrs string, weekday_text string, platform string,
        user_id bigint, station_id bigint, district string, manager_vehicle int, facility_type int,
        mon int, tues int, wed int, thurs int, fri int, sat int, sun int""",
    "feed_snapshots": """
        station_id bigint, record_time timestamp_ntz, in_use int, idle int, fault int,
        charging_power_kw double, queue_count int, cum_kwh_day double""",
    "feed_bms": """
        session_id bigint, record_time timestamp_ntz, soc double, pack_voltage_v double,
        charge_current_a double, max_cell_voltage_v double, min_cell_voltage_v double,
        max_temperature_c double, min_temperature_c double, available_energy_kw double,
        available_capacity_ah double""",
    "public_orders": """
        station_id string, pile_id string, charge_start_time bigint, charge_end_time bigint,
        total_elec_kwh double, total_fee double, rated_gun_power_kw double, transaction_date date""",
    "public_sites": """
        station_id string, geocoding string, construction_site string, station_total_power_kw double,
        piles_num double, dc_piles_num double, ac_piles_num double, charging_gun_num double""",
    "portal_lines": "line_id bigint, json_text string",
    "app_stations": """
        station_id bigint, station_name string, address string, longitude double, latitude double,
        price decimal(12,2), create_time timestamp_ntz,
        piles array<struct<code: string, pile_type: int, power_kw: double, status: int,
                           total_count: int, total_duration: int>>,
        price_rules array<struct<band: int, start_time: string, end_time: string,
                                 price: decimal(12,2), service_fee: decimal(12,2)>>""",
    "app_users": """
        user_id bigint, phone string, phone_masked string, nickname string, avatar string,
        balance decimal(18,2), status int, register_time timestamp_ntz,
        vehicles array<struct<plate_number: string, brand_model: string, energy_type: string,
                              battery_capacity: double, is_default: int, create_time: timestamp_ntz>>,
        recharges array<struct<amount: decimal(12,2), balance_after: decimal(12,2),
                               create_time: timestamp_ntz>>""",
    "app_orders": """
        order_id bigint, user_id bigint, station_id bigint, pile_no int, start_time timestamp_ntz,
        end_time timestamp_ntz, energy decimal(12,3), amount decimal(12,2), status int,
        freeze_amount decimal(12,2), target_type int, target_value decimal(12,2),
        price_snapshot decimal(12,3), finish_type int, cancel_reason string,
        refund_amount decimal(12,2), sim_minutes int""",
    "app_reservations": """
        reservation_id bigint, user_id bigint, station_id bigint, pile_no int, kind int,
        create_time timestamp_ntz, assign_time timestamp_ntz, expire_time timestamp_ntz,
        reserve_date date, reserve_start string, reserve_end string, status int, remind_sent int""",
}

FEED_TABLES = {
    "station": "feed_stations",
    "weather": "feed_weather",
    "session": "feed_sessions",
    "snapshot": "feed_snapshots",
    "bms": "feed_bms",
}


def get_schema(table: str) -> StructType:
    """Return a table's declared schema."""
    return StructType.fromDDL(SCHEMAS[table])


def file_name(table: str) -> str:
    """Return a table's file name within an input directory."""
    return f"{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` (a file or directory) using its declared schema.

    A directory that holds only changed tables falls back to the base directory given in ``based_on.json``.
    Any of these tables may have a hot key, so skew join handling is enabled unless the session disables it.
    """
    set_defaults(spark, SKEW_JOIN_CONF)
    fs = FileSystem(spark, data_dir)
    path = f"{data_dir}/{file_name(table)}"
    base_pointer = f"{data_dir}/{BASED_ON}.json"
    if fs.exists(base_pointer) and not fs.exists(path):
        return read_table(spark, fs.read_json(base_pointer), table)
    return spark.read.schema(SCHEMAS[table]).parquet(path)
