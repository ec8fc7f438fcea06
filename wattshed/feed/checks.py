"""Data quality rules for the five feed tables, and corrections applied to accepted rows.

Each ``check_*`` function keeps every row and adds ``quality_flags`` and ``accepted``. It requires
the ``is_repeated`` column from ``operators.rules.flag_duplicates``. Non-finite numbers are treated as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, try_divide, weekday, when

from wattshed.functions.clock import HOUR, QUARTER_HOUR_SECONDS, epoch_seconds, on_grid
from wattshed.functions.numbers import finite_or_null
from wattshed.functions.parsing import parse_iso_time, parse_number
from wattshed.operators.ordering import with_previous
from wattshed.operators.rules import Rule, any_blank, flag_rows
from wattshed.sources.tables import FEED_TABLES, get_schema

PRIMARY_KEYS = {
    "station": ("station_id",),
    "weather": ("dt",),
    "session": ("session_id",),
    "snapshot": ("station_id", "record_time"),
    "bms": ("session_id", "record_time"),
}
WEEKDAY_FLAG_COLUMNS = ("mon", "tues", "wed", "thurs", "fri", "sat", "sun")
SESSION_AMOUNT_COLUMNS = ("kwh_total", "charging_fees", "charge_time_hrs")
SESSION_TIME_COLUMNS = ("created", "ended")

REQUIRED_RULE = Rule("required", "has_blank")
DUPLICATE_RULE = Rule("duplicate", "is_repeated")
WEEKDAY_FLAG_MISMATCH = " or ".join(
    f"{flag_col} != int(weekday(created) = {day})"
    for day, flag_col in enumerate(WEEKDAY_FLAG_COLUMNS)
)

RULES = {
    "station": (
        REQUIRED_RULE,
        DUPLICATE_RULE,
        Rule(
            "station_domain", "facility_type not between 1 and 4 or device_count <= 0"
        ),
    ),
    "weather": (
        REQUIRED_RULE,
        DUPLICATE_RULE,
        Rule(
            "weather_domain",
            "holiday not in (0, 1) or sky_condition not between 0 and 4 or temp_high < temp_low or precipitation < 0",
        ),
        Rule("weekday", "weekday != weekday(dt)", "WARN", "fix"),
    ),
    "session": (
        REQUIRED_RULE,
        DUPLICATE_RULE,
        Rule("foreign_key", "station_type is null or weather_day is null"),
        Rule(
            "session_domain",
            "ended <= created or kwh_total < 0 or charging_fees < 0 or charge_time_hrs <= 0",
        ),
        Rule(
            "dimension_mismatch",
            "facility_type != station_type or district != station_district",
        ),
        Rule(
            "duration",
            "abs(duration_seconds - charge_time_hrs * 3600) > 72",
            "WARN",
            "fix",
        ),
        Rule("weekday_onehot", WEEKDAY_FLAG_MISMATCH, "WARN", "fix"),
        Rule("cross_midnight", "date(created) != date(ended)", "INFO", "keep"),
    ),
    "snapshot": (
        REQUIRED_RULE,
        DUPLICATE_RULE,
        Rule("foreign_key", "device_count is null"),
        Rule(
            "snapshot_domain",
            "least(in_use, idle, fault, queue_count, charging_power_kw) < 0 or in_use > device_count or not on_grid",
        ),
        Rule(
            "capacity_conflict",
            "bigint(in_use) + idle + fault != device_count",
            "WARN",
            "fix",
        ),
        Rule("zero_cumulative", "cum_kwh_day = 0", "INFO", "disable"),
    ),
    "bms": (
        REQUIRED_RULE,
        DUPLICATE_RULE,
        Rule("foreign_key", "created is null"),
        Rule(
            "bms_range",
            """soc not between 0 and 100 or max_cell_voltage_v < min_cell_voltage_v
               or max_temperature_c < min_temperature_c or record_time not between created and ended""",
        ),
        Rule("soc_decrease", "soc < previous_soc", "WARN", "alert"),
        Rule("negative_current", "charge_current_a < 0", "INFO", "keep"),
    ),
}


def _with_blank_flag(df: DataFrame, table: str) -> DataFrame:
    finite_cols = {
        name: finite_or_null(name)
        for name, data_type in df.dtypes
        if data_type == "double"
    }
    return df.withColumns(finite_cols).withColumn(
        "has_blank", any_blank(df, get_schema(FEED_TABLES[table]).names)
    )


def _null_unless_accepted(**values: Column) -> dict[str, Column]:
    return {name: when(col("accepted"), value) for name, value in values.items()}


def typed_sessions(sessions: DataFrame) -> DataFrame:
    """Parse any session amount and timestamp columns that are still strings; unparseable values become null."""
    amounts = {
        name: parse_number(col(name), "decimal(18,6)")
        for name in SESSION_AMOUNT_COLUMNS
    }
    times = {name: parse_iso_time(col(name)) for name in SESSION_TIME_COLUMNS}
    dtypes = dict(sessions.dtypes)
    return sessions.withColumns(
        {
            name: value
            for name, value in (amounts | times).items()
            if dtypes[name] == "string"
        }
    )


def check_stations(stations: DataFrame) -> DataFrame:
    """Validate stations against their data quality rules."""
    return flag_rows(_with_blank_flag(stations, "station"), RULES["station"]).drop(
        "has_blank", "is_repeated"
    )


def check_weather(weather: DataFrame) -> DataFrame:
    """Validate daily weather rows and recompute ``weekday``, keeping the original value as ``weekday_raw``."""
    return (
        flag_rows(_with_blank_flag(weather, "weather"), RULES["weather"])
        .withColumns({"weekday_raw": col("weekday"), "weekday": weekday("dt")})
        .drop("has_blank", "is_repeated")
    )


def check_sessions(
    sessions: DataFrame, stations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Validate sessions against the accepted ``stations`` and the dates that have any ``weather`` row.

    Duration, average power and weekday are derived for accepted sessions. The one-hot weekday
    columns are recomputed, and the original values are kept as ``<column>_raw``.
    """
    station_lookup = stations.selectExpr(
        "station_id", "facility_type as station_type", "district as station_district"
    )
    weather_days = weather.selectExpr("dt as weather_day").distinct()
    duration = col("duration_seconds")
    enriched = (
        _with_blank_flag(typed_sessions(sessions), "session")
        .join(station_lookup, "station_id", "left")
        .join(weather_days, expr("date(created) = weather_day"), "left")
        .withColumn(
            "duration_seconds", epoch_seconds("ended") - epoch_seconds("created")
        )
    )
    derived_cols = _null_unless_accepted(
        duration_seconds=duration,
        average_power_kw=try_divide(col("kwh_total").cast("double") * HOUR, duration),
        weekday=weekday("created"),
    )
    for day, flag_col in enumerate(WEEKDAY_FLAG_COLUMNS):
        derived_cols |= {
            f"{flag_col}_raw": expr(flag_col),
            flag_col: expr(f"int(weekday(created) = {day})"),
        }
    return (
        flag_rows(enriched, RULES["session"])
        .withColumns(derived_cols)
        .drop(
            "has_blank",
            "is_repeated",
            "station_type",
            "station_district",
            "weather_day",
        )
    )


def check_snapshots(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Validate snapshots and correct accepted rows so their charger counts sum to the station's ``device_count``.

    ``in_use`` takes precedence, then ``fault``; the remainder is ``idle``. The original counts are kept
    as ``idle_raw`` and ``fault_raw``. Also supports streaming DataFrames.
    """
    enriched = (
        _with_blank_flag(snapshots, "snapshot")
        .withColumn("on_grid", on_grid(col("record_time"), QUARTER_HOUR_SECONDS))
        .join(stations.select("station_id", "device_count"), "station_id", "left")
    )
    corrected_cols = _null_unless_accepted(
        fault=expr("least(fault, device_count - in_use)"),
        idle=expr("greatest(device_count - in_use - fault, 0)"),
        telemetry_kwh=col("charging_power_kw") * (QUARTER_HOUR_SECONDS / HOUR),
    )
    return (
        flag_rows(enriched, RULES["snapshot"])
        .withColumns(
            {"idle_raw": col("idle"), "fault_raw": col("fault")} | corrected_cols
        )
        .drop("has_blank", "is_repeated", "on_grid")
    )


def find_soc_drops(readings: DataFrame) -> DataFrame:
    """Find each session's timestamps with a state of charge below ``previous_soc``, the prior timestamp's maximum."""
    soc_ranges = (
        readings.filter("session_id is not null and record_time is not null")
        .groupBy(*PRIMARY_KEYS["bms"])
        .agg(
            F.max(finite_or_null("soc")).alias("highest"),
            F.min(finite_or_null("soc")).alias("lowest"),
        )
    )
    with_previous_soc = with_previous(
        soc_ranges, "highest", "record_time", ["session_id"], "previous_soc"
    )
    return with_previous_soc.filter("lowest < previous_soc").select(
        *PRIMARY_KEYS["bms"], "previous_soc"
    )


def check_readings(
    readings: DataFrame, sessions: DataFrame, falls: DataFrame
) -> DataFrame:
    """Validate battery readings against the accepted ``sessions`` and ``falls``, the output of ``find_soc_drops``."""
    enriched = (
        _with_blank_flag(readings.withColumn("as_read", struct("soc")), "bms")
        .join(sessions.select("session_id", "created", "ended"), "session_id", "left")
        .join(falls, list(PRIMARY_KEYS["bms"]), "left")
    )
    derived_cols = _null_unless_accepted(
        charge_current_abs_a=F.abs("charge_current_a"),
        available_energy_kwh=col("available_energy_kw"),
    )
    return (
        flag_rows(enriched, RULES["bms"])
        .withColumns(derived_cols | {"soc": col("as_read.soc")})
        .drop("has_blank", "is_repeated", "as_read", "created", "ended", "previous_soc")
    )
