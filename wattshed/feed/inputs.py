"""Read and validate the raw feed, and expose the accepted rows to downstream jobs."""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wattshed.feed import checks
from wattshed.operators.rules import flag_duplicates, repeated_keys
from wattshed.runtime import ResultCache, run_concurrently, materialize
from wattshed.sources.delivery import read_raw, with_provenance
from wattshed.sources.lake import Lake
from wattshed.sources.tables import FEED_TABLES, read_table

WEATHER_VALUE_COLUMNS = (
    "temp_high",
    "temp_low",
    "precipitation",
    "holiday",
    "sky_condition",
)
STATION_COLUMNS = (
    "station_id",
    "station_name",
    "district",
    "facility_type",
    "device_count",
)
SESSION_COLUMNS = (
    *("session_id", "user_id", "station_id", "district", "created", "ended"),
    *("kwh_total", "charging_fees", "duration_seconds", "average_power_kw"),
)
SNAPSHOT_COLUMNS = (
    *(
        "station_id",
        "record_time",
        "device_count",
        "in_use",
        "idle",
        "fault",
        "fault_raw",
    ),
    *("queue_count", "charging_power_kw", "telemetry_kwh", "cum_kwh_day"),
)


class CleanFeed(NamedTuple):
    """The accepted rows that load tables, reports and forecasts are built from."""

    stations: DataFrame
    weather: DataFrame
    sessions: DataFrame
    snapshots: DataFrame


class RawFeed:
    """Lazy reader and validator for the five raw tables.

    Results shared by several checks are cached. Duplicate keys are computed from the key columns
    alone and materialized; as long as there are few, Spark broadcasts them and avoids shuffling the rows.
    """

    def __init__(self, spark: SparkSession, reader: Callable[[str], DataFrame]) -> None:
        self.spark = spark
        self._read = reader
        self._once = ResultCache()

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> RawFeed:
        """Create a feed from the Parquet tables in ``data_dir``."""
        return cls(
            spark,
            lambda table: with_provenance(
                read_table(spark, data_dir, FEED_TABLES[table])
            ),
        )

    @classmethod
    def from_lake(cls, lake: Lake) -> RawFeed:
        """Create a feed from the lake's raw layer.

        The checks scan each table several times, so tables are materialized to parse the CSV,
        and the session amounts and timestamps, only once.
        """

        def read_and_materialize(table: str) -> DataFrame:
            raw_df = read_raw(lake, table)
            return materialize(
                checks.typed_sessions(raw_df) if table == "session" else raw_df
            )

        return cls(lake.spark, read_and_materialize)

    def raw(self, table: str) -> DataFrame:
        """Return an unvalidated table with its ``raw_values`` and ``source_file`` columns."""
        return self._once(("raw", table), lambda: self._read(table))

    def checked(self, table: str) -> DataFrame:
        """Return every row of a table with ``quality_flags``, ``accepted`` and any corrected values."""
        return self._once(("checked", table), lambda: self._check(table))

    def stations(self) -> DataFrame:
        """Return the accepted stations."""
        return self._once(
            "stations", lambda: materialize(self._accepted("station", STATION_COLUMNS))
        )

    def weather(self) -> DataFrame:
        """Return the accepted daily weather records."""
        return self._once(
            "weather",
            lambda: materialize(
                self._accepted("weather", ("dt", *WEATHER_VALUE_COLUMNS))
            ),
        )

    def sessions(self, stored: bool = True) -> DataFrame:
        """Return the accepted sessions. ``stored`` materializes them to avoid reparsing on repeated reads."""
        accepted_df = self._accepted("session", SESSION_COLUMNS)
        return (
            self._once("sessions", lambda: materialize(accepted_df))
            if stored
            else accepted_df
        )

    def snapshots(self, stored: bool = False) -> DataFrame:
        """Return the accepted snapshots. ``stored`` materializes them, which costs more than a second validation."""
        accepted_df = self._accepted("snapshot", SNAPSHOT_COLUMNS)
        return (
            self._once("snapshots", lambda: materialize(accepted_df))
            if stored
            else accepted_df
        )

    def clean(self, stored: Collection[str] = ("sessions",)) -> CleanFeed:
        """Return the accepted rows that downstream jobs need.

        ``stored`` names the large tables to materialize; use it for those that are fully scanned repeatedly.
        """
        fact_loaders = (
            lambda: self.sessions("sessions" in stored),
            lambda: self.snapshots("snapshots" in stored),
        )
        return CleanFeed(
            *run_concurrently(self.spark, self.stations, self.weather, *fact_loaders)
        )

    def _accepted(self, table: str, columns: tuple[str, ...]) -> DataFrame:
        return self.checked(table).filter("accepted").select(*columns)

    def _marked(self, table: str) -> DataFrame:
        raw_df = self.raw(table)
        duplicate_keys = repeated_keys(raw_df, checks.PRIMARY_KEYS[table])
        return flag_duplicates(
            raw_df,
            (
                duplicate_keys
                if table in ("station", "weather")
                else materialize(duplicate_keys)
            ),
        )

    def _check(self, table: str) -> DataFrame:
        check_fn, *dependency_loaders = {
            "station": (checks.check_stations,),
            "weather": (checks.check_weather,),
            "session": (
                checks.check_sessions,
                self.stations,
                lambda: self.raw("weather"),
            ),
            "snapshot": (checks.check_snapshots, self.stations),
            "bms": (
                checks.check_readings,
                self.sessions,
                lambda: materialize(checks.find_soc_drops(self.raw("bms"))),
            ),
        }[table]
        return check_fn(
            *run_concurrently(
                self.spark, lambda: self._marked(table), *dependency_loaders
            )
        )
