"""Streaming jobs for the operator's sessions and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    sequence,
    struct,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from wattshed.feed.checks import check_snapshots, typed_sessions
from wattshed.feed.load import QUARTERS_PER_HOUR, allocated
from wattshed.forecast.capacity import PEAK_SHARE
from wattshed.functions.clock import (
    QUARTER_HOUR_SECONDS,
    time_bucket,
    bucket_start,
    on_grid,
)
from wattshed.functions.numbers import finite_or_null, floor_div
from wattshed.operators.frames import null_safe_join, union_all
from wattshed.runtime import run_concurrently
from wattshed.sources.files import FileSystem
from wattshed.sources.tables import SCHEMAS
from wattshed.streaming.runner import StreamJob, cached, deduplicate_stream
from wattshed.streaming.tables import UpsertTable, epoch_day_partition

QUARTER_KEY = ("station_id", "record_time")
WINDOWS_PER_BLOCK = 24


def _affected_day_partitions(df: DataFrame) -> set[int]:
    """Return the day partitions that could contain rows sharing a key with ``df``."""
    return {
        day
        for (day,) in df.select(epoch_day_partition("record_time")).distinct().collect()
    }


class QuarterLoad(StreamJob):
    """Aggregate energy and revenue per station and quarter hour, deduplicating redelivered sessions."""

    source = "feed_sessions"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = """station_id bigint, record_time timestamp_ntz, load_kwh double, revenue double,
                     active_sessions bigint"""
        self.quarters = UpsertTable(
            spark,
            f"{folder}/quarters",
            schema,
            QUARTER_KEY,
            epoch_day_partition("record_time"),
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        sessions = (
            typed_sessions(stream)
            .select(
                "session_id",
                "station_id",
                "created",
                "ended",
                "kwh_total",
                "charging_fees",
            )
            .dropna()
            .filter("ended > created and kwh_total >= 0 and charging_fees >= 0")
        )
        return (
            deduplicate_stream(sessions)
            .writeStream.outputMode("update")
            .foreachBatch(self.add)
        )

    def add(self, sessions: DataFrame, batch_id: int) -> None:
        """Allocate a batch's new sessions to the quarter hours they overlap and upsert the totals."""
        agg_exprs = [
            F.sum(name).alias(name)
            for name in ("load_kwh", "revenue", "active_sessions")
        ]
        allocations = allocated(sessions, QUARTER_HOUR_SECONDS).withColumns(
            {
                "record_time": bucket_start(col("cell"), QUARTER_HOUR_SECONDS),
                "active_sessions": lit(1),
            }
        )
        with cached(allocations.groupBy(*QUARTER_KEY).agg(*agg_exprs)) as batch_totals:
            existing = self.quarters.read(
                batch_id,
                batch_totals.select(*QUARTER_KEY),
                {"true": _affected_day_partitions(batch_totals)},
            )
            self.quarters.upsert(
                union_all([existing, batch_totals])
                .groupBy(*QUARTER_KEY)
                .agg(*agg_exprs),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.quarters.read()


class PeakAlerts(StreamJob):
    """Alert on one-hour sliding windows in which a station's measured load exceeds 85% of its ``capacity_kwh``.

    Adjacent windows share most of their readings, so one state row holds the quarter-hour readings for a whole
    block of windows. One row per window would put four copies of every reading into a task's memory.
    """

    source = "feed_snapshots"

    def __init__(self, spark: SparkSession, folder: str, capacities: DataFrame) -> None:
        super().__init__(spark, folder)
        self.capacities = capacities.select("station_id", "capacity_kwh").dropna()
        schema = "station_id bigint, window_start timestamp_ntz, readings int, load_kwh double, capacity_kwh double"
        self.alerts = UpsertTable(
            spark, f"{folder}/alerts", schema, ["station_id", "window_start"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Keep the maximum reading per quarter hour. Duplicates then have no effect, and a window's
        # load can only increase, so an alert never has to be retracted.
        bucket = col("cell")
        offset = col("place")
        first_bucket = col("block") * WINDOWS_PER_BLOCK
        block_overlap = QUARTERS_PER_HOUR - 1
        block_ids = sequence(
            floor_div(bucket - block_overlap, WINDOWS_PER_BLOCK),
            floor_div(bucket, WINDOWS_PER_BLOCK),
        )
        max_power_exprs = (
            expr(f"max(if(place = {n}, charging_power_kw, null))")
            for n in range(WINDOWS_PER_BLOCK + block_overlap)
        )
        blocks = (
            stream.filter(
                on_grid(col("record_time"), QUARTER_HOUR_SECONDS)
                & (finite_or_null("charging_power_kw") >= 0)
            )
            .withColumn("cell", time_bucket("record_time", QUARTER_HOUR_SECONDS))
            .withColumn("block", explode(block_ids))
            .withColumn("place", bucket - first_bucket)
            .groupBy("station_id", "block")
            .agg(array(*max_power_exprs).alias("quarters_kw"))
        )
        window_readings = [
            get("quarters_kw", offset + n) for n in range(QUARTERS_PER_HOUR)
        ]
        windows = (
            blocks.join(self.capacities, "station_id")
            .withColumn("place", explode(lit(list(range(WINDOWS_PER_BLOCK)))))
            .select(
                "station_id",
                bucket_start(first_bucket + offset, QUARTER_HOUR_SECONDS).alias(
                    "window_start"
                ),
                sum(kw.isNotNull().cast("int") for kw in window_readings).alias(
                    "readings"
                ),
                (
                    sum(zeroifnull(kw) for kw in window_readings) / QUARTERS_PER_HOUR
                ).alias("load_kwh"),
                "capacity_kwh",
            )
        )
        alerts = windows.filter(
            f"readings > 0 and round(load_kwh / capacity_kwh, 6) > {PEAK_SHARE}"
        )
        return alerts.writeStream.outputMode("update").foreachBatch(self.alerts.upsert)

    def result(self) -> DataFrame:
        return self.alerts.read()


class LatestStatus(StreamJob):
    """Track each station's latest valid snapshot and write network-wide totals to ``totals.json``."""

    source = "feed_snapshots"

    def __init__(self, spark: SparkSession, folder: str, stations: DataFrame) -> None:
        super().__init__(spark, folder)
        self.stations = stations
        schema = """station_id bigint, record_time timestamp_ntz, device_count int, in_use int, idle int, fault int,
                     queue_count int, charging_power_kw double"""
        self.states = UpsertTable(spark, f"{folder}/states", schema, ["station_id"])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_snapshots = check_snapshots(
            stream.withColumn("is_repeated", lit(False)), self.stations
        ).filter("accepted")
        latest_state = F.max(
            struct(
                "record_time",
                "in_use",
                "fault_raw",
                "queue_count",
                "charging_power_kw",
                "device_count",
                "idle",
                "fault",
            )
        )
        states = (
            valid_snapshots.groupBy("station_id")
            .agg(latest_state.alias("state"))
            .select("station_id", "state.*")
            .drop("fault_raw")
        )
        return states.writeStream.outputMode("update").foreachBatch(self.store)

    def store(self, updated_states: DataFrame, batch_id: int) -> None:
        """Upsert a batch's changed states and refresh the totals."""
        self.states.upsert(updated_states, batch_id)
        totals = self.result().selectExpr(
            "sum(in_use) as busy",
            "sum(idle) as idle",
            "sum(fault) as fault",
            "max(record_time) as as_of",
        )
        FileSystem(self.spark, self.folder).write_json(
            f"{self.folder}/totals.json", totals.first().asDict()
        )

    def result(self) -> DataFrame:
        return self.states.read()


class SnapshotQuality(StreamJob):
    """Route snapshots to a clean or quarantine table. When a duplicate key arrives, its first row is rerouted."""

    source = "feed_snapshots"

    def __init__(self, spark: SparkSession, folder: str, stations: DataFrame) -> None:
        super().__init__(spark, folder)
        self.stations = stations
        schema = f"""station_id bigint, record_time timestamp_ntz, batch_id bigint, row_no bigint, is_first boolean,
                      quality_flags array<string>, in_use int, idle int, fault int,
                      raw_values struct<{SCHEMAS[self.source]}>"""
        key_cols = [*QUARTER_KEY, "batch_id", "row_no"]
        self.outputs = {
            name: UpsertTable(
                spark,
                f"{folder}/{name}",
                schema,
                key_cols,
                epoch_day_partition("record_time"),
            )
            for name in ("clean", "quarantine")
        }

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.route)

    def route(self, batch: DataFrame, batch_id: int) -> None:
        """Validate and route a batch together with the existing rows that share its keys.

        One row per key is marked ``is_first``. Lookups read only that row, regardless of the number of duplicates.
        """
        incoming = batch.selectExpr(
            *QUARTER_KEY,
            "struct(*) as raw_values",
            f"{batch_id}L as batch_id",
            "monotonically_increasing_id() as row_no",
        )
        keys = batch.select(*QUARTER_KEY).distinct()
        partition_filters = {"is_first": _affected_day_partitions(batch)}
        existing = union_all(
            table.read(batch_id, keys, partition_filters)
            for table in self.outputs.values()
        )
        with cached(incoming), cached(existing), cached(
            self._checked(incoming, existing)
        ) as validated:
            accepted, rejected = (
                validated.filter(predicate).drop("accepted")
                for predicate in ("accepted", "not accepted")
            )
            rerouted = rejected.filter(f"batch_id < {batch_id}")
            run_concurrently(
                self.spark,
                lambda: self.outputs["clean"].upsert(
                    accepted, batch_id, deleted=rerouted
                ),
                lambda: self.outputs["quarantine"].upsert(rejected, batch_id),
            )

    def _checked(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        row_id = struct("batch_id", "row_no")
        duplicate_keys = (
            union_all([incoming, existing])
            .groupBy(*QUARTER_KEY)
            .agg(expr("count(*) > 1 as is_repeated"), F.min(row_id).alias("first_id"))
            .filter("is_repeated")
        )
        previously_unique = existing.filter(
            "not array_contains(quality_flags, 'duplicate')"
        )
        snapshots = union_all([incoming, previously_unique]).select(
            "raw_values.*", "raw_values", "batch_id", "row_no"
        )
        validated = check_snapshots(
            null_safe_join(snapshots, duplicate_keys, QUARTER_KEY), self.stations
        )
        return validated.withColumn(
            "is_first", coalesce("first_id", row_id) == row_id
        ).select(*existing.columns, "accepted")

    def result(self) -> DataFrame:
        return union_all(
            table.read().selectExpr(
                *QUARTER_KEY,
                f"'{name}' as destination",
                "quality_flags",
                "in_use",
                "idle",
                "fault",
            )
            for name, table in self.outputs.items()
        )
