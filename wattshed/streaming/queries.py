"""Query functions that run the streaming jobs given a SparkSession and an input directory.

Each replays its entire source table as a stream, in several micro-batches and across a restart,
and returns the job's stored output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattshed.config import DEFAULT_SETTINGS, Settings
from wattshed.feed.inputs import RawFeed
from wattshed.runtime import materialize, new_scratch_path
from wattshed.sources.tables import read_table
from wattshed.streaming.feed_streams import (
    LatestStatus,
    PeakAlerts,
    QuarterLoad,
    SnapshotQuality,
)
from wattshed.streaming.order_streams import (
    DistinctOrders,
    ReservationTimers,
    UserVisits,
)
from wattshed.streaming.runner import StreamJob


def _replay(
    job_cls: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    *static_tables: DataFrame,
) -> DataFrame:
    job = job_cls(spark, new_scratch_path(spark, "stream"), *static_tables)
    return job.replay(
        read_table(spark, data_dir, job.source), settings.stream_partitions
    )


def stream_quarter_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally aggregate quarter-hour energy and revenue per station as settled sessions arrive."""
    return _replay(QuarterLoad, spark, data_dir, settings)


def stream_snapshot_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Route incoming snapshots to a clean or quarantine table."""
    return _replay(
        SnapshotQuality,
        spark,
        data_dir,
        settings,
        RawFeed.from_tables(spark, data_dir).stations(),
    )


def stream_latest_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest charger state for each station."""
    return _replay(
        LatestStatus,
        spark,
        data_dir,
        settings,
        RawFeed.from_tables(spark, data_dir).stations(),
    )


def stream_order_dedup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ingest and deduplicate public orders so that each is stored exactly once."""
    return _replay(DistinctOrders, spark, data_dir, settings)


def stream_user_visits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sessionize each user's orders into visits separated by inactivity gaps."""
    return _replay(UserVisits, spark, data_dir, settings)


def stream_reservation_timers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the reminders and expiry notices due as of the stream's latest event time."""
    return _replay(ReservationTimers, spark, data_dir, settings)
