"""Streaming jobs for public orders, app orders and app reservations."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, timestamp_add
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wattshed.booking.reservations import with_deadlines
from wattshed.city.orders import IDENTITY
from wattshed.functions.clock import DAY, datetime_to_bucket, time_bucket, time_literal
from wattshed.functions.numbers import ENERGY, MONEY_TYPE, total
from wattshed.operators.frames import records_to_df, union_all
from wattshed.runtime import run_concurrently
from wattshed.sources.tables import get_schema
from wattshed.streaming.runner import StreamJob, cached, deduplicate_stream
from wattshed.streaming.tables import (
    NULL_DATE_PARTITION,
    AppendTable,
    UpsertTable,
    epoch_day_partition,
)

VISIT_GAP_SECONDS = 30 * 60
USER_BUCKET = "pmod(xxhash64(user_id), 32)"
NOTICES = ("timeout", "no_show", "remind")


class DistinctOrders(StreamJob):
    """Store each public order exactly once, regardless of redelivery or late arrival."""

    source = "public_orders"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.identity = StructType(
            [field for field in get_schema(self.source) if field.name in IDENTITY]
        )
        self.orders = AppendTable(spark, f"{folder}/orders", self.identity.toDDL())

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        new_orders = deduplicate_stream(stream.select(*self.identity.names))
        return new_orders.writeStream.outputMode("update").foreachBatch(
            self.orders.append
        )

    def result(self) -> DataFrame:
        return self.orders.read()


def merge_visits(intervals: DataFrame) -> DataFrame:
    """Sessionize each user's orders and existing visits, merging those at most 30 minutes apart.

    Intervals that start in the same 30-minute bucket always merge, so they are pre-aggregated before the shuffle.
    This limits the window's input to 48 rows per user per day, even for fleet accounts.
    """
    agg_exprs = [
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("orders").alias("orders"),
        total("energy_kwh", ENERGY).alias("energy_kwh"),
        total("amount").alias("amount"),
    ]
    user_window = Window.partitionBy("user_id").orderBy("visit_start")
    prev_max_end = F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy("user_id", time_bucket("visit_start", VISIT_GAP_SECONDS))
        .agg(*agg_exprs)
        .withColumn(
            "opens",
            col("visit_start")
            > timestamp_add("SECOND", lit(VISIT_GAP_SECONDS), prev_max_end),
        )
        .withColumn("visit_no", count_if("opens").over(user_window))
        .groupBy("user_id", "visit_no")
        .agg(*agg_exprs)
        .drop("visit_no")
    )


class UserVisits(StreamJob):
    """Sessionize each user's orders into visits.

    A session window would be finalized once the watermark passed it. Instead, a late order is
    merged with the user's existing visits, and the superseded visits are deleted. Visits are
    partitioned by a hash of the user ID, and each partition's lookback is bounded by its earliest new order.
    """

    source = "app_orders"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"""user_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, orders bigint,
                      energy_kwh {ENERGY}, amount {MONEY_TYPE}"""
        self.visits = UpsertTable(
            spark,
            f"{folder}/visits",
            schema,
            ["user_id", "visit_start"],
            expr(USER_BUCKET),
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        intervals = stream.filter("start_time is not null").selectExpr(
            "user_id",
            "start_time as visit_start",
            "greatest(start_time, end_time) as visit_end",
            "1L as orders",
            "energy as energy_kwh",
            "amount",
        )
        return intervals.writeStream.foreachBatch(self.merge)

    def merge(self, intervals: DataFrame, batch_id: int) -> None:
        """Merge a batch's orders into the stored visits, writing only the visits that change."""
        # A visit changes only by gaining orders, so these columns are enough to detect changes.
        compare_cols = ["user_id", "visit_start", "orders"]
        lookback_date = expr(
            f"string(date(timestampadd(SECOND, {-VISIT_GAP_SECONDS}, min(visit_start))))"
        )
        partition_filters = defaultdict(set)
        for bucket, day in (
            intervals.groupBy(expr(USER_BUCKET)).agg(lookback_date).collect()
        ):
            partition_filters[f"visit_end >= timestamp_ntz'{day}'"].add(bucket)
        with cached(
            self.visits.read(
                batch_id, intervals.select("user_id").distinct(), partition_filters
            )
        ) as existing:
            with cached(merge_visits(union_all([existing, intervals]))) as merged:
                self.visits.upsert(
                    merged.join(existing, compare_cols, "left_anti"),
                    batch_id,
                    deleted=existing.join(merged, compare_cols, "left_anti"),
                )

    def result(self) -> DataFrame:
        return self.visits.read()


class ReservationTimers(StreamJob):
    """Emit reminders and expiry notices as the stream's event time reaches their deadlines.

    Spark's event-time timers drop late rows, so the pending timers and the event-time clock
    are stored in tables instead. A batch reads only the day partitions from the previous to the current event time.
    """

    source = "app_reservations"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "reservation_id bigint, notice string, user_id bigint, due_time timestamp_ntz"
        key_cols = ["reservation_id", "notice"]
        self.notices = UpsertTable(spark, f"{folder}/notices", schema, key_cols)
        self.pending = UpsertTable(
            spark,
            f"{folder}/pending",
            schema,
            [*key_cols, "due_time"],
            epoch_day_partition("due_time"),
        )
        self.clock = UpsertTable(spark, f"{folder}/clock", "now timestamp_ntz", [])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return with_deadlines(stream).writeStream.foreachBatch(self.advance)

    def advance(self, batch: DataFrame, batch_id: int) -> None:
        """Advance the event-time clock, fire the timers that are due, and store the rest as pending."""
        stored_clock = self.clock.read(batch_id).selectExpr("now", "now as before")
        event_times = union_all(
            [
                stored_clock,
                batch.selectExpr("greatest(create_time, assign_time) as now"),
            ]
        )
        previous_time, current_time = event_times.agg(
            F.max("before"), F.max("now")
        ).first()
        first_day, last_day = (
            datetime_to_bucket(ts, DAY) if ts else NULL_DATE_PARTITION
            for ts in (previous_time, current_time)
        )
        is_due = coalesce(col("due_time") <= time_literal(current_time), lit(False))
        deadlines = ", ".join(f"'{notice}', {notice}_at" for notice in NOTICES)
        timers = batch.selectExpr(
            "reservation_id",
            "user_id",
            f"stack({len(NOTICES)}, {deadlines}) as (notice, due_time)",
        )
        new_timers = timers.filter("due_time is not null")
        due_timers = self.pending.read(
            batch_id, within={"true": range(first_day, last_day + 1)}
        ).filter(is_due)
        run_concurrently(
            self.spark,
            lambda: self.notices.upsert(
                union_all([due_timers, new_timers.filter(is_due)]), batch_id
            ),
            lambda: self.pending.upsert(
                new_timers.filter(~is_due), batch_id, deleted=due_timers
            ),
            lambda: self.clock.upsert(
                records_to_df(self.spark, [{"now": current_time}], "now timestamp_ntz"),
                batch_id,
            ),
        )

    def result(self) -> DataFrame:
        return self.notices.read()
