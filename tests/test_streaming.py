"""Tests for late data, duplicates, crashes and restarts. Each batch is processed by a newly started query."""

import math
import re
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    at,
    local_path,
    create_df,
    create_input_df,
    collect_sorted_tuples,
)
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
from wattshed.streaming.tables import AppendTable, UpsertTable

SNAPSHOT = {
    "station_id": 1,
    "in_use": 1,
    "idle": 3,
    "fault": 0,
    "charging_power_kw": 7.0,
    "queue_count": 0,
    "cum_kwh_day": 1.0,
}


@pytest.fixture
def stations(spark):
    return create_df(spark, "station_id bigint, device_count int", (1, 4))


def resume(job):
    job.start(f"{job.folder}/inbox").awaitTermination()
    return job.result()


def process_batch(job, *rows):
    create_input_df(job.spark, job.source, *rows).coalesce(1).write.mode(
        "append"
    ).parquet(f"{job.folder}/inbox")
    return resume(job)


def inject_write_failure(monkeypatch, table, after_writing, method="upsert"):
    """Make the table's next write fail, either before or after its rows are written."""
    original_write = getattr(table, method)

    def fail_write(*args, **kwargs):
        monkeypatch.undo()
        if after_writing:
            original_write(*args, **kwargs)
        raise OSError("the machine went away")

    monkeypatch.setattr(table, method, fail_write)


@pytest.fixture
def divisions_read(monkeypatch):
    """Record the ``division`` partitions that micro-batches read."""
    original_read = AppendTable.read
    partitions_read = set()

    def spy_read(table, before_batch=None, divisions=None):
        df = original_read(table, before_batch, divisions)
        if before_batch is not None:
            partitions_read.update(
                int(partition)
                for file in df.inputFiles()
                for partition in re.findall(r"division=(\d+)", file)
            )
        return df

    monkeypatch.setattr(AppendTable, "read", spy_read)
    return partitions_read


def day_number(day):
    return (date(2026, 7, day) - date(1970, 1, 1)).days


def test_upsert_table_handles_updates_deletes_retries_and_compaction(spark, tmp_path):
    schema = "k int, v string"
    table = UpsertTable(spark, str(tmp_path), schema, ["k"], merge_every=2)
    assert collect_sorted_tuples(table.read()) == []
    table.upsert(create_df(spark, schema, (1, "a"), (2, "b"), (None, "c")), 0)
    table.upsert(create_df(spark, schema, (9, "first attempt")), 1)
    table.upsert(
        create_df(spark, schema, (1, None)),
        1,
        deleted=create_df(spark, "k int", (1,), (2,)),
    )
    assert collect_sorted_tuples(table.read()) == [(None, "c"), (1, None)]
    table.upsert(create_df(spark, schema, (3, "d")), 2)
    assert collect_sorted_tuples(table.read()) == [(None, "c"), (1, None), (3, "d")]
    table.upsert(create_df(spark, schema), 3, deleted=create_df(spark, "k int", (1,)))
    assert collect_sorted_tuples(table.read()) == [(None, "c"), (3, "d")]
    assert len({local_path(file).parent for file in table.read().inputFiles()}) == 1
    assert spark.read.parquet(*table.read().inputFiles()).count() == 2
    lookup_keys_df = create_df(spark, "k int", (None,), (2,))
    assert collect_sorted_tuples(
        table.read(before_batch=1, matching=lookup_keys_df)
    ) == [(None, "c"), (2, "b")]


def test_crash_after_batch_write_does_not_double_count_energy(
    spark, tmp_path, monkeypatch
):
    job = QuarterLoad(spark, str(tmp_path))
    session = {
        "session_id": 1,
        "station_id": 1,
        "created": "2026-07-04 23:50:00",
        "ended": "2026-07-05 00:20:00",
        "kwh_total": "30",
        "charging_fees": "3",
    }
    inject_write_failure(monkeypatch, job.quarters, after_writing=True)
    with pytest.raises(StreamingQueryException):
        process_batch(job, session)
    resume(job)
    quarter_load_df = process_batch(
        job,
        session | {"kwh_total": " 30.0 "},
        session | {"session_id": 2, "ended": "2026-07-05 00:00:00"},
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            quarter_load_df, "record_time", "load_kwh", "active_sessions"
        )
    ] == [(40, 2), (15, 1), (5, 1)]


def test_late_duplicate_quarantines_clean_row_despite_crash(
    spark, tmp_path, stations, monkeypatch
):
    job = SnapshotQuality(spark, str(tmp_path), stations)
    valid_row = SNAPSHOT | {"record_time": at("2026-07-04 12:00")}
    null_time_row = SNAPSHOT
    assert collect_sorted_tuples(
        process_batch(job, valid_row, null_time_row), "destination", "quality_flags"
    ) == [
        ("clean", []),
        ("quarantine", ["required"]),
    ]
    inject_write_failure(monkeypatch, job.outputs["quarantine"], after_writing=False)
    with pytest.raises(StreamingQueryException):
        process_batch(job, valid_row, null_time_row)
    resume(job)
    routed_rows = collect_sorted_tuples(
        process_batch(job, valid_row), "destination", "quality_flags", "idle"
    )
    assert (
        routed_rows
        == [("quarantine", ["duplicate"], None)] * 3
        + [("quarantine", ["required", "duplicate"], None)] * 2
    )


def test_older_snapshot_does_not_overwrite_newer_state(spark, tmp_path, stations):
    job = LatestStatus(spark, str(tmp_path), stations)
    process_batch(
        job, SNAPSHOT | {"record_time": at("2026-07-04 12:00"), "in_use": 3, "fault": 2}
    )
    status_df = process_batch(
        job,
        SNAPSHOT | {"record_time": at("2026-07-01 12:00")},
        SNAPSHOT | {"record_time": at("2026-07-05 12:01")},
    )
    assert collect_sorted_tuples(
        status_df, "record_time", "in_use", "idle", "fault"
    ) == [(at("2026-07-04 12:00"), 3, 0, 1)]
    assert (
        (tmp_path / "totals.json")
        .read_text()
        .startswith('{"busy": 3, "idle": 0, "fault": 1')
    )


@pytest.mark.parametrize("first", ["2026-07-04 00:00", "1969-12-31 10:15"])
def test_sliding_windows_share_state_and_handle_late_and_duplicate_readings(
    spark, tmp_path, first
):
    def get_timestamp(quarter_index):
        return at(first) + timedelta(minutes=15 * quarter_index)

    def build_snapshots(power_by_quarter):
        return [
            SNAPSHOT | {"record_time": get_timestamp(n), "charging_power_kw": kw}
            for n, kw in power_by_quarter.items()
        ]

    job = PeakAlerts(
        spark,
        str(tmp_path),
        create_df(spark, "station_id bigint, capacity_kwh double", (1, 10.0)),
    )
    initial_kw = {n: float(n * 7 % 23) for n in range(96) if n % 5}
    late_kw = {n: float(40 - n * 11 % 41) for n in range(0, 96, 3)}
    create_input_df(spark, job.source, *build_snapshots(initial_kw)).write.parquet(
        f"{job.folder}/inbox"
    )
    query = job.start(f"{job.folder}/inbox")
    query.awaitTermination()

    max_kw = {
        n: max(initial_kw.get(n, 0), late_kw.get(n, 0)) for n in initial_kw | late_kw
    }
    expected = []
    for start in range(-3, 96):
        readings = [max_kw[n] for n in range(start, start + 4) if n in max_kw]
        if sum(readings) / 4 > 8.5:
            expected.append((get_timestamp(start), len(readings), sum(readings) / 4))
    assert (
        collect_sorted_tuples(
            process_batch(job, *build_snapshots(late_kw)),
            "window_start",
            "readings",
            "load_kwh",
        )
        == expected
    )
    assert (
        sum(batch.stateOperators[0].numRowsUpdated for batch in query.recentProgress)
        == 5
    )


def test_duplicate_orders_are_stored_exactly_once_despite_crash(
    spark, tmp_path, monkeypatch
):
    job = DistinctOrders(spark, str(tmp_path))
    orders = [
        {},
        {"charge_start_time": 1},
        {"charge_start_time": 2},
        {"total_fee": 0.0},
        {"total_fee": math.nan},
    ]
    inject_write_failure(monkeypatch, job.orders, after_writing=True, method="append")
    with pytest.raises(StreamingQueryException):
        process_batch(job, *orders, *orders)
    assert resume(job).count() == len(orders)
    assert process_batch(
        job, *orders, {"total_fee": -0.0}, {"rated_gun_power_kw": 7.0}
    ).count() == len(orders)


def test_late_order_merges_two_visits(spark, tmp_path):
    def build_order(start, end):
        return {
            "user_id": 1,
            "start_time": at(f"2026-07-04 {start}"),
            "end_time": end and at(f"2026-07-04 {end}"),
            "amount": Decimal(1),
        }

    job = UserVisits(spark, str(tmp_path))
    assert (
        process_batch(
            job,
            build_order("10:00", "10:30"),
            build_order("12:00", None),
            build_order("12:30:00.000001", "09:00"),
        ).count()
        == 3
    )
    visits = collect_sorted_tuples(
        process_batch(job, build_order("09:00", "11:30")),
        "visit_start",
        "visit_end",
        "orders",
        "amount",
    )
    assert (
        visits[0] == (at("2026-07-04 09:00"), at("2026-07-04 12:00"), 3, 3)
        and len(visits) == 2
    )


def test_timers_fire_on_event_time_across_restarts(spark, tmp_path):
    job = ReservationTimers(spark, str(tmp_path))
    appointment = {
        "kind": 1,
        "status": 0,
        "remind_sent": 0,
        "reserve_date": date(2026, 7, 4),
        "reserve_start": "10:00",
        "reserve_end": "11:00",
    }
    assert process_batch(job, appointment | {"reservation_id": 1}).isEmpty()
    assert collect_sorted_tuples(
        process_batch(
            job, {"reservation_id": 2, "assign_time": at("2026-07-04 09:50")}
        ),
        "reservation_id",
        "notice",
    ) == [(1, "remind")]
    late_reservation = {
        "reservation_id": 3,
        "kind": 0,
        "status": 1,
        "create_time": at("2026-07-01"),
        "expire_time": at("2026-07-04 09:00"),
    }
    assert collect_sorted_tuples(
        process_batch(job, late_reservation), "reservation_id", "notice"
    ) == [(1, "remind"), (3, "timeout")]
    assert collect_sorted_tuples(
        job.pending.read(), "reservation_id", "notice", "due_time"
    ) == [(1, "no_show", at("2026-07-04 11:15"))]


def test_very_late_session_reads_only_its_date_partition(
    spark, tmp_path, divisions_read
):
    def build_sessions(session_id, days):
        base_session = {
            "session_id": session_id,
            "station_id": 1,
            "kwh_total": "1",
            "charging_fees": "1",
        }
        return [
            base_session
            | {"created": f"2026-07-{day} 10:00:00", "ended": f"2026-07-{day} 10:15:00"}
            for day in days
        ]

    job = QuarterLoad(spark, str(tmp_path))
    process_batch(job, *build_sessions(1, range(10, 20)))
    quarter_loads = collect_sorted_tuples(
        process_batch(job, *build_sessions(2, [10, 19])), "record_time", "load_kwh"
    )
    assert [kwh for _, kwh in quarter_loads] == [2, *[1] * 8, 2]
    assert divisions_read == {day_number(10), day_number(19)}


def test_very_late_snapshot_reads_only_its_date_partition(
    spark, tmp_path, stations, divisions_read
):
    job = SnapshotQuality(spark, str(tmp_path), stations)
    daily_snapshots = [
        SNAPSHOT | {"record_time": at(f"2026-07-{day} 12:00")} for day in range(10, 20)
    ]
    process_batch(job, *daily_snapshots[:-1])
    assert (
        process_batch(job, daily_snapshots[0], daily_snapshots[-1])
        .filter("destination = 'quarantine'")
        .count()
        == 2
    )
    assert divisions_read == {day_number(10)}


def test_late_order_reads_only_its_user_partition(spark, tmp_path, divisions_read):
    job = UserVisits(spark, str(tmp_path))
    process_batch(
        job,
        *(
            {"user_id": user, "start_time": at("2026-07-04 00:10")}
            for user in range(50)
        ),
    )
    assert (
        process_batch(job, {"user_id": 7, "start_time": at("2026-07-03 23:50")}).count()
        == 50
    )
    assert len(divisions_read) == 1


def test_advancing_event_time_reads_only_timer_partitions_in_range(
    spark, tmp_path, divisions_read
):
    job = ReservationTimers(spark, str(tmp_path))
    assigned_entry = {"kind": 0, "status": 1}
    process_batch(
        job,
        *(
            assigned_entry
            | {"reservation_id": n, "expire_time": at(f"2026-07-{n} 12:00")}
            for n in range(10, 20)
        ),
    )
    process_batch(job, {"create_time": at("2026-07-13")})
    divisions_read.clear()
    assert process_batch(job, {"create_time": at("2026-07-14 13:00")}).count() == 5
    assert divisions_read == {day_number(13), day_number(14)}


def test_stream_partition_count_is_independent_of_session_config(spark, tmp_path):
    job = DistinctOrders(spark, str(tmp_path))
    create_input_df(spark, job.source, {}).write.parquet(f"{job.folder}/inbox")
    job.start(f"{job.folder}/inbox", partitions=3).awaitTermination()
    assert sorted(path.name for path in tmp_path.glob("checkpoint/state/0/[0-9]*")) == [
        "0",
        "1",
        "2",
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
