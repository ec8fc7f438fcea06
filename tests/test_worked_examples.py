"""Small test cases with expected results calculated by hand, independently of the SQL statements."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import at, create_df, create_input_df, collect_sorted_tuples
from wattshed.booking import accounts, reservations, tariffs
from wattshed.feed.dashboard import rank_station_days
from wattshed.forecast.baselines import interval_coverage

PILE = {
    "code": "A1",
    "pile_type": 0,
    "power_kw": 7.0,
    "status": 0,
    "total_count": 0,
    "total_duration": 0,
}


@pytest.fixture
def stations(spark):
    """Station 1 charges 0.50 at night and 1.50 in the evening, with no daytime rule. Station 2 has no price rules."""
    rules = [
        {
            "band": 0,
            "start_time": "22:00",
            "end_time": "06:00",
            "price": Decimal("0.40"),
            "service_fee": Decimal(".1"),
        },
        {
            "band": 2,
            "start_time": "17:00",
            "end_time": "22:00",
            "price": Decimal("1.50"),
            "service_fee": None,
        },
    ]
    station_with_rules = {
        "station_id": 1,
        "station_name": "Quay",
        "price_rules": rules,
        "piles": [PILE],
    }
    return create_input_df(
        spark,
        "app_stations",
        station_with_rules,
        {"station_id": 2, "station_name": "Hill", "price": Decimal("0.90")},
    )


def test_unit_price_falls_back_from_rule_to_station_to_default(spark, stations):
    order_starts = [
        (1, "05:59:59"),
        (1, "06:00"),
        (1, "22:00"),
        (2, "12:00"),
        (3, "12:00"),
    ]
    orders = (
        {
            "order_id": n,
            "station_id": station,
            "start_time": at(f"2026-07-04 {time}"),
            "price_snapshot": Decimal("0.5"),
        }
        for n, (station, time) in enumerate(order_starts)
    )
    assert collect_sorted_tuples(
        tariffs.look_up_unit_prices(
            create_input_df(spark, "app_orders", *orders), stations
        )
    ) == [
        (0, Decimal("0.50"), "rule", 0, True),
        (1, Decimal("1.50"), "first_rule", 2, False),
        (2, Decimal("0.50"), "rule", 0, True),
        (3, Decimal("0.90"), "station", None, False),
        (4, Decimal("1.00"), "default", None, False),
    ]


def test_order_spanning_midnight_is_prorated_across_tariff_bands(spark, stations):
    order = {"order_id": 1, "station_id": 1, "status": 1, "energy": Decimal(40)}
    interval = {
        "start_time": at("2026-07-04 21:00"),
        "end_time": at("2026-07-05 01:00"),
    }
    repriced_df = tariffs.reprice_by_band(
        create_input_df(spark, "app_orders", order | interval), stations
    )
    assert collect_sorted_tuples(repriced_df) == [
        (1, 0, 10800, 30, 15),
        (1, 2, 3600, 10, 15),
    ]


def test_ledger_computes_running_balance_and_discrepancies(spark):
    recharge = {
        "amount": Decimal(50),
        "balance_after": Decimal(55),
        "create_time": at("2026-07-04 08:00"),
    }
    users_df = create_input_df(
        spark,
        "app_users",
        {"user_id": 1, "balance": Decimal(30), "recharges": [recharge]},
    )
    order = {"order_id": 9, "user_id": 1, "end_time": at("2026-07-04 09:00")}
    ledger_df = accounts.build_ledger(
        users_df,
        create_input_df(
            spark,
            "app_orders",
            order | {"amount": Decimal(20), "refund_amount": Decimal(2)},
        ),
    )
    assert collect_sorted_tuples(
        ledger_df, "entry_no", "kind", "running_balance", "recharge_gap", "closing_gap"
    ) == [
        (1, "recharge", 50, 5, None),
        (2, "charge", 30, None, None),
        (3, "refund", 32, None, -2),
    ]


def test_reservations_conflict_on_overlap_or_same_user_but_not_when_adjacent(spark):
    intervals = [
        (1, "10:00", "11:00"),
        (2, "10:45", "12:00"),
        (3, "12:00", "13:00"),
        (1, "15:00", "16:00"),
    ]
    base_reservation = {
        "station_id": 1,
        "pile_no": 1,
        "kind": 1,
        "status": 0,
        "reserve_date": date(2026, 7, 4),
    }
    rows = (
        base_reservation
        | {
            "reservation_id": n,
            "user_id": user,
            "reserve_start": start,
            "reserve_end": end,
        }
        for n, (user, start, end) in enumerate(intervals)
    )
    conflicts_df = reservations.find_conflicts(
        create_input_df(spark, "app_reservations", *rows)
    )
    assert collect_sorted_tuples(
        conflicts_df, "first_id", "second_id", "overlap_minutes", "same_user"
    ) == [
        (0, 1, 15, False),
        (0, 3, 0, True),
    ]


def test_unlisted_reservation_counts_towards_queue_position(spark, stations):
    entries = [(1, 1, 0, 0), (99, 1, 0, 0), (1, 1, 0, 0), (1, 1, 1, 7), (1, 2, 0, 0)]
    rows = (
        {
            "reservation_id": n,
            "station_id": 1,
            **dict(zip(("user_id", "pile_no", "kind", "status"), entry)),
        }
        for n, entry in enumerate(entries)
    )
    users_df = create_input_df(spark, "app_users", {"user_id": 1})
    admin_list_df = reservations.build_admin_list(
        create_input_df(spark, "app_reservations", *rows), stations, users_df
    )
    assert collect_sorted_tuples(
        admin_list_df,
        "list_no",
        "reservation_id",
        "kind_label",
        "status_label",
        "queue_position",
        "group_no",
    ) == [
        (1, 3, "appointment", "unknown", 0, 1),
        (2, 2, "queue", "active", 3, 1),
        (3, 0, "queue", "active", 1, 2),
    ]


def test_daily_station_peak_times_and_health_score(spark):
    schema = """station_id long, record_time timestamp_ntz, device_count int, in_use int, idle int, fault int,
                 queue_count int"""
    snapshots = [
        (1, "08:00", 9, 0, 1, 0),
        (1, "08:15", 9, 0, 1, 4),
        (2, "08:00", 7, 3, 0, 0),
    ]
    rows = [
        (station, at(f"2026-07-04 {time}"), 10, *counts)
        for station, time, *counts in snapshots
    ]
    daily_df = rank_station_days(create_df(spark, schema, *rows))
    # Station 1 scores 69.5 after penalties: 20 for fault rate, 3 for peak faults, 5 for queues and 2.5 for overload.
    assert collect_sorted_tuples(
        daily_df,
        "station_id",
        "max_fault_time",
        "max_queue_time",
        "health",
        "load_level",
        "rank_no",
    ) == [
        (1, at("2026-07-04 08:00"), at("2026-07-04 08:15"), 70, "fault", 2),
        (2, None, None, 100, "busy", 1),
    ]


def test_prediction_interval_is_calibrated_on_validation_and_evaluated_on_test(spark):
    # Residuals from -5 to 5 give quantiles of -4 and 4, so a forecast of 10 has the prediction interval [6, 14].
    rows = [
        *(("validation", kwh) for kwh in range(5, 16)),
        *(("test", kwh) for kwh in (5, 6, 14, 20)),
    ]
    predictions_df = create_df(
        spark, "split string, actual_kwh double", *rows
    ).selectExpr(
        "*",
        "1 as station_id",
        "1 as step",
        "'week' as model",
        "10d as predicted_kwh",
        "true as selected",
    )
    assert collect_sorted_tuples(
        interval_coverage(predictions_df),
        "n",
        "coverage",
        "above_share",
        "mean_width_kwh",
    ) == [(4, 0.5, 0.25, 8)]
