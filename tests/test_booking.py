"""Tests for the booking app's migrations and sweeps, plus edge cases the sample tables rarely cover."""

import math
from datetime import date, timedelta
from decimal import Decimal

from tests.support import (
    assert_same_rows,
    at,
    run_sql,
    create_input_df,
    collect_sorted_tuples,
)
from wattshed.booking import (
    migrations,
    outlook,
    queries,
    reservations,
    sales,
    stations,
    tariffs,
    upgrade,
)
from wattshed.booking.queries import EXPORT_TIME
from wattshed.sources.tables import read_table


def read(spark, data_dir, *names):
    return [read_table(spark, data_dir, f"app_{name}") for name in names]


def stored(lake, dataset, *names):
    return [lake.current(dataset).read(name) for name in names]


def test_account_merge_preserves_totals_and_is_idempotent(spark, lake, rough_tables):
    tables = ("users", "orders", "reservations")

    def compute_totals(users, *child_dfs):
        return [
            *users.selectExpr("sum(balance)", "sum(array_size(recharges))").first(),
            *(df.count() for df in child_dfs),
        ]

    before = read(spark, rough_tables, *tables)
    queries.merge_duplicate_users(spark, rough_tables, lake.settings)
    merged = read(
        spark,
        merged_dir := lake.current(migrations.MERGED_ACCOUNTS_PATH).folder,
        *tables,
    )
    assert (
        compute_totals(*merged) == compute_totals(*before)
        and merged[0].count() < before[0].count()
    )
    queries.merge_duplicate_users(spark, merged_dir, lake.settings)
    for second_df, first_df in zip(
        read(spark, lake.current(migrations.MERGED_ACCOUNTS_PATH).folder, *tables),
        merged,
    ):
        assert_same_rows(second_df, first_df)


def test_phone_hashing_and_masking_is_idempotent(spark, rough_tables):
    (users,) = read(spark, rough_tables, "users")
    first_df = migrations.hash_and_mask_phones(users, "made-up-salt").drop("migrated")
    second_df = migrations.hash_and_mask_phones(first_df, "made-up-salt")
    assert_same_rows(second_df.filter("not migrated").drop("migrated"), first_df)
    assert_same_rows(
        first_df.drop("phone", "phone_masked"), users.drop("phone", "phone_masked")
    )


def test_frozen_funds_are_released_only_once(spark, lake, rough_tables):
    (orders,) = read(spark, rough_tables, "orders")
    assert not queries.release_frozen_funds(
        spark, rough_tables, lake.settings
    ).isEmpty()
    released = read(
        spark,
        released_dir := lake.current(migrations.RELEASED_FUNDS_PATH).folder,
        "users",
        "orders",
    )
    assert (
        orders.exceptAll(released[1]).count()
        == orders.filter("status = 0 and freeze_amount > 0").count()
    )
    assert queries.release_frozen_funds(spark, released_dir, lake.settings).isEmpty()
    assert_same_rows(
        *read(spark, lake.current(migrations.RELEASED_FUNDS_PATH).folder, "users"),
        released[0],
    )


def test_database_upgrade_is_idempotent_and_readable_downstream(
    spark, lake, rough_tables
):
    accounts = queries.upgrade_app_database(spark, rough_tables, settings=lake.settings)
    first, second = lake.history(upgrade.UPGRADED_DATABASE_PATH)
    for table in first.tables:
        assert_same_rows(
            second.read(table).drop("status_before"),
            first.read(table).drop("status_before"),
        )
    (users_before,), (users_after,) = read(spark, rough_tables, "users"), read(
        spark, second.folder, "users"
    )
    credited, *balances = (
        df.groupBy().sum(column).first()[0]
        for df, column in (
            (accounts, "credited"),
            (users_before, "balance"),
            (users_after, "balance"),
        )
    )
    assert credited and balances[1] == balances[0] + credited
    assert users_after.filter("length(phone) != 64").isEmpty()
    assert not queries.reservation_list(spark, second.folder).isEmpty()


def test_pile_recovery_is_idempotent(spark, rough_tables):
    stations_df, orders = read(spark, rough_tables, "stations", "orders")
    piles = stations.explode_piles(stations_df)
    recovered = stations.recover_piles(piles, orders)
    assert not recovered.filter("status != status_before").isEmpty()
    assert (
        stations.recover_piles(recovered.select(*piles.columns), orders)
        .filter("status != status_before")
        .isEmpty()
    )


def test_upsert_keeps_default_tariffs_until_station_defines_price_rules(spark, lake):
    def upsert(**overrides):
        return collect_sorted_tuples(
            tariffs.upsert_tariffs(
                lake,
                create_input_df(
                    spark,
                    "app_stations",
                    {"station_id": 1, "station_name": "A"} | overrides,
                ),
            )
        )

    defaults = upsert(price=Decimal("1.05"))
    assert [str(row[5]) for row in defaults] == [
        "0.84",
        "1.05",
        "1.37",
        "1.05",
        "1.37",
        "1.05",
        "0.84",
    ]
    assert upsert(price=Decimal("9.00")) == defaults
    night = {
        "band": 0,
        "start_time": "23:00",
        "end_time": "07:00",
        "price": Decimal("0.50"),
        "service_fee": None,
    }
    assert [
        row[2:4] for row in upsert(price_rules=[night, night | {"end_time": "7h"}])
    ] == [(0, 420), (1380, 1440)]
    assert collect_sorted_tuples(
        lake.current(tariffs.TARIFFS_PATH).read("quarantine"), "rule_no", "end_time"
    ) == [(2, "7h")]


def test_sweep_promotes_one_entry_per_timeout_and_is_idempotent(spark, lake, tmp_path):
    expired = {"kind": 0, "status": 1, "expire_time": EXPORT_TIME}
    waiting = {"kind": 0, "status": 0}
    booked = {
        "kind": 1,
        "status": 0,
        "remind_sent": 0,
        "reserve_date": date(2026, 9, 11),
    }
    time_slots = [
        ("17:00", "17:40"),
        ("17:00", "17:41"),
        ("17:55", "19:00"),
        ("18:05", "19:00"),
        ("18:06", "19:00"),
    ]
    entries = [
        waiting,
        expired,
        expired,
        waiting,
        waiting,
        *(
            booked | {"reserve_start": start, "reserve_end": end}
            for start, end in time_slots
        ),
    ]
    rows = (
        entry | {"reservation_id": n, "user_id": n, "station_id": 1, "pile_no": 1}
        for n, entry in enumerate(entries)
    )
    pile = {
        "code": "A",
        "pile_type": 0,
        "power_kw": 7.0,
        "status": 0,
        "total_count": 0,
        "total_duration": 0,
    }
    station = create_input_df(
        spark, "app_stations", {"station_id": 1, "station_name": "A", "piles": [pile]}
    )

    create_input_df(spark, "app_reservations", *rows).write.parquet(
        str(tmp_path / "app_reservations.parquet")
    )
    station.write.parquet(str(tmp_path / "app_stations.parquet"))

    def run_sweep(offset_seconds):
        now = EXPORT_TIME + timedelta(seconds=offset_seconds)
        return queries.reservation_sweep(spark, str(tmp_path), now, lake.settings)

    actions = run_sweep(0)
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            actions, "reservation_id", "action", "queue_position"
        )
    ] == [
        *[
            ("promote", 0),
            ("timeout", None),
            ("timeout", None),
            ("promote", 0),
            ("none", 1),
        ],
        *[
            ("no_show", None),
            ("none", None),
            ("none", None),
            ("remind", None),
            ("none", None),
        ],
    ]
    updated, notices = stored(
        lake, reservations.RESERVATIONS_PATH, "reservations", "notices"
    )
    assert [user_id for (user_id,) in collect_sorted_tuples(notices, "user_id")] == [
        0,
        1,
        2,
        3,
        5,
        8,
    ]
    assert (
        reservations.sweep_reservations(lake, updated, station, EXPORT_TIME)
        .filter("action != 'none'")
        .isEmpty()
    )
    assert run_sweep(0).filter("action != 'none'").isEmpty()
    for rerun_df, first_df in zip(
        stored(lake, reservations.RESERVATIONS_PATH, "reservations", "notices"),
        (updated, notices),
    ):
        assert_same_rows(rerun_df, first_df)

    expected_at_60s = [
        (0, "timeout"),
        (3, "timeout"),
        (4, "promote"),
        (6, "no_show"),
        (9, "remind"),
    ]
    assert (
        collect_sorted_tuples(
            run_sweep(60).filter("action != 'none'"), "reservation_id", "action"
        )
        == expected_at_60s
    )
    (all_notices,) = stored(lake, reservations.RESERVATIONS_PATH, "notices")
    assert (
        collect_sorted_tuples(
            all_notices.exceptAll(notices), "reservation_id", "notice"
        )
        == expected_at_60s
    )
    assert all_notices.count() == 11


def test_list_queries_apply_filters_and_pagination(spark, rough_tables):
    active_queue_sql = """-- uses: reservation_list
        select reservation_id, queue_position, group_no as list_no from reservation_list
        where kind_label = 'queue' and status_label = 'active'"""
    queue_df = queries.reservation_list(spark, rough_tables, status=0, kind=0)
    assert_same_rows(
        queue_df.select("reservation_id", "queue_position", "list_no"),
        run_sql(rough_tables, active_queue_sql),
    )
    second_page_sql = """-- uses: order_history_pages
        select * from order_history_pages where page_no = 1 qualify user_id = min(user_id) over ()"""
    expected = run_sql(rough_tables, second_page_sql)
    assert_same_rows(
        queries.order_history_pages(
            spark, rough_tables, expected["user_id"][0].as_py(), 1
        ),
        expected,
    )


def test_wgs84_conversion_round_trips_and_skips_out_of_range_coordinates(spark):
    points = [
        (123.45, 41.7),
        (72.004, 0.8293),
        (0.0, 0.0),
        (None, 41.7),
        (math.inf, 41.7),
    ]
    rows = (
        {"station_id": n, "longitude": lon, "latitude": lat}
        for n, (lon, lat) in enumerate(points)
    )
    *in_bounds, origin, null_lon, infinite_lon = collect_sorted_tuples(
        stations.convert_positions_to_wgs84(
            create_input_df(spark, "app_stations", *rows)
        )
    )
    for (_, *wgs, restored_lon, restored_lat, shifted), point in zip(in_bounds, points):
        assert (
            shifted
            and math.dist((restored_lon, restored_lat), point)
            < 1e-7
            < math.dist(wgs, point)
            < 0.02
        )
    assert origin[1:] == (0, 0, 0, 0, False)
    assert null_lon[1:] == infinite_lon[1:] == (None, None, None, None, False)


def test_forecast_falls_back_to_default_curve_without_recent_orders(spark):
    stale = {
        "order_id": 1,
        "status": 1,
        "start_time": at("2026-08-28 17:54:59"),
        "energy": Decimal("500"),
    }
    forecast = collect_sorted_tuples(
        outlook.forecast_network_load(
            create_input_df(spark, "app_orders", stale), EXPORT_TIME
        ),
        "step",
        "load_kwh",
        "is_default",
    )
    assert [kwh for _, kwh, is_default in forecast if is_default] == [30] * 3 + [
        8
    ] * 3 + [2] * 6 + [8] + [22] * 3 + [14] * 7 + [30]


def test_sales_dashboard_includes_station_revenue_and_forecast(
    spark, lake, tiny_tables
):
    sales.export_sales(
        lake, *read(spark, tiny_tables, "orders", "stations", "users"), EXPORT_TIME
    )
    data = lake.current(sales.SALES_DASHBOARD_PATH).read_json("dashboard")["data"]
    revenues = [station["revenue"] for station in data["station_revenue"]["rows"]]
    assert len(revenues) == 5 and revenues == sorted(revenues, reverse=True)
    assert (data["summary"]["count"], data["forecast"]["count"]) == (1, 24)
