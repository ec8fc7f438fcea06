"""Tests for feed jobs that write data or produce estimates and so have no single reference result."""

import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, from_json

from tests.support import (
    assert_same_rows,
    local_path,
    create_df,
    run_sql,
    run_reference_query,
    collect_sorted_tuples,
)
from wattshed.config import MapCentres
from wattshed.feed import copies, dashboard, load, queries
from wattshed.feed.inputs import RawFeed
from wattshed.operators.frames import row_checksum
from wattshed.sources import delivery
from wattshed.sources.lake import Lake
from wattshed.sources.tables import FEED_TABLES, read_table, get_schema

WEATHER_DAY = "2026-07-04,5,1,20.5,10,0,0"


@pytest.fixture(scope="module")
def raw(spark, tiny_tables):
    return RawFeed.from_tables(spark, tiny_tables)


def header(table):
    return ",".join(get_schema(FEED_TABLES[table]).names)


def write_feed_delivery(delivery_dir, *weather_files):
    """Write a delivery with the given weather files and header-only CSVs for all other tables."""
    delivery_dir.mkdir()
    for table in FEED_TABLES.keys() - {"weather"}:
        (delivery_dir / f"{table}.csv").write_text(header(table) + "\n")
    for index, lines in enumerate(weather_files):
        (delivery_dir / "weather.csv").mkdir(exist_ok=True)
        (delivery_dir / "weather.csv" / f"{index}.csv").write_text("\r\n".join(lines))
    return str(delivery_dir)


def test_raw_ingestion_is_lossless_and_idempotent(spark, lake, rough_tables):
    delivery_dir = delivery.export_delivery(spark, rough_tables)
    manifests = delivery.ingest_delivery(lake, delivery_dir)
    for table, name in FEED_TABLES.items():
        source = read_table(spark, rough_tables, name)
        ingested = delivery.read_raw(lake, table).drop(*delivery.PROVENANCE_COLUMNS)
        assert source.exceptAll(ingested).isEmpty()
        assert (table, source.count(), source.count()) in collect_sorted_tuples(
            manifests, "table_name", "source_rows", "stored_rows"
        )

    def get_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in local_path(lake.root).rglob("*")
        }

    mtimes_before = get_mtimes()
    assert collect_sorted_tuples(
        delivery.ingest_delivery(lake, delivery_dir)
    ) == collect_sorted_tuples(manifests)
    assert get_mtimes() == mtimes_before


def test_rejects_invalid_deliveries_before_writing(lake, tmp_path):
    valid_header = header("weather")
    swapped_header = header("weather").replace(
        "temp_high,temp_low", "temp_low,temp_high"
    )
    invalid_cases = {
        "missing": [],
        "swapped": [[swapped_header]],
        "second_file": [
            [valid_header, *[WEATHER_DAY] * 3],
            [swapped_header, WEATHER_DAY],
        ],
    }
    for name, files in invalid_cases.items():
        with pytest.raises(delivery.InvalidDeliveryError):
            delivery.ingest_delivery(lake, write_feed_delivery(tmp_path / name, *files))
    assert not local_path(lake.root).exists()


def test_rejects_conflicting_delivery_for_same_date(lake, tmp_path):
    delivery.ingest_delivery(
        lake, write_feed_delivery(tmp_path / "first", [header("weather"), WEATHER_DAY])
    )
    with pytest.raises(delivery.InvalidDeliveryError, match="already ingested"):
        delivery.ingest_delivery(
            lake,
            write_feed_delivery(
                tmp_path / "second", [header("weather"), WEATHER_DAY + "1"]
            ),
        )
    assert collect_sorted_tuples(
        delivery.read_raw(lake, "weather"), "dt", "precipitation"
    ) == [(date(2026, 7, 4), 0)]


def test_redelivery_is_validated_without_staging(lake, tmp_path, monkeypatch):
    valid_header = header("weather")
    swapped_header = header("weather").replace(
        "temp_high,temp_low", "temp_low,temp_high"
    )
    delivery_dir = write_feed_delivery(
        tmp_path / "first", [valid_header, *[WEATHER_DAY] * 4]
    )
    manifests = collect_sorted_tuples(delivery.ingest_delivery(lake, delivery_dir))
    monkeypatch.setattr(
        delivery, "materialize", lambda df: pytest.fail("the delivery was staged again")
    )
    assert (
        collect_sorted_tuples(delivery.ingest_delivery(lake, delivery_dir)) == manifests
    )
    invalid_dir = write_feed_delivery(
        tmp_path / "second",
        [valid_header, *[WEATHER_DAY] * 3],
        [swapped_header, WEATHER_DAY],
    )
    with pytest.raises(delivery.InvalidDeliveryError, match="header"):
        delivery.ingest_delivery(lake, invalid_dir)


def test_validation_does_not_reparse_ingested_sessions(lake, tmp_path):
    delivery_dir = write_feed_delivery(tmp_path / "delivery", [header("weather")])
    # Synthetic session with an unparseable fee and end timestamp.
    session = "1, 2.5 ,1e3,2026-07-04 08:00:00,2026-07-04" + "," * 17
    (tmp_path / "delivery" / "session.csv").write_text(
        f"{header('session')}\n{session}\n"
    )
    delivery.ingest_delivery(lake, delivery_dir)
    validated_df = RawFeed.from_lake(lake).checked("session")
    assert "RLIKE" not in validated_df._jdf.queryExecution().optimizedPlan().toString()
    actual = validated_df.selectExpr(
        "kwh_total",
        "charging_fees",
        "hour(created)",
        "ended",
        "raw_values.ended as text",
    )
    assert collect_sorted_tuples(actual) == [(2.5, None, 8, None, "2026-07-04")]


def test_checksum_depends_on_content_not_row_order(spark):
    def checksum(*rows):
        return row_checksum(create_df(spark, "a string, b string", *rows))[1]

    row1, row2 = ("x", None), ("y", "z")
    assert checksum(row1, row2) == checksum(row2, row1)
    assert (
        len(
            {
                checksum(row1, row2),
                checksum(row1, row2, row2, row2),
                checksum((None, "x"), row2),
                checksum(("x", ""), row2),
            }
        )
        == 4
    )


def test_typed_scan_preserves_all_rows_and_raw_values(spark, rough_tables):
    scanned_df = queries.typed_session_scan(spark, rough_tables)
    expected_sql = """-- uses: typed_sessions
        select session_id, user_id, station_id, kwh_total, charging_fees, charge_time_hrs, created, ended,
               5 - list_count([kwh_total, charging_fees, charge_time_hrs]) - list_count([created, ended])
                   as unread_cells,
               platform as raw_values, true as source_file
        from typed_sessions"""
    provenance_columns = {
        "raw_values": from_json("raw_values", "platform string")["platform"],
        "source_file": col("source_file").endswith(".csv"),
    }
    assert_same_rows(
        scanned_df.withColumns(provenance_columns), run_sql(rough_tables, expected_sql)
    )


def test_day_span_outside_weather_range_is_bounded_by_sessions(raw):
    feed = raw.clean()
    for day in (date(2026, 9, 11), date(2026, 9, 12), date(2027, 1, 1), None):
        assert load.get_day_span(feed, day) == load.get_load_span(
            feed.sessions, feed.weather
        ).on(day)


def test_energy_conservation_failure_aborts_load_layer_write(lake, raw, monkeypatch):
    original = load.session_allocation
    monkeypatch.setattr(
        load,
        "session_allocation",
        lambda sessions: original(sessions).filter("minute(record_time) != 45"),
    )
    with pytest.raises(load.EnergyConservationError):
        load.write_load_layer(lake, raw.clean())
    assert lake.read_audit("energy_conservation")["conserved"] is False
    assert not (local_path(lake.root) / load.LOAD_PATH).exists()


def test_reimport_replaces_tables_and_log_and_retains_previous_version(
    lake, tiny_tables
):
    first, second = (
        collect_sorted_tuples(copies.import_feed(lake, tiny_tables)) for _ in range(2)
    )
    assert first == second
    previous, current = lake.history(copies.ANALYSIS_PATH)
    assert previous.read("session").count() == current.read("session").count()
    assert collect_sorted_tuples(
        current.read("import_log"), "table_name", "status"
    ) == [(row[0], "SUCCESS" if row[-1] else "FAILED") for row in second]
    assert current.manifest["status"] == "FAILED"


def test_sampling_is_idempotent(lake, small_tables):
    first_df = copies.write_sample(lake, small_tables, [1002, 1005])
    assert_same_rows(
        copies.write_sample(lake, lake.current(copies.SAMPLE_PATH).folder), first_df
    )


def test_daily_dashboard_exports_single_document_with_stable_positions(
    spark, lake, raw
):
    lake = Lake(
        spark,
        replace(lake.settings, map_centres=MapCentres((10, 50), {"Velmarn": (20, 40)})),
    )
    dashboard.export_dashboard(lake, raw.clean())
    data = lake.current(dashboard.DAILY_DASHBOARD_PATH).read_json("dashboard")["data"]
    assert [
        data[name]["count"]
        for name in ("headline", "power_outlook", "peak_advice", "map")
    ] == [1, 24, 1, 3]
    health_scores = [station["health"] for station in data["best_stations"]["rows"]]
    assert health_scores == sorted(health_scores, reverse=True)
    for station in data["map"]["rows"]:
        centre = (20, 40) if station["district"] == "Velmarn" else (10, 50)
        assert tuple(station["position"].values()) == pytest.approx(centre, abs=0.034)
    assert len({str(station["position"]) for station in data["map"]["rows"]}) == 3
