"""Tests for column expressions on hand-picked inputs."""

import hashlib
import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support import at, create_df
from wattshed.functions import clock, geo, metrics, numbers, parsing, text


def assert_expression_results(spark, data_type, expression, cases):
    df = create_df(spark, f"value {data_type}", *((value,) for value in cases))
    assert (
        dict(
            zip(
                cases, (row[0] for row in df.select(expression(col("value"))).collect())
            )
        )
        == cases
    )


def test_number_parsing_is_strict(spark):
    valid_cases = {
        " 1.5 ": Decimal("1.5"),
        "+7": 7,
        "-0.0000005": Decimal("-0.000001"),
        "0" * 50 + "1": 1,
    }
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "n/a",
            "12,5",
            "1e3",
            ".5",
            "5.",
            "1.5\n",
            "\t1",
            "١",
            "999999999999.9999995",
            "9" * 60,
        ]
    )
    assert_expression_results(
        spark,
        "string",
        lambda value: parsing.parse_number(value, "decimal(18,6)"),
        valid_cases | invalid_cases,
    )


def test_timestamp_parsing_is_strict_and_ignores_dst(spark):
    invalid_inputs = [
        "2026-02-29 10:00:00",
        "2026-07-04 24:00:00",
        "2026-7-4 10:00:00",
        "2026-07-04T10:00:00",
        "2026-07-04",
    ]
    assert_expression_results(
        spark,
        "string",
        parsing.parse_iso_time,
        {" 2026-03-08 02:30:00": at("2026-03-08 02:30")}
        | dict.fromkeys(invalid_inputs),
    )
    invalid_inputs = [
        "13/3/2022 2:30",
        "3/13/22 2:30",
        "3/13/2022 2:3",
        "3/13/2022 2:30:00",
        "2022-03-13 02:30",
    ]
    assert_expression_results(
        spark,
        "string",
        parsing.parse_month_first_time,
        {"3/13/2022 2:30": at("2022-03-13 02:30")} | dict.fromkeys(invalid_inputs),
    )


def test_parses_durations_and_times_of_day(spark):
    assert_expression_results(
        spark,
        "string",
        parsing.parse_duration,
        {"100:2:3": 360123, "1:00": None, "-1:00:00": None, "9" * 19 + ":0:0": None},
    )
    assert_expression_results(
        spark,
        "string",
        parsing.parse_clock,
        {"00:00": 0, "24:00": 1440, "24:01": None, "9:30": None, "09:30\n": None},
    )


def test_nanoseconds_are_floored_without_precision_loss(spark):
    cases = {
        1735690168123456999: at("2025-01-01 00:09:28.123456"),
        -1: at("1969-12-31 23:59:59.999999"),
        None: None,
    }
    assert_expression_results(spark, "bigint", clock.from_epoch_nanos, cases)
    assert_expression_results(
        spark,
        "bigint",
        lambda value: numbers.floor_div(value, 7),
        {n: n // 7 for n in (-(2**63), -8, -7, 0, 6, 2**63 - 1)},
    )


def test_calendar_attributes(spark):
    monday = at("2026-07-06 06:59")
    sunday = at("2026-03-08 17:00")
    assert_expression_results(
        spark, "timestamp_ntz", clock.week_slot, {monday: 6, sunday: 161}
    )
    assert_expression_results(
        spark, "timestamp_ntz", clock.day_type, {monday: "weekday", sunday: "weekend"}
    )
    assert_expression_results(
        spark,
        "timestamp_ntz",
        clock.tariff_band,
        {monday: "valley", sunday: "peak", at("2026-07-06 22:00"): "flat"},
    )
    alignment_cases = {
        at("2026-03-08 02:15"): True,
        at("2026-03-08 02:15:00.000001"): False,
        monday: False,
    }
    assert_expression_results(
        spark,
        "timestamp_ntz",
        lambda value: clock.on_grid(value, clock.QUARTER_HOUR_SECONDS),
        alignment_cases,
    )


def test_percentages_round_half_away_from_zero_exactly(spark):
    cases = {
        Decimal("2001"): Decimal("0.1"),
        Decimal("1999"): Decimal("-0.1"),
        Decimal("2000.999999"): 0,
    }
    assert_expression_results(
        spark,
        "decimal(28,6)",
        lambda value: numbers.percent_change(value, lit(2000)),
        cases,
    )
    assert_expression_results(
        spark,
        "bigint",
        lambda value: numbers.percent_change(lit(5), value),
        {0: None, 4: 25},
    )


def test_text_helpers(spark):
    # The phone numbers are made up for the test.
    assert_expression_results(
        spark,
        "string",
        text.mask_phone,
        {"20200002513": "202****2513", "1234567": "123****4567", "123456": "123456"},
    )
    assert_expression_results(
        spark,
        "string",
        lambda value: text.salted_hash(value, "é"),
        {" 1": hashlib.sha256("é 1".encode()).hexdigest()},
    )
    assert_expression_results(
        spark,
        "string",
        text.name_before_bracket,
        {"　A  b (x) (y)": "A  b", "甲（乙）": "甲（乙）", "(x)": ""},
    )
    assert_expression_results(
        spark,
        "string",
        lambda value: text.contains_ignore_case(value, "5%_a"),
        {"x5%_A": True, "5xya": False, None: False},
    )
    assert_expression_results(
        spark,
        "int",
        lambda value: text.label(value, ["a", "b"]),
        {1: "b", 2: "unknown", -1: "unknown", None: "unknown"},
    )


def test_distances(spark):
    points_df = create_df(
        spark,
        "x double, y double",
        (0.0, 0.0),
        (90.0, 0.0),
        (180.0, 0.0),
        (math.nan, 0.0),
        (None, 0.0),
    )
    distances = [
        row[0]
        for row in points_df.select(geo.distance_km(col("x"), col("y"), 0, 0)).collect()
    ]
    assert distances == [
        0,
        pytest.approx(6371 * math.pi / 2),
        pytest.approx(6371 * math.pi),
        None,
        None,
    ]


def test_datum_shift_matches_reference_point_and_round_trips(spark):
    shifted_point = (
        spark.range(1)
        .select(geo.wgs84_to_gcj02(geo.point(lit(116.404), lit(39.915))))
        .first()[0]
    )
    assert tuple(shifted_point) == pytest.approx(
        (116.41024449916938, 39.91640428150164), abs=1e-9
    )

    grid = [
        (x, y)
        for x in (72.004, 88.3, 104.9999, 105.0, 105.00328, 121.7, 137.8347)
        for y in (0.8293, 35.0, 55.8271)
    ]
    points_df = create_df(spark, "x double, y double", *grid).withColumn(
        "wgs", geo.gcj02_to_wgs84(geo.point(col("x"), col("y")))
    )
    for row in points_df.withColumn("back", geo.gcj02_shift(col("wgs"))).collect():
        assert tuple(row.back) == pytest.approx((row.x, row.y), abs=1e-7, rel=0)


def test_error_metrics_handle_zero_actuals_and_poor_fit(spark):
    predictions_df = create_df(
        spark,
        "g int, a double, p double",
        (0, 0.0, 0.0),
        (0, 0.0, 1.0),
        *((1, a, 9.0) for a in (1.0, 2.0, 3.0)),
    )
    zero_actuals, poor_fit = (
        predictions_df.groupBy("g")
        .agg(*metrics.error_metrics("a", "p"))
        .orderBy("g")
        .collect()
    )
    assert (
        zero_actuals.mae,
        zero_actuals.wmape,
        zero_actuals.smape,
        zero_actuals.r2,
    ) == (0.5, None, 1.0, None)
    assert (poor_fit.mae, poor_fit.wmape, poor_fit.r2) == (
        7,
        3.5,
        pytest.approx(1 - 149 / 2),
    )


def test_ranking_metrics(spark):
    scores = (
        create_df(spark, "r int", (1,), (4,)).agg(*metrics.ranking_metrics("r")).first()
    )
    assert tuple(scores) == (0.5, 0.5, 0.625, 0.5)
