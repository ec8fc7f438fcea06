"""Tests comparing the generic operators with plain Python, using groups that span many partitions."""

import itertools
import math
import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, desc, lit

from tests.support import at, create_df, collect_sorted_tuples
from wattshed.functions.clock import QUARTER_HOUR_SECONDS, epoch_seconds
from wattshed.operators import frames, grids, ordering
from wattshed.operators.joins import salted_join
from wattshed.operators.rules import Rule, flag_rows, flag_duplicates, repeated_keys
from wattshed.operators.series import HourlySeries

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def entries():
    """Rows of (group, id, value), skewed towards one hot key and the null key."""
    rng = random.Random(1)
    groups = ["hot"] * 6 + [None] * 3 + list("abc")
    return [
        (rng.choice(groups), n, rng.randrange(-5, 30))
        for n in rng.sample(range(600), 600)
    ] + [("lone", 600, 4)]


def group_by_key(entries):
    return {
        group: sorted(row[1:] for row in entries if row[0] == group)
        for group in {row[0] for row in entries}
    }


def test_running_totals_continue_across_partitions(spark, entries):
    df = create_df(spark, "g string, id int, v int", *entries)
    result_df = ordering.with_running_totals(
        df, [desc("id")], {"so_far": col("v")}, ["g"], totals={"size": lit(1)}
    )
    expected = []
    for group_rows in group_by_key(entries).values():
        ids, values = zip(*reversed(group_rows))
        expected += zip(
            ids, itertools.accumulate(values), itertools.repeat(len(group_rows))
        )
    assert collect_sorted_tuples(result_df, "id", "so_far", "size") == sorted(expected)


def test_global_rank_avoids_single_partition(spark, entries):
    ranked_df = ordering.with_rank(
        create_df(spark, "g string, id int, v int", *entries), [desc("v"), "id"]
    )
    sorted_rows = sorted(entries, key=lambda row: (-row[2], row[1]))
    assert collect_sorted_tuples(ranked_df, "rank_no", "id") == [
        (rank, row[1]) for rank, row in enumerate(sorted_rows, 1)
    ]
    assert max(ranked_df.rdd.glom().map(len).collect()) < len(entries) * 0.6


def test_previous_value_crosses_partition_boundaries_even_when_null(spark, entries):
    rows_with_nulls = [
        (group, n, value if value % 3 else None) for group, n, value in entries
    ]
    result_df = ordering.with_previous(
        create_df(spark, "g string, id int, v int", *rows_with_nulls),
        "v",
        "id",
        ["g"],
        "before",
    )
    expected = [
        (current[0], previous[1])
        for group_rows in group_by_key(rows_with_nulls).values()
        for previous, current in itertools.pairwise([(None, None), *group_rows])
    ]
    assert collect_sorted_tuples(result_df, "id", "before") == sorted(expected)


def test_order_statistics_are_exact(spark, entries):
    df = create_df(spark, "g string, id int, v int", *entries, ("hot", 601, None))
    percentiles = (1, 25, 50, 99)
    result_df = ordering.order_statistics(
        df, "v", {f"p{p}": ordering.percentile_position(p) for p in percentiles}, ["g"]
    )
    for group, n, *percentile_values in result_df.collect():
        values = sorted(value for _, value in group_by_key(entries)[group])
        assert [n, *percentile_values] == [
            len(values),
            *(values[math.ceil(p * n / 100) - 1] for p in percentiles),
        ]
    assert collect_sorted_tuples(
        ordering.order_statistics(
            df.limit(0), "v", {"median": ordering.percentile_position(50)}
        )
    ) == [(0, None)]


def test_interval_allocation_crosses_midnight_and_is_end_exclusive(spark):
    sessions_df = create_df(
        spark,
        "id int, since timestamp_ntz, until timestamp_ntz, kwh double",
        (1, at("2026-01-01 23:50"), at("2026-01-02 00:20"), 30.0),
        (2, at("2026-01-02 00:00"), at("2026-01-02 00:15"), 10.0),
        (3, at("2026-01-02 00:05"), at("2026-01-02 00:05"), 1.0),
        (4, None, at("2026-01-02 00:05"), 1.0),
    )
    allocated_df = grids.allocate_intervals(
        sessions_df,
        epoch_seconds("since"),
        epoch_seconds("until"),
        QUARTER_HOUR_SECONDS,
        {"share": "kwh"},
    )
    assert [
        (n, share)
        for n, _, share in collect_sorted_tuples(allocated_df, "id", "cell", "share")
    ] == [(1, 10), (1, 15), (1, 5), (2, 10)]


def test_explode_range_covers_multiple_blocks(spark):
    bounds_df = create_df(
        spark, "low int, high int", (-3, 2 * grids.RANGE_BLOCK_SIZE), (5, 4), (None, 4)
    )
    exploded_df = grids.explode_range(
        bounds_df, col("low"), col("high"), "n", spread=True
    )
    assert collect_sorted_tuples(exploded_df, "n") == [
        (n,) for n in range(-3, 2 * grids.RANGE_BLOCK_SIZE + 1)
    ]


def test_salted_join_matches_inner_join_and_distributes_skewed_key(spark):
    left_df = create_df(
        spark,
        "k int, a int",
        *((0, n) for n in range(60)),
        (1, 0),
        (1, 0),
        (2, 0),
        (None, 0),
    )
    right_df = create_df(
        spark, "k int, b int", *((0, n) for n in range(40)), (1, 0), (3, 0), (None, 0)
    )
    joined_df = salted_join(left_df, right_df, ["k"], rows_per_salt=4)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "k")
    )
    assert max(joined_df.rdd.glom().map(len).collect()) < 60 * 40 / 2


def test_trailing_statistics_match_python_reference(spark):
    rng = random.Random(2)
    loads = [1e6 + 0.1] * 30 + [rng.uniform(0, 50) for _ in range(60)]
    rows = [
        ("s", at("2026-03-07") + timedelta(hours=n), load)
        for n, load in enumerate(loads)
    ]
    series_df = create_df(
        spark, "k string, event_hour timestamp_ntz, load double", *rows
    )
    actual = (
        HourlySeries("k")
        .with_trailing_statistics(series_df, "load", (3, 6, 24))
        .orderBy("event_hour")
        .collect()
    )
    for n, size in itertools.product(range(24, len(loads)), (3, 6, 24)):
        window = loads[n - size : n]
        expected = [statistics.mean(window), statistics.pstdev(window), max(window)]
        assert [
            actual[n][f"{name}_{size}"] for name in ("mean", "std", "max")
        ] == pytest.approx(expected, rel=1e-12)
    assert actual[29].std_24 == 0


def test_rules_flag_in_order_and_null_is_not_a_violation(spark):
    df = create_df(spark, "k int, v int", (None, 1), (None, None), (1, -1), (2, None))
    rules = [
        Rule("negative", "v < 0", "INFO", "keep"),
        Rule("duplicate", "is_repeated"),
    ]
    flagged_df = flag_rows(flag_duplicates(df, repeated_keys(df, ["k"])), rules)
    expected = [
        (None, ["duplicate"], False),
        (None, ["duplicate"], False),
        (1, ["negative"], True),
        (2, [], True),
    ]
    assert (
        collect_sorted_tuples(flagged_df, "k", "quality_flags", "accepted") == expected
    )


def test_empty_summary_yields_null_scalars(spark):
    df = create_df(spark, "a int", (1,))
    assert collect_sorted_tuples(
        frames.with_scalars(
            df, create_df(spark, "b int"), create_df(spark, "c int", (3,))
        )
    ) == [(1, None, 3)]
