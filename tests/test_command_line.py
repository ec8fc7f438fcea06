"""The commands, among them the restart of a run that stopped midway."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support import assert_same_rows, run_reference_query, collect_sorted_tuples
from wattshed import cli
from wattshed.booking.reservations import RESERVATIONS_PATH
from wattshed.feed import load
from wattshed.feed.copies import SAMPLE_PATH
from wattshed.plans.nightly import STAGES
from wattshed.sources.tables import read_table
from wattshed.streaming.order_streams import UserVisits


def run(lake, *args):
    return cli.run_command(
        lake.spark,
        cli.build_parser().parse_args(
            ["--root", lake.root, "--run-id", lake.run_id, *args]
        ),
    )


def test_list_prints_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.discover_queries()) and all(
        line.endswith(".") for line in lines
    )


def test_query_accepts_parameters_and_writes_output_and_tables(
    spark, lake, tiny_tables, tmp_path
):
    query_args = ["query", "reservation_sweep", "--data", tiny_tables]
    assert (
        run(
            lake,
            *query_args,
            "--set",
            "now=2026-01-01 00:00",
            "--output",
            str(tmp_path / "actions"),
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "actions")).select("action").distinct()
    ) == [("none",)]
    assert lake.has(RESERVATIONS_PATH)
    with pytest.raises(SystemExit, match="no parameter when"):
        run(lake, *query_args, "--set", "when=later")


def test_job_requires_lake_root(spark):
    with pytest.raises(SystemExit, match="needs a lake"):
        cli.run_command(spark, cli.build_parser().parse_args(["nightly"]))


def test_stream_processes_all_available_input(spark, lake, tiny_tables, tmp_path):
    read_table(spark, tiny_tables, "app_orders").write.parquet(str(tmp_path / "inbox"))
    assert run(lake, "stream", "user_visits", "--inbox", str(tmp_path / "inbox")) == 0
    assert_same_rows(
        UserVisits(spark, f"{lake.root}/streams/user_visits").result(),
        run_reference_query(tiny_tables, "stream_user_visits"),
    )
