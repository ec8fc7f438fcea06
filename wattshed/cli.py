"""Command-line interface. See ``python -m wattshed --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattshed.city import run as city_run
from wattshed.config import Settings
from wattshed.feed.clean_layer import read_clean_layer
from wattshed.feed.load import read_hourly_load
from wattshed.forecast import station_models
from wattshed.forecast.capacity import effective_power
from wattshed.functions.text import custom_sort_key
from wattshed.plans import audit, open_data_releases
from wattshed.plans.nightly import STAGES, NightlyRun
from wattshed.plans.releases import publish
from wattshed.portal import run as portal_run
from wattshed.runtime import build_session, cleanup_scratch, materialize
from wattshed.sources.delivery import export_delivery
from wattshed.sources.lake import Lake
from wattshed.sources.tables import read_table
from wattshed.streaming import feed_streams, order_streams

QUERY_PACKAGES = (
    "feed",
    "forecast",
    "demand",
    "city",
    "portal",
    "booking",
    "plans",
    "streaming",
)
STREAMS = {
    "quarter_load": feed_streams.QuarterLoad,
    "peak_alerts": feed_streams.PeakAlerts,
    "snapshot_quality": feed_streams.SnapshotQuality,
    "latest_status": feed_streams.LatestStatus,
    "order_dedup": order_streams.DistinctOrders,
    "user_visits": order_streams.UserVisits,
    "reservation_timers": order_streams.ReservationTimers,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"wattshed.{package}.queries")
        for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _parse_query_options(
    query: Callable, raw_options: Sequence[str], settings: Settings
) -> dict:
    """Build a query's keyword arguments from the run settings and ``name=value`` options.

    Each value is parsed as the type of its default, or as JSON (``7``, ``[1002, 1005]``) if the default is ``None``.
    """
    defaults = {
        name: parameter.default
        for name, parameter in list(inspect.signature(query).parameters.items())[2:]
    }
    options = {"settings": settings} if defaults.pop("settings", None) else {}
    for name, _, raw_value in (option.partition("=") for option in raw_options):
        if name not in defaults:
            raise SystemExit(
                f"{query.__name__} has no parameter {name}; it has: {', '.join(defaults) or 'none'}"
            )
        arg_type = type(defaults[name])
        parse = (
            json.loads
            if defaults[name] is None
            else arg_type.fromisoformat if issubclass(arg_type, date) else arg_type
        )
        options[name] = parse(raw_value)
    return options


def _query(lake: Lake, args: argparse.Namespace) -> None:
    query = discover_queries()[args.name]
    result = query(
        lake.spark, args.data, **_parse_query_options(query, args.set, lake.settings)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _nightly(lake: Lake, args: argparse.Namespace) -> int:
    delivery_dir = (
        export_delivery(lake.spark, args.data) if args.data else args.delivery
    )
    stage_results = NightlyRun(lake, delivery_dir).execute(
        args.stage or STAGES, args.resume
    )
    stage_results.show(truncate=False)
    return (
        0 if all(row.status == audit.SUCCESS for row in stage_results.collect()) else 1
    )


def _health(lake: Lake, _args: argparse.Namespace) -> None:
    audit.run_health(lake).orderBy(custom_sort_key("stage", STAGES)).show(
        truncate=False
    )


def _retrain(lake: Lake, args: argparse.Namespace) -> None:
    records = station_models.train(
        lake, read_clean_layer(lake).stations, read_hourly_load(lake), only=args.station
    )
    records.filter(records.station_id.isin(args.station)).show(truncate=False)


def _city(lake: Lake, args: argparse.Namespace) -> None:
    overrides = {
        name: value
        for name in vars(lake.settings.city)
        if (value := getattr(args, name)) is not None
    }
    lake = Lake(
        lake.spark,
        replace(lake.settings, city=replace(lake.settings.city, **overrides)),
    )
    orders, sites = (
        read_table(lake.spark, args.data, table)
        for table in ("public_orders", "public_sites")
    )
    feed = read_clean_layer(lake)
    city_run.run(lake, orders, sites, args.reuse_run)
    open_data_releases.store_city_forecasts(lake)
    release = open_data_releases.city_release(
        lake, feed, open_data_releases.feed_figures(feed)
    )
    publish(lake, open_data_releases.CITY_RELEASE, release)


def _portal(lake: Lake, args: argparse.Namespace) -> None:
    pages_dir = (
        portal_run.archive_pages(read_table(lake.spark, args.data, "portal_lines"))
        if args.data
        else args.pages
    )
    portal_run.run(lake, pages_dir, args.reuse_run)
    publish(
        lake, open_data_releases.PORTAL_RELEASE, open_data_releases.portal_release(lake)
    )


def _stream(lake: Lake, args: argparse.Namespace) -> None:
    static_tables = []
    if args.name in ("snapshot_quality", "latest_status"):
        static_tables = [read_clean_layer(lake).stations]
    elif args.name == "peak_alerts":
        feed = read_clean_layer(lake)
        static_tables = [
            materialize(
                effective_power(
                    feed.stations, feed.snapshots, lake.settings.forecast_origin
                )
            )
        ]
    job = STREAMS[args.name](
        lake.spark, f"{lake.root}/streams/{args.name}", *static_tables
    )
    job.start(
        args.inbox, every=args.every, partitions=lake.settings.stream_partitions
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="wattshed", description="Analytics for electric-vehicle charging networks."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument("--config", help="TOML file with the run's settings")
    parser.add_argument(
        "--root", help="the lake's folder, in place of the configured one"
    )
    parser.add_argument(
        "--run-id", help="the run's id, in place of the configured or a new one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable | None, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=handler)
        return subparser

    tables_help = "folder of the Parquet input tables"
    reuse_help = "use the models of this earlier run"
    add_command("list", None, "list the queries and what each does")

    query = add_command("query", _query, "run one query and show or store its result")
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("--data", required=True, help=tables_help)
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    query.add_argument("--output", help="new folder for the result as Parquet")

    nightly = add_command(
        "nightly",
        _nightly,
        "take the operator's feed from raw files to a published release",
    )
    source_group = nightly.add_mutually_exclusive_group()
    source_group.add_argument(
        "--delivery", help="folder of the five delivered CSV files"
    )
    source_group.add_argument("--data", help=tables_help)
    nightly.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        metavar="STAGE",
        help="run only this stage",
    )
    nightly.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that this run id already finished",
    )

    add_command("health", _health, "summarize a run from its audit records")

    retrain = add_command(
        "retrain", _retrain, "refit and reselect the models of some stations"
    )
    retrain.add_argument("station", type=int, nargs="+")

    city = add_command(
        "city",
        _city,
        "clean, forecast and publish a city's orders; needs the lake's clean feed",
    )
    city.add_argument("--data", required=True, help=tables_help)
    city.add_argument("--reuse-run", help=reuse_help)
    city.add_argument(
        "--months", nargs="+", metavar="YYYY-MM", help="the published months"
    )
    city.add_argument(
        "--min-orders", type=int, help="the orders that a site needs to be forecast"
    )
    city.add_argument(
        "--station-limit", type=int, help="forecast only this many of the busiest sites"
    )

    portal = add_command(
        "portal", _portal, "clean, forecast and publish a portal's sessions"
    )
    source_group = portal.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--pages", help="folder of JSON-lines pages")
    source_group.add_argument("--data", help=tables_help)
    portal.add_argument("--reuse-run", help=reuse_help)

    stream = add_command("stream", _stream, "start or resume a streaming job")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--every", help="keep polling at this interval, such as '1 minute'"
    )
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command and return its exit status."""
    settings = Settings.from_toml(args.config) if args.config else Settings()
    settings = replace(
        settings, root=args.root or settings.root, run_id=args.run_id or settings.run_id
    )
    if not settings.root and args.command != "query":
        raise SystemExit(
            f"{args.command} needs a lake: give --root, or a --config that names one"
        )
    return args.handler(Lake(spark, settings), args) or 0


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the command-line arguments and run the command in its own SparkSession."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattshed").setLevel(logging.INFO)
    spark = build_session(f"wattshed {args.command}", args.master)
    try:
        return run_command(spark, args)
    finally:
        cleanup_scratch(spark)
        spark.stop()
