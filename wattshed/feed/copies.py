"""Uncleaned copies of the feed: a typed full reload with reconciliation, and a small referentially consistent sample."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from wattshed.feed.checks import PRIMARY_KEYS, typed_sessions
from wattshed.feed.clean_layer import DATED_BY
from wattshed.operators.frames import records_to_df, union_all
from wattshed.runtime import map_concurrently, materialize
from wattshed.sources.files import utc_now
from wattshed.sources.lake import Lake, DatasetVersion
from wattshed.sources.tables import FEED_TABLES, read_table

ANALYSIS_PATH = "analysis"
SAMPLE_PATH = "sample"
SAMPLE_STATION_COUNT = 3
PARENT_TABLES = {"session": "station", "snapshot": "station", "bms": "session"}
RECONCILIATION_SCHEMA = """
    table_name string, source_rows bigint, loaded_rows bigint, repeated_keys bigint, orphan_rows bigint,
    first_date date, last_date date, passed boolean"""
IMPORT_LOG_SCHEMA = "table_name string, source string, loaded_rows bigint, imported_at timestamp_ntz, status string"


def read_feed(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five feed tables from ``data_dir``, keyed by short name."""
    return {
        name: read_table(spark, data_dir, table) for name, table in FEED_TABLES.items()
    }


def _count_orphan_rows(version: DatasetVersion, table: str) -> int:
    """Count rows with no matching parent, pre-aggregating by foreign key to avoid join skew."""
    if table not in PARENT_TABLES:
        return 0
    join_keys = list(PRIMARY_KEYS[PARENT_TABLES[table]])
    child_counts = (
        version.read(table).groupBy(*join_keys).agg(count("*").alias("children"))
    )
    parent_keys = (
        version.read(PARENT_TABLES[table])
        .select(*join_keys, lit(True).alias("known"))
        .distinct()
    )
    orphans = child_counts.join(parent_keys, join_keys, "left").filter("known is null")
    return orphans.selectExpr("coalesce(sum(children), 0)").first()[0]


def _reconcile(version: DatasetVersion, source_df: DataFrame, table: str) -> dict:
    record_date = to_date(DATED_BY[table])
    key_stats = (
        version.read(table)
        .groupBy(*PRIMARY_KEYS[table])
        .agg(
            count("*").alias("n"),
            F.min(record_date).alias("first"),
            F.max(record_date).alias("last"),
        )
    )
    table_stats = key_stats.selectExpr(
        "coalesce(sum(n), 0) as loaded_rows",
        "count_if(n > 1) as repeated_keys",
        "min(first) as first_date",
        "max(last) as last_date",
    )
    metrics = table_stats.first().asDict() | {
        "source_rows": source_df.count(),
        "orphan_rows": _count_orphan_rows(version, table),
    }
    if metrics["loaded_rows"] != metrics["source_rows"]:
        raise RuntimeError(
            f"{table}: {metrics['loaded_rows']} rows were loaded of {metrics['source_rows']}"
        )
    return metrics | {
        "table_name": table,
        "passed": not (metrics["repeated_keys"] or metrics["orphan_rows"]),
    }


def import_feed(lake: Lake, data_dir: str) -> DataFrame:
    """Reload the full feed into typed tables and check row counts, key uniqueness and referential integrity.

    The tables, import log and date range are replaced together; previous versions remain in the
    dataset's history. Duplicate keys or orphan rows mark the import as failed, and a row count
    mismatch aborts it.
    """
    spark = lake.spark
    sources = read_feed(spark, data_dir)
    with lake.new_version(ANALYSIS_PATH) as version:
        version.write_all(sources | {"session": typed_sessions(sources["session"])})
        metrics_by_table = map_concurrently(
            spark, sources, lambda table: _reconcile(version, sources[table], table)
        )
        log_records = (
            metrics
            | {
                "source": f"{data_dir}/{FEED_TABLES[table]}.parquet",
                "imported_at": utc_now(),
            }
            | {"status": "SUCCESS" if metrics["passed"] else "FAILED"}
            for table, metrics in metrics_by_table.items()
        )
        version.write(
            "import_log", records_to_df(spark, log_records, IMPORT_LOG_SCHEMA)
        )
        version.note(
            status=(
                "SUCCESS"
                if all(metrics["passed"] for metrics in metrics_by_table.values())
                else "FAILED"
            ),
            first_date=metrics_by_table["session"]["first_date"],
            last_date=metrics_by_table["session"]["last_date"],
        )
    return records_to_df(spark, metrics_by_table.values(), RECONCILIATION_SCHEMA)


def sample_feed(
    feed: Mapping[str, DataFrame], station_ids: Sequence[int] | None = None
) -> dict[str, DataFrame]:
    """Filter the feed to ``station_ids`` (default: the three lowest), keeping their battery readings and all weather."""
    if station_ids is None:
        lowest_ids = (
            feed["station"]
            .select("station_id")
            .dropna()
            .distinct()
            .orderBy("station_id")
            .limit(SAMPLE_STATION_COUNT)
        )
        station_ids = [row.station_id for row in lowest_ids.collect()]
    filtered_tables = {
        name: feed[name].filter(col("station_id").isin(list(station_ids)))
        for name in ("station", "session", "snapshot")
    }
    session_ids = materialize(
        filtered_tables["session"].select("session_id").distinct()
    )
    readings = feed["bms"].join(session_ids, "session_id", "left_semi")
    return filtered_tables | {"weather": feed["weather"], "bms": readings}


def write_sample(
    lake: Lake, data_dir: str, station_ids: Sequence[int] | None = None
) -> DataFrame:
    """Write a sample to a directory that other jobs can use as ``data_dir``, and return the sampled rows' keys."""
    sample = sample_feed(read_feed(lake.spark, data_dir), station_ids)
    with lake.new_version(SAMPLE_PATH) as version:
        version.write_inputs({FEED_TABLES[name]: df for name, df in sample.items()})
    key_cols = ("station_id", "session_id", "record_time", "dt")
    key_dfs = (
        df.select(
            lit(name).alias("table_name"),
            *(column for column in key_cols if column in df.columns),
        )
        for name, df in read_feed(lake.spark, version.folder).items()
    )
    return union_all(key_dfs).select("table_name", *key_cols)
