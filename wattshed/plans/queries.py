"""Entry points for the end-to-end pipelines, each taking a Spark session and a directory of input tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from wattshed.config import DEFAULT_SETTINGS, Settings
from wattshed.feed import load
from wattshed.feed.inputs import RawFeed
from wattshed.plans.nightly import CATALOG_TABLES, NightlyRun, write_dashboard_inputs
from wattshed.runtime import run_concurrently
from wattshed.sources.delivery import export_delivery
from wattshed.sources.lake import Lake
from wattshed.sources.tables import read_table

log = logging.getLogger(__name__)


def nightly_lake_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run all sixteen stages on the operator's feed, from CSV files to a published release."""
    return NightlyRun(Lake(spark, settings), export_delivery(spark, data_dir)).execute()
