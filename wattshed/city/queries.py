"""Queries over the public charging orders, each taking a SparkSession and an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from wattshed.config import DEFAULT_SETTINGS, Settings
from wattshed.operators.ordering import with_rank
from wattshed.runtime import materialize
from wattshed.sources.lake import Lake
from wattshed.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "public_orders"), read_table(
        spark, data_dir, "public_sites"
    )
