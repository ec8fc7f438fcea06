"""The portal's jobs as functions of a session and a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattshed.config import DEFAULT_SETTINGS, Settings
from wattshed.runtime import materialize
from wattshed.sources.lake import Lake
from wattshed.sources.tables import read_table
