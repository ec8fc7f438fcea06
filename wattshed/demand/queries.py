"""User demand queries, each taking a SparkSession and an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattshed.config import DEFAULT_SETTINGS, Settings
from wattshed.feed.inputs import RawFeed
from wattshed.operators.frames import with_scalars
from wattshed.runtime import materialize
from wattshed.sources.lake import Lake
