"""The nightly pipeline that processes the operator's feed from delivered files to a published release.

Each stage reads only the persisted output of earlier stages, so any stage can also run on its own.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from wattshed.demand import models as demand_models
from wattshed.demand.profile import USER_SLOTS, store_profile
from wattshed.feed import clean_layer, load, profile, quality, reports
from wattshed.feed.inputs import CleanFeed, RawFeed
from wattshed.forecast import (
    direct_models,
    features,
    issue,
    shared_model,
    station_models,
)
from wattshed.operators.frames import records_to_df
from wattshed.plans import audit, feed_release
from wattshed.runtime import run_concurrently, materialize
from wattshed.sources import catalog
from wattshed.sources.delivery import ingest_delivery
from wattshed.sources.files import utc_now
from wattshed.sources.lake import Lake

log = logging.getLogger(__name__)

STAGES = (
    "ingest_raw_feed",
    "quality_report",
    "clean_feed_layer",
    "distribution_profile",
    "build_load_layer",
    "build_operation_reports",
    "load_feature_table",
    "train_global_load_model",
    "train_direct_load_models",
    "train_station_load_models",
    "user_slot_profile",
    "train_user_demand_models",
    "evaluate_load_models",
    "predict_station_load",
    "register_catalog_tables",
    "publish_dashboard_release",
)

# Maps catalog names to (dataset, table). Prefixes: dwd is detail, dws summary and ads application data.
CATALOG_TABLES = {
    "dwd_station": (clean_layer.CLEAN, "station"),
    "dwd_weather": (clean_layer.CLEAN, "weather"),
    "dwd_session": (clean_layer.CLEAN, "session"),
    "dwd_snapshot": (clean_layer.CLEAN, "snapshot"),
    "dwd_bms": (clean_layer.CLEAN, "bms"),
    "dws_station_15m_load": (load.LOAD_PATH, "station_quarter_load"),
    "dws_station_hourly_load": (load.LOAD_PATH, "station_hourly_load"),
    "dws_district_hourly": (load.LOAD_PATH, "district_hourly_load"),
    "dws_station_daily_operation": (load.LOAD_PATH, "station_daily_operation"),
    "dws_user_slot_profile": (USER_SLOTS, "ratings"),
    "ads_data_quality_report": (quality.QUALITY, "rules"),
    "ads_load_forecast": (issue.FORECAST, "forecast"),
}


class FeedBlockedError(RuntimeError):
    """Raised when an invalid station prevents the clean layer from being built."""


class NightlyRun:
    """A pipeline run on a lake. Each name in ``STAGES`` is a method that runs that stage and returns its result."""

    def __init__(self, lake: Lake, delivery: str | None = None) -> None:
        self.lake = lake
        self.delivery = delivery

    def execute(
        self, stages: Sequence[str] = STAGES, resume: bool = False
    ) -> DataFrame:
        """Run the given stages in order, stop at the first failure, and return the status of each stage.

        ``resume`` reuses the stages that already succeeded with the same run id and settings,
        up to the first that did not. Ingestion always reruns, to detect a changed delivery.
        """
        if unknown_stages := set(stages) - set(STAGES):
            raise ValueError(f"unknown stages: {', '.join(sorted(unknown_stages))}")
        results, failed = [], False
        for stage in sorted(stages, key=STAGES.index):
            previous_success = audit.earlier_success(self.lake, stage)
            resume = resume and previous_success is not None
            if failed:
                record = {"stage": stage, "status": audit.SKIPPED}
            elif resume and stage != "ingest_raw_feed":
                record = previous_success
            else:
                record = self._attempt(stage)
            failed = record["status"] != audit.SUCCESS
            results.append(record | {"stage_no": STAGES.index(stage) + 1})
        return records_to_df(
            self.lake.spark,
            results,
            "stage_no int, stage string, status string, output_rows bigint",
        )

    def _attempt(self, stage: str) -> dict:
        attempt = audit.begin_attempt(self.lake, stage)
        try:
            row_count = getattr(self, stage)().count()
        except Exception as error:
            log.exception("stage %s of run %s failed", stage, self.lake.run_id)
            return audit.end_attempt(self.lake, attempt, error=error)
        log.info(
            "stage %s gave %d rows in %s",
            stage,
            row_count,
            utc_now() - attempt["started_at"],
        )
        return audit.end_attempt(self.lake, attempt, row_count)

    @cached_property
    def _raw(self) -> RawFeed:
        return RawFeed.from_lake(self.lake)

    @property
    def _clean(self) -> CleanFeed:
        return clean_layer.read_clean_layer(self.lake)

    @property
    def _hourly(self) -> DataFrame:
        return load.read_hourly_load(self.lake)

    def ingest_raw_feed(self) -> DataFrame:
        """Ingest the delivered files into the immutable raw layer."""
        if not self.delivery:
            raise ValueError("the ingest needs the folder of the delivered files")
        return ingest_delivery(self.lake, self.delivery)

    def quality_report(self) -> DataFrame:
        """Count the violations of each data quality rule before any cleaning."""
        return quality.store_rule_report(self.lake, self._raw)

    def clean_feed_layer(self) -> DataFrame:
        """Write the clean and quarantine tables. Fails if any station is invalid."""
        counts_df = clean_layer.store_clean_layer(self.lake, self._raw)
        if counts_df.first().blocked:
            raise FeedBlockedError(
                f"invalid stations are in {self.lake.current(clean_layer.QUARANTINE).path('station')}"
            )
        return counts_df

    def distribution_profile(self) -> DataFrame:
        """Profile charging power per station and sessions per user."""
        return profile.store_profiles(self.lake, self._clean.sessions)

    def build_load_layer(self) -> DataFrame:
        """Allocate session energy to time intervals. Fails if the energy totals do not reconcile."""
        return load.write_load_layer(self.lake, self._clean)

    def build_operation_reports(self) -> DataFrame:
        """Write the ten operational reports for the latest date in the data."""
        return reports.store_reports(self.lake, self._clean, self._hourly)

    def load_feature_table(self) -> DataFrame:
        """Write a new version of the forecasting feature table."""
        return features.write_features(self.lake, self._hourly)

    def train_global_load_model(self) -> DataFrame:
        """Train the next-hour model shared by all stations."""
        return shared_model.train(self.lake)

    def train_direct_load_models(self) -> DataFrame:
        """Train the shared models for the 1-, 6- and 24-hour horizons."""
        return direct_models.train(self.lake)

    def train_station_load_models(self) -> DataFrame:
        """Train per-station models and select each station's production model."""
        return station_models.train(self.lake, self._clean.stations, self._hourly)

    def user_slot_profile(self) -> DataFrame:
        """Compute hour-of-week ratings for each user, holding out the last two sessions."""
        return store_profile(self.lake, self._clean.sessions)

    def train_user_demand_models(self) -> DataFrame:
        """Train and select the demand models, and write the publishable report."""
        scores_df = demand_models.train(self.lake)
        demand_models.store_report(self.lake)
        return scores_df

    def evaluate_load_models(self) -> DataFrame:
        """Compare all load models across the network on test days."""
        return station_models.evaluate(self.lake)

    def predict_station_load(self) -> DataFrame:
        """Forecast the next 24 hours. Fails if the models were trained on different features."""
        return issue.store_forecast(self.lake, self._clean, self._hourly)

    def register_catalog_tables(self) -> DataFrame:
        """Register the stored tables in the SQL catalog."""
        return catalog.register_tables(self.lake, CATALOG_TABLES)

    def publish_dashboard_release(self) -> DataFrame:
        """Publish the seven payloads. Fails if the release is rejected, leaving the previous one current."""
        return feed_release.publish_release(self.lake, self._clean.stations)


def write_dashboard_inputs(lake: Lake, raw_feed: RawFeed) -> None:
    """Write all inputs of the dashboard release directly from the validated feed, skipping intermediate layers."""
    spark = lake.spark
    clean_feed = raw_feed.clean(stored=("sessions", "snapshots"))
    hourly_df = materialize(load.hourly_load(clean_feed))

    def train_station_models() -> None:
        shared_model.train(lake)
        station_models.train(lake, clean_feed.stations, hourly_df)

    def run_forecast_pipeline() -> None:
        features.write_features(lake, hourly_df)
        run_concurrently(spark, train_station_models, lambda: direct_models.train(lake))
        issue.store_forecast(lake, clean_feed, hourly_df)

    def run_demand_pipeline() -> None:
        store_profile(lake, clean_feed.sessions)
        demand_models.train(lake)
        demand_models.store_report(lake)

    run_concurrently(
        spark,
        run_forecast_pipeline,
        run_demand_pipeline,
        lambda: reports.store_reports(lake, clean_feed, hourly_df),
        lambda: quality.store_rule_report(lake, raw_feed),
    )
