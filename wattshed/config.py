"""Run configuration: output location, train/validation/test splits and model hyperparameters."""

from __future__ import annotations

import re
import tomllib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, is_dataclass, replace
from datetime import UTC, date, datetime, timedelta


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted regression trees.

    MLlib samples split candidates per partition, so ``partitions`` affects how a shared model is fitted.
    It is a minimum: large training sets get one partition per 250,000 rows.
    """

    trees: int = 20
    depth: int = 5
    bins: int = 64
    learning_rate: float = 0.1
    loss: str = "squared"
    seed: int = 20260912
    partitions: int = 4


@dataclass(frozen=True)
class FactorizationSettings:
    """Hyperparameters for non-negative alternating least squares (ALS) matrix factorization."""

    rank: int = 12
    iterations: int = 10
    regularization: float = 0.1
    alpha: float = 20.0
    seed: int = 20260912


@dataclass(frozen=True)
class SplitDates:
    """Exclusive end dates of the train, validation and test periods."""

    train_end: date = date(2026, 8, 18)
    validation_end: date = date(2026, 9, 1)
    test_end: date = date(2026, 9, 11)

    def __post_init__(self) -> None:
        if not self.train_end <= self.validation_end <= self.test_end:
            raise ValueError(f"split dates are out of order: {self}")


@dataclass(frozen=True)
class MapCentres:
    """Centre points (longitude, latitude) around which the dashboard plots each district's stations."""

    default: tuple[float, float] = (116.4074, 39.9042)
    districts: dict[str, tuple[float, float]] = field(default_factory=dict)


@dataclass(frozen=True)
class CitySettings:
    """Filters that select the public orders to include and the sites to forecast.

    A site needs at least ``min_orders`` orders and activity in all ``months``. ``station_limit`` keeps the N busiest.
    """

    months: Sequence[str] = ("2025-01", "2025-07")
    min_orders: int = 2000
    station_limit: int | None = None

    def __post_init__(self) -> None:
        if not self.months or not all(
            re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", month) for month in self.months
        ):
            raise ValueError(
                f"the city's months must be given as yyyy-MM: {self.months}"
            )


def new_run_id() -> str:
    """Generate a unique run ID that sorts by start time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a run.

    If ``root`` is unset, the run writes to a new directory under ``spark.checkpoint.dir``. If ``run_id`` is unset,
    one is generated. ``stream_partitions`` sets a new stream's state partition count, which cannot be changed later.
    """

    root: str | None = None
    run_id: str | None = None
    data_nature: str = "simulated"
    catalog_namespace: str = "charging"
    ingest_date: date = date(2026, 9, 12)
    forecast_origin: datetime = datetime(2026, 9, 11, 23)
    stream_partitions: int | None = None
    splits: SplitDates = SplitDates()
    city: CitySettings = CitySettings()
    load_model: BoostingSettings = BoostingSettings()
    city_model: BoostingSettings = BoostingSettings(
        trees=36, depth=6, learning_rate=0.05, loss="absolute", seed=20260915
    )
    portal_model: BoostingSettings = BoostingSettings(
        trees=30, depth=5, learning_rate=0.05, loss="absolute", seed=20260915
    )
    demand_model: FactorizationSettings = FactorizationSettings()
    map_centres: MapCentres = field(default_factory=MapCentres)

    def __post_init__(self) -> None:
        if self.run_id is not None and not re.fullmatch(r"\w[\w.-]*", self.run_id):
            raise ValueError(f"run id {self.run_id!r} cannot be used in a folder name")
        if self.forecast_origin != self.forecast_origin.replace(
            minute=0, second=0, microsecond=0, tzinfo=None
        ):
            raise ValueError(
                "the forecast origin must be a full wall-clock hour without a zone"
            )
        if (
            self.forecast_origin + timedelta(hours=1)
        ).date() < self.splits.validation_end:
            raise ValueError(
                "models would be trained or chosen on hours after the forecast origin"
            )

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Load settings from a TOML file, using defaults for omitted keys."""
        with open(path, "rb") as file:
            overrides = tomllib.load(file)
        defaults = cls()
        for name, value in overrides.items():
            if is_dataclass(section := getattr(defaults, name, None)):
                overrides[name] = replace(section, **value)
        return replace(defaults, **overrides)


DEFAULT_SETTINGS = Settings()
