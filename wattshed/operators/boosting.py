"""Training, persistence and inference for MLlib gradient-boosted regression trees."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from wattshed.config import BoostingSettings
from wattshed.functions.numbers import non_negative
from wattshed.runtime import enable_checkpoints, map_concurrently
from wattshed.sources.lake import DraftVersion, DatasetVersion

# Each task scans its whole partition for every level of every tree, at about 700 bytes per row of 40 features.
ROWS_PER_PARTITION = 250_000

Models = Mapping[str, GBTRegressionModel | None]


class ModelMismatchError(RuntimeError):
    """Raised when a saved model is incompatible with the requested features."""


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an MLlib vector."""
    return array_to_vector(expr(f"cast(array({', '.join(features)}) as array<double>)"))


def fit_and_save(
    version: DraftVersion,
    name: str,
    train_df: DataFrame,
    features: Sequence[str],
    label: Column,
    keys: Sequence[str],
    settings: BoostingSettings,
) -> GBTRegressionModel | None:
    """Fit a model on the labelled hourly rows of ``train_df``, save it and record it in the manifest.

    Returns ``None`` if there are no labelled rows. MLlib samples rows by position, so they are first
    repartitioned and sorted by ``keys`` to make training deterministic regardless of input order.
    For the same reason, the partition count is derived from the row count rather than the cluster size.
    """
    enable_checkpoints(train_df.sparkSession)
    labelled_df = train_df.withColumn("label", label).filter("label is not null")
    train_stats = labelled_df.selectExpr(
        "count(*) as train_rows",
        "min(event_hour) as train_start",
        "max(event_hour) as train_end",
    ).first()
    entry = train_stats.asDict() | {
        "features": list(features),
        "settings": asdict(settings),
    }
    version.manifest.setdefault("models", {})[name] = entry
    if not train_stats.train_rows:
        return None

    num_partitions = max(
        settings.partitions, math.ceil(train_stats.train_rows / ROWS_PER_PARTITION)
    )
    sorted_df = labelled_df.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys
    )
    # MLlib plans its input twice, so checkpoint to avoid repeating the shuffle.
    samples_df = sorted_df.select(
        feature_vector(features).alias("features"), "label"
    ).checkpoint()
    model = GBTRegressor(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        maxBins=settings.bins,
        stepSize=settings.learning_rate,
        lossType=settings.loss,
        seed=settings.seed,
    ).fit(samples_df)
    model.save(version.path(name))
    entry["importances"] = model.featureImportances.toArray().tolist()
    return model


def validate_features(
    version: DatasetVersion, features: Sequence[str], feature_version: str | None = None
) -> None:
    """Raise ``ModelMismatchError`` if a model was trained on a different feature list or, if given, feature version."""
    for name, entry in version.manifest["models"].items():
        if entry["features"] != list(features):
            raise ModelMismatchError(
                f"{version.path(name)} was trained on other features"
            )
    if (
        feature_version
        and (trained_on := version.manifest["feature_version"]) != feature_version
    ):
        raise ModelMismatchError(
            f"{version.folder} was trained on feature version {trained_on}, not {feature_version}"
        )


def load_models(
    version: DatasetVersion, features: Sequence[str], names: Sequence[str] | None = None
) -> Models:
    """Load the named models of a version, or all by default. Models with no training data map to ``None``."""
    validate_features(version, features)
    entries = version.manifest["models"]

    def load_model(name: str) -> GBTRegressionModel | None:
        return (
            GBTRegressionModel.load(version.path(name))
            if entries[name]["train_rows"]
            else None
        )

    return map_concurrently(version.lake.spark, names or entries, load_model)


def with_predictions(
    df: DataFrame, features: Sequence[str], models: Models
) -> DataFrame:
    """Add a prediction column per model in one pass, with no join. Negatives are clipped to 0; ``None`` models give null."""
    df = df.withColumn("features", feature_vector(features))
    for name, model in models.items():
        if model is None:
            df = df.withColumn(name, lit(None).cast("double"))
        else:
            df = (
                model.transform(df)
                .withColumn(name, non_negative("prediction"))
                .drop("prediction")
            )
    return df.drop("features")
