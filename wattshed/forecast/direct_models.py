"""Direct multi-horizon models, shared across stations, that forecast per-device energy over 1, 6 and 24 hours."""

from __future__ import annotations

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from wattshed.forecast.baselines import FALLBACK_MODEL
from wattshed.forecast.features import (
    FEATURES,
    KEY_COLUMNS,
    LOAD_FEATURES_PATH,
    unpivot_horizons_sql,
    with_direct_targets,
)
from wattshed.functions.metrics import error_metrics, pooled_errors
from wattshed.operators.boosting import (
    Models,
    fit_and_save,
    load_models,
    with_predictions,
)
from wattshed.operators.series import HORIZONS
from wattshed.runtime import map_concurrently, materialize
from wattshed.sources.documents import collect_records
from wattshed.sources.lake import Lake, DatasetVersion

DIRECT_MODELS_PATH = "models/load/direct"
SCORED_HISTORY_PATH = "exports/scored_history"
MODEL_HORIZONS = {f"gbt_h{hours}": hours for hours in HORIZONS}
SHARED_GBT_MODEL = "shared_gbt"


def station_errors(labelled_df: DataFrame, models: Models) -> DataFrame:
    """Compute GBT and baseline errors per station, horizon and held-out split, selecting by validation MAE."""
    unpivot_sql = unpivot_horizons_sql(
        split="split_h{hours}",
        target="target_h{hours}",
        baseline="baseline_h{hours}",
        gbt="gbt_h{hours} * device_count",
    )
    gbt_beats_baseline = "bool_or(split = 'validation' and gbt_mae < baseline_mae) over (partition by station_id, horizon)"
    return (
        with_predictions(
            labelled_df.filter("split in ('validation', 'test')"), FEATURES, models
        )
        .selectExpr("station_id", unpivot_sql)
        .filter("split in ('validation', 'test')")
        .groupBy("station_id", "horizon", "split")
        .agg(
            count("*").alias("n"),
            *error_metrics("target", "baseline", ("mae", "rmse"), "baseline_"),
            *error_metrics("target", "gbt", prefix="gbt_"),
        )
        .withColumn(
            "winner",
            expr(f"if({gbt_beats_baseline}, '{SHARED_GBT_MODEL}', '{FALLBACK_MODEL}')"),
        )
        .withColumn(
            "improvement",
            expr(
                f"1 - try_divide(if(winner = '{SHARED_GBT_MODEL}', gbt_mae, baseline_mae), baseline_mae)"
            ),
        )
    )


def train(lake: Lake) -> DataFrame:
    """Train and save one model per horizon, write the ``production`` table and return the per-station errors."""
    feature_version = lake.current(LOAD_FEATURES_PATH)
    labelled_df = materialize(with_direct_targets(feature_version.read("features")))
    with lake.new_version(DIRECT_MODELS_PATH) as version:

        def fit_model(name: str) -> GBTRegressionModel | None:
            hours = MODEL_HORIZONS[name]
            train_df = labelled_df.filter(f"split_h{hours} = 'train'")
            label = expr(f"target_h{hours} / device_count")
            return fit_and_save(
                version,
                name,
                train_df,
                FEATURES,
                label,
                KEY_COLUMNS,
                lake.settings.load_model,
            )

        errors_df = version.write(
            "production",
            station_errors(
                labelled_df, map_concurrently(lake.spark, MODEL_HORIZONS, fit_model)
            ),
        )
        pooled_df = errors_df.groupBy("horizon", "split").agg(
            F.sum("n").alias("n"),
            *pooled_errors("baseline_"),
            *pooled_errors("gbt_"),
            count("*").alias("stations"),
            expr(f"count_if(winner = '{SHARED_GBT_MODEL}') as model_wins"),
        )
        version.note(
            feature_version=feature_version.name, pooled=collect_records(pooled_df)
        )
    return errors_df


def score_history(lake: Lake) -> DataFrame:
    """Score the current feature table with the current models and write the per-device predictions."""
    feature_version = lake.current(LOAD_FEATURES_PATH)
    model_version = lake.current(DIRECT_MODELS_PATH)
    scored_df = with_predictions(
        feature_version.read("features"), FEATURES, load_models(model_version, FEATURES)
    )
    with lake.new_version(SCORED_HISTORY_PATH) as version:
        stored_df = version.write(
            "hours",
            scored_df.select(
                *KEY_COLUMNS,
                "load_kwh",
                "device_count",
                "facility_type",
                "split",
                *MODEL_HORIZONS,
            ),
        )
        counts = stored_df.selectExpr(
            "count(*) as rows", "count(distinct station_id) as stations"
        ).first()
        version.note(
            **counts.asDict(),
            feature_version=feature_version.name,
            model_version=model_version.name,
        )
    return stored_df


def forecast_candidates(
    model_version: DatasetVersion, inference_df: DataFrame
) -> DataFrame:
    """Return the baseline (``baseline_kwh``) and GBT (``gbt_kwh``) energy forecasts per station and ``horizon``."""
    predictions_df = with_predictions(
        inference_df.filter("step = 1"), FEATURES, load_models(model_version, FEATURES)
    )
    gbt_df = predictions_df.selectExpr(
        "station_id", unpivot_horizons_sql(gbt_kwh="gbt_h{hours} * device_count")
    )
    running_total = F.sum("baseline_8week").over(
        Window.partitionBy("station_id").orderBy("step")
    )
    baseline_df = inference_df.select(
        "station_id", col("step").alias("horizon"), running_total.alias("baseline_kwh")
    )
    return baseline_df.join(gbt_df, ["station_id", "horizon"])


def forecast_horizon_totals(
    model_version: DatasetVersion, inference_df: DataFrame
) -> DataFrame:
    """Return each station's selected model and its cumulative energy forecast at steps 1, 6 and 24."""
    selected_models_df = (
        model_version.read("production")
        .filter("split = 'validation'")
        .select("station_id", "horizon", "winner")
    )
    return (
        forecast_candidates(model_version, inference_df)
        .join(selected_models_df, ["station_id", "horizon"], "left")
        .selectExpr(
            *("station_id", "horizon as step"),
            f"coalesce(winner, '{FALLBACK_MODEL}') as direct_model",
            f"if(winner = '{SHARED_GBT_MODEL}', gbt_kwh, baseline_kwh) as direct_total_kwh",
        )
    )
