"""Aggregate expressions for forecast and ranking evaluation metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

ERROR_METRICS = ("mae", "rmse", "wmape", "smape", "r2")


def error_metrics(
    actual: str,
    predicted: str,
    metrics: tuple[str, ...] = ERROR_METRICS,
    prefix: str = "",
) -> list[Column]:
    """Return error metric aggregates comparing the ``predicted`` and ``actual`` columns.

    ``wmape`` is null when all actual values are zero, and ``r2`` is null when they are constant.
    """
    error = f"({predicted} - {actual})"
    total_sum_squares = f"var_pop({actual}) * count({actual})"
    formulas = {
        "mae": f"avg(abs({error}))",
        "rmse": f"sqrt(avg({error} * {error}))",
        "wmape": f"try_divide(sum(abs({error})), sum(abs({actual})))",
        "smape": f"avg(2 * abs({error}) / greatest(abs({actual}) + abs({predicted}), 1e-9))",
        "r2": f"if({total_sum_squares} >= 1e-9, 1 - try_divide(sum({error} * {error}), {total_sum_squares}), null)",
    }
    return [expr(formulas[name]).alias(prefix + name) for name in metrics]


def pooled_errors(prefix: str = "") -> list[Column]:
    """Combine per-group ``mae`` and ``rmse`` into overall metrics, weighted by the row count column ``n``."""
    return [
        expr(f"try_divide(sum(n * {prefix}mae), sum(n))").alias(f"{prefix}mae"),
        expr(f"sqrt(try_divide(sum(n * {prefix}rmse * {prefix}rmse), sum(n)))").alias(
            f"{prefix}rmse"
        ),
    ]


def ranking_metrics(rank: str) -> list[Column]:
    """Return hit rate, MRR and NDCG aggregates, given the 1-based rank of the relevant item in each ranking."""
    return [
        expr(f"avg(double({rank} = 1))").alias("hit_rate_1"),
        expr(f"avg(double({rank} <= 3))").alias("hit_rate_3"),
        expr(f"avg(1 / {rank})").alias("mrr"),
        expr(f"avg(if({rank} <= 3, 1 / log2({rank} + 1), 0))").alias("ndcg_3"),
    ]
