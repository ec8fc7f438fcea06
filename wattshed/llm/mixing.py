"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Among all sampling rates ``0 <= r <= max_copies`` that meet each source's target word count,
those closest in relative entropy to sampling every document once are

    r = min(max_copies, exp(tilt * size))

with one Lagrange multiplier, ``tilt``, per source. The multipliers minimise a convex dual whose gradient is the
sampled word count minus the target, and whose Hessian is diagonal. The rates of long documents deviate most from 1.

There may be as many sources as documents, so they stay in DataFrames and only scalar totals reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    nullifzero,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from wattshed.llm.rows import document_id, look_up, row_struct
from wattshed.llm.words import null_to_empty, word_count
from wattshed.operators.frames import null_safe_join
from wattshed.operators.ordering import with_rank, with_running_totals
from wattshed.runtime import materialize

MAX_NEWTON_STEPS = 100
TOLERANCE = 1e-6


@dataclass(frozen=True)
class Mixture:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source name to weight, where missing sources get 0, or a
    sequence that is cycled over the sources in code point order, nulls last. The sources share
    ``budget`` times the corpus word count, and each document is sampled at most ``max_copies`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "a mixture needs weights and a budget that are not negative, and at least one copy"
            )


def _select_document_sizes(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        document_id(),
        col("source").cast("string"),
        word_count(null_to_empty()).alias("size"),
        *extra_cols,
    )


def _with_weights(sources: DataFrame, mixture: Mixture) -> DataFrame:
    if isinstance(mixture.weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(value))
            for name, value in mixture.weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    weight_cycle = lit([float(weight) for weight in mixture.weights])
    ranked = with_rank(sources, [asc_nulls_last("source")])
    return ranked.withColumn(
        "weight",
        weight_cycle[((col("rank_no") - 1) % len(mixture.weights)).cast("int")],
    )


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its cap."""
    max_words = col("source_size") * mixture.max_copies
    weight = col("weight")
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > max_words
        totals = sources.agg(
            count_if(is_capped).alias("capped"),
            (
                F.sum("source_size") * mixture.budget
                - F.sum(when(is_capped, max_words).otherwise(0))
            ).alias("words"),
            F.sum(when(~is_capped, weight)).alias("weight"),
        ).first()
        if totals.capped <= prev_capped_count or not totals.weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, max_words.cast("double"))
            )
        words_per_weight = totals.words / totals.weight
        prev_capped_count = totals.capped


def _sampling_rate(mixture: Mixture) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(mixture.max_copies)))
    return when(col("size") > 0, capped_rate).otherwise(0.0)


def _initial_tilts(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Initialise each tilt, bracketed by the tilts that give the shortest and longest documents the source's mean rate.

    A source whose target is zero or at its cap has an infinite tilt and needs no Newton step.
    """
    log_rate = (
        when(col("target") <= 0, -math.inf)
        .when(col("target") >= col("source_size") * mixture.max_copies, math.inf)
        .otherwise(log(col("target") / col("source_size")))
    )
    bounds = log_rate / col("shortest"), log_rate / col("longest")
    return sources.filter("source_size > 0").select(
        "source",
        "target",
        (log_rate * col("documents") / col("source_size")).alias("tilt"),
        least(*bounds).alias("low"),
        greatest(*bounds).alias("high"),
    )


def _newton_step(
    histogram: DataFrame, estimates: DataFrame, mixture: Mixture
) -> DataFrame:
    """Run one Newton step for all sources, falling back to bisection where the step would leave its bracket."""
    rate = _sampling_rate(mixture)
    state_cols = ["source", "target", "tilt", "low", "high"]
    sampled_words = col("words") * rate
    curvature_term = when(rate < mixture.max_copies, sampled_words * col("size"))
    # Decimal sums are order-independent, which keeps the steps deterministic across runs.
    derivatives = (
        null_safe_join(histogram, estimates.select(*state_cols), ["source"], "inner")
        .groupBy(*state_cols)
        .agg(
            (F.sum(sampled_words.cast("decimal(38,10)")) - col("target")).alias(
                "gradient"
            ),
            F.sum(curvature_term.cast("decimal(38,10)")).alias("curvature"),
        )
    )
    return derivatives.selectExpr(
        "source",
        "target",
        "tilt",
        "if(gradient < 0, greatest(tilt, low), low) as low",
        "if(gradient > 0, least(tilt, high), high) as high",
        "tilt - try_divide(gradient, curvature) as proposed",
        f"abs(gradient) <= greatest(0.01, target * {TOLERANCE}) as solved",
    ).withColumn(
        "tilt",
        expr(
            "case when solved then tilt when proposed between low and high then proposed else (low + high) / 2 end"
        ),
    )


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, mixture: Mixture
) -> DataFrame:
    estimates = _initial_tilts(sources, mixture)
    for _ in range(MAX_NEWTON_STEPS):
        estimates = materialize(_newton_step(histogram, estimates, mixture))
        if estimates.filter("not solved").isEmpty():
            return estimates.select("source", "tilt")
    raise ArithmeticError(
        f"the mixture's rates did not settle in {MAX_NEWTON_STEPS} steps"
    )


def _with_rates(doc_sizes: DataFrame, plan: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``rate`` and its round-up ``priority``: the odds ratio of a seeded uniform draw to the rate's fractional part."""
    draw = (
        shiftrightunsigned(xxhash64(lit(mixture.seed), "doc_id", "size"), 12) + 0.5
    ) / 2**52
    fraction = col("rate") - floor("rate")
    return (
        look_up(doc_sizes, plan, "source", "documents", spread_by="doc_id")
        .withColumn("rate", _sampling_rate(mixture))
        .withColumn(
            "priority", try_divide(draw * (1 - fraction), (1 - draw) * fraction)
        )
    )


def _compute_rounding_thresholds(doc_rates: DataFrame) -> DataFrame:
    """Find each source's priority cutoff at which rounding up offsets the words lost by rounding down (Pareto sampling)."""
    candidates = (
        doc_rates.filter("priority is not null")
        .groupBy("source", "priority")
        .agg(
            F.sum("size").alias("words"),
            expr("sum(cast(size * (rate - floor(rate)) as decimal(18,6)))").alias(
                "lost"
            ),
        )
    )
    cumulative = with_running_totals(
        candidates,
        ["priority"],
        {"reached": col("words")},
        ["source"],
        totals={"owed": col("lost")},
    )
    return (
        cumulative.filter("reached - words / 2 <= owed")
        .groupBy("source")
        .agg(F.max("priority").alias("threshold"))
    )


def _build_sampling_plan(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per source with the parameters needed to compute each document's copy count."""
    histogram = materialize(
        doc_sizes.groupBy("source", "size").agg(
            count("*").alias("documents"), F.sum("size").alias("words")
        )
    )
    sources = histogram.groupBy("source").agg(
        F.sum("documents").alias("documents"),
        F.sum("words").alias("source_size"),
        F.min(nullifzero("size")).alias("shortest"),
        F.max("size").alias("longest"),
    )
    sources = _with_targets(materialize(_with_weights(sources, mixture)), mixture)
    targets = sources.select("source", "documents", "source_size", "target")
    tilts = materialize(
        null_safe_join(targets, _solve_tilts(histogram, sources, mixture), ["source"])
    )
    return materialize(
        null_safe_join(
            tilts,
            _compute_rounding_thresholds(_with_rates(doc_sizes, tilts, mixture)),
            ["source"],
        )
    )


def _with_copies(doc_sizes: DataFrame, plan: DataFrame, mixture: Mixture) -> DataFrame:
    return _with_rates(doc_sizes, plan, mixture).withColumn(
        "copies", expr("int(floor(rate)) + if(priority <= threshold, 1, 0)")
    )


def compute_document_copies(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, rate, copies)`` for every row, with sizes in words.

    Each source's sampled word count is within half a document of its target. Documents without words,
    including null texts, get no copies. A null source is treated as its own source. Duplicate rows are
    counted separately, and rows with the same ``doc_id``, source and size get the same number of copies.
    """
    doc_sizes = materialize(_select_document_sizes(docs))
    doc_copies = _with_copies(
        doc_sizes, _build_sampling_plan(doc_sizes, mixture), mixture
    )
    return doc_copies.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample ``docs`` using the copy counts from ``compute_document_copies``, preserving all columns."""
    plan = _build_sampling_plan(materialize(_select_document_sizes(docs)), mixture)
    doc_copies = _with_copies(_select_document_sizes(docs, row_struct()), plan, mixture)
    return doc_copies.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )
