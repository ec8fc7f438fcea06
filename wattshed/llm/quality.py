"""Apply quality rules in a short-circuit cascade, using only DataFrame operations.

A document is rejected by the first rule it fails, and later rules are skipped. Each rule's runtime
and rejection rate are measured on a sample, and the rules are ordered by rejections per second. The sample
affects only that order: every document is evaluated, and whether it is kept does not depend on the sample.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    expr,
    flatten,
    isnull,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wattshed.llm.insults import MAX_LABELLED_IDS, build_insult_rule, learn_insults
from wattshed.llm.rows import document_id, row_struct
from wattshed.llm.words import WORD_CHARACTER, null_to_empty, extract_words
from wattshed.runtime import materialize

SAMPLE_ROWS = 1000
MIN_SECONDS = 1e-3
SYMBOL_PATTERN = r"[#*$%&|<>]"

# SQL predicates that reject a document. They can reference ``text`` and any of ``METRIC_COLUMNS``.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
}
RULES = BASE_RULES | {
    "symbols": "100 * n_symbols > 3L * length(text)",
    "repeated_lines": "n_dup_lines >= 3 and 100 * n_dup_lines > 40 * n_lines",
    "shouting": r"100L * length(regexp_replace(text, r'\P{Lu}+', '')) > 30L * length(text)",
    "few_letters": r"2L * length(regexp_replace(text, r'[\p{L}\p{M}\s]+', '')) > length(text)",
    "insults": build_insult_rule(),
}
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


class RuleEstimate(NamedTuple):
    """A rule's runtime on the sample, and its rejection rate among the sampled rows that pass earlier rules."""

    rule: str
    seconds: float
    rejected: float


def rules_from_labels(
    docs: DataFrame, labels: DataFrame, labelled_ids: int = MAX_LABELLED_IDS
) -> dict[str, str]:
    """Return ``RULES`` with the insult list extended by terms learned from at most ``labelled_ids`` labelled documents."""
    return RULES | {
        "insults": build_insult_rule(learn_insults(docs, labels, labelled_ids))
    }


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it inside a loop."""
    return transform(array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting makes equal trigrams adjacent."""
    trigrams = transform(
        sequence(lit(0), size(words) - 3),
        lambda i: struct(
            concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("phrase"),
            i.alias("at"),
        ),
    )

    def count_covered_words(ordered: Column) -> Column:
        indices = sequence(lit(1), size(ordered) - 1)
        duplicate_indices = F.filter(
            indices, lambda i: ordered[i]["phrase"] == ordered[i - 1]["phrase"]
        )
        pairs = transform(
            duplicate_indices, lambda i: array(ordered[i - 1]["at"], ordered[i]["at"])
        )
        spans = transform(
            array_distinct(flatten(pairs)),
            lambda start: array(start, start + 1, start + 2),
        )
        return size(array_distinct(flatten(spans)))

    return when(
        size(words) > 3, _evaluate_once(sort_array(trigrams), count_covered_words)
    ).otherwise(0)


def _compute_metrics(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``extra_cols``, the text and its quality metrics. Spark computes a metric only where it is used."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    split_docs = docs.select(*extra_cols, null_to_empty().alias("text")).withColumns(
        {
            "words": extract_words(text),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)
            ),
        }
    )
    metrics = (
        size(words),
        length(array_join(words, "")),
        regexp_count(text, lit(SYMBOL_PATTERN)),
        size(lines),
        _evaluate_once(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        _evaluate_once(words, _count_repeated_words),
    )
    return split_docs.withColumns(
        {
            name: value.cast("long")
            for name, value in zip(METRIC_COLUMNS, metrics, strict=True)
        }
    )


def _time_condition(sample: DataFrame, condition: str) -> float:
    start_time = time.perf_counter()
    sample.selectExpr(condition).write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start_time


def order_rules(
    seconds: Mapping[str, float], outcomes: Mapping[frozenset[str], int]
) -> list[RuleEstimate]:
    """Order rules greedily by rejections per second, scoring each on the rows that pass all earlier rules.

    ``outcomes`` maps each set of failed rules to its row count in the sample. Ties go to the cheaper rule.
    """
    remaining = sorted(seconds, key=seconds.get)
    plan = []
    while remaining:
        rejections = {
            rule: sum(count for failed, count in outcomes.items() if rule in failed)
            for rule in remaining
        }
        best = max(remaining, key=lambda rule: rejections[rule] / seconds[rule])
        plan.append(
            RuleEstimate(
                best, seconds[best], rejections[best] / max(sum(outcomes.values()), 1)
            )
        )
        outcomes = {
            failed: count for failed, count in outcomes.items() if best not in failed
        }
        remaining.remove(best)
    return plan


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, str] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[RuleEstimate]:
    """Profile the rules on about ``sample_rows`` rows sampled from the whole table and return their evaluation order."""
    texts = docs.select(null_to_empty().alias("text")).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    # Use a single partition so that timings reflect rule evaluation rather than task startup overhead.
    sample = _compute_metrics(materialize(texts.repartition(1)))
    failed_rules = array_compact(
        array(*(when(expr(condition), name) for name, condition in rules.items()))
    )
    outcome_counts = sample.select(failed_rules.alias("fired")).groupBy("fired").count()
    outcomes = {frozenset(names): count for names, count in outcome_counts.collect()}
    baseline = min(_time_condition(sample, "octet_length(text)") for _ in range(2))
    seconds = {
        name: max(_time_condition(sample, condition) - baseline, MIN_SECONDS)
        for name, condition in rules.items()
    }
    return order_rules(seconds, outcomes)


def _first_failing_rule(
    docs: DataFrame, rules: Mapping[str, str], sample_rows: int
) -> Column:
    """Build a CASE expression that names the first failing rule. Spark evaluates its branches in order."""
    cascade = when(lit(False), lit(None).cast("string"))
    for step in plan_cascade(docs, rules, sample_rows):
        cascade = cascade.when(expr(rules[step.rule]), step.rule)
    return cascade


def evaluate_quality(
    docs: DataFrame, rules: Mapping[str, str] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Evaluate each row independently, returning ``doc_id``, the ``METRIC_COLUMNS``, ``kept`` and ``rejected_by``.

    A null text is treated as empty, and is therefore too short. A condition that evaluates to null does not reject.
    If several rules fail, ``rejected_by`` names the first in the profiled order, which may vary between runs.
    """
    rejected_by = _first_failing_rule(docs, rules, sample_rows).alias("rejected_by")
    evaluated = _compute_metrics(docs, document_id()).select(
        "doc_id", *METRIC_COLUMNS, rejected_by
    )
    return evaluated.withColumn("kept", isnull("rejected_by"))


def filter_by_quality(
    docs: DataFrame, rules: Mapping[str, str] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns and without a shuffle."""
    return (
        _compute_metrics(docs, row_struct())
        .filter(_first_failing_rule(docs, rules, sample_rows).isNull())
        .select("row.*")
    )
