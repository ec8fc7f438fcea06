"""Declarative row-level data quality rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from wattshed.operators.frames import null_safe_join


@dataclass(frozen=True)
class Rule:
    """A row-level check. ``broken_when`` is a SQL predicate matching violations; a null result passes."""

    rule_id: str
    broken_when: str
    severity: str = "ERROR"
    action: str = "reject"


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return an array of the names of the SQL conditions that are true, in the given order."""
    match_exprs = ", ".join(
        f"if({condition}, '{name}', '')" for name, condition in conditions.items()
    )
    return expr(f"array_remove(array({match_exprs}), '')")


def passes_rules(rules: Iterable[Rule]) -> Column:
    """Return whether a row passes every rule whose action is ``reject``."""
    reject_condition = " or ".join(
        f"({rule.broken_when})" for rule in rules if rule.action == "reject"
    )
    return expr(f"not coalesce({reject_condition or 'false'}, false)")


def flag_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``quality_flags`` (ids of the violated rules) and ``accepted`` columns."""
    flags = matching_condition_names({rule.rule_id: rule.broken_when for rule in rules})
    return df.withColumns({"quality_flags": flags, "accepted": passes_rules(rules)})


def any_blank(df: DataFrame, columns: Iterable[str]) -> Column:
    """Return whether any of the columns is null, an empty string or only spaces."""
    dtypes = dict(df.dtypes)
    checks = (
        (
            f"coalesce(trim({name}), '') = ''"
            if dtypes[name] == "string"
            else f"{name} is null"
        )
        for name in columns
    )
    return expr(" or ".join(checks))


def repeated_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, treating nulls as equal."""
    return df.groupBy(*key_cols).count().filter("count > 1").select(*key_cols)


def flag_duplicates(df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Add ``is_repeated``, which is true if the row's key is in ``duplicates_df``.

    Aggregating and joining back, instead of counting over a window, avoids sending all rows
    of a skewed key to a single task.
    """
    flagged_df = null_safe_join(
        df, duplicates_df.withColumn("is_repeated", lit(True)), duplicates_df.columns
    )
    return flagged_df.withColumn("is_repeated", col("is_repeated").isNotNull())
