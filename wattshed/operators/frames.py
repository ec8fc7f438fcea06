"""Small helpers for combining DataFrames."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_scalars(df: DataFrame, *summary_dfs: DataFrame) -> DataFrame:
    """Add the columns of single-row summaries to every row, using scalar subqueries rather than joins.

    An empty summary yields nulls. Spark raises an error if a summary has more than one row.
    """
    subqueries = {
        f"_summary_{i}": summary_df.select(struct("*")).scalar()
        for i, summary_df in enumerate(summary_dfs)
    }
    return (
        df.withColumns(subqueries)
        .select("*", *(f"{name}.*" for name in subqueries))
        .drop(*subqueries)
    )


def with_global_aggregates(summary_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Add global aggregates to every row without computing ``summary_df`` twice.

    All rows are collected in a single task, so the row count must be bounded by design (e.g. one per day).
    """
    aggregated_df = summary_df.agg(
        collect_list(struct("*")).alias("_rows"), *aggregates
    )
    return aggregated_df.select(inline("_rows"), *aggregated_df.columns[1:])


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def row_checksum(df: DataFrame) -> tuple[int, str]:
    """Return the row count and a checksum that is independent of row order and file layout.

    Row hashes are summed rather than XORed so that pairs of duplicate rows do not cancel out.
    """
    row_json = to_json(array(*(df[name].cast("string") for name in df.columns)))
    hashes_df = df.select(
        xxhash64(row_json).alias("first"), xxhash64(lit(1), row_json).alias("second")
    )
    sums = hashes_df.agg(
        count("*"),
        *(F.sum(col(name).cast("decimal(38,0)")) for name in hashes_df.columns),
    ).first()
    return (
        sums[0],
        hashlib.sha256("|".join(map(str, (*df.columns, *sums))).encode()).hexdigest(),
    )


def records_to_df(
    spark: SparkSession, records: Iterable[dict], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame with the given DDL schema from a few records, such as one per stage or stored table."""
    schema, records = StructType.fromDDL(schema_ddl), list(records)
    return spark.createDataFrame(
        pa.table({name: [row.get(name) for row in records] for name in schema.names}),
        schema,
    )
