"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import re
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wattshed.operators.frames import records_to_df
from wattshed.sources.tables import SCHEMAS
from wattshed.statements import load_statement, inline_dependencies

at = datetime.fromisoformat


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from tuples whose values follow the column order of ``schema``."""
    columns = records_to_df(spark, [], schema).columns
    return records_to_df(
        spark, (dict(zip(columns, row, strict=True)) for row in rows), schema
    )


def create_input_df(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling omitted columns with null."""
    return records_to_df(spark, rows, SCHEMAS[table])


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in df.select(*columns or ["*"]).collect()), key=_sort_key
    )


def local_path(uri: str) -> Path:
    """Convert a lake's ``file:`` URI to a local path."""
    return Path(uri.removeprefix("file:"))


def get_partition_filters(df: DataFrame, column: str) -> list[str]:
    """Return the partition filters of each file scan in the physical plan that reads ``column``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(
        rf"FileScan parquet \[[^]]*\b{column}#.*?PartitionFilters: \[(.*?), PushedFilters",
        plan,
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query on the tables in ``data_dir``. The query may reference the library's SQL statements."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(inline_dependencies(sql)).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL statement on the tables in ``data_dir``."""
    return run_sql(data_dir, load_statement(name))


def _sort_key(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 5))
    return (0, 0) if value is None else (1, value)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return left == right or (
            len(left) == len(right) and all(map(_values_match, left, right))
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_columns = sorted(
        actual.column_names,
        key=lambda name: "double" in str(actual.schema.field(name).type),
    )
    actual_rows, expected_rows = (
        sorted(zip(*(table[name].to_pylist() for name in sort_columns)), key=_sort_key)
        for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        if not _values_match(left, right):
            differences = {
                name: pair
                for name, *pair in zip(sort_columns, left, right)
                if not _values_match(*pair)
            }
            raise AssertionError(
                f"found and expected differ by {differences} in {dict(zip(sort_columns, left))}"
            )
