"""A salted equi-join for skewed keys with high fan-out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, count, lit, pmod, xxhash64

from wattshed.operators.grids import explode_range
from wattshed.runtime import repartition_for_compute, materialize

ROWS_PER_SALT = 256


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join on ``keys``, salting hot keys to distribute their matches across tasks.

    Spark detects join skew from input size in bytes, so it misses keys where a few thousand
    rows produce millions of matches. Each key gets one salt per ``rows_per_salt`` left rows, and
    only the right rows of hot keys are replicated, once per salt.
    """
    salt_counts_df = left.groupBy(*keys).agg(
        ceil(count("*") / rows_per_salt).alias("_salts")
    )
    hot_df = materialize(salt_counts_df.filter("_salts > 1"))
    num_salts = coalesce("_salts", lit(1))
    salted_df = left.join(hot_df, list(keys), "left").withColumn(
        "_salt", pmod(xxhash64(*left.columns), num_salts)
    )
    replicated_df = explode_range(
        right.join(hot_df, list(keys), "left"), 0, num_salts - 1, "_salt"
    )
    salted_df, replicated_df = (
        repartition_for_compute(df.drop("_salts"), *keys, "_salt")
        for df in (salted_df, replicated_df)
    )
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")
