"""Sharding by proportional stratified interleaving.

Each source is shuffled by a seeded hash, and row i of its n rows gets the fractional rank ``(i - 1/2) / n``.
Sorting by that rank interleaves the sources so that any contiguous range has the corpus's source distribution.
Shards are equal-sized ranges. Both rankings are computed in slices, so they scale to sources of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from wattshed.llm.rows import document_id, row_struct
from wattshed.operators.ordering import with_running_totals
from wattshed.runtime import materialize


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, carry: Sequence[Column] = ()
) -> DataFrame:
    """Return ``(doc_id, source, shard, slot)`` per row, followed by the named ``carry`` columns, which should be narrow.

    Shard sizes differ by at most one row, and slots are numbered from 0 in read order. The result depends
    on the data and the seed, not on input partitioning or order. A null source is treated as its own source.
    Duplicate rows and rows with a null ``doc_id`` each get their own slot.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    hashed_df = materialize(
        docs.select(
            document_id(),
            col("source").cast("string"),
            struct(monotonically_increasing_id().alias("_row"), *carry).alias(
                "carried"
            ),
            xxhash64(lit(seed), document_id(), *carry).alias("draw"),
        )
    )
    one = lit(1)
    shuffle_order = ["draw", "doc_id", "carried._row"]
    ranked_df = with_running_totals(
        hashed_df, shuffle_order, {"place": one}, ["source"], totals={"rows": one}
    )
    fractions_df = materialize(
        ranked_df.selectExpr(
            "doc_id", "source", "carried", "(place - 0.5d) / rows as fraction"
        )
    )
    # Equal-sized sources tie at every fractional rank. Break ties by hash so the same source is not always first.
    global_order = ["fraction", xxhash64(lit(seed), "fraction", "source"), "source"]
    total_rows = max(hashed_df.count(), 1)
    return (
        with_running_totals(fractions_df, global_order, {"place": one})
        .withColumn("shard", expr(f"int((place - 1) * {num_shards} div {total_rows})"))
        .withColumn(
            "slot",
            expr(
                f"place - 1 - (bigint(shard) * {total_rows} + {num_shards - 1}) div {num_shards}"
            ),
        )
        .select("doc_id", "source", "shard", "slot", "carried.*")
        .drop("_row")
    )


def write_shards(docs: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Write each row's ``slot`` and a ``row`` struct of its columns to ``<path>/shard=<n>/``. ``path`` must not exist.

    Each file holds consecutive slots in order, and a large shard is written by multiple tasks.
    """
    content_hash = unhex(sha2(to_json("row"), 256)).alias("content")
    nested_df = docs.select(document_id(), "source", row_struct())
    slots_df = materialize(
        assign_shards(nested_df, num_shards, seed, [content_hash]).select(
            "content", "shard", "slot"
        )
    )
    row_num = row_number().over(Window.partitionBy("content").orderBy("content"))
    deduplicated_df = (
        nested_df.select(content_hash, "row")
        .withColumn("copy", row_num)
        .filter("copy = 1")
    )
    sharded_df = slots_df.join(deduplicated_df, "content").select(
        "shard", "slot", "row"
    )
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
