"""Join keys and join helpers for applying operator results back to the input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from wattshed.llm.words import null_to_empty
from wattshed.operators.frames import null_safe_join
from wattshed.runtime import materialize

HOT_KEYS = 2000
HOT_KEY_MIN_ROWS = 100
BLOOM_FILTER_WORDS = 2**20


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_tag() -> Column:
    """Return a hash of the text, used to distinguish rows with a duplicate or null ``doc_id``."""
    return F.hash(null_to_empty()).alias("text_tag")


def text_key() -> Column:
    """Return the join key ``name``, a struct of ``doc_id`` and ``text_tag``. Struct fields compare null-safely.

    The type is explicit because an implicit cast in a join discards the key's existing partitioning.
    """
    return (
        struct("doc_id", "text_tag")
        .cast("struct<doc_id: bigint, text_tag: int>")
        .alias("name")
    )


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")


def look_up(
    df: DataFrame, lookup_df: DataFrame, key: str, count_col: str, spread_by: str
) -> DataFrame:
    """Left join to a materialized lookup table with one row per ``key``, handling skewed keys.

    ``count_col`` is the lookup column holding each key's row count. Up to ``HOT_KEYS`` of the most
    frequent keys are broadcast. Rows that match one are shuffled on a salted key derived from
    ``spread_by``, and any match on that salted key is ignored. The join is null-safe.
    """
    value_cols = [name for name in lookup_df.columns if name != key]
    entries_df = lookup_df.select(
        col(key).alias("_probe"), struct(*value_cols).alias("_entry")
    )
    count = col("_entry")[count_col]
    hot_df = (
        entries_df.filter(count >= HOT_KEY_MIN_ROWS)
        .orderBy(count.desc(), "_probe")
        .limit(HOT_KEYS)
        .toDF(key, "_hot")
    )
    salted_key = xxhash64(spread_by).cast("string").cast(lookup_df.schema[key].dataType)
    probe_df = null_safe_join(df, broadcast(hot_df), [key]).withColumn(
        "_probe", when(col("_hot").isNull(), col(key)).otherwise(salted_key)
    )
    matched_entry = coalesce("_hot", "_entry")
    return null_safe_join(probe_df, entries_df, ["_probe"]).select(
        *df.columns, *(matched_entry[name].alias(name) for name in value_cols)
    )


def _bloom_filter_join(
    df: DataFrame, keys_df: DataFrame, key: str, filter_words: int, how: str
) -> DataFrame:
    word_index = pmod(xxhash64(key), lit(filter_words))
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return df.join(
        broadcast(bloom_df),
        [word_index == col("_word"), mask.bitwiseAND(col("_bits")) == mask],
        how,
    )


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, key: str, filter_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return all rows whose ``key`` is in ``keys_df``, plus some false positives, without shuffling ``df``.

    The keys are aggregated into a blocked Bloom filter of at most ``filter_words`` longs, which is broadcast.
    The false positive rate stays within about 5% up to eight keys per word and rises gradually beyond that.
    """
    return _bloom_filter_join(df, keys_df, key, filter_words, "left_semi")


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, key: str, filter_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return the exact complement of ``bloom_semi_join``. Rows sharing a key, even null, are kept or dropped together."""
    return _bloom_filter_join(df, keys_df, key, filter_words, "left_anti")


def select_kept_documents(
    docs: DataFrame, flags_df: DataFrame, filter_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return one full row of ``docs`` for each ``(doc_id, text_tag)`` marked ``kept`` in ``flags_df``.

    ``flags_df`` has one row per row of ``docs``. A Bloom filter lets nearly all unique, kept rows
    bypass the shuffle. For the remaining rows, each task shuffles only one row per key.
    """
    key_counts_df = flags_df.groupBy(text_key()).agg(
        F.count("*").alias("rows"), bool_or("kept").alias("kept")
    )
    affected_df = materialize(key_counts_df.filter("rows > 1 or not kept"))
    keyed_df = docs.select(document_id(), text_tag(), row_struct()).select(
        text_key(), "row"
    )
    row_num = row_number().over(Window.partitionBy("name").orderBy("name"))
    candidates_df = (
        bloom_semi_join(keyed_df, affected_df, "name", filter_words)
        .withColumn("place", row_num)
        .filter("place = 1")
    )
    retained_df = candidates_df.join(
        affected_df.filter("not kept"), "name", "left_anti"
    )
    return (
        bloom_anti_join(keyed_df, affected_df, "name", filter_words)
        .select("row.*")
        .union(retained_df.select("row.*"))
    )
