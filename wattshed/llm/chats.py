"""Chat formatting with deduplication of cumulative snapshots.

Logs often store a conversation again after every exchange. The hash of a conversation's first k
turns is the sum of k hashes of position, role and text. This rolling hash is a running total, so it
can be computed across partitions for a conversation of any length. A conversation whose full hash
matches a proper prefix of another is an earlier snapshot, and an anti-join removes it before rendering.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    expr,
    isnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wattshed.llm.rows import bloom_semi_join, bloom_anti_join
from wattshed.llm.words import null_to_empty
from wattshed.operators.frames import null_safe_join
from wattshed.operators.ordering import with_running_totals
from wattshed.runtime import materialize

TURNS_PER_PART = 1024

# Hashes have two independent 64-bit halves.
CONTENT_HASH_COLUMNS = ("content_0", "content_1")
PREFIX_HASH_COLUMNS = ("prefix_0", "prefix_1")
TURN_COLUMNS = ("conv_id", "turn", *CONTENT_HASH_COLUMNS)


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each turn's role and text, and the role to train on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def _hash_turns(turns: DataFrame) -> DataFrame:
    role = coalesce(col("role").cast("string"), lit("unknown"))
    normalised = turns.select(
        "conv_id", "turn", role.alias("role"), null_to_empty().alias("text")
    )
    return normalised.withColumns(
        {name: xxhash64(lit(name), "role", "text") for name in CONTENT_HASH_COLUMNS}
    )


def _prefix_hash_terms() -> dict[str, Column]:
    """Return the contribution of the turn at position ``place`` to each half of the rolling hash."""
    return {
        prefix_col: xxhash64("place", content_col).cast("decimal(20,0)")
        for prefix_col, content_col in zip(PREFIX_HASH_COLUMNS, CONTENT_HASH_COLUMNS)
    }


def _collect_sorted_turns(*extra_cols: str) -> Column:
    """Aggregate a group's distinct turns into a sorted array of structs that include ``extra_cols``."""
    return sort_array(
        collect_set(
            struct(
                isnull("turn").alias("unnumbered"),
                "turn",
                *CONTENT_HASH_COLUMNS,
                *extra_cols,
            )
        )
    )


def _prefix_hashes_short(hashed: DataFrame) -> DataFrame:
    """Compute each turn's position (``place``), conversation length (``turns``) and inclusive prefix hash.

    Needs only one shuffle, but each conversation is processed by a single task.
    """
    positioned = (
        hashed.groupBy("conv_id")
        .agg(_collect_sorted_turns().alias("ordered"))
        .selectExpr(
            "conv_id",
            "bigint(size(ordered)) as turns",
            "posexplode(ordered) as (earlier, turn)",
        )
        .selectExpr("conv_id", "turns", "earlier + 1L as place", "turn.*")
    )
    prefix_window = (
        Window.partitionBy("conv_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = (
        F.sum(term).over(prefix_window).alias(prefix_col)
        for prefix_col, term in _prefix_hash_terms().items()
    )
    return materialize(positioned.select("conv_id", "place", "turns", *prefix_sums))


def _prefix_hashes_long(hashed: DataFrame) -> DataFrame:
    """Like ``_prefix_hashes_short``, but partitioned for conversations of any length. Also returns ``TURN_COLUMNS``."""
    order_by = [asc_nulls_last("turn"), *CONTENT_HASH_COLUMNS]
    one = lit(1)
    positioned = with_running_totals(
        hashed.select(*TURN_COLUMNS).distinct(),
        order_by,
        {"place": one},
        ["conv_id"],
        {"turns": one},
    )
    return materialize(
        with_running_totals(
            materialize(positioned), ["place"], _prefix_hash_terms(), ["conv_id"]
        )
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``(conv_id, turns, copies)`` for conversations that no other extends. Duplicates keep the smallest id."""
    full_hashes = (
        prefixes.filter("place = turns")
        .groupBy(*PREFIX_HASH_COLUMNS, "turns")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("copies"))
    )
    proper_prefixes = (
        prefixes.filter("place < turns").select(*PREFIX_HASH_COLUMNS).distinct()
    )
    return full_hashes.join(
        proper_prefixes, list(PREFIX_HASH_COLUMNS), "left_anti"
    ).drop(*PREFIX_HASH_COLUMNS)


def _render_turns(turns: Column, template: ChatTemplate) -> tuple[Column, Column]:
    """Return the rendered text and loss spans for an array of turns."""

    def render_header(turn: Column) -> Column:
        return concat(lit(template.before_role), turn["role"], lit(template.after_role))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(render_header(turn))
        end = start + length(turn["text"]) + len(template.after_text)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return struct(
            (end + len(template.after_turn)).alias("length"), spans.alias("spans")
        )

    suffix = lit(template.after_text + template.after_turn)
    text = array_join(
        transform(
            turns, lambda turn: concat(render_header(turn), turn["text"], suffix)
        ),
        "",
    )
    initial_state = expr(
        "struct(0L as length, cast(array() as array<struct<start: bigint, end: bigint>>) as spans)"
    )
    return text, aggregate(turns, initial_state, accumulate_spans)["spans"]


def _contains_template_markers(turns: Column, template: ChatTemplate) -> Column:
    """Check whether any role or text contains a start or end marker that could be mistaken for a turn boundary."""
    markers = list(
        filter(None, (template.before_role.strip(), template.after_text.strip()))
    )

    def any_turn_contains(marker: Column) -> Column:
        return exists(
            turns,
            lambda turn: turn["role"].contains(marker) | turn["text"].contains(marker),
        )

    return exists(lit(markers).cast("array<string>"), any_turn_contains)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as conversations, dropping duplicates and earlier snapshots.

    Returns ``(conv_id, part, n_turns, copies, text, loss_spans, holds_markers)``. Each conversation is split
    into rows of at most ``turns_per_part`` turns, numbered from part 0. ``copies`` counts the identical
    logged conversations. ``loss_spans`` are half-open code point ranges covering the trained role's texts
    and their end markers. Texts are not escaped, so ``holds_markers`` flags rows whose content includes the
    template's own markers, which a tokenizer would treat as real delimiters.

    Only the relative order of turn numbers matters. Null numbers sort last, ties are broken by
    content hash, and duplicate rows count once. A null role becomes ``unknown``, a null text becomes
    empty, and rows with a null ``conv_id`` form one conversation.
    """
    hashed = _hash_turns(turns)
    long_conv_ids = materialize(
        hashed.groupBy("conv_id").count().filter(col("count") > turns_per_part)
    )
    short_prefixes = _prefix_hashes_short(
        bloom_anti_join(hashed, long_conv_ids, "conv_id")
    )
    long_prefixes = _prefix_hashes_long(
        bloom_semi_join(hashed, long_conv_ids, "conv_id")
    )
    # Few turns overflow the first part, so Spark can usually broadcast them and shuffle the texts only once.
    part = expr(f"(place - 1) div {turns_per_part}").alias("part")
    overflow_turns = materialize(
        long_prefixes.filter(col("place") > turns_per_part).select(*TURN_COLUMNS, part)
    )
    parts = (
        null_safe_join(hashed, overflow_turns, TURN_COLUMNS)
        .groupBy(
            struct("conv_id", coalesce("part", lit(0)).alias("part")).alias("name")
        )
        .agg(_collect_sorted_turns("role", "text").alias("turns"))
    )
    selected_parts = (
        _find_maximal_conversations(
            short_prefixes.unionByName(long_prefixes.select(short_prefixes.columns))
        )
        .withColumn(
            "part", expr(f"explode(sequence(0L, (turns - 1) div {turns_per_part}))")
        )
        .select(struct("conv_id", "part").alias("name"), "copies")
    )
    text, spans = _render_turns(col("turns"), template)
    has_markers = _contains_template_markers(col("turns"), template).alias(
        "holds_markers"
    )
    return parts.join(selected_parts, "name").select(
        "name.*",
        size("turns").alias("n_turns"),
        "copies",
        text.alias("text"),
        spans.alias("loss_spans"),
        has_markers,
    )
