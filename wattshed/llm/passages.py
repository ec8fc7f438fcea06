"""Deduplicate passages with a sparse suffix array. See ``suffixes`` for terminology.

1. Hash the minimisers of every text, and discard anchors whose gram occurs only once.
2. Extract the contexts of the remaining anchors. Identical contexts are aggregated before the shuffle,
   so a passage is compared once regardless of how many copies it has.
3. Sort the suffixes of each gram, compare adjacent ones, and extend matches in both directions.
   Skewed grams, with too many distinct contexts for one task, are grouped by individual window instead.
4. Emit only first occurrences. Every other window of a shared anchor is a duplicate.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    isnull,
    posexplode,
    split,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wattshed.llm.batches import (
    Batches,
    split_batches,
    slices_by_size,
    align_batches_to_groups,
)
from wattshed.llm.rows import document_id, look_up, text_key, text_tag
from wattshed.llm.suffixes import compare_suffixes, masks_to_spans, find_anchors
from wattshed.llm.words import WORD_PATTERN, null_to_empty, split_words
from wattshed.operators.frames import union_all
from wattshed.runtime import materialize

MIN_WORDS = 50
CONTEXTS_PER_GRAM = 20_000
CHUNK_BYTES = 2**20
WORDS_PER_BATCH = 2**18
TEXT_KEY_COLUMNS = ["doc_id", "text_tag"]

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "n_words", "repeated_words", "removed_words"], pa.int64())
    | {"repeated_spans": SPANS_TYPE, "removed_spans": SPANS_TYPE, "text": pa.string()}
)


def _join_by_text_key(texts: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Left join ``aggregates``, which are already grouped by the join key ``name`` and need no further shuffle."""
    return texts.select("*", text_key()).join(aggregates, "name", "left").drop("name")


def _find_unique_anchors(texts: DataFrame, window_size: int) -> DataFrame:
    """For each text, collect into ``lone`` the positions of anchors whose gram no other anchor shares."""

    def extract_grams(batches: Batches) -> Batches:
        for chunk in split_batches(batches, CHUNK_BYTES):
            anchors = find_anchors(split_words(chunk["text"]), window_size)
            key_cols = {
                name: chunk[name].take(anchors.row) for name in TEXT_KEY_COLUMNS
            }
            yield pa.record_batch(
                key_cols
                | {"position": anchors.position.astype(np.int32), "gram": anchors.gram}
            )

    anchors = texts.mapInArrow(
        extract_grams, "doc_id long, text_tag int, position int, gram long"
    )
    gram_counts = anchors.groupBy("gram").agg(
        count("*").alias("anchors"),
        *(F.min(name).alias(name) for name in (*TEXT_KEY_COLUMNS, "position")),
    )
    return (
        gram_counts.where("anchors = 1")
        .groupBy(text_key())
        .agg(collect_list("position").alias("lone"))
    )


def _find_shared_anchors(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the anchors that share a gram with another anchor, along with their contexts."""

    def extract_contexts(batches: Batches) -> Batches:
        for chunk in split_batches(batches, CHUNK_BYTES):
            words = split_words(chunk["text"])
            unique = chunk["lone"]
            is_shared = np.ones(len(words.flat), bool)
            is_shared[
                words.starts[pc.list_parent_indices(unique).to_numpy()]
                + unique.flatten().to_numpy()
            ] = False
            anchors = find_anchors(words, window_size)
            shared = anchors.select(
                is_shared[words.starts[anchors.row] + anchors.position]
            )
            for batch in map(
                shared.select,
                slices_by_size(shared.windows + window_size, WORDS_PER_BATCH),
            ):
                starts = words.starts[batch.row] + batch.position - batch.lead
                yield pa.record_batch(
                    {name: chunk[name].take(batch.row) for name in TEXT_KEY_COLUMNS}
                    | {
                        name: getattr(batch, name)
                        for name in ("position", "gram", "lead", "windows")
                    }
                    | {
                        "context": words.phrases(
                            starts, batch.windows + window_size - 1
                        )
                    }
                )

    schema = "doc_id long, text_tag int, position long, gram long, lead long, windows long, context string"
    return _join_by_text_key(
        texts, _find_unique_anchors(texts, window_size)
    ).mapInArrow(extract_contexts, schema)


def _match_by_suffix_sort(contexts: DataFrame, window_size: int) -> DataFrame:
    def compare_contexts(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, ["gram"]):
            lead = batch["lead"].to_numpy()
            copies = batch["copies"].to_numpy()
            first_masks, unique_masks = compare_suffixes(
                batch["context"], lead, copies, window_size
            )
            location_cols = {
                name: batch[name] for name in (*TEXT_KEY_COLUMNS, "position")
            }
            yield pa.record_batch(
                location_cols | {"first": first_masks, "alone": unique_masks}
            )

    sorted_contexts = contexts.repartition("gram").sortWithinPartitions("gram", "place")
    schema = "doc_id long, text_tag int, position long, first long, alone long"
    return sorted_contexts.select(
        "gram", "lead", "context", "copies", "place.*"
    ).mapInArrow(compare_contexts, schema)


def _match_by_window(contexts: DataFrame, window_size: int) -> DataFrame:
    """Find the same matches as ``_match_by_suffix_sort``, using one row per window instead of one group per gram."""
    digests = f"""transform(sequence(1, size(words) - {window_size - 1}),
                            start -> unhex(sha2(array_join(slice(words, start, {window_size}), ' '), 256)))"""
    windows = contexts.withColumn("words", split("context", " ")).select(
        "lead", "copies", "place", posexplode(expr(digests)).alias("start", "digest")
    )
    return (
        windows.groupBy(
            "digest", expr("shiftleft(1L, int(lead - start))").alias("first")
        )
        .agg(F.sum("copies").alias("copies"), F.min("place").alias("place"))
        .selectExpr(
            "place.doc_id",
            "place.text_tag",
            "place.position",
            "first",
            "if(copies = 1, first, 0) as alone",
        )
    )


def _find_first_occurrences(
    shared_anchors: DataFrame, window_size: int, contexts_per_gram: int
) -> DataFrame:
    """Return bitmasks of each anchor's windows that are first occurrences (``first``) or unique (``alone``)."""
    location = struct(isnull("doc_id").alias("unnamed"), *TEXT_KEY_COLUMNS, "position")
    contexts = materialize(
        shared_anchors.groupBy("gram", "lead", "context").agg(
            count("*").alias("copies"), F.min(location).alias("place")
        )
    )
    context_counts = contexts.groupBy("gram").agg(count("*").alias("contexts"))
    skewed_grams = materialize(
        context_counts.where(col("contexts") > contexts_per_gram)
    )
    flagged = look_up(contexts, skewed_grams, "gram", "contexts", spread_by="place")
    suffix_matches = _match_by_suffix_sort(
        flagged.where("contexts is null"), window_size
    )
    return suffix_matches.unionByName(
        _match_by_window(flagged.where("contexts is not null"), window_size)
    )


def _collect_repeat_masks(
    shared_anchors: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """For each text with repeats, collect its anchors with bitmasks of their ``repeated`` and ``copied`` windows."""
    full_mask = expr(
        "shiftleft(shiftleft(1L, int(windows)) - 1, int(lead - windows + 1))"
    ).alias("every")
    masks = union_all(
        [
            shared_anchors.select(*TEXT_KEY_COLUMNS, "position", full_mask),
            first_occurrences,
        ]
    ).fillna(0, ["every", "first", "alone"])
    return (
        masks.select("*", text_key())
        .repartition("name")
        .groupBy("name", "position")
        .agg(
            expr("bit_or(every) & ~bit_or(alone)").alias("repeated"),
            expr("bit_or(every) & ~bit_or(first)").alias("copied"),
        )
        .where("repeated <> 0")
        .groupBy("name")
        .agg(collect_list(struct("position", "repeated", "copied")).alias("marks"))
    )


def _remove_repeated_spans(
    text: str, repeat_masks: pa.StructArray | None, window_size: int
) -> tuple:
    """Remove duplicate spans from one text and return the last five columns of ``RESULT_SCHEMA``."""
    if repeat_masks is None:
        return 0, 0, [], [], text
    positions, *masks = (column.to_numpy() for column in repeat_masks.flatten())
    # The split alternates separators and words, so the cumulative lengths are each word's start and end offsets.
    char_offsets = np.cumsum(list(map(len, re.split(f"({WORD_PATTERN})", text))))
    word_spans = [masks_to_spans(positions, mask, window_size) for mask in masks]
    repeated, removed = (char_offsets[2 * spans - [0, 1]] for spans in word_spans)
    retained_spans = (
        np.concatenate([[0], removed.reshape(-1), [len(text)]]).reshape(-1, 2).tolist()
    )
    return (
        *(int(np.diff(spans).sum()) for spans in word_spans),
        *(list(map(tuple, spans.tolist())) for spans in (repeated, removed)),
        "".join(text[start:end] for start, end in retained_spans),
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    contexts_per_gram: int = CONTEXTS_PER_GRAM,
) -> DataFrame:
    """Remove every run of ``min_words`` words that also occurs earlier in the same text or under a smaller ``doc_id``.

    Returns ``(doc_id, n_words, repeated_words, removed_words, repeated_spans, removed_spans, text)``
    for every row. ``repeated_words`` covers every occurrence of such a run, including the first. Spans are
    half-open code point ranges in the original text, and ``text`` is the result of deleting the
    removed spans. Words must match exactly, but the whitespace between them may differ.

    A null text is treated as empty, and a null ``doc_id`` sorts last. Rows with the same ``doc_id`` and text
    count as repeats of each other, but neither is earlier, so neither causes removals from the other.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")

    def remove_spans(batches: Batches) -> Batches:
        for chunk in split_batches(batches, CHUNK_BYTES):
            texts = chunk["text"].to_pylist()
            results = zip(
                *(
                    _remove_repeated_spans(text, masks.values, min_words)
                    for text, masks in zip(texts, chunk["marks"])
                )
            )
            columns = [
                chunk["doc_id"],
                split_words(chunk["text"]).counts,
                *map(list, results),
            ]
            yield pa.record_batch(columns, schema=RESULT_SCHEMA)

    texts = docs.select(document_id(), text_tag(), null_to_empty().alias("text"))
    shared_anchors = materialize(_find_shared_anchors(texts, min_words))
    repeat_masks = _collect_repeat_masks(
        shared_anchors,
        _find_first_occurrences(shared_anchors, min_words, contexts_per_gram),
    )
    return _join_by_text_key(texts, repeat_masks).mapInArrow(
        remove_spans, from_arrow_schema(RESULT_SCHEMA)
    )
