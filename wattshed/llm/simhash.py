"""Near-duplicate detection using 64-bit SimHash fingerprints (Charikar, 2002) and bit-sliced comparison.

Identical fingerprints are first collapsed into one node. With the bits split into ``radius + 1`` bands, two
fingerprints within the Hamming radius must match on at least one band, so only nodes in the same bucket
(same band and value) are compared. Oversized buckets are split recursively in the same way, using the
bits that still vary within them. No match is missed, and every bucket a task processes is bounded in size.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    transform,
)

from wattshed.llm.batches import (
    Batches,
    split_batches,
    group_starts,
    map_text_batches,
    concat_ranges,
    align_batches_to_groups,
)
from wattshed.llm.bit_planes import find_component_roots
from wattshed.llm.components import connected_components
from wattshed.llm.rows import document_id, select_kept_documents, look_up, text_tag
from wattshed.llm.words import null_to_empty, split_words
from wattshed.operators.frames import union_all
from wattshed.runtime import materialize

HASH_SEED = 42
BUCKET_LIMIT = 8192
CHUNK_BYTES = 2**19


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each consecutive group of hashes, counting one byte at a time."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(counts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > counts[:, None], bitorder="little"
    ).view("<i8")


def _compute_simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    shingles = words.phrases(
        concat_ranges(words.starts, shingle_counts), np.repeat(widths, shingle_counts)
    )
    encoded = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(HASH_SEED)), "<u8", len(encoded)
    )
    return _majority_bits(hashes, shingle_counts)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``(doc_id, text_tag, fingerprint)``, using the bitwise majority of each text's XXH64 shingle hashes.

    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle; a text with no words gives 0.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for chunk in split_batches(batches, CHUNK_BYTES):
            fingerprints = pa.array(_compute_simhash(chunk["text"], shingle_words))
            yield chunk.drop_columns("text").append_column("fingerprint", fingerprints)

    texts_df = docs.select(document_id(), text_tag(), null_to_empty().alias("text"))
    return map_text_batches(
        texts_df, fingerprint_batches, "doc_id long, text_tag int, fingerprint long"
    )


def _parts(bits: Column, num_bands: int) -> Column:
    """Distribute the set bits of a long round-robin into ``num_bands`` masks."""
    set_bits = F.filter(
        expr("transform(sequence(0, 63), i -> shiftleft(1L, i))"),
        lambda b: b.bitwiseAND(bits) != 0,
    )

    def build_band_mask(band_index: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, index: index % num_bands == band_index)
        return aggregate(
            band_bits, lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return transform(lit(list(range(num_bands))), build_band_mask)


def _split_buckets(members_df: DataFrame, band_masks: Column) -> DataFrame:
    """Replicate each member into one sub-bucket per band. A bucket is keyed by its ``mask`` and the masked bits."""
    exploded_df = members_df.select(
        "fingerprint", "node", "mask", explode(band_masks).alias("part")
    )
    return exploded_df.selectExpr(
        "fingerprint",
        "node",
        "mask | part as mask",
        "unhex(concat(hex(mask | part), lpad(hex(fingerprint & (mask | part)), 16, '0'))) as bucket",
    )


def _build_bounded_buckets(nodes_df: DataFrame, radius: int, limit: int) -> DataFrame:
    """Return ``(fingerprint, node, mask)`` such that nodes within the radius share a bucket of at most ``limit`` rows."""
    initial_masks = [
        sum(1 << bit for bit in range(band, 64, radius + 1))
        for band in range(radius + 1)
    ]
    signed_masks = lit(np.array(initial_masks, np.uint64).view(np.int64))
    members_df = _split_buckets(nodes_df.withColumn("mask", lit(0)), signed_masks)
    bounded_dfs = []
    while True:
        sizes_df = members_df.groupBy("bucket").agg(
            count("*").alias("members"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying"),
        )
        band_masks = _parts(col("varying"), radius + 1).alias("parts")
        oversized_df = materialize(
            sizes_df.filter(col("members") > limit).select(
                "bucket", "members", band_masks
            )
        )
        if oversized_df.isEmpty():
            return union_all([*bounded_dfs, members_df]).select(
                "fingerprint", "node", "mask"
            )
        flagged_df = materialize(
            look_up(members_df, oversized_df, "bucket", "members", spread_by="node")
        )
        bounded_dfs.append(flagged_df.filter("members is null"))
        members_df = materialize(_split_buckets(flagged_df, col("parts")).distinct())


def build_fingerprint_edges(
    nodes_df: DataFrame, radius: int = 2, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Build ``(left, right)`` edges between materialized ``(fingerprint, node)`` rows.

    The edges give the same connected components as linking every pair within the Hamming radius.
    Each bucket emits only a spanning forest, so the edge count is linear in the number of nodes.
    """
    if radius < 0 or bucket_limit < 2**radius:
        raise ValueError(
            "the radius may not be negative, and a bucket must hold 2 ** radius fingerprints"
        )

    def emit_edges(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, ["mask", "value"]):
            bounds = np.append(group_starts(batch, ["mask", "value"]), len(batch))
            bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
            nodes = batch["node"].to_numpy()
            roots = nodes[
                find_component_roots(
                    batch["fingerprint"].to_numpy().view(np.uint64), bucket_ends, radius
                )
            ]
            yield pa.record_batch({"left": nodes, "right": roots}).filter(
                nodes != roots
            )

    members_df = _build_bounded_buckets(nodes_df, radius, bucket_limit).withColumn(
        "value", expr("fingerprint & mask")
    )
    sorted_df = members_df.repartition("mask", "value").sortWithinPartitions(
        "mask", "value", "node"
    )
    return sorted_df.mapInArrow(emit_edges, "left long, right long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, text_tag)`` for every row.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. Null and empty texts have fingerprint 0 and are linked as usual.
    Duplicate rows get identical results. A row with a null ``doc_id`` adds no edges: it inherits
    the component of another row with the same fingerprint, or null if there is none.
    """
    simhash_df = materialize(compute_fingerprints(docs, shingle_words))
    nodes_df = materialize(
        simhash_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("rows")
        )
    )
    nodes_df = nodes_df.filter("node is not null")
    components_df = connected_components(
        build_fingerprint_edges(nodes_df, radius, bucket_limit)
    )
    duplicates_df = nodes_df.join(components_df, "node", "left").filter(
        "rows > 1 or component_id < node"
    )
    labels_df = materialize(
        duplicates_df.select(
            "fingerprint",
            "rows",
            coalesce("component_id", "node").alias("component_id"),
        )
    )
    return look_up(
        simhash_df, labels_df, "fingerprint", "rows", spread_by="doc_id"
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
        "text_tag",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Deduplicate to one full row per component, keeping the smallest ``doc_id``.

    Rows with a null component are deduplicated by text.
    """
    components_df = find_near_duplicates(docs, shingle_words, radius)
    return select_kept_documents(
        docs, components_df.withColumn("kept", expr("doc_id <=> component_id"))
    )
