"""Bit-sliced Hamming distance comparison of fingerprints in the same bucket.

Fingerprints are transposed into bit planes: word ``b`` of plane ``i`` holds bit ``i`` of fingerprints
``64 * b`` to ``64 * b + 63``, which form one block. A single XOR compares one query bit against an
entire block, and the 64 distances are accumulated in bit-sliced counters with the same layout.
"""

from __future__ import annotations

import numpy as np

from wattshed.llm.batches import concat_ranges, slices_by_size

LANES = 64
COMPARISON_BATCH_SIZE = 2**15
ONE = np.uint64(1)


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose unsigned fingerprints into 64 bit planes with one word per block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.ascontiguousarray(
        np.packbits(_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def _low_lanes_mask(count: np.ndarray) -> np.ndarray:
    mask = (ONE << np.clip(count, 0, LANES - 1).astype(np.uint64)) - ONE
    return np.where(count >= LANES, ~np.uint64(0), mask)


def _carry_save_add(
    counters: np.ndarray, diff_a: np.ndarray, diff_b: np.ndarray
) -> np.ndarray:
    """Add two difference planes to ``counters`` in place with a carry-save adder, and return the overflow mask."""
    partial_sum = counters[0] ^ diff_a
    carry = (counters[0] & diff_a) | (partial_sum & diff_b)
    counters[0] = partial_sum ^ diff_b
    for bit in range(1, len(counters)):
        counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
    return carry


def _exceeds_radius(counters: np.ndarray, radius: int) -> np.ndarray:
    """Return a bitmask of the lanes whose count exceeds ``radius``."""
    exceeded = np.zeros_like(counters[0])
    for bit, plane in enumerate(counters):
        exceeded = exceeded & plane if radius >> bit & 1 else exceeded | plane
    return exceeded


def compare_blocks(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the ``active_lanes`` of its block and return matches as (comparison, lane) indices.

    A comparison terminates early once all of its lanes exceed the Hamming radius.
    """
    active_indices = np.arange(len(queries))
    counters = np.zeros((max(radius.bit_length(), 1), len(queries)), np.uint64)
    for bit_pair in np.arange(LANES, dtype=np.uint64).reshape(-1, 2):
        overflow = _carry_save_add(
            counters,
            *(planes[bit][blocks] ^ -(queries >> bit & ONE) for bit in bit_pair),
        )
        active_lanes = active_lanes & ~(overflow | _exceeds_radius(counters, radius))
        remaining = np.flatnonzero(active_lanes)
        if len(remaining) < len(active_lanes):
            active_indices, queries, blocks, active_lanes = (
                active_indices[remaining],
                queries[remaining],
                blocks[remaining],
                active_lanes[remaining],
            )
            counters = counters[:, remaining]
    comparison_indices, lane_indices = np.nonzero(_bits(active_lanes))
    return active_indices[comparison_indices], lane_indices


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find sets in place, compressing paths so every index points to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def find_component_roots(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component within its bucket.

    Buckets must be contiguous, and ``bucket_ends`` holds the exclusive end index of each fingerprint's bucket.
    """
    planes = to_bit_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    query_indices = np.flatnonzero(bucket_ends > roots + 1)
    first_block = (query_indices + 1) // LANES
    block_count = (bucket_ends[query_indices] - 1) // LANES - first_block + 1
    for batch in slices_by_size(block_count, COMPARISON_BATCH_SIZE):
        queries = np.repeat(query_indices[batch], block_count[batch])
        blocks = concat_ranges(first_block[batch], block_count[batch])
        candidate_lanes = _low_lanes_mask(
            bucket_ends[queries] - blocks * LANES
        ) & ~_low_lanes_mask(queries + 1 - blocks * LANES)
        match_indices, lane_indices = compare_blocks(
            planes, fingerprints[queries], blocks, candidate_lanes, radius
        )
        _union_roots(
            roots, queries[match_indices], blocks[match_indices] * LANES + lane_indices
        )
    return roots
