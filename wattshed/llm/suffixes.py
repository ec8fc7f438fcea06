"""Suffix selection, sorting and comparison for a word-level sparse suffix array.

A window is a word span of the minimum passage length. Its anchor is the start of its minimiser,
the n-gram in it with the lowest hash. The minimiser depends only on content, so identical windows
have the same shift: the offset from window start to anchor. Consecutive windows usually share
an anchor, and a set of an anchor's windows is encoded as a bitmask of their shifts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from wattshed.llm.batches import concat_ranges
from wattshed.llm.words import Words, split_words

MAX_SHIFTS = 62
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_32_BITS = np.uint64(2**32 - 1)


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's text index (``row``), word ``position`` and n-gram hash (``gram``).

    An anchor covers ``windows`` consecutive windows, the first starting ``lead`` words before it.
    """

    row: np.ndarray
    position: np.ndarray
    gram: np.ndarray
    lead: np.ndarray
    windows: np.ndarray

    def select(self, indexer: np.ndarray | slice) -> Anchors:
        return Anchors(*(values[indexer] for values in self))


def shift_count(window_size: int) -> int:
    """Return the n-gram count per window. N is a third of the window, or more if the shifts would overflow a bitmask."""
    return min(window_size - max(window_size // 3, 1) + 1, MAX_SHIFTS)


def _gram_hashes(words: pa.Array, ngram_size: int) -> np.ndarray:
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]
    ngram_hashes = np.zeros(max(len(hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= HASH_MULTIPLIER
    return ngram_hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def find_anchors(words: Words, window_size: int) -> Anchors:
    """Find the anchors of all windows in all texts. Ties within a window go to the leftmost n-gram."""
    num_shifts = shift_count(window_size)
    hashes = _gram_hashes(words.flat, window_size - num_shifts + 1)
    minimisers = _sliding_minimum(
        hashes & ~LOW_32_BITS | np.arange(len(hashes), dtype=np.uint64), num_shifts
    )
    starts = concat_ranges(words.starts, np.maximum(words.counts - window_size + 1, 0))
    window_anchors = (minimisers[starts] & LOW_32_BITS).astype(np.int64)
    first_windows = np.flatnonzero(np.diff(window_anchors, prepend=-1))
    offsets = window_anchors[first_windows]
    row = np.searchsorted(words.starts, offsets, side="right") - 1
    window_counts = np.diff(first_windows, append=len(window_anchors))
    return Anchors(
        row,
        offsets - words.starts[row],
        hashes[offsets].view(np.int64),
        offsets - starts[first_windows],
        window_counts,
    )


def _sort_with_lcp(sequences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of word ids and return each row's rank and the longest common prefix (LCP) array."""
    order = np.argsort(
        sequences.view(f"S{sequences.shape[1] * sequences.itemsize}").reshape(-1)
    )
    mismatches = np.diff(sequences[order], axis=0) != 0
    lcp = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), sequences.shape[1]
    )
    return np.argsort(order), np.concatenate([[0], lcp])


def compare_suffixes(
    contexts: pa.Array,
    anchor_offsets: np.ndarray,
    occurrences: np.ndarray,
    window_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two bitmasks per context: the windows that are first occurrences, and those that are unique.

    A context is the text spanned by an anchor's windows, and represents ``occurrences`` identical copies.
    All contexts of an n-gram must be passed, ordered by first occurrence in the corpus.

    Sorting the suffixes at the anchors and comparing neighbours gives the match lengths to the right;
    doing the same for the reversed words before the anchors gives those to the left. Two windows with
    the same shift are equal if, in both directions, every LCP value between their ranks is long enough.
    """
    words = split_words(contexts)
    num_shifts = shift_count(window_size)
    word_ids = words.flat.dictionary_encode().indices.to_numpy()
    anchors = (words.starts + anchor_offsets)[:, None]
    # Reading past a context boundary is safe because only the words inside a window affect its result.
    right_rank, right_lcp = _sort_with_lcp(
        word_ids.take(anchors + np.arange(window_size), mode="clip")
    )
    left_rank, left_lcp = _sort_with_lcp(
        word_ids.take(anchors - 1 - np.arange(num_shifts), mode="clip")
    )

    first_masks, unique_masks = np.zeros((2, len(anchor_offsets)), np.int64)
    min_shift = anchor_offsets - (words.counts - window_size)
    for shift in range(num_shifts):
        candidates = np.flatnonzero((min_shift <= shift) & (shift <= anchor_offsets))
        right_group = np.cumsum(right_lcp < window_size - shift)[right_rank[candidates]]
        left_group = np.cumsum(left_lcp < shift)[left_rank[candidates]]
        _, first_indices, group_sizes = np.unique(
            right_group << 32 | left_group, return_index=True, return_counts=True
        )
        first_indices = candidates[first_indices]
        first_masks[first_indices] |= 1 << shift
        unique_masks[
            first_indices[(group_sizes == 1) & (occurrences[first_indices] == 1)]
        ] |= (1 << shift)
    return first_masks, unique_masks


def masks_to_spans(
    positions: np.ndarray, masks: np.ndarray, window_size: int
) -> np.ndarray:
    """Merge the windows in ``masks`` into maximal half-open word spans, returned as ``(start, end)`` rows."""
    anchor, shift = np.nonzero(
        masks[:, None] >> np.arange(shift_count(window_size)) & 1
    )
    starts = np.sort(positions[anchor] - shift)
    gaps = np.flatnonzero(np.diff(starts) > window_size)
    return np.column_stack(
        [
            np.append(starts[:1], starts[gaps + 1]),
            np.append(starts[gaps], starts[-1:]) + window_size,
        ]
    )
