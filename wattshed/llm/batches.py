"""Helpers for processing Arrow record batches and ragged NumPy arrays in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wattshed.runtime import set_defaults

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 2**22
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_text_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` to rows containing full documents while keeping executor memory overhead low.

    A task holds several copies of each batch across the JVM and Python, so batches are capped at ``CHUNK_BYTES``
    unless the session configures a size, and each worker releases unused Arrow memory before going idle.
    """

    def transform_and_release(batches: Batches) -> Batches:
        yield from transform(batches)
        pa.default_memory_pool().release_unused()

    set_defaults(df.sparkSession, {BATCH_BYTES_SETTING: str(CHUNK_BYTES)})
    return df.mapInArrow(transform_and_release, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per consecutive segment of ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is below ``limit``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def split_batches(
    batches: Batches, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``limit`` bytes of ``text`` to bound task memory."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), limit
        ):
            yield batch[row_slice]


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the index of each group's first row in a batch sorted by numeric ``keys``."""
    key_changed = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1])


def align_batches_to_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group spans multiple batches. Groups must be of bounded size."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = int(group_starts(combined, keys)[-1])
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from filter(len, pending)
