"""Bounded-space online bin packing of documents into training sequences.

Each partition keeps a fixed number of windows open and assigns documents to them by best fit.
If a document fits none and the open window limit is reached, the fullest is emitted. Windows still
open at the end are merged with those of neighbouring partitions. Only these leftovers are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, chain, count, pairwise, repeat
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wattshed.llm.batches import (
    Batches,
    split_batches,
    map_text_batches,
    lengths_to_offsets,
)
from wattshed.llm.rows import document_id
from wattshed.llm.tokenizing import ID_TYPE, Encoder
from wattshed.llm.words import null_to_empty
from wattshed.runtime import materialize

PARTITIONS_PER_MERGE = 16
SEQUENCES_PER_BATCH = 128
SEQUENCES_PER_PARTITION = 2**32

PIECE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "doc_tokens"], pa.int64())
    | {"ids": pa.binary()}
    | dict.fromkeys(["length", "sequence_id", "offset", "partition"], pa.int64())
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for ``length``-token sequences, with ``end_id`` after each document and ``open_windows`` per partition.

    A document is split only if it is longer than a sequence, or to fill a window that would otherwise
    need more than ``max_padding`` padding tokens.
    """

    length: int
    end_id: int
    open_windows: int = 64
    max_padding: int = 16

    def __post_init__(self) -> None:
        if self.length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                "packing needs a positive length, an open window and padding that is not negative"
            )


class Piece(NamedTuple):
    """Consecutive token IDs from one document, encoded as little-endian uint32."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, start: int, end: int) -> Piece:
        """Return the token slice ``[start, end)``, with offsets relative to this piece."""
        return self._replace(
            start=self.start + start,
            ids=self.ids[start * ID_TYPE.itemsize : end * ID_TYPE.itemsize],
        )


@dataclass
class Window:
    """A sequence being packed. ``room`` is its remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length


class Packer:
    """Best-fit packer that holds one task's open windows, fullest first. Methods yield windows as they close."""

    def __init__(self, config: PackingConfig, limit: int) -> None:
        self.windows: list[Window] = []
        self._packing, self._limit = config, limit

    def pack(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack pieces in input order, splitting any that exceed the sequence length."""
        length = self._packing.length
        for piece in pieces:
            for start in range(0, piece.length, length):
                yield from self._place(piece.part(start, start + length))

    def drain(self) -> Iterator[Window]:
        """Flush all windows, repacking the emptiest into the others until at most one exceeds ``max_padding``."""
        while (
            len(self.windows) > 1 and self.windows[-2].room > self._packing.max_padding
        ):
            emptiest = self.windows.pop()
            self._limit = len(self.windows)
            yield from self.pack(emptiest.pieces)
        while self.windows:
            yield self.windows.pop()

    def _place(self, piece: Piece) -> Iterator[Window]:
        best_fit = bisect_left(self.windows, piece.length, key=attrgetter("room"))
        if (
            best_fit == len(self.windows) >= self._limit
            and piece.length < self._packing.length
        ):
            fullest = self.windows.pop(0)
            if fullest.room > self._packing.max_padding:
                head = piece.part(0, fullest.room)
                piece = piece.part(fullest.room, piece.length)
                fullest.add(head)
            yield fullest
            best_fit = bisect_left(self.windows, piece.length, key=attrgetter("room"))
        window = (
            self.windows.pop(best_fit)
            if best_fit < len(self.windows)
            else Window(self._packing.length)
        )
        window.add(piece)
        if window.room:
            insort(self.windows, window, key=attrgetter("room"))
        else:
            yield window


def _encode_documents(
    batches: Batches, encoder: Encoder, end_id: int
) -> Iterator[Piece]:
    end_bytes = np.array([end_id], ID_TYPE).tobytes()
    for chunk in split_batches(batches):
        ids, counts = encoder.encode(chunk["text"])
        for doc_id, (start, end) in zip(
            chunk["doc_id"].to_pylist(), pairwise(lengths_to_offsets(counts).tolist())
        ):
            yield Piece(
                doc_id, 0, end - start + 1, ids[start:end].tobytes() + end_bytes
            )


def _windows_to_batches(
    windows: Iterable[Window], sequence_ids: Iterable[int | None], partition_id: int
) -> Batches:
    for batch in batched(zip(windows, sequence_ids), SEQUENCES_PER_BATCH):
        rows = []
        for window, sequence_id in batch:
            offset = 0
            for piece in window.pieces:
                rows.append((*piece, piece.length, sequence_id, offset, partition_id))
                offset += piece.length
        yield pa.record_batch(list(map(list, zip(*rows))), schema=PIECE_SCHEMA)


def pack(docs: DataFrame, tokenizer_json: str, config: PackingConfig) -> DataFrame:
    """Pack documents, returning one row per piece: ``(doc_id, start, doc_tokens, ids, length, sequence_id, offset)``.

    ``tokenizer_json`` is the content of a ``tokenizers`` file. Every token belongs to exactly one piece, and a
    sequence's pieces are contiguous from offset 0. Sequence IDs are unique but not consecutive. At most one
    sequence per ``PARTITIONS_PER_MERGE`` partitions needs more than ``max_padding`` padding tokens.

    A null or empty text yields only the end token. Every row is packed, even if its ``doc_id`` is duplicated or null.
    """
    # Workers reuse broadcast values across tasks, so storing the encoder there also preserves its word cache.
    worker_cache = docs.sparkSession.sparkContext.broadcast(
        {"vocabulary": tokenizer_json}
    )

    def pack_partition(batches: Batches) -> Batches:
        if "encoder" not in worker_cache.value:
            worker_cache.value["encoder"] = Encoder(worker_cache.value["vocabulary"])
        partition_id = TaskContext.get().partitionId()
        packer = Packer(config, config.open_windows)
        closed_windows = packer.pack(
            _encode_documents(batches, worker_cache.value["encoder"], config.end_id)
        )
        yield from _windows_to_batches(
            closed_windows, count(partition_id * SEQUENCES_PER_PARTITION), partition_id
        )
        yield from _windows_to_batches(packer.windows, repeat(None), partition_id)

    def merge_leftovers(leftovers):
        partition_id = min(leftovers["partition"].to_pylist())
        longest_first = leftovers.sort_by(
            [("length", "descending"), *((name, "ascending") for name in Piece._fields)]
        )
        pieces = map(
            Piece, *(longest_first[name].to_pylist() for name in Piece._fields)
        )
        packer = Packer(config, config.open_windows * PARTITIONS_PER_MERGE)
        # Count down from the end of the partition's ID range to avoid colliding with its own IDs, which count up.
        sequence_ids = count((partition_id + 1) * SEQUENCES_PER_PARTITION - 1, -1)
        windows = chain(packer.pack(pieces), packer.drain())
        return pa.Table.from_batches(
            _windows_to_batches(windows, sequence_ids, partition_id), PIECE_SCHEMA
        )

    schema = from_arrow_schema(PIECE_SCHEMA)
    pieces = materialize(
        map_text_batches(
            docs.select(document_id(), null_to_empty().alias("text")),
            pack_partition,
            schema,
        )
    )
    merge_group = expr(f"partition div {PARTITIONS_PER_MERGE}")
    merged = (
        pieces.where("sequence_id is null")
        .groupBy(merge_group)
        .applyInArrow(merge_leftovers, schema)
    )
    return pieces.where("sequence_id is not null").unionByName(merged).drop("partition")


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, ids, offsets, doc_ids, tokens)``, padding ``ids`` to ``length`` tokens."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            rpad(ids, length * ID_TYPE.itemsize, padding).alias("ids"),
            col("pieces.offset").alias("offsets"),
            col("pieces.doc_id").alias("doc_ids"),
            "tokens",
        )
    )
