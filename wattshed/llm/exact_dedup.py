"""Exact deduplication by a tree-merge of sorted digest runs.

Every partition sorts its digests into a run. Each level of a k-nomial tree merges ``fan_in`` runs
into one, reducing duplicate entries to the id to keep and a count. Runs are range-partitioned by
digest into buckets (the ``lane`` column), in proportion to their number of source partitions, so
no task ever holds the full merged result. A text takes one entry per run, however many copies it has.

Entries are verified at every level: equal SHA-256 digests merge only if their texts (the ``witness``
column) match byte for byte. A first pass without texts finds the duplicate digests, so the second
pass shuffles only the texts of those candidate rows. A bounded-size Bloom filter drops most other
texts before the join that selects the candidates.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    inline,
    lit,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wattshed.llm.batches import Batches
from wattshed.llm.rows import (
    document_id,
    select_kept_documents,
    look_up,
    bloom_semi_join,
    text_tag,
)
from wattshed.llm.words import null_to_empty
from wattshed.runtime import materialize

KeepStrategy = Literal["smallest", "largest"]
DigestEntry = tuple[bytes, bytes, int | None, int]

KEEP_FUNCTIONS = {"smallest": min, "largest": max}
ENTRY_FIELDS = {
    "digest": pa.binary(),
    "witness": pa.binary(),
    "keep_id": pa.int64(),
    "group_size": pa.int64(),
}
ENTRY_BYTES = 64
BLOCK_BYTES = 2**18
BUCKETS_PER_PARTITION = 8
FAN_IN = 4

# Runs are shuffled in blocks. Each records its target run and bucket (lane), its sender and its sequence number (place).
BLOCK_SCHEMA = pa.schema(
    dict.fromkeys(["run", "lane", "sender", "place"], pa.int64())
    | {name: pa.list_(dtype) for name, dtype in ENTRY_FIELDS.items()}
)


def _bucket_counts_by_level(num_runs: int, fan_in: int) -> list[int]:
    """Return the number of buckets per run at each level of the merge tree."""
    partition_counts = [min(fan_in, num_runs)]
    while partition_counts[-1] < num_runs:
        partition_counts.append(min(partition_counts[-1] * fan_in, num_runs))
    return [count * BUCKETS_PER_PARTITION for count in partition_counts]


def _reduce_sorted_entries(
    entries: Iterable[DigestEntry], keep: KeepStrategy
) -> Iterator[DigestEntry]:
    """Reduce sorted entries to one per ``(digest, witness)`` pair."""
    select_id = KEEP_FUNCTIONS[keep]
    for (digest, text_bytes), group in groupby(entries, itemgetter(0, 1)):
        keep_id, group_size = None, 0
        for _, _, doc_id, count in group:
            group_size += count
            if doc_id is not None:
                keep_id = doc_id if keep_id is None else select_id(keep_id, doc_id)
        yield digest, text_bytes, keep_id, group_size


def _chunk_entries(entries: Iterable[DigestEntry]) -> Iterator[list[DigestEntry]]:
    chunk, chunk_bytes = [], 0
    for entry in entries:
        if chunk_bytes >= BLOCK_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(entry)
        chunk_bytes += ENTRY_BYTES + len(entry[1])
    yield chunk


def _pack_blocks(
    entries: Iterable[DigestEntry], run: int, num_buckets: int, sender: int
) -> Iterator[pa.RecordBatch]:
    for bucket, bucket_entries in groupby(
        entries, lambda entry: int.from_bytes(entry[0][:4]) * num_buckets >> 32
    ):
        for block_index, block in enumerate(_chunk_entries(bucket_entries)):
            yield pa.record_batch(
                [[value] for value in (run, bucket, sender, block_index, *zip(*block))],
                schema=BLOCK_SCHEMA,
            )


def _unpack_blocks(blocks: pa.Table, sender: pa.Scalar) -> Iterator[DigestEntry]:
    """Yield one sender's entries in their original order, unpacking one block at a time."""
    sender_blocks = blocks.filter(pc.equal(blocks["sender"], sender)).sort_by("place")
    for row in range(len(sender_blocks)):
        yield from zip(
            *(sender_blocks[name][row].values.to_pylist() for name in ENTRY_FIELDS)
        )


def _merge_level(
    blocks: DataFrame,
    num_buckets: int,
    next_num_buckets: int,
    fan_in: int,
    keep: KeepStrategy,
) -> DataFrame:
    def merge_bucket(bucket_blocks):
        run = bucket_blocks["run"][0].as_py()
        bucket = bucket_blocks["lane"][0].as_py()
        sorted_runs = (
            _unpack_blocks(bucket_blocks, sender)
            for sender in bucket_blocks["sender"].unique()
        )
        merged = _reduce_sorted_entries(
            heapq.merge(*sorted_runs, key=itemgetter(0, 1)), keep
        )
        return pa.Table.from_batches(
            _pack_blocks(
                merged, run // fan_in, next_num_buckets, run * num_buckets + bucket
            ),
            BLOCK_SCHEMA,
        )

    return blocks.groupBy("run", "lane").applyInArrow(merge_bucket, blocks.schema)


def merge_digest_runs(
    digests: DataFrame, keep: KeepStrategy = "smallest", fan_in: int = FAN_IN
) -> DataFrame:
    """Return ``(digest, witness, keep_id, group_size)`` for each distinct ``(digest, witness)`` pair.

    ``digests`` must be materialized ``(doc_id, digest, witness)`` rows. ``fan_in=2`` gives a binomial
    tree; a larger fan-in gives fewer levels, each of which costs a shuffle.
    """
    if keep not in KEEP_FUNCTIONS or fan_in < 2:
        raise ValueError(
            "keep must be 'smallest' or 'largest', and a merge needs two runs or more"
        )
    num_runs = (
        digests.select(spark_partition_id().alias("run")).agg(F.max("run")).first()[0]
        or 0
    ) + 1
    bucket_counts = _bucket_counts_by_level(num_runs, fan_in)

    def build_initial_run(batches: Batches) -> Batches:
        run = TaskContext.get().partitionId()
        entries = (
            entry for batch in batches for entry in zip(*batch.to_pydict().values())
        )
        return _pack_blocks(
            _reduce_sorted_entries(entries, keep),
            run % num_runs // fan_in,
            bucket_counts[0],
            run,
        )

    entries = digests.select(
        "digest", "witness", "doc_id", lit(1)
    ).sortWithinPartitions("digest", "witness")
    blocks = entries.mapInArrow(build_initial_run, from_arrow_schema(BLOCK_SCHEMA))
    for num_buckets, next_num_buckets in zip(bucket_counts, [*bucket_counts[1:], 1]):
        blocks = _merge_level(blocks, num_buckets, next_num_buckets, fan_in, keep)
    return blocks.select(inline(arrays_zip(*ENTRY_FIELDS)))


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Callable[[Column], Column] | None = None,
    verify_text: bool = True,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, digest, text_tag)`` per row; ``keep_id`` is the retained row's id.

    Texts are compared after applying ``normalise``, and a null text is treated as empty. If
    ``verify_text`` is false, matching digests are assumed to be duplicates and no text is shuffled.

    Identical rows are each counted and get the same result. A null ``doc_id`` is retained only if
    its group has no non-null id.
    """
    text_bytes = (normalise(null_to_empty()) if normalise else null_to_empty()).cast(
        "binary"
    )
    texts = docs.select(
        document_id(),
        text_tag(),
        _digest(text_bytes).alias("digest"),
        text_bytes.alias("witness"),
    )
    # The checksum is only used to join a row back to the right verified group after a digest collision.
    checksum = unhex(F.hex(xxhash64("witness"))) if verify_text else lit(b"")
    join_key = concat("digest", checksum).alias("identity")

    def find_duplicate_groups(df: DataFrame, key: Column | str) -> DataFrame:
        merged = merge_digest_runs(df, keep, fan_in)
        return materialize(
            merged.where("group_size > 1").select(key, "keep_id", "group_size")
        )

    digests = materialize(texts.select("doc_id", "text_tag", "digest", join_key))
    groups = find_duplicate_groups(
        digests.withColumn("witness", lit(b"")), "digest" if verify_text else join_key
    )
    if verify_text:
        prefiltered = bloom_semi_join(texts, groups, "digest")
        candidates = look_up(
            prefiltered, groups, "digest", "group_size", spread_by="doc_id"
        ).where("group_size > 1")
        groups = find_duplicate_groups(
            materialize(candidates.select("doc_id", "digest", "witness")), join_key
        )
    joined = look_up(digests, groups, "identity", "group_size", spread_by="doc_id")
    keep_id = coalesce("keep_id", "doc_id")
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "digest",
        "text_tag",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", **options
) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping all columns. ``options`` are passed to ``find_exact_duplicates``."""
    return select_kept_documents(docs, find_exact_duplicates(docs, keep, **options))
