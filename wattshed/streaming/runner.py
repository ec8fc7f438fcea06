"""Base class and helpers for running file-source streaming jobs and replaying stored tables through them."""

from __future__ import annotations

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattshed.runtime import SHUFFLE_PARTITIONS, new_scratch_path
from wattshed.sources.files import FileSystem
from wattshed.sources.tables import SCHEMAS

FILES_PER_BATCH = 1000
SMALL_STREAM_PARTITIONS = 8
REPLAY_BATCHES_PER_RUN = (2, 1)

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# State is retained indefinitely to handle late data, so keep it on disk rather than on the executor heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


@contextmanager
def _temporary_stream_conf(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily set the streaming config. A query copies it on start, so it can be reverted immediately."""
    defaults = ROCKSDB_STATE_STORE_CONF | {
        SHUFFLE_PARTITIONS: str(SMALL_STREAM_PARTITIONS)
    }
    with _query_start_lock:
        original_conf = {
            key: value
            for key in defaults
            if (value := spark.conf.get(key, None)) is not None
        }
        for key, value in (
            defaults
            | original_conf
            | ({SHUFFLE_PARTITIONS: str(partitions)} if partitions else {})
        ).items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)
            for key in defaults.keys() - original_conf.keys():
                spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a batch. Unlike a scratch table, this leaves no per-batch files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires the ``update`` output mode.

    ``dropDuplicates`` would send every copy of a row to one task, whereas an aggregation combines
    duplicates before the shuffle. A row is new if it has been seen at only one batch timestamp.
    This is safe on retries because Spark reuses the timestamp of the batch's first attempt.
    """
    grouped = stream.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream.columns
    )
    batch_times = grouped.agg(
        F.min("_batch_time").alias("_first"), F.max("_batch_time").alias("_last")
    )
    return batch_times.filter("_first = _last").select(*stream.columns)


class StreamJob(ABC):
    """Base class for jobs that stream one ``source`` table's files. Checkpoints and output go under ``folder``."""

    source: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored output as of the last completed batch."""

    def start(
        self,
        input_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job. It processes the available files and stops, unless ``every`` sets a trigger interval.

        The first start fixes ``partitions`` in the checkpoint. It defaults to the session's shuffle
        partition count if explicitly configured, and otherwise to ``SMALL_STREAM_PARTITIONS``.
        """
        stream = (
            self.spark.readStream.schema(SCHEMAS[self.source])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(input_dir)
        )
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _temporary_stream_conf(self.spark, partitions):
            return writer.start()

    def replay(self, rows: DataFrame, partitions: int | None = None) -> DataFrame:
        """Backfill from a stored table by streaming its rows as files, in several batches and across a restart.

        Rows are assigned to batches by a hash of their source file name and row index, so they arrive out of order.
        """
        input_dir = new_scratch_path(self.spark, "inbox")
        num_batches = sum(REPLAY_BATCHES_PER_RUN)
        position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
        batches = (
            rows.filter(pmod(position_hash, num_batches) == batch_index)
            for batch_index in range(num_batches)
        )
        total_file_count = 0
        for batches_in_run in REPLAY_BATCHES_PER_RUN:
            for batch in islice(batches, batches_in_run):
                batch.write.mode("append").parquet(input_dir)
            new_file_count = (
                len(FileSystem(self.spark, input_dir).names_in(input_dir))
                - total_file_count
            )
            total_file_count += new_file_count
            files_per_batch = min(
                FILES_PER_BATCH, math.ceil(new_file_count / batches_in_run)
            )
            self.start(
                input_dir, files_per_batch, partitions=partitions
            ).awaitTermination()
        return self.result()
