"""Parquet tables with exactly-once streaming appends and upserts."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, to_date, unix_date, xxhash64

from wattshed.operators.frames import null_safe_join, records_to_df, union_all
from wattshed.sources.files import FileSystem

COMPACTION_INTERVAL = 16
PARTITION_COLUMN = "division"
NULL_DATE_PARTITION = -(2**31)

CompactionFn = Callable[[DataFrame, bool], DataFrame]


def epoch_day_partition(timestamp_col: str) -> Column:
    """Return the partition value as days since the Unix epoch, or ``NULL_DATE_PARTITION`` for null timestamps."""
    return coalesce(unix_date(to_date(timestamp_col)), lit(NULL_DATE_PARTITION))


class AppendTable:
    """An append-only table where each batch writes a part directory, then a commit file listing all active parts.

    A batch replayed after a crash writes a new part that replaces its earlier attempt, so no rows
    are duplicated. The replay cannot be skipped, because a stateful query saves its state only while
    its output is being consumed. Parts covering the same number of batches are compacted together,
    which keeps the part count low without rewriting the whole table for a few new rows.

    If ``partition_expr``, an integer expression, is given, each part has one subdirectory per
    partition, so that a batch can read only the partitions it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_expr: Column | None = None,
        merge_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self._spark = spark
        self._files = FileSystem(spark, path)
        self._folder = path
        self._columns = schema
        self._divided_by = partition_expr
        self._merge_every = merge_every

    def read(
        self, before_batch: int | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding ``before_batch``, optionally limited to ``partitions``."""
        return self._rows(self._parts(before_batch), partitions)

    def append(
        self, df: DataFrame, batch_id: int, condense: CompactionFn | None = None
    ) -> None:
        """Append a batch's rows, compacting parts as needed.

        ``condense`` may drop superseded rows during compaction. Its second argument indicates
        whether the compaction covers the whole table.
        """
        parts = [*self._parts(batch_id), self._write(df, batch_id, batches=1)]
        while (
            len(
                tier_parts := [
                    part for part in parts if part["batches"] == parts[-1]["batches"]
                ]
            )
            >= self._merge_every
        ):
            compacted_df = (
                condense(self._rows(tier_parts), tier_parts == parts)
                if condense
                else self._rows(tier_parts)
            )
            parts[-len(tier_parts) :] = [
                self._write(
                    compacted_df, batch_id, sum(part["batches"] for part in tier_parts)
                )
            ]
        self._files.write_json(self._commit(batch_id), parts)

    def _rows(
        self, parts: list[dict], partitions: Collection[int] | None = None
    ) -> DataFrame:
        paths = [
            f"{self._folder}/parts/{part['name']}/{subfolder}"
            for part in parts
            for subfolder in part["subfolders"]
            if partitions is None
            or int(subfolder.removeprefix(f"{PARTITION_COLUMN}=")) in partitions
        ]
        if not paths:
            return records_to_df(self._spark, [], self._columns)
        return self._spark.read.schema(self._columns).parquet(*paths)

    def _write(self, df: DataFrame, batch_id: int, batches: int) -> dict:
        part = self._files.new_folder(f"{self._folder}/parts", f"{batch_id:012d}")
        if self._divided_by is None:
            df.write.parquet(part.path)
            return {"name": part.name, "batches": batches, "subfolders": [""]}
        # Range partitioning writes a small partition to one file and splits a large one across tasks.
        repartitioned_df = df.withColumn(
            PARTITION_COLUMN, self._divided_by
        ).repartitionByRange(PARTITION_COLUMN, xxhash64(*df.columns))
        repartitioned_df.write.parquet(part.path, partitionBy=PARTITION_COLUMN)
        return {
            "name": part.name,
            "batches": batches,
            "subfolders": self._files.names_in(part.path),
        }

    def _commit(self, batch_id: int) -> str:
        return f"{self._folder}/commits/{batch_id:012d}.json"

    def _parts(self, before_batch: int | None) -> list[dict]:
        if before_batch and self._files.exists(
            previous_commit := self._commit(before_batch - 1)
        ):
            return self._files.read_json(previous_commit)
        committed_ids = (
            int(name.removesuffix(".json"))
            for name in self._files.names_in(f"{self._folder}/commits")
        )
        earlier_ids = [
            batch_id
            for batch_id in committed_ids
            if before_batch is None or batch_id < before_batch
        ]
        return (
            self._files.read_json(self._commit(max(earlier_ids))) if earlier_ids else []
        )


class UpsertTable:
    """A merge-on-read changelog, read as the latest change per ``key``.

    ``partition_expr`` must depend only on the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_expr: Column | None = None,
        merge_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self._changes = AppendTable(
            spark, path, f"{schema}, revision bigint", partition_expr, merge_every
        )
        self._key = list(key)

    def read(
        self,
        before_batch: int | None = None,
        matching: DataFrame | None = None,
        within: Mapping[str, Collection[int] | None] | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding ``before_batch``.

        Two filters apply before changes are merged. ``matching`` filters rows with a semi join on
        a subset of the key columns. ``within`` maps SQL predicates to the partitions to scan for
        each; once a predicate holds for a change, it must hold for all later changes to that key.
        """
        scans = {"true": None} if within is None else within or {"false": ()}
        changes_df = union_all(
            self._changes.read(before_batch, partitions).filter(predicate)
            for predicate, partitions in scans.items()
        )
        if matching is not None:
            changes_df = null_safe_join(
                changes_df, matching, matching.columns, "left_semi"
            )
        return self._latest(changes_df, complete=True).drop("revision")

    def upsert(
        self, df: DataFrame, batch_id: int, deleted: DataFrame | None = None
    ) -> None:
        """Upsert the rows in ``df``, and delete the keys in ``deleted`` unless they also appear in ``df``."""
        # Upserts get odd revisions and tombstones even ones, so an upsert overrides a delete in the same batch.
        revision = lit(2 * batch_id).cast("bigint")
        change_dfs = [df.withColumn("revision", revision + 1)]
        if deleted is not None:
            change_dfs.append(deleted.withColumn("revision", revision))
        self._changes.append(union_all(change_dfs), batch_id, condense=self._latest)

    def _latest(self, changes_df: DataFrame, complete: bool) -> DataFrame:
        """Return the latest change for each key.

        If each key's history is ``complete``, tombstones are dropped, as no older rows remain for them to mask.
        """
        agg_exprs = (
            expr(f"max_by({name}, revision) as {name}")
            for name in changes_df.columns
            if name not in self._key
        )
        latest_df = (
            changes_df.groupBy(*self._key)
            .agg(*agg_exprs)
            .selectExpr(*changes_df.columns)
        )
        return latest_df.filter("revision % 2 = 1") if complete else latest_df
