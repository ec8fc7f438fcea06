"""Versioned datasets under a single root directory.

A job writes all its tables, models and JSON documents to a new directory
``<root>/<dataset>/versions/<version>`` and then commits by replacing ``<root>/<dataset>/current.json``.
Readers resolve that pointer, so a job's output becomes visible atomically, a rerun
replaces it without duplicating rows, and a failed attempt cleans up its partial output.

Previous versions are immutable and never deleted. To avoid duplicating the large layers on reruns,
an unchanged table is stored only once: the new version's manifest references the existing files.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_add, to_date
from pyspark.sql.types import StructType

from wattshed.config import DEFAULT_SETTINGS, Settings, new_run_id
from wattshed.functions.clock import time_literal
from wattshed.operators.frames import row_checksum
from wattshed.runtime import map_concurrently, new_scratch_path
from wattshed.sources.files import FileSystem, RunOwnedFolder, utc_now
from wattshed.sources.tables import BASED_ON, file_name

log = logging.getLogger(__name__)

DATE_COLUMN = "dt"
AUDIT_COLUMNS = ("run_id", "written_at")


class MissingDatasetError(LookupError):
    """Raised when a job depends on the output of an upstream job that has not succeeded yet."""


def filter_date_range(
    rows: DataFrame, time_col: str, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter ``time_col`` to an inclusive date range, allowing partition pruning and row group skipping."""
    if DATE_COLUMN in rows.columns:
        rows = rows.filter(col(DATE_COLUMN).between(start_date, end_date))
    end_exclusive = timestamp_add("DAY", lit(1), time_literal(end_date))
    return rows.filter(
        (col(time_col) >= time_literal(start_date)) & (col(time_col) < end_exclusive)
    )


def _tables_match(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two tables match, ignoring audit columns and differences beyond seven significant digits."""
    if left.schema != right.schema or left.count() != right.count():
        return False
    value_cols = [
        col(name).cast("float" if dtype == "double" else dtype)
        for name, dtype in left.drop(*AUDIT_COLUMNS).dtypes
    ]
    return row_checksum(left.select(*value_cols)) == row_checksum(
        right.select(*value_cols)
    )


class DatasetVersion:
    """A single version of a dataset. ``manifest`` lists its tables and holds the job's metadata."""

    def __init__(self, lake: Lake, dataset: str, manifest: dict) -> None:
        self.lake = lake
        self.manifest = manifest
        self.name = manifest["version"]
        self.folder = f"{lake.root}/{dataset}/versions/{self.name}"
        self._opened: dict[str, DataFrame] = {}

    @property
    def tables(self) -> dict[str, dict]:
        """The schema and layout of each stored table."""
        return self.manifest["tables"]

    def path(self, name: str) -> str:
        """Return the path of a table, model or document in this version."""
        shared_path = self.tables.get(name, {}).get("path")
        return (
            f"{self.lake.root}/{shared_path}"
            if shared_path
            else f"{self.folder}/{name}"
        )

    def read(self, table: str) -> DataFrame:
        """Read a table using the schema recorded in the manifest."""
        if (path := self.path(table)) not in self._opened:
            schema = StructType.fromJson(self.tables[table]["schema"])
            self._opened[path] = self.lake.spark.read.schema(schema).parquet(path)
        return self._opened[path]

    def read_json(self, name: str) -> Any:
        """Read the document ``<name>.json``."""
        return self.lake.files.read_json(self.path(f"{name}.json"))


class DraftVersion(DatasetVersion):
    """An uncommitted version written by this run. Tables unchanged from ``baseline`` reuse its files."""

    def __init__(
        self,
        lake: Lake,
        dataset: str,
        folder: RunOwnedFolder,
        baseline: DatasetVersion | None,
    ) -> None:
        super().__init__(
            lake, dataset, {"version": folder.name, "run_id": lake.run_id, "tables": {}}
        )
        self._own_folder = folder
        self._compared = baseline

    def write(
        self,
        table: str,
        rows: DataFrame,
        by_date: str | None = None,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a table and return a DataFrame backed by the stored files.

        The output is partitioned by the ``by`` columns, then by the date of the ``by_date`` column.
        """
        if by_date:
            # Rebalance so a small date partition gets one file and a large one is split across tasks.
            rows = rows.withColumn(DATE_COLUMN, to_date(by_date)).hint(
                "rebalance", DATE_COLUMN
            )
            by = [*by, DATE_COLUMN]
        rows.write.parquet(self.path(table), partitionBy=list(by) or None)
        self.tables[table] = {
            "schema": rows.schema.jsonValue(),
            "by_date": bool(by_date),
        }
        baseline = self._compared
        if (
            baseline
            and table in baseline.tables
            and _tables_match(self.read(table), baseline.read(table))
        ):
            self._own_folder.remove(table)
            self.adopt(table, baseline)
        return self.read(table)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several unpartitioned tables concurrently."""
        return map_concurrently(
            self.lake.spark, tables, lambda table: self.write(table, tables[table])
        )

    def write_inputs(
        self, tables: Mapping[str, DataFrame], based_on: str | None = None
    ) -> dict[str, DataFrame]:
        """Write input tables so that downstream jobs can use this version's ``folder`` as their ``data_dir``.

        Reads of any table not written here fall back to the ``based_on`` directory.
        """
        if based_on:
            self.write_json(
                BASED_ON, FileSystem(self.lake.spark, based_on).qualified(based_on)
            )
        return map_concurrently(
            self.lake.spark,
            tables,
            lambda table: self.write(file_name(table), tables[table]),
        )

    def adopt(self, table: str, source_version: DatasetVersion) -> None:
        """Reference a table from another version in the same lake without copying it."""
        self.tables[table] = source_version.tables[table] | {
            "path": source_version.path(table).removeprefix(f"{self.lake.root}/")
        }

    def write_json(self, name: str, value: Any) -> None:
        """Write a small document as ``<name>.json``."""
        self.lake.files.write_json(self.path(f"{name}.json"), value)

    def note(self, **metadata: Any) -> None:
        """Add metadata to the manifest."""
        self.manifest.update(metadata)


class Lake:
    """Run-scoped access to the datasets and audit records under one root directory."""

    def __init__(
        self, spark: SparkSession, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.spark = spark
        self.run_id = settings.run_id or new_run_id()
        root = settings.root or new_scratch_path(spark, "lake")
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root).rstrip("/")
        self.settings = replace(settings, root=self.root, run_id=self.run_id)
        self.audit_folder = f"{self.root}/audit/{self.run_id}"
        self._versions: dict[tuple[str, str], DatasetVersion] = {}

    @contextmanager
    def new_version(
        self, dataset: str, share_unchanged: bool = False
    ) -> Iterator[DraftVersion]:
        """Yield a draft version that is committed as current on success and deleted on error.

        With ``share_unchanged``, a table that matches the current version reuses its files and audit column values.
        """
        folder = self.files.new_folder(f"{self.root}/{dataset}/versions", self.run_id)
        version = DraftVersion(
            self,
            dataset,
            folder,
            self.current(dataset) if share_unchanged and self.has(dataset) else None,
        )
        try:
            yield version
        except Exception:
            folder.remove()
            raise
        version.note(
            written_at=utc_now(), application_id=self.spark.sparkContext.applicationId
        )
        version.write_json("manifest", version.manifest)
        version.manifest = version.read_json("manifest")
        self._versions[dataset, version.name] = version
        self.make_current(dataset, version.name)
        log.info("stored %s", version.folder)

    def make_current(self, dataset: str, name: str) -> None:
        """Set the current pointer to a committed version. Passing an earlier version rolls the dataset back."""
        manifest = self.version(dataset, name).manifest
        self.files.write_json(
            self._pointer(dataset),
            {key: value for key, value in manifest.items() if key != "tables"},
        )

    def has(self, dataset: str) -> bool:
        """Return whether the dataset has a current version."""
        return self.files.exists(self._pointer(dataset))

    def current(self, dataset: str) -> DatasetVersion:
        """Return the dataset's current version."""
        if not self.has(dataset):
            raise MissingDatasetError(
                f"{dataset} has no current version under {self.root}"
            )
        return self.version(
            dataset, self.files.read_json(self._pointer(dataset))["version"]
        )

    def version(self, dataset: str, name: str) -> DatasetVersion:
        """Return a committed version by name."""
        if (dataset, name) not in self._versions:
            self._versions[dataset, name] = DatasetVersion(
                self, dataset, self.files.read_json(self._manifest(dataset, name))
            )
        return self._versions[dataset, name]

    def history(self, dataset: str) -> list[DatasetVersion]:
        """Return all committed versions, oldest first."""
        names = self.files.names_in(f"{self.root}/{dataset}/versions")
        committed = (
            self.version(dataset, name)
            for name in names
            if self.files.exists(self._manifest(dataset, name))
        )
        return sorted(committed, key=lambda version: version.manifest["written_at"])

    def version_of_run(self, dataset: str, run_id: str) -> DatasetVersion:
        """Return the latest version committed by the given run."""
        run_versions = [
            version
            for version in self.history(dataset)
            if version.manifest["run_id"] == run_id
        ]
        if not run_versions:
            raise MissingDatasetError(
                f"run {run_id} left no version of {dataset} under {self.root}"
            )
        return run_versions[-1]

    def write_audit(self, name: str, record: dict) -> None:
        """Write a record to this run's audit directory."""
        self.files.write_json(
            f"{self.audit_folder}/{name}.json", {"run_id": self.run_id} | record
        )

    def read_audit(self, name: str) -> dict | None:
        """Read a record from this run's audit directory, or return None if it does not exist."""
        path = f"{self.audit_folder}/{name}.json"
        return self.files.read_json(path) if self.files.exists(path) else None

    def stamp(self, rows: DataFrame) -> DataFrame:
        """Add the audit columns: the run ID and the write timestamp (UTC)."""
        return rows.withColumns(
            dict(zip(AUDIT_COLUMNS, (lit(self.run_id), time_literal(utc_now()))))
        )

    def _pointer(self, dataset: str) -> str:
        return f"{self.root}/{dataset}/current.json"

    def _manifest(self, dataset: str, name: str) -> str:
        return f"{self.root}/{dataset}/versions/{name}/manifest.json"
