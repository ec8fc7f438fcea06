"""JSON documents for dashboards, whose sections may be tables of any size.

A document is a single file, and each table in it has the form ``{"count": n, "rows": [...]}``. Each row
is on its own line, indented by one tab for the first table, two for the second and so on. JSON parsers
ignore the indentation, but it lets Spark read a table from a large document in parallel.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline,
    lit,
    regexp_replace,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from wattshed.runtime import map_concurrently
from wattshed.sources.files import FileSlice, FileSystem, json_text, utc_now
from wattshed.sources.lake import DraftVersion, Lake, DatasetVersion

SCHEMA_VERSION = "1.0"
INDENT = "\t"
KEEP_NULLS = {"ignoreNullFields": "false"}
USER_ID_FIELDS = frozenset({"user_id", "model_id"})


class UserIdLeakError(ValueError):
    """Raised when content to be published contains user ids."""


def collect_field_names(content: Any) -> set[str]:
    """Recursively collect all column names and keys in a document's content."""
    match content:
        case DataFrame():
            return collect_field_names(content.schema)
        case StructType():
            return collect_field_names(
                {field.name: field.dataType for field in content.fields}
            )
        case ArrayType():
            return collect_field_names(content.elementType)
        case MapType():
            return collect_field_names(content.valueType)
        case Mapping():
            return {*content, *collect_field_names(list(content.values()))}
        case list() | tuple():
            return {name for item in content for name in collect_field_names(item)}
    return set()


def validate_no_user_ids(content: Any) -> None:
    """Raise ``UserIdLeakError`` if the content has a field that identifies users."""
    if leaked_fields := collect_field_names(content) & USER_ID_FIELDS:
        raise UserIdLeakError(
            f"content to be published holds {', '.join(sorted(leaked_fields))}"
        )


def to_json_entries(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON ``entry`` column, as it appears in a document."""
    return df.select(to_json(struct("*"), KEEP_NULLS).alias("entry"))


def build_envelope(
    lake: Lake, data_time: date | None, data_nature: str | None = None
) -> dict:
    """Build the data and run metadata included in every document."""
    return {
        "schema_version": SCHEMA_VERSION,
        "data_nature": data_nature or lake.settings.data_nature,
        "data_time": data_time,
        "written_at": utc_now(),
        "run_id": lake.run_id,
    }


def _write_lines(df: DataFrame, directory: str, indent: str) -> int:
    """Write rows from the executors as indented, comma-prefixed JSON lines, and return the line count."""
    to_json_entries(df).select(concat(lit(f"{indent},"), "entry")).write.text(
        directory, compression="none"
    )
    return df.sparkSession.read.text(directory).count()


def _iter_ordered_lines(
    fs: FileSystem, directory: str, indent: str
) -> Iterator[str | FileSlice]:
    """Yield the output of ``_write_lines`` in order, dropping the first line's leading comma."""
    part_paths = (
        f"{directory}/{name}"
        for name in sorted(fs.names_in(directory), key=lambda name: (len(name), name))
    )
    for index, path in enumerate(filter(fs.size, part_paths)):
        yield from (
            [FileSlice(path)] if index else [indent, FileSlice(path, len(indent) + 1)]
        )


def write_document(
    version: DraftVersion,
    name: str,
    sections: Mapping[str, Any],
    data_time: date | None,
    data_nature: str | None = None,
) -> dict[str, int]:
    """Write the sections and their metadata envelope to ``<name>.json``, and return each table's row count.

    Executors write each table to part files, which are streamed into the document. No table is collected.
    """
    lake = version.lake
    tables = [
        section
        for section, content in sections.items()
        if isinstance(content, DataFrame)
    ]
    staging_dir = lake.files.new_folder(version.folder, "lines")
    targets = {
        table: (f"{staging_dir.path}/{index}", INDENT * index)
        for index, table in enumerate(tables, 1)
    }
    row_counts = map_concurrently(
        lake.spark, tables, lambda table: _write_lines(sections[table], *targets[table])
    )

    def iter_chunks() -> Iterator[str | FileSlice]:
        yield json_text(build_envelope(lake, data_time, data_nature)).removesuffix(
            "}"
        ) + ', "data": {'
        for index, (section, content) in enumerate(sections.items()):
            yield f"{', ' if index else ''}{json_text(section)}: "
            if section in targets:
                yield f'{{"count": {row_counts[section]}, "rows": [\n'
                yield from _iter_ordered_lines(lake.files, *targets[section])
                yield "]}"
            else:
                yield json_text(content)
        yield "}}\n"

    lake.files.write_pieces(version.path(f"{name}.json"), iter_chunks())
    staging_dir.remove()
    return row_counts


def _read_document_lines(version: DatasetVersion, name: str) -> DataFrame:
    return version.lake.spark.read.text(version.path(f"{name}.json"))


def read_outline(version: DatasetVersion, name: str) -> dict:
    """Read a stored document, keeping each table's row count but omitting its rows."""
    lines_df = _read_document_lines(version, name).select(
        "_metadata.file_block_start", "value"
    )
    sorted_lines = sorted(
        lines_df.filter(~col("value").startswith(INDENT)).collect(),
        key=lambda line: line[0],
    )
    return json.loads("".join(line.value for line in sorted_lines))


def read_section(
    version: DatasetVersion, name: str, section: str, schema: StructType
) -> DataFrame:
    """Read one table's rows directly from a stored document."""
    data = read_outline(version, name)["data"]
    tables = [
        key
        for key, content in data.items()
        if isinstance(content, dict) and list(content) == ["count", "rows"]
    ]
    prefix_pattern = f"^{INDENT * (tables.index(section) + 1)},?(?=[{{])"
    entries_df = _read_document_lines(version, name).filter(
        col("value").rlike(prefix_pattern)
    )
    return entries_df.select(
        inline(array(from_json(regexp_replace("value", prefix_pattern, ""), schema)))
    )


def collect_records(summary_df: DataFrame) -> list[dict]:
    """Collect a fixed-size summary, such as one row per model or rule, as dicts for a manifest."""
    return [row.asDict(recursive=True) for row in summary_df.collect()]
