"""Export the operator's CSV files, read them with their schema and ingest them into the raw layer."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from wattshed.operators.frames import row_checksum, records_to_df
from wattshed.runtime import map_concurrently, materialize, new_scratch_path
from wattshed.sources.documents import KEEP_NULLS
from wattshed.sources.lake import Lake
from wattshed.sources.tables import FEED_TABLES, read_table, get_schema

PROVENANCE_COLUMNS = ("raw_values", "source_file")
TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# RFC 4180 quoting with no trimming. An unquoted empty field is null and a quoted one is an empty string;
# Spark distinguishes them only if nullValue is a string that never occurs, here a Unicode noncharacter.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = CSV_OPTIONS | {
    "multiLine": True,
    "enforceSchema": False,
    "nullValue": "\uffff",
}
# Multiline CSV files are not splittable (one task reads each), so cap the size of each output file.
CSV_WRITE_OPTIONS = CSV_OPTIONS | {"maxRecordsPerFile": 250_000}

MANIFEST_SCHEMA = """
    table_name string, source_rows bigint, stored_rows bigint, column_names array<string>, checksum string"""


class InvalidDeliveryError(ValueError):
    """Raised when delivered files are missing, have the wrong header or conflict with a previous delivery."""


def export_delivery(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = tuple(FEED_TABLES)
) -> str:
    """Write feed tables in the operator's format to ``<directory>/<table>.csv`` and return the directory."""
    output_dir = new_scratch_path(spark, "delivery")

    def export_table(table: str) -> None:
        df = read_table(spark, data_dir, FEED_TABLES[table])
        string_df = df.selectExpr(*(f"string({name}) as {name}" for name in df.columns))
        string_df.write.options(**CSV_WRITE_OPTIONS).csv(f"{output_dir}/{table}.csv")

    map_concurrently(spark, tables, export_table)
    return output_dir


def read_csv_as_strings(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a feed table's CSV file or directory as string columns. Each file's header is validated on read."""
    string_schema = ", ".join(
        f"{name} string" for name in get_schema(FEED_TABLES[table]).names
    )
    return spark.read.schema(string_schema).options(**CSV_READ_OPTIONS).csv(path)


def read_validated_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a table with ``read_csv_as_strings``, failing fast on a missing file or a header mismatch."""
    try:
        header = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
    except AnalysisException as error:
        raise InvalidDeliveryError(
            f"the delivery has no {table} file at {path}"
        ) from error
    raw_df = read_csv_as_strings(spark, path, table)
    if header != raw_df.columns:
        raise InvalidDeliveryError(
            f"{path} has the header {header} instead of {raw_df.columns}"
        )
    return raw_df


def with_provenance(rows: DataFrame) -> DataFrame:
    """Add the ``raw_values`` and ``source_file`` quarantine columns to rows read directly from files."""
    return rows.selectExpr(
        "*", "struct(*) as raw_values", "_metadata.file_path as source_file"
    )


def serialize_raw_values(rows: DataFrame) -> DataFrame:
    """Serialize ``raw_values`` to JSON. This is expensive, so filter to the rows that need it first."""
    return rows.withColumn(
        "raw_values", to_json("raw_values", KEEP_NULLS | TIMESTAMP_OPTIONS)
    )


def cast_to_schema(raw_df: DataFrame, table: str) -> DataFrame:
    """Cast string columns to the table's schema and add provenance columns. Unparseable values become null."""
    fields = get_schema(FEED_TABLES[table]).fields
    cast_exprs = (
        f"try_cast({field.name} as {field.dataType.simpleString()}) as {field.name}"
        for field in fields
    )
    return with_provenance(raw_df).selectExpr(*cast_exprs, *PROVENANCE_COLUMNS)


def raw_dataset(lake: Lake, table: str) -> str:
    """Return the name of a table's raw dataset for the run's ingest date."""
    return f"raw/{table}/ingest_date={lake.settings.ingest_date}"


def read_raw(lake: Lake, table: str) -> DataFrame:
    """Read a raw-layer table, cast to its schema and with provenance columns."""
    return cast_to_schema(
        read_csv_as_strings(
            lake.spark, lake.current(raw_dataset(lake, table)).path("files"), table
        ),
        table,
    )


def _inspect_delivered_table(
    lake: Lake, path: str, table: str
) -> tuple[DataFrame, dict]:
    """Validate a delivered table and return its rows and manifest entry, parsing even a very large file only once.

    New data is staged in a splittable format so that tasks can read it in parallel. Redelivered
    data is needed only for its checksum and is not staged.
    """
    raw_df = read_validated_csv(lake.spark, path, table)
    dataset = raw_dataset(lake, table)
    try:
        raw_df = raw_df if lake.has(dataset) else materialize(raw_df)
        row_count, checksum = row_checksum(raw_df)
    except (PySparkException, Py4JJavaError) as error:
        if "CSV header" not in str(error):
            raise
        raise InvalidDeliveryError(
            f"a file in {path} does not have the header {raw_df.columns}"
        ) from error
    if lake.has(dataset) and lake.current(dataset).manifest["checksum"] != checksum:
        raise InvalidDeliveryError(
            f"other {table} rows were already ingested for {lake.settings.ingest_date}"
        )
    return raw_df, {
        "table_name": table,
        "source_rows": row_count,
        "column_names": raw_df.columns,
        "checksum": checksum,
    }


def _land_raw_table(lake: Lake, path: str, raw_df: DataFrame, source: dict) -> dict:
    table = source["table_name"]
    dataset = raw_dataset(lake, table)

    def verify_and_count(stored_path: str) -> int:
        row_count, checksum = row_checksum(
            read_csv_as_strings(lake.spark, stored_path, table)
        )
        if checksum != source["checksum"]:
            raise InvalidDeliveryError(
                f"the {row_count} rows in {stored_path} differ from the {source['source_rows']} delivered"
            )
        return row_count

    if lake.has(dataset):
        version = lake.current(dataset)
        return version.manifest | {
            "stored_rows": verify_and_count(version.path("files"))
        }
    with lake.new_version(dataset) as version:
        stored_path = version.path("files")
        raw_df.write.options(**CSV_WRITE_OPTIONS).csv(stored_path)
        version.note(
            **source,
            stored_rows=verify_and_count(stored_path),
            source_path=path,
            path=stored_path,
        )
    return version.manifest


def ingest_delivery(lake: Lake, delivery: str) -> DataFrame:
    """Ingest the five feed files into the immutable raw layer and return their manifests.

    All files are validated before any is written. Ingestion is idempotent: an identical redelivery
    rewrites nothing, while different content for the same ingest date is rejected.
    """
    paths = {table: f"{delivery}/{table}.csv" for table in FEED_TABLES}
    validated = map_concurrently(
        lake.spark,
        paths,
        lambda table: _inspect_delivered_table(lake, paths[table], table),
    )
    manifests = map_concurrently(
        lake.spark,
        paths,
        lambda table: _land_raw_table(lake, paths[table], *validated[table]),
    )
    return records_to_df(lake.spark, manifests.values(), MANIFEST_SCHEMA)
