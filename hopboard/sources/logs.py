"""Batch and streaming readers for stored logs with explicit schemas."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hopboard.schemas import (
    CHANGE_LOG_SCHEMA,
    MESSAGE_LOG_SCHEMA,
    VIEW_LOG_SCHEMA,
    REGISTRY_TABLE_SCHEMA,
)
from hopboard.session import task_count
from hopboard.storage import SharedPath, estimate_size_bytes

# Spark ships this file format, but registers its short name only with the optional Avro package.
AVRO_FILE_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
# Target input size per task in each micro-batch.
BYTES_PER_TASK = 128 * 2**20


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch, in bytes."""
    return BYTES_PER_TASK * task_count(spark)


def _resolve_format(file_format: str) -> str:
    return AVRO_FILE_FORMAT if file_format == "avro" else file_format


def _find_missing_fields(
    expected_schema: StructType, actual_schema: StructType
) -> Iterator[str]:
    for field in expected_schema:
        if field.name not in actual_schema.names:
            yield field.name
        elif isinstance(field.dataType, StructType):
            actual_type = actual_schema[field.name].dataType
            nested_schema = (
                actual_type if isinstance(actual_type, StructType) else StructType()
            )
            yield from (
                f"{field.name}.{name}"
                for name in _find_missing_fields(field.dataType, nested_schema)
            )


def read_log(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or directory, resolving the fields of ``schema`` by name.

    Extra fields are ignored. A missing field raises ``ValueError``, because Spark would fill it with nulls and
    every job would then silently drop all rows.
    """
    df = spark.read.load(path, _resolve_format(file_format), schema)
    if estimate_size_bytes(df):
        missing_fields = list(
            _find_missing_fields(
                schema, spark.read.load(path, _resolve_format(file_format)).schema
            )
        )
        if missing_fields:
            raise ValueError(f"{path} lacks the fields {', '.join(missing_fields)}")
    return df.select(*schema.names)


def stream_log(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a log from its earliest file in bounded batches. Existing files are validated by :func:`read_log`."""
    read_log(spark, path, schema, file_format)
    if SharedPath(spark, path).is_file():
        # The file stream source only accepts directories and globs, so convert a single file path to a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": get_max_batch_bytes(spark)}
    )
    return spark.readStream.load(
        path,
        _resolve_format(file_format),
        schema,
        recursiveFileLookup=True,
        **rate_limit,
    )


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in ``data_dir``, which may be a Parquet file or directory."""
    return f"{data_dir}/{table}.parquet"


def read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the page view log from ``data_dir``."""
    return read_log(spark, table_path(data_dir, "pageviews"), VIEW_LOG_SCHEMA)


def stream_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the page view log from ``data_dir`` as a stream."""
    return stream_log(spark, table_path(data_dir, "pageviews"), VIEW_LOG_SCHEMA)


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user changelog from ``data_dir``."""
    return read_log(spark, table_path(data_dir, "user_changes"), CHANGE_LOG_SCHEMA)


def read_messages(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw message log from ``data_dir``."""
    return read_log(spark, table_path(data_dir, table), MESSAGE_LOG_SCHEMA)


def read_writer_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the schema registry table from ``data_dir``."""
    return read_log(
        spark, table_path(data_dir, "writer_schemas"), REGISTRY_TABLE_SCHEMA
    )
