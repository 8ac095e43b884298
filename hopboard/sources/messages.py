"""Decode raw messages into typed logs, recording a reason for each rejected message."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from hopboard.functions.avro import decode_record, schema_id
from hopboard.schemas import (
    ENVELOPE_SCHEMA,
    MESSAGE_LOG_SCHEMA,
    PROFILE_SCHEMA,
    VIEW_LOG_SCHEMA,
)

# Schemas are serialized with the decoding tasks. This limit allows for tens of thousands of them.
MAX_REGISTRY_BYTES = 64 << 20


class DecodeResult(NamedTuple):
    """A typed log and the rejected messages, which keep their raw payload and ``status``."""

    log: DataFrame
    rejects: DataFrame


def collect_schemas_by_id(writer_schemas: DataFrame) -> dict[bytes, str]:
    """Collect the registered schemas to the driver, keyed by schema ID."""
    schemas_by_id, total_size = {}, 0
    for schema_id, schema_text in (
        writer_schemas.select("schema_id", "schema_text").dropna().toLocalIterator()
    ):
        schemas_by_id[bytes(schema_id)] = schema_text
        if (
            total_size := total_size + len(schema_id) + len(schema_text)
        ) > MAX_REGISTRY_BYTES:
            raise ValueError(
                f"the registry exceeds {MAX_REGISTRY_BYTES} bytes; pass only the subjects in use"
            )
    return schemas_by_id


def decode_messages(
    messages: DataFrame, schemas_by_id: Mapping[bytes, str], reader_schema: StructType
) -> DataFrame:
    """Decode each message with its writer schema, adding a ``status`` and the fields of ``reader_schema``.

    The status is the first match among ``null_payload``, ``bad_header``, ``unknown_schema`` and
    ``bad_body``, otherwise ``ok``. Fields that are missing or have a mismatched type are null.
    """
    payload = col("payload")
    status = (
        when(payload.isNull(), "null_payload")
        .when(schema_id(payload).isNull(), "bad_header")
        .otherwise(col("record.status"))
    )
    return messages.withColumn(
        "record", decode_record(payload, schemas_by_id, reader_schema)
    ).select(
        *messages.columns,
        status.alias("status"),
        *[f"record.{name}" for name in reader_schema.names],
    )


def sort_views(decoded_df: DataFrame) -> DecodeResult:
    """Split decoded view messages into a view log and rejects."""
    is_valid = col("status") == "ok"
    return DecodeResult(
        decoded_df.filter(is_valid).select(*VIEW_LOG_SCHEMA.names),
        decoded_df.filter(~is_valid).select(*MESSAGE_LOG_SCHEMA.names, "status"),
    )


def sort_changes(decoded_df: DataFrame) -> DecodeResult:
    """Split decoded user messages into a changelog and rejects.

    A null payload is a tombstone. A message without a key identifies no user and is rejected as ``null_key``.
    """
    validated_df = decoded_df.withColumn(
        "status", when(col("record_key").isNull(), "null_key").otherwise(col("status"))
    )
    is_valid = col("status").isin("ok", "null_payload")
    profile = when(col("status") == "ok", struct(*PROFILE_SCHEMA.names))
    return DecodeResult(
        validated_df.filter(is_valid).select(
            *ENVELOPE_SCHEMA.names, profile.alias("profile")
        ),
        validated_df.filter(~is_valid).select(*MESSAGE_LOG_SCHEMA.names, "status"),
    )
