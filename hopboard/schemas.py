"""Schemas for the input logs and published records."""

import json

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Every log record has an offset, the producer's event time, an arrival time and a key.
ENVELOPE_SCHEMA = _build_struct(
    log_offset=LongType(),
    ts=TimestampType(),
    received_at=TimestampType(),
    record_key=StringType(),
)

VIEW_SCHEMA = _build_struct(
    viewtime=LongType(), userid=StringType(), pageid=StringType()
)
PROFILE_SCHEMA = _build_struct(
    registertime=LongType(),
    userid=StringType(),
    regionid=StringType(),
    gender=StringType(),
)
TOP_PAGE_SCHEMA = _build_struct(
    gender=StringType(),
    pageid=StringType(),
    total_viewtime=LongType(),
    unique_users=LongType(),
)

VIEW_LOG_SCHEMA = StructType([*ENVELOPE_SCHEMA, *VIEW_SCHEMA])
CHANGE_LOG_SCHEMA = StructType(
    [*ENVELOPE_SCHEMA, StructField("profile", PROFILE_SCHEMA)]
)
MESSAGE_LOG_SCHEMA = StructType(
    [*ENVELOPE_SCHEMA, StructField("payload", BinaryType())]
)

ENRICHED_VIEW_SCHEMA = _build_struct(
    ts=TimestampType(),
    gender=StringType(),
    pageid=StringType(),
    viewtime=LongType(),
    userid=StringType(),
)

REGISTRY_TABLE_SCHEMA = _build_struct(
    schema_id=BinaryType(),
    subject=StringType(),
    schema_version=IntegerType(),
    schema_text=StringType(),
)

# Avro schema that consumers use to read ranked pages.
TOP_PAGE_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "top_page",
        "namespace": "pageviews",
        "fields": [
            {"name": field.name, "type": field.dataType.typeName()}
            for field in TOP_PAGE_SCHEMA
        ],
    }
)
