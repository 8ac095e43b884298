"""Confluent wire format: a zero magic byte, a four-byte schema id, then one Avro binary record."""

from collections.abc import Iterator, Mapping
from functools import cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    expr,
    length,
    lit,
    substr,
    substring,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hopboard.functions import avro_columns

MAGIC_BYTE = b"\x00"
SCHEMA_ID_BYTES = 4
HEADER_BYTES = len(MAGIC_BYTE) + SCHEMA_ID_BYTES

# Pickle the decoder module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(avro_columns)


def schema_id(payload: Column) -> Column:
    """Return the payload's schema id, or null if its header is missing or invalid."""
    has_header = (length(payload) >= HEADER_BYTES) & (
        substring(payload, 1, len(MAGIC_BYTE)) == lit(MAGIC_BYTE)
    )
    return when(has_header, substring(payload, len(MAGIC_BYTE) + 1, SCHEMA_ID_BYTES))


def add_schema_header(body: Column, schema_id: int) -> Column:
    """Prepend the magic byte and registered schema id to an encoded record."""
    return concat(lit(MAGIC_BYTE + schema_id.to_bytes(SCHEMA_ID_BYTES, "big")), body)


def decode_record(
    payload: Column, schemas_by_id: Mapping[bytes, str], fields: StructType
) -> Column:
    """Decode each payload with its writer schema into a struct of ``status`` and the long and string ``fields``.

    Rows contain only the schema id. Each schema is parsed and validated once per task, on first use.
    """
    field_types = {
        field.name: pa.int64() if field.dataType == LongType() else pa.string()
        for field in fields
    }

    @arrow_udf(StructType([StructField("status", StringType()), *fields]))
    def decode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        get_reader = cache(avro_columns.record_reader)
        for bodies, schema_ids in batches:
            encoded_ids = schema_ids.dictionary_encode(null_encoding="encode")
            readers = [
                get_reader(schemas_by_id.get(schema_id))
                for schema_id in encoded_ids.dictionary.to_pylist()
            ]
            yield avro_columns.read_records(
                bodies, readers, encoded_ids.indices.to_numpy(), field_types
            )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in downstream filters.
    return decode.asNondeterministic()(
        substr(payload, lit(HEADER_BYTES + 1)), schema_id(payload)
    )


def _build_varint_sql(value_expr: str) -> str:
    """Build SQL to encode an Avro long as a zigzag varint: 7 bits per byte, high bit set on all but the last byte."""
    zigzag = (
        f"(shiftleft(bigint({value_expr}), 1) ^ shiftright(bigint({value_expr}), 63))"
    )
    hex_bytes = []
    for shift in range(0, 64, 7):
        shifted = f"shiftrightunsigned({zigzag}, {shift})"
        hex_byte = f"lpad(hex(if({shifted} between 0 and 127, {shifted}, {shifted} & 127 | 128)), 2, '0')"
        hex_bytes.append(f"if({shifted} = 0, '', {hex_byte})" if shift else hex_byte)
    return f"unhex(concat({', '.join(hex_bytes)}))"


def encode_record(fields: StructType) -> Column:
    """Encode the non-null long and string columns in ``fields`` as a headerless Avro record, entirely in the JVM."""
    parts = []
    for field in fields:
        if field.dataType == LongType():
            parts.append(expr(_build_varint_sql(field.name)))
        else:
            parts += [
                expr(_build_varint_sql(f"octet_length({field.name})")),
                col(field.name).cast("binary"),
            ]
    return concat(*parts)
