"""Vectorized Avro decoder that reads an Arrow batch of binary records field by field inside a Spark task.

Spark's ``from_avro`` needs an extra package, supports only one schema per column and accepts invalid UTF-8.
Here, each message references its own writer schema and corrupt messages must be rejected.
"""

import json
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_NESTING = 100
# Matches well-formed UTF-8 byte sequences.
_UTF8_PATTERN = (
    r"^(?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2})*$"
)


class RecordCursors:
    """Per-record read offsets. ``sound`` turns false on corrupt input. ``rows`` must be in ascending order."""

    def __init__(self, bodies: pa.Array):
        bodies = pa.concat_arrays(
            [
                bodies.cast(pa.large_binary()).fill_null(b""),
                pa.array([b"\0"], pa.large_binary()),
            ]
        )
        offsets = np.frombuffer(bodies.buffers()[1], np.int64)[: len(bodies)]
        self._data = np.frombuffer(bodies.buffers()[2], np.uint8)
        self.positions = offsets[:-1].copy()
        self._ends = offsets[1:]
        self.sound = np.ones(len(offsets) - 1, bool)
        self.depth = 0

    def require(self, rows: np.ndarray, condition: np.ndarray | bool) -> None:
        self.sound[rows] &= condition

    def skip(self, rows: np.ndarray, counts: np.ndarray | int) -> None:
        self.require(
            rows, (counts >= 0) & (counts <= self._ends[rows] - self.positions[rows])
        )
        self.positions[rows] += counts * self.sound[rows]

    def byte(self, rows: np.ndarray) -> np.ndarray:
        values = self._data[self.positions[rows]]
        self.skip(rows, 1)
        return values * self.sound[rows]

    def integer(self, rows: np.ndarray, bits: int = 64) -> np.ndarray:
        zigzag = np.zeros(len(rows), np.uint64)
        pending = np.arange(len(rows))
        for shift in range(0, bits, 7):
            byte_values = self.byte(rows[pending]).astype(np.uint64)
            self.require(rows[pending], byte_values >> min(bits - shift, 8) == 0)
            zigzag[pending] |= (byte_values & 0x7F) << shift
            if not len(pending := pending[byte_values > 0x7F]):
                break
        return ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64)

    def choice(self, rows: np.ndarray, num_options: int) -> np.ndarray:
        index = self.integer(rows)
        self.require(rows, (index >= 0) & (index < num_options))
        return index

    def string(self, rows: np.ndarray) -> pa.Array:
        lengths = self.integer(rows)
        starts = self.positions[rows]
        self.skip(rows, lengths)
        # Even-indexed elements are the strings; odd-indexed elements are the bytes between them.
        offsets = pa.py_buffer(
            np.append(np.column_stack([starts, self.positions[rows]]), len(self._data))
        )
        values = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(rows), [None, offsets, pa.py_buffer(self._data)]
        )[::2]
        is_utf8 = pc.match_substring_regex(values, _UTF8_PATTERN)
        self.require(rows, is_utf8.to_numpy(zero_copy_only=False))
        return pc.if_else(is_utf8, values, None).cast(pa.string())


# Reads one value from each given row. Integers and strings are returned as (row indices, values) pairs.
Reader = Callable[[RecordCursors, np.ndarray], list[tuple[np.ndarray, pa.Array]] | None]

_PRIMITIVE_READERS: dict[str, Reader] = {
    "null": lambda cursors, rows: None,
    "boolean": lambda cursors, rows: cursors.require(rows, cursors.byte(rows) <= 1),
    "int": lambda cursors, rows: [(rows, pa.array(cursors.integer(rows, 32)))],
    "long": lambda cursors, rows: [(rows, pa.array(cursors.integer(rows)))],
    "float": lambda cursors, rows: cursors.skip(rows, 4),
    "double": lambda cursors, rows: cursors.skip(rows, 8),
    "bytes": lambda cursors, rows: cursors.skip(rows, cursors.integer(rows)),
    "string": lambda cursors, rows: [(rows, cursors.string(rows))],
}


def _read_union(
    cursors: RecordCursors, rows: np.ndarray, branches: list[Reader]
) -> list[tuple[np.ndarray, pa.Array]]:
    branch_indices = cursors.choice(rows, len(branches))
    rows, branch_indices = (
        rows[cursors.sound[rows]],
        branch_indices[cursors.sound[rows]],
    )
    branch_groups = [
        (branches[i], rows[branch_indices == i]) for i in np.unique(branch_indices)
    ]
    return [
        chunk
        for reader, branch_rows in branch_groups
        for chunk in reader(cursors, branch_rows) or []
    ]


def _skip_blocks(
    cursors: RecordCursors, rows: np.ndarray, item_readers: list[Reader]
) -> None:
    while len(rows):
        counts = cursors.integer(rows)
        cursors.integer(rows[counts < 0])
        active_rows, remaining = rows, np.abs(counts)
        while (has_more := (remaining > 0) & cursors.sound[active_rows]).any():
            active_rows, starts = (
                active_rows[has_more],
                cursors.positions[active_rows[has_more]],
            )
            for reader in item_readers:
                reader(cursors, active_rows)
            # Zero-byte items don't advance the cursor, so there is no need to iterate over the rest.
            remaining = (remaining[has_more] - 1) * (
                cursors.positions[active_rows] > starts
            )
        rows = rows[(counts != 0) & cursors.sound[rows]]


class RecordReader(dict):
    """Maps a record's field names to their readers, in schema order."""

    def values_in(
        self, cursors: RecordCursors, rows: np.ndarray
    ) -> dict[str, list[tuple[np.ndarray, pa.Array]]]:
        cursors.require(rows, cursors.depth < MAX_NESTING)
        cursors.depth += 1
        decoded = {
            name: reader(cursors, rows[cursors.sound[rows]]) or []
            for name, reader in self.items()
            if cursors.sound[rows].any()
        }
        cursors.depth -= 1
        return decoded

    def __call__(self, cursors: RecordCursors, rows: np.ndarray) -> None:
        self.values_in(cursors, rows)


def _build_union_reader(
    schema: list, named_readers: dict[str, Reader], namespace: str
) -> Reader:
    branches = [_build_reader(branch, named_readers, namespace) for branch in schema]
    types = [
        branch["type"] if isinstance(branch, dict) else branch for branch in schema
    ]
    distinct_types = {
        type_ if type_ in ("array", "map") else id(reader)
        for type_, reader in zip(types, branches, strict=True)
    }
    if len(distinct_types) < len(schema) or any(
        isinstance(type_, list) for type_ in types
    ):
        raise ValueError("a union holds a union, or one type twice")
    return lambda cursors, rows: _read_union(cursors, rows, branches)


def _build_reader(
    schema: str | list | dict, named_readers: dict[str, Reader], namespace: str
) -> Reader:
    if isinstance(schema, str):
        return (
            _PRIMITIVE_READERS.get(schema)
            or named_readers[
                (
                    f"{namespace}.{schema}"
                    if f"{namespace}.{schema}" in named_readers
                    else schema
                )
            ]
        )
    if isinstance(schema, list):
        return _build_union_reader(schema, named_readers, namespace)

    avro_type = schema["type"]
    if avro_type in ("array", "map"):
        item_schemas = (
            [schema["items"]] if avro_type == "array" else ["string", schema["values"]]
        )
        item_readers = [
            _build_reader(item_schema, named_readers, namespace)
            for item_schema in item_schemas
        ]
        return lambda cursors, rows: _skip_blocks(cursors, rows, item_readers)
    if avro_type not in ("record", "enum", "fixed"):
        return _build_reader(avro_type, named_readers, namespace)

    name, definition = (
        schema["name"],
        schema[{"record": "fields", "enum": "symbols", "fixed": "size"}[avro_type]],
    )
    if "." not in name:
        name = f"{schema.get('namespace', namespace) or ''}.{name}".lstrip(".")
    well_formed = (
        type(definition) is int and 0 <= definition < 2**31
        if avro_type == "fixed"
        else type(definition) is list
    )
    if name in named_readers or not well_formed:
        raise ValueError(f"{name} is malformed or defined twice")
    if avro_type == "enum":
        named_readers[name] = lambda cursors, rows: _read_union(
            cursors, rows, [_PRIMITIVE_READERS["null"]] * len(definition)
        )
    elif avro_type == "fixed":
        named_readers[name] = lambda cursors, rows: cursors.skip(rows, definition)
    else:
        named_readers[name] = RecordReader()
        named_readers[name].update(
            {
                field["name"]: _build_reader(
                    field["type"], named_readers, name.rpartition(".")[0]
                )
                for field in definition
            }
        )
        if len(named_readers[name]) != len(definition):
            raise ValueError("a field name is used twice")
    return named_readers[name]


def record_reader(schema_text: str | None) -> RecordReader | None:
    """Build a reader for a writer schema, or return None if the text is not a valid record schema."""
    try:
        schema = json.loads(schema_text)
        return _build_reader(schema, {}, "") if schema["type"] == "record" else None
    except (ValueError, KeyError, TypeError, AttributeError, RecursionError):
        return None


def read_records(
    bodies: pa.Array,
    readers: list[RecordReader | None],
    schemas: np.ndarray,
    field_types: Mapping[str, pa.DataType],
) -> pa.StructArray:
    """Decode each body into a ``status`` and the fields in ``field_types``. Missing or mistyped fields are null.

    ``schemas`` holds each body's index into ``readers``.
    """
    cursors = RecordCursors(bodies)
    has_schema = np.array([reader is not None for reader in readers], bool)[schemas]
    decoded = [
        readers[i].values_in(cursors, np.flatnonzero(schemas == i))
        for i in np.unique(schemas[has_schema])
    ]
    columns = [
        pc.if_else(
            has_schema, pc.if_else(cursors.sound, "ok", "bad_body"), "unknown_schema"
        )
    ]
    for name, data_type in field_types.items():
        chunks = [
            chunk
            for fields in decoded
            for chunk in fields.get(name, [])
            if chunk[1].type == data_type
        ]
        rows, values = zip(
            (np.empty(0, np.int64), pa.nulls(1, data_type)), *chunks, strict=True
        )
        take_indices = np.zeros(len(bodies), np.int64)
        take_indices[np.concatenate(rows)] = 1 + np.arange(sum(map(len, rows)))
        columns.append(pa.concat_arrays(values).take(take_indices * cursors.sound))
    return pa.StructArray.from_arrays(columns, ["status", *field_types])
