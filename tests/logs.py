"""Helpers for building small test logs. All users, pages and messages are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hopboard.schemas import (
    CHANGE_LOG_SCHEMA,
    ENVELOPE_SCHEMA,
    MESSAGE_LOG_SCHEMA,
    PROFILE_SCHEMA,
    VIEW_SCHEMA,
    VIEW_LOG_SCHEMA,
    REGISTRY_TABLE_SCHEMA,
)

START = datetime(2024, 10, 26, tzinfo=UTC)
HOUR, DAY = 3600, 86400


def timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


def seconds_since_start(timestamp):
    return (timestamp - START).total_seconds()


def _make_envelope(offset, event_time, received, key):
    arrival_time = event_time if received is None else received
    return {
        "log_offset": offset,
        "ts": timestamp_at(event_time),
        "received_at": timestamp_at(arrival_time),
        "record_key": key,
    }


def view(offset, event_time, userid, pageid, viewtime=1, received=None, node="node"):
    return _make_envelope(offset, event_time, received, node) | {
        "viewtime": viewtime,
        "userid": userid,
        "pageid": pageid,
    }


def make_profile(userid, gender, regionid="r1", registertime=0):
    return {
        "registertime": registertime,
        "userid": userid,
        "regionid": regionid,
        "gender": gender,
    }


def make_change(offset, event_time, key, value, received=None):
    """Build a changelog row. ``value`` is a profile, a gender to build a profile for ``key``, or None for a tombstone."""
    return _make_envelope(offset, event_time, received, key) | {
        "profile": make_profile(key, value) if isinstance(value, str) else value
    }


def make_message(offset, event_time, payload, key="node"):
    return _make_envelope(offset, event_time, None, key) | {"payload": payload}


GENDERS = {"u1": "FEMALE", "u2": "FEMALE", "u3": "MALE", "u4": "OTHER", "u5": "FEMALE"}
USERS = [
    make_change(offset, -100, key, gender)
    for offset, (key, gender) in enumerate(GENDERS.items(), 1)
]


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def avro_long(number):
    zigzag = (number << 1) ^ (number >> 63)
    encoded = b""
    while zigzag > 0x7F:
        encoded += bytes([zigzag & 0x7F | 0x80])
        zigzag >>= 7
    return encoded + bytes([zigzag])


def encode_avro(*values):
    """Encode longs and strings as Avro binary, passing bytes through unchanged."""
    encoders = {
        int: avro_long,
        str: lambda text: avro_long(len(text.encode())) + text.encode(),
        bytes: bytes,
    }
    return b"".join(encoders[type(value)](value) for value in values)


def make_payload(schema_id, *values):
    return b"\x00" + schema_id.to_bytes(4, "big") + encode_avro(*values)


def make_record_schema(**fields):
    return json.dumps(
        {
            "type": "record",
            "name": "r",
            "fields": [{"name": n, "type": t} for n, t in fields.items()],
        }
    )


def make_registry_entry(schema_id, schema_text):
    return {
        "schema_id": schema_id.to_bytes(4, "big"),
        "subject": "s",
        "schema_version": schema_id,
        "schema_text": schema_text,
    }


VIEW_SCHEMA_ID, PROFILE_SCHEMA_ID = 1, 300
REGISTRY = [
    make_registry_entry(
        schema_id,
        make_record_schema(
            **{field.name: ["null", field.dataType.typeName()] for field in schema}
        ),
    )
    for schema_id, schema in (
        (VIEW_SCHEMA_ID, VIEW_SCHEMA),
        (PROFILE_SCHEMA_ID, PROFILE_SCHEMA),
    )
]


def as_message(row):
    """Encode a page view or changelog row as an Avro message using the schemas in ``REGISTRY``."""
    schema_id, schema = (
        (PROFILE_SCHEMA_ID, PROFILE_SCHEMA)
        if "profile" in row
        else (VIEW_SCHEMA_ID, VIEW_SCHEMA)
    )
    record = row.get("profile", row)
    payload = record and make_payload(
        schema_id,
        *[
            encode_avro(0) if record[n] is None else encode_avro(1, record[n])
            for n in schema.names
        ],
    )
    return {name: row[name] for name in ENVELOPE_SCHEMA.names} | {"payload": payload}


def write_logs(data_dir, views, changes):
    """Write both logs, decoded and as Avro messages, and the schema registry to Parquet files in ``data_dir``."""
    tables = {
        "pageviews": (views, VIEW_LOG_SCHEMA),
        "user_changes": (changes, CHANGE_LOG_SCHEMA),
        "pageview_messages": ([as_message(row) for row in views], MESSAGE_LOG_SCHEMA),
        "user_messages": ([as_message(row) for row in changes], MESSAGE_LOG_SCHEMA),
        "writer_schemas": (REGISTRY, REGISTRY_TABLE_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            make_arrow_table(rows, schema), Path(data_dir) / f"{name}.parquet"
        )
    return str(data_dir)


class Inbox:
    """A streaming source directory that tests add Parquet files to while a job reads from it."""

    def __init__(self, spark, folder, schema=VIEW_LOG_SCHEMA):
        self._spark = spark
        self._schema = schema
        self.folder = folder
        folder.mkdir()

    def add(self, *rows):
        staging_path = self.folder / "_draft"
        pq.write_table(make_arrow_table(list(rows), self._schema), staging_path)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")

    def stream(self):
        return self._spark.readStream.schema(self._schema).parquet(str(self.folder))


def make_edge_case_logs(seed=3):
    """Generate views and changes with ties, nulls, duplicates, unusual strings, out-of-order events, a bot and a hot page."""
    rng = random.Random(seed)
    keys = ["", "u1", "U1", "u1 ", "é", *[f"u{n}" for n in range(2, 14)]]
    pages = [
        "",
        "a:b",
        "b",
        "é",
        "é",
        "￿",
        "😀",
        "tab\t'quote\"",
        "x" * 300,
        *[f"p{n}" for n in range(9)],
    ]
    genders = ["FEMALE"] * 9 + ["MALE"] * 3 + ["", "FEMALE:a", None]
    # Bursts cover two midnight boundaries, both occurrences of the local hour repeated when DST ends, and an evening.
    burst_starts = [-45, 19 * HOUR - 45, DAY + 1800, DAY + 5400, 2 * DAY - 45]

    def random_event_time():
        return rng.choice(burst_starts) + rng.choice(
            [rng.randrange(0, 130, 5), rng.randrange(130_000_000) / 1e6]
        )

    def simulate_delivery(rows):
        # Assign offsets in approximate arrival order, then duplicate some rows to simulate redelivery.
        rows.sort(
            key=lambda row: seconds_since_start(row["received_at"])
            + rng.choice([0, 0, 0, 20])
        )
        rows = [
            row | {"log_offset": 2**40 + 7 * position}
            for position, row in enumerate(rows)
        ]
        rows += rng.sample(rows, len(rows) // 10) + [rows[len(rows) // 2]] * (
            len(rows) // 8
        )
        rng.shuffle(rows)
        return rows

    views, changes = [], []
    for _ in range(700):
        event_time = random_event_time() + rng.choice([0] * 12 + [1800])
        delay = rng.choice(
            [0] * 12 + [-8, 10, 45, 70, 600, 6 * HOUR, DAY + 1800, 2 * DAY]
        )
        user = rng.choice([*keys, None, "stranger", *["robot"] * 10])
        page = rng.choice([*pages, None, *["/"] * 9])
        viewtime = rng.choice(
            [None, 0, -5000, 2**33, *[5000] * 6, *[rng.randrange(20000)] * 6]
        )
        views.append(
            view(
                0,
                event_time,
                user,
                page,
                viewtime,
                event_time + delay,
                rng.choice(["n1", "n2", "", None]),
            )
        )
    # Add events from clocks reset to the epoch, with a view time that a double cannot represent exactly.
    views += [
        view(0, epoch_seconds - START.timestamp(), "robot", "reset", 2**53 + 1, 0)
        for epoch_seconds in (0, -DAY - 0.5)
    ]
    for key in [*keys[:-3], "robot"]:
        changes.append(make_change(0, -3 * DAY, key, "FEMALE"))
    for _ in range(150):
        event_time = random_event_time()
        key = rng.choice([*keys, None, "ghost", *["robot"] * 9])
        userid = rng.choice([*[key] * 12, None, "", rng.choice(keys), "elsewhere"])
        profile = make_profile(
            userid, rng.choice(genders), rng.choice(["r1", "r1", "r1", "", None])
        )
        profile = rng.choice(
            [*[profile] * 12, None, None, make_profile(None, None, None, None)]
        )
        changes.append(
            make_change(
                0,
                event_time,
                key,
                profile,
                event_time + rng.choice([0] * 6 + [30, 600, DAY]),
            )
        )
    changes += [
        make_change(0, 0, "robot", "FEMALE", 5 * DAY),
        make_change(0, 0, "u2", None, 5 * DAY),
    ]
    for position, row in enumerate(changes):
        if (
            row["profile"]
            and row["profile"]["registertime"] == 0
            and row["record_key"] not in ("", "u1")
        ):
            row["profile"]["registertime"] = int(
                timestamp_at(position // 3 % 3 * DAY - 1).timestamp() * 1000
            )
    return simulate_delivery(views), simulate_delivery(changes)
