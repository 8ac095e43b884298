"""Test message decoding and encoding. All payloads, including malformed ones, are synthetic."""

import io
import json
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from hopboard.functions.avro import encode_record
from hopboard.functions.avro_columns import read_records, record_reader
from hopboard.operators.windows import MINUTELY
from hopboard.plans import messages
from hopboard.plans.users import CURRENT_PROFILES_SQL
from hopboard.schemas import (
    MESSAGE_LOG_SCHEMA,
    TOP_PAGE_SCHEMA,
    TOP_PAGE_AVRO_SCHEMA,
    VIEW_SCHEMA,
    REGISTRY_TABLE_SCHEMA,
)
from hopboard.sources import registry
from hopboard.sources.logs import AVRO_FILE_FORMAT, read_changes, read_views
from hopboard.sources.messages import decode_messages, collect_schemas_by_id
from hopboard.sources.topics import FolderTopics, from_kafka_records
from hopboard.streaming.broker import BrokerJob, top_pages_broker_stream
from hopboard.streaming.job import StreamOptions
from tests.expected import assert_matches_sql, read_rows, collect_rows
from tests.logs import (
    DAY,
    REGISTRY,
    Inbox,
    as_message,
    timestamp_at,
    encode_avro,
    make_change,
    make_df,
    make_message,
    make_payload,
    make_record_schema,
    make_registry_entry,
    view,
)

SCHEMAS = [
    make_registry_entry(
        1, make_record_schema(viewtime="long", userid="string", pageid="string")
    ),
    make_registry_entry(
        2,
        make_record_schema(
            pageid=["string", "null"], flag="boolean", depth="double", viewtime="int"
        ),
    ),
    make_registry_entry(
        3, make_record_schema(viewtime="boolean", userid="long", pageid="bytes")
    ),
    make_registry_entry(4, '"string"'),
    make_registry_entry(5, "{not json"),
]
NULL_FIELDS = (None, None, None)
PAYLOAD_CASES = [
    (make_payload(1, -(2**63), "é", ""), "ok", (-(2**63), "é", "")),
    (make_payload(1, 7, "u", "p", b"trailing"), "ok", (7, "u", "p")),
    (make_payload(2, 0, "p", b"\x01", bytes(8), 5), "ok", (5, None, "p")),
    (make_payload(2, 1, b"\x00", bytes(8), 5), "ok", (5, None, None)),
    (make_payload(3, b"\x01", 9, "p"), "ok", NULL_FIELDS),
    (None, "null_payload", NULL_FIELDS),
    (b"", "bad_header", NULL_FIELDS),
    (bytes(4), "bad_header", NULL_FIELDS),
    (b'{"viewtime": 1}', "bad_header", NULL_FIELDS),
    (make_payload(9, 7, "u", "p"), "unknown_schema", NULL_FIELDS),
    (make_payload(4, "text"), "unknown_schema", NULL_FIELDS),
    (make_payload(5), "unknown_schema", NULL_FIELDS),
    (make_payload(1), "bad_body", NULL_FIELDS),
    (make_payload(1, 7, "u", "page")[:-1], "bad_body", NULL_FIELDS),
    (make_payload(1, 7, "u", 2, b"\xc3\x28"), "bad_body", NULL_FIELDS),
    (make_payload(1, 7, "u", 3, b"\xed\xa0\x80"), "bad_body", NULL_FIELDS),
    (make_payload(1, 7, "u\n", "😀\n"), "ok", (7, "u\n", "😀\n")),
    (make_payload(1, 7, "u", -1), "bad_body", NULL_FIELDS),
    (make_payload(1, 7, "u", 2**62), "bad_body", NULL_FIELDS),
    (make_payload(1, b"\xff" * 10 + b"\x01", "u", "p"), "bad_body", NULL_FIELDS),
    (make_payload(2, 2, b"\x00", bytes(8), 5), "bad_body", NULL_FIELDS),
    (make_payload(2, -1, b"\x00", bytes(8), 5), "bad_body", NULL_FIELDS),
]


def test_view_messages_are_decoded_or_quarantined_with_raw_payload(
    spark, tmp_path, large_cluster
):
    messages_df = make_df(
        spark,
        [
            make_message(n, 0, payload)
            for n, (payload, _, _) in enumerate(PAYLOAD_CASES)
        ],
        MESSAGE_LOG_SCHEMA,
    )
    views_df, rejected_df = messages.land_view_messages(
        messages_df, make_df(spark, SCHEMAS, REGISTRY_TABLE_SCHEMA), str(tmp_path)
    )
    cases = list(enumerate(PAYLOAD_CASES))
    assert sorted(
        collect_rows(views_df, "log_offset", "viewtime", "userid", "pageid")
    ) == [(n, *fields) for n, (_, status, fields) in cases if status == "ok"]
    assert sorted(collect_rows(rejected_df, "log_offset", "payload", "status")) == [
        (n, payload, status) for n, (payload, status, _) in cases if status != "ok"
    ]


def test_reader_skips_fields_of_any_type():
    node_schema = {
        "type": "record",
        "name": "a.node",
        "fields": [{"name": "next", "type": ["null", "node"]}],
    }
    schema = make_record_schema(
        tags={"type": "array", "items": "string"},
        blanks={"type": "array", "items": "null"},
        counts={"type": "map", "values": "float"},
        pageid={"type": "enum", "name": "kind", "symbols": ["A", "B"]},
        digest={"type": "fixed", "name": "pair", "size": 2},
        chain=node_schema,
        viewtime={"type": "long", "logicalType": "time-micros"},
    )
    body = encode_avro(
        1, "x", -1, 2, "y", 0, 2**60, 0, 1, "k", bytes(4), 0, 1, b"ab", 1, 1, 0, 42
    )
    prefixes = pa.array([body[:n] for n in range(len(body) + 1)])
    projected_fields = {"viewtime": pa.int64(), "pageid": pa.string()}
    *truncated_records, complete_record = read_records(
        prefixes,
        [record_reader(schema)],
        np.zeros(len(prefixes), int),
        projected_fields,
    ).to_pylist()
    assert complete_record == {"status": "ok", "viewtime": 42, "pageid": None}
    assert {record["status"] for record in truncated_records} == {"bad_body"}


@pytest.mark.parametrize(
    "text",
    [
        *(
            None,
            "",
            "[]",
            "7",
            '{"type": "record"}',
            '{"type": "record", "name": "r", "fields": {}}',
        ),
        *(
            make_record_schema(userid=avro_type)
            for avro_type in (
                "String",
                ["null", ["string"]],
                ["string", {"type": "string"}],
            )
        ),
    ],
)
def test_invalid_schemas_have_no_reader(text):
    assert record_reader(text) is None


def test_decoding_requires_no_shuffle_or_broadcast(spark, large_cluster, capsys):
    schemas = collect_schemas_by_id(
        spark.createDataFrame(REGISTRY, REGISTRY_TABLE_SCHEMA)
    )
    decode_messages(
        make_df(spark, [make_message(1, 0, b"")], MESSAGE_LOG_SCHEMA),
        schemas,
        VIEW_SCHEMA,
    ).explain()
    assert not {"Exchange", "BroadcastExchange"} & set(capsys.readouterr().out.split())


def test_rejects_malformed_and_null_key_user_messages(spark, tmp_path):
    user_messages = [
        as_message(make_change(1, 0, "kept", "MALE")),
        make_message(2, 0, b"\x00\x00", "kept"),
        as_message(make_change(3, 0, "gone", None)),
        as_message(make_change(4, 0, None, "MALE")),
    ]
    inputs = make_df(spark, user_messages, MESSAGE_LOG_SCHEMA), make_df(
        spark, REGISTRY, REGISTRY_TABLE_SCHEMA
    )
    changes_df, rejected_df = messages.land_user_messages(*inputs, str(tmp_path))
    assert dict(collect_rows(changes_df, "record_key", "profile")) == {
        "kept": (0, "kept", "r1", "MALE"),
        "gone": None,
    }
    assert dict(collect_rows(rejected_df, "log_offset", "status")) == {
        2: "bad_header",
        4: "null_key",
    }


def test_encodes_varints_of_every_length(spark):
    numbers = [
        sign * 2**bits + delta
        for bits in range(63)
        for sign in (1, -1)
        for delta in (0, -1)
    ]
    rows = [
        ("é😀", "p" * (n * 37 % 9000), number, n)
        for n, number in enumerate([*numbers, 2**63 - 1, -(2**63)])
    ]
    encoded_df = spark.createDataFrame(rows, TOP_PAGE_SCHEMA).select(
        encode_record(TOP_PAGE_SCHEMA).alias("body")
    )
    assert collect_rows(encoded_df) == [(encode_avro(*row),) for row in rows]


def test_view_encoding_round_trips(spark, odd_dir):
    columns = ["log_offset", "ts", "viewtime", "userid", "pageid"]
    expected = Counter(
        tuple(row[name] for name in columns) for row in read_rows(odd_dir, "pageviews")
    )
    assert (
        Counter(
            collect_rows(messages.pageview_messages_decode(spark, odd_dir), *columns)
        )
        == expected
    )


def test_nearly_all_sample_messages_decode_successfully(spark, sample_dir):
    status_counts = Counter(
        collect_rows(messages.pageview_messages_decode(spark, sample_dir), "status")
    )
    assert status_counts.total() == len(read_rows(sample_dir, "pageview_messages"))
    assert status_counts["ok",] > 0.95 * status_counts.total()


def test_profile_lookup_from_messages_matches_decoded_change_log(spark, odd_dir):
    sql = f"SELECT * EXCLUDE (ts) FROM ({CURRENT_PROFILES_SQL})"
    assert assert_matches_sql(
        messages.user_messages_latest(spark, odd_dir), odd_dir, sql
    )


def test_exported_files_embed_consumer_schema(spark, odd_dir, tmp_path):
    read_views(spark, odd_dir).write.save(f"{tmp_path}/views", AVRO_FILE_FORMAT)
    read_changes(spark, odd_dir).write.save(f"{tmp_path}/users", AVRO_FILE_FORMAT)
    messages.rank_avro_files(
        spark, f"{tmp_path}/views", f"{tmp_path}/users", f"{tmp_path}/out"
    )
    files = list(tmp_path.glob("out/window_date=2024-10-2?/*.avro"))
    assert files
    assert all(
        TOP_PAGE_AVRO_SCHEMA.replace(" ", "").encode() in file.read_bytes()
        for file in files
    )


def test_broker_job_handles_user_updates_and_schema_evolution_across_restart(
    spark, tmp_path
):
    views_inbox, users_inbox = (
        Inbox(spark, tmp_path / f"{topic}.parquet", MESSAGE_LOG_SCHEMA)
        for topic in ("pageviews", "users")
    )
    topics = FolderTopics(spark, str(tmp_path), str(tmp_path))
    schema_registry = registry.TableRegistry(
        make_df(spark, REGISTRY, REGISTRY_TABLE_SCHEMA), f"{tmp_path}/registry"
    )

    users_inbox.add(as_message(make_change(1, 0, "u1", "MALE")))
    views_inbox.add(as_message(view(1, 5, "u1", "a", 10)), make_message(2, 5, b"junk"))
    BrokerJob(
        spark, topics, schema_registry, f"{tmp_path}/job", StreamOptions(lateness=None)
    ).catch_up()
    new_schema_id = schema_registry.register(
        "pageviews-value",
        make_record_schema(pageid="string", userid="string", viewtime="long"),
    )
    users_inbox.add(as_message(make_change(2, 6, "u1", "OTHER")))
    views_inbox.add(
        make_message(3, 7, make_payload(new_schema_id, "b", "u1", 20)),
        make_message(4, 8, make_payload(new_schema_id, "c", "u1", 30)),
    )
    job = BrokerJob(
        spark, topics, schema_registry, f"{tmp_path}/job", StreamOptions(lateness=None)
    )
    job.finish()

    output_schema_id = schema_registry.register("top_pages-value", TOP_PAGE_AVRO_SCHEMA)
    produced_df = topics.produced("top_pages").read()
    assert schema_registry.schemas().count() == len(REGISTRY) + 2
    assert collect_rows(job.quarantine("pageviews").read(), "payload") == [(b"junk",)]
    assert produced_df.count() == 18
    assert collect_rows(
        produced_df.filter(col("key") == "2024-10-26T00:00:00:OTHER"), "value"
    ) == [
        (make_payload(output_schema_id, "OTHER", "c", 30, 1),),
        (make_payload(output_schema_id, "OTHER", "b", 20, 1),),
    ]


def test_broker_job_can_republish_full_rankings_for_late_views(spark, tmp_path):
    views_inbox, users_inbox = (
        Inbox(spark, tmp_path / f"{topic}.parquet", MESSAGE_LOG_SCHEMA)
        for topic in ("pageviews", "users")
    )
    topics = FolderTopics(spark, str(tmp_path), str(tmp_path))
    schema_registry = registry.TableRegistry(
        make_df(spark, REGISTRY, REGISTRY_TABLE_SCHEMA), f"{tmp_path}/registry"
    )
    options = StreamOptions(MINUTELY, lateness=DAY, interval=0)
    job = BrokerJob(
        spark, topics, schema_registry, f"{tmp_path}/job", options, revised=True
    )

    users_inbox.add(as_message(make_change(1, 0, "u1", "MALE")))
    views_inbox.add(
        as_message(view(1, 5, "u1", "a", 10)), as_message(view(2, 9000, "u1", "z"))
    )
    job.catch_up()
    views_inbox.add(as_message(view(3, 6, "u1", "b", 20)))
    job.catch_up()

    produced_df = (
        topics.produced("top_pages")
        .read()
        .filter(col("key") == "2024-10-26T00:00:00:MALE")
    )
    body_counts = Counter(value[5:] for _, value in collect_rows(produced_df))
    assert body_counts == {
        encode_avro("MALE", "a", 10, 1): 2,
        encode_avro("MALE", "b", 20, 1): 1,
    }


def test_converts_kafka_records_to_message_log(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = from_kafka_records(
        spark.createDataFrame(
            [(b"u1", None, "users", 0, 9, timestamp_at(5))], kafka_schema
        )
    )
    assert messages_df.schema == MESSAGE_LOG_SCHEMA
    assert collect_rows(messages_df) == [
        (9, timestamp_at(5), timestamp_at(5), "u1", None)
    ]


def test_registry_client_paginates_and_registers_schemas(spark, monkeypatch):
    ids_by_subject = {"a": 1, "b": 1, "c": 300}
    registry_entries = [
        {"id": schema_id, "subject": subject, "version": 1, "schema": "{}"}
        for subject, schema_id in ids_by_subject.items()
    ]

    def fake_urlopen(request, timeout):
        if request.data:
            assert request.full_url == "http://registry.invalid/subjects/a%2Fb/versions"
            assert json.loads(request.data) == {"schema": TOP_PAGE_AVRO_SCHEMA}
            return io.StringIO('{"id": 7}')
        offset = int(
            request.full_url.removeprefix("http://registry.invalid/schemas?offset=")
        )
        return io.StringIO(json.dumps(registry_entries[offset : offset + 2]))

    monkeypatch.setattr(registry, "urlopen", fake_urlopen)
    client = registry.HttpRegistry(spark, "http://registry.invalid/")
    assert sorted(collect_rows(client.schemas(), "schema_id", "subject")) == [
        (b"\0\0\0\x01", "a"),
        (b"\0\0\x01\x2c", "c"),
    ]
    assert client.register("a/b", TOP_PAGE_AVRO_SCHEMA) == 7
