"""Jobs that read or write serialized records: raw message logs and Avro files."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower
from pyspark.sql.types import DateType, StructField, StructType

from hopboard.functions.avro import encode_record, schema_id
from hopboard.functions.clock import utc_date
from hopboard.functions.keys import message_key
from hopboard.operators.profiles import enrich, build_profile_lookup
from hopboard.operators.ranking import TOP, top_pages
from hopboard.operators.windows import HOPPING_MINUTE, Hopping
from hopboard.plans.leaderboards import TOP_PAGES_SQL
from hopboard.plans.users import get_current_profiles
from hopboard.schemas import (
    CHANGE_LOG_SCHEMA,
    PROFILE_SCHEMA,
    TOP_PAGE_SCHEMA,
    TOP_PAGE_AVRO_SCHEMA,
    VIEW_SCHEMA,
    VIEW_LOG_SCHEMA,
)
from hopboard.sinks.folders import replace_output
from hopboard.sources.logs import (
    AVRO_FILE_FORMAT,
    read_changes,
    read_log,
    read_messages,
    read_views,
    read_writer_schemas,
)
from hopboard.sources.messages import (
    DecodeResult,
    decode_messages,
    collect_schemas_by_id,
    sort_changes,
    sort_views,
)
from hopboard.storage import cached, create_scratch_path


def _land_messages(
    decoded: DataFrame, split_fn: Callable[[DataFrame], DecodeResult], output_path: str
) -> DecodeResult:
    with cached(decoded):
        valid, rejects = split_fn(decoded)
        return DecodeResult(
            replace_output(valid, f"{output_path}/decoded"),
            replace_output(rejects, f"{output_path}/quarantine"),
        )


def land_view_messages(
    messages: DataFrame, writer_schemas: DataFrame, output_path: str
) -> DecodeResult:
    """Decode view messages into the ``decoded`` and ``quarantine`` tables under ``output_path``."""
    return _land_messages(
        decode_messages(messages, collect_schemas_by_id(writer_schemas), VIEW_SCHEMA),
        sort_views,
        output_path,
    )


def land_user_messages(
    messages: DataFrame, writer_schemas: DataFrame, output_path: str
) -> DecodeResult:
    """Decode user messages into the ``decoded`` and ``quarantine`` tables under ``output_path``."""
    return _land_messages(
        decode_messages(
            messages, collect_schemas_by_id(writer_schemas), PROFILE_SCHEMA
        ),
        sort_changes,
        output_path,
    )


def rank_messages(
    view_messages: DataFrame,
    user_messages: DataFrame,
    writer_schemas: DataFrame,
    output_path: str,
    windows: Hopping = HOPPING_MINUTE,
    top: int = TOP,
) -> DataFrame:
    """Rank pages from raw messages and write each to ``top_pages`` with its record ``key`` and Avro ``value``."""
    views = land_view_messages(
        view_messages, writer_schemas, f"{output_path}/views"
    ).log
    changes = land_user_messages(
        user_messages, writer_schemas, f"{output_path}/users"
    ).log
    leaderboards = top_pages(enrich(views, build_profile_lookup(changes)), windows, top)
    records = leaderboards.withColumns(
        {"key": message_key(), "value": encode_record(TOP_PAGE_SCHEMA)}
    )
    return replace_output(records, f"{output_path}/top_pages")


def summarize_schema_usage(
    logs: Mapping[str, DataFrame], writer_schemas: DataFrame
) -> DataFrame:
    """Count messages per ``log``, arrival date and header schema id, without decoding message bodies.

    ``subject`` and ``schema_version`` are null for unregistered ids, and ``schema_id`` is null for
    messages without a valid header. An unused schema gets one row with 0 messages.
    """
    header_cols = utc_date("received_at").alias("arrival_date"), schema_id(
        col("payload")
    ).alias("schema_id")
    headers = reduce(
        DataFrame.union,
        (
            log.select(lit(name).alias("log"), *header_cols)
            for name, log in logs.items()
        ),
    )
    return (
        headers.groupBy(*headers.columns)
        .agg(count("*").alias("messages"))
        .join(writer_schemas, "schema_id", "full")
        .select(
            "log",
            "arrival_date",
            F.hex("schema_id").alias("schema_id"),
            "subject",
            "schema_version",
            "messages",
        )
        .fillna({"messages": 0})
    )


def rank_avro_files(
    spark: SparkSession,
    views_path: str,
    users_path: str,
    output_path: str,
    windows: Hopping = HOPPING_MINUTE,
    top: int = TOP,
) -> DataFrame:
    """Rank pages from two Avro directories into the new directory ``output_path``, partitioned by ``window_date``.

    The exported records use the ``top_page`` schema. They are read back and returned.
    """
    enriched_views = enrich(
        read_log(spark, views_path, VIEW_LOG_SCHEMA, "avro"),
        build_profile_lookup(read_log(spark, users_path, CHANGE_LOG_SCHEMA, "avro")),
    )
    records = top_pages(enriched_views, windows, top).select(
        utc_date("window_start").alias("window_date"), *TOP_PAGE_SCHEMA.names
    )
    records.write.save(
        output_path,
        AVRO_FILE_FORMAT,
        partitionBy="window_date",
        avroSchema=TOP_PAGE_AVRO_SCHEMA,
    )
    return read_log(
        spark,
        output_path,
        StructType([StructField("window_date", DateType()), *TOP_PAGE_SCHEMA]),
        "avro",
    )


def pageview_messages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every view message with its decoded fields or its quarantine reason."""
    messages = read_messages(spark, data_dir, "pageview_messages")
    views, rejects = land_view_messages(
        messages,
        read_writer_schemas(spark, data_dir),
        create_scratch_path(spark, "views"),
    )
    results = views.withColumn("status", lit("ok")).unionByName(
        rejects, allowMissingColumns=True
    )
    return results.select("log_offset", "ts", "status", *VIEW_SCHEMA.names)


def message_schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema version usage per log, to show when an old version can be retired."""
    logs = {
        name: read_messages(spark, data_dir, name)
        for name in ("pageview_messages", "user_messages")
    }
    return summarize_schema_usage(logs, read_writer_schemas(spark, data_dir))


def user_messages_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user lookup table from raw messages. If a message fails to decode, the previous one stays in effect."""
    output_path = create_scratch_path(spark, "users")
    messages = read_messages(spark, data_dir, "user_messages")
    changes = land_user_messages(
        messages, read_writer_schemas(spark, data_dir), output_path
    ).log
    return replace_output(
        get_current_profiles(changes).drop("ts"), f"{output_path}/lookup"
    )


def top_pages_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hopping-minute leaderboards from the message logs, with each output record's key and hex-encoded body."""
    records = rank_messages(
        read_messages(spark, data_dir, "pageview_messages"),
        read_messages(spark, data_dir, "user_messages"),
        read_writer_schemas(spark, data_dir),
        create_scratch_path(spark, "messages"),
    )
    formatted = records.withColumns(
        {"message_key": col("key"), "message_body": lower(F.hex("value"))}
    )
    return formatted.drop("key", "value")


def top_pages_avro_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both logs as Avro files, and export the hopping-minute leaderboards from that archive."""
    base_path = create_scratch_path(spark, "avro")
    read_views(spark, data_dir).write.save(f"{base_path}/views", AVRO_FILE_FORMAT)
    read_changes(spark, data_dir).write.save(f"{base_path}/users", AVRO_FILE_FORMAT)
    return rank_avro_files(
        spark, f"{base_path}/views", f"{base_path}/users", f"{base_path}/top_pages"
    )


EXPORTED_PAGES_SQL = f"""
SELECT window_start::DATE AS window_date, gender, pageid, total_viewtime, unique_users FROM ({TOP_PAGES_SQL})"""

SCHEMA_USAGE_SQL = """
WITH logs AS (
  SELECT 'pageview_messages' AS log, * FROM pageview_messages UNION ALL SELECT 'user_messages', * FROM user_messages)
SELECT log, make_timestamp(epoch_us(received_at))::DATE AS arrival_date,
       coalesce(named_id, hex(writer_schemas.schema_id)) AS schema_id, subject, schema_version, count(log) AS messages
FROM (SELECT *, nullif(regexp_extract(hex(payload), '^00(.{8})', 1), '') AS named_id FROM logs)
FULL JOIN writer_schemas ON hex(writer_schemas.schema_id) = named_id
GROUP BY ALL"""
