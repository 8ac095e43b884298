"""Schema registries that map the schema ID in a message header to its writer schema."""

import json
from typing import Protocol
from urllib.parse import quote
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, lit, when

from hopboard.functions.avro import SCHEMA_ID_BYTES
from hopboard.schemas import REGISTRY_TABLE_SCHEMA
from hopboard.sinks.folders import BatchLog

REQUEST_TIMEOUT_SECONDS = 30


class Registry(Protocol):
    """Interface for listing and registering writer schemas."""

    def schemas(self) -> DataFrame:
        """Return all currently registered schemas as ``REGISTRY_TABLE_SCHEMA`` rows."""

    def register(self, subject: str, schema_text: str) -> int:
        """Register a schema if it is not already registered, and return its ID."""


class HttpRegistry:
    """Client for a schema registry REST API."""

    def __init__(self, spark: SparkSession, url: str):
        self._spark, self._url = spark, url.rstrip("/")

    def schemas(self) -> DataFrame:
        entries: list[dict] = []
        while page := [
            entry
            for entry in self._call(f"schemas?offset={len(entries)}")
            if entry not in entries
        ]:
            entries += page
        # Deduplicate by ID: a schema shared by several subjects is listed once per subject.
        entries_by_id = {entry["id"]: entry for entry in reversed(entries)}
        rows = [
            (
                schema_id.to_bytes(SCHEMA_ID_BYTES, "big"),
                entry["subject"],
                entry["version"],
                entry["schema"],
            )
            for schema_id, entry in entries_by_id.items()
        ]
        return self._spark.createDataFrame(rows, REGISTRY_TABLE_SCHEMA)

    def register(self, subject: str, schema_text: str) -> int:
        return self._call(
            f"subjects/{quote(subject, safe='')}/versions", {"schema": schema_text}
        )["id"]

    def _call(self, endpoint: str, body: dict | None = None) -> dict | list:
        data = None if body is None else json.dumps(body).encode()
        request = Request(
            f"{self._url}/{endpoint}", data, {"Content-Type": "application/json"}
        )
        with urlopen(request, timeout=REQUEST_TIMEOUT_SECONDS) as response:
            return json.load(response)


class TableRegistry:
    """Registry backed by a read-only exported table. New schemas are appended to a log at ``path``."""

    def __init__(self, exported_df: DataFrame, path: str):
        self._exported = exported_df
        self._added = BatchLog(exported_df.sparkSession, path)

    def schemas(self) -> DataFrame:
        return (
            self._exported.unionByName(self._added.read())
            if self._added.batches()
            else self._exported
        )

    def register(self, subject: str, schema_text: str) -> int:
        numeric_id = conv(F.hex("schema_id"), 16, 10).cast("long")
        schemas = self.schemas().withColumn("number", numeric_id)
        existing_id, latest_version = schemas.agg(
            F.min(when(col("schema_text") == schema_text, col("number"))),
            F.max(when(col("subject") == subject, col("schema_version"))),
        ).first()
        if existing_id is not None:
            return existing_id

        single_row_df = schemas.sparkSession.range(1, 2, numPartitions=1)
        unused_ids = single_row_df.union(schemas.select(col("number") + 1)).subtract(
            schemas.select("number")
        )
        new_id = unused_ids.agg(F.min("id")).first()[0]
        values = (
            new_id.to_bytes(SCHEMA_ID_BYTES, "big"),
            subject,
            (latest_version or 0) + 1,
            schema_text,
        )
        self._added.append(
            single_row_df.select(*map(lit, values)).toDF(*REGISTRY_TABLE_SCHEMA.names)
        )
        return new_id
