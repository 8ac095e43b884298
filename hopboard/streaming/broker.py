"""End-to-end job that consumes Avro view and user topics and produces Avro leaderboard records."""

import threading
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hopboard.functions.avro import encode_record, add_schema_header, schema_id
from hopboard.functions.keys import message_key
from hopboard.operators.membership import KeyFilter
from hopboard.operators.profiles import (
    enrich,
    get_latest_changes,
    lookup_key,
    build_profile_lookup,
)
from hopboard.operators.ranking import LEADERBOARD_KEY
from hopboard.schemas import (
    CHANGE_LOG_SCHEMA,
    ENRICHED_VIEW_SCHEMA,
    PROFILE_SCHEMA,
    TOP_PAGE_SCHEMA,
    TOP_PAGE_AVRO_SCHEMA,
    VIEW_SCHEMA,
)
from hopboard.sinks.folders import BatchLog
from hopboard.sinks.tables import LATEST_OFFSET, Table
from hopboard.sources.logs import read_writer_schemas
from hopboard.sources.messages import (
    decode_messages,
    collect_schemas_by_id,
    sort_changes,
    sort_views,
)
from hopboard.sources.registry import Registry, TableRegistry
from hopboard.sources.topics import FolderTopics, Topics
from hopboard.storage import cached, create_scratch_path
from hopboard.streaming.job import StreamJob, StreamOptions
from hopboard.streaming.revisions import STATS_STAGE, RevisionStage
from hopboard.streaming.top_pages import RANKING_STAGE, add_ranking_stage

# Retain old versions because the views stage reads the user table while the users stage updates it.
RETAINED_USER_VERSIONS = 60


class TopicNames(NamedTuple):
    """Names of the job's input and output topics."""

    views: str = "pageviews"
    users: str = "users"
    top_pages: str = "top_pages"


class BrokerJob(StreamJob):
    """Upserts the users topic into a table, joins each batch of views to it, and produces rankings.

    A ranking is emitted when its window closes or, if ``revised``, whenever it changes, at most once per interval.
    The users topic is caught up before any view is processed. Schemas are cached by ID and refreshed on a cache
    miss, so producers can evolve their schemas at any time. Undecodable messages go to ``quarantine``.
    """

    def __init__(
        self,
        spark: SparkSession,
        topics: Topics,
        registry: Registry,
        job_dir: str,
        options: StreamOptions,
        topic_names: TopicNames = TopicNames(),
        revised: bool = False,
    ):
        super().__init__(spark, job_dir, options)
        self._topics = topics
        self._registry = registry
        self._names = topic_names
        self._schema_id = registry.register(
            f"{topic_names.top_pages}-value", TOP_PAGE_AVRO_SCHEMA
        )
        self._users = Table(spark, f"{job_dir}/users", key=LATEST_OFFSET)
        self._schemas = collect_schemas_by_id(registry.schemas())
        self._enriched = self.add_relay(
            "enriched_views", STATS_STAGE if revised else RANKING_STAGE
        )
        self.add_stage("users", topics.consume(topic_names.users), self._merge_users)
        self.add_stage("views", topics.consume(topic_names.views), self._enrich_views)
        add_output_stage = RevisionStage if revised else add_ranking_stage
        add_output_stage(
            self, self._enriched.stream(ENRICHED_VIEW_SCHEMA), forward=self._produce
        )

    def run(self, stop_event: threading.Event | None = None) -> None:
        self.catch_up_stage("users")
        super().run(stop_event)

    def quarantine(self, topic: str) -> BatchLog:
        """Return the log of rejected ``topic`` messages, with their raw payload and rejection reason."""
        return BatchLog(self.spark, f"{self.home}/quarantine/{topic}")

    def _decoded(self, messages: DataFrame, reader_schema: StructType) -> DataFrame:
        schemas_by_id = self._schemas
        if not messages.filter(
            ~schema_id(col("payload")).isin(list(schemas_by_id))
        ).isEmpty():
            schemas_by_id = self._schemas = collect_schemas_by_id(
                self._registry.schemas()
            )
        return decode_messages(messages, schemas_by_id, reader_schema)

    def _merge_users(self, messages: DataFrame, batch_id: int) -> None:
        with cached(self._decoded(messages, PROFILE_SCHEMA)) as decoded_df:
            changes, rejects = sort_changes(decoded_df)
            self.quarantine(self._names.users).append(rejects, batch_id)
            self._users.upsert(get_latest_changes(changes), batch_id)
        self._users.vacuum(RETAINED_USER_VERSIONS)

    def _enrich_views(self, messages: DataFrame, batch_id: int) -> None:
        with cached(self._decoded(messages, VIEW_SCHEMA)) as decoded_df:
            views, rejects = sort_views(decoded_df)
            self.quarantine(self._names.views).append(rejects, batch_id)
            with KeyFilter(
                views.select(lookup_key().alias("record_key"))
            ) as user_filter:
                changes = self._users.read(narrow=user_filter.narrow)
                if changes is None:
                    changes = self.spark.createDataFrame([], CHANGE_LOG_SCHEMA)
                self._enriched.append(
                    enrich(views, build_profile_lookup(changes)).select(
                        *ENRICHED_VIEW_SCHEMA.names
                    ),
                    batch_id,
                )

    def _produce(self, ranked_df: DataFrame, batch_id: int) -> None:
        # Output records have no rank field, so each ranking is sent by a single task in rank order.
        sorted_df = ranked_df.repartition(*LEADERBOARD_KEY).sortWithinPartitions(
            *LEADERBOARD_KEY, "rank"
        )
        value = add_schema_header(encode_record(TOP_PAGE_SCHEMA), self._schema_id)
        records = sorted_df.select(
            message_key(self.options.zone).alias("key"), value.alias("value")
        )
        self._topics.produce(self._names.top_pages, records, batch_id)


def top_pages_broker_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the topic-to-topic job on exported topics, and decode its output as a consumer would."""
    job_dir = create_scratch_path(spark, "broker")
    topics = FolderTopics(spark, data_dir, f"{job_dir}/topics")
    registry = TableRegistry(
        read_writer_schemas(spark, data_dir), f"{job_dir}/registry"
    )
    topic_names = TopicNames("pageview_messages", "user_messages")
    BrokerJob(
        spark, topics, registry, job_dir, StreamOptions(lateness=None), topic_names
    ).finish()
    output_df = (
        topics.produced(topic_names.top_pages).read().toDF("message_key", "payload")
    )
    return decode_messages(
        output_df, collect_schemas_by_id(registry.schemas()), TOP_PAGE_SCHEMA
    ).select("message_key", *TOP_PAGE_SCHEMA.names)
