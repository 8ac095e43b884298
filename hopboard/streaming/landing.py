"""Ingest raw streams into tables of validated views, deduplicated views and current users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, isnull, when

from hopboard.functions.clock import utc_date
from hopboard.operators.profiles import get_latest_changes
from hopboard.operators.windows import WATERMARK_COLUMN
from hopboard.plans.common import LOGS_SQL
from hopboard.sinks.folders import BatchLog
from hopboard.sinks.tables import LATEST_OFFSET, Table
from hopboard.sources.backlog import Backlog
from hopboard.sources.logs import read_changes, stream_views
from hopboard.storage import create_scratch_path
from hopboard.streaming.job import StreamJob, StreamOptions
from hopboard.streaming.replay import QUIET_OPTIONS, replay_by_offset

# Records that match on these columns are duplicates, regardless of offset and arrival time.
VIEW_DEDUP_KEYS = ["ts", "record_key", "userid", "pageid", "viewtime"]


class IngestJob(StreamJob):
    """Appends valid views to ``views`` and invalid ones to ``quarantine``, partitioned by ``view_date``."""

    def __init__(self, views: DataFrame, job_dir: str, options: StreamOptions):
        super().__init__(views.sparkSession, job_dir, options)
        missing_pageid = isnull("pageid")
        missing_viewtime = isnull("viewtime")
        status = (
            when(missing_pageid & missing_viewtime & isnull("userid"), "empty")
            .when(missing_pageid, "no_pageid")
            .when(missing_viewtime, "no_viewtime")
            .otherwise("ok")
        )
        validated_df = views.withColumns(
            {"view_date": utc_date("ts"), "status": status}
        )
        self._schema = validated_df.schema
        for table, condition in {
            "views": ~(missing_pageid | missing_viewtime),
            "quarantine": missing_pageid | missing_viewtime,
        }.items():
            writer = (
                validated_df.filter(condition)
                .writeStream.format("parquet")
                .partitionBy("view_date")
            )
            self.add_writer(table, writer.option("path", f"{job_dir}/{table}"))

    def read(self, table: str) -> DataFrame:
        """Read the committed rows of ``views`` or ``quarantine``."""
        return self.spark.read.schema(self._schema).parquet(f"{self.home}/{table}")


class DeduplicationJob(StreamJob):
    """Appends deduplicated views to ``views``, keeping the lowest offset from the first batch each appears in.

    ``dropDuplicates`` would keep an arbitrary offset from that batch, so views are aggregated instead.
    Duplicates share the same ``ts``, so state is retained for exactly as long as one could still be accepted.
    """

    def __init__(self, views: DataFrame, job_dir: str, options: StreamOptions):
        super().__init__(views.sparkSession, job_dir, options)
        self.views = BatchLog(self.spark, f"{job_dir}/views")
        # In a streaming query, current_timestamp() identifies the micro-batch and is stable across retries.
        new_views = (
            self.with_watermark(views)
            .withColumn("batch_time", current_timestamp())
            .groupBy(WATERMARK_COLUMN, *VIEW_DEDUP_KEYS)
            .agg(
                F.min("log_offset").alias("log_offset"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
            .filter("is_new")
        )
        self.add_stage(
            "views",
            new_views.select("log_offset", *VIEW_DEDUP_KEYS),
            self.views.append,
            "update",
        )


class UserTableJob(StreamJob):
    """Upserts a changelog stream into the ``users`` table.

    The highest offset per key wins and tombstones are retained, so redelivery and out-of-order delivery are safe.
    """

    def __init__(self, changes: DataFrame, job_dir: str, options: StreamOptions):
        super().__init__(changes.sparkSession, job_dir, options)
        self.users = Table(self.spark, f"{job_dir}/users", key=LATEST_OFFSET)
        flattened_df = changes.select(
            "record_key", "log_offset", isnull("profile").alias("deleted"), "profile.*"
        )
        self.add_stage("users", flattened_df, self._merge)

    def _merge(self, changes: DataFrame, batch_id: int) -> None:
        self.echo(self.users.upsert(get_latest_changes(changes), batch_id))
        self.users.vacuum()


def pageviews_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the view stream into a date-partitioned table, quarantining records that lack a required field."""
    job = IngestJob(
        stream_views(spark, data_dir),
        create_scratch_path(spark, "ingest"),
        QUIET_OPTIONS,
    )
    job.catch_up()
    ingested_df = job.read("views").unionByName(job.read("quarantine"))
    return ingested_df.select(
        "log_offset", "ts", "view_date", "userid", "pageid", "viewtime", "status"
    )


def pageviews_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redeliveries and producer retries in the view stream, however far apart they arrive."""
    return replay_by_offset(spark, data_dir, DeduplicationJob, keyed=True).views.read()


def users_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the changelog stream into a user table and return the table, including tombstones."""
    backlog = Backlog.by_offset(read_changes(spark, data_dir))
    job = UserTableJob(
        backlog.stream(), create_scratch_path(spark, "user-table"), QUIET_OPTIONS
    )
    job.replay(backlog)
    return job.users.read()


VALIDATED_VIEWS_SQL = f"""WITH {LOGS_SQL}
SELECT log_offset, ts, ts::DATE AS view_date, userid, pageid, viewtime,
       CASE WHEN userid IS NULL AND pageid IS NULL AND viewtime IS NULL THEN 'empty'
            WHEN pageid IS NULL THEN 'no_pageid' WHEN viewtime IS NULL THEN 'no_viewtime' ELSE 'ok' END AS status
FROM views"""

DISTINCT_VIEWS_SQL = f"""WITH {LOGS_SQL}
SELECT min(log_offset) AS log_offset, ts, record_key, userid, pageid, viewtime FROM views GROUP BY ALL"""

USER_TABLE_SQL = f"WITH {LOGS_SQL} SELECT record_key, log_offset, profile IS NULL AS deleted, profile.* FROM latest"
