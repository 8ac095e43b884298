"""Retroactive corrections to stored results after profile updates and user deletions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
)

from hopboard.functions.clock import MINUTE, utc_date
from hopboard.operators.profiles import enrich, get_latest_changes, build_profile_lookup
from hopboard.operators.ranking import (
    LEADERBOARD_KEY,
    ENTRY_KEY,
    TOP,
    diff_leaderboards,
    rerank,
    top_pages,
    get_affected_leaderboards,
)
from hopboard.operators.skew import lookup_join
from hopboard.operators.windows import MINUTELY, Hopping
from hopboard.plans.common import (
    LOGS_SQL,
    WITH_VALID_VIEWS_SQL,
    leaderboards_sql,
    hopping_windows_sql,
    valid_views_sql,
)
from hopboard.sinks.tables import Table, collect_distinct_dates
from hopboard.sources.logs import read_changes, read_views
from hopboard.storage import materialize, create_scratch_path

# Default cutoff: the initial publication uses only the profile changes received before this time.
FIRST_PUBLISHED_AT = datetime(2024, 10, 28, tzinfo=UTC)
RESTATED_FIELDS = {
    "rank": "rank",
    "viewtime": "total_viewtime",
    "users": "unique_users",
}


class RestatableLeaderboards:
    """Stored leaderboards that can be corrected for later profile changes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        windows: Hopping = MINUTELY,
        top: int = TOP,
    ):
        self._windows, self._top = windows, top
        self.table = Table(spark, path, utc_date("window_start"))

    def publish(self, views: DataFrame, changes: DataFrame) -> None:
        """Compute and write the leaderboards for ``views``, using the profiles in ``changes``."""
        self.table.replace(
            top_pages(
                enrich(views, build_profile_lookup(changes)), self._windows, self._top
            )
        )

    def restate(
        self, views: DataFrame, published_changes: DataFrame, changes: DataFrame
    ) -> DataFrame:
        """Update the table to reflect the profiles in ``changes`` instead of those in ``published_changes``.

        Only leaderboards affected by a changed account are re-ranked. Returns the entries that
        were inserted, updated or deleted, with their old and new values.
        """
        # These leaderboards do not depend on the region, so ignore region-only changes.
        old_profiles, new_profiles = (
            materialize(build_profile_lookup(changelog).withColumn("regionid", lit("")))
            for changelog in (published_changes, changes)
        )
        changed_profiles = (
            old_profiles.union(new_profiles)
            .groupBy(*new_profiles.columns)
            .count()
            .filter("count = 1")
            .drop("count")
        )
        affected_keys = materialize(
            get_affected_leaderboards(enrich(views, changed_profiles), self._windows)
        )
        dates = collect_distinct_dates(affected_keys, utc_date("window_start"))
        published = self.table.read(dates)
        leaderboards = {
            "old": published.join(affected_keys, LEADERBOARD_KEY, "left_semi"),
            "new": rerank(
                enrich(views, new_profiles), affected_keys, self._windows, self._top
            ),
        }
        corrections = materialize(diff_leaderboards(leaderboards, RESTATED_FIELDS))

        upserts = corrections.filter(isnotnull("new_rank")).select(
            *ENTRY_KEY,
            self._windows.end(),
            *[
                col(f"new_{suffix}").alias(column)
                for suffix, column in RESTATED_FIELDS.items()
            ],
        )
        unchanged = published.join(corrections, ENTRY_KEY, "left_anti").select(
            *published.columns
        )
        self.table.replace(unchanged.unionByName(upserts), dates=dates)
        return corrections


class ViewHistory:
    """A stored copy of the view log, partitioned by date, from which deleted users can be erased."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, utc_date("ts"))

    def store(self, views: DataFrame) -> None:
        """Overwrite the history table with ``views``."""
        self.table.replace(views)

    def erase(self, changes: DataFrame) -> DataFrame:
        """Remove the views of every key whose latest change is a delete, and return audit counts by date.

        Only affected date partitions are rewritten. Their old files are removed if this instance wrote them;
        files from earlier runs are listed by ``table.leftovers()`` and must be removed externally.
        """
        deleted_users = materialize(
            get_latest_changes(changes.select("record_key", "log_offset", "profile"))
            .filter(isnull("profile"))
            .select(col("record_key").alias("userid"), lit(True).alias("erased"))
        )
        view_date = utc_date("ts").alias("view_date")
        counts_before = materialize(
            lookup_join(
                self.table.read().select("ts", "userid"),
                deleted_users,
                ["userid"],
                "left",
            )
            .groupBy(view_date)
            .agg(
                count("*").alias("views_before"),
                count("erased").alias("views_erased"),
                count_distinct(when(col("erased"), col("userid"))).alias(
                    "users_erased"
                ),
            )
        )
        dates = collect_distinct_dates(
            counts_before.filter("views_erased > 0"), col("view_date")
        )
        if dates:
            affected_views = self.table.read(dates)
            retained_views = lookup_join(
                affected_views, deleted_users, ["userid"], "left"
            ).filter(isnull("erased"))
            self.table.replace(
                retained_views.select(*affected_views.columns), dates=dates
            )
        self.table.vacuum(keep=1)

        counts_after = materialize(
            self.table.read().groupBy(view_date).agg(count("*").alias("views_after"))
        )
        report = counts_before.join(counts_after, "view_date", "left").fillna(0)
        return report.select(
            "view_date", "views_before", "views_erased", "views_after", "users_erased"
        )


def leaderboard_restatement(
    spark: SparkSession, data_dir: str, published_at: datetime = FIRST_PUBLISHED_AT
) -> DataFrame:
    """Publish minute leaderboards using the profiles known at ``published_at``, restate them and return the diff."""
    views = read_views(spark, data_dir)
    changes = read_changes(spark, data_dir)
    published_changes = changes.filter(col("received_at") < lit(published_at))
    leaderboards = RestatableLeaderboards(
        spark, create_scratch_path(spark, "restated-leaderboards")
    )
    leaderboards.publish(views, published_changes)
    return leaderboards.restate(views, published_changes, changes).withColumnRenamed(
        "window_start", "minute_start"
    )


def deleted_users_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the view history, erase deleted users from its files, and report what was removed."""
    history = ViewHistory(spark, create_scratch_path(spark, "view-history"))
    history.store(read_views(spark, data_dir))
    return history.erase(read_changes(spark, data_dir))


RESTATED_ENTRIES_SQL = f"""{WITH_VALID_VIEWS_SQL},
kept_then AS ({valid_views_sql(f"c.received_at < TIMESTAMP '{FIRST_PUBLISHED_AT:%F %T}'")}),
a AS ({leaderboards_sql(hopping_windows_sql("kept_then", MINUTE, MINUTE))}),
b AS ({leaderboards_sql(hopping_windows_sql("kept", MINUTE, MINUTE))})
SELECT window_start AS minute_start, gender, pageid,
       a.rank AS old_rank, a.total_viewtime AS old_viewtime, a.unique_users AS old_users,
       b.rank AS new_rank, b.total_viewtime AS new_viewtime, b.unique_users AS new_users
FROM a FULL JOIN b USING (window_start, gender, pageid)
WHERE (old_rank, old_viewtime, old_users) IS DISTINCT FROM (new_rank, new_viewtime, new_users)"""

ERASED_VIEWS_SQL = f"""WITH {LOGS_SQL}
SELECT ts::DATE AS view_date, count(*) AS views_before, count(deleted_key) AS views_erased,
       views_before - views_erased AS views_after, count(DISTINCT deleted_key) AS users_erased
FROM views LEFT JOIN (SELECT record_key AS deleted_key FROM latest WHERE profile IS NULL) ON userid = deleted_key
GROUP BY 1"""
