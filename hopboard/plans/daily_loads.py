"""Incremental daily loads that merge each day's new records into stored tables.

Loads are idempotent because each uses its date as the table version. If a load fails between its two
writes, the next load completes it.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    isnotnull,
    isnull,
    sequence,
    struct,
    when,
)

from hopboard.functions.clock import utc_midnight, utc_date
from hopboard.operators.profiles import enrich, get_latest_changes, build_profile_lookup
from hopboard.operators.ranking import (
    LEADERBOARD_KEY,
    TOP,
    rerank,
    get_affected_leaderboards,
)
from hopboard.operators.windows import HOPPING_MINUTE, Hopping
from hopboard.plans.common import (
    LOGS_SQL,
    WITH_VALID_VIEWS_SQL,
    leaderboards_sql,
    hopping_windows_sql,
)
from hopboard.schemas import ENRICHED_VIEW_SCHEMA
from hopboard.session import small_tasks
from hopboard.sinks.folders import BatchLog
from hopboard.sinks.tables import LATEST_OFFSET, MergeKey, Table, collect_distinct_dates
from hopboard.sources.logs import read_changes, read_views
from hopboard.storage import (
    materialize,
    require_same_settings,
    create_scratch_path,
    temporary_steps,
)

ONE_DAY = timedelta(days=1)


def get_arrival_dates(log: DataFrame) -> list[date]:
    """Return the distinct UTC arrival dates in ``log``. An empty log gets a placeholder so its tables are created."""
    return [
        date.fromisoformat(day)
        for day in collect_distinct_dates(log, utc_date("received_at"))
    ] or [date(1970, 1, 1)]


class LeaderboardLoader:
    """Incrementally updates stored leaderboards, re-ranking only affected windows. Results match a full rebuild."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        windows: Hopping = HOPPING_MINUTE,
        top: int = TOP,
    ):
        require_same_settings(
            spark, base_path, window=windows.size, hop=windows.hop, top=top
        )
        self._windows, self._top = windows, top
        self._views = Table(spark, f"{base_path}/enriched_views", utc_date("ts"))
        merge_key = MergeKey(LEADERBOARD_KEY, "last_load", whole_groups=True)
        self._boards = Table(
            spark, f"{base_path}/top_pages", utc_date("window_start"), merge_key
        )

    def load(self, views: DataFrame, users: DataFrame, day: date) -> None:
        """Load the views received on ``day``, joined to the ``users`` lookup table. Dates must be loaded in order."""
        incomplete_versions = set(self._views.versions()) - set(self._boards.versions())
        for version in sorted(
            (incomplete_versions | {day.toordinal()}) - set(self._boards.versions())
        ):
            with small_tasks(views.sparkSession), temporary_steps():
                self._apply(views, users, date.fromordinal(version))

    def read(self) -> DataFrame:
        """Return the stored leaderboards. ``last_load`` is the date of the latest load that affected each one."""
        return self._boards.read()

    def _apply(self, views: DataFrame, users: DataFrame, day: date) -> None:
        received_at = col("received_at")
        daily_views = views.filter(
            (received_at >= utc_midnight(day))
            & (received_at < utc_midnight(day + ONE_DAY))
        )
        new_views = self._views.upsert(
            enrich(daily_views, users).select(*ENRICHED_VIEW_SCHEMA.names),
            day.toordinal(),
        )
        affected_keys = materialize(get_affected_leaderboards(new_views, self._windows))
        window_dates = explode(
            sequence(utc_date("window_start"), utc_date(self._windows.end()))
        )
        partition_dates = collect_distinct_dates(
            affected_keys.select(window_dates.alias("day")), col("day")
        )
        leaderboards = rerank(
            self._views.read(partition_dates), affected_keys, self._windows, self._top
        )
        self._boards.upsert(
            leaderboards.withColumn("last_load", utc_date(utc_midnight(day))),
            day.toordinal(),
        )


class UserLoader:
    """Merges daily changes into a stored user table and logs each date's net inserts, updates and deletes."""

    def __init__(self, spark: SparkSession, base_path: str):
        # Retain tombstones so that an older, late-arriving change cannot restore a deleted key.
        self._users = Table(spark, f"{base_path}/users", key=LATEST_OFFSET)
        self._net_changes = BatchLog(spark, f"{base_path}/net_changes")

    def load(self, changes: DataFrame, day: date) -> None:
        """Merge the changes received after the last load, up to the end of ``day``.

        A backlog of several dates is processed in one pass, with the same result as one load per date.
        """
        for version in sorted(
            {*self._net_changes.batches(), day.toordinal()}
            - set(self._users.versions())
        ):
            self._apply(changes, version)

    def read(self) -> DataFrame:
        """Return the current users, excluding tombstones."""
        return (
            self._users.read()
            .filter(isnotnull("profile"))
            .select("record_key", "log_offset", "profile.*")
        )

    def net_changes(self) -> DataFrame:
        """Return the net ``action`` since the previous day and the new profile, per ``load_date`` and key."""
        return self._net_changes.read()

    def _apply(self, changes: DataFrame, version: int) -> None:
        loaded_versions = self._users.versions()
        if loaded_versions and version < loaded_versions[-1]:
            return
        is_new = isnotnull("record_key") & (
            col("received_at") < utc_midnight(date.fromordinal(version + 1))
        )
        if loaded_versions:
            is_new &= col("received_at") >= utc_midnight(
                date.fromordinal(loaded_versions[-1] + 1)
            )
        new_changes = changes.filter(is_new)

        change = struct("log_offset", "profile")
        load_date = utc_date("received_at").alias("load_date")
        daily_changes = new_changes.groupBy("record_key", load_date).agg(
            F.max(change).alias("change")
        )
        if loaded_versions:
            existing_users = self._users.read().join(
                new_changes.select("record_key").distinct(), "record_key", "left_semi"
            )
            daily_changes = daily_changes.unionByName(
                existing_users.select("record_key", change.alias("change")),
                allowMissingColumns=True,
            )

        key_window = Window.partitionBy("record_key").orderBy(
            asc_nulls_first("load_date")
        )
        profile_cols = {
            name: F.max("change").over(
                key_window.rowsBetween(Window.unboundedPreceding, frame_end)
            )["profile"]
            for name, frame_end in (("old", -1), ("new", 0))
        }
        action = (
            when(isnull("old"), "insert")
            .when(isnull("new"), "delete")
            .otherwise("update")
        )
        net_changes = daily_changes.withColumns(profile_cols).filter(
            isnotnull("load_date") & ~col("old").eqNullSafe(col("new"))
        )
        self._net_changes.append(
            net_changes.select(
                "load_date", "record_key", action.alias("action"), "new.*"
            ),
            version,
        )
        self._users.upsert(
            get_latest_changes(
                new_changes.select("record_key", "log_offset", "profile")
            ),
            version,
        )


def top_pages_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the views one arrival date at a time, recomputing older windows affected by late views."""
    views = read_views(spark, data_dir)
    users = materialize(build_profile_lookup(read_changes(spark, data_dir)))
    loader = LeaderboardLoader(spark, create_scratch_path(spark, "daily-leaderboards"))
    for day in get_arrival_dates(views):
        loader.load(views, users, day)
    return loader.read()


def users_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the changelog into a user table one arrival date at a time, and return each date's net changes."""
    changes = read_changes(spark, data_dir)
    loader = UserLoader(spark, create_scratch_path(spark, "daily-users"))
    for day in get_arrival_dates(changes):
        loader.load(changes, day)
    return loader.net_changes()


LOADED_LEADERBOARDS_SQL = f"""{WITH_VALID_VIEWS_SQL}
SELECT * FROM ({leaderboards_sql(hopping_windows_sql())})
JOIN (SELECT window_start, gender, max(received_at)::DATE AS last_load FROM {hopping_windows_sql()} GROUP BY ALL)
  USING (window_start, gender)"""

NET_USER_CHANGES_SQL = f"""WITH {LOGS_SQL},
states AS (
  SELECT load_date, record_key, profile
  FROM (SELECT DISTINCT received_at::DATE AS load_date FROM changes) JOIN changes ON received_at::DATE <= load_date
  QUALIFY row_number() OVER (PARTITION BY load_date, record_key ORDER BY log_offset DESC) = 1)
SELECT load_date, record_key,
       CASE WHEN earlier IS NULL THEN 'insert' WHEN profile IS NULL THEN 'delete' ELSE 'update' END AS action, profile.*
FROM (SELECT *, lag(profile) OVER (PARTITION BY record_key ORDER BY load_date) AS earlier FROM states)
WHERE profile IS DISTINCT FROM earlier"""
