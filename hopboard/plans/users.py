"""Tables derived solely from the user changelog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from hopboard.functions.clock import utc_date
from hopboard.operators.components import connected_components
from hopboard.operators.ordered import SkewAwareWindow
from hopboard.operators.profiles import get_latest_changes
from hopboard.operators.skew import lookup_join
from hopboard.plans.common import LOGS_SQL, write_scratch_table
from hopboard.sources.logs import read_changes


def _drop_null_keys(changes: DataFrame) -> DataFrame:
    return changes.filter(col("record_key").isNotNull())


def get_current_profiles(changes: DataFrame) -> DataFrame:
    """Return the latest profile for each key, excluding deleted keys."""
    active_profiles = get_latest_changes(changes).filter(col("profile").isNotNull())
    return active_profiles.select("record_key", "log_offset", "ts", "profile.*")


def build_profile_history(changes: DataFrame) -> DataFrame:
    """Build each key's SCD Type 2 history, collapsing consecutive duplicates and numbering versions from 1."""
    changes = _drop_null_keys(changes)
    key_window = SkewAwareWindow(changes, ["record_key"], ["ts"])
    deduplicated = changes.groupBy("record_key", "ts").agg(
        max_by("profile", "log_offset").alias("profile")
    )
    with_previous = key_window.preceding(
        deduplicated, previous=(F.max, struct("ts", "profile"))
    )
    transitions = with_previous.filter(
        ~col("profile").eqNullSafe(col("previous.profile"))
    ).drop("previous")
    versioned = key_window.running_sums(
        transitions, version=isnotnull("profile").cast("long")
    )
    return (
        key_window.following(versioned, valid_to=(F.min, col("ts")))
        .filter(col("profile").isNotNull())
        .select(
            "record_key",
            "version",
            col("ts").alias("valid_from"),
            "valid_to",
            "profile.*",
        )
    )


def compute_daily_audience(changes: DataFrame) -> DataFrame:
    """Count active ``accounts`` and their ``unique_users`` per gender and region for every date with a change.

    Counts are running sums of +1/-1 deltas, which avoids expanding each account to one row per active day.
    """
    changes = _drop_null_keys(changes).withColumn("day", utc_date("ts"))
    segment_cols = ["gender", "regionid"]
    key_window, user_window, segment_window = (
        Window.partitionBy(*keys).orderBy("day")
        for keys in (["record_key"], [*segment_cols, "userid"], segment_cols)
    )
    addition = struct("profile", lit(1).alias("accounts"))
    retraction = struct(col("previous").alias("profile"), lit(-1).alias("accounts"))
    account_deltas = (
        changes.groupBy("record_key", "day")
        .agg(max_by("profile", struct("ts", "log_offset")).alias("profile"))
        .withColumn("previous", lag("profile").over(key_window))
        .select("day", inline(array(addition, retraction)))
        .filter(col("profile").isNotNull())
        .groupBy("profile.gender", "profile.regionid", "profile.userid", "day")
        .agg(F.sum("accounts").alias("accounts"))
    )
    active_accounts = col("held")
    user_delta = (active_accounts > 0).cast("long") - (
        active_accounts - col("accounts") > 0
    ).cast("long")
    running_totals = (
        account_deltas.withColumn("held", F.sum("accounts").over(user_window))
        .groupBy(*segment_cols, "day")
        .agg(
            F.sum("accounts").alias("accounts"),
            F.sum(when(isnotnull("userid"), user_delta).otherwise(0)).alias(
                "unique_users"
            ),
        )
        .withColumns(
            {
                name: F.sum(name).over(segment_window)
                for name in ("accounts", "unique_users")
            }
        )
        .withColumn("next_day", lead("day").over(segment_window))
        .filter(col("accounts") > 0)
        .withColumn("calendar", changes.agg(collect_set("day")).scalar())
    )
    valid_from = col("day")
    valid_to = col("next_day")
    report_dates = F.filter(
        "calendar",
        lambda day: (day >= valid_from) & (valid_to.isNull() | (day < valid_to)),
    )
    return running_totals.select(
        explode(report_dates).alias("report_date"),
        *segment_cols,
        "accounts",
        "unique_users",
    )


def resolve_identity_groups(changes: DataFrame) -> DataFrame:
    """Group record keys and profile IDs into connected components, using both current and historical links."""
    edges = _drop_null_keys(changes).select(
        col("record_key").alias("a"), col("profile.userid").alias("b")
    )
    identifiers = (
        edges.select(explode(array("a", "b")).alias("identifier")).dropna().distinct()
    )
    members = connected_components(edges).toDF("identifier", "group_id")
    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    min_identifier = coalesce("group_id", "identifier")
    grouped = identifiers.join(members, "identifier", "left").withColumn(
        "group_id", min_identifier
    )
    return lookup_join(
        grouped, group_sizes, ["group_id"], "left", typical_facts=members
    ).select(
        "identifier", "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )


def users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the changelog into a stored snapshot of current profiles."""
    return write_scratch_table(
        get_current_profiles(read_changes(spark, data_dir)), "users"
    )


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of every profile with its validity interval."""
    return write_scratch_table(
        build_profile_history(read_changes(spark, data_dir)), "profile-history"
    )


def audience_size_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day size of each audience segment, the denominator for reach metrics."""
    return compute_daily_audience(read_changes(spark, data_dir))


def user_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve merged accounts so they can be counted as one user."""
    return resolve_identity_groups(read_changes(spark, data_dir))


CURRENT_PROFILES_SQL = f"""WITH {LOGS_SQL}
SELECT record_key, log_offset, ts, profile.* FROM latest WHERE profile IS NOT NULL"""

PROFILE_HISTORY_SQL = f"""WITH {LOGS_SQL},
per_instant AS (
  SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY record_key, ts ORDER BY log_offset DESC) = 1),
turns AS (
  SELECT * FROM per_instant QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY record_key ORDER BY ts)),
periods AS (SELECT *, lead(ts) OVER (PARTITION BY record_key ORDER BY ts) AS valid_to FROM turns)
SELECT record_key, row_number() OVER (PARTITION BY record_key ORDER BY ts) AS version,
       ts AS valid_from, valid_to, profile.*
FROM periods WHERE profile IS NOT NULL"""

DAILY_AUDIENCE_SQL = f"""WITH {LOGS_SQL},
states AS (
  SELECT report_date, profile
  FROM (SELECT DISTINCT ts::DATE AS report_date FROM changes) JOIN changes ON ts::DATE <= report_date
  QUALIFY row_number() OVER (PARTITION BY report_date, record_key ORDER BY ts DESC, log_offset DESC) = 1)
SELECT report_date, profile.gender, profile.regionid,
       count(*) AS accounts, count(DISTINCT profile.userid) AS unique_users
FROM states WHERE profile IS NOT NULL GROUP BY ALL"""

IDENTITY_GROUPS_SQL = f"""WITH RECURSIVE {LOGS_SQL},
links AS (
  SELECT record_key AS a, coalesce(profile.userid, record_key) AS b FROM changes
  UNION SELECT coalesce(profile.userid, record_key), record_key FROM changes),
reached(identifier, origin) AS (
  SELECT a, a FROM links
  UNION SELECT b, origin FROM reached JOIN links ON a = identifier WHERE origin < b)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT identifier, min(origin) AS group_id FROM reached GROUP BY ALL)"""
