"""User changelog compaction and profile enrichment for page views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from hopboard.operators.ordered import join_asof
from hopboard.operators.skew import lookup_join
from hopboard.storage import materialize

ENRICHED_COLUMNS = [
    "log_offset",
    "ts",
    "received_at",
    "gender",
    "regionid",
    "pageid",
    "viewtime",
    "userid",
]


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the row with the highest ``log_offset`` for each non-null ``record_key``, including deletes."""
    fields = [name for name in changes.columns if name != "record_key"]
    return (
        changes.filter(col("record_key").isNotNull())
        .groupBy("record_key")
        .agg(max_by(struct(*fields), "log_offset").alias("latest"))
        .select("record_key", "latest.*")
    )


def lookup_key() -> Column:
    """Return a view's profile join key. Anonymous views map to the guest account, whose key is the empty string."""
    return coalesce("userid", lit("")).alias("lookup_key")


def is_complete_profile(profile: Column) -> Column:
    """Check that ``profile`` exists and has a non-null ``gender`` and ``userid``."""
    return profile["gender"].isNotNull() & profile["userid"].isNotNull()


def filter_valid_views(views: DataFrame) -> DataFrame:
    """Keep views with a non-null ``pageid`` and ``viewtime``, and add their lookup key."""
    return views.filter(col("pageid").isNotNull() & col("viewtime").isNotNull()).select(
        lookup_key(), "log_offset", "ts", "received_at", "pageid", "viewtime"
    )


def build_profile_lookup(changes: DataFrame) -> DataFrame:
    """Build a lookup table of the latest profile per key, keeping only complete profiles.

    Deleted and incomplete profiles are filtered out after compaction, so they still supersede older versions.
    """
    return (
        get_latest_changes(changes.select("record_key", "log_offset", "profile"))
        .filter(is_complete_profile(col("profile")))
        .select(
            col("record_key").alias("lookup_key"),
            "profile.gender",
            "profile.regionid",
            "profile.userid",
        )
    )


def enrich(
    views: DataFrame, users: DataFrame, typical_views: DataFrame | None = None
) -> DataFrame:
    """Join batch or streaming views to a :func:`build_profile_lookup` table, dropping invalid and unmatched views.

    The output ``userid`` comes from the profile, so accounts that reference the same user count as one.
    For a stream, ``typical_views`` is a representative batch used to detect hot keys.
    """
    typical_keys = None if typical_views is None else typical_views.select(lookup_key())
    return lookup_join(
        filter_valid_views(views), users, ["lookup_key"], typical_facts=typical_keys
    ).select(*ENRICHED_COLUMNS)


def enrich_stream(
    views: DataFrame, changes: DataFrame, typical_views: DataFrame | None = None
) -> DataFrame:
    """Snapshot the profile lookup and :func:`enrich` streaming ``views`` with it. Restart to pick up later changes."""
    return enrich(views, materialize(build_profile_lookup(changes)), typical_views)


def with_effective_change(
    views: DataFrame, changes: DataFrame, time_col: str = "ts"
) -> DataFrame:
    """As-of join :func:`filter_valid_views` output to the effective ``change`` (``log_offset``, ``profile``).

    With event time (``ts``), use the most recent change, breaking ties by highest offset. With arrival time
    (``received_at``), use the highest offset received so far, as a live lookup table would.
    """
    precedence = ["ts", "log_offset"] if time_col == "ts" else ["log_offset"]
    versions = changes.filter(col("record_key").isNotNull()).select(
        col("record_key").alias("lookup_key"),
        time_col,
        struct(*precedence, "profile").alias("change"),
    )
    return join_asof(views, versions, "lookup_key", time_col, "change")


def enrich_asof(
    views: DataFrame, changes: DataFrame, time_col: str = "ts"
) -> DataFrame:
    """Like :func:`enrich`, but use the profile in effect at each view and add its offset as ``change_offset``."""
    profile = col("change.profile")
    return (
        with_effective_change(filter_valid_views(views), changes, time_col)
        .filter(is_complete_profile(profile))
        .withColumns({name: profile[name] for name in ("gender", "regionid", "userid")})
        .select(*ENRICHED_COLUMNS, col("change.log_offset").alias("change_offset"))
    )
