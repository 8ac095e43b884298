"""Page transitions and sessionization for identified users."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from hopboard.functions.clock import MINUTE, add_seconds, floor_time
from hopboard.operators.ordered import SkewAwareWindow
from hopboard.operators.skew import lookup_join
from hopboard.operators.windows import Hopping, explode_windows, window_keys

# An inactivity gap longer than this ends a session.
VISIT_GAP = 30 * MINUTE


def filter_identified_views(views: DataFrame) -> DataFrame:
    """Keep views with a non-null ``pageid`` and a non-anonymous user."""
    return views.filter(col("pageid").isNotNull() & (col("userid") != ""))


def extract_page_transitions(views: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Return one (``userid``, ``from_page``, ``to_page``) row for each page change within a session."""
    views = filter_identified_views(views).select(
        "userid", "ts", "log_offset", "pageid"
    )
    user_window = SkewAwareWindow(views, ["userid"], ["ts", "log_offset"])
    previous = col("previous")
    # A duplicate view sorts right after its original and has the same page, so it produces no transition.
    return (
        user_window.preceding(
            views, previous=(F.max, struct("ts", "log_offset", "pageid"))
        )
        .filter(
            (previous["pageid"] != col("pageid"))
            & (col("ts") <= add_seconds(previous["ts"], gap))
        )
        .select(
            "userid",
            previous["pageid"].alias("from_page"),
            col("pageid").alias("to_page"),
        )
    )


def _fragment_aggregates() -> list[Column]:
    return [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("views").alias("views"),
        F.sum("viewtime").alias("viewtime"),
    ]


def build_session_fragments(views: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Aggregate batch or streaming views by user, page and time slot of ``gap`` seconds.

    A user's views within one slot always belong to the same session.
    """
    sort_key = struct("ts", "log_offset")
    initial_values = {
        "first": sort_key,
        "last": sort_key,
        "views": lit(1),
        "viewtime": coalesce("viewtime", lit(0)),
    }
    slotted = explode_windows(views.withColumns(initial_values), Hopping(gap, gap))
    return (
        slotted.groupBy(*window_keys(views), "userid", "pageid")
        .agg(*_fragment_aggregates())
        .drop(*window_keys(views))
    )


def merge_session_fragments(fragments: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Merge fragments into one row per session and page, with ``session_start`` and ``session_end``.

    Session boundaries are computed from one row per user and time slot, so a bot's unbounded session is never
    sorted or buffered in full. The result can be merged again with fragments from later slots.
    """
    slotted = fragments.withColumn("slot", floor_time("first.ts", gap))
    user_window = Window.partitionBy("userid").orderBy("slot")
    # A merged fragment stays in the slot of its first view, and may end after fragments in later slots.
    max_previous_end = F.max("ends").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = col("begins") <= add_seconds(max_previous_end, gap)
    session_bounds = (
        slotted.groupBy("userid", "slot")
        .agg(F.min("first.ts").alias("begins"), F.max("last.ts").alias("ends"))
        .withColumn("opens", when(~continues_session.eqNullSafe(True), col("begins")))
        .withColumn("session_start", F.max("opens").over(user_window))
        .withColumn(
            "session_end",
            F.max("ends").over(Window.partitionBy("userid", "session_start")),
        )
        .select("userid", "slot", "session_start", "session_end")
    )
    return (
        lookup_join(slotted, session_bounds, ["userid", "slot"])
        .groupBy("userid", "session_start", "session_end", "pageid")
        .agg(*_fragment_aggregates())
    )


def summarize_sessions(session_pages: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`merge_session_fragments` to one row per session."""
    return session_pages.groupBy("userid", "session_start", "session_end").agg(
        min_by("pageid", "first").alias("entry_page"),
        max_by("pageid", "last").alias("exit_page"),
        F.sum("views").alias("views"),
        count("*").alias("unique_pages"),
        F.sum("viewtime").alias("total_viewtime"),
    )
