"""Run page leaderboard jobs and reports on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from hopboard.functions.clock import MINUTE
from hopboard.models import forecast, recommendations, segments
from hopboard.operators.profiles import enrich_stream, build_profile_lookup
from hopboard.operators.ranking import TOP
from hopboard.operators.stream_time import RETENTION
from hopboard.operators.windows import (
    HOPPING_MINUTE,
    Hopping,
    approx_page_aggregation,
    exact_page_aggregation,
)
from hopboard.plans import (
    board_analysis,
    cohorts,
    corrections,
    daily_loads,
    emissions,
    enrichment,
    lateness,
    leaderboards,
    messages,
    navigation,
    pages,
    summaries,
    users,
    window_stats,
)
from hopboard.schemas import (
    CHANGE_LOG_SCHEMA,
    MESSAGE_LOG_SCHEMA,
    VIEW_LOG_SCHEMA,
    REGISTRY_TABLE_SCHEMA,
)
from hopboard.session import build_session
from hopboard.sinks.folders import replace_output
from hopboard.sinks.tables import Table
from hopboard.sources.logs import read_log, stream_log
from hopboard.sources.registry import HttpRegistry
from hopboard.sources.topics import KafkaTopics
from hopboard.streaming import (
    activity,
    broker,
    complete,
    landing,
    live_profiles,
    retention,
    revisions,
    top_pages,
)
from hopboard.streaming.job import StreamJob, StreamOptions

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], StreamJob | None]

REPORTS_BY_NAME = {
    report.__name__: report
    for report in (
        leaderboards.top_pages_daily,
        leaderboards.top_pages_by_region,
        leaderboards.top_pages_by_reach,
        leaderboards.top_pages_local_keys,
        leaderboards.leaderboard_documents,
        emissions.top_pages_emission_log,
        board_analysis.leaderboard_moves,
        board_analysis.leaderboard_streaks,
        board_analysis.leaderboard_cut_margins,
        board_analysis.leaderboard_gender_overlap,
        board_analysis.leaderboard_dominant_viewers,
        board_analysis.leaderboard_audience_overlap,
        lateness.lateness_report,
        lateness.leaderboard_late_corrections,
        enrichment.enrich_views,
        enrichment.enrich_views_asof,
        enrichment.dropped_views_report,
        enrichment.profile_drift_report,
        messages.message_schema_usage,
        users.users_latest,
        users.user_profile_history,
        users.audience_size_daily,
        users.user_identity_groups,
        cohorts.signup_cohort_retention,
        window_stats.window_traffic,
        window_stats.window_page_stats_replay,
        window_stats.window_user_sets,
        window_stats.window_stats_updates,
        pages.page_stats_rollup,
        pages.page_gender_affinity,
        pages.page_cumulative_reach,
        summaries.reach_rollup_approx,
        summaries.heavy_pages_approx,
        summaries.viewtime_quantiles_approx,
        navigation.page_transitions,
        navigation.page_importance,
        navigation.similar_pages_approx,
        forecast.page_views_forecast,
        recommendations.page_recommendations,
        segments.viewer_segments,
    )
}


def _seconds_or_any(text: str) -> int | None:
    return None if text == "any" else int(text)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


OPTIONS = {
    "views": {"required": True, "help": "file or folder of the page view log"},
    "users": {"required": True, "help": "file or folder of the user changelog"},
    "schemas": {"required": True, "help": "file or folder of the writer schemas"},
    "data": {
        "required": True,
        "help": "folder that holds pageviews.parquet and user_changes.parquet",
    },
    "format": {
        "choices": ["parquet", "avro"],
        "default": "parquet",
        "help": "format of the input files",
    },
    "output": {"required": True, "help": "folder for the job's tables and checkpoints"},
    "table": {"required": True, "help": "folder of a table or log that a job wrote"},
    "name": {
        "required": True,
        "choices": REPORTS_BY_NAME,
        "metavar": "REPORT",
        "help": "one of %(choices)s",
    },
    "window": {
        "type": int,
        "default": HOPPING_MINUTE.size,
        "help": "window length in seconds",
    },
    "hop": {
        "type": int,
        "default": HOPPING_MINUTE.hop,
        "help": "seconds between window starts",
    },
    "bundle": {
        "type": int,
        "help": "windows aggregated and published together; 1 publishes after every hop",
    },
    "top": {"type": int, "default": TOP, "help": "pages per ranking"},
    "as-of": {
        "action": "store_true",
        "help": "use the profile valid at each view instead of the newest",
    },
    "approximate": {
        "action": "store_true",
        "help": "estimate distinct users, which bounds the state",
    },
    "revised": {
        "action": "store_true",
        "help": "produce rankings at once, and again whenever they change",
    },
    "date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "UTC arrival date to load",
    },
    "published-at": {
        "type": _instant,
        "required": True,
        "help": "arrival time up to which the table knows profiles",
    },
    "lateness": {
        "type": _seconds_or_any,
        "default": argparse.SUPPRESS,
        "help": f"seconds that a view may be late, or 'any' (default: any with --until finished, else {MINUTE})",
    },
    "memory": {
        "type": int,
        "dest": "lateness",
        "help": "seconds to remember views, refusing older ones; else forever",
    },
    "retention": {
        "type": int,
        "default": argparse.SUPPRESS,
        "help": f"seconds after its start until a window refuses views (default: {RETENTION}; with --until finished, "
        "stream-revised and stream-stats refuse none)",
    },
    "disorder": {
        "type": int,
        "default": 0,
        "help": "seconds by which arrival times may step back within a log",
    },
    "patience": {
        "type": _seconds_or_any,
        "default": MINUTE,
        "help": "seconds to wait for a quiet changelog, or 'any'",
    },
    "interval": {
        "type": int,
        "default": MINUTE,
        "help": "least seconds between micro-batches and between revisions",
    },
    "files-per-batch": {"type": int, "help": "most input files per micro-batch"},
    "console-rows": {"type": int, "default": 20, "help": "records to print"},
    "zone": {"default": "UTC", "help": "time zone of the record keys"},
    "until": {
        "choices": ["stopped", "caught-up", "finished"],
        "default": "stopped",
        "help": "run until a signal, until the present input is read, or also close all windows for good",
    },
    "servers": {"required": True, "help": "Kafka bootstrap servers"},
    "kafka": {
        "type": _setting,
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "an option of the connector",
    },
    "registry": {"required": True, "help": "URL of the schema registry"},
    "topics": {
        "nargs": 3,
        "default": broker.TopicNames(),
        "metavar": "TOPIC",
        "help": "views, users and output topic",
    },
}
RANKING_OPTIONS = ("window", "hop", "bundle", "top")
STREAM_OPTIONS = ("output", "interval", "console-rows", "zone", "until")
FILE_STREAM_OPTIONS = (*STREAM_OPTIONS, "format", "files-per-batch")

COMMANDS: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name. If it returns a streaming job, the CLI runs that job."""

    def register(function: Command) -> Command:
        COMMANDS[function] = options
        return function

    return register


def _windows(args: Arguments) -> Hopping:
    return (
        Hopping(args.window, args.hop, args.bundle)
        if "window" in args
        else HOPPING_MINUTE
    )


def _get_retention(args: Arguments) -> int:
    return getattr(args, "retention", RETENTION)


def _options(args: Arguments) -> StreamOptions:
    overrides = {
        field.name: getattr(args, field.name)
        for field in fields(StreamOptions)
        if field.name in args
    }
    if args.until == "finished" and "retention" not in args:
        overrides.setdefault("lateness", None)
    elif "retention" in COMMANDS[args.command]:
        overrides["lateness"] = max(0, _get_retention(args) - args.window)
    return StreamOptions(_windows(args), **overrides)


def _views(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_log(spark, args.views, VIEW_LOG_SCHEMA, args.format)


def _read_changes(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_log(spark, args.users, CHANGE_LOG_SCHEMA, args.format)


def _read_view_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return stream_log(
        spark, args.views, VIEW_LOG_SCHEMA, args.format, args.files_per_batch
    )


def _read_change_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return stream_log(
        spark, args.users, CHANGE_LOG_SCHEMA, args.format, args.files_per_batch
    )


def _build_enriched_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return enrich_stream(
        _read_view_stream(spark, args), _read_changes(spark, args), _views(spark, args)
    )


@command("views", "users", "format", "output", *RANKING_OPTIONS, "as-of")
def rebuild(spark: SparkSession, args: Arguments) -> None:
    """Rebuild all leaderboards from the stored logs, replacing earlier results."""
    views = _views(spark, args)
    changes = _read_changes(spark, args)
    leaderboards.rebuild_leaderboards(
        views, changes, args.output, _windows(args), args.top, args.as_of
    )


@command("views", "users", "schemas", "output", *RANKING_OPTIONS)
def rebuild_from_messages(spark: SparkSession, args: Arguments) -> None:
    """Decode the raw view and user message logs and write the leaderboards as encoded records."""
    logs = [
        read_log(spark, path, MESSAGE_LOG_SCHEMA) for path in (args.views, args.users)
    ]
    messages.rank_messages(
        *logs,
        read_log(spark, args.schemas, REGISTRY_TABLE_SCHEMA),
        args.output,
        _windows(args),
        args.top,
    )


@command("views", "users", "output", *RANKING_OPTIONS)
def export_avro(spark: SparkSession, args: Arguments) -> None:
    """Compute leaderboards from Avro input directories and write them to a new directory as Avro."""
    messages.rank_avro_files(
        spark, args.views, args.users, args.output, _windows(args), args.top
    )


@command("views", "users", "format", "output", "date", *RANKING_OPTIONS)
def load_views(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load the views for one arrival date into the stored leaderboards."""
    loader = daily_loads.LeaderboardLoader(spark, args.output, _windows(args), args.top)
    loader.load(
        _views(spark, args), build_profile_lookup(_read_changes(spark, args)), args.date
    )


@command("users", "format", "output", "date")
def load_users(spark: SparkSession, args: Arguments) -> None:
    """Merge user changes up to a date into the stored user table."""
    daily_loads.UserLoader(spark, args.output).load(
        _read_changes(spark, args), args.date
    )


@command("views", "users", "format", "output", "published-at", *RANKING_OPTIONS)
def restate(spark: SparkSession, args: Arguments) -> None:
    """Correct stored leaderboards for later profile changes, publishing them first if none exist."""
    views = _views(spark, args)
    changes = _read_changes(spark, args)
    known_changes = changes.filter(changes["received_at"] < args.published_at)
    boards = corrections.RestatableLeaderboards(
        spark, f"{args.output}/top_pages", _windows(args), args.top
    )
    if not boards.table.versions():
        boards.publish(views, known_changes)
    replace_output(
        boards.restate(views, known_changes, changes), f"{args.output}/corrections"
    )


@command("views", "users", "format", "output")
def erase(spark: SparkSession, args: Arguments) -> None:
    """Erase deleted users from the stored view history, initializing it from the log if it does not exist."""
    history = corrections.ViewHistory(spark, f"{args.output}/views")
    if not history.table.versions():
        history.store(_views(spark, args))
    replace_output(history.erase(_read_changes(spark, args)), f"{args.output}/erasures")
    if leftover_dirs := history.table.leftovers():
        raise RuntimeError(
            f"the erasure is complete once these folders of earlier runs are removed: {leftover_dirs}"
        )


@command("name", "data", "output")
def report(spark: SparkSession, args: Arguments) -> None:
    """Compute a report from a data directory and write it as a table."""
    replace_output(REPORTS_BY_NAME[args.name](spark, args.data), args.output)


@command("table", "console-rows")
def show(spark: SparkSession, args: Arguments) -> None:
    """Print rows of a job's output."""
    df = Table(spark, args.table).read()
    (spark.read.parquet(args.table) if df is None else df).show(
        args.console_rows, truncate=40
    )


@command(
    "views", "users", *FILE_STREAM_OPTIONS, *RANKING_OPTIONS, "lateness", "approximate"
)
def stream(spark: SparkSession, args: Arguments) -> StreamJob:
    """Publish each leaderboard once, when its window has closed."""
    aggregation = (
        approx_page_aggregation if args.approximate else exact_page_aggregation
    )
    return top_pages.TopPagesJob(
        _build_enriched_stream(spark, args), args.output, _options(args), aggregation
    )


@command("views", "users", *FILE_STREAM_OPTIONS, *RANKING_OPTIONS, "retention")
def stream_revised(spark: SparkSession, args: Arguments) -> StreamJob:
    """Publish leaderboards immediately and revise them as late views arrive."""
    return revisions.RevisedTopPagesJob(
        _build_enriched_stream(spark, args), args.output, _options(args)
    )


@command("views", "users", *FILE_STREAM_OPTIONS, *RANKING_OPTIONS, "retention")
def stream_settled(spark: SparkSession, args: Arguments) -> StreamJob:
    """Publish each leaderboard when its retention period ends, with an exact cutoff for late views."""
    return retention.BoundedRetentionJob(
        _build_enriched_stream(spark, args),
        args.output,
        _options(args),
        _get_retention(args),
    )


@command(
    "views", "users", *FILE_STREAM_OPTIONS, *RANKING_OPTIONS, "lateness", "patience"
)
def stream_live_profiles(spark: SparkSession, args: Arguments) -> StreamJob:
    """Publish leaderboards while streaming profile updates from the user changelog."""
    streams = _read_view_stream(spark, args), _read_change_stream(spark, args)
    return live_profiles.LiveProfilesJob(
        *streams, args.output, _options(args), args.patience
    )


@command(
    "views",
    "users",
    *FILE_STREAM_OPTIONS,
    *RANKING_OPTIONS,
    "retention",
    "patience",
    "disorder",
)
def stream_complete(spark: SparkSession, args: Arguments) -> StreamJob:
    """Stream both logs and republish keyed rankings for late views until the retention period ends."""
    streams = _read_view_stream(spark, args), _read_change_stream(spark, args)
    return complete.CompleteJob(
        *streams,
        args.output,
        _options(args),
        args.disorder,
        args.patience,
        _get_retention(args),
    )


@command(
    "servers",
    "kafka",
    "registry",
    "topics",
    *STREAM_OPTIONS,
    *RANKING_OPTIONS,
    "lateness",
    "revised",
)
def stream_topics(spark: SparkSession, args: Arguments) -> StreamJob:
    """Consume views and users from Kafka, and produce encoded leaderboard records."""
    topics = KafkaTopics(spark, args.servers, dict(args.kafka or []))
    registry = HttpRegistry(spark, args.registry)
    topic_names = broker.TopicNames(*args.topics)
    return broker.BrokerJob(
        spark, topics, registry, args.output, _options(args), topic_names, args.revised
    )


@command("views", "users", *FILE_STREAM_OPTIONS, *RANKING_OPTIONS, "retention")
def stream_stats(spark: SparkSession, args: Arguments) -> StreamJob:
    """Maintain a table of view time and distinct users per window, gender and page."""
    return revisions.PageStatsJob(
        _build_enriched_stream(spark, args), args.output, _options(args)
    )


@command("views", "users", *FILE_STREAM_OPTIONS, "patience")
def stream_recovery(spark: SparkSession, args: Arguments) -> StreamJob:
    """Recover views that arrive shortly before their user's profile."""
    streams = _read_view_stream(spark, args), _read_change_stream(spark, args)
    return live_profiles.ProfileRecoveryJob(
        *streams, args.output, _options(args), args.patience
    )


@command("views", *FILE_STREAM_OPTIONS)
def stream_ingest(spark: SparkSession, args: Arguments) -> StreamJob:
    """Ingest views into a date-partitioned table and quarantine incomplete records."""
    return landing.IngestJob(
        _read_view_stream(spark, args), args.output, _options(args)
    )


@command("views", *FILE_STREAM_OPTIONS, "memory")
def stream_dedup(spark: SparkSession, args: Arguments) -> StreamJob:
    """Deduplicate the view stream by dropping redeliveries and retries."""
    return landing.DeduplicationJob(
        _read_view_stream(spark, args), args.output, _options(args)
    )


@command("users", *FILE_STREAM_OPTIONS)
def stream_users(spark: SparkSession, args: Arguments) -> StreamJob:
    """Keep a user table in sync with the changelog."""
    return landing.UserTableJob(
        _read_change_stream(spark, args), args.output, _options(args)
    )


@command("views", *FILE_STREAM_OPTIONS, "lateness")
def stream_trending(spark: SparkSession, args: Arguments) -> StreamJob:
    """Flag pages whose views spike above their recent baseline."""
    return activity.TrendingPagesJob(
        _read_view_stream(spark, args), args.output, _options(args)
    )


@command("views", *FILE_STREAM_OPTIONS, "window", "hop", "bundle", "lateness")
def stream_heavy_viewers(spark: SparkSession, args: Arguments) -> StreamJob:
    """Flag accounts that view pages fast enough to distort a leaderboard."""
    return activity.HeavyViewersJob(
        _read_view_stream(spark, args), args.output, _options(args)
    )


@command("views", *FILE_STREAM_OPTIONS, "lateness")
def stream_sessions(spark: SparkSession, args: Arguments) -> StreamJob:
    """Maintain a table of user sessions."""
    return activity.SessionsJob(
        _read_view_stream(spark, args), args.output, _options(args)
    )


def parse_args(argv: Sequence[str] | None = None) -> Arguments:
    """Parse command-line arguments."""
    parser = argparse.ArgumentParser(prog="hopboard", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function, options in COMMANDS.items():
        summary = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=summary,
            description=summary,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(command=function)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser.parse_args(argv)


def execute(spark: SparkSession, args: Arguments) -> None:
    """Run a parsed command in an existing session."""
    job = args.command(spark, args)
    if job is None:
        return
    if args.until == "stopped":
        job.run()
    elif args.until == "caught-up":
        job.catch_up()
    else:
        job.finish(rate_limited=True)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success or graceful shutdown, 1 on failure."""
    args = parse_args(argv)
    spark = build_session(f"hopboard {args.command.__name__}", dict(args.conf or []))
    try:
        execute(spark, args)
    except Exception:
        logging.exception("the job failed")
        return 1
    finally:
        spark.stop()
    return 0
