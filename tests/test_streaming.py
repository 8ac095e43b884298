"""Test streaming behaviour not visible in final results: timing, late data, restarts, retries and shutdown."""

import re
import threading
from collections import Counter
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from hopboard.operators.profiles import enrich_stream
from hopboard.operators.windows import MINUTELY
from hopboard.plans.leaderboards import TOP_PAGES_SQL
from hopboard.schemas import CHANGE_LOG_SCHEMA
from hopboard.session import session_settings, get_state_partition_count
from hopboard.sinks.tables import Table
from hopboard.streaming import landing
from hopboard.streaming.job import StreamJob, StreamOptions
from hopboard.streaming.revisions import (
    PageStatsJob,
    RevisedTopPagesJob,
    top_pages_revised_stream,
)
from tests.disk import list_shuffle_files
from tests.expected import assert_matches_sql, collect_rows
from tests.logs import DAY, USERS, Inbox, timestamp_at, make_change, make_df, view

UNBOUNDED_LATENESS_OPTIONS = StreamOptions(lateness=None)
MINUTELY_OPTIONS = replace(UNBOUNDED_LATENESS_OPTIONS, windows=MINUTELY)
ENTRY_COLUMNS = ["pageid", "total_viewtime", "unique_users"]


@pytest.fixture
def views(spark, tmp_path):
    return Inbox(spark, tmp_path / "views")


@pytest.fixture
def changes(spark, tmp_path):
    return Inbox(spark, tmp_path / "changes", CHANGE_LOG_SCHEMA)


@pytest.fixture
def kept(spark, views):
    return enrich_stream(views.stream(), make_df(spark, USERS, CHANGE_LOG_SCHEMA))


@pytest.fixture
def home(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def catch_up_with_crash(monkeypatch):
    """Return a runner that crashes each stage once between batch write and commit, restarting the job until it catches up."""

    def run(build_job):
        def add_crashing_stage(job, name, stream_df, sink, *stage_args):
            def write_and_crash(batch_df, batch_id):
                sink(batch_df, batch_id)
                if name not in crashed_stages:
                    crashed_stages.add(name)
                    raise ConnectionError("the machine is gone")

            stages.add(name)
            original_add_stage(job, name, stream_df, write_and_crash, *stage_args)

        original_add_stage = StreamJob.add_stage
        stages = set()
        crashed_stages = set()
        while not stages or crashed_stages < stages:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="the machine is gone"
            ):
                patch.setattr(StreamJob, "add_stage", add_crashing_stage)
                build_job().catch_up()
        build_job().catch_up()

    return run


def test_revisions_evict_and_restore_top_pages(views, kept, home, catch_up_with_crash):
    def build_job():
        return RevisedTopPagesJob(
            kept, home, replace(MINUTELY_OPTIONS, top=2, interval=0)
        )

    def read_leaderboard(gender="FEMALE"):
        leaderboard_df = build_job().top_pages.read().filter(col("gender") == gender)
        return collect_rows(leaderboard_df.orderBy("rank"), *ENTRY_COLUMNS, "revision")

    views.add(
        view(1, 5, "u1", "p1", 15),
        view(2, 6, "u2", "p2", 20),
        view(3, 7, "u2", "p3"),
        view(4, 7, "u3", "m"),
    )
    build_job().catch_up()
    assert read_leaderboard() == [("p2", 20, 1, 0), ("p1", 15, 1, 0)]

    views.add(view(5, 8, "u1", "p3", 30), view(6, 8, "u2", "p3", 0))
    catch_up_with_crash(build_job)
    assert read_leaderboard() == [("p3", 31, 2, 1), ("p2", 20, 1, 1)]

    views.add(view(7, 9, "u2", "p2", -19))
    build_job().catch_up()
    assert read_leaderboard() == [("p3", 31, 2, 2), ("p1", 15, 1, 2)]
    assert read_leaderboard("MALE") == [("m", 1, 1, 0)]


def test_state_update_does_not_leak_shuffle_files(spark, views, kept, home):
    job = PageStatsJob(kept, home, MINUTELY_OPTIONS)
    views.add(view(1, 5, "u1", "p", 10))
    shuffle_files_before = list_shuffle_files(spark)
    job.catch_up()
    assert collect_rows(job.page_stats.read(), *ENTRY_COLUMNS) == [("p", 10, 1)]
    assert not list_shuffle_files(spark) - shuffle_files_before


def test_ranking_is_published_at_most_once_per_interval(views, kept, home):
    def run_and_get_total(now, *events, final=False):
        job = RevisedTopPagesJob(
            kept, home, replace(MINUTELY_OPTIONS, zone="Asia/Tokyo"), clock=lambda: now
        )
        for event in events:
            views.add(event)
        job.finish() if final else job.catch_up()
        [(key, total)] = collect_rows(
            job.top_pages.read(), "message_key", "total_viewtime"
        )
        assert key == "2024-10-26T09:00:00:FEMALE"
        return total

    assert run_and_get_total(1000, view(1, 5, "u1", "p", 1)) == 1
    assert run_and_get_total(1059, view(2, 5, "u1", "p", 10)) == 1
    assert run_and_get_total(1060) == 11
    assert run_and_get_total(1061, view(3, 5, "u1", "p", 100), final=True) == 111


def test_only_changed_windows_are_updated_and_printed(spark, views, kept, home, capsys):
    job = PageStatsJob(kept, home, replace(UNBOUNDED_LATENESS_OPTIONS, console_rows=20))
    for event in (view(1, 5, "u1", "a page", 1), view(2, 45, "u2", "a page", 10)):
        views.add(event)
        job.catch_up()
        assert capsys.readouterr().out.count("a page") == 6
    stats = Counter(
        collect_rows(
            job.page_stats.read(), "total_viewtime", "unique_users", "revision"
        )
    )
    assert stats == {(1, 1, 0): 4, (11, 2, 1): 2, (10, 1, 1): 4}
    assert spark.read.load(f"{home}/checkpoints/stats", "statestore").count() == 2


def test_user_has_one_state_row_per_window_group_and_counts_once_per_window(
    spark, views, kept, home, catch_up_with_crash
):
    def build_job():
        return PageStatsJob(kept, home, UNBOUNDED_LATENESS_OPTIONS)

    views.add(view(1, 5, "u1", "p", 1), view(2, 6, "u1", "p", 1))
    build_job().catch_up()
    views.add(view(3, 25, "u1", "p", 10), view(4, 15, "u2", "p", 100))
    catch_up_with_crash(build_job)
    stats = collect_rows(
        build_job().page_stats.read().orderBy("window_start"),
        "total_viewtime",
        "unique_users",
    )
    assert stats == [(2, 1), (102, 2), *[(112, 2)] * 4, (110, 2), (10, 1)]
    assert (
        spark.read.load(f"{home}/checkpoints/stats", "statestore", operatorId=1).count()
        == 4
    )


def test_user_is_not_double_counted_after_clock_moves_backward(
    views, kept, home, tmp_path, monkeypatch
):
    views.add(view(1, 5, "u1", "p", 1))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="division by zero"
    ):
        patch.setattr(Table, "upsert", lambda *_: 1 / 0)
        PageStatsJob(kept, home, UNBOUNDED_LATENESS_OPTIONS).catch_up()
    # Edit the offset log so the first batch is retried with a timestamp in the year 2255.
    offset_file = tmp_path / "job/checkpoints/stats/offsets/0"
    offset_file.write_text(
        re.sub(r'(?<="batchTimestampMs":)\d+', str(9 * 10**12), offset_file.read_text())
    )
    offset_file.with_name(".0.crc").unlink(missing_ok=True)

    job = PageStatsJob(kept, home, UNBOUNDED_LATENESS_OPTIONS)
    job.catch_up()
    views.add(view(2, 15, "u1", "p", 10))
    job.catch_up()
    assert Counter(collect_rows(job.page_stats.read(), *ENTRY_COLUMNS)) == {
        ("p", 1, 1): 1,
        ("p", 11, 1): 5,
        ("p", 10, 1): 1,
    }


def test_cluster_state_partition_count_uses_default_unless_configured():
    context = SimpleNamespace(master="yarn", defaultParallelism=2)
    assert (
        get_state_partition_count(SimpleNamespace(sparkContext=context, conf={})) == 48
    )
    assert (
        get_state_partition_count(
            SimpleNamespace(
                sparkContext=context, conf={"spark.sql.shuffle.partitions": "7"}
            )
        )
        == 7
    )


def test_stream_runs_on_cluster_with_default_settings(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("hopboard.session.is_local", lambda session: False)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        spark.conf.unset("spark.sql.shuffle.partitions")
        views_df = landing.pageviews_ingest_stream(spark, odd_dir)
    assert assert_matches_sql(views_df, odd_dir, landing.VALIDATED_VIEWS_SQL) > 0


def test_latest_revisions_match_full_recompute(spark, odd_dir, large_cluster):
    leaderboards_df = top_pages_revised_stream(spark, odd_dir)
    assert assert_matches_sql(leaderboards_df.drop("revision"), odd_dir, TOP_PAGES_SQL)
    revisions = set(collect_rows(leaderboards_df, "window_start", "gender", "revision"))
    assert len(revisions) == len({revision[:2] for revision in revisions})


def test_deduplicates_across_restarts(views, home, catch_up_with_crash):
    def build_job():
        return landing.DeduplicationJob(
            views.stream(), home, UNBOUNDED_LATENESS_OPTIONS
        )

    views.add(
        view(2, 0, None, "p"), view(1, 0, None, "p"), view(3, 400 * DAY, "u1", "p")
    )
    build_job().catch_up()
    views.add(view(4, 0, None, "p", received=400 * DAY), view(5, 0, "", "p"))
    catch_up_with_crash(build_job)
    assert sorted(collect_rows(build_job().views.read(), "log_offset")) == [
        (1,),
        (3,),
        (5,),
    ]


def test_out_of_order_change_does_not_restore_deleted_user(
    changes, home, catch_up_with_crash
):
    def build_job():
        return landing.UserTableJob(changes.stream(), home, UNBOUNDED_LATENESS_OPTIONS)

    changes.add(make_change(5, 0, "gone", None), make_change(6, 0, "here", "MALE"))
    build_job().catch_up()
    changes.add(
        make_change(1, 9, "gone", "MALE"),
        make_change(2, 9, "here", None),
        make_change(6, 0, "here", "MALE"),
    )
    catch_up_with_crash(build_job)
    users = collect_rows(
        build_job().users.read(), "record_key", "log_offset", "deleted"
    )
    assert sorted(users) == [("gone", 5, True), ("here", 6, False)]


def test_ingestion_resumes_and_partitions_by_date(views, home, tmp_path):
    for offset, event_time in ((1, -1), (3, 0)):
        views.add(
            view(offset, event_time, None, "p"),
            view(offset + 1, event_time, "u1", None),
        )
        job = landing.IngestJob(views.stream(), home, UNBOUNDED_LATENESS_OPTIONS)
        job.catch_up()
    assert sorted(collect_rows(job.read("views"), "log_offset")) == [(1,), (3,)]
    assert Counter(collect_rows(job.read("quarantine"), "status")) == {
        ("no_pageid",): 2
    }
    assert sorted(
        path.name[-2:] for path in tmp_path.glob("job/views/view_date=*")
    ) == ["25", "26"]


def test_run_stops_on_request_and_propagates_failures(spark, views, home):
    views.add(view(1, 0, "u1", "p"))
    stop_event = threading.Event()
    healthy_job = StreamJob(spark, home, UNBOUNDED_LATENESS_OPTIONS)
    failing_job = StreamJob(spark, home, UNBOUNDED_LATENESS_OPTIONS)
    healthy_job.add_stage(
        "healthy", views.stream(), lambda batch_df, batch_id: stop_event.set()
    )
    failing_job.add_stage("bystander", views.stream(), lambda batch_df, batch_id: None)
    failing_job.add_stage("failing", views.stream(), lambda batch_df, batch_id: 1 / 0)

    healthy_job.run(stop_event)
    with pytest.raises(StreamingQueryException, match="division by zero"):
        failing_job.run(threading.Event())
    assert not spark.streams.active
