"""Tests for the shuffle size and task parallelism of jobs."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import desc

from hopboard.models.recommendations import page_recommendations
from hopboard.operators.ranking import (
    LEADERBOARD_KEY,
    leaderboard_order,
    most_visited_pages,
    top_k,
)
from hopboard.operators.windows import Hopping, page_stats
from hopboard.plans import daily_loads, leaderboards, pages, summaries, window_stats
from hopboard.plans.common import read_valid_views
from hopboard.session import SMALL_TASK_BYTES, session_settings
from hopboard.storage import materialize
from tests.expected import assert_matches_sql, collect_rows
from tests.logs import make_change, view, write_logs

NUM_VIEWS = 12_000


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    rng = random.Random(1)
    views = [
        view(
            n,
            n // 5,
            f"u{rng.randrange(300)}",
            f"p{rng.randrange(200)}",
            rng.randrange(60_000),
        )
        for n in range(NUM_VIEWS)
    ]
    changes = [
        make_change(n, -100, f"u{n}", ["FEMALE", "MALE"][n % 2]) for n in range(300)
    ]
    return write_logs(tmp_path_factory.mktemp("busy"), views, changes)


def measure_shuffle_bytes(spark, job, data_dir):
    """Run the job and return its result and the shuffle bytes written per page view."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    result = materialize(job(spark, data_dir))
    return (
        result,
        sum(path.stat().st_size for path in list_shuffle_files() - files_before)
        / NUM_VIEWS,
    )


def measure_max_stage_tasks(spark, job, data_dir, monkeypatch):
    """Return the job's result and maximum tasks per stage, using a 16 KB advisory partition size for small tasks."""
    monkeypatch.setitem(
        SMALL_TASK_BYTES, "spark.sql.adaptive.advisoryPartitionSizeInBytes", 16_000
    )
    tracker = spark.sparkContext.statusTracker()
    jobs_before = set(tracker.getJobIdsForGroup())
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        result = materialize(job(spark, data_dir))
    stage_ids = {
        stage_id
        for job_id in set(tracker.getJobIdsForGroup()) - jobs_before
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return result, max(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


def test_hour_long_hopping_windows_do_not_multiply_shuffle_size(spark, busy_dir):
    leaderboards_df, bytes_per_view = measure_shuffle_bytes(
        spark, leaderboards.top_pages_by_reach, busy_dir
    )
    assert_matches_sql(leaderboards_df, busy_dir, leaderboards.TOP_PAGES_BY_REACH_SQL)
    assert bytes_per_view < 100


def test_reach_ranking_when_window_size_is_not_multiple_of_hop(spark, odd_dir):
    views = read_valid_views(spark, odd_dir)
    windows = Hopping(50, 15)
    expected = top_k(
        page_stats(views, windows),
        LEADERBOARD_KEY,
        [desc("unique_users"), *leaderboard_order()],
        2,
    )
    assert Counter(collect_rows(most_visited_pages(views, windows, 2))) == Counter(
        collect_rows(expected)
    )


def test_user_sets_are_not_shuffled_once_per_window(spark, busy_dir):
    user_sets, bytes_per_view = measure_shuffle_bytes(
        spark, window_stats.window_user_sets, busy_dir
    )
    assert_matches_sql(user_sets, busy_dir, window_stats.USER_SETS_SQL)
    assert bytes_per_view < 60


def test_recommendations_do_not_shuffle_unaggregated_votes(spark, tmp_path):
    rng = random.Random(2)
    views = [
        view(n, n // 5, f"u{n // 12}", f"p{rng.randrange(1000)}")
        for n in range(NUM_VIEWS)
    ]
    data_dir = write_logs(
        tmp_path, [*views, view(NUM_VIEWS, 100_000, "u0", "next day")], []
    )
    recommendations, bytes_per_view = measure_shuffle_bytes(
        spark, page_recommendations, data_dir
    )
    assert recommendations.count() == 1000 * 10
    assert bytes_per_view < 250


def test_large_load_uses_more_tasks_than_session_shuffle_partitions(
    spark, busy_dir, monkeypatch
):
    leaderboards_df, max_tasks = measure_max_stage_tasks(
        spark, daily_loads.top_pages_incremental_load, busy_dir, monkeypatch
    )
    assert_matches_sql(leaderboards_df, busy_dir, daily_loads.LOADED_LEADERBOARDS_SQL)
    assert max_tasks > 8


def test_running_totals_shuffle_each_view_about_once(spark, busy_dir):
    updates, bytes_per_view = measure_shuffle_bytes(
        spark, window_stats.window_stats_updates, busy_dir
    )
    assert_matches_sql(updates, busy_dir, window_stats.STATS_UPDATES_SQL)
    assert bytes_per_view < 60


def test_leaderboard_documents_rank_and_count_pages_in_one_shuffle(spark, busy_dir):
    documents, bytes_per_view = measure_shuffle_bytes(
        spark, leaderboards.leaderboard_documents, busy_dir
    )
    assert_matches_sql(documents, busy_dir, leaderboards.LEADERBOARD_DOCUMENTS_SQL)
    assert bytes_per_view < 155


def test_heavy_hitters_prune_unused_columns_before_join(spark, busy_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        heavy_hitters, bytes_per_view = measure_shuffle_bytes(
            spark, summaries.heavy_pages_approx, busy_dir
        )
    assert_matches_sql(heavy_hitters, busy_dir, summaries.HEAVY_HITTERS_SQL)
    assert bytes_per_view < 30


def test_large_audiences_use_more_tasks_than_session_shuffle_partitions(
    spark, busy_dir, monkeypatch
):
    affinities, max_tasks = measure_max_stage_tasks(
        spark, pages.page_gender_affinity, busy_dir, monkeypatch
    )
    assert_matches_sql(affinities, busy_dir, pages.GENDER_AFFINITY_SQL)
    assert max_tasks > 8
