"""Test the state of stored tables after daily loads, restatement and erasure."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from hopboard.operators.profiles import build_profile_lookup
from hopboard.operators.windows import HOPPING_MINUTE, MINUTELY
from hopboard.plans.corrections import RestatableLeaderboards, ViewHistory
from hopboard.plans.daily_loads import (
    NET_USER_CHANGES_SQL,
    LeaderboardLoader,
    UserLoader,
    get_arrival_dates,
    users_daily_merge,
)
from hopboard.plans.leaderboards import TOP_PAGES_SQL
from hopboard.plans.users import CURRENT_PROFILES_SQL
from hopboard.schemas import CHANGE_LOG_SCHEMA, VIEW_LOG_SCHEMA
from hopboard.sinks.tables import Table
from hopboard.sources.logs import read_changes, read_views
from tests.expected import assert_matches_sql, collect_rows
from tests.logs import DAY, USERS, timestamp_at, make_change, make_df, view, write_logs


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def interrupt(*args):
    raise ConnectionError("the machine is gone")


def test_view_loads_apply_late_data_and_are_idempotent_and_resumable(
    spark, tmp_path, monkeypatch
):
    views = [
        view(1, 5, "u1", "a", 10),
        view(2, 6, "u1", "b", 7),
        view(3, 7, "u2", "b", 7, received=DAY),
        view(4, 2 * DAY, "u1", "c"),
    ]
    inputs = make_df(spark, views, VIEW_LOG_SCHEMA), build_profile_lookup(
        make_df(spark, USERS, CHANGE_LOG_SCHEMA)
    )
    first_day, second_day, third_day = (date(2024, 10, day) for day in (26, 27, 28))
    loader = LeaderboardLoader(spark, str(tmp_path), MINUTELY, top=1)
    columns = "pageid", "total_viewtime", "unique_users", "last_load"

    loader.load(*inputs, first_day)
    assert collect_rows(loader.read(), *columns) == [("a", 10, 1, first_day)]

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("hopboard.plans.daily_loads.rerank", interrupt)
        loader.load(*inputs, second_day)
    LeaderboardLoader(spark, str(tmp_path), MINUTELY, top=1).load(*inputs, third_day)
    assert sorted(collect_rows(loader.read(), *columns)) == [
        ("b", 14, 2, second_day),
        ("c", 1, 1, third_day),
    ]

    mtimes_before = get_file_mtimes(tmp_path)
    loader.load(*inputs, third_day)
    loader.load(*inputs, first_day)
    assert get_file_mtimes(tmp_path) == mtimes_before
    with pytest.raises(ValueError, match="past version"):
        loader.load(*inputs, date(2024, 10, 25))


def test_daily_user_loads_recover_from_failed_upsert(
    spark, odd_dir, tmp_path, monkeypatch
):
    changes_df = read_changes(spark, odd_dir)
    days = get_arrival_dates(changes_df)
    loader = UserLoader(spark, str(tmp_path))
    for day in days:
        if day == days[2]:
            with monkeypatch.context() as patch, pytest.raises(ConnectionError):
                patch.setattr(Table, "upsert", interrupt)
                loader.load(changes_df, day)
        else:
            loader.load(changes_df, day)

    mtimes_before = get_file_mtimes(tmp_path)
    loader.load(changes_df, days[-1])
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert assert_matches_sql(loader.net_changes(), odd_dir, NET_USER_CHANGES_SQL)
    assert assert_matches_sql(
        loader.read(), odd_dir, f"SELECT * EXCLUDE (ts) FROM ({CURRENT_PROFILES_SQL})"
    )


def test_daily_merge_loads_each_date_separately(spark, tmp_path):
    data_dir = write_logs(
        tmp_path, [], [make_change(day, day * DAY, "u1", f"G{day}") for day in range(4)]
    )
    assert (
        len(
            {
                Path(file).parent
                for file in users_daily_merge(spark, data_dir).inputFiles()
            }
        )
        == 4
    )


def test_restated_leaderboards_match_full_rebuild(spark, odd_dir, tmp_path):
    views_df = read_views(spark, odd_dir)
    changes_df = read_changes(spark, odd_dir)
    initial_changes_df = changes_df.filter(col("received_at") < timestamp_at(4 * DAY))
    leaderboards = RestatableLeaderboards(spark, str(tmp_path), HOPPING_MINUTE)
    leaderboards.publish(views_df, initial_changes_df)
    assert not leaderboards.restate(views_df, initial_changes_df, changes_df).isEmpty()
    assert leaderboards.restate(views_df, initial_changes_df, changes_df).isEmpty()
    assert assert_matches_sql(leaderboards.table.read(), odd_dir, TOP_PAGES_SQL)


def test_erasure_purges_deleted_users_from_all_files(spark, tmp_path):
    retained_views = [
        view(1, -1, "u2", "p"),
        view(2, 0, None, "p"),
        view(3, 0, "back", "p"),
        view(3, 0, "back", "p"),
    ]
    erased_views = [view(4, 0, "u1", "p"), view(5, 0, "", "p"), view(6, DAY, "u1", "p")]
    tombstones = [
        make_change(10 + n, 0, key, None)
        for n, key in enumerate(["u1", "", "back", None])
    ]
    changes_df = make_df(
        spark,
        [*USERS, *tombstones, make_change(20, 0, "back", "MALE")],
        CHANGE_LOG_SCHEMA,
    )
    history = ViewHistory(spark, str(tmp_path))
    history.store(make_df(spark, retained_views + erased_views, VIEW_LOG_SCHEMA))
    unaffected_partition = next(tmp_path.glob("*/date=2024-10-25"))
    unaffected_mtimes = get_file_mtimes(unaffected_partition)

    assert [row[1:] for row in sorted(collect_rows(history.erase(changes_df)))] == [
        (1, 0, 1, 0),
        (5, 2, 3, 2),
        (1, 1, 0, 1),
    ]
    stored_rows = [
        row
        for file in tmp_path.rglob("*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert Counter(tuple(row.values()) for row in stored_rows) == Counter(
        tuple(row.values()) for row in retained_views
    )
    assert get_file_mtimes(unaffected_partition) == unaffected_mtimes
    assert history.table.leftovers() == []

    mtimes_before = get_file_mtimes(tmp_path)
    assert set(collect_rows(history.erase(changes_df), "views_erased")) == {(0,)}
    assert get_file_mtimes(tmp_path) == mtimes_before
