"""Test the ML models for accuracy on a held-out day, data leakage and reproducibility."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from hopboard.models.forecast import page_views_forecast
from hopboard.models.recommendations import page_recommendations
from hopboard.models.segments import viewer_segments
from hopboard.session import session_settings
from tests.expected import read_rows, collect_rows
from tests.logs import DAY, HOUR, timestamp_at, make_edge_case_logs, view, write_logs


def split_off_last_day(views):
    last_day = max(row["ts"] for row in views).date()
    return [row for row in views if row["ts"].date() < last_day], [
        row for row in views if row["ts"].date() == last_day
    ]


def read_identified_views(data_dir):
    return [
        row
        for row in read_rows(data_dir, "pageviews")
        if row["userid"] and row["pageid"] is not None
    ]


def hour_of(row):
    return row["ts"].replace(minute=0, second=0, microsecond=0)


@pytest.fixture(scope="module")
def odd_dir_with_surge(tmp_path_factory):
    """Write the edge-case logs with a traffic spike at 05:00 on the last day."""
    views, changes = make_edge_case_logs()
    surge_views = [
        view(n, 2 * DAY + 5 * HOUR + n, f"u{n % 5}", ["p1", "new"][n % 2])
        for n in range(200)
    ]
    return write_logs(tmp_path_factory.mktemp("surge"), views + surge_views, changes)


def test_forecast_beats_naive_previous_hour_baseline(spark, larger_sample_dir):
    views = [
        row
        for row in read_rows(larger_sample_dir, "pageviews")
        if row["pageid"] is not None
    ]
    hourly_counts = Counter((row["pageid"], hour_of(row)) for row in views)
    rows = collect_rows(page_views_forecast(spark, larger_sample_dir))

    assert Counter(row[0] for row in rows) == {
        row["pageid"]: 24 for row in split_off_last_day(views)[0]
    }
    assert all(
        actual == hourly_counts[page, hour] and 0 <= predicted < np.inf
        for page, hour, actual, predicted in rows
    )
    naive_error = sum(
        (actual - hourly_counts[page, hour - timedelta(hours=1)]) ** 2
        for page, hour, actual, _ in rows
    )
    assert (
        sum((actual - predicted) ** 2 for _, _, actual, predicted in rows)
        < 0.9 * naive_error
    )


def test_forecast_has_no_leakage_from_target_hour_or_later(
    spark, odd_dir, odd_dir_with_surge, large_cluster
):
    baseline_forecast, surge_forecast = (
        {
            (page, hour): predicted
            for page, hour, _, predicted in collect_rows(
                page_views_forecast(spark, data_dir)
            )
        }
        for data_dir in (odd_dir, odd_dir_with_surge)
    )
    post_surge_key = "p1", timestamp_at(2 * DAY + 6 * HOUR)
    assert surge_forecast.pop(post_surge_key) != baseline_forecast.pop(post_surge_key)
    assert surge_forecast == pytest.approx(baseline_forecast)


def test_recommendations_beat_popularity_baseline(spark, larger_sample_dir):
    train_views, test_views = split_off_last_day(
        read_identified_views(larger_sample_dir)
    )
    train_pairs, test_pairs = (
        {(row["userid"], row["pageid"]) for row in rows}
        for rows in (train_views, test_views)
    )
    user_counts = Counter(page for _, page in train_pairs)
    popular_pages = sorted(user_counts, key=lambda page: (-user_counts[page], page))
    users = {user for user, _ in train_pairs}
    baseline = {
        (user, page)
        for user in users
        for page in [page for page in popular_pages if (user, page) not in train_pairs][
            :10
        ]
    }

    recommendations = set(
        collect_rows(page_recommendations(spark, larger_sample_dir), "userid", "pageid")
    )
    assert len(recommendations) == len(baseline)
    assert len(recommendations & test_pairs) > 1.5 * len(baseline & test_pairs)


def test_recommendations_are_complete_unseen_ranked_and_leakage_free(
    spark, odd_dir, odd_dir_with_surge, large_cluster
):
    rows = sorted(
        collect_rows(page_recommendations(spark, odd_dir)),
        key=lambda row: (-row[2], row[1]),
    )
    seen_by_user = defaultdict(set)
    for row in split_off_last_day(read_identified_views(odd_dir))[0]:
        seen_by_user[row["userid"]].add(row["pageid"])

    for user, seen_pages in seen_by_user.items():
        unseen_pages = set.union(*seen_by_user.values()) - seen_pages
        rank_by_page = {page: rank for userid, page, _, rank in rows if userid == user}
        assert rank_by_page.keys() <= unseen_pages
        assert list(rank_by_page.values()) == list(
            range(1, min(10, len(unseen_pages)) + 1)
        )
    assert Counter(
        collect_rows(page_recommendations(spark, odd_dir_with_surge))
    ) == Counter(rows)


@pytest.mark.parametrize("folder", ["odd_dir", "larger_sample_dir"])
def test_segments_converge_and_beat_view_count_quintile_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    views_by_user = defaultdict(list)
    for row in read_identified_views(data_dir):
        views_by_user[row["userid"]].append(row)
    rows = sorted(
        collect_rows(viewer_segments(spark, data_dir)), key=lambda row: (row[1], row[0])
    )
    assert {row[0]: row[1:4] for row in rows} == {
        user: (
            len(user_views),
            len({row["pageid"] for row in user_views}),
            len(set(map(hour_of, user_views))),
        )
        for user, user_views in views_by_user.items()
    }

    features = np.log1p([row[1:4] for row in rows])

    def compute_squared_distances(labels):
        centroid_distances = {
            label: ((features - features[labels == label].mean(axis=0)) ** 2).sum(
                axis=1
            )
            for label in set(labels)
        }
        return np.array(
            [centroid_distances[label][n] for n, label in enumerate(labels)]
        ), np.min(list(centroid_distances.values()), axis=0)

    segments = np.array([row[4] for row in rows])
    assigned_distances, nearest_distances = compute_squared_distances(segments)
    assert set(segments) <= set(range(5))
    assert (assigned_distances <= nearest_distances + 1e-9).mean() >= 0.99
    assert (
        assigned_distances.sum()
        <= compute_squared_distances(5 * np.arange(len(rows)) // len(rows))[0].sum()
    )


def test_segments_do_not_depend_on_partitioning(spark, sample_dir):
    expected = sorted(collect_rows(viewer_segments(spark, sample_dir)))
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"},
    ):
        assert sorted(collect_rows(viewer_segments(spark, sample_dir))) == expected


def test_models_handle_single_historical_view(spark, tmp_path):
    data_dir = write_logs(
        tmp_path, [view(1, 0, "u1", "p"), view(2, DAY, "u1", "p")], []
    )
    assert (
        page_views_forecast(spark, data_dir)
        .filter("predicted_views BETWEEN 0 AND 2")
        .count()
        == 24
    )
    assert page_recommendations(spark, data_dir).isEmpty()
    assert collect_rows(viewer_segments(spark, data_dir)) == [("u1", 2, 1, 2, 0)]
