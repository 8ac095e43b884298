"""Test reports against hand-calculated results for small input logs."""

from collections import Counter
from datetime import date

import pytest

from hopboard.plans import (
    board_analysis,
    cohorts,
    enrichment,
    lateness,
    leaderboards,
    messages,
    navigation,
    pages,
    users,
    window_stats,
)
from hopboard.plans.common import read_valid_views, write_scratch_table
from hopboard.schemas import MESSAGE_LOG_SCHEMA, REGISTRY_TABLE_SCHEMA
from tests.expected import collect_rows
from tests.logs import (
    DAY,
    HOUR,
    REGISTRY,
    timestamp_at,
    make_change,
    make_df,
    make_message,
    make_payload,
    make_profile,
    view,
    write_logs,
)

FRIDAY = date(2024, 10, 25)
SATURDAY = date(2024, 10, 26)
REGISTER_TIME_MILLIS = int(timestamp_at(-100).timestamp() * 1000)
# User u3's gender changes from X to M after their page view; u4 has no page views.
CHANGES = [
    make_change(
        n, -100, f"u{n}", make_profile(f"u{n}", gender, "r", REGISTER_TIME_MILLIS)
    )
    for n, gender in enumerate("FFXF", 1)
]
CHANGES += [
    make_change(9, HOUR, "u3", make_profile("u3", "M", "r", REGISTER_TIME_MILLIS))
]
# All views fall in the same six windows. The last view is late for all but the final window and ranks page b above page a.
VIEWS = [
    view(1, 1, "u1", "a", 10),
    view(2, 2, "u1", "b", 7),
    view(3, 3, "u2", "b", 2),
    view(4, 4, "u3", "a", 5),
]
VIEWS += [view(5, 5, "u2", "b", 4, received=55)]
WINDOWS = [
    (timestamp_at(start), timestamp_at(start + 60)) for start in range(-50, 10, 10)
]


def repeat_per_period(periods, *rows):
    return [(*period, *row) for period in periods for row in rows]


EXPECTED = {
    leaderboards.leaderboard_documents: repeat_per_period(
        WINDOWS,
        ("F", (("b", 13, 2), ("a", 10, 1)), 2, 23, 2),
        ("M", (("a", 5, 1),), 1, 5, 1),
    ),
    leaderboards.top_pages_by_region: [
        (timestamp_at(0), "r", "a", 15, 2, 1),
        (timestamp_at(0), "r", "b", 13, 2, 2),
    ],
    leaderboards.top_pages_by_reach: repeat_per_period(
        [
            (timestamp_at(-lookback), timestamp_at(HOUR - lookback))
            for lookback in range(0, HOUR, 60)
        ],
        *[("F", "b", 13, 2, 1), ("F", "a", 10, 1, 2), ("M", "a", 5, 1, 1)],
    ),
    board_analysis.leaderboard_moves: [
        move
        for gender, page, rank in (("F", "b", 1), ("F", "a", 2), ("M", "a", 1))
        for move in (
            (timestamp_at(0), gender, page, rank, None, "entered"),
            (timestamp_at(60), gender, page, None, rank, "left"),
        )
    ],
    board_analysis.leaderboard_streaks: [
        ("F", "b", timestamp_at(-50), timestamp_at(0), 6, 1, 6),
        ("F", "a", timestamp_at(-50), timestamp_at(0), 6, 2, 0),
        ("M", "a", timestamp_at(-50), timestamp_at(0), 6, 1, 6),
    ],
    board_analysis.leaderboard_gender_overlap: [
        (timestamp_at(0), "F", "M", 1, 0.5, False)
    ],
    board_analysis.leaderboard_dominant_viewers: [
        (timestamp_at(0), "F", "b", 1, 13, "u1", 7, 2),
        (timestamp_at(0), "F", "a", 2, 10, "u1", 10, 2),
        (timestamp_at(0), "M", "a", 1, 5, "u3", 5, 1),
    ],
    board_analysis.leaderboard_audience_overlap: [
        (SATURDAY, "F", "a", "b", 1, 2, 1, 0.5)
    ],
    lateness.leaderboard_late_corrections: repeat_per_period(
        WINDOWS[:5], ("F", "a", 1, 10, 2, 10), ("F", "b", 2, 9, 1, 13)
    ),
    enrichment.profile_drift_report: [
        (SATURDAY, "F", "F", 4, 23),
        (SATURDAY, "X", "M", 1, 5),
    ],
    messages.message_schema_usage: [
        ("pageview_messages", SATURDAY, "00000001", "s", 1, 5),
        ("user_messages", FRIDAY, "0000012C", "s", 300, 4),
        ("user_messages", SATURDAY, "0000012C", "s", 300, 1),
    ],
    navigation.page_transitions: [("a", "b", 1, 1.0, 1)],
    pages.page_stats_rollup: repeat_per_period(
        [("hour", timestamp_at(0)), ("day", timestamp_at(0)), ("all", None)],
        *[("F", "a", 1, 10, 1), ("F", "b", 3, 13, 2), ("M", "a", 1, 5, 1)],
        *[(None, "a", 2, 15, 2), (None, "b", 3, 13, 2)],
    ),
    pages.page_gender_affinity: [
        ("F", "a", 1, 1, 0.5, 0.625),
        ("F", "b", 3, 2, 1.0, 1.25),
        ("M", "a", 1, 1, 0.5, 2.5),
    ],
    users.user_profile_history: [
        *[
            (key, 1, timestamp_at(-100), None, REGISTER_TIME_MILLIS, key, "r", "F")
            for key in ("u1", "u2", "u4")
        ],
        (
            "u3",
            1,
            timestamp_at(-100),
            timestamp_at(HOUR),
            REGISTER_TIME_MILLIS,
            "u3",
            "r",
            "X",
        ),
        ("u3", 2, timestamp_at(HOUR), None, REGISTER_TIME_MILLIS, "u3", "r", "M"),
    ],
    users.audience_size_daily: [
        *[(FRIDAY, "F", "r", 3, 3), (FRIDAY, "X", "r", 1, 1)],
        *[(SATURDAY, "F", "r", 3, 3), (SATURDAY, "M", "r", 1, 1)],
    ],
    cohorts.signup_cohort_retention: [(FRIDAY, SATURDAY, 1, 4, 3, 0.75)],
    window_stats.window_traffic: repeat_per_period(WINDOWS, (5, 28, 3, 2)),
    window_stats.window_user_sets: repeat_per_period(
        WINDOWS,
        ("F", "a", 10, ("u1",)),
        ("F", "b", 13, ("u1", "u2")),
        ("M", "a", 5, ("u3",)),
    ),
    window_stats.window_stats_updates: [
        (offset, *window, *state)
        for window in WINDOWS
        for offset, *state in zip(
            range(1, 6),
            "FFFMF",
            "abbab",
            (10, 7, 9, 5, 13),
            (1, 1, 2, 1, 2),
            strict=True,
        )
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_logs(tmp_path_factory.mktemp("example"), VIEWS, CHANGES)


@pytest.mark.parametrize("report", EXPECTED)
def test_report_matches_expected_rows(spark, example_dir, report):
    assert Counter(collect_rows(report(spark, example_dir))) == Counter(
        EXPECTED[report]
    )


def test_audiences_are_stored_as_maps(spark, example_dir):
    audiences_df = write_scratch_table(
        window_stats.build_audience_records(read_valid_views(spark, example_dir)),
        "audiences",
    )
    assert [row["users"] for row in audiences_df.filter("pageid = 'b'").collect()] == [
        {"u1": True, "u2": True}
    ] * 6


def test_unused_schema_is_listed_with_zero_messages(spark):
    log_df = make_df(
        spark,
        [
            make_message(1, 0, make_payload(1)),
            make_message(2, 0, make_payload(7)),
            make_message(3, 0, None),
        ],
        MESSAGE_LOG_SCHEMA,
    )
    usage_df = messages.summarize_schema_usage(
        {"views": log_df}, make_df(spark, REGISTRY, REGISTRY_TABLE_SCHEMA)
    )
    assert dict(collect_rows(usage_df, "schema_id", "messages")) == {
        "00000001": 1,
        "00000007": 1,
        None: 1,
        "0000012C": 0,
    }


def test_cutoff_margin_is_gap_between_tenth_and_eleventh_pages(spark, tmp_path):
    data_dir = write_logs(
        tmp_path, [view(n, 0, "u1", f"p{n}", n * n) for n in range(1, 13)], CHANGES
    )
    margins = collect_rows(board_analysis.leaderboard_cut_margins(spark, data_dir))
    assert sorted(margins) == [(start, "F", "p3", "p2", 5) for start, _ in WINDOWS]


def test_returning_user_does_not_increase_cumulative_reach(spark, tmp_path):
    data_dir = write_logs(
        tmp_path,
        [view(1, 0, "u1", "a"), view(2, DAY, "u1", "a"), view(3, DAY, "u2", "a")],
        CHANGES,
    )
    reach = collect_rows(pages.page_cumulative_reach(spark, data_dir))
    assert sorted(reach) == [
        ("F", "a", timestamp_at(0), 1, 1, 1),
        ("F", "a", timestamp_at(DAY), 2, 1, 2),
    ]


def test_view_one_minute_late_requires_one_minute_grace_period(spark, tmp_path):
    data_dir = write_logs(
        tmp_path, [view(1, 65, "u1", "a"), view(2, 5, "u1", "a")], CHANGES
    )
    report = sorted(collect_rows(lateness.lateness_report(spark, data_dir)))
    assert report[:3] == [
        ("node", 0, 2, 6, 1, 0),
        ("node", 10, 2, 5, 0, 1),
        ("node", 60, 2, 0, 0, 0),
    ]
