"""Test the core leaderboard job on inputs small enough to verify by hand."""

from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hopboard.functions.clock import format_local_time
from hopboard.operators.profiles import enrich, enrich_asof, build_profile_lookup
from hopboard.operators.ranking import top_pages
from hopboard.operators.windows import HOPPING_MINUTE, MINUTELY, Hopping
from hopboard.plans import leaderboards
from hopboard.schemas import CHANGE_LOG_SCHEMA, VIEW_LOG_SCHEMA
from tests.expected import (
    assert_matches_sql,
    expected_valid_views,
    expected_ranking,
    collect_rows,
)
from tests.logs import (
    START,
    USERS,
    timestamp_at,
    make_change,
    make_df,
    make_profile,
    seconds_since_start,
    view,
)

ENTRY_COLUMNS = ["gender", "pageid", "total_viewtime", "unique_users", "rank"]


def build_leaderboards(spark, views, changes=USERS, windows=MINUTELY, top=10):
    enriched_df = enrich(
        make_df(spark, views, VIEW_LOG_SCHEMA),
        build_profile_lookup(make_df(spark, changes, CHANGE_LOG_SCHEMA)),
    )
    return top_pages(enriched_df, windows, top)


def make_sequential_views(*views):
    return [view(offset, *fields) for offset, fields in enumerate(views)]


def test_counts_views_in_six_windows_and_drops_unknown_users(spark):
    views = make_sequential_views(
        (5, "u1", "p1", 100),
        (12, "u2", "p1", 50),
        (15, "u1", "p1", 25),
        (20, "u1", "p2", 200),
        (30, "u3", "p1", 70),
        (40, "u9", "p1", 999),
        (45, None, "p1", 999),
        (60, "u2", "p2", 10),
    )
    window_ranges = [
        (-50, -50, "FEMALE", "p1", 100, 1, 1),
        (-40, -40, "FEMALE", "p1", 175, 2, 1),
        (-30, 0, "FEMALE", "p2", 200, 1, 1),
        (-30, 0, "FEMALE", "p1", 175, 2, 2),
        (10, 20, "FEMALE", "p2", 210, 2, 1),
        (10, 10, "FEMALE", "p1", 75, 2, 2),
        (30, 60, "FEMALE", "p2", 10, 1, 1),
        (-20, 30, "MALE", "p1", 70, 1, 1),
    ]
    expected = [
        (timestamp_at(t), timestamp_at(t + 60), *entry)
        for first, last, *entry in window_ranges
        for t in range(first, last + 1, 10)
    ]
    assert sorted(
        collect_rows(build_leaderboards(spark, views, windows=HOPPING_MINUTE))
    ) == sorted(expected)


def test_breaks_tie_at_top_k_cutoff_by_lowest_page_id(spark):
    viewtimes = [120, 110, 100, 90, 80, 70, 60, 50, 40, 30, 30, 10]
    views = make_sequential_views(
        *[(5, "u1", f"p{n:02}", viewtime) for n, viewtime in enumerate(viewtimes, 1)][
            ::-1
        ]
    )
    assert sorted(collect_rows(build_leaderboards(spark, views), "rank", "pageid")) == [
        (n, f"p{n:02}") for n in range(1, 11)
    ]


@pytest.mark.parametrize(
    ("views", "changes", "expected"),
    [
        pytest.param(
            [(0, "u1", "small", 1), (0, "u1", "wide", 3_000_000_000)],
            USERS,
            [("FEMALE", "small", 1, 1, 2), ("FEMALE", "wide", 3_000_000_000, 1, 1)],
            id="totals are compared in 64 bits",
        ),
        pytest.param(
            [(0, "k1", "c", 1), (0, "k2", "b:c", 2)],
            [make_change(1, 0, "k1", "a:b"), make_change(2, 0, "k2", "a")],
            [("a", "b:c", 2, 1, 1), ("a:b", "c", 1, 1, 1)],
            id="colons do not merge groups",
        ),
        pytest.param(
            [(0, None, "p", 1)],
            [
                make_change(1, 0, "", "OTHER"),
                make_change(2, 0, None, make_profile("nobody", "MALE")),
            ],
            [("OTHER", "p", 1, 1, 1)],
            id="anonymous views use the guest profile",
        ),
        pytest.param(
            [(0, "k1", "p", 1), (0, "k2", "p", 1)],
            [
                make_change(1, 0, "k1", make_profile("u1", "MALE")),
                make_change(2, 0, "k2", make_profile("u1", "MALE")),
            ],
            [("MALE", "p", 2, 1, 1)],
            id="accounts of one user count once",
        ),
        pytest.param(
            [
                (0, "u1", "p", 0),
                (0, "u2", "p", None),
                (0, "u5", None, 7),
                (0, "u3", "p", 7),
            ],
            [*USERS, make_change(9, 0, "u3", make_profile("u3", None))],
            [("FEMALE", "p", 0, 1, 1)],
            id="incomplete rows count for nothing",
        ),
    ],
)
def test_edge_cases(spark, views, changes, expected):
    assert (
        sorted(
            collect_rows(
                build_leaderboards(spark, make_sequential_views(*views), changes),
                *ENTRY_COLUMNS,
            )
        )
        == expected
    )


def test_sum_raises_on_64_bit_overflow(spark):
    with pytest.raises(Exception, match="overflow"):
        build_leaderboards(
            spark, make_sequential_views((0, "u1", "p", 2**63 - 1), (1, "u2", "p", 1))
        ).collect()


def test_enriches_with_latest_and_asof_profiles(spark):
    change_log = [
        (0, "u1", "FEMALE"),
        (0, "u2", "MALE"),
        (20, "u1", "OTHER"),
        (30, "u2", None),
        (40, "u3", "MALE"),
    ]
    changes_df = make_df(
        spark,
        [make_change(offset, *row) for offset, row in enumerate(change_log)],
        CHANGE_LOG_SCHEMA,
    )
    visits = [(10, "u1"), (25, "u1"), (25, "u2"), (35, "u2"), (35, "u3"), (40, "u3")]
    views_df = make_df(
        spark,
        make_sequential_views(*[(*visit, "p") for visit in visits]),
        VIEW_LOG_SCHEMA,
    )

    latest_df = enrich(views_df, build_profile_lookup(changes_df))
    asof_df = enrich_asof(views_df, changes_df)
    assert dict(collect_rows(latest_df, "log_offset", "gender")) == {
        0: "OTHER",
        1: "OTHER",
        4: "MALE",
        5: "MALE",
    }
    assert dict(collect_rows(asof_df, "log_offset", "gender")) == {
        0: "FEMALE",
        1: "OTHER",
        2: "MALE",
        5: "MALE",
    }


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=st.lists(
        st.tuples(
            st.integers(-200, 200).map(lambda half_seconds: half_seconds / 2),
            st.sampled_from(["u1", "u2", "u3"]),
            st.sampled_from("abcd"),
            st.integers(-3, 3),
        ),
        min_size=15,
        max_size=40,
    ),
    hop=st.integers(3, 20),
    extra=st.integers(0, 70),
    bundle=st.sampled_from([None, 1, 4]),
    around_epoch=st.booleans(),
)
def test_arbitrary_hopping_windows_match_brute_force(
    spark, rows, hop, extra, bundle, around_epoch
):
    window_size = hop + extra
    epoch_offset = -int(START.timestamp())
    views = make_sequential_views(
        *[(t + epoch_offset * around_epoch, *rest) for t, *rest in rows]
    )
    groups = defaultdict(list)
    for row in expected_valid_views(views, USERS):
        t = seconds_since_start(row["ts"])
        window_start = t - (t - epoch_offset) % hop
        while window_start + window_size > t:
            groups[
                timestamp_at(window_start),
                timestamp_at(window_start + window_size),
                row["gender"],
            ].append(row)
            window_start -= hop
    expected = [
        (*group, *entry)
        for group, group_rows in groups.items()
        for entry in expected_ranking(group_rows, 2)
    ]
    assert Counter(
        collect_rows(
            build_leaderboards(
                spark, views, windows=Hopping(window_size, hop, bundle), top=2
            )
        )
    ) == Counter(expected)


@pytest.mark.parametrize("shape", [(60, 0), (10, 60), (60, 10, 0)])
def test_rejects_invalid_window_parameters(shape):
    with pytest.raises(ValueError):
        Hopping(*shape)


def test_format_local_time_ignores_session_timezone_dst(spark):
    # 02:30 does not exist in the session time zone on the first date, and occurs twice in Berlin on the second.
    instants = [
        datetime(2024, *month_day_hour, 30, tzinfo=UTC)
        for month_day_hour in [(3, 10, 2), (10, 27, 0), (10, 27, 1)]
    ]
    timestamps_df = spark.createDataFrame(
        [(instant,) for instant in instants], "ts timestamp"
    )
    assert collect_rows(
        timestamps_df,
        format_local_time("ts").alias("utc"),
        format_local_time("ts", "Europe/Berlin").alias("local"),
    ) == [
        ("2024-03-10T02:30:00", "2024-03-10T03:30:00"),
        ("2024-10-27T00:30:00", "2024-10-27T02:30:00"),
        ("2024-10-27T01:30:00", "2024-10-27T02:30:00"),
    ]


def test_rebuild_overwrites_previous_results(spark, tmp_path):
    for page in ("old", "new"):
        inputs = make_df(spark, [view(1, 0, "u1", page)], VIEW_LOG_SCHEMA), make_df(
            spark, USERS, CHANGE_LOG_SCHEMA
        )
        leaderboards.rebuild_leaderboards(*inputs, str(tmp_path), MINUTELY)
    assert collect_rows(spark.read.parquet(str(tmp_path)), "pageid") == [("new",)]


def test_top_pages_match_sql_on_sample_logs(spark, sample_dir):
    assert assert_matches_sql(
        leaderboards.top_pages_replay(spark, sample_dir),
        sample_dir,
        leaderboards.TOP_PAGES_SQL,
    )


def test_plan_prunes_columns_and_applies_partial_top_k_before_shuffle(
    spark, sample_dir, capsys
):
    leaderboards.top_pages_daily(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "row_number(), 10, Partial" in plan
    assert (
        "ReadSchema: struct<ts:timestamp,viewtime:bigint,userid:string,pageid:string>"
        in plan
    )
    assert plan.count("Exchange hashpartitioning") == 4
    assert not any(
        node in plan for node in ("Python", "collect_", "SinglePartition", "NestedLoop")
    )
