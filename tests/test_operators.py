"""Test skew-aware operators against brute-force results and check how evenly they partition hot keys."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from hopboard.operators import ranking
from hopboard.operators.components import connected_components
from hopboard.operators.membership import KeyFilter, with_bloom_filter_flag
from hopboard.operators.ordered import SkewAwareWindow, join_asof
from hopboard.operators.skew import (
    JoinSalter,
    find_hot_keys,
    fits_broadcast,
    lookup_join,
    stable_row_hash,
)
from hopboard.session import session_settings
from hopboard.storage import materialize
from tests.expected import collect_rows


@pytest.fixture
def sixteen_tasks(spark):
    fixed_partition_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(
        spark, fixed_partition_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


def make_skewed_df(spark):
    return spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "id"
    )


def largest_partition_share(df):
    sizes = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_lookup_join_spreads_hot_key_across_partitions(spark, sixteen_tasks):
    facts_df = make_skewed_df(spark)
    joined_df = lookup_join(
        facts_df,
        spark.range(500).selectExpr("id AS key", "-id AS value"),
        ["key"],
        "left",
    )
    assert len(find_hot_keys(facts_df, ["key"])) == 1
    assert largest_partition_share(joined_df) < 0.15
    assert sorted(collect_rows(joined_df)) == sorted(
        (key, n, -key if key < 500 else None) for key, n in collect_rows(facts_df)
    )


def test_duplicate_rows_get_different_salts(spark, sixteen_tasks):
    duplicates_df = spark.range(20_000, numPartitions=16).select(lit(1).alias("key"))
    assert (
        JoinSalter(find_hot_keys(duplicates_df, ["key"]), ["key"])
        .spread(duplicates_df)
        .distinct()
        .count()
        >= 8
    )


def test_duplicate_rows_in_one_file_get_different_salts(spark, sixteen_tasks):
    duplicates_df = materialize(
        spark.range(20_000, numPartitions=1).select(lit(1).alias("key"))
    )
    salter = JoinSalter(find_hot_keys(duplicates_df, ["key"]), ["key"])
    assert (
        salter.spread(duplicates_df, col("_metadata.row_index")).distinct().count()
        >= 16
    )


def test_all_keys_above_per_task_share_are_hot_on_large_cluster(
    spark, large_cluster, monkeypatch
):
    monkeypatch.setattr("hopboard.operators.skew.task_count", lambda session: 5000)
    assert (
        len(find_hot_keys(spark.range(15_000).selectExpr("id % 1500 AS key"), ["key"]))
        == 1500
    )


def test_salts_are_independent_of_row_order(spark, sixteen_tasks):
    asc_df, desc_df = (
        materialize(
            spark.range(*range_args, numPartitions=1).selectExpr("id % 50 AS key")
        ).distinct()
        for range_args in ((0, 200, 1), (199, -1, -1))
    )
    assert sorted(collect_rows(asc_df, "key", stable_row_hash(asc_df))) == sorted(
        collect_rows(desc_df, "key", stable_row_hash(desc_df))
    )


def test_skew_aware_window_spreads_hot_key_across_partitions(spark, sixteen_tasks):
    df = make_skewed_df(spark)
    numbered_df = SkewAwareWindow(df, ["key"], ["id"]).running_sums(df, place=lit(1))
    assert largest_partition_share(numbered_df.filter("place > 0")) < 0.15
    assert sorted(collect_rows(numbered_df.filter("key = 0"), "id", "place")) == [
        (3 * n, n + 1) for n in range(30_000)
    ]


def test_each_hot_key_slice_gets_one_seed_row(spark, large_cluster, monkeypatch):
    monkeypatch.setattr("hopboard.operators.skew.task_count", lambda session: 500)
    df = spark.range(60_000).selectExpr("id % 3 AS key", "id", "1 AS _place")
    seed_rows = collect_rows(
        SkewAwareWindow(df, ["key"], ["id"])._seeds(
            df, {"place": (F.sum, lit(1))}, True
        ),
        "key",
        "_slice",
    )
    assert 1500 < len(seed_rows) == len(set(seed_rows)) < 2500


def test_key_filter_drops_most_unmatched_rows_before_shuffle(spark, large_cluster):
    with KeyFilter(spark.range(0, 100_000, 100)) as key_filter:
        assert (
            with_bloom_filter_flag(spark.range(100_000), key_filter.keys, ["id"])
            .filter("maybe")
            .count()
            < 5000
        )
        assert sorted(collect_rows(key_filter.narrow(spark.range(100_000)))) == [
            (n,) for n in range(0, 100_000, 100)
        ]


def test_only_tables_within_the_threshold_are_broadcast(spark):
    df = materialize(spark.range(50_000))
    assert fits_broadcast(df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10kb"}):
        assert not fits_broadcast(df)


@pytest.mark.parametrize("keys", [["key"], []])
def test_preceding_and_following_aggregates_match_brute_force(
    spark, large_cluster, keys
):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 9 + [None] * 4 + ["", f"k{n}"]),
            n,
            rng.choice([None, -4, 1, 9]),
        )
        for n in range(400)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, n long, value long"
    )
    window = SkewAwareWindow(df, keys, ["n"])
    value_col = col("value")
    aggregated_df = window.following(
        window.preceding(df, before=(F.sum, value_col)), after=(F.min, value_col)
    )

    expected = []
    for key, n, row_value in rows:
        group_rows = [
            (m, value)
            for other_key, m, value in rows
            if value is not None and (other_key == key or not keys)
        ]
        preceding = [value for m, value in group_rows if m < n]
        following = [value for m, value in group_rows if m > n]
        expected.append(
            (
                key,
                n,
                row_value,
                sum(preceding) if preceding else None,
                min(following, default=None),
            )
        )
    assert Counter(collect_rows(aggregated_df)) == Counter(expected)


def test_asof_join_matches_brute_force(spark, large_cluster):
    rng = random.Random(2)
    events = [(rng.choice("aaaabc"), rng.randrange(30)) for _ in range(200)] + [
        ("a", 15)
    ] * 100
    versions = [(rng.choice("aaab"), rng.randrange(5, 25), n, -n) for n in range(60)]
    joined_df = join_asof(
        spark.createDataFrame(events, "key string, time long"),
        spark.createDataFrame(
            versions + versions[:9], "key string, time long, past long, future long"
        ),
        "key",
        "time",
        "past",
        "future",
    )
    expected = [
        (
            key,
            time,
            max(
                (past for k, t, past, _ in versions if k == key and t <= time),
                default=None,
            ),
            min(
                (future for k, t, _, future in versions if k == key and t > time),
                default=None,
            ),
        )
        for key, time in events
    ]
    assert Counter(collect_rows(joined_df)) == Counter(expected)


def test_top_k_is_exact_for_large_k(spark):
    ranked_df = ranking.top_k(
        spark.range(9000).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 1500
    )
    assert sorted(collect_rows(ranked_df, "id", "rank")) == [
        (n, n // 2 + 1) for n in range(3000)
    ]


@pytest.mark.parametrize("steps_per_row", [4, 1024])
def test_top_k_at_each_step_matches_brute_force(spark, monkeypatch, steps_per_row):
    monkeypatch.setattr(ranking, "STEPS_PER_ROW", steps_per_row)
    rng = random.Random(3)
    rows = [
        (n % 2, rng.random(), *sorted(rng.sample(range(71), 2))) for n in range(120)
    ] + [(0, 0.0, 0, 70)]
    versions_df = spark.createDataFrame(
        rows, "key long, value double, first_step long, end_step long"
    )
    ranked_df = ranking.top_k_at_each_step(versions_df, ["key"], ["value"], 3, 70)

    expected = [
        (key, value, step, rank)
        for key in (0, 1)
        for step in range(70)
        for rank, value in enumerate(
            sorted(v for k, v, first, end in rows if k == key and first <= step < end)[
                :3
            ],
            1,
        )
    ]
    assert sorted(map(tuple, ranked_df.collect())) == sorted(expected)


def test_connected_components_of_long_chain_cycle_and_star(spark):
    chain = random.Random(4).sample(range(100, 300), 200)
    edges = [
        *zip(chain, chain[1:]),
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 1),
        (7, 7),
        *[(50, n) for n in range(20, 80)],
    ]
    expected = {
        **dict.fromkeys(range(101, 300), 100),
        2: 1,
        3: 1,
        **dict.fromkeys(range(21, 80), 20),
    }
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(collect_rows(components_df)) == sorted(expected.items())
