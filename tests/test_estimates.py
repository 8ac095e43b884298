"""Compare approximate and iterative algorithms with exact results."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from hopboard.operators.pagerank import page_rank
from hopboard.operators.similarity import generate_candidate_pairs
from hopboard.operators.windows import approx_page_aggregation, page_stats
from hopboard.plans import navigation, summaries
from hopboard.plans.leaderboards import TOP_PAGES_SQL
from hopboard.plans.pages import STATS_ROLLUP_SQL, compute_stats_rollup
from hopboard.schemas import VIEW_LOG_SCHEMA
from hopboard.storage import materialize
from tests.expected import (
    assert_close_counts,
    expected_valid_views,
    read_rows,
    collect_rows,
    query_rows,
)
from tests.logs import make_df, view


def index_by_leading_columns(rows):
    return {row[:-1]: row[-1] for row in rows}


@pytest.fixture(scope="module")
def crowd(spark):
    """Return enriched views whose distinct user counts far exceed the sketch size."""
    return spark.range(240_000).selectExpr(
        "timestamp_seconds(1729987140 + id % 120) AS ts",
        "'FEMALE' AS gender",
        "concat('p', int(log2(1 + id % 61))) AS pageid",
        "id % 1009 * (id % 7) - 50 AS viewtime",
        "concat('u', id % 90001) AS userid",
    )


def test_approx_user_counts_are_within_tolerance_at_high_cardinality(crowd):
    estimates = index_by_leading_columns(
        collect_rows(approx_page_aggregation(crowd).result())
    )
    exact = index_by_leading_columns(collect_rows(page_stats(crowd)))
    assert max(exact.values()) > 30_000
    assert_close_counts(estimates, exact)


def test_reach_from_stored_summaries(spark, odd_dir):
    exact = query_rows(
        odd_dir,
        f"SELECT * EXCLUDE (gender, views) FROM ({STATS_ROLLUP_SQL}) WHERE gender IS NULL",
    )
    estimates = collect_rows(summaries.reach_rollup_approx(spark, odd_dir))
    assert_close_counts(
        index_by_leading_columns(estimates), index_by_leading_columns(exact)
    )


def test_high_cardinality_sketches_are_compact_and_mergeable(crowd):
    hourly_df = summaries.build_hourly_summaries(crowd)
    exact = collect_rows(
        compute_stats_rollup(crowd).filter("gender IS NULL").drop("gender", "views")
    )
    assert max(len(sketch) for sketch, in collect_rows(hourly_df, "audience")) < 5000
    assert_close_counts(
        index_by_leading_columns(
            collect_rows(summaries.estimate_reach_from_summaries(hourly_df))
        ),
        index_by_leading_columns(exact),
    )


def assert_quantiles(result_df, views):
    groups = defaultdict(list)
    for gender, page, viewtime in views:
        groups[gender, page].append(viewtime)
    rows = collect_rows(result_df)
    assert {row[:2]: row[2] for row in rows} == {
        group: len(viewtimes) for group, viewtimes in groups.items()
    }
    for gender, page, _, *estimates in rows:
        viewtimes = np.array(groups[gender, page])
        for quantile, estimate in zip(
            summaries.QUANTILES.values(), estimates, strict=True
        ):
            assert estimate in viewtimes
            assert (viewtimes < estimate).mean() <= quantile + 0.002
            assert (viewtimes <= estimate).mean() >= quantile - 0.002


def test_quantiles_of_small_and_large_groups(spark, odd_dir, crowd):
    valid_views = expected_valid_views(
        read_rows(odd_dir, "pageviews"), read_rows(odd_dir, "user_changes")
    )
    small_group_views = [
        (row["gender"], row["pageid"], row["viewtime"]) for row in valid_views
    ]
    assert_quantiles(
        summaries.viewtime_quantiles_approx(spark, odd_dir), small_group_views
    )
    assert_quantiles(
        summaries.estimate_viewtime_quantiles(crowd),
        collect_rows(crowd, "gender", "pageid", "viewtime"),
    )


def test_finds_heavy_hitter_at_one_percent_threshold_in_long_tail(spark):
    views_df = spark.range(50_000).selectExpr(
        "timestamp_seconds(0) AS ts",
        "'MALE' AS gender",
        "CASE WHEN id < 500 THEN 'heavy' WHEN id < 999 THEN 'nearly' ELSE string(id) END AS pageid",
        "3L AS viewtime",
    )
    assert collect_rows(summaries.find_heavy_hitters(views_df).drop("view_date")) == [
        ("MALE", "heavy", 1500, 150_000)
    ]


def assert_similar_pages(result_df, views):
    users_by_page = defaultdict(set)
    for row in views:
        if row["userid"] and row["pageid"] is not None:
            users_by_page[row["pageid"]].add(row["userid"])
    eligible_pages = sorted(
        (page, users) for page, users in users_by_page.items() if len(users) >= 10
    )
    pairs = [
        (p, q, len(a), len(b), len(a & b), len(a & b) / len(a | b))
        for (p, a), (q, b) in combinations(eligible_pages, 2)
    ]
    expected = {pair for pair in pairs if pair[-1] >= 0.5}
    actual = [tuple(row) for row in result_df.collect()]
    assert expected
    assert sorted(actual) == sorted(expected)


def test_similar_pages_match_exact_jaccard_on_sample_logs(spark, sample_dir):
    assert_similar_pages(
        navigation.similar_pages_approx(spark, sample_dir),
        read_rows(sample_dir, "pageviews"),
    )


def test_finds_pairs_at_similarity_threshold_with_crawler_traffic(spark, large_cluster):
    users_by_side = {"a": range(11), "b": range(4, 15)}
    visits = [
        (f"{n}{side}", f"u{n}-{user}")
        for n in range(60)
        for side, users in users_by_side.items()
        for user in users
    ]
    visits += [
        (page, user)
        for page in {page for page, _ in visits}
        for user in ("crawler", "crawler", "", None)
    ]
    views = [view(offset, 0, user, page) for offset, (page, user) in enumerate(visits)]
    assert_similar_pages(
        navigation.find_similar_pages(make_df(spark, views, VIEW_LOG_SCHEMA)), views
    )


def test_crawlers_generate_no_candidate_pairs(spark):
    member_expr = "if(id % 10 < 3, -(id % 10), if(id % 10 < 5, id div 20 * 20 + id % 10, id)) AS member"
    members_df = spark.range(40_000).selectExpr("id div 10 AS item", member_expr)
    assert generate_candidate_pairs(members_df, threshold=0.5, min_size=10).isEmpty()


def test_candidate_pairs_exclude_large_sets_sharing_few_rare_members(spark):
    rng = random.Random(1)
    member_sets = [rng.sample(range(1500), 200) for _ in range(30)]
    member_sets.append(member_sets[0][:134] + list(range(2000, 2066)))
    members_df = spark.createDataFrame(
        [(n, m) for n, members in enumerate(member_sets) for m in members],
        "item long, member long",
    )
    assert collect_rows(
        generate_candidate_pairs(members_df, threshold=0.5, min_size=10)
    ) == [(0, 30, 200, 200)]


def stationary_scores(nodes, edges):
    node_index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return pytest.approx(dict(zip(nodes, scores, strict=True)), rel=1e-7)


def test_page_importance_matches_stationary_distribution(spark, odd_dir, large_cluster):
    pages = list(
        {row["pageid"] for row in read_rows(odd_dir, "pageviews") if row["userid"]}
        - {None}
    )
    expected = stationary_scores(
        pages, query_rows(odd_dir, navigation.TRANSITION_COUNTS_SQL)
    )
    assert dict(navigation.page_importance(spark, odd_dir).collect()) == expected


def test_page_rank_converges_with_rank_sinks_dangling_and_isolated_nodes(spark):
    rng = random.Random(5)
    edges = [
        (rng.randrange(4, 20), rng.randrange(24), rng.randrange(1, 9))
        for _ in range(40)
    ] + [(0, 1, 1), (1, 0, 1)]
    edges_df = materialize(
        spark.createDataFrame(edges, "node long, target long, weight long")
    )
    assert dict(
        page_rank(spark.range(26).toDF("node"), edges_df).collect()
    ) == stationary_scores(range(26), edges)
