"""Compare the reconstructed emission log with a view-by-view timer simulation."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from hopboard.operators.profiles import enrich, build_profile_lookup
from hopboard.operators.ranking import top_k_at_each_step
from hopboard.plans.emissions import compute_buffered_emissions, top_pages_emission_log
from hopboard.schemas import CHANGE_LOG_SCHEMA, VIEW_LOG_SCHEMA
from hopboard.storage import materialize
from tests.expected import emissions, expected_valid_views, read_rows, collect_rows
from tests.logs import USERS, make_df, view


def assert_emission_log_matches(spark, data_dir):
    expected = emissions(
        expected_valid_views(
            read_rows(data_dir, "pageviews"), read_rows(data_dir, "user_changes")
        )
    )
    assert Counter(collect_rows(top_pages_emission_log(spark, data_dir))) == Counter(
        expected
    )


def test_emissions_match_reference_on_edge_case_logs_and_large_cluster(
    spark, odd_dir, large_cluster
):
    assert_emission_log_matches(spark, odd_dir)


def test_emissions_match_reference_on_sample_logs(spark, sample_dir):
    assert_emission_log_matches(spark, sample_dir)


@pytest.mark.parametrize("hold", [60, 15])
def test_out_of_order_views_trigger_chained_timers(spark, hold):
    rng = random.Random(hold)
    users = ["u1", "u2", "u3"]
    views = [
        view(
            n,
            n // 3 - rng.choice([0, rng.randrange(130)]),
            rng.choice(users),
            rng.choice("abcdef"),
            n % 9 - 3,
        )
        for n in range(600)
    ]
    enriched_df = materialize(
        enrich(
            make_df(spark, views, VIEW_LOG_SCHEMA),
            build_profile_lookup(make_df(spark, USERS, CHANGE_LOG_SCHEMA)),
        )
    )
    expected = emissions(
        expected_valid_views(views, USERS), top=3, hold=timedelta(seconds=hold)
    )
    assert Counter(
        collect_rows(compute_buffered_emissions(enriched_df, top=3, hold=hold))
    ) == Counter(expected)


def test_prunes_pages_that_cannot_reach_top_k_before_ranking(spark, monkeypatch):
    ranked_pages = set()

    def top_k_spy(versions_df, *args):
        ranked_pages.update(page for (page,) in collect_rows(versions_df, "pageid"))
        return top_k_at_each_step(versions_df, *args)

    monkeypatch.setattr("hopboard.plans.emissions.top_k_at_each_step", top_k_spy)
    views = [view(n, 0, "u1", f"p{n}", n) for n in range(100)] + [
        view(100, 1000, "u1", "later")
    ]
    views += [
        view(101, 0, "u2", "p99", -99),
        view(102, 0, "u2", "p5", 200),
        view(103, 0, "u2", "p6"),
    ]
    enriched_df = materialize(
        enrich(
            make_df(spark, views, VIEW_LOG_SCHEMA),
            build_profile_lookup(make_df(spark, USERS, CHANGE_LOG_SCHEMA)),
        )
    )
    assert Counter(
        collect_rows(compute_buffered_emissions(enriched_df, top=2))
    ) == Counter(emissions(expected_valid_views(views, USERS), top=2))
    assert ranked_pages == {"p99", "p98", "p97", "p5", "later"}
