"""Test that jobs without a reference SQL query handle empty input logs."""

import pytest

from hopboard.models import forecast, recommendations, segments
from hopboard.plans import (
    emissions,
    lateness,
    messages,
    navigation,
    summaries,
    users,
)
from hopboard.streaming import broker, revisions
from tests.logs import REGISTRY

JOBS_WITHOUT_SQL = [
    emissions.top_pages_emission_log,
    messages.pageview_messages_decode,
    messages.user_messages_latest,
    messages.top_pages_from_messages,
    navigation.page_importance,
    navigation.similar_pages_approx,
    summaries.reach_rollup_approx,
    summaries.viewtime_quantiles_approx,
    broker.top_pages_broker_stream,
    revisions.top_pages_revised_stream,
    forecast.page_views_forecast,
    recommendations.page_recommendations,
    segments.viewer_segments,
]


@pytest.mark.parametrize("job", [*JOBS_WITHOUT_SQL])
def test_empty_logs_return_no_rows_except_unused_schemas(spark, empty_dir, job):
    rows = job(spark, empty_dir).collect()
    if job is messages.message_schema_usage:
        assert [row["messages"] for row in rows] == [0] * len(REGISTRY)
    else:
        assert rows == []
