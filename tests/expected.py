"""Independent reference implementations for expected results, using DuckDB and row-by-row Python."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow.parquet as pq

MINUTE = timedelta(seconds=60)
HOP = timedelta(seconds=10)
DAY = timedelta(days=1)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.11g}") if isinstance(value, float) else value


def collect_rows(df, *columns):
    """Collect a DataFrame as a list of tuples, with timestamps normalized to UTC."""
    return [
        _normalize_value(row)
        for row in df.select(*columns or "*").toArrow().to_pylist()
    ]


def query_arrow_table(data_dir, sql):
    with duckdb.connect() as connection:
        for table in (
            "pageviews",
            "user_changes",
            "pageview_messages",
            "user_messages",
            "writer_schemas",
        ):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def query_rows(data_dir, sql):
    return [
        _normalize_value(row) for row in query_arrow_table(data_dir, sql).to_pylist()
    ]


def assert_matches_sql(df, data_dir, sql):
    """Assert that column names and rows, including duplicates, match the SQL result, and return the row count."""
    expected = query_arrow_table(data_dir, sql)
    assert df.columns == expected.column_names
    assert Counter(collect_rows(df)) == Counter(
        map(_normalize_value, expected.to_pylist())
    )
    return expected.num_rows


def assert_close_counts(estimates, exact_counts):
    """Assert that approximate distinct counts are positive, mostly within 4% plus 1, and always within 10% plus 5."""
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - count), count) for key, count in exact_counts.items()
    ]
    assert min(estimates.values()) >= 1
    assert sum(error <= 0.04 * count + 1 for error, count in errors) >= 0.95 * len(
        errors
    )
    assert all(error <= 0.1 * count + 5 for error, count in errors)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def expected_valid_views(views, changes):
    latest_profiles = {
        row["record_key"]: row["profile"]
        for row in sorted(changes, key=lambda row: row["log_offset"])
    }
    joined = [
        row | latest_profiles[key]
        for row in views
        if latest_profiles.get(key := row["userid"] or "")
    ]
    return [
        row
        for row in joined
        if None not in (row["gender"], row["userid"], row["pageid"], row["viewtime"])
    ]


def expected_ranking(views, top=10):
    totals, users = Counter(), defaultdict(set)
    for row in views:
        totals[row["pageid"]] += row["viewtime"]
        users[row["pageid"]].add(row["userid"])
    top_pages = sorted(totals, key=lambda page: (-totals[page], page))[:top]
    return [
        (page, totals[page], len(users[page]), rank)
        for rank, page in enumerate(top_pages, 1)
    ]


def emissions(valid_views, top=10, hold=MINUTE):
    """Replay views in offset order through simulated event-time timers and return the emitted ranking rows."""
    by_offset = defaultdict(list)
    by_group = defaultdict(list)
    timers = {}
    emit_counts = Counter()
    output_rows = []
    for row in valid_views:
        by_offset[row["log_offset"]].append(row)

    def emit(groups):
        for group in groups:
            del timers[group]
            emit_counts[group] += 1
            output_rows.extend(
                (*group, emit_counts[group], *entry)
                for entry in expected_ranking(by_group[group], top)
            )

    stream_time = datetime.min.replace(tzinfo=UTC)
    for _, offset_rows in sorted(by_offset.items()):
        ts = offset_rows[0]["ts"]
        gender = offset_rows[0]["gender"]
        stream_time = max(stream_time, ts)
        latest_window_start = ts.replace(second=ts.second // 10 * 10, microsecond=0)
        for window_start in (latest_window_start - n_hops * HOP for n_hops in range(6)):
            if stream_time - window_start < DAY:
                by_group[window_start, gender] += offset_rows
                timers.setdefault((window_start, gender), ts + hold)
        emit([group for group, deadline in timers.items() if deadline <= stream_time])
    emit(list(timers))
    return output_rows
