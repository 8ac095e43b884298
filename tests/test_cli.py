"""Tests for the CLI, run both in-process and as a subprocess."""

import os
import shlex
import signal
import subprocess
import sys
import time
from pathlib import Path

import pytest

from hopboard import cli
from hopboard.plans.leaderboards import top_pages_replay
from hopboard.sinks.tables import Table
from hopboard.sources.logs import AVRO_FILE_FORMAT
from hopboard.streaming.job import StreamJob
from tests.expected import collect_rows
from tests.logs import USERS, Inbox, timestamp_at, make_change, view, write_logs

VIEWS = [view(1, 5, "u1", "a", 10), view(2, 6, "u2", "b", 20), view(3, 900, "u3", "c")]
FILE_STREAM_COMMANDS = [
    command for command, options in cli.COMMANDS.items() if "files-per-batch" in options
]
ROOT = Path(__file__).parent.parent


@pytest.fixture
def logs(tmp_path):
    write_logs(tmp_path, VIEWS, USERS)
    return f"--views {tmp_path}/pageviews.parquet --users {tmp_path}/user_changes.parquet --output {tmp_path}/out"


def run(spark, command_line):
    cli.execute(spark, cli.parse_args(shlex.split(command_line)))


def test_rebuild_applies_window_hop_and_top_options(spark, logs, tmp_path):
    run(spark, f"rebuild {logs} --window 30 --hop 15 --top 1")
    actual = collect_rows(
        spark.read.parquet(f"{tmp_path}/out").drop("run"), "window_start", "pageid"
    )
    assert sorted(actual) == [
        (timestamp_at(-15), "b"),
        (timestamp_at(0), "b"),
        (timestamp_at(885), "c"),
        (timestamp_at(900), "c"),
    ]


def test_stream_runs_to_completion_and_show_prints_output(
    spark, logs, tmp_path, capsys
):
    run(
        spark,
        f"stream {logs} --hop 60 --zone Asia/Tokyo --files-per-batch 1 --console-rows 0 --until finished",
    )
    run(spark, f"show --table {tmp_path}/out/top_pages")
    assert "2024-10-26T09:15:00:MALE" in capsys.readouterr().out


def test_backfill_includes_late_views_and_live_run_quarantines_them(spark, tmp_path):
    views = [
        view(1, 9000, "u1", "a"),
        view(2, 9001, "u1", "a"),
        view(3, 5, "u2", "late", received=9002),
    ]
    source = Inbox(spark, tmp_path / "files")
    for file_number, row in enumerate(views, 1):
        source.add(row)
        os.utime(
            source.folder / f"{file_number}.parquet", (time.time() + file_number,) * 2
        )
    command_line = f"stream --views {source.folder} --users {write_logs(tmp_path, views, USERS)}/user_changes.parquet"
    batch_df = top_pages_replay(spark, str(tmp_path))

    run(
        spark,
        f"{command_line} --files-per-batch 1 --output {tmp_path}/backlog --until finished",
    )
    streamed_df = spark.read.parquet(f"{tmp_path}/backlog/top_pages")
    assert sorted(collect_rows(streamed_df, *batch_df.columns)) == sorted(
        collect_rows(batch_df)
    )
    assert spark.read.parquet(f"{tmp_path}/backlog/late_views").isEmpty()

    run(
        spark,
        f"{command_line} --files-per-batch 1 --output {tmp_path}/live --until caught-up",
    )
    late_df = spark.read.parquet(f"{tmp_path}/live/late_views")
    assert collect_rows(late_df, "log_offset", "watermark_ms") == [
        (3, 1000 * timestamp_at(9000 - 60).timestamp())
    ]


def test_load_commands_populate_tables_for_date(spark, logs, tmp_path):
    run(spark, f"load-views {logs} --hop 60 --date 2024-10-26")
    run(
        spark,
        f"load-users --users {tmp_path}/user_changes.parquet --output {tmp_path}/out --date 2024-10-26",
    )
    assert [
        Table(spark, f"{tmp_path}/out/{name}").read().count()
        for name in ("top_pages", "users")
    ] == [3, 5]


def test_restate_writes_leaderboard_corrections(spark, logs, tmp_path):
    write_logs(tmp_path, VIEWS, [*USERS, make_change(9, 5000, "u3", None)])
    run(spark, f"restate {logs} --hop 60 --published-at 2024-10-26T01:00")
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/corrections"), "pageid", "new_rank"
    ) == [("c", None)]


def test_commands_accept_avro_messages_and_files(spark, logs, tmp_path):
    message_args = f"--views {tmp_path}/pageview_messages.parquet --users {tmp_path}/user_messages.parquet"
    run(
        spark,
        f"rebuild-from-messages {message_args} --schemas {tmp_path}/writer_schemas.parquet --output {tmp_path}/out",
    )
    assert spark.read.parquet(f"{tmp_path}/out/top_pages").count() == 18

    for log_name in ("views", "users"):
        spark.read.parquet(f"{tmp_path}/out/{log_name}/decoded").write.save(
            f"{tmp_path}/{log_name}", AVRO_FILE_FORMAT
        )
    file_args = f"--views {tmp_path}/views --users {tmp_path}/users"
    run(spark, f"export-avro {file_args} --output {tmp_path}/export")
    run(
        spark,
        f"stream-stats {file_args} --format avro --output {tmp_path}/stats --until caught-up",
    )
    assert spark.read.load(f"{tmp_path}/export", AVRO_FILE_FORMAT).count() == 18
    assert Table(spark, f"{tmp_path}/stats/page_stats").read().count() == 18


def test_report_writes_output(spark, logs, tmp_path):
    run(
        spark,
        f"report --name dropped_views_report --data {tmp_path} --output {tmp_path}/out",
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out").drop("run")) == [
        (timestamp_at(0), "kept", 3, 3, 31)
    ]


def test_erase_fails_while_files_from_previous_run_remain(spark, logs, tmp_path):
    run(spark, f"erase {logs}")
    write_logs(tmp_path, VIEWS, [*USERS, make_change(9, 0, "u1", None)])
    with pytest.raises(RuntimeError, match="date=2024-10-26"):
        run(spark, f"erase {logs}")
    assert sorted(
        collect_rows(Table(spark, f"{tmp_path}/out/views").read(), "userid")
    ) == [("u2",), ("u3",)]


@pytest.mark.parametrize("command", FILE_STREAM_COMMANDS)
def test_file_stream_command_builds_stream_job(spark, logs, command):
    tokens = shlex.split(logs)
    supported_args = [
        token
        for pair in zip(tokens[::2], tokens[1::2])
        if pair[0][2:] in cli.COMMANDS[command]
        for token in pair
    ]
    args = cli.parse_args([command.__name__.replace("_", "-"), *supported_args])
    assert isinstance(args.command(spark, args), StreamJob)


def launch_cli(command_line):
    command = [
        sys.executable,
        "-m",
        "hopboard",
        "--conf",
        "spark.ui.enabled=false",
        *shlex.split(command_line),
    ]
    return subprocess.Popen(command, cwd=ROOT)


def test_process_stops_cleanly_on_sigterm(logs, tmp_path):
    with launch_cli(
        f"stream-users --users {tmp_path}/user_changes.parquet --output {tmp_path}/out"
    ) as process:
        commit_file = tmp_path / "out/checkpoints/users/commits/0"
        deadline = time.monotonic() + 180
        while (
            not commit_file.exists()
            and process.poll() is None
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        process.send_signal(signal.SIGTERM)
        assert process.wait(60) == 0
        assert commit_file.exists()


def test_process_exits_non_zero_on_failure(tmp_path):
    with launch_cli(
        f"stream-users --users {tmp_path}/missing --output {tmp_path}/out"
    ) as process:
        assert process.wait(180) == 1
