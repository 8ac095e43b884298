"""Test log reading and the behaviour of sinks under retries and interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, to_date

from hopboard.schemas import CHANGE_LOG_SCHEMA
from hopboard.sinks import tables
from hopboard.sinks.folders import BatchLog, InterstageLog, replace_output
from hopboard.sinks.tables import MergeKey, Table
from hopboard.sources.logs import AVRO_FILE_FORMAT, read_log
from hopboard.storage import (
    get_checkpoint_root,
    materialize,
    create_scratch_path,
    temporary_steps,
)
from tests.expected import collect_rows
from tests.logs import USERS, make_df

MONDAY, TUESDAY = "2024-01-01", "2024-01-02"


def entries(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, rows))} AS t(day, key, revision)"
    ).coalesce(1)


@pytest.mark.parametrize("file_format", ["parquet", "avro"])
def test_read_log_resolves_columns_by_name_and_rejects_missing_fields(
    spark, tmp_path, file_format
):
    changes_df = make_df(spark, USERS, CHANGE_LOG_SCHEMA)
    variants = {
        "wider": changes_df.select(
            lit(1).alias("extra"), *reversed(changes_df.columns)
        ),
        "narrower": changes_df.drop("ts").withColumn(
            "profile", col("profile").dropFields("gender")
        ),
    }
    for name, df in variants.items():
        df.write.save(
            str(tmp_path / name),
            AVRO_FILE_FORMAT if file_format == "avro" else file_format,
        )

    assert sorted(
        collect_rows(
            read_log(spark, str(tmp_path / "wider"), CHANGE_LOG_SCHEMA, file_format)
        )
    ) == collect_rows(changes_df)
    with pytest.raises(ValueError, match="ts, profile.gender"):
        read_log(spark, str(tmp_path / "narrower"), CHANGE_LOG_SCHEMA, file_format)


def test_scratch_paths_are_unique_and_under_checkpoint_root(spark):
    first_path = create_scratch_path(spark, "test")
    second_path = create_scratch_path(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(get_checkpoint_root(spark))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_batch_log_append_is_idempotent_per_batch_id(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    log.append(spark.range(2), 0)
    assert log.append(spark.range(9), 0).count() == 2
    log.append(spark.range(1))
    assert log.batches() == [0, 1]
    assert sorted(collect_rows(log.read())) == [(0,), (0,), (1,)]


def test_interstage_log_retains_batches_until_consumer_commits(spark, tmp_path):
    log = InterstageLog(spark, str(tmp_path))
    for batch_id in range(2):
        log.append(spark.range(1), batch_id)
    for consumer_progress, expected_batches in (
        (5, [0, 1]),
        (5, [0, 1]),
        (6, [0, 1]),
        (7, [1]),
    ):
        log.release(consumer_progress)
        assert log.batches() == expected_batches


def test_replace_output_exposes_only_latest_data_and_retains_old_files(spark, tmp_path):
    for row_count in (5, 2):
        replace_output(spark.range(row_count).coalesce(1), str(tmp_path))
    assert collect_rows(spark.read.parquet(str(tmp_path)), "id") == [(0,), (1,)]
    assert pq.read_table(tmp_path)["id"].to_pylist() == [0, 1]
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


def test_temporary_steps_deletes_only_files_materialized_in_scope(spark):
    retained_files = materialize(spark.range(1).coalesce(1)).inputFiles()
    with temporary_steps():
        temp_files = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert [
        Path(file.removeprefix("file:")).exists()
        for file in retained_files + temp_files
    ] == [True, False]


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"))
    table = Table(spark, str(tmp_path / "table"))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "if(id = 3, raise_error('lost'), id) AS id"
    )
    for sink, write in ((log, log.append), (table, table.replace)):
        write(spark.range(1), 0)
        with pytest.raises(Exception, match="lost"):
            write(failing_df, 1)
        assert collect_rows(sink.read()) == [(0,)]
        assert write(spark.range(3), 1).count() == 3


def test_replace_overwrites_only_given_date_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), to_date("day"))
    assert table.read() is None
    table.replace(entries(spark, (MONDAY, "a", 0), (TUESDAY, "b", 0)), source="first")
    table.replace(entries(spark, (MONDAY, "a", 0)).limit(0), dates=[MONDAY])
    assert collect_rows(table.read(), "key") == [("b",)]
    assert collect_rows(table.read([MONDAY], before=1), "key") == [("a",)]
    assert table.notes(before=1) == {"source": "first"}


def test_upserts_are_merged_and_old_files_vacuumed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "PIECES_PER_MERGE", 3)
    table = Table(spark, str(tmp_path), to_date("day"), MergeKey(["key"]))
    for version in range(12):
        table.upsert(
            entries(
                spark, (MONDAY, "always", version), (MONDAY, f"k{version % 5}", version)
            ),
            version,
        )
        table.vacuum()
    table.upsert(entries(spark, (MONDAY, "retried", 11)), 11)

    current_df = Table(spark, str(tmp_path)).read()
    expected = [("always", 11), ("k0", 10), ("k1", 11), ("k2", 7), ("k3", 8), ("k4", 9)]
    assert sorted(collect_rows(current_df, "key", "revision")) == expected
    assert table.versions() == [10, 11]
    assert len(list(tmp_path.rglob("*.parquet"))) <= 5
    with pytest.raises(ValueError, match="past version"):
        table.upsert(current_df, 3)


def test_files_from_previous_run_are_listed_but_not_vacuumed(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(spark.range(1))
    previous_run_files = set(tmp_path.rglob("*"))
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    table.replace(spark.range(3))
    table.vacuum(keep=1)

    assert previous_run_files <= set(tmp_path.rglob("*"))
    assert [
        Path(directory) in previous_run_files for directory in table.leftovers()
    ] == [True]
    assert table.read().count() == 3
