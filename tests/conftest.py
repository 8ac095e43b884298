import os

import pytest

from hopboard.operators import skew
from hopboard.session import build_session, session_settings
from tests.logs import make_edge_case_logs, write_logs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "hopboard-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # Inputs are tiny, so the JVM's optimizing compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
            "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=VFORK",
            # On a local filesystem, the default checkpoint file manager spawns several processes per file rename.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.useIdInClassName": "false",
            "spark.sql.maxPlanStringLength": "20000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "2",
            # A time zone with DST and a half-hour offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_logs(tmp_path_factory.mktemp("odd"), *make_edge_case_logs())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_logs(tmp_path_factory.mktemp("empty"), [], [])


@pytest.fixture
def large_cluster(spark, monkeypatch):
    """Force the code paths for large, skewed inputs: disable auto-broadcast and treat every frequent key as hot."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_SAMPLED_ROWS", 3)
    monkeypatch.setattr(skew, "task_count", lambda session: 40)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
