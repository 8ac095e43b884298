"""Utilities for shared file system paths and scratch space under the checkpoint directory."""

import copy
import json
import tempfile
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hopboard.session import is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"

_temporary_steps: ContextVar[list["OwnPath"]] = ContextVar("temporary_steps")


class SharedPath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        child = copy.copy(self)
        child._path = self._path_class(self._path, name)
        return child

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def make_folder(self) -> "SharedPath":
        self._system.mkdirs(self._path)
        return self

    def labels(self, column: str) -> list[str]:
        """Return the partition values of this directory's ``column=value`` entries, sorted lexicographically."""
        entries = self._system.globStatus((self / f"{column}=*")._path)
        return sorted(entry.getPath().getName().partition("=")[2] for entry in entries)

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def hide(self) -> None:
        """Rename this directory in place to an underscore-prefixed name that Parquet readers skip."""
        if not self._system.rename(
            self._path,
            self._path_class(self._path.getParent(), f"_replaced-{uuid4().hex}"),
        ):
            raise OSError(f"cannot rename {self}")

    def add_file(self, name: str, text: str) -> "OwnPath":
        """Atomically create a small file in this directory. Never overwrites an existing file."""
        staged_file = OwnPath(self, "_draft-")
        with closing(self._system.create(staged_file.path._path, False)) as stream:
            stream.write(text.encode())
        staged_file.publish_as(self / name)
        return staged_file


class OwnPath:
    """A randomly named file or directory owned by this run. Only owned paths are ever deleted."""

    def __init__(self, parent: SharedPath, prefix: str):
        self.name = f"{prefix}{uuid4().hex}"
        self.path = parent / self.name

    def __str__(self) -> str:
        return str(self.path)

    def child(self, name: str) -> "OwnPath":
        child = copy.copy(self)
        child.name, child.path = name, self.path / name
        return child

    def publish_as(self, target: SharedPath) -> None:
        """Commit the output by atomically renaming it to ``target``, which must not already exist."""
        if target.exists() or not self.path._system.rename(
            self.path._path, target._path
        ):
            raise FileExistsError(
                f"cannot publish {target}; is another job writing there?"
            )
        self.path = target

    def remove(self) -> None:
        self.path._system.delete(self.path._path, True)

    def remove_at_exit(self) -> None:
        self.path._system.deleteOnExit(self.path._path)


def require_same_settings(
    spark: SparkSession, job_dir: str, **settings: object
) -> None:
    """Save the settings that a job's state depends on, and raise if it is resumed with different ones."""
    job_path = SharedPath(spark, job_dir)
    requested_json = json.dumps(settings)
    if not (job_path / "settings.json").exists():
        job_path.add_file("settings.json", requested_json)
    elif (saved_json := (job_path / "settings.json").read_text()) != requested_json:
        raise ValueError(
            f"{job_dir} was written with the settings {saved_json}; use a new folder for {requested_json}"
        )


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hopboard-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> OwnPath:
    """Create a scratch directory under the checkpoint root that is deleted when the application exits."""
    scratch_dir = OwnPath(SharedPath(spark, get_checkpoint_root(spark)), f"{prefix}-")
    scratch_dir.path.make_folder()
    scratch_dir.remove_at_exit()
    return scratch_dir


def create_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Create a directory with :func:`create_scratch_dir` and return its path."""
    return str(create_scratch_dir(spark, prefix))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, based on the underlying files or cached blocks."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    The result has no lineage, survives executor loss, and has accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, "step")
    _temporary_steps.get([]).append(scratch_dir)
    path = f"{scratch_dir}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete data written by :func:`materialize` in this block when it exits, instead of at application exit.

    Yields a function that materializes a DataFrame in the enclosing scope, so that it outlives the block.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    token = _temporary_steps.set([])
    try:
        yield materialize_in_outer_scope
    finally:
        for scratch_dir in _temporary_steps.get():
            scratch_dir.remove()
        _temporary_steps.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lost cache blocks are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
