"""Helpers for inspecting the files a local Spark session writes to disk."""

from pathlib import Path


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir.getPath()).rglob("shuffle_*.data")
    }
