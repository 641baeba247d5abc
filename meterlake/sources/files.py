"""Path and directory utilities for any Hadoop-compatible file system available to the session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from meterlake.session import make_scratch_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories matching a glob pattern, or an empty list if there are none."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not make the folder {path}.")


def change_suffix(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename the Spark part files in a directory to use the suffix that downstream readers expect."""
    for path in glob_paths(spark, f"{directory}/part-*{old_suffix}"):
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        if not fs.rename(
            hadoop_path,
            _get_filesystem_and_path(spark, path.removesuffix(old_suffix) + new_suffix)[
                1
            ],
        ):
            raise OSError(f"Could not give {path} the ending {new_suffix}.")


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a unique temporary directory accessible to all executors, and delete it when the context exits."""
    path = make_scratch_path(spark, "working")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not make the new folder {path}.")
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
