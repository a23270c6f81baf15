"""Utilities for folders and small text files on the shared file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_WAREHOUSE_DIR_SETTING = "spark.sql.warehouse.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the intermediate data folder, which all executors share and which outlives them.

    Uses the session's checkpoint directory if set. Otherwise creates a folder in the warehouse
    directory that is deleted when the application exits.
    """
    sc = spark.sparkContext
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
        or _create_with_exit_cleanup(
            spark,
            f"{spark.conf.get(_WAREHOUSE_DIR_SETTING)}/tillhouse-{uuid.uuid4().hex}",
        )
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return qualify_path(spark, folder)


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder at a :func:`new_work_path` that is deleted when the application exits."""
    return _create_with_exit_cleanup(spark, new_work_path(spark, purpose))


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a folder at a :func:`new_work_path` and delete it when the ``with`` block exits."""
    path = new_work_path(spark, purpose)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def count_glob_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths in a folder that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    matches = fs.globStatus(hadoop_path)
    return 0 if matches is None else len(matches)


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. Raises ``FileExistsError`` if it already exists."""
    folder, _, name = path.rpartition("/")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, f"{folder}/_{name}-{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a text file written by :func:`write_text_atomic`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _create_with_exit_cleanup(spark: SparkSession, new_path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, new_path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return new_path


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
