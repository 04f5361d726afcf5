"""File operations not covered by the DataFrame API, for any Hadoop file system Spark is configured to use."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_JOB_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folders(spark: SparkSession, *paths: str) -> None:
    """Create folders and their parents if they do not exist."""
    for path in paths:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named folder under ``parent`` and delete it on exit."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    make_folders(spark, path)
    try:
        yield path
    finally:
        remove_owned_path(spark, path)


@contextmanager
def own_staging(spark: SparkSession) -> Iterator[None]:
    """Use an isolated staging folder for writes within this context.

    By default every job stages in ``_temporary/0``, so an append would also commit files left by a killed job.
    """
    spark.conf.set(_JOB_ATTEMPT_ID_KEY, 1 + uuid.uuid4().int % 2**30)
    try:
        yield
    finally:
        spark.conf.unset(_JOB_ATTEMPT_ID_KEY)


def remove_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path the caller created in this run. Never use this on a path the caller was given."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def modified_at(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds, according to the file system's clock."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob. Intended for date partition folders, not data files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the base name of the lexicographically last glob match, or ``None`` if nothing matches."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Fails if the file already exists."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within its file system, creating parent folders as needed. Never overwrites the target."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
