"""File system operations that Spark's readers and writers do not provide."""

import re
import secrets
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Stop Hadoop's local file system from writing a checksum file per file. Other stores ignore these.
_NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def create_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer with the options shared by all lake tables.

    Each write stages its files under a random attempt ID. With Hadoop's fixed default, an append
    would also commit files staged by a killed run, duplicating those rows.
    """
    staging_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    return rows.write.options(**_NO_LOCAL_CHECKSUMS, **staging_options)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so that `path` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or Hadoop glob."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def find_first_file(spark: SparkSession, pattern: str) -> str | None:
    """Return the first non-hidden file found under a Hadoop glob, without listing the rest."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    for dir_status in file_system.globStatus(path) or []:
        file_iterator = file_system.listFiles(dir_status.getPath(), True)
        while file_iterator.hasNext():
            file_path = file_iterator.next().getPath()
            if not file_path.getName().startswith((".", "_")):
                return file_path.toString()
    return None


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return the local path of a location on a mounted file system, or `None` for other stores."""
    file_system, path = _resolve_hadoop_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. Raises `OSError` if `target` already exists or the rename fails."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not move {source} to {target}.")


def delete_commit(spark: SparkSession, commit: "Commit") -> None:
    """Delete a commit that this run wrote and no longer needs."""
    file_system, path = _resolve_hadoop_path(spark, commit.path)
    file_system.delete(path, True)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


@dataclass(frozen=True)
class Commit:
    """A numbered, immutable directory that is valid only once its success marker exists."""

    number: int
    kind: str
    path: str


def unique_commit_path(parent: str, number: int, kind: str) -> str:
    """Return a unique path for each attempt, so retries never collide with an aborted write."""
    return f"{parent}/{number:012d}-{kind}-{uuid.uuid4().hex}"


def write_commit(
    rows: DataFrame, parent: str, number: int, kind: str, by: str | None = None
) -> Commit:
    """Write `rows` as Parquet to a new commit, optionally partitioned on the column `by`."""
    path = unique_commit_path(parent, number, kind)
    writer = create_writer(rows).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(path, partitionBy=by)
    return Commit(number, kind, path)


def iter_commits(spark: SparkSession, parent: str, kind: str = "*") -> Iterator[Commit]:
    """Yield completed commits under `parent`, newest first. Success markers are checked lazily."""
    for path in reversed(glob(spark, f"{parent}/[0-9]*-{kind}-*")):
        if exists(spark, f"{path}/{SUCCESS_MARKER}"):
            number, commit_kind, _ = path.rpartition("/")[2].split("-")
            yield Commit(int(number), commit_kind, path)


def get_latest_commit(spark: SparkSession, parent: str) -> Commit | None:
    """Return the latest completed commit under `parent`, or `None` if there is none."""
    return next(iter_commits(spark, parent), None)


def next_commit_number(spark: SparkSession, parent: str) -> int:
    """Return the number after the latest completed commit under `parent`, or 0 if there is none."""
    latest_commit = get_latest_commit(spark, parent)
    return latest_commit.number + 1 if latest_commit else 0


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
