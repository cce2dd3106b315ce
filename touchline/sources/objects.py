"""Distributed listing and reading of directory trees with many small files.

Spark's built-in file sources keep the full listing on the driver and skip empty files. Here, an
empty snapshot still determines the latest date, and a long-lived lake has too many files for a
single listing. `root` is a path or URI that Arrow's file systems can open on every executor.
"""

import math
import os
from collections.abc import Iterator
from itertools import batched
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from touchline.schemas import INPUT_TABLES, to_ddl
from touchline.session import get_parallelism, apply_runtime_defaults
from touchline.workspace import materialize

_LISTING_COLUMNS = INPUT_TABLES["lake_objects"]
_LISTING_ARROW_SCHEMA = pa.schema(
    [
        ("object_key", pa.string()),
        ("size_bytes", pa.int64()),
        ("last_modified", pa.timestamp("us", "UTC")),
        ("is_folder", pa.bool_()),
    ]
)
# Three levels reach the league partitions from a lake root, or the date partitions from a layer root.
_LISTING_FANOUT_DEPTH = 3
_ENTRIES_PER_BATCH = 10_000
_BODY_BYTES_PER_BATCH = 4 << 20
_BYTES_PER_TASK = 128 << 20
# Estimated cost of opening a file. Each task gets thousands of small files to amortize its startup.
_FILE_OPEN_COST_BYTES = 16 << 10


def list_objects(
    spark: SparkSession, root: str, prefix: str = "", include_dir_markers: bool = False
) -> DataFrame:
    """List the key, size and modification time of every file under `root/prefix`.

    Keys are relative to `root`. With `include_dir_markers`, empty directories are also listed,
    with a trailing slash and a null size. The top of the tree is expanded one level per stage,
    then the remaining subtrees are listed recursively in parallel.
    """
    # Tasks stream their entries, so using more tasks than cores would only add startup overhead.
    num_partitions = get_parallelism(apply_runtime_defaults(spark))
    schema = to_ddl({**_LISTING_COLUMNS, "is_folder": "boolean"})
    segments = [name for name in prefix.split("/") if name]
    entries_df = spark.range(1, numPartitions=1).select(
        lit("/".join(segments)).alias("object_key"), lit(True).alias("is_folder")
    )
    for _ in range(_LISTING_FANOUT_DEPTH):
        expanded_df = entries_df.mapInArrow(
            lambda batches: _expand_directories(batches, root, False), schema
        )
        entries_df = expanded_df.repartition(num_partitions, "object_key")
    listing_df = entries_df.mapInArrow(
        lambda batches: _expand_directories(batches, root, True), schema
    )
    objects_df = listing_df.withColumn(
        "object_key", expr("concat(object_key, IF(is_folder, '/', ''))")
    )
    return objects_df.where(lit(include_dir_markers) | ~col("is_folder")).select(
        *_LISTING_COLUMNS
    )


def repartition_by_size(objects_df: DataFrame) -> DataFrame:
    """Repartition a listing based on its total `size_bytes`, with at least one partition per core."""
    materialized = materialize(
        objects_df, work=zeroifnull(F.sum(col("size_bytes") + _FILE_OPEN_COST_BYTES))
    )
    num_partitions = max(
        get_parallelism(objects_df.sparkSession),
        math.ceil(materialized.metrics["work"] / _BYTES_PER_TASK),
    )
    return materialized.rows.repartition(num_partitions)


def with_bodies(objects_df: DataFrame, root: str) -> DataFrame:
    """Add each listed object's contents as a binary `body` column."""

    def read_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_filesystem(root)
        for batch in batches:
            bodies, buffered_bytes = [], 0
            for end, key in enumerate(batch["object_key"].to_pylist(), start=1):
                bodies.append(_read(file_system, f"{base_path}/{key}"))
                buffered_bytes += len(bodies[-1])
                if buffered_bytes >= _BODY_BYTES_PER_BATCH or end == batch.num_rows:
                    batch_slice = batch.slice(end - len(bodies), len(bodies))
                    yield batch_slice.append_column(
                        "body", pa.array(bodies, pa.binary())
                    )
                    bodies, buffered_bytes = [], 0

    schema = to_ddl({**dict(objects_df.dtypes), "body": "binary"})
    return repartition_by_size(objects_df).mapInArrow(read_bodies, schema)


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to an Arrow file system and a path within it."""
    uri = (
        root.replace("s3a://", "s3://", 1)
        if urlparse(root).scheme
        else os.path.abspath(root)
    )
    file_system, base_path = fs.FileSystem.from_uri(uri)
    return file_system, base_path.rstrip("/")


def _read(file_system: fs.FileSystem, path: str) -> bytes:
    with file_system.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _expand_directories(
    batches: Iterator[pa.RecordBatch], root: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_filesystem(root)

    def expand_entry(entry: dict) -> list[dict]:
        if not entry["is_folder"]:
            return [entry]
        dir_path = f"{base_path}/{entry['object_key']}".rstrip("/")
        selector = fs.FileSelector(dir_path, allow_not_found=True, recursive=recursive)
        return [
            {
                "object_key": info.path[len(base_path) + 1 :],
                "size_bytes": info.size,
                "last_modified": info.mtime,
                "is_folder": not info.is_file,
            }
            for info in file_system.get_file_info(selector)
        ] or [entry]

    entries = (
        child
        for batch in batches
        for row in batch.to_pylist()
        for child in expand_entry(row)
    )
    for chunk in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), _LISTING_ARROW_SCHEMA)
