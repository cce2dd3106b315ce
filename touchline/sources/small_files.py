"""Write, list and read many small partitions on a mounted file system directly from executor tasks.

On such a file system, Spark's writer spawns a process for every file and directory and commits them
sequentially, and its reader holds the entire file listing in one process. With a partition for each
day of each season, this overhead far exceeds the cost of processing the rows. The layout used here
matches Spark's, so each can read the other's output.
"""

import errno
import os
import re
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import csv
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
    to_csv,
    to_json,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.schemas import FOLDER_COLUMNS, REQUIRED_COLUMNS, ColumnTypes, to_ddl
from touchline.session import get_parallelism
from touchline.sources.batches import read_files_batched, group_consecutive_rows
from touchline.sources.objects import repartition_by_size
from touchline.workspace import materialize

# Spark's placeholder for a null or empty partition value, and the characters it escapes in paths.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

_FILE_EXTENSIONS = {
    "parquet": "snappy.parquet",
    "csv": "csv",
    "json": "json",
    "text": "txt",
}
_STAGED_FILE_SCHEMA = pa.schema(
    [("_key", pa.string()), ("file", pa.string()), ("holds", pa.string())]
)
_ENTRIES_PER_BATCH = 10_000
_BATCHES_PER_ROW_GROUP = 8
# Below this row count, dictionary encoding and column statistics cost more than they save.
_PLAIN_ENCODING_MAX_ROWS = 500
_LINE_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class SmallFileStore:
    """A partitioned table at `root`, which must be mounted at the same path on every executor."""

    root: str
    by: Sequence[str]
    file_format: str
    options: Mapping[str, str]

    def key(self) -> Column:
        """Return the slash-separated partition key. Only the last value may contain a slash."""
        return concat_ws(
            "/", *(expr(f"coalesce(string({name}), '')") for name in self.by)
        )

    def top_keys(self) -> list[str]:
        """Return the keys of the top-level partitions."""
        entries = (name.partition("=") for name in _list_directory(self.root))
        return [
            _decode_partition_value(value)
            for column, _, value in entries
            if column == self.by[0]
        ]

    def listing(self, keys_df: DataFrame) -> DataFrame:
        """List each data file's partition values, `path` and `size_bytes`, given distinct keys."""
        columns = {
            **dict.fromkeys(self.by, "string"),
            "path": "string",
            "size_bytes": "bigint",
        }
        schema = StructType.fromDDL(to_ddl(columns))
        arrow_schema = to_arrow_schema(schema)

        def walk_partition(path: str, values: list[str]) -> Iterator[tuple]:
            for name in _list_directory(path):
                if len(values) < len(self.by):
                    column, _, value = name.partition("=")
                    if column == self.by[len(values)]:
                        yield from walk_partition(
                            f"{path}/{name}", [*values, _decode_partition_value(value)]
                        )
                elif not name.startswith((".", "_")) and os.path.isfile(
                    file_path := f"{path}/{name}"
                ):
                    yield *values, file_path, os.path.getsize(file_path)

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for key in (
                key for batch in batches for key in batch.column(0).to_pylist()
            ):
                yield from walk_partition(
                    f"{self.root}/{self._folder(key)}", self._values(key)
                )

        files_df = keys_df.repartition(
            get_parallelism(keys_df.sparkSession)
        ).mapInArrow(
            lambda batches: _to_record_batches(list_files(batches), arrow_schema),
            schema,
        )
        partition_casts = {
            name: col(name).try_cast(FOLDER_COLUMNS[name]) for name in self.by
        }
        return files_df.where("size_bytes > 0").withColumns(partition_casts)

    def read(self, files_df: DataFrame, columns: ColumnTypes) -> DataFrame:
        """Read `columns` from the listed files, along with the partition columns."""
        if self.file_format == "parquet":
            return self._read(
                files_df,
                columns,
                lambda path: _read_parquet_batches(path, list(columns)),
            )
        if self.file_format == "csv":
            string_columns = dict.fromkeys(columns, "string")
            raw_df = self._read(
                files_df,
                string_columns,
                lambda path: _read_csv_batches(path, list(columns)),
            )
            return raw_df.withColumns(
                {n: col(n).try_cast(dtype) for n, dtype in columns.items()}
            )
        lines_df = self._read(files_df, {"line": "binary"}, _read_line_batches)
        line = col("line").cast("string")
        if self.file_format == "text":
            return lines_df.select(*self.by, line.alias(*columns))
        parsed = from_json(line, to_ddl(columns), dict(self.options))
        return (
            lines_df.where(line.rlike(r"\S"))
            .withColumn("row", parsed)
            .select(*self.by, "row.*")
        )

    def lacking(self, files_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
        """Return the partition and name (`lacking`) of each column missing from a Parquet file."""

        def find_missing_columns(path: str) -> Iterator[pa.RecordBatch]:
            with pq.ParquetFile(path) as file:
                missing = set(column_names) - set(file.schema_arrow.names)
                if missing and file.metadata.num_rows:
                    yield pa.record_batch({"lacking": sorted(missing)})

        return self._read(files_df, {"lacking": "string"}, find_missing_columns)

    def append(self, rows: DataFrame) -> None:
        """Append `rows` as new files, publishing them only after all have been staged."""
        with self._draft() as staging_dir:
            self._publish(
                self._stage(rows, staging_dir), staging_dir, f"part-{uuid.uuid4().hex}"
            )

    def replace(self, rows: DataFrame, overwrite: Callable[[DataFrame], None]) -> None:
        """Overwrite each partition in `rows` with one atomic rename, after staging all files.

        A single rename can create a partition or replace its only file. Rows for existing
        partitions that need more than that fall back to `overwrite`.
        """
        with self._draft() as staging_dir:
            self._renew(self._stage(rows, staging_dir), staging_dir, rows, overwrite)

    def copy(
        self,
        files_df: DataFrame,
        columns: ColumnTypes,
        overwrite: Callable[[DataFrame], None],
    ) -> None:
        """Like `replace`, but copy another table's files, each listed with its target partition."""

        def copy_files(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
            source_paths = (
                file for batch in batches for file in batch["path"].to_pylist()
            )
            for index, source_path in enumerate(source_paths):
                yield shutil.copyfile(source_path, f"{path}-{index}")

        files_df = repartition_by_size(files_df)
        with self._draft() as staging_dir:
            staged_df = self._stage_files(files_df, ["path"], staging_dir, copy_files)
            self._renew(
                staged_df,
                staging_dir,
                files_df,
                lambda df: overwrite(self.read(df, columns)),
            )

    def _renew(
        self,
        staged_df: DataFrame,
        staging_dir: str,
        rows: DataFrame,
        overwrite: Callable[[DataFrame], None],
    ) -> None:
        """Publish partitions that need one rename and pass the remaining `rows` to `overwrite`."""
        if os.path.exists(self.root):
            is_atomic = expr(
                "holds = 'nothing' OR holds = 'one file' AND size(files) = 1"
            )
            fallback_keys = materialize(staged_df.where(~is_atomic).select("_key"))
            if fallback_keys.count:
                overwrite(
                    rows.join(
                        fallback_keys.for_join(), self.key() == col("_key"), "semi"
                    )
                )
            staged_df = staged_df.where(is_atomic)
        self._publish(staged_df, staging_dir, "part")

    def _read(
        self,
        files_df: DataFrame,
        columns: ColumnTypes,
        read_file: Callable[[str], Iterable[pa.RecordBatch]],
    ) -> DataFrame:
        schema = StructType.fromDDL(
            to_ddl({**{n: FOLDER_COLUMNS[n] for n in self.by}, **columns})
        )
        arrow_schema = to_arrow_schema(schema)
        return repartition_by_size(files_df).mapInArrow(
            lambda batches: read_files_batched(
                batches, lambda file: read_file(file["path"]), arrow_schema
            ),
            schema,
        )

    @contextmanager
    def _draft(self) -> Iterator[str]:
        """Yield a temporary staging directory next to the table for a single write."""
        parent, name = os.path.split(self.root)
        staging_dir = f"{parent}/_{name}-{uuid.uuid4().hex}"
        os.makedirs(staging_dir)
        try:
            yield staging_dir
        finally:
            shutil.rmtree(staging_dir, ignore_errors=True)

    def _stage(self, rows: DataFrame, staging_dir: str) -> DataFrame:
        """Stage `rows` in the table's format via `_stage_files`, one file per partition per task."""
        data_columns = [name for name in rows.columns if name not in self.by]
        payload_columns, header = data_columns, ""
        if self.file_format == "csv":
            payload_columns = [to_csv(struct(*data_columns), dict(self.options))]
            header = ",".join(f'"{name}"' for name in data_columns) + "\n"
        elif self.file_format == "json":
            payload_columns = [to_json(struct(*data_columns), dict(self.options))]
        if self.file_format != "parquet":
            payload_columns = [
                concat_ws("", *payload_columns, lit("\n")).cast("binary").alias("line")
            ]

        def write_file(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
            if self.file_format == "parquet":
                _write_parquet(path, batches)
            else:
                _write_lines(path, header, batches)
            yield path

        return self._stage_files(rows, payload_columns, staging_dir, write_file)

    def _stage_files(
        self,
        rows: DataFrame,
        payload_columns: Sequence[Column | str],
        staging_dir: str,
        write_files: Callable[[str, Iterator[pa.RecordBatch]], Iterable[str]],
    ) -> DataFrame:
        """Stage files and return each partition's new `files` and existing contents (`holds`).

        `write_files` takes an unused path and one partition's `payload_columns`, and yields the
        paths it writes. Files from failed task attempts are excluded from the result.
        """
        partition_states = {(): "nothing", (self._file_name("part", 0),): "one file"}

        def write_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            attempt_id = uuid.uuid4().hex
            os.mkdir(f"{staging_dir}/{attempt_id}")
            max_name_bytes = os.pathconf(staging_dir, "PC_NAME_MAX")
            for index, (key, partition_batches) in enumerate(
                group_consecutive_rows(batches, "_key")
            ):
                partition_dir = self._folder(key)
                if (
                    "\0" in partition_dir
                    or len(os.fsencode(os.path.basename(partition_dir)))
                    > max_name_bytes
                ):
                    raise OSError(f"No folder can be named {partition_dir}.")
                state = partition_states.get(
                    tuple(_list_directory(f"{self.root}/{partition_dir}")), "more"
                )
                for path in write_files(
                    f"{staging_dir}/{attempt_id}/{index}", partition_batches
                ):
                    yield key, path.removeprefix(f"{staging_dir}/"), state

        keyed_df = rows.sortWithinPartitions(*self.by).select(
            self.key().alias("_key"), *payload_columns
        )
        written_df = keyed_df.mapInArrow(
            lambda batches: _to_record_batches(
                write_partitions(batches), _STAGED_FILE_SCHEMA
            ),
            to_ddl(dict.fromkeys(_STAGED_FILE_SCHEMA.names, "string")),
        )
        return (
            materialize(written_df)
            .rows.repartition(get_parallelism(rows.sparkSession), "_key")
            .groupBy("_key")
            .agg(
                sort_array(collect_list("file")).alias("files"),
                F.max("holds").alias("holds"),
            )
        )

    def _publish(self, staged_df: DataFrame, staging_dir: str, prefix: str) -> None:
        """Move staged files into the table. New partitions and new tables appear atomically."""
        root = self.root if os.path.exists(self.root) else f"{staging_dir}/table"
        os.makedirs(root, exist_ok=True)

        def move_files(target_dir: str, files: list[str]) -> None:
            for index, file in enumerate(files):
                _move_idempotently(
                    f"{staging_dir}/{file}",
                    f"{target_dir}/{self._file_name(prefix, index)}",
                )

        def publish_partitions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    partition_dir = self._folder(row["_key"])
                    if len(row["files"]) == 1 or row["holds"] != "nothing":
                        move_files(f"{root}/{partition_dir}", row["files"])
                    elif not _list_directory(f"{root}/{partition_dir}"):
                        move_files(f"{staging_dir}/parts/{partition_dir}", row["files"])
                        _move_idempotently(
                            f"{staging_dir}/parts/{partition_dir}",
                            f"{root}/{partition_dir}",
                        )
                yield batch.select(["_key"])

        staged_df.mapInArrow(publish_partitions, "_key string").write.format(
            "noop"
        ).mode("append").save()
        if root != self.root:
            os.rename(root, self.root)
        staged_df.sparkSession.catalog.refreshByPath(f"file:{self.root}")

    def _values(self, key: str) -> list[str]:
        return key.split("/", len(self.by) - 1)

    def _folder(self, key: str) -> str:
        escaped = (
            _PARTITION_ESCAPE_PATTERN.sub(lambda m: f"%{ord(m[0]):02X}", value)
            for value in self._values(key)
        )
        return "/".join(
            f"{name}={value or _HIVE_DEFAULT_PARTITION}"
            for name, value in zip(self.by, escaped)
        )

    def _file_name(self, prefix: str, index: int) -> str:
        return f"{prefix}-{index:05d}.{_FILE_EXTENSIONS[self.file_format]}"


def _decode_partition_value(value: str) -> str:
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)


def _list_directory(directory: str) -> list[str]:
    """List a directory, returning an empty list if it does not exist or its name is invalid."""
    try:
        return [] if "\0" in directory else os.listdir(directory)
    except OSError as error:
        if error.errno not in (errno.ENOENT, errno.ENOTDIR, errno.ENAMETOOLONG):
            raise
        return []


def _move_idempotently(source: str, target: str) -> None:
    """Move `source` to `target`, unless a previous task attempt already moved it."""
    os.makedirs(os.path.dirname(target), exist_ok=True)
    try:
        os.replace(source, target)
    except FileNotFoundError:
        if not os.path.exists(target):
            raise


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _ENTRIES_PER_BATCH):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def _write_parquet(path: str, batches: Iterator[pa.RecordBatch]) -> None:
    row_groups = map(pa.Table.from_batches, batched(batches, _BATCHES_PER_ROW_GROUP))
    first_group = next(row_groups)
    options = {}
    if first_group.num_rows < _PLAIN_ENCODING_MAX_ROWS:
        # Missing-column detection relies on statistics for the required columns.
        options = {"use_dictionary": False, "write_statistics": REQUIRED_COLUMNS}
    with (
        pa.output_stream(path, compression=None, buffer_size=1 << 16) as sink,
        pq.ParquetWriter(
            sink, first_group.schema, store_schema=False, **options
        ) as writer,
    ):
        writer.write_table(first_group)
        for row_group in row_groups:
            writer.write_table(row_group)


def _write_lines(path: str, header: str, batches: Iterator[pa.RecordBatch]) -> None:
    with open(path, "wb") as file:
        file.write(header.encode())
        for batch in batches:
            file.write(b"".join(batch["line"].to_pylist()))


def _read_parquet_batches(
    path: str, column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    with pa.OSFile(path) as source:
        file = pq.ParquetFile(
            source, pre_buffer=False, coerce_int96_timestamp_unit="us"
        )
        yield from file.iter_batches(columns=column_names, use_threads=False)


def _read_csv_batches(path: str, column_names: list[str]) -> list[pa.RecordBatch]:
    with pa.OSFile(path) as source:
        return csv.read_csv(
            source,
            csv.ReadOptions(
                use_threads=False,
                block_size=source.size() + 1,
                skip_rows=1,
                column_names=column_names,
            ),
            csv.ParseOptions(newlines_in_values=True),
            csv.ConvertOptions(
                check_utf8=False,
                column_types=dict.fromkeys(column_names, pa.string()),
                null_values=[""],
                strings_can_be_null=True,
            ),
        ).to_batches()


def _read_line_batches(path: str) -> Iterator[pa.RecordBatch]:
    with open(path, "rb") as file:
        while lines := file.readlines(_LINE_BYTES_PER_BATCH):
            stripped_lines = pa.array(
                [line.removesuffix(b"\n") for line in lines], pa.binary()
            )
            yield pa.record_batch([stripped_lines], names=["line"])
