"""Tables partitioned by `league=/season=/dt=`, with partition-level reads and overwrites."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, lit, struct, xxhash64
from pyspark.sql.types import StructType

from touchline.errors import MissingInputError
from touchline.operators.sizing import broadcast_if_small
from touchline.schemas import (
    FOLDER_KEYS,
    FOLDER_COLUMNS,
    REQUIRED_COLUMNS,
    SEASON_KEYS,
    ColumnTypes,
    to_ddl,
)
from touchline.session import get_parallelism, get_max_listed_folders
from touchline.sources import files
from touchline.sources.gaps import with_missing_columns_from_pairs, with_missing_columns
from touchline.sources.scopes import Scope, Touched
from touchline.sources.small_files import SmallFileStore
from touchline.sources.tables import (
    read_parquet_as_stored,
    create_file_stream_reader,
    create_empty_df,
)
from touchline.workspace import materialize


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format and the options needed for a lossless write/read round trip."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
JSON = FileFormat("json", {"ignoreNullFields": "false", "ignoreCorruptFiles": "true"})
TEXT = FileFormat("text", {"lineSep": "\n"})
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "quoteAll": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
        "timeZone": "UTC",
    },
)
_BINARY_FILES = FileFormat("binaryFile")
_BINARY_FILE_COLUMNS = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


@dataclass(frozen=True)
class FolderTable:
    """A partitioned table that supports one writer at a time.

    `few_rows` marks tables whose partitions are tiny by design, such as samples. File open
    overhead dominates their cost, so writes use all cores regardless of data volume.
    `never_null` names a column that is non-null in every data row, which lets `replace` truncate
    a partition by writing a null placeholder row.
    If `arranged` is set, rows are written without repartitioning.

    On a mounted file system, a table partitioned by league is written through `SmallFileStore`,
    which also handles listing and reading when the scope spans many leagues.
    """

    spark: SparkSession
    path: str
    columns: ColumnTypes
    file_format: FileFormat = PARQUET
    by: Sequence[str] = tuple(FOLDER_KEYS)
    scope: Scope | Touched = Scope()
    few_rows: bool = False
    never_null: str | None = None
    arranged: bool = False

    def within(self, touched: Touched) -> "FolderTable":
        """Return a view of this table that lists and reads only the `touched` seasons."""
        return replace(self, scope=touched)

    def exists(self) -> bool:
        """Return whether any partition in scope contains a data file."""
        return self._any_file() is not None

    def listing(self) -> DataFrame:
        """Return the partition values and `path` of every data file, without opening it."""
        if (files_df := self._many_files()) is not None:
            return materialize(files_df).rows.selectExpr(
                *self.by, "concat('file:', path) AS path"
            )
        return self._scan(_BINARY_FILES, _BINARY_FILE_COLUMNS).select(*self.by, "path")

    def folders(self) -> DataFrame:
        """Return the distinct partitions that contain data files."""
        return self.listing().select(*self.by).distinct()

    def latest_folders(self) -> DataFrame:
        """Return the latest partition per league and season, comparing `dt` lexicographically."""
        return self.folders().groupBy(SEASON_KEYS).agg(F.max("dt").alias("dt"))

    def stored_columns(self) -> list[str]:
        """Return the column names in the Parquet files, excluding partition columns.

        One footer is usually enough. All footers are read only if it lacks an expected column.
        """
        sample_path = self._any_file()
        if sample_path is None:
            raise MissingInputError(
                f"Nothing has been stored at {self.scope.below(self.path)}."
            )
        column_names = read_parquet_as_stored(
            self.spark, files.escape_glob(sample_path), {}
        ).columns
        if not set(self.columns) <= set(column_names):
            merged_df = read_parquet_as_stored(
                self.spark, self.scope.below(self.path), self.columns, self.path
            )
            column_names = merged_df.columns
        return [name for name in column_names if name not in self.by]

    def read(self, partitions: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only the given `partitions` without opening any other files."""
        if (files_df := self._many_files(partitions)) is not None:
            return self._rows_in(files_df)
        return self._rows(None if partitions is None else self._wanted(partitions))

    def read_columns(
        self, names: Sequence[str], partitions: DataFrame | None = None
    ) -> DataFrame:
        """Like `read`, but select the partition columns and `names`, with Parquet column pruning."""
        projected_columns = {
            name: data_type
            for name, data_type in self.columns.items()
            if name in (*names, self.never_null)
        }
        pruned_table = (
            replace(self, columns=projected_columns)
            if self.file_format == PARQUET
            else self
        )
        return pruned_table.read(partitions).select(*self.by, *names)

    def read_as_stored(self, partitions: DataFrame | None = None) -> DataFrame:
        """Like `read`, but add `missing_columns` if any partition lacks required columns.

        Raises `MissingInputError` if there is no data in scope.
        """
        self._require_data()
        if (files_df := self._many_files(partitions)) is not None:
            files_df = materialize(files_df).rows
            missing_df = self._small_files().lacking(files_df, REQUIRED_COLUMNS)
            return with_missing_columns_from_pairs(self._rows_in(files_df), missing_df)
        partition_keys = None if partitions is None else self._wanted(partitions)
        columns = self._with_folder(self.columns)
        return with_missing_columns(
            self._rows(partition_keys), columns, partial(self._rows, partition_keys)
        )

    def read_latest(self) -> DataFrame:
        """Read each season's latest partition as stored. Raises `MissingInputError` if none exist."""
        return self.read_as_stored(self.latest_folders())

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read the given paths from `listing`, adding the source file name as `file`."""
        patterns = [files.escape_glob(path) for path in paths]
        rows = self._load(
            patterns, self.file_format, to_ddl(self._with_folder(self.columns))
        )
        return rows.withColumn("file", col("_metadata.file_name"))

    def stream(self) -> DataFrame:
        """Read an append-only table as a stream. Spark requires at least one existing partition."""
        self._require_data()
        return create_file_stream_reader(
            self.spark, self._with_folder(self.columns)
        ).load(
            self.scope.below(self.path),
            self.file_format.name,
            basePath=self.path,
            **self.file_format.options,
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` for writing by the table's top-level partition column.

        A league's partitions go to one task, so their parent directories are created once.
        Rebalancing yields one file per small partition and splits a skewed league across tasks.
        """
        shuffle_key = self.by[0]
        if self.few_rows:
            # The extra hash stops Spark from reusing an earlier shuffle, which it might coalesce.
            return rows.repartition(get_parallelism(self.spark), xxhash64(shuffle_key))
        return rows.hint("rebalance", shuffle_key)

    def as_arranged(self) -> "FolderTable":
        """Return a view that skips the write shuffle, for rows already repartitioned by `arrange`."""
        return replace(self, arranged=True)

    def replace(self, rows: DataFrame, partitions: DataFrame | None = None) -> None:
        """Overwrite the partitions present in `rows`, leaving all others unchanged.

        Partitions are moved into place once complete, so an interrupted run never exposes a
        partial one. If `never_null` is set, existing `partitions` that get no rows are truncated.
        """
        is_new = not files.exists(self.spark, self.path)
        if partitions is not None and self.never_null and not is_new:
            incoming_partitions = rows.select(*self.by).distinct()
            placeholders_df = self._stored_among(partitions).join(
                incoming_partitions, list(self.by), "anti"
            )
            rows = rows.unionByName(placeholders_df, allowMissingColumns=True)
        if store := self._small_files():
            store.replace(self._laid_out(rows), self.as_arranged()._overwrite)
        elif is_new:
            self._create(rows)
        else:
            self._overwrite(rows)

    def copy_day(self, source: "FolderTable", dt: str, partitions: DataFrame) -> None:
        """Overwrite each of `partitions` with its season's `dt` partition from `source`, if any.

        `partitions` must be distinct. Both tables share a schema and format, so files on a mounted
        file system are copied directly.
        """
        partitions = partitions.select(FOLDER_KEYS)
        source_partitions = partitions.withColumn("dt", lit(dt)).distinct()
        source_store = source._small_files()
        target_store = self._small_files()
        if source_store and target_store:
            files_df = source_store.listing(
                source_partitions.select(source_store.key())
            )
            target_store.copy(
                files_df.drop("dt").join(partitions, SEASON_KEYS),
                self.columns,
                self._overwrite,
            )
        else:
            self.replace(
                source.read(source_partitions)
                .drop("dt")
                .join(broadcast_if_small(partitions), SEASON_KEYS)
            )

    def append_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently append the rows whose `keys` are not already in their partition."""
        if self.exists():
            join_key = struct(*self.by, *keys)
            existing_keys = self.read(rows).select(join_key.alias("_stored"))
            rows = rows.join(existing_keys, join_key == col("_stored"), "anti")
        self.append(rows)

    def append(self, rows: DataFrame) -> None:
        """Append `rows` as new files."""
        if store := self._small_files():
            store.append(self._laid_out(rows))
        elif files.exists(self.spark, self.path):
            self._writer(rows).save(self.path, mode="append")
        else:
            self._create(rows)

    def _require_data(self) -> None:
        if not self.exists():
            raise MissingInputError(
                f"Nothing has been stored at {self.scope.below(self.path)}."
            )

    def _wanted(self, partitions: DataFrame) -> DataFrame:
        # A single join key for the full path lets dynamic partition pruning select exactly these
        # partitions. Spark only attempts it when the other side has a comparison predicate.
        partition_keys = partitions.select(
            concat_ws("/", *self.by).alias("_folder")
        ).distinct()
        return broadcast_if_small(partition_keys).where("_folder >= ''")

    def _rows(
        self, partition_keys: DataFrame | None, schema: StructType | None = None
    ) -> DataFrame:
        return self._among(
            self._real(self._scan(self.file_format, self.columns, schema)),
            partition_keys,
        )

    def _rows_in(self, files_df: DataFrame) -> DataFrame:
        return self._real(self._small_files().read(files_df, self.columns))

    def _real(self, rows: DataFrame) -> DataFrame:
        return rows.where(isnotnull(self.never_null)) if self.never_null else rows

    def _among(self, rows: DataFrame, partition_keys: DataFrame | None) -> DataFrame:
        if partition_keys is None:
            return rows
        return rows.join(
            partition_keys, concat_ws("/", *self.by) == col("_folder"), "semi"
        )

    def _small_files(self) -> SmallFileStore | None:
        root = (
            files.mounted_path(self.spark, self.path)
            if self.by[0] == "league"
            else None
        )
        if root is None:
            return None
        return SmallFileStore(
            root, self.by, self.file_format.name, self.file_format.options
        )

    def _many_files(self, partitions: DataFrame | None = None) -> DataFrame | None:
        """Return a distributed file listing for the scope, optionally limited to `partitions`.

        Returns `None` when Spark's built-in listing should be used instead.
        """
        store = self._small_files()
        keys = self.scope.keys(store.top_keys) if store else []
        if len(keys) <= get_max_listed_folders(self.spark):
            return None
        if partitions is not None and self.scope == Scope():
            valid_partitions = (
                partitions.where("dt IS NOT NULL") if "dt" in self.by else partitions
            )
            return store.listing(valid_partitions.select(store.key()).distinct())
        files_df = store.listing(self.spark.createDataFrame(pa.table({"key": keys})))
        return (
            files_df
            if partitions is None
            else self._among(files_df, self._wanted(partitions))
        )

    def _stored_among(self, partitions: DataFrame) -> DataFrame:
        if (files_df := self._many_files(partitions)) is not None:
            return materialize(files_df.select(*self.by).distinct()).rows
        return self.folders().join(partitions, list(self.by), "semi")

    def _any_file(self) -> str | None:
        if self.scope == Scope():
            return files.find_first_file(self.spark, f"{self.path}/{self.by[0]}=*")
        if not files.exists(self.spark, self.path):
            return None
        return files.find_first_file(self.spark, self.scope.below(self.path))

    def _create(self, rows: DataFrame) -> None:
        """Stage a new table and publish it with a single rename instead of one per partition."""
        parent, _, name = self.path.rpartition("/")
        staging_path = f"{parent}/_{name}-{uuid.uuid4().hex}"
        self._writer(rows).save(staging_path)
        files.rename(self.spark, staging_path, self.path)

    def _overwrite(self, rows: DataFrame) -> None:
        self._writer(rows).option("partitionOverwriteMode", "dynamic").save(
            self.path, mode="overwrite"
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(
            *(name for name in self.columns if name in rows.columns), *self.by
        )
        return rows if self.arranged else self.arrange(rows)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = files.create_writer(self._laid_out(rows)).format(self.file_format.name)
        return writer.options(**self.file_format.options).partitionBy(*self.by)

    def _with_folder(self, columns: ColumnTypes) -> ColumnTypes:
        return {**{name: FOLDER_COLUMNS[name] for name in self.by}, **columns}

    def _scan(
        self,
        file_format: FileFormat,
        columns: ColumnTypes,
        schema: StructType | None = None,
    ) -> DataFrame:
        columns = self._with_folder(columns)
        if not self.exists():
            return create_empty_df(self.spark, columns)
        rows = self._load(
            self.scope.below(self.path), file_format, schema or to_ddl(columns)
        )
        # Spark stores an empty partition value as null.
        dt_expr = "coalesce(dt, '') AS dt" if "dt" in self.by else "dt"
        return rows.selectExpr(
            *(dt_expr if name == "dt" else f"`{name}`" for name in columns)
        )

    def _load(
        self, paths: str | list[str], file_format: FileFormat, schema: StructType | str
    ) -> DataFrame:
        options = {"basePath": self.path, **file_format.options}
        return self.spark.read.load(paths, file_format.name, schema, **options)
