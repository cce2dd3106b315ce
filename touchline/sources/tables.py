"""Readers for input tables, stored as `<table>.parquet` files or directories in a data directory."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from touchline.errors import MissingInputError
from touchline.schemas import INPUT_TABLES, ColumnTypes, to_ddl
from touchline.session import apply_runtime_defaults
from touchline.sources.gaps import with_missing_columns

FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Raise if it does not exist."""
    path = f"{data_dir}/{name}.parquet"
    try:
        return (
            apply_runtime_defaults(spark)
            .read.schema(to_ddl(INPUT_TABLES[name]))
            .parquet(path)
        )
    except AnalysisException as error:
        raise MissingInputError(f"There is no table at {path}.") from error


def read_table_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema inferred from its files. Raise if it is unreadable."""
    return read_parquet_as_stored(
        apply_runtime_defaults(spark), f"{data_dir}/{name}.parquet", INPUT_TABLES[name]
    )


def read_silver_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read silver with per-partition `missing_columns`, if there are any. Raise if unreadable."""
    path = f"{data_dir}/silver_fixtures.parquet"
    columns = INPUT_TABLES["silver_fixtures"]
    df = read_table(spark, data_dir, "silver_fixtures")
    try:
        return with_missing_columns(
            df, columns, lambda schema: spark.read.schema(schema).parquet(path)
        )
    except (PySparkException, Py4JJavaError) as error:
        raise MissingInputError(
            f"There is no readable Parquet table at {path}."
        ) from error


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    reader = create_file_stream_reader(
        apply_runtime_defaults(spark), INPUT_TABLES[name], files_per_batch
    )
    # The braces make the path a glob, which the file source accepts for both files and directories.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_file_stream_reader(
    spark: SparkSession, columns: ColumnTypes, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a file stream reader that processes a backlog in bounded micro-batches."""
    return (
        spark.readStream.schema(to_ddl(columns)).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # By default, Spark ignores files more than a week older than the latest file.
        .option("maxFileAge", "36500d")
    )


def read_parquet_as_stored(
    spark: SparkSession,
    path: str,
    expected_columns: ColumnTypes,
    base_path: str | None = None,
) -> DataFrame:
    """Read the Parquet files at `path`, within the table at `base_path`, inferring their schema.

    One footer is usually enough. All footers are merged only if it lacks any `expected_columns`.
    """
    try:
        reader = spark.read.option("basePath", base_path) if base_path else spark.read
        df = reader.parquet(path)
        if set(expected_columns) <= set(df.columns):
            return df
        return reader.option("mergeSchema", True).parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        raise MissingInputError(
            f"There is no readable Parquet table at {path}."
        ) from error


def create_empty_df(spark: SparkSession, columns: ColumnTypes) -> DataFrame:
    """Create an empty DataFrame with the given columns."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
