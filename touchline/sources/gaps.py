"""Distinguish columns missing from a partition's files from columns that are present but null.

Spark fills a column missing from a Parquet file with its existence default (`EXISTS_DEFAULT`),
which is set to a sentinel value here. Filtering on the sentinels skips files that have the
columns, because no sentinel falls within their footer statistics. Only incomplete files are read.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, expr
from pyspark.sql.types import StructType

from touchline.schemas import (
    FOLDER_KEYS,
    MISSING_COLUMNS_FIELD,
    REQUIRED_COLUMNS,
    ColumnTypes,
    to_ddl,
)
from touchline.workspace import CheckpointedResult, materialize

# One sentinel per data type, chosen so that it never occurs in fixture data.
_MISSING_SENTINELS = {
    "bigint": "-9223372036854767889L",
    "string": r"'\u0001absent'",
    "timestamp": "TIMESTAMP '9999-12-30 23:59:59.997919Z'",
}


def with_missing_columns(
    rows: DataFrame,
    columns: ColumnTypes,
    read_with_schema: Callable[[StructType], DataFrame],
) -> DataFrame:
    """Add `missing_columns`, listing the required columns absent from each partition's files.

    `read_with_schema` scans the same `columns` using a given schema. In the usual case where no
    columns are missing, `rows` is returned unchanged.
    """
    sentinels = {name: _MISSING_SENTINELS[columns[name]] for name in REQUIRED_COLUMNS}
    schema = StructType.fromDDL(to_ddl(columns))
    for name, sentinel in sentinels.items():
        schema[name].metadata = {"EXISTS_DEFAULT": sentinel}

    incomplete_df = read_with_schema(schema).where(
        " OR ".join(f"{name} = {sentinel}" for name, sentinel in sentinels.items())
    )
    missing_names_sql = ", ".join(
        f"IF(bool_or({name} = {sentinel}), '{name}', NULL)"
        for name, sentinel in sentinels.items()
    )
    if incomplete_df.count() == 0:
        return rows
    return _join_missing_columns(
        rows, _aggregate_missing_by_partition(incomplete_df, missing_names_sql)
    )


def with_missing_columns_from_pairs(
    rows: DataFrame, missing_df: DataFrame
) -> DataFrame:
    """Like `with_missing_columns`, but use the (partition, missing column) pairs in `missing_df`."""
    missing_names_sql = ", ".join(
        f"IF(bool_or(lacking = '{name}'), '{name}', NULL)" for name in REQUIRED_COLUMNS
    )
    missing_by_partition = _aggregate_missing_by_partition(
        missing_df, missing_names_sql
    )
    return (
        _join_missing_columns(rows, missing_by_partition)
        if missing_by_partition.count
        else rows
    )


def _aggregate_missing_by_partition(
    rows: DataFrame, missing_names_sql: str
) -> CheckpointedResult:
    return materialize(
        rows.groupBy(FOLDER_KEYS).agg(
            expr(
                f"array_compact(array({missing_names_sql})) AS {MISSING_COLUMNS_FIELD}"
            )
        )
    )


def _join_missing_columns(
    rows: DataFrame, missing_by_partition: CheckpointedResult
) -> DataFrame:
    return rows.join(missing_by_partition.for_join(), FOLDER_KEYS, "left").withColumn(
        MISSING_COLUMNS_FIELD, coalesce(MISSING_COLUMNS_FIELD, array())
    )
