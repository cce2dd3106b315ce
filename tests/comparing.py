"""Helpers for comparing Spark results with DuckDB results or with each other."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.queries.statements import resolve_includes
from touchline.schemas import INPUT_TABLES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL on the input tables in `data_dir`, resolving the library's SQL includes."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
        return connection.sql(resolve_includes(sql)).to_arrow_table()


def to_records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return sorted(tuple(row.values()) for row in to_records(df.select(*columns)))


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the query plan as text. Defaults to the physical plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows

    exact_columns = [f.name for f in actual.schema if not pa.types.is_floating(f.type)]
    sort_keys = [
        (name, "ascending")
        for name in exact_columns
        if not pa.types.is_nested(actual[name].type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if name in exact_columns:
            if actual_col.equals(expected_col):
                continue
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        else:
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-12,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        if not matches.all():
            first_mismatch = int(np.argmin(matches))
            raise AssertionError(
                f"{name} differs in {int((~matches).sum())} rows, first in\n"
                f"{actual.slice(first_mismatch, 1).to_pylist()}\n"
                f"expected\n{expected.slice(first_mismatch, 1).to_pylist()}"
            )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype

    return [(field.name, str(normalize_type(field.type))) for field in table.schema]
