"""Shared directory, checkpoint and cache helpers for intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampType,
)

from touchline.errors import TouchlineError
from touchline.session import fits_broadcast, is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PARALLEL_ACTIONS = 6
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType)
_FIELD_BYTES = 8


def get_shared_dir(spark: SparkSession) -> str:
    """The folder all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if shared_dir is None:
        if not is_local(spark):
            raise TouchlineError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="touchline-")
    if active_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def unique_dir_path(spark: SparkSession, prefix: str, parent: str | None = None) -> str:
    """Return a unique path under `parent`, which defaults to the shared directory."""
    return f"{parent or get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class CheckpointedResult:
    """A checkpointed DataFrame whose size and metrics are computed lazily in one aggregation."""

    def __init__(self, rows: DataFrame, metrics: dict[str, Column]):
        self.rows = rows
        self._aggregates = [metric.alias(name) for name, metric in metrics.items()]

    @cached_property
    def metrics(self) -> dict[str, Any]:
        """The values of the metrics passed to `materialize`, plus `_count` and `_bytes`."""
        size_bytes = expr(
            f"zeroifnull(sum({_row_size_sql(self.rows.schema)})) AS _bytes"
        )
        (metrics_row,) = self.rows.agg(
            F.count("*").alias("_count"), size_bytes, *self._aggregates
        ).collect()
        return metrics_row.asDict()

    @property
    def count(self) -> int:
        """The number of rows."""
        return self.metrics["_count"]

    def for_join(self) -> DataFrame:
        """Return the rows with a broadcast hint if small enough, otherwise a sort-merge join hint."""
        return self.no_larger(self.rows)

    def no_larger(self, derived_df: DataFrame) -> DataFrame:
        """Apply the `for_join` hint to `derived_df`, which must not exceed this result in rows or bytes."""
        if fits_broadcast(self.rows.sparkSession, self.count, self.metrics["_bytes"]):
            return broadcast(derived_df)
        return derived_df.hint("merge")


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL to estimate row size: 8 bytes per field, plus the string length of variable-width values."""
    terms = [str(_FIELD_BYTES * len(schema))]
    for field in schema:
        name = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            terms.append(_row_size_sql(field.dataType, f"{name}."))
        elif not isinstance(field.dataType, _FIXED_WIDTH):
            terms.append(f"zeroifnull(octet_length(string({name})))")
    return " + ".join(terms)


def materialize(rows: DataFrame, **metrics: Column) -> CheckpointedResult:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return CheckpointedResult(rows.checkpoint(), metrics)


def pin_pass(rows: DataFrame, **metrics: Column) -> CheckpointedResult:
    """Like `materialize`, but for state carried between iterations.

    A checkpoint inherits Spark's size estimate and every join multiplies those estimates, so
    after about twenty iterations query planning would stall on numbers with millions of digits.
    Caching first replaces the estimate with the actual size.
    """
    with cached(rows):
        return materialize(rows.select("*"), **metrics)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the `with` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel[Result](
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
