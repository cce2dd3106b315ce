"""Skew-aware window calculations that distribute hot keys across tasks.

A standard window sorts all rows of a key in a single task. That works for a club's season, but
not for a hot key such as the placeholder id a provider assigns to every unlisted away team.
`Sequences` counts the rows per key first. Small groups (`short`) use standard windows that share
one shuffle. Large groups (`long`) are split into blocks of consecutive rows, and each block
receives context from earlier blocks: overlapping rows for a rolling window, or prefix aggregates
for a running value. Both paths produce the same result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from touchline.operators.sizing import reorder_sort_keys, broadcast_if_small, split_hot
from touchline.session import get_max_group_rows
from touchline.workspace import materialize

NamedColumns = Mapping[str, Column]
SortOrder = Sequence[Column | str]
Transform = Callable[[DataFrame], DataFrame]

# Even a key just over the per-task row limit is split into this many blocks.
_MIN_BLOCKS = 8


@dataclass(frozen=True)
class Running:
    """SQL templates for a running aggregate: `over` for a window, `summary` for a block, and
    `combine` to merge consecutive results. Build one with `total`, `running_min` or `latest`.
    """

    value: str
    over: str
    summary: str
    combine: str


def total(value: str) -> Running:
    """Define the running sum of a SQL expression."""
    return Running(value, "sum({0})", "sum({0})", "coalesce({0} + {1}, {0}, {1})")


def running_min(value: str) -> Running:
    """Define the running minimum of a SQL expression."""
    return Running(value, "min({0})", "min({0})", "least({0}, {1})")


def latest(value: str) -> Running:
    """Define a forward fill of a SQL expression's last non-null value."""
    summary = "max_by({0}, IF({0} IS NULL, NULL, position))"
    return Running(value, "last({0}, true)", summary, "coalesce({1}, {0})")


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within each key, with a 1-based row number in `position`."""

    keys: list[str]
    window: WindowSpec
    short: DataFrame
    long: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: SortOrder,
        at_most: int | None = None,
    ) -> "Sequences":
        """Partition `rows` by their non-null `keys` and sort each group by `order`.

        `at_most` is a known upper bound on rows per key. If it fits one task, hot key detection
        is skipped.
        """
        if at_most is not None and at_most <= get_max_group_rows(rows.sparkSession):
            return cls._numbered(list(keys), order, rows, None)
        return cls._numbered(list(keys), order, *split_hot(rows, keys))

    def reorder(self, order: SortOrder) -> "Sequences":
        """Re-sort and renumber each group by `order`. Small groups are not shuffled again."""
        return self._numbered(self.keys, order, self.short, self.long)

    def apply(self, step: Transform) -> "Sequences":
        """Apply the row-wise transform `step`. If it adds or drops rows, call `reorder` next."""
        return self._advance(step, step)

    def with_columns(self, columns: NamedColumns) -> "Sequences":
        """Add or replace `columns` that depend only on the current row."""
        return self.apply(lambda rows: rows.withColumns(dict(columns)))

    def recent(
        self, depth: int, columns: Callable[[WindowSpec], NamedColumns]
    ) -> "Sequences":
        """Add window `columns` that read at most `depth` preceding rows and no following rows."""
        return self._advance(
            lambda rows: rows.withColumns(dict(columns(self.window))),
            lambda rows: _apply_rolling_in_blocks(rows, self.keys, depth, columns),
        )

    def running(self, **aggregates: Running) -> "Sequences":
        """Add running `aggregates` per key, up to and including the current row."""
        return self._advance(
            lambda rows: rows.withColumns(
                _build_running_aggregates(self.window, aggregates)
            ),
            lambda rows: _apply_running_in_blocks(rows, self.keys, aggregates),
        )

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, including the added columns."""
        if self.long is None:
            return self.short
        return self.short.unionByName(self.long.drop("_block"))

    @classmethod
    def _numbered(
        cls, keys: list[str], order: SortOrder, short: DataFrame, long: DataFrame | None
    ) -> "Sequences":
        window = Window.partitionBy(reorder_sort_keys(keys)).orderBy(*order)
        short = short.withColumn("position", row_number().over(window).cast("bigint"))
        if long is not None:
            long = number_rows(long.drop("position", "_block"), keys, order)
            long = long.withColumn("_block", expr(f"position div {_block_size(long)}"))
        return cls(keys, window, short, long)

    def _advance(
        self, transform_short: Transform, transform_long: Transform
    ) -> "Sequences":
        long = None if self.long is None else transform_long(self.long)
        return replace(self, short=transform_short(self.short), long=long)


def number_rows(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Number each key's rows in `position`, range-partitioning to spread a key across tasks."""
    partitioned = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    id_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so checkpoint to stop a recomputation from changing them.
    partitioned = materialize(partitioned.withColumns(id_columns)).rows

    partition_stats = partitioned.groupBy(*keys, "_range").agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last_serial")
    )
    last_position = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = partition_stats.select(
        *keys, "_range", (last_position - col("_last_serial")).alias("_shift")
    )
    return (
        partitioned.join(broadcast_if_small(offsets), [*keys, "_range"])
        .withColumn("position", expr("_serial + _shift"))
        .drop(*id_columns, "_shift")
    )


def _build_running_aggregates(
    window: WindowSpec, aggregates: Mapping[str, Running], end: int = 0
) -> dict[str, Column]:
    frame = window.rowsBetween(Window.unboundedPreceding, end)
    return {
        name: expr(agg.over.format(agg.value)).over(frame)
        for name, agg in aggregates.items()
    }


def _block_size(rows: DataFrame) -> int:
    return math.ceil(get_max_group_rows(rows.sparkSession) / _MIN_BLOCKS)


def _block_window(keys: list[str]) -> WindowSpec:
    return Window.partitionBy("_block", *keys).orderBy("position")


def _apply_rolling_in_blocks(
    rows: DataFrame,
    keys: list[str],
    depth: int,
    columns: Callable[[WindowSpec], NamedColumns],
) -> DataFrame:
    """Pad each block with the preceding `depth` rows, compute `columns`, then drop the overlap."""
    block_size = _block_size(rows)
    target_blocks = expr(
        f"explode(sequence(position div {block_size}, (position + {depth}) div {block_size}))"
    )
    return (
        rows.withColumn("_block", target_blocks)
        .withColumns(dict(columns(_block_window(keys))))
        .where(f"_block = position div {block_size}")
    )


def _apply_running_in_blocks(
    rows: DataFrame, keys: list[str], aggregates: Mapping[str, Running]
) -> DataFrame:
    """Compute running aggregates per block and merge in the aggregates of all earlier blocks."""
    block_keys = ["_block", *keys]
    block_summaries = rows.groupBy(block_keys).agg(
        *(
            expr(agg.summary.format(f"({agg.value})")).alias(name)
            for name, agg in aggregates.items()
        )
    )
    summary_aggregates = {
        name: replace(agg, value=name) for name, agg in aggregates.items()
    }
    prefix_exprs = _build_running_aggregates(
        Window.partitionBy(*keys).orderBy("_block"), summary_aggregates, end=-1
    )
    block_prefixes = block_summaries.withColumns(prefix_exprs).select(
        *block_keys, struct(*aggregates).alias("_start")
    )

    combined_exprs = {
        name: expr(agg.combine.format(f"_start.{name}", name))
        for name, agg in aggregates.items()
    }
    return (
        rows.withColumns(_build_running_aggregates(_block_window(keys), aggregates))
        .join(broadcast_if_small(block_prefixes), block_keys)
        .withColumns(combined_exprs)
        .drop("_start")
    )
