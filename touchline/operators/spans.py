"""Top-N over the intervals covering each point, without a quadratic range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, explode, expr, flatten, sort_array

from touchline.operators.picking import top_n_per_key
from touchline.operators.sizing import reorder_sort_keys


def top_n_covering_intervals(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], value: Column, n: int
) -> DataFrame:
    """Add `best` to each point: the top `n` values of its covering intervals, in descending order.

    Within a key, `point` is a 1-based index and each interval covers [`start`, `stop`). Intervals
    are split into dyadic cells (aligned, with power-of-two widths), and each cell keeps its top
    `n` values. A point lies in one cell of each width, so merging those cells gives the exact
    result in O(p log p) rather than O(p^2) for p points.
    """
    cell_keys = ["_width", "_cell", *keys]
    cell_values = _split_into_dyadic_cells(intervals).select(
        *cell_keys, value.alias("_value")
    )
    top_values_per_cell = (
        top_n_per_key(cell_values, cell_keys, [desc("_value")], n)
        .groupBy(reorder_sort_keys(cell_keys))
        .agg(collect_list("_value").alias("_leaders"))
    )
    candidates = sort_array(flatten(collect_list("_leaders")), asc=False)
    return (
        points.withColumn("_width", _explode_cell_widths("point"))
        .withColumn("_cell", expr("point div _width"))
        .join(top_values_per_cell, reorder_sort_keys(cell_keys), "left")
        .groupBy(reorder_sort_keys(points.columns))
        .agg(F.slice(candidates, 1, n).alias("best"))
        .select(*points.columns, "best")
    )


def _split_into_dyadic_cells(intervals: DataFrame) -> DataFrame:
    """Split each interval into the fewest dyadic cells; cell c of width w covers [c*w, c*w+w).

    Cells of a given width inside an interval merge pairwise into cells of twice the width, except
    for an odd-indexed first cell and an even-indexed last cell. Only those are emitted per width.
    """
    cell_bounds = {
        "_first": expr("(start + _width - 1) div _width"),
        "_last": expr("stop div _width - 1"),
    }
    unpaired_cells = (
        "array(IF(_first % 2 = 1, _first, NULL), IF(_last % 2 = 0, _last, NULL))"
    )
    return (
        intervals.where("start < stop")
        .withColumn("_width", _explode_cell_widths("stop - start"))
        .withColumns(cell_bounds)
        .where("_first <= _last")
        .withColumn("_cell", explode(expr(unpaired_cells)))
        .where("_cell IS NOT NULL")
    )


def _explode_cell_widths(length: str) -> Column:
    levels = f"sequence(0, length(bin({length})) - 1)"
    return expr(f"explode(transform({levels}, level -> shiftleft(1L, level)))")
