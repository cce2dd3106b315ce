"""Size-based helpers for broadcast joins, hot key detection and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.session import get_parallelism, get_max_group_rows
from touchline.workspace import materialize


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow table for a join and broadcast it only if it is small enough.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    return materialize(df).for_join()


def split_hot(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups that fit one task and hot key groups (`None` if there are none)."""
    keys = list(keys)
    is_hot = col("count") > get_max_group_rows(df.sparkSession)
    hot_keys = materialize(df.groupBy(keys).count().where(is_hot).drop("count"))
    if hot_keys.rows.isEmpty():
        return df, None
    return df.join(hot_keys.for_join(), keys, "anti"), df.join(
        hot_keys.for_join(), keys, "semi"
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits so that expensive per-row work uses every core.

    JSON compresses so well that a single split can take minutes to parse. Large inputs already
    have enough splits and are not shuffled.
    """
    min_partitions = get_parallelism(df.sparkSession)
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def reorder_sort_keys(keys: Sequence[str]) -> list[str]:
    """Reverse coarse-to-fine keys so that the highest-cardinality key comes first.

    Spark sorts faster when the first key alone resolves most comparisons.
    """
    return list(reversed(keys))
