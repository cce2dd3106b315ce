"""Deduplication and top-N per key. Each operator reduces its groups before the shuffle."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from touchline.operators.sizing import reorder_sort_keys


def keep_last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order`, along with any `aggregates` over its group.

    Null keys form one group, and nulls in `order` sort first. Supports streaming DataFrames.
    """
    value_columns = [name for name in df.columns if name not in keys]
    last_row = max_by(struct(*value_columns), struct(*order)).alias("_last")
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return (
        df.groupBy(reorder_sort_keys(keys))
        .agg(last_row, *agg_exprs)
        .select(*keys, "_last.*", *aggregates)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key by `order`, with a 1-based row number in `place`.

    Spark applies the limit within every input partition first, so a hot key sends at most
    `n` rows per partition through the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(reorder_sort_keys(keys)).orderBy(*order)
    )
    return df.withColumn("place", row_number).where(f"place <= {n}")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on a non-null integer `key`, assuming rows with the same key are identical.

    Spark partially deduplicates batch input before the shuffle, but sends every duplicate in a
    stream to the single task holding the key's state. Streams are therefore deduplicated
    map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    if not df.isStreaming:
        return df.distinct()
    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])
