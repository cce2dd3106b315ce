"""Helpers for building and running streaming queries that checkpoint to the lake."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from touchline.session import CLEAN_CHECKPOINTS_CONF
from touchline.sources.lake import Lake
from touchline.sources.tables import create_empty_df
from touchline.workspace import materialize

BatchHandler = Callable[[DataFrame, int], None]

log = logging.getLogger(__name__)


def create_checkpointed_writer(
    lake: Lake, name: str, stream: DataFrame
) -> DataStreamWriter:
    """Create a writer that checkpoints to the lake, so the query resumes where it stopped."""
    return stream.writeStream.option(
        "checkpointLocation", lake.path(f"streams/{name}/checkpoint")
    )


def for_each_batch(
    lake: Lake, name: str, stream: DataFrame, handler: BatchHandler
) -> DataStreamWriter:
    """Create a writer that calls `handler` with each micro-batch of a stateless stream and its ID.

    Spark can replay the last batch after a restart, so `handler` must be idempotent.
    """
    if lake.spark.conf.get(CLEAN_CHECKPOINTS_CONF, "false") != "true":
        log.warning(
            "Start Spark with %s=true, or every batch leaves files.",
            CLEAN_CHECKPOINTS_CONF,
        )
    return create_checkpointed_writer(lake, name, stream).foreachBatch(handler)


def for_each_change(
    lake: Lake, name: str, aggregated_stream: DataFrame, handler: BatchHandler
) -> DataStreamWriter:
    """Like `for_each_batch`, but for a streaming aggregation: `handler` receives the updated groups."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits the streaming state, so it must be evaluated exactly once.
        materialized_df = materialize(batch_df).rows
        # A stateful stream's session disables adaptive query execution, including skew join
        # handling. The union with an empty DataFrame rebinds the batch to the lake's session.
        handler(
            create_empty_df(lake.spark, dict(materialized_df.dtypes)).union(
                materialized_df
            ),
            batch_id,
        )

    return for_each_batch(lake, name, aggregated_stream, process_batch).outputMode(
        "update"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
