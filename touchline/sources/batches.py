"""Split a task's Arrow batches by partition key and combine small files into large batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_BUFFERED_BATCHES = 256
_MAX_BUFFERED_BYTES = 16 << 20


def group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by the non-null column `key`.

    Yields each key value together with batches of the remaining columns.
    """

    def iter_slices() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            encoded_keys = pc.run_end_encode(batch[key])
            payload = batch.drop_columns(key)
            run_ends = encoded_keys.run_ends.to_pylist()
            for value, start, end in zip(
                encoded_keys.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield value, payload.slice(start, end - start)

    for value, group in groupby(iter_slices(), itemgetter(0)):
        yield value, map(itemgetter(1), group)


def read_files_batched(
    listing: Iterable[pa.RecordBatch],
    read_file: Callable[[dict], Iterable[pa.RecordBatch]],
    target_schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Call `read_file` for each row of `listing` and yield batches cast to `target_schema`.

    Listing columns are repeated for every row of their file, and missing columns are null-filled.
    Conversion cost is roughly constant per batch, so small batches are concatenated first.
    """
    for entries in listing:
        buffered, buffered_bytes = [], 0
        for file_index, entry in enumerate(entries.to_pylist()):
            for batch in read_file(entry):
                buffered.append((file_index, batch))
                buffered_bytes += batch.get_total_buffer_size()
                if (
                    len(buffered) == _MAX_BUFFERED_BATCHES
                    or buffered_bytes >= _MAX_BUFFERED_BYTES
                ):
                    yield from _concat_batches(buffered, entries, target_schema)
                    buffered, buffered_bytes = [], 0
        yield from _concat_batches(buffered, entries, target_schema)


def _concat_batches(
    buffered: list[tuple[int, pa.RecordBatch]],
    entries: pa.RecordBatch,
    target_schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    file_metadata = entries.select(
        [name for name in entries.schema.names if name in target_schema.names]
    )
    while buffered:
        schema = buffered[0][1].schema
        file_indices, batches = zip(
            *(pair for pair in buffered if pair[1].schema.equals(schema))
        )
        buffered = [pair for pair in buffered if not pair[1].schema.equals(schema)]
        row_metadata = file_metadata.take(
            np.repeat(file_indices, [batch.num_rows for batch in batches])
        )
        arrays_by_name = dict(
            zip(schema.names, pa.Table.from_batches(batches).combine_chunks().columns)
        )
        arrays_by_name.update(zip(row_metadata.schema.names, row_metadata.columns))
        columns = [
            _cast_array(
                arrays_by_name.get(field.name), field.type, row_metadata.num_rows
            )
            for field in target_schema
        ]
        yield from pa.table(columns, schema=target_schema).to_batches()


def _cast_array(
    values: pa.Array | None, data_type: pa.DataType, num_rows: int
) -> pa.Array:
    if values is None:
        return pa.nulls(num_rows, data_type)
    if pa.types.is_timestamp(values.type) and values.type.unit == "ns":
        values = pc.floor_temporal(values.cast(pa.timestamp("ns")), unit="microsecond")
    return values.cast(data_type)
