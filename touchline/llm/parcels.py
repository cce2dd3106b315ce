"""Batch small records for shuffling, with one message row per source and destination shard.

A Spark row has about 30 bytes of overhead, several times the size of an anchor.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from touchline.llm.arrays import to_binary_array, mark_run_starts


def schema(*fields: str) -> str:
    """Return the Spark schema for messages: destination `shard`, `sender` and binary `fields`."""
    return ", ".join(
        ["shard bigint", "sender bigint", *(f"{name} binary" for name in fields)]
    )


def pack_messages(
    sender: int | np.ndarray, receivers: np.ndarray, **fields: np.ndarray
) -> pa.Table:
    """Pack numeric or `bytes` fields into one message per sender and receiver.

    Bytes are concatenated and compressed, since Spark's default shuffle codec does poorly on prose.
    """
    routing_keys = receivers.astype(np.int64) << 32 | sender
    order = np.argsort(routing_keys, kind="stable")
    group_starts = np.flatnonzero(mark_run_starts(routing_keys[order]))
    offsets = np.append(group_starts, len(order))
    columns = dict(
        zip(("shard", "sender"), np.divmod(routing_keys[order[group_starts]], 1 << 32))
    )
    for name, values in fields.items():
        values = values[order]
        if values.dtype == object:
            compress = zstandard.ZstdCompressor(level=1).compress
            payloads = (b"".join(values[low:high]) for low, high in pairwise(offsets))
            columns[name] = pa.array(map(compress, payloads), pa.binary())
        else:
            columns[name] = to_binary_array(values, offsets * values.itemsize)
    return pa.table(columns)


def contents(messages: pa.Table, field: str) -> bytes:
    """Decompress and concatenate a `bytes` field across all messages."""
    return b"".join(
        map(zstandard.ZstdDecompressor().decompress, messages[field].to_pylist())
    )


def unpack_field(messages: pa.Table, field: str, dtype: type = np.uint32) -> np.ndarray:
    """Unpack a numeric field from all messages into one array."""
    return np.frombuffer(b"".join(messages[field].to_pylist()), dtype)


def get_source_shards(messages: pa.Table, field: str) -> np.ndarray:
    """Return the source shard of each value in a 32-bit field."""
    return np.repeat(
        messages["sender"].to_numpy(), _count_field_values(messages, field)
    )


def get_destination_shards(messages: pa.Table, field: str) -> np.ndarray:
    """Return the destination shard of each value in a 32-bit field."""
    return np.repeat(messages["shard"].to_numpy(), _count_field_values(messages, field))


def _count_field_values(messages: pa.Table, field: str) -> np.ndarray:
    return pc.binary_length(messages[field]).to_numpy() // np.dtype(np.uint32).itemsize
