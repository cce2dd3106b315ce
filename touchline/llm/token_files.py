"""Read and write token ids as flat binary files that a training job can memory-map.

    FOLDER/shards/NAME.bin   little-endian unsigned ids: 16 bits if the vocabulary fits, else 32
    FOLDER/shards/NAME.idx   little-endian 64-bit token offsets: one per document, plus the end
    FOLDER/shards/NAME.docs  per document, a little-endian 64-bit id and a flag byte (1 if null)
    FOLDER/manifest/         Parquet: the shards in order, with their counts and global offsets

Each task attempt writes to a unique file name, and a shard is committed only when the manifest
lists it. A failed or retried task therefore leaves orphaned files at worst.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64, zeroifnull
from tokenizers import Tokenizer

from touchline.llm.arrays import to_binary_array, chunk_by_size
from touchline.llm.corpus import count_text_bytes, select_texts
from touchline.llm.tokenizing import make_text_encoder
from touchline.session import get_parallelism
from touchline.sources.files import create_writer
from touchline.sources.objects import resolve_filesystem
from touchline.workspace import materialize

_OFFSET_DTYPE = np.dtype("<u8")
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("unnamed", "?")])
_SHARD_SCHEMA = (
    "shard bigint, name string, id_bytes bigint, n_docs bigint, n_tokens bigint"
)
_BYTES_PER_BATCH = 8 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    shard_bytes: int = 256 << 20,
) -> None:
    """Tokenize each text, append `eos_id`, and write the token ids in ascending `doc_id` order.

    `tokenizer_path` is a local `tokenizers` file; its truncation and padding settings are ignored.
    `folder` must be accessible to every executor and must not already contain a manifest. Each
    shard covers up to roughly `shard_bytes` of text. Its `token_base` and `doc_base` in the
    manifest are prefix sums over the preceding shards, so all shards can be read as one sequence.

    A null or empty text produces only `eos_id`. Null document ids sort last, ties are broken by a
    hash of the text, and duplicate rows are preserved.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_json = tokenizer.to_str()
    dtype = np.dtype(
        "<u2" if max(eos_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
    )
    eos = np.array([eos_id], dtype).tobytes()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            encode = make_text_encoder(tokenizer_json, dtype)
            all_batches = chain([first_batch], batches)
            yield _write_shard(
                all_batches, folder, lambda text: encode(text) + eos, dtype.itemsize
            )

    df = select_texts(docs).withColumn("text", col("text").cast("binary"))
    parallelism = get_parallelism(docs.sparkSession)
    num_shards = parallelism * max(
        1, math.ceil(count_text_bytes(df) / shard_bytes / parallelism)
    )
    sharded_df = df.repartitionByRange(
        num_shards, asc_nulls_last("doc_id"), xxhash64("text")
    )
    sorted_df = sharded_df.sortWithinPartitions(
        asc_nulls_last("doc_id"), xxhash64("text")
    )
    manifest_df = materialize(sorted_df.mapInArrow(write_partition, _SHARD_SCHEMA)).rows

    preceding_shards = Window.partitionBy("id_bytes").orderBy("shard")
    preceding_shards = preceding_shards.rowsBetween(Window.unboundedPreceding, -1)
    base_offsets = {
        "doc_base": zeroifnull(F.sum("n_docs").over(preceding_shards)),
        "token_base": zeroifnull(F.sum("n_tokens").over(preceding_shards)),
    }
    create_writer(manifest_df.withColumns(base_offsets)).parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its index, `name`, bytes per id, counts and global offsets."""
    schema = f"{_SHARD_SCHEMA}, doc_base bigint, token_base bigint"
    return spark.read.schema(schema).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with its `doc_id`, global `start` offset, `n_tokens`, and token
    `ids` packed as little-endian unsigned 32-bit integers. Local files are memory-mapped.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(folder, shard)

    manifest_df = read_manifest(spark, folder)
    df = manifest_df.repartitionByRange(max(1, manifest_df.count()), "shard")
    return df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encode: Callable[[bytes], bytes],
    id_bytes: int,
) -> pa.RecordBatch:
    filesystem, shard_dir = resolve_filesystem(f"{folder}/shards")
    filesystem.create_dir(shard_dir)
    shard_id = TaskContext.get().partitionId()
    name = f"{shard_id:07d}-{uuid.uuid4().hex}"
    n_docs = n_tokens = 0
    with (
        filesystem.open_output_stream(
            f"{shard_dir}/{name}.bin", buffer_size=1 << 20
        ) as bin_file,
        filesystem.open_output_stream(f"{shard_dir}/{name}.idx") as idx_file,
        filesystem.open_output_stream(f"{shard_dir}/{name}.docs") as docs_file,
    ):
        idx_file.write(np.zeros(1, _OFFSET_DTYPE).tobytes())
        for batch in batches:
            counts = [
                bin_file.write(encode(text.as_py())) // id_bytes
                for text in batch["text"]
            ]
            idx_file.write(
                (n_tokens + np.cumsum(counts)).astype(_OFFSET_DTYPE).tobytes()
            )
            fields = [
                np.array(batch["doc_id"].fill_null(0)),
                np.array(batch["doc_id"].is_null()),
            ]
            docs_file.write(np.rec.fromarrays(fields, _DOCUMENT_DTYPE).tobytes())
            n_docs, n_tokens = n_docs + len(counts), n_tokens + sum(counts)
    entry = dict(
        shard=shard_id, name=name, id_bytes=id_bytes, n_docs=n_docs, n_tokens=n_tokens
    )
    return pa.RecordBatch.from_pylist([entry])


def _read_shard(folder: str, shard: dict) -> Iterator[pa.RecordBatch]:
    filesystem, shard_dir = resolve_filesystem(f"{folder}/shards")

    def load_array(extension: str, dtype: np.dtype | str) -> np.ndarray:
        path = f"{shard_dir}/{shard['name']}.{extension}"
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as file:
            return np.frombuffer(file.read_buffer(), dtype)

    ids = load_array("bin", f"<u{shard['id_bytes']}")
    offsets = load_array("idx", _OFFSET_DTYPE).astype(np.int64)
    documents = load_array("docs", _DOCUMENT_DTYPE)
    if (len(documents), len(offsets) - 1, len(ids)) != (
        *[shard["n_docs"]] * 2,
        shard["n_tokens"],
    ):
        raise OSError(f"The files of shard {shard['name']} do not match the manifest.")

    for start, stop in chunk_by_size(4 * np.diff(offsets), _BYTES_PER_BATCH):
        bounds = offsets[start : stop + 1]
        batch_docs = documents[start:stop]
        ids_uint32 = ids[bounds[0] : bounds[-1]].astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    batch_docs["id"].copy(), mask=batch_docs["unnamed"].copy()
                ),
                "start": bounds[:-1] + shard["token_base"],
                "n_tokens": np.diff(bounds),
                "ids": to_binary_array(ids_uint32, 4 * (bounds - bounds[0])),
            }
        )
