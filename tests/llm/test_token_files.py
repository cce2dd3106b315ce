"""Compare token files with direct tokenizer output, reading them via Spark and a memory map."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_docs_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    rank,
)
from touchline.llm.token_files import read_manifest, read_token_files, write_token_files
from touchline.llm.tokenizing import supports_per_word_encoding, make_text_encoder

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_per_word_encoding_matches_tokenizer():
    tokenizer_json = Path(get_tokenizer_path(WORDS)).read_text(encoding="utf-8")
    assert supports_per_word_encoding(json.loads(tokenizer_json))
    assert not supports_per_word_encoding(
        json.loads(Path(get_tokenizer_path(BYTES)).read_bytes())
    )

    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = make_text_encoder(tokenizer_json, np.dtype("<u4"))
    rng = random.Random(11)
    fragments = [
        *"aASst.,'1éΣİ😀 \n\t\x0b\x1c\x00\xa0\u0301",
        "'re",
        "The",
        "<|endoftext|>",
    ]
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 12)))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == expected, text


@pytest.mark.parametrize(
    ("name", "end_id", "id_bytes"), [(WORDS, 1, 2), (BYTES, 70_000, 4)]
)
def test_token_files_contain_all_documents_in_order(
    spark, tmp_path, name, end_id, id_bytes
):
    docs = [
        (n * 37 % 101, generate_text(n, n)) for n in range(100)
    ] + make_edge_case_docs()
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        make_docs_df(spark, docs),
        output_dir,
        get_tokenizer_path(name),
        end_id,
        shard_bytes=40_000,
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in docs
    ]
    rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert sort_rows(actual) == sort_rows(expected)
    assert [row.doc_id for row in rows] == sorted((doc[0] for doc in docs), key=rank)
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]

    token_ids = []
    for shard in read_manifest(spark, output_dir).orderBy("shard").collect():
        assert (shard.token_base, shard.id_bytes) == (len(token_ids), id_bytes)
        offsets = np.memmap(f"{output_dir}/shards/{shard.name}.idx", "<u8", "r")
        shard_rows = rows[shard.doc_base : shard.doc_base + shard.n_docs]
        assert list(offsets[:-1] + shard.token_base) == [
            row.start for row in shard_rows
        ]
        token_ids += np.memmap(
            f"{output_dir}/shards/{shard.name}.bin", f"<u{id_bytes}", "r"
        ).tolist()
    assert token_ids == [token for _, ids in actual for token in ids]


def test_ignores_orphan_files_and_rejects_truncated_shards(spark, tmp_path):
    write_token_files(
        make_docs_df(spark, [(1, "a b c")]), str(tmp_path), get_tokenizer_path(WORDS), 1
    )
    (shard_path,) = (tmp_path / "shards").glob("*.bin")
    # Simulate an orphan file left by a failed task, then a truncated shard.
    shard_path.with_stem("0000000-lost").write_bytes(b"\x07")
    assert read_token_files(spark, str(tmp_path)).first().n_tokens == 4

    shard_path.write_bytes(shard_path.read_bytes()[:-2])
    with pytest.raises(Exception, match="do not match the manifest"):
        read_token_files(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    write_token_files(
        make_docs_df(spark, []), str(tmp_path), get_tokenizer_path(WORDS), 1
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
