"""Tests for formatting and parsing conversations. All turns are synthetic."""

import random
import re
from dataclasses import replace
from hashlib import sha256
from itertools import product

import pytest

from tests.comparing import get_query_plan
from tests.llm.corpora import (
    sort_rows,
    rank,
    collect_sorted_rows,
    add_conflicting_columns,
)
from touchline.llm.chat_format import (
    DEFAULT_TEMPLATE,
    format_chats,
    compute_chat_digests,
)

DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return add_conflicting_columns(spark.createDataFrame(rows, schema))


def compute_expected_digests(rows):
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (rank(n), role or "", text or "")
            for c, n, role, text in rows
            if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        yield conv_id, len(turns), hashes[0], len(loss_text), hashes[1]


@pytest.mark.parametrize("split", [False, True])
def test_round_trip_preserves_adversarial_and_edge_case_turns(spark, limits, split):
    rng = random.Random(9)
    fragments = [
        *DEFAULT_TEMPLATE.reserved,
        "&",
        "&0;",
        "&2;",
        "<",
        "|",
        "/s>",
        "\n",
        "\\",
        "é😀",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        (n % 30, n, rng.choice(["user", "assistant", random_text()]), random_text())
        for n in range(200)
    ]
    rows += [
        (77, rng.choice([None, 1, n]), "assistant", random_text()) for n in range(100)
    ]
    rows += [
        (None, 0, None, None),
        (None, 1, "assistant", "x" * 1_000_000),
        rows[0],
        rows[0],
    ]
    if split:
        limits(group_rows=20)
    formatted_df = format_chats(
        make_turns_df(spark, rows), turns_per_part=3 if split else 1024
    )
    assert collect_sorted_rows(
        compute_chat_digests(formatted_df), *DIGEST_COLUMNS
    ) == sort_rows(compute_expected_digests(rows))


def test_state_machine_accepts_only_alternating_roles(spark):
    roles = {"s": "system", "u": "user", "a": "assistant"}
    sequences = ["".join(seq) for n in range(1, 6) for seq in product(roles, repeat=n)]
    rows = [
        (n, turn, roles[r], "hi")
        for n, seq in enumerate(sequences)
        for turn, r in enumerate(seq)
    ]

    def validate_roles(seq):
        valid_prefix_len = len(re.match("s?(ua)*u?", seq)[0])
        return bool(re.fullmatch("s?(ua)+", seq)), (
            valid_prefix_len + 1 if valid_prefix_len < len(seq) else None
        )

    formatted_df = format_chats(make_turns_df(spark, rows), turns_per_part=2).where(
        "part = 0"
    )
    expected = sort_rows((n, *validate_roles(seq)) for n, seq in enumerate(sequences))
    assert (
        collect_sorted_rows(formatted_df, "conv_id", "valid", "first_fault") == expected
    )


def test_segments_follow_the_template(spark):
    template = replace(
        DEFAULT_TEMPLATE, begin="<|", separator="|>", end="</s>\n", loss_on_end=True
    )
    rows = [(1, 0, "user", "[INST]"), (1, 1, "assistant", "a & b")]
    (row,) = format_chats(make_turns_df(spark, rows), template).collect()
    assert row.formatted == "<|user|>&5;</s>\n<|assistant|>a &0; b</s>\n"
    assert [segment.text for segment in row.segments if segment.loss] == [
        "a &0; b",
        "</s>\n",
    ]


@pytest.mark.parametrize(
    "change", [{"end": "\n"}, {"end": "</s></s>"}, {"reserved": ("&",)}]
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(DEFAULT_TEMPLATE, **change)


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    result_df = compute_chat_digests(format_chats(make_turns_df(spark, [])))
    assert result_df.count() == 0
    assert not any(
        keyword in get_query_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
