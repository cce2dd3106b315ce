"""Test the q-gram filter and banded alignment against brute-force alignment of every passage."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    make_docs_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    collect_sorted_rows,
)
from touchline.llm.decontamination import (
    LeakRules,
    PassageIndex,
    flag_contaminated,
    drop_contaminated,
    find_leaks,
)

BENCHMARK_ITEMS = [
    (1, generate_text(1, 40)),
    (2, generate_text(2, 9)),
    (3, generate_text(3, 25)),
    (None, generate_text(4, 20)),
]
EDGE_CASE_ITEMS = [(5, None), (6, ""), (7, "la la"), BENCHMARK_ITEMS[0]]


def plain(text):
    return " ".join("".join(c.lower()[0] if c.isalnum() else " " for c in text).split())


def min_edit_distances(passages, text):
    chars = np.array([*map(ord, text)])
    positions = np.arange(len(text) + 1, dtype=np.int16)
    costs = np.zeros((len(passages), len(text) + 1), np.int16)
    for prefix_len, column in enumerate(
        np.array([[*map(ord, p)] for p in passages]).T, 1
    ):
        costs[:, 1:] = np.minimum(
            costs[:, :-1] + (chars != column[:, None]), costs[:, 1:] + 1
        )
        costs[:, 0] = prefix_len
        costs = np.minimum.accumulate(costs - positions, axis=1) + positions
    return costs.min(axis=1)


def cut(text, width, stride):
    last_start = len(text) - width
    return [
        text[start : start + width]
        for start in {*range(0, last_start, stride), last_start}
    ]


def brute_force(texts, items, rules):
    for item_idx, item_text in enumerate(map(plain, items)):
        max_width = min(len(item_text), rules.passage_chars)
        widths = (
            {max_width, min(max_width, rules.excerpt_chars)}
            if max_width >= rules.min_chars
            else ()
        )
        passage_groups = [cut(item_text, width, rules.stride) for width in widths]
        passages = [passage for group in passage_groups for passage in group]
        for row_idx, text in enumerate(map(plain, texts)):
            distances = [
                d for group in passage_groups for d in min_edit_distances(group, text)
            ]
            match_distances = [
                d
                for d, p in zip(distances, passages)
                if d <= len(p) * rules.max_error_rate
            ]
            if match_distances:
                yield row_idx, item_idx, len(match_distances) / len(passages), min(
                    match_distances
                )


def add_typos(text, positions):
    return "".join("z" if pos in positions else char for pos, char in enumerate(text))


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "z", "z" + text[pos]]) + text[pos + 1 :]
    return text


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize("rules", [LeakRules(), LeakRules(40, 7, 25, 0.12, 5)])
def test_filter_has_no_false_negatives_or_false_positives(rules):
    rng = random.Random(3)
    items = [text for _, text in BENCHMARK_ITEMS] + ["la " * 30]
    texts = ["", "la " * 40]
    for n in range(80):
        leak = apply_random_edits(
            rng, rng.choice(items)[rng.choice((0, 0, 20)) :], rng.randint(0, 14)
        )
        texts.append(
            f"{generate_text(n + 50, n % 3 * 5)} {leak} {generate_text(n + 200, n % 2 * 5)}"
        )

    expected = sorted(brute_force(texts, items, rules))
    assert sorted(zip(*PassageIndex(items, rules).leaks(texts))) == expected
    assert 20 < len(expected) < 80


@pytest.mark.parametrize(
    ("chars", "typos"),
    [(50, ()), (50, (9, 25, 40)), (80, (20, 60)), (80, range(32, 50, 3))],
)
def test_detects_partial_excerpt_at_any_offset(chars, typos):
    item = BENCHMARK_ITEMS[0][1]
    excerpts = [
        add_typos(item[start : start + chars], typos)
        for start in range(len(item) - chars + 1)
    ]
    row_indices, *_ = PassageIndex([item], LeakRules()).leaks(
        [f"xxxx{e}xxxx" for e in excerpts]
    )
    assert list(row_indices) == list(range(len(excerpts)))


@pytest.mark.parametrize("others", [[], ["", BENCHMARK_ITEMS[0][1]]])
def test_short_item_matches_only_standalone_occurrences(others):
    # These questions are synthetic.
    items = ["Who founded Zorbia?", "Is Dr. Quux tall?", *others]
    texts = [
        f"{generate_text(7, 20)}\nQuestion: WHO founded  Zorbia? Nobody knows.",
        "The king who founded Zorbia died young.",
        f'{generate_text(8, 20)} "is Dr. Quux tall" {generate_text(9, 20)}',
        "Is Dr.",
        "Quux tall?",
    ]
    leaks = PassageIndex(items, LeakRules()).leaks(texts)
    assert list(zip(*leaks)) == [(0, 0, 1.0, 0), (2, 1, 1.0, 0)]


def test_ignores_passage_split_across_documents():
    item = generate_text(1, 40)[:80]
    assert len(PassageIndex([item], LeakRules()).leaks([item[:40], item[40:]])[0]) == 0


@pytest.mark.parametrize("block_bytes", [300, 4 << 20])
def test_leak_detection_ignores_case_and_punctuation(spark, block_bytes):
    docs = [
        (
            1,
            f"{generate_text(10, 30)} {BENCHMARK_ITEMS[0][1].upper().replace(' ', ',\n')}",
        ),
        (2, f"{generate_text(11, 60_000)} {BENCHMARK_ITEMS[1][1]}"),
        (None, BENCHMARK_ITEMS[3][1]),
        *make_edge_case_docs(),
    ]
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    leaks_df = find_leaks(
        make_docs_df(spark, docs), benchmark_df, block_bytes=block_bytes
    )
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "coverage", "edits"
    ) == sort_rows([(1, 1, 1.0, 0), (2, 2, 1.0, 0), (None, None, 1.0, 0)])


def test_flags_and_drops_only_contaminated_rows(spark):
    contaminated = [
        (9005, BENCHMARK_ITEMS[2][1]),
        (None, BENCHMARK_ITEMS[2][1]),
        (None, BENCHMARK_ITEMS[2][1]),
    ]
    docs_df = make_docs_df(spark, contaminated + make_edge_case_docs())
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS)

    expected_flags = [
        (doc[0], doc in contaminated) for doc in contaminated + make_edge_case_docs()
    ]
    assert collect_sorted_rows(
        flag_contaminated(docs_df, benchmark_df), "doc_id", "contaminated"
    ) == sort_rows(expected_flags)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        make_edge_case_docs()
    )


def test_handles_empty_inputs(spark):
    assert (
        flag_contaminated(
            make_docs_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert drop_contaminated(
        make_docs_df(spark, BENCHMARK_ITEMS), make_benchmark_df(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_rejects_error_rate_above_qgram_lemma_bound():
    with pytest.raises(ValueError, match="q-gram"):
        LeakRules(max_error_rate=0.2)
