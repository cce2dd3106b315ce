"""Test line deduplication against a brute-force pairwise edit distance reference."""

import random

import pytest

from tests.comparing import get_query_plan
from tests.llm.corpora import (
    make_docs_df,
    sort_rows,
    generate_text,
    rank,
    collect_sorted_rows,
    split_words,
)
from touchline.llm.line_dedup import remove_repeated_lines


def within(a, b, max_edits):
    if a == b or not max_edits or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return any(
        within(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def brute_force(docs, max_edits, min_chars):
    seen, results = set(), {}
    for doc in sorted(set(docs), key=lambda doc: rank(doc[0])):
        lines = (doc[1] or "").split("\n")
        kept_lines = []
        num_near_duplicates = 0
        for line in lines:
            candidates = (
                other for other in seen if min(len(line), len(other)) >= min_chars
            )
            if not split_words(line):
                kept_lines.append(line)
            elif line not in seen:
                if any(within(line, other, max_edits) for other in candidates):
                    num_near_duplicates += 1
                else:
                    kept_lines.append(line)
                seen.add(line)
        results[doc] = (
            doc[0],
            len(lines),
            len(lines) - len(kept_lines),
            num_near_duplicates,
            "\n".join(kept_lines),
        )
    return sort_rows(results[doc] for doc in docs)


def generate_edited_lines(count):
    """Yield lines with lengths near powers of two, each with up to three random edits."""
    rng = random.Random(4)
    originals = [
        generate_text(n, 60)[:length]
        for n, length in enumerate((3, 19, 20, 31, 32, 33, 64, 130))
    ]
    for _ in range(count):
        line = rng.choice([*originals, "a" * 32, "", " \t"])
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice(
                (0, len(line), rng.randint(0, len(line)), rng.randint(0, len(line)))
            )
            line = (
                line[:pos]
                + rng.choice(["", "x", "😀"])
                + line[pos + rng.randint(0, 1) :]
            )
        yield line


def assert_matches_brute_force(spark, docs, max_edits):
    result_df = remove_repeated_lines(make_docs_df(spark, docs), max_edits)
    expected = brute_force(docs, max_edits, min_chars=20)
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "n_lines", "n_removed", "n_near", "clean_text"
        )
        == expected
    )
    return sum(row[3] for row in expected)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_line_dedup_matches_brute_force(spark, max_edits):
    lines = list(generate_edited_lines(500))
    docs = [(70 - n, "\n".join(lines[n::100])) for n in range(100)]
    assert assert_matches_brute_force(spark, docs, max_edits) >= 50 * max_edits


def test_handles_edge_case_rows_and_very_long_lines(spark):
    long_line = generate_text(1, 20_000)
    line = generate_text(2, 10)
    docs = [
        (1, None),
        (2, ""),
        (3, long_line),
        (4, f"{long_line[:60_000]}?{long_line[60_000:]}\n{long_line[:-2]}"),
        (5, f"{line}\n\n{line}"),
        (5, f"{line}\n\n{line}"),
        (5, generate_text(3, 10)),
        (None, f"{line}.\n{generate_text(4, 10)}"),
    ]
    assert assert_matches_brute_force(spark, docs, max_edits=1) == 2


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    result_df = remove_repeated_lines(make_docs_df(spark, []))
    assert result_df.count() == 0
    assert not any(
        keyword in get_query_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
