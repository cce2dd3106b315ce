"""Test quality metrics against a pure Python reference, and line filters on synthetic pages."""

import random
from collections import Counter

from tests.comparing import get_query_plan
from tests.llm.corpora import (
    make_docs_df,
    sort_rows,
    make_edge_case_docs,
    generate_text,
    collect_sorted_rows,
    split_words,
)
from touchline.llm import queries
from touchline.llm.corpus import read_corpus_table
from touchline.llm.quality_rules import evaluate_quality

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def measures(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(8)
    fragments = ["a ", "b ", "é😀 ", "<#> ", "\n", "\r\n", "\t"]
    docs = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ] + make_edge_case_docs()
    expected = sort_rows((doc_id, *measures(text or "")) for doc_id, text in docs)
    assert (
        collect_sorted_rows(
            evaluate_quality(make_docs_df(spark, docs)), "doc_id", *METRIC_COLUMNS
        )
        == expected
    )


def test_filters_lines_then_drops_documents_with_excessive_text_loss(spark):
    body = f"{generate_text(1, 120)}.\n\n{generate_text(2, 30)}. {generate_text(3, 2)}"
    bad_lines = [
        "Home | News | Shop",
        "Read more »",
        "© All Rights Reserved.",
        "no ending here",
    ]
    docs = [
        (1, "\n".join([body, *bad_lines])),
        (2, f"{body}\n{generate_text(4, 90).replace(' ', '!!! ')}"),
        (3, f"{generate_text(5, 49)}."),
        (4, None),
    ]
    quality_df = evaluate_quality(make_docs_df(spark, docs))
    assert collect_sorted_rows(
        quality_df, "doc_id", "kept", "line_faults", "clean_text"
    ) == [
        (1, True, ["navigation", "navigation", "boilerplate", "punctuation"], body),
        (2, False, ["punctuation"], body),
        (3, False, [], docs[2][1]),
        (4, False, [], ""),
    ]


def test_removes_long_boilerplate_but_keeps_prose_with_boilerplate_phrases(spark):
    # These notices are synthetic.
    cookie_banner = (
        "This site uses cookies to remember your choices, to count its visitors and to show offers "
        "that may interest you. By going on you agree to our cookie policy and our privacy policy, "
        "and you can change your mind at any time in the settings."
    )
    license_notice = (
        "Copyright 2020 Example Makers. This work is licensed under the Example Licence, and may "
        "be copied only together with this notice. It comes as it is, without a warranty of any "
        "kind, and its makers are not liable for any damage that it does."
    )
    body = (
        f"{generate_text(1, 150)} privacy policy {generate_text(2, 150)} terms of use."
    )
    notices = [cookie_banner, license_notice, " ".join([cookie_banner] * 20)]
    quality_df = evaluate_quality(
        make_docs_df(spark, [(n, f"{body}\n{x}") for n, x in enumerate(notices)])
    )
    assert collect_sorted_rows(
        quality_df, "doc_id", "line_faults", "lost_chars", "clean_text"
    ) == [(n, ["boilerplate"], len(notice), body) for n, notice in enumerate(notices)]


def test_quality_filter_matches_labels_without_python_udfs_or_shuffle(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    quality_df = queries.quality_verdicts(spark, data_dir)
    assert not any(
        keyword in get_query_plan(quality_df)
        for keyword in ("Python", "Arrow", "Exchange")
    )

    labeled_pdf = quality_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    pass_rates = labeled_pdf[~labeled_pdf.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05


def test_handles_empty_input(spark):
    assert evaluate_quality(make_docs_df(spark, [])).count() == 0
