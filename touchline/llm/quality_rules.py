"""Rule-based quality filtering: drop non-prose lines, then documents that lost too much text.

Runs as a single projection of built-in functions, with no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from touchline.llm.corpus import WORD_PATTERN, select_texts

_SYMBOL_PATTERN = "[#*$%&|<>]"
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？]"""
_MENU_SEPARATOR_PATTERN = "[|»›·•]"

# Lines that consist only of a navigation link.
_NAVIGATION_PATTERN = (
    r"(?i)^\W*+(?:home|menu|next|previous|back to top|skip to content|read more|click here"
    r"|log in|sign in|sign up|contact us|share this)\W*+$"
)

# Phrases found in legal notices, consent banners and placeholder text.
_BOILERPLATE_PATTERN = (
    "all rights reserved|copyright (?:©|\\(c\\)|\\d{4})|(?:licensed|released) under"
    "|privacy policy|terms of (?:use|service)|cookie policy|uses? cookies"
    "|enable javascript|subscribe to our|lorem ipsum"
)


@dataclass(frozen=True)
class QualityRules:
    """Document-level and line-level quality thresholds."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 30
    # Punctuation limit per line: this percentage of its length or `free_marks`, whichever is larger.
    max_mark_percent: int = 15
    free_marks: int = 8
    # A line with separators counts as a menu if its entries average at most this many characters.
    menu_entry_chars: int = 30
    # Above this many characters per boilerplate phrase, a line counts as prose that mentions it.
    max_notice_chars: int = 200


def get_failed_line_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first rule a line fails (`navigation`, `boilerplate` or `punctuation`), or null.

    A line of any length is boilerplate if it has a high density of boilerplate phrases. It fails
    the punctuation rule if it has no sentence ending or too much punctuation. Blank lines pass.
    """
    n_chars = length(line).cast("bigint")
    n_separators = regexp_count(line, lit(_MENU_SEPARATOR_PATTERN))
    n_punctuation = regexp_count(line, lit(r"\p{Punct}"))
    n_phrases = regexp_count(lower(line), lit(_BOILERPLATE_PATTERN)).cast("bigint")
    is_short = n_chars <= rules.max_notice_chars
    is_menu = n_separators >= greatest(lit(2), n_chars / rules.menu_entry_chars)
    has_excess_punctuation = n_punctuation > greatest(
        lit(rules.free_marks), n_chars * rules.max_mark_percent / 100
    )
    return (
        when(~line.rlike(WORD_PATTERN), lit(None))
        .when(is_menu | (is_short & line.rlike(_NAVIGATION_PATTERN)), "navigation")
        .when(n_chars <= n_phrases * rules.max_notice_chars, "boilerplate")
        .when(
            ~line.rlike(_SENTENCE_END_PATTERN) | has_excess_punctuation, "punctuation"
        )
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean each document's text and flag whether it passes the quality rules.

    Metrics on the original text are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank
    lines that duplicate an earlier one) and `n_repeat_words` (words covered by a repeated trigram).
    `base_failed` flags text that is too short or too repetitive. `clean_text` holds the lines that
    pass, `line_faults` lists the rule each removed line failed, and `lost_chars` counts their
    characters. `kept` is true if the base checks pass and the loss is within the limit.

    Rows are evaluated independently, so duplicate rows and null ids are preserved. Null or empty
    text has all counts zero and is not kept. Long texts are not truncated.
    """
    tokenized_df = select_texts(docs).select(
        "doc_id",
        regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        regexp_count("text", lit(_SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
        length("text").cast("bigint").alias("chars"),
        transform(
            split("text", "\n"),
            lambda line: struct(
                line.alias("text"), get_failed_line_rule(line, rules).alias("fault")
            ),
        ).alias("lines"),
    )
    classified_df = tokenized_df.withColumns(
        {
            "windows": _get_sorted_trigrams(col("words")),
            "worded": F.filter("lines.text", lambda line: line.rlike(WORD_PATTERN)),
            "failed": F.filter("lines", lambda line: line.fault.isNotNull()),
            "passed": F.filter("lines", lambda line: line.fault.isNull()),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("worded") - size(array_distinct("worded")),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "lost_chars": length(array_join("failed.text", "")),
    }
    metrics_df = classified_df.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )

    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    within_loss_limit = 100 * col("lost_chars") <= rules.max_lost_percent * col("chars")
    return metrics_df.select(
        "doc_id",
        *(name for name in counts if name != "lost_chars"),
        base_failed.alias("base_failed"),
        (~base_failed & within_loss_limit).alias("kept"),
        "lost_chars",
        col("failed.fault").alias("line_faults"),
        array_join("passed.text", "\n").alias("clean_text"),
    )


def _get_sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = size(words) - 2
    trigrams = transform(
        sequence(lit(0), n_trigrams - 1),
        lambda i: struct(
            concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("words"),
            i.alias("at"),
        ),
    )
    return when(n_trigrams > 1, sort_array(trigrams))


def _count_repeated_words(trigrams: Column) -> Column:
    duplicate_indices = F.filter(
        sequence(lit(1), size(trigrams) - 1),
        lambda i: trigrams[i]["words"] == trigrams[i - 1]["words"],
    )
    word_positions = transform(
        duplicate_indices,
        lambda i: array(
            *(trigrams[j]["at"] + offset for j in (i - 1, i) for offset in range(3))
        ),
    )
    return when(trigrams.isNull(), 0).otherwise(
        size(array_distinct(flatten(word_positions)))
    )
