"""Remove exact and near-duplicate lines, using only built-in Spark functions.

Two lines are within edit distance k if and only if both can be split at k gaps, each deleting zero
or one character, so that the same substrings remain (Bocek et al., "Fast similarity search in large
dictionaries", 2007). These deletion variants are hashed into join keys. All lines with the same key
are near duplicates, so each is joined only to the earliest one, avoiding an all-pairs join.

A line has two variants per character and gap, far too many to shuffle for a whole corpus. Two
prefilters, neither with false negatives, first narrow down the candidates:

1. k edits leave one of k + 1 segments intact, so a line must share a segment with another line.
2. Deleting whole blocks of characters must also produce equal variants. The first gap is then
   tried at every character only within the matching blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    crc32,
    explode,
    expr,
    flatten,
    floor,
    isnull,
    left,
    levenshtein,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from touchline.llm.corpus import MAX_DOC_ID, WORD_PATTERN, select_texts
from touchline.workspace import materialize

_NUM_SALTS = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_repeated_lines(
    docs_df: DataFrame, max_edits: int = 1, min_chars: int = 20
) -> DataFrame:
    """Remove every line that is within `max_edits` character edits of an earlier one.

    Lines are ordered by `doc_id` and position and compared against the original input, so the
    earlier line may be in the same document or be removed itself. Lines under `min_chars` must
    match exactly, since one edit can change their meaning. Blank lines are always kept. The cost
    of a long line that passes the prefilters grows with its length to the power of `max_edits`.

    Returns `doc_id`, `n_lines`, `n_removed`, `n_near` (removed lines that were not exact
    duplicates) and `clean_text` for each row. A null text is treated as one blank line. Null IDs
    sort last, ties are broken by a hash of the text, and duplicate rows get the same result.
    """
    if max_edits < 0 or min_chars < 2 * max_edits * (max_edits + 2):
        raise ValueError("Lines of `min_chars` are too short for this many edits.")
    doc_key = struct(
        coalesce("doc_id", lit(MAX_DOC_ID)).alias("id"), F.hash("text").alias("hash")
    )
    texts_df = select_texts(docs_df).withColumn("owner", doc_key)

    lines_df = texts_df.select(
        "owner", posexplode(split("text", "\n")).alias("number", "line")
    )
    lines_df = lines_df.where(col("line").rlike(WORD_PATTERN)).withColumn(
        "chars", F.length("line")
    )
    allow_fuzzy_match = (col("chars") >= min_chars) & lit(max_edits > 0)
    first_occurrences_df = _checkpoint_and_release_shuffles(
        lines_df.groupBy(
            xxhash64("line").alias("id"),
            crc32("line").alias("checksum"),
            when(allow_fuzzy_match, _hash_segments(max_edits)).alias("keys"),
        )
        .agg(F.min(struct("owner", "number")).alias("first"))
        .select("id", "keys", "first.*")
    )
    near_duplicates_df = _find_near_duplicates(
        _find_candidate_lines(texts_df, first_occurrences_df), max_edits
    ).withColumn("near", lit(True))

    doc_results_df = (
        first_occurrences_df.join(near_duplicates_df, ["owner", "number"], "left")
        .groupBy("owner")
        .agg(
            collect_list(when(isnull("near"), col("number"))).alias("novel"),
            count("near").alias("n_near"),
        )
    )
    blank_indices = array_compact(
        transform("lines", lambda line, i: when(~line.rlike(WORD_PATTERN), i))
    )
    return (
        texts_df.join(doc_results_df, "owner", "left")
        .withColumn("lines", split("text", "\n"))
        .withColumn(
            "kept", sort_array(concat(coalesce("novel", array()), blank_indices))
        )
        .select(
            "doc_id",
            size("lines").cast("bigint").alias("n_lines"),
            (size("lines") - size("kept")).cast("bigint").alias("n_removed"),
            zeroifnull("n_near").alias("n_near"),
            expr("array_join(transform(kept, i -> lines[i]), '\\n') AS clean_text"),
        )
    )


def _checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and have Spark delete its upstream shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df.select("*")).rows
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _get_length_buckets(max_edits: int) -> Column:
    """Return a line's log2 length buckets. Lines within `max_edits` share at least one bucket."""
    lengths = (col("chars"), col("chars") - max_edits)
    return array_distinct(array(*(F.length(F.bin(length)) - 1 for length in lengths)))


def _hash_segments(max_edits: int) -> Column:
    """Hash a line's prefix, its suffix, and its inner segments at each shift up to `max_edits`."""

    def hash_for_bucket(bucket: Column) -> Column:
        stride = floor(F.pow(lit(2), bucket) / (max_edits + 1)).cast("int")
        width = stride - max_edits
        starts = [(0, lit(0)), (max_edits, col("chars") - width)]
        starts += [
            (n, n * stride + shift)
            for n in range(1, max_edits)
            for shift in range(max_edits + 1)
        ]
        segments = (
            (lit(n), substr(col("line"), start + 1, width)) for n, start in starts
        )
        return array(*(xxhash64(*segment) for segment in segments))

    return flatten(transform(_get_length_buckets(max_edits), hash_for_bucket))


def _find_candidate_lines(
    texts_df: DataFrame, first_occurrences_df: DataFrame
) -> DataFrame:
    """Return distinct lines that share a segment, with their text and an `id` in corpus order."""
    matched_df = _filter_shared_keys(
        first_occurrences_df.withColumn("key", explode("keys"))
    )
    line_numbers_df = matched_df.groupBy("owner").agg(
        collect_set("number").alias("numbers")
    )
    candidates_df = (
        texts_df.join(line_numbers_df, "owner")
        .dropDuplicates(["owner"])
        .withColumn("lines", split("text", "\n"))
        .withColumn("number", explode("numbers"))
        .select("owner", "number", expr("lines[number] AS line"))
    )
    ordered_df = _checkpoint_and_release_shuffles(candidates_df).orderBy(
        "owner", "number"
    )
    extra_cols = {"id": monotonically_increasing_id(), "chars": F.length("line")}
    return _checkpoint_and_release_shuffles(ordered_df.withColumns(extra_cols))


def _find_near_duplicates(candidates_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the `owner` and `number` of each candidate within `max_edits` of an earlier one."""
    # A block size near sqrt(line length) minimizes the total variants across both passes.
    block_size = expr("shiftleft(1, int(scale / 2) + 1)")
    block_level_df = candidates_df.withColumn(
        "scale", explode(_get_length_buckets(max_edits))
    )
    block_level_df = block_level_df.withColumns(
        {"step": block_size, "low": lit(0), "high": col("chars")}
    )
    blocks_df = _filter_shared_keys(_generate_deletion_keys(block_level_df, max_edits))
    blocks_df = blocks_df.selectExpr(
        "id", "head AS low", "head + step - 1 AS high"
    ).distinct()
    char_level_df = _checkpoint_and_release_shuffles(
        candidates_df.join(blocks_df, "id")
    ).withColumn("step", lit(1))

    pairs_df = _filter_shared_keys(
        _generate_deletion_keys(char_level_df, max_edits)
    ).where("earliest < id")
    pairs_df = pairs_df.groupBy("id", "earliest").agg(
        F.max(struct("head", "tail")).alias("ends")
    )
    earlier_df = candidates_df.selectExpr("id AS earliest", "line AS other")
    line_pairs_df = pairs_df.join(earlier_df, "earliest").join(candidates_df, "id")
    is_match = _is_within_edit_distance(
        col("line"), col("other"), col("ends"), max_edits
    )
    return _checkpoint_and_release_shuffles(
        line_pairs_df.where(is_match).select("owner", "number").distinct()
    )


def _generate_deletion_keys(lines_df: DataFrame, n_gaps: int) -> DataFrame:
    """Emit a `key` per deletion variant, with gaps of `step` or `step` - 1 chars at stride `step`.

    The first gap starts between `low` and `high`. `head` is the prefix length before the first
    gap, and `tail` is the suffix length after the last.
    """
    variants_df = lines_df.withColumns(
        {"key": xxhash64("step"), "done": lit(0), "head": lit(0)}
    )
    for gap in range(n_gaps):
        bounds_sql = "done, chars" if gap else "low, least(high, chars)"
        variants_df = (
            variants_df.withColumn("at", expr(f"explode(sequence({bounds_sql}, step))"))
            .withColumn("head", col("head" if gap else "at"))
            .withColumn("key", expr("xxhash64(key, substr(line, done + 1, at - done))"))
            .withColumn("deleted", expr("explode(array(step - 1, step))"))
            .withColumn("done", expr("least(at + deleted, chars)"))
        )
    return variants_df.selectExpr(
        "id",
        "step",
        "head",
        "chars - done AS tail",
        "xxhash64(key, substr(line, done + 1)) AS key",
    )


def _filter_shared_keys(df: DataFrame) -> DataFrame:
    """Keep rows that share a `key` with another `id`, adding the key's minimum ID as `earliest`.

    Keys are partially aggregated before the shuffle, and the join back is salted to avoid skew.
    """
    salted_df = df.withColumn("salt", pmod(F.hash("id"), lit(_NUM_SALTS)))
    key_stats_df = salted_df.groupBy("key").agg(
        F.min("id").alias("earliest"),
        F.max("id").alias("latest"),
        expr("bit_or(shiftleft(1L, salt)) AS salts"),
    )
    shared_keys_df = (
        key_stats_df.where("earliest < latest")
        .withColumn("salt", explode(lit(list(range(_NUM_SALTS)))))
        .where("getbit(salts, salt) = 1")
        .select("key", "salt", "earliest")
    )
    return salted_df.join(shared_keys_df.hint("shuffle_hash"), ["key", "salt"])


def _is_within_edit_distance(
    line: Column, other: Column, affix_lengths: Column, max_edits: int
) -> Column:
    """Check the edit distance, aligning only the text between the common prefix and suffix."""
    prefix_len = affix_lengths["head"]
    suffix_len = affix_lengths["tail"]
    middles = (
        substr(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len)
        for text in (line, other)
    )
    return (
        (left(line, prefix_len) == left(other, prefix_len))
        & (right(line, suffix_len) == right(other, suffix_len))
        & (levenshtein(*middles, max_edits) >= 0)
    )
