"""Builders for small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchline.llm.corpus import MAX_DOC_ID

Doc = tuple[int | None, str | None]

# Column names that collide with those the operators create.
CONFLICTING_COLUMNS = "row key shard size rank draw origin score fingerprint text_hash line owner words kept".split()

_SYLLABLES = "an er th on ing re é ñ üb ka lo mi".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_docs() -> list[Doc]:
    """Build documents that cover edge cases.

    Includes null, empty, blank and very long texts; null, negative and duplicate IDs; and a
    duplicate row.
    """
    long_text = generate_text(900, 30_000)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, long_text),
        (9004, f"{generate_text(901, 5)} {long_text[70_000:90_000]}"),
        (None, generate_text(902, 70)),
        (None, generate_text(903, 70)),
        (-5, generate_text(903, 70)),
        (9005, generate_text(904, 60)),
        (9005, generate_text(904, 60)),
        (9005, generate_text(905, 60)),
        (9006, "ÉCOLE Straße \x00 😀 İ \x1c x"),
        (9007, "la " * 400),
        (9008, "la " * 90),
    ]


def make_docs_df(spark: SparkSession, docs: list[Doc]) -> DataFrame:
    """Build a multi-partition documents DataFrame that includes `CONFLICTING_COLUMNS`."""
    ids = [doc[0] for doc in docs]
    texts = [doc[1] for doc in docs]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return add_conflicting_columns(spark.createDataFrame(table).repartition(3))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def rank(doc_id: int | None) -> int:
    """Return the sort key for a document ID, with nulls last."""
    return MAX_DOC_ID if doc_id is None else doc_id


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace into UTF-8 encoded words."""
    return (text or "").encode().split()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic, null-safe order."""
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted_rows`."""
    return sorted(rows, key=repr)
