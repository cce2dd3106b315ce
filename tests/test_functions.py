"""Compare column expressions with Python's parsers on synthetic and malformed input."""

import json
import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit, struct

from touchline.functions import instants, payloads
from touchline.functions.coercion import read_number, parse_utc_timestamp
from touchline.functions.outcomes import bucketize, label_1x2, over_line
from touchline.operators.statistics import percentage


def evaluate(spark, expression, **columns) -> list:
    df = spark.createDataFrame(pa.table(columns))
    return df.select(expression).toArrow().column(0).to_pylist()


def test_parses_numbers_without_precision_loss(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices("0001259+-.e ", k=rng.randrange(1, 7))) for _ in range(3000)
    ]
    texts += [
        "9007199254740993.0",
        "9223372036854775807",
        "9223372036854775808",
        "12\n",
        "\t12",
    ]
    texts += [
        "-9223372036854775808.00",
        "1." + "0" * 60,
        "1." + "0" * 60 + "1",
        "0e999",
        "１２",
    ]
    texts += [
        "0" * 50 + "7",
        "1" + "0" * 50 + "e-49",
        "12d",
        "0x10",
        "NaN",
        "Infinity",
        "",
        None,
    ]

    def compute_expected(text):
        pattern = r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *"
        if text is None or not re.fullmatch(pattern, text, re.ASCII):
            return {"value": None, "fractional": False}
        number = Fraction(Decimal(text))
        is_integer = number.denominator == 1
        return {
            "value": int(number) if is_integer and -(2**63) <= number < 2**63 else None,
            "fractional": not is_integer,
        }

    actual = evaluate(spark, read_number(col("text")), text=texts)
    assert dict(zip(texts, actual)) == {text: compute_expected(text) for text in texts}


@pytest.mark.parametrize("all_iso_forms", [False, True])
def test_parses_timestamps_in_utc(spark, all_iso_forms):
    common_cases = {
        "2024-02-29": "2024-02-29T00:00:00Z",
        "2023-03-12 02:30:00": "2023-03-12T02:30:00Z",
        "2023-08-05T20:00:00+02:00": "2023-08-05T18:00:00Z",
        "2023-08-05T18:00:00.1234567Z": "2023-08-05T18:00:00.123456Z",
        "2023-08-05T20:00:00+19:00": "2023-08-05T01:00:00Z",
        "2023-03-11T20:00:00-23:59": "2023-03-12T19:59:00Z",
    }
    extra_iso_cases = {
        "2023-08-05T18:30": "2023-08-05T18:30:00Z",
        "20230805T203000+0200": "2023-08-05T18:30:00Z",
        "2023-08-05T18:00:00,5-03": "2023-08-05T21:00:00.5Z",
        "2023-08-05T18:00-0030": "2023-08-05T18:30:00Z",
    }
    invalid_cases = [
        "2023-02-29",
        "2023-08-05T24:00:00",
        "2023-08-05T18:00:60Z",
        "2023-8-5",
        "2023",
        "now",
    ]
    invalid_cases += [
        "TBD",
        "",
        " 2023-08-05",
        "2023-08-05\n",
        "2023-08-05T18:00:00 UTC",
        None,
    ]
    invalid_cases += ["2023-08-05T18:00:00+24:00", "2023-08-05T18:00:00+02:60"]
    texts = [*common_cases, *extra_iso_cases, *invalid_cases]
    valid_cases = common_cases | extra_iso_cases if all_iso_forms else common_cases
    expected = [
        datetime.fromisoformat(valid_cases[t]) if t in valid_cases else None
        for t in texts
    ]
    assert (
        evaluate(spark, parse_utc_timestamp(col("text"), all_iso_forms), text=texts)
        == expected
    )


def test_formats_timestamps_in_utc(spark):
    timestamps = [
        datetime(2023, 3, 12, 2, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_990, tzinfo=UTC),
    ]
    formatted = array(
        instants.format_utc_date("t"),
        instants.format_compact_timestamp("t"),
        instants.format_iso_timestamp("t"),
    )
    assert evaluate(spark, formatted, t=timestamps) == [
        [
            f"{t:%Y-%m-%d}",
            f"{t:%Y%m%dT%H%M%S}",
            t.isoformat(timespec="microseconds"),
        ]
        for t in timestamps
    ]


def test_drops_only_invalid_utf8_bytes(spark):
    # Generate a random mix of valid and invalid UTF-8 byte sequences.
    rng = Random(2)
    fragments = [c.encode() for c in "aé€😀\ufffd"]
    fragments += [bytes([b]) for b in b"\x80\xbf\xc3\xe2\xed\xa0\xf0\xff"]
    bodies = [b'"' + b"".join(rng.choices(fragments, k=6)) + b'"' for _ in range(2000)]
    texts = evaluate(spark, payloads.drop_invalid_utf8(col("body")), body=bodies)
    assert [json.loads(t) for t in texts] == [
        json.loads(b.decode(errors="ignore")) for b in bodies
    ]


def test_json_document_requires_exactly_one_value(spark):
    valid_json = ["{}", " [1]\n", "null", "3", '"a"', '{"a":1,"a":2}']
    invalid_json = [
        "",
        " ",
        "{} x",
        "{}{}",
        "1,2",
        "1]",
        "[1",
        '{"a":',
        "[1,]",
        "{'a':1}",
        "NaN",
        None,
    ]
    is_valid = payloads.parse_json_document(col("text")).isNotNull()
    assert evaluate(spark, is_valid, text=valid_json + invalid_json) == [
        t in valid_json for t in valid_json + invalid_json
    ]


def test_labels_handle_boundary_values(spark):
    cases = {
        (100, 0): ("1", 1),
        (101, 0): (None, 1),
        (0, 99): ("2", 1),
        (0, 100): (None, 1),
        (1, 1): ("X", 0),
        (2, 1): ("1", 1),
        (-1, 3): ("2", 0),
        (2**63 - 1, -5): (None, 1),
        (2**63 - 1, 2**63 - 1): ("X", 1),
        (None, 3): (None, None),
    }
    home, away = zip(*cases)
    actual = evaluate(
        spark, struct(label_1x2(), over_line()), goals_home=home, goals_away=away
    )
    assert [tuple(labels.values()) for labels in actual] == list(cases.values())


def test_bucketize_rejects_mismatched_edges_and_labels(spark):
    with pytest.raises(ValueError, match="one more edge"):
        bucketize(lit(1), [0, 1], ["a", "b"])


def test_percentage_rounds_half_to_even(spark):
    cases = [(part, total) for total in (3, 7, 800, 4000, 20000) for part in range(4)]
    parts, totals = zip(*cases, (0, 0))
    expected = [
        float((Decimal(100 * p) / t).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
        for p, t in cases
    ]
    assert evaluate(spark, percentage("part", "total"), part=parts, total=totals) == [
        *expected,
        None,
    ]
