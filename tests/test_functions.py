"""Tests for column expressions and SQL fragments."""

import math
import random
import re
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from spokework.functions import arrays, quoting, text, times, variants
from spokework.functions.geo import haversine_km


@pytest.fixture
def each(spark):
    """Return a helper that evaluates an expression on column ``x`` for each value, in order."""

    def evaluate(expression, values, sql_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"x {sql_type}")
        column = (
            F.expr(expression)
            if isinstance(expression, str)
            else expression(F.col("x"))
        )
        return [row[0] for row in df.select(column).collect()]

    return evaluate


def test_haversine_is_symmetric_and_null_for_missing_coordinate(each):
    cases = {
        (0.0, 0.0, 0.0, 1.0): 111.194927,
        (0.0, 179.5, 0.0, -179.5): 111.194927,
        (40.7, -74.0, 40.8, -73.9): 13.949997,
        (8.0, 0.0, -8.0, 180.0): 20015.086796,
        (42.3, -66.5, 42.3, -66.5): 0.0,
        (1.0, 2.0, None, 4.0): None,
    }
    forward = each(
        lambda x: haversine_km(x[0], x[1], x[2], x[3]), cases, "array<double>"
    )
    reverse = each(
        lambda x: haversine_km(x[2], x[3], x[0], x[1]), cases, "array<double>"
    )
    assert forward == reverse == pytest.approx(list(cases.values()), abs=1e-6)
    assert math.isnan(each(lambda x: haversine_km(x, x, x, x), [math.nan], "double")[0])


def test_time_functions_ignore_session_time_zone(each):
    timestamps = [
        datetime(2019, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        None,
    ]
    hours = [datetime(2019, 3, 10, 2), datetime(1969, 12, 31, 23), None]
    months = [date(2019, 3, 1), date(1969, 12, 1), None]
    assert each(times.hour_start, timestamps, "timestamp_ntz") == hours
    assert each(times.month_start, timestamps, "timestamp_ntz") == months
    in_december = each(
        lambda x: times.in_month(x, date(1969, 12, 9)), timestamps, "timestamp_ntz"
    )
    assert in_december == [False, True, None]


def test_sentences_match_python_split_and_strip(each):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aあ。.!？ 　\n\r\x85", k=n % 15)) for n in range(2_000)
    ]
    splits = (re.split("(?<=[。！？.!?])|\n", value) for value in texts)
    assert each(text.sentences, texts) == [
        [p.strip() for p in ps if p.strip()] for ps in splits
    ]


def test_term_counts_are_computed_per_row(each):
    texts = ["Bb2 料金料金 あ,bB2 É", "", None]
    counts = each(lambda x: arrays.term_counts(text.search_terms(x)), texts)
    assert dict(counts[0]) == Counter(["bb2", "bb2", "料金", "金料", "料金"])
    assert counts[1:] == [[], None]


def test_format_prompt_preserves_braces_in_values(each):
    prompts = each(
        lambda x: text.format_prompt("{1}{0} {x} 5%", x, F.lit(7)), ["{1}", None]
    )
    assert prompts == ["7{1} {x} 5%", None]
    with pytest.raises(ValueError, match="slot 1"):
        text.format_prompt("{1}", F.lit("only one"))


def test_unit_vector_is_null_for_zero_or_invalid_vectors(each):
    vectors = [[3.0, 4.0], [0.0], [], [1.0, None], [math.inf], [math.nan], None]
    assert each(arrays.unit_vector, vectors, "array<double>") == [
        [0.6, 0.8],
        *[None] * 6,
    ]


@pytest.mark.parametrize(
    ("sql_type", "cases"),
    [
        (
            "int",
            {"3": 3, '"3.0"': 3, "1e3": 1000, "3.5": None, "true": None, "[3]": None},
        ),
        (
            "double",
            {'" 1.5"': 1.5, '"NaN"': None, '"1d"': None, "true": None, "null": None},
        ),
        (
            "timestamp_ntz",
            {
                '"2019-03-10T02:30"': datetime(2019, 3, 10, 2, 30),
                '"2019"': None,
                "1": None,
            },
        ),
    ],
)
def test_json_fields_are_cast_strictly(each, sql_type, cases):
    expression = variants.extract_field(
        variants.parse_json_strict("x"), "a.b", sql_type
    )
    assert each(expression, [f'{{"a": {{"b": {value}}}}}' for value in cases]) == [
        *cases.values()
    ]


def test_quoted_literals_and_identifiers_round_trip_through_sql(spark):
    raw_text = "it's a \\n `name` -- {x}"
    df = spark.sql(
        f"SELECT {quoting.string_literal(raw_text)} AS {quoting.backticked(raw_text)}"
    )
    assert df.first().asDict() == {raw_text: raw_text}
