import ast
import random
from datetime import UTC, date, datetime

import numpy as np
from pyspark.sql.functions import col

from platescore.functions.result_lines import (
    plain_decimal,
    parse_result_line,
    result_line,
)
from platescore.functions.spelling import clean_name, intended_label
from platescore.functions.times import (
    epoch_seconds,
    from_epoch_seconds,
    interval_start,
    month_start,
    week_start,
)
from tests.odd_tables import CUISINES
from tests.support import assert_same_rows, collect_tuples


def apply_column_function(spark, function, values, data_type: str) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_tuples(df.select(function(col("value"))))]


def test_plain_decimal_uses_shortest_round_trip_form_without_exponent(spark):
    rng = random.Random(0)
    numbers = [
        0.0,
        6.0,
        0.001,
        0.0001,
        1e-7,
        1e7,
        12345678.9,
        1e23,
        *(2.0**power for power in range(-60, 64)),
    ]
    numbers += [
        int(10 ** rng.uniform(0, 19)) / int(10 ** rng.uniform(0, 13))
        for _ in range(5000)
    ]
    numbers += [-number for number in numbers if number]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert apply_column_function(spark, plain_decimal, numbers, "double") == expected


def test_result_lines_are_python_tuple_literals_and_round_trip(spark):
    rng = random.Random(0)
    names = {
        *CUISINES,
        *(
            "".join(rng.choices("\\'nr\n\r (),1 ", k=rng.randrange(8)))
            for _ in range(2000)
        ),
    }
    schema = "cuisine string, total_reviews bigint, negative_reviews bigint, score bigint, avg_points double"
    summaries_df = spark.createDataFrame(
        [(name, 3, 1, -1, -1 / 3) for name in names], schema
    )
    lines_df = summaries_df.select("cuisine", result_line().alias("line"))
    for name, line in collect_tuples(lines_df):
        assert ast.literal_eval(line) == (name, (3, 1, -1, -1 / 3))
        assert "\n" not in line and "\r" not in line
    assert_same_rows(lines_df.select(*parse_result_line(col("line"))), summaries_df)


def test_time_buckets_ignore_session_time_zone(spark):
    # In the session time zone, the first timestamp falls in a DST gap and the second in a DST overlap.
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 39, 999_999),
        datetime(2025, 11, 2, 1, 30, 40),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    truncated = [ts.replace(microsecond=0) for ts in timestamps]
    seconds = [int(ts.replace(tzinfo=UTC).timestamp()) for ts in truncated]
    starts = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 30, 40),
        datetime(1969, 12, 31, 23, 59, 20),
    ]
    assert (
        apply_column_function(spark, epoch_seconds, timestamps, "timestamp_ntz")
        == seconds
    )
    assert (
        apply_column_function(spark, from_epoch_seconds, seconds, "bigint") == truncated
    )
    assert (
        apply_column_function(
            spark, lambda ts: interval_start(ts, 40), timestamps, "timestamp_ntz"
        )
        == starts
    )


def test_weeks_start_on_monday_and_months_on_first_day(spark):
    timestamps = [datetime(2024, 9, 1, 23, 59), datetime(2024, 9, 2), None]
    assert apply_column_function(spark, week_start, timestamps, "timestamp_ntz") == [
        date(2024, 8, 26),
        date(2024, 9, 2),
        None,
    ]
    assert apply_column_function(spark, month_start, timestamps, "timestamp_ntz") == [
        date(2024, 9, 1),
        date(2024, 9, 1),
        None,
    ]


def test_clean_name_normalizes_only_spaces_case_and_unicode_composition(spark):
    expected = {
        "  CAFÉ   Bar ": "café bar",
        "\tA": "\ta",
        "ΟΣ": "ος",
        "  ": None,
        None: None,
    }
    assert apply_column_function(spark, clean_name, expected, "string") == list(
        expected.values()
    )


def test_intended_label_ignores_only_surrounding_spaces_and_ascii_case(spark):
    expected = {
        " NEGATIVE ": "Negative",
        "Positive": "Positive",
        "Positive\n": None,
        "Poſitive": None,
        None: None,
    }
    assert apply_column_function(spark, intended_label, expected, "string") == list(
        expected.values()
    )
