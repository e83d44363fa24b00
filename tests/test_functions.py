import math
from datetime import UTC, date, datetime, timedelta, timezone
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeflow.functions import dates, numbers, parsing, text
from gaugeflow.functions.documents import parse_json_object
from tests.compare import collect_rows


def evaluate(spark, column_fn, inputs, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in collect_rows(df.select(column_fn(F.col("x"))))]


def assert_cases(spark, column_fn, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_parse_number_is_strict(spark):
    valid = {
        "10": 10,
        " -2.50\t\r\n": -2.5,
        "+.5": 0.5,
        "5.": 5,
        "1E1": 10,
        "8.8e-1": 0.88,
    }
    infinite = {
        "inf": math.inf,
        "-INFINITY": -math.inf,
        "+Inf": math.inf,
        "1e999": math.inf,
    }
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "Ice",
        "1,250",
        "12d",
        "2f",
        "0x1p3",
        "１２",
        "1e",
        "1\x0b",
    ]
    assert_cases(spark, parsing.parse_number, valid | infinite | dict.fromkeys(invalid))


def test_parse_number_normalizes_negative_zero(spark):
    assert math.copysign(1, *evaluate(spark, parsing.parse_number, ["-0.00"])) == 1


UNPARSEABLE_TIMES = dict.fromkeys(
    [
        *(
            None,
            "",
            "2024",
            "2024-01",
            "2024-1-5",
            "01/05/2024",
            "2023-02-29",
            "2024-13-01",
        ),
        *("2024-01-05T", "2024-01-05Z", "2024-01-05T10:00", "2024-01-05T24:00:00Z"),
        *("2024-01-05T10:00:60Z", "2024-01-05T10:00:00.", "2024-01-05T10:00:00+0700"),
        *(
            "2024-01-05T10:00:00 (local)",
            "2024-01-05T10:00:00 UTC",
            "2024-01-05\u2028",
            "now",
        ),
    ]
)


def test_parse_clock_time_preserves_wall_clock_time(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-09-08\t": datetime(2024, 9, 8),
        "2024-01-05 23:30:00-07:00": datetime(2024, 1, 5, 23, 30),
        "2024-01-05T23:59:59.9999999Z": datetime(2024, 1, 5, 23, 59, 59, 999999),
    }
    assert_cases(spark, parsing.parse_clock_time, valid | UNPARSEABLE_TIMES)


def test_parse_instant_defaults_to_utc(spark):
    valid = {
        "2024-09-08": datetime(2024, 9, 8, tzinfo=UTC),
        "2024-09-08 00:30:00.5\n": datetime(2024, 9, 8, 0, 30, 0, 500000, UTC),
        "1969-12-31T23:59:59Z": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        " 2024-01-05T23:30:00-07:00": datetime(2024, 1, 6, 6, 30, tzinfo=UTC),
    }
    assert_cases(spark, parsing.parse_instant, valid | UNPARSEABLE_TIMES)


TIMEZONES = st.integers(-48, 56).map(
    lambda quarter_hours: timezone(timedelta(minutes=15 * quarter_hours))
)
AWARE_DATETIMES = st.datetimes(
    datetime(1800, 1, 1), datetime(2200, 1, 1), timezones=TIMEZONES
)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(AWARE_DATETIMES, min_size=30, max_size=30))
def test_iso_timestamps_round_trip(spark, timestamps):
    iso_strings = [ts.isoformat() for ts in timestamps]
    assert evaluate(spark, parsing.parse_instant, iso_strings) == timestamps
    naive_timestamps = [ts.replace(tzinfo=None) for ts in timestamps]
    assert evaluate(spark, parsing.parse_clock_time, iso_strings) == naive_timestamps


def test_round_half_even_uses_double_precision(spark):
    cases = {
        0.125: 0.12,
        0.135: 0.14,
        1.015: 1.01,
        -2.675: -2.68,
        math.inf: math.inf,
        None: None,
    }
    assert_cases(spark, numbers.round_half_even, cases, "double")


def test_percentages(spark):
    df = spark.createDataFrame(
        [(55, 73), (75, 88), (636, 769), (0, 0)], "part int, whole int"
    )
    actual = collect_rows(df.select(numbers.percent_of("part", "whole")))
    assert actual == [(75.34,), (85.23,), (82.7,), (None,)]


def test_fixed_point_sum_avoids_floating_point_error(spark):
    literals = ["0.1"] * 10 + ["1e15", "0.000001", "-1e15", "123456789012.345"]
    value = F.col("x")
    total = numbers.combine_fixed_point_sums(
        F.sum(numbers.to_fixed_point(value)), F.sum(numbers.overflow_or_zero(value))
    )
    df = spark.createDataFrame([(float(literal),) for literal in literals], "x double")
    assert df.select(total).first()[0] == float(sum(map(Fraction, literals)))


def test_format_time_range_uses_utc_with_second_precision(spark):
    end = datetime(2024, 9, 9, 2, 30, 5, 999, timezone(timedelta(hours=2)))
    expected = {end: "2024-09-08T00:30:05Z/2024-09-09T00:30:05Z"}
    assert_cases(
        spark,
        lambda instant: dates.format_time_range(instant, 1),
        expected,
        "timestamp",
    )


def test_weeks_start_on_monday(spark):
    monday = date(2024, 1, 1)
    assert_cases(
        spark, dates.week_start, {monday: monday, date(2024, 1, 7): monday}, "date"
    )


def test_shorten_site_name_removes_state_code_at_any_position(spark):
    cases = {
        "RIO, NM": "RIO",
        "A, NM NEAR B, NM": "A NEAR B",
        "RIO, nm": "RIO, nm",
        None: None,
    }
    assert_cases(spark, text.shorten_site_name, cases)


def test_parse_json_object_requires_single_complete_object(spark):
    valid = ['{"a": 1}', " {\n} ", '{"a": 1, "a": 2}']
    # Synthetic examples of malformed or non-object JSON.
    invalid = [
        None,
        "",
        "[]",
        "[{}]",
        "null",
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
    ]
    invalid += ["{'a': 1}", '{"a": NaN}', '{"a": 01}']
    invalid += ['{}],"x":[1', '{}],"ended":true} junk', '{},null],"x":[1']
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_cases(
        spark, lambda body: parse_json_object(body, "a string").isNotNull(), cases
    )
