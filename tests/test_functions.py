"""Edge case tests for column expressions."""

import csv

import pytest
from pyspark.sql import functions as F

from roadrhythm.functions import clock, counts, numbers, text
from roadrhythm.functions.curves import collect_curve_array
from roadrhythm.schemas import COUNTER_COLUMNS, to_ddl
from tests.awkward import INVALID_TIMESTAMPS
from tests.builders import at


@pytest.fixture
def evaluate(spark):
    def evaluate_expr(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate_expr


def test_day_type_and_slot_start_use_wall_clock_time(evaluate):
    timestamps = [
        at("2024-01-05 23:59:59"),
        at("2024-01-06 00:29:59"),
        at("2024-03-10 02:45:00"),
    ]
    slot_starts = [
        at("2024-01-05 23:30"),
        at("2024-01-06 00:00"),
        at("2024-03-10 02:30"),
    ]
    assert evaluate(clock.day_type, timestamps, "timestamp_ntz") == [0, 1, 2]
    assert evaluate(clock.slot_start, timestamps, "timestamp_ntz") == slot_starts


def test_slot_start_floors_pre_epoch_timestamps(evaluate):
    slot_starts = evaluate(clock.slot_start, [at("1969-12-31 23:45")], "timestamp_ntz")
    assert slot_starts == [at("1969-12-31 23:30")]


def test_parse_compact_stamp_accepts_only_valid_timestamps(evaluate):
    valid_cases = {
        "20240229235959": at("2024-02-29 23:59:59"),
        "20240310023000": at("2024-03-10 02:30:00"),
        "09991231000000": at("0999-12-31"),
    }
    assert evaluate(clock.parse_compact_stamp, valid_cases) == list(
        valid_cases.values()
    )
    assert set(evaluate(clock.parse_compact_stamp, INVALID_TIMESTAMPS)) == {None}


def test_parse_timestamp_accepts_slashes_only_when_enabled(evaluate):
    # The first two timestamps are valid; the rest are intentionally malformed.
    values = ["2024-03-10 02:30:00", "2024/03/10 02:30:00", "2024/03-10 02:30:00"]
    values += [
        "2024-03-10 24:00:00",
        "2023-02-29 00:00:00",
        "2024-03-10 02:30:00\n",
        "2024-03-10",
    ]
    expected = at("2024-03-10 02:30")
    assert evaluate(clock.parse_timestamp, values) == [expected] + [None] * 6
    assert (
        evaluate(lambda v: clock.parse_timestamp(v, True), values)
        == [expected] * 2 + [None] * 5
    )


def test_right_turns_count_as_go_and_null_counters_as_zero(spark):
    counters = [[1] * 18, [1, None] + [1] * 16, [None] * 18]
    df = spark.createDataFrame(counters, to_ddl(COUNTER_COLUMNS))
    volumes = df.select(counts.go_volume(), counts.left_volume()).collect()
    assert volumes == [(12, 6), (11, 6), (0, 0)]


def test_rates_are_scaled_and_then_rounded_half_to_even(evaluate):
    rates = evaluate(numbers.round_rate, [0.125, 0.285, 0.545, 0.575], "double")
    assert rates == [0.12, 0.28, 0.55, 0.57]


def test_null_and_non_finite_values_become_zero(evaluate):
    values = [None, float("nan"), float("inf"), float("-inf"), -2.5]
    assert evaluate(numbers.zero_if_missing, values, "double") == [0, 0, 0, 0, -2.5]
    assert evaluate(lambda v: numbers.share(F.lit(1), v), [0, None, 4], "int") == [
        0,
        0,
        0.25,
    ]


def test_stable_sum_of_cancelling_terms_is_exactly_zero(evaluate):
    terms = [0.1, 0.2, -0.3, 1 / 3, 1 / 3, 1 / 3, -1.0]
    assert evaluate(numbers.stable_sum, terms, "double") == [0]


def test_parse_integer_enforces_format_length_and_sign(evaluate):
    values = ["007", "-12", "1234", "+1", " 1", "1.0", "1\n", "-", "", "１"]
    assert evaluate(lambda v: text.parse_integer(v, 3), values) == [7, -12] + [None] * 8
    assert evaluate(lambda v: text.parse_integer(v, 3, signed=False), ["-1"]) == [None]


def test_split_csv_line_matches_python_csv_module(evaluate):
    long_line = '"' + 'x""' * 9000 + '",1'
    lines = ["a,b", ",", '"",""', '"a,b",c,', '"say ""hi""", x ', 'a"b,c', long_line]
    fields = evaluate(text.split_csv_line, lines)
    assert fields == list(csv.reader(lines))


def test_csv_line_quotes_fields_with_special_characters(evaluate):
    assert evaluate(text.csv_line, [["a", 'b,"c"', None]], "array<string>") == [
        'a,"b,""c""",'
    ]


def test_concat_name_propagates_nulls(evaluate):
    assert evaluate(lambda v: text.concat_name(F.lit(7), "-", v), ["N", None]) == [
        "7-N",
        None,
    ]


def test_collect_curve_array_fills_missing_slots(evaluate):
    curves = evaluate(
        lambda v: collect_curve_array(v, v * 10, -1, size=4), [2, 0], "int"
    )
    assert curves == [[0, -1, 20, -1]]
