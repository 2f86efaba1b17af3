"""Test column expressions on hand-picked values. The malformed inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tallyhouse.functions import json_values, times, values
from tallyhouse.operators.parsing import with_json_object
from tallyhouse.schemas import JSON_OBJECT


@pytest.fixture
def check(build):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases: dict, data_type: str = "string") -> None:
        input_df = build.frame([(value,) for value in cases], f"given {data_type}")
        assert (
            dict(input_df.select("given", column_fn(col("given"))).collect()) == cases
        )

    return assert_cases


def test_parse_event_time_requires_valid_timestamp_in_exact_format(check):
    valid_cases = {
        "2015-01-31T23:59:59Z": datetime(2015, 1, 31, 23, 59, 59),
        "2016-02-29T00:00:00Z": datetime(2016, 2, 29),
        "2015-03-08T02:30:00Z": datetime(2015, 3, 8, 2, 30),
    }
    invalid_inputs = [
        None,
        "2015-02-29T00:00:00Z",
        "2015-01-01T24:00:00Z",
        "2015-01-01T00:00:00+00:00",
        "2015-01-01 00:00:00Z",
        "2015-01-01T00:00:00Z\n",
        "２０１５-01-01T00:00:00Z",
    ]
    check(times.parse_event_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_day_first_date_ignores_trailing_text(check):
    valid_cases = dict.fromkeys(
        ["04-03-2018", "4-3-2018 09:30", "04-3-2018x\ny"], date(2018, 3, 4)
    )
    invalid_cases = dict.fromkeys(
        [None, "", "31-02-2018", "2018-03-04", "4/3/2018", "x\n4-3-2018"]
    )
    check(times.parse_day_first_date, valid_cases | invalid_cases)


def test_parse_day_first_time_requires_two_digit_hour_and_minute(check):
    valid_cases = dict.fromkeys(
        ["4-3-2018 09:05", "04-03-2018 09:05:59"], datetime(2018, 3, 4, 9, 5)
    )
    invalid_cases = dict.fromkeys(
        ["4-3-2018", "4-3-2018 9:05", "4-3-2018 24:00", "4-3-2018  09:05"]
    )
    check(times.parse_day_first_time, valid_cases | invalid_cases)


def test_timestamps_in_dst_gap_are_not_shifted(check):
    timestamp = datetime(2015, 3, 8, 2, 44, 5, 900_000)
    check(times.hour_start, {timestamp: datetime(2015, 3, 8, 2)}, "timestamp_ntz")
    check(
        lambda ts: times.time_bucket_start(ts, 30),
        {timestamp: datetime(2015, 3, 8, 2, 30)},
        "timestamp_ntz",
    )
    check(times.format_event_time, {timestamp: "2015-03-08T02:44:05Z"}, "timestamp_ntz")


def test_seconds_between_floors_positive_and_negative_intervals(check):
    noon = times.time_literal(datetime(2015, 1, 1, 12))
    cases = {
        datetime(2015, 1, 1, 12, 0, 1, 999_999): 1,
        datetime(2015, 1, 1, 11, 59, 59, 5): -1,
    }
    check(lambda end: times.seconds_between(noon, end), cases, "timestamp_ntz")


def test_branch_name_removes_all_prefix_occurrences_in_single_pass(check):
    cases = {
        None: "",
        "refs/heads/x/refs/heads/y": "x/y",
        "refs/tags/v1": "refs/tags/v1",
        "refs/refs/heads/heads/x": "refs/heads/x",
    }
    check(values.branch_name, cases)


@pytest.mark.parametrize("ansi", [True, False])
def test_checked_int_raises_on_int32_overflow(build, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(PySparkException, match="total does not fit"):
        build.frame([(2**31,)], "total long").select(
            values.checked_int("total")
        ).collect()


def parse_json_objects(build, lines):
    return with_json_object(
        build.frame(zip(lines), "line string"), "line", "object", JSON_OBJECT
    )


def test_line_must_be_exactly_one_json_object(build):
    valid_lines = ["{}", ' {"a": [1, {"b": null}]}\r']
    invalid_lines = [
        "",
        "[]",
        "1",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{},1]",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    parsed_df = parse_json_objects(build, valid_lines + invalid_lines).filter(
        "object IS NOT NULL"
    )
    assert [row.line for row in parsed_df.select("line").collect()] == valid_lines


def test_json_values_are_not_coerced(build):
    lines = [
        '{"a": 7}',
        '{"a": "7"}',
        '{"a": 7.5}',
        '{"a": 2147483648}',
        '{"a": null}',
        "{}",
    ]
    expected_by_extractor = {
        json_values.int_value: [7, None, None, None, None, None],
        json_values.string_value: [None, "7", None, None, None, None],
        json_values.json_type: ["number", "string", "number", "number", "null", None],
    }
    for extractor, expected in expected_by_extractor.items():
        result_df = parse_json_objects(build, lines).select(
            extractor(col("object")["a"])
        )
        assert [row[0] for row in result_df.collect()] == expected
