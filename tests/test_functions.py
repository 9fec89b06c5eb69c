"""Tests for column expressions on edge cases. The malformed strings are synthetic."""

import json
import math
import re
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import column, records
from wickline.functions import documents, numbers, text, times
from wickline.operators.ordering import SortKey
from wickline.sources.tables import create_small_df


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, data_type, cases):
        cases = list(cases.items()) if isinstance(cases, dict) else cases
        df = create_small_df(spark, [(value,) for value, _ in cases], f"x {data_type}")
        results = column(records(df.select(expression(F.col("x")).alias("y"))), "y")
        assert [(value, result) for (value, _), result in zip(cases, results)] == cases

    return assert_cases


def test_finite_replaces_nan_and_infinity_with_null(check):
    cases = {
        1.5: 1.5,
        -2.0: -2.0,
        math.nan: None,
        math.inf: None,
        -math.inf: None,
        None: None,
    }
    check(numbers.finite, "double", cases)


def test_parse_number_accepts_only_decimal_and_scientific_notation(check):
    valid = {"1": 1.0, " -2.5 ": -2.5, "+.5": 0.5, "5.": 5.0, "1E-8": 1e-8}
    invalid = [
        "",
        " ",
        "NaN",
        "Infinity",
        "1,5",
        "1d",
        "0x1p3",
        "1e999",
        "1\n",
        "\t1",
        "e5",
        None,
    ]
    check(numbers.parse_number, "string", valid | dict.fromkeys(invalid))


def test_integer_parsing_preserves_precision(check):
    cases = {
        "9007199254740993": 9007199254740993,
        "1.2e1": 12,
        "3.0": 3,
        "1.5": None,
        "1e30": None,
    }
    check(numbers.parse_whole_number, "string", cases)


def test_quantiles_of_sorted_arrays(check):
    check(
        numbers.sorted_median,
        "array<double>",
        [([], None), ([4], 4), ([1, 2, 4, 10], 3)],
    )
    q75_cases = [([], None), ([4], 4), ([1, 2, 4, 10], 5.5), ([0.1] * 7, 0.1)]
    check(
        lambda values: numbers.sorted_quantile(values, 0.75), "array<double>", q75_cases
    )


def test_parse_datetime_requires_valid_value_and_exact_format(check):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01",
        "2024-1-1 00:00:00",
        "2024-01-01 24:00:00",
    ]
    invalid += [
        " 2024-01-01 00:00:00",
        "2024-01-01T00:00:00",
        "0000-01-01 00:00:00",
        "",
        None,
    ]
    valid = {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC)}
    check(times.parse_datetime, "string", valid | dict.fromkeys(invalid))


def test_timestamp_formatting_and_truncation_use_utc(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 900_000, UTC)
    in_dst_gap = datetime(2018, 11, 4, 0, 30, tzinfo=UTC)
    formatted = {before_epoch: "1969-12-31 23:59:59", in_dst_gap: "2018-11-04 00:30:00"}
    check(times.format_datetime, "timestamp", formatted | {None: None})
    check(times.utc_date, "timestamp", {ts: ts.date() for ts in formatted})
    check(
        times.period_start,
        "timestamp",
        {before_epoch: datetime(1969, 12, 31, tzinfo=UTC)},
    )


def test_out_of_range_epochs_are_null(check):
    cases = {0: datetime(1970, 1, 1, tzinfo=UTC), 2**62: None, -(2**62): None}
    check(times.from_epoch_seconds, "bigint", cases)
    check(times.from_epoch_millis, "bigint", cases)


def test_normalize_symbol_only_uppercases_and_trims(check):
    cases = {"\t aa b\r\n": "AA B", "\xa0straße\u3000": "STRASSE", "\u200bé": "\u200bÉ"}
    check(text.normalize_symbol, "string", cases | dict.fromkeys(["", " \t\x85", None]))


def test_change_is_formatted_with_two_decimals_and_signed_only_when_negative(check):
    cases = {
        0.125: "0.13",
        -0.125: "-0.13",
        -0.001: "-0.00",
        -0.0: "0.00",
        1e7: "10000000.00",
    }
    check(text.two_decimals, "double", cases | {None: None})
    check(
        text.move_direction,
        "double",
        {0.1: "up", 0.0: "down", -1.0: "down", None: "down"},
    )


def test_builds_and_parses_object_keys(check):
    timestamp = datetime(2025, 1, 2, 1, 4, 5, 6_999, UTC)
    key = "data/2025-01-02/AAXQD/2025-01-02T01-04-05-006Z.json"
    check(
        lambda ts: text.snapshot_key(F.lit("AAXQD"), ts), "timestamp", {timestamp: key}
    )
    check(
        text.key_symbol,
        "string",
        {"data/A /x/y.csv": "A ", "data//y.csv": None, "b/A/y": None},
    )
    invalid = ["X_old.csv", "X_2024-02-30.csv", "X_2024-01-09.CSV", "X-2024-01-09.csv"]
    check(
        text.key_date,
        "string",
        {"X_2024-1-9.csv": date(2024, 1, 9)} | dict.fromkeys(invalid),
    )


def test_parse_object_accepts_only_a_single_complete_json_object(check):
    valid = {'{"a": 1, "b": 2}': {"a": "1"}, '\n{"A": 1}\n': {"a": None}}
    invalid = [
        None,
        "",
        "null",
        "[]",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        "{'a': 1}",
        "<html>",
    ]
    cases = valid | dict.fromkeys(invalid)
    check(lambda body: documents.parse_object(body, "a string"), "string", cases)


@pytest.mark.parametrize("step", [1, 3, 9])
def test_search_counts_boundaries_at_or_before_each_row(spark, step):
    sorted_rows = [
        (name, n)
        for name in ("B", "a", "é", None)
        for n in (-1.5, 0.0, 1e-300, 2.0, None)
    ]
    df = create_small_df(spark, sorted_rows, "name string, n double")
    key = SortKey.of(df, ["name", "n"])
    boundaries = column(records(df.select(F.to_json(key.column).alias("key"))), "key")[
        1::step
    ]
    result_df = key.with_reached(df, "searched", boundaries[::-1])
    actual = records(result_df.withColumn("reached_first", key.reaches(boundaries[0])))
    expected = [len(range(1, index + 1, step)) for index in range(len(sorted_rows))]
    assert column(actual, "searched") == expected
    assert column(actual, "reached_first") == [count > 0 for count in expected]


def test_large_search_codegen_stays_below_jit_method_size_limit(spark, capsys):
    df = spark.range(1).selectExpr("string(id) AS name", "id", "rand() AS carried")
    key = SortKey.of(df, ["name", "id"])
    field_names = key.data_type.names
    boundaries = [
        json.dumps(dict(zip(field_names, (False, "A", False, n))))
        for n in range(60_000)
    ]
    key.with_reached(df, "reached", boundaries).filter("reached > 5").explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000
