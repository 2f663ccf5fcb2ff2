"""Tests for column functions on edge cases where Python, Java and Spark are known to behave differently."""

import math
import sys
import unicodedata
from datetime import date, datetime
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tallyline.functions import fields, numbers, text, times
from tallyline.functions.columns import with_columns_evaluated_once
from tests import brute_force
from tests.support import get_physical_plan, collect_rows


@pytest.fixture
def check(frame):
    """Return a helper asserting that a column function maps each string to its expected value, and null to null."""

    def assert_cases(column_func, cases):
        cases = {None: None, **cases}
        input_df = frame("value string", [(value,) for value in cases]).repartition(1)
        assert (
            dict(collect_rows(input_df.select("value", column_func("value")))) == cases
        )

    return assert_cases


def test_unicode_words_keep_case_digits_and_apostrophes(check):
    cases = {
        "Bhārat's 1947 a_b": ["Bhārat's", "1947", "a_b"],
        "it’s well-known": ["it", "s", "well", "known"],
        "nai\u0308ve x² ' 😀": ["nai", "ve", "x²", "'"],
        " \t": [],
    }
    check(text.words, cases)


def test_ascii_words_split_on_digits_and_accented_characters(check):
    check(
        lambda value: text.words(value, text.ASCII_WORD),
        {"Bhārat's 1947 a_b": ["Bh", "rat's", "a", "b"]},
    )


def test_strip_and_is_blank_handle_unicode_whitespace(check):
    check(text.strip, {"\t a b\u00a0\u3000": "a b", "\u200b": "\u200b", " ": ""})
    check(
        text.is_blank,
        {"": True, "\t\u00a0\x85": True, "\u200b": False, "\x1c": False, " .": False},
    )


def test_start_anchor_applies_to_every_alternative(check):
    cases = {"Delhiite": True, "Company's": True, "NewDelhi": False, "company": False}
    check(lambda value: text.matches_start(value, "Company|Delhi"), cases)


def test_full_match_rejects_trailing_newline(check):
    check(
        lambda value: text.matches_fully(value, "a|b"),
        {"b": True, "b\n": False, "ab": False},
    )


def test_count_occurrences_counts_non_overlapping_matches(check):
    check(
        lambda value: text.count_occurrences(value, F.lit("éé")),
        {"ééé": 1, "éééé x éé": 3, "": 0},
    )


def test_ascii_fold_matches_python_on_every_character(frame):
    characters = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if unicodedata.category(chr(code))[0] != "C"
    ]
    texts = [
        "|".join(characters[start : start + 1000])
        for start in range(0, len(characters), 1000)
    ]
    folded_df = frame("value string", [(value,) for value in texts]).select(
        "value", text.ascii_fold("value")
    )
    assert dict(collect_rows(folded_df)) == {
        value: brute_force.fold_to_ascii(value) for value in texts
    }


@pytest.mark.parametrize("separator", ["\t", "|", ".", "\\", ": "])
def test_split_fields_uses_literal_separator_and_keeps_empty_fields(check, separator):
    parts = ['"a', "", "b", ""]
    check(
        lambda value: fields.split_fields(value, separator),
        {separator.join(parts): parts},
    )


def test_get_field_returns_null_when_out_of_bounds(check):
    check(
        lambda value: fields.get_field(fields.split_fields(value, ","), 2),
        {"a,b,c": "c", "a,b": None},
    )
    check(
        lambda value: fields.get_field(fields.split_fields(value, ","), -1),
        {"a,b": "b", "": ""},
    )


def test_join_fields_writes_nulls_as_empty_fields(frame):
    df = frame("a string, b string, c string", [(None, "x", None)])
    assert collect_rows(df.select(fields.join_fields(["a", "b", "c"]))) == [(",x,",)]


def test_csv_fields_are_quoted_only_where_needed(check):
    check(
        fields.csv_field,
        {" a|b\\ ": " a|b\\ ", "a,b": '"a,b"', '12" pan': '"12"" pan"', "a\r": '"a\r"'},
    )


def test_number_parsers_return_null_for_unsupported_formats(check):
    invalid_cases = dict.fromkeys(
        ["", "n/a", "1,299", "1e3", "\t5", "5\r", "٣", "9" * 19, ".5", "5."]
    )
    check(
        numbers.parse_integer,
        {
            " +12 ": 12,
            "-007": -7,
            "9" * 18: int("9" * 18),
            "80.0": None,
            **invalid_cases,
        },
    )
    price_cases = {
        " -1.5 ": Decimal("-1.50"),
        "80": Decimal("80.00"),
        "1.234": None,
        "1" * 11: None,
        **invalid_cases,
    }
    check(lambda value: numbers.parse_decimal(value, 12, 2), price_cases)


def test_means_round_exact_ties_away_from_zero(frame):
    groups = [
        ([0.1, 0.1, 0.1, 0.2], 0.13),
        ([-0.1, -0.1, -0.1, -0.2], -0.13),
        ([1.005], 1.01),
        ([0.12499999999999999], 0.12),
        ([math.nan, math.inf, None, 3.0], 3.0),
        ([math.nan, None], None),
        ([1e30, 3e30], 2e30),
        ([0.01, 100.0], 50.01),
        *((list(order), 0.17) for order in permutations([1e17, 0.5, -1e17])),
        ([1e14 + 0.25, -1e14], 0.13),
        ([200.0, -199.75000000000003], 0.12),
        ([0.125, 0.12499999999999999], 0.12),
    ]
    values_df = frame(
        "key int, value double",
        [(key, value) for key, (group, _) in enumerate(groups) for value in group],
    )
    means_df = values_df.groupBy("key").agg(numbers.rounded_mean("value"))
    assert dict(collect_rows(means_df)) == {
        key: mean for key, (_, mean) in enumerate(groups)
    }


def test_event_time_parses_first_full_timestamp_truncated_to_seconds(check):
    invalid_inputs = [
        "2024-02-30 10:00:00.000000",
        "2024-03-01 24:00:00.000000",
        "2024-03-01 10:00:60.000000",
        "",
        "0000-01-01 00:00:00.000000",
        "2024-03-01 10:00:00.12345",
        "2024-03-01 10:00:00x000000",
        "pending",
        "2024-03-01T10:00:00.000000",
        "2024-03-01 10:00:00.12345Z",
        "2024-03-01 10:00:00.+12345",
        "2024-03-01",
        "2024-03-01 10:00:00.1234.5",
        "2024-03-01 10:00:00. 12345",
        "2024-03-01 10:00:0Z.000000",
        "2024-13-01 10:00:00.000000 2024-04-01 10:00:00.000000",
    ]
    cases = {
        "2024-02-29 23:59:59.999999": datetime(2024, 2, 29, 23, 59, 59),
        "7\t2024-09-29 03:00:00.1234567 UTC\tMug": datetime(2024, 9, 29, 3),
        "2024-03-01 10:00:00.123 2024-04-01 11:00:00.000000": datetime(2024, 4, 1, 11),
        "12024-03-01 10:00:00.000000": datetime(2024, 3, 1, 10),
        "1969-12-31 23:59:59.500000": datetime(1969, 12, 31, 23, 59, 59),
    }
    check(times.event_time, {**cases, **dict.fromkeys(invalid_inputs)})


def test_event_time_uses_fallback_when_unparseable(frame):
    df = frame("value string, arrival timestamp", [("pending", datetime(2024, 1, 1))])
    assert collect_rows(df.select(times.event_time("value", F.col("arrival")))) == [
        (datetime(2024, 1, 1),)
    ]


def test_dates_and_iso_timestamps_use_utc(check):
    late_evening = "2024-09-28 23:30:00.000000"
    before_epoch = "1969-12-31 23:59:59.000000"
    dates = {late_evening: date(2024, 9, 28), before_epoch: date(1969, 12, 31)}
    check(lambda value: times.utc_date(times.event_time(value)), dates)
    check(
        lambda value: times.format_iso_timestamp(times.event_time(value)),
        {late_evening: "2024-09-28T23:30:00"},
    )


def test_leading_date_must_match_entire_first_token(check):
    invalid_cases = dict.fromkeys(
        ["2024-02-30 x", " 2024-03-01", "2024-03-01T10:00", "2024-3-1", "0000-01-01"]
    )
    check(
        times.leading_date,
        {
            "2024-03-01": date(2024, 3, 1),
            "2024-03-01 nonsense": date(2024, 3, 1),
            **invalid_cases,
        },
    )


def test_computed_columns_are_not_inlined_into_filters(spark):
    df = with_columns_evaluated_once(
        spark.range(9), digit=F.regexp_extract(F.col("id").cast("string"), "[1-5]", 0)
    )
    assert (
        get_physical_plan(df.filter("digit != '' AND digit != '3'")).count(
            "regexp_extract"
        )
        == 1
    )


def test_large_ratios_do_not_overflow_and_means_outside_decimal_range_raise(frame):
    df = frame(
        "total bigint, count bigint",
        [(10**17, 1), (-(10**18) + 1, 1), (1, 8), (-1, 8), (1, 0)],
    )
    assert collect_rows(df.select(numbers.rounded_ratio("total", "count"))) == [
        (1e17,),
        (-1e18,),
        (0.13,),
        (-0.13,),
        (None,),
    ]
    with pytest.raises(Exception, match="averaged exactly"):
        frame("value double", [(1e300,)]).agg(numbers.rounded_mean("value")).collect()
