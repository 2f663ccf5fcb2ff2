"""Test the operators that apply user-defined Python functions (UDFs)."""

import math
from datetime import date
from decimal import Decimal

import pytest

from tallyline.operators import custom
from tallyline.plans.sales.rules import median_unit_price, slugify
from tests.support import assert_rows_equal, get_physical_plan


def test_map_rows_passes_python_values_and_nulls_to_udf(frame):
    df = frame(
        "day date, n bigint, tags array<string>",
        [(date(2024, 3, 1), 2**60 + 1, ["a"]), (None, None, None)],
    )
    mapped_df = custom.map_rows(
        df, lambda *values: repr(values), df.columns, "text", "string"
    )
    expected = [
        (f"(datetime.date(2024, 3, 1), {2**60 + 1}, ['a'])",),
        ("(None, None, None)",),
    ]
    assert_rows_equal(mapped_df.select("text"), expected)


def test_filter_on_mapped_column_does_not_reevaluate_udf(frame):
    df = frame("text string", [("a b",), ("a b",), ("",), (None,)])
    mapped_df = custom.map_rows(
        df, lambda text: (text or "").split(), ["text"], "words", "array<string>"
    )
    filtered_df = custom.filter_rows(mapped_df, len, ["words"])
    assert get_physical_plan(filtered_df).count(") ArrowEvalPython") == 2
    assert_rows_equal(filtered_df, [("a b", ["a", "b"])] * 2)


def test_flat_map_rows_passes_parameters_and_allows_empty_output(frame):
    def generate_multiples(n, factor):
        return None if n is None else [(i * factor,) for i in range(n)]

    df = frame("n int", [(None,), (0,), (2,), (25_000,)])
    expanded_df = custom.flat_map_rows(
        df,
        generate_multiples,
        ["n"],
        "multiple bigint",
        keep=["n"],
        parameters={"factor": 3},
    )
    assert_rows_equal(expanded_df, [(n, i * 3) for n in (2, 25_000) for i in range(n)])


def test_reducer_receives_one_sorted_histogram_per_key(frame, settings):
    def format_histogram(histogram):
        return (str(list(histogram)),)

    rows = [("hot", n % 5, 2) for n in range(1000)] + [(None, None, 1), (None, 3, None)]
    df = frame("key string, value int, weight int", rows).repartition(4)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        histograms_df = custom.reduce_by_key(
            df, format_histogram, ["key"], ["value"], "seen string", ["weight"]
        )
        first_entries_df = custom.reduce_by_key(
            df, next, ["key"], ["value"], "value int, count bigint"
        )
        assert_rows_equal(
            histograms_df,
            [
                ("hot", str([(n, 200, 400) for n in range(5)])),
                (None, "[(None, 1, 1), (3, 1, None)]"),
            ],
        )
        assert_rows_equal(first_entries_df, [("hot", 0, 200), (None, None, 1)])


def test_reducer_receives_precomputed_totals_when_requested(frame):
    def get_min_and_totals(histogram, row_count, weight):
        return next(histogram)[0], row_count, weight

    df = frame(
        "key string, value int, weight int",
        [("a", 9, 1), ("a", 4, 2), ("a", 9, 4), (None, 1, None)],
    )
    schema = "least int, row_count bigint, weight bigint"
    reduced_df = custom.reduce_by_key(
        df, get_min_and_totals, ["key"], ["value"], schema, ["weight"], with_totals=True
    )
    assert_rows_equal(reduced_df, [("a", 4, 3, 7), (None, 1, 1, None)])


def test_nan_keys_and_totals_produce_one_row_per_key(frame):
    def count_values(histogram, *totals):
        return (len(list(histogram)),)

    df = frame(
        "key double, value int, weight double",
        [(key, n, math.nan) for key in (math.nan, 1.0) for n in range(3)],
    )
    reduced_df = custom.reduce_by_key(
        df, count_values, ["key"], ["value"], "values int", ["weight"], with_totals=True
    )
    assert_rows_equal(reduced_df, [(math.nan, 3), (1.0, 3)])


def test_side_input_is_passed_as_full_list_or_rejected_when_too_large(spark, frame):
    def count_below(side_input, n):
        return sum(side_input[i][0] < n for i in range(len(side_input)))

    df = frame("n int", [(3,), (500,)])
    for size in (0, 100):
        counts_df = custom.map_with_side_input(
            df, count_below, spark.range(size), ["n"], "below", "int", 1600
        )
        assert_rows_equal(counts_df, [(3, min(3, size)), (500, size)])
    with pytest.raises(ValueError, match="joins.lookup"):
        custom.map_with_side_input(
            df, count_below, spark.range(101), ["n"], "below", "int", 1600
        )


@pytest.mark.parametrize(
    ("name", "slug"),
    [("Café Mug | 2", "cafe-mug-2"), ("--ﬁne--", "fine"), ("a茶b", "ab"), ("茶", "")],
)
def test_slugify_normalizes_names_and_is_idempotent(name, slug):
    assert slugify(name) == slug == slugify(slug)


def test_weighted_median_returns_lower_price_on_even_split():
    low, high = Decimal(1), Decimal(9)
    assert median_unit_price(iter([(low, 1, 5), (high, 2, 5)]), 3, 10) == (3, 10, low)
    assert median_unit_price(iter([(low, 1, 5), (high, 2, 6)]), 3, 11) == (3, 11, high)
