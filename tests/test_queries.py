"""Test every built-in query against DuckDB, a brute-force reference, or its guaranteed bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest

from tallyline import catalog, sqltext
from tests import brute_force
from tests.support import assert_rows_equal, connect_duckdb, get_physical_plan

SQL_STATEMENTS = sqltext.load_statements()
BOUNDS_TESTED_QUERIES = set()
PYTHON_QUERIES = {
    "ascii_fold",
    "product_name_collisions",
    "custom_map_product_slugs",
    "custom_flat_map_word_offsets",
    "custom_reduce_median_price",
    "side_input_nearest_class",
    "map_udf",
    "flat_map_udtf",
    "group_reduce_udf",
    "side_input_udf",
    "product_revenue",
    "weekly_sales_run",
    "stream_product_revenue",
}

TIMESTAMPED_SALES_SQL = r"""(
    SELECT *,
        try_strptime(regexp_extract(sold_at, '(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.\d{6}', 1), '%Y-%m-%d %H:%M:%S') AS t
    FROM sale_records WHERE year(t) > 0
)"""

parametrize_tables = pytest.mark.parametrize(
    "tables", ["realistic", "awkward", "empty", "unbroadcast"]
)


def register_bounds_test(query):
    BOUNDS_TESTED_QUERIES.add(query)
    return lambda test: parametrize_tables(
        pytest.mark.parametrize("query", [query])(test)
    )


@parametrize_tables
@pytest.mark.parametrize("query", SQL_STATEMENTS)
def test_matches_duckdb(result, query):
    expected = connect_duckdb(result.data_dir).sql(SQL_STATEMENTS[query])
    assert result.frame.columns == expected.columns
    assert_rows_equal(result.rows, expected.fetchall())


@parametrize_tables
@pytest.mark.parametrize("query", brute_force.QUERIES)
def test_matches_brute_force(result, query):
    assert_rows_equal(result.rows, brute_force.QUERIES[query](result.sql))


@register_bounds_test("approx_products_per_window")
def test_products_per_window_are_within_five_percent(result):
    expected = result.sql(f"""
        SELECT opens, count(*), count(DISTINCT product_id)
        FROM (SELECT *, time_bucket(INTERVAL 30 MINUTE, t) - to_minutes(unnest([0, 30])) AS opens FROM {TIMESTAMPED_SALES_SQL})
        GROUP BY opens ORDER BY opens
    """)
    for (*window, estimate), (*expected_window, exact_count) in zip(
        sorted(result.rows), expected, strict=True
    ):
        assert window == expected_window
        assert abs(estimate - exact_count) <= 0.05 * exact_count


@register_bounds_test("approx_weekly_products")
def test_daily_and_weekly_products_are_within_five_percent(result):
    ids_by_day_sql = f"SELECT t::DATE, list(product_id) FROM {TIMESTAMPED_SALES_SQL} WHERE product_id NOTNULL GROUP BY ALL"
    ids_by_day = dict(result.sql(ids_by_day_sql))
    assert sorted(row[:2] for row in result.rows) == sorted(
        (day, len(ids)) for day, ids in ids_by_day.items()
    )
    for day, _, daily_estimate, weekly_estimate in result.rows:
        weekly_ids = set().union(
            *(ids_by_day.get(day - timedelta(days=offset), []) for offset in range(7))
        )
        assert daily_estimate == pytest.approx(len(set(ids_by_day[day])), rel=0.05)
        assert weekly_estimate == pytest.approx(len(weekly_ids), rel=0.05)


@register_bounds_test("approx_revenue_quantiles")
def test_quantiles_are_observed_revenues_within_rank_error(result):
    expected = result.sql(f"""
        SELECT t::DATE, list_sort(list((unit_price * quantity)::DOUBLE))
        FROM {TIMESTAMPED_SALES_SQL} WHERE unit_price * quantity NOTNULL GROUP BY ALL ORDER BY ALL
    """)
    for (day, count, *estimates), (expected_day, revenues) in zip(
        sorted(result.rows), expected, strict=True
    ):
        assert (day, count) == (expected_day, len(revenues))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(revenues, estimate) + 1,
                bisect_right(revenues, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


@register_bounds_test("approx_frequent_words")
def test_all_frequent_words_are_found_with_bounded_count_error(result):
    counts = dict(result.sql(SQL_STATEMENTS["word_count"]))
    total = sum(counts.values())
    assert {word for word, count in counts.items() if count >= 0.001 * total} <= {
        row[0] for row in result.rows
    }
    for word, estimate, total_words in result.rows:
        assert total_words == total
        assert counts[word] >= 0.0005 * total >= abs(estimate - counts[word])


@register_bounds_test("approx_offer_screen")
def test_offer_screen_has_no_false_negatives_and_few_false_positives(result):
    candidates = set(
        result.sql(
            "SELECT product_id, count(*) FROM sale_records WHERE quantity >= 90 GROUP BY ALL"
        )
    )
    offered_ids = {
        product
        for (product,) in result.sql(
            "SELECT product_id FROM offers WHERE product_id NOTNULL"
        )
    }
    true_matches = {row for row in candidates if row[0] in offered_ids}
    assert true_matches <= set(result.rows) <= candidates
    assert (
        len(result.rows) - len(true_matches)
        <= 0.02 * len(candidates - true_matches) + 3
    )


@register_bounds_test("class_sample")
def test_stratified_sample_preserves_rows_and_is_uniform_per_class(result):
    flowers = result.sql("FROM flower_measurements ORDER BY file_id, line_no")
    sampled_keys = {row[:2] for row in result.rows}
    assert_rows_equal(result.rows, [row for row in flowers if row[:2] in sampled_keys])
    masks_by_class = defaultdict(list)
    for row in flowers:
        masks_by_class[row[-1]].append(row[:2] in sampled_keys)
    for sample_mask in masks_by_class.values():
        assert sum(sample_mask) == min(100, len(sample_mask))
        assert (
            len(sample_mask) < 200
            or 25 <= sum(sample_mask[: len(sample_mask) // 2]) <= 75
        )


@register_bounds_test("flower_class_model")
def test_classifier_is_no_worse_than_nearest_centroid_on_test_set(result):
    flowers = result.sql(brute_force.COMPLETE_FLOWERS_SQL)
    splits = [
        "unlabelled" if label is None else "train" if line_no % 5 else "test"
        for label, _, _, line_no in flowers
    ]
    expected = [
        (*row_key, split, label)
        for (label, _, *row_key), split in zip(flowers, splits, strict=True)
    ]
    assert_rows_equal([row[:4] for row in result.rows], expected)

    train_set = defaultdict(list)
    for (label, features, *_), split in zip(flowers, splits, strict=True):
        if split == "train":
            train_set[label].append(features)
    centroids = {
        label: np.mean(rows, axis=0)
        for label, rows in train_set.items()
        if 100 * len(rows) >= splits.count("train")
    }
    test_set = [
        flower for flower, split in zip(flowers, splits, strict=True) if split == "test"
    ]
    baseline_correct = sum(
        min(
            (math.dist(centroid, features), label)
            for label, centroid in centroids.items()
        )[1]
        == true_label
        for true_label, features, *_ in test_set
    )
    assert {row[4] for row in result.rows} <= set(train_set)
    assert (
        sum(row[2] == "test" and row[3] == row[4] for row in result.rows)
        >= baseline_correct
    )


@register_bounds_test("measurement_components")
def test_principal_components_are_eigenvectors_of_correlation_matrix(result):
    features = [flower[1] for flower in result.sql(brute_force.COMPLETE_FLOWERS_SQL)]
    assert [row[:2] for row in sorted(result.rows, key=lambda row: -row[2])] == [
        (n, len(features)) for n in range(1, 5) if features
    ]
    for _, _, variance, variance_ratio, *loadings in result.rows:
        assert np.corrcoef(features, rowvar=False) @ loadings == pytest.approx(
            np.multiply(variance, loadings)
        )
        assert (variance_ratio, math.hypot(*loadings)) == pytest.approx(
            (variance / 4, 1)
        ) and max(loadings, key=abs) > 0


@register_bounds_test("hourly_sales_forecast")
def test_forecast_covers_last_week_and_beats_seasonal_naive_baseline(result, tables):
    counts = Counter(
        dict(
            result.sql(
                f"SELECT date_trunc('hour', t), count(*) FROM {TIMESTAMPED_SALES_SQL} GROUP BY ALL"
            )
        )
    )
    hours = [
        max(counts).replace(hour=23) - timedelta(hours=offset)
        for offset in range(168 if counts else 0)
    ]
    assert_rows_equal(
        [row[:2] for row in result.rows], [(hour, counts[hour]) for hour in hours]
    )
    assert all(0 <= predicted < math.inf for *_, predicted in result.rows)
    if tables == "realistic":
        baseline_mae = fmean(
            abs(counts[hour] - counts[hour - timedelta(days=7)]) for hour in hours
        )
        assert (
            fmean(abs(actual - predicted) for _, actual, predicted in result.rows)
            < 0.9 * baseline_mae
        )


@register_bounds_test("price_from_name_model")
def test_price_model_beats_mean_baseline_on_test_set(result, tables):
    expected = result.sql("""
        SELECT product_name, length(product_name) % 5 = 0, avg(ln(unit_price))
        FROM sale_records WHERE product_name NOTNULL AND unit_price > 0 GROUP BY ALL
    """)
    assert_rows_equal([row[:3] for row in result.rows], expected)
    assert all(math.isfinite(predicted) for *_, predicted in result.rows)
    if tables == "realistic":
        train_mean = fmean(
            log_price for _, is_test, log_price in expected if not is_test
        )
        log_prices, predictions = zip(
            *(row[2:] for row in result.rows if row[1]), strict=True
        )
        assert math.dist(log_prices, predictions) <= 0.5 * math.dist(
            log_prices, [train_mean] * len(log_prices)
        )


@register_bounds_test("file_topics")
def test_topic_weights_sum_to_one_per_file(result):
    totals = Counter()
    for file_id, _, weight, _ in result.rows:
        assert weight >= 0
        totals[file_id] += weight
    assert_rows_equal(
        list(totals.items()),
        result.sql("SELECT DISTINCT file_id, 1::DOUBLE FROM text_lines"),
    )


@pytest.mark.parametrize("tables", ["realistic"])
@pytest.mark.parametrize("query", catalog.queries())
def test_plan_has_no_cross_joins_or_unexpected_python_udfs(result, query):
    plan = "\n".join(result.plans)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    assert ("ArrowEvalPython" in plan or "MapInArrow" in plan) == (
        query in PYTHON_QUERIES
    )


@pytest.mark.parametrize("tables", ["awkward"])
@pytest.mark.parametrize("query", ["route_tagged"])
def test_routing_pushes_down_predicates(result):
    assert "LessThanOrEqual(quantity,5)" in get_physical_plan(result.frame)
