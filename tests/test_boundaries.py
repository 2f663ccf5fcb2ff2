"""Test report boundary conditions against hand-computed rows. All records are synthetic."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyline import catalog
from tallyline.plans.sales import retention
from tallyline.sources.tables import EMPLOYEE_COLUMNS, SALE_RECORD_SCHEMA
from tests import awkward_tables
from tests.support import assert_rows_equal, collect_rows

MONDAY, DAY = datetime(2024, 3, 4), 86_400


def timestamp_at(seconds):
    return MONDAY + timedelta(seconds=seconds)


def make_sale(product="p", seconds=0, price=1, quantity=1, delay=0):
    return (
        product,
        f"{timestamp_at(seconds)}.999999",
        "name",
        Decimal(price),
        quantity,
        timestamp_at(seconds + delay),
    )


def make_employee(**fields):
    return tuple(map(fields.get, EMPLOYEE_COLUMNS))


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        awkward_tables.write(tmp_path, tables)
        return collect_rows(catalog.queries()[query_name](spark, str(tmp_path)))

    return run_query


def test_abc_class_cutoffs_are_inclusive_at_80_and_95_percent(run):
    actual = run(
        "revenue_abc_classes",
        sale_records=[
            make_sale(p, price=x) for p, x in zip("abcd", (80, 15, 5, 0), strict=True)
        ],
    )
    assert_rows_equal(
        actual,
        [("a", 80.0, 1, 0.8, "A"), ("b", 15.0, 2, 0.95, "B"), ("c", 5.0, 3, 1.0, "C")],
    )


def test_previous_revenue_is_null_after_missing_week(run):
    sales = [
        make_sale("a", 7 * DAY - 1, 2),
        make_sale("a", 7 * DAY, 3),
        make_sale("a", 21 * DAY, 4),
        make_sale("b", 0, 2),
        make_sale("c"),
    ]
    first_week = [
        (product, date(2024, 3, 4), revenue, None, revenue, rank)
        for product, revenue, rank in [("a", 2.0, 1), ("b", 2.0, 1), ("c", 1.0, 3)]
    ]
    later_weeks = [
        ("a", date(2024, 3, 11), 3.0, 2.0, 5.0, 1),
        ("a", date(2024, 3, 25), 4.0, None, 9.0, 1),
    ]
    assert_rows_equal(
        run("weekly_product_trend", sale_records=sales), first_week + later_weeks
    )


def test_tier_thresholds_are_inclusive(run):
    actual = run(
        "sales_subtotals",
        sale_records=[make_sale(quantity=units) for units in (5, 6, 999, 1000)],
    )
    expected = [
        ("poor_seller", 1, 5),
        ("regular", 2, 1005),
        ("top_seller", 1, 1000),
        ("all", 4, 2010),
    ]
    groups = [(day, offer) for day in ("2024-03-04", "all") for offer in ("no", "all")]
    assert_rows_equal(
        actual,
        [
            (day, tier, offer, n, units, float(units))
            for day, offer in groups
            for tier, n, units in expected
        ],
    )


def test_only_discounts_from_1_to_100_are_applied(run):
    offers = [
        ("a", "", 0),
        ("a", "", 101),
        ("b", "", 1),
        ("b", "", 1),
        ("c", "", 50),
        ("c", "", 100),
    ]
    actual = run(
        "discounted_revenue",
        sale_records=[make_sale(product, price=10) for product in "abc"],
        offers=offers,
    )
    assert_rows_equal(actual, [(date(2024, 3, 4), 2, 30.0, 19.9)])


@pytest.mark.parametrize("last_day, is_spike", [(3, True), (2, False)])
def test_spike_threshold_is_inclusive_at_three_times_baseline(run, last_day, is_spike):
    actual = run(
        "hourly_sales_spikes",
        sale_records=[
            make_sale(seconds=day * DAY) for day in [*range(7), *[7] * last_day]
        ],
    )
    assert len(actual) == 7 * 48 + 2
    with_baseline = [row for row in actual if row[2] is not None]
    assert_rows_equal(
        with_baseline,
        [
            (timestamp_at(7 * DAY - offset), last_day, 1.0, is_spike)
            for offset in (0, 1800)
        ],
    )


def test_gap_of_exactly_one_hour_is_not_an_outage(run):
    actual = run(
        "sales_outages",
        sale_records=[make_sale(seconds=second) for second in (0, 3600, 7201)],
    )
    assert_rows_equal(actual, [(timestamp_at(3600), timestamp_at(7201), 3601)])


def test_delays_are_classified_correctly_at_band_boundaries(run):
    actual = run(
        "late_sales_report",
        sale_records=[
            make_sale(seconds=-d, delay=d) for d in (-1, 0, 3600, 3601, DAY, DAY + 1)
        ],
    )
    bands = [
        ("early", 1, -1),
        ("within_hour", 2, 3600),
        ("within_day", 2, DAY),
        ("later", 1, DAY + 1),
    ]
    assert_rows_equal(actual, [(date(2024, 3, 4), *band) for band in bands])


def test_median_salary_averages_middle_values_for_even_count(run):
    employees = [
        make_employee(region="r", gender="F", salary=salary)
        for salary in ("1", "2", "5", "12", "61k")
    ]
    actual = run(
        "employee_salary_summary",
        employees_first=employees,
        employees_second=[employees[0], make_employee(region="r", salary="30")],
    )
    assert_rows_equal(
        actual, [("r", "F", 4, 5.0, 3.5, 0.5), ("r", None, 1, 30.0, 30.0, 3.0)]
    )


def test_name_matching_ignores_ascii_case_and_email_matching_is_exact(run):
    employees = [
        make_employee(emp_id=emp_id, first_name=name, last_name="DOE", email="A@x.test")
        for emp_id, name in [("1", " Al"), ("2", "É")]
    ]
    emails = [
        ("al doe ", "a@x.test"),
        ("AL DOE", "a@x.test"),
        ("al doe", ""),
        ("é doe", "b@x.test"),
        ("É doe", "A@x.test"),
    ]
    actual = run(
        "employee_contact_lookup",
        employees_first=employees,
        contact_emails=emails,
        contact_phones=[("al doe", "1")],
    )
    assert_rows_equal(actual, [("al doe", 1, 1, 1, False), ("É doe", 1, 1, 0, True)])


def test_keyword_ties_are_broken_by_code_point(run):
    actual = run(
        "file_keywords",
        text_lines=[(1, 1, "all z z e d c b A"), (2, 1, "all"), (3, 1, "...")],
    )
    words = [(1, "z", 2), (2, "A", 1), (3, "b", 1), (4, "c", 1), (5, "d", 1)]
    assert_rows_equal(
        actual,
        [(1, rank, word, count, count * math.log(2)) for rank, word, count in words],
    )


def test_collocation_requires_at_least_five_occurrences(run):
    lines = [
        (1, n, line)
        for n, line in enumerate(["a, b"] * 5 + ["a c"] * 4 + ["d b", "a"], start=1)
    ]
    assert_rows_equal(
        run("word_collocations", text_lines=lines), [("a", "b", 5, 5 * 10 / (9 * 6))]
    )


def test_outliers_exceed_three_standard_deviations(run):
    # A value that differs from n - 1 equal values has a z-score of (n - 1) / sqrt(n): 2.85 for n=10, 3.02 for n=11.
    flowers = [
        (n, line, float(line == 0), None, None, None, str(n))
        for n in (10, 11)
        for line in range(n)
    ]
    actual = run("measurement_outliers", flower_measurements=flowers)
    assert_rows_equal(actual, [(11, 0, "sepal_length", "11", 1.0, 10 / math.sqrt(11))])


def test_retention_rolls_up_sales_at_28_days_and_is_idempotent(spark, frame, tmp_path):
    archive = retention.open_tiered_archive(spark, str(tmp_path))
    retention.initialize_tiered_archive(
        archive,
        frame(SALE_RECORD_SCHEMA, [make_sale(), make_sale(), make_sale(seconds=DAY)]),
    )
    for today, expected_tier in [
        (date(2024, 4, 1), "detail"),
        (date(2024, 4, 1), "detail"),
        (date(2024, 4, 2), "summary"),
    ]:
        retention.apply_retention(archive, today)
        expected = [
            ("summary", date(2024, 3, 4), 2),
            (expected_tier, date(2024, 3, 5), 1),
        ]
        assert_rows_equal(
            archive.read().select("tier", "sale_date", "sale_count"), expected
        )
