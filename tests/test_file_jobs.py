"""End-to-end tests for the file-based jobs. All sales, employee records and contacts are synthetic."""

import json

import pytest

from tallyline.operators.bags import RowsDifferError
from tallyline.plans.contacts import directory
from tallyline.plans.measurements import reports as measurement_reports
from tallyline.plans.sales import archive, validation, weekly_jobs, weekly_run
from tallyline.plans.staff import checks, master
from tallyline.plans.staff import reports as staff_reports
from tallyline.plans.text import counts, search
from tallyline.sources.stored import AppendTable
from tallyline.sources.tables import EMPLOYEE_COLUMNS
from tests.support import assert_rows_equal, read_sorted_lines, shards, write_file

VALID_FEED_LINES = [
    "7\t2024-03-25 23:29:59.999999\tMug, large\t2.50\t90",
    "7\t2024-03-25 23:30:00.000000\tMug\t2\t89",
    '007\t2024-03-26 05:00:00.000000 UTC\t12" Pan\t10\t1000',
    "\tpending\t\t1\t-2",
]
EXTRA_FIELD = "7\tpending\tLong\t1\textra\t95"
CUT = "7\tcut"
EXPORT_LINES = ["t,Café,1.5,2", "t,Café,-1,1", "t,Cafe,1,0.10", "t,Mug, large,1,1"]


@pytest.fixture
def feed(tmp_path):
    return write_file(tmp_path / "feed.tsv", *VALID_FEED_LINES, EXTRA_FIELD, CUT)


@pytest.fixture
def export(tmp_path):
    return write_file(tmp_path / "export.csv", *EXPORT_LINES)


@pytest.fixture
def offers(tmp_path):
    return write_file(
        tmp_path / "offers.tsv", "7\tFlash\t10", "7\tBundle\t20", "\tFlash\t5", "8"
    )


def make_employee_line(**fields):
    return ",".join(fields.get(name, "") for name in EMPLOYEE_COLUMNS)


def test_top_sellers_on_offer(spark, tmp_path, feed, offers):
    output_path = str(tmp_path / "out")
    quarantine_path = str(tmp_path / "bad")
    assert weekly_jobs.run_top_sellers_on_offer(
        spark, feed, offers, output_path, 90, quarantine_path
    ) == {"rows": 2, "quarantined": 1}
    assert shards(tmp_path / "out") == [
        ["Product_ID, Product_Name", '7,"Mug, large"', "7,Long"]
    ]
    assert read_sorted_lines(tmp_path / "bad") == [CUT]


def test_clean_sales_writes_or_quarantines_every_line(spark, tmp_path, feed):
    metrics = weekly_jobs.run_clean_sales(
        spark, feed, str(tmp_path / "out"), str(tmp_path / "bad")
    )
    assert metrics == {"rows": 4, "quarantined": 2}
    assert read_sorted_lines(tmp_path / "out") == [
        ",,1.00,-2,-2.00",
        '2024-03-25,"Mug, large",2.50,90,225.00',
        "2024-03-25,Mug,2.00,89,178.00",
        '2024-03-26,"12"" Pan",10.00,1000,10000.00',
    ]
    assert read_sorted_lines(tmp_path / "bad") == [CUT, EXTRA_FIELD]


def test_sale_appears_in_both_overlapping_tiers(spark, tmp_path):
    valid_feed = write_file(tmp_path / "feed.tsv", *VALID_FEED_LINES, ending="\r\n")
    weekly_jobs.run_seller_tiers(
        spark, valid_feed, str(tmp_path / "products"), top_min=90, poor_max=90
    )
    assert read_sorted_lines(tmp_path / "products_top_seller") == [
        '12" Pan',
        "Mug, large",
    ]
    assert read_sorted_lines(tmp_path / "products_poor_seller") == [
        "",
        "Mug",
        "Mug, large",
    ]


def test_hourly_sales_skips_empty_windows_and_reports_untimed_lines(
    spark, tmp_path, feed
):
    assert weekly_jobs.run_hourly_sales(spark, feed, str(tmp_path / "out")) == {
        "rows": 5,
        "untimed_lines": 3,
    }
    assert read_sorted_lines(tmp_path / "out")[:3] == [
        "2024-03-25T22:30:00,2024-03-25T23:30:00,1",
        "2024-03-25T23:00:00,2024-03-26T00:00:00,2",
        "2024-03-25T23:30:00,2024-03-26T00:30:00,1",
    ]


def test_product_revenue_ascii_folds_names_after_aggregation(spark, tmp_path, export):
    weekly_jobs.run_product_revenue(
        spark, export, str(tmp_path / "out"), str(tmp_path / "bad")
    )
    records = list(map(json.loads, read_sorted_lines(tmp_path / "out")))
    assert records == [
        {"product": "Cafe", "revenue": 0.1},
        {"product": "Cafe", "revenue": 2.0},
    ]
    assert read_sorted_lines(tmp_path / "bad") == EXPORT_LINES[3:]


def test_product_revenue_quarantines_malformed_lines_including_duplicates(
    spark, tmp_path
):
    malformed_lines = ["", "", "t,Mug,1,1,extra", "t,Mug,n/a,1", "t,Mug,n/a,1"]
    export = write_file(tmp_path / "export.csv", *malformed_lines, "t,Mug,2,3")
    metrics = weekly_jobs.run_product_revenue(
        spark, export, str(tmp_path / "out"), str(tmp_path / "bad")
    )
    assert metrics == {"rows": 1, "quarantined": 5}
    assert list(map(json.loads, read_sorted_lines(tmp_path / "out"))) == [
        {"product": "Mug", "revenue": 6.0}
    ]
    assert read_sorted_lines(tmp_path / "bad") == malformed_lines


@pytest.mark.parametrize(
    "job", ["top_sellers_on_offer", "clean_sales", "seller_tiers", "product_revenue"]
)
def test_malformed_lines_fail_a_job_by_default(spark, tmp_path, feed, offers, job):
    inputs = [feed, offers] if job == "top_sellers_on_offer" else [feed]
    with pytest.raises(Exception, match="Malformed line"):
        getattr(weekly_jobs, f"run_{job}")(spark, *inputs, str(tmp_path / "out"))
    assert not list(tmp_path.glob("out*/part-*"))


def test_malformed_sales_fail_the_job_even_without_offers(spark, tmp_path, feed):
    with pytest.raises(Exception, match="Malformed line"):
        weekly_jobs.run_top_sellers_on_offer(
            spark, feed, write_file(tmp_path / "none"), str(tmp_path / "out")
        )


def test_restarted_weekly_run_writes_only_missing_outputs(
    spark, tmp_path, monkeypatch, feed, export, offers
):
    week_dir = tmp_path / "week"
    original_move = weekly_run.paths.move

    def failing_move(session, source, target):
        if target in (f"{week_dir}/poor_seller", f"{week_dir}/product_revenue"):
            raise InterruptedError
        original_move(session, source, target)

    def get_output_mtimes():
        return {
            file: file.stat().st_mtime_ns for file in week_dir.glob("[a-z]*/**/part-*")
        }

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(weekly_run.paths, "move", failing_move)
        weekly_run.run_weekly_sales(spark, feed, export, offers, str(week_dir))
    partial_mtimes = get_output_mtimes()
    assert (week_dir / "top_seller").exists() and not (
        week_dir / "poor_seller"
    ).exists()

    expected = dict(
        clean_sales=4,
        top_seller=1,
        poor_seller=1,
        top_sellers_on_offer=2,
        hourly_sales=5,
        product_revenue=2,
    )
    assert (
        weekly_run.run_weekly_sales(spark, feed, export, offers, str(week_dir))
        == expected
    )
    final_mtimes = get_output_mtimes()
    assert partial_mtimes.items() < final_mtimes.items()
    assert read_sorted_lines(week_dir / "quarantine" / "seller_tiers") == [CUT]
    assert (
        weekly_run.run_weekly_sales(spark, feed, export, offers, str(week_dir))
        == expected
    )
    assert get_output_mtimes() == final_mtimes


def test_weekly_run_reads_feed_once_and_applies_per_job_validation(
    spark, tmp_path, monkeypatch, export, offers
):
    # Synthetic lines whose validity differs by job: only clean_sales requires a price and exactly five fields.
    sale_prefix = "7\t2024-03-25 12:00:00.000000\tMug"
    invalid_price = f"{sale_prefix}\tn/a\t1000"
    extra_field = f"{sale_prefix}\t2\t3\t95"
    truncated = sale_prefix
    feed = write_file(
        tmp_path / "own_feed",
        f"{sale_prefix}\t2\t3",
        invalid_price,
        "",
        extra_field,
        truncated,
    )
    week_dir = tmp_path / "week"
    original_write_table = weekly_run.write_table

    def write_table_then_truncate_feed(df, path):
        table = original_write_table(df, path)
        (tmp_path / "own_feed").write_text("")
        return table

    monkeypatch.setattr(weekly_run, "write_table", write_table_then_truncate_feed)
    row_counts = weekly_run.run_weekly_sales(spark, feed, export, offers, str(week_dir))
    assert row_counts == dict(
        clean_sales=1,
        top_seller=1,
        poor_seller=1,
        top_sellers_on_offer=2,
        hourly_sales=2,
        product_revenue=2,
    )
    assert read_sorted_lines(week_dir / "quarantine" / "clean_sales") == sorted(
        ["", truncated, extra_field, invalid_price]
    )
    for job in ("seller_tiers", "top_sellers_on_offer"):
        assert read_sorted_lines(week_dir / "quarantine" / job) == ["", truncated]
    assert [
        line.rpartition(",")[2] for line in read_sorted_lines(week_dir / "hourly_sales")
    ] == ["4", "4"]


def test_validation_records_line_number_and_reason_for_invalid_lines(
    spark, tmp_path, feed
):
    metrics = validation.run_feed_validation(spark, feed, str(tmp_path / "out"))
    nonzero_counts = {status: n for status, n in metrics.items() if n}
    assert nonzero_counts == dict(
        ok=3, missing_id=1, too_many_fields=1, too_few_fields=1
    )
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out" / "outcome=quarantined")
    ).select("line_no", "status", "line")
    expected = [
        (4, "missing_id", VALID_FEED_LINES[3]),
        (5, "too_many_fields", EXTRA_FIELD),
        (6, "too_few_fields", CUT),
    ]
    assert_rows_equal(quarantine_df, expected)
    loaded_df = spark.read.parquet(str(tmp_path / "out" / "outcome=loaded"))
    assert_rows_equal(
        loaded_df.select("product_id", "quantity"),
        [("7", 90), ("7", 89), ("007", 1000)],
    )


def test_archive_merge_deduplicates_within_and_across_feeds(spark, tmp_path):
    first_feed = write_file(tmp_path / "first", *VALID_FEED_LINES, *VALID_FEED_LINES)
    second_feed = write_file(
        tmp_path / "second",
        VALID_FEED_LINES[1].replace("\t2\t89", "\t2.00\t +89"),
        "9\t\tNew\t1\t1",
    )
    metrics = [
        archive.run_archive_merge(spark, path, str(tmp_path / "archive"))
        for path in (first_feed, first_feed, second_feed)
    ]
    assert metrics == [{"added": 4}, {"added": 0}, {"added": 1}]


def test_interrupted_merge_can_be_retried_with_same_arguments(
    spark, tmp_path, monkeypatch, feed
):
    def failing_append(*args):
        raise InterruptedError

    merge_args = (spark, feed, str(tmp_path / "archive"), str(tmp_path / "bad"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "append", failing_append)
        archive.run_archive_merge(*merge_args)
    assert archive.run_archive_merge(*merge_args) == {"added": 4}
    assert len(archive.open_archive(spark, str(tmp_path / "archive")).batches()) == 1
    (quarantine_dir,) = (tmp_path / "bad").glob("batch=*")
    assert read_sorted_lines(quarantine_dir) == [CUT, EXTRA_FIELD]


def test_archive_merge_deduplicates_sales_with_edge_case_dates(spark, tmp_path):
    days = ["0001-01-01", "1582-10-12", "9999-12-31"]
    feed = write_file(
        tmp_path / "feed", *(f"7\t{day} 10:00:00.000000\tMug\t1\t1" for day in days)
    )
    metrics = [
        archive.run_archive_merge(spark, feed, str(tmp_path / "archive"))
        for _ in range(2)
    ]
    assert metrics == [{"added": 3}, {"added": 0}]


def test_word_count_writes_counts_and_reports_statistics(spark, tmp_path):
    input_path = write_file(tmp_path / "text", "The the the, Bhārat's", "", "\t", "...")
    metrics = counts.run_word_count(spark, input_path, str(tmp_path / "out"))
    assert read_sorted_lines(tmp_path / "out") == ["Bhārat's: 1", "The: 1", "the: 2"]
    length_stats = {
        "min_word_length": 3,
        "max_word_length": 8,
        "mean_word_length": 4.25,
    }
    assert metrics == {
        "rows": 3,
        "words": 4,
        "word_lengths": 17,
        "empty_lines": 2,
        **length_stats,
    }


def test_filtered_word_count_validates_before_writing(spark, tmp_path):
    input_path = write_file(tmp_path / "text", "Delhi, NewDelhi and Company and")
    output_path = tmp_path / "out"
    with pytest.raises(RowsDifferError):
        counts.run_filtered_word_count(
            spark, input_path, str(output_path), expected=[("Company", 1), ("Delhi", 2)]
        )
    assert not output_path.exists()
    metrics = counts.run_filtered_word_count(
        spark, input_path, str(output_path), expected=[("Delhi", 1), ("Company", 1)]
    )
    assert metrics == {"rows": 2, "matched": 2, "unmatched": 2}
    assert read_sorted_lines(output_path) == ["Company: 1", "Delhi: 1"]


def test_search_matches_literally_and_accepts_uris(spark, tmp_path):
    input_path = write_file(
        tmp_path / "lists",
        "name,St. header",
        "St. Anne",
        "Stone",
        "st. anne",
        "St. Anne",
    )
    search.run_search(spark, f"file://{input_path}", (tmp_path / "out").as_uri(), "St.")
    assert read_sorted_lines(tmp_path / "out") == [
        "St. Anne",
        "St. Anne",
        "name,St. header",
    ]
    metrics = search.run_term_search(
        spark, input_path, str(tmp_path / "hits"), ["Anne", ".*", "Anne"]
    )
    assert metrics == {"hit_lines": {"Anne": 2, ".*": 0}}
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "hits")).select("term", "line_no"),
        [("Anne", 2), ("Anne", 5)],
    )


def test_employee_reports_as_single_files(spark, tmp_path):
    male_line = make_employee_line(
        emp_id="007", gender="M", join_month_short="Feb", password='"made\\up'
    )
    other_line = make_employee_line(
        emp_id="8", gender="m", join_month_short="Jan", email="e@x.test"
    )
    inputs = [
        write_file(tmp_path / "a", "any header", male_line, ending="\r\n"),
        write_file(tmp_path / "b", "ID", male_line, other_line),
    ]
    staff_reports.run_employee_reports(
        spark, inputs, str(tmp_path / "staff"), single_file=True
    )
    expected = {
        "staff.csv": (staff_reports.FULL_HEADER, [male_line, male_line, other_line]),
        "staffJan_M.csv": (staff_reports.FULL_HEADER, []),
        "staff_Male.csv": (staff_reports.FULL_HEADER, [male_line, male_line]),
        "staff_emp_short_info.csv": (
            staff_reports.SHORT_HEADER,
            ["007,,,,,", "007,,,,,", "8,,,,,e@x.test"],
        ),
    }
    for name, (header, lines) in expected.items():
        ((actual_header, *actual_lines),) = shards(tmp_path / name)
        assert (tmp_path / name).is_file() and (
            actual_header,
            sorted(actual_lines),
        ) == (header, lines)
    assert len(staff_reports.FULL_HEADER.split(",")) == len(EMPLOYEE_COLUMNS) == 37


def test_employee_upsert_is_idempotent(spark, tmp_path):
    initial_path = write_file(
        tmp_path / "older",
        "header",
        make_employee_line(emp_id="1", city="A"),
        make_employee_line(emp_id="2"),
    )
    updates_path = write_file(
        tmp_path / "newer",
        "header",
        make_employee_line(emp_id="1"),
        make_employee_line(emp_id="3"),
        make_employee_line(city="No id"),
    )
    metrics = [
        master.run_employee_upsert(
            spark, path, str(tmp_path / "master"), str(tmp_path / "bad")
        )
        for path in (initial_path, updates_path, updates_path)
    ]
    assert metrics == [{"inserted": 2}, {"inserted": 1, "updated": 1}, {"unchanged": 2}]
    master_df = master.open_master(spark, str(tmp_path / "master")).read()
    assert_rows_equal(
        master_df.select("emp_id", "city"), [("1", None), ("2", None), ("3", None)]
    )
    quarantine_counts_df = (
        spark.read.parquet(str(tmp_path / "bad")).groupBy("batch", "city").count()
    )
    assert_rows_equal(quarantine_counts_df.drop("batch"), [("No id", 1)])


def test_employee_checks_separate_valid_and_invalid_records(spark, tmp_path):
    valid_fields = dict(
        salary="100",
        join_date="2/29/00",
        join_year="2000",
        join_month_short="Feb",
        join_weekday_short="Tue",
    )
    records = [
        make_employee_line(emp_id="1", **valid_fields),
        make_employee_line(**{**valid_fields, "join_year": "1900"}),
    ]
    metrics = checks.run_employee_checks(
        spark, [write_file(tmp_path / "a", "header", *records)], str(tmp_path / "out")
    )
    assert metrics == {"missing_id": 1, "bad_join_date": 1}
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / "outcome=checked")).select("emp_id"),
        [("1",)],
    )


def test_directory_accepts_row_lists_or_dataframes(spark, frame):
    emails = [("ann", "b@x.test"), ("ann", "a@x.test")]
    entries_df = directory.directory(
        spark, emails, frame("name string, phone string", [("bo", "000-1")])
    )
    lines_df = entries_df.select(directory.entry_line())
    assert_rows_equal(
        lines_df, [("ann; ['a@x.test', 'b@x.test']; []",), ("bo; []; ['000-1']",)]
    )


def test_long_directory_entry_is_paginated_across_lines(spark, tmp_path):
    emails = write_file(
        tmp_path / "emails",
        "name,email",
        "desk,c@x.test",
        "desk,a@x.test",
        "desk,b@x.test",
    )
    phones = write_file(tmp_path / "phones", "name,phone", "desk,000-1", "bo,000-2")
    assert directory.run_contact_directory(
        spark, emails, phones, str(tmp_path / "out"), page_size=2
    ) == {"rows": 3}
    assert read_sorted_lines(tmp_path / "out") == [
        "bo; []; ['000-2']",
        "desk; ['a@x.test', 'b@x.test']; []",
        "desk; ['c@x.test']; ['000-1']",
    ]


def test_class_reports_are_single_files(spark, tmp_path):
    input_path = write_file(
        tmp_path / "flowers",
        " a , b,c,d,e",
        "0.1,3,,1,x",
        "0.15,2,,NaN,x",
        ending="\r\n",
    )
    measurement_reports.run_class_mean_sepal_width(
        spark, input_path, str(tmp_path / "means.csv")
    )
    measurement_reports.run_class_profile(
        spark, input_path, str(tmp_path / "profile.csv")
    )
    assert (tmp_path / "means.csv").read_text() == "x,2.5\n"
    header = "class,sepal_length,sepal_width,petal_length,petal_width,counts"
    assert (tmp_path / "profile.csv").read_text() == f"{header}\nx,0.13,2.5,,1.0,2\n"


def test_non_numeric_value_in_unused_column_fails_the_job(spark, tmp_path):
    input_path = write_file(tmp_path / "flowers", "header", "1,2,tall,4,x")
    with pytest.raises(Exception, match="Malformed line"):
        measurement_reports.run_class_mean_sepal_width(
            spark, input_path, str(tmp_path / "means.csv")
        )


def test_merging_a_feed_twice_quarantines_malformed_lines_once(spark, feed, tmp_path):
    for _ in range(2):
        archive.run_archive_merge(
            spark, feed, str(tmp_path / "archive"), str(tmp_path / "bad")
        )
    assert_rows_equal(
        spark.read.text(str(tmp_path / "bad")).select("value"), [(EXTRA_FIELD,), (CUT,)]
    )


def test_hourly_sales_counts_untimed_lines_at_fallback_timestamp(spark, feed, tmp_path):
    metrics = weekly_jobs.run_hourly_sales(
        spark, feed, str(tmp_path / "out"), untimed_at="2024-04-01 06:10:00"
    )
    fallback_windows = [
        "2024-04-01T05:30:00,2024-04-01T06:30:00,3",
        "2024-04-01T06:00:00,2024-04-01T07:00:00,3",
    ]
    assert (
        metrics["untimed_lines"] == 3
        and read_sorted_lines(tmp_path / "out")[-2:] == fallback_windows
    )
