"""Tests for streaming jobs with late data, varying micro-batch boundaries, and crash recovery."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from tallyline.functions.numbers import decimals_to_doubles
from tallyline.plans.contacts.directory import flatten_entries
from tallyline.sources.stored import AppendTable
from tallyline.sources.tables import CONTACT_TABLES, SALE_RECORD_SCHEMA, read_table
from tallyline.streaming import bursts, milestones, sales, totals
from tallyline.streaming.replay import Feed
from tallyline.streaming.runner import (
    StreamJob,
    arriving_lines,
    arriving_rows,
    foreach_batch_writer,
)
from tests.support import assert_rows_equal, read_sorted_lines, collect_rows, write_file

NOON = datetime(2024, 3, 25, 12)

# Maps each job name to its builder and streaming source tables.
JOBS = {
    "stream_hourly_sales": (totals.hourly_sales, ["sale_feed"]),
    "stream_product_revenue": (totals.product_revenue, ["sale_export"]),
    "stream_word_count": (totals.word_counts, ["text_lines"]),
    "stream_feed_validation": (sales.feed_validation, ["sale_feed"]),
    "stream_class_profile": (totals.class_profile, ["flower_measurements"]),
    "stream_contact_directory": (totals.contact_directory, CONTACT_TABLES),
    "stream_closed_windows": (sales.closed_windows, ["sale_records"]),
    "stream_top_sellers_on_offer": (sales.top_sellers_on_offer, ["sale_records"]),
    "stream_seller_tiers": (sales.seller_tiers, ["sale_records"]),
    "stream_distinct_sales": (sales.distinct_sales, ["sale_records"]),
    "stream_product_bursts": (bursts.product_bursts, ["sale_records"]),
    "stream_top_seller_milestones": (
        milestones.top_seller_milestones,
        ["sale_records"],
    ),
}


def timestamp_at(seconds):
    return NOON + timedelta(seconds=seconds)


def make_sale(event_seconds, arrival_seconds, quantity=1, product="7"):
    return (
        product,
        f"{timestamp_at(event_seconds)}.000000",
        "Mug",
        None,
        quantity,
        timestamp_at(arrival_seconds),
    )


@pytest.fixture
def deliver(spark, frame, tmp_path):
    """Append sales to the input directory, rebuild the job to simulate a restart, and process all available data."""

    def run(build_job, *rows):
        frame(SALE_RECORD_SCHEMA, rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        job = build_job(
            arriving_rows(spark, str(tmp_path / "inbox"), SALE_RECORD_SCHEMA),
            str(tmp_path / "job"),
        )
        job.drain()
        return job

    return run


def delete_last_commit(job_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in job_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)


@pytest.fixture(scope="module")
def results_after_crash(spark, data_dirs, tmp_path_factory):
    def run_with_crash(name, job_dir):
        build_job, tables = JOBS[name]
        make_feed = Feed.in_order if tables == ["sale_records"] else Feed.shuffled
        feeds = [
            make_feed(read_table(spark, data_dirs["awkward"], table), deliveries=2)
            for table in tables
        ]
        static_dfs = (
            [read_table(spark, data_dirs["awkward"], "offers")]
            if build_job is sales.top_sellers_on_offer
            else []
        )
        for delivery_index in range(2):
            assert all([feed.deliver_next() for feed in feeds])
            job = build_job(*(feed.stream for feed in feeds), *static_dfs, str(job_dir))
            job.drain()
            if delivery_index == 0:
                delete_last_commit(job_dir)
        result_df = job.read()
        if build_job is totals.contact_directory:
            result_df = flatten_entries(result_df)
        if build_job is sales.feed_validation:
            result_df = result_df.filter("outcome = 'loaded'").drop(
                "status", "line", "outcome"
            )
        return collect_rows(decimals_to_doubles(result_df))

    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_with_crash, name, tmp_path_factory.mktemp(name))
            for name in JOBS
        }


def test_revenue_streams_text_files_and_quarantines_malformed_lines(spark, tmp_path):
    for name, lines in [
        ("monday", ["t,Café,2,1.50", "cut"]),
        ("later/tuesday", ["t,Café,1,1", "t,a,b,1,1"]),
    ]:
        write_file(tmp_path / "inbox" / name, *lines, ending="\r\n")
        job = totals.product_revenue(
            arriving_lines(spark, str(tmp_path / "inbox")), str(tmp_path / "job")
        )
        job.drain()
    assert_rows_equal(decimals_to_doubles(job.read()), [("Café", "Cafe", 2, 4.0)])
    assert read_sorted_lines(tmp_path / "job" / "quarantine") == ["cut", "t,a,b,1,1"]


def test_window_is_emitted_when_closed_and_evicted_from_state(spark, tmp_path, deliver):
    job = deliver(
        sales.closed_windows, make_sale(0, 0), make_sale(10, 5), make_sale(8999, 8999)
    )
    assert_rows_equal(job.read(), [])
    job = deliver(
        sales.closed_windows,
        make_sale(1799, 8999, 5),
        make_sale(1799, 9000),
        make_sale(9000, 9000),
    )
    assert_rows_equal(job.read(), [(timestamp_at(-1800), "7", 2, 6)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "job" / "rejected")).select("reason"),
        [("early",), ("late",)],
    )
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "job" / "checkpoints" / "windows")
    )
    assert min(collect_rows(state_df.select("key.window.start"))) == (timestamp_at(0),)


def test_late_sale_merges_and_supersedes_two_bursts(deliver):
    job = deliver(
        bursts.product_bursts,
        make_sale(0, 0),
        make_sale(3600, 3600),
        make_sale(5401, 5401),
    )
    assert_rows_equal(
        job.read(),
        [("7", timestamp_at(s), timestamp_at(s), 1, 1) for s in (0, 3600, 5401)],
    )
    job = deliver(
        bursts.product_bursts, make_sale(1800, 900_000, None), make_sale(-5, 900_000)
    )
    assert_rows_equal(
        job.read(),
        [
            ("7", timestamp_at(-5), timestamp_at(3600), 4, 3),
            ("7", timestamp_at(5401), timestamp_at(5401), 1, 1),
        ],
    )
    job = deliver(bursts.product_bursts, make_sale(5400, 900_001))
    assert_rows_equal(job.read(), [("7", timestamp_at(-5), timestamp_at(5401), 6, 5)])


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_very_late_sale_reads_only_matching_product_and_day(
    deliver, settings, monkeypatch, broadcast_limit
):
    week = 7 * 86_400
    original_read_near = AppendTable.read_near
    fetched_rows = []

    def spy_read_near(table, *args):
        stored_df = original_read_near(table, *args)
        fetched_rows.extend(
            collect_rows(stored_df.select("product_id", "first_sale_time"))
        )
        return stored_df

    deliver(
        bursts.product_bursts,
        *(
            make_sale(n * week, 0, product=product)
            for n in range(8)
            for product in "78"
        ),
    )
    monkeypatch.setattr(AppendTable, "read_near", spy_read_near)
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        job = deliver(
            bursts.product_bursts,
            make_sale(60, 8 * week),
            make_sale(7 * week + 60, 8 * week, product="8"),
        )
    assert_rows_equal(
        fetched_rows, [("7", timestamp_at(0)), ("8", timestamp_at(7 * week))]
    )
    extended_bursts = [
        ("7", timestamp_at(0), timestamp_at(60), 2, 2),
        ("8", timestamp_at(7 * week), timestamp_at(7 * week + 60), 2, 2),
    ]
    assert_rows_equal(job.read().filter("sale_count > 1"), extended_bursts)


def test_burst_extends_across_midnight(deliver):
    midnight = 12 * 3600
    deliver(
        bursts.product_bursts,
        make_sale(midnight - 1, 0),
        make_sale(midnight, 0, product="8"),
    )
    deliver(
        bursts.product_bursts,
        make_sale(midnight + 1799, 1),
        make_sale(midnight - 1800, 1, product="8"),
    )
    job = deliver(bursts.product_bursts, make_sale(midnight - 1801, 2))
    expected = [
        ("7", timestamp_at(midnight - 1801), timestamp_at(midnight + 1799), 3, 3),
        ("8", timestamp_at(midnight - 1800), timestamp_at(midnight), 2, 2),
    ]
    assert_rows_equal(job.read(), expected)


def test_milestone_is_emitted_exactly_once_despite_returns_and_crash(
    deliver, monkeypatch
):
    original_append = AppendTable.append

    def fail_on_announcement_write(table, batch_id, df):
        if table.path.endswith("announcements"):
            raise InterruptedError
        original_append(table, batch_id, df)

    assert_rows_equal(
        deliver(
            milestones.top_seller_milestones,
            make_sale(0, 0, 1200),
            make_sale(0, 0, -201),
        ).read(),
        [],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "append", fail_on_announcement_write)
        deliver(
            milestones.top_seller_milestones,
            make_sale(0, 60, 1),
            make_sale(0, 120, -900),
        )
    job = deliver(milestones.top_seller_milestones, make_sale(0, 180, 5000))
    assert_rows_equal(job.read(), [("7", timestamp_at(60), 1000, 3)])


def test_writer_failure_stops_all_queries_in_job(spark, tmp_path):
    write_file(tmp_path / "inbox" / "file", "line")
    lines_df = arriving_lines(spark, str(tmp_path / "inbox"))
    writers = {
        "sound": foreach_batch_writer(lines_df, lambda batch_id, df: None).queryName(
            "sound"
        ),
        "failing": foreach_batch_writer(lines_df, lambda batch_id, df: 1 / 0),
    }
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        StreamJob(str(tmp_path / "job"), writers, lambda: lines_df).follow("1 second")
    assert "sound" not in [query.name for query in spark.streams.active]
