"""Orchestration of the five weekly jobs as a single resumable run."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyline.plans.sales import weekly_jobs
from tallyline.plans.sales.layouts import parse_feed_for_all_jobs, read_offered_ids
from tallyline.sources import paths
from tallyline.sources.malformed import WELL_FORMED
from tallyline.sources.readers import read_lines
from tallyline.sources.writers import staging_folder, write_table
from tallyline.workspace import log_metrics, run_together, temporary_folder

# Output names by job.
OUTPUTS = {
    "clean_sales": ["clean_sales"],
    "seller_tiers": ["top_seller", "poor_seller"],
    "top_sellers_on_offer": ["top_sellers_on_offer"],
    "hourly_sales": ["hourly_sales"],
    "product_revenue": ["product_revenue"],
}

# Prefix of the hidden, empty marker file in each output. The file name ends with the row count.
_COUNT_MARKER = "_ROWS-"


def run_weekly_sales(
    spark: SparkSession,
    sales_path: str,
    export_path: str,
    offers_path: str,
    output_folder: str,
) -> dict:
    """Run the five weekly jobs to produce six outputs, writing malformed lines to quarantine/<job>.

    Jobs write to a staging directory, and each output is published only when complete. A rerun keeps existing
    outputs and runs only the jobs with missing ones. This relies on atomic directory renames.

    The feed is read and parsed once into a temporary Parquet table, from which each job reads only the columns it needs.
    """
    pending_jobs = {
        name for name in OUTPUTS if _missing_outputs(spark, output_folder, name)
    }
    jobs = {
        "product_revenue": partial(weekly_jobs.run_product_revenue, spark, export_path)
    }
    with temporary_folder(spark, "weekly-sales") as temp_dir:
        if pending_jobs - jobs.keys():
            feed = write_table(
                parse_feed_for_all_jobs(read_lines(spark, sales_path)),
                f"{temp_dir}/feed",
            )
            jobs |= _feed_jobs(feed, offers_path)
        run_together(
            spark,
            {
                name: partial(_run_and_publish, spark, output_folder, name, jobs[name])
                for name in sorted(pending_jobs)
            },
        )
    counts = {
        name: _read_row_count(spark, f"{output_folder}/{name}")
        for output_names in OUTPUTS.values()
        for name in output_names
    }
    return log_metrics("weekly_sales", **counts)


def _feed_jobs(feed: DataFrame, offers_path: str) -> dict[str, Callable[..., dict]]:
    def write_offer_report(output: str, quarantine_path: str) -> dict:
        offers = read_offered_ids(feed.sparkSession, offers_path)
        return weekly_jobs.write_top_sellers_on_offer(
            feed, offers, output, quarantine_path=quarantine_path
        )

    return {
        "clean_sales": partial(
            weekly_jobs.write_clean_sales,
            feed.withColumn(WELL_FORMED, feed["is_complete"]),
        ),
        "seller_tiers": partial(weekly_jobs.write_seller_tiers, feed),
        "top_sellers_on_offer": write_offer_report,
        "hourly_sales": lambda output, quarantine_path: weekly_jobs.write_hourly_sales(
            feed, output
        ),
    }


def _missing_outputs(
    spark: SparkSession, output_folder: str, job_name: str
) -> list[str]:
    return [
        name
        for name in OUTPUTS[job_name]
        if not paths.exists(spark, f"{output_folder}/{name}")
    ]


def _run_and_publish(
    spark: SparkSession, output_folder: str, job_name: str, job: Callable[..., dict]
) -> None:
    missing_outputs = _missing_outputs(spark, output_folder, job_name)
    quarantine_path = f"{output_folder}/quarantine/{job_name}"
    with staging_folder(spark, f"{output_folder}/{job_name}") as staging_dir:
        counts = job(
            f"{staging_dir}/output", quarantine_path=f"{staging_dir}/quarantine"
        )
        if paths.exists(spark, f"{staging_dir}/quarantine") and not paths.exists(
            spark, quarantine_path
        ):
            paths.move(spark, f"{staging_dir}/quarantine", quarantine_path)
        for name in missing_outputs:
            # Multi-output jobs treat the output path as a prefix and report row counts by output name.
            staged_name, row_count = (
                (f"output_{name}", counts[name])
                if name != job_name
                else ("output", counts["rows"])
            )
            paths.write_small_file(
                spark, f"{staging_dir}/{staged_name}/{_COUNT_MARKER}{row_count}"
            )
            paths.move(spark, f"{staging_dir}/{staged_name}", f"{output_folder}/{name}")


def _read_row_count(spark: SparkSession, output: str) -> int:
    markers = paths.find(spark, f"{output}/{_COUNT_MARKER}*")
    if not markers:
        raise FileExistsError(f"{output} exists but was not written by a weekly run")
    return int(markers[0].rpartition(_COUNT_MARKER)[2])
