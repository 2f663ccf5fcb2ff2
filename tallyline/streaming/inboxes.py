"""Run streaming jobs on inboxes: landing directories that fully written files are moved into."""

from functools import partial

from pyspark.sql import SparkSession

from tallyline.plans.sales.layouts import read_offered_ids
from tallyline.sources.tables import (
    EMAIL_SCHEMA,
    MEASUREMENT_SCHEMA,
    PHONE_SCHEMA,
    SALE_RECORD_SCHEMA,
)
from tallyline.streaming import bursts, milestones, sales, totals
from tallyline.streaming.runner import arriving_lines, arriving_rows
from tallyline.workspace import log_metrics

_read_sales_stream = partial(arriving_rows, schema=SALE_RECORD_SCHEMA)
_read_emails_stream = partial(arriving_rows, schema=EMAIL_SCHEMA)
_read_phones_stream = partial(arriving_rows, schema=PHONE_SCHEMA)
_read_flowers_stream = partial(arriving_rows, schema=MEASUREMENT_SCHEMA)

# Maps each job name to its builder function and one reader per input.
JOBS = {
    "hourly-sales": (totals.hourly_sales, [arriving_lines]),
    "product-revenue": (totals.product_revenue, [arriving_lines]),
    "word-count": (totals.word_counts, [arriving_lines]),
    "feed-validation": (sales.feed_validation, [arriving_lines]),
    "class-profile": (totals.class_profile, [_read_flowers_stream]),
    "contact-directory": (
        totals.contact_directory,
        [_read_emails_stream, _read_phones_stream],
    ),
    "closed-windows": (sales.closed_windows, [_read_sales_stream]),
    "seller-tiers": (sales.seller_tiers, [_read_sales_stream]),
    "top-sellers-on-offer": (
        sales.top_sellers_on_offer,
        [_read_sales_stream, read_offered_ids],
    ),
    "distinct-sales": (sales.distinct_sales, [_read_sales_stream]),
    "product-bursts": (bursts.product_bursts, [_read_sales_stream]),
    "top-seller-milestones": (milestones.top_seller_milestones, [_read_sales_stream]),
}


def run_follow(
    spark: SparkSession,
    name: str,
    input_paths: list[str],
    folder: str,
    every: str | None = None,
) -> dict:
    """Start or resume a streaming job in `folder`, and stop once all available input is processed.

    If `every` is set to a trigger interval such as '1 minute', the job keeps running instead.
    """
    if name not in JOBS:
        raise ValueError(
            f"There is no streaming job {name!r}. Choose from: {', '.join(JOBS)}"
        )
    build_job, readers = JOBS[name]
    if len(input_paths) != len(readers):
        raise ValueError(
            f"The job {name} takes {len(readers)} input path(s), not {len(input_paths)}"
        )
    job = build_job(
        *(
            reader(spark, path)
            for reader, path in zip(readers, input_paths, strict=True)
        ),
        folder,
    )
    if every is None:
        return log_metrics(name, batches=job.drain())
    job.follow(every)
    return log_metrics(name)
