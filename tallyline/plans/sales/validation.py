"""Raw feed validation: parse valid lines into typed rows and quarantine invalid lines with a reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans.sales.layouts import FEED_FIELD_COUNT, parse_feed, with_sale_time
from tallyline.sources.readers import read_numbered_lines
from tallyline.sources.writers import write_table
from tallyline.workspace import run_with_metrics, log_metrics

# The first matching rule sets a line's status. Lines that match none are 'ok'.
VALIDATION_RULES = {
    "blank": "line = ''",
    "too_few_fields": f"field_count < {FEED_FIELD_COUNT}",
    "too_many_fields": f"field_count > {FEED_FIELD_COUNT}",
    "missing_id": "product_id = ''",
    "bad_time": "sale_time IS NULL",
    "bad_price": "unit_price IS NULL",
    "bad_quantity": "quantity IS NULL",
}
TYPED_FIELDS = ["product_id", "sale_time", "product_name", "unit_price", "quantity"]


def validate_feed(lines: DataFrame) -> DataFrame:
    """Return each line's position, `status` and `outcome`, with typed fields if valid or the raw text otherwise."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{status}'"
        for status, condition in VALIDATION_RULES.items()
    )
    validated = with_sale_time(parse_feed(lines)).selectExpr(
        "*", f"CASE {when_clauses} ELSE 'ok' END AS status"
    )
    return validated.selectExpr(
        *lines.drop("line").columns,
        "status",
        *(f"if(status = 'ok', {name}, NULL) AS {name}" for name in TYPED_FIELDS),
        "if(status = 'ok', NULL, line) AS line",
        "if(status = 'ok', 'loaded', 'quarantined') AS outcome",
    )


def load_feed(lines: DataFrame, output_folder: str) -> tuple[DataFrame, dict]:
    """Write valid and quarantined rows in a single pass so that both are published together.

    Returns all written rows and the line count per status.
    """
    count_exprs = {
        status: F.count_if(F.col("status") == status)
        for status in ["ok", *VALIDATION_RULES]
    }
    written, counts = run_with_metrics(
        validate_feed(lines),
        lambda df: write_table(df, output_folder, "outcome"),
        **count_exprs,
    )
    return written, log_metrics("feed_validation", **counts)


def run_feed_validation(
    spark: SparkSession, input_path: str, output_folder: str
) -> dict:
    """Validate feed files into the Parquet tables outcome=loaded and outcome=quarantined of the output folder."""
    _, counts = load_feed(read_numbered_lines(spark, input_path), output_folder)
    return counts
