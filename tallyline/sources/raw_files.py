"""Export tables back to their source file format, so that file-based jobs can be rerun on stored data."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyline.functions.fields import join_fields
from tallyline.sources.tables import (
    EMPLOYEE_SCHEMA,
    NUMBERED_LINE_SCHEMA,
    OFFER_SCHEMA,
    POSITION_COLUMNS,
    SCHEMAS,
    read_repartitioned,
    read_table,
)
from tallyline.sources.writers import write_csv, write_lines, write_routed_lines
from tallyline.workspace import run_together, temporary_folder


@contextmanager
def restored_files(
    spark: SparkSession, data_dir: str, *tables: str
) -> Iterator[list[str]]:
    """Yield one temporary folder per table, containing its rows in the source file format."""
    with temporary_folder(spark, "files") as folder:
        table_paths = {name: f"{folder}/{name}" for name in tables}
        run_together(
            spark,
            {
                name: partial(_restore_raw_file, spark, data_dir, name, path)
                for name, path in table_paths.items()
            },
        )
        yield list(table_paths.values())


def _restore_raw_file(spark: SparkSession, data_dir: str, name: str, path: str) -> None:
    df = read_table(spark, data_dir, name)
    # Use CRLF line endings so that a trailing carriage return in the data survives the round trip.
    carriage_return = F.lit("\r")
    if SCHEMAS[name] == NUMBERED_LINE_SCHEMA:
        write_lines(df, path, F.concat("line", carriage_return))
    elif SCHEMAS[name] == OFFER_SCHEMA:
        # This format has no quoting. Drop ids that contain a delimiter, since they cannot match any sales file field.
        fields = [
            "product_id",
            F.translate("offer_type", "\t\n", "  "),
            F.col("discount").cast("string"),
        ]
        write_lines(
            df.filter(r"(product_id RLIKE '[\t\n]') IS NOT TRUE"),
            path,
            join_fields(fields, "\t"),
        )
    elif SCHEMAS[name] == EMPLOYEE_SCHEMA:
        line = F.concat(join_fields(df.columns), carriage_return)
        header = ",".join(df.columns) + "\r"
        write_routed_lines(
            df.select(F.lit(name).alias("tag"), line.alias("line")),
            {name: path},
            {name: header},
        )
    else:
        # Quoted CSV is not splittable, so write several files to allow parallel reads on all cores.
        fields = read_repartitioned(spark, data_dir, name).drop(*POSITION_COLUMNS)
        write_csv(fields, path, header=fields.columns)
