"""Malformed line handling. Lines that do not parse fail the job unless a quarantine path is provided.

Parsers keep every line, with the raw text in `line` and the parse status in the boolean column `well_formed`.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.routing import route
from tallyline.sources import paths
from tallyline.sources.writers import staging_folder, write_lines, write_routed_lines
from tallyline.workspace import materialize, run_with_metrics

WELL_FORMED = "well_formed"


def fail_on_malformed(parsed: DataFrame) -> DataFrame:
    """Return the rows unchanged, raising an error when a malformed row is evaluated.

    The error reports the file name rather than the line, which may contain PII. Spark treats the file name as
    nondeterministic, so it does not push later filters below this check, where they could hide a malformed line.
    """
    message = F.format_string(
        "Malformed line in '%s'. Give a quarantine path to set it aside.",
        F.input_file_name(),
    )
    return parsed.filter(F.col(WELL_FORMED) | F.raise_error(message))


def filter_well_formed(
    parsed: DataFrame, quarantine_path: str | None = None
) -> tuple[DataFrame, int]:
    """Return the parsed columns of well-formed lines and the number of lines written as is to `quarantine_path`."""
    if quarantine_path is None:
        return fail_on_malformed(parsed).drop("line", WELL_FORMED), 0
    quarantined_count = write_lines(parsed.filter(~F.col(WELL_FORMED)), quarantine_path)
    return parsed.filter(WELL_FORMED).drop("line", WELL_FORMED), quarantined_count


def select_well_formed(
    parsed: DataFrame, wanted: Column, quarantine_path: str | None = None
) -> tuple[DataFrame, int]:
    """Like `filter_well_formed`, but keep only the rows that match the selective predicate `wanted`.

    A single scan eagerly validates every line and materializes both the matching and the malformed ones.
    """
    if quarantine_path is None:
        return (
            materialize(
                fail_on_malformed(parsed).filter(wanted).drop("line", WELL_FORMED)
            ),
            0,
        )
    return filter_well_formed(
        materialize(
            _nullify_well_formed_lines(parsed.filter(wanted | ~F.col(WELL_FORMED)))
        ),
        quarantine_path,
    )


def aggregate_well_formed(
    parsed: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    quarantine_path: str | None = None,
) -> tuple[DataFrame, int]:
    """Like `filter_well_formed`, but group the well-formed rows by `keys` and compute `aggregates`.

    A single scan produces both outputs: each malformed line passes through the aggregation as its own group. The group
    id is based on row position, so the input order must be deterministic across task retries, as it is for files.
    """
    if quarantine_path is None:
        return fail_on_malformed(parsed).groupBy(*keys).agg(*aggregates), 0
    malformed_id = F.when(~F.col(WELL_FORMED), F.monotonically_increasing_id())
    grouped = (
        _nullify_well_formed_lines(parsed)
        .withColumn("_serial", malformed_id)
        .groupBy(*keys, WELL_FORMED, "line", "_serial")
    )
    return filter_well_formed(
        materialize(grouped.agg(*aggregates).drop("_serial")), quarantine_path
    )


def write_well_formed(
    parsed: DataFrame,
    line: Column,
    outputs: Mapping[str, tuple[Column, str]],
    quarantine_path: str | None = None,
) -> dict[str, int]:
    """Write `line` for each well-formed row to its matching `(condition, path)` outputs and return the line counts.

    Malformed lines are quarantined in the same pass and counted as `quarantined`. Without a path, they fail the job.
    """
    is_well_formed = F.col(WELL_FORMED)
    targets = {
        name: (is_well_formed & condition, path)
        for name, (condition, path) in outputs.items()
    }
    if quarantine_path is None:
        parsed = fail_on_malformed(parsed)
    else:
        targets["quarantined"] = (~is_well_formed, quarantine_path)
    routed = route(
        parsed, {name: condition for name, (condition, _) in targets.items()}
    )
    lines = routed.withColumn(
        "line", F.when(is_well_formed, line).otherwise(F.col("line"))
    )
    return write_routed_lines(
        lines, {name: path for name, (_, path) in targets.items()}
    )


def quarantine_once(
    df: DataFrame,
    is_invalid: Column,
    folder: str,
    write: Callable[[DataFrame, str], object],
) -> None:
    """Idempotently write invalid rows to `<folder>/batch=input-<checksum of all rows>`, skipping it if it exists."""
    spark = df.sparkSession
    checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).cast("string")
    invalid_df, metrics = run_with_metrics(
        df, lambda observed: materialize(observed.filter(is_invalid)), checksum=checksum
    )
    path = f"{folder}/batch=input-{int(metrics['checksum'] or 0) % 2**64:016x}"
    if not paths.exists(spark, path):
        with staging_folder(spark, path) as staging:
            write(invalid_df, f"{staging}/rows")
            paths.move(spark, f"{staging}/rows", path)


def _nullify_well_formed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("line", F.when(~F.col(WELL_FORMED), F.col("line")))
