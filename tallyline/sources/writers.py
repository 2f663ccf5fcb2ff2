"""Writers for text, CSV, JSON and Parquet. They never overwrite existing output; text formats return row counts."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName
from tallyline.sources import paths
from tallyline.workspace import run_with_metrics

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33
_BYTE_ORDER_MARK = "\ufeff"

# Spark's default timestamp formats only have millisecond precision.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _write_and_count(rows: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    return run_with_metrics(rows, write_fn, rows_written=F.count("*"))[1][
        "rows_written"
    ]


def write_lines(rows: DataFrame, path: str, line: ColumnOrName = "line") -> int:
    """Write one text line per row to a directory of part files.

    Readers treat a leading U+FEFF as a byte order mark (BOM), so a file whose data starts with one gets an extra BOM.
    """
    line_col = F.col("line")
    needs_bom = _is_first_of_partition() & line_col.startswith(_BYTE_ORDER_MARK)
    escaped_line = F.when(
        needs_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line_col)
    ).otherwise(line_col)
    # Add the BOM after counting. Applied directly to literal rows, Spark would evaluate it before partitioning them.
    lines_df = rows.select(line).toDF("line")
    return _write_and_count(
        lines_df,
        lambda df: df.select(escaped_line)
        .write.option("maxRecordsPerFile", 0)
        .text(path),
    )


def _is_first_of_partition() -> Column:
    return F.monotonically_increasing_id() % _ROWS_PER_PARTITION == 0


def write_csv(
    rows: DataFrame,
    path: str,
    header: Sequence[str] | None = None,
    separator: str = ",",
) -> int:
    """Write a directory of CSV part files, each starting with `header` if one is given.

    Values are not trimmed and are quoted only where needed. Null is written as an empty field, an empty string as `""`.
    """
    options = {
        "header": header is not None,
        "sep": separator,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        **_TIMESTAMP_FORMAT_OPTIONS,
    }
    return _write_and_count(
        rows.toDF(*header) if header else rows,
        lambda df: df.write.options(**options).csv(path),
    )


def write_json(rows: DataFrame, path: str) -> int:
    """Write a directory of JSON Lines part files. Timestamps keep microsecond precision."""
    return _write_and_count(
        rows, lambda df: df.write.options(**_TIMESTAMP_FORMAT_OPTIONS).json(path)
    )


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def staging_folder(spark: SparkSession, output_path: str) -> paths.TemporaryFolder:
    """Create a hidden directory next to `output_path` for staging output before it is moved into place."""
    return paths.TemporaryFolder(spark, paths.parent(spark, output_path), "_staging")


def write_single_file(
    rows: DataFrame, path: str, write_fn: Callable[..., int] = write_csv, **options
) -> int:
    """Write a single file at `path` using one of the writers above, forwarding `options` to it.

    Rows are computed in parallel but written by one task, so use this for reports rather than bulk data.
    """
    spark = rows.sparkSession
    paths.require_absent(spark, path)
    with staging_folder(spark, path) as staging_dir:
        row_count = write_fn(rows.repartition(1), f"{staging_dir}/report", **options)
        _move_only_shard(spark, f"{staging_dir}/report", path)
    return row_count


def _move_only_shard(spark: SparkSession, source_dir: str, path: str) -> None:
    (part_file,) = paths.find(spark, f"{source_dir}/part-*")
    paths.move(spark, part_file, path)


def write_routed_lines(
    tagged_df: DataFrame,
    output_paths: Mapping[str, str],
    headers: Mapping[str, str] | None = None,
    single_file: bool = False,
) -> dict[str, int]:
    """Write each `line` to the output for its `tag` in a single pass, and return the line count per tag.

    `output_paths` maps each tag (a plain word) to a path; all paths must be on the same file system. Every output is
    created, even if empty. `headers` maps tags to a header line for each of their part files. With `single_file`, one
    task writes everything and each output is a file instead of a directory.

    An output with no header and a line starting with U+FEFF requires a second pass through `write_lines`.
    """
    spark = tagged_df.sparkSession
    headers = headers or {}
    for path in output_paths.values():
        paths.require_absent(spark, path)
    lines_df = (
        tagged_df.select("tag", "line").repartition(1)
        if single_file
        else tagged_df.select("tag", "line")
    )
    with staging_folder(spark, next(iter(output_paths.values()))) as staging_dir:
        counts, bom_tags = _write_by_tag(
            lines_df, f"{staging_dir}/routed", output_paths, headers
        )
        for tag, path in output_paths.items():
            tag_dir = f"{staging_dir}/routed/tag={tag}"
            if tag in bom_tags and tag not in headers:
                tag_dir = f"{staging_dir}/marked/{tag}"
                write_lines(lines_df.filter(F.col("tag") == tag), tag_dir)
            elif not paths.exists(spark, tag_dir):
                paths.write_small_file(
                    spark,
                    f"{tag_dir}/part-00000.txt",
                    f"{headers[tag]}\n" if tag in headers else "",
                )
            if single_file:
                _move_only_shard(spark, tag_dir, path)
            else:
                paths.move(spark, tag_dir, path)
                if not paths.exists(
                    spark, marker_path := f"{path}/{paths.SUCCESS_MARKER}"
                ):
                    paths.write_small_file(spark, marker_path)
    return counts


def _write_by_tag(
    lines_df: DataFrame,
    output_dir: str,
    tags: Collection[str],
    headers: Mapping[str, str],
) -> tuple[dict[str, int], set[str]]:
    """Write lines partitioned by tag. Return the count per tag and the tags that have a line starting with U+FEFF."""

    def write_partitioned(df: DataFrame) -> None:
        output_df = _with_headers(df, headers, len(tags)) if headers else df
        output_df.write.partitionBy("tag").option("maxRecordsPerFile", 0).text(
            output_dir
        )

    bom_agg = F.collect_set(
        F.when(F.col("line").startswith(_BYTE_ORDER_MARK), F.col("tag"))
    )
    _, metrics = run_with_metrics(
        lines_df,
        write_partitioned,
        _marked=bom_agg,
        **{tag: F.count_if(F.col("tag") == tag) for tag in tags},
    )
    bom_tags = set(metrics.pop("_marked"))
    return metrics, bom_tags


def _with_headers(
    lines_df: DataFrame, headers: Mapping[str, str], num_outputs: int
) -> DataFrame:
    """Insert all headers before the first row of each partition.

    With enough concurrent output writers, a task writes rows in input order. Otherwise Spark sorts them by tag, and
    that sort is not guaranteed to be stable, so a secondary sort key keeps the headers first.
    """

    def build_struct(tag: ColumnOrName, line: ColumnOrName, is_data: bool):
        return F.named_struct(
            F.lit("tag"), tag, F.lit("line"), line, F.lit("is_data"), F.lit(is_data)
        )

    data_row = build_struct("tag", "line", True)
    with_headers = F.array(
        *(
            build_struct(F.lit(tag), F.lit(header), False)
            for tag, header in headers.items()
        ),
        data_row,
    )
    output_df = lines_df.select(
        F.inline(
            F.when(_is_first_of_partition(), with_headers).otherwise(F.array(data_row))
        )
    )
    if (
        int(lines_df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        <= num_outputs
    ):
        output_df = output_df.sortWithinPartitions("tag", "is_data")
    return output_df.select("tag", "line")
