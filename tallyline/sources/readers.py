"""Readers for text, delimited and JSON files and literal rows. Fields map by position, with no schema inference."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from tallyline.functions.columns import with_columns_evaluated_once
from tallyline.functions.fields import csv_field, join_fields, split_fields
from tallyline.functions.text import matches_fully
from tallyline.operators.joins import MeasuredTable, lookup_join
from tallyline.sources.malformed import WELL_FORMED, filter_well_formed
from tallyline.workspace import materialize

Paths = str | list[str]

# A plain cast would also accept Java literals such as 3d, 4f and 0x1p3.
_FLOATING_NUMBER = (
    r"\s*[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:nan|inf|infinity))\s*"
)


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by splitting CRLF-terminated lines on LF."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def read_lines(
    spark: SparkSession, path: Paths, header: bool = False, crlf: bool = True
) -> DataFrame:
    """Read UTF-8 files into a single `line` column, with one row per line.

    Lines end at LF, or at CRLF unless `crlf` is false; any other carriage return is preserved. With `header`, each
    file's first line is dropped regardless of its content, as are blank lines. Otherwise blank lines are kept.
    """
    if header:
        # Only the CSV source can skip a header per file. Lines never contain LF, so LF disables splitting and quoting.
        read = partial(
            spark.read.csv, path, "value string", lineSep="\n", sep="\n", quote="\n"
        )
        raw_lines = _read_without_headers(spark, path, read, blank=r"[\x00-\x20]*")
    else:
        raw_lines = spark.read.text(path, lineSep="\n")
    value = F.col("value")
    return raw_lines.select(
        (strip_carriage_return(value) if crlf else value).alias("line")
    )


def _read_without_headers(
    spark: SparkSession, path: Paths, read: Callable[..., DataFrame], blank: str
) -> DataFrame:
    """Drop each file's first line. If it is `blank`, use `header=False` or the CSV source would drop a data row too."""
    file_path = F.col("_metadata.file_path").alias("_file")
    first_splits = spark.read.text(path, lineSep="\n").where(
        "_metadata.file_block_start = 0"
    )
    first_splits = first_splits.select(
        file_path, "value", F.monotonically_increasing_id().alias("serial")
    )
    first_lines = first_splits.groupBy("_file").agg(
        F.min_by(matches_fully("value", blank), "serial").alias("is_blank")
    )
    headerless_files = MeasuredTable.of(first_lines.where("is_blank").select("_file"))
    if headerless_files.is_empty:
        return read(header=True)
    with_header_df = lookup_join(
        read(header=True).select("*", file_path),
        headerless_files,
        ["_file"],
        "left_anti",
    )
    headerless_df = lookup_join(
        read(header=False).select("*", file_path),
        headerless_files,
        ["_file"],
        "left_semi",
    )
    return with_header_df.union(headerless_df).drop("_file")


def read_numbered_lines(spark: SparkSession, path: Paths) -> DataFrame:
    """Read lines with their positions: `file_path`, its 64-bit hash `file_id`, a 1-based `line_no`, and `line`.

    Large files are still read in parallel. A line's number is its position in its split plus the line count of the
    file's earlier splits. Both come from one materialized scan, because a rescan could use different split boundaries.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        strip_carriage_return(F.col("value")).alias("line"),
    )
    lines = materialize(lines)
    splits = lines.groupBy("file_path", "split").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_path").orderBy("split"))
    offsets = splits.select(
        "file_path", "split", (last_line_no - F.col("last_serial")).alias("shift")
    )
    return lookup_join(lines, offsets, ["file_path", "split"], skewed=False).select(
        "file_path",
        F.xxhash64("file_path").alias("file_id"),
        (F.col("serial") + F.col("shift")).alias("line_no"),
        "line",
    )


def read_delimited(
    spark: SparkSession,
    path: Paths,
    schema: str,
    separator: str = ",",
    header: bool = False,
    quoted: bool = False,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read delimited files into typed rows, treating empty fields as null.

    With `header`, each file's first line is dropped regardless of its content. Quotes are ordinary characters unless
    `quoted` is set, in which case they may enclose separators and line breaks, and `""` is an empty string. Either
    option also skips blank lines.

    A line is malformed if it has the wrong number of fields or a field that cannot be cast to its type. Unlike Spark's
    FAILFAST mode, this also validates columns that the query does not use.
    """
    struct_type = StructType.fromDDL(schema)
    read_fields = _read_quoted_fields if quoted else _read_unquoted_fields
    fields = read_fields(spark, path, struct_type.names, separator, header)
    valid_df, _ = filter_well_formed(_cast_fields(fields, struct_type), quarantine_path)
    return valid_df


def read_csv(
    spark: SparkSession, path: Paths, schema: str, header: bool = False
) -> DataFrame:
    """Read `write_csv` output losslessly. The line separator is explicit, so no value can be mistaken for one."""
    return spark.read.csv(
        path,
        schema,
        header=header,
        lineSep="\n",
        mode="FAILFAST",
        **_csv_quote_options(),
    )


def _csv_quote_options() -> dict:
    # Use a null sentinel that appears in no file, so unquoted empty fields are null and quoted ones are empty strings.
    return {"escape": '"', "multiLine": True, "nullValue": uuid.uuid4().hex}


def _read_unquoted_fields(
    spark: SparkSession, path: Paths, names: list[str], separator: str, header: bool
) -> DataFrame:
    return with_columns_evaluated_once(
        read_lines(spark, path, header), fields=split_fields("line", separator)
    ).selectExpr(
        *(
            f"nullif(get(fields, {position}), '') AS `{name}`"
            for position, name in enumerate(names)
        ),
        "line",
        f"size(fields) = {len(names)} AS {WELL_FORMED}",
    )


def _read_quoted_fields(
    spark: SparkSession, path: Paths, names: list[str], separator: str, header: bool
) -> DataFrame:
    string_schema = ", ".join(f"`{name}` string" for name in [*names, "line"])
    read = partial(
        spark.read.csv,
        path,
        string_schema,
        sep=separator,
        columnNameOfCorruptRecord="line",
        **_csv_quote_options(),
    )
    fields = (
        _read_without_headers(spark, path, read, blank=r"\r?") if header else read()
    )
    # Spark keeps the raw record only when the field count is wrong. For any other error, rebuild it from the fields.
    rebuilt_line = join_fields(
        [csv_field(name, separator) for name in names], separator
    )
    return fields.withColumns(
        {WELL_FORMED: F.isnull("line"), "line": F.coalesce("line", rebuilt_line)}
    )


def _cast_fields(df: DataFrame, schema: StructType) -> DataFrame:
    casts = {c.name: _cast_column(c) for c in schema if c.dataType != StringType()}
    if not casts:
        return df
    cast_checks = "".join(
        f" AND (`{name}` IS NULL OR `_{name}` IS NOT NULL)" for name in casts
    )
    select_exprs = (
        f"`_{name}` AS `{name}`" if name in casts else f"`{name}`"
        for name in schema.names
    )
    converted = with_columns_evaluated_once(
        df, **{f"_{name}": value for name, value in casts.items()}
    )
    return converted.selectExpr(
        *select_exprs, "line", f"{WELL_FORMED}{cast_checks} AS {WELL_FORMED}"
    )


def _cast_column(column: StructField) -> Column:
    value = F.col(column.name).try_cast(column.dataType)
    is_floating_point = isinstance(column.dataType, DoubleType | FloatType)
    return (
        F.when(matches_fully(column.name, _FLOATING_NUMBER), value)
        if is_floating_point
        else value
    )


def read_json(spark: SparkSession, path: Paths, schema: str) -> DataFrame:
    """Read JSON Lines files. A malformed line fails the job."""
    return spark.read.json(path, schema, mode="FAILFAST")


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so Spark knows its size and starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
