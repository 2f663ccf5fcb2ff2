"""Apply user-defined Python functions to a DataFrame, for logic that column expressions cannot express.

Functions receive input column values as arguments, with None for null. They must be free of side effects, because
failed tasks are retried. Only the specified columns are transferred to Python, in Arrow batches.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import groupby, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tallyline.operators.joins import MeasuredTable

MAX_BROADCAST_BYTES = 64 << 20
_OUTPUT_BATCH_ROWS = 10_000


def map_rows(
    df: DataFrame,
    func: Callable[..., Any],
    input_cols: Sequence[str],
    name: str,
    data_type: str,
) -> DataFrame:
    """Add a column `name` of DDL type `data_type`, computed as `func(*input_cols)` for each row."""
    return df.withColumn(name, _apply_as_udf(func, input_cols, data_type))


def filter_rows(
    df: DataFrame, predicate: Callable[..., Any], input_cols: Sequence[str]
) -> DataFrame:
    """Return the rows for which `predicate(*input_cols)` is truthy."""
    return df.where(
        _apply_as_udf(lambda *values: bool(predicate(*values)), input_cols, "boolean")
    )


def map_with_side_input(
    df: DataFrame,
    func: Callable[..., Any],
    side_df: DataFrame,
    input_cols: Sequence[str],
    name: str,
    data_type: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Like `map_rows`, but call `func(side_rows, *input_cols)`, where `side_rows` is `side_df` as a list of tuples.

    The list is broadcast to every task, so the side input's size is checked first. Raises `ValueError` if it exceeds
    `max_broadcast_bytes`.
    """
    side_table = MeasuredTable.of(side_df)
    if side_table.size > max_broadcast_bytes:
        raise ValueError(
            f"The side input has {side_table.size} bytes, but max_broadcast_bytes is {max_broadcast_bytes}. "
            "Match a table of this size by key, with joins.lookup."
        )
    side_rows_bc = df.sparkSession.sparkContext.broadcast(
        [tuple(row) for row in side_table.rows.collect()]
    )
    return map_rows(
        df,
        lambda *values: func(side_rows_bc.value, *values),
        input_cols,
        name,
        data_type,
    )


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple] | None],
    input_cols: Sequence[str],
    schema: str,
    keep: Sequence[str] = (),
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Emit one row per tuple from `func(*input_cols, **parameters)`, with the `keep` columns followed by `schema`.

    `func` may return any iterable or be a generator. None or an empty iterable produces no rows.
    """
    output_schema = _output_schema(df, keep, schema)
    arrow_schema, n_keep, parameters = (
        to_arrow_schema(output_schema),
        len(keep),
        dict(parameters or {}),
    )

    def flat_map_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            (*row[:n_keep], *result)
            for row in _batches_to_tuples(batches)
            for result in func(*row[n_keep:], **parameters) or ()
        )
        return _tuples_to_batches(results, arrow_schema)

    return _select_positional(df, [*keep, *input_cols]).mapInArrow(
        flat_map_partition, output_schema
    )


def reduce_by_key(
    df: DataFrame,
    reducer: Callable[..., tuple],
    keys: Sequence[str],
    values: Sequence[str],
    schema: str,
    sums: Sequence[str] = (),
    with_totals: bool = False,
) -> DataFrame:
    """Return one row per key, with the key columns followed by the `schema` columns that `reducer` returns as a tuple.

    The reducer receives an iterator over the key's distinct `values` in ascending order, each as a tuple
    `(*values, row_count, *sums)`. Equal values are pre-aggregated before the shuffle, so a hot key reaches its task as
    a histogram instead of raw rows. Spark sorts that histogram, spilling if needed, and streams it to the reducer.

    If `with_totals` is set, the key's total row count and sums are passed as additional arguments. This lets a
    quantile reducer stop early without buffering values.
    """
    aggregates = {
        "_rows": F.count("*"),
        **{f"_sum_{name}": F.sum(name) for name in sums},
    }
    totals = (
        [F.sum(name).over(Window.partitionBy(*keys)) for name in aggregates]
        if with_totals
        else []
    )
    output_schema = _output_schema(df, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)
    n_keys = len(keys)
    prefix_len = len(keys) + len(totals)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            (
                *first_row[:n_keys],
                *reducer(
                    (row[prefix_len:-1] for row in group), *first_row[n_keys:prefix_len]
                ),
            )
            for first_row, group in _iter_marked_groups(_batches_to_tuples(batches))
        )
        return _tuples_to_batches(results, arrow_schema)

    histogram = df.groupBy(*keys, *values).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    # Mark group boundaries in Spark, because NaN keys would not compare equal in Python.
    is_group_start = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*keys, *values)) == 1
    )
    reducer_input = histogram.select(
        *keys, *totals, *values, *aggregates, is_group_start
    )
    return reducer_input.sortWithinPartitions(*keys, *values).mapInArrow(
        reduce_partition, output_schema
    )


def _iter_marked_groups(
    rows: Iterator[tuple],
) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Yield each group's first row and an iterator over all its rows. A row whose last field is true starts a group."""
    group_id, first_row = 0, None

    def assign_group_id(row: tuple) -> int:
        nonlocal group_id, first_row
        if row[-1]:
            group_id, first_row = group_id + 1, row
        return group_id

    return ((first_row, group) for _, group in groupby(rows, assign_group_id))


def _apply_as_udf(
    func: Callable[..., Any], input_cols: Sequence[str], data_type: str
) -> Column:
    result_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(result_type)

    def evaluate(*columns: pa.Array) -> pa.Array:
        # Strings often repeat within a batch, so memoise `func` to run once per distinct combination of inputs.
        all_strings = all(pa.types.is_string(column.type) for column in columns)
        results = map(
            cache(func) if all_strings else func, *map(_python_values, columns)
        )
        return pa.array(list(results), arrow_type)

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it in every filter on its result.
    return F.arrow_udf(evaluate, result_type).asNondeterministic()(*input_cols)


def _output_schema(
    df: DataFrame, passthrough_cols: Sequence[str], added_ddl: str
) -> StructType:
    return StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(added_ddl),
        ]
    )


def _select_positional(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).toDF(
        *(f"_{position}" for position in range(len(columns)))
    )


def _batches_to_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(_python_values, batch.columns), strict=True)


def _python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list. Going through NumPy is 10x faster, but would turn numeric nulls into NaN."""
    is_numeric = pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
    if pa.types.is_string(column.type) or (is_numeric and column.null_count == 0):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _tuples_to_batches(
    tuples: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(tuples, _OUTPUT_BATCH_ROWS)):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk, strict=True)], schema=schema
        )
