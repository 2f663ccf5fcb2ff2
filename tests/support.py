"""Test helpers for order-independent row comparison and for inspecting output files and query plans."""

import io
import math
import uuid
from collections import defaultdict
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tallyline.sources.tables import SCHEMAS

# Spark local property holding the run ID. Threads started by a query inherit it.
_RUN_PROPERTY = "tests.run"
_PLANS = defaultdict(list)


@dataclass
class Result:
    """A query's output for a data directory, with its final and intermediate physical plans."""

    data_dir: str
    frame: DataFrame
    rows: list[tuple]
    plans: list[str]

    @classmethod
    def of(cls, query, spark, data_dir: str) -> "Result":
        run_id = uuid.uuid4().hex
        spark.sparkContext.setLocalProperty(_RUN_PROPERTY, run_id)
        df = query(spark, data_dir)
        return cls(data_dir, df, collect_rows(df), _PLANS.pop(run_id))

    def sql(self, statement: str) -> list[tuple]:
        """Run a DuckDB statement against the same input tables and return its rows."""
        return connect_duckdb(self.data_dir).sql(statement).fetchall()


@contextmanager
def recording_plans(spark):
    """Record the plan of every DataFrame that is checkpointed, written or collected, keyed by the thread's run ID."""
    dataframe_cls = type(spark.range(0))

    def with_plan_recording(action):
        def wrapper(df):
            plan = spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "simple"
            )
            _PLANS[spark.sparkContext.getLocalProperty(_RUN_PROPERTY)].append(plan)
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(
                dataframe_cls, name, with_plan_recording(getattr(dataframe_cls, name))
            )
        for name in ("write", "writeStream"):
            patch.setattr(
                dataframe_cls,
                name,
                property(with_plan_recording(getattr(dataframe_cls, name).fget)),
            )
        yield


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC regardless of the system time zone."""
    columns = [
        [_strip_timezone(value) for value in column.to_pylist()]
        for column in df.toArrow().columns
    ]
    return list(zip(*columns, strict=True))


def assert_rows_equal(actual: DataFrame | list[tuple], expected) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row!r}, expected {expected_row!r}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def write_file(path: Path, *lines: str, ending: str = "\n") -> str:
    """Write lines to a file with no trailing line ending and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(ending.join(lines).encode())
    return str(path)


def shards(path: Path) -> list[list[str]]:
    """Read the lines of each part file in a directory, or of `path` itself if it is a file."""
    files = [path] if path.is_file() else sorted(path.glob("part-*"))
    return [file.read_bytes().decode().split("\n")[:-1] for file in files]


def read_sorted_lines(path: Path) -> list[str]:
    """Return all lines of an output file or directory in sorted order."""
    return sorted(line for shard in shards(path) for line in shard)


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot misalign the compared rows."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
