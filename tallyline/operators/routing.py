"""Operators that route rows to multiple named outputs in a single pass."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(rows: DataFrame, routes: Mapping[str, Column]) -> DataFrame:
    """Emit each row once per matching route, with the route name in `tag`. Unmatched rows are dropped."""
    tags = F.array(*(F.when(condition, tag) for tag, condition in routes.items()))
    return (
        rows.filter(reduce(or_, routes.values()))
        .select(F.explode(tags).alias("tag"), "*")
        .filter("tag IS NOT NULL")
    )


def split_by_route(
    rows: DataFrame, routes: Mapping[str, Column]
) -> dict[str, DataFrame]:
    """Return one filtered DataFrame per route tag, for outputs that need different downstream processing."""
    return {tag: rows.filter(condition) for tag, condition in routes.items()}
