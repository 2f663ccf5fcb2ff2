"""Operators that collect each key's values into sorted lists.

A list can be too large for a single task, so it is collected in pages of bounded size. Only `concat_pages` and
`concat_values` assemble a full list, for outputs that need one row per key, and they do so from preformatted strings.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.bags import union_all
from tallyline.operators.joins import MeasuredTable, lookup_join
from tallyline.operators.ranking import running_totals
from tallyline.workspace import materialize

PAGE_SIZE = 100_000


def cogroup(
    tables: Mapping[str, DataFrame], keys: Sequence[str], page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return pages for every key in any input table, with each table's sorted values in an array named after it."""
    return collect_pages(stack_sides(tables, keys), keys, list(tables), page_size)


def stack_sides(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union tables that each have `keys` and one value column, keeping one column per input. Rows are not joined."""
    aliased = (
        rows.select(*keys, F.col(_value_column(rows, keys)).alias(name))
        for name, rows in tables.items()
    )
    return union_all(aliased, fill_missing=True)


def collect_pages(
    rows: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    page_size: int = PAGE_SIZE,
    copies: str | None = None,
) -> DataFrame:
    """Collect each key's non-null values in ascending order, with one row per `page` from 1 to `page_count`.

    Duplicates are preserved. Each input row may populate only one of the `values` columns, and the optional `copies`
    column gives its repeat count. Each `values` column becomes an array; together, the arrays hold `page_size` values
    on every page except a key's last. Values are counted per key first: keys that fit on one page are aggregated
    directly, and only larger keys require a distributed sort.
    """
    has_value = reduce(or_, map(F.isnotnull, values))
    weight = F.when(has_value, F.col(copies) if copies else 1).otherwise(0)
    # Wrap the keys in a struct to make the join null-safe.
    join_key = F.struct(*keys).alias("_key")
    rows = rows.select(join_key, *keys, *values, weight.alias("_copies"))
    group_sizes = rows.groupBy(*keys).agg(F.sum("_copies").alias("_size"))
    large_keys = MeasuredTable.of(
        group_sizes.filter(F.col("_size") > page_size).select(join_key, "_size")
    )

    def collect_single_pages(small_groups: DataFrame) -> DataFrame:
        arrays = (
            (
                _expand_runs(name)
                if copies
                else F.sort_array(F.collect_list(name)).alias(name)
            )
            for name in values
        )
        one = F.lit(1).cast("long")
        return small_groups.groupBy(*keys).agg(
            one.alias("page"), one.alias("page_count"), *arrays
        )

    if large_keys.is_empty:
        return collect_single_pages(rows)
    with_sizes = lookup_join(rows, large_keys, ["_key"], "left")
    large_key_pages = _paginate_runs(
        with_sizes.filter(has_value & F.isnotnull("_size")), keys, values, page_size
    )
    return collect_single_pages(with_sizes.filter("_size IS NULL")).unionByName(
        materialize(large_key_pages)
    )


def concat_pages(
    pages: DataFrame, keys: Sequence[str], values: Sequence[str], separator: str
) -> DataFrame:
    """Merge pages into one row per key, with each `values` list as a delimited string and its size as `<name>_count`."""
    counts = {f"{name}_count": F.size(name).cast("long") for name in values}

    def format_page(name: str) -> Column:
        # Return null for an empty page to distinguish it from a page containing only the empty string.
        return F.when(
            F.size(name) > 0, F.array_join(F.col(name).cast("array<string>"), separator)
        )

    formatted = pages.withColumns(
        {**counts, **{name: format_page(name) for name in values}}
    )
    concat_aggs = [
        concat_in_order(name, "page", separator).alias(name) for name in values
    ]
    count_aggs = [F.sum(name).alias(name) for name in counts]
    multi_page = (
        formatted.filter("page_count > 1").groupBy(*keys).agg(*concat_aggs, *count_aggs)
    )
    single_page = formatted.filter("page_count = 1").fillna("", list(values))
    return single_page.select(*multi_page.columns).unionByName(multi_page)


def concat_values(
    rows: DataFrame, keys: Sequence[str], value: str, separator: str
) -> DataFrame:
    """Return one row per key with its `value_count` and its non-null `values` as a delimited string, sorted ascending.

    Suited to low-cardinality values such as quantities: each key is pre-aggregated to one count per distinct value,
    regardless of its row count. Use `collect_pages` for high-cardinality values.
    """
    value_counts = rows.groupBy(*keys, value).agg(F.count(value).alias("_copies"))
    text = F.col(value).cast("string")
    extra_copies = (F.col("_copies") - 1).cast("int")
    return (
        value_counts.withColumn(
            "_text",
            F.concat(text, F.repeat(F.concat(F.lit(separator), text), extra_copies)),
        )
        .groupBy(*keys)
        .agg(
            F.sum("_copies").alias("value_count"),
            concat_in_order("_text", value, separator).alias("values"),
        )
    )


def concat_in_order(text_col: str, order_col: str, separator: str) -> Column:
    """Aggregate non-null `text_col` values into a delimited string ordered by `order_col`, empty if there are none."""
    # The ordering can only be expressed in SQL. Hex encoding makes any separator a safe SQL literal.
    sql = f"listagg(`{text_col}`, string(X'{separator.encode().hex()}')) WITHIN GROUP (ORDER BY `{order_col}`)"
    return F.coalesce(F.expr(sql), F.lit(""))


def _value_column(rows: DataFrame, keys: Sequence[str]) -> str:
    non_key_cols = [name for name in rows.columns if name not in keys]
    if len(non_key_cols) != 1:
        raise ValueError(
            f"A side needs exactly one column besides the keys, not {non_key_cols}"
        )
    return non_key_cols[0]


def _paginate_runs(
    rows: DataFrame, keys: Sequence[str], values: Sequence[str], page_size: int
) -> DataFrame:
    """Paginate each key's sorted values by run-length encoding them and splitting the runs at page boundaries."""
    runs = rows.groupBy(*keys, *values).agg(F.sum("_copies").alias("_length"))
    run_offsets = running_totals(
        runs, keys, list(map(F.asc_nulls_last, values)), places=F.col("_length")
    )
    end, page = F.col("running_places"), F.col("page")
    start = end - F.col("_length")
    page_range = F.sequence(F.floor(start / page_size) + 1, F.ceil(end / page_size))
    return (
        run_offsets.withColumn("page", F.explode(page_range))
        .withColumn(
            "_copies",
            F.least(end, page * page_size) - F.greatest(start, (page - 1) * page_size),
        )
        .groupBy(
            *keys, "page", F.ceil(F.col("total_places") / page_size).alias("page_count")
        )
        .agg(*map(_expand_runs, values))
    )


def _expand_runs(value: str) -> Column:
    run = F.when(
        F.isnotnull(value),
        F.struct(value, F.col("_copies").cast("int").alias("_copies")),
    )
    runs = F.sort_array(F.collect_list(run))
    return F.flatten(
        F.transform(runs, lambda x: F.array_repeat(x[value], x["_copies"]))
    ).alias(value)
