"""Case-sensitive literal substring search. Lines are neither normalized nor split into fields."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.text import count_occurrences
from tallyline.operators.bags import union_all
from tallyline.operators.bloom import filter_possible_members
from tallyline.operators.custom import flat_map_rows
from tallyline.operators.joins import MeasuredTable, lookup_join
from tallyline.operators.sequences import with_run_start
from tallyline.sources.readers import from_rows, read_lines, read_numbered_lines
from tallyline.sources.tables import POSITION_COLUMNS
from tallyline.sources.writers import write_lines, write_table
from tallyline.workspace import log_metrics

DEFAULT_SEARCH_TEXT = "California"


def lines_containing(lines_df: DataFrame, text: str) -> DataFrame:
    """Return the rows whose `line` contains `text`."""
    return lines_df.filter(F.col("line").contains(text))


def run_search(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    text: str = DEFAULT_SEARCH_TEXT,
) -> dict:
    """Write every line containing `text`, including header lines, to a directory of text part files."""
    return log_metrics(
        "search",
        rows=write_lines(
            lines_containing(read_lines(spark, input_path), text), output_path
        ),
    )


def term_hits(lines_df: DataFrame, terms: list[str]) -> DataFrame:
    """Return one row per line and matching `term`, with its occurrence count in `mentions`, using a single scan."""
    if "" in terms:
        raise ValueError("A search term must not be empty")
    terms_array = F.lit(sorted(set(terms))).cast("array<string>")
    hits_df = lines_df.withColumn(
        "term", F.explode(F.filter(terms_array, lambda term: F.contains("line", term)))
    )
    return hits_df.withColumn("mentions", count_occurrences("line", "term"))


def search_terms(lines_df: DataFrame, terms: list[str], hits_path: str) -> DataFrame:
    """Search numbered lines, write the hits to a table, and return totals per term, including terms with no hits."""
    hits_df = write_table(term_hits(lines_df, terms), hits_path)
    terms_df = from_rows(
        lines_df.sparkSession,
        [(term, 0) for term in terms],
        "term string, mentions bigint",
    )
    return (
        union_all([hits_df, terms_df], fill_missing=True)
        .groupBy("term")
        .agg(
            F.count("line_no").alias("hit_lines"),
            F.count_distinct("file_id").alias("hit_files"),
            F.sum("mentions").alias("mentions"),
        )
    )


def run_term_search(
    spark: SparkSession, input_path: str, output_path: str, terms: list[str]
) -> dict:
    """Search text files for several terms at once, and write each hit with its file and line number as Parquet."""
    totals_df = search_terms(read_numbered_lines(spark, input_path), terms, output_path)
    return log_metrics(
        "term_search",
        hit_lines={row["term"]: row["hit_lines"] for row in totals_df.collect()},
    )


def passages(lines_df: DataFrame, text: str, context: int = 2) -> DataFrame:
    """Return the numbered lines within `context` lines of a match for `text`, with `is_match` and `passage_start`.

    Context positions are derived from the matches and joined back, which avoids sorting whole files. If there are
    too many positions to broadcast, a Bloom filter prunes unrelated lines before the shuffle.
    """
    line_no = F.col("line_no")
    context_line_no = F.explode(F.sequence(line_no - context, line_no + context)).alias(
        "line_no"
    )
    positions = MeasuredTable.of(
        lines_containing(lines_df, text).select("file_id", context_line_no).distinct()
    )
    candidates_df = (
        lines_df
        if positions.is_small
        else filter_possible_members(lines_df, POSITION_COLUMNS, positions.rows)
    )
    context_df = lookup_join(
        candidates_df, positions, POSITION_COLUMNS, "left_semi", skewed=False
    ).select(*lines_df.columns)
    flagged_df = context_df.withColumn("is_match", F.col("line").contains(text))
    return with_run_start(flagged_df, ["file_id"], "line_no", "passage_start")


def long_words(line: str, min_length: int) -> Iterator[tuple[int, str]]:
    """Yield (offset, word) for each word of at least `min_length` characters."""
    for match in re.finditer(rf"[\w']{{{min_length},}}", line):
        yield match.start(), match.group()


def long_word_offsets(lines_df: DataFrame, min_length: int = 10) -> DataFrame:
    """Return the file ID, line number and character offset of each word of at least `min_length` characters."""
    schema = "char_offset bigint, word string"
    return flat_map_rows(
        lines_df,
        long_words,
        ["line"],
        schema,
        ["file_id", "line_no"],
        {"min_length": min_length},
    )
