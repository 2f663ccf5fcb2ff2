"""Word counts, with statistics, filtering and validation."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.columns import with_columns_evaluated_once
from tallyline.functions.text import (
    ASCII_WORD,
    UNICODE_WORD,
    is_blank,
    matches_start,
    words,
)
from tallyline.operators.bags import assert_same_rows, bag_diff
from tallyline.operators.profiles import summary_stats
from tallyline.operators.ranking import top_per_group
from tallyline.operators.sketches import frequent_values
from tallyline.sources.readers import from_rows, read_delimited, read_lines
from tallyline.sources.writers import write_lines
from tallyline.workspace import materialize, run_with_metrics, log_metrics

# Default word-prefix regex for the filtered word count.
DEFAULT_PATTERN = "Company|Delhi"

# Counts are written as lines like 'word: 12'.
COUNT_SCHEMA = "word string, count bigint"
COUNT_SEPARATOR = ": "


def count_words(
    rows: DataFrame,
    text: str = "line",
    pattern: str = UNICODE_WORD,
    per: Iterable[str] = (),
) -> DataFrame:
    """Return the `count` of each `word` in a text column, optionally grouped by the `per` columns.

    The text jobs share this transform. It works on any DataFrame, e.g. `rows.transform(count_words, "title")`.
    """
    return (
        rows.select(*per, F.explode(words(text, pattern)).alias("word"))
        .groupBy(*per, "word")
        .count()
    )


def write_counts(counts: DataFrame, path: str) -> int:
    """Write word counts as text part files."""
    return write_lines(counts, path, F.concat_ws(COUNT_SEPARATOR, "word", "count"))


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read word counts written by `write_counts`."""
    return read_delimited(spark, path, COUNT_SCHEMA, COUNT_SEPARATOR)


def run_word_count(spark: SparkSession, input_path: str, output_path: str) -> dict:
    """Write 'word: count' for every word in the input files, and log word and blank-line metrics.

    Blank lines are counted as empty tokens so that all metrics can be derived from the counts during the write.
    The input is therefore scanned once, and task retries cannot double-count.
    """
    tokens = F.when(is_blank("line"), F.lit([""])).otherwise(words("line"))
    counts_df = (
        read_lines(spark, input_path)
        .select(F.explode(tokens).alias("word"))
        .groupBy("word")
        .count()
    )

    count, length = F.col("count"), F.length("word")
    is_word = length > 0
    total_words = F.coalesce(F.sum(F.when(is_word, count)), F.lit(0))
    total_length = F.coalesce(F.sum(count * length), F.lit(0))
    row_count, metrics = run_with_metrics(
        counts_df,
        lambda observed_df: write_counts(observed_df.filter(is_word), output_path),
        words=total_words,
        word_lengths=total_length,
        empty_lines=F.coalesce(F.sum(F.when(~is_word, count)), F.lit(0)),
        min_word_length=F.min(F.when(is_word, length)),
        max_word_length=F.max(F.when(is_word, length)),
        mean_word_length=F.try_divide(total_length, total_words),
    )
    return log_metrics("word_count", rows=row_count, **metrics)


def match_counters(pattern: str = DEFAULT_PATTERN) -> dict[str, Column]:
    """Build aggregates over word counts for the number of distinct words that do and do not match a prefix regex."""
    is_match = matches_start("word", pattern)
    return {"matched": F.count_if(is_match), "unmatched": F.count_if(~is_match)}


def run_filtered_word_count(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pattern: str = DEFAULT_PATTERN,
    expected: list[tuple[str, int]] | None = None,
) -> dict:
    """Write 'word: count' for ASCII words matching a prefix regex, and log the matched and unmatched totals.

    If `expected` (word, count) rows are given and the result differs, the job fails before writing any output.
    """
    matched_df, metrics = run_with_metrics(
        count_words(read_lines(spark, input_path), pattern=ASCII_WORD),
        lambda counts: materialize(counts.filter(matches_start("word", pattern))),
        **match_counters(pattern),
    )
    if expected is not None:
        assert_same_rows(from_rows(spark, expected, COUNT_SCHEMA), matched_df)
    return log_metrics(
        "filtered_word_count", rows=write_counts(matched_df, output_path), **metrics
    )


def filtered_counts(lines_df: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Return counts for the ASCII words that match a prefix regex."""
    return count_words(lines_df, pattern=ASCII_WORD).filter(
        matches_start("word", pattern)
    )


def count_differences(
    counts: DataFrame, expected: Iterable[tuple[str, int]]
) -> DataFrame:
    """Diff word counts against the `expected` rows, labelling each difference 'missing' or 'unexpected'."""
    return bag_diff(
        from_rows(counts.sparkSession, expected, COUNT_SCHEMA), counts
    ).select("side", "word", "count")


def text_counters(lines_df: DataFrame) -> DataFrame:
    """Return a single row with counts of lines, words, characters in words, and blank lines."""
    return with_columns_evaluated_once(lines_df, words=words("line")).agg(
        F.count("*").alias("line_count"),
        F.coalesce(F.sum(F.size("words")), F.lit(0)).alias("words"),
        F.coalesce(F.sum(F.length(F.array_join("words", ""))), F.lit(0)).alias(
            "word_lengths"
        ),
        F.count_if(is_blank("line")).alias("empty_lines"),
    )


def word_lengths(lines_df: DataFrame) -> DataFrame:
    """Return a single row with the count, sum, min, max and mean of word length over all occurrences."""
    tokens_df = lines_df.select(F.explode(words("line")).alias("word"))
    summary_df = summary_stats(tokens_df, F.length("word").cast("long"))
    return summary_df.toDF(
        "words", "total_length", "min_length", "max_length", "mean_length"
    )


def frequent_words(lines_df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return words that make up at least `min_share` of all tokens, using sketch estimates to avoid a shuffle."""
    tokens_df = lines_df.select(F.explode(words("line")).alias("word"))
    return frequent_values(tokens_df, "word", min_share).withColumnRenamed(
        "total", "total_words"
    )


def top_words(rows: DataFrame, text: str, group: str, limit: int = 100) -> DataFrame:
    """Return the most frequent words in each non-null group, with their `share` of the group's total word count."""
    counts_df = count_words(rows.filter(F.isnotnull(group)), text, per=[group])
    totals_df = counts_df.groupBy(group).agg(F.sum("count").alias("total"))
    top_df = top_per_group(counts_df, [group], [F.desc("count"), "word"], limit).join(
        totals_df, group
    )
    return top_df.select(
        group, "rank", "word", "count", (F.col("count") / F.col("total")).alias("share")
    )
