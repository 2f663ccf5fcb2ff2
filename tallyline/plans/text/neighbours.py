"""Bigrams, collocations and PageRank over adjacent words within a line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import with_columns_evaluated_once
from tallyline.functions.text import words
from tallyline.operators.graphs import weighted_pagerank
from tallyline.operators.joins import lookup_join
from tallyline.workspace import materialize, run_with_metrics


def bigrams(lines_df: DataFrame) -> DataFrame:
    """Return one (`first_word`, `second_word`) row for each pair of adjacent words."""
    tokenized_df = with_columns_evaluated_once(lines_df, words=words("line")).filter(
        "size(words) > 1"
    )
    pairs_expr = "inline(arrays_zip(slice(words, 1, size(words) - 1), slice(words, 2, size(words) - 1)))"
    return tokenized_df.selectExpr(f"{pairs_expr} AS (first_word, second_word)")


def collocations(lines_df: DataFrame, min_count: int = 5) -> DataFrame:
    """Return frequent bigrams with their `lift`: the observed count over the count expected under independence."""
    pairs_df = bigrams(lines_df).groupBy("first_word", "second_word").count()
    pairs_df, metrics = run_with_metrics(pairs_df, materialize, total=F.sum("count"))
    frequent_df = pairs_df.filter(F.col("count") >= min_count)
    for position in ("first", "second"):
        totals_df = pairs_df.groupBy(f"{position}_word").agg(
            F.sum("count").alias(f"as_{position}")
        )
        frequent_df = lookup_join(
            frequent_df,
            totals_df.filter(F.col(f"as_{position}") >= min_count),
            [f"{position}_word"],
        )
    lift = (
        F.col("count")
        * float(metrics["total"] or 0)
        / (F.col("as_first").cast("double") * F.col("as_second"))
    )
    return frequent_df.select("first_word", "second_word", "count", lift.alias("lift"))


def word_rank(lines_df: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute PageRank on the co-occurrence graph, weighting edges by how often two distinct words are adjacent."""
    word_cols = ["first_word", "second_word"]
    edges_df = (
        bigrams(lines_df)
        .filter("first_word != second_word")
        .groupBy(F.least(*word_cols).alias("a"), F.greatest(*word_cols).alias("b"))
        .agg(F.count("*").alias("weight"))
    )
    return weighted_pagerank(edges_df, iterations).withColumnRenamed("node", "word")
