"""Multi-term search with BM25 ranking over a stored inverted index of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions import text
from tallyline.functions.columns import with_columns_evaluated_once
from tallyline.operators.joins import lookup_join
from tallyline.operators.ranking import top_per_group
from tallyline.sources.readers import from_rows
from tallyline.sources.tables import POSITION_COLUMNS
from tallyline.workspace import materialize

# Standard BM25 parameters: term frequency saturation (k1) and line length normalization (b).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def build_line_index(lines_df: DataFrame, index_dir: str) -> None:
    """Write the `lines`, `totals` and `postings` tables. Postings are sorted by word for Parquet page skipping."""
    tokenized_df = with_columns_evaluated_once(
        lines_df.select(*POSITION_COLUMNS, "line"), words=text.words("line")
    )
    tokenized_df = tokenized_df.withColumn("length", F.size("words"))
    postings = tokenized_df.select(
        F.explode("words").alias("word"), *POSITION_COLUMNS, "length"
    ).groupBy("word", *POSITION_COLUMNS, "length")
    postings.count().sortWithinPartitions("word").write.parquet(f"{index_dir}/postings")
    tokenized_df.agg(
        F.count("*").alias("lines"), F.avg("length").alias("mean_length")
    ).write.parquet(f"{index_dir}/totals")
    lines_df.select(*POSITION_COLUMNS, "line").write.parquet(f"{index_dir}/lines")


def ranked_search(
    spark: SparkSession, index_dir: str, queries: list[str], limit: int = 20
) -> DataFrame:
    """Return each query's top `limit` lines by BM25 score, matching any term. Ties are broken by earliest position."""
    queries_df = from_rows(spark, [(query,) for query in set(queries)], "search string")
    queries_df = queries_df.withColumn("word", F.explode(text.words("search")))
    query_terms = [row.word for row in queries_df.collect()]
    postings_df = materialize(
        spark.read.parquet(f"{index_dir}/postings").filter(
            F.col("word").isin(query_terms)
        )
    )
    line_count, mean_length = spark.read.parquet(f"{index_dir}/totals").first()

    idf = F.log(1 + (line_count - F.count("*") + 0.5) / (F.count("*") + 0.5)).alias(
        "rarity"
    )
    terms_df = queries_df.join(postings_df.groupBy("word").agg(idf), "word")
    length_norm = SATURATION * (
        1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / (mean_length or 1.0)
    )
    score = F.sum(
        F.col("rarity")
        * (SATURATION + 1)
        * F.col("count")
        / (F.col("count") + length_norm)
    ).alias("score")
    scored_df = (
        postings_df.join(F.broadcast(terms_df), "word")
        .groupBy("search", *POSITION_COLUMNS)
        .agg(score)
    )

    top_df = top_per_group(
        scored_df, ["search"], [F.round("score", 8).desc(), *POSITION_COLUMNS], limit
    )
    hits_df = top_df.groupBy(*POSITION_COLUMNS).agg(
        F.collect_list(F.struct("search", "rank", "score")).alias("hits")
    )
    results_df = lookup_join(
        spark.read.parquet(f"{index_dir}/lines"),
        hits_df,
        POSITION_COLUMNS,
        skewed=False,
    ).select("*", F.inline("hits"))
    return results_df.select("search", "rank", *POSITION_COLUMNS, "line", "score")
