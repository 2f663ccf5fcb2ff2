"""Word-to-file inverted index and per-file TF-IDF keywords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.grouping import concat_in_order
from tallyline.operators.joins import lookup_join
from tallyline.operators.ranking import top_per_group
from tallyline.plans.text.counts import count_words
from tallyline.sources.writers import write_table
from tallyline.workspace import materialize

# Each index row covers 2^16 consecutive file IDs, which bounds row size even for a word that occurs in every file.
BLOCK_BITS = 16


def build_index(
    lines_df: DataFrame, path: str, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Write and return an inverted index with `postings` like '2:5,10:1' (file_id:count) per `word` and file `block`.

    The table is sorted by word, so lookups can use Parquet statistics to skip data that cannot contain the word.
    """
    index_df = (
        count_words(lines_df, per=["file_id"])
        .withColumn("block", F.shiftright("file_id", block_bits))
        .repartitionByRange("word", "block")
        .withColumn("posting", F.concat_ws(":", "file_id", "count"))
        .groupBy("word", "block")
        .agg(
            F.count("*").alias("file_count"),
            F.sum("count").alias("occurrences"),
            concat_in_order("posting", "file_id", ",").alias("postings"),
        )
    )
    return write_table(index_df.sortWithinPartitions("word", "block"), path)


def merge_posting_blocks(index_df: DataFrame) -> DataFrame:
    """Merge the index into one row per word by concatenating its serialized postings in block order."""
    return index_df.groupBy("word").agg(
        F.sum("file_count").alias("file_count"),
        F.sum("occurrences").alias("occurrences"),
        concat_in_order("postings", "block", ",").alias("postings"),
    )


def files_containing(spark: SparkSession, index_path: str, word: str) -> DataFrame:
    """Look up a word in a stored index and return its `count` per `file_id`."""
    entries_df = spark.read.parquet(index_path).filter(F.col("word") == word)
    postings_df = entries_df.selectExpr(
        "explode(str_to_map(postings)) AS (file_id, count)"
    )
    return postings_df.select(
        F.col("file_id").cast("long"), F.col("count").cast("long")
    )


def top_keywords(lines_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return each file's top words by TF-IDF `score`, excluding words that occur in every file (zero IDF)."""
    term_freq_df = materialize(count_words(lines_df, per=["file_id"]))
    file_count = term_freq_df.select("file_id").distinct().count()
    doc_freq_df = (
        term_freq_df.groupBy("word").count().filter(F.col("count") < file_count)
    )
    idf_df = doc_freq_df.select(
        "word", F.log(file_count / F.col("count")).alias("rarity")
    )
    scored_df = lookup_join(term_freq_df, idf_df, ["word"]).withColumn(
        "score", F.col("count") * F.col("rarity")
    )
    # Rank at eight decimal places so scores that differ only by floating-point noise tie, then break ties by word.
    top_df = top_per_group(
        scored_df, ["file_id"], [F.rint(F.col("score") * 1e8).desc(), "word"], limit
    )
    return top_df.select("file_id", "rank", "word", "count", "score")
