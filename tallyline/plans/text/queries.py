"""Text queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.text import ASCII_WORD
from tallyline.operators.bags import union_labelled
from tallyline.plans.text import counts, index, neighbours, relevance, search, topics
from tallyline.sources.raw_files import restored_files
from tallyline.sources.readers import read_lines
from tallyline.sources.tables import read_repartitioned, read_table
from tallyline.workspace import scratch_folder

RANKED_SEARCHES = [
    "California oak",
    "dry plum cedar",
    "Reserve old vine",
    "sparkling honey pear",
]
# Expected counts for `word_count_check` and search terms for `winery_term_search`.
EXPECTED_COUNTS = [("Company", 1), ("Delhi", 1)]
WINERY_TERMS = [
    "California",
    "california",
    "St.",
    "Reserve (old vine)",
    "100%",
    "rosé",
    ".*",
]


def _text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word in the text files."""
    scratch_dir = scratch_folder(spark, "word-count")
    with restored_files(spark, data_dir, "text_lines") as (input_path,):
        counts.run_word_count(spark, input_path, f"{scratch_dir}/counts")
    return counts.read_counts(spark, f"{scratch_dir}/counts")


def filtered_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each ASCII word starting with 'Company' or 'Delhi' in the text files."""
    scratch_dir = scratch_folder(spark, "filtered-word-count")
    with restored_files(spark, data_dir, "text_lines") as (input_path,):
        counts.run_filtered_word_count(spark, input_path, f"{scratch_dir}/counts")
    return counts.read_counts(spark, f"{scratch_dir}/counts")


def winery_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winery lines that contain 'California'."""
    scratch_dir = scratch_folder(spark, "winery-search")
    with restored_files(spark, data_dir, "winery_lines") as (input_path,):
        search.run_search(spark, input_path, f"{scratch_dir}/matches")
    return read_lines(spark, f"{scratch_dir}/matches", crlf=False)


def winery_ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the winery lines and return the 20 most relevant for each of four search queries."""
    index_dir = scratch_folder(spark, "line-index")
    relevance.build_line_index(read_table(spark, data_dir, "winery_lines"), index_dir)
    return relevance.ranked_search(spark, index_dir, RANKED_SEARCHES)


def text_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, words, characters in words, and blank lines."""
    return counts.text_counters(_text(spark, data_dir))


def word_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, min, max and mean of word length."""
    return counts.word_lengths(_text(spark, data_dir))


def match_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct ASCII words that do and do not start with 'Company' or 'Delhi'."""
    counts_df = counts.count_words(_text(spark, data_dir), pattern=ASCII_WORD)
    return counts_df.agg(
        *(agg_expr.alias(name) for name, agg_expr in counts.match_counters().items())
    )


def word_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the filtered word counts against the expected counts."""
    return counts.count_differences(
        counts.filtered_counts(_text(spark, data_dir)), EXPECTED_COUNTS
    )


def composite_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ASCII words in the text lines, winery lines and product names using one shared transform."""

    def count_table_words(table: str, column: str) -> DataFrame:
        return read_table(spark, data_dir, table).transform(
            counts.count_words, column, ASCII_WORD
        )

    counts_by_source = {
        "text": count_table_words("text_lines", "line"),
        "wineries": count_table_words("winery_lines", "line"),
        "products": count_table_words("sale_records", "product_name"),
    }
    return union_labelled("source", counts_by_source)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that make up at least 0.1% of all tokens, with approximate counts."""
    return counts.frequent_words(_text(spark, data_dir))


def top_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words per language in the documents."""
    return counts.top_words(
        read_repartitioned(spark, data_dir, "documents", by=["doc_id"]), "text", "lang"
    )


def winery_term_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hit counts for each search term in the winery lines."""
    hits_path = f"{scratch_folder(spark, 'term-search')}/hits"
    return search.search_terms(
        read_table(spark, data_dir, "winery_lines"), WINERY_TERMS, hits_path
    )


def search_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines containing 'Delhi' with two lines of context on each side, merged into passages."""
    return search.passages(_text(spark, data_dir), "Delhi")


def custom_flat_map_word_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the position of every word of ten or more characters using a Python flat-map function."""
    return search.long_word_offsets(read_repartitioned(spark, data_dir, "text_lines"))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bigrams that occur at least five times, with their lift."""
    return neighbours.collocations(_text(spark, data_dir))


def word_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's PageRank in the graph of adjacent words."""
    return neighbours.word_rank(_text(spark, data_dir))


def word_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index and return each word's full posting list of files."""
    return index.merge_posting_blocks(
        index.build_index(
            _text(spark, data_dir), f"{scratch_folder(spark, 'words')}/index"
        )
    )


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five TF-IDF keywords for each file."""
    return index.top_keywords(_text(spark, data_dir))


def file_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on the corpus and return each file's topic distribution."""
    return topics.file_topics(_text(spark, data_dir))
