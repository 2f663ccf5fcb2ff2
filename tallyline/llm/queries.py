"""Queries that run each operator on a full table in a corpus directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import (
    embedding_dedup,
    jaccard,
    language,
    licenses,
    mixing,
    neighbours,
    packing,
    pii,
    tokens,
    toxicity,
)
from tallyline.llm.tables import read_table
from tallyline.workspace import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = mixing.repeating_weights([5, 2, 1])
TOXICITY_THRESHOLD = 0.3
# Licence names mapped to their labels. Every mention of these names is counted.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Spark redacts config values whose key contains "secret".
PII_KEY_SETTING = "spark.tallyline.pii.secret"


def pii_key(spark: SparkSession) -> str:
    """Return the key for PII surrogates. The default is public, so anyone can use it to verify a guessed value."""
    return spark.conf.get(PII_KEY_SETTING, "public key for trial runs")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document chunk with its token id checksum and its position in a packed 1024-token sequence."""
    chunks = tokens.tokenize_and_chunk(
        read_table(spark, data_dir, "documents"), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(folds=5, fold=0)
    )
    models = language.train_language_models(docs.filter("NOT held_out"))
    return language.identify_languages(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mixture. Source weights cycle through 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    mixture = mixing.compute_mixture(
        materialize(
            docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
        ),
        SOURCE_WEIGHTS,
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixture.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's `BASE_PHRASES` mentions, matching licence template labels and highest score."""

    def join_distinct_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    phrase_to_label = F.create_map(
        *(F.lit(text) for entry in BASE_PHRASES.items() for text in entry)
    )
    base_mentions = F.filter(
        "places", lambda mention: mention["phrase"].isin(*BASE_PHRASES)
    )
    scanned = licenses.scan_licenses(
        read_table(spark, data_dir, "documents")
    ).withColumn("base", base_mentions)
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        join_distinct_labels(
            F.transform("base.phrase", lambda phrase: phrase_to_label[phrase])
        ).alias("base_labels"),
        join_distinct_labels(F.col("licenses.label")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return jaccard.cluster_by_jaccard(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of 25% of the documents from training."""
    held_out = _is_held_out(folds=4, fold=2)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out)
    model = toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", predicted
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95 and flag one to keep per cluster."""
    return embedding_dedup.cluster_by_cosine(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each text with surrogates and report the replacement count and PII types."""
    replaced = pii.replace_pii(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        pii_key(spark),
    )
    kinds = F.array_join(F.sort_array(F.array_distinct("pii_spans.kind")), ",")
    return replaced.select(
        "doc_id",
        "text",
        F.size("pii_spans").cast("long").alias("n_replaced"),
        kinds.alias("kinds"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        neighbours.build_index(embeddings), embeddings.filter("vec_id % 100 = 0"), k=10
    )


def _is_held_out(folds: int, fold: int) -> Column:
    """Flag rows whose id, as a string, hashes to `fold`. Null ids yield null and are excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds == fold).alias("held_out")
