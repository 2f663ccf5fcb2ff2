"""Five-stage pipeline from raw documents to packed training sequences, built on `tallyline.llm`.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve the columns of the `documents` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import jaccard, language, mixing, packing, pii
from tallyline.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    pii_key,
)
from tallyline.llm.tables import read_table
from tallyline.workspace import temporary_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language models on the labelled documents and set each document's `lang` to the predicted language.

    Documents whose text is null, has no letters or scores about equally for several languages are dropped. If there
    are no labels, all documents are dropped.
    """
    return language.filter_by_language_score(docs, language.train_language_models(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at a Jaccard threshold of 0.8 on five-word shingles and keep the smallest id per cluster."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogates and recompute `n_chars` for the affected rows. No rows are dropped."""
    redacted_df = pii.replace_pii(
        docs.select(F.struct("*").dropFields("text").alias("doc"), "text"),
        pii_key(spark),
    )
    n_chars = F.when(F.size("pii_spans") > 0, F.length("text")).otherwise(
        F.col("doc.n_chars")
    )
    doc = F.col("doc").withField("text", F.col("text")).withField("n_chars", n_chars)
    return redacted_df.select(doc.alias("doc")).select(
        *(F.col("doc")[name].alias(name) for name in docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source's share of words matches its weight.

    Each document appears zero to three times, and copies keep the original id.
    """
    return mixing.resample(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into positioned chunks, which `packing.assemble_sequences` joins into rows."""
    return packing.pack_documents(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output.

    Each stage is checkpointed as Parquet under `spark.checkpoint.dir`, so losing an executor never reruns a completed
    stage. Each checkpoint is deleted once the next stage completes, and the last one when the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = temporary_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint.path}/docs")
        docs = spark.read.parquet(f"{checkpoint.path}/docs")
        if previous_checkpoint:
            previous_checkpoint.remove()
        previous_checkpoint = checkpoint
    return docs
