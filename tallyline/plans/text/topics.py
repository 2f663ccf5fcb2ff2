"""Topic modeling for text files using probabilistic latent semantic analysis (PLSA).

A topic is a distribution over words, and a file is a mixture of topics. Both are stored as tables with one column per
topic, and are fitted with expectation maximisation (EM) by alternately joining them with the word counts. The model is
initialised from anchor words (Arora et al., "A practical algorithm for topic modeling with provable guarantees", 2013),
because random initialisation, the only option in Spark's LDA, often merges two topics.

The word count table is much larger than the word and file tables, so it is partitioned into blocks once and cached.
Each iteration then shuffles only one row per (word, block) or (file, block) pair.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions import text
from tallyline.operators.joins import MeasuredTable, lookup_join
from tallyline.operators.ranking import top_per_group
from tallyline.workspace import materialize, run_with_metrics

WORDS_PER_LABEL = 5

_POWER_ITERATIONS = 5
# Smoothing pseudo-counts that keep every file-topic and topic-word probability above zero.
_TOPIC_PRIOR = 0.1
_WORD_PRIOR = 0.01
# Components with less than this fraction of the largest variance are treated as rounding noise.
_NOISE_TOLERANCE = 1e-10
# Each task holds its block's word weights in memory. Larger blocks duplicate fewer words across blocks.
_ENTRIES_PER_BLOCK = 2_000_000
# Files with more distinct words than this are salted across several blocks.
_WORDS_PER_PART = 10_000


def file_topics(
    lines: DataFrame,
    topics: int = 10,
    steps: int = 5,
    min_files: int = 2,
    max_file_share: float = 0.3,
) -> DataFrame:
    """Return each file's topic distribution: a `weight` per `topic`, summing to 1, and the topic's `top_words` label.

    The vocabulary is filtered by document frequency. Words in fewer than `min_files` files are too rare to relate
    files, and words in more than `max_file_share` of the files are treated as stop words. Set both to 1 to keep every
    word. A file with no vocabulary words gets a uniform distribution.
    """
    tokens = lines.select("file_id", F.explode(text.words("line")).alias("word"))
    counts = materialize(
        tokens.groupBy("file_id", F.lower("word").alias("word")).count()
    )
    files, metrics = run_with_metrics(
        lines.select("file_id").distinct(), materialize, files=F.count("*")
    )
    in_vocabulary = F.col("count").between(
        min_files, max(min_files, max_file_share * metrics["files"])
    )
    vocabulary = MeasuredTable.of(
        counts.groupBy("word").count().filter(in_vocabulary).select("word")
    )

    mixture = F.array_repeat(F.lit(1 / topics), topics)
    labels = [""] * topics
    if not vocabulary.is_empty:
        # Use sublinear term frequency so that a single repeated word cannot form its own topic.
        entries = lookup_join(counts, vocabulary, ["word"]).selectExpr(
            "file_id", "word", "1 + ln(count) AS weight"
        )
        names = [f"t{topic}" for topic in range(topics)]
        with _cache_blocks(entries) as blocks:
            words, mixtures = _fit_topics(
                blocks,
                _project_onto_anchors(_compute_word_embeddings(blocks, names), names),
                names,
                steps,
            )
        files = files.join(
            mixtures.select("file_id", F.array(*names).alias("mix")), "file_id", "left"
        )
        mixture = F.coalesce("mix", mixture)
        labels = _topic_labels(words, names)

    return files.select(
        "file_id", F.posexplode(mixture).alias("topic", "weight")
    ).select(
        "file_id",
        F.col("topic").cast("long"),
        "weight",
        F.get(F.lit(labels), "topic").alias("top_words"),
    )


@dataclass
class _Blocks:
    """`entries` cached in `count` partitions by `block`. For each join key, `holders` maps its values to blocks."""

    entries: DataFrame
    count: int
    holders: dict[str, DataFrame] = field(default_factory=dict)

    def attach(self, rows: DataFrame, table: MeasuredTable, key: str) -> DataFrame:
        """Join `rows` (the entries plus any extra columns) to a `table` unique on `key`, without shuffling `rows`."""
        if table.is_small:
            return lookup_join(rows, table, [key])
        if key not in self.holders:
            self.holders[key] = materialize(
                self.entries.select("block", key).distinct()
            )
        replicated = lookup_join(self.holders[key], table, [key], skewed=False)
        # Unlike hash partitioning on the block, partitioning by id supports a join on more keys without a reshuffle.
        return rows.join(
            replicated.repartitionById(self.count, "block").hint("shuffle_hash"),
            ["block", key],
        )


@contextmanager
def _cache_blocks(entries: DataFrame) -> Iterator[_Blocks]:
    """Partition the entries into blocks by file and cache them, adding `share` = sqrt(weight / total file weight)."""
    entries, metrics = run_with_metrics(entries, materialize, entries=F.count("*"))
    cores = entries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(cores, math.ceil(metrics["entries"] / _ENTRIES_PER_BLOCK))
    file_sizes = entries.groupBy("file_id").agg(
        F.sum("weight").alias("length"),
        F.ceil(F.count("*") / _WORDS_PER_PART).alias("parts"),
    )
    block_expr = f"int(pmod(xxhash64(file_id, pmod(xxhash64(word), parts)), {num_blocks})) AS block"
    partitioned = lookup_join(entries, file_sizes, ["file_id"]).selectExpr(
        block_expr, *entries.columns, "sqrt(weight / length) AS share"
    )
    partitioned = partitioned.repartitionById(num_blocks, "block").persist()
    try:
        # Spark only knows a cached DataFrame's partitioning once the cache is materialized.
        partitioned.count()
        yield _Blocks(partitioned, num_blocks)
    finally:
        partitioned.unpersist()


def _sum_by_key(
    rows: DataFrame, key: str, names: list[str], template: str, prior: float = 0.0
) -> DataFrame:
    """Group by `key` and compute sum(`template`) + `prior` for each column in `names`, substituted for `{0}`."""
    return rows.groupBy(key).agg(
        *(
            F.expr(f"sum({template.format(name)}) + {prior}D AS {name}")
            for name in names
        )
    )


def _matrix_product_sql(names: list[str], matrix: np.ndarray) -> list[str]:
    """Build SQL expressions that multiply the row vector of columns `names` by `matrix`."""
    return [
        " + ".join(f"{name} * {x!r}D" for name, x in zip(names, column, strict=True))
        for column in matrix.T.tolist()
    ]


def _compute_word_embeddings(blocks: _Blocks, names: list[str]) -> DataFrame:
    """Embed each word in the leading eigenvectors of the word co-occurrence matrix, using subspace iteration."""
    entries = blocks.entries
    embedded = entries.selectExpr(
        "*", *(f"xxhash64('{name}', file_id) / pow(2, 63) AS {name}" for name in names)
    )
    for iteration in range(_POWER_ITERATIONS + 1):
        gram = F.expr(
            f"array({', '.join(f'sum({min(pair)} * {max(pair)})' for pair in product(names, repeat=2))})"
        )
        word_vectors = MeasuredTable.of(
            _sum_by_key(embedded, "word", names, "share * {0}"), gram=gram
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.reshape(list(word_vectors.figures["gram"]), (len(names), -1))
        )
        is_signal = eigenvalues > _NOISE_TOLERANCE * eigenvalues[-1]
        orthonormal = _matrix_product_sql(
            names, eigenvectors[:, is_signal] / np.sqrt(eigenvalues[is_signal])
        )
        if iteration < _POWER_ITERATIONS:
            file_vectors = _sum_by_key(
                blocks.attach(entries, word_vectors, "word"),
                "file_id",
                names,
                "share * {0}",
            )
            names = names[: len(orthonormal)]
            file_vectors = file_vectors.selectExpr("file_id", *orthonormal).toDF(
                "file_id", *names
            )
            embedded = blocks.attach(entries, MeasuredTable.of(file_vectors), "file_id")
    return materialize(
        word_vectors.rows.selectExpr("word", *orthonormal).toDF(
            "word", *names[: len(orthonormal)]
        )
    )


def _project_onto_anchors(places: DataFrame, names: list[str]) -> DataFrame:
    """Greedily select anchor words by largest residual, then express the embeddings `places` in the anchor basis."""
    dims, anchors = places.columns[1:], []
    for num_anchors in range(len(dims)):
        null_space = (
            np.linalg.svd(anchors)[2][num_anchors:].T if anchors else np.eye(len(dims))
        )
        squared_residual = F.expr(
            " + ".join(
                f"pow({component}, 2)"
                for component in _matrix_product_sql(dims, null_space)
            )
        )
        anchors.append(
            places.orderBy(F.round(squared_residual, 9).desc(), "word").first()[1:]
        )
    loadings = _matrix_product_sql(dims, np.linalg.inv(anchors)) + ["0D"] * (
        len(names) - len(dims)
    )
    return places.selectExpr(
        "word", *(f"greatest({x}, 0D) + {_WORD_PRIOR**2}D" for x in loadings)
    ).toDF("word", *names)


def _fit_topics(
    blocks: _Blocks, words: DataFrame, names: list[str], steps: int
) -> tuple[DataFrame, DataFrame]:
    """Run EM from the initial counts in `words`. Return the expected word-topic counts and each file's mixture."""

    def compute_expected_counts(
        rows: DataFrame, word_probs: MeasuredTable, key: str, prior: float
    ) -> DataFrame:
        joint_probs = (f"{name} * mix_{name} AS {name}" for name in names)
        rows = blocks.attach(rows, word_probs, "word").selectExpr(
            key, "weight", *joint_probs
        )
        return _sum_by_key(
            rows.selectExpr("*", f"weight / ({' + '.join(names)}) AS scale"),
            key,
            names,
            "scale * {0}",
            prior,
        )

    with_mixtures = blocks.entries.withColumns(
        {f"mix_{name}": F.lit(1.0) for name in names}
    )
    for step in range(steps + 1):
        word_counts = MeasuredTable.of(words, **{name: F.sum(name) for name in names})
        # The totals change on every step. Keeping them out of the join lets all steps reuse its generated code.
        prob_exprs = (
            f"{name} / {word_counts.figures[name]!r}D AS {name}" for name in names
        )
        word_probs = replace(
            word_counts, rows=word_counts.rows.selectExpr("word", *prob_exprs)
        )
        mixture_exprs = (
            f"{name} / ({' + '.join(names)}) AS mix_{name}" for name in names
        )
        mixtures = MeasuredTable.of(
            compute_expected_counts(
                with_mixtures, word_probs, "file_id", _TOPIC_PRIOR
            ).selectExpr("file_id", *mixture_exprs)
        )
        if step < steps:
            with_mixtures = blocks.attach(blocks.entries, mixtures, "file_id")
            words = compute_expected_counts(
                with_mixtures, word_probs, "word", _WORD_PRIOR
            )
    return word_counts.rows, mixtures.rows.toDF("file_id", *names)


def _topic_labels(words: DataFrame, names: list[str]) -> list[str]:
    weights = words.select(
        "word", F.posexplode(F.array(*names)).alias("topic", "weight")
    )
    top_words = top_per_group(
        weights, ["topic"], [F.round("weight", 6).desc(), "word"], WORDS_PER_LABEL
    )
    ranked = sorted(top_words.select("topic", "rank", "word").collect())
    return [
        " ".join(row.word for row in ranked if row.topic == topic)
        for topic in range(len(names))
    ]
