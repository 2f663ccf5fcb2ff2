"""Test the pivot-permutation index against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from tallyline.llm import embedding_dedup, queries, statements
from tests.llm import corpora
from tests.support import assert_rows_equal, collect_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def generate_unit_vectors(rng, count, dimension=64):
    vectors = rng.normal(size=(count, dimension))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def test_links_pairs_just_above_threshold_but_not_below(frame):
    rng = np.random.default_rng(0)
    vectors = generate_unit_vectors(rng, 4000)
    neighbours = [
        generate_vectors_at_cosine(rng, vectors[:2000], 0.9500001),
        generate_vectors_at_cosine(rng, vectors[2000:], 0.9499999),
    ]
    vectors_df = frame(
        VECTORS_SCHEMA, enumerate(np.vstack([vectors * 3, *neighbours]).tolist())
    )
    link_counts = np.array(
        [
            n_links
            for _, n_links, _, _ in sorted(
                collect_rows(embedding_dedup.cluster_by_cosine(vectors_df))
            )
        ]
    )
    assert (
        link_counts[:2000].mean() >= 0.99
        and link_counts.max() == 1
        and not link_counts[2000:4000].any()
    )


def test_dense_cluster_duplicates_and_chain_match_sql(spark, settings, tmp_path):
    rng = np.random.default_rng(1)
    vectors = generate_unit_vectors(rng, 300)
    chain = [vectors[1:2]]
    for _ in range(20):
        chain.append(generate_vectors_at_cosine(rng, chain[-1], 0.97))
    dense_cluster = generate_vectors_at_cosine(rng, vectors[[0] * 200], 0.995)
    embeddings = rng.permutation(
        np.vstack(
            [vectors, *chain, dense_cluster, dense_cluster[:30], vectors[[2] * 40]]
        )
    )
    data_dir = corpora.write(
        tmp_path,
        {
            "embeddings": [
                (n, vector, n % 3) for n, vector in enumerate(embeddings.tolist())
            ]
        },
    )
    expected = corpora.sql(data_dir, statements.SIMILAR_EMBEDDINGS_SQL)
    assert_rows_equal(queries.similar_embeddings(spark, data_dir), expected)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(
            embedding_dedup.cluster_by_cosine(
                spark.read.parquet(f"{data_dir}/embeddings.parquet"), block_rows=32
            ),
            expected,
        )


def test_sample_corpus_matches_sql(spark, sample_dir):
    assert_rows_equal(
        queries.similar_embeddings(spark, sample_dir),
        corpora.sql(sample_dir, statements.SIMILAR_EMBEDDINGS_SQL),
    )


@pytest.mark.parametrize("with_usable", [True, False])
def test_invalid_vectors_have_no_links(frame, with_usable):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [1e200, 0.0]),
        (21, [1e-200, 0.0]),
        (21, [1e-200, 0.0]),
        (22, [0.0, 1.0]),
        (23, [1.0]),
    ] * with_usable
    expected = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (21, 2, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
    ] * with_usable
    clusters_df = embedding_dedup.cluster_by_cosine(
        frame(
            VECTORS_SCHEMA,
            [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])],
        )
    )
    assert_rows_equal(
        clusters_df,
        [*((n, 0, n, True) for n in range(12)), *expected, (None, 0, None, True)],
    )
