"""Test the approximate nearest neighbour graph index against brute-force search."""

from collections import defaultdict

import numpy as np
import pytest

from tallyline.llm import neighbours, queries
from tallyline.llm.proximity_graph import ProximityGraph
from tests.llm import corpora
from tests.support import assert_rows_equal, collect_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results, points):
    """Validate ranks and scores, then return recall@10 with every hundredth point as a query."""
    matches_by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in sorted(results):
        matches_by_query[query_id].append((score, vec_id))
        assert rank == len(matches_by_query[query_id]) and vec_id != query_id
        assert score == pytest.approx(
            np.linalg.norm(points[query_id] - points[vec_id]), rel=1e-12
        )
    assert list(matches_by_query) == list(range(0, len(points), 100))
    for query_id, matches in matches_by_query.items():
        true_neighbours = [
            n
            for n in np.argsort(
                np.linalg.norm(points - points[query_id], axis=1), kind="stable"
            )[:11]
            if n != query_id
        ]
        assert len(set(matches)) == 10 and matches == sorted(matches)
        hits += len(set(true_neighbours[:10]) & {vec_id for _, vec_id in matches})
    return hits / (10 * len(matches_by_query))


def test_recall_on_sample_corpus(spark, sample_dir):
    points = np.array(
        [
            vector
            for _, vector in sorted(
                corpora.read(sample_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert (
        compute_recall(
            collect_rows(queries.nearest_embeddings(spark, sample_dir)), points
        )
        >= 0.98
    )


def test_recall_across_shards_with_exact_and_near_duplicates(frame):
    rng = np.random.default_rng(2)
    base_points = rng.normal(size=(6000, 64))
    near_duplicates = base_points[0] + 0.1 * rng.normal(size=(4000, 64))
    points = rng.permutation(
        np.vstack([base_points, near_duplicates, base_points[[1] * 2000]])
    )
    vectors_df = frame(VECTORS_SCHEMA, enumerate(points.tolist()))
    index = neighbours.build_index(vectors_df)
    assert index.shards == 3 and index.nodes.selectExpr("sum(size(ids))").first()[
        0
    ] == len(points)
    assert (
        compute_recall(
            collect_rows(
                neighbours.nearest_neighbours(
                    index, vectors_df.filter("vec_id % 100 = 0"), block_rows=50
                )
            ),
            points,
        )
        >= 0.95
    )


def test_strict_pruning_keeps_one_edge_per_direction_and_relaxed_pruning_keeps_more():
    points = np.arange(50.0)[:, None]
    strict, relaxed = (ProximityGraph(points, np.full((50, 8), 50)) for _ in range(2))
    for graph, relaxation in ((strict, 1.0), (relaxed, 1.5)):
        graph._prune(np.array([20]), np.array([[22, 21, 19, 18, 30, 50]]), relaxation)
    assert set(strict.edges[20]) == {19, 21, 50} and set(relaxed.edges[20]) == {
        19,
        21,
        30,
        50,
    }


def test_handles_ties_fewer_than_k_candidates_and_invalid_vectors(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0],
    ]
    valid_rows = [
        (0, [1.0, 1.0]),
        (3, [1.0, 2.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [9.0, 9.0]),
        (4, [1.0, 1.0]),
    ]
    vectors_df = frame(
        VECTORS_SCHEMA,
        [
            *valid_rows,
            (None, [1.0, 1.0]),
            *((100 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
        ],
    )
    index = neighbours.build_index(vectors_df, shard_rows=1)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    assert_rows_equal(
        neighbours.nearest_neighbours(index, queries_df),
        [(0, 1, 4, 0.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0)],
    )
    assert_rows_equal(
        neighbours.nearest_neighbours(index, queries_df, k=1, exclude_own_id=False),
        [(0, 1, 0, 0.0)],
    )
