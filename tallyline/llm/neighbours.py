"""Approximate nearest neighbour search by Euclidean distance, using a robust-pruned directed graph per shard.

Rows are hash-partitioned into shards, and each shard builds its own graph. Each block of queries then runs a beam
search on every shard, and the per-shard results are merged into a global top k. Nothing is broadcast or collected.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm import batches, vectors
from tallyline.llm.proximity_graph import ProximityGraph
from tallyline.operators.ranking import top_per_group
from tallyline.workspace import materialize, materialize_and_release, run_with_metrics


@dataclass(frozen=True)
class GraphIndex:
    """Sharded graph index. `nodes` has one row per (`shard`, `vector`), with its `node` index, `ids` and `edges`."""

    nodes: DataFrame
    shards: int
    dimension: int


def build_index(
    embeddings: DataFrame,
    shard_rows: int = 4096,
    degree: int = 32,
    beam: int = 64,
    relaxation: float = 1.2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> GraphIndex:
    """Index all valid rows, in shards of about `shard_rows` rows with at most `degree` edges per node.

    A beam search of width `beam` finds each node's candidate neighbours. A candidate is pruned if an already selected
    neighbour is `relaxation` times closer to it than the node is. Larger shards lower the search cost per row, but
    need wider beams for the same recall.

    A row is dropped if its id is null, or its vector is null, zero, not of the most common dimension or has a null or
    non-finite component. Rows are deduplicated by id, keeping the smallest vector. Identical vectors are distributed
    evenly across shards and share a node within a shard. Other columns are dropped.
    """
    rows = vectors.select_id_and_vector(embeddings, id_col, vector_col)
    dimension, num_rows = vectors.most_common_dimension(rows)
    num_shards = max(math.ceil(num_rows / shard_rows), 1)
    sharded_df = _deduplicate_by_id(rows, dimension).withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.lit(num_shards)).cast("int")
    )
    (_, id_type), (_, vector_type) = rows.dtypes
    schema = f"shard int, node int, ids array<{id_type}>, vector {vector_type}, edges array<int>"
    build_fn = partial(_build_shard, degree=degree, beam=beam, relaxation=relaxation)
    # Shards are small but slow to build, so assign them to partitions round-robin instead of coalescing by size.
    num_partitions = min(
        num_shards, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    nodes = (
        sharded_df.repartitionById(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: build_fn(shard), schema)
    )
    return GraphIndex(materialize_and_release(nodes), num_shards, dimension)


def nearest_neighbours(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 10,
    beam: int = 128,
    block_rows: int = 4096,
    exclude_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query, as `query_id`, `rank`, `id_col` and `score`.

    The score is the exact Euclidean distance in double precision. Ranks start at 1, with ties broken by ascending id.
    Queries are validated and deduplicated like the indexed rows, and run on each shard in blocks of about `block_rows`.
    """
    query_df = _deduplicate_by_id(
        vectors.select_id_and_vector(queries, id_col, vector_col), index.dimension
    )
    query_df, metrics = run_with_metrics(query_df, materialize, count=F.count("*"))
    num_blocks = max(math.ceil(metrics["count"] / block_rows), 1)
    query_df = query_df.select(
        F.explode(F.sequence(F.lit(0), F.lit(index.shards - 1))).alias("shard"),
        F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(num_blocks))
        .cast("int")
        .alias("block"),
        "id",
        "vector",
    )
    nodes = index.nodes.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )

    # Fetch `k + 1` results because a query may match itself.
    search_fn = partial(_search_shard, wanted=k + 1, beam=max(beam, k + 1))
    schema = f"query_id {dict(query_df.dtypes)['id']}, ids {dict(nodes.dtypes)['ids']}, score double"
    cogrouped = nodes.groupBy("shard", "block").cogroup(
        query_df.groupBy("shard", "block")
    )
    candidates = cogrouped.applyInArrow(
        lambda shard, block: search_fn(shard, block), schema
    )
    candidates = candidates.select("query_id", F.explode("ids").alias("id"), "score")
    top_k = top_per_group(
        candidates.filter("id != query_id") if exclude_own_id else candidates,
        ["query_id"],
        ["score", "id"],
        k,
    )
    return top_k.select(
        "query_id", F.col("rank").cast("int"), F.col("id").alias(id_col), "score"
    )


def _deduplicate_by_id(rows: DataFrame, dimension: int) -> DataFrame:
    return (
        rows.filter(vectors.is_valid(dimension))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _build_shard(rows: pa.Table, degree: int, beam: int, relaxation: float) -> pa.Table:
    """Build one shard's graph. Nodes are ordered by their smallest id, so the node index works as a tie-breaker."""
    rows = rows.sort_by("id")
    points = vectors.as_matrix(rows["vector"])
    _, first_rows, inverse = np.unique(
        points, axis=0, return_index=True, return_inverse=True
    )
    first_rows, row_to_node, id_counts = np.unique(
        first_rows[inverse], return_inverse=True, return_counts=True
    )
    edges = ProximityGraph.build(points[first_rows], degree, beam, relaxation).edges
    is_edge = edges < len(edges)
    ids = rows["id"].combine_chunks().take(np.argsort(row_to_node, kind="stable"))
    nodes = {
        "shard": rows["shard"].take(first_rows),
        "node": np.arange(len(edges), dtype=np.int32),
        "ids": pa.ListArray.from_arrays(batches.lengths_to_offsets(id_counts), ids),
        "vector": rows["vector"].take(first_rows),
        "edges": pa.ListArray.from_arrays(
            batches.lengths_to_offsets(is_edge.sum(axis=1)), edges[is_edge]
        ),
    }
    return pa.table(nodes)


def _search_shard(
    nodes: pa.Table, queries: pa.Table, wanted: int, beam: int
) -> pa.Table:
    if not nodes.num_rows or not queries.num_rows:
        return pa.table(
            {
                "query_id": queries["id"][:0],
                "ids": nodes["ids"][:0],
                "score": np.empty(0),
            }
        )
    nodes, num_nodes = nodes.sort_by("node"), nodes.num_rows
    degrees = pc.list_value_length(nodes["edges"]).to_numpy()
    edges = np.full((num_nodes, max(degrees.max(), 1)), num_nodes, np.int32)
    edges[batches.positions_in_runs(degrees)] = pc.list_flatten(
        nodes["edges"]
    ).to_numpy()

    entry_points = np.linspace(
        0, num_nodes, min(beam, num_nodes), endpoint=False
    ).astype(np.int64)
    graph = ProximityGraph(vectors.as_matrix(nodes["vector"]), edges)
    candidates, squared_distances = graph.search(
        vectors.as_matrix(queries["vector"]), entry_points
    )
    top_k = np.lexsort([candidates, np.sqrt(squared_distances)])[:, :wanted]
    results = {
        "query_id": queries["id"].take(
            np.repeat(np.arange(len(top_k)), top_k.shape[1])
        ),
        "ids": pc.list_slice(nodes["ids"], 0, wanted).take(
            np.take_along_axis(candidates, top_k, 1).ravel()
        ),
        "score": np.sqrt(np.take_along_axis(squared_distances, top_k, 1)).ravel(),
    }
    return pa.table(results)
