"""Connected components and PageRank, implemented as iterative joins and aggregations with checkpointing."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import MeasuredTable, lookup_join
from tallyline.workspace import materialize, run_with_metrics

# Two passes with the same node ordering contract any star graph: the first merges its centre into its minimum node.
_PASSES_PER_ORDER = 2
# Nodes with a higher degree than this have their edges salted across multiple tasks.
NEIGHBOURS_PER_PART = 50_000
_EDGES_PER_TASK = 1_000_000
# Frequent checkpoints keep query plans short and fast to optimise, and repeated plans reuse their generated code.
_ITERATIONS_PER_CHECKPOINT = 2


def link_by_shared_values(
    node_values: DataFrame,
    node: str,
    values: Sequence[str],
    max_nodes_per_value: int | None = None,
) -> DataFrame:
    """Build edges `(a, b)` connecting nodes that share a value, given distinct (node, value) rows.

    Each node is linked only to the smallest node with that value, which yields the same components as linking all
    pairs. Values shared by more than `max_nodes_per_value` nodes produce no edges.
    """
    hubs = (
        node_values.groupBy(*values)
        .agg(F.min(node).alias("b"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    if max_nodes_per_value is not None:
        hubs = hubs.filter(F.col("holders") <= max_nodes_per_value)
    source_nodes = node_values.select(*values, F.col(node).alias("a"))
    return lookup_join(source_nodes, hubs.drop("holders"), values).select("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `(a, b)` with its `component`, identified by its smallest node.

    Each pass contracts every node into its minimum neighbour until no edges remain. The first passes use the natural
    node ordering, which resolves stars and cliques. Later passes order nodes by hashes with changing seeds. This
    removes a constant fraction of the nodes regardless of topology, so long chains need only O(log n) passes (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). Isolated nodes are omitted from the result.
    """
    mappings = []
    while True:
        edges, metrics = run_with_metrics(
            edges.select("a", "b").filter("a != b"), materialize, edges=F.count("*")
        )
        if not metrics["edges"]:
            break
        mappings.append(
            MeasuredTable.of(
                _lowest_neighbours(edges, seed=len(mappings) // _PASSES_PER_ORDER)
            )
        )
        for endpoint in ("a", "b"):
            joined = lookup_join(
                edges, mappings[-1].renamed(endpoint, "merged"), [endpoint]
            )
            edges = joined.withColumn(endpoint, F.col("merged")).drop("merged")
        edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()

    labels = (mappings[-1].rows if mappings else edges).toDF("node", "component")
    for pass_number, mapping in reversed(list(enumerate(mappings[:-1], start=1))):
        if pass_number == _PASSES_PER_ORDER:
            labels = _relabel_by_min_node(labels)
        resolved = lookup_join(
            mapping.rows, labels.toDF("merged", "component"), ["merged"], "left"
        )
        labels = resolved.select(
            "node", F.coalesce("component", "merged").alias("component")
        )
    return labels


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0),
            F.col(endpoint).alias("node"),
        )

    rows = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("lower"),
    )
    return rows.groupBy("node").agg(F.min("lower")["node"].alias("merged"))


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return lookup_join(labels, min_nodes, ["component"]).select(
        "node", F.col("smallest").alias("component")
    )


def with_component_totals(
    nodes: DataFrame, node: str, edges: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add per-component aggregates to a table with one row per `node`. An isolated node is its own component."""
    labelled = lookup_join(
        nodes, connected_components(edges).toDF(node, "component"), [node], "left"
    )
    members = materialize(
        labelled.withColumn("component", F.coalesce("component", node))
    )
    components = members.groupBy("component").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup_join(members, components, ["component"]).drop("component")


def weighted_pagerank(
    edges: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
    neighbours_per_part: int = NEIGHBOURS_PER_PART,
) -> DataFrame:
    """Compute weighted PageRank over distinct undirected edges `(a, b, weight)`.

    The result has the columns `node`, `strength` (sum of edge weights) and `score`. Scores start at 1 and always sum
    to the node count. Edges are partitioned once and cached, so each iteration shuffles only the scores. The edges
    of high-degree nodes are salted, and the node's score is replicated to each salt.
    """
    edges, metrics = run_with_metrics(edges, materialize, edges=F.count("*"))
    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", "weight")
    node_aggs = [
        F.sum("weight").alias("strength"),
        F.ceil(F.count("*") / neighbours_per_part).alias("parts"),
    ]
    nodes = materialize(adjacency.groupBy("node").agg(*node_aggs))
    encode_id = _choose_id_encoder(nodes)
    nodes = nodes.withColumn("id", encode_id("node"))
    adjacency = adjacency.select(
        encode_id("node").alias("id"),
        encode_id("neighbour").alias("neighbour"),
        "weight",
    )

    hubs = nodes.filter("parts > 1").select("id", "parts")
    salt = F.coalesce(F.pmod(F.xxhash64("neighbour"), "parts"), F.lit(0))
    adjacency = (
        lookup_join(adjacency, hubs, ["id"], "left")
        .withColumn("part", salt)
        .drop("parts")
    )
    # Adaptive query execution does not resize cached data, so derive the partition count from the edge count.
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        metrics["edges"] // _EDGES_PER_TASK,
    )
    adjacency = adjacency.repartition(num_partitions, "id", "part").persist()
    try:
        node_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        score_per_weight = (F.col("score") / F.col("strength")).alias("per_weight")
        score = (
            (1 - damping) + damping * F.sum(F.col("per_weight") * F.col("weight"))
        ).alias("score")
        scores = nodes.withColumn("score", F.lit(1.0))
        for iteration in range(1, iterations + 1):
            salted_scores = scores.select(
                "id", node_salts, score_per_weight
            ).repartition(num_partitions, "id", "part")
            contributions = adjacency.join(
                salted_scores.hint("shuffle_hash"), ["id", "part"]
            )
            # Edges are symmetric, so a node's `strength` and `parts` can be recomputed from its incoming edges.
            scores = contributions.groupBy(F.col("neighbour").alias("id")).agg(
                *node_aggs, score
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        adjacency.unpersist()
    return nodes.join(scores.select("id", "score"), "id").select(
        "node", "strength", "score"
    )


def _choose_id_encoder(nodes: DataFrame) -> Callable[[str], Column]:
    """Return an encoder that hashes node IDs to 64 bits, or keeps the original IDs if any hashes collide.

    Joins and aggregations run twice as fast on hashed IDs.
    """
    collisions = nodes.groupBy(_short_id("node")).count().filter("count > 1")
    return _short_id if collisions.isEmpty() else F.col


def _short_id(node: str) -> Column:
    return F.xxhash64(node)
