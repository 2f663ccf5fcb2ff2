"""Python reference implementations of the queries that SQL cannot express.

Each takes a function that runs SQL against the tables.
"""

import re
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby, pairwise

import numpy as np

from tallyline import sqltext

EXPORT_LINE_PATTERN = (
    r"[^,]*,([^,]*), *([+-]?\d{1,9}(?:\.\d{1,3})?) *, *([+-]?\d{1,10}(?:\.\d\d?)?) *"
)
COMPLETE_FLOWERS_SQL = """
    SELECT class, [sepal_length, sepal_width, petal_length, petal_width] AS measures, file_id, line_no
    FROM flower_measurements WHERE isfinite(sepal_length + sepal_width + petal_length + petal_width)
"""


def fold_to_ascii(name):
    return "".join(
        character
        for character in unicodedata.normalize("NFKD", name)
        if ord(character) < 128
    )


def words(line):
    runs = groupby(
        line,
        lambda character: unicodedata.category(character)[0] in "LN"
        or character in "_'",
    )
    return ["".join(run) for is_word, run in runs if is_word]


def connected_components(nodes, linked_sets):
    """Map each node to its connected component by merging each set of linked nodes in turn."""
    components = {node: {node} for node in nodes}
    for linked_nodes in linked_sets:
        merged = set().union(*(components[node] for node in linked_nodes))
        components.update(dict.fromkeys(merged, merged))
    return components


def stream_product_revenue(sql):
    amounts_by_name = defaultdict(list)
    for (line,) in sql("SELECT line FROM sale_export"):
        match = re.fullmatch(EXPORT_LINE_PATTERN, line, re.ASCII)
        if match:
            amounts_by_name[match[1]].append(Decimal(match[2]) * Decimal(match[3]))
    return [
        (name, fold_to_ascii(name), len(amounts), float(sum(amounts)))
        for name, amounts in amounts_by_name.items()
    ]


def product_revenue(sql):
    return [
        (product, revenue) for _, product, _, revenue in stream_product_revenue(sql)
    ]


def weekly_sales_run(sql):
    statements = sqltext.load_statements()
    tier_counts = Counter(tier for tier, _ in sql(statements["seller_tiers"]))
    return [
        *(
            (name, len(sql(statements[name])))
            for name in ("clean_sales", "top_sellers_on_offer", "hourly_sales")
        ),
        *((tier, tier_counts[tier]) for tier in ("top_seller", "poor_seller")),
        ("product_revenue", len(product_revenue(sql))),
    ]


def ascii_fold(sql):
    return [
        (name, name and fold_to_ascii(name))
        for (name,) in sql("SELECT DISTINCT product_name FROM sale_records")
    ]


def custom_map_product_slugs(sql):
    sales = sql(
        "SELECT product_id, sold_at, product_name FROM sale_records WHERE product_name IS NOT NULL"
    )
    slugs = {
        name: re.sub("[^a-z0-9]+", "-", fold_to_ascii(name).lower()).strip("-")
        for *_, name in sales
    }
    return [
        (product_id, sold_at, slugs[name])
        for product_id, sold_at, name in sales
        if slugs[name]
    ]


def product_name_collisions(sql):
    spelling_counts = defaultdict(Counter)
    for (name,) in sql(
        "SELECT product_name FROM sale_records WHERE product_name IS NOT NULL"
    ):
        spelling_counts[fold_to_ascii(name)][name] += 1
    collisions = [
        (product, counts)
        for product, counts in spelling_counts.items()
        if len(counts) > 1
    ]
    return [
        (product, len(counts), counts.total(), max(sorted(counts), key=counts.get))
        for product, counts in collisions
    ]


def product_identity_groups(sql):
    from_clause = "FROM sale_records WHERE product_id IS NOT NULL"
    revenue = dict(
        sql(f"SELECT product_id, sum(unit_price * quantity) {from_clause} GROUP BY ALL")
    )
    same_name_ids = sql(
        f"SELECT list(DISTINCT product_id) {from_clause} AND product_name != '' GROUP BY product_name"
    )
    rows = []
    for product_id, component in connected_components(
        revenue, (ids for (ids,) in same_name_ids)
    ).items():
        amounts = [
            revenue[member] for member in component if revenue[member] is not None
        ]
        rows.append(
            (
                product_id,
                min(component),
                len(component),
                float(sum(amounts)) if amounts else None,
            )
        )
    return rows


def contact_identity_clusters(sql):
    contact_groups = [
        row
        for contact_type in ("email", "phone")
        for row in sql(
            f"SELECT {contact_type}, list(DISTINCT name) FROM contact_{contact_type}s WHERE name != '' GROUP BY ALL"
        )
    ]
    all_names = {name for _, names in contact_groups for name in names}
    clusters = connected_components(
        all_names,
        (names for value, names in contact_groups if value and len(names) <= 20),
    )
    return [(name, min(cluster), len(cluster)) for name, cluster in clusters.items()]


def rank_scores(weights, iterations=10):
    """Run weighted PageRank and return `(node, strength, score)` rows.

    `weights` must list each edge in both directions.
    """
    strength = Counter()
    for (node, _), weight in weights.items():
        strength[node] += weight
    scores = dict.fromkeys(strength, 1.0)
    for _ in range(iterations):
        previous_scores, scores = scores, dict.fromkeys(strength, 0.15)
        for (node, neighbour), weight in weights.items():
            scores[node] += (
                0.85 * previous_scores[neighbour] * weight / strength[neighbour]
            )
    return [(node, strength[node], score) for node, score in scores.items()]


def word_rank(sql):
    pairs = [
        (a, b)
        for (line,) in sql("SELECT line FROM text_lines")
        for a, b in pairwise(words(line))
        if a != b
    ]
    return rank_scores(Counter(pairs) + Counter((b, a) for a, b in pairs))


def measurement_clusters(sql):
    flowers = sql(COMPLETE_FLOWERS_SQL)
    if not flowers:
        return []
    labels = np.array([row[0] for row in flowers], object)
    points = np.array([row[1] for row in flowers])
    label_counts = Counter(label for label in labels if label is not None)
    seed_labels = sorted(
        sorted(label_counts, key=lambda label: (-label_counts[label], label))[:3]
    )
    centroids = [points[labels == label].mean(axis=0) for label in seed_labels]
    for _ in range(10):
        assignments = np.argmin(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=0
        )
        masks = [assignments == index for index in range(len(seed_labels))]
        centroids = [
            points[mask].mean(axis=0) if mask.any() else centroid
            for mask, centroid in zip(masks, centroids, strict=True)
        ]
    return [
        (label, *centroid.tolist(), int(mask.sum()), int((labels[mask] == label).sum()))
        for label, centroid, mask in zip(seed_labels, centroids, masks, strict=True)
    ]


def petal_width_regression(sql):
    rows = []
    for label, measurements in sql(
        f"SELECT class, list(measures) FROM ({COMPLETE_FLOWERS_SQL}) GROUP BY class"
    ):
        target = np.array(measurements)[:, 3]
        design_matrix = np.column_stack(
            [np.ones(len(target)), np.array(measurements)[:, :3]]
        )
        coefficients, residual, rank, _ = np.linalg.lstsq(
            design_matrix, target, rcond=1e-10
        )
        if label is not None and len(target) >= 30 and rank == 4 and np.ptp(target) > 0:
            rows.append(
                (
                    label,
                    len(target),
                    *coefficients.tolist(),
                    float(1 - residual[0] / (target.var() * len(target))),
                )
            )
    return rows


QUERIES = {
    query.__name__: query
    for query in (
        product_revenue,
        stream_product_revenue,
        weekly_sales_run,
        ascii_fold,
        custom_map_product_slugs,
        product_name_collisions,
        product_identity_groups,
        contact_identity_clusters,
        word_rank,
        measurement_clusters,
        petal_width_regression,
    )
}
