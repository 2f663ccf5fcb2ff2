"""Batched construction and search of one shard's robust-pruned graph (Subramanya et al., "DiskANN", 2019)."""

from dataclasses import dataclass

import numpy as np

# Maximum number of array elements gathered per batch, which bounds task memory regardless of vector dimension.
_ELEMENTS_PER_BATCH = 1 << 21
_LARGEST_BATCH_SHARE = 8


@dataclass(frozen=True)
class ProximityGraph:
    """Directed graph over distinct `points`. Each row of `edges` is an adjacency list padded with `len(points)`."""

    points: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam: int, relaxation: float
    ) -> "ProximityGraph":
        """Insert points in growing batches: find candidates by greedy search, prune them, and add reverse edges."""
        num_points = len(points)
        graph = cls(points, np.full((num_points, degree), num_points, np.int32))
        order = np.random.default_rng(0).permutation(num_points)
        num_inserted = 1
        while num_inserted < num_points:
            batch = order[
                num_inserted : num_inserted
                + min(num_inserted, max(num_points // _LARGEST_BATCH_SHARE, 1))
            ]
            candidates, _ = graph.search(
                points[batch], order[: min(num_inserted, beam)]
            )
            graph._prune(batch, candidates, relaxation)
            graph._link_back(batch, relaxation)
            num_inserted += len(batch)
        return graph

    def search(
        self, queries: np.ndarray, entry_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search from `entry_points`, and return the final beam's nodes and squared distances per query."""
        elements_per_query = (
            max(len(entry_points), self.edges.shape[1]) * self.points.shape[1]
            + len(self.points) // 8
        )
        batch_size = max(_ELEMENTS_PER_BATCH // elements_per_query, 1)
        results = [
            self._search(queries[i : i + batch_size], entry_points)
            for i in range(0, len(queries), batch_size)
        ]
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _search(
        self, queries: np.ndarray, entry_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        beam_width = len(entry_points)
        sentinel = len(self.points)
        nodes = np.tile(entry_points, (len(queries), 1))
        distances = _squared_norms(self.points[entry_points] - queries[:, None])
        unexpanded = np.ones(nodes.shape, bool)
        seen = np.zeros((len(queries), sentinel + 1), bool)
        seen[:, [*entry_points, sentinel]] = True
        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            nearest = np.where(unexpanded[active], distances[active], np.inf).argmin(
                axis=1
            )
            unexpanded[active, nearest] = False
            neighbours = self.edges[nodes[active, nearest]]
            is_new = ~seen[active[:, None], neighbours]
            query_idx = np.repeat(active, is_new.sum(axis=1))
            node_idx = neighbours[is_new]
            seen[query_idx, node_idx] = True
            neighbour_distances = np.full(neighbours.shape, np.inf)
            neighbour_distances[is_new] = _squared_norms(
                self.points[node_idx] - queries[query_idx]
            )

            merged_distances = np.hstack([distances[active], neighbour_distances])
            beam_idx = np.argpartition(merged_distances, beam_width - 1, axis=1)[
                :, :beam_width
            ]
            beam_idx += np.arange(0, merged_distances.size, merged_distances.shape[1])[
                :, None
            ]
            distances[active] = merged_distances.take(beam_idx)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(beam_idx)
            unexpanded[active] = np.hstack([unexpanded[active], is_new]).take(beam_idx)
        return nodes, distances

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, relaxation: float
    ) -> None:
        batch_size = max(
            _ELEMENTS_PER_BATCH
            // (candidates.shape[1] * (candidates.shape[1] + self.points.shape[1])),
            1,
        )
        for start in range(0, len(nodes), batch_size):
            batch = slice(start, start + batch_size)
            self.edges[nodes[batch]] = self._diverse_edges(
                nodes[batch], candidates[batch], relaxation
            )

    def _diverse_edges(
        self, nodes: np.ndarray, candidates: np.ndarray, relaxation: float
    ) -> np.ndarray:
        """Select each node's neighbours from `candidates` by robust pruning, nearest first.

        A candidate is skipped if an already selected neighbour is `relaxation` times closer to it than the node is.
        A strict pass runs before the relaxed one, so a node in a dense cluster keeps its edges to other clusters.
        """
        sentinel = len(self.points)
        degree = self.edges.shape[1]
        deltas = (
            self.points[candidates.clip(max=sentinel - 1)] - self.points[nodes, None]
        )
        distances = _squared_norms(deltas)
        dot_products = deltas @ deltas.transpose(0, 2, 1)
        available = candidates != sentinel
        min_selected_distances = np.full(distances.shape, np.inf)
        edges = np.full((len(nodes), degree), sentinel)
        num_selected = np.zeros(len(nodes), np.int64)
        for factor in (1, relaxation**2):
            while True:
                eligible = available & (factor * min_selected_distances > distances)
                rows = np.flatnonzero(eligible.any(axis=1) & (num_selected < degree))
                if not len(rows):
                    break
                selected = np.where(eligible, distances, np.inf)[rows].argmin(axis=1)
                edges[rows, num_selected[rows]], available[rows, selected] = (
                    candidates[rows, selected],
                    False,
                )
                num_selected[rows] += 1
                selected_distances = (
                    distances[rows]
                    + distances[rows, selected, None]
                    - 2 * dot_products[rows, selected]
                )
                min_selected_distances[rows] = np.minimum(
                    min_selected_distances[rows], selected_distances
                )
        return edges

    def _link_back(self, batch: np.ndarray, relaxation: float) -> None:
        """Add reverse edges to newly inserted nodes, and prune any neighbour that exceeds the maximum degree."""
        sentinel = len(self.points)
        degree = self.edges.shape[1]
        targets = self.edges[batch].ravel()
        order = np.argsort(targets, kind="stable")[
            : np.count_nonzero(targets != sentinel)
        ]
        sources = batch[order // degree]
        targets = targets[order]
        chunk_ids, slots = np.divmod(
            np.arange(len(targets)) - np.searchsorted(targets, targets), degree
        )
        for chunk_id in np.unique(chunk_ids):
            in_chunk = chunk_ids == chunk_id
            nodes, row_idx = np.unique(targets[in_chunk], return_inverse=True)
            reverse_edges = np.full((len(nodes), slots[in_chunk].max() + 1), sentinel)
            reverse_edges[row_idx, slots[in_chunk]] = sources[in_chunk]
            candidates = np.sort(np.hstack([self.edges[nodes], reverse_edges]), axis=1)
            self.edges[nodes] = candidates[:, :degree]
            exceeds_degree = candidates[:, degree] != sentinel
            self._prune(nodes[exceeds_degree], candidates[exceeds_degree], relaxation)


def _squared_norms(deltas: np.ndarray) -> np.ndarray:
    """Return squared L2 norms, clamped to be finite because infinity marks an empty slot."""
    return np.minimum(
        np.einsum("...i,...i->...", deltas, deltas), np.finfo(np.float64).max
    )
