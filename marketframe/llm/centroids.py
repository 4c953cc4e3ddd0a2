"""Centroids and their search graph: the part of the vector index held in memory by every task."""

import numpy as np

from marketframe.llm.distances import row_blocks, smallest, squared_distances

BISECTION_STEPS = 8
REFINEMENT_STEPS = 3
GRAPH_DEGREE = 12
BEAM_WIDTH = 16


def fit_balanced_centroids(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Fit up to `n_lists` centroids with balanced clusters, ordered so nearby ones are adjacent."""
    centroids = np.array(
        _bisect(sample, min(n_lists, len(sample)), np.random.default_rng(0))
    )
    for _ in range(REFINEMENT_STEPS):
        sums = np.zeros_like(centroids)
        counts = np.zeros(len(centroids))
        for block in row_blocks(len(sample), len(centroids)):
            assignments = squared_distances(sample[block], centroids).argmin(axis=1)
            np.add.at(sums, assignments, sample[block])
            np.add.at(counts, assignments, 1)
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def assign_closure_lists(
    vectors: np.ndarray, centroids: np.ndarray, max_replicas: int, boundary_ratio: float
) -> np.ndarray:
    """Assign each vector to its nearest centroid, replicating boundary vectors to nearby ones.

    An additional centroid must be within `boundary_ratio` times the nearest centroid's distance.
    It is pruned if an already selected centroid occludes it as seen from the vector, so replicas
    spread in different directions. Unused slots in the result are filled with -1.
    """
    n_candidates = min(2 * max_replicas, len(centroids))
    assignments = np.empty((len(vectors), n_candidates), np.int32)
    for block in row_blocks(
        len(vectors), len(centroids) + n_candidates * vectors.shape[1]
    ):
        distances = squared_distances(vectors[block], centroids)
        candidates = smallest(distances, n_candidates)
        candidate_dists = np.take_along_axis(distances, candidates, axis=1)
        directions = centroids[candidates] - vectors[block, None]
        is_selected = candidate_dists <= boundary_ratio**2 * candidate_dists[:, :1]
        for rank in range(1, n_candidates):
            pairwise_dists = (
                (directions[:, :rank] - directions[:, rank, None]) ** 2
            ).sum(axis=2)
            occludes = (
                pairwise_dists + candidate_dists[:, :rank]
                < candidate_dists[:, rank, None]
            )
            is_occluded = (is_selected[:, :rank] & occludes).any(axis=1)
            is_selected[:, rank] &= ~is_occluded & (
                is_selected[:, :rank].sum(axis=1) < max_replicas
            )
        assignments[block] = np.where(is_selected, candidates, -1)
    return assignments


class CentroidGraph:
    """A navigable small world (NSW) graph over the centroids.

    Centroids are inserted in random order, each with bidirectional edges to its nearest previously
    inserted neighbours. This keeps the graph connected, and early nodes provide long-range edges.
    """

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        insert_order = np.random.default_rng(0).permutation(len(centroids))
        points = centroids[insert_order]
        adjacency = [[] for _ in centroids]
        for block in row_blocks(len(points), len(points)):
            distances = squared_distances(points[block], points[: block.stop])
            distances[~np.tri(*distances.shape, block.start - 1, bool)] = np.inf
            for position, nearest in enumerate(
                smallest(distances, GRAPH_DEGREE), block.start
            ):
                for neighbour in insert_order[nearest[nearest < position]]:
                    adjacency[insert_order[position]].append(neighbour)
                    adjacency[neighbour].append(insert_order[position])
        self._entry = insert_order[:1].astype(np.int32)
        self._links = [np.array(neighbours, np.int32) for neighbours in adjacency]

    def search(
        self, query: np.ndarray, ratio: float, beam_width: int = BEAM_WIDTH
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search and return the visited centroids and their distances, nearest first.

        Each step expands the `beam_width` nearest nodes found so far, plus any node within `ratio`
        times the best distance.
        """
        visited, distances, is_unexpanded = (
            np.empty(0, np.int32),
            np.empty(0),
            np.empty(0, bool),
        )
        new_nodes = self._entry
        while len(new_nodes):
            visited = np.append(visited, new_nodes)
            distances = np.append(
                distances, np.linalg.norm(self.centroids[new_nodes] - query, axis=1)
            )
            is_unexpanded = np.append(is_unexpanded, np.ones(len(new_nodes), bool))
            beam_dists = np.sort(distances)[:beam_width]
            frontier = is_unexpanded & (
                distances <= max(ratio * beam_dists[0], beam_dists[-1])
            )
            is_unexpanded &= ~frontier
            candidates = np.concatenate(
                [new_nodes, *(self._links[node] for node in visited[frontier])]
            )
            new_nodes = np.setdiff1d(candidates, visited)
        order = distances.argsort(kind="stable")
        return visited[order], distances[order]


def _bisect(
    points: np.ndarray, n_lists: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run balanced bisecting k-means, sizing each split in proportion to its number of lists."""
    if n_lists == 1:
        return [points.mean(axis=0)]
    half = n_lists // 2
    n_left = len(points) * half // n_lists
    direction = rng.normal(size=points.shape[1])
    for _ in range(BISECTION_STEPS):
        order = np.argpartition(points @ direction, n_left)
        left = points[order[:n_left]]
        right = points[order[n_left:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect(left, half, rng) + _bisect(right, n_lists - half, rng)
