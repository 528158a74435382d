"""Exact maximum inner-product search within a shard, using branch and bound on a ball tree (Ram and Gray, 2012).

For a query q, scores in a ball with centre c and radius r are at most dot(q, c) + |q|r. A batch of queries traverses
the tree together in best-first order, and each query prunes nodes whose bound is below its current kth best score.
"""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

# Sentinel score and id that rank below every real hit.
NO_SCORE, NO_ID = -(2**63) + 1, 2**63 - 1

# Bounds are computed in doubles; this relative tolerance prevents rounding errors from pruning a true hit.
_ROUNDING_TOLERANCE = 1e-9
_FLOAT64_EXACT_LIMIT = 2.0**52


@dataclass(frozen=True)
class Ball:
    """A ball tree node. Internal nodes have two ``children``; leaves have ``ids`` and ``vectors`` instead."""

    centre: np.ndarray
    radius: float
    children: tuple["Ball", ...] = ()
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None

    @classmethod
    def around(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> "Ball":
        """Build a tree from integer vectors by recursive median splits along the axis between two distant pivots."""
        centre = vectors.mean(axis=0)
        left_pivot, max_distance = _find_farthest_vector(vectors, centre)
        radius = max_distance + _ROUNDING_TOLERANCE * (
            max_distance + np.linalg.norm(centre)
        )
        if len(ids) <= leaf_size:
            return cls(centre, radius, (), ids, vectors)
        right_pivot, _ = _find_farthest_vector(vectors, left_pivot)
        halves = np.array_split(np.argsort(vectors @ (right_pivot - left_pivot)), 2)
        return cls(
            centre,
            radius,
            tuple(cls.around(ids[half], vectors[half], leaf_size) for half in halves),
        )


class TopKSearch:
    """Top-k search for a batch of queries, ranked by descending score then ascending id, excluding self-matches.

    Each query's k result slots are initialised to its floor: the kth best (score, id) known from other shards.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        floor_scores: np.ndarray,
        floor_ids: np.ndarray,
    ):
        self.ids = ids
        self.vectors = vectors
        self.doubles = vectors.astype(float)
        self.norms = np.linalg.norm(self.doubles, axis=1)
        self.floor_scores = floor_scores[:, None]
        self.floor_ids = floor_ids[:, None]
        self.best_scores, self.best_ids = np.tile(self.floor_scores, k), np.tile(
            self.floor_ids, k
        )
        self.n_scored = 0

    def run(self, tree: Ball) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search the tree and return query ids, hit ids and scores for the hits that rank above their query's floor."""
        tiebreaker = count()
        all_queries = np.arange(len(self.ids))
        heap = [
            (0.0, next(tiebreaker), tree, all_queries, self._bounds(tree, all_queries))
        ]
        while heap:
            _, _, node, queries, bounds = heapq.heappop(heap)
            queries = queries[bounds >= self.best_scores[queries, -1]]
            if not len(queries):
                continue
            if not node.children:
                self._visit(node, queries)
            for child in node.children:
                bounds = self._bounds(child, queries)
                heapq.heappush(
                    heap, (-bounds.max(), next(tiebreaker), child, queries, bounds)
                )
        is_hit = (self.best_scores != self.floor_scores) | (
            self.best_ids != self.floor_ids
        )
        return (
            self.ids[np.nonzero(is_hit)[0]],
            self.best_ids[is_hit],
            self.best_scores[is_hit],
        )

    def _bounds(self, node: Ball, queries: np.ndarray) -> np.ndarray:
        return self.doubles[queries] @ node.centre + self.norms[queries] * node.radius

    def _visit(self, leaf: Ball, queries: np.ndarray) -> None:
        if (
            self.norms[queries].max() * (np.linalg.norm(leaf.centre) + leaf.radius)
            < _FLOAT64_EXACT_LIMIT
        ):
            scores = (self.doubles[queries] @ leaf.vectors.T.astype(float)).astype(
                np.int64
            )
        else:
            scores = self.vectors[queries] @ leaf.vectors.T
        self.n_scored += scores.size
        rows, columns = np.nonzero(scores >= self.best_scores[queries, -1:])
        query_indices = queries[rows]
        ids = leaf.ids[columns]
        scores = scores[rows, columns]
        is_better = (scores > self.best_scores[query_indices, -1]) | (
            ids < self.best_ids[query_indices, -1]
        )
        is_better &= ids != self.ids[query_indices]
        self._admit(query_indices[is_better], ids[is_better], scores[is_better])

    def _admit(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        updated_queries = np.unique(query_indices)
        k = self.best_ids.shape[1]
        query_indices = np.concatenate([query_indices, np.repeat(updated_queries, k)])
        ids = np.concatenate([ids, self.best_ids[updated_queries].ravel()])
        scores = np.concatenate([scores, self.best_scores[updated_queries].ravel()])
        order = np.lexsort((ids, -scores, query_indices))
        top_k_indices = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.best_ids[updated_queries], self.best_scores[updated_queries] = (
            ids[top_k_indices],
            scores[top_k_indices],
        )


def _find_farthest_vector(
    vectors: np.ndarray, point: np.ndarray
) -> tuple[np.ndarray, float]:
    offsets = vectors - point
    squared_distances = np.einsum("ij,ij->i", offsets, offsets)
    return vectors[squared_distances.argmax()].astype(float), float(
        np.sqrt(squared_distances.max())
    )
