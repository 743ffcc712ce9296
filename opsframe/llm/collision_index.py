"""Maximum inner product search over one block of vectors, using query-aware LSH with collision counting.

Vectors are scaled and augmented with an extra dimension so that they lie on the unit sphere, where maximizing the
inner product is equivalent to minimizing distance. Each hash table sorts the vectors by one random projection. A
vector collides with a query in a table if it falls in the window centred on the query's projection. Vectors that
collide in enough tables become candidates and are verified exactly. The windows expand with the search radius (virtual
rehashing) until the neighbours found lie within that radius. This is QALSH, by Huang et al. (VLDB 2015).
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from opsframe.llm.arrays import downcast_unsigned

# Window half-width as a multiple of the search radius. Collisions discriminate between distances best near this value.
_HALF_WIDTH = 1.5
_SMALLEST_RADIUS, _DIAMETER = 1 / 256, 2.0
_PILOT_VECTORS = 16


@dataclass(frozen=True)
class LshConfig:
    """LSH search parameters. `miss_rate` bounds the probability that a vector within the search radius is not verified."""

    tables: int = 64
    miss_rate: float = 0.01
    growth: float = 2.0
    seed: int = 0

    def __post_init__(self):
        if self.tables < 1 or not 0 < self.miss_rate < 1 or self.growth <= 1:
            raise ValueError(
                "hashing needs a table, a miss rate between 0 and 1 and a growth above 1"
            )

    def threshold(self, dimension: int) -> int:
        """Return the minimum collision count for a vector to become a candidate.

        A vector's squared projections onto an orthogonal basis have a fixed sum, so its collision count has lower
        variance than it would with independent tables.
        """
        collision_prob = 2 * NormalDist().cdf(_HALF_WIDTH) - 1
        correction = _HALF_WIDTH * NormalDist().pdf(_HALF_WIDTH)
        variance = collision_prob * (1 - collision_prob) - 2 * correction**2 * min(
            1, self.tables / dimension
        )
        collision_dist = NormalDist(
            self.tables * collision_prob, math.sqrt(self.tables * variance)
        )
        return min(
            self.tables, max(0, math.ceil(collision_dist.inv_cdf(self.miss_rate)))
        )


class CollisionIndex:
    """LSH index over vectors with similar norms.

    `counted` tracks the number of table entries scanned, and `verified` the number of candidates verified.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: LshConfig):
        self._ids = ids
        self._vectors = vectors
        self._hashing = config
        unit_vectors, norms = normalize_vectors(vectors)
        self._longest = float(norms.max())
        relative_norms = norms / self._longest
        self._scaled = unit_vectors * relative_norms[:, None]
        self._rounded = self._scaled.astype(np.float32)
        directions = _directions(config, vectors.shape[1] + 1)
        self._directions = directions[:, :-1]
        self._threshold = config.threshold(directions.shape[1])
        projections = self._directions @ self._scaled.T + np.outer(
            directions[:, -1], np.sqrt(1 - np.square(relative_norms))
        )
        order = np.argsort(projections, axis=1)
        # Concatenate the tables into one sorted array, offsetting each so that no window overlaps the next table.
        self._shifts = (
            np.arange(config.tables)
            * 2
            * (np.linalg.norm(directions[0]) + _HALF_WIDTH * _DIAMETER)
        )
        self._sorted = (
            np.take_along_axis(projections, order, axis=1) + self._shifts[:, None]
        ).ravel()
        self._rows = downcast_unsigned(order).ravel()
        self._borders = np.arange(config.tables + 1) * len(ids)
        self.counted = self.verified = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | float = -math.inf,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each query's top `k` IDs and scores, highest first, skipping matches below its minimum score."""
        radius = self._usual_radius(k)
        query_args = zip(
            query_ids,
            queries,
            *normalize_vectors(queries),
            np.broadcast_to(min_scores, len(queries)).tolist()
        )
        return [self._search_one(*args, k, radius) for args in query_args]

    def _search_one(
        self,
        query_id: int,
        query: np.ndarray,
        unit_query: np.ndarray,
        norm: float,
        min_score: float,
        k: int,
        radius: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        centres = self._directions @ unit_query + self._shifts
        windows = (self._sorted.searchsorted(centres),) * 2
        collisions, is_seen = 0, self._ids == query_id
        top_rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        required_radius = _inner_product_to_distance(
            min_score / float(norm) / self._longest
        )
        radius = max(min(radius, required_radius), _SMALLEST_RADIUS)
        while True:
            is_candidate = ~is_seen
            if radius < _DIAMETER:
                windows, collisions = self._widen(
                    windows, collisions, centres, _HALF_WIDTH * radius
                )
                is_candidate &= collisions >= self._threshold
            is_seen |= is_candidate
            top_rows, scores = self._rank(
                query,
                self._verify(unit_query, np.flatnonzero(is_candidate), k),
                top_rows,
                scores,
                k,
            )
            if len(top_rows) == k:
                required_radius = min(
                    required_radius,
                    _inner_product_to_distance(self._scaled[top_rows[-1]] @ unit_query),
                )
            if required_radius <= radius:
                meets_min_score = ~(scores < min_score)
                return self._ids[top_rows[meets_min_score]], scores[meets_min_score]
            radius = min(required_radius, radius * self._hashing.growth)

    def _usual_radius(self, k: int) -> float:
        """Estimate the initial search radius by using a sample of the indexed vectors as queries."""
        sample_queries, _ = normalize_vectors(
            self._vectors[:: math.ceil(len(self._ids) / _PILOT_VECTORS)]
        )
        kth = max(0, len(self._ids) - 1 - k)
        return _inner_product_to_distance(
            np.median(
                np.partition(sample_queries @ self._scaled.T, kth, axis=1)[:, kth]
            )
        )

    def _widen(
        self,
        windows: tuple[np.ndarray, np.ndarray],
        collisions: np.ndarray | int,
        centres: np.ndarray,
        half_width: float,
    ) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        """Expand each table's window and update the collision counts from only the newly covered entries.

        If fewer entries remain outside the windows than were added, count those as misses instead, which is cheaper.
        """
        lows = self._sorted.searchsorted(centres - half_width)
        highs = self._sorted.searchsorted(centres + half_width)
        added_ranges = np.concatenate([lows, windows[1]]), np.concatenate(
            [windows[0], highs]
        )
        outside_ranges = np.concatenate([self._borders[:-1], highs]), np.concatenate(
            [lows, self._borders[1:]]
        )
        if np.sum(added_ranges[1] - added_ranges[0]) <= np.sum(
            outside_ranges[1] - outside_ranges[0]
        ):
            return (lows, highs), collisions + self._tally(*added_ranges)
        return (lows, highs), self._hashing.tables - self._tally(*outside_ranges)

    def _tally(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        entries = np.concatenate(
            [
                self._rows[start:stop]
                for start, stop in zip(starts.tolist(), stops.tolist())
            ]
        )
        self.counted += len(entries)
        return np.bincount(entries, minlength=len(self._ids))

    def _verify(
        self, unit_query: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the top `k` candidates by float32 score, plus any within rounding error of the cutoff."""
        self.verified += len(candidates)
        if len(candidates) <= k:
            return candidates
        scores = self._rounded.take(candidates, axis=0) @ unit_query.astype(np.float32)
        return candidates[
            scores
            >= np.partition(scores, -k)[-k]
            - 2 * (len(unit_query) + 2) * np.finfo(np.float32).eps
        ]

    def _rank(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        # Unlike matrix multiplication, this sums every row in the same order, so identical vectors get identical scores.
        scores = np.concatenate(
            [scores, (self._vectors[candidates] * query).sum(axis=1)]
        )
        rows = np.concatenate([rows, candidates])
        order = np.lexsort((self._ids[rows], -scores))[:k]
        return rows[order], scores[order]


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vector and L2 norm of each row, avoiding overflow and underflow. Rows must be nonzero."""
    max_abs = np.abs(vectors).max(axis=1)
    scaled = vectors / max_abs[:, None]
    norms = np.linalg.norm(scaled, axis=1)
    return (
        scaled / norms[:, None],
        np.minimum(max_abs, np.finfo(float).max / 2 / norms) * norms,
    )


def _directions(config: LshConfig, dimension: int) -> np.ndarray:
    """Generate random projection directions, scaled to the typical norm of a Gaussian vector.

    Orthogonalizing them reduces the variance of the collision counts.
    """
    rng = np.random.default_rng(config.seed)
    shape = dimension, min(dimension, config.tables)
    bases = [
        np.linalg.qr(rng.standard_normal(shape))[0].T
        for _ in range(math.ceil(config.tables / dimension))
    ]
    return np.vstack(bases)[: config.tables] * math.sqrt(dimension)


def _inner_product_to_distance(inner_product: float) -> float:
    """Convert the inner product of two unit vectors to their Euclidean distance."""
    return min(_DIAMETER, math.sqrt(max(0, 2 - 2 * inner_product)))
