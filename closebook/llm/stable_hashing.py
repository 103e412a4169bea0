"""Locality-sensitive hashing with 2-stable projections (Datar et al., 2004) and multi-probe search (Lv et al., 2007).

Each hash quantises a random projection into equal-width slots, and a vector's bucket in a table combines its slots
across that table's hashes. A neighbour outside the query's bucket most likely lies just across the slot boundaries
nearest to the query, so adjacent buckets are probed in order of the sum of squared distances to their boundaries.

Maximum inner product search reduces to nearest-neighbour search on the unit sphere (Neyshabur and Srebro, 2015):
stored vectors are divided by the maximum norm and given an extra component for unit norm, and queries are normalised.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

MAX_HASHES = 32

# Candidate slot widths, as multiples of the radius that contains most neighbours.
_BUCKET_WIDTHS = (2, 4, 8)
_MIN_DISTANCE = 1e-3
# Probing a bucket costs about as much as comparing this many vectors.
_VECTORS_PER_PROBE = 50
_PROBE_OFFSETS = np.array([0, -1, 1])


@dataclass(frozen=True)
class HashFamily:
    """An LSH family that probes up to ``probes`` buckets per table.

    ``directions`` has shape (hash, table, component); ``offsets`` and ``multipliers`` have shape (hash, table).
    """

    directions: np.ndarray
    offsets: np.ndarray
    multipliers: np.ndarray
    longest: float
    width: float = 1.0
    probes: int = 1

    @classmethod
    def draw(
        cls, dimensions: int, longest: float, tables: int, hashes: int, seed: int = 0
    ) -> "HashFamily":
        """Sample a family for vectors with norm up to ``longest``. With zero hashes, all vectors share one bucket."""
        rng = np.random.default_rng(seed)
        directions = rng.normal(size=(hashes, tables, dimensions + 1))
        offsets = rng.random((hashes, tables))
        return cls(
            directions,
            offsets,
            rng.integers(-(1 << 63), 1 << 63, (hashes, tables)) | 1,
            longest,
        )

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return self.directions.shape[2] - 1

    def undivided(self) -> "HashFamily":
        """Return a family with one table and one bucket, for exact brute-force search."""
        return self.draw(self.dimensions, self.longest, tables=1, hashes=0)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket of each stored vector in each table."""
        return _last(self._buckets_by_hashes(vectors))

    def probe_sequences(self, queries: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each query and table, most likely first."""
        return _last(self._probes_by_hashes(queries))

    def tuned(
        self,
        queries: np.ndarray,
        neighbours: list[np.ndarray],
        sample: np.ndarray,
        n_stored: int,
        recall: float,
    ) -> "HashFamily":
        """Return the family with the cheapest width, hash count and probe count that meets the target ``recall``.

        ``sample`` is drawn from the ``n_stored`` stored vectors and is used to estimate the number of candidates.
        Falls back to the single-bucket family if no configuration reaches the target within ``probes`` probes.
        """
        query_idx = np.repeat(np.arange(len(queries)), list(map(len, neighbours)))
        if not len(query_idx):
            return self.undivided()
        all_neighbours = np.concatenate(neighbours)
        distances = np.linalg.norm(
            self._lifted(all_neighbours) - _normalize_queries(queries)[query_idx],
            axis=1,
        )
        radius = max(np.quantile(distances, 0.9), _MIN_DISTANCE)
        configs = (
            config
            for width in _BUCKET_WIDTHS
            for config in replace(self, width=width * radius)._sufficient(
                queries, query_idx, all_neighbours, sample, n_stored, recall
            )
        )
        return min(
            configs, key=lambda config: config[0], default=(0, self.undivided())
        )[1]

    def _sufficient(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        neighbours: np.ndarray,
        sample: np.ndarray,
        n_stored: int,
        recall: float,
    ) -> Iterator[tuple[float, "HashFamily"]]:
        """Yield (cost per query, family) for increasing hash counts, using the fewest probes that meet ``recall``."""
        stages = zip(
            self._probes_by_hashes(queries),
            self._buckets_by_hashes(neighbours),
            self._buckets_by_hashes(sample),
        )
        next(stages)
        for hashes, (sequences, neighbour_buckets, sample_buckets) in enumerate(
            stages, 1
        ):
            hits = (sequences[query_idx] == neighbour_buckets[:, :, None]).any(axis=1)
            meets_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= recall
            if not meets_recall.any():
                return
            probes = int(meets_recall.argmax()) + 1
            sorted_buckets = np.sort(sample_buckets, axis=None)
            probed = sequences[:, :, :probes].ravel()
            collisions = (
                sorted_buckets.searchsorted(probed, "right")
                - sorted_buckets.searchsorted(probed)
            ).sum()
            cost = (
                collisions * n_stored / len(sample) + _VECTORS_PER_PROBE * len(probed)
            ) / len(queries)
            hash_params = {
                name: getattr(self, name)[:hashes]
                for name in ("directions", "offsets", "multipliers")
            }
            yield cost, replace(self, probes=probes, **hash_params)

    def _buckets_by_hashes(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield buckets of shape (vector, table) for each hash count, starting from zero."""
        buckets = np.tile(np.arange(self.directions.shape[1]), (len(vectors), 1))
        yield buckets
        for slots, _, multipliers in self._slots(self._lifted(vectors)):
            buckets = buckets + slots * multipliers
            yield buckets

    def _probes_by_hashes(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield probe sequences of shape (query, table, probe) for each hash count, starting from zero.

        Scores are additive across hashes, so the best perturbations extend the best ones from the previous step.
        """
        buckets = np.tile(np.arange(self.directions.shape[1]), (len(queries), 1))[
            :, :, None
        ]
        scores = np.zeros(buckets.shape)
        yield buckets
        for slots, fractions, multipliers in self._slots(_normalize_queries(queries)):
            boundary_distances = np.stack(
                [np.zeros_like(fractions), fractions, 1 - fractions], axis=-1
            )
            perturbed = (slots[:, :, None] + _PROBE_OFFSETS) * multipliers[:, None]
            scores = (
                scores[:, :, None] + np.square(boundary_distances)[..., None]
            ).reshape(*slots.shape, -1)
            buckets = (buckets[:, :, None] + perturbed[..., None]).reshape(scores.shape)
            best = scores.argsort(kind="stable")[..., : self.probes]
            scores = np.take_along_axis(scores, best, -1)
            buckets = np.take_along_axis(buckets, best, -1)
            yield buckets

    def _slots(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each hash, yield each point's slot per table, its fractional position in the slot, and the multipliers."""
        for directions, offsets, multipliers in zip(
            self.directions, self.offsets, self.multipliers
        ):
            slots, fractions = np.divmod(
                points @ directions.T / self.width + offsets, 1
            )
            yield slots.astype(np.int64), fractions, multipliers

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
        )


def _normalize_queries(queries: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            queries / np.linalg.norm(queries, axis=1, keepdims=True),
            np.zeros(len(queries)),
        ]
    )


def _last(stages: Iterator[np.ndarray]) -> np.ndarray:
    return deque(stages, maxlen=1)[0]
