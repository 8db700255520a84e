"""p-stable locality-sensitive hashing (Datar et al., 2004) with multi-probe bucket ordering (Lv et al., 2007)."""

from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class HashTables:
    """LSH tables that each map a vector to one slot ``floor((a . v + b) / width)`` per Gaussian direction ``a``.

    A bucket id is a random linear combination of the slots, so moving to an adjacent slot adds or subtracts that
    slot's coefficient. Tables with no directions have a single bucket.
    """

    directions: np.ndarray
    shifts: np.ndarray
    coefficients: np.ndarray
    origins: np.ndarray

    @classmethod
    def draw(
        cls, dimensions: int, n_tables: int, n_hashes: int, width: float, seed: int
    ) -> Self:
        """Generate random hash tables for unit vectors."""
        rng = np.random.default_rng(seed)
        coefficients = rng.integers(-(2**63), 2**63, (n_tables, n_hashes + 1))
        directions = rng.standard_normal((n_tables, n_hashes, dimensions)) / width
        return cls(
            directions,
            rng.random((n_tables, n_hashes)),
            coefficients[:, 1:],
            coefficients[:, 0],
        )

    def apart(self) -> list[Self]:
        """Split into one instance per table."""
        tables = zip(
            self.directions, self.shifts, self.coefficients, self.origins, strict=True
        )
        return [type(self)(*(np.array([field]) for field in table)) for table in tables]

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table."""
        return self._bucket(np.floor(self._positions(vectors)))

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return up to ``n_probes`` buckets per vector and table, those most likely to contain a near neighbour first.

        A neighbour's projection differs by Gaussian noise, so the log-odds of a perturbed bucket decrease with the sum
        of the squared distances to the slot boundaries crossed. These costs are additive, so keeping the best
        ``n_probes`` perturbations after each direction gives exactly the best overall.
        """
        projections = self._positions(vectors)
        slots = np.floor(projections)
        buckets = self._bucket(slots)[..., None]
        if n_probes == 1:
            return buckets
        costs = np.zeros(buckets.shape)
        for frac, coeff in zip(
            (projections - slots).transpose(2, 0, 1)[..., None],
            self.coefficients.T[..., None],
        ):
            costs = np.concatenate(
                [costs, costs + frac**2, costs + (1 - frac) ** 2], axis=-1
            )
            buckets = np.concatenate(
                [buckets, buckets - coeff, buckets + coeff], axis=-1
            )
            best_idx = np.argsort(costs, axis=-1, kind="stable")[..., :n_probes]
            costs = np.take_along_axis(costs, best_idx, -1)
            buckets = np.take_along_axis(buckets, best_idx, -1)
        return buckets

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.einsum("nd,thd->nth", unit_vectors, self.directions) + self.shifts

    def _bucket(self, slots: np.ndarray) -> np.ndarray:
        return self.origins + (slots.astype(np.int64) * self.coefficients).sum(axis=-1)
