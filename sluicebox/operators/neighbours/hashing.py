"""Random-projection LSH (Charikar 2002) with multi-probe ordering (Lv, Josephson, Wang, Charikar and Li 2007)."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

PROBES_PER_BATCH = 2**14


@dataclass(frozen=True)
class HyperplaneLSH:
    """A set of hash tables that bucket vectors by which side of each hyperplane through ``centre`` they fall on.

    Each table's ``normals`` are orthonormal, so a vector's squared distance to another bucket is exactly the sum of
    its squared distances to the separating hyperplanes. This is used both to rank buckets and to prune distant ones.
    """

    centre: np.ndarray
    normals: np.ndarray

    @classmethod
    def draw(cls, centre: np.ndarray, n_tables: int, n_bits: int, seed: int) -> Self:
        """Sample random hyperplanes. Each table has at most one per dimension."""
        gaussian = np.random.default_rng(seed).standard_normal(
            (n_tables, len(centre), min(n_bits, len(centre)))
        )
        return cls(centre, np.linalg.qr(gaussian).Q.transpose(0, 2, 1))

    @property
    def n_bits(self) -> int:
        """The number of hyperplanes per table."""
        return self.normals.shape[1]

    def buckets(self, vectors: np.ndarray, n_visits: int = 1) -> np.ndarray:
        """Return each vector's ``n_visits`` nearest buckets in every table. Bucket IDs are unique across tables."""
        base_buckets, plane_sq_dists = self._locate(vectors)
        buckets = base_buckets[..., None]
        bucket_sq_dists = np.zeros((*base_buckets.shape, 1))
        for bit in range(self.n_bits if n_visits > 1 else 0):
            buckets = np.concatenate([buckets, buckets ^ 1 << bit], axis=2)
            bucket_sq_dists = np.concatenate(
                [bucket_sq_dists, bucket_sq_dists + plane_sq_dists[..., bit, None]],
                axis=2,
            )
            nearest = bucket_sq_dists.argsort(axis=2, stable=True)[..., :n_visits]
            buckets = np.take_along_axis(buckets, nearest, 2)
            bucket_sq_dists = np.take_along_axis(bucket_sq_dists, nearest, 2)
        return buckets.reshape(len(vectors), -1)

    def buckets_within(
        self, vectors: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (row indices, bucket IDs) for the first table's buckets within each row's radius."""
        base_buckets, plane_sq_dists = (
            values[:, 0] for values in self._locate(vectors)
        )
        stack = [
            (0, np.arange(len(vectors)), base_buckets, radii**2 * (1 + 1e-9) + 1e-18)
        ]
        while stack:
            bit, rows, buckets, budget = stack.pop()
            if len(rows) > PROBES_PER_BATCH:
                stack += zip(
                    [bit, bit],
                    *(np.array_split(values, 2) for values in (rows, buckets, budget))
                )
            elif bit == self.n_bits:
                yield rows, buckets
            else:
                remaining = budget - plane_sq_dists[rows, bit]
                flipped = (
                    rows[remaining >= 0],
                    buckets[remaining >= 0] ^ 1 << bit,
                    remaining[remaining >= 0],
                )
                stack.append(
                    (bit + 1, *map(np.append, (rows, buckets, budget), flipped))
                )

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket ID and the squared distance to each hyperplane, per vector and table."""
        projections = np.einsum("vd,tbd->vtb", vectors - self.centre, self.normals)
        table_offsets = np.arange(len(self.normals)) << self.n_bits
        return (
            table_offsets + (projections > 0) @ (1 << np.arange(self.n_bits)),
            projections**2,
        )
