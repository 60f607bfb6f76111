"""k-means that trains multiple restarts and values of k together, with one shared scan per iteration.

Choosing k from 18 values with 20 restarts each requires 360 fits. Running them sequentially in MLlib would scan
the data several thousand times; here the number of scans equals that of the slowest single fit.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import squared_distance
from sluicebox.operators.blocks import Block, TrainingRows, numpy_column, take
from sluicebox.operators.dense import (
    exact_distances,
    hashed_uniform,
    squared_distances,
    with_intercept,
)
from sluicebox.operators.joins import with_totals
from sluicebox.runtime import DEFAULT_SEED

SEEDING_ROUNDS = 4
SEEDING_TRIALS = 3
CANDIDATES_PER_ROUND = 200


@dataclass
class KMeans:
    """Model for one restart. Points are assigned to the nearest of ``centres``; ``means`` holds the cluster means."""

    centres: np.ndarray
    means: np.ndarray
    cost: float = math.inf
    mean_distance: float = math.inf
    gain: float = math.inf

    def cluster(self, vector: str = "vector") -> Column:
        """Return each point's zero-based cluster index."""
        return predict_clusters([self], vector)[0]

    def distance_to_mean(self, cluster: Column, vector: str = "vector") -> Column:
        """Return the distance from each point to the mean of the given cluster."""
        means = F.from_json(F.lit(str(self.means.tolist())), "array<array<double>>")
        return F.sqrt(squared_distance(F.col(vector), means[cluster]))


def predict_clusters(models: Sequence[KMeans], vector: str = "vector") -> Column:
    """Return an array column with each point's cluster index under each model."""

    def assign(points: np.ndarray) -> np.ndarray:
        return np.stack(
            [exact_distances(points, model.centres).argmin(axis=1) for model in models],
            axis=1,
        )

    return numpy_column(assign, "array<int>", vector)


def fit_kmeans(
    rows: TrainingRows, ks: Sequence[int], n_starts: int = 20, seed: int = DEFAULT_SEED
) -> list[KMeans]:
    """Return the lowest-cost model for each k, with k capped at the number of distinct points."""
    return [
        min(models, key=lambda model: model.cost)
        for models in run_kmeans_restarts(rows, ks, n_starts, seed)
    ]


def run_kmeans_restarts(
    rows: TrainingRows,
    ks: Sequence[int],
    n_starts: int,
    seed: int,
    tolerance: float = 1e-4,
) -> list[list[KMeans]]:
    """Run Lloyd's algorithm with k-means++ initialisation and return all restarts for each k.

    Each restart stops once its relative cost reduction in an iteration is at most ``tolerance``.
    """
    candidates, weights = _sample_seed_candidates(rows, max(ks), seed)
    models_per_k = []
    for k in ks:
        rng = np.random.default_rng([seed, k])
        initial_centres = [
            _choose_initial_centres(candidates, weights, k, rng)
            for _ in range(n_starts)
        ]
        models_per_k.append([KMeans(centres, centres) for centres in initial_centres])

    active_models = [model for models in models_per_k for model in models]
    while active_models:
        _run_lloyd_step(rows, active_models, candidates)
        active_models = [
            model for model in active_models if model.gain > tolerance * model.cost
        ]
    return models_per_k


def with_chord_distance(curve: DataFrame, x: str, y: str) -> DataFrame:
    """Add ``chord_distance``, the perpendicular distance from each point to the line through the curve's endpoints."""
    with_endpoints = with_totals(
        curve, x0=F.min(x), y0=F.min_by(y, x), x1=F.max(x), y1=F.max_by(y, x)
    )
    dx = F.col("x1") - F.col("x0")
    dy = F.col("y1") - F.col("y0")
    area = F.abs(dy * (F.col(x) - F.col("x0")) - dx * (F.col(y) - F.col("y0")))
    distance = F.coalesce(F.try_divide(area, F.hypot(dx, dy)), F.lit(0.0))
    return with_endpoints.select(*curve.columns, distance.alias("chord_distance"))


def _select_lowest_keys(*draws: Block) -> Block:
    combined = {
        name: np.concatenate([draw[name] for draw in draws])
        for name in ("key", "vector")
    }
    return take(combined, np.argsort(combined["key"])[:CANDIDATES_PER_ROUND])


def _sample_seed_candidates(
    rows: TrainingRows, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample distinct candidate centres and count the points nearest to each (k-means||; Bahmani et al. 2012).

    Each round samples from all rows, weighted by squared distance to the existing candidates, so even a very small
    outlying cluster is represented.
    """

    def sample_round(
        round_index: int, existing: np.ndarray | None = None
    ) -> np.ndarray:
        def sample_block(block: Block) -> Block:
            sampling_weights = (
                1.0
                if existing is None
                else squared_distances(block["vector"], existing).min(axis=1) + 1e-300
            )
            return _select_lowest_keys(
                {
                    **block,
                    "key": -np.log1p(
                        -hashed_uniform(block["id"], (seed << 16) + round_index)
                    )
                    / sampling_weights,
                }
            )

        return rows.sum(sample_block, add=_select_lowest_keys)["vector"]

    def count_assignments(block: Block) -> np.ndarray:
        return np.bincount(
            squared_distances(block["vector"], candidates).argmin(axis=1),
            minlength=len(candidates),
        )

    candidates, previous_count = np.unique(sample_round(0), axis=0), 0
    for round_index in itertools.count(1):
        if len(candidates) == previous_count or (
            round_index >= SEEDING_ROUNDS and len(candidates) >= k
        ):
            return candidates, rows.sum(count_assignments).astype(float)
        candidates, previous_count = np.unique(
            np.vstack([candidates, sample_round(round_index, candidates)]), axis=0
        ), len(candidates)


def _choose_initial_centres(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Cluster the weighted candidates a few times and return the best centres, to reduce scans of the full data."""

    def run_local_lloyd(centres: np.ndarray) -> tuple[float, np.ndarray]:
        cost = math.inf
        while True:
            sq_distances = squared_distances(centres, candidates)
            membership = (
                sq_distances.argmin(axis=0) == np.arange(k)[:, None]
            ) * weights
            previous_cost = cost
            cost = sq_distances.min(axis=0) @ weights
            if cost >= previous_cost or not membership.any(axis=1).all():
                return cost, centres
            centres = membership @ candidates / membership.sum(axis=1, keepdims=True)

    if len(candidates) <= k:
        return candidates
    trials = [
        run_local_lloyd(_greedy_kmeans_plus_plus(candidates, weights, k, rng))
        for _ in range(SEEDING_TRIALS)
    ]
    return min(trials, key=lambda trial: trial[0])[1]


def _greedy_kmeans_plus_plus(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select k centres from distinct, weighted points with greedy k-means++ (Arthur and Vassilvitskii 2007)."""
    selected = [rng.choice(len(candidates), p=weights / weights.sum())]
    min_sq_distances = squared_distances(candidates[selected], candidates)[0]
    while len(selected) < k:
        sampling_weights = weights * min_sq_distances + np.finfo(float).tiny
        sampling_weights[selected] = 0
        trials = rng.choice(
            len(candidates),
            2 + int(math.log(k)),
            p=sampling_weights / sampling_weights.sum(),
        )
        trial_sq_distances = np.minimum(
            min_sq_distances, squared_distances(candidates[trials], candidates)
        )
        best = (trial_sq_distances @ weights).argmin()
        selected.append(trials[best])
        min_sq_distances = trial_sq_distances[best]
    return candidates[selected]


def _run_lloyd_step(
    rows: TrainingRows, models: Sequence[KMeans], candidates: np.ndarray
) -> None:
    all_centres = [model.means for model in models]

    def compute_statistics(block: Block) -> list:
        augmented = with_intercept(block["vector"])
        results = []
        for centres in all_centres:
            sq_distances = squared_distances(centres, block["vector"])
            membership = sq_distances.argmin(axis=0) == np.arange(len(centres))[:, None]
            min_sq_distances = sq_distances.min(axis=0)
            results.append(
                (
                    membership.astype(float) @ augmented,
                    min_sq_distances.sum(),
                    np.sqrt(min_sq_distances).sum(),
                )
            )
        return results

    for model, (sums, cost, total_distance) in zip(
        models, rows.sum(compute_statistics)
    ):
        model.centres, model.means = model.means, sums[:, 1:] / np.maximum(
            sums[:, :1], 1
        )
        model.gain, model.cost, model.mean_distance = (
            model.cost - cost,
            float(cost),
            float(total_distance) / rows.count,
        )
        is_nonempty = sums[:, 0] > 0
        for empty_cluster in np.flatnonzero(~is_nonempty) if model.gain > 0 else ():
            model.means[empty_cluster] = candidates[
                exact_distances(candidates, model.means[is_nonempty])
                .min(axis=1)
                .argmax()
            ]
            model.gain, is_nonempty[empty_cluster] = math.inf, True
