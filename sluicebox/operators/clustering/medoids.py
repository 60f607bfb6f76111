"""k-medoids clustering: select data points that minimise the total distance from each point to its nearest medoid."""

import itertools
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.blocks import (
    Block,
    TrainingRows,
    map_blocks,
    numpy_column,
    take,
    to_block,
)
from sluicebox.operators.clustering.kmeans import fit_kmeans
from sluicebox.operators.dense import exact_distances, squared_distances
from sluicebox.operators.neighbours.tiling import distinct_points
from sluicebox.operators.ordering import top_k_per_group
from sluicebox.operators.sampling import sample_rows
from sluicebox.runtime import DEFAULT_SEED, frees_scratch, materialize


@frees_scratch
def fit_medoids(
    points: DataFrame,
    k: int,
    n_candidates: int = 1000,
    tolerance: float = 1e-4,
    seed: int = DEFAULT_SEED,
) -> tuple[Block, float]:
    """Return k distinct medoids (ids and vectors, sorted by id) and the relative gain of the best remaining swap.

    The search is initialised near the k-means centres. Each pass evaluates every medoid-candidate swap on the full
    dataset (Schubert and Rousseeuw 2019). Half of the candidates are the points nearest to the medoids and half are
    sampled at random. Candidates are resampled until no swap reduces the total distance by more than the fraction
    ``tolerance``.
    """
    unique_points = materialize(distinct_points(points).select("id", "vector"))
    with TrainingRows(points) as rows:
        (kmeans_model,) = fit_kmeans(rows, [k], n_starts=5, seed=seed)
        anchors = kmeans_model.means
        for round_index in itertools.count():
            candidates = _sample_medoid_candidates(
                unique_points, anchors, n_candidates, seed + round_index
            )
            medoid_indices, relative_gain = _run_medoid_swaps(
                rows,
                candidates["vector"],
                _match_anchors_to_candidates(candidates, anchors),
                tolerance,
            )
            medoids = take(candidates, np.sort(medoid_indices))
            if np.array_equal(medoids["vector"], anchors):
                return medoids, relative_gain
            anchors = medoids["vector"]


def assign_to_medoids(points: DataFrame, medoids: Block) -> DataFrame:
    """Return ``(id, medoid_id, distance)`` for each point's nearest medoid, breaking ties by smallest medoid id."""

    def assign(block: Block) -> Block:
        distances = exact_distances(block["vector"], medoids["vector"])
        return {
            **block,
            "medoid_id": medoids["id"][distances.argmin(axis=1)],
            "distance": distances.min(axis=1),
        }

    return map_blocks(points, assign, "id long, medoid_id long, distance double")


def _sample_medoid_candidates(
    unique_points: DataFrame, anchors: np.ndarray, n_candidates: int, seed: int
) -> Block:
    distances = numpy_column(
        lambda vectors: exact_distances(vectors, anchors), "array<double>", "vector"
    )
    anchor_distances = unique_points.select(
        "id", F.posexplode(distances).alias("anchor", "distance")
    )
    nearest = top_k_per_group(
        anchor_distances,
        ["anchor"],
        ["distance", "id"],
        max(n_candidates // 2 // len(anchors), len(anchors)),
    )
    sampled_ids = sample_rows(unique_points, "id", n_candidates // 2, seed).select("id")
    return to_block(
        unique_points.join(nearest.select("id").union(sampled_ids), "id", "left_semi")
        .toArrow()
        .sort_by("id")
    )


def _match_anchors_to_candidates(candidates: Block, anchors: np.ndarray) -> list[int]:
    """Greedily match each anchor to its nearest unused candidate and return the candidate indices."""
    matched_indices = []
    for distances in exact_distances(candidates["vector"], anchors).T:
        distances[matched_indices] = np.inf
        matched_indices.append(int(distances.argmin()))
    return matched_indices


def _run_medoid_swaps(
    rows: TrainingRows,
    candidates: np.ndarray,
    medoid_indices: list[int],
    tolerance: float,
) -> tuple[list[int], float]:
    """Repeatedly apply the best single swap until its relative cost reduction is at most ``tolerance``.

    Returns the medoid indices and the relative gain of the best remaining swap.
    """

    def compute_swap_costs(block: Block) -> tuple[float, np.ndarray]:
        distances = np.sqrt(squared_distances(block["vector"], candidates))
        medoid_distances = distances[:, medoid_indices]
        leave_one_out_distances = [
            np.delete(medoid_distances, i, axis=1).min(axis=1, initial=math.inf)
            for i in range(len(medoid_indices))
        ]
        block_costs = [
            np.minimum(distances, min_distances[:, None]).sum(axis=0)
            for min_distances in leave_one_out_distances
        ]
        return medoid_distances.min(axis=1).sum(), np.array(block_costs)

    while True:
        current_cost, swap_costs = rows.sum(compute_swap_costs)
        swap_out, swap_in = np.unravel_index(swap_costs.argmin(), swap_costs.shape)
        relative_gain = (
            max(float(1 - swap_costs[swap_out, swap_in] / current_cost), 0.0)
            if current_cost
            else 0.0
        )
        if relative_gain <= tolerance:
            return medoid_indices, relative_gain
        medoid_indices[swap_out] = int(swap_in)
