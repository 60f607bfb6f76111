"""Isolation forest (Liu, Ting and Zhou 2008)."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.seeded import uniform
from sluicebox.operators.blocks import Block, map_groups, numpy_column, to_block
from sluicebox.operators.ordering import top_k_per_group
from sluicebox.runtime import DEFAULT_SEED, repartition_by_keys

_TREE_SCHEMA = (
    "tree_no int, feature array<int>, cut array<double>, length array<double>"
)


def isolation_scores(
    points: DataFrame,
    n_trees: int = 99,
    max_samples: int = 256,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add an anomaly ``score`` from 0 to 1. Points isolated by fewer random splits score higher.

    Trees are built in parallel, each on a small sample, and the collected forest then scores every point.
    """
    n_points = points.count()
    n_samples = min(max_samples, n_points)
    max_depth = math.ceil(math.log2(max(n_samples, 2)))
    replicated = points.select(
        "id", "vector", F.explode(F.sequence(F.lit(1), F.lit(n_trees))).alias("tree_no")
    )
    # Each tree samples the rows with the lowest draws. Drop draws above about twice the expected cutoff before sorting.
    candidates = replicated.withColumn("draw", uniform(seed, "id", "tree_no")).filter(
        F.col("draw") * n_points < 2 * n_samples + 100
    )
    samples = top_k_per_group(candidates, ["tree_no"], ["draw", "id"], n_samples)
    samples = repartition_by_keys(samples, "tree_no")
    trees = map_groups(
        samples,
        ["tree_no"],
        lambda sample: _build_isolation_tree(sample, max_depth, seed),
        _TREE_SCHEMA,
    )
    forest = to_block(trees.toArrow().sort_by("tree_no"))

    def score(vectors: np.ndarray) -> np.ndarray:
        row_idx = np.arange(len(vectors))
        total_length = np.zeros(len(vectors))
        for features, thresholds, path_lengths in zip(
            forest["feature"], forest["cut"], forest["length"]
        ):
            node = np.ones(len(vectors), int)
            for _ in range(max_depth):
                node = 2 * node + (vectors[row_idx, features[node]] > thresholds[node])
            total_length += path_lengths[node - 2**max_depth]
        return (
            2 ** (-total_length / n_trees / _expected_path_length(n_samples))
            if n_samples > 1
            else total_length + 0.5
        )

    return points.withColumn("score", numpy_column(score, "double", "vector"))


def _expected_path_length(n: int) -> float:
    """Return the expected number of additional splits needed to isolate one of n points."""
    return (
        2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
        if n > 2
        else max(n - 1, 0)
    )


def _build_isolation_tree(sample: Block, max_depth: int, seed: int) -> Block:
    """Build an isolation tree, stored as a complete binary tree in heap order.

    Below an early leaf, all rows go left until they reach the bottom-level slot that stores the leaf's path length.
    """
    rng = np.random.default_rng([seed, sample["tree_no"][0]])
    features = np.zeros(2**max_depth, int)
    thresholds = np.full(2**max_depth, np.inf)
    path_lengths = np.zeros(2**max_depth)
    stack = [(1, 0, sample["vector"])]
    while stack:
        node, depth, vectors = stack.pop()
        low = vectors.min(axis=0)
        high = vectors.max(axis=0)
        if depth == max_depth or (low == high).all():
            path_lengths[(node << (max_depth - depth)) - 2**max_depth] = (
                depth + _expected_path_length(len(vectors))
            )
            continue
        i = features[node] = rng.choice(np.flatnonzero(low < high))
        thresholds[node] = min(
            rng.uniform(low[i], high[i]), np.nextafter(high[i], low[i])
        )
        right_mask = vectors[:, i] > thresholds[node]
        stack += [
            (2 * node, depth + 1, vectors[~right_mask]),
            (2 * node + 1, depth + 1, vectors[right_mask]),
        ]
    return {
        "tree_no": sample["tree_no"][:1],
        "feature": features[None],
        "cut": thresholds[None],
        "length": path_lengths[None],
    }
