"""NumPy helpers shared by the block-based operators."""

import numpy as np


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", points, points)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with one matrix product. Fast, but subject to rounding error."""
    result = left @ (-2 * right.T)
    result += squared_norms(left)[:, None]
    result += squared_norms(right)
    return np.maximum(result, 0, out=result)


def exact_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances to a small set of centres by subtraction, so identical rows give exactly 0."""
    return np.sqrt(
        np.stack([squared_norms(points - centre) for centre in centres], axis=1)
    )


def row_product(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``rows @ weights``. Unlike BLAS, equal rows give bitwise-identical results regardless of position."""
    return np.einsum(
        "ij,j...->i...", np.ascontiguousarray(rows), np.ascontiguousarray(weights)
    )


def sums_by_index(index: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of a matrix grouped by ``index``, whose values range from 0 to ``n_groups - 1``."""
    n_columns = rows.shape[1]
    flat_indices = (index[:, None] * n_columns + np.arange(n_columns)).ravel()
    return np.bincount(flat_indices, rows.ravel(), n_groups * n_columns).reshape(
        n_groups, n_columns
    )


def rank_within_runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run of equal keys in a sorted array."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to log probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    return np.exp(log_softmax(logits))


def with_intercept(points: np.ndarray) -> np.ndarray:
    """Prepend an intercept column of ones."""
    return np.column_stack([np.ones(len(points)), points])


def mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and population covariance from the Gram matrix of data with a leading intercept column."""
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def hashed_uniform(keys: np.ndarray, stream: int | np.ndarray) -> np.ndarray:
    """Return uniform values in [0, 1) that depend only on the 64-bit key and the stream number (SplitMix64)."""
    increment = (np.atleast_1d(stream).astype(np.uint64) + np.uint64(1)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    bits = keys.astype(np.uint64) + increment
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((bits ^ (bits >> np.uint64(31))) >> np.uint64(11)) / float(2**53)
