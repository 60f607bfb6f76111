"""Kernel change point detection (Arlot, Celisse and Harchaoui 2019) for large numbers of short time series."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.blocks import Block, flat_map_blocks
from sluicebox.operators.ordering import row_numbers
from sluicebox.runtime import repartition_by_keys, materialize

MAX_PERIODS = 5000
KERNEL_CELLS = 1_000_000
TIE_TOLERANCE = 1e-9


def change_points(
    values: DataFrame,
    key: str,
    period: str,
    penalty: float = 4.0,
    stride: int = 5,
    min_length: int = 2,
) -> DataFrame:
    """Detect change points in each series of ``(key, period, value)`` rows.

    Returns the key, ``position``, period and the segment means before and after each change point.

    Each series spans all periods present in any series, with missing values filled with 0. The segmentation exactly
    minimises the RBF cost plus a per-segment penalty, with segment starts restricted to multiples of ``stride``.
    Ties are broken by fewest segments, then by earliest starts.
    """
    period_index = materialize(
        row_numbers(values.select(period).distinct(), [period], "position", start=0)
    )
    if (n_periods := period_index.count()) > MAX_PERIODS:
        raise ValueError(
            f"{n_periods} periods exceed {MAX_PERIODS}; use longer periods"
        )
    period_index = F.broadcast(
        period_index.withColumn("position", F.col("position").cast("int"))
    )
    entries = F.map_from_entries(
        F.collect_list(F.struct("position", F.col("value").cast("double")))
    )
    series = repartition_by_keys(values.join(period_index, period), key).groupBy(key)

    def detect_in_block(block: Block) -> Iterator[Block]:
        matrix = block["entries"].dense(n_periods)
        breakpoints = np.array([*range(0, n_periods, stride), n_periods])
        n_batches = min(len(matrix), math.ceil(matrix.size * n_periods / KERNEL_CELLS))
        for rows in np.array_split(np.arange(len(matrix)), n_batches):
            successors = _optimal_next_breakpoints(
                _segment_costs(matrix[rows], breakpoints, min_length) + penalty
            )
            shifts = [
                (block[key][r], *shift)
                for r, row_successors in zip(rows, successors)
                for shift in _iter_mean_shifts(matrix[r], breakpoints, row_successors)
            ]
            if shifts:
                yield dict(
                    zip(
                        (key, "position", "mean_before", "mean_after"),
                        map(list, zip(*shifts)),
                    )
                )

    schema = f"{values.select(key).schema.toDDL()}, position int, mean_before double, mean_after double"
    detected = flat_map_blocks(
        series.agg(entries.alias("entries")).filter(F.lit(n_periods > stride)),
        detect_in_block,
        schema,
    )
    return detected.join(period_index, "position").select(
        key, "position", period, "mean_before", "mean_after"
    )


def _segment_costs(
    series: np.ndarray, breakpoints: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the segment cost per series and pair of breakpoints; segments below ``min_length`` cost infinity."""
    sq_distances = (series[:, :, None] - series[:, None, :]) ** 2
    bandwidth = np.median(sq_distances[:, *np.triu_indices(series.shape[1], 1)], axis=1)
    kernel = np.exp(
        -(sq_distances / np.where(bandwidth > 0, bandwidth, 1)[:, None, None]).clip(
            0.01, 100
        )
    )
    kernel[:, *np.diag_indices(series.shape[1])] = 1
    tile_sums = np.add.reduceat(
        np.add.reduceat(kernel, breakpoints[:-1], axis=2), breakpoints[:-1], axis=1
    )
    prefix_sums = np.pad(
        tile_sums.cumsum(axis=1).cumsum(axis=2), ((0, 0), (1, 0), (1, 0))
    )
    diagonal = prefix_sums.diagonal(axis1=1, axis2=2)
    segment_sums = diagonal[:, :, None] + diagonal[:, None, :] - 2 * prefix_sums
    lengths = breakpoints - breakpoints[:, None]
    return np.where(
        lengths >= min_length, lengths - segment_sums / np.maximum(lengths, 1), np.inf
    )


def _optimal_next_breakpoints(costs: np.ndarray) -> np.ndarray:
    """For each series and breakpoint, return the next breakpoint index in the optimal segmentation of the suffix."""
    n_series, n_breakpoints, _ = costs.shape
    total_costs, segment_counts = np.zeros((2, n_series, n_breakpoints))
    successors = np.zeros((n_series, n_breakpoints), int)
    rows = np.arange(n_series)
    for start in reversed(range(n_breakpoints - 1)):
        candidate_costs = costs[:, start] + total_costs
        best = np.where(
            candidate_costs
            <= candidate_costs.min(axis=1, keepdims=True) + TIE_TOLERANCE,
            segment_counts,
            np.inf,
        ).argmin(axis=1)
        total_costs[:, start], segment_counts[:, start], successors[:, start] = (
            candidate_costs[rows, best],
            segment_counts[rows, best] + 1,
            best,
        )
    return successors


def _iter_mean_shifts(
    series: np.ndarray, breakpoints: np.ndarray, successors: np.ndarray
) -> Iterator[tuple[int, float, float]]:
    start, split = 0, successors[0]
    while split < len(breakpoints) - 1:
        end = successors[split]
        yield breakpoints[split], series[
            breakpoints[start] : breakpoints[split]
        ].mean(), series[breakpoints[split] : breakpoints[end]].mean()
        start, split = split, end
