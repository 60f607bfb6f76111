"""Nearest-neighbour and radius joins under Euclidean distance."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.blocks import Block, take
from sluicebox.operators.dense import (
    hashed_uniform,
    rank_within_runs,
    squared_distances,
    squared_norms,
    with_intercept,
)
from sluicebox.operators.joins import join_aggregate
from sluicebox.operators.neighbours.tiling import (
    SAMPLE_ROWS_PER_CELL,
    TopKSpec,
    Tiling,
    choose_pivots,
    paired_squared_distances,
    screening_error_bound,
)
from sluicebox.operators.ordering import top_k_per_group
from sluicebox.operators.sampling import sample_vectors
from sluicebox.runtime import DEFAULT_SEED, materialize

TIE_DECIMALS = 9
APPROXIMATE_CELL_ROWS = 256
FEW_CELLS = 32
SCREENED_PAIRS = 2**16
SKETCH_WIDTH = 48
SKETCH_SAMPLE_ROWS = 1000

# The calibration sample is sized to allow this many misses, which estimates the miss rate to within about 10%.
CALIBRATION_MISSES = 200

RadiusFunction = Callable[[Block], np.ndarray | float]
LinkCost = Callable[[np.ndarray, Block, Block], np.ndarray]


def nearest_neighbours(
    points: DataFrame, k: int, recall: float = 1.0, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``neighbours`` column with the k nearest other points as ``(neighbour_id, distance)``, nearest first.

    Distances are compared to nine decimals, with ties broken by the smaller id. With a ``recall`` below 1, each point
    probes only as many cells as are needed to reach that recall. Duplicate vectors are queried once, and only their
    k + 1 smallest ids can be neighbours, so the search cost does not depend on the number of duplicates.
    """
    candidates = materialize(
        top_k_per_group(
            points.select("id", "vector"), ["vector"], ["id"], k + 1, "copy_no"
        )
    )
    unique_points = candidates.filter("copy_no = 1").select("id", "vector")
    tiling = Tiling(
        candidates,
        choose_pivots(
            unique_points, APPROXIMATE_CELL_ROWS if recall < 1 else None, seed
        ),
    )
    n_cells = len(tiling.pivots)
    sample = (
        sample_vectors(unique_points, SAMPLE_ROWS_PER_CELL * n_cells, seed)
        if n_cells > FEW_CELLS
        else None
    )

    def bound_radius(tile: Block) -> np.ndarray:
        """Bound the search radius using k + 1 points from the same tile, or from a sample if the tile is too small."""
        reference = (
            tile if len(tile["id"]) > k or sample is None else {"vector": sample}
        )
        sq_dists = _kth_smallest(
            squared_distances(tile["vector"], reference["vector"]), k + 1
        )
        return np.where(
            tile["copy_no"] == 1,
            np.sqrt(sq_dists + screening_error_bound(tile, reference)),
            -1,
        )

    def search(reach: RadiusFunction, n_probes: float) -> DataFrame:
        """Find the k + 1 nearest points. Points in tiles with k or fewer rows probe every cell within their radius."""
        matches = tiling.search(
            reach,
            lambda queries, tile: _nearest_in_tile(
                filter_queries_in_range(queries, tile), tile, k + 1
            ),
            "id long, neighbour_id array<long>, distance array<double>, turn array<short>",
            probes=lambda tile: n_probes if len(tile["id"]) > k else math.inf,
            counts_turns=recall < 1,
            leading=TopKSpec(["id"], ["level", "neighbour_id"], k + 1),
            combine=lambda blocks: map(_group_matches_by_id, blocks),
        )
        exploded = matches.repartition("id").select(
            "id", F.inline(F.arrays_zip("neighbour_id", "distance", "turn"))
        )
        rounded = exploded.withColumn(
            "level", F.rint(F.col("distance") * 10**TIE_DECIMALS) / 10**TIE_DECIMALS
        )
        return top_k_per_group(rounded, ["id"], ["level", "neighbour_id"], k + 1)

    entry = F.struct("level", "neighbour_id", "distance")
    top_matches = search(
        bound_radius,
        _calibrate_probes(recall, search, bound_radius, unique_points, seed),
    )
    grouped = (
        top_matches.groupBy("id")
        .agg(F.sort_array(F.collect_list(entry)).alias("nearest"))
        .join(unique_points, "id")
    )
    without_self = F.slice(
        F.filter("nearest", lambda neighbour: neighbour["neighbour_id"] != F.col("id")),
        1,
        k,
    )
    neighbours = F.transform(
        without_self, lambda neighbour: neighbour.dropFields("level")
    )
    return join_aggregate(points, grouped.drop("id"), "vector").select(
        *points.columns, neighbours.alias("neighbours")
    )


def explode_neighbours(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``neighbours`` into one ``(id, neighbour_rank, neighbour_id, distance)`` row per entry."""
    exploded = df.select(
        "id", *extra_cols, F.posexplode("neighbours").alias("place", "near")
    )
    return exploded.selectExpr(
        "id", "place + 1 AS neighbour_rank", "near.*", *extra_cols
    )


def pairs_within(
    points: DataFrame, radius: float, recall: float = 1.0, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``(id, neighbour_id, distance)`` for each pair of distinct points within ``radius``, smaller id first.

    A pair's exact distance is computed at most once, and only if it is close enough along the principal axes of the
    points. With a ``recall`` below 1, each point probes only as many cells as are needed to reach that recall.
    """
    points = points.select("id", "vector")
    is_exact = recall >= 1
    tiling = Tiling(
        points, choose_pivots(points, None if is_exact else APPROXIMATE_CELL_ROWS, seed)
    )
    sample = sample_vectors(points, SKETCH_SAMPLE_ROWS, seed)
    axes = np.linalg.svd(sample, full_matrices=False).Vh[:SKETCH_WIDTH].T

    def find_pairs(queries: Block, tile: Block) -> Block:
        query_ids = queries["id"][:, None]
        tile_ids = tile["id"]
        is_new_pair = (
            (query_ids < tile_ids) | ~queries["is_home"][:, None]
            if is_exact
            else query_ids != tile_ids
        )
        lower_bounds = squared_distances(
            _sketch(queries["vector"], axes), _sketch(tile["vector"], axes)
        )
        rows, columns = np.nonzero(
            is_new_pair
            & (
                lower_bounds
                <= radius**2 + screening_error_bound(queries, tile)[:, None]
            )
        )
        distance = np.sqrt(paired_squared_distances(queries, tile, rows, columns))
        min_ids, max_ids = np.sort([queries["id"][rows], tile_ids[columns]], axis=0)
        candidates = {
            "id": min_ids,
            "neighbour_id": max_ids,
            "distance": distance,
            "turn": queries["turn"][rows],
        }
        return take(candidates, distance <= radius)

    def search(reach: RadiusFunction, n_probes: float) -> DataFrame:
        schema = "id long, neighbour_id long, distance double, turn int"
        return tiling.search(
            reach,
            find_pairs,
            schema,
            probes=lambda _: n_probes,
            once=is_exact,
            counts_turns=not is_exact,
        )

    pairs = search(
        lambda _: radius,
        _calibrate_probes(recall, search, lambda _: radius, points, seed),
    ).drop("turn")
    return pairs if is_exact else pairs.distinct()


def closest_within(
    targets: Tiling, queries: DataFrame, radius: float, id_type: str = "long"
) -> DataFrame:
    """Return the nearest target within ``radius`` for each query that has one, breaking ties by the smaller id.

    All query columns except ``vector`` form the key. The result has that key plus ``neighbour_id`` and ``distance``.
    """
    keys = queries.drop("vector")
    key_cols = keys.columns

    def find_closest(block: Block, tile: Block) -> Block:
        rows, columns, distance = find_lowest_cost_links(
            block, tile, lambda sq_dists, *_: sq_dists
        )
        links = {
            **{name: block[name][rows] for name in key_cols},
            "neighbour_id": tile["id"][columns],
        }
        return take({**links, "distance": distance}, distance <= radius)

    schema = f"{keys.schema.toDDL()}, neighbour_id {id_type}, distance double"
    matches = targets.search(lambda _: radius, find_closest, schema, queries)
    return top_k_per_group(matches, key_cols, ["distance", "neighbour_id"], 1).drop(
        "rank"
    )


def filter_queries_in_range(queries: Block, tile: Block) -> Block:
    """Keep the queries that may have a point of the tile within their radius. Most queries sent to its cell have none.

    This needs only one matrix product, computed in chunks that fit the CPU cache, so it is much faster than matching.
    """
    left = with_intercept(queries["vector"])
    right = np.vstack([squared_norms(tile["vector"]), -2 * tile["vector"].T])
    step = max(SCREENED_PAIRS // right.shape[1], 1)
    row_mins = np.concatenate(
        [
            (left[start : start + step] @ right).min(axis=1)
            for start in range(0, len(left), step)
        ]
    )
    threshold = (
        queries["radius"] + 10**-TIE_DECIMALS
    ) ** 2 + 2 * screening_error_bound(queries, tile)
    return take(queries, row_mins + squared_norms(queries["vector"]) <= threshold)


def within_radius(queries: Block, tile: Block, radius: float) -> np.ndarray:
    """Return a mask of the query/point pairs within ``radius``. Borderline distances are recomputed exactly."""
    sq_dists = squared_distances(queries["vector"], tile["vector"])
    tolerance = screening_error_bound(queries, tile)[:, None]
    is_within = sq_dists <= radius**2 + tolerance
    rows, columns = np.nonzero(is_within & (sq_dists >= radius**2 - tolerance))
    is_within[rows, columns] = (
        np.sqrt(paired_squared_distances(queries, tile, rows, columns)) <= radius
    )
    return is_within


def find_lowest_cost_links(
    queries: Block, tile: Block, cost: LinkCost, k: int = 1
) -> tuple[np.ndarray, ...]:
    """Return the query index, tile index and exact length of each query's k shortest links into a tile.

    ``cost(squared_distance, query_fields, tile_fields)`` returns the squared length of a link, or infinity if
    it is not allowed. Queries with no allowed link are omitted. Ties are broken by the smaller id.
    """
    query_fields, tile_fields = (
        {name: block[name] for name in block if name != "vector"}
        for block in (queries, tile)
    )
    sq_dists = squared_distances(queries["vector"], tile["vector"])
    tolerance = screening_error_bound(queries, tile)
    sq_dists -= tolerance[:, None]
    lower_bounds = cost(sq_dists, take(query_fields, np.s_[:, None]), tile_fields)
    k = min(k, lower_bounds.shape[1])
    candidates = (
        lower_bounds.argmin(axis=1, keepdims=True)
        if k == 1
        else lower_bounds.argpartition(k - 1, axis=1)[:, :k]
    )
    max_sq_dists = (
        np.take_along_axis(sq_dists, candidates, axis=1) + 2 * tolerance[:, None]
    )
    upper_bounds = cost(
        max_sq_dists, take(query_fields, np.s_[:, None]), take(tile_fields, candidates)
    ).max(axis=1, keepdims=True)
    rows, columns = np.nonzero(
        lower_bounds <= np.minimum(upper_bounds, np.finfo(float).max)
    )

    lengths = np.sqrt(
        cost(
            paired_squared_distances(queries, tile, rows, columns),
            take(query_fields, rows),
            take(tile_fields, columns),
        )
    )
    order = np.lexsort((columns, lengths, rows))
    top_k = order[rank_within_runs(rows[order]) < k]
    return rows[top_k], columns[top_k], lengths[top_k]


def _calibrate_probes(
    recall: float,
    search_fn: Callable[[RadiusFunction, float], DataFrame],
    reach: RadiusFunction,
    points: DataFrame,
    seed: int,
) -> float:
    """Return the minimum number of cells to probe to reach ``recall`` with a margin of two standard errors.

    The estimate comes from an exact search for a sample of the points. If the sample has too few matches for a
    reliable estimate, return infinity so that the search stays exact.
    """
    if recall >= 1:
        return math.inf
    sample_fraction = CALIBRATION_MISSES / (1 - recall) / max(points.count(), 1)
    matches = search_fn(
        lambda tile: np.where(
            hashed_uniform(tile["id"], seed) < sample_fraction, reach(tile), -1
        ),
        math.inf,
    )
    counts_by_rank = (
        matches.filter("id != neighbour_id").groupBy("turn").count().collect()
    )
    probe_ranks, counts = np.array(sorted(counts_by_rank), int).reshape(-1, 2).T
    n_missed = counts.sum() - counts.cumsum()
    sufficient_ranks = probe_ranks[
        n_missed + 2 * np.sqrt(n_missed + 1) + 2 <= (1 - recall) * counts.sum()
    ]
    return int(sufficient_ranks[0]) + 1 if len(sufficient_ranks) else math.inf


def _sketch(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project onto orthonormal axes and append the residual norm. Sketch distances lower-bound the true distances."""
    coordinates = vectors @ axes
    return np.column_stack(
        [coordinates, np.sqrt(squared_norms(vectors - coordinates @ axes.T))]
    )


def _group_matches_by_id(found: Block) -> Block:
    """Collapse matches, already sorted by ``id``, into one row of arrays per id to reduce the shuffle size."""
    ids, starts = np.unique(found["id"], return_index=True)
    offsets = np.append(starts, len(found["id"])).astype(np.int32)
    arrays = {
        name: pa.chunked_array([pa.ListArray.from_arrays(offsets, values)])
        for name, values in found.items()
    }
    return {**arrays, "id": ids}


def _kth_smallest(matrix: np.ndarray, k: int) -> np.ndarray:
    return (
        np.partition(matrix, k - 1, axis=1)[:, k - 1]
        if matrix.shape[1] >= k
        else np.full(len(matrix), np.inf)
    )


def _nearest_in_tile(queries: Block, tile: Block, k: int) -> Block:
    """Return up to k nearest points in the tile for each query, limited to the query's radius."""
    sq_dists = squared_distances(queries["vector"], tile["vector"])
    thresholds = queries["radius"] ** 2
    has_many_candidates = (
        np.count_nonzero(sq_dists <= thresholds[:, None], axis=1) > 2 * k
    )
    thresholds[has_many_candidates] = _kth_smallest(sq_dists[has_many_candidates], k)
    rows, columns = np.nonzero(
        sq_dists <= (thresholds + screening_error_bound(queries, tile))[:, None]
    )

    distance = np.sqrt(paired_squared_distances(queries, tile, rows, columns))
    rounded_distance = distance.round(TIE_DECIMALS)
    order = np.lexsort((columns, rounded_distance, rows))
    matches = {
        "neighbour_id": tile["id"][columns],
        "distance": distance,
        "level": rounded_distance,
    }
    matches |= {name: queries[name][rows] for name in ("id", "turn")}
    return take(matches, order[rank_within_runs(rows[order]) < k])
