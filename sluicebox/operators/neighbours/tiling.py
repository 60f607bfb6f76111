"""Spatial partitioning shared by all distance joins (based on Lu, Shen, Chen and Ooi 2012).

Points are assigned to the Voronoi cell of their nearest pivot and packed into tiles of bounded size, one tile per
row. A query is only compared with the cells that its search radius reaches. Nearby cells form a cell group (a
``district``). One task holds a group's tiles in memory and streams the queries, so a query is shuffled once per
group, however many of its cells it visits. Candidate pairs exist only inside a task, as one bounded matrix product,
and only the reduced results are emitted.

The pivots are sent to every task, so their number is capped. If that leaves the cells too large, each cell is
subdivided by inner pivots, which are stored in a DataFrame and shuffled to the cell's group along with the queries.
"""

import copy
import hashlib
import math
import pickle
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluicebox.operators.blocks import (
    Block,
    flat_map_blocks,
    map_groups,
    numpy_column,
    take,
    to_batch,
    to_block,
)
from sluicebox.operators.dense import (
    rank_within_runs,
    squared_distances,
    squared_norms,
    sums_by_index,
)
from sluicebox.operators.ordering import top_k_per_group
from sluicebox.operators.sampling import sample_vectors
from sluicebox.runtime import (
    DEFAULT_SEED,
    materialize_next_state,
    drop_materialized,
    repartition_by_keys,
    materialize,
    shuffle_width,
    get_task_slots,
)

MAX_CELLS = 4096
TILE_ROWS = 2048
SAMPLE_ROWS_PER_CELL = 16
INNER_CELL_ROWS = 512
DISTRICT_BYTES = 2**27
DOWNSAMPLING_THRESHOLD_ROWS = 2**18

# Record types sent to a task, in the order the task reads them.
_TILE, _PIVOTS, _QUERIES = range(3)


class TopKSpec(NamedTuple):
    """A top-k filter that groups matches by the ``by`` columns and keeps the first k of each, sorted by ``order``."""

    by: Sequence[str]
    order: Sequence[str]
    k: int = 1

    def of(self, blocks: Iterator[Block]) -> list[Block]:
        """Return the top k rows per group across all blocks."""
        buffer, n_new_rows = [], 0
        for block in blocks:
            buffer.append(block)
            if (
                n_new_rows := n_new_rows + len(block[self.by[0]])
            ) > DOWNSAMPLING_THRESHOLD_ROWS:
                buffer, n_new_rows = [self._thinned(buffer)], 0
        return [self._thinned(buffer)] if buffer else []

    def _thinned(self, blocks: list[Block]) -> Block:
        rows = {
            name: np.concatenate([block[name] for block in blocks])
            for name in blocks[0]
        }
        rows = take(
            rows, np.lexsort([rows[name] for name in reversed([*self.by, *self.order])])
        )
        is_group_start = np.any(
            [rows[name] != np.roll(rows[name], 1) for name in self.by], axis=0
        )
        return take(rows, rank_within_runs(is_group_start.cumsum()) < self.k)


def distinct_points(points: DataFrame) -> DataFrame:
    """Deduplicate by vector, keeping the smallest ``id`` and the number of occurrences as ``weight``."""
    return points.groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("weight")
    )


def choose_pivots(
    points: DataFrame, cell_rows: int | None = None, seed: int = DEFAULT_SEED
) -> np.ndarray:
    """Sample pivots for cells of about ``cell_rows`` points, then run a few k-means iterations to balance the cells."""
    n_points, n_dims = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    # High-dimensional vectors cost more to shuffle and allow less pruning, so they get larger cells.
    cell_rows = cell_rows or min(max(n_points // 16, 64), 32 * max(n_dims or 0, 32))
    n_cells = min(math.ceil(n_points / cell_rows), MAX_CELLS)
    sample = sample_vectors(points, n_cells * SAMPLE_ROWS_PER_CELL, seed, n_points)
    pivots = sample[:n_cells]
    for _ in range(3 if n_cells else 0):
        assignments = _nearest_pivot(sample, pivots)
        sizes = np.bincount(assignments, minlength=len(pivots))
        pivots = (
            sums_by_index(assignments, sample, len(pivots))[sizes > 0]
            / sizes[sizes > 0, None]
        )
    return pivots


class Tiling:
    """Points and any extra columns, packed into tiles for searching. Deduplicate the points beforehand."""

    def __init__(self, points: DataFrame, pivots: np.ndarray | None = None):
        self.pivots = pivots = choose_pivots(points) if pivots is None else pivots
        cell = numpy_column(
            lambda vectors: _nearest_pivot(vectors, pivots), "long", "vector"
        )
        assigned = points.withColumn("cell", cell)
        self.tiles = materialize(_pack_tiles(assigned))
        self._inner_pivots = None
        if len(pivots) > MAX_CELLS // 2:
            self._inner_pivots = materialize(_inner_pivots(self.tiles))
            subdivided = flat_map_blocks(
                self.tiles.join(self._inner_pivots, "cell"),
                _subdivide_cells,
                assigned.schema.toDDL(),
            )
            self.tiles = materialize_next_state(self.tiles, _pack_tiles(subdivided))
        self._outer_cell = F.expr(
            "cell" if self._inner_pivots is None else f"cell div {MAX_CELLS}"
        )
        cell_bytes = np.zeros(len(pivots))
        for outer_cell, n_bytes in (
            self.tiles.groupBy(self._outer_cell).agg(F.sum("n_bytes")).collect()
        ):
            cell_bytes[outer_cell] = n_bytes
        self._districts = _districts(
            pivots, cell_bytes, get_task_slots(points.sparkSession)
        )
        self._keyed = self.tiles.withColumn("tile_key", F.hash("tile"))
        self._held = None

    def places(self) -> DataFrame:
        """Return ``(id, tile_key)``, the partition key that routes each point's labels to its tile."""

        def explode_ids(rows: Block) -> Iterator[Block]:
            for key, tile in zip(
                rows["tile_key"], map(_deserialize_compressed, rows["tile"])
            ):
                yield {"id": tile["id"], "tile_key": np.full(len(tile["id"]), key)}

        return flat_map_blocks(self._keyed, explode_ids, "id long, tile_key int")

    def with_labels(self, labels: DataFrame) -> Self:
        """Return a view of the tiles with the extra columns of ``labels``, which has one row per row of :meth:`places`.

        The tiles stay cached and partitioned by key until :meth:`close`, so only the labels are shuffled and nothing
        is written.
        """
        schema = self.tiles.schema
        n_partitions = shuffle_width(self.tiles)
        if self._held is None:
            self._held = (
                self._keyed.repartition(n_partitions, "tile_key")
                .sortWithinPartitions("tile_key")
                .persist()
            )

        def attach_labels(tiles: pa.Table, labels: pa.Table) -> pa.Table:
            rows = to_block(tiles)
            lookup = to_block(labels.drop_columns("tile_key").sort_by("id"))
            unlabelled = map(_deserialize_compressed, rows["tile"])
            rows["tile"] = [
                _serialize_compressed(
                    tile | take(lookup, lookup["id"].searchsorted(tile["id"]))
                )
                for tile in unlabelled
            ]
            return pa.Table.from_batches([to_batch(rows, to_arrow_schema(schema))])

        view = copy.copy(self)
        partitioned_labels = labels.repartition(n_partitions, "tile_key")
        view.tiles = (
            self._held.groupBy("tile_key")
            .cogroup(partitioned_labels.groupBy("tile_key"))
            .applyInArrow(attach_labels, schema)
        )
        return view

    def extremes(self, column: str) -> np.ndarray:
        """Return the minimum and maximum of an integer column in each pivot's cell, or 0 for empty cells."""

        def compute_tile_bounds(rows: Block) -> Iterator[Block]:
            values = [_deserialize_compressed(tile)[column] for tile in rows["tile"]]
            yield {
                "cell": rows["cell"],
                "low": list(map(np.min, values)),
                "high": list(map(np.max, values)),
            }

        grouped = flat_map_blocks(
            self.tiles, compute_tile_bounds, "cell long, low long, high long"
        ).groupBy(self._outer_cell)
        cell_bounds = np.zeros((2, len(self.pivots)), np.int64)
        for outer_cell, *bounds in grouped.agg(F.min("low"), F.max("high")).collect():
            cell_bounds[:, outer_cell] = bounds
        return cell_bounds

    def search(
        self,
        reach: Callable[[Block], np.ndarray | float],
        match: Callable[[Block, Block], Block],
        schema: str,
        queries: DataFrame | None = None,
        probes: Callable[[Block], float] = lambda _: math.inf,
        once: bool = False,
        counts_turns: bool = False,
        leading: TopKSpec | None = None,
        combine: Callable[[Iterator[Block]], Iterator[Block]] = iter,
        reach_by_cell: Callable[[Block], np.ndarray] | None = None,
    ) -> DataFrame:
        """Call ``match(queries, tile)`` for every tile that may contain a point within a query's radius.

        ``reach`` returns the search radius for a block of queries, negative for those to skip, and ``match``
        receives it in the ``radius`` column. Without ``queries`` this is a self-join, and ``reach`` receives whole
        tiles, from which it can derive a tight radius. Each tile is sorted by id. ``reach_by_cell`` can narrow each
        query's radius for each pivot's cell, so that more cells are pruned.

        With ``counts_turns``, ``match`` also receives the probe rank in ``turn``: the number of cells nearer to the
        query than this one, taking the maximum over the outer and inner levels. ``probes`` then returns the exclusive
        limit on that rank for a block of queries, which makes the search approximate. ``leading`` applies a top-k
        filter within each task, dropping most other matches early. ``combine`` can pre-aggregate a task's stream of
        matches.

        ``once`` is for self-joins with a constant radius. Each pair of cells, and of cell groups, is compared in one
        direction only, and ``is_home`` marks the queries from the tile's own cell.
        """
        pivots, is_subdivided, (first_groups, spans) = (
            self.pivots,
            self._inner_pivots is not None,
            self._districts,
        )
        n_groups = int((first_groups + spans).max(initial=1))
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        # Salt each cell group's queries across several partitions (``lane``), each with its own replica of the tiles.
        n_replicas = math.ceil(get_task_slots(self.tiles.sparkSession) / n_groups)

        def iter_query_blocks(rows: Block) -> Iterator[Block]:
            if "tile" not in rows:
                return _split_into_tiles(rows, len(rows["vector"]))
            tiles = zip(rows["cell"], map(_deserialize_compressed, rows["tile"]))
            return (
                {**tile, "home": np.full(len(tile["id"]), cell)} for cell, tile in tiles
            )

        def route_queries(rows: Block) -> Iterator[Block]:
            for block in iter_query_blocks(rows):
                zeros = np.zeros(len(block["vector"]))
                block.update(
                    radius=zeros + reach(block),
                    probes=zeros + probes(block),
                    turn=zeros.astype(np.int16),
                )
                if not len(active_rows := np.flatnonzero(block["radius"] >= 0)):
                    continue
                full_block = block
                block = take(block, active_rows)
                narrowed = (
                    {**block, "radius": reach_by_cell(block)}
                    if reach_by_cell
                    else block
                )
                visits, probe_ranks = _plan_cell_visits(
                    narrowed, pivots, False, counts_turns
                )
                home = (
                    block["home"][0] // (MAX_CELLS if is_subdivided else 1)
                    if "tile" in rows
                    else None
                )
                if once:
                    is_host_cell = _is_host_partition(np.arange(len(pivots)), home)
                    visits &= np.where(
                        first_groups == first_groups[home],
                        is_host_cell,
                        _is_host_partition(first_groups, first_groups[home]),
                    )
                visited_cells = np.flatnonzero(visits.any(axis=0) & (spans > 0))
                for first_group in np.unique(first_groups[visited_cells]):
                    cells = visited_cells[first_groups[visited_cells] == first_group]
                    group_index = np.ix_(
                        query_rows := np.flatnonzero(visits[:, cells].any(axis=1)),
                        cells,
                    )
                    group_ranks = (
                        probe_ranks[group_index] * visits[group_index]
                        if counts_turns
                        else 0
                    )
                    group_queries = take(block, query_rows)
                    if home is not None and (first_groups[home], spans[home]) == (
                        first_group,
                        1,
                    ):
                        # The queries' tile is already in this group, so send its hash and row indices instead of vectors.
                        group_queries["vector"] = _hash_tile(full_block), active_rows[
                            query_rows
                        ].astype(np.int32)
                    payload = _serialize_compressed(
                        (
                            group_queries,
                            cells,
                            np.packbits(visits[group_index], axis=0),
                            group_ranks,
                        )
                    )
                    for group in range(first_group, first_group + spans[cells[0]]):
                        partition_id = (
                            group * n_replicas
                            + zlib.crc32(block["vector"][0].tobytes()) % n_replicas
                        )
                        yield {
                            "lane": [partition_id],
                            "kind": [_QUERIES],
                            "cell": [0],
                            "content": [payload],
                        }

        def match_queries(
            payload: tuple, tiles: dict, inner_pivots: dict, vectors_by_hash: dict
        ) -> Iterator[Block]:
            block, cells, packed_visits, probe_ranks = payload
            if isinstance(block["vector"], tuple):
                tile_hash, row_indices = block["vector"]
                block["vector"] = vectors_by_hash[tile_hash][row_indices]
            visits = np.unpackbits(
                packed_visits, axis=0, count=len(block["vector"])
            ).view(bool)
            for cell, cell_queries in _group_queries_by_cell(
                block, cells, visits, probe_ranks, once
            ):
                routed = [(cell, cell_queries)]
                for cell_pivots in inner_pivots[cell]:
                    is_symmetric = once and cell_queries["home"][0] // MAX_CELLS == cell
                    inner_plan = _plan_cell_visits(
                        cell_queries,
                        cell_pivots,
                        is_symmetric,
                        counts_turns,
                        cell * MAX_CELLS,
                    )
                    routed = _group_queries_by_cell(
                        cell_queries,
                        cell * MAX_CELLS + np.arange(len(cell_pivots)),
                        *inner_plan,
                        once,
                    )
                yield from (
                    match(subset, tile)
                    for target_cell, subset in routed
                    for tile in tiles.get(target_cell, ())
                )

        def iter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
            build_side = {_TILE: defaultdict(list), _PIVOTS: defaultdict(list)}
            vectors_by_hash = {}
            for batch in batches:
                for kind, cell, content in zip(
                    batch["kind"].to_pylist(),
                    batch["cell"].to_pylist(),
                    batch["content"],
                ):
                    if kind in build_side:
                        build_side[kind][cell].append(
                            decoded := _deserialize_compressed(content.as_py())
                        )
                        if kind == _TILE:
                            vectors_by_hash[_hash_tile(decoded)] = decoded["vector"]
                        continue
                    matches = match_queries(
                        _deserialize_compressed(content.as_py()),
                        build_side[_TILE],
                        build_side[_PIVOTS],
                        vectors_by_hash,
                    )
                    yield from leading.of(matches) if leading else matches

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return filter(
                len,
                (
                    to_batch(block, arrow_schema)
                    for block in combine(iter_matches(batches))
                ),
            )

        source = queries if queries is not None and len(pivots) else self.tiles
        payloads = flat_map_blocks(
            source, route_queries, "lane int, kind int, cell long, content binary"
        )
        shuffled = payloads.union(self._residents(n_replicas)).repartitionById(
            n_groups * n_replicas, F.col("lane").cast("int")
        )
        return shuffled.sortWithinPartitions("kind").mapInArrow(
            search_partition, schema
        )

    def _residents(self, n_replicas: int) -> DataFrame:
        """Return the build side of the join, replicated to every partition that needs it.

        Each tile goes to all replicas of one of its cell's groups. Inner pivots go to all replicas of all of them.
        """
        first_groups, spans = (
            F.from_json(F.lit(str(values.tolist())), "array<int>")
            for values in self._districts
        )
        first_group = F.get(first_groups, self._outer_cell.cast("int"))
        span = F.get(spans, self._outer_cell.cast("int"))
        assigned = self.tiles.select(
            first_group + F.pmod(F.xxhash64("tile"), span),
            F.lit(1),
            F.lit(_TILE),
            "cell",
            "tile",
        )
        if self._inner_pivots is not None:
            group_range = (
                F.get(lookup, F.col("cell").cast("int"))
                for lookup in (first_groups, spans)
            )
            assigned = assigned.union(
                self._inner_pivots.select(
                    *group_range, F.lit(_PIVOTS), "cell", "pivots"
                )
            )
        partition_expr = f"explode(sequence(district * {n_replicas}, (district + span) * {n_replicas} - 1)) AS lane"
        return assigned.toDF("district", "span", "kind", "cell", "content").selectExpr(
            partition_expr, "kind", "cell", "content"
        )

    def close(self) -> None:
        """Release the stored tiles. Call this only after all search results have been materialized."""
        if self._held is not None:
            self._held.unpersist()
        drop_materialized(self.tiles)


def screening_error_bound(queries: Block, tile: Block) -> np.ndarray:
    """Return a per-query upper bound on the floating-point error of squared distances computed by matrix product."""
    return (
        1e-8 * (1 + squared_norms(queries["vector"]))
        + 1e-13 * squared_norms(tile["vector"]).max()
    )


def paired_squared_distances(
    queries: Block, tile: Block, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute exact squared distances for the given index pairs. The same two points give a bit-identical result."""
    chunks = [
        slice(start, start + 4 * TILE_ROWS)
        for start in range(0, len(rows) + 1, 4 * TILE_ROWS)
    ]
    return np.concatenate(
        [
            squared_norms(queries["vector"][rows[c]] - tile["vector"][columns[c]])
            for c in chunks
        ]
    )


def _serialize_compressed(content: object) -> bytes:
    pickled = pickle.dumps(content)
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def _deserialize_compressed(content: bytes) -> Any:
    return pickle.loads(
        pa.decompress(memoryview(content)[8:], int.from_bytes(content[:8]), "zstd")
    )


def _hash_tile(tile: Block) -> bytes:
    return hashlib.sha256(tile["vector"].tobytes()).digest()


def _split_into_tiles(block: Block, n_rows: int) -> Iterator[Block]:
    for rows in np.array_split(np.arange(n_rows), math.ceil(n_rows / TILE_ROWS)):
        yield take(block, rows)


def _nearest_pivot(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, math.ceil(len(vectors) / TILE_ROWS))
    return np.concatenate(
        [squared_distances(chunk, pivots).argmin(axis=1) for chunk in chunks]
    )


def _pack_tiles(points: DataFrame) -> DataFrame:
    def pack_block(block: Block) -> Iterator[Block]:
        for cell, start, size in zip(
            *np.unique(block.pop("cell"), return_index=True, return_counts=True)
        ):
            for tile in _split_into_tiles(
                take(block, slice(start, start + size)), size
            ):
                yield {
                    "cell": [cell],
                    "tile": [_serialize_compressed(tile)],
                    "n_bytes": [len(pickle.dumps(tile))],
                }

    partitioned = repartition_by_keys(points, "cell").sortWithinPartitions("cell", "id")
    return flat_map_blocks(
        partitioned, pack_block, "cell long, tile binary, n_bytes long"
    )


def _inner_pivots(tiles: DataFrame) -> DataFrame:
    """Return one row per cell with a sample of its points, used as the pivots that subdivide it."""

    def sample_candidates(rows: Block) -> Iterator[Block]:
        for cell, tile in zip(rows["cell"], rows["tile"]):
            vectors = _deserialize_compressed(tile)["vector"][::INNER_CELL_ROWS]
            yield {"cell": np.full(len(vectors), cell), "vector": vectors}

    def serialize_pivots(block: Block) -> Block:
        return {
            "cell": block["cell"][:1],
            "pivots": [_serialize_compressed(block["vector"])],
        }

    candidates = flat_map_blocks(
        tiles, sample_candidates, "cell long, vector array<double>"
    )
    selected = top_k_per_group(candidates, ["cell"], [F.xxhash64("vector")], MAX_CELLS)
    return map_groups(selected, ["cell"], serialize_pivots, "cell long, pivots binary")


def _subdivide_cells(rows: Block) -> Iterator[Block]:
    for cell, tile, cell_pivots in zip(
        rows["cell"],
        map(_deserialize_compressed, rows["tile"]),
        map(_deserialize_compressed, rows["pivots"]),
    ):
        yield {
            **tile,
            "cell": cell * MAX_CELLS + _nearest_pivot(tile["vector"], cell_pivots),
        }


def _districts(
    pivots: np.ndarray, cell_bytes: np.ndarray, n_tasks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group cells by recursive bisection along their direction of greatest spread.

    Return each cell's first group and the number of groups it spans. An empty cell spans none, and only a cell larger
    than ``DISTRICT_BYTES`` spans several.
    """
    (first_groups, spans), n_groups = np.zeros((2, len(pivots)), int), 0
    max_bytes = min(DISTRICT_BYTES, 1.25 * cell_bytes.sum() / n_tasks)
    stack = [np.flatnonzero(cell_bytes)]
    while stack:
        cells = stack.pop()
        if len(cells) <= 1 or cell_bytes[cells].sum() <= max_bytes:
            span = math.ceil(cell_bytes[cells].sum() / DISTRICT_BYTES)
            first_groups[cells], spans[cells], n_groups = (
                n_groups,
                span,
                n_groups + span,
            )
            continue
        centred = pivots[cells] - pivots[cells].mean(axis=0)
        projection = centred @ centred[squared_norms(centred).argmax()]
        for _ in range(4):
            projection = centred @ (np.sign(projection) @ centred)
        cells = cells[projection.argsort()]
        cumulative_bytes = cell_bytes[cells].cumsum()
        stack += np.split(
            cells, [abs(cumulative_bytes[:-1] - cumulative_bytes[-1] / 2).argmin() + 1]
        )
    return first_groups, spans


def _plan_cell_visits(
    queries: Block,
    pivots: np.ndarray,
    once: bool,
    counts_turns: bool,
    first_cell: int = 0,
) -> tuple[np.ndarray, np.ndarray | int]:
    """Return a mask of the cells that each query visits, and the probe rank of each cell for each query."""
    sq_dists = squared_distances(queries["vector"], pivots)
    cells = first_cell + np.arange(len(pivots))
    visits = _crosses_cell_boundary(queries, pivots, sq_dists)
    probe_ranks = 0
    if counts_turns:
        probe_ranks = np.empty(sq_dists.shape, np.int16)
        np.put_along_axis(
            probe_ranks, sq_dists.argsort(axis=1), np.arange(len(pivots)), axis=1
        )
        visits &= probe_ranks < queries["probes"][:, None]
    if once:
        visits &= _is_host_partition(cells, queries["home"][:, None])
    return visits, probe_ranks


def _is_host_partition(partitions: np.ndarray, home: np.ndarray | int) -> np.ndarray:
    """Return whether each cell or cell group is the side that runs its comparison with ``home``.

    The side is chosen by parity to balance the load, so each runs about half of its comparisons.
    """
    return (home == partitions) | (
        (home < partitions) == ((home + partitions) % 2 == 1)
    )


def _group_queries_by_cell(
    queries: Block,
    cells: np.ndarray,
    visits: np.ndarray,
    probe_ranks: np.ndarray | int,
    once: bool,
) -> Iterator[tuple[int, Block]]:
    for column in np.flatnonzero(visits.any(axis=0)):
        cell_queries = take(queries, rows := np.flatnonzero(visits[:, column]))
        cell_queries["turn"] = np.maximum(
            cell_queries["turn"],
            np.broadcast_to(probe_ranks, visits.shape)[rows, column],
        )
        if once:
            cell_queries["is_home"] = cell_queries["home"] == cells[column]
        yield cells[column], cell_queries


def _crosses_cell_boundary(
    queries: Block, pivots: np.ndarray, sq_dists: np.ndarray
) -> np.ndarray:
    """Return whether each query's search ball crosses the hyperplane between its nearest pivot and each other pivot."""
    home_cells, home_index = np.unique(sq_dists.argmin(axis=1), return_inverse=True)
    tolerance = screening_error_bound(queries, {"vector": pivots})[:, None]
    pivot_distances = np.sqrt(
        squared_distances(pivots[home_cells], pivots)[home_index] + tolerance
    )
    radius = queries["radius"].reshape(len(sq_dists), -1)
    return (
        sq_dists - sq_dists.min(axis=1, keepdims=True)
        <= 2 * pivot_distances * radius + tolerance
    ) & (radius >= 0)
