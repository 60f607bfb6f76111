"""A persistent LSH vector index, built once and queried later for the nearest neighbours of other tables' rows.

Both tables have an integer ``id`` and a fixed-length ``vector`` of finite values. Distances are Euclidean.
Vectors are deduplicated before indexing and before searching. A bucket with many entries or probes is split into
blocks that are compared by different tasks, so no task holds more than two blocks.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.functions.seeded import random_sort_key
from sluicebox.operators.blocks import (
    Block,
    flat_map_blocks,
    numpy_column,
    take,
    to_block,
    to_numpy,
)
from sluicebox.operators.dense import rank_within_runs, squared_distances
from sluicebox.operators.joins import join_aggregate, map_block_pairs
from sluicebox.operators.neighbours.hashing import PROBES_PER_BATCH, HyperplaneLSH
from sluicebox.operators.neighbours.tiling import (
    TILE_ROWS,
    paired_squared_distances,
    screening_error_bound,
)
from sluicebox.operators.ordering import top_k_per_group
from sluicebox.runtime import DEFAULT_SEED, frees_scratch, materialize

log = logging.getLogger(__name__)

CENTRE_SAMPLE_ROWS = 4096
CALIBRATION_PROBES = 200


class SearchParams(NamedTuple):
    """The number of buckets to visit per hash table, and a radius that covers all neighbours of nearly every probe."""

    n_visits: int
    radius: float = math.inf


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index over deduplicated vectors.

    ``entries`` has one ``(bucket, point, vector)`` row per hash table and distinct vector. ``members`` maps each id
    to its ``point``.
    """

    planes: HyperplaneLSH
    entries: DataFrame
    members: DataFrame

    @frees_scratch
    def search(
        self,
        probes: DataFrame,
        k: int,
        recall: float = 0.9,
        params: SearchParams | None = None,
        seed: int = DEFAULT_SEED,
    ) -> DataFrame:
        """Return each probe's k nearest neighbours as ``(id, neighbour_rank, neighbour_id, distance)``.

        Neighbours are ranked by distance, then by id. A ``recall`` of 1 runs an exact search. Otherwise the number of
        buckets to visit per hash table is calibrated to reach that recall on a sample, unless ``params`` from an
        earlier search are given. Buckets only return candidates within the calibrated radius, so the candidate count
        does not grow with the number of visits. The few probes with fewer than k results are retried without the
        radius and then with an exact search, so a probe only gets fewer than k if the whole index has fewer.
        """
        unique_probes, probe_ids = _deduplicate_vectors(probes, "probe")
        if recall >= 1:
            matches = self._exact(unique_probes, k)
        else:
            n_visits, radius = params or self.effort_for(
                recall, unique_probes.toDF("id", "vector"), k, seed
            )
            matches = self._nearby(unique_probes, k, n_visits, radius)
            for fallback in (
                partial(self._nearby, n_visits=n_visits),
                self._within_radius,
            ):
                if (
                    incomplete := materialize(
                        _with_search_radius(unique_probes, matches, k).filter(
                            "radius = double('inf')"
                        )
                    )
                ).isEmpty():
                    break
                matches = materialize(
                    matches.join(incomplete, "probe", "left_anti").union(
                        fallback(incomplete, k)
                    )
                )
        top_members = top_k_per_group(
            self.members.join(matches, "point", "left_semi"), ["point"], ["id"], k
        )
        neighbours = matches.join(
            top_members.selectExpr("point", "id AS neighbour_id"), "point"
        )
        ranked = top_k_per_group(
            neighbours, ["probe"], ["distance", "neighbour_id"], k, "neighbour_rank"
        )
        return join_aggregate(probe_ids, ranked, "probe").select(
            "id", "neighbour_rank", "neighbour_id", "distance"
        )

    @frees_scratch
    def effort_for(
        self, recall: float, probes: DataFrame, k: int, seed: int = DEFAULT_SEED
    ) -> SearchParams:
        """Calibrate search parameters to reach ``recall`` with a margin of two standard errors.

        The ground truth is an exact search for a sample of the probes.
        """
        sampled_probes = probes.orderBy(random_sort_key(seed, "id"), "id").limit(
            CALIBRATION_PROBES
        )
        sample = materialize(sampled_probes.selectExpr("id AS probe", "vector"))
        targets = self._first_table().selectExpr("point", "vector AS target")
        ground_truth = (
            self._exact(sample, k)
            .join(sample, "probe")
            .join(targets, "point")
            .toArrow()
        )
        n_visits = 1
        while len(ground_truth) and n_visits < 2**self.planes.n_bits:
            target_buckets = self.planes.buckets(to_numpy(ground_truth["target"]))
            visited = self.planes.buckets(
                to_numpy(ground_truth["vector"]), n_visits
            ).reshape(*target_buckets.shape, -1)
            n_missed = np.count_nonzero(
                ~(visited == target_buckets[..., None]).any(axis=(1, 2))
            )
            log.info(
                "%d visits a table miss %d of %d true neighbours",
                n_visits,
                n_missed,
                len(ground_truth),
            )
            if not n_missed or n_missed + 2 * math.sqrt(n_missed) <= (1 - recall) * len(
                ground_truth
            ):
                break
            n_visits = math.ceil(1.2 * n_visits)
        return SearchParams(
            n_visits, max(ground_truth["distance"].to_pylist(), default=math.inf)
        )

    def _first_table(self) -> DataFrame:
        return self.entries.filter(F.col("bucket") < 2**self.planes.n_bits)

    def _exact(self, probes: DataFrame, k: int) -> DataFrame:
        """Run an exact search, using each probe's own buckets to bound its k-th distance and prune other buckets."""
        return self._within_radius(
            materialize(_with_search_radius(probes, self._nearby(probes, k, 1), k)), k
        )

    def _nearby(
        self, probes: DataFrame, k: int, n_visits: int, radius: float = math.inf
    ) -> DataFrame:
        planes = self.planes

        def find_nearest_buckets(vectors: np.ndarray) -> np.ndarray:
            batches = np.array_split(
                vectors,
                min(
                    math.ceil(len(vectors) * n_visits / PROBES_PER_BATCH), len(vectors)
                ),
            )
            return np.concatenate(
                [planes.buckets(batch, n_visits) for batch in batches]
            )

        bucketed = materialize(
            probes.withColumn(
                "buckets", numpy_column(find_nearest_buckets, "array<long>", "vector")
            )
        )
        visits = bucketed.select(
            F.explode("buckets").alias("bucket"),
            "probe",
            "vector",
            F.lit(radius).alias("radius"),
        )
        return _search_buckets(
            visits,
            self.entries.join(
                materialize(visits.select("bucket").distinct()), "bucket"
            ),
            k,
        )

    def _within_radius(self, probes: DataFrame, k: int) -> DataFrame:
        planes = self.planes

        def assign_buckets(block: Block) -> Iterator[Block]:
            for rows, buckets in planes.buckets_within(
                block["vector"], block["radius"]
            ):
                yield {**take(block, rows), "bucket": buckets}

        schema = f"bucket long, probe long, radius double, vector {dict(probes.dtypes)['vector']}"
        return _search_buckets(
            flat_map_blocks(probes, assign_buckets, schema), self._first_table(), k
        )


def build_index(
    points: DataFrame,
    n_dims: int,
    n_tables: int = 6,
    bucket_rows: int = 512,
    seed: int = DEFAULT_SEED,
) -> VectorIndex:
    """Index every row in ``n_tables`` hash tables, sized for about ``bucket_rows`` distinct vectors per bucket.

    The hyperplanes pass through the median of a sample of 4,096 vectors. The entries are computed lazily, so save
    the index with :func:`sluicebox.sources.models.save_model` before searching it.
    """
    unique_points, members = _deduplicate_vectors(points, "point")
    sample = (
        unique_points.orderBy(random_sort_key(seed, "point"), "point")
        .limit(CENTRE_SAMPLE_ROWS)
        .toArrow()["vector"]
    )
    centre = (
        np.median(to_numpy(sample).astype(float), axis=0)
        if len(sample)
        else np.zeros(n_dims)
    )
    planes = HyperplaneLSH.draw(
        centre,
        n_tables,
        max(round(math.log2(unique_points.count() / bucket_rows + 1)), 1),
        seed,
    )
    buckets = F.explode(numpy_column(planes.buckets, "array<long>", "vector")).alias(
        "bucket"
    )
    return VectorIndex(
        planes, unique_points.select(buckets, "point", "vector"), members
    )


def _deduplicate_vectors(df: DataFrame, key_col: str) -> tuple[DataFrame, DataFrame]:
    """Return the distinct vectors, each keyed by its smallest id, and a mapping from every id to that key."""
    df = df.select(F.col("id").cast("long"), "vector")
    unique_vectors = materialize(
        df.groupBy("vector").agg(F.min("id").alias(key_col)).select(key_col, "vector")
    )
    return unique_vectors, df.join(unique_vectors, "vector").select(key_col, "id")


def _with_search_radius(probes: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    radii = matches.groupBy("probe").agg(
        F.when(F.count("*") == k, F.max("distance")).alias("radius")
    )
    return probes.join(radii, "probe", "left").fillna({"radius": math.inf})


def _search_buckets(visits: DataFrame, entries: DataFrame, k: int) -> DataFrame:
    """Return ``(probe, point, distance)`` for each probe's k nearest entries in its visited buckets and ``radius``."""

    def find_nearest(probe_table: pa.Table, entry_table: pa.Table) -> Block:
        blocks = to_block(probe_table), to_block(entry_table)
        probes, points = (
            {**block, "vector": block["vector"].astype(float)} for block in blocks
        )
        sq_dists = squared_distances(probes["vector"], points["vector"])
        kth = min(k, len(entry_table)) - 1
        thresholds = np.minimum(
            np.partition(sq_dists, kth, axis=1)[:, kth], probes["radius"] ** 2
        )
        rows, columns = np.nonzero(
            sq_dists <= (thresholds + screening_error_bound(probes, points))[:, None]
        )
        matches = {"probe": probes["probe"][rows], "point": points["point"][columns]}
        matches["distance"] = np.sqrt(
            paired_squared_distances(probes, points, rows, columns)
        )
        order = np.lexsort((matches["point"], matches["distance"], rows))
        return take(matches, order[rank_within_runs(rows[order]) < k])

    candidates = map_block_pairs(
        visits,
        entries,
        "bucket",
        find_nearest,
        "probe long, point long, distance double",
        TILE_ROWS,
    )
    ranked = candidates.withColumn(
        "rank",
        F.dense_rank().over(Window.partitionBy("probe").orderBy("distance", "point")),
    )
    return materialize(ranked.filter(F.col("rank") <= k).drop("rank").distinct())
