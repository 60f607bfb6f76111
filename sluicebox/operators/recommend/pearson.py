"""Top-k similar entities by the Pearson correlation of their weights on shared items."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.numeric import correlation
from sluicebox.functions.seeded import set_digest
from sluicebox.operators.blocks import Block
from sluicebox.operators.graph.edges import symmetrize_edges
from sluicebox.operators.joins import join_aggregate, map_block_pairs, union_all
from sluicebox.operators.ordering import row_numbers, top_k_per_group
from sluicebox.operators.recommend.links import (
    SEARCH_BLOCK_ROWS,
    SplitLinks,
    as_lists,
    highest,
    shared_entries,
)
from sluicebox.runtime import frees_scratch, materialize

DECIMALS = 6
BATCH_GROWTH_FACTOR = 2


@frees_scratch
def most_correlated(
    links: DataFrame,
    k: int,
    min_common: int = 3,
    block_rows: int = SEARCH_BLOCK_ROWS,
    **limits: int,
) -> DataFrame:
    """Return each entity's exact top k neighbours as ``(entity, rank, other, n_common, correlation)``.

    ``links`` must contain distinct ``(entity, item, weight)`` rows. Among entities with identical links, only the
    k + 1 smallest ids are compared. The rest cannot appear in any top k, and reuse the neighbours of the last one
    compared. ``limits`` are passed to :class:`SplitLinks` and do not affect the result.
    """
    digests = materialize(
        links.groupBy("entity").agg(set_digest("item", "weight").alias("digest"))
    )
    retained = materialize(
        top_k_per_group(digests, ["digest"], ["entity"], k + 1, "copy_no")
    )
    last_retained = retained.filter(F.col("copy_no") == k + 1).selectExpr(
        "digest", "entity AS src"
    )
    representatives = digests.join(last_retained, "digest", "left").select(
        "entity", F.least("entity", "src").alias("src")
    )

    split = SplitLinks(links.join(retained, "entity", "left_semi"), **limits)
    scored = symmetrize_edges(_correlate_joined_pairs(split, min_common)).unionByName(
        _correlate_hub_pairs(split, k, min_common, block_rows)
    )
    deduplicated = scored.groupBy("src", "dst", "n_common").agg(
        F.round(F.max("correlation"), DECIMALS).alias("correlation")
    )
    top_k = top_k_per_group(deduplicated, ["src"], [F.desc("correlation"), "dst"], k)
    return join_aggregate(representatives, top_k, "src").selectExpr(
        "entity", "rank", "dst AS other", "n_common", "correlation"
    )


def _correlate_joined_pairs(split: SplitLinks, min_common: int) -> DataFrame:
    """Compute the correlation of each pair from the self-join. Hub items contribute weights but generate no pairs."""
    cooccurrences = split.meetings().selectExpr(
        "src", "dst", "src_weight AS x", "dst_weight AS y"
    )
    pairs = cooccurrences.select("src", "dst").distinct()
    hub_weights = split.hub_lists.selectExpr(
        "entity", "map_from_arrays(items, weights)"
    )
    pairs_with_hubs = pairs.join(hub_weights.toDF("src", "xs"), "src").join(
        hub_weights.toDF("dst", "ys"), "dst"
    )
    shared_hubs = pairs_with_hubs.selectExpr(
        "*", "explode(array_intersect(map_keys(xs), map_keys(ys))) AS hub"
    )
    grouped = cooccurrences.union(
        shared_hubs.selectExpr("src", "dst", "xs[hub]", "ys[hub]")
    ).groupBy("src", "dst")
    scored = grouped.agg(
        F.count("*").alias("n_common"),
        correlation(F.col("x"), F.col("y")).alias("correlation"),
    )
    return scored.filter((F.col("n_common") >= min_common) & F.isnotnull("correlation"))


def _correlate_hub_pairs(
    split: SplitLinks, k: int, min_common: int, block_rows: int
) -> DataFrame:
    """Return each entity's top k per block of candidates that share a hub item, pruning those that cannot rank.

    Prefix filtering: a pair that shares only hubs must share one outside each entity's ``min_common - 1`` most
    popular. Its correlation is undefined if either entity has the same weight on all its hubs.

    Candidates are searched in batches of doubling size, in ascending id order. Correlation is at most 1 and ties go
    to the smaller id, so an entity with k perfectly correlated neighbours skips all later batches. A fixed fraction
    of the entities that share a few hubs correlate perfectly on them, so the number of comparisons per entity stops
    growing with hub popularity.
    """
    eligible = split.hub_lists.filter(F.size("items") >= min_common).filter(
        "array_min(weights) < array_max(weights)"
    )
    prefixes = eligible.selectExpr(
        "entity", f"slice(items, 1, size(items) - {min_common - 1}) AS probed"
    )
    profiles = materialize(
        as_lists(split.table.join(eligible, "entity", "left_semi")).join(
            prefixes, "entity"
        )
    )

    def search(*sides: DataFrame) -> DataFrame:
        by_hub = (
            side.selectExpr("explode(probed) AS item", "entity", "items", "weights")
            for side in sides
        )
        schema = "src long, dst long, n_common long, correlation double"
        return map_block_pairs(
            *by_hub, "item", partial(_search_block, k, min_common), schema, block_rows
        )

    if (n_candidates := profiles.count()) <= block_rows:
        return search(profiles, profiles)
    candidates = materialize(row_numbers(profiles, ["entity"], "place"))
    queries = profiles
    results = []
    start = 1
    end = block_rows
    while start <= n_candidates and not queries.isEmpty():
        results.append(
            materialize(
                search(queries, candidates.filter(F.col("place").between(start, end)))
            )
        )
        perfect_matches = (
            union_all(results)
            .filter(F.round("correlation", DECIMALS) == 1)
            .groupBy(F.col("src").alias("entity"))
        )
        completed = perfect_matches.agg(F.count_distinct("dst").alias("n")).filter(
            F.col("n") >= k
        )
        queries = materialize(queries.join(completed, "entity", "left_anti"))
        start = end + 1
        end = BATCH_GROWTH_FACTOR * end
    return union_all(results)


def _search_block(
    k: int, min_common: int, queries: pa.Table, holders: pa.Table
) -> Block:
    holders = holders.sort_by("entity")
    xs, ys = (
        pc.list_flatten(side["weights"]).to_numpy().astype(float)
        for side in (queries, holders)
    )
    candidate_ids = holders["entity"].to_numpy()
    results = []
    for entity, (rows, x_idx, y_idx) in zip(
        queries["entity"].to_pylist(), shared_entries(queries, holders)
    ):
        n_common = np.bincount(rows)
        x, y = (
            values - (np.bincount(rows, values) / n_common)[rows]
            for values in (xs[x_idx], ys[y_idx])
        )
        sum_sq_product = np.bincount(rows, x * x) * np.bincount(rows, y * y)
        valid = np.flatnonzero(
            (n_common >= min_common) & (sum_sq_product > 0) & (candidate_ids != entity)
        )
        correlations = (
            np.bincount(rows, x * y)[valid] / np.sqrt(sum_sq_product[valid])
        ).clip(-1, 1)
        top_k = highest(correlations.round(DECIMALS), k)
        results.append(
            (
                np.full(len(top_k), entity),
                candidate_ids[valid[top_k]],
                n_common[valid[top_k]],
                correlations[top_k],
            )
        )
    return dict(
        zip(
            ("src", "dst", "n_common", "correlation"),
            map(np.concatenate, zip(*results)),
        )
    )
