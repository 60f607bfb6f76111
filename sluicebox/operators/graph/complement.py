"""A run-length encoded graph complement, using space linear in the size of the original graph.

Nodes are indexed in ascending id order. A node and its neighbours split that index into at most ``degree + 2`` runs,
which contain exactly its non-neighbours. Each run stores the number of non-neighbours before it, so finding the i-th
non-neighbour (select) or the position of a given one (rank) takes a single lookup. No step collects all of a node's
runs in one task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.seeded import random_index
from sluicebox.operators.graph.edges import symmetrize_edges, degrees
from sluicebox.operators.ordering import row_numbers
from sluicebox.runtime import (
    DEFAULT_SEED,
    repartition_by_keys,
    frees_scratch,
    materialize,
)

PAIRS_PER_STRETCH = 4096


@dataclass(frozen=True)
class ComplementGraph:
    """The complement of a graph. Indices and positions are zero-based.

    ``line`` is the node index: each ``node`` with its index (``place``) and non-neighbour count (``n_total``).
    ``runs`` has one row per node and run, with the run's ``first`` and ``last`` node, ``size``, ``start`` index,
    the number of preceding non-neighbours (``n_before``) and ``n_total``.
    """

    n_nodes: int
    line: DataFrame
    runs: DataFrame

    def pairs(self, sources: DataFrame) -> DataFrame:
        """Return ``(node, other)`` for each non-neighbour of each source ``node``. Long runs are split across tasks."""
        source_runs = self.runs.join(sources, "node", "left_semi")
        chunk_size = PAIRS_PER_STRETCH
        chunks = source_runs.selectExpr(
            "node",
            "start + size AS stop",
            f"explode(sequence(start, start + size - 1, {chunk_size})) at",
        )
        indices = F.explode(
            F.sequence("at", F.least(F.col("at") + chunk_size, "stop") - 1)
        ).alias("place")
        return self._named(
            repartition_by_keys(chunks, "node", "at").select("node", indices)
        ).select("node", "other")

    def select(self, queries: DataFrame) -> DataFrame:
        """Add the non-neighbour at each ``(node, position)`` as ``other``, dropping out-of-range positions."""
        matched = self._runs_at(queries, "position", "n_before")
        return self._named(
            matched.selectExpr(*queries.columns, "start + position - n_before AS place")
        )

    def rank(self, queries: DataFrame) -> DataFrame:
        """Invert :meth:`select`: add ``position`` to ``(node, other)`` rows, dropping pairs not in the complement."""
        matched = self._runs_at(
            queries.join(self.line.selectExpr("node AS other", "place"), "other"),
            "place",
            "start",
        )
        return matched.selectExpr(
            *queries.columns, "n_before + place - start AS position"
        )

    def sample(self, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
        """Sample ``k`` distinct non-neighbours per node, or all if it has fewer, as ``(node, draw, other)`` rows.

        Each non-neighbour is equally likely. Positions are rotated by a random offset and split into ``k`` strata
        with one draw from each, which avoids rejection sampling.
        """
        nodes = self.line.selectExpr(
            "node", "n_total", f"least({k}, n_total) AS k"
        ).filter("k > 0")
        draws = nodes.selectExpr("*", "explode(sequence(1, int(k))) AS draw")
        low, high = (
            F.expr(f"n_total * ({stratum}) div k") for stratum in ("draw - 1", "draw")
        )
        rotated = (
            low
            + random_index(seed, high - low, "node", "draw")
            + random_index(seed, F.col("n_total"), "node")
        )
        return self.select(
            draws.select("node", "draw", (rotated % F.col("n_total")).alias("position"))
        ).drop("position")

    def _named(self, df: DataFrame) -> DataFrame:
        return df.join(self.line.selectExpr("place", "node AS other"), "place").drop(
            "place"
        )

    def _runs_at(self, queries: DataFrame, position: str, start: str) -> DataFrame:
        """Range-join each query to the run containing it, using about ``degree + 1`` equal-width bins per node."""

        def bin_sql(index_sql: str) -> str:
            return f"({index_sql}) div ({self.n_nodes} div ({self.n_nodes} - n_total))"

        run_bins_sql = f"explode(sequence({bin_sql(start)}, {bin_sql(f'{start} + size - 1')})) AS cell"
        binned_queries = queries.join(
            self.line.select("node", "n_total"), "node"
        ).withColumn("cell", F.expr(bin_sql(position)))
        candidates = binned_queries.join(
            self.runs.selectExpr("node", "start", "size", "n_before", run_bins_sql),
            ["node", "cell"],
        )
        return candidates.filter(f"{position} - {start} BETWEEN 0 AND size - 1")


def build_complement_graph(nodes: DataFrame, edges: DataFrame) -> ComplementGraph:
    """Build the complement of a graph whose ``edges`` are in the form returned by ``to_undirected_edges``.

    The node set is the union of the edge endpoints and the non-null ``node`` values in ``nodes``.
    """
    node_index = _with_node_positions(
        nodes.select("node")
        .dropna()
        .distinct()
        .join(degrees(edges), "node", "full")
        .fillna(0, "degree")
    )
    n_nodes, min_node, max_node = node_index.agg(
        F.count("*"), F.min("node"), F.max("node")
    ).first()
    node_index = node_index.withColumn("n_total", n_nodes - 1 - F.col("degree"))

    excluded_pairs = symmetrize_edges(edges.select("src", "dst")).union(
        node_index.select("node", "node")
    )
    split_points = materialize(
        excluded_pairs.join(
            node_index.selectExpr("node AS dst", "place", "previous", "following"),
            "dst",
        )
    )
    # A node's i-th split point ends gap i and starts gap i + 1.
    gap_boundaries = row_numbers(
        split_points, ["place"], "gap", ["src"], start=0
    ).selectExpr(
        "src AS node",
        "stack(2, gap, NULL, NULL, previous, place, gap + 1, following, place + 1, NULL, NULL)"
        " (gap, first, start, last, stop)",
    )
    default_bounds = {"first": min_node, "start": 0, "last": max_node, "stop": n_nodes}
    bounds = [
        F.coalesce(F.max(name), F.lit(default)).alias(name)
        for name, default in default_bounds.items()
    ]
    runs = gap_boundaries.groupBy("node", "gap").agg(*bounds).filter("start < stop")
    runs_with_sizes = runs.selectExpr(
        "node",
        "first",
        "last",
        "stop - start AS size",
        "start",
        "start - gap AS n_before",
    )
    return ComplementGraph(
        n_nodes,
        node_index,
        materialize(runs_with_sizes.join(node_index.select("node", "n_total"), "node")),
    )


@frees_scratch
def _with_node_positions(nodes: DataFrame) -> DataFrame:
    """Add each node's index (``place``) and the ``previous`` and ``following`` nodes in id order."""
    node_index = numbered = materialize(
        row_numbers(materialize(nodes), ["node"], "place", start=0)
    )
    for name, offset in (("previous", 1), ("following", -1)):
        node_index = node_index.join(
            numbered.selectExpr(f"place + {offset} AS place", f"node AS {name}"),
            "place",
            "left",
        )
    return node_index
