"""Community detection on many graphs at once by minimising the two-level map equation (Rosvall and Bergstrom 2008).

With f(x) = x ln x, and edge counts in place of visit rates, the code length is, up to constants,
f(total exit weight) - 2 * sum of f(exit) + sum of f(exit + volume) over the communities.

Communities are first merged until no merge reduces the code length, then individual nodes are moved until no move
does. Updates are synchronous, so the algorithm does not depend on graph size or partitioning. Large graphs run each
step as joins and aggregations, which distribute any graph or community across tasks. Small graphs run all steps
locally after a single shuffle.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.functions.seeded import random_sort_key
from sluicebox.operators.blocks import map_groups
from sluicebox.operators.graph.components import relabel_by_min_node
from sluicebox.operators.graph.contraction import (
    contract_graph,
    select_merges_by_volume,
)
from sluicebox.operators.graph.edges import symmetrize_edges
from sluicebox.operators.graph.small_communities import (
    SAVING_TOLERANCE,
    IMPROVEMENT_FACTOR,
    block_communities,
    hash_bit_offset,
)
from sluicebox.operators.joins import join_aggregate, union_all
from sluicebox.runtime import (
    DEFAULT_SEED,
    repartition_by_keys,
    frees_scratch,
    materialize,
    compute_rows_per_task,
)


@frees_scratch
def map_communities(
    edges: DataFrame,
    components: DataFrame,
    seed: int = DEFAULT_SEED,
    task_arcs: int | None = None,
) -> DataFrame:
    """Return ``(graph, node, community)`` for edges ``(graph, src, dst)``, using the smallest node as community id.

    Duplicate edges are allowed, but self-loops are not. A graph falls back to its connected ``components`` if they
    give a shorter code length. Graphs with at most ``task_arcs`` arcs (by default, the rows-per-task target) are each
    processed in a single task; larger graphs use distributed joins.
    """
    arcs = materialize(
        symmetrize_edges(edges)
        .groupBy("graph", "src", "dst")
        .agg(F.count("*").alias("weight"))
    )
    arc_counts = arcs.groupBy("graph").count()
    total_arcs, max_arcs = arc_counts.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    task_arcs = task_arcs or compute_rows_per_task(arcs.sparkSession, total_arcs)
    if max_arcs <= task_arcs:
        return _detect_communities_locally(arcs, seed)
    large_graphs = materialize(arc_counts.filter(F.col("count") > task_arcs))
    large_arcs, large_components = (
        materialize(df.join(large_graphs, "graph", "left_semi"))
        for df in (arcs, components)
    )
    return _detect_communities_locally(
        arcs.join(large_graphs, "graph", "left_anti"), seed
    ).union(_detect_communities_distributed(large_arcs, large_components, seed))


def _detect_communities_locally(arcs: DataFrame, seed: int) -> DataFrame:
    schema = arcs.selectExpr("graph", "src AS node", "src AS community").schema.toDDL()
    partitioned_arcs = repartition_by_keys(arcs, "graph").withColumn(
        "order", random_sort_key(seed, "src")
    )
    return map_groups(partitioned_arcs, ["graph"], block_communities, schema)


def _detect_communities_distributed(
    arcs: DataFrame, components: DataFrame, seed: int
) -> DataFrame:
    _, merged_labels = contract_graph(
        arcs,
        lambda level_arcs: _propose_merges(level_arcs, seed),
        ["graph"],
        broadcasts=False,
    )
    # Every iteration joins new labels to the same arcs, so partition by the join key and cache to shuffle only once.
    cached_arcs = repartition_by_keys(arcs, "graph", "dst").persist()
    try:
        labels = _refine_labels(
            cached_arcs,
            materialize(merged_labels.withColumnRenamed("group", "community")),
            seed,
        )
    finally:
        cached_arcs.unpersist()

    baseline_labels = components.withColumnRenamed("component", "community")
    src_labels = _hint_shuffle_join(baseline_labels.withColumnRenamed("node", "src"))
    arcs_by_component = arcs.join(src_labels, ["graph", "src"]).groupBy(
        "graph", "community"
    )
    baseline_lengths = (
        arcs_by_component.agg(F.expr(f"{_xlogx_sql('sum(weight)')} AS own"))
        .groupBy("graph")
        .agg(F.expr("sum(own) undivided"))
    )
    improved_labels = join_aggregate(labels, baseline_lengths, "graph").filter(
        F.col("length") < IMPROVEMENT_FACTOR * F.col("undivided")
    )
    relabelled = materialize(
        relabel_by_min_node(improved_labels, "community", ["graph"])
    )
    return relabelled.unionByName(
        baseline_labels.join(
            relabelled.select("graph").distinct(), "graph", "left_anti"
        )
    )


def _hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, or the planner would broadcast node and community tables via the driver every step."""
    return df.hint("shuffle_hash")


def _with_graph_totals(
    df: DataFrame, source_df: DataFrame, aggregates: dict[str, Column]
) -> DataFrame:
    """Compute named per-graph aggregates over the materialized ``source_df`` and join them to ``df``."""
    totals = source_df.groupBy("graph").agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return join_aggregate(df, totals, "graph")


def _with_volumes_and_exits(
    links: DataFrame, endpoint_prefixes: dict[str, str]
) -> DataFrame:
    """Add :func:`_volume_and_exit_aggregates` columns to materialized links, for both endpoints and the whole graph.

    ``endpoint_prefixes`` maps each endpoint column to its output prefix; graph totals use the prefix ``all``. Links
    are symmetric, so one aggregate table serves both endpoints and is computed and shuffled only once.
    """
    is_internal_sql = " = ".join(endpoint_prefixes)
    enriched = links
    stats = _hint_shuffle_join(
        links.groupBy("graph", next(iter(endpoint_prefixes))).agg(
            *_volume_and_exit_aggregates("end", is_internal_sql).values()
        )
    )
    for endpoint, prefix in endpoint_prefixes.items():
        enriched = join_aggregate(
            enriched,
            stats.toDF("graph", endpoint, f"{prefix}_volume", f"{prefix}_exit"),
            ["graph", endpoint],
        )
    return _with_graph_totals(
        enriched, links, _volume_and_exit_aggregates("all", is_internal_sql)
    )


def _xlogx_sql(x: str) -> str:
    return f"({x}) * ln(greatest({x}, 1))"


def _community_code_length_sql(exit_weight: str, volume: str) -> str:
    return (
        f"({_xlogx_sql(f'{exit_weight} + {volume}')} - 2 * {_xlogx_sql(exit_weight)})"
    )


def _volume_and_exit_aggregates(prefix: str, is_internal_sql: str) -> dict[str, Column]:
    """Return aggregates for total weight (``<prefix>_volume``) and inter-community weight (``<prefix>_exit``)."""
    return {
        f"{prefix}_volume": F.sum("weight"),
        f"{prefix}_exit": F.expr(f"sum(if({is_internal_sql}, 0, weight))"),
    }


def _code_length_saving(
    old_lengths: list[str], new_lengths: list[str], new_total_exit: str
) -> Column:
    """Return the code length reduction of a merge or move, given the affected communities' old and new lengths."""
    return F.expr(
        f"{_xlogx_sql('all_exit')} - {_xlogx_sql(new_total_exit)} + {' + '.join(old_lengths)} - {' - '.join(new_lengths)}"
    )


def _propose_merges(arcs: DataFrame, seed: int) -> DataFrame:
    arcs_with_stats = _with_volumes_and_exits(arcs, {"src": "src", "dst": "dst"})
    saving = _code_length_saving(
        [
            _community_code_length_sql("src_exit", "src_volume"),
            _community_code_length_sql("dst_exit", "dst_volume"),
        ],
        [
            _community_code_length_sql(
                "src_exit + dst_exit - 2 * weight", "src_volume + dst_volume"
            )
        ],
        "all_exit - 2 * weight",
    )
    candidates = arcs_with_stats.withColumn("saving", saving).filter(
        f"src != dst AND saving > {SAVING_TOLERANCE} * all_volume"
    )
    return select_merges_by_volume(candidates, _level("saving"), seed, ["graph"])


def _level(column: str) -> Column:
    """Round a saving to single precision so that floating-point error does not break ties."""
    return F.col(column).cast("float")


def _refine_labels(arcs: DataFrame, labels: DataFrame, seed: int) -> DataFrame:
    """Move nodes until no move reduces the code length. The result includes each graph's code ``length``.

    Individually beneficial moves can conflict, so all moves in an iteration go in the same direction of community id
    order. An iteration that does not reduce a graph's code length is rolled back and retried at half the sampling
    rate. The best move is always included, and is guaranteed to help once it is the only one. A graph with no
    beneficial move has converged and is excluded from later iterations.
    """
    state = _compute_best_moves(arcs, labels)
    converged = []
    for iteration in itertools.count():
        converged.append(
            state.filter("top IS NULL").select("graph", "node", "community", "length")
        )
        if (active := state.filter("top IS NOT NULL")).isEmpty():
            return union_all(converged)
        hash_bits = F.shiftleft(
            random_sort_key(seed, "node"), hash_bit_offset(iteration)
        )
        is_sampled = F.shiftrightunsigned(hash_bits, 11) / float(2**53) < F.col("share")
        should_move = F.expr("node = top.node") | (
            is_sampled & F.expr("(community < goal) = top.rises")
        )
        community = (
            F.when(should_move, F.col("goal"))
            .otherwise(F.col("community"))
            .alias("community")
        )
        state = _compute_best_moves(
            arcs, active.select("graph", "node", community), active
        )


@frees_scratch
def _compute_best_moves(
    arcs: DataFrame, labels: DataFrame, so_far: DataFrame | None = None
) -> DataFrame:
    """Compute each node's best target community (``goal``) and its graph's code ``length`` and best move (``top``).

    If a previous state ``so_far`` is given, it is replaced only for graphs whose code length decreases. Other graphs
    keep their previous state with the sampling rate (``share``) halved.
    """
    labels = _hint_shuffle_join(labels)
    labelled_arcs = arcs.join(
        labels.toDF("graph", "dst", "goal"), ["graph", "dst"]
    ).withColumnRenamed("src", "node")
    links = labelled_arcs.groupBy("graph", "node", "goal").agg(
        F.sum("weight").alias("weight")
    )
    links = links.join(labels.toDF("graph", "node", "community"), ["graph", "node"])
    node_window = Window.partitionBy("graph", "node")
    links = links.withColumns(
        {
            name: aggregate.over(node_window)
            for name, aggregate in _volume_and_exit_aggregates(
                "node", "community = goal"
            ).items()
        }
    )
    links_with_stats = _with_volumes_and_exits(
        materialize(links), {"community": "home", "goal": "goal"}
    )

    source_length = _community_code_length_sql("home_exit", "home_volume")
    source_exit_delta = "node_volume - 2 * node_exit"
    target_exit_delta = "node_volume - 2 * weight"
    saving = _code_length_saving(
        [source_length, _community_code_length_sql("goal_exit", "goal_volume")],
        [
            _community_code_length_sql(
                f"home_exit + {source_exit_delta}", "home_volume - node_volume"
            ),
            _community_code_length_sql(
                f"goal_exit + {target_exit_delta}", "goal_volume + node_volume"
            ),
        ],
        f"all_exit + {source_exit_delta} + {target_exit_delta}",
    )
    is_improvement = F.expr(
        f"community != goal AND saving > {SAVING_TOLERANCE} * all_volume"
    )
    nodes = (
        links_with_stats.withColumn("saving", saving)
        .groupBy("graph", "node")
        .agg(
            F.max("community").alias("community"),
            F.max("all_exit").alias("all_exit"),
            F.max(
                F.when(
                    is_improvement, F.struct(_level("saving").alias("saving"), "goal")
                )
            ).alias("best"),
            F.expr(
                f"sum(CAST({source_length} * weight / home_volume AS decimal(38, 15))) AS own_code"
            ),
        )
    )
    move = F.struct("best.saving", "node", F.expr("community < best.goal AS rises"))
    graph_aggregates = {
        "codes": F.sum("own_code"),
        "top": F.max(F.when(F.isnotnull("best"), move)),
    }
    fields = [
        "community",
        "best.goal AS goal",
        "top",
        f"{_xlogx_sql('all_exit')} + double(codes) AS length",
        "1D AS share",
    ]
    nodes = materialize(nodes)
    state = _with_graph_totals(nodes, nodes, graph_aggregates)
    if so_far is None:
        return state.selectExpr("graph", "node", *fields)
    candidate_state = state.selectExpr(
        "graph", "node", f"struct({', '.join(fields)}) AS new"
    )
    next_state_sql = f"if(new.length < {IMPROVEMENT_FACTOR}D * length, new, struct(community, goal, top, length, share / 2 AS share)) kept"
    joined = candidate_state.join(_hint_shuffle_join(so_far), ["graph", "node"])
    return joined.selectExpr("graph", "node", next_state_sql).select(
        "graph", "node", "kept.*"
    )
