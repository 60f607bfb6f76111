"""Join utilities that handle skewed keys."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from sluicebox.operators.blocks import Block, to_batch
from sluicebox.runtime import shuffle_width

PAIR_BLOCK_ROWS = 512

_SALT_COLUMNS = ("_row", "_column")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to an aggregate with one row per key.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from a shuffle,
    which an aggregate does not. The rebalance hint adds that shuffle at a cost of one row per key.
    """
    return df.join(
        aggregate_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def with_totals(
    df: DataFrame, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, or global aggregates if ``by`` is empty.

    This replaces a window function, which would shuffle all of a group's rows to a single task.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    if not by:
        global_totals = df.agg(F.struct(*agg_exprs)).scalar()
        return df.withColumn("_totals", global_totals).select(*df.columns, "_totals.*")
    keyed = df.withColumn("_group", F.struct(*by))
    return join_aggregate(
        keyed, keyed.groupBy("_group").agg(*agg_exprs), "_group"
    ).drop("_group")


def join_node_attributes(
    edges: DataFrame,
    nodes: DataFrame,
    node_key: str,
    endpoint_patterns: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Left-join node attributes to each edge endpoint.

    ``endpoint_patterns`` maps an endpoint column to a naming pattern for its attributes, such as ``{"src": "src_{}"}``.
    """
    attribute_cols = [
        column for column in nodes.columns if column != node_key and column not in by
    ]
    for endpoint, pattern in endpoint_patterns.items():
        renamed_cols = [
            F.col(node_key).alias(endpoint),
            *(F.col(name).alias(pattern.format(name)) for name in attribute_cols),
        ]
        edges = edges.join(nodes.select(*by, *renamed_cols), [*by, endpoint], "left")
    return edges


def blocked_join(
    left: DataFrame, right: DataFrame, on: str, block_rows: int = PAIR_BLOCK_ROWS
) -> DataFrame:
    """Run a salted many-to-many equi-join, for results that need every matching pair. Both sides are scanned twice.

    A skewed key is split into a grid of blocks with about ``block_rows`` rows per side, which spreads its matches
    across tasks.
    """
    left, right = _add_grid_salts(left, right, on, block_rows)
    return left.join(right.hint("shuffle_hash"), [on, *_SALT_COLUMNS]).drop(
        *_SALT_COLUMNS
    )


def map_block_pairs(
    left: DataFrame,
    right: DataFrame,
    on: str,
    compare: Callable[[pa.Table, pa.Table], Block],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Salt like :func:`blocked_join`, but pass both sides of each block to ``compare`` instead of joining them."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def compare_blocks(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        batches = (
            [to_batch(compare(left_block, right_block), arrow_schema)]
            if len(left_block) and len(right_block)
            else []
        )
        return pa.Table.from_batches(batches, arrow_schema)

    left, right = (
        side.toDF(*side.columns).groupBy(on, *_SALT_COLUMNS)
        for side in _add_grid_salts(left, right, on, block_rows)
    )
    return left.cogroup(right).applyInArrow(compare_blocks, schema)


def _add_grid_salts(
    left: DataFrame, right: DataFrame, on: str, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Hash each left row to one row of its key's grid and replicate it across columns; vice versa for right rows."""
    rows_by_key = (
        left.selectExpr(on, "1 AS _row", "0 AS _column")
        .union(right.selectExpr(on, "0", "1"))
        .groupBy(on)
    )
    grid_sizes = rows_by_key.agg(
        *(F.ceil(F.sum(axis) / block_rows).alias(f"{axis}s") for axis in _SALT_COLUMNS)
    )
    skewed_keys = grid_sizes.where("greatest(_rows, _columns) > 1")

    def add_salts(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        with_grid_size = (
            join_aggregate(df, skewed_keys, on, "left")
            .fillna(1, ["_rows", "_columns"])
            .where(f"{replica_axis}s > 0")
        )
        salted = with_grid_size.withColumn(
            hash_axis, F.pmod(F.xxhash64(*df.columns), f"{hash_axis}s")
        )
        replicated = salted.selectExpr(
            *df.columns,
            hash_axis,
            f"explode(sequence(0, {replica_axis}s - 1)) AS {replica_axis}",
        )
        return replicated.repartition(
            max(map(shuffle_width, (left, right))), on, *_SALT_COLUMNS
        )

    return add_salts(left, *_SALT_COLUMNS), add_salts(right, *reversed(_SALT_COLUMNS))


def relational_divide(
    links: DataFrame, entity_col: str, item_col: str, required_items: Sequence
) -> DataFrame:
    """Return the entities that are linked to every required item (relational division)."""
    matched = (
        links.where(F.col(item_col).isin(list(required_items)))
        .select(entity_col, item_col)
        .distinct()
    )
    return (
        matched.groupBy(entity_col)
        .count()
        .where(F.col("count") == len(set(required_items)))
        .select(entity_col)
    )


def shared_items(pairs: DataFrame, links: DataFrame, item_col: str) -> DataFrame:
    """Return ``(src, dst, item)`` for each item linked to both endpoints of a pair; ``links`` is ``(entity, item)``.

    Candidates come from the endpoint with fewer items, which avoids join fan-out on high-cardinality entities.
    """
    item_counts = (
        links.toDF("holder", item_col).groupBy("holder").count().hint("rebalance")
    )
    with_counts = join_node_attributes(
        pairs.select("src", "dst"),
        item_counts,
        "holder",
        {"src": "src_{}", "dst": "dst_{}"},
    )
    oriented = with_counts.selectExpr(
        "src",
        "dst",
        "if(src_count <= dst_count, src, dst) AS fewer",
        "if(src_count <= dst_count, dst, src) AS more",
    )
    candidates = oriented.join(links.toDF("fewer", item_col), "fewer")
    return candidates.join(
        links.toDF("more", item_col), ["more", item_col], "left_semi"
    ).select("src", "dst", item_col)
