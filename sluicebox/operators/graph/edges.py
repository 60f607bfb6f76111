"""Edge table transformations and node degrees."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_undirected_edges(
    pairs: DataFrame, src_col: str = "src", dst_col: str = "dst", by: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated edges with ``src < dst``, dropping self-loops and null endpoints."""
    endpoints = [
        F.least(src_col, dst_col).alias("src"),
        F.greatest(src_col, dst_col).alias("dst"),
    ]
    return (
        pairs.filter(F.col(src_col) != F.col(dst_col))
        .select(*by, *endpoints)
        .distinct()
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions in a single scan, preserving its other columns."""
    arcs = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges.select(
        *(column for column in edges.columns if column not in ("src", "dst")),
        F.inline(arcs)
    )


def degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(node, degree)`` for an undirected graph, counting parallel edges separately."""
    return (
        symmetrize_edges(edges)
        .groupBy(*by, F.col("src").alias("node"))
        .agg(F.count("*").alias("degree"))
    )


def relabel_edges(
    edges: DataFrame, labels: DataFrame, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Replace each endpoint with its label from a ``(node, label)`` table. Unlabelled endpoints are unchanged."""
    for endpoint in ("src", "dst"):
        lookup = labels.select(
            *by, F.col("node").alias(endpoint), F.col(label_col).alias("_label")
        )
        edges = (
            edges.join(lookup, [*by, endpoint], "left")
            .withColumn(endpoint, F.coalesce("_label", endpoint))
            .drop("_label")
        )
    return edges
