"""Local outlier factor (Breunig, Kriegel, Ng and Sander 2000)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.neighbours.search import nearest_neighbours, explode_neighbours
from sluicebox.runtime import materialize

# Keeps the density finite for points with many duplicates.
MIN_REACHABILITY_DISTANCE = 1e-10


def local_outlier_factors(
    points: DataFrame, k: int = 5, threshold: float = 1.0
) -> DataFrame:
    """Add ``k_distance``, ``density``, ``factor`` and ``is_outlier`` based on each point's k nearest neighbours."""
    k_distance = F.coalesce(F.array_max("neighbours.distance"), F.lit(0.0))
    knn = materialize(
        nearest_neighbours(points, k).withColumn("k_distance", k_distance)
    )
    edges = explode_neighbours(knn)

    reachability = edges.join(
        knn.selectExpr("id AS neighbour_id", "k_distance"), "neighbour_id"
    )
    density = 1 / (
        F.avg(F.greatest("distance", "k_distance")) + MIN_REACHABILITY_DISTANCE
    )
    densities = materialize(reachability.groupBy("id").agg(density.alias("density")))
    neighbour_densities = (
        edges.join(densities.toDF("neighbour_id", "density"), "neighbour_id")
        .groupBy("id")
        .avg("density")
    )

    factors = densities.join(neighbour_densities, "id").withColumn(
        "factor", F.col("avg(density)") / F.col("density")
    )
    scored = knn.join(factors, "id", "left").fillna(
        {"density": 1 / MIN_REACHABILITY_DISTANCE, "factor": 1.0}
    )
    is_outlier = (F.col("factor") > threshold + 1e-9).alias("is_outlier")
    return scored.select(*points.columns, "k_distance", "density", "factor", is_outlier)
