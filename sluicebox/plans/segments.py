"""Customer segmentation jobs that cluster on standardised features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.arrays import argmax
from sluicebox.operators.blocks import NoTrainingRows, TrainingRows
from sluicebox.operators.clustering import dendrogram
from sluicebox.operators.clustering.dbscan import dbscan
from sluicebox.operators.clustering.density import density_clusters
from sluicebox.operators.clustering.kmeans import (
    predict_clusters,
    fit_kmeans,
    with_chord_distance,
)
from sluicebox.operators.clustering.medoids import assign_to_medoids, fit_medoids
from sluicebox.operators.clustering.mixture import predict_components, fit_mixtures
from sluicebox.operators.clustering.reachability import reachability
from sluicebox.operators.clustering.silhouette import mean_silhouettes, with_silhouettes
from sluicebox.operators.clustering.single_linkage import single_linkage
from sluicebox.operators.clustering.spectral import (
    affinity_graph,
    normalized_cuts,
    spectral_clusters,
)
from sluicebox.operators.clustering.ward import ward_linkage
from sluicebox.operators.features import fit_principal_components
from sluicebox.operators.joins import union_all, with_totals
from sluicebox.operators.learning.metrics import mark_best
from sluicebox.operators.neighbours.search import nearest_neighbours, explode_neighbours
from sluicebox.plans import model_job
from sluicebox.plans.customers import load_customer_vectors
from sluicebox.runtime import (
    DEFAULT_SEED,
    frees_scratch,
    map_concurrently,
    materialize,
    repartition_if_small,
)
from sluicebox.sources.outputs import OutputFolder

REFINED_FEATURES = ("items_mean", "amount_mean", "gap_mean", "recency_days")
LINKAGES = {"single": single_linkage, "ward": ward_linkage}


@model_job("customer_id long, segment int, distance double")
def kmeans_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each customer's k-means segment (best of 20 initialisations) and distance to its centroid."""
    points = load_customer_vectors(spark, data_dir)
    with TrainingRows(points) as training_rows:
        (model,) = fit_kmeans(training_rows, [k], seed=seed)
    centroids = [
        (segment, centroid, model.cost)
        for segment, centroid in enumerate(model.means.tolist())
    ]
    OutputFolder(spark, output_dir).report(
        centres=spark.createDataFrame(
            centroids, "segment int, centre array<double>, total_cost double"
        )
    )
    return points.withColumn("segment", model.cluster()).select(
        F.col("id").alias("customer_id"),
        "segment",
        model.distance_to_mean(F.col("segment")).alias("distance"),
    )


@model_job("customer_id long, segment int, x double, y double")
def segment_map(
    spark: SparkSession, data_dir: str, k: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each customer's k-means segment and projection onto the first two principal components, for plotting."""
    points = load_customer_vectors(spark, data_dir)
    with TrainingRows(points) as training_rows:
        (model,) = fit_kmeans(training_rows, [k], seed=seed)
    pca = fit_principal_components(points, 2)
    coordinates = {axis: pca.score(F.col("vector"), i) for i, axis in enumerate("xy")}
    return _rename_id_to_customer_id(points).withColumns(
        {"segment": model.cluster(), **coordinates}
    )


@model_job("customer_id long, segment int, probabilities array<double>")
def soft_segments(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = REFINED_FEATURES,
    k: int = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a Gaussian mixture on the given features and return each customer's segment membership probabilities."""
    points = load_customer_vectors(spark, data_dir, features)
    with TrainingRows(points) as training_rows:
        (model,) = fit_mixtures(training_rows, [k], seed=seed)
    return points.withColumn("probabilities", model.probabilities()).select(
        F.col("id").alias("customer_id"),
        argmax(F.col("probabilities")).alias("segment"),
        "probabilities",
    )


@model_job(
    "k int, centres array<array<double>>, cost double, mean_distance double, mean_silhouette double, "
    "chord_distance double, is_elbow boolean, is_best_silhouette boolean"
)
@frees_scratch
def kmeans_sweep(
    spark: SparkSession,
    data_dir: str,
    max_k: int = 19,
    error: float = 0.02,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the k-means cost and mean silhouette for each k from 2, flagging the elbow and the best silhouette.

    Mean silhouettes are estimated to within ``error``.
    """
    points = load_customer_vectors(spark, data_dir)
    ks = range(2, min(max_k + 1, points.select("vector").distinct().count()))
    if not ks:
        raise NoTrainingRows("a sweep needs at least three distinct points")
    with TrainingRows(points, min_rows_per_task=250) as training_rows:
        models = fit_kmeans(training_rows, ks, seed=seed)
    metrics = [
        (i, k, m.centres.tolist(), m.cost, m.mean_distance)
        for i, (k, m) in enumerate(zip(ks, models))
    ]
    cost_curve = spark.createDataFrame(
        metrics,
        "clustering int, k int, centres array<array<double>>, cost double, mean_distance double",
    )
    assignments = materialize(
        repartition_if_small(points).withColumn("clusters", predict_clusters(models))
    )
    silhouettes = mean_silhouettes(assignments, error, seed)
    sweep = with_chord_distance(
        materialize(cost_curve.join(silhouettes, "clustering").drop("clustering")),
        "k",
        "cost",
    )
    sweep = mark_best(sweep, "is_elbow", F.col("chord_distance"), ["k"])
    return mark_best(sweep, "is_best_silhouette", F.col("mean_silhouette"), ["k"])


@model_job("customer_id long, segment int, silhouette double, segment_mean double")
def segment_silhouettes(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    error: float = 0.01,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each customer's silhouette score (-1 to 1) and the mean score of their k-means segment.

    The overall mean is accurate to within ``error``, and each individual score to within ``5 * error``.
    """
    points = load_customer_vectors(spark, data_dir)
    with TrainingRows(points) as training_rows:
        models = fit_kmeans(training_rows, [k], seed=seed)
    scored = with_silhouettes(
        materialize(
            repartition_if_small(points).withColumn(
                "clusters", predict_clusters(models)
            )
        ),
        error,
        seed,
    )
    silhouettes = scored.selectExpr(
        "id AS customer_id", "clusters[0] AS segment", "silhouettes[0] AS silhouette"
    )
    return with_totals(
        materialize(silhouettes.fillna(0.0)),
        ["segment"],
        segment_mean=F.avg("silhouette"),
    )


@model_job(
    "k int, customer_id long, component int, mean_silhouette double, is_best boolean"
)
def mixture_sweep(
    spark: SparkSession,
    data_dir: str,
    max_k: int = 9,
    error: float = 0.02,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each customer's Gaussian mixture component for each k from 2, flagging the best mean silhouette."""
    points = load_customer_vectors(spark, data_dir)
    with TrainingRows(points) as training_rows:
        models = fit_mixtures(training_rows, range(2, max_k + 1), seed=seed)
    assignments = materialize(
        repartition_if_small(points).withColumn("clusters", predict_components(models))
    )
    silhouettes = materialize(mean_silhouettes(assignments, error, seed))
    model_scores = mark_best(
        silhouettes, "is_best", F.col("mean_silhouette"), ["clustering"]
    )
    components = assignments.select(
        "id", F.posexplode("clusters").alias("clustering", "component")
    )
    # Safe to broadcast: there is only one row per value of k.
    return components.join(F.broadcast(model_scores), "clustering").selectExpr(
        "clustering + 2 AS k",
        "id AS customer_id",
        "component",
        "mean_silhouette",
        "is_best",
    )


@model_job("customer_id long, medoid_id long, distance double")
def representative_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    n_candidates: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select k customers as medoids and return each customer's nearest medoid and distance to it.

    The ``swaps`` report gives the relative reduction in total distance from the best of ``n_candidates`` replacements.
    """
    points = load_customer_vectors(spark, data_dir)
    medoids, best_saving = fit_medoids(points, k, n_candidates, seed=seed)
    OutputFolder(spark, output_dir).report(
        swaps=spark.range(1).select(F.lit(best_saving).alias("best_saving"))
    )
    return _rename_id_to_customer_id(assign_to_medoids(points, medoids))


@model_job("customer_id long, cluster int")
@frees_scratch
def spectral_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    gamma: float = 1.0,
    n_neighbours: int = 15,
    n_groups: int = 256,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run spectral clustering on the customers' nearest-neighbour graph with affinity exp(-gamma * squared distance).

    Clusters may be non-convex and unbalanced: a large ``gamma`` splits off small outlying groups. The ``cuts`` report
    gives the fraction of each cluster's affinity that lies on edges to other clusters.
    """
    points = load_customer_vectors(spark, data_dir)
    graph = affinity_graph(points, gamma, n_neighbours)
    clusters = spectral_clusters(points, k, graph, n_groups, seed)
    OutputFolder(spark, output_dir).report(cuts=normalized_cuts(graph, clusters))
    return _rename_id_to_customer_id(clusters)


def nearest_customers(spark: SparkSession, data_dir: str, k: int = 33) -> DataFrame:
    """Return each customer's exact k nearest neighbours. Use ``k_distance`` to choose a density clustering radius."""
    neighbours = nearest_neighbours(load_customer_vectors(spark, data_dir), k)
    with_k_distance = neighbours.withColumn(
        "k_distance", F.try_element_at("neighbours.distance", F.lit(-1))
    )
    return _rename_id_to_customer_id(explode_neighbours(with_k_distance, "k_distance"))


def approximate_nearest_customers(
    spark: SparkSession, data_dir: str, k: int = 5, recall: float = 0.95
) -> DataFrame:
    """Return each customer's approximate k nearest neighbours, probing the fewest cells that reach ``recall``."""
    return _rename_id_to_customer_id(
        explode_neighbours(
            nearest_neighbours(load_customer_vectors(spark, data_dir), k, recall)
        )
    )


def dbscan_clusters(
    spark: SparkSession, data_dir: str, radius: float = 3.0, min_points: int = 33
) -> DataFrame:
    """Cluster customers with DBSCAN, labelling unclustered customers as noise."""
    return _rename_id_to_customer_id(
        dbscan(load_customer_vectors(spark, data_dir), radius, min_points)
    )


def hdbscan_clusters(
    spark: SparkSession, data_dir: str, min_points: int = 10, min_size: int = 10
) -> DataFrame:
    """Return each customer's HDBSCAN cluster and core distance. Handles varying density without a fixed radius."""
    return _rename_id_to_customer_id(
        density_clusters(load_customer_vectors(spark, data_dir), min_points, min_size)
    )


def density_reachability(
    spark: SparkSession, data_dir: str, radius: float = 3.0, min_points: int = 33
) -> DataFrame:
    """Return each customer's core distance, reachability distance and predecessor."""
    return _rename_id_to_customer_id(
        reachability(load_customer_vectors(spark, data_dir), radius, min_points)
    )


def single_linkage_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full single-linkage dendrogram of all customers."""
    return _format_merges(single_linkage(load_customer_vectors(spark, data_dir)))


def ward_dendrogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full Ward (minimum variance) dendrogram of all customers."""
    return _format_merges(ward_linkage(load_customer_vectors(spark, data_dir)))


@frees_scratch
def tree_cuts(
    spark: SparkSession, data_dir: str, height: float = 4.0, linkage: str = "single"
) -> DataFrame:
    """Return flat clusters from cutting the single-linkage or Ward dendrogram at ``height`` and at its elbow."""
    linkage_fn = LINKAGES[linkage]
    points = load_customer_vectors(spark, data_dir)
    merges = linkage_fn(points)
    elbow_k, elbow_height = dendrogram.tree_elbow(merges) or (None, None)
    clusters = dendrogram.cut_tree(
        points.select("id"), merges, height, "height_cluster"
    )
    clusters = clusters.withColumn("elbow_k", F.lit(elbow_k).cast("int"))
    if elbow_k is None:
        return _rename_id_to_customer_id(
            clusters.withColumn("elbow_cluster", F.lit(None).cast("long"))
        )
    return _rename_id_to_customer_id(
        dendrogram.cut_tree(clusters, merges, elbow_height, "elbow_cluster")
    )


def ward_clusters(spark: SparkSession, data_dir: str, height: float = 4.0) -> DataFrame:
    """Return flat Ward clusters. The elbow cut gives compact segments, whereas single linkage splits off outliers."""
    return tree_cuts(spark, data_dir, height, "ward")


@frees_scratch
def tree_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each customer's single-linkage and Ward cluster at the lowest cut that yields at most k clusters."""
    points = load_customer_vectors(spark, data_dir)

    def cut_dendrogram(linkage: str) -> DataFrame:
        merges = LINKAGES[linkage](points)
        height = dendrogram.height_for_count(merges, k)
        assignments = dendrogram.cut_tree(
            points.select("id"), merges, height, "cluster_id"
        )
        with_sizes = with_totals(assignments, ["cluster_id"], n_customers=F.count("*"))
        return with_sizes.select(
            F.lit(linkage).alias("linkage"), "*", F.lit(height).alias("cut_height")
        )

    return _rename_id_to_customer_id(
        union_all(map_concurrently(spark, cut_dendrogram, LINKAGES))
    )


@frees_scratch
def tree_faithfulness(
    spark: SparkSession, data_dir: str, error: float = 0.02, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the cophenetic correlations of the single-linkage and Ward dendrograms to within ``error``."""
    points = load_customer_vectors(spark, data_dir)
    trees = dict(
        zip(
            LINKAGES,
            map_concurrently(
                spark, lambda linkage_fn: linkage_fn(points), LINKAGES.values()
            ),
        )
    )
    counts = points.agg(F.count("*").alias("n_customers")).select(
        F.explode(F.lit(list(trees))).alias("linkage"), "*"
    )
    return counts.join(
        dendrogram.cophenetic_correlations(points, trees, error, seed),
        "linkage",
        "left",
    )


def _rename_id_to_customer_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "customer_id")


def _format_merges(merges: DataFrame) -> DataFrame:
    return merges.select(
        "step",
        "left_id",
        "right_id",
        "height",
        dendrogram.merged_size().alias("n_customers"),
    )
