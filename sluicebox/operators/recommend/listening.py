"""Artist recommendations based on user play counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.joins import join_aggregate
from sluicebox.operators.ordering import group_ranks
from sluicebox.operators.recommend.overlap import best_partners, leading_partners
from sluicebox.runtime import materialize


def listen_edges(listens: DataFrame) -> DataFrame:
    """Drop listens with nulls and deduplicate. A user-artist pair with two different weights yields two edges."""
    return listens.select("user_id", "artist_id", "weight").dropna().distinct()


def total_plays(listens: DataFrame) -> DataFrame:
    """Return ``(user_id, artist_id, plays)``, where ``plays`` is the sum of the pair's distinct weights."""
    return (
        listen_edges(listens)
        .groupBy("user_id", "artist_id")
        .agg(F.sum("weight").alias("plays"))
    )


def user_links(plays: DataFrame) -> DataFrame:
    """Convert plays to ``(entity, item, weight)`` links for user-user similarity."""
    return plays.selectExpr("user_id AS entity", "artist_id AS item", "plays AS weight")


def artist_links(plays: DataFrame) -> DataFrame:
    """Convert plays to ``(entity, item, weight)`` links for artist-artist similarity."""
    return plays.selectExpr("artist_id AS entity", "user_id AS item", "plays AS weight")


def recommend_unheard_artists(plays: DataFrame, n_neighbours: int = 5) -> DataFrame:
    """Recommend artists played by a user's nearest neighbours but not the user, ranked by neighbour count and plays."""
    neighbours = best_partners(user_links(plays), n_neighbours).selectExpr(
        "entity AS user_id", "other"
    )
    candidates = neighbours.join(plays.withColumnRenamed("user_id", "other"), "other")
    unheard = (
        candidates.join(plays, ["user_id", "artist_id"], "left_anti")
        .groupBy("user_id", "artist_id")
        .agg(
            F.sort_array(F.collect_list("other")).alias("neighbour_ids"),
            F.sum("plays").alias("plays"),
        )
    )
    orderings = {
        "rank_by_count": [F.desc("n_neighbours"), "artist_id"],
        "rank_by_plays": [F.desc("plays"), "artist_id"],
    }
    return group_ranks(
        materialize(unheard.withColumn("n_neighbours", F.size("neighbour_ids"))),
        ["user_id"],
        orderings,
    )


def related_artists(
    plays: DataFrame, k: int = 20, k_popular: int = 10, **limits: int
) -> DataFrame:
    """Return each artist's top related artists, ranked by shared listeners, those listeners' plays, and total plays."""
    ranked = leading_partners(
        artist_links(plays), {"n": k, "weight": k, "total": k_popular}, **limits
    )
    rank_metrics = {
        "count_rank": "n",
        "share_rank": "weight",
        "popularity_rank": "total",
    }
    rank_cols = [
        F.expr(f"max(if(ranking = '{metric}', rank, NULL)) AS {name}")
        for name, metric in rank_metrics.items()
    ]
    pivoted = (
        ranked.repartition("entity")
        .groupBy("entity", "other", "n", "weight", "total")
        .agg(*rank_cols)
    )

    user_totals = plays.groupBy("user_id").agg(F.sum("plays").alias("all_plays"))
    other_artist_plays = (
        join_aggregate(plays, user_totals, "user_id")
        .groupBy(F.col("artist_id").alias("entity"))
        .agg(F.sum(F.col("all_plays") - F.col("plays")).alias("plays_elsewhere"))
    )
    return pivoted.join(other_artist_plays, "entity").selectExpr(
        "entity AS artist_id",
        "other AS related_id",
        "n AS n_shared",
        "weight AS audience_plays",
        "try_divide(100D * weight, plays_elsewhere) AS share_percent",
        "total AS total_plays",
        *rank_metrics,
    )
