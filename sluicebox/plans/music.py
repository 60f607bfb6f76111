"""Music listening jobs: audience statistics, similarity and batch recommendations for all users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluicebox.functions.arrays import coalesce_to_empty
from sluicebox.functions.seeded import random_sort_key
from sluicebox.operators.graph.complement import ComplementGraph, build_complement_graph
from sluicebox.operators.graph.edges import symmetrize_edges, degrees
from sluicebox.operators.graph.link_scores import arcs_with_degree
from sluicebox.operators.graph.pair_walks import pair_walk_scores
from sluicebox.operators.graph.paths import pair_distances
from sluicebox.operators.joins import (
    relational_divide,
    join_aggregate,
    shared_items,
    with_totals,
)
from sluicebox.operators.ordering import row_numbers
from sluicebox.operators.recommend import listening
from sluicebox.operators.recommend.overlap import best_partners
from sluicebox.operators.recommend.pearson import most_correlated
from sluicebox.operators.recommend.plays import fit_play_model
from sluicebox.operators.sampling import flag_top_fraction
from sluicebox.plans import model_job
from sluicebox.plans.friends import read_friend_edges
from sluicebox.runtime import DEFAULT_SEED, frees_scratch, materialize
from sluicebox.sources.outputs import OutputFolder
from sluicebox.sources.tables import read_table


def audience_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each artist's listeners: in total, by play count threshold, and with a friend who also listens."""
    plays = _load_play_counts(spark, data_dir)
    listener_counts = plays.groupBy("artist_id").agg(
        F.count("*").alias("n_listeners"),
        F.count_if(F.col("plays") > 10).alias("n_over_10"),
        F.count_if(F.col("plays") >= 50).alias("n_at_least_50"),
    )
    co_listeners = symmetrize_edges(
        shared_items(
            read_friend_edges(spark, data_dir),
            plays.select("user_id", "artist_id"),
            "artist_id",
        )
    )
    connected_counts = co_listeners.groupBy("artist_id").agg(
        F.count_distinct("src").alias("n_connected")
    )
    counts = listener_counts.join(connected_counts, "artist_id", "left").fillna(0)
    return _join_artist_names(counts, data_dir).select(
        "artist_id", "artist_name", *counts.columns[1:]
    )


def popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artist names by total plays, aggregating artists that share a name."""
    named_plays = _join_artist_names(
        _load_play_counts(spark, data_dir), data_dir
    ).dropna()
    totals = named_plays.groupBy("artist_name").agg(
        F.count_distinct("artist_id").alias("n_artists"),
        F.count_distinct("user_id").alias("n_listeners"),
        F.sum("plays").alias("plays"),
    )
    return row_numbers(totals, [F.desc("plays"), "artist_name"], "popularity_rank")


def listening_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's artists by descending play count, flagging users with no listens or no friends."""
    artist_entry = F.struct(-F.col("plays"), "artist_id", "artist_name", "plays")
    plays_by_user = _join_artist_names(
        _load_play_counts(spark, data_dir), data_dir
    ).groupBy("user_id")
    artist_lists = plays_by_user.agg(
        F.sort_array(F.collect_list(artist_entry)).alias("heard")
    )
    friend_counts = degrees(read_friend_edges(spark, data_dir)).toDF(
        "user_id", "n_friends"
    )
    return artist_lists.join(friend_counts, "user_id", "full").select(
        "user_id",
        coalesce_to_empty(F.col("heard.artist_id")).alias("artist_ids"),
        coalesce_to_empty(F.col("heard.artist_name")).alias("artist_names"),
        coalesce_to_empty(F.col("heard.plays")).alias("artist_plays"),
        F.coalesce("n_friends", F.lit(0)).alias("n_friends"),
        F.isnull("heard").alias("no_listens"),
        F.isnull("n_friends").alias("no_friends"),
    )


def shared_audience_ratings(
    spark: SparkSession, data_dir: str, artist_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return all ratings from users who listen to every artist in ``artist_ids`` (default: the top two by listeners)."""
    edges = materialize(listening.listen_edges(read_table(spark, data_dir, "listens")))
    if artist_ids is None:
        listener_counts = edges.groupBy("artist_id").agg(
            F.count_distinct("user_id").alias("n")
        )
        artist_ids = [
            row.artist_id
            for row in listener_counts.orderBy(F.desc("n"), "artist_id").take(2)
        ]
    audience = with_totals(
        relational_divide(edges, "user_id", "artist_id", artist_ids),
        audience_size=F.count("*"),
    )
    return join_aggregate(edges, audience, "user_id").select(
        "user_id",
        "artist_id",
        F.col("weight").alias("score"),
        F.col("artist_id").isin(list(artist_ids)).alias("is_listed"),
        "audience_size",
    )


@frees_scratch
def top_taste_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top k user pairs by shared artist count, with the shared artists and both friend lists."""
    plays = _load_play_counts(spark, data_dir)
    arcs = symmetrize_edges(read_friend_edges(spark, data_dir))
    # A pair in the global top k is also in its first user's top k.
    sort_order = [F.desc("n"), "entity", "other"]
    top_pairs = (
        best_partners(listening.user_links(plays), k)
        .filter("entity < other")
        .orderBy(*sort_order)
        .limit(k)
    )
    ranked = top_pairs.select(
        "entity", "other", F.row_number().over(Window.orderBy(*sort_order)), "n"
    )
    pairs = materialize(ranked.toDF("src", "dst", "pair_rank", "n_shared"))

    def collect_sorted(df: DataFrame, column: str, name: str) -> DataFrame:
        return df.groupBy("src", "dst").agg(
            F.sort_array(F.collect_list(column)).alias(name)
        )

    friends_a, friends_b = (
        pairs.join(arcs.toDF(user_col, friend_col), user_col)
        for user_col, friend_col in (("src", "a"), ("dst", "b"))
    )
    bridges = friends_a.join(arcs.toDF("a", "b"), "a").join(
        friends_b, ["src", "dst", "b"], "left_semi"
    )
    details = {
        "shared_artists": collect_sorted(
            shared_items(pairs, plays.drop("plays"), "artist_id"),
            "artist_id",
            "shared_artists",
        ),
        "friends_a": collect_sorted(friends_a, "a", "friends_a"),
        "friends_b": collect_sorted(friends_b, "b", "friends_b"),
    }
    for name, detail_df in details.items():
        pairs = pairs.join(detail_df, ["src", "dst"], "left").withColumn(
            name, coalesce_to_empty(F.col(name))
        )
    with_bridge_counts = pairs.join(
        bridges.groupBy("src", "dst").agg(F.count("*").alias("n_bridges")),
        ["src", "dst"],
        "left",
    )
    return with_bridge_counts.fillna(0).withColumnsRenamed(
        {"src": "user_a", "dst": "user_b"}
    )


def friend_suggestions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each user's top k non-friends by shared artist count."""
    suggestions = _suggest_friends(
        _load_play_counts(spark, data_dir), read_friend_edges(spark, data_dir), k
    )
    return suggestions.selectExpr(
        "entity AS user_id",
        "rank AS suggestion_rank",
        "other AS suggested_id",
        "n AS n_shared",
    )


@frees_scratch
def suggestion_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the friend graph distance to each user's top suggestion, with a shared artist and any mutual friend."""
    plays = _load_play_counts(spark, data_dir)
    edges = read_friend_edges(spark, data_dir)
    pairs = materialize(
        _suggest_friends(plays, edges, 1).selectExpr("entity AS src", "other AS dst")
    )
    distances = pair_distances(edges, pairs)
    for links, via_col in (
        (plays.drop("plays"), "via_artist_id"),
        (symmetrize_edges(edges), "via_friend_id"),
    ):
        min_shared_ids = (
            shared_items(pairs, links, via_col)
            .groupBy("src", "dst")
            .agg(F.min(via_col).alias(via_col))
        )
        distances = distances.join(min_shared_ids, ["src", "dst"], "left")
    return distances.select(
        F.col("src").alias("user_id"),
        F.col("dst").alias("suggested_id"),
        F.col("hops").alias("friend_hops"),
        (1 / F.coalesce("hops", F.lit(degrees(edges).count() + 1))).alias(
            "inverse_distance"
        ),
        "via_artist_id",
        "via_friend_id",
    )


@frees_scratch
def suggestion_walk_scores(
    spark: SparkSession, data_dir: str, pairs: DataFrame | None = None
) -> DataFrame:
    """Compute four walk-based link prediction scores for user pairs at any distance.

    ``pairs`` needs ``user_id`` and ``suggested_id`` columns and defaults to each user and their top suggestion.
    """
    edges = read_friend_edges(spark, data_dir)
    if pairs is None:
        pairs = _suggest_friends(
            _load_play_counts(spark, data_dir), edges, 1
        ).selectExpr("entity AS user_id", "other AS suggested_id")
    endpoints = materialize(pairs.selectExpr("user_id AS src", "suggested_id AS dst"))
    return pair_walk_scores(arcs_with_degree(edges), endpoints).withColumnsRenamed(
        {"src": "user_id", "dst": "suggested_id"}
    )


@frees_scratch
def non_friend_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's non-friends as contiguous ranges over the users sorted by ID."""
    ranges = _build_non_friend_graph(spark, data_dir).runs.select(
        "node", "first", "last", "size", "n_total"
    )
    return ranges.toDF("user_id", "first_id", "last_id", "n_users", "n_non_friends")


def get_non_friend_pairs(
    spark: SparkSession, data_dir: str, user_ids: Sequence[int]
) -> DataFrame:
    """Expand the ranges from :func:`non_friend_ranges` into pairs for the given users."""
    users = spark.createDataFrame([(user_id,) for user_id in user_ids], "node long")
    return (
        _build_non_friend_graph(spark, data_dir)
        .pairs(users)
        .toDF("user_id", "other_id")
    )


@frees_scratch
def sampled_non_friends(
    spark: SparkSession, data_dir: str, k: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample k non-friends per user as unbiased negative examples for training or testing a recommender."""
    return (
        _build_non_friend_graph(spark, data_dir)
        .sample(k, seed)
        .selectExpr("node AS user_id", "draw", "other AS other_id")
    )


def artist_recommendations(
    spark: SparkSession, data_dir: str, n_neighbours: int = 5
) -> DataFrame:
    """Recommend artists that each user's nearest neighbours listen to but the user has not played."""
    recommendations = _join_artist_names(
        listening.recommend_unheard_artists(
            _load_play_counts(spark, data_dir), n_neighbours
        ),
        data_dir,
    )
    return recommendations.select(
        "user_id",
        "artist_id",
        "artist_name",
        "neighbour_ids",
        "n_neighbours",
        "plays",
        "rank_by_count",
        "rank_by_plays",
    )


@frees_scratch
def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the other artists that each artist's audience plays, by shared listeners, play share and total plays."""
    return listening.related_artists(_load_play_counts(spark, data_dir))


@frees_scratch
def similar_artists(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each artist's k most similar artists by Pearson correlation of play counts over shared listeners."""
    similar = most_correlated(
        listening.artist_links(_load_play_counts(spark, data_dir)), k
    )
    return similar.toDF(
        "artist_id", "similarity_rank", "similar_id", "n_common", "correlation"
    )


@frees_scratch
def similar_users(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each user's k most similar users by Pearson correlation of play counts over shared artists."""
    similar = most_correlated(
        listening.user_links(_load_play_counts(spark, data_dir)), k
    )
    return similar.toDF(
        "user_id", "similarity_rank", "similar_id", "n_common", "correlation"
    )


def mixed_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each user's top k neighbours by mutual friends plus shared artists, flagging existing friendships."""
    arcs = symmetrize_edges(read_friend_edges(spark, data_dir))
    # Artists have weight 1 and friends 0, so the overlap weight equals the number of shared artists.
    links = _load_play_counts(spark, data_dir).selectExpr(
        "user_id", "concat('a', artist_id)", "1L"
    )
    links = links.union(arcs.selectExpr("src", "concat('u', dst)", "0L")).toDF(
        "entity", "item", "weight"
    )
    friendships = arcs.selectExpr(
        "src AS entity", "dst AS other", "true AS are_friends"
    )
    neighbours = (
        best_partners(links, k)
        .join(friendships, ["entity", "other"], "left")
        .fillna(False)
    )
    return neighbours.selectExpr(
        "entity AS user_id",
        "rank AS neighbour_rank",
        "other AS other_id",
        "weight AS n_artists",
        "n - weight AS n_friends",
        "n AS n_common",
        "are_friends",
    )


@model_job(
    "user_id long, artist_id long, split string, plays long, predicted_plays double"
)
@frees_scratch
def predicted_plays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    artist_id: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict play counts for observed user-artist pairs, and for ``artist_id`` among users who have not played it.

    ``artist_id`` defaults to the artist with the most listeners. A random 25% of the observed pairs is held out as a
    test set, and the ``test_error`` report compares the model's log-scale RMSE on it with a mean baseline.
    """
    pairs = build_prediction_pairs(spark, data_dir, artist_id, seed)
    model = fit_play_model(pairs.filter("split = 'train'"))
    predictions = materialize(model.predict(pairs))

    estimates = {
        "model_rmse": F.log1p("predicted_plays"),
        "mean_rmse": F.lit(model.mean),
    }
    rmse_exprs = [
        F.sqrt(F.avg((estimate - F.log1p("plays")) ** 2)).alias(name)
        for name, estimate in estimates.items()
    ]
    OutputFolder(spark, output_dir).report(
        test_error=predictions.filter("split = 'test'").agg(*rmse_exprs)
    )
    return predictions


def build_prediction_pairs(
    spark: SparkSession,
    data_dir: str,
    artist_id: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build the model input for :func:`predicted_plays`: user-artist pairs with their ``split`` and ``plays``."""
    plays = _load_play_counts(spark, data_dir)
    key_cols = ["user_id", "artist_id"]
    pairs = flag_top_fraction(
        plays, [random_sort_key(seed, *key_cols), *key_cols], 0.25, "is_test"
    )
    observed = materialize(
        pairs.selectExpr(*key_cols, "if(is_test, 'test', 'train') AS split", "plays")
    )
    if artist_id is None and (
        top_artist := plays.groupBy("artist_id")
        .count()
        .orderBy(F.desc("count"), "artist_id")
        .first()
    ):
        artist_id = top_artist.artist_id
    users = plays.groupBy("user_id").agg(
        F.bool_or(F.col("artist_id") == artist_id).alias("has_heard")
    )
    return observed.union(
        users.filter("NOT has_heard").select(
            "user_id", F.lit(artist_id), F.lit("unheard"), F.lit(None)
        )
    )


def _load_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(listening.total_plays(read_table(spark, data_dir, "listens")))


def _build_non_friend_graph(spark: SparkSession, data_dir: str) -> ComplementGraph:
    listeners = (
        read_table(spark, data_dir, "listens")
        .filter("weight IS NOT NULL")
        .selectExpr("user_id AS node")
    )
    return build_complement_graph(listeners, read_friend_edges(spark, data_dir))


def _join_artist_names(df: DataFrame, data_dir: str) -> DataFrame:
    return df.join(
        read_table(df.sparkSession, data_dir, "artists"), "artist_id", "left"
    )


def _suggest_friends(plays: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    return best_partners(
        listening.user_links(plays), k, symmetrize_edges(edges).toDF("entity", "other")
    )
