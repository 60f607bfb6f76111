import numpy as np
import pandas as pd
import pytest
from sluicebox.operators.joins import map_block_pairs
from sluicebox.operators.recommend import listening, pearson
from sluicebox.operators.recommend.pearson import most_correlated
from sluicebox.plans import music, music_graph, music_sql
from sluicebox.runtime import materialize
from sluicebox.sources.outputs import OutputFolder
from sluicebox.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows, run_sql

JOBS = [
    (music_graph.load_graph, music_sql.STORED_GRAPH),
    (music.audience_stats, music_sql.AUDIENCE_STATS),
    (music.popularity, music_sql.POPULARITY),
    (music.listening_profiles, music_sql.LISTENING_PROFILES),
    (music.shared_audience_ratings, music_sql.SHARED_AUDIENCE_RATINGS),
    (music.top_taste_pairs, music_sql.TOP_TASTE_PAIRS),
    (music.friend_suggestions, music_sql.FRIEND_SUGGESTIONS),
    (music.artist_recommendations, music_sql.ARTIST_RECOMMENDATIONS),
    (music.related_artists, music_sql.RELATED_ARTISTS),
    (music.similar_artists, music_sql.SIMILAR_ARTISTS),
    (music.similar_users, music_sql.SIMILAR_USERS),
    (music.mixed_neighbours, music_sql.MIXED_NEIGHBOURS),
]

SMALL_BLOCKS = {"max_list_items": 60, "block_rows": 50}


@pytest.fixture
def hub_dir(make_tables):
    """Create a skewed dataset.

    It has five popular artists, two users who listen to most artists, 50 users with identical
    listening histories, and one user who is friends with most users.
    """
    generator = np.random.default_rng(0)
    listen_probs = np.tile(
        np.concatenate([[0.8, 0.6, 0.5, 0.4, 0.3], np.full(115, 0.012)]), (150, 1)
    )
    listen_probs[[70, 71]] = 0.8
    listens = [
        (int(user), int(artist), int(generator.integers(0, 6)))
        for user, artist in np.argwhere(
            generator.random(listen_probs.shape) < listen_probs
        )
    ]
    listens += [
        (user, artist, artist) for user in range(150, 200) for artist in range(4)
    ]
    friendships = [(9, friend) for friend in range(120)] + generator.integers(
        0, 200, (300, 2)
    ).tolist()
    return make_tables(listens=listens, friendships=friendships, artists=[])


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(spark, dirty_dir, job, sql):
    assert_matches_sql(job(spark, dirty_dir), sql, dirty_dir)


def test_related_artists_match_sql_on_skewed_data(spark, hub_dir):
    plays_df = listening.total_plays(read_table(spark, hub_dir, "listens"))
    related_df = listening.related_artists(plays_df, hub_holders=6, **SMALL_BLOCKS)
    assert_matches_sql(related_df, music_sql.RELATED_ARTISTS, hub_dir)


def test_correlations_match_sql_on_skewed_data(spark, hub_dir):
    links_df = listening.user_links(
        listening.total_plays(read_table(spark, hub_dir, "listens"))
    )
    similar_df = most_correlated(links_df, 5, hub_holders=10, **SMALL_BLOCKS)
    assert_same_rows(similar_df.collect(), run_sql(music_sql.SIMILAR_USERS, hub_dir)[1])


def reference_top_correlations(ratings: np.ndarray, user: int, k: int) -> list[tuple]:
    """Return the user's top-k Pearson correlations from a dense ratings matrix, where 0 means unrated."""
    co_rated = (ratings > 0) & (ratings[user] > 0)
    n_common = co_rated.sum(axis=1)
    x, y = (
        (values - values.sum(axis=1, keepdims=True) / np.maximum(n_common, 1)[:, None])
        * co_rated
        for values in (ratings[user] * co_rated, ratings * co_rated)
    )
    sum_sq_product = (x * x).sum(axis=1) * (y * y).sum(axis=1)
    candidates = np.setdiff1d(
        np.flatnonzero((n_common >= 3) & (sum_sq_product > 0)), user
    )
    scores = (
        (x * y).sum(axis=1)[candidates] / np.sqrt(sum_sq_product[candidates])
    ).round(6)
    top_indices = np.argsort(-scores, stable=True)[:k]
    return [
        (user, rank, candidates[i], n_common[candidates[i]], scores[i])
        for rank, i in enumerate(top_indices, 1)
    ]


def test_early_stopping_on_perfect_correlations_preserves_results(spark, monkeypatch):
    def spy_map_block_pairs(queries_df, candidates_df, *args):
        item_counts = (
            df.groupBy("item").count().toDF("item", name)
            for df, name in ((queries_df, "a"), (candidates_df, "b"))
        )
        n_compared[-1] += (
            next(item_counts)
            .join(next(item_counts), "item")
            .selectExpr("sum(a * b)")
            .first()[0]
            or 0
        )
        return map_block_pairs(queries_df, candidates_df, *args)

    monkeypatch.setattr(pearson, "map_block_pairs", spy_map_block_pairs)
    generator = np.random.default_rng(2)
    n_compared = []
    ratings = generator.integers(1, 6, (4000, 5)) * (generator.random((4000, 5)) < 0.7)
    for n_users in (1000, 4000):
        n_compared.append(0)
        users, items = np.nonzero(ratings[:n_users])
        popular_items_pdf = pd.DataFrame(
            {"entity": users, "item": items, "weight": ratings[users, items]}
        )
        unique_items_pdf = pd.DataFrame(
            {"entity": range(n_users), "item": range(10, 10 + n_users), "weight": 1}
        )
        actual = most_correlated(
            spark.createDataFrame(pd.concat([popular_items_pdf, unique_items_pdf])),
            5,
            block_rows=1000,
        ).collect()
        expected = [
            row
            for user in range(n_users)
            for row in reference_top_correlations(ratings[:n_users], user, 5)
        ]
        assert_same_rows(actual, expected)
    assert n_compared[1] < 5 * n_compared[0]


def test_recommendations_match_hand_computed_results(spark, make_tables):
    user_artists = {1: [10, 11, 12], 2: [10, 11, 13], 3: [10, 13, 14], 4: [15]}
    listens = [
        (user, artist, user + artist)
        for user, artists in user_artists.items()
        for artist in artists
    ]
    data_dir = make_tables(
        listens=listens, friendships=[(2, 1)], artists=[(13, "Thirteen")]
    )
    assert sorted(music.friend_suggestions(spark, data_dir).collect()) == [
        (1, 1, 3, 1),
        (2, 1, 3, 2),
        (3, 1, 2, 2),
        (3, 2, 1, 1),
    ]
    recommendations_df = music.artist_recommendations(spark, data_dir).where(
        "user_id = 1"
    )
    assert sorted(recommendations_df.collect()) == [
        (1, 13, "Thirteen", [2, 3], 2, 31, 1, 1),
        (1, 14, None, [3], 1, 17, 2, 2),
    ]


def test_predicted_plays_beat_mean_baseline_without_test_leakage(
    spark, small_dir, make_tables, tmp_path
):
    pdf = (
        music.predicted_plays(spark, small_dir, str(tmp_path))
        .orderBy("user_id", "artist_id")
        .toPandas()
    )
    train, test, unheard = (
        pdf[pdf.split == name] for name in ("train", "test", "unheard")
    )
    observed = pdf.dropna()
    baseline = np.log1p(train.plays).mean()
    rmses = [
        np.sqrt(((pred - np.log1p(test.plays)) ** 2).mean())
        for pred in (np.log1p(test.predicted_plays), baseline)
    ]
    assert (
        len(test) == len(observed) // 4
        and rmses[0] <= 0.85 * rmses[1]
        and pdf.predicted_plays.min() >= 0
    )
    report = OutputFolder(spark, str(tmp_path)).read_report("test_error").first()
    assert [report.model_rmse, report.mean_rmse] == pytest.approx(rmses)

    (target_artist,) = set(unheard.artist_id)
    assert target_artist == observed.artist_id.mode()[0]
    assert pdf.user_id[pdf.artist_id == target_artist].tolist() == sorted(
        set(pdf.user_id)
    )
    masked_listens = [
        (row.user_id, row.artist_id, 0 if row.split == "test" else int(row.plays))
        for row in observed.itertuples()
    ]
    rerun_pdf = (
        music.predicted_plays(spark, make_tables(listens=masked_listens[::-1]))
        .orderBy("user_id", "artist_id")
        .toPandas()
    )
    assert rerun_pdf.split.equals(pdf.split) and np.allclose(
        rerun_pdf.predicted_plays, pdf.predicted_plays
    )


def test_load_graph_merges_batches_idempotently(spark, tmp_path):
    batches = [
        {
            "listens": ["1\t10\t5", "1\t10\tmany"],
            "friendships": ["2\t1", "3\t3"],
            "artists": ["10\tOld", '11\t"Stray', "12\tUnheard"],
        },
        {
            "listens": ["1\t10\t5", "1\t10\t6", "4\t11\t0"],
            "friendships": ["1\t2", "5\t"],
            "artists": ["10\tNew"],
        },
    ]
    for batch_id, batch in enumerate(batches):
        (tmp_path / str(batch_id)).mkdir()
        for name, lines in batch.items():
            (tmp_path / str(batch_id) / f"{name}.tsv").write_text(
                "\n".join(["header", *lines])
            )
    for batch_id in (0, 1, 1):
        graph_df = music_graph.load_graph(
            spark, str(tmp_path / str(batch_id)), str(tmp_path / "out"), from_tsv=True
        )

    assert sorted(
        tuple(value for value in row if value is not None) for row in graph_df.collect()
    ) == [
        ("artist", 10, "New"),
        ("artist", 11, '"Stray'),
        ("friend", 1, 2),
        ("listen", 1, 10, 5),
        ("listen", 1, 10, 6),
        ("listen", 4, 11, 0),
        ("user", 1),
        ("user", 2),
        ("user", 4),
    ]
    assert spark.read.parquet(str(tmp_path / "out/graph/listen")).count() == 3
    assert OutputFolder(spark, str(tmp_path / "out")).read_report(
        "rejected"
    ).collect() == [(1, "friendships")]
