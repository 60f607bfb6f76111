"""Test relational jobs on small inputs against hand-computed expected rows. All names are fictional."""

import datetime as dt
import math

from sluicebox.plans import agents, fungus, messages, music, retail
from tests.support import assert_same_rows

# A triangle with a pendant node, an isolated pair, and a user with only a self-loop and a null friend.
FRIENDSHIPS = [(1, 2), (2, 1), (1, 3), (3, 2), (3, 4), (6, 7), (9, 9), (9, None)]


def test_invoice_totals_and_histograms(spark, make_tables):
    noon = dt.datetime(2023, 2, 3, 12, 0, 5)
    lines = [
        ("1", "a", "x", 2, noon, 1.5, 7),
        ("1", "b", "y", 1, noon, 0.254, 7),
        ("C2", "a", "x", -2, noon, 4.254),
    ]
    data_dir = make_tables(retail_lines=lines)
    date_features = (dt.date(2023, 2, 3), "12:00:05", 12, 3, 2, 2023)
    assert_same_rows(
        retail.line_features(spark, data_dir).collect(),
        [
            ("1", "a", 7, 2, 1.5, 3.0, 2, 3, 3.25, *date_features),
            ("1", "b", 7, 1, 0.254, 0.254, 2, 3, 3.25, *date_features),
            ("C2", "a", None, -2, 4.254, -8.508, 1, -2, -8.51, *date_features),
        ],
    )
    bins_df = (
        retail.line_histograms(spark, data_dir, n_bins=3)
        .filter("measure = 'quantity'")
        .drop("measure")
    )
    assert_same_rows(
        bins_df.collect(),
        [(0, -2.0, -2 / 3, 1), (1, -2 / 3, 2 / 3, 0), (2, 2 / 3, 2.0, 2)],
    )


def test_best_single_trait(spark, make_tables):
    specimens = [
        (1, "p", "x", "a"),
        (2, "p", "x", "b"),
        (3, "e", None, "a"),
        (4, "e", "?", "a"),
        (5, None, "x", "c"),
    ]
    assert_same_rows(
        fungus.best_single_trait(spark, make_tables(fungus_cases=specimens)).collect(),
        [
            ("cap_shape", "x", "p", 2, 0, 0, 1.0, True),
            ("cap_shape", "?", "e", 2, 0, 0, 1.0, True),
            ("cap_surface", "a", "e", 3, 1, 1, 0.75, False),
            ("cap_surface", "b", "p", 1, 0, 1, 0.75, False),
        ],
    )


def test_audience_stats_and_popularity(spark, make_tables):
    listens = [
        (1, 10, 10),
        (1, 10, 10),
        (1, 10, 40),
        (2, 10, 10),
        (4, 10, 0),
        (1, 11, 5),
        (6, 12, 70),
        (7, 12, None),
    ]
    data_dir = make_tables(
        listens=listens,
        friendships=FRIENDSHIPS,
        artists=[(10, "Twin"), (11, "Twin"), (12, "Solo")],
    )
    expected_stats = [
        (10, "Twin", 3, 1, 1, 2),
        (11, "Twin", 1, 0, 0, 0),
        (12, "Solo", 1, 1, 1, 0),
    ]
    assert sorted(music.audience_stats(spark, data_dir).collect()) == expected_stats
    assert sorted(music.popularity(spark, data_dir).collect()) == [
        ("Solo", 1, 1, 70, 1),
        ("Twin", 2, 3, 65, 2),
    ]


def test_weighted_message_edges(spark, make_tables):
    january = dt.datetime(2001, 1, 1)
    april = dt.datetime(2001, 4, 1)
    log = (
        [(january, 1, 2)] * 9
        + [(april, 2, 1)] * 2
        + [(april, 2, 3), (april, 3, 3), (dt.datetime(1980, 1, 1), 2, 3)]
    )
    expected = [(1, 2, 9, 4.5, 4.0), (2, 1, 2, 1.0, 1.38), (2, 3, 1, 0.5, 1.0)]
    assert (
        sorted(messages.weighted_edges(spark, make_tables(message_log=log)).collect())
        == expected
    )


def test_episode_returns(spark, make_tables):
    events = [
        (0, 0, 100.0, False),
        (0, 1, 9.0, True),
        (2, 0, 220.0, False),
        (2, 0, 220.0, False),
        (5, 0, 190.0, False),
    ]
    steps = [
        (1, episode, step, None, 0, reward, None, done)
        for episode, step, reward, done in events
    ]
    assert sorted(
        agents.episode_returns(spark, make_tables(agent_steps=steps)).collect()
    ) == [
        (1, 0, 2, 100, True, 100, False, 220, 170),
        (1, 2, 1, 220, False, 160, True, 220, 170),
        (1, 5, 1, 190, False, 170, False, 220, 170),
    ]
