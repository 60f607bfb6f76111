from collections import defaultdict

import numpy as np
import pytest

from sluicebox.plans import agents, agents_sql
from tests.support import assert_matches_sql, assert_same_rows, run_sql


def make_episode_rows(run_id, episode, n_steps, reward=1.0):
    return [
        (run_id, episode, step, None, step % 2, reward, None, step == n_steps - 1)
        for step in range(n_steps)
    ]


def test_episode_returns_match_sql(spark, dirty_dir, make_tables):
    improving_steps = [
        step
        for i in range(30)
        for step in make_episode_rows(1, 3 * i, 2, reward=12.5 * i)
    ]
    for data_dir in (
        dirty_dir,
        make_tables(agent_steps=improving_steps + make_episode_rows(2, 0, 1) * 2),
    ):
        assert_matches_sql(
            agents.episode_returns(spark, data_dir),
            agents_sql.EPISODE_RETURNS,
            data_dir,
        )


def test_replay_batches_sample_latest_steps(spark, make_tables):
    steps = [
        step
        for run_id in (1, 2)
        for episode in range(3)
        for step in make_episode_rows(run_id, episode, 60)
    ] + make_episode_rows(3, 0, 19)
    rows = agents.replay_batches(spark, make_tables(agent_steps=steps)).collect()
    for run_id in (1, 2, 3):
        latest_steps = sorted(
            (step[:3] for step in steps if step[0] == run_id), reverse=True
        )[:100]
        assert [
            row[:3]
            for row in sorted(rows, key=lambda row: row.age)
            if row.run_id == run_id
        ] == latest_steps
    batches = [
        {row.age for row in rows if row.in_batch and row.run_id == run_id}
        for run_id in (1, 2, 3)
    ]
    assert list(map(len, batches)) == [20, 20, 0] and batches[0] != batches[1]
    assert_same_rows(
        agents.replay_batches(
            spark, make_tables(agent_steps=steps[::-1] * 2)
        ).collect(),
        rows,
    )


def test_q_table_matches_reference_q_iteration(spark, dirty_dir):
    def discretize(observation):
        bins = [
            sum(i * bound / 6 <= value for i in range(-5, 6))
            for value, bound in zip(observation, agents.STATE_BOUNDS)
        ]
        return sum(digit * 12**power for power, digit in enumerate(bins[::-1]))

    transitions = defaultdict(list)
    sql = "SELECT DISTINCT * FROM agent_steps WHERE list_count(obs) = 4 AND list_count(next_obs) = 4"
    for *_, obs, action, reward, next_obs, done in run_sql(sql, dirty_dir)[1]:
        transitions[discretize(obs), action].append(
            (reward, discretize(next_obs), done)
        )
    q = np.zeros((12**4, 2))
    for _ in range(50):
        max_q = q.max(axis=1)
        for state_action, steps in transitions.items():
            q[state_action] += 0.8 * (
                np.mean([-100 if done else r + 0.95 * max_q[s] for r, s, done in steps])
                - q[state_action]
            )
    states = {s for s, _ in transitions}
    expected = [
        (
            s,
            len(transitions[s, 0] + transitions[s, 1]),
            *q[s],
            int(q[s, 1] - q[s, 0] > 1e-9),
        )
        for s in states
    ]
    assert_same_rows(agents.tabular_policy(spark, dirty_dir).collect(), expected)


def test_fitted_values_solve_chain_mdp(spark, make_tables):
    """In a five-state chain, action 1 earns 1 and advances until the last state; action 0 earns 1.5 and terminates."""
    steps = [
        (
            run_id,
            action,
            state,
            [state, 0, 0, 0],
            action,
            1.0 if action else 1.5,
            [state + action, 0, 0, 0],
            state == 4 or not action,
        )
        for run_id in range(3)
        for state in range(5)
        for action in (0, 1)
    ]
    rows = agents.fitted_values(
        spark, make_tables(agent_steps=steps), exploration=0
    ).collect()
    expected_q1 = {4: 1.0}
    for state in (3, 2, 1, 0):
        expected_q1[state] = 1 + 0.95 * max(expected_q1[state + 1], 1.5)
    assert len(rows) == len(steps)
    for row in rows:
        assert (row.q0, row.q1) == pytest.approx(
            (1.5, expected_q1[row.step_no]), abs=0.15
        )
        assert row.best_action == row.next_action == (row.step_no < 4)
