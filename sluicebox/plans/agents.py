"""Reinforcement learning jobs on logged CartPole agent steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.arrays import valid_vector_or_null
from sluicebox.functions.seeded import random_index, uniform
from sluicebox.operators import transitions
from sluicebox.plans import model_job
from sluicebox.runtime import DEFAULT_SEED, materialize
from sluicebox.sources.tables import read_table

# Bounds for position, velocity, angle and angular velocity. The velocities are effectively binned by sign.
STATE_BOUNDS = (4.8, 1e6, 0.418, 1e20)
STEP_KEY = ("run_id", "episode_no", "step_no")

_GREEDY_POLICY_EXPRS = (
    "q[0] AS q0",
    "q[1] AS q1",
    "int(q[1] - q[0] > 1e-9) AS best_action",
)


def episode_returns(
    spark: SparkSession, data_dir: str, window: int = 20, target: float = 150.0
) -> DataFrame:
    """Compute each episode's score and trailing mean, and flag where each run first reaches the target."""
    steps = (
        read_table(spark, data_dir, "agent_steps")
        .select(*STEP_KEY, "reward", "done")
        .distinct()
    )
    return transitions.compute_episode_scores(steps, window, target)


def replay_batches(
    spark: SparkSession,
    data_dir: str,
    buffer_size: int = 100,
    batch_size: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a replay buffer from each run's latest steps and sample one training batch from it."""
    steps = (
        read_table(spark, data_dir, "agent_steps")
        .select(*STEP_KEY, "action_no", "reward", "done")
        .distinct()
    )
    replay_df = transitions.sample_replay_batches(steps, buffer_size, batch_size, seed)
    return replay_df.select(*STEP_KEY, "age", "action_no", "reward", "done", "in_batch")


@model_job("state_id int, n_steps long, q0 double, q1 double, best_action int")
def tabular_policy(spark: SparkSession, data_dir: str, sweeps: int = 50) -> DataFrame:
    """Return both Q-values and the greedy action for each discretized state that was visited."""
    q_table = transitions.fit_q_table(
        _read_valid_steps(spark, data_dir), STATE_BOUNDS, sweeps=sweeps
    )
    return q_table.selectExpr("state_id", "n_steps", *_GREEDY_POLICY_EXPRS)


@model_job(
    "run_id long, episode_no int, step_no int, action_no int, q0 double, q1 double, best_action int, "
    "next_action int"
)
def fitted_values(
    spark: SparkSession,
    data_dir: str,
    discount: float = 0.95,
    exploration: float = 0.01,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a Q-network and return both Q-values, the greedy action and the next action for each logged state.

    ``next_action`` is epsilon-greedy: random with probability ``exploration``, otherwise the greedy action.
    """
    steps = materialize(_read_valid_steps(spark, data_dir))
    scored_df = steps.withColumn(
        "q",
        transitions.fitted_q(steps, len(STATE_BOUNDS), discount=discount, seed=seed),
    )
    random_action = F.when(
        uniform(seed, *STEP_KEY) < exploration,
        random_index(seed + 1, transitions.N_ACTIONS, *STEP_KEY),
    )
    greedy_df = scored_df.selectExpr(*STEP_KEY, "action_no", *_GREEDY_POLICY_EXPRS)
    return greedy_df.withColumn(
        "next_action", F.coalesce(random_action.cast("int"), "best_action")
    )


def _read_valid_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated steps where both ``obs`` and ``next_obs`` are valid vectors."""
    has_obs, has_next_obs = (
        valid_vector_or_null(F.col(state), len(STATE_BOUNDS)).isNotNull()
        for state in ("obs", "next_obs")
    )
    return (
        read_table(spark, data_dir, "agent_steps")
        .filter(has_obs & has_next_obs)
        .distinct()
    )
