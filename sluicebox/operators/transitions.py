"""Offline reinforcement learning from logged agent steps: episode scores, replay batches and Q-values."""

import copy
import itertools
import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.functions.seeded import random_sort_key
from sluicebox.operators.blocks import Block, TrainingRows, numpy_column
from sluicebox.operators.dense import with_intercept
from sluicebox.operators.features import fit_standard_scaler, grid_cell
from sluicebox.operators.joins import with_totals
from sluicebox.operators.learning.networks import Adam, Network
from sluicebox.operators.ordering import top_k_per_group, trailing_mean
from sluicebox.runtime import DEFAULT_SEED, ConvergenceError, materialize

N_ACTIONS = 2
MAX_STATES = 1_000_000
REFITS_PER_CHECK = 10
RATE_DECAY = 0.8


def compute_episode_scores(
    steps: DataFrame, window: int = 20, target: float = 150.0
) -> DataFrame:
    """Compute episode scores and their trailing mean per run, flagging where the mean first reaches ``target``."""
    episodes = steps.groupBy("run_id", "episode_no").agg(
        F.count("*").alias("n_steps"),
        F.sum(F.when(F.col("done"), 0.0).otherwise(F.col("reward"))).alias("score"),
        F.max("done").alias("is_finished"),
    )
    smoothed_df = materialize(
        trailing_mean(
            episodes, "score", ["episode_no"], window, "trailing_mean", by=["run_id"]
        )
    )
    solved_at = F.min(F.when(F.col("trailing_mean") >= target, F.col("episode_no")))
    runs = with_totals(
        smoothed_df,
        ["run_id"],
        solved_at=solved_at,
        run_best=F.max("score"),
        run_mean=F.avg("score"),
    )
    return runs.selectExpr(
        *smoothed_df.columns,
        "episode_no <=> solved_at AS is_first_solved",
        "run_best",
        "run_mean",
    )


def sample_replay_batches(
    steps: DataFrame,
    buffer_size: int = 100,
    batch_size: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each run's latest steps with their ``age``; ``in_batch`` flags a random batch if there are enough."""
    replay_buffer = top_k_per_group(
        steps, ["run_id"], [F.desc("episode_no"), F.desc("step_no")], buffer_size, "age"
    )
    run_window = Window.partitionBy("run_id")
    random_rank = F.row_number().over(
        run_window.orderBy(random_sort_key(seed, "run_id", "episode_no", "step_no"))
    )
    return replay_buffer.withColumn(
        "in_batch",
        (random_rank <= batch_size) & (F.count("*").over(run_window) >= batch_size),
    )


def fit_q_table(
    steps: DataFrame,
    bounds: Sequence[float],
    n_bins: int = 12,
    sweeps: int = 50,
    learning_rate: float = 0.8,
    discount: float = 0.95,
    terminal_reward: float = -100.0,
) -> DataFrame:
    """Fit a Q-table over discretized states by synchronous Q-learning, returning ``(state_id, n_steps, q)``.

    Steps are pre-aggregated to one row per distinct transition, so the cost of a sweep is independent of log size.
    """
    if (n_states := n_bins ** len(bounds)) > MAX_STATES:
        raise ValueError(f"{n_states} states exceed {MAX_STATES}; use fitted_q instead")
    state, next_state = (
        grid_cell(F.col(column), bounds, n_bins) for column in ("obs", "next_obs")
    )
    transitions = materialize(
        steps.groupBy(
            state.alias("state_id"), "action_no", next_state.alias("next_id")
        ).agg(
            F.count("*").alias("n"),
            F.count_if(~F.col("done")).alias("n_going_on"),
            F.sum(
                F.when(F.col("done"), terminal_reward).otherwise(F.col("reward"))
            ).alias("payoff"),
        )
    )
    q = np.zeros((n_states, N_ACTIONS))
    with TrainingRows(transitions, min_rows_per_task=100_000) as rows:
        for _ in range(sweeps):
            counts, target_sums = rows.sum(
                partial(_sum_q_targets, discount * q.max(axis=1))
            )
            q += learning_rate * (target_sums / np.maximum(counts, 1) - q)
    states = transitions.groupBy("state_id").agg(F.sum("n").alias("n_steps"))
    return states.withColumn(
        "q", numpy_column(lambda ids: q[ids], "array<double>", "state_id")
    )


def fitted_q(
    steps: DataFrame,
    obs_dim: int,
    hidden_sizes: Sequence[int] = (24, 24),
    discount: float = 0.95,
    tolerance: float = 0.01,
    max_refits: int = 2000,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Run fitted Q iteration (Ernst, Geurts and Wehenkel 2005) and return a column of Q-values for ``obs``.

    Each pass computes targets from the current network, refits the output layer by least squares (Levine et al.
    2017) and updates the hidden layers with Adam at a decaying learning rate. Training stops once the RMS change
    in the logged states' Q-values over ten refits is at most ``tolerance`` times their possible range.
    """
    names = [f"x{i}" for i in range(obs_dim)]
    scaler = fit_standard_scaler(
        steps.select(*(F.col("obs")[i].alias(name) for i, name in enumerate(names))),
        names,
    )

    def standardize(column: str) -> Column:
        return F.array(
            *(
                (F.col(column)[i] - scaler.offsets[x]) / (scaler.units[x] or 1)
                for i, x in enumerate(names)
            )
        )

    network = Network.initial([obs_dim, *hidden_sizes, N_ACTIONS], seed)
    optimizer = Adam(0.01)
    train_df = steps.select(
        standardize("obs").alias("obs"),
        standardize("next_obs").alias("next_obs"),
        "action_no",
        "reward",
        "done",
    )
    with TrainingRows(train_df, min_rows_per_task=20_000) as rows:
        low, high = rows.frame.agg(
            F.least(F.min("reward"), F.lit(0)), F.greatest(F.max("reward"), F.lit(0))
        ).first()
        limits = low / (1 - discount), high / (1 - discount)
        snapshot = None
        for refit in itertools.count():
            if refit % REFITS_PER_CHECK == 0:
                change = (
                    math.inf
                    if snapshot is None
                    else rows.sum(
                        partial(_sum_squared_q_change, snapshot, network, limits)
                    )
                )
                if math.sqrt(change / rows.count) <= tolerance * (
                    limits[1] - limits[0]
                ):
                    break
                if refit >= max_refits:
                    raise ConvergenceError(
                        f"the action values were still changing after {refit} refits"
                    )
                snapshot, optimizer.rate = (
                    copy.deepcopy(network),
                    optimizer.rate * RATE_DECAY,
                )
            gradients, gram, cross = rows.sum(
                partial(_compute_bellman_statistics, network, discount, limits)
            )
            solution = np.linalg.solve(
                gram + 1e-4 * rows.count * np.eye(gram.shape[1]), cross[:, :, None]
            )[:, :, 0].T
            optimizer.step(
                network.parameters[:-2],
                [gradient / rows.count for gradient in gradients[:-2]],
            )
            network.parameters[-2:] = solution[1:], solution[0]
    return numpy_column(
        lambda obs: network.forward(obs, repeatable=True)[-1].clip(*limits),
        "array<double>",
        standardize("obs"),
    )


def _sum_q_targets(future: np.ndarray, block: Block) -> list[np.ndarray]:
    flat_index = block["state_id"] * N_ACTIONS + block["action_no"]
    weights = (
        block["n"],
        block["payoff"] + block["n_going_on"] * future[block["next_id"]],
    )
    return [
        np.bincount(flat_index, weight, len(future) * N_ACTIONS).reshape(-1, N_ACTIONS)
        for weight in weights
    ]


def _sum_squared_q_change(
    earlier: Network, network: Network, limits: tuple[float, float], block: Block
) -> float:
    old_q, new_q = (
        model.forward(block["obs"])[-1].clip(*limits) for model in (earlier, network)
    )
    return np.square(new_q - old_q).mean(axis=1).sum()


def _compute_bellman_statistics(
    network: Network, discount: float, limits: tuple[float, float], block: Block
):
    max_next_q = network.forward(block["next_obs"])[-1].max(axis=1).clip(*limits)
    targets = block["reward"] + discount * max_next_q * ~block["done"]
    outputs = network.forward(block["obs"])
    action_mask = block["action_no"][:, None] == np.arange(N_ACTIONS)
    features = with_intercept(outputs[-2])
    gram = np.array([features[mask].T @ features[mask] for mask in action_mask.T])
    return (
        network.gradients(outputs, (outputs[-1] - targets[:, None]) * action_mask),
        gram,
        (action_mask.T * targets) @ features,
    )
