"""A dense autoencoder for vectors with values in [0, 1]."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.seeded import random_index
from sluicebox.operators.blocks import Block, TrainingRows, map_blocks
from sluicebox.operators.dense import sigmoid, with_intercept
from sluicebox.operators.learning.networks import Adam, Network
from sluicebox.runtime import DEFAULT_SEED

HIDDEN_WIDTH = 32
BATCHES_PER_EPOCH = 2
LEARNING_RATE = 0.005


@dataclass(frozen=True)
class Autoencoder:
    """A trained network, the mean used to centre its inputs, and its ``(epoch, train_loss, valid_loss)`` history."""

    network: Network
    mean: np.ndarray
    history: list[tuple[int, float, float | None]]

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace ``vector`` with its ``latent`` representation and reconstruction ``loss``."""
        return self._apply(df, "latent array<double>, loss double")

    def reconstruct(self, df: DataFrame) -> DataFrame:
        """Replace ``vector`` with its ``reconstruction``."""
        return self._apply(df, "reconstruction array<double>")

    def _apply(self, df: DataFrame, output_ddl: str) -> DataFrame:
        network, mean = self.network, self.mean

        def transform_block(block: Block) -> Block:
            _, _, latent, _, logits = network.forward(
                block["vector"] - mean, repeatable=True
            )
            return {
                **block,
                "latent": latent,
                "loss": _cross_entropy_losses(logits, block["vector"]),
                "reconstruction": sigmoid(logits),
            }

        return map_blocks(
            df, transform_block, f"{df.drop('vector').schema.toDDL()}, {output_ddl}"
        )


def fit_autoencoder(
    df: DataFrame,
    key_col: str,
    max_latent_dim: int = 16,
    epochs: int = 10,
    early_stopping_loss: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> Autoencoder:
    """Minimise cross-entropy on ``(vector, is_valid)`` rows.

    Training stops early once the validation loss falls below ``early_stopping_loss``.
    """
    batch_col = F.when(F.col("is_valid"), -1).otherwise(
        random_index(seed, BATCHES_PER_EPOCH, key_col)
    )
    examples = df.select(
        F.col("vector").cast("array<float>"), "is_valid", batch_col.alias("batch")
    )
    with TrainingRows(examples, min_rows_per_task=100) as rows:
        batch_ids = sorted(
            row.batch
            for row in rows.frame.select("batch")
            .filter("batch >= 0")
            .distinct()
            .collect()
        )
        sums = rows.sum(
            lambda block: with_intercept(block["vector"]).sum(axis=0),
            where=~F.col("is_valid"),
        )
        mean = (sums[1:] / sums[0]).clip(1e-3, 1 - 1e-3).astype(np.float32)
        latent_dim = max(min(max_latent_dim, len(mean) // 10), 1)
        network = Network.initial(
            [len(mean), HIDDEN_WIDTH, latent_dim, HIDDEN_WIDTH, len(mean)], seed
        )
        network.parameters[-1][:] = np.log(mean / (1 - mean))

        optimizer, history = Adam(LEARNING_RATE), []
        for epoch in range(1, epochs + 1):
            for batch_id in batch_ids:
                n_rows, gradients = rows.sum(
                    partial(_gradients, network, mean), where=F.col("batch") == batch_id
                )
                optimizer.step(
                    network.parameters, [gradient / n_rows for gradient in gradients]
                )
            train_loss, valid_loss = (
                total / n if n else None
                for n, total in rows.sum(partial(_totals, network, mean)).tolist()
            )
            history.append((epoch, train_loss, valid_loss))
            if valid_loss is not None and valid_loss < early_stopping_loss:
                break
    return Autoencoder(network, mean, history)


def _cross_entropy_losses(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return (np.logaddexp(0, logits) - targets * logits).mean(axis=1)


def _gradients(
    network: Network, mean: np.ndarray, block: Block
) -> tuple[int, list[np.ndarray]]:
    outputs = network.forward(block["vector"] - mean)
    return len(block["vector"]), network.gradients(
        outputs, sigmoid(outputs[-1]) - block["vector"]
    )


def _totals(network: Network, mean: np.ndarray, block: Block) -> np.ndarray:
    """Return the row count and total loss for the training and validation splits."""
    losses = _cross_entropy_losses(
        network.forward(block["vector"] - mean)[-1], block["vector"]
    )
    return np.array([~block["is_valid"], block["is_valid"]]) @ with_intercept(losses)
