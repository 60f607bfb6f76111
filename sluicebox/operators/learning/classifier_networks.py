"""Train multiple softmax classifiers together, sharing one scan of the data per epoch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.blocks import Block, TrainingRows
from sluicebox.operators.dense import log_softmax, mean_and_covariance, with_intercept
from sluicebox.operators.learning.linear import distinct_labels
from sluicebox.operators.learning.networks import (
    Adam,
    FirstLayerNorm,
    GradientDescent,
    Network,
)
from sluicebox.runtime import DEFAULT_SEED

HISTORY_SCHEMA = (
    "network int, epoch int, n_train long, n_valid long, "
    "train_loss double, train_accuracy double, valid_loss double, valid_accuracy double"
)

Decoder = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NetworkConfig:
    """Architecture and optimizer settings for a network."""

    hidden: tuple[int, ...]
    optimizer: type[GradientDescent | Adam]
    rate: float
    relu: bool = True
    batch_norm: bool = False


@dataclass(frozen=True)
class TrainedNetworks:
    """Trained networks, their class labels in logit order, and their per-epoch loss and accuracy."""

    networks: list[Network]
    classes: list[int]
    history: DataFrame


def train_classifiers(
    df: DataFrame,
    decode: Decoder,
    configs: Sequence[NetworkConfig],
    epochs: int,
    seed: int = DEFAULT_SEED,
) -> TrainedNetworks:
    """Run full-batch training on ``(data, label, is_valid)`` rows; ``decode`` converts a block's ``data`` to inputs.

    The scan that evaluates one epoch also computes the gradients for the next.
    """
    with TrainingRows(df.select("data", "label", "is_valid")) as rows:
        classes = distinct_labels(rows.frame)
        mean, covariance = mean_and_covariance(
            rows.sum(partial(_input_moments, decode), where=~F.col("is_valid"))
        )
        trainers = [
            _NetworkTrainer(config, mean, covariance, len(classes), seed)
            for config in configs
        ]
        history = []
        for epoch in range(epochs + 1):
            networks = [trainer.network() for trainer in trainers]
            results = rows.sum_each(
                partial(_evaluate_block, networks, decode, classes, epoch < epochs)
            )
            for network_id, (trainer, (counts, totals, gradients)) in enumerate(
                zip(trainers, results), start=1
            ):
                metrics = [
                    float(total / count) if count else None
                    for split_totals, count in zip(totals, counts)
                    for total in split_totals
                ]
                history.append((network_id, epoch, *counts.tolist(), *metrics))
                if gradients:
                    trainer.learn([gradient / int(counts[0]) for gradient in gradients])
    return TrainedNetworks(
        networks,
        classes,
        df.sparkSession.createDataFrame(history[len(configs) :], HISTORY_SCHEMA),
    )


class _NetworkTrainer:
    def __init__(
        self,
        config: NetworkConfig,
        mean: np.ndarray,
        covariance: np.ndarray,
        n_classes: int,
        seed: int,
    ):
        self.raw = Network.initial(
            [len(mean), *config.hidden, n_classes], seed, config.relu
        )
        self.norm = (
            FirstLayerNorm(mean, covariance, config.hidden[0])
            if config.batch_norm
            else None
        )
        self.optimizer = config.optimizer(config.rate)

    def network(self) -> Network:
        return self.norm.folded(self.raw) if self.norm else self.raw

    def learn(self, gradients: list[np.ndarray]) -> None:
        if self.norm:
            self.optimizer.step(
                [*self.raw.parameters, self.norm.gain],
                self.norm.unfolded(self.raw, gradients),
            )
        else:
            self.optimizer.step(self.raw.parameters, gradients)


def _input_moments(decode: Decoder, block: Block) -> np.ndarray:
    design_matrix = with_intercept(decode(block["data"]))
    return design_matrix.T @ design_matrix


def _evaluate_block(
    networks: Sequence[Network],
    decode: Decoder,
    classes: list[int],
    with_gradients: bool,
    block: Block,
):
    """Return each network's row count, total loss and correct count per train/validation split, plus its gradients."""
    inputs = decode(block["data"]).astype(np.float32)
    targets = block["label"][:, None] == classes
    split_masks = np.array([~block["is_valid"], block["is_valid"]])
    results = []
    for network in networks:
        outputs = network.forward(inputs)
        log_probs = log_softmax(outputs[-1])
        is_correct = targets[np.arange(len(targets)), log_probs.argmax(axis=1)]
        logit_gradient = (np.exp(log_probs) - targets) * split_masks[0][:, None]
        totals = split_masks @ np.column_stack(
            [-log_probs[targets], is_correct]
        ).astype(float)
        results.append(
            (
                split_masks.sum(axis=1),
                totals,
                network.gradients(outputs, logit_gradient) if with_gradients else [],
            )
        )
    return results
