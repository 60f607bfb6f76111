"""Dense neural networks for data-parallel training: tasks compute gradients and Spark sums them.

MLlib's multilayer perceptron supports only sigmoid hidden layers, and has no Adam or batch normalisation.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from sluicebox.operators.dense import row_product


@dataclass
class Network:
    """A dense network stored as alternating weights and biases. Hidden layers are ReLU or linear; outputs are logits."""

    parameters: list[np.ndarray]
    relu: bool = True

    @classmethod
    def initial(cls, layer_sizes: Sequence[int], seed: int, relu: bool = True) -> Self:
        """Create a network with Glorot-uniform weights and zero biases. ``layer_sizes`` runs from input to output."""
        rng, parameters = np.random.default_rng(seed), []
        for shape in itertools.pairwise(layer_sizes):
            parameters += [
                rng.uniform(-1, 1, shape) * np.sqrt(6 / sum(shape)),
                np.zeros(shape[1]),
            ]
        return cls([param.astype(np.float32) for param in parameters], relu)

    def forward(self, inputs: np.ndarray, repeatable: bool = False) -> list[np.ndarray]:
        """Return the inputs and each layer's activations. ``repeatable`` is slower, but deterministic per row."""
        activations = [inputs]
        matmul = row_product if repeatable else np.matmul
        for weights, biases in zip(self.parameters[::2], self.parameters[1::2]):
            if self.relu and len(activations) > 1:
                np.maximum(activations[-1], 0, out=activations[-1])
            activations.append(matmul(activations[-1], weights) + biases)
        return activations

    def gradients(
        self, activations: Sequence[np.ndarray], grad_output: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate the loss gradient from the logits and return each parameter's gradient, summed over rows."""
        gradients = []
        for layer in reversed(range(len(activations) - 1)):
            gradients[:0] = [
                activations[layer].T @ grad_output,
                grad_output.sum(axis=0),
            ]
            if layer:
                grad_output = grad_output @ self.parameters[2 * layer].T
                grad_output *= activations[layer] > 0 if self.relu else 1
        return gradients


class GradientDescent:
    """Gradient descent optimiser with a fixed learning rate."""

    def __init__(self, learning_rate: float):
        self.rate = learning_rate

    def step(
        self, parameters: Sequence[np.ndarray], gradients: Sequence[np.ndarray]
    ) -> None:
        """Update parameters in place."""
        for param, gradient in zip(parameters, gradients, strict=True):
            param -= self.rate * gradient


class Adam:
    """Adam optimiser, which scales updates by moving averages of the gradient moments (Kingma and Ba 2015)."""

    def __init__(self, learning_rate: float):
        self.rate = learning_rate
        self.n_steps = 0
        self.moments = {}

    def step(
        self, parameters: Sequence[np.ndarray], gradients: Sequence[np.ndarray]
    ) -> None:
        """Update parameters in place."""
        self.n_steps += 1
        step_size = (
            self.rate * (1 - 0.999**self.n_steps) ** 0.5 / (1 - 0.9**self.n_steps)
        )
        for i, (param, gradient) in enumerate(zip(parameters, gradients, strict=True)):
            mean, mean_sq = self.moments.get(i, (0, 0))
            mean, mean_sq = self.moments[i] = (
                0.9 * mean + 0.1 * gradient,
                0.999 * mean_sq + 0.001 * gradient**2,
            )
            param -= step_size * mean / (np.sqrt(mean_sq) + 1e-7)


class FirstLayerNorm:
    """Batch normalisation (Ioffe and Szegedy 2015) of the first layer, using the full training set as the batch.

    The layer is linear in the inputs, so its mean and variance can be derived from the input mean and covariance.
    Normalisation therefore reduces to rescaling the weights, and needs no extra forward or backward pass.
    """

    def __init__(self, mean: np.ndarray, covariance: np.ndarray, width: int):
        self.mean = mean.astype(np.float32)
        self.covariance = covariance.astype(np.float32)
        self.gain = np.ones(width, np.float32)

    def folded(self, network: Network) -> Network:
        """Fold the normalisation into an equivalent plain network. The first-layer biases act as the learned shift."""
        weights, shift, *other_params = network.parameters
        scaled_weights = weights * (self.gain / self._deviation(weights))
        return Network(
            [scaled_weights, shift - self.mean @ scaled_weights, *other_params],
            network.relu,
        )

    def unfolded(
        self, network: Network, gradients: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        """Convert the folded network's gradients to gradients of the original parameters, followed by the gain's."""
        weights, (grad_weights, grad_shift, *other_grads) = (
            network.parameters[0],
            gradients,
        )
        std_dev = self._deviation(weights)
        grad_centred = grad_weights - np.outer(self.mean, grad_shift)
        grad_gain = (grad_centred * weights).sum(axis=0) / std_dev
        variance_term = self.covariance @ weights * (grad_gain / std_dev)
        return [
            (grad_centred - variance_term) * (self.gain / std_dev),
            grad_shift,
            *other_grads,
            grad_gain,
        ]

    def _deviation(self, weights: np.ndarray) -> np.ndarray:
        return np.sqrt((self.covariance @ weights * weights).sum(axis=0) + 1e-3)
