"""A small neural network that predicts a masked symbol from its left and right context.

The context embeddings are concatenated and passed through one ReLU layer. The output is a two-level
hierarchical softmax that predicts the symbol's group and then its index within the group, using two
small softmaxes instead of a large one (Goodman, ICASSP 2001). Matrices hold one example per column.
"""

import math
from typing import NamedTuple

import numpy as np

from tallymill.llm.arrays import runs, stable_argsort
from tallymill.llm.training import Adam

_SCORING_BATCH_SIZE = 8192


class _Layers(NamedTuple):
    """Views into a flat parameter vector. Except in `embeddings`, the last column is the bias."""

    embeddings: np.ndarray
    hidden: np.ndarray
    groups: np.ndarray
    members: np.ndarray


class _Activations(NamedTuple):
    inputs: np.ndarray
    hidden: np.ndarray
    groups: np.ndarray
    members: np.ndarray


class WindowNetwork(NamedTuple):
    """The network architecture. The context window spans `reach` symbols on each side."""

    reach: int = 2
    n_embedding: int = 8
    n_hidden: int = 16
    n_groups: int = 16
    group_size: int = 32

    @property
    def n_symbols(self) -> int:
        """The vocabulary size, which is also the padding ID for positions outside the text."""
        return self.n_groups * self.group_size

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.n_symbols + 1, self.n_embedding),
            (self.n_hidden, 2 * self.reach * self.n_embedding + 1),
            (self.n_groups, self.n_hidden + 1),
            (self.n_groups, self.group_size, self.n_hidden + 1),
        ]

    def _layers(self, vector: np.ndarray) -> _Layers:
        shapes = self._shapes()
        parts = np.split(vector, np.cumsum([math.prod(shape) for shape in shapes[:-1]]))
        return _Layers(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def initial_parameters(self, counts: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return random parameters with output biases set from the positive unigram `counts`."""
        size = sum(math.prod(shape) for shape in self._shapes())
        parameters = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        layers = self._layers(parameters)
        grouped_counts = counts.reshape(self.n_groups, -1)
        layers.groups[:, -1] = np.log(grouped_counts.sum(axis=1) / counts.sum())
        layers.members[:, :, -1] = np.log(
            grouped_counts / grouped_counts.sum(axis=1, keepdims=True)
        )
        return parameters

    def contexts(self, sequence: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the context window around each position, excluding the target symbol."""
        return sequence[positions[:, None] + np.r_[-self.reach : 0, 1 : self.reach + 1]]

    def _forward(
        self, layers: _Layers, contexts: np.ndarray, groups: np.ndarray
    ) -> _Activations:
        inputs = layers.embeddings.take(contexts, axis=0).reshape(len(groups), -1).T
        hidden = np.ones((self.n_hidden + 1, len(groups)), inputs.dtype)
        np.maximum(
            layers.hidden[:, :-1] @ inputs + layers.hidden[:, -1:], 0, out=hidden[:-1]
        )
        member_logits = np.empty((self.group_size, len(groups)), inputs.dtype)
        for group, columns in _group_slices(groups):
            member_logits[:, columns] = layers.members[group] @ hidden[:, columns]
        return _Activations(
            inputs, hidden, _softmax(layers.groups @ hidden), _softmax(member_logits)
        )

    def gradient(
        self, parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood. `targets` must be sorted."""
        layers = self._layers(parameters)
        gradient = np.zeros_like(parameters)
        layer_grads = self._layers(gradient)
        example_idx = np.arange(len(targets))
        groups, members = np.divmod(targets, self.group_size)
        inputs, hidden, group_errors, member_errors = self._forward(
            layers, contexts, groups
        )
        group_errors[groups, example_idx] -= 1
        member_errors[members, example_idx] -= 1

        layer_grads.groups[:] = group_errors @ hidden.T
        hidden_errors = layers.groups.T @ group_errors
        for group, columns in _group_slices(groups):
            layer_grads.members[group] = (
                member_errors[:, columns] @ hidden[:, columns].T
            )
            hidden_errors[:, columns] += (
                layers.members[group].T @ member_errors[:, columns]
            )
        hidden_errors = hidden_errors[:-1] * (hidden[:-1] > 0)
        layer_grads.hidden[:, :-1], layer_grads.hidden[:, -1] = (
            hidden_errors @ inputs.T,
            hidden_errors.sum(axis=1),
        )

        input_errors = (layers.hidden[:, :-1].T @ hidden_errors).reshape(
            -1, self.n_embedding, len(example_idx)
        )
        symbols = contexts.T.ravel()
        for dim in range(self.n_embedding):
            dim_errors = input_errors[:, dim].ravel()
            layer_grads.embeddings[:, dim] = np.bincount(
                symbols, dim_errors, self.n_symbols + 1
            )
        return gradient / len(targets)

    def train(
        self,
        parameters: np.ndarray,
        optimizer: Adam,
        sequence: np.ndarray,
        positions: np.ndarray,
        batch_size: int,
    ) -> None:
        """Run one optimizer step per mini-batch of `positions` in a padded symbol sequence."""
        for start in range(0, len(positions), batch_size):
            batch = positions[start : start + batch_size]
            batch = batch[stable_argsort(sequence[batch])]
            optimizer.step(
                self.gradient(
                    parameters, self.contexts(sequence, batch), sequence[batch]
                )
            )

    def log_probabilities(
        self, parameters: np.ndarray, sequence: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of the symbol at each position, given its context."""
        layers = self._layers(parameters)
        log_probs = np.empty(len(positions))
        order = stable_argsort(sequence[positions] // self.group_size)
        for start in range(0, len(positions), _SCORING_BATCH_SIZE):
            batch = order[start : start + _SCORING_BATCH_SIZE]
            groups, members = np.divmod(sequence[positions[batch]], self.group_size)
            activations = self._forward(
                layers, self.contexts(sequence, positions[batch]), groups
            )
            example_idx = np.arange(len(batch))
            log_probs[batch] = np.log(
                activations.groups[groups, example_idx].astype(float)
                * activations.members[members, example_idx]
            )
        return log_probs


def _group_slices(groups: np.ndarray) -> list[tuple[int, slice]]:
    return [
        (groups[start], slice(start, start + length))
        for start, length in zip(*runs(groups))
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax to each column in place, clipping so that no probability underflows to 0."""
    logits -= logits.max(axis=0)
    np.exp(np.maximum(logits, -40, out=logits), out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits
