"""A small, fixed-size neural network that predicts a word's class from its left and right context.

Each context word is embedded as the sum of a class embedding and a hash embedding (Svenstrup et al., 2017), so the
vocabulary size is unbounded. The embeddings feed one hidden layer. The output is factored into a group of classes and
the class within that group (Goodman, 2001), which replaces one large softmax with two small ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import prod

import numpy as np

from matchloom.llm.batches import counts_to_offsets

N_GROUPS, GROUP_SIZE = 64, 64
N_CLASSES = N_GROUPS * GROUP_SIZE
N_HASHES = 1 << 15
PADDING_CLASS = N_CLASSES
"""The class used, with hash 0, for context positions outside the text."""
CONTEXT_RADIUS = 2
"""The number of context words on each side of the target."""

_EMBEDDING, _HIDDEN = 12, 24
_CONTEXT_OFFSETS = np.array([*range(-CONTEXT_RADIUS, 0), *range(1, CONTEXT_RADIUS + 1)])
_DECAY_STEPS = 100
_HASHED_UPDATE_INTERVAL = 16
_SHAPES = (
    (2 * CONTEXT_RADIUS * _EMBEDDING, _HIDDEN),
    (N_GROUPS, _HIDDEN),
    (N_GROUPS, GROUP_SIZE, _HIDDEN),
    (N_CLASSES + 1 + N_HASHES, _EMBEDDING),
)


class WindowNetwork:
    """A context-window classifier whose layers are views into one flat `parameters` vector.

    The last hidden unit is fixed at 1 and acts as the bias term. Texts are passed as `words`, rows of a class and a
    hash below `N_HASHES`, and `word_counts`, the number of words per text.
    """

    def __init__(self, parameters: np.ndarray) -> None:
        self.parameters = np.asarray(parameters, np.float32)
        offsets = counts_to_offsets([prod(shape) for shape in _SHAPES])
        self.hidden, self.groups, self.members, self.embeddings = (
            self.parameters[start:end].reshape(shape)
            for (start, end), shape in zip(pairwise(offsets), _SHAPES)
        )

    @classmethod
    def untrained(cls, class_counts: np.ndarray, seed: int) -> WindowNetwork:
        """Initialise a network that approximately predicts the class priors, regardless of context."""
        network = cls(
            np.random.default_rng(seed).normal(0, 0.1, sum(map(prod, _SHAPES)))
        )
        network.embeddings[PADDING_CLASS + 1 :] = 0
        counts_by_group = (class_counts + 1.0).reshape(N_GROUPS, GROUP_SIZE)
        network.groups[:, -1] = np.log(
            counts_by_group.sum(axis=1) / counts_by_group.sum()
        )
        network.members[:, :, -1] = np.log(
            counts_by_group / counts_by_group.sum(axis=1, keepdims=True)
        )
        return network

    def log_probabilities(
        self, words: np.ndarray, word_counts: np.ndarray, batch_size: int = 4_096
    ) -> np.ndarray:
        """Return the log-probability of each word's class given its context."""
        result = np.zeros(len(words))
        for indices, contexts, targets in iter_batches(words, word_counts, batch_size):
            _, _, group_probs, member_probs = self._forward(contexts, targets)
            cols = np.arange(len(indices))
            probs = (
                group_probs[targets // GROUP_SIZE, cols].astype(float)
                * member_probs[targets % GROUP_SIZE, cols]
            )
            result[indices] = np.log(np.maximum(probs, np.finfo(np.float32).tiny))
        return result

    def add_gradient(
        self, contexts: np.ndarray, targets: np.ndarray, slopes: WindowNetwork
    ) -> None:
        """Accumulate into `slopes` the gradient of the summed negative log-likelihood of one `iter_batches` batch."""
        cols = np.arange(len(targets))
        inputs, states, group_grads, member_grads = self._forward(contexts, targets)
        group_grads[targets // GROUP_SIZE, cols] -= 1
        member_grads[targets % GROUP_SIZE, cols] -= 1

        state_grads = group_grads.T @ self.groups
        for group, rows in _iter_group_slices(targets):
            slopes.members[group] += member_grads[:, rows] @ states[rows]
            state_grads[rows] += member_grads[:, rows].T @ self.members[group]
        state_grads *= 1 - states * states
        slopes.hidden += inputs.T @ state_grads
        slopes.groups += group_grads @ states
        input_grads = state_grads @ self.hidden.T
        for rows in contexts:
            _scatter_add_rows(slopes.embeddings, rows.ravel(), input_grads)

    def _forward(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the inputs, hidden states, group probabilities and class probabilities within the target's group.

        Both probability matrices have one column per target.
        """
        inputs = (
            self.embeddings.take(contexts[0], 0) + self.embeddings.take(contexts[1], 0)
        ).reshape(len(targets), -1)
        states = np.tanh(inputs @ self.hidden)
        states[:, -1] = 1
        member_logits = np.empty((GROUP_SIZE, len(targets)), np.float32)
        for group, rows in _iter_group_slices(targets):
            np.matmul(self.members[group], states[rows].T, out=member_logits[:, rows])
        return inputs, states, _softmax(self.groups @ states.T), _softmax(member_logits)


class Trainer:
    """Trains a network in place. Hash embeddings have sparse gradients, so they are updated only every few batches."""

    def __init__(self, network: WindowNetwork, learning_rate: float) -> None:
        self._network = network
        self._slopes = WindowNetwork(np.zeros_like(network.parameters))
        parts = (
            np.split(model.parameters, [-N_HASHES * _EMBEDDING])
            for model in (network, self._slopes)
        )
        self._shared, self._hashed = (
            _RmsProp(*part, learning_rate) for part in zip(*parts)
        )

    def learn(
        self, words: np.ndarray, word_counts: np.ndarray, batch_size: int = 4_096
    ) -> None:
        """Run one epoch of mini-batch training over the words."""
        for step, (_, contexts, targets) in enumerate(
            iter_batches(words, word_counts, batch_size), start=1
        ):
            self._network.add_gradient(contexts, targets, self._slopes)
            self._shared.step()
            if step % _HASHED_UPDATE_INTERVAL == 0:
                self._hashed.step()
        self._hashed.step()


class _RmsProp:
    def __init__(
        self, parameters: np.ndarray, slopes: np.ndarray, learning_rate: float
    ) -> None:
        self._parameters = parameters
        self._slopes = slopes
        self._learning_rate = learning_rate
        self._steps = 0
        self._mean_squares = np.zeros_like(parameters)
        self._spare = np.empty_like(parameters)

    def step(self) -> None:
        """Apply one RMSProp update from the accumulated gradients, then zero them."""
        self._steps += 1
        delta = np.square(self._slopes, out=self._spare)
        delta -= self._mean_squares
        delta *= 1 / min(self._steps, _DECAY_STEPS)
        self._mean_squares += delta
        self._slopes /= np.sqrt(
            np.add(self._mean_squares, 0.01, out=self._spare), out=self._spare
        )
        self._slopes *= self._learning_rate
        self._parameters -= self._slopes
        self._slopes[:] = 0


def iter_batches(
    words: np.ndarray, word_counts: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Assign words to batches round-robin, so that each batch samples across all texts.

    Yields the word indices sorted by group, the two embedding indices of each context word, and the target classes.
    """
    positions = np.arange(len(words)) + CONTEXT_RADIUS * np.repeat(
        np.arange(1, len(word_counts) + 1), word_counts
    )
    rows = np.empty(
        (2, len(words) + CONTEXT_RADIUS * (len(word_counts) + 1)), np.uint16
    )
    rows[0], rows[1] = PADDING_CLASS, PADDING_CLASS + 1
    rows[0, positions], rows[1, positions] = (
        words[:, 0],
        words[:, 1] + PADDING_CLASS + 1,
    )
    groups = (words[:, 0] // GROUP_SIZE).astype(np.uint8)
    n_batches = -(-len(words) // batch_size)
    for batch_idx in range(n_batches):
        indices = batch_idx + n_batches * np.argsort(
            groups[batch_idx::n_batches], kind="stable"
        )
        yield indices, rows.take(
            positions[indices, None] + _CONTEXT_OFFSETS, axis=1
        ).astype(np.intp), words[indices, 0]


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add `values` to the given rows in place, accumulating over duplicate indices.

    `add.at` is fast only on flat arrays, and viewing float pairs as complex numbers halves the number of updates.
    """
    width = table.shape[1] // 2
    flat_indices = (rows[:, None] * width + np.arange(width)).ravel()
    np.add.at(
        table.reshape(-1).view(np.complex64),
        flat_indices,
        values.reshape(-1).view(np.complex64),
    )


def _iter_group_slices(targets: np.ndarray) -> Iterator[tuple[int, slice]]:
    offsets = counts_to_offsets(np.bincount(targets // GROUP_SIZE)).tolist()
    return (
        (group, slice(start, end))
        for group, (start, end) in enumerate(pairwise(offsets))
        if start < end
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores *= 1 / scores.sum(axis=0)
    return scores
