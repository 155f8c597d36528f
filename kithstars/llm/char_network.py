"""A character-level convolutional classifier in NumPy (after Zhang, Zhao and LeCun, NIPS 2015).

An example has three parts: left context, candidate and right context. Each byte is embedded
together with its part, the sequence is convolved, and the activations are max-pooled per part.
A hidden layer then combines the pooled features. Variable-length examples are concatenated rather
than padded or truncated to a fixed length.
"""

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

from kithstars.llm.arrays import lengths_to_offsets, find_run_starts
from kithstars.llm.descent import Adam, sigmoid

N_PARTS = 3
EMBEDDING_DIM = 12
KERNEL_SIZE = 5
N_FILTERS = 48
HIDDEN_DIM = 32

BATCH_SIZE = 32
LEARNING_RATE = 0.012

# Prevents the filters from overfitting to substrings of the random training strings.
WEIGHT_DECAY = 0.2

# Maximum number of positions convolved at once, regardless of example length.
POSITIONS_PER_BATCH = 1 << 15

Example = tuple[str, str, str]


class _EncodedBatch(NamedTuple):
    """The token window and part index at each position, and the length of each part."""

    windows: np.ndarray
    parts: np.ndarray
    sizes: np.ndarray


class CharNetwork:
    """Character-level CNN that predicts a logit for each ``(before, candidate, after)`` example."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        n_pooled = N_PARTS * (N_FILTERS + 1)
        shapes = [
            (KERNEL_SIZE * EMBEDDING_DIM, N_FILTERS),
            (n_pooled, HIDDEN_DIM),
            (HIDDEN_DIM, 1),
        ]
        self.parameters = [self._random.normal(0, 0.3, (N_PARTS * 256, EMBEDDING_DIM))]
        for n_in, n_out in shapes:
            self.parameters += [
                self._random.normal(0, n_in**-0.5, (n_in, n_out)),
                np.zeros(n_out),
            ]
        self.parameters = [
            parameter.astype(np.float32) for parameter in self.parameters
        ]

    def fit(
        self, examples: Sequence[Example], labels: np.ndarray, n_steps: int = 1_500
    ) -> None:
        """Minimise cross-entropy on random mini-batches with linear learning rate decay."""
        optimiser = Adam(self.parameters)
        for step in range(n_steps):
            batch = self._random.integers(len(examples), size=BATCH_SIZE)
            gradients = self.gradients(
                [examples[index] for index in batch], labels[batch]
            )
            learning_rate = LEARNING_RATE * (1 - step / n_steps)
            optimiser.step(gradients, learning_rate)
            for parameter in self.parameters:
                parameter *= 1 - learning_rate * WEIGHT_DECAY

    def logits(self, examples: Sequence[Example]) -> np.ndarray:
        """Return the uncalibrated log-odds of each example."""
        if not examples:
            return np.zeros(0)
        encoded = _symbols(examples)
        pooled = np.zeros((len(encoded.sizes), N_FILTERS), self.parameters[0].dtype)
        for start in range(0, len(encoded.parts), POSITIONS_PER_BATCH):
            chunk = slice(start, start + POSITIONS_PER_BATCH)
            part_starts = find_run_starts(encoded.parts[chunk])
            chunk_max = np.maximum.reduceat(
                self._convolve(encoded.windows[chunk])[1], part_starts
            )
            part_ids = encoded.parts[chunk][part_starts]
            pooled[part_ids] = np.maximum(pooled[part_ids], chunk_max)
        return self._decide(pooled, encoded.sizes)[-1]

    def gradients(
        self, examples: Sequence[Example], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy with respect to ``parameters``."""
        embedding, filters, _, hidden_weights, _, output_weights, _ = self.parameters
        encoded = _symbols(examples)
        embedded, activations = self._convolve(encoded.windows)
        part_starts = lengths_to_offsets(encoded.sizes)[:-1]
        pooled = np.maximum(np.maximum.reduceat(activations, part_starts), 0)
        features, hidden, logits = self._decide(pooled, encoded.sizes)

        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)[
            :, None
        ]
        d_hidden = d_logits * output_weights.T * (hidden > 0)
        d_pooled = (d_hidden @ hidden_weights.T).reshape(len(pooled), -1)[:, :N_FILTERS]
        is_max = activations == pooled[encoded.parts]
        n_tied = np.maximum(np.add.reduceat(is_max, part_starts, dtype=np.float32), 1)
        d_activations = is_max * (d_pooled / n_tied)[encoded.parts]
        d_embedded = (d_activations @ filters.T).reshape(-1, EMBEDDING_DIM)
        tokens = encoded.windows.ravel()
        d_embedding = np.stack(
            [np.bincount(tokens, d, len(embedding)) for d in d_embedded.T], axis=1
        )
        layers = [(embedded, d_activations), (features, d_hidden), (hidden, d_logits)]
        return [
            d_embedding,
            *chain(*[(inputs.T @ d, d.sum(axis=0)) for inputs, d in layers]),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embedding, filters, bias = self.parameters[:3]
        embedded = embedding.take(windows, axis=0).reshape(len(windows), -1)
        return embedded, embedded @ filters + bias

    def _decide(self, pooled: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.parameters[3:]
        features = np.column_stack([pooled, np.log(sizes / 16, dtype=np.float32)])
        features = features.reshape(-1, len(hidden_weights))
        hidden = np.maximum(features @ hidden_weights + hidden_bias, 0)
        return features, hidden, (hidden @ output_weights + output_bias).ravel()


def _symbols(examples: Sequence[Example]) -> _EncodedBatch:
    """Encode examples as token windows, zero-padding each so filters cannot read the next one."""
    padding = bytes(KERNEL_SIZE // 2)
    parts = []
    for before, candidate, after in examples:
        parts += [
            padding + before.encode(),
            candidate.encode() or b"\0",
            after.encode() + padding,
        ]
    sizes = np.array([len(part) for part in parts])
    part_ids = np.repeat(np.arange(len(parts)), sizes)
    data = np.frombuffer(b"".join(parts), np.uint8)
    tokens = np.pad(
        np.where(data, part_ids % N_PARTS * 256 + data, 0), KERNEL_SIZE // 2
    )
    return _EncodedBatch(
        np.lib.stride_tricks.sliding_window_view(tokens, KERNEL_SIZE), part_ids, sizes
    )
