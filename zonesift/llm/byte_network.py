"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. A chunk's features come from convolving learned filters over its byte
embeddings and max-pooling the activations. Mean and max pooling across chunks then give one probability per text,
so the model can detect both document-wide and localized defects.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from zonesift.llm.arrays import offsets_of

CHUNK_BYTES = 256
_STRIDE = 248
_FILTERS, _FILTER_WIDTH, _DIMENSIONS = 24, 6, 8
_PAD_ID = 256
_CHUNK_BATCH_SIZE = 16

_BATCH_PER_CLASS = 16
_LEARNING_RATE = 0.02


def chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping chunks and return the chunks, one per row, and the chunk count per text.

    The last chunk is aligned to the end of its text, so only texts shorter than one chunk are padded.
    """
    lengths = np.array([*map(len, texts)])
    max_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = -(-max_starts // _STRIDE) + 1
    text_ids = np.repeat(np.arange(len(texts)), counts)
    starts = np.minimum(
        (np.arange(len(text_ids)) - offsets_of(counts)[text_ids]) * _STRIDE,
        max_starts[text_ids],
    )
    data = np.frombuffer(b"".join([*texts, bytes(CHUNK_BYTES)]), np.uint8)
    chunks = sliding_window_view(data, CHUNK_BYTES)[
        offsets_of(lengths)[text_ids] + starts
    ].astype(np.int16)
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_ids, None]] = _PAD_ID
    return chunks, counts


def _pool_features(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean-pool and max-pool the chunk features of each text."""
    starts = offsets_of(counts)[:-1]
    return np.stack(
        [
            np.add.reduceat(features, starts) / counts[:, None],
            np.maximum.reduceat(features, starts),
        ],
        1,
    )


class ByteNetwork(NamedTuple):
    """The parameters of the network."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def peaks(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum activation of each filter in each chunk, and its position."""
        embedding = self.embedding.astype(np.float32)
        filters = self.filters.reshape(_FILTERS, -1).astype(np.float32)
        maxima = np.empty((len(chunks), _FILTERS))
        positions = np.empty((len(chunks), _FILTERS), np.int64)
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            batch = slice(start, start + _CHUNK_BATCH_SIZE)
            embedded = embedding.take(chunks[batch], axis=0).reshape(
                -1, CHUNK_BYTES * _DIMENSIONS
            )
            windows = sliding_window_view(embedded, filters.shape[1], axis=1)[
                :, ::_DIMENSIONS
            ]
            conv_out = (
                filters @ windows.copy().reshape(-1, filters.shape[1]).T
            ).reshape(_FILTERS, len(embedded), -1)
            argmax = conv_out.argmax(axis=2, keepdims=True)
            maxima[batch], positions[batch] = (
                np.take_along_axis(conv_out, argmax, 2)[..., 0].T,
                argmax[..., 0].T,
            )
        return maxima, positions

    def _output(self, pooled: np.ndarray) -> np.ndarray:
        return (
            1 + np.tanh(((pooled * self.weights).sum(axis=(1, 2)) + self.bias) / 2)
        ) / 2

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        chunks, counts = chunk_texts(texts)
        return self._output(
            _pool_features(np.tanh(self.peaks(chunks)[0] + self.filter_biases), counts)
        )

    def gradient(self, texts: Sequence[bytes], labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean log loss. Only the byte windows selected by max pooling contribute."""
        chunks, counts = chunk_texts(texts)
        maxima, positions = self.peaks(chunks)
        features = np.tanh(maxima + self.filter_biases)
        pooled = _pool_features(features, counts)
        grad_logits = (self._output(pooled) - labels) / len(texts)

        text_ids = np.repeat(np.arange(len(texts)), counts)
        is_max = features == pooled[text_ids, 1]
        max_share = is_max / np.add.reduceat(is_max, offsets_of(counts)[:-1])[text_ids]
        feature_weights = (
            self.weights[0] / counts[text_ids, None] + self.weights[1] * max_share
        )
        grad_peaks = grad_logits[text_ids, None] * feature_weights * (1 - features**2)

        peak_windows = chunks[
            np.arange(len(chunks))[:, None, None],
            positions[..., None] + np.arange(_FILTER_WIDTH),
        ]
        grad_by_byte = np.zeros((len(self.embedding), _FILTERS, _FILTER_WIDTH))
        np.add.at(
            grad_by_byte,
            (peak_windows, *np.ogrid[:_FILTERS, :_FILTER_WIDTH]),
            grad_peaks[..., None],
        )
        return ByteNetwork(
            np.tensordot(grad_by_byte, self.filters),
            np.tensordot(grad_by_byte, self.embedding, (0, 0)),
            grad_peaks.sum(axis=0),
            np.tensordot(grad_logits, pooled, 1),
            grad_logits.sum(),
        )


def train(
    texts: Sequence[bytes], labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train a network with Adam. If either class is missing, it predicts the smoothed prior of label 1 for any text."""
    rng = np.random.default_rng(seed)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    log_odds = np.log((len(class_indices[1]) + 1) / (len(class_indices[0]) + 1))
    network = ByteNetwork(
        rng.normal(0, 1, (_PAD_ID + 1, _DIMENSIONS)),
        rng.normal(
            0,
            (_FILTER_WIDTH * _DIMENSIONS) ** -0.5,
            (_FILTERS, _FILTER_WIDTH, _DIMENSIONS),
        ),
        # The maximum of a few hundred standard normal activations is about 2.5.
        np.full(_FILTERS, -2.5),
        np.zeros((2, _FILTERS)),
        np.zeros(()),
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if all(map(len, class_indices)) else 0):
        batch = np.concatenate(
            [rng.choice(indices, _BATCH_PER_CLASS) for indices in class_indices]
        )
        gradient = network.gradient([texts[index] for index in batch], labels[batch])
        step_size = (
            _LEARNING_RATE
            * min(1, 2 * (1 - step / (steps + 1)))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            network, gradient, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (v**0.5 + 1e-8)
    # Quantizing to multiples of 1/128 makes float32 sums exact, so a text's score does not depend on its batch.
    # Training batches were class-balanced; adding the log odds restores the true class prior.
    embedding, filters = (np.round(param * 128) / 128 for param in network[:2])
    return network._replace(
        embedding=embedding, filters=filters, bias=network.bias + log_odds
    )
