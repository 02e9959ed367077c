"""A small byte-level convolutional network: embedding, filters of several widths, max pooling and softmax."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from platescore.llm.arrays import Ragged, concat_ranges

FILTER_WIDTHS = (1, 2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_DIM = 8
# Windows start every STRIDE bytes and overlap just enough for the widest filter to cover every byte n-gram.
STRIDE = 128
WINDOW_SIZE = STRIDE + max(FILTER_WIDTHS) - 1

_PAD_ID = 256
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint16)
# All filters share one weight matrix; the mask zeroes the trailing taps of narrower filters.
_FILTER_MASK = np.arange(_MAX_FILTER_WIDTH).repeat(EMBEDDING_DIM)[:, None] < np.repeat(
    FILTER_WIDTHS, FILTERS_PER_WIDTH
)
_TRAINING_BATCH, _SCORING_BATCH = 48, 16
_LEARNING_RATE = 0.02
_TRUNCATION_RATE = 0.3


def extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return ``WINDOW_SIZE`` token ids per start offset: ASCII-lowercased bytes, padded beyond each length."""
    token_ids = np.append(
        _LOWERCASE_TABLE[data], np.full(WINDOW_SIZE, _PAD_ID, np.uint16)
    )
    return _truncate_windows(
        sliding_window_view(token_ids, WINDOW_SIZE)[starts], lengths
    )


def split_into_windows(texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return windows covering the texts, each window's text index, and its byte count excluding overlap."""
    window_counts = -(-texts.lengths // STRIDE)
    text_idx = np.repeat(np.arange(len(texts)), window_counts)
    window_offsets = STRIDE * concat_ranges(0, window_counts)
    remaining = texts.lengths[text_idx] - window_offsets
    return (
        extract_windows(
            texts.values, texts.offsets[text_idx] + window_offsets, remaining
        ),
        text_idx,
        np.minimum(remaining, STRIDE),
    )


def _truncate_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(np.arange(WINDOW_SIZE) < lengths[:, None], windows, _PAD_ID)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ByteCnn:
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, num_classes: int, rng: np.random.Generator) -> "ByteCnn":
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        num_filters = _FILTER_MASK.shape[1]
        filters = init_weights(0.2, *_FILTER_MASK.shape) * _FILTER_MASK
        output = init_weights(0.05, num_filters, num_classes)
        return cls(
            init_weights(0.5, _PAD_ID + 1, EMBEDDING_DIM),
            filters,
            init_weights(0, num_filters),
            output,
            init_weights(0, num_classes),
        )

    @classmethod
    def fit(
        cls, windows: np.ndarray, labels: np.ndarray, num_classes: int, steps: int
    ) -> "ByteCnn":
        """Minimize cross-entropy with Adam, randomly truncating windows so the model also handles short texts."""
        rng = np.random.default_rng(0)
        network = cls.untrained(num_classes, rng)
        adam_state = [
            (weights, np.zeros_like(weights), np.zeros_like(weights))
            for weights in vars(network).values()
        ]
        for step in range(1, steps + 1):
            batch_idx = rng.integers(len(windows), size=_TRAINING_BATCH)
            is_truncated = rng.random(_TRAINING_BATCH) < _TRUNCATION_RATE
            lengths = np.where(
                is_truncated,
                rng.integers(4, WINDOW_SIZE // 2, _TRAINING_BATCH),
                WINDOW_SIZE,
            )
            gradients = network.gradients(
                _truncate_windows(windows[batch_idx], lengths), labels[batch_idx]
            )
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
            for (weights, first_moment, second_moment), gradient in zip(
                adam_state, gradients
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                weights -= (
                    learning_rate
                    * first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
                )
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities, with one row per window and one column per class."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _SCORING_BATCH):
            batch = slice(start, start + _SCORING_BATCH)
            pooled[batch] = self._convolve(windows[batch])[1].max(axis=0)
        return _softmax(
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy, in field order.

        Max pooling backpropagates only through each filter's argmax position.
        """
        patches, activations = self._convolve(windows)
        max_positions = activations.argmax(axis=0)
        window_idx = np.arange(len(windows))[:, None]
        features = np.maximum(activations.max(axis=0) + self.filter_bias, 0)
        grad_logits = _softmax(features @ self.output + self.output_bias)
        grad_logits[window_idx[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_features = (grad_logits @ self.output.T) * (features > 0)
        grad_patches = (grad_features[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_DIM
        )
        token_ids = (
            sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[
                window_idx, max_positions
            ]
            .ravel()
            .astype(np.intp)
        )
        return [
            np.stack(
                [
                    np.bincount(token_ids, column, _PAD_ID + 1)
                    for column in grad_patches.T
                ],
                axis=1,
            ),
            np.einsum("wft,wf->tf", patches[max_positions, window_idx], grad_features)
            * _FILTER_MASK,
            grad_features.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the filter activations, both indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = (
            sliding_window_view(embedded, len(self.filters), axis=1)[:, ::EMBEDDING_DIM]
            .swapaxes(0, 1)
            .copy()
        )
        return patches, (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            STRIDE, len(windows), -1
        )
