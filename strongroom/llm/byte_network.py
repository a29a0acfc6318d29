"""A NumPy convolutional network that classifies fixed-length byte windows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Pads windows to a fixed length. This byte never occurs in valid UTF-8.
PADDING = 0xFF


class ByteNetwork:
    """Convolutions of several widths over one-hot bytes, then ReLU, max pooling and softmax.

    On one-hot input a convolution is a sum of table lookups, one per byte under the filter, so each
    filter bank has shape (width, 256, num_filters).
    """

    def __init__(
        self,
        num_classes: int,
        widths: Sequence[int],
        num_filters: int,
        rng: np.random.Generator,
    ) -> None:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        self.banks = [init_weights(width, 256, num_filters) for width in widths]
        self.filter_bias = np.zeros(len(widths) * num_filters, np.float32)
        self.output = init_weights(len(widths) * num_filters, num_classes)
        self.output_bias = np.zeros(num_classes, np.float32)

    def parameters(self) -> list[np.ndarray]:
        """Return the trainable parameters, in the same order as `gradients`."""
        return [*self.banks, self.filter_bias, self.output, self.output_bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        inputs = np.ascontiguousarray(windows.T, np.intp)
        return self._head([_conv1d(bank, inputs).max(axis=0) for bank in self.banks])[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss on labelled windows."""
        inputs = np.ascontiguousarray(windows.T, np.intp)
        rows = np.arange(len(windows))
        feature_maps = [_conv1d(bank, inputs) for bank in self.banks]
        hidden, logit_grad = self._head(
            [feature_map.max(axis=0) for feature_map in feature_maps]
        )
        logit_grad[rows, labels] -= 1
        logit_grad /= len(windows)
        pooled_grad = (logit_grad @ self.output.T) * (hidden > 0)

        bank_grads = [np.zeros_like(bank) for bank in self.banks]
        for bank_grad, feature_map, grad in zip(
            bank_grads, feature_maps, np.hsplit(pooled_grad, len(bank_grads))
        ):
            max_positions = feature_map.argmax(axis=0)
            filter_ids = np.arange(bank_grad.shape[2])
            for tap, tap_grad in enumerate(bank_grad):
                np.add.at(
                    tap_grad,
                    (inputs[max_positions + tap, rows[:, None]], filter_ids),
                    grad,
                )
        return [
            *bank_grads,
            pooled_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]

    def _head(self, pooled: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(np.hstack(pooled) + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _conv1d(bank: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return a (position, window, filter) feature map, laid out so pooling reads sequentially."""
    output_length = len(inputs) - len(bank) + 1
    feature_map = bank[0].take(inputs[:output_length], axis=0)
    for tap in range(1, len(bank)):
        feature_map += bank[tap].take(inputs[tap : tap + output_length], axis=0)
    return feature_map
