"""A small byte-level convolutional network in NumPy, based on Kim (2014)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_WINDOWS_PER_PASS = 16
_MINIBATCH_SIZE = 64
_LEARNING_RATE = 0.02


@dataclass
class ByteCnn:
    """Classifier with byte embeddings, filters of several widths, global max pooling and softmax.

    All filters are stored in one ``kernel`` so that a single matrix multiplication applies them.
    Narrower filters are zero-padded to the size of the widest.
    """

    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row of bytes in ``windows``."""
        pooled = np.empty((len(windows), self.kernel.shape[1]), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_PASS):
            chunk = slice(start, start + _WINDOWS_PER_PASS)
            self._responses(self._patches(windows[chunk])).max(
                axis=0, out=pooled[chunk]
            )
        return self._softmax(np.maximum(pooled + self.kernel_bias, 0))

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, keyed by weight name."""
        patches = self._patches(windows)
        responses = self._responses(patches)
        max_idx = responses.argmax(axis=0)
        window_idx = np.arange(len(windows))[:, None]
        features = np.maximum(responses.max(axis=0) + self.kernel_bias, 0)

        d_logits = self._softmax(features)
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)
        d_pooled = (d_logits @ self.output.T) * (features > 0)
        d_patches = d_pooled[:, :, None] * self.kernel.T
        patch_bytes = windows[
            window_idx[..., None], max_idx[..., None] + np.arange(self.width)
        ]
        d_embedding = np.zeros_like(self.embedding)
        np.add.at(
            d_embedding, patch_bytes.ravel(), d_patches.reshape(patch_bytes.size, -1)
        )
        return {
            "embedding": d_embedding,
            "kernel": np.einsum("wfp,wf->pf", patches[max_idx, window_idx], d_pooled),
            "kernel_bias": d_pooled.sum(axis=0),
            "output": features.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    @property
    def width(self) -> int:
        """The width of the widest filter, in bytes."""
        return len(self.kernel) // self.embedding.shape[1]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Extract sliding patches of byte embeddings, indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.kernel), axis=1)
        return patches[:, :: self.embedding.shape[1]].transpose(1, 0, 2)

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        return (patches.reshape(-1, len(self.kernel)) @ self.kernel).reshape(
            *patches.shape[:2], -1
        )

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_byte_cnn(
    windows: np.ndarray,
    labels: np.ndarray,
    widths: Sequence[int] = (2, 3, 5),
    filters_per_width: int = 16,
    embedding_size: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> ByteCnn:
    """Train a network with Adam and class-balanced sampling. ``labels`` are zero-based."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    filter_sizes = np.repeat(widths, filters_per_width) * embedding_size
    kernel_mask = np.arange(filter_sizes.max())[:, None] < filter_sizes
    initial_weights = {
        "embedding": rng.normal(0, 0.5, (256, embedding_size)),
        "kernel": rng.normal(0, filter_sizes**-0.5, kernel_mask.shape) * kernel_mask,
        "kernel_bias": np.zeros(len(filter_sizes)),
        "output": np.zeros((len(filter_sizes), len(class_counts))),
        "output_bias": np.zeros(len(class_counts)),
    }
    weights = {
        name: values.astype(np.float32) for name, values in initial_weights.items()
    }
    network = ByteCnn(**weights)

    sample_weights = 1 / class_counts[labels]
    batches = rng.choice(
        len(labels), (steps, _MINIBATCH_SIZE), p=sample_weights / sample_weights.sum()
    )
    exp_avg = dict.fromkeys(weights, 0.0)
    exp_avg_sq = dict.fromkeys(weights, 0.0)
    for step, indices in enumerate(batches, start=1):
        gradients = network.gradients(windows[indices], labels[indices])
        gradients["kernel"] *= kernel_mask
        step_size = _LEARNING_RATE * min(1, 2 * (1 - step / steps))
        step_size *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        for name, gradient in gradients.items():
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
            exp_avg_sq[name] = 0.999 * exp_avg_sq[name] + 0.001 * gradient**2
            weights[name] -= (
                step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
            )
    return network
