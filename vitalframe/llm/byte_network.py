"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks that cover all of it. Learned filters are convolved over
each chunk and max-pooled. The mean and the maximum of those features across chunks feed a single
hidden layer, which outputs one probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np

from vitalframe.llm.texts import sizes_to_offsets, sizes_to_element_indices

CHUNK_BYTES = 256
CHUNK_STRIDE = 240
KERNEL_SIZE = 4
NUM_FILTERS = 32
HIDDEN_UNITS = 16
SYNTHETIC_SAMPLES_PER_BAD_TEXT = 1

_CHUNK_BATCH_SIZE = 8
_TRAIN_BATCH_SIZE = 16
_MAX_REPEAT_LENGTH = 64
_LEARNING_RATE = 0.01
# Prevents the filters from overfitting to a few negative examples.
_L2_PENALTY = 1e-3


@dataclass(frozen=True)
class ByteNetwork:
    """Network weights. ``filters[k, b]`` is each filter's weight for byte b at kernel offset k."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[bytes],
        labels: Sequence[int],
        steps: int,
        seed: int = 0,
        loops_per_bad_text: int = SYNTHETIC_SAMPLES_PER_BAD_TEXT,
    ) -> ByteNetwork:
        """Minimise L2-regularised log loss with Adam. If a class is missing, all scores are equal.

        Given only a few texts that repeat one word, the filters would learn those words rather than
        the repetition, so the data is augmented with repeated substrings as negative examples.
        """
        rng = np.random.default_rng(seed)
        labels = np.asarray(labels, np.float32)
        prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        weights = [
            rng.normal(0, 0.1, (KERNEL_SIZE, 256, NUM_FILTERS)).astype(np.float32),
            rng.normal(
                0, (2 * NUM_FILTERS) ** -0.5, (2 * NUM_FILTERS, HIDDEN_UNITS)
            ).astype(np.float32),
            np.zeros(HIDDEN_UNITS, np.float32),
            np.zeros(HIDDEN_UNITS, np.float32),
            np.full(1, np.log(prior_odds), np.float32),
        ]
        network = cls(*weights)
        if len(set(labels)) < 2:
            return network

        synthetic_texts = generate_repetitive_samples(
            texts, loops_per_bad_text * int((labels == 0).sum()), rng
        )
        texts, labels = [*texts, *synthetic_texts], np.pad(
            labels, (0, len(synthetic_texts))
        )
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        epochs = -(-steps * _TRAIN_BATCH_SIZE // len(texts))
        order = np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)])
        for step in range(1, steps + 1):
            batch = order[(step - 1) * _TRAIN_BATCH_SIZE : step * _TRAIN_BATCH_SIZE]
            gradients = network.gradients([texts[i] for i in batch], labels[batch])
            step_size = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
            step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for weight, m, v, gradient in zip(
                weights, first_moments, second_moments, astuple(gradients)
            ):
                gradient = gradient + _L2_PENALTY * weight
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                weight -= step_size * m / (np.sqrt(v) + 1e-8)
        return network

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        chunks, n_chunks = split_into_chunks(texts)
        pooled = np.concatenate(
            [responses.max(axis=0) for responses in self._responses(chunks)]
        )
        return self._head(_mean_max_pool(pooled, n_chunks))[1]

    def gradients(self, texts: Sequence[bytes], labels: np.ndarray) -> ByteNetwork:
        """Return the gradient of the mean log loss for each weight array, as a ``ByteNetwork``."""
        chunks, n_chunks = split_into_chunks(texts)
        max_positions = np.concatenate(
            [responses.argmax(axis=0) for responses in self._responses(chunks)]
        )
        # After max pooling, only the bytes in each filter's argmax window affect the output.
        window_bytes = [
            np.take_along_axis(chunks, max_positions + offset, 1)
            for offset in range(KERNEL_SIZE)
        ]
        filter_idx = np.arange(NUM_FILTERS)
        pooled = sum(
            weights[byte_values, filter_idx]
            for weights, byte_values in zip(self.filters, window_bytes)
        )
        features = _mean_max_pool(pooled, n_chunks)
        activations, probabilities = self._head(features)

        grad_logits = (probabilities - labels) / len(texts)
        grad_hidden = grad_logits[:, None] * self.output * (1 - activations**2)
        grad_mean, grad_max = np.split(grad_hidden @ self.hidden.T, 2, axis=1)
        text_idx, _ = sizes_to_element_indices(n_chunks)
        is_max = pooled == features[text_idx, NUM_FILTERS:]
        tie_counts = np.add.reduceat(
            is_max, sizes_to_offsets(n_chunks)[:-1], dtype=np.int64
        )
        grad_pooled = (grad_mean / n_chunks[:, None])[text_idx] + is_max * (
            grad_max / tie_counts
        )[text_idx]
        grad_filters = [
            np.bincount(
                (byte_values * np.int64(NUM_FILTERS) + filter_idx).ravel(),
                grad_pooled.ravel(),
                256 * NUM_FILTERS,
            )
            for byte_values in window_bytes
        ]
        return ByteNetwork(
            np.reshape(grad_filters, self.filters.shape),
            features.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            activations.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield (position, chunk, filter) feature maps in batches that fit in the CPU cache."""
        n_positions = CHUNK_BYTES - KERNEL_SIZE + 1
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            batch = chunks[start : start + _CHUNK_BATCH_SIZE].T.astype(
                np.intp, order="C"
            )
            responses = self.filters[0].take(batch[:n_positions], axis=0)
            for offset in range(1, KERNEL_SIZE):
                responses += self.filters[offset].take(
                    batch[offset : offset + n_positions], axis=0
                )
            yield responses

    def _head(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.tanh(features @ self.hidden + self.hidden_bias)
        return activations, 0.5 + 0.5 * np.tanh(
            (activations @ self.output + self.output_bias) / 2
        )


def split_into_chunks(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per chunk, and the number of chunks per text.

    The last chunk is aligned to the end of its text. Only texts shorter than one chunk are
    zero-padded.
    """
    padded = [text.ljust(CHUNK_BYTES, b"\0") for text in texts]
    sizes = np.array([len(text) for text in padded])
    n_chunks = 1 + -(-(sizes - CHUNK_BYTES) // CHUNK_STRIDE)
    text_idx, chunk_idx = sizes_to_element_indices(n_chunks)
    starts = sizes_to_offsets(sizes)[text_idx] + np.minimum(
        chunk_idx * CHUNK_STRIDE, sizes[text_idx] - CHUNK_BYTES
    )
    data = np.frombuffer(b"".join(padded), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK_BYTES)[starts], n_chunks


def generate_repetitive_samples(
    texts: Sequence[bytes], count: int, rng: np.random.Generator
) -> list[bytes]:
    """Sample short substrings from the texts and repeat each to the length of two chunks."""
    samples, size = [], 2 * CHUNK_BYTES
    for _ in range(count):
        text = texts[rng.integers(len(texts))]
        start = rng.integers(len(text) + 1)
        length = int(2 ** rng.uniform(1, np.log2(_MAX_REPEAT_LENGTH)))
        samples.append((text[start : start + length] * size)[:size])
    return samples


def _mean_max_pool(pooled: np.ndarray, n_chunks: np.ndarray) -> np.ndarray:
    offsets = sizes_to_offsets(n_chunks)[:-1]
    means = np.add.reduceat(pooled, offsets, dtype=np.float64) / n_chunks[:, None]
    return np.hstack([means, np.maximum.reduceat(pooled, offsets)])
