"""Score document quality with a small byte-level convolutional network.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a convolution,
max pooling and a hidden layer to produce a logit. The document's probability is the sigmoid of the
length-weighted mean of its chunk logits.
"""

from dataclasses import dataclass, fields
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrhythm.llm.arrays import (
    Ragged,
    concat_ranges,
    raw_bytes,
    sigmoid,
    iter_text_slices,
)
from roadrhythm.llm.columns import sanitize_text
from roadrhythm.llm.training import SampleBounds, collect_sample

THRESHOLD = 0.3
SAMPLE = SampleBounds(rows=6_000, text_bytes=24 << 20)

CHUNK_BYTES = 256
STRIDE = 240
EMBEDDING = 8
FILTER_WIDTH = 4
FILTERS = 32
HIDDEN = 32

# This byte never occurs in UTF-8, so it can mark the end of a text.
_PADDING_BYTE = 0xFF
_CHUNKS_PER_PASS = 16
_TEXTS_PER_STEP = 32
_CHUNKS_PER_TEXT = 2


class _Activations(NamedTuple):
    windows: np.ndarray
    responses: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray
    log_odds: np.ndarray


@dataclass(frozen=True)
class QualityNetwork:
    """A byte-level convolutional classifier with about 4,000 parameters."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "QualityNetwork":
        """Initialize with random weights and a zeroed output layer, so every text scores 0.5."""
        fan_in = FILTER_WIDTH * EMBEDDING
        parameters = (
            rng.normal(0, 1, (256, EMBEDDING)),
            rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)),
            # Roughly cancels a chunk's maximum activation, which centers the pooled values.
            np.full(FILTERS, -2.0),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
            np.zeros(HIDDEN),
            np.zeros(HIDDEN),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in parameters))

    @property
    def parameters(self) -> list[np.ndarray]:
        """All parameter arrays, in field order."""
        return [getattr(self, field.name) for field in fields(self)]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is high quality, using all of its chunks."""
        encoded = raw_bytes(texts)
        counts = _chunk_counts(encoded.sizes)
        rows = np.repeat(np.arange(len(encoded)), counts)
        chunk_ids = concat_ranges(counts * 0, counts)
        logits = np.empty(len(rows))
        weights = np.empty(len(rows))
        for start in range(0, len(rows), _CHUNKS_PER_PASS):
            batch = slice(start, start + _CHUNKS_PER_PASS)
            chunks, weights[batch] = _extract_chunks(
                encoded, rows[batch], chunk_ids[batch]
            )
            logits[batch] = self.forward(chunks).log_odds
        mean_logits = np.bincount(rows, logits * weights) / np.bincount(rows, weights)
        return sigmoid(mean_logits).round(6)

    def forward(self, chunks: np.ndarray) -> _Activations:
        """Return each layer's activations for ``chunks``, a byte matrix with a column per chunk."""
        windows = self.embedding.take(
            sliding_window_view(chunks, FILTER_WIDTH, axis=0), axis=0
        )
        windows = windows.reshape(*windows.shape[:2], -1)
        responses = np.tensordot(windows, self.filters, 1)
        pooled = responses.max(axis=0) + self.filter_bias
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        logits = hidden @ self.output + self.output_bias
        return _Activations(windows, responses, pooled, hidden, logits)

    def gradients(
        self, chunks: np.ndarray, activations: _Activations, grad_logits: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate the loss, given its gradient with respect to each chunk's logit."""
        grad_hidden = np.outer(grad_logits, self.output) * (activations.hidden > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling passes the gradient only to each filter's argmax window.
        argmax = activations.responses.argmax(axis=0)
        chunk_ids = np.arange(chunks.shape[1])[:, None]
        argmax_bytes = sliding_window_view(chunks, FILTER_WIDTH, axis=0)[
            argmax, chunk_ids
        ]
        grad_window = grad_pooled[:, :, None] * self.filters.T
        flat_indices = argmax_bytes.astype(int)[..., None] * EMBEDDING + np.arange(
            EMBEDDING
        )
        grad_embedding = np.bincount(
            flat_indices.ravel(), grad_window.ravel(), self.embedding.size
        )
        return [
            grad_embedding.reshape(self.embedding.shape),
            np.einsum(
                "cfw,cf->wf", activations.windows[argmax, chunk_ids], grad_pooled
            ),
            grad_pooled.sum(axis=0),
            activations.pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            activations.hidden.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        ]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    steps: int = 1500,
    sample_bounds: SampleBounds = SAMPLE,
) -> QualityNetwork:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 is good).

    Training uses a sample limited by ``sample_bounds`` and does not depend on row order. Rows with
    a null id or label are ignored, and duplicate rows count once. With no training examples, every
    text scores 0.5.
    """
    return train(*collect_sample(docs, labels, sample_bounds), steps)


def quality_score(network: QualityNetwork, text: Column | str = "text") -> Column:
    """Return the probability that the full text is high quality.

    Null or empty text is scored as a single chunk of padding.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            network.probabilities(texts[span]) for span in iter_text_slices(texts)
        ]
        return pa.array(np.concatenate(scores))

    return score(sanitize_text(text))


def train(
    texts: pa.Array, labels: np.ndarray, steps: int, lr: float = 0.01
) -> QualityNetwork:
    """Minimize log loss with Adam, sampling a few random chunks per text in each mini-batch."""
    rng = np.random.default_rng(0)
    network = QualityNetwork.untrained(rng)
    if len(labels) == 0:
        return network
    encoded = raw_bytes(texts)
    counts = _chunk_counts(encoded.sizes)
    moments = [np.zeros((2, *param.shape)) for param in network.parameters]
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=_TEXTS_PER_STEP)
        rows = np.repeat(batch, _CHUNKS_PER_TEXT)
        chunks, lengths = _extract_chunks(encoded, rows, rng.integers(counts[rows]))
        weights = lengths.reshape(len(batch), -1)
        weights = weights / weights.sum(axis=1, keepdims=True)
        activations = network.forward(chunks)
        logits = (activations.log_odds.reshape(weights.shape) * weights).sum(axis=1)
        grad_logits = (sigmoid(logits) - labels[batch]) / len(batch)
        gradients = network.gradients(
            chunks, activations, (grad_logits[:, None] * weights).ravel()
        )
        step_size = (
            lr * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            network.parameters, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _chunk_counts(sizes: np.ndarray) -> np.ndarray:
    return 1 + -(-np.maximum(sizes - CHUNK_BYTES, 0) // STRIDE)


def _extract_chunks(
    encoded: Ragged, rows: np.ndarray, chunk_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the requested chunks as matrix columns, and each chunk's effective length in bytes.

    A text's last chunk is shifted back to fill the chunk when the text is long enough.
    """
    start = encoded.offsets[rows]
    end = encoded.offsets[rows + 1]
    offsets = start + chunk_ids * STRIDE
    indices = (
        np.minimum(offsets, end - CHUNK_BYTES).clip(start)
        + np.arange(CHUNK_BYTES)[:, None]
    )
    chunks = np.full(indices.shape, _PADDING_BYTE, np.uint8)
    if len(encoded.values):
        np.copyto(
            chunks, encoded.values.take(indices, mode="clip"), where=indices < end
        )
    return chunks, (end - offsets).clip(1, STRIDE)
