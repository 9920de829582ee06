"""Toxicity classification using logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al. 2013), using per-coordinate learning rates.
The L1 penalty keeps nearly all weights at exactly 0, so the model takes only kilobytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrhythm.llm.arrays import (
    Ragged,
    find_in_sorted,
    sigmoid,
    sorted_distinct,
    iter_text_slices,
)
from roadrhythm.llm.columns import sanitize_text
from roadrhythm.llm.training import SampleBounds, collect_sample
from roadrhythm.llm.words import HASH_MULTIPLIER, hash_words

THRESHOLD = 0.5
SAMPLE = SampleBounds(rows=8_000, text_bytes=24 << 20)
# Distances between paired words: 1 gives bigrams, and 2 and 3 give skip-grams.
PAIR_DISTANCES = (1, 2, 3)
# Word prefixes of these byte lengths are also features, so unseen inflections still match.
STEM_BYTES = (4, 5, 6, 7, 8)

_SCREEN_BITS = 20


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-proximal hyperparameters.

    A feature is trained only if it occurs in at least ``min_texts`` toxic texts in the sample and
    is more likely to occur in toxic texts than in clean ones.
    """

    alpha: float = 0.15
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.1
    epochs: int = 6
    min_texts: int = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted 32-bit feature hashes, their nonzero weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _screen(self) -> np.ndarray:
        """Prefilter indexed by leading hash bits that rejects most features without a search."""
        prefilter = np.zeros(1 << _SCREEN_BITS, bool)
        prefilter[self.features >> (32 - _SCREEN_BITS)] = True
        return prefilter

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability. Duplicate features in a text count once."""
        matches = []
        for rows, features in _iter_feature_hashes(texts):
            candidates = np.flatnonzero(
                self._screen.take(features >> (32 - _SCREEN_BITS))
            )
            feature_indices = find_in_sorted(self.features, features[candidates])
            matches.append(
                (rows[candidates] << 32 | feature_indices)[feature_indices >= 0]
            )
        rows, feature_indices = np.divmod(
            sorted_distinct(np.concatenate(matches)), 1 << 32
        )
        return sigmoid(
            self.bias + np.bincount(rows, self.weights[feature_indices], len(texts))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: FtrlConfig = FtrlConfig(),
    bounds: SampleBounds = SAMPLE,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, 0/1 ``label``).

    Training uses a sample limited by ``bounds`` and is independent of row order. Rows with a null
    id or label are ignored, and duplicates count once. With no toxic examples, every text scores
    near 0.
    """
    return train(*collect_sample(docs, labels, bounds), config)


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return the toxicity probability of the full text. Null or empty text uses only the bias."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [model.probabilities(texts[s]) for s in iter_text_slices(texts)]
            )
        )

    return score(sanitize_text(text))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows whose ``text`` scores below ``threshold``, keeping all columns."""
    return docs.filter(toxicity_score(model) < threshold)


def train(texts: pa.Array, labels: np.ndarray, config: FtrlConfig) -> ToxicityModel:
    """Train with FTRL-proximal, shuffling the examples deterministically each epoch."""
    if not labels.any():
        return ToxicityModel(np.empty(0, np.uint32), np.empty(0), bias=-10.0)
    vocabulary = _build_vocabulary(texts, labels, config.min_texts)
    rows = list(_iter_feature_indices(texts, vocabulary))
    # The last coordinate is the bias, which is in every example and exempt from the L1 penalty.
    feature_values = np.append(
        np.log(_feature_likelihood_ratios(rows, labels, len(vocabulary))), 1.0
    )
    l1 = np.append(np.full(len(vocabulary), config.l1), 0.0)
    for row_index, row in enumerate(rows):
        rows[row_index] = np.append(
            row[feature_values[row] > 0], np.int32(len(vocabulary))
        )
    z = np.zeros(len(feature_values))
    grad_sq_sums = np.zeros(len(feature_values))

    def compute_weights(indices: np.ndarray) -> np.ndarray:
        thresholded_z = np.sign(z[indices]) * np.maximum(
            np.abs(z[indices]) - l1[indices], 0
        )
        return -thresholded_z / (
            (config.beta + np.sqrt(grad_sq_sums[indices])) / config.alpha + config.l2
        )

    for epoch in range(config.epochs):
        for row_index in np.random.default_rng(epoch).permutation(len(rows)):
            indices = rows[row_index]
            weights = compute_weights(indices)
            gradient = (
                sigmoid(weights @ feature_values[indices]) - labels[row_index]
            ) * feature_values[indices]
            sigma = (
                np.sqrt(grad_sq_sums[indices] + gradient**2)
                - np.sqrt(grad_sq_sums[indices])
            ) / config.alpha
            z[indices] += gradient - sigma * weights
            grad_sq_sums[indices] += gradient**2

    weights = compute_weights(np.arange(len(feature_values))) * feature_values
    nonzero_indices = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        vocabulary[nonzero_indices], weights[nonzero_indices], float(weights[-1])
    )


def _iter_feature_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hashes for words and stems, then for word pairs at each distance."""
    words = hash_words(texts)
    rows = words.owners()
    left_hashes = words.values * HASH_MULTIPLIER
    for unigram_hashes in (words.values, *map(words.stems, STEM_BYTES)):
        yield rows, (unigram_hashes >> 32).astype(np.uint32)
    for distance in PAIR_DISTANCES:
        pair_hashes = (
            (left_hashes[:-distance] + words.values[distance:]) >> 32
        ).astype(np.uint32)
        same_text = rows[:-distance] == rows[distance:]
        yield rows[distance:][same_text], pair_hashes[same_text] + np.uint32(distance)


def _extract_features(texts: pa.Array) -> Ragged:
    """Return the distinct feature hashes of each text."""
    keys = [rows << 32 | features for rows, features in _iter_feature_hashes(texts)]
    keys = sorted_distinct(np.concatenate(keys))
    return Ragged(
        keys.astype(np.uint32), np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
    )


def _build_vocabulary(
    texts: pa.Array, labels: np.ndarray, min_texts: int
) -> np.ndarray:
    """Return the sorted feature hashes that occur in at least ``min_texts`` toxic texts."""
    chunks = [
        _extract_features(texts[s].filter(labels[s] == 1)).values
        for s in iter_text_slices(texts)
    ]

    def find_frequent_features(bucket: int) -> np.ndarray:
        hashes = np.sort(
            np.concatenate([chunk[chunk >> 28 == bucket] for chunk in chunks])
        )
        shifted = hashes[min_texts - 1 :]
        return sorted_distinct(shifted[shifted == hashes[: len(shifted)]])

    return np.concatenate([find_frequent_features(bucket) for bucket in range(16)])


def _iter_feature_indices(
    texts: pa.Array, vocabulary: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each text's vocabulary indices, skipping out-of-vocabulary features."""
    for span in iter_text_slices(texts):
        features = _extract_features(texts[span])
        feature_indices = find_in_sorted(vocabulary, features.values).astype(np.int32)
        in_vocabulary = np.flatnonzero(feature_indices >= 0)
        yield from Ragged(
            feature_indices[in_vocabulary],
            np.searchsorted(in_vocabulary, features.offsets),
        )


def _feature_likelihood_ratios(
    examples: list[np.ndarray], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's smoothed toxic-to-clean likelihood ratio.

    Using the log ratio as the feature value (Wang and Manning 2012) upweights the few
    discriminative words over the thousands that only indicate a text's topic or language.
    """
    clean_counts, toxic_counts = doc_freqs = np.zeros((2, num_features), np.int32)
    for row, label in zip(examples, labels, strict=True):
        doc_freqs[label, row] += 1
    toxic_fraction = (toxic_counts.sum() + 1) / (doc_freqs.sum() + 2)
    return (toxic_counts / toxic_fraction + 1) / (
        clean_counts / (1 - toxic_fraction) + 1
    )
