"""Language identification by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel counts the character n-grams shared by two texts, for lengths
up to `MAX_NGRAM_LENGTH`, normalized so that self-similarity is 1 (Ionescu, Popescu and Cahill
2014). The Nystrom method (Williams and Seeger 2001) approximates each language's one-vs-rest
function using a few landmark texts, which reduces training to solving a small linear system.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrhythm.llm.arrays import SLICE_BYTES, Ragged, sorted_distinct, iter_text_slices
from roadrhythm.llm.columns import sanitize_text
from roadrhythm.llm.training import SampleBounds, is_sampled, labelled_sample
from roadrhythm.scratch import Workspace

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
SAMPLE = SampleBounds(rows=8_000, text_bytes=64 << 20)

# N-grams are hashed to 20 bits, leaving 12 bits of a 32-bit key for the row index within a slice.
_NGRAM_HASH_BITS = 20
# An odd multiplier with well-mixed bits: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Number of n-gram rows gathered from a table at a time, to bound memory use.
_GATHER_ROWS = 1 << 15
_FIT_TASKS = 8
_KERNEL_STEP = 2.0**-19


@dataclass(frozen=True)
class _Landmarks:
    """Bitmap index from n-grams to landmarks. Row 0 of ``holders`` is reserved for unseen n-grams."""

    row_of_gram: np.ndarray
    holders: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Landmarks":
        """Build the index from landmark texts, with one bit per n-gram and landmark."""
        ngram_sets = [
            ngrams
            for span in iter_text_slices(texts)
            for ngrams in extract_distinct_ngrams(texts[span])
        ]
        vocabulary = sorted_distinct(
            np.concatenate([np.empty(0, np.uint32), *ngram_sets])
        )
        ngram_to_row = np.zeros(1 << _NGRAM_HASH_BITS, np.int32)
        ngram_to_row[vocabulary] = np.arange(1, len(vocabulary) + 1)
        bitmaps = np.zeros((len(vocabulary) + 1, -(-len(ngram_sets) // 8)), np.uint8)
        for landmark, ngrams in enumerate(ngram_sets):
            bitmaps[ngram_to_row[ngrams], landmark // 8] |= 128 >> landmark % 8
        return cls(
            ngram_to_row,
            bitmaps,
            _l2_scale_factors(np.array([len(ngrams) for ngrams in ngram_sets])),
        )

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the text-by-landmark kernel matrix, quantized so that sums are exact."""
        overlaps = np.zeros((len(texts), len(self.scales)))
        for span in iter_text_slices(texts):
            for overlap_row, ngrams in zip(
                overlaps[span], extract_distinct_ngrams(texts[span]), strict=True
            ):
                for presence in self._presence(self.row_of_gram[ngrams]):
                    overlap_row += presence.sum(
                        axis=0, dtype=np.uint16
                    ) * _l2_scale_factors(len(ngrams))
        return np.rint(overlaps * self.scales / _KERNEL_STEP) * _KERNEL_STEP

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to n-gram weights, so scoring needs no kernel matrix."""
        scaled = (coefficients * self.scales[:, None]).astype(np.float32)
        return np.vstack(
            [
                presence @ scaled
                for presence in self._presence(np.arange(len(self.holders)))
            ]
        )

    def _presence(self, row_indices: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, len(row_indices), _GATHER_ROWS):
            packed = self.holders[row_indices[start : start + _GATHER_ROWS]]
            yield np.unpackbits(packed, axis=1, count=len(self.scales))


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier with one weight per language for each of up to 2**20 hashed n-grams."""

    languages: list[str]
    row_of_gram: np.ndarray
    weights: np.ndarray

    def decisions(self, texts: pa.Array) -> np.ndarray:
        """Compute per-language decision scores: the sparse presence matrix times the weights."""
        ngrams = extract_distinct_ngrams(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(ngrams.values), _GATHER_ROWS):
            row_indices = self.row_of_gram.take(
                ngrams.values[start : start + _GATHER_ROWS]
            )
            weights = self.weights.take(row_indices, axis=0).astype(np.float64)
            totals += Ragged(
                weights, (ngrams.offsets - start).clip(0, len(row_indices))
            ).sums()
        return totals * _l2_scale_factors(ngrams.sizes)[:, None]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's top language and its fraction of the total positive decision score."""
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        rows_with_letters = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.languages and len(rows_with_letters):
            decision_scores = self.decisions(texts.take(rows_with_letters))
            positive_scores = decision_scores.clip(min=1e-9)
            lang_indices[rows_with_letters] = decision_scores.argmax(axis=1)
            scores[rows_with_letters] = (
                positive_scores.max(axis=1) / positive_scores.sum(axis=1)
            ).round(6)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays([labels, pa.array(scores)], ["lang", "score"])


def fit_language_model(
    docs: DataFrame,
    num_landmarks: int = 512,
    ridge: float = 1e-2,
    sample_bounds: SampleBounds = SAMPLE,
) -> LanguageModel:
    """Fit a language classifier on a bounded sample of ``docs`` (``doc_id``, ``text``, ``lang``).

    Rows with a null id, a null language or no letters are ignored; duplicate rows count once.
    Landmarks are split evenly across languages. Executors compute the kernel rows, and the driver
    collects only their aggregated products, whose size depends on ``num_landmarks``, not row count.
    """
    with Workspace(docs.sparkSession) as workspace:
        train_df = labelled_sample(
            workspace, docs, docs.selectExpr("doc_id", "lang AS label"), sample_bounds
        )
        train_df = train_df.filter(F.col("text").rlike(r"\p{L}"))
        draws_by_lang = dict(
            train_df.groupBy("label")
            .agg(F.sort_array(F.collect_list("draw")))
            .collect()
        )
        languages = sorted(draws_by_lang)
        if not languages:
            return LanguageModel(
                [], np.empty(0, np.int32), np.empty((0, 0), np.float32)
            )
        per_lang = max(num_landmarks // len(languages), 1)
        landmark_df = train_df.filter(
            is_sampled(
                draw for draws in draws_by_lang.values() for draw in draws[:per_lang]
            )
        )
        landmark_texts = landmark_df.toArrow().sort_by("draw")["text"].combine_chunks()
        basis = _Landmarks.of(landmark_texts)
        products = _kernel_products(train_df, basis, languages)
    gram_matrix, targets = np.hsplit(products, [len(landmark_texts)])
    # Add diagonal jitter because duplicate landmarks make the system singular.
    system = (
        gram_matrix
        + ridge * basis.kernel(landmark_texts)
        + 1e-6 * np.eye(len(landmark_texts))
    )
    weights = basis.gram_weights(np.linalg.solve(system, targets))
    return LanguageModel(languages, basis.row_of_gram, weights)


def identify_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return a struct of the predicted ``lang`` for the full text and a ``score`` from 0 to 1.

    The result is `UNDETERMINED` with score 0 if the text is null or has no letters, or if the model
    has no languages. Ties go to the language that sorts first.
    """

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.predict(texts[span]) for span in iter_text_slices(texts)]
        )

    return predict(sanitize_text(text))


def extract_distinct_ngrams(texts: pa.Array) -> Ragged:
    """Return the distinct hashed n-grams of each lowercased, space-padded text in a slice."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_keys = np.arange(len(padded), dtype=np.uint32) << _NGRAM_HASH_BITS
    char_row_keys = np.repeat(row_keys, [len(text) for text in padded])
    keys = np.empty(0, np.uint32)
    for start in range(0, len(code_points), 2 * SLICE_BYTES):
        window = slice(start, start + 2 * SLICE_BYTES + MAX_NGRAM_LENGTH - 1)
        keys = sorted_distinct(
            np.concatenate(
                [keys, *_iter_ngram_keys(code_points[window], char_row_keys[window])]
            )
        )
    offsets = np.append(np.searchsorted(keys, row_keys), len(keys))
    return Ragged(keys & ((1 << _NGRAM_HASH_BITS) - 1), offsets)


def _iter_ngram_keys(
    code_points: np.ndarray, char_row_keys: np.ndarray
) -> Iterator[np.ndarray]:
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for shift in range(min(MAX_NGRAM_LENGTH, len(code_points))):
        hashes = hashes[:-1]
        hashes = ((hashes ^ (hashes >> 15)) + code_points[shift:]) * _HASH_MULTIPLIER
        keys = char_row_keys[shift:] | (hashes >> (32 - _NGRAM_HASH_BITS))
        yield keys[char_row_keys[shift:] == char_row_keys[: len(keys)]]


def _l2_scale_factors(ngram_counts: np.ndarray | int) -> np.ndarray:
    return 1 / np.sqrt(ngram_counts)


def _kernel_products(
    train_df: DataFrame, basis: _Landmarks, languages: list[str]
) -> np.ndarray:
    """Compute ``[K.T @ K, K.T @ Y]`` for the text-by-landmark kernel matrix K and one-hot labels Y."""
    shape = (len(basis.scales), len(basis.scales) + len(languages))

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(shape)
        for batch in batches:
            kernel = basis.kernel(batch["text"])
            labels = pc.index_in(batch["label"], pa.array(languages)).to_numpy()
            product += kernel.T @ np.hstack([kernel, np.eye(len(languages))[labels]])
        yield pa.record_batch({"product": [product.tobytes()]})

    partial_products = (
        train_df.coalesce(_FIT_TASKS)
        .mapInArrow(compute_partial_product, "product binary")
        .collect()
    )
    return sum(np.frombuffer(row.product) for row in partial_products).reshape(shape)
