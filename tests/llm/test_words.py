"""Tests for word hashing and shingling against pure Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roadrhythm.llm.arrays import iter_bounded_slices
from roadrhythm.llm.words import hash_words, shingle_sets
from tests.llm.corpus import tokenize_words

texts_strategy = st.lists(
    st.text("aaaabbB7éÉ東  \n.—_", max_size=60), min_size=1, max_size=6
)
hypothesis_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@hypothesis_settings
@given(texts_strategy)
def test_hashes_are_equal_iff_words_are_equal(batch):
    hashed = hash_words(pa.array(["sliced off", *batch])[1:])
    assert list(hashed.sizes) == [len(tokenize_words(text)) for text in batch]
    words = [word for text in batch for word in tokenize_words(text)]
    assert (
        len(set(zip(words, hashed.values)))
        == len(set(words))
        == len(set(hashed.values))
    )


def test_long_words_differing_at_any_position_have_distinct_hashes():
    words = ["a" * pos + "b" + "a" * (40 - pos) for pos in range(41)] + [
        "a" * 40,
        "a" * 41,
    ]
    assert len(set(hash_words(pa.array(words)).values)) == len(words)


@hypothesis_settings
@given(texts_strategy, st.integers(1, 5))
def test_hashed_shingle_overlap_matches_reference(batch, width):
    docs = [tokenize_words(text) for text in batch]
    offsets = [range(max(len(words) - width + 1, bool(words))) for words in docs]
    reference = [
        {tuple(words[i : i + width]) for i in starts}
        for words, starts in zip(docs, offsets)
    ]
    hashed = [set(row) for row in shingle_sets(pa.array(batch), width)]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, reference)
    )
    assert actual == expected


def test_bounded_slices_respect_limits_and_isolate_oversized_rows():
    slices = iter_bounded_slices(
        np.array([4, 4, 4, 30, 0, 0, 0, 0, 1]), max_size=10, max_rows=3
    )
    assert [(s.start, s.stop) for s in slices] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 7),
        (7, 9),
    ]
