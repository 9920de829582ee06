"""Tests for SimHash fingerprints and neighbour search against brute-force references."""

import random

import pytest
from xxhash import xxh64_intdigest

from roadrhythm.llm import simhash
from roadrhythm.scratch import materialize
from tests.compare import assert_same_rows, tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
    tokenize_words,
)

SPARK_HASH_SEED = 42


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = tokenize_words(text)
    terms = {" ".join(words[i : i + 2]) for i in range(max(len(words) - 1, 1))}
    bit_sums = [0] * 64
    for term in terms if words else {text or ""}:
        term_hash = xxh64_intdigest(term.encode(), SPARK_HASH_SEED)
        weight = min(len(term), 16)
        for bit in range(64):
            bit_sums[bit] += weight if term_hash >> bit & 1 else -weight
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_sums[bit] > 0))


def test_fingerprints_match_reference_simhash_of_full_text(spark):
    rows = [
        (1, "one"),
        (2, "ab cd ab"),
        (2, "another text"),
        (3, prose(1, 30_000)),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = simhash.fingerprint_texts(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_same_rows(
        fingerprints, [(doc_id, reference_simhash(text)) for doc_id, text in set(rows)]
    )
    assert reference_simhash(None) == reference_simhash("") == 0


def test_large_term_weights_do_not_overflow(spark):
    rows = [(None, "loud", 3 << 40), (None, "soft", 2 << 40), (1, "mute", None)]
    terms = spark.createDataFrame(rows, "doc_id long, term string, weight long")
    dominant_hash = to_signed_int64(xxh64_intdigest(b"loud", SPARK_HASH_SEED))
    assert_same_rows(
        simhash.fingerprint_weighted_terms(terms), [(None, dominant_hash), (1, 0)]
    )


def test_hamming_similarity_increases_with_text_overlap(spark):
    words = prose(1, 900).split()
    texts = [
        " ".join(words[:overlap]) + " " + prose(overlap, 900 - overlap)
        for overlap in (900, 890, 600, 0)
    ]
    fingerprints = simhash.fingerprint_texts(documents(spark, enumerate(texts)))
    scores = fingerprints.select(
        "doc_id",
        simhash.hamming_similarity(
            fingerprints.fingerprint, reference_simhash(texts[0])
        ).alias("x"),
    )
    identical, near_duplicate, edited, unrelated = (
        similarity for _, similarity in tuples(scores)
    )
    assert identical == 1 and near_duplicate > 0.88 > edited > 0.65 > unrelated


@pytest.mark.parametrize(("radius", "key_blocks"), [(3, 3), (5, 1)])
def test_finds_each_neighbour_exactly_once_in_dense_clusters(spark, radius, key_blocks):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = [rng.sample(range(0, 64, 3), rng.randrange(5)) for _ in range(600)]
    values = [rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    fingerprints = spark.createDataFrame(
        [(None,), *((to_signed_int64(v),) for v in values)], "fingerprint long"
    )
    neighbours = simhash.find_near_fingerprints(
        fingerprints, radius, key_blocks, cell_size=16
    )
    pairs = {
        (a, b) for a in values for b in values if 0 < (a ^ b).bit_count() <= radius
    }
    actual = tuples(neighbours.selectExpr("fingerprint", "explode(near)"))
    assert actual == sorted((to_signed_int64(a), to_signed_int64(b)) for a, b in pairs)


def test_duplicate_rows_count_as_one_neighbour_and_radius_is_inclusive(
    spark, no_broadcast
):
    rows = [(1, 0), (1, 0), (2, 0b111), (None, 0b1111), (3, -1), (4, None)]
    fingerprints = materialize(
        spark.createDataFrame(rows, "doc_id long, fingerprint long")
    )
    expected = [(*row, count) for row, count in zip(rows, [1, 1, 2, 1, 0, 0])]
    assert_same_rows(simhash.count_neighbours(fingerprints), expected)


def test_neighbour_count_includes_other_documents_with_identical_fingerprints(spark):
    rows = [(1, 0), (2, 0), (3, 0), (4, 1), (5, -1), (6, -1), (7, None), (8, None)]
    fingerprints = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    expected = [(*row, count) for row, count in zip(rows, [3, 3, 3, 3, 1, 1, 0, 0])]
    assert_same_rows(simhash.count_neighbours(fingerprints), expected)
