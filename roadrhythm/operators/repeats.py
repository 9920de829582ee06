"""Isolate rows that may have duplicate keys, without shuffling the remaining rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrhythm.scratch import materialize

# Caps the broadcast filter's bit array at 8 MB, enough for about ten million duplicate keys.
BLOOM_FILTER_WORDS = 2**20


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], filter_words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows known to be unique on ``keys`` and materialized duplicate candidates.

    Only a hash of each key is shuffled. Duplicate hashes populate a fixed-size Bloom filter, which
    has no false negatives. False positives increase as the filter fills, so the caller must still
    compare the candidates' keys exactly. Nulls compare equal.
    """
    key_hash = F.xxhash64(*keys)
    duplicate_hashes = (
        df.groupBy(key_hash.alias("key_hash")).count().filter("count > 1")
    )
    word_index, mask = _bloom_word_and_mask(F.col("key_hash"), filter_words)
    bloom = duplicate_hashes.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )

    word_index, mask = _bloom_word_and_mask(key_hash, filter_words)
    probed = df.join(
        F.broadcast(materialize(bloom)), word_index == F.col("filter_word"), "left"
    )
    is_candidate = F.col("filter_bits").bitwiseAND(mask).eqNullSafe(mask)
    unique, candidates = (
        probed.filter(cond).select(df.columns) for cond in (~is_candidate, is_candidate)
    )
    return unique, materialize(candidates)


def _bloom_word_and_mask(key_hash: Column, filter_words: int) -> tuple[Column, Column]:
    """Return the word index from the hash's low bits and a three-bit mask from its high bits."""
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
        )
        for position in (F.shiftright(key_hash, shift) for shift in (46, 52, 58))
    )
    return F.pmod(key_hash, F.lit(filter_words)), first_bit.bitwiseOR(
        second_bit
    ).bitwiseOR(third_bit)
