"""Test tokenization against the reference tokenizer, and packing against best-fit decreasing."""

import os
import random
import zlib
from bisect import bisect_left, insort

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadrhythm.llm import jobs, tokens
from roadrhythm.llm.packing import assemble_sequences, pack_pieces
from roadrhythm.llm.tokens import DEFAULT_TOKENIZER, tokenize_pieces
from roadrhythm.scratch import materialize
from tests.builders import read_rows
from tests.compare import assert_same_rows, tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, tokenizer_name: str, max_tokens: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), max_tokens)):
            chunk = ids[start : start + max_tokens]
            pieces.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(chunk),
                    zlib.crc32(np.array(chunk, "<u4")),
                    chunk,
                )
            )
    return pieces


def best_fit_decreasing(lengths, capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_count_sequences(packed_pdf, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, and return their count."""
    sorted_pdf = packed_pdf.sort_values("offset")
    ends = sorted_pdf.groupby("sequence_id").length.cumsum()
    assert (
        ends - sorted_pdf.length == sorted_pdf.offset
    ).all() and ends.max() <= capacity
    return packed_pdf.sequence_id.nunique()


def make_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return materialize(
        spark.createDataFrame(rows, "doc_id long, piece int, length long")
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    alphabet = [
        *map(chr, range(1, 0x180)),
        *" .,'?" * 20,
        *"aEst" * 40,
        "\N{EM SPACE}",
        "́",
    ]
    rows = [(i, "".join(rng.choices(alphabet, k=300))) for i in range(200)]
    rows += [
        (200, "a " * 63),
        (201, "a " * 64),
        (202, prose(1, 100_000)),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    pieces = tokenize_pieces(docs, get_tokenizer_path(name), 64)
    assert_same_rows(pieces, expected_pieces(rows, name, 64))


def test_full_word_cache_and_batches_without_words_do_not_change_token_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(tokens, "_MAX_KNOWN_WORDS", 50)
    monkeypatch.setattr(tokens, "_POOL_BYTES", 1)
    rows = [*((i, prose(i % 7, 40)) for i in range(60)), *EDGE_CASE_ROWS]
    pieces = tokenize_pieces(documents(spark, rows, partitions=1))
    assert_same_rows(pieces, expected_pieces(rows, DEFAULT_TOKENIZER, 2048))


def test_sample_sequence_count_matches_best_fit_decreasing(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    expected = [piece[:5] for piece in expected_pieces(rows, DEFAULT_TOKENIZER, 2048)]
    packed_df = jobs.packed_pieces(spark, sample)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    pdf = packed_df.toPandas()
    assert validate_and_count_sequences(pdf, 2048) == best_fit_decreasing(
        pdf.length, 2048
    )


def test_packing_uses_best_fit_and_breaks_ties_by_rank(spark):
    packed_df = pack_pieces(
        with_conflicting_columns(make_pieces_df(spark, [6, 7, 3, 3, 10, 1])),
        capacity=10,
    )
    expected = [(0, 2, 0), (1, 1, 0), (2, 1, 7), (3, 2, 6), (4, 0, 0), (5, 2, 9)]
    assert tuples(packed_df, "doc_id", "sequence_id", "offset") == expected
    assert list(packed_df.first()[3:-2]) == CONFLICTING_COLUMN_NAMES


def test_parallel_packing_is_near_best_fit_and_independent_of_partitioning(
    spark, configure
):
    rng = random.Random(2)
    lengths = [min(int(rng.lognormvariate(4, 1)) + 1, 256) for _ in range(4000)] + [
        90
    ] * 2000
    pieces = make_pieces_df(spark, lengths)
    packed_df = pack_pieces(pieces, 256, lane_size=300)
    assert tuples(packed_df, "doc_id", "length") == list(enumerate(lengths))
    assert validate_and_count_sequences(
        packed_df.toPandas(), 256
    ) <= 1.005 * best_fit_decreasing(lengths, 256)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_same_rows(pack_pieces(pieces.repartition(5), 256, lane_size=300), packed_df)


def test_pieces_round_trip_through_assembled_sequences(spark):
    rows = [(1, prose(1, 40)), *EDGE_CASE_ROWS]
    packed_df = pack_pieces(
        tokenize_pieces(documents(spark, rows), max_tokens=16), capacity=16
    )
    actual = [
        (doc_id, row.ids[start:end])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        )
    ]
    expected = [
        (piece[0], piece[-1]) for piece in expected_pieces(rows, DEFAULT_TOKENIZER, 16)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="3 pieces have no length between 1 and 10"):
        pack_pieces(make_pieces_df(spark, [5, 0, 11, None]), capacity=10)
