"""Test duplicate detection that avoids shuffling unique rows."""

from collections import Counter

import pytest

from roadrhythm.operators.repeats import BLOOM_FILTER_WORDS, split_duplicate_candidates
from roadrhythm.plans.ingest import jobs, passages
from tests.builders import at, make_passage, write_tables
from tests.compare import tuples

TEN_AM = at("2024-03-04 10:00")


@pytest.mark.parametrize("filter_words", [1, 16, BLOOM_FILTER_WORDS])
def test_no_duplicates_are_missed_at_any_bloom_filter_size(spark, filter_words):
    df = spark.range(2000).selectExpr("id", "nullif(id % 1700, 7) AS key")
    unique_rows, candidate_rows = map(
        tuples, split_duplicate_candidates(df, ["key"], filter_words)
    )
    assert sorted(unique_rows + candidate_rows) == tuples(df)
    key_counts = Counter(key for _, key in unique_rows + candidate_rows)
    assert all(key_counts[key] == 1 for _, key in unique_rows)


def test_validation_joins_only_duplicate_passages(
    spark, tmp_path, monkeypatch, no_broadcast
):
    rows = [make_passage(row, f"v{row}", "A-B", TEN_AM) for row in range(1, 1001)]
    zero_duration = make_passage(0, "v1", "A-B", TEN_AM, seconds=0)
    duplicate = make_passage(1001, "v2", "A-B", TEN_AM)
    original_join = passages.join_lookup
    left_row_counts = []

    def join_spy(left_df, *args, **kwargs):
        left_row_counts.append(left_df.count())
        return original_join(left_df, *args, **kwargs)

    monkeypatch.setattr(passages, "join_lookup", join_spy)
    folder = write_tables(tmp_path, probe_passage=[duplicate, *rows, zero_duration])
    actual = tuples(
        jobs.probe_passage_validation(spark, folder), "verdict", "passages", "first_row"
    )
    assert actual == [("bad_duration", 1, 0), ("ok", 1000, 1), ("repeat", 1, 1001)]
    assert left_row_counts == [4]
