"""Test the Jaccard join against brute force, and the LSH forest against its recall target."""

import random

import numpy as np
import pytest

from roadrhythm.llm import jobs
from roadrhythm.llm.arrays import Ragged
from roadrhythm.llm.forest import LshForest
from roadrhythm.llm.jaccard import PackSize, drop_near_duplicates, jaccard_join
from tests.builders import read_rows
from tests.compare import assert_same_rows, tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
    tokenize_words,
)


def brute_force_pairs(rows) -> list[tuple]:
    tokenized = [(tokenize_words(text), text or "") for _, text in rows]
    shingle_sets = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else {text}
        )
        for words, text in tokenized
    ]
    neighbours = [set() for _ in rows]
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            if 9 * len(a & b) >= 4 * (len(a) + len(b)):
                neighbours[i].add(j)
                neighbours[j].add(i)
    result = []
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[j] for j in frontier)) - visited
        member_ids = [rows[j][0] for j in visited if rows[j][0] is not None]
        result.append((doc_id, min(member_ids, default=None), len(neighbours[i])))
    return result


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_signatures_df(spark, forest: LshForest, sets: np.ndarray):
    offsets = np.arange(len(sets) + 1) * sets.shape[1]
    signatures = [
        row.tobytes() for row in forest.signatures(Ragged(sets.ravel(), offsets))
    ]
    return spark.createDataFrame(
        list(enumerate(signatures)), "node long, signature binary"
    )


def test_sample_matches_brute_force(spark, sample):
    expected = brute_force_pairs(
        [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    )
    assert_same_rows(jobs.near_duplicate_classes(spark, sample), expected)


def test_finds_all_pairs_across_tiles_for_clusters_chains_and_edge_cases(
    spark, no_broadcast
):
    rng = random.Random(1)
    cluster = [
        apply_random_edits(prose(1, 120), rng, rng.randrange(3)) for _ in range(200)
    ]
    chain = [
        " ".join(prose(2, 500).split()[start : start + 100])
        for start in range(0, 400, 8)
    ]
    shared_prefix = [f"{prose(3, 60)} {prose(100 + i, 30)}" for i in range(100)]
    long_pair = [apply_random_edits(prose(4, 100_000), rng, 50) for _ in range(2)]
    texts = [
        *cluster,
        *chain,
        *shared_prefix,
        *long_pair,
        "Two words",
        "two, WORDS.",
        "???",
        "!!!",
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, cluster[0]),
        (0, "a second text under one id"),
    ]
    joined_df = jaccard_join(
        with_conflicting_columns(documents(spark, rows)), packs=PackSize(nodes=16)
    )
    assert_same_rows(joined_df, brute_force_pairs(rows))


def test_dedup_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    def make_text(seed: int, num_shingles: int) -> str:
        return " ".join(prose(seed, 104).split()[: num_shingles + 4])

    rows = [
        (2, make_text(1, 100)),
        (1, make_text(1, 80)),
        (3, make_text(2, 100)),
        (4, make_text(2, 79)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, make_text(2, 100)), *EDGE_CASE_ROWS])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert tuples(deduped_df, "doc_id") == [
        (i,) for i in (None, 1, 3, 4, 9001, 9003, 9004, 9005, 9006)
    ]


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_candidate_recall_meets_target_at_similarity_threshold(spark, recall):
    values = np.random.default_rng(1).integers(2**64, size=(1500, 50), dtype=np.uint64)
    sets = np.stack([values[:, :45], values[:, 5:]], axis=1).reshape(-1, 45)
    forest = LshForest(recall=recall, trees=8)
    branches = dict(
        forest.candidate_branches(make_signatures_df(spark, forest, sets)).collect()
    )
    hits = sum(
        bool({*branches.get(i, ())} & {*branches.get(i + 1, ())})
        for i in range(0, 3000, 2)
    )
    assert hits >= recall * 1500 - 1


def test_sets_sharing_only_boilerplate_rarely_become_candidates(spark):
    sets = np.random.default_rng(2).integers(2**64, size=(3000, 100), dtype=np.uint64)
    sets[:, :35] = sets[0, :35]
    assert (
        LshForest()
        .candidate_branches(make_signatures_df(spark, LshForest(), sets))
        .count()
        < 30
    )


def test_higher_recall_shortens_prefixes_and_too_few_trees_raises():
    assert (
        LshForest(recall=0.9).shortest_prefix
        > LshForest(recall=0.99999).shortest_prefix
    )
    with pytest.raises(ValueError, match="too few"):
        LshForest(trees=2)
