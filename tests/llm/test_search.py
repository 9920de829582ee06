"""Tests for BM25 search against a brute-force reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roadrhythm.llm import jobs, search, wand
from roadrhythm.llm.words import hash_words
from tests.builders import read_rows
from tests.compare import tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
    tokenize_words,
)


def generate_zipf_texts(seed: int, count: int, max_words: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = [f"w{rank}" for rank in range(3000)]
    cum_weights = np.cumsum([1 / (rank + 1) for rank in range(3000)])
    sizes = (rng.randint(1, max_words) for _ in range(count))
    return [
        " ".join(rng.choices(vocabulary, cum_weights=cum_weights, k=size))
        for size in sizes
    ]


def brute_force_bm25(rows, queries, k: int, k1=1.2, b=0.75) -> list[tuple]:
    docs = [
        (doc_id, Counter(tokenize_words(text)))
        for doc_id, text in rows
        if doc_id is not None
    ]
    doc_freqs = Counter(term for _, tf in docs for term in tf)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    lengths = [tf.total() for _, tf in docs]
    length_norms = [
        k1 * (1 - b + b * length * len(docs) / sum(lengths)) for length in lengths
    ]
    hits = []
    for query_id, text in queries:
        query_tf, scored = Counter(tokenize_words(text)), []
        for (doc_id, tf), norm in zip(docs, length_norms):
            matched = query_tf.keys() & tf.keys()
            term_scores = (
                query_tf[t] * idf[t] * (k1 + 1) / (1 + norm / tf[t]) for t in matched
            )
            scored += [(-math.fsum(term_scores), doc_id)] if matched else []
        hits += [
            (query_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(hits)


def assert_same_hits(actual, expected) -> None:
    actual = tuples(actual)
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], rel=1e-7
    )


def test_similar_documents_matches_brute_force_on_sample(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    expected = brute_force_bm25(rows, [row for row in rows if row[0] % 50 == 0], 10)
    assert_same_hits(jobs.similar_documents(spark, sample), expected)


def test_search_matches_brute_force_with_shards_batches_ties_and_edge_cases(spark):
    texts = (
        generate_zipf_texts(1, 1500, 40)
        + ["w1 w700 w900"] * 700
        + [prose(1, 90_000) + " w5" * 70_000]
    )
    random.Random(2).shuffle(texts)
    rows = [*enumerate(texts, -5), *EDGE_CASE_ROWS]
    queries = [
        *enumerate(generate_zipf_texts(3, 40, 6)),
        (50, "W900, w700!"),
        (51, "unheard"),
        *EDGE_CASE_ROWS,
    ]
    index = search.build_index(with_conflicting_columns(documents(spark, rows)))
    queries_df = documents(spark, queries).withColumnRenamed("doc_id", "query_id")
    valid_queries = [query for query in queries if query[0] is not None]
    assert_same_hits(
        search.search(index, queries_df, 7), brute_force_bm25(rows, valid_queries, 7)
    )
    batched_hits = search.search(
        index, queries_df, 300, k1=0.9, b=0.4, max_batch_terms=6000
    )
    assert_same_hits(
        batched_hits, brute_force_bm25(rows, valid_queries, 300, k1=0.9, b=0.4)
    )


def test_corpus_without_words_has_no_hits(spark):
    index = search.build_index(documents(spark, [(1, None), (2, "...")]))
    assert search.search(index, spark.sql("SELECT 1 query_id, 'word' text")).isEmpty()


def test_block_max_pruning_skips_most_documents_for_selective_query():
    texts = pa.array(generate_zipf_texts(4, 20_000, 30))
    terms = hash_words(pa.array(["w0 w1 w400"])).values.view(np.int64)
    bm25 = wand.Bm25(len(texts), mean_length=15)
    order = terms.argsort()
    idf = bm25.idf(np.array([15_000, 11_000, 90]))[order]
    query = wand.QueryBatch(
        np.array([0, 3]), np.arange(3), np.ones(3), terms[order], idf
    )
    pruned, exhaustive = (wand.ShardSearch(query, bm25, k) for k in (3, len(texts)))
    for rows in search.build_index_blocks(np.arange(len(texts)), texts):
        for block in search.read_blocks(rows):
            pruned.visit(block)
            exhaustive.visit(block)
    assert list(pruned.doc_ids[0]) == list(exhaustive.doc_ids[0, :3])
    assert pruned.evaluated_pairs < exhaustive.evaluated_pairs / 10
