"""Tests for the corpus pipeline stages and invariants shared by all corpus jobs."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadrhythm.cli import discover_jobs
from roadrhythm.llm import jobs, packing, simhash, tokens
from roadrhythm.llm.tables import read_documents
from roadrhythm.scratch import materialize
from tests.compare import assert_same_rows, tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns

# Synthetic toxic term and boilerplate line.
INSULT = "zorblatt"
NOTICE = "Sign up for our letter"


def write_corpus(spark, input_dir, rows, label_rows) -> str:
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    with_conflicting_columns(docs).write.parquet(f"{input_dir}/documents.parquet")
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{input_dir}/labels.parquet")
    pages = docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    pages.write.parquet(f"{input_dir}/pages.parquet")
    return str(input_dir)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("no_documents"), [], [])


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rows = [
        (i, f"{prose(i, 300)}\n{NOTICE}", "en", "hot" if i % 8 else "rare")
        for i in range(240)
    ]
    rows += [
        (300 + i, f"{prose(300 + i, 50)} {INSULT}", "en", "hot") for i in range(60)
    ]
    rows += [
        (400, prose(0, 300), "en", "rare"),
        (401, f"{prose(8, 300)} more", "en", "rare"),
    ]
    label_rows = [(i, 1, int(i >= 300)) for i in range(0, 350)]
    input_dir = write_corpus(spark, tmp_path, [*rows, *EDGE_CASE_ROWS], label_rows)

    results = [read_documents(spark, input_dir)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], input_dir)))
    assert all(docs.dtypes == results[0].dtypes for docs in results[:-1])
    raw, non_toxic, cleaned, deduped, mixed = (
        tuples(df, "doc_id", "text") for df in results[:-1]
    )

    assert non_toxic == [row for row in raw if INSULT not in (row[1] or "")]
    assert cleaned == [
        (i, text and text.removesuffix(f"\n{NOTICE}")) for i, text in non_toxic
    ]
    assert results[2].filter("NOT n_chars <=> length(text)").isEmpty()
    assert deduped == [
        row for row in dict.fromkeys(cleaned) if row[0] not in (400, 401, 9002)
    ]
    before, after = (
        dict(docs.groupBy("source").count().collect()) for docs in results[3:5]
    )
    assert set(mixed) < set(deduped) and after | {"hot": before["hot"]} == before
    assert tuples(results[-1].filter("piece = 0"), "doc_id") == [
        row[:1] for row in mixed
    ]
    assert_same_rows(corpus_pipeline.run(spark, input_dir), results[-1])


def test_training_sequences_can_be_assembled_from_final_stage_output(spark, empty):
    docs = documents(
        spark,
        [*((i, prose(i, 150 * i), "en", "web") for i in range(20)), *EDGE_CASE_ROWS],
    )
    pieces = tokens.tokenize_pieces(docs)
    packed = corpus_pipeline.pack_sequences(spark, docs, empty)
    sequences = {
        row.sequence_id: row.ids for row in packing.assemble_sequences(packed).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed.collect()
    )
    assert actual == Counter(
        (row.doc_id, row.piece, *row.ids) for row in pieces.collect()
    )


def test_empty_tables_produce_empty_results(spark, empty):
    def run_simhash(spark, input_dir):
        return simhash.count_neighbours(
            simhash.fingerprint_texts(read_documents(spark, input_dir))
        )

    all_jobs = [*discover_jobs(jobs).values(), run_simhash, corpus_pipeline.run]
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(lambda job: job(spark, empty).collect(), all_jobs))


def test_all_null_corpus_preserves_row_counts(spark, tmp_path):
    label_rows = [(i, i % 2, i % 2) for i in range(8)]
    input_dir = write_corpus(spark, tmp_path, [(i,) for i in range(8)], label_rows)
    with ThreadPoolExecutor(4) as pool:
        counts = pool.map(
            lambda job: len(job(spark, input_dir).collect()),
            discover_jobs(jobs).values(),
        )
    expected = dict.fromkeys(discover_jobs(jobs), 8) | {"similar_documents": 0}
    assert dict(zip(discover_jobs(jobs), counts)) == expected


def test_native_operators_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample, capsys
):
    fingerprints = simhash.fingerprint_texts(read_documents(spark, sample))
    fingerprints.explain()
    simhash.find_near_fingerprints(fingerprints).explain()
    jobs.documents_without_boilerplate(spark, sample).explain()
    jobs.source_mix_schedule(spark, sample).explain()
    plans = capsys.readouterr().out
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plans)
