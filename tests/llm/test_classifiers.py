"""Numerical and held-out accuracy tests for the language, quality and toxicity classifiers."""

import os
import zlib
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from roadrhythm.llm import jobs, language, quality, toxicity
from roadrhythm.llm.training import SampleBounds, collect_sample
from tests.compare import assert_same_rows, tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "gr": "αβγδεζηθ"}
# A synthetic insult, and a synthetic threat whose two words are non-toxic on their own.
INSULT, THREAT = "zorblatt", ("wuzzle", "yonkers")


@pytest.fixture(scope="module")
def large_sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, label int")


def get_held_out_rows(predictions_df, folder: str, table: str) -> pd.DataFrame:
    pdf = predictions_df.toPandas()
    assert len(pdf) == len(
        pd.read_parquet(f"{folder}/documents.parquet", columns=["doc_id"])
    )
    assert list(pdf.held_out) == [zlib.crc32(b"%d" % i) % 5 == 0 for i in pdf.doc_id]
    assert pdf.score.between(0, 1).all()
    return pdf[pdf.held_out].merge(pd.read_parquet(f"{folder}/{table}.parquet"))


def test_language_held_out_accuracy(spark, sample):
    rows = get_held_out_rows(
        jobs.document_languages(spark, sample), sample, "documents"
    )
    assert (rows.lang_pred == rows.lang).mean() >= 0.98


@pytest.mark.parametrize(
    ("job", "mark", "threshold"),
    [(jobs.document_quality, "quality", 0.3), (jobs.document_toxicity, "toxic", 0.5)],
)
def test_quality_and_toxicity_held_out_accuracy(
    spark, large_sample, job, mark, threshold
):
    rows = get_held_out_rows(job(spark, large_sample), large_sample, "labels")
    assert (rows.predicted == (rows.score >= threshold)).all()
    is_correct = rows.predicted == rows[mark]
    assert is_correct.mean() >= 0.98
    # Some low-quality texts are labelled toxic even though they no longer contain a toxic word.
    is_evaluable = (rows.quality == 1) | (mark == "quality")
    assert is_correct[is_evaluable].groupby(rows[mark]).mean().min() >= 0.95


def test_held_out_labels_and_languages_do_not_leak_into_training(
    spark, sample, tmp_path
):
    for table, column, wrong_label in (
        ("labels", "toxic", 1),
        ("documents", "lang", "xx"),
    ):
        rows = pd.read_parquet(f"{sample}/{table}.parquet")
        rows.loc[[zlib.crc32(b"%d" % i) % 5 == 0 for i in rows.doc_id], column] = (
            wrong_label
        )
        rows[::-1].to_parquet(tmp_path / f"{table}.parquet", index=False)
    for job in (jobs.document_toxicity, jobs.document_languages):
        assert_same_rows(job(spark, str(tmp_path)), job(spark, sample))


def test_sample_respects_bounds_and_keeps_minority_class(spark):
    docs = documents(
        spark, [(i, f"{i:010}") for i in range(2000)] + [(2000, "x" * 5000)]
    )
    labels = make_labels_df(
        spark, [(i, int(i >= 1990)) for i in range(2001)] + [(5, None), (None, 1)]
    )
    _, row_capped_labels = collect_sample(
        docs, labels, SampleBounds(rows=100, text_bytes=10**6)
    )
    assert 40 < len(row_capped_labels) <= 100 and row_capped_labels.sum() == 11
    bounds = SampleBounds(rows=1000, text_bytes=400)
    texts, byte_capped_labels = collect_sample(docs, labels, bounds)
    assert list(np.bincount(byte_capped_labels)) == [20, 10]
    assert collect_sample(docs.union(docs).repartition(5), labels, bounds)[0] == texts


def test_language_scores_match_kernel_ridge_regression_on_ngram_sets(spark):
    rows = [
        (i, prose(i, 5, ALPHABETS[lang]), lang)
        for i, lang in enumerate([*ALPHABETS] * 4)
    ]
    unseen = [prose(99, 6, letters) for letters in ALPHABETS.values()]

    def char_ngrams(text: str) -> set[str]:
        return {
            f" {text} "[i : i + n]
            for n in range(1, 5)
            for i in range(len(text) + 3 - n)
        }

    def kernel(texts) -> np.ndarray:
        pairs = [
            [(char_ngrams(text), char_ngrams(row[1])) for row in rows] for text in texts
        ]
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for a, b in row] for row in pairs]
        )

    targets = np.tile(np.eye(3), (4, 1))
    dual = np.linalg.solve(kernel(row[1] for row in rows) + 0.1 * np.eye(12), targets)
    model = language.fit_language_model(documents(spark, rows), ridge=0.1)
    np.testing.assert_allclose(
        model.decisions(pa.array(unseen)), kernel(unseen) @ dual, atol=0.01
    )


def test_language_identification_handles_edge_cases(spark):
    rows = [
        (i, prose(i, 40, ALPHABETS[lang]), lang)
        for i, lang in enumerate([*ALPHABETS] * 20)
    ]
    model = language.fit_language_model(
        documents(spark, [*rows, (60, None, "zz"), *EDGE_CASE_ROWS]), 12
    )
    digit_prefixed = "1 " * 600_000 + prose(0, 50, ALPHABETS["gr"]).upper()
    docs = with_conflicting_columns(
        documents(spark, [(1, digit_prefixed), (2, "kill"), *EDGE_CASE_ROWS[:4]])
    )
    predictions_df = docs.select(
        "doc_id", language.identify_language(model).alias("guess")
    )
    preds = [pred for _, pred in tuples(predictions_df)]
    assert [pred.lang for pred in preds[:2]] == ["gr", "bb"] and preds[2:] == [
        ("und", 0)
    ] * 4
    empty_model = language.fit_language_model(documents(spark, EDGE_CASE_ROWS))
    assert empty_model.predict(pa.array(["words"])).to_pylist() == [
        {"lang": "und", "score": 0}
    ]


def test_toxicity_model_is_sparse_and_handles_stems_skip_grams_and_long_texts(spark):
    first, second = THREAT
    templates = [
        (0, "{} " + first + " {} {} {} {} " + second),
        (0, second + " {} " + first + " {} {} {} {}"),
        (1, "{} {} " + first + " {} " + second + " {} {}"),
        (1, "{} {} {} " + INSULT + " {} {}"),
    ]
    examples = [(i, *templates[i % 4]) for i in range(400)]
    rows = [(i, template.format(*prose(i, 5).split())) for i, _, template in examples]
    labels = make_labels_df(
        spark, [row[:2] for row in examples] + [(9001, 0), (9005, None)]
    )
    model = toxicity.fit_toxicity(documents(spark, [*rows, *EDGE_CASE_ROWS]), labels)
    assert len(model.features) < 10

    toxic = [
        f"{first} you, {second}!",
        f"{INSULT.upper()}ish",
        f"{prose(1, 150_000)} {INSULT}",
    ]
    clean = [
        (1, f"{second} and {first}"),
        (2, first),
        (3, f"x {second}"),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(toxic, 100), *clean], partitions=1)
    )
    expected = with_conflicting_columns(documents(spark, clean))
    assert_same_rows(toxicity.drop_toxic(docs, model), expected)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    params = quality.QualityNetwork.untrained(rng).parameters
    network = quality.QualityNetwork(
        *(rng.normal(0, 0.3, param.shape) for param in params)
    )
    chunks = rng.integers(256, size=(40, 3), dtype=np.uint8)
    grad_output = rng.normal(size=3)
    activations = network.forward(chunks)
    for name, gradient in zip(
        vars(network), network.gradients(chunks, activations, grad_output), strict=True
    ):
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        perturbed = replace(network, **{name: getattr(network, name) + perturbation})
        finite_diff = (
            perturbed.forward(chunks).log_odds - activations.log_odds
        ) @ grad_output
        assert finite_diff == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_quality_score_covers_full_text_and_handles_edge_cases(spark):
    def noisy_text(seed: int, count: int) -> str:
        return prose(seed, count).replace(" ", "### ")

    rows = [(i, (noisy_text, prose)[i % 2](i, 80)) for i in range(60)]
    labels = make_labels_df(
        spark, [(i, i % 2) for i in range(60)] + [(9001, 0), (9005, None)]
    )
    network = quality.fit_quality_model(
        documents(spark, [*rows, *EDGE_CASE_ROWS]), labels, steps=100
    )
    clean = prose(99, 10_000)
    noisy = noisy_text(98, 90_000)
    docs = with_conflicting_columns(
        documents(spark, [*enumerate([clean, clean + noisy]), *EDGE_CASE_ROWS])
    )
    scored_rows = tuples(
        docs.select("doc_id", quality.quality_score(network).alias("score"))
    )
    scores = dict(scored_rows)
    assert scores[0] > 0.9 and scores[1] < 0.1 and scores[9001] == scores[9002]
    assert len(scored_rows) == docs.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
