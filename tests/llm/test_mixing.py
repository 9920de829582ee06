"""Test source mixing against a sequential earliest-deadline-first (EDF) scheduler."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from roadrhythm.llm import deadlines, mixing
from roadrhythm.llm.mixing import Weights
from tests.compare import assert_same_rows, tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)

BLOCK_SIZE = 50
WEIGHTS = Weights({"books": 2, "web": 7, "unwanted": 0}, others=1)


def earliest_deadline_first(weights: list[int], num_slots: int) -> list[int]:
    shares = {
        s: Fraction(weight, sum(weights)) for s, weight in enumerate(weights) if weight
    }
    served, order = Counter(), []
    for slot in range(num_slots):
        released = [
            s for s, share in shares.items() if math.floor(served[s] / share) <= slot
        ]
        order.append(
            min(released, key=lambda s: math.ceil((served[s] + 1) / shares[s]))
        )
        served[order[-1]] += 1
    return order


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = rng.choices(
        ["books", "web", "forum", None, "unwanted"], [2, 9, 1, 1, 1], k=400
    )
    rows = [
        (i, "é" * rng.randrange(40), None, source) for i, source in enumerate(sources)
    ]
    rows += [(400, "x" * 900, None, "web"), *EDGE_CASE_ROWS]
    return with_conflicting_columns(documents(spark, rows))


@pytest.mark.parametrize(
    "weights", [[1], [3, 0, 3], [50, 1, 1, 1, 1, 1, 1], [97, 41, 13, 7, 2]]
)
def test_period_schedule_matches_edf_with_lag_under_one_block(spark, weights):
    source_weights = Weights({f"s{i}": weight for i, weight in enumerate(weights)})
    order = [
        stream
        for _, stream in tuples(
            mixing.build_period_schedule(spark, source_weights), "step", "stream"
        )
    ]
    assert order == earliest_deadline_first(weights, sum(weights))
    for slots in range(len(order) + 1):
        for stream, weight in enumerate(weights):
            assert (
                abs(
                    order[:slots].count(stream) - Fraction(weight * slots, sum(weights))
                )
                < 1
            )


def test_blocks_fill_slots_until_a_source_is_exhausted(docs):
    spans = mixing.schedule_blocks(docs, WEIGHTS, BLOCK_SIZE).toPandas()
    assert spans.length.sum() == sum(len(row.text or "") + 1 for row in docs.collect())
    spans["stream"] = spans.source.map({"books": 0, "unwanted": 1, "web": 2}).fillna(3)
    for _, block in spans.sort_values("offset").groupby(["stream", "block"]):
        assert list(block.offset) == [0, *block.length.cumsum()[:-1]]
        assert block.length.sum() <= BLOCK_SIZE

    scheduled = spans.dropna(subset="slot")
    assert (
        (scheduled.release <= scheduled.slot) & (scheduled.slot < scheduled.deadline)
    ).all()
    slots = scheduled.drop_duplicates(["stream", "block"]).sort_values("slot")
    *expected, exhausted_stream = earliest_deadline_first(
        WEIGHTS.by_stream, len(slots) + 1
    )
    assert len(slots) > 3 * WEIGHTS.period and list(slots.slot) == list(
        range(len(slots))
    )
    assert list(slots.stream) == expected
    assert spans[spans.stream == exhausted_stream].slot.notna().all()


def test_mix_returns_full_rows_in_slot_order_regardless_of_partitioning(docs):
    schedule = mixing.schedule_blocks(docs, WEIGHTS, BLOCK_SIZE)
    assert_same_rows(
        mixing.schedule_blocks(docs.repartition(7), WEIGHTS, BLOCK_SIZE), schedule
    )
    starts = tuples(
        schedule.where("start = 0 AND slot IS NOT NULL"), "slot", "offset", "doc_id"
    )
    mixed_df = mixing.mix_sources(docs, WEIGHTS, BLOCK_SIZE)
    rows = mixed_df.collect()
    assert (
        mixed_df.columns == docs.columns
        and list(rows[0][4:]) == CONFLICTING_COLUMN_NAMES
    )
    assert [row.doc_id for row in rows] == [doc_id for _, _, doc_id in starts]


def test_tempering_downsamples_only_sources_above_mean_size(spark):
    sizes = {"hot": 64, "small": 5, "tiny": 1, None: 2}
    rows = [
        (0, "x" * (blocks * BLOCK_SIZE - 1), None, name)
        for name, blocks in sizes.items()
    ]
    weights = mixing.compute_tempered_weights(
        documents(spark, rows), block_chars=BLOCK_SIZE
    )
    expected = {"hot": round(math.sqrt(64 * 18)), "small": 5, "tiny": 1, None: 2}
    assert (dict(weights.sources.collect()), weights.period) == (
        expected,
        sum(expected.values()),
    )


def test_large_mix_keeps_all_documents_from_small_sources(spark):
    sizes = {"tiny": 1, None: 1, "rare": 5}
    small = [
        (i, "x" * 9, None, name)
        for name, blocks in sizes.items()
        for i in range(blocks)
    ]
    large = [(i, "x" * 999, None, "hot" if i % 4 else "plain") for i in range(400)]
    docs = documents(spark, small + large)
    weights = mixing.compute_tempered_weights(docs, block_chars=10)
    doc_counts = Counter(
        row.source for row in mixing.mix_sources(docs, weights, 10).collect()
    )
    assert {name: doc_counts[name] for name in sizes} == sizes

    expected_weights = [
        math.ceil(math.sqrt(30_000 * 40_007 / 5)),
        math.ceil(math.sqrt(10_000 * 40_007 / 5)),
    ]
    available_blocks = [30_000, 10_000, 5, 1, 1]
    served = Counter()
    for stream in earliest_deadline_first(
        [*expected_weights, 5, 1, 1], sum(available_blocks)
    ):
        if served[stream] == available_blocks[stream]:
            break
        served[stream] += 1
    assert [doc_counts["hot"], doc_counts["plain"]] == [
        math.ceil(served[stream] / 100) for stream in (0, 1)
    ]


@pytest.mark.parametrize("short_band", [deadlines.SHORT_BAND, 4])
def test_long_period_schedule_matches_sequential_edf(spark, monkeypatch, short_band):
    monkeypatch.setattr(deadlines, "SHORT_BAND", short_band)
    weights = [1, 7001, 2, 2503, 811, 97, 13, 1]
    source_weights = Weights({f"s{i}": weight for i, weight in enumerate(weights)})
    order = tuples(
        mixing.build_period_schedule(spark, source_weights), "step", "stream"
    )
    assert order == list(enumerate(earliest_deadline_first(weights, sum(weights))))


def test_schedule_is_invariant_to_weight_scaling(docs):
    scaled = Weights(
        {name: n * 10**17 for name, n in WEIGHTS.named.items()}, others=10**17
    )
    assert_same_rows(
        *(mixing.schedule_blocks(docs, w, BLOCK_SIZE) for w in (scaled, WEIGHTS))
    )


def test_hundreds_of_sources_are_all_weighted_and_retained(spark):
    docs = documents(spark, [(i, "x" * 9, None, f"host {i}") for i in range(300)])
    weights = mixing.compute_tempered_weights(docs, exponent=1, block_chars=10)
    assert dict(weights.sources.collect()) == {f"host {i}": 1 for i in range(300)}
    assert mixing.mix_sources(docs, weights, block_chars=10).count() == 300


def test_long_tail_of_small_sources_is_not_downsampled(spark):
    docs = documents(spark, [(i, "x" * 9, None, f"host {i}") for i in range(2000)])
    weights = mixing.compute_tempered_weights(docs, block_chars=10)
    assert (weights.period, tuples(weights.sources, "weight")) == (2000, [(1,)] * 2000)


def test_skewed_sources_are_downsampled_and_stay_within_one_block_of_target_share(
    spark,
):
    sizes = {f"host {i:03}": 8 + i % 13 if i < 300 else 1 for i in range(700)} | {
        None: 18
    }
    rows = [
        (i, "x" * 9, None, name)
        for name, blocks in sizes.items()
        for i in range(blocks)
    ]
    docs = documents(spark, rows)
    mean_chars = 10 * len(rows) / len(sizes)
    expected_weights = [
        min(n, math.ceil(round(math.sqrt(10 * n * mean_chars)) / 10))
        for n in sizes.values()
    ]
    schedule = mixing.schedule_blocks(
        docs, mixing.compute_tempered_weights(docs, block_chars=10), 10
    )
    scheduled = schedule.where("slot IS NOT NULL").orderBy("slot").collect()

    names, period = list(sizes), sum(expected_weights)
    expected = [
        names[stream]
        for stream in earliest_deadline_first(expected_weights, len(scheduled))
    ]
    assert [row.source for row in scheduled] == expected
    assert Counter(expected[:period]) == dict(zip(names, expected_weights))
    for row in scheduled:
        share = Fraction(expected_weights[names.index(row.source)], period)
        assert row.share == pytest.approx(float(share))
        assert share * row.slot - 1 < row.block < share * (row.slot + 1)


def test_rejects_invalid_or_unsatisfiable_weights(docs):
    for invalid_weights in ({"a": -1, "b": 2}, {"a": 0.5}, {"a": 0}):
        with pytest.raises(ValueError, match="Weights must"):
            Weights(invalid_weights)
    with pytest.raises(ValueError, match="no document for papers"):
        mixing.schedule_blocks(docs, Weights({"papers": 1, "web": 1}))
