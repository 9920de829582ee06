"""Test end-to-end corridor travel times: partition sizes and edge cases in run detection."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from roadrhythm.operators.joins import ROWS_PER_TASK
from roadrhythm.plans.travel import jobs, retiming
from roadrhythm.scratch import materialize
from roadrhythm.session import TASK_ROWS_SETTING
from roadrhythm.sources.tables import read_table
from tests.builders import at, make_passage, write_tables
from tests.compare import tuples

TEN_AM = at("2024-03-04 10:00")
SECTIONS_A_TO_C = [(1, 0, "A", "B"), (1, 1, "B", "C")]


def seconds_after_ten(seconds: int):
    return TEN_AM + timedelta(seconds=seconds)


def test_passages_are_sorted_once_and_partition_sizes_are_bounded(
    spark, tmp_path, configure, monkeypatch, capsys
):
    configure(TASK_ROWS_SETTING, 200)
    rows = [
        make_passage(n, f"v{n // 2}", ("A-B", "B-C")[n % 2], seconds_after_ten(n % 2))
        for n in range(4000)
    ]
    folder = write_tables(
        tmp_path, probe_passage=rows, corridor_section=SECTIONS_A_TO_C
    )
    partition_sizes, plans = [], []

    def materialize_spy(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        partition_sizes.extend(
            n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return materialize(df)

    monkeypatch.setattr(retiming, "materialize", materialize_spy)
    runs_df = jobs.corridor_through_times(spark, folder)
    assert tuples(runs_df, "runs", "median_seconds") == [(2000, 120)]
    assert sum(partition_sizes) >= 4000
    assert max(partition_sizes) <= 300
    assert re.findall(r"\b(Sort|Exchange) ", plans[0]) == ["Sort", "Exchange"]
    assert "collect_list" not in "".join(plans)


@pytest.mark.parametrize("rows_per_task", [ROWS_PER_TASK, 2, 1])
def test_edge_case_rows_produce_same_runs_at_any_skew_threshold(
    spark, tmp_path, rows_per_task
):
    passage_specs = [
        ("resent", "A-B", 0, {"seconds": 10}),
        ("resent", "A-B", 0, {"seconds": 999}),
        ("resent", "B-C", 1800, {"seconds": 20}),
        ("resent", "A-B", 3601, {"seconds": 1}),
        ("resent", "B-C", 3601, {"seconds": 2}),
        ("paused", "A-B", 0, {}),
        ("paused", "B-C", 1801, {}),
        ("first untimed", "A-B", 0, {"seconds": None}),
        ("first untimed", "A-B", 0, {}),
        ("first untimed", "B-C", 60, {}),
        ("broken", "A-B", 0, {}),
        ("broken", "X-Y", 30, {"status_code": None}),
        ("broken", "B-C", 60, {}),
        ("", "A-B", 0, {"seconds": 20}),
        ("", "X-Y", 30, {"to_spot": None}),
        ("", "X-Y", 30, {"arrived_raw": None}),
        ("", "B-C", 60, {"seconds": 30}),
        (None, "A-B", 0, {}),
        (None, "B-C", 60, {}),
    ]
    rows = [
        make_passage(n, *spec[:2], seconds_after_ten(spec[2]), **spec[3])
        for n, spec in enumerate(passage_specs)
    ]
    folder = write_tables(
        tmp_path, probe_passage=rows, corridor_section=SECTIONS_A_TO_C
    )
    passages_df = read_table(spark, folder, "probe_passage")
    sections_df = read_table(spark, folder, "corridor_section")
    runs_df = retiming.compute_route_travel_times(
        passages_df, sections_df, rows_per_task
    )
    assert tuples(runs_df, "hour", "runs", "mean_seconds") == [(10, 2, 40), (11, 1, 3)]
    assert retiming.compute_route_travel_times(
        passages_df.limit(0), sections_df, rows_per_task
    ).isEmpty()
