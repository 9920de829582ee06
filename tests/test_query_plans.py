"""Test the physical plan properties that determine how jobs scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from roadrhythm.cli import get_all_jobs
from roadrhythm.plans.travel.study import Study, filter_study_passages
from roadrhythm.plans.travel.trips import sessionize_trips
from roadrhythm.sources.tables import read_table

JOBS = get_all_jobs()


@pytest.fixture
def explain(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)

    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("movement_volumes", "camera_log"),
        ("imputed_volumes", "camera_log"),
        ("camera_outages", "camera_log"),
        ("intersection_peak_hour", "camera_log"),
        ("typical_profile", "approach_volume"),
        ("area_volume_rollup", "approach_volume"),
        ("weekly_demand_drift", "approach_volume"),
        ("daily_vehicle_counts", "probe_passage"),
        ("section_box_stats", "probe_passage"),
        ("unlisted_sections", "probe_passage"),
    ],
)
def test_plan_scans_fact_table_once_and_avoids_costly_operators(
    spark, sample, explain, name, table
):
    plan = explain(JOBS[name](spark, sample))
    assert plan.count(f"{table}.parquet") == 1
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Arrow", plan)


def test_camera_master_scan_prunes_sensitive_columns(spark, sample, explain):
    plan = explain(JOBS["movement_volumes"](spark, sample))
    assert "ReadSchema: struct<camera_id:string,intersection_id:bigint>" in plan


def test_slot_totals_aggregate_without_collect_list(spark, sample, explain):
    assert "collect_list" not in explain(JOBS["slot_totals"](spark, sample))


def test_study_date_and_status_filters_are_pushed_down(spark, sample, explain):
    passages_df = read_table(spark, sample, "probe_passage")
    plan = explain(filter_study_passages(passages_df, Study(dates=[date(2024, 3, 4)])))
    assert "GreaterThanOrEqual(arrived_raw,20240304)" in plan
    assert "EqualTo(status_code,1305)" in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, sample, explain):
    plan = explain(JOBS["worst_delay_sections"](spark, sample))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_skewed_ids_are_isolated_by_broadcast_anti_join(
    spark, awkward, explain, no_broadcast
):
    plan = explain(
        sessionize_trips(read_table(spark, awkward, "probe_passage"), rows_per_task=300)
    )
    assert re.search("BroadcastHashJoin.*LeftAnti", plan)
