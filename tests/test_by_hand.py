"""Tests for tie-breaking and boundary cases, using small inputs and hand-computed results."""

from datetime import timedelta

import pytest

from roadrhythm.cli import get_all_jobs
from tests.builders import at, make_camera_log_row, make_passage, write_tables
from tests.compare import tuples

MONDAY = at("2024-03-04")
TEN_AM = at("2024-03-04 10:00")
WEEK = timedelta(days=7)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job: str, columns: str, **tables) -> list[tuple]:
        return tuples(
            get_all_jobs()[job](spark, write_tables(tmp_path, **tables)),
            *columns.split(),
        )

    return run_job


def minutes_after_monday(minutes: float):
    return MONDAY + timedelta(minutes=minutes)


def make_passages(*hops: tuple) -> list[dict]:
    """Build passage rows from (vehicle, section, seconds after 10:00, travel seconds) tuples."""
    return [
        make_passage(
            row_id, vehicle, section, TEN_AM + timedelta(seconds=offset), seconds
        )
        for row_id, (vehicle, section, offset, seconds) in enumerate(hops)
    ]


def test_gap_of_exactly_30_minutes_does_not_split_trip(run):
    rows = make_passages(
        ("v", "A-B", 0, 10),
        ("v", "A-B", 0, 99),
        ("v", "B-C", 1800, 20),
        ("v", "C-D", 3601, 30),
        ("v", "X-Y", 3602, 0),
    )
    trips = run(
        "vehicle_trips",
        "trip_no origin destination hops trip_seconds",
        probe_passage=rows,
    )
    assert trips == [(1, "A", "C", 2, 30), (2, "C", "D", 1, 30), (3, "X", "Y", 1, None)]


def test_od_matrix_counts_untimed_trips_but_excludes_them_from_median(run):
    rows = make_passages(
        ("a", "A-C", 0, 10),
        ("a", "A-C", 60, None),
        ("b", "A-B", 0, 10),
        ("b", "B-C", 60, 30),
        ("c", "A-B", 0, -1),
    )
    columns = (
        "destination trips vehicles mean_hops timed_trips median_seconds origin_share"
    )
    matrix = run("origin_destination_matrix", columns, probe_passage=rows)
    assert matrix == [("B", 1, 1, 1, 0, None, 0.25), ("C", 3, 2, 4 / 3, 2, 25, 0.75)]


def test_null_ids_are_excluded_from_passage_count_but_count_as_one_vehicle(run):
    rows = make_passages(
        *((vehicle, "A-B", 0, 60) for vehicle in ("a", "a", None, None))
    )
    tables = {"probe_passage": rows, "corridor_spot": [(1, "A"), (1, "B")]}
    assert run("daily_vehicle_counts", "passages vehicles", **tables) == [(2, 2)]


def test_negative_delays_are_clamped_to_zero_and_ties_rank_by_name(run):
    sections = [f"{spot}-Z" for spot in "aBCDEFGHIJK"]
    rows = make_passages(
        *(("v", name, 0, seconds) for name in sections for seconds in (1, 50, 60, 70))
    )
    ranking = run(
        "worst_delay_sections", "rank from_spot delay_seconds", probe_passage=rows
    )
    assert ranking == [(rank, spot, 20) for rank, spot in enumerate("BCDEFGHIJK", 1)]


def test_outage_spans_slot_gaps_and_is_zero_filled_beyond_averaging_window(run):
    slots = [minutes_after_monday(30 * slot + 600 * (slot > 5)) for slot in range(28)]
    log = [make_camera_log_row("a", ts) for ts in slots] + [
        make_camera_log_row("b", slots[i]) for i in (0, 26)
    ]
    tables = {"camera_log": log, "camera_master": [("a", 1), ("b", 1)]}
    outages = run(
        "camera_outages", "first_slot last_slot slots zero_filled ongoing", **tables
    )
    assert outages == [
        (slots[1], slots[25], 25, 2, False),
        (slots[27], slots[27], 1, 0, True),
    ]


def test_peak_hour_breaks_ties_by_earliest_start_and_never_starts_after_11pm(run):
    volumes = {480: 30, 495: 10, 1000: 40, 2879: 8}
    log = [
        make_camera_log_row("a", minutes_after_monday(start), volume)
        for start, volume in volumes.items()
    ]
    tables = {"camera_log": log, "camera_master": [("a", 1)]}
    peaks = run(
        "intersection_peak_hour", "peak_start peak_volume peak_factor", **tables
    )
    assert peaks == [
        (minutes_after_monday(450), 40, 40 / 120),
        (minutes_after_monday(2820), 8, 0.25),
    ]


def test_schedule_interval_ends_at_missing_slot_or_midnight(run):
    volumes = {0: 5, 30: 5, 90: 5, 120: 50, 1410: 5}
    log = [
        make_camera_log_row("a", minutes_after_monday(start), volume)
        for start, volume in volumes.items()
    ]
    tables = {"camera_log": log, "camera_master": [("a", 1)]}
    intervals = run(
        "intersection_switch_schedule", "start_minute end_minute period", **tables
    )
    assert intervals == [(0, 60, 0), (90, 120, 0), (120, 150, 1), (1410, 1440, 0)]


def test_row_loaded_exactly_two_hours_after_event_time_is_not_late(run):
    log = [
        make_camera_log_row("a", MONDAY, 1, loaded_at=minutes_after_monday(120)),
        make_camera_log_row("a", MONDAY, 1, loaded_at=minutes_after_monday(120.01)),
        make_camera_log_row("a", minutes_after_monday(4.99), None),
        make_camera_log_row("a", minutes_after_monday(5), -1, left=1),
    ]
    columns = "intervals repeated_rows null_rows negative_rows zero_rows late_rows"
    assert run("camera_daily_quality", columns, camera_log=log) == [(2, 1, 1, 1, 1, 1)]


def test_rows_with_nulls_in_different_columns_are_not_duplicates(run):
    counts = [(1, None), (None, 1), (None, 1), (0, 1)]
    log = [make_camera_log_row("a", MONDAY, through, left) for through, left in counts]
    assert run("camera_daily_quality", "repeated_rows null_rows", camera_log=log) == [
        (1, 3)
    ]


def test_drift_excludes_hours_without_match_in_previous_week(run):
    before = [
        (1, "N", minutes_after_monday(0), 10),
        (1, "N", minutes_after_monday(60), 30),
        (1, "S", minutes_after_monday(0), 999),
    ]
    after = [
        (1, "N", minutes_after_monday(m) + WEEK, volume)
        for m, volume in ((0, 60), (60, 20), (120, 999))
    ]
    drift = run(
        "weekly_demand_drift", "cells growth shift", approach_volume=before + after
    )
    assert drift == [(2, 2, 0.5)]


def test_unusual_days_break_ties_by_date_and_rank_null_deviations_last(run):
    days = [(0, 10), (1, 20), (2, 40), (3, 50), (5, 0)]
    readings = [
        (1, "N", minutes_after_monday(1440 * day), volume) for day, volume in days
    ]
    ranks = run(
        "unusual_traffic_days", "rank volume deviation", approach_volume=readings
    )
    assert ranks == [
        (1, 10, 2 / 3),
        (2, 50, 2 / 3),
        (3, 20, 1 / 3),
        (4, 40, 1 / 3),
        (5, 0, None),
    ]


def test_shared_intersection_counts_in_both_areas_but_once_in_network_total(run):
    readings = [
        (1, "N", minutes_after_monday(540), 7),
        (2, "N", minutes_after_monday(480), 7),
        (3, "N", minutes_after_monday(0), 99),
    ]
    tables = {"approach_volume": readings, "area_map": [(1, 10), (1, 20), (2, 20)]}
    rollup = run(
        "area_volume_rollup",
        "level area_id volume intersections busiest_hour",
        **tables,
    )
    totals = [row for row in rollup if row[0] != "intersection"]
    assert totals == [
        ("area", 10, 7, 1, 9),
        ("area", 20, 14, 2, 8),
        ("network", None, 14, 2, 8),
    ]


def test_adjacent_passage_intervals_do_not_overlap(run):
    adjacent = [
        ("single", "A-B", 60, 60),
        ("single", "B-C", 120, 60),
        ("single", "B-C", 120, 60),
    ]
    overlapping = [
        ("shared", "A-B", offset, 60) for offset in (0, 60, 119, 179, 300, 330)
    ]
    columns = "vehicle_id passages overlapping peak peak_at"
    actual = run(
        "shared_vehicle_ids",
        columns,
        probe_passage=make_passages(*adjacent, *overlapping),
    )
    assert actual == [("shared", 6, 4, 2, TEN_AM + timedelta(seconds=59))]


def test_tied_travel_times_count_as_half_in_rank_sum(run):
    week_seconds = WEEK.total_seconds()
    timings = [(0, 60), (0, 70), (week_seconds, 50), (week_seconds, 60)]
    rows = make_passages(
        *((f"v{i}", "A-B", *timing) for i, timing in enumerate(timings))
    )
    tables = {"corridor_spot": [(1, "A")], "corridor_section": [(1, 0, "A", "B")]}
    columns = "median_before median_after faster_share z"
    (actual,) = run("travel_time_before_after", columns, probe_passage=rows, **tables)
    assert actual == pytest.approx((65, 55, 3.5 / 4, 1.5 / 1.5**0.5))


def test_through_run_requires_all_sections_in_sequence_and_u_turn_starts_new_route(run):
    complete = [
        ("whole", "A-B", 0, 10),
        ("whole", "B-C", 1800, 20),
        ("whole", "C-B", 1810, 5),
    ]
    paused = [("paused", "A-B", 0, 10), ("paused", "B-C", 1801, 10)]
    detour = [
        ("detour", name, i, 10) for i, name in enumerate(["A-B", "B-X", "X-B", "B-C"])
    ]
    sections = [(1, 0, "A", "B"), (1, 1, "B", "C"), (1, 2, "C", "B")]
    tables = {
        "probe_passage": make_passages(*complete, *paused, *detour),
        "corridor_section": sections,
    }
    runs = run(
        "corridor_through_times",
        "origin destination sections runs mean_seconds",
        **tables,
    )
    assert runs == [("A", "C", 2, 1, 30), ("C", "B", 1, 1, 5)]
