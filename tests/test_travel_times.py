"""Test travel-time reports, trips, routes and approximate aggregations."""

from datetime import date, time, timedelta
from pathlib import Path

import numpy as np
import pytest

from roadrhythm.plans.ingest.jobs import probe_workbook_ingest
from roadrhythm.plans.travel import backfill, jobs, readers, retiming, trips
from roadrhythm.plans.travel.study import Study
from roadrhythm.sinks.store import Store
from roadrhythm.sources.tables import read_table
from roadrhythm.sql_checks import build_check_sql
from tests import brute_force
from tests.builders import (
    at,
    make_passage,
    make_passage_workbook,
    read_report,
    read_rows,
    write_tables,
)
from tests.compare import assert_same_rows, run_reference_query, run_sql, tuples

SECTION_KEYS = ["from_spot", "to_spot"]
TEN_AM = at("2024-03-04 10:00")
CORRIDOR_TABLES = {
    "corridor_spot": [(1, "A"), (1, "B")],
    "corridor_section": [(1, 0, "B", "C"), (1, 1, "A", "B")],
}


def make_morning_passages(day_offset: int, travel_seconds: list[int]) -> list[dict]:
    arrival = TEN_AM + timedelta(days=day_offset)
    return [
        make_passage(day_offset * 100 + i, f"v{i}", "A-B", arrival, s)
        for i, s in enumerate(travel_seconds)
    ]


def test_section_statistics_match_hand_computed_values(spark, tmp_path):
    rows = make_morning_passages(0, [60, 70, 80, 90, 100, 800])
    folder = write_tables(tmp_path, probe_passage=rows, **CORRIDOR_TABLES)
    corridor_date = (1, TEN_AM.date())
    assert tuples(jobs.section_summary(spark, folder)) == [
        (*corridor_date, "A", "B", 1, 6, 6, 1200, 200, 85),
        (*corridor_date, "B", "C", 0, 0, 0, 0, None, None),
    ]
    expected_box_stats = (*corridor_date, "A", "B", 6, 200, 72.5, 85, 97.5, 60, 100)
    assert tuples(jobs.section_box_stats(spark, folder)) == [expected_box_stats]
    outliers_df = jobs.section_outliers(spark, folder)
    assert tuples(outliers_df, "travel_seconds", "side", "fence") == [
        (800, "high", 135)
    ]


def test_study_window_is_inclusive_and_first_passage_uses_file_order(spark, tmp_path):
    arrivals = ["09:29:59", "10:30:01", "10:30:00", "09:30:00"]
    rows = [
        make_passage(i, "v", "A-B", at(f"2024-03-04 {arrival}"))
        for i, arrival in enumerate(arrivals)
    ]
    first_passages_df = jobs.first_passages(
        spark, write_tables(tmp_path, probe_passage=rows, **CORRIDOR_TABLES)
    )
    assert tuples(first_passages_df, "section", "src_row", "sightings") == [
        ("A-B", 2, 2)
    ]


def test_study_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Study(start=time(23), end=time(1))


def test_workbook_report_matches_archive_queries(spark, dataset, tmp_path, out):
    archive_dir = write_tables(
        tmp_path,
        probe_passage=probe_workbook_ingest(spark, dataset).toArrow().to_pylist(),
        **{name: read_rows(dataset, name) for name in CORRIDOR_TABLES},
    )
    summary_df = jobs.travel_time_report(spark, dataset, out)
    assert_same_rows(
        summary_df, run_sql(archive_dir, build_check_sql("section_summary"))
    )
    for report_name, query_name in (
        ("summary", "section_summary"),
        ("daily_counts", "daily_vehicle_counts"),
        ("box_statistics", "section_box_stats"),
        ("outliers", "section_outliers"),
    ):
        expected_df = spark.createDataFrame(
            run_sql(archive_dir, build_check_sql(query_name))
        )
        actual_df = spark.read.csv(
            f"{out}/{report_name}", expected_df.schema, header=True, nullValue="\0"
        )
        assert_same_rows(actual_df.select(expected_df.columns), expected_df)


def test_report_rerun_overwrites_only_selected_date_partitions(spark, tmp_path, out):
    folder = write_tables(tmp_path, **CORRIDOR_TABLES)
    workbook_dir = tmp_path / "files"
    workbook_dir.mkdir()
    times_with_outlier = [60, 61, 62, 63, 900]
    morning_rows = make_morning_passages(0, times_with_outlier) + make_morning_passages(
        1, times_with_outlier
    )
    (workbook_dir / "a.xlsx").write_bytes(make_passage_workbook(morning_rows))
    (workbook_dir / "not one.xlsx").write_bytes(b"made-up bytes that are no workbook")
    jobs.travel_time_report(spark, folder, out, str(workbook_dir))
    unusable = read_report(f"{out}/unusable_workbooks/run=latest")
    assert unusable == [["file_name", "reason"], ["not one.xlsx", "unreadable"]]
    summary = read_report(f"{out}/summary/date=2024-03-04")
    assert [row[1:3] for row in summary[1:]] == [["B", "C"], ["A", "B"]]

    original_files = sorted(Path(out).glob("*/date=2024-03-04/*.csv"))
    evening_rows = [
        make_passage(0, "v", "A-B", at("2024-03-05 18:00"), 75, status_code=0)
    ]
    (workbook_dir / "a.xlsx").write_bytes(
        make_passage_workbook(
            make_morning_passages(1, times_with_outlier) + evening_rows
        )
    )
    options = {
        "dates": [date(2024, 3, 5)],
        "start": time(17),
        "end": time(19),
        "status_codes": [0],
    }
    jobs.travel_time_report(spark, folder, out, str(workbook_dir), **options)
    assert (
        len(original_files) == 4
        and sorted(Path(out).glob("*/date=2024-03-04/*.csv")) == original_files
    )
    assert read_report(f"{out}/daily_counts/date=2024-03-05")[1:] == [["1", "1", "1"]]
    assert (
        read_report(f"{out}/outliers/date=2024-03-05")
        == read_report(original_files[2].parent)[:1]
    )


def test_interrupted_backfill_resumes_and_can_reprocess_date(
    spark, tmp_path, out, stop_at_commit
):
    def write_archive(seconds: int) -> str:
        rows = [
            row for day in range(3) for row in make_morning_passages(day, [seconds])
        ]
        return write_tables(tmp_path, probe_passage=rows, **CORRIDOR_TABLES)

    def get_daily_sums(summary_df) -> list[int]:
        return [
            row[1]
            for row in tuples(summary_df.where("vehicles > 0"), "date", "sum_seconds")
        ]

    with stop_at_commit(2):
        jobs.section_summary(spark, write_archive(10), out, dates_per_commit=1)
    assert get_daily_sums(jobs.section_summary(spark, write_archive(20), out)) == [
        10,
        20,
        20,
    ]
    assert get_daily_sums(
        jobs.section_summary(spark, write_archive(30), out, [date(2024, 3, 5)])
    ) == [10, 30, 20]
    stored_df = Store(spark, out).read(backfill.SUMMARY, ["2024-03-05"])
    assert [row.section_order for row in stored_df.collect()] == [0, 1]


def test_sessionized_trips_match_reference_with_skewed_vehicle_ids(spark, dataset):
    trips_df = trips.sessionize_trips(
        read_table(spark, dataset, "probe_passage"), rows_per_task=25
    )
    assert_same_rows(trips_df, run_sql(dataset, build_check_sql("vehicle_trips")))


def test_routes_match_dijkstra(spark, dataset):
    edges = run_reference_query(dataset, "section_medians")
    hub = edges.groupby("to_spot").section_passages.sum().idxmax()
    expected = brute_force.dijkstra(
        edges[[*SECTION_KEYS, "usual_seconds"]].values.tolist(), hub
    )
    assert_same_rows(jobs.fastest_routes_from_hub(spark, dataset), expected)


def test_approx_quantiles_are_within_rank_error_bound(spark, dataset):
    passages = run_reference_query(dataset, "timed_passages")
    groups = passages.groupby([*SECTION_KEYS, "day_type"]).travel_seconds
    rows = jobs.approx_section_quantiles(spark, dataset).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        values = np.sort(groups.get_group(row[:3]))
        assert (row.n, row.min_seconds, row.max_seconds) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in zip([0.25, 0.5, 0.75, 0.95], row[-4:]):
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - quantile * row.n).min() <= 0.01 * row.n + 1


def test_approx_vehicle_counts_are_within_tolerance_for_any_date_range(
    spark, dataset, out
):
    passages = run_reference_query(dataset, "parsed_passages")
    passages = passages.dropna(subset=["vehicle_id", "to_spot", "date"])

    def assert_estimates_close(estimates_df, reference):
        ids_by_group = {(None, None): reference.vehicle_id}
        ids_by_group |= {
            (spot, None): ids for spot, ids in reference.groupby("to_spot").vehicle_id
        }
        ids_by_group |= {
            (None, day): ids for day, ids in reference.groupby("date").vehicle_id
        }
        ids_by_group |= dict(list(reference.groupby(["to_spot", "date"]).vehicle_id))
        rows = estimates_df.collect()
        assert len(rows) == len(ids_by_group)
        for row in rows:
            ids = ids_by_group[row.to_spot, row.date]
            assert row.passages == len(ids)
            assert row.vehicles == pytest.approx(ids.nunique(), rel=0.04, abs=1)

    assert_estimates_close(jobs.approx_reader_vehicles(spark, dataset, out), passages)
    start_date = date(2024, 2, 29)
    end_date = date(2024, 3, 4)
    sketches_df = readers.read_sketches(Store(spark, out), start_date, end_date)
    assert_estimates_close(
        readers.estimate_vehicles(sketches_df),
        passages[passages.date.between(start_date, end_date)],
    )


def test_sketches_persist_across_runs_without_double_counting(spark, tmp_path, out):
    for days in ([0, 1], [1, 2]):
        rows = [
            row for day in days for row in make_morning_passages(day, [60] * (day + 1))
        ]
        totals_df = jobs.approx_reader_vehicles(
            spark, write_tables(tmp_path, probe_passage=rows), out
        )
    assert tuples(totals_df)[0] == (None, None, 6, 3)


def test_congestion_period_kmeans_converges_on_slowdowns(spark, dataset):
    profile = run_reference_query(dataset, "section_time_of_day_profile").groupby(
        SECTION_KEYS
    )
    curves = {}
    for row in read_rows(dataset, "corridor_section"):
        if (section := (row["from_spot"], row["to_spot"])) in profile.groups:
            hourly = profile.get_group(section)
            curve = np.ones(72)
            curve[hourly.day_type * 24 + hourly.hour] = hourly.slowdown
            curves.setdefault(row["corridor_id"], {})[section] = curve
    clusters = jobs.corridor_congestion_periods(spark, dataset).toPandas()
    assert set(clusters.corridor_id) == set(curves)
    min_inertia = 0
    for corridor_id, group in clusters.sort_values(["day_type", "hour"]).groupby(
        "corridor_id"
    ):
        points = np.column_stack(list(curves[corridor_id].values()))
        np.testing.assert_allclose(group.mean_slowdown, points.mean(axis=1))
        brute_force.assert_kmeans_fit(points, group.period, group.distance, 4)
        min_inertia += brute_force.find_min_inertia(points, 4)
    assert (clusters.distance**2).sum() <= 1.02 * min_inertia


def test_late_passage_is_counted_once_on_its_event_date(spark, tmp_path, caplog):
    initial_rows = [
        make_passage(i, f"v{i}", f"A-{'BC'[i % 2]}", TEN_AM) for i in range(4)
    ]
    late_rows = [make_passage(0, "late", "A-B", TEN_AM, src_file="next day.xlsx")]

    def compute_vehicle_counts(rows: list[dict]) -> list[tuple]:
        folder = write_tables(tmp_path, probe_passage=rows, **CORRIDOR_TABLES)
        return tuples(
            jobs.section_summary(spark, folder, f"{folder}/summary"), "vehicles"
        )

    assert compute_vehicle_counts(initial_rows) == [(0,), (2,)]
    assert (
        compute_vehicle_counts(late_rows) == [(0,), (2,)]
        and "2024-03-04 are not counted" in caplog.text
    )
    assert (
        compute_vehicle_counts(initial_rows + late_rows)
        == compute_vehicle_counts(initial_rows + late_rows)
        == [(0,), (3,)]
    )

    for rows in (initial_rows, late_rows, late_rows):
        folder = write_tables(tmp_path, probe_passage=rows)
        totals_df = jobs.approx_reader_vehicles(spark, folder, f"{folder}/sketches")
    reader_totals = tuples(
        totals_df.where("date IS NULL"), "to_spot", "passages", "vehicles"
    )
    assert reader_totals == [(None, 5, 5), ("B", 3, 3), ("C", 2, 2)]


def test_runs_and_overlaps_match_reference_with_skewed_vehicle_ids(spark, awkward):
    passages_df = read_table(spark, awkward, "probe_passage")
    sections_df = read_table(spark, awkward, "corridor_section")
    runs_df = retiming.compute_route_travel_times(
        passages_df, sections_df, rows_per_task=25
    )
    assert_same_rows(
        runs_df, run_sql(awkward, build_check_sql("corridor_through_times"))
    )
    shared_ids_df = trips.find_shared_ids(passages_df, rows_per_task=25)
    assert_same_rows(
        shared_ids_df, run_sql(awkward, build_check_sql("shared_vehicle_ids"))
    )


def test_workbook_study_aggregates_each_file_separately(spark, dataset):
    passages = (
        probe_workbook_ingest(spark, dataset).toPandas().dropna(subset="arrived_at")
    )
    in_window = passages.arrived_at.dt.time.between(time(9, 30), time(10, 30))
    passages = passages[in_window & (passages.status_code == 1305)]
    passages = passages.dropna(subset=SECTION_KEYS, how="all").sort_values("src_row")
    expected = []
    for key, group in passages.groupby(["src_file", passages.arrived_at.dt.date]):
        totals = group.vehicle_id.count(), group.vehicle_id.nunique(dropna=False)
        for section, first_passages in group.drop_duplicates(
            [*SECTION_KEYS, "vehicle_id"]
        ).groupby(SECTION_KEYS):
            travel_times = first_passages.travel_seconds.dropna()
            averages = (
                (travel_times.mean(), travel_times.median())
                if len(travel_times)
                else (None, None)
            )
            section_totals = (
                len(first_passages),
                first_passages.vehicle_id.count(),
                int(travel_times.sum()),
            )
            expected.append((*key, *section, *totals, *section_totals, *averages))
    assert_same_rows(jobs.workbook_travel_study(spark, dataset), expected)


def test_workbook_study_reports_requested_sections_in_order(spark, tmp_path, out):
    other_section_rows = [
        make_passage(9, "far", "C-D", TEN_AM),
        make_passage(9, "near", "X-A", TEN_AM),
    ]
    rows = make_morning_passages(0, [60, 61, 62, 63, 900]) + other_section_rows
    (tmp_path / "survey").write_bytes(make_passage_workbook(rows))
    options = {"spots": ["A"], "sections": [("C", "D"), ("A", "B")]}
    summary_df = jobs.workbook_travel_study(
        spark, "unread", out, f"{tmp_path}/survey", **options
    )
    assert tuples(summary_df, "from_spot", "day_vehicles", "vehicles") == [
        ("A", 6, 5),
        ("C", 6, 0),
    ]
    assert [row[1] for row in read_report(f"{out}/summary/src_file=survey")[1:]] == [
        "C",
        "A",
    ]
    for table in ("daily_counts", "box_statistics", "outliers"):
        assert len(read_report(f"{out}/{table}/src_file=survey")) == 2
