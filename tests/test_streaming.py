"""Test that streams match batch results regardless of batching, arrival order and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadrhythm.plans.ingest.jobs import probe_workbook_ingest
from roadrhythm.plans.ingest.passages import QUARANTINED_WORKBOOKS
from roadrhythm.sinks.store import Store
from roadrhythm.sql_checks import build_check_sql
from roadrhythm.streaming import cameras, jobs
from roadrhythm.streaming.runner import LAST_BATCH_KEY
from tests.builders import (
    at,
    make_camera_log_row,
    make_passage,
    read_rows,
    write_parquet_file,
    write_tables,
)
from tests.compare import assert_same_rows, run_reference_query, run_sql, tuples

LOOKUP_TABLES = ("camera_master", "area_map", "corridor_spot", "corridor_section")


@pytest.fixture
def folder(awkward, tmp_path) -> str:
    """Create an input folder with lookup tables but no fact data."""
    return write_tables(
        tmp_path, **{name: read_rows(awkward, name) for name in LOOKUP_TABLES}
    )


@pytest.fixture
def deliver(tmp_path):
    """Return a function that appends rows to a fact table as a new Parquet file."""

    def append_file(table: str, rows: list) -> None:
        table_dir = tmp_path / f"{table}.parquet"
        write_parquet_file(
            table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table, rows
        )

    return append_file


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_movement_volumes, "camera_log"),
        (jobs.stream_camera_activity, "camera_log"),
        (jobs.stream_area_hourly_volumes, "approach_volume"),
        (jobs.stream_first_passages, "probe_passage"),
        (jobs.stream_section_travel_times, "probe_passage"),
    ],
)
def test_stream_matches_batch_with_out_of_order_data_and_restart(
    spark, awkward, folder, deliver, out, stop_at_commit, job, table
):
    rows = read_rows(awkward, table)
    random.Random(5).shuffle(rows)
    deliver(table, rows[0::3])
    deliver(table, rows[1::3])
    with stop_at_commit(2):
        job(spark, folder, out, files_per_batch=1)
    deliver(table, [])
    deliver(table, rows[2::3])
    result_df = job(spark, folder, out, files_per_batch=1)
    assert Store(spark, out).notes[LAST_BATCH_KEY] == 3
    assert_same_rows(result_df, run_sql(awkward, build_check_sql(job.__name__)))


def test_committed_batch_is_skipped_on_replay(
    spark, folder, deliver, out, stop_at_commit
):
    deliver("camera_log", [make_camera_log_row("a", at("2024-03-04 08:00"), 5)])
    with stop_at_commit(1, after=True):
        jobs.stream_movement_volumes(spark, folder, out)
    assert tuples(jobs.stream_movement_volumes(spark, folder, out), "go_volume") == [
        (5,)
    ]


def test_polling_stream_ingests_new_files_regardless_of_mtime(
    spark, folder, deliver, tmp_path, out
):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while Store(spark, out).notes.get(LAST_BATCH_KEY, -1) < batch_id:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    rows = [make_camera_log_row("a", at("2024-03-04 08:00"), 5)]
    old_file = tmp_path / "old.parquet"
    write_parquet_file(old_file, "camera_log", rows)
    os.utime(old_file, (10**9, 10**9))
    deliver("camera_log", rows)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_movement_volumes, spark, folder, out, poll_seconds=1
        )
        try:
            wait_for_batch(0)
            old_file.rename(tmp_path / "camera_log.parquet" / old_file.name)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert tuples(Store(spark, out).read(cameras.VOLUMES), "go_volume") == [(10,)]


def test_stream_reads_table_partitioned_by_load_date(spark, folder, tmp_path, out):
    for day in (4, 5):
        path = tmp_path / f"camera_log.parquet/load_date=2024-03-0{day}/0.parquet"
        write_parquet_file(
            path, "camera_log", [make_camera_log_row("a", at("2024-03-04 08:00"), day)]
        )
        volumes_df = jobs.stream_movement_volumes(spark, folder, out)
    assert tuples(volumes_df, "go_volume") == [(9,)]


def test_stream_rejects_existing_output_without_checkpoint(spark, awkward, out):
    store = Store(spark, out)
    with store.transaction():
        store.notes[LAST_BATCH_KEY] = 4
    with pytest.raises(RuntimeError, match="is gone"):
        jobs.stream_camera_activity(spark, awkward, out)


def test_late_row_merges_two_sessions_across_midnight(spark, folder, deliver, out):
    start_ts = at("2024-03-04 23:40")
    late_ts = at("2024-03-05 00:05")
    end_ts = at("2024-03-05 00:10")
    deliver(
        "camera_log",
        [make_camera_log_row("a", start_ts), make_camera_log_row("a", end_ts)],
    )
    initial_sessions = tuples(jobs.stream_camera_activity(spark, folder, out))
    assert initial_sessions == [("a", start_ts, start_ts, 1), ("a", end_ts, end_ts, 1)]
    deliver("camera_log", [make_camera_log_row("a", late_ts)])
    assert tuples(jobs.stream_camera_activity(spark, folder, out)) == [
        ("a", start_ts, end_ts, 3)
    ]


def test_alert_is_raised_retracted_and_raised_again(spark, folder, deliver, out):
    hour = at("2024-03-04 08:00")
    deliver("approach_volume", [(1, "N", at("2024-02-26 08:00"), 100)])
    for volume, expected in (
        (49, [(49, "low")]),
        (1, []),
        (150, []),
        (1, [(201, "high")]),
    ):
        deliver("approach_volume", [(1, "N", hour, volume)])
        assert (
            tuples(jobs.stream_volume_alerts(spark, folder, out), "volume", "kind")
            == expected
        )


def test_workbook_counts_are_exact_across_batches(
    spark, awkward, folder, tmp_path, out, stop_at_commit
):
    decoded_rows = probe_workbook_ingest(spark, awkward).toArrow().to_pylist()
    write_tables(tmp_path, probe_passage=decoded_rows)
    daily_groups = run_reference_query(folder, "corridor_passages").groupby(
        ["corridor_id", "date"]
    )
    expected = [
        (
            *key,
            group.vehicle_id.count(),
            group.vehicle_id.nunique(dropna=False),
            group.src_file.nunique(),
        )
        for key, group in daily_groups
    ]
    assert_same_rows(jobs.stream_workbook_counts(spark, awkward), expected)

    workbook_dir = tmp_path / "files"
    workbook_dir.mkdir()
    for workbook in read_rows(awkward, "probe_workbook"):
        (workbook_dir / workbook["file_name"]).write_bytes(workbook["content"])
    with stop_at_commit(2):
        jobs.stream_workbook_counts(
            spark, folder, out, str(workbook_dir), files_per_batch=2
        )
    assert_same_rows(
        jobs.stream_workbook_counts(spark, folder, out, str(workbook_dir)), expected
    )
    assert Store(spark, out).read(QUARANTINED_WORKBOOKS).count() == 4


@pytest.mark.parametrize(
    ("job", "table", "result_tables"),
    [
        (jobs.stream_movement_volumes, "camera_log", 1),
        (jobs.stream_area_hourly_volumes, "approach_volume", 2),
        (jobs.stream_volume_alerts, "approach_volume", 3),
        (jobs.stream_section_travel_times, "probe_passage", 1),
    ],
)
def test_write_amplification_is_bounded_across_hourly_batches(
    spark, folder, deliver, out, configure, job, table, result_tables
):
    configure("spark.sql.shuffle.partitions", 1)
    for hour in range(24):
        ts = at(f"2024-03-04 {hour:02}:00")
        readings = [(3, "N", ts - timedelta(days=7), 10), (3, "N", ts, 100)]
        rows_by_table = {
            "camera_log": [make_camera_log_row("a", ts, 5)],
            "probe_passage": [make_passage(1, "", "A-B", ts)],
        }
        deliver(table, rows_by_table.get(table, readings))
    result_df = job(spark, folder, out, files_per_batch=1)
    assert_same_rows(result_df, run_sql(folder, build_check_sql(job.__name__)))
    rows_written = sum(
        pq.read_metadata(path).num_rows for path in Path(out).rglob("*.parquet")
    )
    assert (
        result_df.count() >= 24 and rows_written < 2 * result_tables * result_df.count()
    )
