"""Entry points for the streams.

Each consumes the files that have arrived since its last run, ``files_per_batch`` at a time, and
returns its up-to-date table. With ``poll_seconds`` it keeps running instead. The output folder is a
`Store`. Batch sizes, arrival order and restarts do not change any result.
"""

from pyspark.sql import DataFrame, SparkSession

from roadrhythm.plans.area.profiles import get_memberships
from roadrhythm.plans.intersection.volumes import select_cameras
from roadrhythm.plans.travel.network import timed_passages
from roadrhythm.plans.travel.study import filter_study_passages
from roadrhythm.scratch import resolve_output_dir
from roadrhythm.sinks.store import Store
from roadrhythm.sources.tables import Input, read_table, stream_table
from roadrhythm.sources.workbooks import stream_workbooks
from roadrhythm.streaming import cameras, detectors, passages
from roadrhythm.streaming.runner import run_stream


def stream_movement_volumes(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Keep each camera's half-hour straight and left-turn volumes current."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    listed = select_cameras(read_table(spark, input_dir, "camera_master"))
    log = stream_table(spark, input_dir, "camera_log", files_per_batch)
    run_stream(
        log,
        store,
        lambda batch: cameras.update_volumes(store, batch, listed),
        poll_seconds,
    )
    return store.read(cameras.VOLUMES)


def stream_camera_activity(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Keep each camera's unbroken stretches of reporting current, so that silences show at once."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    log = stream_table(spark, input_dir, "camera_log", files_per_batch).select(
        "camera_id", "ts"
    )
    run_stream(
        log, store, lambda batch: cameras.update_sessions(store, batch), poll_seconds
    )
    return store.read(cameras.CAMERA_SESSIONS)


def stream_area_hourly_volumes(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Keep each area's hourly traffic current, counting a resent reading once."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    members = get_memberships(read_table(spark, input_dir, "area_map"))
    readings = stream_table(spark, input_dir, "approach_volume", files_per_batch)
    run_stream(
        readings,
        store,
        lambda batch: detectors.update_area_hourly_volumes(store, batch, members),
        poll_seconds,
    )
    return store.read(detectors.AREA_HOURLY_VOLUMES)


def stream_volume_alerts(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Keep a list of the hours with over twice, or under half, an approach's typical traffic.

    The first run learns what is typical from everything before the latest week.
    """
    store = Store(spark, resolve_output_dir(spark, output_dir))
    if detectors.LIVE_FROM_KEY not in store.notes:
        detectors.build_typical_volumes(
            store, read_table(spark, input_dir, "approach_volume")
        )
    readings = stream_table(spark, input_dir, "approach_volume", files_per_batch)
    live = readings.filter(detectors.is_live(store))
    run_stream(
        live, store, lambda batch: detectors.update_alerts(store, batch), poll_seconds
    )
    return store.read(detectors.ALERTS).drop("readings")


def stream_first_passages(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Keep each vehicle's first study-hour passage per corridor, date and section current."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    spots = read_table(spark, input_dir, "corridor_spot")
    sections = read_table(spark, input_dir, "corridor_section")
    studied = filter_study_passages(
        stream_table(spark, input_dir, "probe_passage", files_per_batch)
    )
    run_stream(
        studied,
        store,
        lambda batch: passages.upsert_first_passages(store, batch, spots, sections),
        poll_seconds,
    )
    return store.read(passages.FIRST_PASSAGES).drop("arrived_at")


def stream_section_travel_times(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Keep every section's travel time over the last hour current, in half-hour steps."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    timed = timed_passages(
        stream_table(spark, input_dir, "probe_passage", files_per_batch)
    )
    timed = timed.select("from_spot", "to_spot", "arrived_at", "travel_seconds")
    run_stream(
        timed,
        store,
        lambda batch: passages.update_section_windows(store, batch),
        poll_seconds,
    )
    return store.read(passages.SECTION_WINDOWS).drop("sum_seconds")


def stream_workbook_counts(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    files_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Keep each corridor's daily passage and vehicle counts current as workbooks arrive."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    spots = read_table(spark, input_dir, "corridor_spot")
    files = stream_workbooks(spark, input_dir, files_dir, files_per_batch)
    run_stream(
        files,
        store,
        lambda batch: passages.update_corridor_counts(store, batch, spots),
        poll_seconds,
    )
    return store.read(passages.CORRIDOR_COUNTS)
