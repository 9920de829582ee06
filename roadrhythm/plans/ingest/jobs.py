"""Entry points for the ingestion jobs.

Files are read from ``files_dir`` if given, otherwise from the input directory's ``csv_delivery``
or ``probe_workbook`` table. The output directory is a `Store`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrhythm.functions.counts import go_volume, left_volume
from roadrhythm.plans.ingest import counts, incremental, lookups, passages
from roadrhythm.scratch import resolve_output_dir
from roadrhythm.session import bounded_tasks
from roadrhythm.sinks.store import Store
from roadrhythm.sources.deliveries import find_deliveries
from roadrhythm.sources.tables import Input, find_table, read_table
from roadrhythm.sources.workbooks import find_workbooks, read_workbooks


def camera_log_ingest(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load camera-count CSV files, quarantine invalid lines and return each line's status."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    inbox = find_deliveries(spark, input_dir, "camera_log", files_dir)
    counts.load_lines(store, inbox, counts.check_camera_lines, counts.CAMERA_LOG)
    is_valid = F.col("status") == "ok"
    return counts.read_loaded_lines(store, counts.CAMERA_LOG).select(
        "file_name",
        "status",
        "camera_id",
        "ts",
        F.when(is_valid, go_volume()).alias("go_volume"),
        F.when(is_valid, left_volume()).alias("left_volume"),
    )


def approach_volume_ingest(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load approach-volume CSV files, quarantine invalid lines and return each line's status."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    inbox = find_deliveries(spark, input_dir, "approach_volume", files_dir)
    counts.load_lines(store, inbox, counts.check_approach_lines, counts.APPROACH_VOLUME)
    lines = counts.read_loaded_lines(store, counts.APPROACH_VOLUME)
    return lines.select(
        "file_name", "status", "intersection_id", "direction", "ts", "volume"
    )


def probe_workbook_ingest(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Parse probe reader workbooks into a single passage table, recording file and row order."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    passages.load_workbooks(store, find_workbooks(spark, input_dir, files_dir))
    stored_passages = store.read(passages.PASSAGES)
    measure_columns = ["travel_seconds", "status_code"]
    return stored_passages.select(
        *stored_passages.drop(*measure_columns).columns, *measure_columns
    )


def probe_workbook_audit(
    spark: SparkSession, input_dir: Input, files_dir: str | None = None
) -> DataFrame:
    """Audit workbooks for validity, time coverage and duplicates before reporting on them."""
    return passages.audit_workbooks(read_workbooks(spark, input_dir, files_dir))


def probe_passage_validation(
    spark: SparkSession, input_dir: Input, output_dir: str | None = None
) -> DataFrame:
    """Split the passage archive into valid and quarantined rows. Return status counts per file."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    archive = read_table(spark, input_dir, "probe_passage")
    with bounded_tasks(spark, archive.count()):
        passages.split_passages(store, passages.validate_passages(archive))
    return passages.count_verdicts_by_file(store)


def camera_log_upsert(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Upsert new and corrected counts into the log, keeping one row per camera and timestamp."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    if not store.has(counts.CURRENT_LOG.name):
        counts.initialize_current_log(store, read_table(spark, input_dir, "camera_log"))
    counts.merge_into_current_log(
        store, find_deliveries(spark, input_dir, "camera_log", files_dir)
    )
    logged_rows = F.col("logged_rows")
    delivered_rows = F.col("delivered_rows")
    action = (
        F.when(logged_rows == 0, "inserted")
        .when(delivered_rows == 0, "kept")
        .otherwise("updated")
    )
    return store.read(counts.CURRENT_LOG).select(
        "camera_id",
        "ts",
        go_volume().alias("go_volume"),
        left_volume().alias("left_volume"),
        (logged_rows + delivered_rows).alias("versions"),
        action.alias("action"),
    )


def camera_master_upsert(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Upsert camera master files into the lookup, excluding device secrets. Return the changes."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    inbox = find_deliveries(spark, input_dir, "camera_master", files_dir)
    lookups.merge_cameras(store, read_table(spark, input_dir, "camera_master"), inbox)
    return store.read(lookups.CAMERA_CHANGES)


def area_map_merge(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Merge membership files into the area lookup and record which areas need replanning."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    inbox = find_deliveries(spark, input_dir, "area_map", files_dir)
    lookups.merge_areas(store, read_table(spark, input_dir, "area_map"), inbox)
    return store.read(lookups.AREA_CHANGES)


def movement_volumes_incremental(
    spark: SparkSession, input_dir: Input, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update stored half-hour volumes, adding late rows to their event-time slot."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    incremental.update_half_hours(store, find_table(spark, input_dir, "camera_log"))
    return store.read(incremental.HALF_HOURS).drop("load_dates")


def typical_profile_incremental(
    spark: SparkSession, input_dir: Input, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each approach's stored typical-day profile from pending deliveries."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    incremental.update_profile(store, find_table(spark, input_dir, "approach_volume"))
    return incremental.read_profile(store)
