"""Merge delivered changes into the camera master and area map lookup tables.

Both tables record the source file of each entry. File names sort in delivery order, so the
result does not depend on the order in which files are loaded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrhythm.functions.text import parse_integer
from roadrhythm.plans.area.profiles import get_memberships
from roadrhythm.plans.ingest.counts import QUARANTINE
from roadrhythm.plans.ingest.ledger import load_new_files
from roadrhythm.schemas import CSV_HEADERS
from roadrhythm.sinks.store import Store, Table
from roadrhythm.sources.deliveries import parse_fields
from roadrhythm.sources.inbox import Inbox

MAX_ID_DIGITS = 18

CAMERAS = Table(
    "camera_master", "camera_id string, intersection_id bigint, file_name string"
)
CAMERA_CHANGES = Table(
    "camera_changes",
    "camera_id string, intersection_id bigint, previous_intersection_id bigint, action string",
)
# Camera master lines contain device addresses and credentials, so only reject counts are stored.
REJECTED_CAMERA_LINES = Table(
    "rejected_lines", "file_name string, status string, lines bigint"
)

AREAS = Table("area_map", "area_id bigint, intersection_id bigint, file_name string")
AREA_CHANGES = Table(
    "area_changes",
    "area_id bigint, intersection_id bigint, action string, file_name string",
)
# Each merge appends the areas whose membership changed, with the file that caused the change.
CHANGED_AREAS = Table("changed_areas", "area_id bigint, file_name string")


def merge_cameras(store: Store, camera_master: DataFrame, inbox: Inbox) -> None:
    """Upsert the latest intersection for each camera. ``camera_master`` seeds an empty store."""

    def load(new_chunks: DataFrame) -> None:
        workspace = store.workspace
        stored = (
            store.read(CAMERAS)
            if store.has(CAMERAS.name)
            else _get_latest_entries(camera_master)
        )
        lines = workspace.save(
            _validate_lines(new_chunks, "camera_master", ["intersection_id"]).drop(
                "line"
            )
        )
        is_valid = F.col("status") == "ok"
        merged = workspace.save(
            _resolve_camera_changes(stored, lines.filter(is_valid).drop("status"))
        )
        rejects = lines.filter(~is_valid).groupBy("file_name", "status")
        store.replace(CAMERAS, merged)
        store.replace(CAMERA_CHANGES, merged)
        store.append(REJECTED_CAMERA_LINES, rejects.agg(F.count("*").alias("lines")))

    load_new_files(store, inbox, load)


def merge_areas(store: Store, area_map: DataFrame, inbox: Inbox) -> None:
    """Set each intersection's areas from its latest file. ``area_map`` seeds an empty store."""
    load_new_files(
        store, inbox, lambda new_chunks: apply_area_files(store, area_map, new_chunks)
    )


def apply_area_files(store: Store, area_map: DataFrame, chunks: DataFrame) -> DataFrame:
    """Apply files within the `merge_areas` transaction and return the new `CHANGED_AREAS` rows."""
    seed = get_memberships(area_map).withColumn("file_name", F.lit(None).cast("string"))
    stored = store.read(AREAS) if store.has(AREAS.name) else seed
    lines = store.workspace.save(
        _validate_lines(chunks, "area_map", ["intersection_id", "area_id"])
    )
    is_valid = F.col("status") == "ok"
    action = F.col("action")
    delivered = lines.filter(is_valid).select(stored.columns)
    changes = store.replace(AREA_CHANGES, _resolve_area_changes(stored, delivered))
    store.replace(AREAS, changes.filter(action != "removed"))
    store.append(QUARANTINE, lines.filter(~is_valid))
    changed_areas = (
        changes.filter(action != "kept").select("area_id", "file_name").distinct()
    )
    return store.append(CHANGED_AREAS, changed_areas)


def _validate_lines(
    chunks: DataFrame, feed: str, numeric_keys: Sequence[str]
) -> DataFrame:
    """Parse each line's two keys, setting ``status`` to 'bad_key' if either is empty or invalid."""
    keys = {
        key: (
            parse_integer(F.col(key), MAX_ID_DIGITS, signed=False)
            if key in numeric_keys
            else F.nullif(key, F.lit(""))
        )
        for key in CSV_HEADERS[feed].values()
    }
    has_null_key = F.greatest(*(F.col(key).isNull() for key in keys))
    status = F.coalesce("fault", F.when(has_null_key, "bad_key"), F.lit("ok"))
    return (
        parse_fields(chunks, feed)
        .withColumns(keys)
        .withColumn("status", status)
        .drop("fault")
    )


def _get_latest_entries(camera_master: DataFrame) -> DataFrame:
    order_cols = ["etl_date"] if "etl_date" in camera_master.columns else []
    latest = F.max(F.struct(*order_cols, "intersection_id"))["intersection_id"]
    return camera_master.groupBy("camera_id").agg(
        latest.alias("intersection_id"), F.lit(None).cast("string").alias("file_name")
    )


def _union_stored_and_delivered(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    existing = stored.withColumn("is_stored", F.lit(True))
    return existing.unionByName(delivered.withColumn("is_stored", F.lit(False)))


def _resolve_camera_changes(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    previous = F.max(F.when(F.col("is_stored"), F.col("intersection_id")))
    action = (
        F.when(~F.col("was_stored"), "inserted")
        .when(
            F.col("latest.intersection_id").eqNullSafe(F.col("previous")), "unchanged"
        )
        .otherwise("moved")
    )
    return (
        _union_stored_and_delivered(stored, delivered)
        .groupBy("camera_id")
        .agg(
            F.max(F.struct("file_name", "intersection_id")).alias("latest"),
            previous.alias("previous"),
            F.max("is_stored").alias("was_stored"),
        )
        .select(
            "camera_id",
            "latest.*",
            F.col("previous").alias("previous_intersection_id"),
            action.alias("action"),
        )
    )


def _resolve_area_changes(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    memberships = (
        _union_stored_and_delivered(stored, delivered)
        .groupBy("area_id", "intersection_id")
        .agg(
            F.max("file_name").alias("last_listed"),
            F.max("is_stored").alias("was_stored"),
        )
    )
    latest_files = memberships.groupBy("intersection_id").agg(
        F.max("last_listed").alias("file_name")
    )
    was_member = F.col("was_stored")
    is_member = F.col("last_listed").eqNullSafe(F.col("file_name"))
    action = (
        F.when(was_member & is_member, "kept")
        .when(was_member, "removed")
        .otherwise("added")
    )
    resolved = memberships.join(latest_files, "intersection_id").filter(
        was_member | is_member
    )
    return resolved.select(
        "area_id", "intersection_id", action.alias("action"), "file_name"
    )
