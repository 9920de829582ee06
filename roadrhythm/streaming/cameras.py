"""Micro-batch handlers for camera counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrhythm.functions.clock import slot_start
from roadrhythm.plans.intersection.volumes import (
    CAMERA_KEYS,
    attach_intersection,
    aggregate_camera_volumes,
)
from roadrhythm.sinks.store import Rollup, Store, Table

SESSION_GAP_MINUTES = 30

VOLUMES = Table(
    "movement_volumes",
    "intersection_id bigint, camera_id string, slot_start timestamp_ntz, go_volume bigint, "
    "left_volume bigint, log_rows bigint",
    partition_by="to_date(slot_start)",
    rollup=Rollup.summing(
        [*CAMERA_KEYS, "slot_start"], "go_volume", "left_volume", "log_rows"
    ),
)
# Partitioned by the last date on which a row could extend the session, so reads skip old sessions.
CAMERA_SESSIONS = Table(
    "camera_stretches",
    "camera_id string, first_ts timestamp_ntz, last_ts timestamp_ntz, log_rows bigint",
    partition_by=f"to_date(last_ts + INTERVAL {SESSION_GAP_MINUTES} MINUTES)",
)


def update_volumes(store: Store, camera_log: DataFrame, cameras: DataFrame) -> None:
    """Add a micro-batch to the stored half-hour volumes."""
    store.accumulate(
        VOLUMES, attach_intersection(aggregate_camera_volumes(camera_log), cameras)
    )


def update_sessions(store: Store, camera_log: DataFrame) -> None:
    """Create, extend and merge the stored sessions using a micro-batch's rows."""
    # Rows in one bucket are always less than the session gap apart, so they can be pre-aggregated.
    partial_sessions, metrics = store.workspace.save_and_measure(
        camera_log.filter(F.col("camera_id").isNotNull())
        .withColumn("bucket", slot_start("ts", SESSION_GAP_MINUTES))
        .groupBy("camera_id", "bucket")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("log_rows"),
        )
        .drop("bucket"),
        first_date=F.to_date(F.min("first_ts")).cast("string"),
    )
    if metrics["first_date"]:
        affected_dates = [
            day
            for day in store.partitions(CAMERA_SESSIONS)
            if day >= metrics["first_date"]
        ]
        sessions = merge_sessions(
            store.read(CAMERA_SESSIONS, affected_dates).unionByName(partial_sessions)
        )
        store.replace(CAMERA_SESSIONS, sessions, affected_dates)


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each camera's sessions that overlap or are less than the session gap apart."""
    camera_window = Window.partitionBy("camera_id").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        camera_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_ts") - previous_end >= timedelta(
        minutes=SESSION_GAP_MINUTES
    )
    return (
        sessions.withColumn("follows_silence", is_new_session)
        .withColumn("stretch", F.count_if("follows_silence").over(camera_window))
        .groupBy("camera_id", "stretch")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("log_rows").alias("log_rows"),
        )
        .drop("stretch")
    )
