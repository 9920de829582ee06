"""Entry points for data-quality reports."""

from pyspark.sql import DataFrame, SparkSession

from roadrhythm.plans.area.profiles import get_memberships, sum_by_hour
from roadrhythm.plans.intersection.counts import compute_intersection_totals
from roadrhythm.plans.intersection.volumes import (
    CAMERA_KEYS,
    attach_camera_id,
    build_dense_volumes,
    read_camera_inputs,
)
from roadrhythm.plans.quality import consistency, feeds
from roadrhythm.sources.tables import Input, read_table


def camera_daily_quality(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Report each camera's daily completeness, duplicates, invalid counts and late-arriving rows."""
    return feeds.compute_daily_quality(read_table(spark, input_dir, "camera_log"))


def camera_outages(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Report each camera's outages and the number of slots zero-filled for lack of nearby data."""
    log, cameras = read_camera_inputs(spark, input_dir)
    outages = attach_camera_id(
        feeds.find_outages(build_dense_volumes(log, cameras)), cameras
    )
    return outages.select(
        *CAMERA_KEYS, "first_slot", "last_slot", "slots", "zero_filled", "ongoing"
    )


def imputation_backtest(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Compare the errors of moving-average and day-type profile imputation for each channel."""
    log, cameras = read_camera_inputs(spark, input_dir)
    return attach_camera_id(
        feeds.backtest_fills(build_dense_volumes(log, cameras)), cameras
    ).select(
        *CAMERA_KEYS,
        "movement",
        "tested",
        "mean_volume",
        "moving_error",
        "profile_error",
    )


def lookup_mismatches(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Report cameras and intersections that planning would drop, zero-fill or double-count."""
    camera_mismatches = consistency.find_mismatches(
        *read_camera_inputs(spark, input_dir),
        key="camera_id",
        issues=("unknown_camera", "silent_camera", "shared_camera"),
    )
    intersection_mismatches = consistency.find_mismatches(
        read_table(spark, input_dir, "approach_volume"),
        get_memberships(read_table(spark, input_dir, "area_map")),
        key="intersection_id",
        issues=("unmapped_intersection", "silent_intersection", "shared_intersection"),
    )
    return camera_mismatches.unionByName(intersection_mismatches)


def camera_approach_reconciliation(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Reconcile camera and detector volumes per intersection to find sensors that miscount."""
    camera_hours = compute_intersection_totals(
        *read_camera_inputs(spark, input_dir), minutes=60
    )
    readings = read_table(spark, input_dir, "approach_volume")
    return consistency.reconcile_counts(
        camera_hours, sum_by_hour(readings, ["intersection_id"])
    )
