"""Clustering features for half-hour slots: per-channel traffic shares and scaled total volume."""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrhythm.functions.clock import DAY_TYPES, day_type
from roadrhythm.functions.counts import CHANNEL_MOVEMENTS
from roadrhythm.functions.curves import collect_sorted
from roadrhythm.functions.numbers import share
from roadrhythm.functions.text import concat_name
from roadrhythm.operators.series import MOVING_WINDOW_ROWS, minmax_scale
from roadrhythm.plans.intersection.volumes import (
    SLOT_KEYS,
    add_missing_camera_rows,
    attach_intersection,
    unpivot_movements,
    aggregate_camera_volumes,
    fill_gaps,
)
from roadrhythm.scratch import Workspace, materialize
from roadrhythm.session import get_task_count

# Each day type of an intersection is scaled and clustered independently.
GROUP_KEYS = ("intersection_id", "day_type")
# The slots of an intersection with up to this many cameras are processed in a single task.
MAX_TASK_CAMERAS = 32

# An imputed volume is a mean of at most 24 integers, so multiplying it by this gives an integer.
_COMMON_DENOMINATOR = float(math.lcm(*range(1, MOVING_WINDOW_ROWS + 1)))


def summarise_slots(filled: DataFrame) -> DataFrame:
    """Aggregate each slot into ``total``, ``legacy_total``, ``filled_channels`` and ``volumes``.

    ``volumes`` follows the channel order of `get_channel_names`; Spark prunes it unless the caller
    selects it. ``legacy_total`` omits the last camera's left turns, as older plans did. Totals
    are summed as scaled integers, so they do not depend on row order, and counts that cancel sum
    to exactly 0.
    """
    go, left = (
        F.rint(F.col(name) * _COMMON_DENOMINATOR)
        for name in ("go_volume", "left_volume")
    )
    total = F.sum(go + left)
    slots = filled.groupBy(*SLOT_KEYS).agg(
        (total / _COMMON_DENOMINATOR).alias("total"),
        ((total - F.max_by(left, "camera_number")) / _COMMON_DENOMINATOR).alias(
            "legacy_total"
        ),
        (F.count_if(F.col("source") != "observed") * 2).alias("filled_channels"),
        _collect_in_camera_order(F.array("go_volume", "left_volume")).alias("volumes"),
    )
    return slots.withColumn("day_type", day_type("slot_start"))


def filter_nonzero_slots(filled: DataFrame, legacy_total: bool = False) -> DataFrame:
    """Return the slots used for planning: those with a positive total."""
    total = F.col("legacy_total" if legacy_total else "total")
    slots = summarise_slots(filled).filter(total > 0)
    return slots.select(*SLOT_KEYS, "day_type", total.alias("total"), "volumes")


def build_planning_slots(
    log: DataFrame, cameras: DataFrame, legacy_total: bool = False
) -> DataFrame:
    """Build the `filter_nonzero_slots` result from the log and materialize it for downstream reuse.

    For a typical intersection, the per-slot and per-camera steps share one shuffle. One with more
    than `MAX_TASK_CAMERAS` cameras is shuffled at each step to keep it distributed across tasks.
    """
    is_wide = F.col("last_number") >= MAX_TASK_CAMERAS
    with Workspace(log.sparkSession) as workspace:
        cameras, metrics = workspace.save_and_measure(cameras, wide=F.count_if(is_wide))
        volumes = (
            workspace.save(aggregate_camera_volumes(log))
            if metrics["wide"]
            else aggregate_camera_volumes(log)
        )

        def build_slots(camera_volumes: DataFrame) -> DataFrame:
            return filter_nonzero_slots(
                fill_gaps(add_missing_camera_rows(camera_volumes)), legacy_total
            )

        regular_volumes = attach_intersection(volumes, cameras.filter(~is_wide))
        slots = build_slots(
            regular_volumes.repartition(
                get_task_count(log.sparkSession), "intersection_id"
            )
        )
        if metrics["wide"]:
            wide_volumes = attach_intersection(volumes, cameras.filter(is_wide))
            slots = slots.unionByName(build_slots(wide_volumes))
        return materialize(slots)


def select_day_types(slots: DataFrame, day_types: Collection[int]) -> DataFrame:
    """Filter slots to ``day_types``. Each is planned independently, so its plan is unaffected."""
    if unknown := sorted(set(day_types) - set(DAY_TYPES)):
        raise ValueError(f"Day types are {DAY_TYPES}, not {unknown}")
    return slots.filter(F.col("day_type").isin(list(day_types)))


def get_channel_names(cameras: DataFrame) -> DataFrame:
    """Return ``channels`` per intersection: '<camera>_GO' and '<camera>_LEFT' in camera order."""
    names = [
        concat_name(F.col("camera_id"), "_", F.lit(movement))
        for movement in CHANNEL_MOVEMENTS
    ]
    channels = _collect_in_camera_order(F.array(*names)).alias("channels")
    return cameras.groupBy("intersection_id").agg(channels)


def build_channel_features(filled: DataFrame) -> DataFrame:
    """Build long-format features: each channel's ``share`` and its slot's ``scaled_total``."""
    totals = minmax_scale(
        filter_nonzero_slots(filled).drop("volumes"), GROUP_KEYS, "total"
    )
    channels = unpivot_movements(filled.drop("source").join(totals, list(SLOT_KEYS)))
    return channels.withColumn("share", share(F.col("volume"), F.col("total")))


def slot_points(slots: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Add ``vector``: channel shares, then the total min-max scaled per group or by ``ranges``."""
    shares = F.transform("volumes", lambda volume: volume / F.col("total"))
    scaled = minmax_scale(slots, GROUP_KEYS, "total", ranges)
    return scaled.withColumn("vector", F.concat(shares, F.array("scaled_total")))


def _collect_in_camera_order(camera_values: Column) -> Column:
    return F.flatten(collect_sorted(camera_values, "camera_number"))
