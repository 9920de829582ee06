"""Aggregate detector readings into typical-day profiles for each approach and area.

An *approach* is one direction of one intersection. An area's *channels* are the approaches of its
member intersections, and its 72 *slots* are the hours of a weekday, a Saturday and a Sunday.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrhythm.functions.clock import day_type, slot_start
from roadrhythm.functions.curves import (
    collect_curve_array,
    collect_sorted,
    curve_slot,
    day_type_and_hour,
)
from roadrhythm.functions.numbers import share, stable_sum, sum_or_zero
from roadrhythm.functions.text import concat_name
from roadrhythm.operators.joins import join_lookup
from roadrhythm.operators.series import share_of_group_total
from roadrhythm.scratch import materialize

APPROACH_KEYS = ("intersection_id", "direction")
APPROACH_HOUR_KEYS = (*APPROACH_KEYS, "day_type", "hour")
AREA_KEYS = ("area_id",)


def get_memberships(area_map: DataFrame) -> DataFrame:
    """Return distinct ``(area_id, intersection_id)`` pairs. Areas may share an intersection."""
    valid_rows = area_map.filter("area_id IS NOT NULL AND intersection_id IS NOT NULL")
    return valid_rows.select("area_id", "intersection_id").distinct()


def attach_area(df: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add ``area_id``, dropping unmapped intersections and repeating shared ones for each area."""
    return df.join(memberships, "intersection_id")


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Drop readings with a null approach key or timestamp. Directions are not normalised."""
    return readings.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in (*APPROACH_KEYS, "ts"))
    )


def sum_by_hour(readings: DataFrame, keys: Sequence[str] = APPROACH_KEYS) -> DataFrame:
    """Aggregate ``volume`` and ``readings`` by ``keys`` and ``hour_start``, and add date parts.

    This is the only shuffle of raw readings. Null volumes count as 0; negatives are summed as is.
    """
    hour_start = F.col("hour_start")
    return (
        filter_valid_readings(readings)
        .withColumn("hour_start", slot_start("ts", 60))
        .groupBy(*keys, hour_start)
        .agg(sum_or_zero("volume").alias("volume"), F.count("*").alias("readings"))
        .withColumns(
            {
                "date": F.to_date(hour_start),
                "hour": F.hour(hour_start),
                "day_type": day_type(hour_start),
            }
        )
    )


def compute_hourly_profile(hourly_volumes: DataFrame) -> DataFrame:
    """Compute ``mean_volume`` per approach, day type and hour, using only ``dates`` with data."""
    return hourly_volumes.groupBy(*APPROACH_HOUR_KEYS).agg(
        F.count("*").alias("dates"), F.avg("volume").alias("mean_volume")
    )


def build_intersection_curves(hourly_volumes: DataFrame) -> DataFrame:
    """Sum all directions' profiles into one ``curve`` per intersection. Missing slots are 0."""
    return (
        compute_hourly_profile(hourly_volumes)
        .groupBy("intersection_id", curve_slot().alias("slot"))
        .agg(stable_sum(F.col("mean_volume")).alias("volume"))
        .groupBy("intersection_id")
        .agg(
            collect_curve_array(F.col("slot"), F.col("volume"), 0.0).alias("curve"),
            stable_sum(F.col("volume")).alias("curve_total"),
        )
    )


def build_approach_profiles(
    readings: DataFrame, holidays: Collection[date] = ()
) -> DataFrame:
    """Compute hourly profiles from raw readings, partitioned for `build_channel_curves`."""
    hourly_volumes = sum_by_hour(readings).withColumn(
        "day_type", day_type("date", holidays)
    )
    # An approach has only one row per calendar hour, so both aggregations can share one shuffle.
    return compute_hourly_profile(hourly_volumes.repartition(*APPROACH_KEYS))


def build_channel_curves(
    hourly_profile: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Materialize one row per area and channel with 72 mean ``volumes``. Missing slots are null.

    Larger areas add rows rather than widen them, so no later step has to load a whole area at once.
    """
    volumes = collect_curve_array(curve_slot(), F.col("mean_volume")).alias("volumes")
    return materialize(
        attach_area(hourly_profile.groupBy(*APPROACH_KEYS).agg(volumes), memberships)
    )


def compute_area_totals(channels: DataFrame) -> DataFrame:
    """Materialize one row per area with its 72 slot ``totals`` and their ``volume_shares``."""
    slot_totals = (
        channels.select(*AREA_KEYS, F.posexplode("volumes").alias("slot", "volume"))
        .groupBy(*AREA_KEYS, "slot")
        .agg(stable_sum(F.col("volume")).alias("total"))
        .withColumn("volume_share", share_of_group_total("total", AREA_KEYS))
    )
    return materialize(
        slot_totals.groupBy(*AREA_KEYS).agg(
            collect_sorted(F.col("total"), "slot").alias("totals"),
            collect_sorted(F.col("volume_share"), "slot").alias("volume_shares"),
        )
    )


def add_channel_shares(channels: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``shares``, the channel's fraction of each slot total (0 for missing or empty slots)."""
    joined = join_lookup(channels, totals, AREA_KEYS, APPROACH_KEYS)
    return joined.withColumn("shares", F.zip_with("volumes", "totals", share))


def build_feature_grid(shares: DataFrame) -> DataFrame:
    """Explode `add_channel_shares` output to long format, with all 72 slot rows per channel."""
    zipped = F.arrays_zip("volumes", "shares", "volume_shares")
    return shares.select(
        *AREA_KEYS, *APPROACH_KEYS, F.posexplode(zipped).alias("slot", "cell")
    ).select(
        *AREA_KEYS,
        *day_type_and_hour(),
        *APPROACH_KEYS,
        F.coalesce("cell.volumes", F.lit(0.0)).alias("mean_volume"),
        F.col("cell.shares").alias("share"),
        F.col("cell.volume_shares").alias("volume_share"),
    )


def get_channel_names(channels: DataFrame) -> DataFrame:
    """Return each area's ``channels`` as '<intersection>-<direction>' names, sorted by approach."""
    name = concat_name(F.col("intersection_id"), "-", F.col("direction"))
    return channels.groupBy(*AREA_KEYS).agg(
        collect_sorted(name, *APPROACH_KEYS).alias("channels")
    )


def pivot_slot_volumes(channels: DataFrame) -> DataFrame:
    """Pivot to one row per area and slot with data. ``volumes`` is in `get_channel_names` order."""
    volume = F.col("volume")
    return (
        channels.select(
            *AREA_KEYS, *APPROACH_KEYS, F.posexplode("volumes").alias("slot", "volume")
        )
        .groupBy(*AREA_KEYS, "slot")
        .agg(
            collect_sorted(F.coalesce(volume, F.lit(0.0)), *APPROACH_KEYS).alias(
                "volumes"
            ),
            stable_sum(volume).alias("total"),
            F.count(volume).alias("seen"),
        )
        .filter(F.col("seen") > 0)
        .select(*AREA_KEYS, *day_type_and_hour(), "volumes", "total")
    )
