"""Standard traffic count reports, computed from observed rows without gap filling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrhythm.functions.clock import day_type, minute_of_day
from roadrhythm.functions.curves import collect_curve_array
from roadrhythm.functions.numbers import safe_divide, share, sum_or_zero
from roadrhythm.plans.intersection.volumes import (
    CAMERA_KEYS,
    SLOT_KEYS,
    attach_intersection,
    aggregate_camera_volumes,
)
from roadrhythm.schemas import COUNTERS

_QUARTER_MINUTES = 15
_QUARTERS_PER_HOUR = 4
_QUARTERS_PER_DAY = 96


def compute_intersection_totals(
    log: DataFrame, cameras: DataFrame, minutes: int
) -> DataFrame:
    """Sum all vehicle counts into ``volume`` per ``intersection_id`` and ``slot_start``."""
    volumes = attach_intersection(aggregate_camera_volumes(log, minutes), cameras)
    total = F.sum(F.col("go_volume") + F.col("left_volume"))
    return volumes.groupBy(*SLOT_KEYS).agg(total.alias("volume"))


def compute_coverage(log: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return each registered intersection's sorted ``cameras``, slot stats and observed share."""
    registered = cameras.groupBy("intersection_id").agg(
        F.sort_array(F.collect_list("camera_id")).alias("cameras")
    )
    observed = (
        attach_intersection(aggregate_camera_volumes(log), cameras)
        .groupBy("intersection_id")
        .agg(
            F.count_distinct("slot_start").alias("slots"),
            F.min("slot_start").alias("first_slot"),
            F.max("slot_start").alias("last_slot"),
            F.count("*").alias("reports"),
        )
    )
    return (
        registered.join(observed, "intersection_id", "left")
        .withColumn(
            "observed_share", F.col("reports") / F.col("slots") / F.size("cameras")
        )
        .fillna({"slots": 0})
        .drop("reports")
    )


def count_by_vehicle_class(log: DataFrame, cameras: DataFrame) -> DataFrame:
    """Count vehicles per camera, day type, movement and class, keeping right turns separate."""

    def aggregate_counter(counter: str) -> Column:
        movement, vehicle_class = counter.upper().split("_")
        return F.struct(
            F.lit(movement).alias("movement"),
            F.lit(vehicle_class).alias("vehicle_class"),
            sum_or_zero(counter).alias("vehicles"),
            F.count(counter).alias("readings"),
        )

    # Aggregate the 18 counter columns before unpivoting them into rows.
    counter_totals = (
        log.filter(F.col("ts").isNotNull())
        .groupBy("camera_id", day_type("ts").alias("day_type"))
        .agg(F.array(*map(aggregate_counter, COUNTERS)).alias("tallies"))
    )
    return (
        attach_intersection(counter_totals, cameras)
        .withColumn("all_vehicles", _array_sum(F.col("tallies.vehicles")))
        .select(*CAMERA_KEYS, "day_type", "all_vehicles", F.inline("tallies"))
        .withColumn("share", share(F.col("vehicles"), F.col("all_vehicles")))
        .drop("all_vehicles")
    )


def find_peak_hours(log: DataFrame, cameras: DataFrame) -> DataFrame:
    """Find each date's peak hour (four consecutive quarter-hours) and its peak-hour factor."""
    quarter = F.floor(minute_of_day("slot_start") / _QUARTER_MINUTES).cast("int")
    daily = (
        compute_intersection_totals(log, cameras, _QUARTER_MINUTES)
        .groupBy("intersection_id", F.to_date("slot_start").alias("date"))
        .agg(
            F.sum("volume").alias("day_volume"),
            collect_curve_array(quarter, F.col("volume"), 0, _QUARTERS_PER_DAY).alias(
                "quarters"
            ),
        )
    )

    def summarise_hour(start: Column) -> Column:
        quarters = F.slice("quarters", start + 1, _QUARTERS_PER_HOUR)
        return F.struct(
            _array_sum(quarters).alias("volume"),
            (-start).alias("earliness"),
            F.array_max(quarters).alias("top_quarter"),
        )

    starts = F.sequence(F.lit(0), F.lit(_QUARTERS_PER_DAY - _QUARTERS_PER_HOUR))
    since_midnight = F.make_dt_interval(
        mins=-F.col("peak.earliness") * _QUARTER_MINUTES
    )
    peak_flow_rate = F.col("peak.top_quarter") * _QUARTERS_PER_HOUR
    return daily.withColumn(
        "peak", F.array_max(F.transform(starts, summarise_hour))
    ).select(
        "intersection_id",
        "date",
        "day_volume",
        (F.col("date").cast("timestamp_ntz") + since_midnight).alias("peak_start"),
        F.col("peak.volume").alias("peak_volume"),
        safe_divide(F.col("peak.volume"), peak_flow_rate).alias("peak_factor"),
    )


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("bigint"), lambda total, count: total + count
    )
