"""Demand trends and anomalies, used to detect distorted or stale plans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrhythm.functions.numbers import safe_divide
from roadrhythm.plans.area.profiles import (
    APPROACH_KEYS,
    APPROACH_HOUR_KEYS,
    sum_by_hour,
)


def rank_anomalous_days(hourly: DataFrame) -> DataFrame:
    """Rank each intersection's dates by their deviation from the median for the same day type."""
    # Each window partition has one row per date, so an exact median is cheap.
    median_volume = F.median("volume").over(Window.partitionBy(*APPROACH_HOUR_KEYS))
    abs_deviation = F.sum(F.abs(F.col("volume") - F.col("typical")))
    ranking = Window.partitionBy("intersection_id").orderBy(
        F.desc_nulls_last("deviation"), "date"
    )
    return (
        hourly.withColumn("typical", median_volume)
        .groupBy("intersection_id", "date", "day_type")
        .agg(
            F.count("*").alias("cells"),
            F.sum("volume").alias("volume"),
            F.sum("typical").alias("typical_volume"),
            safe_divide(abs_deviation, F.sum("typical")).alias("deviation"),
        )
        .withColumn("rank", F.row_number().over(ranking))
    )


def weekly_drift(hourly: DataFrame) -> DataFrame:
    """Compute week-over-week ``growth`` in volume and ``shift`` in its distribution.

    Only hours present in both weeks count, so an outage does not look like a change in demand.
    """
    hour_window = Window.partitionBy(*APPROACH_KEYS, "hour", F.weekday("date")).orderBy(
        "date"
    )
    week_keys = ["intersection_id", "week_start"]
    week_window = Window.partitionBy(*week_keys)
    current = F.col("volume")
    previous = F.col("previous_volume")
    current_share, previous_share = (
        safe_divide(v, F.sum(v).over(week_window)) for v in (current, previous)
    )
    return (
        hourly.withColumn("previous_volume", F.lag(current).over(hour_window))
        .withColumn("days_apart", F.datediff("date", F.lag("date").over(hour_window)))
        .filter(F.col("days_apart") == 7)
        .withColumn("week_start", F.date_sub("date", F.weekday("date")))
        .withColumn("moved", F.abs(current_share - previous_share))
        .groupBy(*week_keys)
        .agg(
            F.count("*").alias("cells"),
            F.sum(current).alias("volume"),
            F.sum(previous).alias("previous_volume"),
            safe_divide(F.sum(current), F.sum(previous)).alias("growth"),
            (F.sum("moved") / 2).alias("shift"),
        )
    )


def volume_rollup(readings: DataFrame, members: DataFrame) -> DataFrame:
    """Compute daily volume and busiest hour per member, per area and for the whole mapped network.

    A plain rollup would double-count shared intersections at the network level, so each
    intersection is instead joined to the distinct groups it belongs to.
    """
    groups = members.selectExpr(
        "intersection_id AS member",
        "stack(3, 'intersection', area_id, intersection_id, 'area', area_id, NULL, "
        "'network', NULL, NULL) AS (level, area_id, intersection_id)",
    ).distinct()
    group_keys = ["level", "date", "area_id", "intersection_id"]
    # Flag the first hour per intersection and date so that a sum can replace a distinct count.
    is_first_hour = F.col("hour") == F.min("hour").over(
        Window.partitionBy("member", "date")
    )
    return (
        sum_by_hour(readings, ["intersection_id"])
        .withColumnRenamed("intersection_id", "member")
        .withColumn("opens_date", is_first_hour)
        .join(groups, "member")
        .groupBy(*group_keys, "hour")
        .agg(
            F.sum("volume").alias("hour_volume"),
            F.count_if("opens_date").alias("opened"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("hour_volume").alias("volume"),
            F.sum("opened").alias("intersections"),
            F.min_by("hour", F.struct(-F.col("hour_volume"), "hour")).alias(
                "busiest_hour"
            ),
            F.max("hour_volume").alias("busiest_volume"),
        )
    )
