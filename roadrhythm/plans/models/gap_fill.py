"""Impute a camera's missing volumes from the other cameras at its intersection.

The moving average spans twelve hours, so it smooths out peaks. This model instead estimates the
intersection's activity from its other cameras and multiplies it by the channel's typical volume
per unit of activity in that hour.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrhythm.functions.clock import day_type
from roadrhythm.functions.numbers import safe_divide
from roadrhythm.operators.series import MovingWindow
from roadrhythm.plans.intersection.volumes import SERIES_KEYS, SLOT_KEYS
from roadrhythm.sinks.store import Table

CHANNEL_KEYS = (*SERIES_KEYS, "movement")
FILLS = Table(
    "gap_fills",
    "intersection_id bigint, slot_start timestamp_ntz, camera_id string, movement string, "
    "predicted double",
)

# Hold out one in every eleven four-hour blocks per camera, staggered across neighbouring cameras.
BLOCK_HOURS = 4
BLOCK_CYCLE = 11


def mask_test_blocks(channels: DataFrame) -> DataFrame:
    """Simulate outages by moving ``volume`` to ``actual`` in the held-out blocks."""
    epoch_days = F.unix_date(F.to_date("slot_start"))
    block_index = epoch_days * (24 // BLOCK_HOURS) + F.floor(
        F.hour("slot_start") / BLOCK_HOURS
    )
    is_test = (F.col("camera_number") + block_index) % BLOCK_CYCLE == 0
    volume = F.col("volume")
    return channels.withColumns(
        {
            "actual": F.when(is_test, volume.cast("double")),
            "volume": F.when(~is_test, volume),
        }
    )


def predict_gaps(channels: DataFrame) -> DataFrame:
    """Return the rows with a null ``volume``, adding ``moving_fill`` and the model's ``predicted``.

    If no other camera reports traffic, fall back to the channel's median volume for that hour.
    Medians are computed per channel, so window partitions grow only with the date range.
    """
    valid_volume = F.when(F.col("volume") >= 0, F.col("volume"))
    moving_fill = MovingWindow(CHANNEL_KEYS, "slot_start").mean_or_zero("volume")
    # Round up to an integer so that sums across cameras do not depend on row order.
    level = F.when(
        valid_volume.isNotNull(),
        F.ceil(F.avg(valid_volume).over(Window.partitionBy(*CHANNEL_KEYS))),
    )
    activity = safe_divide(
        _sum_over_other_cameras(valid_volume), _sum_over_other_cameras(F.col("level"))
    )

    # The day-type median is more specific but has fewer samples, so it gets half the weight.
    response = F.col("response")
    hourly_response = (
        _channel_median(response, "hour", "day_type")
        + _channel_median(response, "hour")
    ) / 2
    neighbour_estimate = F.col("activity") * F.coalesce(
        hourly_response, _channel_median(response)
    )
    fallback = F.coalesce(
        _channel_median(valid_volume, "hour", "day_type"),
        _channel_median(valid_volume, "hour"),
        "moving_fill",
    )
    return (
        channels.withColumns({"moving_fill": moving_fill, "level": level})
        .withColumn("activity", F.nullif(activity, F.lit(0.0)))
        .withColumn("response", valid_volume / F.col("activity"))
        .withColumns({"day_type": day_type("slot_start"), "hour": F.hour("slot_start")})
        .repartition(*CHANNEL_KEYS)
        .withColumn(
            "predicted",
            F.greatest(F.coalesce(neighbour_estimate, fallback), F.lit(0.0)),
        )
        .filter(F.col("volume").isNull())
    )


def _sum_over_other_cameras(value: Column) -> Column:
    total = F.sum(F.coalesce(value, F.lit(0)))
    slot_window = Window.partitionBy(*SLOT_KEYS)
    camera_window = Window.partitionBy(*SLOT_KEYS, "camera_number")
    return total.over(slot_window) - total.over(camera_window)


def _channel_median(value: Column, *extra_keys: str) -> Column:
    return F.median(value).over(Window.partitionBy(*CHANNEL_KEYS, *extra_keys))
