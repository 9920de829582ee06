"""Camera feed quality metrics, outage detection and imputation backtests."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrhythm.functions.clock import day_type, minute_of_day
from roadrhythm.functions.numbers import count_distinct_bitmask
from roadrhythm.operators.series import MovingWindow
from roadrhythm.plans.intersection.volumes import (
    SERIES_KEYS,
    unpivot_movements,
    fill_gaps,
)
from roadrhythm.schemas import COUNTERS

REPORT_MINUTES = 5
REPORTS_PER_DAY = 24 * 60 // REPORT_MINUTES
LATE_AFTER = timedelta(hours=2)


def compute_daily_quality(log: DataFrame) -> DataFrame:
    """Compute feed completeness and row counts for each fault type, per camera and date.

    Rows with a null camera or timestamp form their own groups, so every row is counted. Duplicates
    within a camera and timestamp are detected by a 64-bit hash to avoid shuffling the counters.
    """
    min_count = F.least(*COUNTERS)
    max_count = F.greatest(*COUNTERS)
    # xxhash64 skips nulls, so also hash a bitmask of their positions.
    null_mask_sql = " + ".join(
        f"if({name} IS NULL, {1 << bit}, 0)" for bit, name in enumerate(COUNTERS)
    )
    fault_conditions = {
        "null_rows": F.col("nulls") > 0,
        "negative_rows": min_count < 0,
        "zero_rows": min_count.isNull() | ((min_count == 0) & (max_count == 0)),
        "late_rows": F.col("loaded_at") - F.col("ts") > LATE_AFTER,
    }
    interval_count = count_distinct_bitmask(F.col("interval"), REPORTS_PER_DAY)
    return (
        log.withColumn("nulls", F.expr(null_mask_sql))
        .groupBy("camera_id", "ts", F.xxhash64("nulls", *COUNTERS))
        .agg(
            F.count("*").alias("copies"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in fault_conditions.items()
            ),
        )
        .withColumn(
            "interval", F.floor(minute_of_day("ts") / REPORT_MINUTES).cast("int")
        )
        .groupBy("camera_id", F.to_date("ts").alias("date"))
        .agg(
            F.sum("copies").alias("log_rows"),
            interval_count.alias("intervals"),
            (interval_count / REPORTS_PER_DAY).alias("completeness"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            *(F.sum(name).alias(name) for name in fault_conditions),
        )
    )


def find_outages(dense_volumes: DataFrame) -> DataFrame:
    """Find runs of consecutive slots where a camera has no data but its intersection reported."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("slot_start")
    is_observed = F.col("source") == "observed"
    window_columns = {
        # Gaps and islands: the running report count is constant within an outage, so identifies it.
        "reports_before": F.count_if(is_observed).over(series_window),
        "is_last": F.lead("slot_start").over(series_window).isNull(),
    }
    return (
        fill_gaps(dense_volumes)
        .withColumns(window_columns)
        .filter(~is_observed)
        .groupBy(*SERIES_KEYS, "reports_before")
        .agg(
            F.min("slot_start").alias("first_slot"),
            F.max("slot_start").alias("last_slot"),
            F.count("*").alias("slots"),
            F.count_if(F.col("source") == "zero").alias("zero_filled"),
            F.max("is_last").alias("ongoing"),
        )
        .drop("reports_before")
    )


def backtest_fills(dense_volumes: DataFrame) -> DataFrame:
    """Compute the leave-one-out mean absolute error of two imputation methods per channel.

    The methods are the moving average and the mean for the same time of day and day type.
    """
    channel_keys = [*SERIES_KEYS, "movement"]
    volume = F.col("volume")

    def leave_one_out_mean(total: Column, count: Column) -> Column:
        return F.try_divide(total - volume, count - 1)

    moving_window = MovingWindow(channel_keys, "slot_start")
    profile_window = Window.partitionBy(
        *channel_keys, day_type("slot_start"), minute_of_day("slot_start")
    )
    profile_mean = leave_one_out_mean(
        F.sum(volume).over(profile_window), F.count(volume).over(profile_window)
    )
    return (
        unpivot_movements(dense_volumes)
        .withColumn(
            "moving",
            leave_one_out_mean(
                moving_window.sum("volume"), moving_window.count("volume")
            ),
        )
        .withColumn("profile", profile_mean)
        .filter("moving IS NOT NULL AND profile IS NOT NULL")
        .groupBy(*channel_keys)
        .agg(
            F.count("*").alias("tested"),
            F.avg(volume).alias("mean_volume"),
            F.avg(F.abs(volume - F.col("moving"))).alias("moving_error"),
            F.avg(F.abs(volume - F.col("profile"))).alias("profile_error"),
        )
    )
