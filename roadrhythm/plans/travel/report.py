"""Tables for the corridor travel-time report. Statistics include extreme travel times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrhythm.operators.joins import join_lookup
from roadrhythm.operators.quantiles import Histogram
from roadrhythm.plans.travel.study import (
    CORRIDOR_DAY_KEYS,
    FILE_ORDER,
    SECTION_KEYS,
    SECTION_DAY_KEYS,
)

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers (Tukey 1977).
WHISKER_IQR_FACTOR = 1.5

_TRAVEL_TIME_HISTOGRAM = Histogram(SECTION_DAY_KEYS, "travel_seconds")


def daily_counts(corridor_passages: DataFrame) -> DataFrame:
    """Count ``passages`` with a vehicle id and distinct ``vehicles`` per corridor and date.

    All passages with a null id together count as one additional vehicle.
    """
    non_null_count = F.count("vehicle_id").alias("n")
    per_vehicle = corridor_passages.groupBy(*CORRIDOR_DAY_KEYS, "vehicle_id").agg(
        non_null_count
    )
    return per_vehicle.groupBy(*CORRIDOR_DAY_KEYS).agg(
        F.sum("n").alias("passages"), F.count("*").alias("vehicles")
    )


def build_time_histogram(first_passages: DataFrame) -> DataFrame:
    """Build the travel-time histogram per section and date, from which all statistics derive."""
    return _TRAVEL_TIME_HISTOGRAM.of(
        first_passages, F.count("vehicle_id").alias("identified")
    )


def compute_section_statistics(histogram: DataFrame) -> DataFrame:
    """Compute counts and travel-time statistics for the sections that have passages."""
    return histogram.groupBy(*SECTION_DAY_KEYS).agg(
        F.sum("rows").alias("vehicles"),
        F.sum("identified").alias("passages"),
        _TRAVEL_TIME_HISTOGRAM.sum().alias("sum_seconds"),
        _TRAVEL_TIME_HISTOGRAM.mean().alias("mean_seconds"),
        _TRAVEL_TIME_HISTOGRAM.median().alias("median_seconds"),
    )


def summarise_sections(
    histogram: DataFrame, corridor_days: DataFrame, sections: DataFrame
) -> DataFrame:
    """Summarise counts and travel times for every listed section on each of its corridor's dates.

    Sections with no passages are included, with zero counts and null averages.
    """
    unique_sections = sections.groupBy("corridor_id", *SECTION_KEYS).agg(
        F.min("section_order").alias("section_order")
    )
    section_days = join_lookup(
        unique_sections, corridor_days, ["corridor_id"], SECTION_KEYS
    )
    summary = section_days.join(
        compute_section_statistics(histogram), list(SECTION_DAY_KEYS), "left"
    )
    return summary.fillna(0, ["vehicles", "passages", "sum_seconds"])


def box_statistics(
    histogram: DataFrame, iqr_factor: float = WHISKER_IQR_FACTOR
) -> DataFrame:
    """Compute box-plot statistics. Whiskers extend to the most extreme values within the fences."""
    window = Window.partitionBy(*SECTION_DAY_KEYS)
    quartiles = {
        "q1": _TRAVEL_TIME_HISTOGRAM.quantile(0.25, window),
        "q3": _TRAVEL_TIME_HISTOGRAM.quantile(0.75, window),
    }
    travel_time = F.col("travel_seconds")
    low_fence, high_fence = _fences(iqr_factor)
    min_inlier = F.min(F.when(travel_time >= low_fence, travel_time))
    max_inlier = F.max(F.when(travel_time <= high_fence, travel_time))
    return (
        histogram.filter(travel_time.isNotNull())
        .withColumns(quartiles)
        .groupBy(*SECTION_DAY_KEYS)
        .agg(
            _TRAVEL_TIME_HISTOGRAM.count().alias("n"),
            _TRAVEL_TIME_HISTOGRAM.mean().alias("mean"),
            F.min("q1").alias("q1"),
            _TRAVEL_TIME_HISTOGRAM.median().alias("median"),
            F.min("q3").alias("q3"),
            F.least(min_inlier, F.min("q1")).alias("whisker_low"),
            F.greatest(max_inlier, F.min("q3")).alias("whisker_high"),
        )
    )


def find_outliers(
    first_passages: DataFrame,
    box_stats: DataFrame,
    iqr_factor: float = WHISKER_IQR_FACTOR,
) -> DataFrame:
    """Return passages outside their Tukey fences, with the ``side`` and the ``fence`` crossed."""
    travel_time = F.col("travel_seconds")
    low_fence, high_fence = _fences(iqr_factor)
    is_low = travel_time < low_fence
    with_quartiles = join_lookup(
        first_passages,
        box_stats.select(*SECTION_DAY_KEYS, "q1", "q3"),
        SECTION_DAY_KEYS,
        FILE_ORDER,
    )
    return with_quartiles.filter(is_low | (travel_time > high_fence)).select(
        "corridor_id",
        *FILE_ORDER,
        "date",
        *SECTION_KEYS,
        "vehicle_id",
        travel_time,
        F.when(is_low, "low").otherwise("high").alias("side"),
        F.when(is_low, low_fence).otherwise(high_fence).alias("fence"),
    )


def find_unlisted_pairs(
    passages: DataFrame, spots: DataFrame, sections: DataFrame
) -> DataFrame:
    """Find reader pairs that have an endpoint in a corridor but are not among its sections."""
    join_keys = ["corridor_id", *SECTION_KEYS]
    reversed_sections = sections.selectExpr(
        "corridor_id",
        "to_spot AS from_spot",
        "from_spot AS to_spot",
        "true AS reverse_listed",
    )
    return (
        passages.filter("from_spot IS NOT NULL AND to_spot IS NOT NULL")
        .groupBy(*SECTION_KEYS)
        .agg(F.count("*").alias("passages"), F.count_distinct("date").alias("dates"))
        .withColumn("spot", F.explode(F.array(*SECTION_KEYS)))
        .join(spots.distinct(), "spot")
        .groupBy(*join_keys, "passages", "dates")
        .agg((F.count("*") == len(SECTION_KEYS)).alias("both_listed"))
        .join(sections, join_keys, "left_anti")
        .join(reversed_sections.distinct(), join_keys, "left")
        .fillna({"reverse_listed": False})
    )


def _fences(iqr_factor: float) -> tuple[Column, Column]:
    margin = (F.col("q3") - F.col("q1")) * iqr_factor
    return F.col("q1") - margin, F.col("q3") + margin
