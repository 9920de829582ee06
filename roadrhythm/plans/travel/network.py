"""Travel-time analysis across the whole reader network and all hours of the day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrhythm.functions.clock import day_type
from roadrhythm.functions.curves import (
    collect_curve_array,
    curve_slot,
    day_type_and_hour,
)
from roadrhythm.functions.numbers import stable_sum
from roadrhythm.operators.clustering import KMEANS, cluster_small_groups
from roadrhythm.operators.pca import pca_by_group, score_points
from roadrhythm.operators.quantiles import Histogram
from roadrhythm.operators.routes import shortest_paths
from roadrhythm.plans.travel.study import SECTION_KEYS, filter_status, with_arrival
from roadrhythm.scratch import materialize

SECTION_HOUR_KEYS = (*SECTION_KEYS, "day_type", "hour")
SECTION_TIME_HISTOGRAM = Histogram(SECTION_KEYS, "travel_seconds")

CONGESTION_PERIODS = 4
# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 1_000
ESTIMATED_QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}

_HAS_SECTION = "from_spot IS NOT NULL AND to_spot IS NOT NULL"


def timed_passages(passages: DataFrame) -> DataFrame:
    """Keep reported passages with a section, a positive travel time and a valid arrival time."""
    valid_passages = (
        filter_status(passages).filter(_HAS_SECTION).filter(F.col("travel_seconds") > 0)
    )
    time_cols = {"day_type": day_type("date"), "hour": F.hour("arrived_at")}
    return with_arrival(valid_passages).withColumns(time_cols)


def compare_status_codes(passages: DataFrame) -> DataFrame:
    """Compute each status code's ``share`` of a section's passages, and its travel times."""
    histogram = Histogram((*SECTION_KEYS, "status_code"), "travel_seconds")
    section_total = F.sum("passages").over(Window.partitionBy(*SECTION_KEYS))
    return (
        histogram.of(passages.filter(_HAS_SECTION))
        .groupBy(*histogram.keys)
        .agg(
            F.sum("rows").alias("passages"),
            histogram.count().alias("timed"),
            histogram.mean().alias("mean_seconds"),
            histogram.median().alias("median_seconds"),
        )
        .withColumn("share", F.col("passages") / section_total)
        .select(
            *histogram.keys,
            "passages",
            "share",
            "timed",
            "mean_seconds",
            "median_seconds",
        )
    )


def build_time_of_day_profile(passages: DataFrame) -> DataFrame:
    """Compute travel-time statistics per section, day type and hour.

    ``slowdown`` is the ratio of the hourly median to the section's overall median.
    """
    histogram = Histogram(SECTION_HOUR_KEYS, "travel_seconds")
    # Matches the histogram's aggregation, so Spark reuses the shuffle and scans only once.
    counts = passages.groupBy(*SECTION_HOUR_KEYS, "travel_seconds").agg(
        F.count("*").alias("rows")
    )
    return (
        histogram.of(passages)
        .groupBy(*SECTION_HOUR_KEYS)
        .agg(
            histogram.count().alias("n"),
            histogram.mean().alias("mean_seconds"),
            histogram.median().alias("median_seconds"),
            histogram.quantile(0.95).alias("p95_seconds"),
        )
        .join(
            SECTION_TIME_HISTOGRAM.medians(counts, "usual_seconds"), list(SECTION_KEYS)
        )
        .withColumn("slowdown", F.col("median_seconds") / F.col("usual_seconds"))
        .drop("usual_seconds")
    )


def rank_section_delays(passages: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each date's ``top_n`` sections by total delay relative to the section median."""
    counts = passages.groupBy(*SECTION_KEYS, "date", "travel_seconds").agg(
        F.count("*").alias("rows")
    )
    delay = F.greatest(F.col("travel_seconds") - F.col("usual_seconds"), F.lit(0.0))
    rank_window = Window.partitionBy("date").orderBy(
        F.desc("delay_seconds"), *SECTION_KEYS
    )
    return (
        counts.join(
            SECTION_TIME_HISTOGRAM.medians(counts, "usual_seconds"), list(SECTION_KEYS)
        )
        .groupBy("date", *SECTION_KEYS, "usual_seconds")
        .agg(
            F.sum("rows").alias("passages"),
            F.sum(delay * F.col("rows")).alias("delay_seconds"),
        )
        # Spark applies the top-N limit within each task before shuffling for this window.
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .select(
            "date", "rank", *SECTION_KEYS, "passages", "usual_seconds", "delay_seconds"
        )
    )


def estimate_quantiles(passages: DataFrame) -> DataFrame:
    """Estimate travel-time quantiles per section and day type in one pass with bounded memory."""
    estimates = F.percentile_approx(
        "travel_seconds", list(ESTIMATED_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = {
        name: F.col("estimates")[index]
        for index, name in enumerate(ESTIMATED_QUANTILES)
    }
    return (
        passages.groupBy(*SECTION_KEYS, "day_type")
        .agg(
            F.count("*").alias("n"),
            F.min("travel_seconds").alias("min_seconds"),
            F.max("travel_seconds").alias("max_seconds"),
            estimates.alias("estimates"),
        )
        .withColumns(quantile_cols)
        .drop("estimates")
    )


def find_routes_from_hub(passages: DataFrame) -> DataFrame:
    """Find the shortest paths from the busiest reader, weighted by median section travel time."""
    edges = materialize(
        SECTION_TIME_HISTOGRAM.of(passages)
        .groupBy(F.col("from_spot").alias("tail"), F.col("to_spot").alias("head"))
        .agg(
            SECTION_TIME_HISTOGRAM.median().alias("length"),
            SECTION_TIME_HISTOGRAM.count().alias("passages"),
        )
    )
    arrivals = edges.groupBy(F.col("head").alias("node")).agg(
        F.sum("passages").alias("passages")
    )
    hub = arrivals.orderBy(F.desc("passages"), "node").limit(1)
    routes = shortest_paths(edges, hub)
    return routes.selectExpr(
        "node AS spot", "cost AS seconds", "hops", "previous AS previous_spot"
    )


def cluster_congestion_periods(profile: DataFrame, sections: DataFrame) -> DataFrame:
    """Cluster each corridor's 72 hourly slots by section slowdown; missing slowdowns default to 1.

    Retaining all principal components reduces a corridor of any length to 72 low-dimensional
    vectors while preserving pairwise distances.
    """
    corridor_keys = ["corridor_id"]
    slot_keys = ["day_type", "hour"]
    curves = materialize(
        profile.groupBy(*SECTION_KEYS)
        .agg(collect_curve_array(curve_slot(), F.col("slowdown"), 1.0).alias("curve"))
        .join(
            sections.select(*corridor_keys, *SECTION_KEYS).distinct(),
            list(SECTION_KEYS),
        )
        .select(*corridor_keys, F.xxhash64(*SECTION_KEYS).alias("feature"), "curve")
    )
    mean_slowdowns = (
        curves.select(*corridor_keys, F.posexplode("curve").alias("slot", "slowdown"))
        .groupBy(*corridor_keys, *day_type_and_hour())
        .agg((stable_sum(F.col("slowdown")) / F.count("*")).alias("mean_slowdown"))
    )
    points = score_points(
        pca_by_group(curves, corridor_keys, variance=1.0), corridor_keys
    )
    clusters = cluster_small_groups(
        points, corridor_keys, slot_keys, [KMEANS], [CONGESTION_PERIODS]
    )
    return mean_slowdowns.join(
        clusters.select(*corridor_keys, *slot_keys, "period", "distance"),
        [*corridor_keys, *slot_keys],
    )
