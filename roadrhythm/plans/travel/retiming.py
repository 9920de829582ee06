"""Metrics for evaluating a signal retiming: section travel-time changes and end-to-end times."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrhythm.functions.clock import day_type
from roadrhythm.operators.joins import ROWS_PER_TASK, find_hot_keys, join_lookup
from roadrhythm.operators.quantiles import Histogram
from roadrhythm.operators.series import running_sums
from roadrhythm.plans.travel.study import (
    FILE_ORDER,
    REPORTED_STATUS,
    SECTION_KEYS,
    with_arrival,
)
from roadrhythm.plans.travel.trips import MAX_PAUSE, identified
from roadrhythm.scratch import materialize
from roadrhythm.session import bounded_tasks

_CORRIDOR_SECTION_KEYS = ("corridor_id", *SECTION_KEYS)
_ROUTE_KEYS = ("corridor_id", "route_order", "origin", "destination", "sections")
_DRIVING_ORDER = ("arrived_at", *SECTION_KEYS)


def compare_before_after(first_passages: DataFrame, change_date: date) -> DataFrame:
    """Compute before/after sample sizes, medians and a rank-sum test per corridor section.

    ``faster_share`` is the share of (before, after) pairs in which after is faster, with ties
    counted as half, and ``z`` is its tie-corrected z-score (Mann and Whitney 1947). Both are
    derived from counts per distinct travel time, which avoids a pairwise join.
    """
    is_before = F.col("date") < change_date
    counts = materialize(
        first_passages.filter(F.col("travel_seconds").isNotNull())
        .groupBy(*_CORRIDOR_SECTION_KEYS, "travel_seconds")
        .agg(
            F.count_if(is_before).alias("before"), F.count_if(~is_before).alias("after")
        )
    )
    before = F.col("before").cast("double")
    after = F.col("after").cast("double")
    faster_count = (
        F.sum(after).over(
            Window.partitionBy(*_CORRIDOR_SECTION_KEYS).orderBy("travel_seconds")
        )
        - after / 2
    )
    sample_size = F.sum(before + after)
    pair_count = F.sum(before) * F.sum(after)
    tie_term = F.sum((before + after) ** 3) - sample_size
    variance = (
        pair_count
        / 12
        * (sample_size + 1 - F.try_divide(tie_term, sample_size * (sample_size - 1)))
    )
    z_score = F.when(
        F.count("*") > 1, F.try_divide(F.sum("wins") - pair_count / 2, F.sqrt(variance))
    )
    comparison = (
        counts.withColumn("wins", before * faster_count)
        .groupBy(*_CORRIDOR_SECTION_KEYS)
        .agg(
            F.sum("before").alias("n_before"),
            F.sum("after").alias("n_after"),
            F.try_divide(F.sum("wins"), pair_count).alias("faster_share"),
            z_score.alias("z"),
        )
    )
    for period in ("before", "after"):
        period_counts = counts.withColumnRenamed(period, "rows").filter("rows > 0")
        medians = Histogram(_CORRIDOR_SECTION_KEYS, "travel_seconds").medians(
            period_counts, f"median_{period}"
        )
        comparison = comparison.join(medians, list(_CORRIDOR_SECTION_KEYS), "left")
    period_cols = ["n_before", "n_after", "median_before", "median_after"]
    return comparison.select(*_CORRIDOR_SECTION_KEYS, *period_cols, "faster_share", "z")


def build_route_steps(sections: DataFrame) -> DataFrame:
    """Assign each listed section a route and a zero-based ``step`` within that route.

    A route continues while each section starts where the previous one ended and is not its reverse.
    """
    corridor_window = Window.partitionBy("corridor_id").orderBy("section_order")
    is_connected = F.col("from_spot") == F.lag("to_spot").over(corridor_window)
    is_reversal = F.col("to_spot") == F.lag("from_spot").over(corridor_window)
    route_start = F.when(is_connected & ~is_reversal, None).otherwise(
        F.col("section_order")
    )
    route_window = Window.partitionBy("corridor_id", "route_order")
    with_starts = sections.withColumn("opens", route_start)
    with_routes = with_starts.withColumn(
        "route_order", F.max("opens").over(corridor_window)
    )
    return with_routes.select(
        *_CORRIDOR_SECTION_KEYS,
        "route_order",
        F.min_by("from_spot", "section_order").over(route_window).alias("origin"),
        F.max_by("to_spot", "section_order").over(route_window).alias("destination"),
        F.count("*").over(route_window).alias("sections"),
        (F.row_number().over(route_window.orderBy("section_order")) - 1).alias("step"),
    )


def compute_route_travel_times(
    passages: DataFrame, sections: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute counts and travel times of uninterrupted full runs per route, day type and hour.

    Uses gaps and islands: a passage's position in its vehicle's history minus its route step is
    constant within a run, so one groupBy finds the runs for routes of any length. Time gaps are
    checked per passage beforehand, so each run needs only a count, a sum and an end time.
    """
    with bounded_tasks(passages.sparkSession, passages.count()) as num_partitions:
        hops = _number_hops(identified(passages), num_partitions, rows_per_task)
        within_max_pause = F.col("arrived_at") - F.col("arrived_before") <= MAX_PAUSE
        flagged_hops = hops.withColumn("follows", within_max_pause).drop(
            "arrived_before"
        )
        timed_hops = materialize(flagged_hops.filter(F.col("seconds").isNotNull()))
        runs = (
            join_lookup(
                timed_hops,
                build_route_steps(sections),
                SECTION_KEYS,
                ["vehicle_id", "position"],
            )
            .filter("step = 0 OR follows")
            .groupBy(*_ROUTE_KEYS, "vehicle_id", F.col("position") - F.col("step"))
            .agg(
                F.count("*").alias("driven"),
                F.max("arrived_at").alias("ended"),
                F.sum("seconds").alias("seconds"),
            )
            .filter("driven = sections")
            .withColumns({"day_type": day_type("ended"), "hour": F.hour("ended")})
        )
        histogram = Histogram(
            [*_ROUTE_KEYS[:2], "day_type", "hour", *_ROUTE_KEYS[2:]], "seconds"
        )
        return materialize(
            histogram.of(runs)
            .groupBy(*histogram.keys)
            .agg(
                histogram.count().alias("runs"),
                histogram.mean().alias("mean_seconds"),
                histogram.median().alias("median_seconds"),
            )
        )


def _number_hops(
    passages: DataFrame, num_partitions: int, rows_per_task: int
) -> DataFrame:
    """Deduplicate each vehicle's passages and add their ``position`` and previous arrival time.

    Scan tasks only forward rows, and all steps share one shuffle and one sort. Hot ids, with more
    than ``rows_per_task`` passages, are split across tasks instead, with the same result.
    """
    hot_keys = find_hot_keys(passages.groupBy("vehicle_id").count(), rows_per_task)
    hot_ids = [row.vehicle_id for row in hot_keys.collect()]
    is_hot = F.col("vehicle_id").isin(hot_ids)

    def add_position(hops: DataFrame, max_rows: int | None) -> DataFrame:
        return running_sums(
            hops, "vehicle_id", _DRIVING_ORDER, max_rows, position=F.lit(1)
        )

    unskewed_passages = _select_passage_fields(passages.filter(~is_hot)).repartition(
        num_partitions, "vehicle_id"
    )
    previous_arrival = F.lag("arrived_at").over(
        Window.partitionBy("vehicle_id").orderBy(*_DRIVING_ORDER)
    )
    unskewed_hops = add_position(
        _deduplicate_passages(unskewed_passages), None
    ).withColumn("arrived_before", previous_arrival)
    if not hot_ids:
        return unskewed_hops
    skewed_passages = materialize(
        _deduplicate_passages(_select_passage_fields(passages.filter(is_hot)))
    )
    skewed_hops = materialize(add_position(skewed_passages, rows_per_task))
    previous_hops = skewed_hops.selectExpr(
        "vehicle_id", "position + 1 position", "arrived_at arrived_before"
    )
    return unskewed_hops.unionByName(
        skewed_hops.join(previous_hops, ["vehicle_id", "position"], "left")
    )


def _select_passage_fields(passages: DataFrame) -> DataFrame:
    """Select the columns needed to find runs. ``seconds`` is null for ineligible passages."""
    is_timed = (F.col("status_code") == REPORTED_STATUS) & (F.col("travel_seconds") > 0)
    seconds = F.when(is_timed, F.col("travel_seconds")).alias("seconds")
    return with_arrival(passages).select(
        "vehicle_id", *_DRIVING_ORDER, *FILE_ORDER, seconds
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Deduplicate resent passages, keeping the first record in file order."""
    seconds = F.min_by("seconds", F.struct(*FILE_ORDER)).alias("seconds")
    return passages.groupBy("vehicle_id", *_DRIVING_ORDER).agg(seconds)
