"""Sessionize each vehicle's consecutive, connected passages into trips."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadrhythm.functions.clock import day_type, parse_compact_stamp, slot_start
from roadrhythm.operators.joins import ROWS_PER_TASK, find_hot_keys
from roadrhythm.operators.quantiles import Histogram
from roadrhythm.operators.series import running_sums
from roadrhythm.plans.travel.study import FILE_ORDER, SECTION_KEYS, with_arrival
from roadrhythm.scratch import materialize
from roadrhythm.session import bounded_tasks

MAX_PAUSE = timedelta(seconds=1800)
ROUTE_KEYS = ("origin", "destination", "day_type")


def identified(passages: DataFrame) -> DataFrame:
    """Keep the passages whose vehicle id and both endpoints are non-null."""
    return passages.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in ("vehicle_id", *SECTION_KEYS))
    )


def sessionize_trips(
    passages: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the endpoints, times, ``hops`` and ``trip_seconds`` per vehicle and ``trip_no``.

    A trip continues while each passage starts where the previous one ended and arrives within 30
    minutes of it. Hot ids with more than ``rows_per_task`` passages, such as a default id shared by
    many devices, are sessionized per minute in parallel and then merged, with the same result.
    """
    passages = identified(passages)
    hot_keys = find_hot_keys(passages.groupBy("vehicle_id").count(), rows_per_task)
    if hot_keys.isEmpty():
        return _sessionize_unskewed(passages)
    unskewed = passages.join(F.broadcast(hot_keys), "vehicle_id", "left_anti")
    skewed = passages.join(F.broadcast(hot_keys), "vehicle_id", "left_semi")
    hops_by_minute = _to_single_hop_trips(with_arrival(skewed)).withColumn(
        "minute", slot_start("first_arrival", 1)
    )
    segments = materialize(_sessionize_hops(hops_by_minute, ["vehicle_id", "minute"]))
    return _sessionize_unskewed(unskewed).unionByName(_merge_split_trips(segments))


def build_od_matrix(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts, vehicle counts and durations per origin, destination and day type."""
    trips = materialize(
        trips.withColumn("day_type", day_type("first_arrival")).select(
            *ROUTE_KEYS, "vehicle_id", "hops", "trip_seconds"
        )
    )
    histogram = Histogram(ROUTE_KEYS, "trip_seconds")
    vehicle_counts = trips.groupBy(*ROUTE_KEYS).agg(
        F.count_distinct("vehicle_id").alias("vehicles")
    )
    departure_counts = trips.groupBy("origin", "day_type").agg(
        F.count("*").alias("departures")
    )
    return (
        histogram.of(trips, F.sum("hops").alias("hops"))
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.sum("rows").alias("trips"),
            (F.sum("hops") / F.sum("rows")).alias("mean_hops"),
            histogram.count().alias("timed_trips"),
            histogram.median().alias("median_seconds"),
        )
        .join(vehicle_counts, list(ROUTE_KEYS))
        .join(departure_counts, ["origin", "day_type"])
        .select(
            *ROUTE_KEYS,
            "trips",
            "vehicles",
            "mean_hops",
            "timed_trips",
            "median_seconds",
            (F.col("trips") / F.col("departures")).alias("origin_share"),
        )
    )


def find_shared_ids(
    passages: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Find ids with concurrent passages, with their ``peak`` concurrency and ``overlapping`` count.

    A sweep line over each id's departures and arrivals avoids pairwise comparisons, and all its
    steps share one shuffle. Hot ids, with more than ``rows_per_task`` passages, are processed per
    minute in parallel instead, with the same result.
    """
    timestamp_cols = {
        name: parse_compact_stamp(F.col(f"{name}_raw"))
        for name in ("departed", "arrived")
    }
    intervals = (
        identified(passages)
        .withColumns(timestamp_cols)
        .select("vehicle_id", *SECTION_KEYS, *timestamp_cols)
    )
    with bounded_tasks(passages.sparkSession, passages.count()) as num_partitions:
        hot_keys = find_hot_keys(intervals.groupBy("vehicle_id").count(), rows_per_task)
        unskewed = intervals.join(F.broadcast(hot_keys), "vehicle_id", "left_anti")
        shared_ids = _count_overlaps(
            _to_sweep_events(unskewed.repartition(num_partitions, "vehicle_id")), None
        )
        if not hot_keys.isEmpty():
            skewed_events = materialize(
                _to_sweep_events(
                    intervals.join(F.broadcast(hot_keys), "vehicle_id", "left_semi")
                )
                .groupBy("vehicle_id", "instant", "departs")
                .agg(F.sum("change").alias("change"))
            )
            shared_ids = shared_ids.unionByName(
                _count_overlaps(skewed_events, rows_per_task)
            )
        return materialize(shared_ids)


def _to_sweep_events(intervals: DataFrame) -> DataFrame:
    """Emit two events per distinct passage: a ``change`` of +1 at departure and -1 at arrival."""
    # Compare the timestamps here rather than in a filter so Spark does not parse them twice.
    events_expr = """inline(if(departed < arrived, array(
        named_struct('instant', departed, 'departs', true, 'change', 1L),
        named_struct('instant', arrived, 'departs', false, 'change', -1L)
    ), NULL))"""
    return intervals.distinct().selectExpr("vehicle_id", events_expr)


def _count_overlaps(events: DataFrame, rows_per_task: int | None) -> DataFrame:
    """Count overlaps per id with a sweep line. Arrivals sort before simultaneous departures."""
    sum_exprs = {
        "started": F.greatest("change", F.lit(0)),
        "under_way": F.col("change"),
    }
    running_totals = running_sums(
        events, "vehicle_id", ["instant", "departs"], rows_per_task, **sum_exprs
    )
    # Each span covers the events from one departure up to the next.
    spans = running_totals.groupBy("vehicle_id", "started").agg(
        F.min("instant").alias("since"),
        F.max("under_way").alias("most"),
        F.min("under_way").alias("fewest"),
    )
    is_non_overlapping = (F.col("most") == 1) & (F.col("fewest") == 0)
    return (
        spans.groupBy("vehicle_id")
        .agg(
            F.max("started").alias("passages"),
            (F.max("started") - F.count_if(is_non_overlapping)).alias("overlapping"),
            F.max("most").alias("peak"),
            F.min_by("since", F.struct(-F.col("most"), "since")).alias("peak_at"),
        )
        .filter("peak > 1")
    )


def _sessionize_unskewed(passages: DataFrame) -> DataFrame:
    """Sessionize passages that contain no hot ids, using one shuffle and one sort."""
    return _sessionize_hops(
        _to_single_hop_trips(with_arrival(passages).repartition("vehicle_id")),
        ["vehicle_id"],
    )


def _to_single_hop_trips(passages: DataFrame) -> DataFrame:
    """Convert passages to single-hop trips, keeping the first of any duplicates in file order."""
    seconds = F.min_by("travel_seconds", F.struct(*FILE_ORDER))
    return (
        passages.groupBy("vehicle_id", "arrived_at", *SECTION_KEYS)
        .agg(F.when(seconds > 0, seconds).alias("trip_seconds"))
        .selectExpr(
            "vehicle_id",
            "from_spot AS origin",
            "to_spot AS destination",
            "arrived_at AS first_arrival",
            "arrived_at AS last_arrival",
            "1L AS hops",
            "trip_seconds",
        )
    )


def _continuation_flag(window: WindowSpec) -> Column:
    """Return 1 if a segment continues the previous segment's trip, otherwise 0."""
    is_connected = F.lag("destination").over(window) == F.col("origin")
    pause = F.col("first_arrival") - F.lag("last_arrival").over(window)
    return F.when(is_connected & (pause <= MAX_PAUSE), 1).otherwise(0)


def _sessionize_hops(hops: DataFrame, keys: list[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_arrival", "origin", "destination")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    session_cols = {
        "continues": _continuation_flag(window),
        "position": F.row_number().over(window),
    }
    trip_no = F.col("position") - F.sum("continues").over(cumulative_window)
    return _aggregate_trip_segments(
        hops.withColumns(session_cols).withColumn("trip_no", trip_no), keys, "position"
    )


def _merge_split_trips(segments: DataFrame) -> DataFrame:
    """Merge trips split at minute boundaries. The window processes only one row per minute."""
    window = Window.partitionBy("vehicle_id").orderBy("minute")
    cumulative_trips = F.sum(F.col("pieces") - F.col("continues")).over(window)
    offsets = (
        segments.groupBy("vehicle_id", "minute")
        .agg(*_endpoint_aggregates("trip_no"), F.count("*").alias("pieces"))
        .withColumn("continues", _continuation_flag(window))
        .select(
            "vehicle_id", "minute", (cumulative_trips - F.col("pieces")).alias("offset")
        )
    )
    with_offsets = segments.join(offsets, ["vehicle_id", "minute"])
    renumbered = with_offsets.withColumn("trip_no", F.col("trip_no") + F.col("offset"))
    return _aggregate_trip_segments(renumbered, ["vehicle_id"], "minute")


def _aggregate_trip_segments(
    segments: DataFrame, keys: list[str], order: str
) -> DataFrame:
    is_fully_timed = F.count("trip_seconds") == F.count("*")
    return segments.groupBy(*keys, "trip_no").agg(
        *_endpoint_aggregates(order),
        F.sum("hops").alias("hops"),
        F.when(is_fully_timed, F.sum("trip_seconds")).alias("trip_seconds"),
    )


def _endpoint_aggregates(order: str) -> list[Column]:
    return [
        F.min_by("origin", order).alias("origin"),
        F.max_by("destination", order).alias("destination"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    ]
