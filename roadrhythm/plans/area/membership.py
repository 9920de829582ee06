"""Area membership diagnostics: data coverage, member fit and overlap between areas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrhythm.functions.curves import CURVE_SLOTS, collect_sorted
from roadrhythm.functions.numbers import stable_sum, sum_or_zero
from roadrhythm.operators.components import connected_components
from roadrhythm.operators.joins import join_lookup
from roadrhythm.operators.labellings import rand_index
from roadrhythm.operators.vectors import dot_product, vector_sum
from roadrhythm.plans.area.profiles import (
    APPROACH_KEYS,
    AREA_KEYS,
    attach_area,
    filter_valid_readings,
)
from roadrhythm.scratch import materialize

# Curves with a smaller range are treated as constant, so their correlation is undefined.
_FLAT_RANGE_TOLERANCE = 1e-6


def describe_members(
    members: DataFrame, readings: DataFrame, cameras: DataFrame
) -> DataFrame:
    """List sorted ``members`` per area and count shared/reporting members, channels and cameras."""
    area_counts = members.groupBy("intersection_id").agg(F.count("*").alias("areas"))
    approaches = filter_valid_readings(readings).select(*APPROACH_KEYS).distinct()
    direction_counts = approaches.groupBy("intersection_id").agg(
        F.count("*").alias("directions")
    )
    cameras_by_area = attach_area(cameras, members).groupBy(*AREA_KEYS)
    return (
        members.join(area_counts, "intersection_id")
        .join(direction_counts, "intersection_id", "left")
        .groupBy(*AREA_KEYS)
        .agg(
            F.sort_array(F.collect_list("intersection_id")).alias("members"),
            F.count_if(F.col("areas") > 1).alias("shared_members"),
            F.count("directions").alias("reporting_members"),
            sum_or_zero("directions").alias("channels"),
        )
        .join(
            cameras_by_area.agg(F.count_distinct("camera_id").alias("cameras")),
            "area_id",
            "left",
        )
        .fillna({"cameras": 0})
    )


def member_share_and_correlation(curves: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each member's share of area volume and its correlation with the rest of the area.

    The rest is the area total minus the member, which avoids a pairwise self-join of members.
    """
    member_curves = materialize(attach_area(curves, members))
    totals = (
        member_curves.select(*AREA_KEYS, F.posexplode("curve").alias("slot", "volume"))
        .groupBy(*AREA_KEYS, "slot")
        .agg(stable_sum(F.col("volume")).alias("volume"), F.count("*").alias("members"))
        .groupBy(*AREA_KEYS)
        .agg(
            collect_sorted(F.col("volume"), "slot").alias("area_curve"),
            stable_sum(F.col("volume")).alias("area_total"),
            (F.max("members") - 1).alias("peers"),
        )
    )
    peer_curve = F.zip_with("area_curve", "curve", lambda total, volume: total - volume)
    is_comparable = (
        (F.col("peers") > 0) & _has_variation("curve") & _has_variation("rest")
    )
    return (
        join_lookup(member_curves, materialize(totals), AREA_KEYS, ["intersection_id"])
        .withColumn("rest", peer_curve)
        .select(
            *AREA_KEYS,
            "intersection_id",
            "peers",
            F.try_divide("curve_total", "area_total").alias("volume_share"),
            F.when(is_comparable, _correlation("curve", "rest")).alias("correlation"),
        )
    )


def find_connected_areas(members: DataFrame) -> DataFrame:
    """Return each area's connected component and its size, linking areas by shared intersection."""
    members = materialize(members)
    # Link each of an intersection's areas to the one with the smallest ID to avoid all-pairs edges.
    min_areas = members.groupBy("intersection_id").agg(F.min("area_id").alias("home"))
    with_min_area = join_lookup(members, min_areas, ["intersection_id"], AREA_KEYS)
    roots = connected_components(
        with_min_area.selectExpr("area_id AS left", "home AS right")
    )
    areas = materialize(
        with_min_area.groupBy(*AREA_KEYS)
        .agg(F.count_if(F.col("home") == F.col("area_id")).alias("homed"))
        .join(roots.withColumnRenamed("node", "area_id"), "area_id", "left")
        .select(*AREA_KEYS, "homed", F.coalesce("root", "area_id").alias("group_id"))
    )
    group_sizes = areas.groupBy("group_id").agg(
        F.count("*").alias("areas"), F.sum("homed").alias("intersections")
    )
    with_sizes = join_lookup(areas, group_sizes, ["group_id"], AREA_KEYS)
    return with_sizes.select(*AREA_KEYS, "group_id", "areas", "intersections")


def compute_plan_agreement(
    intersection_plans: DataFrame, area_plans: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute the Rand index between each member's half-hour plan and each candidate area plan."""
    member_labels = intersection_plans.select(
        "intersection_id", "day_type", "hour", F.col("period").alias("own")
    )
    area_labels = area_plans.select(
        *AREA_KEYS, "k", "day_type", "hour", F.col("period").alias("shared")
    )
    joined = attach_area(member_labels, members).join(
        area_labels, [*AREA_KEYS, "day_type", "hour"]
    )
    scores = rand_index(
        joined, [*AREA_KEYS, "intersection_id", "day_type", "k"], "own", "shared"
    )
    return scores.withColumnRenamed("items", "half_hours")


def _has_variation(curve_col: str) -> Column:
    return F.array_max(curve_col) - F.array_min(curve_col) >= _FLAT_RANGE_TOLERANCE


def _correlation(left_col: str, right_col: str) -> Column:
    def subtract_mean(curve_col: str) -> Column:
        means = F.array_repeat(vector_sum(curve_col) / CURVE_SLOTS, CURVE_SLOTS)
        return F.zip_with(curve_col, means, lambda value, mean: value - mean)

    a = subtract_mean(left_col)
    b = subtract_mean(right_col)
    return dot_product(a, b) / F.sqrt(dot_product(a, a) * dot_product(b, b))
