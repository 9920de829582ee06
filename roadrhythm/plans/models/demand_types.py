"""Cluster intersections by the shape of their daily demand curves, independent of total volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrhythm.operators.clustering import kmeans_by_group
from roadrhythm.operators.vectors import mean_vectors
from roadrhythm.sinks.store import Table

DEMAND_TYPES = 4

TYPES = Table(
    "demand_types",
    "intersection_id bigint, curve_total double, demand_type int, distance double",
)
TYPE_CURVES = Table("type_curves", "demand_type int, mean_curve array<double>")


def normalise_demand_curves(curves: DataFrame) -> DataFrame:
    """Normalise each curve to sum to 1 as ``vector``, dropping intersections with no traffic."""
    total = F.col("curve_total")
    normalised = F.transform("curve", lambda volume: volume / total)
    return curves.filter(total > 0).select(
        "intersection_id", total, normalised.alias("vector")
    )


def assign_types(normalised_curves: DataFrame, k: int = DEMAND_TYPES) -> DataFrame:
    """Run k-means over all curves. Types are numbered in order of their lowest intersection id."""
    single_group = normalised_curves.withColumn("network", F.lit("all"))
    clustered = kmeans_by_group(
        single_group, ["network"], ["intersection_id"], [k], carry=["curve_total"]
    )
    return clustered.selectExpr(
        "intersection_id", "curve_total", "period AS demand_type", "distance"
    )


def compute_type_curves(normalised_curves: DataFrame, types: DataFrame) -> DataFrame:
    """Return the mean normalised curve for each demand type."""
    labelled = normalised_curves.join(
        types.select("intersection_id", "demand_type"), "intersection_id"
    )
    return mean_vectors(labelled, ["demand_type"], "mean_curve")
