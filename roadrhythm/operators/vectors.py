"""Vector sums, means and distances for array columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrhythm.functions.curves import collect_sorted


def vector_sum(vector: Column | str) -> Column:
    """Return the sum of an array of doubles."""
    return F.aggregate(vector, F.lit(0.0), lambda total, value: total + value)


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two equal-length arrays."""
    return vector_sum(F.zip_with(left, right, lambda a, b: a * b))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two equal-length arrays."""
    return vector_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def mean_vectors(points: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Return the element-wise mean of ``vector`` per group as ``(*keys, output_col)``."""
    return (
        points.select(*keys, F.posexplode("vector").alias("axis", "value"))
        .groupBy(*keys, "axis")
        .agg(F.avg("value").alias("value"))
        .groupBy(*keys)
        .agg(collect_sorted(F.col("value"), "axis").alias(output_col))
    )
