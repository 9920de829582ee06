"""Exact quantiles of integers in groups of any size.

Spark's exact ``percentile`` keeps each group in memory. Here rows are first counted per value,
which distributes a skewed group across the cluster and leaves one row per distinct value. Quantiles
are then computed from the cumulative counts, using a sort that can spill to disk.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Histogram:
    """The distribution of column ``value`` in each group of ``keys``. Statistics ignore nulls.

    `of` and `of_counts` build the histogram table, whose ``rows`` column holds each value's
    frequency. The methods that return a Column are aggregates for ``groupBy(*keys)`` on that table.
    """

    keys: Sequence[str]
    value: str

    def of(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Build the histogram by counting rows per group and value, with any ``extra_aggs``."""
        counts = df.groupBy(*self.keys, self.value).agg(
            F.count("*").alias("rows"), *extra_aggs
        )
        return self._ranked(counts)

    def of_counts(self, counts: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Build the histogram from finer-grained, pre-aggregated counts in the ``rows`` column."""
        merged = counts.groupBy(*self.keys, self.value).agg(
            F.sum("rows").alias("rows"), *extra_aggs
        )
        return self._ranked(merged)

    def count(self) -> Column:
        """Return the number of non-null values in the group."""
        return F.max("values")

    def sum(self) -> Column:
        """Return the sum of the group's values, or 0 if there are none."""
        return F.coalesce(self._wide_sum().cast("bigint"), F.lit(0))

    def mean(self) -> Column:
        """Return the mean of the group's values, or null if there are none."""
        return F.try_divide(self._wide_sum().cast("double"), self.count())

    def quantile(self, probability: float, over: WindowSpec | None = None) -> Column:
        """Return the value at sorted position ``probability * (n - 1)``, linearly interpolated."""

        def group_min(column: Column) -> Column:
            return F.min(column) if over is None else F.min(column).over(over)

        position = (F.col("values") - 1) * float(probability)
        value = F.col(self.value).cast("double")
        lower = group_min(F.when(F.col("values_through") > F.floor(position), value))
        upper = group_min(F.when(F.col("values_through") > F.ceil(position), value))
        return lower + (upper - lower) * group_min(position - F.floor(position))

    def median(self) -> Column:
        """Return the median, averaging the two middle values if the count is even."""
        return self.quantile(0.5)

    def medians(self, counts: DataFrame, output_col: str) -> DataFrame:
        """Return group medians as ``(*keys, output_col)``. Takes the same input as `of_counts`."""
        return (
            self.of_counts(counts)
            .groupBy(*self.keys)
            .agg(self.median().alias(output_col))
        )

    def _ranked(self, counts: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(self.value)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        value_count = F.sum(
            F.when(F.col(self.value).isNotNull(), F.col("rows")).otherwise(0)
        )
        ranks = {
            "values_through": value_count.over(running_window),
            "values": value_count.over(full_window),
        }
        return counts.withColumns(ranks)

    def _wide_sum(self) -> Column:
        return F.sum(F.col(self.value).cast("decimal(19, 0)") * F.col("rows"))


def overall_quantile(
    counts: DataFrame, value_col: str, probability: float
) -> float | None:
    """Return an exact quantile of the whole table, weighted by ``rows``, or None if it is empty."""
    merged = counts.groupBy(value_col).agg(F.sum("rows").alias("rows"))
    return merged.agg(F.percentile(value_col, probability, F.col("rows"))).first()[0]
