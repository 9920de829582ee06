"""Gap filling, scaling and date ranges for many time series at once."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrhythm.functions.clock import slot_start
from roadrhythm.functions.numbers import share, stable_sum
from roadrhythm.operators.joins import find_hot_keys
from roadrhythm.scratch import materialize

MOVING_WINDOW_ROWS = 24


@dataclass(frozen=True)
class MovingWindow:
    """A centred window of size ``rows`` over an integer series. It is row-based, not time-based.

    An even-sized window extends one row further back than forward. Spark recomputes a sliding frame
    for every row, so each result here is the difference of two running totals instead.
    """

    keys: Sequence[str]
    order: str
    rows: int = MOVING_WINDOW_ROWS

    def sum(self, value_col: str) -> Column:
        """Return the sum of the window's values."""
        return self._within(F.sum(value_col))

    def count(self, value_col: str) -> Column:
        """Return the number of non-null values in the window."""
        return self._within(F.count(value_col))

    def mean_or_zero(self, value_col: str) -> Column:
        """Return the mean of the window's values, or 0 if it has none."""
        return F.coalesce(
            F.try_divide(self.sum(value_col), self.count(value_col)), F.lit(0.0)
        )

    def impute(self, value_col: str) -> Column:
        """Fill nulls with the window mean, computed from observed values and never imputed ones."""
        return F.coalesce(F.col(value_col).cast("double"), self.mean_or_zero(value_col))

    def _within(self, aggregate: Column) -> Column:
        def running_total(offset: int) -> Column:
            window = Window.partitionBy(*self.keys).orderBy(self.order)
            running_window = window.rowsBetween(Window.unboundedPreceding, offset)
            return F.coalesce(aggregate.over(running_window), F.lit(0))

        following_rows = (self.rows - 1) // 2
        return running_total(following_rows) - running_total(following_rows - self.rows)


def running_sums(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    rows_per_task: int | None,
    **measures: Column,
) -> DataFrame:
    """Add a running sum of each measure per ``key``. ``order`` must start with a timestamp column.

    Hot keys, with more than ``rows_per_task`` rows, are summed per minute in parallel and offset by
    the totals of earlier minutes. ``rows`` is evaluated repeatedly, so it should be cheap to
    recompute. If all keys are known to be small, pass ``rows_per_task=None`` to evaluate it once.
    """

    def add_running_sums(df: DataFrame, *keys: str) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {name: F.sum(m).over(window) for name, m in measures.items()}
        )

    if rows_per_task is None:
        return add_running_sums(rows, key)
    hot_keys = find_hot_keys(rows.groupBy(key).count(), rows_per_task)
    if hot_keys.isEmpty():
        return add_running_sums(rows, key)
    regular_sums = add_running_sums(
        rows.join(F.broadcast(hot_keys), key, "left_anti"), key
    )
    hot_rows = rows.join(F.broadcast(hot_keys), key, "left_semi")
    hot_rows = hot_rows.withColumn("minute", slot_start(order[0], 1))
    preceding = (
        Window.partitionBy(key)
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = hot_rows.groupBy(key, "minute").agg(
        *(
            F.sum(F.sum(m)).over(preceding).alias(f"earlier_{name}")
            for name, m in measures.items()
        )
    )
    totals = {name: F.col(name) + F.zeroifnull(f"earlier_{name}") for name in measures}
    hot_sums = (
        add_running_sums(hot_rows, key, "minute")
        .join(offsets, [key, "minute"])
        .withColumns(totals)
    )
    return regular_sums.unionByName(hot_sums.select(regular_sums.columns))


def value_ranges(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return each group's min and max as ``(*keys, least, greatest)``, plus any ``extra_aggs``."""
    bounds = F.min(value_col).alias("least"), F.max(value_col).alias("greatest")
    return df.groupBy(*keys).agg(*bounds, *extra_aggs)


def minmax_scale(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Add ``scaled_<value_col>``, which is 0 at the group's minimum and 1 at its maximum.

    A constant group scales to 0. If ``ranges`` comes from other data, the result is not clipped
    and groups without a range are dropped.
    """
    if ranges is None:
        # Materialize the ranges so Spark can broadcast them if small, or use a skew join otherwise.
        ranges = materialize(value_ranges(rows, keys, value_col))
    scaled = share(
        F.col(value_col) - F.col("least"), F.col("greatest") - F.col("least")
    )
    with_ranges = rows.join(ranges, list(keys))
    return with_ranges.withColumn(f"scaled_{value_col}", scaled).drop(
        "least", "greatest"
    )


def share_of_group_total(value_col: str, keys: Sequence[str]) -> Column:
    """Return each row's share of its group total, or 0 if the total is 0. Assumes small groups."""
    return share(
        F.col(value_col), stable_sum(F.col(value_col), over=Window.partitionBy(*keys))
    )


def latest_week_start(rows: DataFrame, timestamp_col: str) -> date:
    """Return the first of the seven days ending on the latest date; 1970-01-01 for empty input."""
    latest = rows.agg(F.to_date(F.max(timestamp_col))).first()[0]
    return latest - timedelta(days=6) if latest else date(1970, 1, 1)
