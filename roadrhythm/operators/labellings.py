"""Compare two cluster labellings of the same items, and convert a labelling to a schedule."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rand_index(
    df: DataFrame, keys: Sequence[str], first_col: str, second_col: str
) -> DataFrame:
    """Compute the Rand index (Rand 1971) of two non-null label columns for each group.

    Returns the counts of ``items``, ``pairs`` and ``agreeing`` pairs, and the index as
    ``agreement``. A pair agrees if it shares a label in both columns or in neither. The counts are
    derived from the contingency table, so pairs are never enumerated.
    """
    grouping_sets = [
        [*keys, *label_cols]
        for label_cols in ([], [first_col], [second_col], [first_col, second_col])
    ]
    counts_df = df.groupingSets(grouping_sets, *keys, first_col, second_col).agg(
        F.count("*").alias("n")
    )
    by_first = F.col(first_col).isNotNull()
    by_second = F.col(second_col).isNotNull()

    def count_pairs(condition: Column) -> Column:
        return F.sum(F.when(condition, F.expr("n * (n - 1) div 2")))

    total_pairs = count_pairs(~by_first & ~by_second)
    disagreeing_pairs = count_pairs(by_first != by_second) - 2 * count_pairs(
        by_first & by_second
    )
    pair_counts_df = counts_df.groupBy(*keys).agg(
        F.max("n").alias("items"),
        total_pairs.alias("pairs"),
        (total_pairs - disagreeing_pairs).alias("agreeing"),
    )
    return pair_counts_df.withColumn("agreement", F.try_divide("agreeing", "pairs"))


def merge_adjacent_slots(
    slots_df: DataFrame, keys: Sequence[str], slot_minutes: int, *extra_aggs: Column
) -> DataFrame:
    """Merge a day's consecutive slots with the same ``period`` into runs (gaps and islands).

    Each slot begins ``start`` minutes after midnight and lasts ``slot_minutes``. A missing slot
    ends a run. The result has ``run_no``, ``start_minute``, an exclusive ``end_minute``,
    ``period`` and the ``extra_aggs`` columns.
    """
    window = Window.partitionBy(*keys).orderBy("start")
    start, period = F.col("start"), F.col("period")
    is_adjacent = F.lag(start).over(window) == start - slot_minutes
    is_same_run = is_adjacent & (F.lag(period).over(window) == period)
    return (
        slots_df.withColumn("switches", F.when(is_same_run, 0).otherwise(1))
        .withColumn("run_no", F.sum("switches").over(window).cast("int"))
        .groupBy(*keys, "run_no")
        .agg(
            F.min(start).alias("start_minute"),
            (F.max(start) + slot_minutes).alias("end_minute"),
            F.min(period).alias("period"),
            *extra_aggs,
        )
    )
