"""Distributed earliest-deadline-first (EDF) scheduling without a sequential scan of all slots.

Blocks are ranked by deadline. A block never waits for a lower-priority one, so the slots occupied
by the top n blocks depend only on their release times: they are the slots in which a queue of only
those blocks is non-empty. Cumulative sums identify these slots and partition the slots of a *band*
(a range of ranks) among its sub-bands. Once a band is small enough, each block in rank order gets
the band's first free slot at or after its release. The result is identical to sequential EDF.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrhythm.scratch import Workspace, materialize

SHORT_BAND = 512
_SPLITS_PER_BAND = 16
# Number of low bits in monotonically_increasing_id() that hold the row index within a partition.
_ROW_BITS = 33


def schedule_by_deadline(blocks: DataFrame) -> DataFrame:
    """Add a ``slot`` column to ``blocks`` (``stream``, ``block``, ``release``, ``deadline``).

    Slots are zero-based, and release times must leave no slot idle. The lowest stream wins ties.
    """
    spark = blocks.sparkSession
    with Workspace(spark) as workspace:
        ranked, count = _rank_by_deadline(workspace, blocks)
        width = SHORT_BAND
        while width < count:
            width *= _SPLITS_PER_BAND
        slots = spark.range(count).selectExpr("0L AS band", "id AS slot")
        while width > SHORT_BAND:
            width //= _SPLITS_PER_BAND
            slots = workspace.save(
                _partition_slots(workspace, ranked, slots, width, span=isqrt(count))
            )
        return materialize(_schedule_small_bands(ranked, slots))


def _rank_by_deadline(workspace: Workspace, blocks: DataFrame) -> tuple[DataFrame, int]:
    """Return the blocks with a global rank (earliest deadline first), and the block count."""
    sort_keys = ["deadline", "stream", "block"]
    sorted_df = blocks.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    row_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
    indexed_df = workspace.save(
        sorted_df.withColumns({"range": F.spark_partition_id(), "place": row_index})
    )
    # Collects only one row per shuffle partition.
    partition_sizes = dict(indexed_df.groupBy("range").count().collect())
    offsets = [0]
    for partition_id in range(max(partition_sizes, default=0) + 1):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
    rank = F.lit(offsets).cast("array<long>")[F.col("range")] + F.col("place")
    return indexed_df.select(rank.alias("rank"), *blocks.columns), offsets[-1]


def _partition_slots(
    workspace: Workspace, ranked: DataFrame, slots: DataFrame, width: int, span: int
) -> DataFrame:
    """Split each band into sub-bands of ``width`` ranks and assign each ``slot`` to a sub-band.

    Queue n holds sub-bands 0 through n. Its level is cumulative releases minus cumulative slots,
    and it is empty in any slot where the level reaches a new minimum. Levels are summed within
    spans of ``span`` slots and then across spans, so no task processes an entire band.
    """
    queues = range(_SPLITS_PER_BAND - 1)

    def expand_per_queue(template: str) -> list[str]:
        return [template.format(n=n) for n in queues]

    def build_window_clause(partition_by: str, order_by: str, frame_end: str) -> str:
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"

    running_window = build_window_clause("band, span", "slot", "CURRENT ROW")
    prior_slots_window = build_window_clause("band, span", "slot", "1 PRECEDING")
    prior_spans_window = build_window_clause("band", "span", "1 PRECEDING")
    releases = ranked.selectExpr(
        f"rank div {width * _SPLITS_PER_BAND} AS band",
        "release AS slot",
        f"rank div {width} % {_SPLITS_PER_BAND} part",
    )
    delta_exprs = expand_per_queue(
        "count_if(part <= {n}) - count_if(part IS NULL) AS step{n}"
    )
    levels = workspace.save(
        releases.unionByName(slots, allowMissingColumns=True)
        .withColumn("span", F.expr(f"slot div {span}"))
        .repartition("band", "span")
        .groupBy("band", "span", "slot")
        .agg(F.expr("any(part IS NULL) AS is_own"), *map(F.expr, delta_exprs))
        .selectExpr(
            "*", *expand_per_queue(f"sum(step{{n}}) {running_window} AS level{{n}}")
        )
    )
    prior_min = f"least(0, min(base{{n}} + low{{n}}) {prior_spans_window}) - base{{n}} AS lowest{{n}}"
    span_minima = (
        levels.groupBy("band", "span")
        .agg(
            *map(
                F.expr,
                expand_per_queue("sum(step{n}) AS step{n}")
                + expand_per_queue("min(level{n}) AS low{n}"),
            )
        )
        .selectExpr(
            "*",
            *expand_per_queue(
                f"coalesce(sum(step{{n}}) {prior_spans_window}, 0) AS base{{n}}"
            ),
        )
        .selectExpr("band", "span", *expand_per_queue(prior_min))
    )
    empty_flags = expand_per_queue(
        f"int(level{{n}} < least(lowest{{n}}, min(level{{n}}) {prior_slots_window}))"
    )
    assignments = levels.join(span_minima, ["band", "span"]).selectExpr(
        f"band * {_SPLITS_PER_BAND} + {' + '.join(empty_flags)} AS taker",
        "slot",
        "is_own",
    )
    return assignments.filter("is_own").selectExpr("taker AS band", "slot")


def _schedule_small_bands(ranked: DataFrame, slots: DataFrame) -> DataFrame:
    def schedule_block(acc: Column, block: Column) -> Column:
        def assign_slot(slot: Column) -> Column:
            assigned = F.concat(acc.taken, F.array(slot))
            return F.struct(
                F.array_remove(acc.free, slot).alias("free"), assigned.alias("taken")
            )

        # Wrap the slot in a one-element array so it is evaluated once and used twice.
        first_free_slot = F.array_min(
            F.filter(acc.free, lambda slot: slot >= block.release)
        )
        return F.transform(F.array(first_free_slot), assign_slot)[0]

    bands = (
        ranked.selectExpr(f"rank div {SHORT_BAND} AS band", "struct(*) AS row")
        .unionByName(slots, allowMissingColumns=True)
        .groupBy("band")
        .agg(
            F.sort_array(F.collect_list("row")).alias("row"),
            F.collect_list("slot").alias("free"),
        )
    )
    initial_state = F.struct("free", F.array().cast("array<long>").alias("taken"))
    scheduled_df = bands.withColumn(
        "slot", F.aggregate("row", initial_state, schedule_block).taken
    )
    assignments = scheduled_df.select(F.inline_outer(F.arrays_zip("row", "slot")))
    return assignments.select("row.*", "slot").drop("rank")
