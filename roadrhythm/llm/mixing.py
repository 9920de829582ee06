"""Interleave sources at target weights by proportionate-fair scheduling (Baruah et al. 1996).

Each source's documents are shuffled, concatenated into a character stream and split into fixed-size
blocks. Each output slot holds one block. Block j of a source with share w is released at slot
floor(j / w) and is due before slot ceil((j + 1) / w). Earliest-deadline-first (EDF) scheduling
meets all deadlines, so after any t slots a source's block count differs from w * t by less than 1.

Each block is a row with a release time and a deadline, which `deadlines` uses to assign its slot.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrhythm.llm.columns import row_struct
from roadrhythm.llm.deadlines import schedule_by_deadline
from roadrhythm.scratch import Workspace, materialize

BLOCK_CHARS = 8192
# Compute stream offsets in 2**12 hash buckets so that no task processes an entire source.
_STRETCH_BITS = 12
# Generate each stream's block rows in batches of this size, for the same reason.
_RUN_BLOCKS = 1024


@dataclass(frozen=True)
class Weights:
    """Integer weights for named sources, plus one pooled weight for all others, including null."""

    named: Mapping[str, int]
    others: int = 0

    def __post_init__(self):
        if any(not isinstance(weight, int) or weight < 0 for weight in self.by_stream):
            raise ValueError("Weights must be whole numbers and not negative")
        if not self.period:
            raise ValueError("Weights must add up to at least 1")

    @property
    def by_stream(self) -> list[int]:
        """The weights by stream index: named sources sorted by name, then the pooled sources."""
        return [*(self.named[name] for name in sorted(self.named)), self.others]

    @property
    def period(self) -> int:
        """The number of slots after which the schedule repeats."""
        return sum(self.by_stream)

    def stream(self) -> Column:
        """Return the stream index for a row's ``source``."""
        names = F.lit(sorted(self.named)).cast("array<string>")
        position = F.nullifzero(F.array_position(names, F.col("source")))
        return F.coalesce(position - 1, F.lit(len(self.named))).cast("int")

    def streams(self, spark: SparkSession) -> DataFrame:
        """Return each ``stream`` with its ``weight`` and a ``name`` for error messages."""
        names = F.lit([*sorted(self.named), "the pool of other sources"])
        weights = F.posexplode(F.lit(self.by_stream).cast("array<long>")).alias(
            "stream", "weight"
        )
        return spark.range(1).select(weights).withColumn("name", names[F.col("stream")])


@dataclass(frozen=True)
class WeightTable:
    """An integer ``weight`` for each ``source`` in ``sources``, including the null source.

    The weights sum to ``period``. Sources are never pooled, and unlisted sources have zero weight.
    """

    sources: DataFrame
    period: int

    def stream(self) -> Column:
        """Return a non-null key for a row's ``source`` that sorts by name, null source last."""
        return F.coalesce(F.concat(F.lit("+"), "source"), F.lit("null"))

    def streams(self, spark: SparkSession) -> DataFrame:
        """Return each ``stream`` with its ``weight`` and a ``name`` for error messages."""
        name = F.coalesce(F.col("source").cast("string"), F.lit("the null source"))
        return self.sources.select(
            self.stream().alias("stream"), "weight", name.alias("name")
        )


def compute_tempered_weights(
    docs: DataFrame, exponent: float = 0.5, block_chars: int = BLOCK_CHARS
) -> WeightTable:
    """Weight sources by size: linearly up to the mean size, and to the power ``exponent`` above it.

    Small sources are used in full and large ones are downsampled. Each source, including null, is
    weighted by the exact number of blocks to take from it, so the mix covers every source.
    """
    with Workspace(docs.sparkSession) as workspace:
        source_sizes, size_metrics = workspace.save_and_measure(
            docs.groupBy("source").agg(F.sum(_document_size()).alias("chars")),
            mean=F.avg("chars"),
        )
        mean_chars = size_metrics["mean"] or 1.0
        tempered = F.round(mean_chars * (F.col("chars") / mean_chars) ** exponent)
        num_blocks = _div(
            F.least("chars", tempered.cast("long")) + block_chars - 1, block_chars
        )
        sources, weight_metrics = Workspace(docs.sparkSession).save_and_measure(
            source_sizes.select("source", num_blocks.alias("weight")),
            period=F.sum("weight"),
        )
    return WeightTable(sources, weight_metrics["period"] or 1)


def schedule_blocks(
    docs: DataFrame,
    weights: Weights | WeightTable,
    block_chars: int = BLOCK_CHARS,
    seed: int = 0,
) -> DataFrame:
    """Map each document in ``docs`` (``doc_id``, ``source``, ``text``) to its blocks in the mix.

    Returns one row per document and block it overlaps: ``doc_id``, ``source``, the source's target
    ``share``, the ``block`` with its ``release``, ``deadline`` and ``slot``, and the overlapping
    span (``length`` characters, at ``start`` in the document and ``offset`` in the block). The mix
    ends where a source would have to repeat. Later blocks, and blocks of zero-weight sources, have
    a null slot. Raises ValueError if a weighted source has no documents.

    Each document counts one extra character for a separator, so null and empty texts are scheduled
    too. Duplicate rows and rows with null ids are treated as regular documents. Deadline ties are
    broken by source name. Empty input returns no rows.
    """
    streams = _assign_stream_positions(
        docs.select("doc_id", "source", "text"), weights, seed
    )
    doc_end = F.col("position") + F.col("size")
    blocks = F.sequence(
        _div(F.col("position"), block_chars), _div(doc_end - 1, block_chars)
    )
    spans = _with_slots(streams, F.explode(blocks), weights.period, block_chars)
    block_start = F.col("block") * block_chars
    span_start = F.greatest("position", block_start)
    return spans.select(
        "doc_id",
        "source",
        (F.col("weight") / weights.period).alias("share"),
        "block",
        "release",
        "deadline",
        "slot",
        (span_start - block_start).alias("offset"),
        (span_start - F.col("position")).alias("start"),
        (F.least(doc_end, block_start + block_chars) - span_start).alias("length"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights | WeightTable,
    block_chars: int = BLOCK_CHARS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` that start in a scheduled block, untruncated and in mix order.

    See `schedule_blocks` for the scheduling rules and edge cases.
    """
    first_block = _div(F.col("position"), block_chars)
    scheduled = _with_slots(
        _assign_stream_positions(docs, weights, seed),
        first_block,
        weights.period,
        block_chars,
    )
    return (
        scheduled.filter("slot IS NOT NULL").orderBy("slot", "position").select("row.*")
    )


def build_period_schedule(
    spark: SparkSession, weights: Weights | WeightTable
) -> DataFrame:
    """Build the first period's EDF schedule: the ``step`` for each ``stream`` and ``turn``."""
    schedule = _schedule_first_slots(
        weights.streams(spark), weights.period, weights.period
    )
    return schedule.selectExpr("slot AS step", "stream", "block AS turn")


@dataclass(frozen=True)
class _Streams:
    """Document rows with their ``stream``, stream ``weight``, ``position`` and ``size``.

    ``totals`` holds the ``name``, ``weight`` and length in ``chars`` of each ``stream``.
    """

    rows: DataFrame
    totals: DataFrame


def _document_size() -> Column:
    return F.zeroifnull(F.length("text")).cast("long") + 1


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.nullifzero(F.lit(divisor)))


def _multiply_wide(count: Column, factor: int) -> Column:
    """Multiply two block counts as decimals, since the product may overflow 64 bits."""
    return count.cast("decimal(19, 0)") * factor


def _release_time(block: Column, weight: Column, period: int) -> Column:
    return _div(_multiply_wide(block, period), weight)


def _deadline(block: Column, weight: Column, period: int) -> Column:
    return _div(_multiply_wide(block + 1, period) + weight - 1, weight)


def _assign_stream_positions(
    docs: DataFrame, weights: Weights | WeightTable, seed: int
) -> _Streams:
    """Order each stream's documents by a seeded hash and compute their character offsets."""
    rows = docs.select(
        row_struct(),
        "doc_id",
        "source",
        weights.stream().alias("stream"),
        _document_size().alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    ).withColumn("stretch", F.shiftright("draw", 64 - _STRETCH_BITS))

    def sum_preceding_sizes(window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("size").over(running_window) - F.col("size")

    buckets = rows.groupBy("stream", "stretch").agg(F.sum("size").alias("size"))
    bucket_offset = sum_preceding_sizes(Window.partitionBy("stream").orderBy("stretch"))
    streams = weights.streams(docs.sparkSession)
    buckets = buckets.withColumn("base", bucket_offset).join(
        streams.drop("name"), "stream", "left"
    )
    buckets = materialize(buckets.fillna({"weight": 0}))
    joined = rows.join(buckets.drop("size"), ["stream", "stretch"], "left")
    offset = sum_preceding_sizes(
        Window.partitionBy("stream", "stretch").orderBy("draw", "doc_id")
    )
    sizes = buckets.groupBy("stream").agg(F.sum("size").alias("chars"))
    totals = materialize(
        streams.join(sizes, "stream", "full").fillna(0, ["weight", "chars"])
    )
    return _Streams(joined.withColumn("position", F.col("base") + offset), totals)


def _schedule_first_slots(streams: DataFrame, period: int, num_slots: int) -> DataFrame:
    """Return the ``stream`` and ``block`` assigned to each ``slot`` below ``num_slots``."""
    num_released = _div(_multiply_wide(F.col("weight"), num_slots) + period - 1, period)
    counts = streams.withColumn("last", num_released - 1).filter("last >= 0")
    batches = counts.withColumn(
        "run", F.explode(F.sequence(F.lit(0), "last", F.lit(_RUN_BLOCKS)))
    )
    block_ids = F.sequence("run", F.least("last", F.col("run") + _RUN_BLOCKS - 1))
    blocks = batches.repartition("stream", "run").withColumn(
        "block", F.explode(block_ids)
    )
    schedule = schedule_by_deadline(
        _with_release_and_deadline(blocks, period).select(
            "stream", "block", "release", "deadline"
        )
    )
    return schedule.filter(F.col("slot") < num_slots).select("stream", "block", "slot")


def _with_release_and_deadline(blocks: DataFrame, period: int) -> DataFrame:
    args = F.col("block"), F.col("weight"), period
    return blocks.withColumns(
        {"release": _release_time(*args), "deadline": _deadline(*args)}
    )


def _with_slots(
    streams: _Streams, block: Column, period: int, block_chars: int
) -> DataFrame:
    """Add ``block`` and its ``release``, ``deadline`` and ``slot`` to the rows."""
    available_blocks = _div(F.col("chars") + block_chars - 1, block_chars)
    first_missing = streams.totals.withColumn("block", available_blocks)
    total_blocks, min_deadline, empty_source = first_missing.agg(
        F.sum("block"),
        F.min(_deadline(F.col("block"), F.col("weight"), period)),
        F.min(F.when(F.expr("weight > 0 AND block = 0"), F.col("name"))),
    ).first()
    if total_blocks and empty_source is not None:
        raise ValueError(f"There is a weight but no document for {empty_source}")

    # The mix ends by the time an exhausted stream's next block is due or all blocks are scheduled.
    horizon = min(min_deadline or 0, (total_blocks or 0) + 1)
    schedule = _schedule_first_slots(streams.totals, period, horizon)
    end_slot = (
        schedule.join(first_missing, ["stream", "block"]).agg(F.min("slot")).first()[0]
    )
    rows = _with_release_and_deadline(streams.rows.withColumn("block", block), period)
    return rows.join(
        schedule.filter(F.col("slot") < F.lit(end_slot)), ["stream", "block"], "left"
    )
