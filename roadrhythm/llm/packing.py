"""Pack pieces into fixed-capacity sequences using bulk-synchronous best-fit bin packing.

Pieces are packed from longest to shortest, one length band per superstep:

1. Range-sort and rank by size the band's pieces and the gaps (free space) of all open sequences.
2. Assign them to n lanes round-robin by rank. Adjacent pieces would compete for the same gap, so
   spreading both pieces and gaps across lanes gives each of them one of the n best-fitting gaps.
3. Within each lane, place pieces in descending size order into the smallest gap that fits. If no
   gap fits, open a new sequence.
4. Save the remaining gaps and re-sort them for the next band.

Each lane is bounded in size and gets an even sample of all sizes, so the result is close to that of
a single sequential best-fit-decreasing pass.
"""

from bisect import bisect_left, insort
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrhythm.llm.columns import row_struct
from roadrhythm.llm.tokens import SEQUENCE_TOKENS
from roadrhythm.scratch import Workspace, materialize

LANE_SIZE = 16_384
# One band each for lengths above 1/2, 1/4 and 1/8 of the capacity, plus one for the rest.
_BANDS = 4
# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, lane_size: int = LANE_SIZE
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece``, ``length``).

    Each sequence is filled contiguously from offset 0, up to ``capacity``. Every row is packed
    exactly once, including duplicates and rows with null ids. Existing ``sequence_id`` and
    ``offset`` columns are overwritten, and other columns are preserved. Length ties are broken by
    id and gap ties by sequence id, so the result does not depend on partitioning. Raises ValueError
    if a length is null, below 1 or above the capacity. Empty input returns no rows.
    """
    size = F.col("size")
    band = sum((size <= capacity >> shift).cast("int") for shift in range(1, _BANDS))
    items = pieces.select(row_struct(), F.col("length").cast("long").alias("size"))
    with Workspace(pieces.sparkSession) as workspace:
        items, metrics = workspace.save_and_measure(
            items.withColumn("band", band),
            misfits=F.count_if(size.isNull() | ~size.between(1, capacity)),
            shortest=F.array(
                [F.min(F.when(F.col("band") == n, size)) for n in range(_BANDS)]
            ),
        )
        if metrics["misfits"]:
            raise ValueError(
                f"{metrics['misfits']} pieces have no length between 1 and {capacity}"
            )

        # Each state row is either a packed piece or, if `row` is null, a sequence's remaining gap.
        null_long = F.lit(None).cast("long")
        items = items.withColumns({"sequence_id": null_long, "offset": null_long})
        gaps = items.drop("band").limit(0)
        packed_dfs, first_id = [gaps], 0
        for band_index, min_size in enumerate(metrics["shortest"]):
            if min_size is None:
                continue
            batch = items.filter(F.col("band") == band_index).drop("band")
            ranked, count = _rank_by_size(
                workspace, batch.unionByName(gaps.filter(size >= min_size))
            )
            state = workspace.save(
                _pack_lanes(ranked, -(-count // lane_size), capacity, first_id)
            )
            packed_dfs.append(state.filter("row IS NOT NULL"))
            gaps = gaps.filter(size < min_size).unionByName(state.filter("row IS NULL"))
            first_id += count

        row = F.col("row").withField("sequence_id", F.col("sequence_id"))
        row = row.withField("offset", F.col("offset")).alias("row")
        return materialize(
            reduce(DataFrame.unionByName, packed_dfs).select(row)
        ).select("row.*")


def pack_with_ids(pieces: DataFrame) -> DataFrame:
    """Run `pack_pieces` without the large ``ids`` column, then rejoin it so it is shuffled once."""
    keyed = materialize(pieces.withColumn("piece_key", F.monotonically_increasing_id()))
    packed = pack_pieces(keyed.drop("ids"))
    return packed.join(keyed.select("piece_key", "ids"), "piece_key").drop("piece_key")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence.

    The ``doc_ids`` and ``offsets`` columns mark document boundaries for attention masking.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.selectExpr(
        "sequence_id",
        "flatten(parts.ids) ids",
        "parts.doc_id doc_ids",
        "parts.offset offsets",
    )


def _rank_by_size(workspace: Workspace, items: DataFrame) -> tuple[DataFrame, int]:
    """Rank gaps, then pieces, by descending size. Return the ranked rows and the row count."""
    sort_keys = [
        F.isnotnull("row"),
        F.desc("size"),
        "sequence_id",
        "row.doc_id",
        "row.piece",
    ]
    ordered = items.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    numbered, metrics = workspace.save_and_measure(
        ordered.withColumns(
            {
                "range": F.spark_partition_id(),
                "place": F.monotonically_increasing_id() % (1 << _ROW_BITS),
            }
        ),
        rows=F.count("*"),
    )
    # One row per shuffle partition, so neither the window nor the broadcast grows with the data.
    preceding_rows = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets = (
        numbered.groupBy("range")
        .count()
        .select("range", preceding_rows.alias("before"))
    )
    ranked = numbered.join(F.broadcast(offsets), "range")
    return (
        ranked.selectExpr("row", "size", "sequence_id", "before + place AS rank"),
        metrics["rows"],
    )


def _pack_lanes(
    ranked: DataFrame, num_lanes: int, capacity: int, first_id: int
) -> DataFrame:
    """Pack each lane by best fit. A new sequence's id is ``first_id`` + its first piece's rank."""

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("rank")
        sizes, sequence_ids, ranks = (
            lane[c].to_pylist() for c in ("size", "sequence_id", "rank")
        )
        num_gaps = lane["row"].null_count
        gaps = sorted(zip(sizes[:num_gaps], sequence_ids[:num_gaps], strict=True))
        state = []
        for index in range(num_gaps, len(lane)):
            size = sizes[index]
            best_fit = bisect_left(gaps, (size,))
            new_sequence = (capacity, first_id + ranks[index])
            gap, sequence_id = (
                gaps.pop(best_fit) if best_fit < len(gaps) else new_sequence
            )
            state.append((index, size, sequence_id, capacity - gap))
            if gap > size:
                insort(gaps, (gap - size, sequence_id))
        state += [(None, gap, sequence_id, capacity - gap) for gap, sequence_id in gaps]
        indices, *columns = (
            pa.array(column, pa.int64()) for column in zip(*state, strict=True)
        )
        names = ["row", "size", "sequence_id", "offset"]
        return pa.table([lane["row"].take(indices), *columns], names)

    schema = ranked.withColumnRenamed("rank", "offset").schema
    with_lane = ranked.withColumn("lane", F.col("rank") % num_lanes)
    return with_lane.groupBy("lane").applyInArrow(pack_lane, schema)
