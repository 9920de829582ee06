"""Distinct vehicle counts per reader, from daily HyperLogLog sketches mergeable across dates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrhythm.plans.travel.study import with_arrival
from roadrhythm.sinks.store import Store, Table

# 2^13 registers take at most 8 KB and give a standard error of about 1.2%.
SKETCH_PRECISION = 13

SKETCHES = Table(
    "reader_sketches",
    "to_spot string, date date, src_file string, passages bigint, sketch binary",
    partition_by="date",
)


def update_sketches(store: Store, passages: DataFrame) -> None:
    """Upsert the sketches by source file and date.

    Sketches from other files are retained, so a late-arriving row adds to its date even if that
    date's other passages have been removed from the archive.
    """
    with store.transaction() as workspace:
        new_sketches, metrics = workspace.save_and_measure(
            build_daily_sketches(passages), dates=F.collect_set(SKETCHES.partition())
        )
        upsert_keys = new_sketches.select("src_file", "date").distinct()
        unchanged = store.read(SKETCHES, metrics["dates"]).join(
            upsert_keys, upsert_keys.columns, "left_anti"
        )
        store.replace(SKETCHES, unchanged.unionByName(new_sketches), metrics["dates"])


def build_daily_sketches(passages: DataFrame) -> DataFrame:
    """Build an exact ``passages`` count and vehicle ``sketch`` per reader, date and source file."""
    valid_passages = with_arrival(
        passages.filter("vehicle_id IS NOT NULL AND to_spot IS NOT NULL")
    )
    # Hash ids first because the sketch ignores the empty string, which is a valid id.
    sketch = F.hll_sketch_agg(F.xxhash64("vehicle_id"), SKETCH_PRECISION)
    grouped = valid_passages.groupBy("to_spot", "date", "src_file")
    return grouped.agg(F.count("*").alias("passages"), sketch.alias("sketch"))


def read_sketches(
    store: Store, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Read the stored sketches for an inclusive date range."""
    partitions = [
        day
        for day in store.partitions(SKETCHES)
        if start_date <= date.fromisoformat(day) <= end_date
    ]
    return store.read(SKETCHES, partitions)


def estimate_vehicles(sketches: DataFrame) -> DataFrame:
    """Count passages and estimate distinct vehicles per reader and date. Null keys mark totals."""
    return sketches.cube("to_spot", "date").agg(
        F.sum("passages").alias("passages"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vehicles"),
    )
