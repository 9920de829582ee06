"""Micro-batch handlers for passages and roadside-reader workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrhythm.plans.ingest.ledger import record_files, filter_new_files
from roadrhythm.plans.ingest.passages import QUARANTINED_WORKBOOKS
from roadrhythm.plans.travel.study import (
    CORRIDOR_DAY_KEYS,
    SECTION_KEYS,
    SECTION_DAY_KEYS,
    filter_spots,
    get_first_passages,
    label_sections,
    filter_study_passages,
)
from roadrhythm.sinks.store import Rollup, Store, Table
from roadrhythm.sources.workbooks import (
    decode_workbooks,
    parse_passages,
    get_unusable_workbooks,
)

WINDOW_LENGTH = "60 minutes"
WINDOW_STEP = "30 minutes"

FIRST_PASSAGES = Table(
    "first_passages",
    "corridor_id bigint, date date, from_spot string, to_spot string, vehicle_id string, "
    "src_file string, src_row bigint, arrived_at timestamp_ntz, travel_seconds bigint",
    partition_by="date",
    rollup=Rollup(
        [*SECTION_DAY_KEYS, "vehicle_id"],
        [
            f"min_by({column}, (src_file, src_row)) AS {column}"
            for column in ("src_file", "src_row", "arrived_at", "travel_seconds")
        ],
    ),
)
SECTION_WINDOWS = Table(
    "section_travel_times",
    "from_spot string, to_spot string, window_start timestamp_ntz, passages bigint, "
    "sum_seconds double, mean_seconds double, min_seconds bigint, max_seconds bigint",
    partition_by="to_date(window_start)",
    rollup=Rollup(
        [*SECTION_KEYS, "window_start"],
        [
            "sum(passages) AS passages",
            "sum(sum_seconds) AS sum_seconds",
            "sum(sum_seconds) / sum(passages) AS mean_seconds",
            "min(min_seconds) AS min_seconds",
            "max(max_seconds) AS max_seconds",
        ],
    ),
)
SEEN_VEHICLES = Table(
    "seen_vehicles", "corridor_id bigint, date date, vehicle_id string", "date"
)
CORRIDOR_COUNTS = Table(
    "corridor_counts",
    "corridor_id bigint, date date, passages bigint, vehicles bigint, workbooks bigint",
    partition_by="date",
    rollup=Rollup.summing(CORRIDOR_DAY_KEYS, "passages", "vehicles", "workbooks"),
)


def upsert_first_passages(
    store: Store, passages: DataFrame, spots: DataFrame, sections: DataFrame
) -> None:
    """Upsert each vehicle's first passage in file order, even if it arrives out of order."""
    store.accumulate(
        FIRST_PASSAGES, get_first_passages(label_sections(passages, spots, sections))
    )


def update_section_windows(store: Store, timed_passages: DataFrame) -> None:
    """Add each timed passage to the two sliding windows that contain its arrival time."""
    seconds = F.col("travel_seconds")
    windowed_passages = timed_passages.select(
        *SECTION_KEYS,
        F.window("arrived_at", WINDOW_LENGTH, WINDOW_STEP).start.alias("window_start"),
        F.lit(1).alias("passages"),
        seconds.cast("double").alias("sum_seconds"),
        seconds.alias("min_seconds"),
        seconds.alias("max_seconds"),
    )
    store.accumulate(SECTION_WINDOWS, SECTION_WINDOWS.rollup(windowed_passages))


def update_corridor_counts(
    store: Store, workbooks: DataFrame, spots: DataFrame
) -> None:
    """Update daily corridor counts from new workbooks and quarantine the unusable ones."""
    workspace = store.workspace
    decoded = workspace.save(decode_workbooks(filter_new_files(store, workbooks)))
    record_files(store, decoded.withColumnRenamed("src_file", "file_name"))
    store.append(QUARANTINED_WORKBOOKS, get_unusable_workbooks(decoded))

    corridor_passages = workspace.save(
        filter_spots(filter_study_passages(parse_passages(decoded)), spots)
    )
    new_vehicles = store.append_unseen(SEEN_VEHICLES, corridor_passages, by="date")
    increments = (
        corridor_passages.groupBy(*CORRIDOR_DAY_KEYS)
        .agg(
            F.count("vehicle_id").alias("passages"),
            F.count_distinct("src_file").alias("workbooks"),
        )
        .join(
            new_vehicles.groupBy(*CORRIDOR_DAY_KEYS).count(),
            list(CORRIDOR_DAY_KEYS),
            "left",
        )
        .withColumn("vehicles", F.coalesce("count", F.lit(0)))
    )
    store.accumulate(CORRIDOR_COUNTS, increments)
