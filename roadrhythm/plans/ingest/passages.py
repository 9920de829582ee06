"""Ingest and validate roadside-reader data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrhythm.functions.clock import parse_compact_stamp, seconds_between
from roadrhythm.operators.joins import join_lookup
from roadrhythm.operators.repeats import split_duplicate_candidates
from roadrhythm.plans.ingest.ledger import load_new_files
from roadrhythm.plans.travel.study import FILE_ORDER, SECTION_KEYS
from roadrhythm.schemas import TABLES, to_ddl
from roadrhythm.scratch import materialize
from roadrhythm.sinks.store import Store, Table
from roadrhythm.sources.inbox import Inbox
from roadrhythm.sources.workbooks import (
    decode_workbooks,
    parse_passages,
    get_unusable_workbooks,
)

_RAW_SCHEMA = to_ddl(TABLES["probe_passage"])
PASSAGES = Table("probe_passage", f"{_RAW_SCHEMA}, arrived_at timestamp_ntz")
QUARANTINED_WORKBOOKS = Table("quarantine", "file_name string, reason string")
CLEAN_PASSAGES = Table("probe_passage", f"{PASSAGES.schema}, departed_at timestamp_ntz")
QUARANTINED_PASSAGES = Table("quarantine", f"{_RAW_SCHEMA}, verdict string")


def load_workbooks(store: Store, inbox: Inbox) -> None:
    """Append passages from new workbooks and quarantine workbooks that contain none."""

    def load(new_workbooks: DataFrame) -> None:
        decoded = store.workspace.save(decode_workbooks(new_workbooks))
        store.append(PASSAGES, parse_passages(decoded))
        store.append(QUARANTINED_WORKBOOKS, get_unusable_workbooks(decoded))

    load_new_files(store, inbox, load)


def audit_workbooks(workbooks: DataFrame) -> DataFrame:
    """Report each workbook's ``status``, arrival time range and, for duplicates, ``copy_of``."""
    arrival = F.col("arrived_at")
    file_stats = (
        decode_workbooks(workbooks)
        .withColumn("arrived_at", parse_compact_stamp(F.col("arrived_raw")))
        .groupBy(
            F.col("src_file").alias("file_name"), F.col("file_status").alias("status")
        )
        .agg(
            F.count("src_row").alias("passages"),
            (F.count("src_row") - F.count(arrival)).alias("bad_arrivals"),
            F.min(arrival).alias("first_arrival"),
            F.max(arrival).alias("last_arrival"),
        )
    )
    files = materialize(
        workbooks.select(
            "file_name",
            F.length("content").cast("bigint").alias("size_bytes"),
            F.sha2("content", 256).alias("digest"),
        )
    )
    originals = files.groupBy("digest").agg(F.min("file_name").alias("original"))
    return (
        join_lookup(files, originals, ["digest"], ["file_name"])
        .join(file_stats, "file_name")
        .select(
            "file_name",
            "status",
            "size_bytes",
            "passages",
            "bad_arrivals",
            "first_arrival",
            "last_arrival",
            F.nullif("original", "file_name").alias("copy_of"),
        )
    )


def validate_passages(passages: DataFrame) -> DataFrame:
    """Add parsed timestamps and a ``verdict``: the first failed check, else 'repeat', else 'ok'.

    'repeat' marks a valid row with the same vehicle, section and arrival as an earlier valid row.
    Only duplicate candidates are compared, and only duplicated keys are joined back to them. This
    avoids shuffling most of the archive and keeps a heavily duplicated key from skewing one task.
    """
    arrived = F.col("arrived_at")
    departed = F.col("departed_at")
    seconds = F.col("travel_seconds")
    validation_error = (
        F.when(arrived.isNull(), "bad_arrival")
        .when(_is_blank("vehicle_id"), "no_vehicle")
        .when(_is_blank("from_spot") | _is_blank("to_spot"), "no_section")
        .when(departed.isNull(), "bad_departure")
        .when(seconds.isNull() | (seconds <= 0), "bad_duration")
        .when(seconds != seconds_between(departed, arrived), "mismatch")
    )
    timestamps = {
        "arrived_at": parse_compact_stamp(F.col("arrived_raw")),
        "departed_at": parse_compact_stamp(F.col("departed_raw")),
    }
    dedup_keys = ["vehicle_id", *SECTION_KEYS, "arrived_raw"]
    position = F.struct(*FILE_ORDER)
    unique_rows, candidates = (
        df.withColumns(timestamps).withColumn("fault", validation_error)
        for df in split_duplicate_candidates(passages, dedup_keys)
    )
    # Check validity inside the aggregate, because a filter would reparse the timestamps per check.
    first_position = F.min(F.when(F.col("fault").isNull(), position)).alias(
        "first_place"
    )
    key_stats = candidates.groupBy(*dedup_keys).agg(
        first_position, F.count("*").alias("count")
    )
    duplicates = materialize(key_stats.filter(F.col("count") > 1))
    verdict = F.coalesce(
        "fault", F.when(position > F.col("first_place"), "repeat"), F.lit("ok")
    )
    joined = join_lookup(
        candidates, duplicates, dedup_keys, FILE_ORDER, "left", key_counts=duplicates
    )
    combined = unique_rows.unionByName(joined, allowMissingColumns=True)
    return combined.select(*passages.columns, *timestamps, verdict.alias("verdict"))


def split_passages(store: Store, validated: DataFrame) -> None:
    """Write 'ok' passages with parsed timestamps; quarantine the rest as is, with their verdict."""
    with store.transaction():
        store.clear(CLEAN_PASSAGES)
        store.clear(QUARANTINED_PASSAGES)
        store.append_checked(
            CLEAN_PASSAGES, QUARANTINED_PASSAGES, validated, F.col("verdict") == "ok"
        )


def count_verdicts_by_file(store: Store) -> DataFrame:
    """Count ``passages`` per file and verdict, with each group's ``first_row`` for inspection."""
    clean = store.read(CLEAN_PASSAGES).select(*FILE_ORDER, F.lit("ok").alias("verdict"))
    verdicts = clean.unionByName(store.read(QUARANTINED_PASSAGES).select(clean.columns))
    return verdicts.groupBy("src_file", "verdict").agg(
        F.count("*").alias("passages"), F.min("src_row").alias("first_row")
    )


def _is_blank(column: str) -> Column:
    return F.col(column).isNull() | (F.col(column) == "")
