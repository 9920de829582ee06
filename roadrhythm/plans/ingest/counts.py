"""Ingest the camera and approach count feeds: validate lines, load them and upsert corrections."""

import re
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrhythm.functions.clock import parse_timestamp
from roadrhythm.functions.counts import go_volume, left_volume
from roadrhythm.functions.text import parse_integer
from roadrhythm.operators.joins import ROWS_PER_TASK, find_hot_keys
from roadrhythm.plans.ingest.ledger import load_new_files
from roadrhythm.schemas import (
    COUNTERS,
    CSV_HEADERS,
    MISSING_COUNT_MARKERS,
    TABLES,
    to_ddl,
)
from roadrhythm.scratch import Workspace
from roadrhythm.session import bounded_tasks
from roadrhythm.sinks.store import Store, Table
from roadrhythm.sources.deliveries import parse_fields
from roadrhythm.sources.inbox import Inbox

MAX_COUNT_DIGITS = 15

CAMERA_LOG = Table(
    "camera_log", f"{to_ddl(TABLES['camera_log'])}, file_name string", "to_date(ts)"
)
APPROACH_VOLUME = Table(
    "approach_volume",
    f"{to_ddl(TABLES['approach_volume'])}, file_name string",
    "to_date(ts)",
)
QUARANTINE = Table("quarantine", "file_name string, line string, status string")
# One row per camera and timestamp, with its logged and delivered row counts before deduplication.
# Rows written to this table must include a `day` column derived from the timestamp.
CURRENT_LOG = Table(
    "camera_log",
    f"{CAMERA_LOG.schema}, logged_rows bigint, delivered_rows bigint",
    "day",
    sort_by=("camera_id", "ts"),
)
_SORT_COLUMNS = (CURRENT_LOG.partition_by, *CURRENT_LOG.sort_by)


def check_camera_lines(chunks: DataFrame) -> DataFrame:
    """Return each line's validation ``status`` and, if 'ok', its typed camera, time and counters."""
    fields = parse_fields(chunks, "camera_log")
    parsed = fields.withColumn("ts", parse_timestamp(F.col("ts"), allow_slashes=True))
    error_conditions = {
        "bad_time": F.col("ts").isNull(),
        "no_camera": F.col("camera_id") == "",
        "bad_count": _has_invalid_count(*COUNTERS),
    }
    return _with_status(parsed, "camera_log", error_conditions)


def check_approach_lines(chunks: DataFrame) -> DataFrame:
    """Return each line's validation ``status`` and, if 'ok', its typed approach, time and volume."""
    parsed = (
        parse_fields(chunks, "approach_volume")
        .withColumn("ts", parse_timestamp(F.col("ts")))
        .withColumn(
            "intersection_id", parse_integer(F.col("intersection_id"), MAX_COUNT_DIGITS)
        )
    )
    error_conditions = {
        "bad_time": F.col("ts").isNull(),
        "bad_key": F.col("intersection_id").isNull() | (F.col("direction") == ""),
        "bad_count": _has_invalid_count("volume"),
    }
    return _with_status(parsed, "approach_volume", error_conditions)


def load_lines(
    store: Store, inbox: Inbox, validate: Callable[[DataFrame], DataFrame], table: Table
) -> None:
    """Append valid lines from new files to ``table`` and quarantine the rest."""

    def load_batch(chunks: DataFrame) -> None:
        store.append_checked(
            table, QUARANTINE, validate(chunks), F.col("status") == "ok"
        )

    load_new_files(store, inbox, load_batch)


def read_loaded_lines(store: Store, table: Table) -> DataFrame:
    """Return all loaded lines with their ``status``. Quarantined lines have null data columns."""
    valid_lines = store.read(table).withColumn("status", F.lit("ok"))
    return valid_lines.unionByName(store.read(QUARANTINE), allowMissingColumns=True)


def initialize_current_log(store: Store, log: DataFrame) -> None:
    """Deduplicate the log by camera and timestamp, and write it to the store."""
    lineage_columns = {
        "file_name": F.lit(None).cast("string"),
        "logged_rows": F.lit(1),
        "delivered_rows": F.lit(0),
    }
    valid_rows = log.filter("camera_id IS NOT NULL AND ts IS NOT NULL").withColumns(
        lineage_columns
    )
    with bounded_tasks(store.spark, log.count()), store.transaction() as work:
        store.replace(CURRENT_LOG, current_rows(work, valid_rows))


def merge_into_current_log(store: Store, inbox: Inbox) -> None:
    """Upsert valid lines from new files, rewriting only the affected date partitions."""
    lineage_columns = {"logged_rows": F.lit(0), "delivered_rows": F.lit(1)}

    def upsert_batch(chunks: DataFrame) -> None:
        lines = store.workspace.save(check_camera_lines(chunks)).withColumns(
            lineage_columns
        )
        store.append(QUARANTINE, lines.filter("status != 'ok'"))
        valid_lines = lines.filter("status = 'ok'")
        partitions = CURRENT_LOG.partitions_of(_with_day(valid_lines))
        deduplicate = partial(current_rows, store.workspace)
        with bounded_tasks(
            store.spark, lines.count() + store.read(CURRENT_LOG, partitions).count()
        ):
            store.merge(
                CURRENT_LOG, valid_lines, deduplicate, partitions, reduced=False
            )

    load_new_files(store, inbox, upsert_batch)


def current_rows(
    work: Workspace, versions: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return `winning_rows` in `CURRENT_LOG` order, so the write reuses the shuffle and sort.

    That shuffle has no map-side aggregation. To limit skew, camera-days with more than
    ``rows_per_task`` rows (e.g. from a stuck camera clock) are deduplicated first.
    """
    versions = _with_day(versions).select("day", *CURRENT_LOG.columns().names)
    join_keys = ["day", "camera_id"]
    hot_keys = find_hot_keys(versions.groupBy(*join_keys).count(), rows_per_task)
    if not hot_keys.isEmpty():
        non_skewed = versions.join(F.broadcast(hot_keys), join_keys, "left_anti")
        deduplicated = winning_rows(
            versions.join(F.broadcast(hot_keys), join_keys, "left_semi")
        )
        versions = non_skewed.unionByName(
            work.save(deduplicated.select(versions.columns))
        )
    # Cast day to string to match the partition value, so Spark knows the rows are already sorted.
    with_partition_key = versions.withColumn("day", F.col("day").cast("string"))
    return winning_rows(with_partition_key.repartitionByRange(*_SORT_COLUMNS))


def winning_rows(versions: DataFrame) -> DataFrame:
    """Deduplicate by camera and time, ranking by latest file, latest load, then highest volume."""
    volumes = (go_volume().alias("go_volume"), left_volume().alias("left_volume"))
    latest_version = F.max(
        F.struct("file_name", "loaded_at", *volumes, *COUNTERS)
    ).alias("winner")
    row_count_columns = ("logged_rows", "delivered_rows")
    return (
        versions.groupBy(*_SORT_COLUMNS)
        .agg(
            latest_version,
            *(F.sum(column).alias(column) for column in row_count_columns),
        )
        .select(*_SORT_COLUMNS, "winner.*", *row_count_columns)
    )


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("day", F.to_date("ts"))


def _has_invalid_count(*columns: str) -> Column:
    """Flag invalid counts with one regex per line. Fields never contain the newline delimiter."""
    count_pattern = "|".join(
        [rf"-?\d{{1,{MAX_COUNT_DIGITS}}}", *map(re.escape, MISSING_COUNT_MARKERS)]
    )
    return ~F.concat_ws("\n", *columns, F.lit("")).rlike(
        rf"\A(?:(?:{count_pattern})\n)*+\z"
    )


def _with_status(
    fields: DataFrame, feed: str, error_conditions: Mapping[str, Column]
) -> DataFrame:
    """Set ``status`` to the first error. Valid lines keep typed values; others keep raw text."""
    errors = (
        F.when(condition, error_code)
        for error_code, condition in error_conditions.items()
    )
    cast_exprs = (
        f"if(status = 'ok', try_cast({column} AS {TABLES[feed][column]}), NULL) AS {column}"
        for column in CSV_HEADERS[feed].values()
    )
    return fields.withColumn(
        "status", F.coalesce("fault", *errors, F.lit("ok"))
    ).selectExpr(
        "file_name",
        "status",
        "localtimestamp() AS loaded_at",
        "if(status = 'ok', NULL, line) AS line",
        *cast_exprs,
    )
