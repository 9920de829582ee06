"""Incrementally update aggregates from daily deliveries without reprocessing historical rows.

A *delivery* is all rows with the same ``loaded_at`` date. Its rows may arrive any number of days
late and may span any number of files, arriving before or after a run.
"""

import logging
from collections import defaultdict
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrhythm.functions.clock import day_type
from roadrhythm.functions.numbers import sum_or_zero
from roadrhythm.plans.area.profiles import APPROACH_HOUR_KEYS, filter_valid_readings
from roadrhythm.plans.ingest.ledger import APPLIED_FILES, Backlog, delivery
from roadrhythm.plans.intersection.volumes import aggregate_camera_volumes
from roadrhythm.scratch import Workspace
from roadrhythm.sinks.store import Store, Table
from roadrhythm.sources.tables import TableFiles

_log = logging.getLogger(__name__)

HALF_HOURS = Table(
    "half_hour_volumes",
    "camera_id string, slot_start timestamp_ntz, go_volume bigint, left_volume bigint, "
    "log_rows bigint, deliveries bigint, last_loaded_at timestamp_ntz, load_dates array<date>",
    partition_by="to_date(slot_start)",
)
# days_seen is a bitmask: bit d is set if the hour has data on day d of the month. This keeps the
# distinct date count exact with late-arriving rows, while only affected months are rewritten.
MONTHLY_PROFILE = Table(
    "monthly_profile",
    "intersection_id bigint, direction string, day_type int, hour int, month date, "
    "volume_sum bigint, days_seen bigint, last_loaded_at timestamp_ntz",
    partition_by="concat(month, '_', day_type)",
)

# Key in `Store.notes` for the list of applied delivery dates.
APPLIED_DELIVERIES_KEY = "applied_deliveries"


def update_half_hours(store: Store, log: TableFiles) -> None:
    """Merge new camera log deliveries into the stored half-hour volumes."""
    apply_deliveries(
        store, HALF_HOURS, log, _aggregate_half_hours_by_delivery, _merge_half_hours
    )


def update_profile(store: Store, readings: TableFiles) -> None:
    """Merge new deliveries of readings into the stored monthly profiles."""

    def aggregate_by_delivery(rows: DataFrame) -> DataFrame:
        return aggregate_monthly(rows, "input_file", delivery())

    apply_deliveries(
        store, MONTHLY_PROFILE, readings, aggregate_by_delivery, add_months
    )


def read_profile(store: Store) -> DataFrame:
    """Return each approach's hourly profile, aggregated over all stored months."""
    grouped = store.read(MONTHLY_PROFILE).groupBy(*APPROACH_HOUR_KEYS)
    volume_sum = F.sum("volume_sum")
    date_count = F.sum(F.bit_count("days_seen"))
    return grouped.agg(
        volume_sum.alias("volume_sum"),
        date_count.alias("dates"),
        (volume_sum / date_count).alias("mean_volume"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def apply_deliveries(
    store: Store,
    table: Table,
    source: TableFiles,
    aggregate: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge each pending delivery, oldest first, in a transaction that also records its files.

    Only files with pending data are read. ``aggregate`` reduces them in one scan to the table's
    rows per ``input_file`` and ``delivery``, with an ``input_rows`` count. If previously applied
    files have been rewritten, the table is rebuilt, provided that no delivery has lost rows.
    """
    with Workspace(store.spark) as work:
        backlog = Backlog.of(store, source, work)
        changes, metrics = work.save_and_measure(
            aggregate(backlog.rows).hint("rebalance", "delivery"),
            partition_by=["delivery"],
            touched=F.collect_set(
                F.struct(F.col("delivery").cast("string"), table.partition())
            ),
        )
        partitions_by_day = defaultdict(list)
        for day, partition in metrics["touched"]:
            partitions_by_day[day].append(partition)
        ledger_entries = work.save(backlog.entries(changes))
        days = sorted(partitions_by_day)
        if backlog.rewritten:
            _reset_store(store, table, ledger_entries)
        for day in days:
            in_delivery = F.col("delivery") == date.fromisoformat(day)
            with store.transaction():
                store.merge(
                    table,
                    changes.filter(in_delivery),
                    combine,
                    partitions_by_day[day],
                    reduced=False,
                )
                # Files with no valid rows are recorded with the last delivery.
                should_record = F.coalesce(in_delivery, F.lit(day == days[-1]))
                store.accumulate(APPLIED_FILES, ledger_entries.filter(should_record))
                store.notes[APPLIED_DELIVERIES_KEY] = sorted(
                    {*store.notes.get(APPLIED_DELIVERIES_KEY, []), day}
                )


def aggregate_monthly(readings: DataFrame, *also_by: Column | str) -> DataFrame:
    """Aggregate readings into `MONTHLY_PROFILE` rows."""
    profile_columns = {
        "day_type": day_type("ts"),
        "hour": F.hour("ts"),
        "month": F.trunc(F.to_date("ts"), "month"),
        "volume_sum": F.col("volume"),
        "days_seen": F.expr("shiftleft(1L, day(ts))"),
        "last_loaded_at": F.col("loaded_at"),
    }
    return add_months(
        filter_valid_readings(readings).withColumns(profile_columns), *also_by
    )


def add_months(rows: DataFrame, *also_by: Column | str) -> DataFrame:
    """Merge partial `MONTHLY_PROFILE` aggregates into one row per key."""
    return rows.groupBy(*APPROACH_HOUR_KEYS, "month", *also_by).agg(
        sum_or_zero("volume_sum").alias("volume_sum"),
        F.bit_or("days_seen").alias("days_seen"),
        F.max("last_loaded_at").alias("last_loaded_at"),
        F.count("*").alias("input_rows"),
    )


def _reset_store(store: Store, table: Table, source_entries: DataFrame) -> None:
    negated_entries = store.read(APPLIED_FILES).withColumn(
        "input_rows", -F.col("input_rows")
    )
    row_diffs = (
        source_entries.unionByName(negated_entries)
        .groupBy("delivery")
        .agg(F.sum("input_rows").alias("rows"))
    )
    if incomplete_deliveries := sorted(
        str(row.delivery) for row in row_diffs.filter("rows < 0").collect()
    ):
        raise ValueError(
            f"Files applied to {store.path} were rewritten, and it cannot be built again without "
            f"the deliveries of {', '.join(incomplete_deliveries)}"
        )
    _log.warning("Files applied to %s were rewritten, so it is built again", store.path)
    with store.transaction():
        store.clear(table)
        store.clear(APPLIED_FILES)
        store.notes[APPLIED_DELIVERIES_KEY] = []


def _aggregate_half_hours_by_delivery(log: DataFrame) -> DataFrame:
    extra_aggs = [
        F.lit(1).alias("deliveries"),
        F.max("loaded_at").alias("last_loaded_at"),
    ]
    volumes = aggregate_camera_volumes(
        log, also_by=[F.col("input_file"), delivery()], extra=extra_aggs
    )
    return volumes.selectExpr(
        "*", "array(delivery) AS load_dates", "log_rows AS input_rows"
    )


def _merge_half_hours(rows: DataFrame) -> DataFrame:
    # Track distinct load dates so that a delivery split across files is counted only once.
    load_dates = F.array_distinct(F.flatten(F.collect_set("load_dates")))
    return rows.groupBy("camera_id", "slot_start").agg(
        *(
            F.sum(column).alias(column)
            for column in ("go_volume", "left_volume", "log_rows")
        ),
        F.size(load_dates).alias("deliveries"),
        F.max("last_loaded_at").alias("last_loaded_at"),
        load_dates.alias("load_dates"),
    )
