"""Incremental refresh of the plan table, recomputing only intersections with new counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrhythm.plans.ingest.ledger import APPLIED_FILES, Backlog, delivery
from roadrhythm.plans.intersection.features import build_planning_slots
from roadrhythm.plans.intersection.periods import CLOCK_SLOT_KEYS, build_repeatable_plan
from roadrhythm.plans.intersection.volumes import attach_intersection, prefilter_log
from roadrhythm.scratch import Workspace, materialize
from roadrhythm.sinks.store import Store, Table
from roadrhythm.sources.tables import TableFiles

PLANS = Table(
    "intersection_plan",
    "intersection_id bigint, day_type int, hour int, minute int, period int, dates bigint, "
    "votes bigint, agreement double",
    partition_by="pmod(xxhash64(intersection_id), 16)",
)


def apply_new_counts(store: Store, source: TableFiles, cameras: DataFrame) -> DataFrame:
    """Recompute plans for intersections with counts in unapplied files and return a change summary.

    An empty store is bootstrapped from the rows before the log's latest load date. If applied files
    have been rewritten, every row is treated as new. New plans are committed atomically and depend
    only on the log, so the refresh is idempotent.
    """
    with Workspace(store.spark) as workspace:
        backlog = Backlog.of(store, source, workspace)
        log, new_rows = source.read(), backlog.rows
        ledger_entries, metrics = workspace.save_and_measure(
            backlog.entries(
                new_rows.withColumns({"delivery": delivery(), "input_rows": F.lit(1)})
            ),
            latest=F.max("delivery").cast("string"),
        )
        if not store.has(APPLIED_FILES.name):
            is_new = F.to_date("loaded_at") == F.lit(metrics["latest"]).cast("date")
            historical_rows, new_rows = new_rows.filter(~is_new), new_rows.filter(
                is_new
            )
            with store.transaction():
                store.replace(
                    PLANS,
                    build_repeatable_plan(
                        build_planning_slots(historical_rows, cameras)
                    ),
                )
        previous_plans = store.read(PLANS)
        affected = materialize(find_affected_intersections(new_rows, cameras))
        with store.transaction():
            if backlog.rewritten:
                store.clear(PLANS)
                store.clear(APPLIED_FILES)
            _replan(store, log, cameras, affected)
            store.accumulate(APPLIED_FILES, ledger_entries)
    return compare_plans(previous_plans, store.read(PLANS), affected)


def find_affected_intersections(log: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return the intersections that have usable log rows, with the row count as ``new_rows``."""
    per_camera = log.filter(F.col("ts").isNotNull()).groupBy("camera_id").count()
    with_intersection = attach_intersection(per_camera, cameras)
    return with_intersection.groupBy("intersection_id").agg(
        F.sum("count").alias("new_rows")
    )


def compare_plans(
    before: DataFrame, after: DataFrame, affected: DataFrame
) -> DataFrame:
    """Return the refresh action and changed slot count for each intersection in either plan."""
    old_periods = before.select(*CLOCK_SLOT_KEYS, F.col("period").alias("old"))
    new_periods = after.select(*CLOCK_SLOT_KEYS, F.col("period").alias("new"))
    action = (
        F.when(F.col("rows_before") == 0, "created")
        .when(F.col("rows_after") == 0, "removed")
        .when(F.col("new_rows") == 0, "kept")
        .otherwise("replaced")
    )
    count_columns = ["new_rows", "rows_before", "rows_after", "changed_rows"]
    return (
        old_periods.join(new_periods, list(CLOCK_SLOT_KEYS), "full")
        .groupBy("intersection_id")
        .agg(
            F.count("old").alias("rows_before"),
            F.count("new").alias("rows_after"),
            F.count_if(~F.col("old").eqNullSafe(F.col("new"))).alias("changed_rows"),
        )
        .join(affected, "intersection_id", "left")
        .fillna({"new_rows": 0})
        .select("intersection_id", action.alias("action"), *count_columns)
    )


def _replan(
    store: Store, log: DataFrame, cameras: DataFrame, affected: DataFrame
) -> None:
    if partitions := PLANS.partitions_of(affected):
        affected_cameras = materialize(
            cameras.join(affected, "intersection_id", "left_semi")
        )
        new_plans = build_repeatable_plan(
            build_planning_slots(prefilter_log(log, affected_cameras), affected_cameras)
        )
        unaffected_plans = store.read(PLANS, partitions).join(
            affected, "intersection_id", "left_anti"
        )
        store.replace(PLANS, unaffected_plans.unionByName(new_plans), partitions)
