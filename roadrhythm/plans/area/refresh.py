"""Incrementally refresh stored area plans, recomputing only the areas affected by new deliveries.

The store also holds the profiles and memberships, so a refresh never rescans historical readings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrhythm.plans.area import periods, profiles
from roadrhythm.plans.area.periods import SLOT_KEYS
from roadrhythm.plans.area.profiles import AREA_KEYS
from roadrhythm.plans.ingest import incremental
from roadrhythm.plans.ingest.counts import QUARANTINE, check_approach_lines
from roadrhythm.plans.ingest.incremental import MONTHLY_PROFILE
from roadrhythm.plans.ingest.ledger import LOADED_FILES, open_new_files
from roadrhythm.plans.ingest.lookups import AREAS, apply_area_files
from roadrhythm.scratch import materialize
from roadrhythm.sinks.store import Store, Table
from roadrhythm.sources.inbox import Inbox

PLANS = Table(
    "area_plan",
    "area_id bigint, day_type int, hour int, period int, method string, k int, score double, "
    "mean_total double",
    partition_by="pmod(xxhash64(area_id), 16)",
)
LOADED_MAP_FILES = Table("loaded_map_files", LOADED_FILES.schema)


def initialize_plans(store: Store, readings: DataFrame, area_map: DataFrame) -> None:
    """Populate an empty store with the monthly profiles, memberships and every area's plan."""
    memberships = profiles.get_memberships(area_map).withColumn(
        "file_name", F.lit(None).cast("string")
    )
    # Plans do not depend on load timestamps, and an export may not include them.
    readings = readings.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
    with store.transaction():
        store.replace(MONTHLY_PROFILE, incremental.aggregate_monthly(readings))
        store.replace(PLANS, _build_plans(store, store.replace(AREAS, memberships)))


def apply_new_files(store: Store, volume_files: Inbox, map_files: Inbox) -> DataFrame:
    """Ingest new files from both feeds and recompute the affected plans in a single transaction.

    Returns one row per area and slot in the old or new plans, with the action taken on the area.
    """
    old_plans = store.read(PLANS)
    with store.transaction() as work:
        lines = work.save(check_approach_lines(open_new_files(store, volume_files)))
        readings = lines.filter("status = 'ok'")
        store.append(QUARANTINE, lines.filter("status != 'ok'"))
        store.merge(
            MONTHLY_PROFILE,
            incremental.aggregate_monthly(readings),
            incremental.add_months,
        )
        map_chunks = open_new_files(store, map_files, LOADED_MAP_FILES)
        remapped_areas = apply_area_files(store, store.read(AREAS), map_chunks)

        memberships = store.read(AREAS)
        updated_areas = memberships.join(
            readings.select("intersection_id").distinct(), "intersection_id"
        )
        affected_areas = materialize(
            updated_areas.select(*AREA_KEYS)
            .union(remapped_areas.select(*AREA_KEYS))
            .distinct()
        )
        if partitions := PLANS.partitions_of(affected_areas):
            new_plans = _build_plans(
                store, memberships.join(affected_areas, "area_id", "left_semi")
            )
            unchanged_plans = store.read(PLANS, partitions).join(
                affected_areas, "area_id", "left_anti"
            )
            store.replace(PLANS, unchanged_plans.unionByName(new_plans), partitions)
    return _compare_plans(old_plans, store.read(PLANS), affected_areas)


def _build_plans(store: Store, memberships: DataFrame) -> DataFrame:
    hourly_profile = incremental.read_profile(store).join(
        memberships, "intersection_id", "left_semi"
    )
    return periods.build_plans_with_totals(
        profiles.build_channel_curves(hourly_profile, memberships)
    )


def _compare_plans(
    old_plans: DataFrame, new_plans: DataFrame, affected_areas: DataFrame
) -> DataFrame:
    join_keys = [*AREA_KEYS, *SLOT_KEYS]
    action = (
        F.when(F.col("previous_period").isNull(), "created")
        .when(F.col("period").isNull(), "removed")
        .when(F.col("is_touched"), "replaced")
        .otherwise("kept")
    )
    return (
        old_plans.selectExpr(*join_keys, "period AS previous_period")
        .join(new_plans, join_keys, "full")
        .join(affected_areas.withColumn("is_touched", F.lit(True)), "area_id", "left")
        .select(
            *join_keys,
            action.alias("action"),
            "previous_period",
            *new_plans.drop(*join_keys).columns,
        )
    )
