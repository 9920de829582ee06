"""Train and apply a persisted period model to evaluate a plan on held-out slots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrhythm.functions.numbers import COMPARE_DECIMALS
from roadrhythm.operators.series import value_ranges
from roadrhythm.operators.vectors import mean_vectors, squared_distance
from roadrhythm.plans.intersection.features import GROUP_KEYS, slot_points
from roadrhythm.plans.intersection.periods import (
    CLOCK_SLOT_KEYS,
    label_slots,
    build_majority_vote_plan,
)
from roadrhythm.plans.intersection.volumes import SLOT_KEYS
from roadrhythm.sinks.store import Store, Table

_GROUP_SCHEMA = "intersection_id bigint, day_type int"
RANGES = Table("total_ranges", f"{_GROUP_SCHEMA}, least double, greatest double")
MEANS = Table("period_means", f"{_GROUP_SCHEMA}, period int, mean array<double>")
PLAN = Table("plan", f"{_GROUP_SCHEMA}, hour int, minute int, period int")


def train_period_model(store: Store, slots: DataFrame) -> None:
    """Save the scaling ranges, period centroids and majority-vote plan of the deterministic fit."""
    with store.transaction() as workspace:
        labelled = workspace.save(label_slots(slots, repeatable=True, carry=["vector"]))
        store.replace(RANGES, value_ranges(slots, GROUP_KEYS, "total"))
        store.replace(MEANS, mean_vectors(labelled, [*GROUP_KEYS, "period"], "mean"))
        store.replace(PLAN, build_majority_vote_plan(labelled))


def apply_period_model(store: Store, slots: DataFrame) -> DataFrame:
    """Assign each slot to the nearest period centroid and compare with its planned period."""
    distance = F.round(squared_distance("vector", "mean"), COMPARE_DECIMALS)
    planned = store.read(PLAN).withColumnRenamed("period", "planned_period")
    return (
        slot_points(slots, store.read(RANGES))
        .join(store.read(MEANS), list(GROUP_KEYS))
        .groupBy(*SLOT_KEYS, "day_type", "total")
        .agg(F.min_by("period", F.struct(distance, "period")).alias("nearest_period"))
        .withColumns({"hour": F.hour("slot_start"), "minute": F.minute("slot_start")})
        .join(planned, list(CLOCK_SLOT_KEYS), "left")
        .select(*SLOT_KEYS, "day_type", "total", "nearest_period", "planned_period")
        .withColumn(
            "matches", F.col("nearest_period").eqNullSafe(F.col("planned_period"))
        )
    )
