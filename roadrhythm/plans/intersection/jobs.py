"""Entry points for intersection plans. All read ``camera_log`` and ``camera_master``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrhythm.functions.clock import DAY_TYPES, day_type
from roadrhythm.operators.clustering import label_with_best
from roadrhythm.operators.series import latest_week_start
from roadrhythm.plans.intersection import (
    counts,
    exports,
    features,
    holdout,
    periods,
    refresh,
    volumes,
)
from roadrhythm.plans.intersection.features import GROUP_KEYS
from roadrhythm.plans.intersection.periods import DEFAULT_PERIODS
from roadrhythm.plans.intersection.volumes import (
    CAMERA_KEYS,
    SLOT_KEYS,
    read_camera_inputs,
)
from roadrhythm.scratch import materialize, resolve_output_dir
from roadrhythm.sinks.store import Store, Table
from roadrhythm.sources.tables import Input, find_table, read_table

SLOT_PERIODS = Table(
    "slot_periods",
    "intersection_id bigint, slot_start timestamp_ntz, day_type int, total double, period int, "
    "distance double",
)


def intersection_plan(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    intersection_ids: Sequence[int] | None = None,
    k: int = DEFAULT_PERIODS,
    legacy_total: bool = False,
    day_types: Sequence[int] = DAY_TYPES,
    classic_headers: bool = False,
) -> DataFrame:
    """Assign one of k periods to each half-hour of a weekday, Saturday and Sunday.

    Writes each selected intersection's plan to ``plan/`` and its period traffic profiles, from the
    same fit, to ``period_profile/``. Files for other intersections are not modified.
    """
    fit = _fit_periods(spark, input_dir, intersection_ids, day_types, k, legacy_total)
    plan, _ = exports.write_fit(
        *fit, resolve_output_dir(spark, output_dir), classic_headers
    )
    return plan.drop("mean_total")


def intersection_period_profile(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    intersection_ids: Sequence[int] | None = None,
    k: int = DEFAULT_PERIODS,
    legacy_total: bool = False,
    day_types: Sequence[int] = DAY_TYPES,
    classic_headers: bool = False,
) -> DataFrame:
    """Return each period's turning rates and vehicles per half-hour, for signal phase timing.

    Runs the same fit and writes the same files as `intersection_plan`, but returns the profile.
    """
    fit = _fit_periods(spark, input_dir, intersection_ids, day_types, k, legacy_total)
    _, rates = exports.write_fit(
        *fit, resolve_output_dir(spark, output_dir), classic_headers
    )
    return rates.select(
        *GROUP_KEYS, "period", "camera_id", "movement", "rate", "mean_total", "slots"
    )


def movement_volumes(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Return straight-or-right and left-turn volumes per camera and half-hour."""
    log, cameras = read_camera_inputs(spark, input_dir)
    camera_volumes = volumes.attach_intersection(
        volumes.aggregate_camera_volumes(log), cameras
    )
    with_day_type = camera_volumes.withColumn("day_type", day_type("slot_start"))
    return with_day_type.select(
        *CAMERA_KEYS, "slot_start", "day_type", "go_volume", "left_volume", "log_rows"
    )


def imputed_volumes(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Return the volume per channel and slot, with ``source`` marking it as observed or imputed."""
    log, cameras = read_camera_inputs(spark, input_dir)
    filled = volumes.fill_gaps(volumes.build_dense_volumes(log, cameras))
    channels = volumes.unpivot_movements(volumes.attach_camera_id(filled, cameras))
    return channels.select(*SLOT_KEYS, "camera_id", "movement", "volume", "source")


def slot_totals(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Return each slot's full and legacy totals, and whether each qualifies it for planning."""
    filled = volumes.fill_gaps(
        volumes.build_dense_volumes(*read_camera_inputs(spark, input_dir))
    )
    return features.summarise_slots(filled).select(
        *SLOT_KEYS,
        "day_type",
        "total",
        "legacy_total",
        "filled_channels",
        (F.col("total") > 0).alias("kept"),
        (F.col("legacy_total") > 0).alias("legacy_kept"),
    )


def intersection_features(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Return the clustering features: each channel's share of a slot and its scaled total."""
    log, cameras = read_camera_inputs(spark, input_dir)
    filled = materialize(volumes.fill_gaps(volumes.build_dense_volumes(log, cameras)))
    return volumes.attach_camera_id(
        features.build_channel_features(filled), cameras
    ).select(
        *SLOT_KEYS,
        "camera_id",
        "movement",
        "day_type",
        "total",
        "share",
        "scaled_total",
    )


def intersection_wide_volumes(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    intersection_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Export gap-filled volumes to ``volumes/``: a CSV per intersection, a column per channel."""
    log, cameras = read_camera_inputs(spark, input_dir, intersection_ids)
    slots = features.build_planning_slots(log, cameras)
    exports.write_wide_volumes(
        slots, cameras, f"{resolve_output_dir(spark, output_dir)}/volumes"
    )
    with_channels = slots.join(features.get_channel_names(cameras), "intersection_id")
    return with_channels.select(*SLOT_KEYS, "day_type", "channels", "volumes", "total")


def intersection_slot_periods(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    k: int = DEFAULT_PERIODS,
) -> DataFrame:
    """Save the period label of every slot, from which the plan and profile are derived."""
    labelled = periods.label_slots(_read_planning_slots(spark, input_dir), k)
    store = Store(spark, resolve_output_dir(spark, output_dir))
    with store.transaction():
        store.replace(SLOT_PERIODS, labelled)
    return store.read(SLOT_PERIODS)


def repeatable_slot_periods(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Label every slot with a period, using deterministic, auditable initial centroids."""
    return periods.label_slots(
        _read_planning_slots(spark, input_dir), repeatable=True
    ).drop("distance")


def repeatable_intersection_plan(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Return the deterministic plan, with each half-hour's agreement rate across dates."""
    return periods.build_repeatable_plan(_read_planning_slots(spark, input_dir))


def repeatable_period_profile(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Return turning rates and mean volumes for each period of the deterministic fit."""
    log, cameras = read_camera_inputs(spark, input_dir)
    slots = features.build_planning_slots(log, cameras)
    labelled = periods.label_slots(slots, repeatable=True, carry=["volumes"])
    return periods.compute_period_rates(labelled, cameras)


def intersection_period_count_sweep(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    k_stop: int = 10,
) -> DataFrame:
    """Select the number of periods for each intersection and day type by silhouette score.

    Writes the plan for each group's best k to ``plan/``.
    """
    log, cameras = read_camera_inputs(spark, input_dir)
    slots = features.build_planning_slots(log, cameras)
    fitted = materialize(periods.fit_period_counts(slots, k_stop).drop("nearest_other"))
    scores = materialize(periods.score_period_counts(fitted))
    plan = periods.build_majority_vote_plan(label_with_best(fitted, scores, GROUP_KEYS))
    exports.write_plans(plan, cameras, f"{resolve_output_dir(spark, output_dir)}/plan")
    measures = ["points", "total_ss", "within_ss", "score", "structure", "chosen"]
    return scores.select(*GROUP_KEYS, "k", *measures)


def approx_plan_silhouette(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Estimate the deterministic fit's silhouette score without computing all pairwise distances."""
    return periods.estimate_silhouette(_read_planning_slots(spark, input_dir))


def intersection_switch_schedule(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Convert the deterministic plan to switching times for programming a signal controller."""
    return periods.build_switch_schedule(repeatable_intersection_plan(spark, input_dir))


def intersection_plan_refresh(
    spark: SparkSession, input_dir: Input, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored plans that have new counts, and report the changes.

    New counts come from files that have not been applied yet. The first run builds plans from all
    data before the latest load date and then applies that date's counts.
    """
    cameras = volumes.select_cameras(read_table(spark, input_dir, "camera_master"))
    store = Store(spark, resolve_output_dir(spark, output_dir))
    return refresh.apply_new_counts(
        store, find_table(spark, input_dir, "camera_log"), cameras
    )


def plan_holdout_backtest(
    spark: SparkSession, input_dir: Input, output_dir: str | None = None
) -> DataFrame:
    """Train a plan on data before the latest week and evaluate it on that week's traffic."""
    slots = _read_planning_slots(spark, input_dir)
    is_test = F.to_date("slot_start") >= latest_week_start(slots, "slot_start")
    store = Store(spark, resolve_output_dir(spark, output_dir))
    holdout.train_period_model(store, slots.filter(~is_test))
    return holdout.apply_period_model(store, slots.filter(is_test))


def legacy_repeatable_plan(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    intersection_ids: Sequence[int] | None = None,
    k: int = DEFAULT_PERIODS,
    day_types: Sequence[int] = DAY_TYPES,
) -> DataFrame:
    """Write the deterministic plan and profile using the legacy total and classic headers.

    Returns the union of both, distinguished by the ``part`` column.
    """
    fit = _fit_periods(
        spark,
        input_dir,
        intersection_ids,
        day_types,
        k,
        legacy_total=True,
        repeatable=True,
    )
    plan, rates = exports.write_fit(
        *fit, resolve_output_dir(spark, output_dir), classic_headers=True
    )
    plan = plan.withColumnRenamed("dates", "slots").withColumn("part", F.lit("plan"))
    combined = plan.unionByName(
        rates.withColumn("part", F.lit("profile")), allowMissingColumns=True
    )
    measures = ["slots", "votes", "mean_total", "rate"]
    return combined.select(
        "part", *periods.CLOCK_SLOT_KEYS, "period", "camera_id", "movement", *measures
    )


def legacy_total_impact(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Measure how much each deterministic plan differs between the legacy and full totals."""
    filled = volumes.fill_gaps(
        volumes.build_dense_volumes(*read_camera_inputs(spark, input_dir))
    )
    return periods.compare_totals(materialize(filled))


def intersection_coverage(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Report each intersection's cameras and the coverage of its observed history."""
    return counts.compute_coverage(*read_camera_inputs(spark, input_dir))


def turning_counts_by_class(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Return classified turning counts per camera and day type, keeping right turns separate."""
    return counts.count_by_vehicle_class(*read_camera_inputs(spark, input_dir))


def intersection_peak_hour(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Return each date's peak hour and peak-hour factor, used to set peak-period green times."""
    return counts.find_peak_hours(*read_camera_inputs(spark, input_dir))


def _read_planning_slots(spark: SparkSession, input_dir: Input) -> DataFrame:
    return features.build_planning_slots(*read_camera_inputs(spark, input_dir))


def _fit_periods(
    spark: SparkSession,
    input_dir: Input,
    intersection_ids: Sequence[int] | None,
    day_types: Sequence[int],
    k: int,
    legacy_total: bool,
    repeatable: bool = False,
) -> tuple[DataFrame, DataFrame]:
    periods.validate_period_count(k)
    log, cameras = read_camera_inputs(spark, input_dir, intersection_ids)
    slots = features.build_planning_slots(log, cameras, legacy_total)
    slots = features.select_day_types(slots, day_types)
    return (
        materialize(periods.label_slots(slots, k, repeatable, carry=["volumes"])),
        cameras,
    )
