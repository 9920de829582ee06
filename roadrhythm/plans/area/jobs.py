"""Entry points for area plans. Most read ``approach_volume`` and ``area_map``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrhythm.functions.clock import day_type
from roadrhythm.operators.clustering import KMEANS, WARD
from roadrhythm.operators.vectors import dot_product
from roadrhythm.plans.area import (
    demand,
    exports,
    membership,
    periods,
    profiles,
    refresh,
)
from roadrhythm.plans.area.periods import K_STOP, SLOT_KEYS
from roadrhythm.plans.area.profiles import APPROACH_KEYS, AREA_KEYS, APPROACH_HOUR_KEYS
from roadrhythm.plans.ingest import incremental
from roadrhythm.plans.intersection import jobs as intersection_jobs
from roadrhythm.plans.intersection.exports import write_fit
from roadrhythm.plans.intersection.features import build_planning_slots
from roadrhythm.plans.intersection.periods import (
    DEFAULT_PERIODS,
    validate_period_count,
    label_slots,
)
from roadrhythm.plans.intersection.volumes import read_camera_inputs, select_cameras
from roadrhythm.scratch import materialize, resolve_output_dir
from roadrhythm.session import run_concurrently
from roadrhythm.sinks.csv_reports import as_fields, write_csv_per_group
from roadrhythm.sinks.store import Store
from roadrhythm.sources.deliveries import find_deliveries
from roadrhythm.sources.tables import Input, read_table


def area_plan(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    k_stop: int = K_STOP,
    profile_dir: str | None = None,
    classic_headers: bool = False,
) -> DataFrame:
    """Build one hourly schedule per area, selecting the best clustering method and period count.

    Writes all plans to ``area_plan.csv`` and each area's selected model to ``area_models/``. Set
    ``profile_dir`` to the output of `typical_profile_incremental` to avoid rescanning the readings.
    """
    periods.get_k_range(k_stop)
    plan = materialize(
        periods.select_best_plans(
            _load_feature_curves(spark, input_dir, profile_dir), k_stop
        )
    )
    exports.write_area_plan(
        plan, resolve_output_dir(spark, output_dir), classic_headers
    )
    return plan


def holiday_aware_plan(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    k: int = DEFAULT_PERIODS,
    k_stop: int = K_STOP,
    classic_headers: bool = False,
) -> DataFrame:
    """Build intersection and area plans, treating the dates in ``holiday_calendar`` as Sundays.

    Exports both plans and returns their union, with a ``scope`` column to distinguish them.
    Intersections use the repeatable fit. Gaps are still imputed from the neighbouring half-hours.
    """
    validate_period_count(k)
    periods.get_k_range(k_stop)
    calendar = read_table(spark, input_dir, "holiday_calendar")
    (holidays,) = calendar.agg(F.collect_set("date")).first()
    output_path = resolve_output_dir(spark, output_dir)

    def plan_intersections() -> DataFrame:
        camera_log, cameras = read_camera_inputs(spark, input_dir)
        slots = build_planning_slots(camera_log, cameras)
        slots = slots.withColumn("day_type", day_type("slot_start", holidays))
        labelled = materialize(
            label_slots(slots, k, repeatable=True, carry=["volumes"])
        )
        plan, _ = write_fit(labelled, cameras, output_path, classic_headers)
        return plan.selectExpr(
            "*", "'intersection' AS scope", "intersection_id AS plan_id"
        )

    def plan_areas() -> DataFrame:
        readings = read_table(spark, input_dir, "approach_volume")
        approach_profiles = profiles.build_approach_profiles(readings, holidays)
        channels = profiles.build_channel_curves(
            approach_profiles, _load_memberships(spark, input_dir)
        )
        plan = materialize(periods.build_plans_with_totals(channels, k_stop))
        exports.write_area_plan(plan, output_path, classic_headers)
        return plan.selectExpr(
            "*", "'area' AS scope", "area_id AS plan_id", "0 AS minute"
        )

    intersection_plans, area_plans = run_concurrently(
        spark, plan_intersections, plan_areas
    )
    combined = intersection_plans.unionByName(area_plans, allowMissingColumns=True)
    measures = ["mean_total", "dates", "votes", "method", "k", "score"]
    return combined.select(
        "scope", "plan_id", *SLOT_KEYS, "minute", "period", *measures
    )


def area_plan_refresh(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Ingest new counts and membership changes, and recompute plans for the affected areas only.

    The first run initialises plans from the input tables before applying any files. ``files_dir``
    holds the incoming files in the ``approach_volume/`` and ``area_map/`` subdirectories.
    """
    store = Store(spark, resolve_output_dir(spark, output_dir))
    feeds = ("approach_volume", "area_map")
    if not store.has(refresh.PLANS.name):
        refresh.initialize_plans(
            store, *(read_table(spark, input_dir, feed) for feed in feeds)
        )
    deliveries = (
        find_deliveries(spark, input_dir, feed, files_dir and f"{files_dir}/{feed}")
        for feed in feeds
    )
    return refresh.apply_new_files(store, *deliveries)


def area_period_profile(
    spark: SparkSession, input_dir: Input, k_stop: int = K_STOP
) -> DataFrame:
    """Return the volume on every approach in each period of the area plan, for signal timing."""
    channels = _load_channel_curves(spark, input_dir)
    plan = periods.select_best_plans(periods.build_feature_curves(channels), k_stop)
    return periods.compute_period_volumes(channels, plan)


def area_switch_schedule(
    spark: SparkSession, input_dir: Input, k_stop: int = K_STOP
) -> DataFrame:
    """Return the area plan as switching times for programming its members' signal controllers."""
    return periods.build_switch_schedule(
        periods.select_best_plans(_load_feature_curves(spark, input_dir), k_stop)
    )


def hourly_volumes(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Return the volume per approach and hour, whether detectors report hourly or more often."""
    hourly = _load_hourly_volumes(spark, input_dir)
    return hourly.select(
        *APPROACH_KEYS, "date", "hour", "day_type", "volume", "readings"
    )


def typical_profile(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Return the mean weekday, Saturday and Sunday profiles of every approach in every area."""
    hourly_profile = profiles.compute_hourly_profile(
        _load_hourly_volumes(spark, input_dir)
    )
    with_area = profiles.attach_area(
        hourly_profile, _load_memberships(spark, input_dir)
    )
    return with_area.select(*AREA_KEYS, *APPROACH_HOUR_KEYS, "dates", "mean_volume")


def area_features(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Return the clustering features: approach shares and the volume share for all 72 hours."""
    channels = _load_channel_curves(spark, input_dir)
    return profiles.build_feature_grid(
        profiles.add_channel_shares(channels, profiles.compute_area_totals(channels))
    )


def area_wide_profile(
    spark: SparkSession, input_dir: Input, output_dir: str | None = None
) -> DataFrame:
    """Export typical-day profiles to ``profile/``, one CSV per area and one column per approach."""
    channels = _load_channel_curves(spark, input_dir)
    names = profiles.get_channel_names(channels)
    slots = profiles.pivot_slot_volumes(channels)
    header = F.concat(F.lit(list(SLOT_KEYS)), "channels", F.lit(["total"]))
    values = F.concat(
        as_fields(*SLOT_KEYS),
        F.col("volumes").cast("array<string>"),
        as_fields("total"),
    )
    path = f"{resolve_output_dir(spark, output_dir)}/profile"
    write_csv_per_group(
        names.withColumn("fields", header),
        slots.withColumn("fields", values),
        *AREA_KEYS,
        SLOT_KEYS,
        path,
    )
    return slots.join(names, "area_id").select(
        *AREA_KEYS, *SLOT_KEYS, "channels", "volumes", "total"
    )


def area_pca_components(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Return each area's principal components and their explained variance."""
    return periods.compute_principal_components(_load_feature_curves(spark, input_dir))


def area_pca_scores(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Return the PCA scores for each area and hour, which are the input to clustering."""
    return _points(spark, input_dir).select(
        *AREA_KEYS,
        *SLOT_KEYS,
        F.size("vector").alias("components"),
        F.col("vector").alias("scores"),
        F.sqrt(dot_product("vector", "vector")).alias("norm"),
    )


def area_kmeans_periods(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Return each area's k-means candidates, with each hour's distance to its period's centroid."""
    fitted = periods.fit_candidate_plans(
        _points(spark, input_dir), [KMEANS], silhouettes=False
    )
    return fitted.select(*AREA_KEYS, "k", *SLOT_KEYS, "period", "distance")


def area_ward_periods(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Return each area's nested Ward candidates. Each splits one period of the previous one."""
    fitted = periods.fit_candidate_plans(
        _points(spark, input_dir), [WARD], silhouettes=False
    )
    period_size = F.count("*").over(Window.partitionBy(*AREA_KEYS, "k", "period"))
    return fitted.select(
        *AREA_KEYS, "k", *SLOT_KEYS, "period", period_size.alias("period_slots")
    )


def area_slot_silhouettes(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Return each hour's silhouette score for every Ward candidate."""
    fitted = periods.fit_candidate_plans(_points(spark, input_dir), [WARD])
    return fitted.select(
        *AREA_KEYS, "k", *SLOT_KEYS, "period", "nearest_other", "silhouette"
    )


def area_model_sweep(
    spark: SparkSession, input_dir: Input, k_stop: int = K_STOP
) -> DataFrame:
    """Return model selection scores for both clustering methods at every period count."""
    return periods.score_candidate_plans(_load_feature_curves(spark, input_dir), k_stop)


def area_members(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Return each area's intersections and their data coverage."""
    readings = read_table(spark, input_dir, "approach_volume")
    cameras = select_cameras(read_table(spark, input_dir, "camera_master"))
    return membership.describe_members(
        _load_memberships(spark, input_dir), readings, cameras
    )


def area_member_fit(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Correlate each intersection with the rest of its area to find poor fits for a shared plan."""
    curves = profiles.build_intersection_curves(_load_hourly_volumes(spark, input_dir))
    return membership.member_share_and_correlation(
        curves, _load_memberships(spark, input_dir)
    )


def linked_area_groups(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Find groups of areas that share intersections and therefore need coordinated plans."""
    return membership.find_connected_areas(_load_memberships(spark, input_dir))


def intersection_area_plan_agreement(
    spark: SparkSession, input_dir: Input
) -> DataFrame:
    """Measure agreement between each area's Ward candidates and its members' repeatable plans."""
    intersection_plans = intersection_jobs.repeatable_intersection_plan(
        spark, input_dir
    )
    area_plans = area_ward_periods(spark, input_dir)
    return membership.compute_plan_agreement(
        intersection_plans, area_plans, _load_memberships(spark, input_dir)
    )


def unusual_traffic_days(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Rank dates by their deviation from a typical day, to find holidays and incidents."""
    return demand.rank_anomalous_days(_load_hourly_volumes(spark, input_dir))


def weekly_demand_drift(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Return each intersection's week-over-week volume growth and distribution shift."""
    return demand.weekly_drift(_load_hourly_volumes(spark, input_dir))


def area_volume_rollup(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Return daily volume and busiest hour by intersection, by area and for the mapped network."""
    readings = read_table(spark, input_dir, "approach_volume")
    return demand.volume_rollup(readings, _load_memberships(spark, input_dir))


def _load_memberships(spark: SparkSession, input_dir: Input) -> DataFrame:
    return profiles.get_memberships(read_table(spark, input_dir, "area_map"))


def _load_hourly_volumes(spark: SparkSession, input_dir: Input) -> DataFrame:
    return profiles.sum_by_hour(read_table(spark, input_dir, "approach_volume"))


def _load_channel_curves(
    spark: SparkSession, input_dir: Input, profile_dir: str | None = None
) -> DataFrame:
    if profile_dir is None:
        approach_profiles = profiles.build_approach_profiles(
            read_table(spark, input_dir, "approach_volume")
        )
    else:
        store = Store(spark, profile_dir)
        store.require(incremental.MONTHLY_PROFILE.name)
        approach_profiles = incremental.read_profile(store)
    return profiles.build_channel_curves(
        approach_profiles, _load_memberships(spark, input_dir)
    )


def _load_feature_curves(
    spark: SparkSession, input_dir: Input, profile_dir: str | None = None
) -> DataFrame:
    return periods.build_feature_curves(
        _load_channel_curves(spark, input_dir, profile_dir)
    )


def _points(spark: SparkSession, input_dir: Input) -> DataFrame:
    return periods.slot_points(_load_feature_curves(spark, input_dir))
