"""Per-intersection CSV exports for signal engineers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrhythm.functions.curves import collect_sorted
from roadrhythm.plans.intersection.features import GROUP_KEYS, get_channel_names
from roadrhythm.plans.intersection.periods import (
    compute_period_rates,
    build_majority_vote_plan,
)
from roadrhythm.schemas import CLASSIC_PLAN_HEADERS, CLASSIC_PROFILE_HEADERS
from roadrhythm.session import run_concurrently
from roadrhythm.sinks.csv_reports import as_fields, write_csv_per_group

_PARTITION_KEY = "intersection_id"


def write_fit(
    labelled: DataFrame,
    cameras: DataFrame,
    output_dir: str,
    classic_headers: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Write ``plan/`` and ``period_profile/`` from one materialized fit and return both tables."""
    plan = build_majority_vote_plan(labelled, "total")
    rates = compute_period_rates(labelled, cameras)
    run_concurrently(
        labelled.sparkSession,
        lambda: write_plans(plan, cameras, f"{output_dir}/plan", classic_headers),
        lambda: write_period_profiles(
            rates, cameras, f"{output_dir}/period_profile", classic_headers
        ),
    )
    return plan, rates


def write_plans(
    plan: DataFrame, cameras: DataFrame, path: str, classic_headers: bool = False
) -> None:
    """Write one CSV per intersection in ``cameras``, sorted by day type and time of day."""
    sort_cols = ["day_type", "hour", "minute"]
    columns = (
        list(CLASSIC_PLAN_HEADERS)
        if classic_headers
        else [*sort_cols, "period", "dates", "votes"]
    )
    names = list(CLASSIC_PLAN_HEADERS.values()) if classic_headers else columns
    headers = (
        cameras.select(_PARTITION_KEY).distinct().withColumn("fields", F.lit(names))
    )
    write_csv_per_group(
        headers,
        plan.withColumn("fields", as_fields(*columns)),
        _PARTITION_KEY,
        sort_cols,
        path,
    )


def write_period_profiles(
    rates: DataFrame, cameras: DataFrame, path: str, classic_headers: bool = False
) -> None:
    """Write one CSV per intersection: a row per day type and period, a rate column per channel."""
    rate_names = F.transform(
        "channels", lambda channel: F.concat(channel, F.lit("_RATE"))
    )
    first, *rest = (
        CLASSIC_PROFILE_HEADERS.values() if classic_headers else CLASSIC_PROFILE_HEADERS
    )
    names = F.concat(F.lit([first]), rate_names, F.lit(rest))
    periods = rates.groupBy(*GROUP_KEYS, "period").agg(
        collect_sorted(F.col("rate").cast("string"), "camera_id", "movement").alias(
            "rates"
        ),
        F.max("mean_total").alias("mean_total"),
    )
    values = F.concat(as_fields("period"), "rates", as_fields("mean_total", "day_type"))
    headers = get_channel_names(cameras).withColumn("fields", names)
    rows = periods.withColumn("fields", values)
    write_csv_per_group(headers, rows, _PARTITION_KEY, ["day_type", "period"], path)


def write_wide_volumes(slots: DataFrame, cameras: DataFrame, path: str) -> None:
    """Write one CSV per intersection: a row per slot in time order, a column per channel."""
    names = F.concat(F.lit(["slot_start", "day_type"]), "channels", F.lit(["total"]))
    volumes = F.col("volumes").cast("array<string>")
    values = F.concat(as_fields("slot_start", "day_type"), volumes, as_fields("total"))
    headers = get_channel_names(cameras).withColumn("fields", names)
    write_csv_per_group(
        headers,
        slots.withColumn("fields", values),
        _PARTITION_KEY,
        ["slot_start"],
        path,
    )
