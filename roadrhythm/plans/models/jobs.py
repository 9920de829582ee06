"""Entry points for the models. The output folder is a `Store` of parameters and ``errors``."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrhythm.operators.series import latest_week_start
from roadrhythm.plans.area.profiles import (
    APPROACH_KEYS,
    build_intersection_curves,
    sum_by_hour,
)
from roadrhythm.plans.intersection.volumes import (
    SLOT_KEYS,
    attach_camera_id,
    unpivot_movements,
    build_dense_volumes,
    read_camera_inputs,
)
from roadrhythm.plans.models import demand_types, gap_fill, travel_time, volume_forecast
from roadrhythm.plans.models.evaluation import report_errors
from roadrhythm.plans.travel.network import timed_passages
from roadrhythm.plans.travel.study import FILE_ORDER
from roadrhythm.scratch import materialize, resolve_output_dir
from roadrhythm.sinks.store import Store
from roadrhythm.sources.tables import Input, read_table


def learned_gap_fill(
    spark: SparkSession, input_dir: Input, output_dir: str | None = None
) -> DataFrame:
    """Store learned fills for camera outages, and test the same fit on hidden, known counts."""
    log, cameras = read_camera_inputs(spark, input_dir)
    channels = gap_fill.mask_test_blocks(
        unpivot_movements(build_dense_volumes(log, cameras))
    )
    gaps = attach_camera_id(gap_fill.predict_gaps(channels), cameras)
    columns = [
        *SLOT_KEYS,
        "camera_id",
        "movement",
        "actual",
        "moving_fill",
        "predicted",
    ]
    predictions = materialize(gaps.select(columns))
    is_hidden = F.col("actual").isNotNull()
    store = Store(spark, resolve_output_dir(spark, output_dir))
    with store.transaction():
        store.replace(gap_fill.FILLS, predictions.filter(~is_hidden))
    report_errors(store, predictions.filter(is_hidden), baseline="moving_fill")
    return predictions.filter(is_hidden)


def hourly_volume_forecast(
    spark: SparkSession, input_dir: Input, output_dir: str | None = None
) -> DataFrame:
    """Forecast every approach's hours in the latest week from the weeks before it."""
    hourly = materialize(sum_by_hour(read_table(spark, input_dir, "approach_volume")))
    is_test = F.col("date") >= latest_week_start(hourly, "date")
    store = Store(spark, resolve_output_dir(spark, output_dir))
    volume_forecast.train(store, hourly.filter(~is_test))
    predictions = volume_forecast.forecast(store, hourly.filter(is_test)).select(
        *APPROACH_KEYS,
        "date",
        "hour",
        F.col("volume").alias("actual"),
        "baseline",
        "predicted"
    )
    report_errors(store, predictions)
    return predictions


def coming_week_volumes(
    spark: SparkSession, input_dir: Input, output_dir: str | None = None
) -> DataFrame:
    """Forecast every approach's hours in the seven days after the latest reading."""
    hourly = materialize(sum_by_hour(read_table(spark, input_dir, "approach_volume")))
    store = Store(spark, resolve_output_dir(spark, output_dir))
    volume_forecast.train(store, hourly)
    next_day = latest_week_start(hourly, "date") + timedelta(weeks=1)
    return volume_forecast.forecast_week(store, next_day)


def section_travel_time_model(
    spark: SparkSession, input_dir: Input, output_dir: str | None = None
) -> DataFrame:
    """Predict the travel time of every passage in the latest week from the weeks before it."""
    timed = timed_passages(read_table(spark, input_dir, "probe_passage"))
    first_day = latest_week_start(timed, "arrived_at")
    # Comparing the stamp as text lets the scan skip the other side's files.
    is_test = F.col("arrived_raw") >= first_day.isoformat().replace("-", "")
    store = Store(spark, resolve_output_dir(spark, output_dir))
    travel_time.train(store, timed.filter(~is_test))
    predictions = travel_time.predict(store, timed.filter(is_test)).select(
        *FILE_ORDER, F.col("travel_seconds").alias("actual"), "baseline", "predicted"
    )
    predictions = materialize(predictions)
    report_errors(store, predictions)
    return predictions


def intersection_demand_types(
    spark: SparkSession, input_dir: Input, output_dir: str | None = None
) -> DataFrame:
    """Sort all intersections into four types of daily rhythm, as a basis for forming areas."""
    hourly = sum_by_hour(read_table(spark, input_dir, "approach_volume"))
    store = Store(spark, resolve_output_dir(spark, output_dir))
    with store.transaction() as work:
        shapes = work.save(
            demand_types.normalise_demand_curves(build_intersection_curves(hourly))
        )
        types = store.replace(demand_types.TYPES, demand_types.assign_types(shapes))
        store.replace(
            demand_types.TYPE_CURVES, demand_types.compute_type_curves(shapes, types)
        )
    return types
