"""Aggregate five-minute camera counts into a dense half-hourly series for each camera.

A *slot* is a half-hour in which any camera of the intersection reported. A *channel* is one of a
camera's two flows, 'GO' or 'LEFT'.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrhythm.functions.clock import SLOT_MINUTES, slot_start
from roadrhythm.functions.counts import CHANNEL_MOVEMENTS, go_volume, left_volume
from roadrhythm.operators.joins import fits_broadcast
from roadrhythm.operators.series import MovingWindow
from roadrhythm.scratch import materialize
from roadrhythm.sources.tables import Input, read_table

CAMERA_KEYS = ("intersection_id", "camera_id")
# Dense series are keyed by camera number, which is cheaper to shuffle and sort than the camera id.
SERIES_KEYS = ("intersection_id", "camera_number")
SLOT_KEYS = ("intersection_id", "slot_start")


def read_camera_inputs(
    spark: SparkSession,
    input_dir: Input,
    intersection_ids: Collection[int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read the camera log and camera lookup, optionally filtered to ``intersection_ids``."""
    log = read_table(spark, input_dir, "camera_log")
    cameras = select_cameras(
        read_table(spark, input_dir, "camera_master"), intersection_ids
    )
    if intersection_ids is None:
        return log, cameras
    cameras = materialize(cameras)
    (known_ids,) = cameras.agg(F.collect_set("intersection_id")).first()
    if unknown_ids := sorted(set(intersection_ids) - set(known_ids)):
        raise ValueError(
            f"The register lists no camera at intersection(s) {unknown_ids}"
        )
    return prefilter_log(log, cameras), cameras


def select_cameras(
    master: DataFrame, intersection_ids: Collection[int] | None = None
) -> DataFrame:
    """Return distinct ``(intersection_id, camera_id)`` pairs, optionally filtered by intersection.

    ``camera_number`` indexes an intersection's cameras in id order, from 0 to ``last_number``.
    """
    pairs = master.select(*CAMERA_KEYS).filter(
        "intersection_id IS NOT NULL AND camera_id IS NOT NULL"
    )
    if intersection_ids is not None:
        pairs = pairs.filter(F.col("intersection_id").isin(list(intersection_ids)))
    intersection_window = Window.partitionBy("intersection_id")
    return pairs.distinct().select(
        *CAMERA_KEYS,
        (F.row_number().over(intersection_window.orderBy("camera_id")) - 1).alias(
            "camera_number"
        ),
        (F.count("*").over(intersection_window) - 1).cast("int").alias("last_number"),
    )


def prefilter_log(log: DataFrame, cameras: DataFrame) -> DataFrame:
    """Filter the log to ``cameras`` at scan time if the lookup is small enough to broadcast.

    Otherwise filtering is deferred to `attach_intersection`, which runs after aggregation.
    """
    return (
        log.join(cameras, "camera_id", "left_semi") if fits_broadcast(cameras) else log
    )


def aggregate_camera_volumes(
    log: DataFrame,
    minutes: int = SLOT_MINUTES,
    also_by: Sequence[Column] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``go_volume``, ``left_volume`` and ``log_rows`` per ``camera_id`` and ``slot_start``.

    This is the only shuffle of log rows. Map-side partial aggregation limits skew, as each camera
    shuffles one row per slot and task. Negative counts and duplicate rows are summed as is.
    """
    return (
        log.filter(F.col("camera_id").isNotNull())
        .withColumn("slot_start", slot_start("ts", minutes))
        .groupBy("camera_id", "slot_start", *also_by)
        .agg(
            F.sum(go_volume()).alias("go_volume"),
            F.sum(left_volume()).alias("left_volume"),
            F.count("*").alias("log_rows"),
            *extra,
        )
    )


def attach_intersection(per_camera: DataFrame, cameras: DataFrame) -> DataFrame:
    """Add ``intersection_id``. Unknown cameras are dropped and shared ones join each intersection."""
    return per_camera.join(cameras, "camera_id")


def attach_camera_id(series: DataFrame, cameras: DataFrame) -> DataFrame:
    """Add ``camera_id`` to rows keyed by camera number."""
    return series.join(cameras.select(*SERIES_KEYS, "camera_id"), list(SERIES_KEYS))


def build_dense_volumes(log: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return one row per registered camera and intersection slot, with nulls for missing volumes."""
    return add_missing_camera_rows(
        attach_intersection(aggregate_camera_volumes(log), cameras)
    )


def add_missing_camera_rows(volumes: DataFrame) -> DataFrame:
    """Densify half-hourly volumes already joined to their intersection (see `build_dense_volumes`).

    Each reporting camera also emits the missing camera numbers before it, and the last one emits
    those after it. This takes one pass, whereas a slot-by-camera grid would need a self-join.
    """
    slot_window = Window.partitionBy(*SLOT_KEYS).orderBy("camera_number")
    current = F.col("camera_number")
    first = F.lag(current, default=-1).over(slot_window) + 1
    last = F.when(
        F.lead(current).over(slot_window).isNull(), F.col("last_number")
    ).otherwise(current)
    is_observed = F.col("number") == current
    return (
        volumes.withColumns({"first": first, "last": last})
        .withColumn("number", F.explode(F.sequence("first", "last")))
        .select(
            *SLOT_KEYS,
            F.col("number").alias("camera_number"),
            F.when(is_observed, F.col("go_volume")).alias("go_volume"),
            F.when(is_observed, F.col("left_volume")).alias("left_volume"),
        )
    )


def fill_gaps(dense_volumes: DataFrame) -> DataFrame:
    """Impute missing slots with the camera's moving average or 0, noting which in ``source``."""
    moving_window = MovingWindow(SERIES_KEYS, "slot_start")
    source = (
        F.when(F.col("go_volume").isNotNull(), "observed")
        .when(moving_window.count("go_volume") > 0, "average")
        .otherwise("zero")
    )
    return dense_volumes.select(
        *SLOT_KEYS,
        "camera_number",
        moving_window.impute("go_volume").alias("go_volume"),
        moving_window.impute("left_volume").alias("left_volume"),
        source.alias("source"),
    )


def unpivot_movements(volumes: DataFrame) -> DataFrame:
    """Unpivot ``go_volume`` and ``left_volume`` into two rows with ``movement`` and ``volume``."""
    rename_map = {
        f"{movement.lower()}_volume": movement for movement in CHANNEL_MOVEMENTS
    }
    id_columns = [column for column in volumes.columns if column not in rename_map]
    renamed = volumes.withColumnsRenamed(rename_map)
    return renamed.unpivot(id_columns, list(CHANNEL_MOVEMENTS), "movement", "volume")
