"""A seasonal forecast of each approach's hourly volume.

Each hour is forecast by a trimmed mean that drops the highest and lowest dates, limiting the effect
of a holiday or detector fault. This is blended with the intersection's daily shape scaled to the
approach, which also covers hours the approach has never reported. Gaps in an intersection's history
fall back to the network shape, and an approach with no history is assumed to have low volume.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrhythm.functions.clock import day_type
from roadrhythm.functions.numbers import share, stable_sum
from roadrhythm.operators.quantiles import overall_quantile
from roadrhythm.plans.area.profiles import APPROACH_KEYS, APPROACH_HOUR_KEYS
from roadrhythm.sinks.store import Store, Table

# Weight of the intersection's shape in the blend, as a pseudo-count of dates.
SHAPE_WEIGHT = 0.25
# The quantile of known approach levels used for a new approach, and its key in `Store.notes`.
COLD_START_QUANTILE = 0.25
COLD_START_LEVEL_KEY = "newcomer_level"

_SLOT_KEYS = ("day_type", "hour")
_SHAPE_KEYS = ("intersection_id", *_SLOT_KEYS)
_SIZE_KEYS = (*APPROACH_KEYS, "day_type")
_APPROACH_SCHEMA = "intersection_id bigint, direction string"

APPROACH_HOURS = Table(
    "approach_hours",
    f"{_APPROACH_SCHEMA}, day_type int, hour int, dates bigint, mean_volume double, trimmed_volume double",
)
LEVELS = Table("approach_levels", f"{_APPROACH_SCHEMA}, level double")
SIZES = Table("approach_sizes", f"{_APPROACH_SCHEMA}, day_type int, size double")
SHAPES = Table(
    "daily_shapes", "intersection_id bigint, day_type int, hour int, shape double"
)
NETWORK = Table("network_shape", "day_type int, hour int, network_shape double")


def train(store: Store, hourly: DataFrame) -> None:
    """Train the model on hourly volumes and store its parameters."""
    date_count = F.count("*")
    total_volume = stable_sum(F.col("trimmed_volume"))
    trimmed_sum = F.sum("volume") - F.min("volume") - F.max("volume")
    trimmed_mean = F.when(date_count > 2, trimmed_sum / (date_count - 2)).otherwise(
        F.avg("volume")
    )
    hourly_stats = hourly.groupBy(*APPROACH_HOUR_KEYS).agg(
        date_count.alias("dates"),
        F.avg("volume").alias("mean_volume"),
        F.greatest(trimmed_mean, F.lit(0.0)).alias("trimmed_volume"),
    )
    level = (total_volume / F.count("*")).alias("level")
    # Normalise by the reporting approaches' levels so a missing approach does not bias the shape.
    shape = share(total_volume, stable_sum(F.col("level")))
    size = share(total_volume, stable_sum(F.col("shape"))).alias("size")
    with store.transaction():
        stored_stats = store.replace(APPROACH_HOURS, hourly_stats)
        levels = store.replace(LEVELS, stored_stats.groupBy(*APPROACH_KEYS).agg(level))
        with_levels = stored_stats.join(levels, list(APPROACH_KEYS))
        shapes = store.replace(
            SHAPES, with_levels.groupBy(*_SHAPE_KEYS).agg(shape.alias("shape"))
        )
        store.replace(
            NETWORK, with_levels.groupBy(*_SLOT_KEYS).agg(shape.alias("network_shape"))
        )
        store.replace(
            SIZES,
            stored_stats.join(shapes, list(_SHAPE_KEYS)).groupBy(*_SIZE_KEYS).agg(size),
        )
        rounded_levels = levels.selectExpr("rint(level) AS level", "1 AS rows")
        store.notes[COLD_START_LEVEL_KEY] = (
            overall_quantile(rounded_levels, "level", COLD_START_QUANTILE) or 0.0
        )


def forecast(store: Store, target_hours: DataFrame) -> DataFrame:
    """Add ``baseline`` (the untrimmed training mean) and ``predicted`` to hours of any date."""
    size = F.coalesce("size", "level", F.lit(store.notes[COLD_START_LEVEL_KEY]))
    pooled = size * F.coalesce("shape", "network_shape", F.lit(1.0))
    date_count = F.col("dates")
    blended = (F.col("trimmed_volume") * date_count + pooled * SHAPE_WEIGHT) / (
        date_count + SHAPE_WEIGHT
    )
    return (
        target_hours.join(store.read(APPROACH_HOURS), list(APPROACH_HOUR_KEYS), "left")
        .join(store.read(SIZES), list(_SIZE_KEYS), "left")
        .join(store.read(LEVELS), list(APPROACH_KEYS), "left")
        .join(store.read(SHAPES), list(_SHAPE_KEYS), "left")
        # Safe to broadcast: at most 72 rows.
        .join(F.broadcast(store.read(NETWORK)), list(_SLOT_KEYS), "left")
        .select(
            *target_hours.columns,
            F.coalesce("mean_volume", F.lit(0.0)).alias("baseline"),
            F.coalesce(blended, pooled).alias("predicted"),
        )
    )


def forecast_week(store: Store, start_date: date) -> DataFrame:
    """Forecast volumes for every known approach over the 168 hours from ``start_date``."""
    hour_offset = F.col("step")
    target_hours = (
        store.read(LEVELS)
        .select(
            *APPROACH_KEYS,
            F.explode(F.sequence(F.lit(0), F.lit(7 * 24 - 1))).alias("step"),
        )
        .withColumn(
            "date", F.date_add(F.lit(start_date), F.floor(hour_offset / 24).cast("int"))
        )
        .withColumns({"hour": hour_offset % 24, "day_type": day_type("date")})
    )
    return forecast(store, target_hours).select(
        *APPROACH_KEYS, "date", "hour", "predicted"
    )
