"""Micro-batch handlers for detector readings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrhythm.operators.series import latest_week_start
from roadrhythm.plans.area.profiles import (
    APPROACH_KEYS,
    APPROACH_HOUR_KEYS,
    attach_area,
    sum_by_hour,
    compute_hourly_profile,
    filter_valid_readings,
)
from roadrhythm.sinks.store import Rollup, Store, Table

# Alert when an hour's volume is above typical * ALERT_FACTOR or below typical / ALERT_FACTOR.
ALERT_FACTOR = 2

_APPROACH_SCHEMA = "intersection_id bigint, direction string"
_HOUR_KEYS = (*APPROACH_KEYS, "hour_start")
# `hour_number` exists because Parquet predicate pushdown works on integers but not timestamp_ntz.
SEEN_READINGS = Table(
    "seen_readings",
    f"{_APPROACH_SCHEMA}, ts timestamp_ntz, hour_number bigint, volume bigint",
    partition_by="to_date(ts)",
)
AREA_HOURLY_VOLUMES = Table(
    "area_hourly_volumes",
    "area_id bigint, hour_start timestamp_ntz, readings bigint, volume bigint",
    partition_by="to_date(hour_start)",
    rollup=Rollup.summing(["area_id", "hour_start"], "readings", "volume"),
)
TYPICAL_VOLUMES = Table(
    "typical_volumes",
    f"{_APPROACH_SCHEMA}, day_type int, hour int, typical_volume double",
)
LIVE_HOURS = Table(
    "live_hours",
    f"{_APPROACH_SCHEMA}, hour_start timestamp_ntz, hour_number bigint, volume bigint, readings bigint",
    partition_by="to_date(hour_start)",
    rollup=Rollup.summing([*_HOUR_KEYS, "hour_number"], "volume", "readings"),
)
# For each approach and hour, keep the row with the most readings. A null kind retracts the alert.
ALERTS = Table(
    "alerts",
    f"{_APPROACH_SCHEMA}, hour_start timestamp_ntz, volume bigint, typical_volume double, kind string, "
    "readings bigint",
    partition_by="to_date(hour_start)",
    rollup=Rollup(
        _HOUR_KEYS,
        [
            f"max_by({c}, readings) AS {c}"
            for c in ("volume", "typical_volume", "kind", "readings")
        ],
        visible="kind IS NOT NULL",
    ),
)
# Key in `Store.notes` for the first monitored date. Earlier dates form the baseline.
LIVE_FROM_KEY = "live_from"


def update_area_hourly_volumes(
    store: Store, readings: DataFrame, memberships: DataFrame
) -> None:
    """Deduplicate readings within and across batches, then add them to the hourly area volumes."""
    valid_readings = filter_valid_readings(readings).withColumn(
        "hour_number", _hour_number("ts")
    )
    new_readings = store.append_unseen(SEEN_READINGS, valid_readings, by="hour_number")
    hourly_volumes = attach_area(
        sum_by_hour(new_readings, ["intersection_id"]), memberships
    )
    store.accumulate(AREA_HOURLY_VOLUMES, AREA_HOURLY_VOLUMES.rollup(hourly_volumes))


def build_typical_volumes(store: Store, history: DataFrame) -> None:
    """Store baseline hourly volumes from all data before the latest week, when monitoring starts."""
    valid_readings = filter_valid_readings(history)
    with store.transaction():
        store.notes[LIVE_FROM_KEY] = latest_week_start(valid_readings, "ts").isoformat()
        baseline = compute_hourly_profile(
            sum_by_hour(valid_readings.filter(~is_live(store)))
        )
        store.replace(
            TYPICAL_VOLUMES, baseline.withColumnRenamed("mean_volume", "typical_volume")
        )


def is_live(store: Store) -> Column:
    """Return a predicate matching readings in the monitored period."""
    return F.col("ts") >= F.lit(date.fromisoformat(store.notes[LIVE_FROM_KEY])).cast(
        "timestamp_ntz"
    )


def update_alerts(store: Store, readings: DataFrame) -> None:
    """Update hourly totals and re-evaluate only the affected hours, retracting stale alerts."""
    increments, metrics = store.workspace.save_and_measure(
        sum_by_hour(readings).withColumn("hour_number", _hour_number("hour_start")),
        dates=F.collect_set(LIVE_HOURS.partition()),
        hours=F.collect_set("hour_number"),
    )
    stored_hours = store.read(LIVE_HOURS, metrics["dates"]).filter(
        F.col("hour_number").isin(metrics["hours"])
    )
    affected_hours = stored_hours.join(increments, list(_HOUR_KEYS), "left_semi")
    previous_totals = affected_hours.selectExpr(
        *_HOUR_KEYS, "volume AS earlier", "readings AS seen"
    )
    updated_totals = {
        "volume": F.col("volume") + F.zeroifnull("earlier"),
        "readings": F.col("readings") + F.zeroifnull("seen"),
    }
    alert_updates = (
        increments.join(previous_totals, list(_HOUR_KEYS), "left")
        .join(
            store.read(TYPICAL_VOLUMES).filter("typical_volume > 0"),
            list(APPROACH_HOUR_KEYS),
        )
        .withColumns(updated_totals)
        .withColumn("kind", _alert_kind("volume"))
        .filter(F.coalesce("kind", _alert_kind("earlier")).isNotNull())
    )
    store.accumulate(ALERTS, alert_updates)
    store.accumulate(LIVE_HOURS, increments)


def _alert_kind(volume_col: str) -> Column:
    volume = F.col(volume_col)
    typical = F.col("typical_volume")
    is_high = volume > typical * ALERT_FACTOR
    is_low = volume < typical / ALERT_FACTOR
    return F.when(is_high, "high").when(is_low, "low")


def _hour_number(timestamp_col: str) -> Column:
    return F.unix_date(F.to_date(timestamp_col)).cast("bigint") * 24 + F.hour(
        timestamp_col
    )
