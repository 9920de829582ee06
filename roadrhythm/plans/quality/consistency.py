"""Referential integrity checks against lookup tables, and reconciliation between feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_mismatches(
    facts: DataFrame, lookup: DataFrame, key: str, issues: tuple[str, str, str]
) -> DataFrame:
    """Return ``(issue, item, n)`` for each key mismatch between a feed and its lookup table.

    ``issues`` labels three cases: only in the feed, only in the lookup, and duplicated in the
    lookup. ``n`` counts feed rows in the first case and lookup rows in the other two.
    """
    feed_only_label, lookup_only_label, duplicate_label = issues
    feed_counts = (
        facts.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("rows"))
    )
    lookup_counts = lookup.groupBy(key).agg(F.count("*").alias("pairs"))
    feed_rows = F.col("rows")
    lookup_rows = F.col("pairs")
    return (
        feed_counts.join(lookup_counts, key, "full")
        .select(
            F.col(key).cast("string").alias("item"),
            F.when(lookup_rows.isNull(), feed_rows).alias(feed_only_label),
            F.when(feed_rows.isNull(), lookup_rows).alias(lookup_only_label),
            F.when(lookup_rows > 1, lookup_rows).alias(duplicate_label),
        )
        .unpivot("item", list(issues), "issue", "n")
        .filter(F.col("n").isNotNull())
        .select("issue", "item", "n")
    )


def reconcile_counts(camera_hours: DataFrame, detector_hours: DataFrame) -> DataFrame:
    """Compare camera and detector counts per intersection and date, over hours present in both."""
    cameras = camera_hours.withColumnsRenamed(
        {"slot_start": "hour_start", "volume": "camera"}
    )
    detectors = detector_hours.selectExpr(
        "intersection_id", "hour_start", "volume AS detector"
    )
    camera_volume = F.col("camera")
    detector_volume = F.col("detector")
    is_matched = camera_volume.isNotNull() & detector_volume.isNotNull()

    def sum_matched(value: Column) -> Column:
        return F.sum(F.when(is_matched, value))

    return (
        cameras.join(detectors, ["intersection_id", "hour_start"], "full")
        .groupBy("intersection_id", F.to_date("hour_start").alias("date"))
        .agg(
            F.count_if(is_matched).alias("shared_hours"),
            F.count_if(detector_volume.isNull()).alias("camera_only_hours"),
            F.count_if(camera_volume.isNull()).alias("detector_only_hours"),
            sum_matched(camera_volume).alias("camera_volume"),
            sum_matched(detector_volume).alias("detector_volume"),
            sum_matched(F.abs(camera_volume - detector_volume)).alias("absolute_gap"),
        )
        .filter(F.col("shared_hours") > 0)
        .withColumn("ratio", F.try_divide("camera_volume", "detector_volume"))
    )
