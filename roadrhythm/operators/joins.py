"""Joins that handle data skew by salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 50_000
# Caps the broadcast list of hot keys. Any key beyond the cap holds under 1/10,000 of the rows, so
# it is joined without salting, with the same result.
MAX_HOT_KEYS = 10_000


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(size_bytes)) <= threshold


def find_hot_keys(
    key_counts: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the keys whose ``count`` exceeds ``rows_per_task``, capped to allow a broadcast."""
    hot_keys_df = key_counts.filter(F.col("count") > rows_per_task).orderBy(
        F.desc("count")
    )
    top_keys = hot_keys_df.limit(MAX_HOT_KEYS).toArrow()
    return key_counts.sparkSession.createDataFrame(top_keys, key_counts.schema)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    *,
    rows_per_task: int = ROWS_PER_TASK,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left-sided join, splitting hot keys in ``rows`` across tasks.

    Uses a plain join if either side is small enough to broadcast. Otherwise, an extra scan counts
    the rows per join key, unless ``key_counts`` is provided. Rows with hot keys are then salted
    with a hash of ``spread_by``, and only the lookup rows for those keys are replicated.
    """
    if fits_broadcast(lookup) or fits_broadcast(rows):
        return rows.join(lookup, list(on), how)
    if key_counts is None:
        key_counts = rows.groupBy(*on).count()
    # Compare keys as structs so that null keys are salted too, even though they match no lookup row.
    join_key = F.struct(*on)
    hot_keys_df = find_hot_keys(
        key_counts.select(join_key.alias("hot_key"), "count"), rows_per_task
    ).select("hot_key", F.ceil(F.col("count") / rows_per_task).alias("salts"))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            F.broadcast(hot_keys_df), join_key == F.col("hot_key"), "left"
        )
        return (
            joined_df.fillna({"salts": 1})
            .withColumn("salt", salt)
            .drop("hot_key", "salts")
        )

    salted_df = add_salt(rows, F.pmod(F.xxhash64(*spread_by), F.col("salts")))
    replicated_lookup_df = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    return salted_df.join(replicated_lookup_df, [*on, "salt"], how).drop("salt")
