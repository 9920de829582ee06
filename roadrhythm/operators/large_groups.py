"""Distributed k-means and silhouettes for groups that are too large for one task.

Fitting uses the algorithm in `kmeans`, so group size affects only where it runs. The points are
materialized once, and each step is a single scan, without a shuffle, that returns small partial
aggregates for many groups at once.
"""

import pickle
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roadrhythm.functions.curves import collect_sorted
from roadrhythm.functions.numbers import share
from roadrhythm.operators import kmeans, numerics
from roadrhythm.operators.joins import join_lookup
from roadrhythm.scratch import Workspace, materialize
from roadrhythm.session import get_max_task_values, get_task_count

# Maximum number of groups whose centres are held on the driver and sent to tasks at each step.
GROUPS_PER_PASS = 64
MAX_BAND_POINTS = 10_000
# Fraction of a task's budget per band (hash bucket), leaving room for a second band and results.
_BAND_SHARE = 0.25
_DISTANCE_SUMS_SCHEMA = pa.schema(
    dict.fromkeys(["group", "place", "k", "other", "size"], pa.int64())
    | {"distances": pa.float64()}
)


def fit_large_groups(
    points_df: DataFrame, k_values: Sequence[int], method: kmeans.InitMethod
) -> DataFrame:
    """Run distributed k-means and return one row per point and ``k``.

    ``points_df`` must have an integer ``group`` ID, a ``place`` (point ID) and a ``vector``.
    The result keeps all input columns and adds ``period``, ``periods`` and ``distance``.
    """
    spark = points_df.sparkSession
    max_abs_value = F.greatest(
        F.array_max(F.transform("vector", lambda x: F.abs(x))), F.lit(1.0)
    )
    with Workspace(spark) as workspace:
        points_df = workspace.save(
            points_df.repartitionByRange(get_task_count(spark), "group", "place")
        )
        magnitudes = sorted(
            points_df.groupBy("group").agg(F.sum(F.ceil(max_abs_value))).collect()
        )
        starts = range(0, len(magnitudes), GROUPS_PER_PASS)
        batches = (
            dict(magnitudes[start : start + GROUPS_PER_PASS]) for start in starts
        )
        assigned_dfs = (
            workspace.save(_StoredGroups(points_df, batch).fit(k_values, method))
            for batch in batches
        )
        return materialize(_number_periods(reduce(DataFrame.unionByName, assigned_dfs)))


def score_large_groups(fitted_df: DataFrame, probes: int | None) -> DataFrame:
    """Add ``nearest_other`` and ``silhouette`` for a sample of about ``probes`` points per group.

    ``fitted_df`` must include the group size columns ``points`` and ``values``. If ``probes`` is
    None, every point is scored.

    Points are hashed into buckets (*bands*) of bounded size. Each band of sampled points is
    cogrouped with each band of all points. A task computes their distances once, reuses them for
    every k, and returns only one sum per sampled point and cluster, so pairs are never
    materialized as rows.
    """
    k_values = sorted(k for (k,) in fitted_df.select("k").distinct().collect())
    bands_by_values = F.col("values") / (
        get_max_task_values(fitted_df.sparkSession) * _BAND_SHARE
    )
    num_bands = F.least(
        F.ceil(F.greatest(bands_by_values, F.col("points") / MAX_BAND_POINTS)), "points"
    )
    sample_fraction = F.least(F.lit(probes) / F.col("points"), F.lit(1.0))
    labelled_df = materialize(
        fitted_df.groupBy("group", "place", "points", num_bands.alias("bands"))
        .agg(
            F.first("vector").alias("vector"),
            collect_sorted(F.col("period"), "k").alias("labels"),
        )
        .withColumn("probe_bands", F.ceil(F.col("bands") * sample_fraction))
    )

    @F.arrow_udf("boolean")
    def is_sampled(places: pa.Array, group_sizes: pa.Array) -> pa.Array:
        return pa.array(
            numerics.is_probe(places.to_numpy(), group_sizes.to_numpy(), probes)
        )

    def sum_distances(sample: pa.Table, points: pa.Table) -> pa.Table:
        if not sample.num_rows or not points.num_rows:
            return _DISTANCE_SUMS_SCHEMA.empty_table()
        labellings = numerics.to_matrix(points["labels"]).T
        matrices = numerics.to_matrix(sample["vector"]), numerics.to_matrix(
            points["vector"]
        )
        sums = np.hstack(numerics.distance_sums(*matrices, labellings))
        clusters = [
            (k, *c)
            for k, labels in zip(k_values, labellings)
            for c in enumerate(np.bincount(labels))
        ]
        sample_ids = sample.select(["group", "place"]).take(
            np.repeat(range(len(sample)), len(clusters))
        )
        cluster_cols = np.tile(clusters, (len(sample), 1)).T
        return pa.table(
            [*sample_ids.columns, *cluster_cols, sums.ravel()],
            schema=_DISTANCE_SUMS_SCHEMA,
        )

    cogroup_keys = ["group", "probe_band", "band"]
    sample_df = labelled_df.where(is_sampled("place", "points")).select(
        "group",
        "place",
        "vector",
        _hash_bucket("probe_bands", "probe_band"),
        _explode_buckets("bands", "band"),
    )
    points_df = labelled_df.select(
        "group",
        "labels",
        "vector",
        _hash_bucket("bands", "band"),
        _explode_buckets("probe_bands", "probe_band"),
    )
    point_keys = ["group", "place", "k"]
    is_own_cluster = F.col("other") == F.col("period")
    size = F.col("size")
    distances = F.col("distances")
    intra_dist = F.col("within")
    inter_dist = F.col("nearest_other")
    silhouette = F.when(
        inter_dist.isNotNull(),
        share(inter_dist - intra_dist, F.greatest(intra_dist, inter_dist)),
    )
    scores_df = (
        sample_df.groupBy(*cogroup_keys)
        # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguity.
        .cogroup(points_df.toDF(*points_df.columns).groupBy(*cogroup_keys))
        .applyInArrow(sum_distances, from_arrow_schema(_DISTANCE_SUMS_SCHEMA))
        .groupBy(*point_keys, "other")
        .agg(F.sum(size).alias("size"), F.sum(distances).alias("distances"))
        .join(fitted_df.select(*point_keys, "period"), point_keys)
        .groupBy(*point_keys)
        .agg(
            F.min(F.when(is_own_cluster, F.try_divide(distances, size - 1))).alias(
                "within"
            ),
            F.min(F.when(~is_own_cluster, distances / size)).alias("nearest_other"),
        )
        .select(*point_keys, inter_dist, silhouette.alias("silhouette"))
    )
    return fitted_df.join(scores_df, point_keys, "left")


def _hash_bucket(num_buckets_col: str, output_col: str) -> Column:
    return F.pmod(F.xxhash64("place"), F.col(num_buckets_col)).alias(output_col)


def _explode_buckets(num_buckets_col: str, output_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_buckets_col) - 1)).alias(output_col)


def _number_periods(assigned_df: DataFrame) -> DataFrame:
    """Replace each point's ``centre`` index with a ``period`` label numbered by first appearance."""
    cluster_keys = ["group", "k", "centre"]
    model_window = Window.partitionBy("group", "k")
    periods_df = (
        assigned_df.groupBy(*cluster_keys)
        .agg(F.min("place").alias("first"))
        .select(
            *cluster_keys,
            (F.row_number().over(model_window.orderBy("first")) - 1).alias("period"),
            F.count("*").over(model_window).cast("int").alias("periods"),
        )
    )
    return join_lookup(
        assigned_df, materialize(periods_df), cluster_keys, ["place"]
    ).drop("centre")


class _StoredGroups:
    """Materialized points for a batch of groups, with each group's `kmeans.magnitude`."""

    def __init__(self, points_df: DataFrame, magnitudes: Mapping[int, float]):
        self._points = points_df.where(
            F.col("group").between(min(magnitudes), max(magnitudes))
        )
        self._magnitudes = magnitudes

    def fit(self, k_values: Sequence[int], method: kmeans.InitMethod) -> DataFrame:
        """Fit all groups in lockstep and assign each point its nearest ``centre`` for each ``k``."""
        fits = {group: method.fit(k_values) for group in self._magnitudes}
        results, models = dict.fromkeys(fits), {}
        while results:
            aggregations = {}
            for group, result in results.items():
                try:
                    aggregations[group] = fits[group].send(result)
                except StopIteration as stop:
                    models[group] = dict(zip(k_values, stop.value))
            results = self._ask(aggregations) if aggregations else {}
        return self._assign(models, method)

    def _ask(
        self, aggregations: Mapping[int, kmeans.BlockAggregation]
    ) -> dict[int, Any]:
        magnitudes = {group: self._magnitudes[group] for group in aggregations}

        def merge_partials(partials: Iterator[tuple[int, Any]]) -> dict[int, Any]:
            results = {}
            for group, value in partials:
                is_first = group not in results
                results[group] = (
                    value
                    if is_first
                    else aggregations[group].merge(results[group], value)
                )
            return results

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = _iter_group_blocks(batches, magnitudes)
            results = merge_partials(
                (group, aggregations[group].measure(block))
                for group, _, block in blocks
            )
            yield pa.record_batch({"answers": [pickle.dumps(results)]})

        input_df = self._points.select("group", "place", "vector")
        partials_df = input_df.mapInArrow(aggregate_partition, "answers binary")
        return merge_partials(
            item
            for row in partials_df.collect()
            for item in pickle.loads(row[0]).items()
        )

    def _assign(
        self, models: Mapping[int, Mapping], method: kmeans.InitMethod
    ) -> DataFrame:
        magnitudes = self._magnitudes

        def assign_clusters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group, rows, block in _iter_group_blocks(batches, magnitudes):
                for k, centres in models[group].items():
                    nearest = method.assign(block, centres)
                    distances = np.linalg.norm(block.points - centres[nearest], axis=1)
                    new_cols = [np.full(len(rows), k, np.int32), nearest, distances]
                    names = [*rows.column_names, "k", "centre", "distance"]
                    yield pa.record_batch([*rows.columns, *new_cols], names)

        schema = f"{self._points.schema.toDDL()}, k int, centre bigint, distance double"
        return self._points.mapInArrow(assign_clusters, schema)


def _iter_group_blocks(
    batches: Iterator[pa.RecordBatch], magnitudes: Mapping[int, float]
) -> Iterator[tuple[int, pa.RecordBatch, kmeans.Block]]:
    """Yield ``(group, rows, block)`` for each block of the groups in ``magnitudes``."""
    for batch in batches:
        for group in magnitudes.keys() & batch["group"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["group"], group)).sort_by("place")
            points = numerics.to_matrix(rows["vector"])
            places = rows["place"].to_numpy()
            for block in kmeans.split_into_blocks(points, places, magnitudes[group]):
                yield group, rows[: len(block.places)], block
                rows = rows[len(block.places) :]
