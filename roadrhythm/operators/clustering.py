"""Per-group clustering and model selection.

The input is a *point table*: ``keys`` columns that identify a group, ``order`` columns that
identify and sort its points, and a ``vector`` of doubles whose length is fixed within a group.
A fit returns one row per point and model, with ``keys``, ``order`` and:

* ``method`` and ``k``: the requested model;
* ``period``: the point's cluster label, numbered from 0 by first appearance;
* ``periods``: the number of clusters, which is below k if the group has fewer distinct points;
* ``distance``: the distance from the point to its cluster's mean;
* optionally ``silhouette`` (Rousseeuw 1987) and ``nearest_other``, the minimum mean distance to
  another cluster. Both are null in a group with a single cluster.

MLlib fits one model per DataFrame, which would mean one job for each of thousands of groups.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrhythm.functions.numbers import COMPARE_DECIMALS
from roadrhythm.operators import kmeans, numerics
from roadrhythm.operators.large_groups import fit_large_groups, score_large_groups
from roadrhythm.scratch import materialize
from roadrhythm.session import get_max_task_values, get_task_count

KMEANS = "kmeans"
REPEATABLE_KMEANS = "repeatable"
WARD = "ward"

# Standard thresholds for interpreting a mean silhouette (Kaufman and Rousseeuw 1990).
STRUCTURE_THRESHOLDS = {"strong": 0.71, "reasonable": 0.51, "weak": 0.26}

# Task runtime and memory grow with the number of points, even for low-dimensional vectors.
MAX_TASK_POINTS = 100_000
# Maximum pairwise distances one task computes for a group's silhouettes (a few seconds of work).
MAX_TASK_PAIRS = 200_000_000


def group_size(width: Column) -> list[Column]:
    """Return aggregates counting a group's ``points`` and ``values`` (``width`` per point)."""
    return [F.count("*").alias("points"), F.sum(width).alias("values")]


def kmeans_by_group(
    points_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    k_values: Sequence[int],
    *,
    repeatable: bool = False,
    seed: int = 0,
    silhouettes: bool = False,
    probes: int | None = None,
    carry: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run Euclidean k-means on groups of any size, ordered by one integer or timestamp column.

    Small groups are fitted in a single task and large groups are distributed, with identical
    results. ``points_df`` is scanned twice unless ``sizes`` supplies the `group_size` aggregates.
    Initialisation is seeded k-means++, or farthest-first if ``repeatable``. If ``probes`` is set,
    silhouettes are computed for a sample of about that many points per group, each against all
    points; their mean estimates the group's score in linear time. The columns in ``carry`` are
    passed through.
    """
    (order_col,) = order
    if sizes is None:
        sizes = points_df.groupBy(*keys).agg(*group_size(F.size("vector")))
    count = F.col("points")
    is_large = (F.col("values") > get_max_task_values(points_df.sparkSession)) | (
        count > MAX_TASK_POINTS
    )
    exceeds_pair_limit = F.lit(silhouettes) & (
        count * F.least(count, F.lit(probes)) > MAX_TASK_PAIRS
    )
    oversized_groups_df = sizes.where(is_large | exceeds_pair_limit).select(
        *keys, "points", "values"
    )
    method = REPEATABLE_KMEANS if repeatable else KMEANS

    def fit_small_groups(df: DataFrame, carry: Sequence[str], **options) -> DataFrame:
        options |= {"seed": seed, "carry": carry}
        return cluster_small_groups(df, keys, order, [method], k_values, **options)

    if oversized_groups_df.isEmpty():
        return fit_small_groups(
            points_df, carry, silhouettes=silhouettes, probes=probes
        )
    oversized_groups_df = materialize(
        oversized_groups_df.withColumn("group", F.monotonically_increasing_id())
    )
    small_df = points_df.join(oversized_groups_df, list(keys), "left_anti")
    small_df = fit_small_groups(small_df, carry, silhouettes=silhouettes, probes=probes)

    to_bigint = F.arrow_udf(lambda places: places.cast(pa.int64()), "bigint")
    passthrough_cols = [*carry, "vector", "points", "values", "group", "place"]
    oversized_df = points_df.join(oversized_groups_df, list(keys)).withColumn(
        "place", to_bigint(order_col)
    )
    fitted_dfs = [
        fit_small_groups(oversized_df.where(~is_large), passthrough_cols).drop("method")
    ]
    if not oversized_groups_df.where(is_large).isEmpty():
        large_df = oversized_df.where(is_large).select(*keys, *order, *passthrough_cols)
        fitted_dfs.append(
            fit_large_groups(
                large_df, k_values, kmeans.InitMethod(None if repeatable else seed)
            )
        )
    fitted_df = reduce(DataFrame.unionByName, fitted_dfs)
    if silhouettes:
        fitted_df = score_large_groups(materialize(fitted_df), probes)
    return small_df.unionByName(
        fitted_df.withColumn("method", F.lit(method)).select(small_df.columns)
    )


def cluster_small_groups(
    points_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    methods: Sequence[str],
    k_values: Sequence[int],
    *,
    seed: int = 0,
    silhouettes: bool = False,
    probes: int | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Fit each method at each k in one UDF call per group. Groups must have a known size bound."""
    if unknown := set(methods) - {KMEANS, REPEATABLE_KMEANS, WARD}:
        raise ValueError(f"Unknown clustering method(s): {', '.join(sorted(unknown))}")
    passthrough_cols = [*keys, *order, *carry]

    def fit_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([(column, "ascending") for column in order])
        matrix = numerics.to_matrix(group["vector"])
        places = (
            group[order[0]].cast(pa.int64()).to_numpy() if len(order) == 1 else None
        )
        fitted = fit_models(
            matrix, methods, k_values, seed, silhouettes, probes, places
        )
        point_indices = np.arange(len(fitted["period"])) % len(matrix)
        return pa.table(
            {
                **{name: group[name].take(point_indices) for name in passthrough_cols},
                **fitted,
            }
        )

    schema = points_df.select(passthrough_cols).schema.toDDL()
    schema += ", method string, k int, period int, periods int, distance double"
    schema += ", nearest_other double, silhouette double" if silhouettes else ""
    input_df = points_df.select(*dict.fromkeys([*passthrough_cols, "vector"]))
    partitioned_df = input_df.repartition(get_task_count(points_df.sparkSession), *keys)
    return partitioned_df.groupBy(*keys).applyInArrow(fit_group, schema)


def model_scores(fitted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the mean silhouette and within-cluster sum of squares for each group and model."""
    return fitted_df.groupBy(*keys, "method", "k", "periods").agg(
        F.count("*").alias("points"),
        F.avg("silhouette").alias("score"),
        F.sum(F.col("distance") * F.col("distance")).alias("within_ss"),
    )


def model_rank() -> Column:
    """Return a sort key with the best model first: highest ``score``, smallest k, then k-means."""
    negated_score = F.coalesce(-F.round("score", COMPARE_DECIMALS), F.lit(float("inf")))
    return F.struct(negated_score, "k", F.col("method") == WARD)


def mark_best_model(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a boolean ``chosen`` column that flags each group's best model."""
    rank_window = Window.partitionBy(*keys).orderBy(model_rank())
    return scores.withColumn("chosen", F.row_number().over(rank_window) == 1)


def label_with_best(
    fitted_df: DataFrame, scores: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of each group's chosen model with its ``score``, without refitting."""
    join_keys = [*keys, "method", "k"]
    return fitted_df.join(scores.where("chosen").select(*join_keys, "score"), join_keys)


def structure(score: Column) -> Column:
    """Map a silhouette score to a structure category, or 'none' if it is null or below 'weak'."""
    cases = (
        F.when(score >= threshold, category)
        for category, threshold in STRUCTURE_THRESHOLDS.items()
    )
    return F.coalesce(*cases, F.lit("none"))


def fit_models(
    points: np.ndarray,
    methods: Sequence[str],
    k_values: Sequence[int],
    seed: int,
    silhouettes: bool,
    probes: int | None = None,
    places: np.ndarray | None = None,
) -> dict[str, np.ndarray | pa.Array]:
    """Fit all models for one group and return the output columns, concatenated by model.

    ``places`` holds the point IDs and defaults to the row indices.
    """
    places = np.arange(len(points)) if places is None else places
    fitters = {
        KMEANS: lambda: kmeans.label_points(
            points, k_values, kmeans.InitMethod(seed), places
        ),
        REPEATABLE_KMEANS: lambda: kmeans.label_points(
            points, k_values, kmeans.InitMethod(None), places
        ),
        WARD: lambda: numerics.ward_labels(points, k_values),
    }
    labellings = [
        numerics.relabel_by_first_appearance(labels)
        for name in methods
        for labels in fitters[name]()
    ]
    residuals = (
        points - numerics.cluster_means(points, labels)[labels] for labels in labellings
    )
    distances = [np.linalg.norm(residual, axis=1) for residual in residuals]
    columns = {
        "method": pa.array(methods).take(
            np.repeat(range(len(methods)), len(k_values) * len(points))
        ),
        "k": np.tile(np.repeat(np.int32(k_values), len(points)), len(methods)),
        "period": np.concatenate(labellings),
        "periods": np.repeat([labels.max() + 1 for labels in labellings], len(points)),
        "distance": np.concatenate(distances),
    }
    if silhouettes:
        sample_indices = np.flatnonzero(numerics.is_probe(places, len(points), probes))
        columns |= _silhouettes(points, labellings, sample_indices)
    return columns


def _silhouettes(
    points: np.ndarray, labellings: Sequence[np.ndarray], probes: np.ndarray
) -> dict[str, pa.Array]:
    nearest_other, silhouette = np.full((2, len(labellings), len(points)), np.nan)
    for model, sums in enumerate(
        numerics.distance_sums(points[probes], points, labellings)
    ):
        cluster_sizes = np.bincount(labellings[model])
        if len(cluster_sizes) > 1:
            is_own_cluster = labellings[model][probes, None] == np.arange(
                len(cluster_sizes)
            )
            other_member_counts = cluster_sizes[labellings[model][probes]] - 1
            intra_dist = sums[is_own_cluster] / np.maximum(other_member_counts, 1)
            inter_dist = np.where(is_own_cluster, np.inf, sums / cluster_sizes).min(
                axis=1
            )
            scale = np.maximum(intra_dist, inter_dist)
            is_defined = (other_member_counts > 0) & (scale > 0)
            nearest_other[model, probes] = inter_dist
            silhouette[model, probes] = np.divide(
                inter_dist - intra_dist, scale, out=0 * intra_dist, where=is_defined
            )
    return {
        "nearest_other": pa.array(nearest_other.ravel(), from_pandas=True),
        "silhouette": pa.array(silhouette.ravel(), from_pandas=True),
    }
