"""PCA per group, for groups with few samples and any number of features.

The input is a *curve table*: one row per group and feature, with a bigint ``feature`` ID and a
``curve`` holding the feature's value in each of the 72 typical hours. Each hour is one
sample.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrhythm.functions.curves import CURVE_SLOTS, day_type_and_hour
from roadrhythm.functions.numbers import COMPARE_DECIMALS
from roadrhythm.operators import numerics
from roadrhythm.scratch import materialize
from roadrhythm.session import get_max_task_values, get_task_count


def pca_by_group(
    curves: DataFrame, keys: Sequence[str], variance: float = 0.9
) -> DataFrame:
    """Run PCA per group, keeping the fewest components whose variance ratio exceeds ``variance``.

    Features are centred but not standardised. A ``variance`` of 1 keeps every component, which
    preserves all distances. Returns one row per group: the retained ``variances`` in descending
    order, the ``total_variance``, and ``scores``, one array per hour. Hours that coincide get
    exactly equal scores. ``curves`` is evaluated twice, so it should be cheap to recompute.
    """

    def build_result(variances: np.ndarray, scores: np.ndarray) -> pa.Table:
        return pa.table(
            {
                "variances": numerics.to_vectors(variances[None, : scores.shape[1]]),
                "total_variance": [variances.sum()],
                "scores": pa.ListArray.from_arrays(
                    [0, len(scores)], numerics.to_vectors(scores)
                ),
            }
        )

    schema = (
        "variances array<double>, total_variance double, scores array<array<double>>"
    )
    return apply_to_components(curves, keys, variance, build_result, schema)


def apply_to_components(
    curves: DataFrame,
    keys: Sequence[str],
    variance: float,
    func: Callable[[np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Like `pca_by_group`, but call ``func`` on each group's variances and scores in the same task.

    Returns the ``keys`` and the rows produced by ``func``, which must match ``schema``.
    """
    if not 0 < variance <= 1:
        raise ValueError("variance must be above 0 and at most 1")

    def fit_pca(group: pa.Table) -> pa.Table:
        _, singular_values, components = np.linalg.svd(
            _centre_features(group), full_matrices=False
        )
        variances = singular_values**2 / (CURVE_SLOTS - 1)
        explained_before = variances.cumsum() - variances
        mask = (singular_values > 0) & (
            (explained_before <= variance * variances.sum()) | (variance == 1)
        )
        result = func(
            variances,
            _snap_equal_rows(_fix_signs(components[mask]).T * singular_values[mask]),
        )
        key_table = group.select(keys).take(np.zeros(len(result), int))
        return pa.table(
            [*key_table.columns, *result.columns], [*keys, *result.column_names]
        )

    reduced = _reduce_wide_groups(curves.select(*keys, "feature", "curve"), keys)
    groups = reduced.repartition(get_task_count(curves.sparkSession), *keys).groupBy(
        *keys
    )
    return groups.applyInArrow(
        fit_pca, f"{curves.select(*keys).schema.toDDL()}, {schema}"
    )


def score_points(components: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode `pca_by_group` output into a point table ``(*keys, day_type, hour, vector)``."""
    slots = components.select(*keys, F.posexplode("scores").alias("slot", "vector"))
    return slots.select(*keys, *day_type_and_hour(), "vector")


def _reduce_wide_groups(curves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reduce groups with too many features for one task, preserving distances between hours.

    Each block of features is repeatedly replaced by its R factor, which has at most 72 rows
    (tall-and-skinny QR; Demmel, Grigori, Hoemmen and Langou 2012).
    """
    max_features = max(
        get_max_task_values(curves.sparkSession) // CURVE_SLOTS, 4 * CURVE_SLOTS
    )

    def factorise(block: pa.Table) -> pa.Table:
        r_factor = np.linalg.qr(_centre_features(block), mode="r")
        feature_ids = block["block"][0].as_py() * CURVE_SLOTS + np.arange(len(r_factor))
        return (
            block.select(keys)
            .slice(0, len(r_factor))
            .append_column("feature", pa.array(feature_ids))
            .append_column("curve", numerics.to_vectors(r_factor))
        )

    while True:
        block_counts = curves.groupBy(*keys).agg(
            F.ceil(F.count("*") / max_features).alias("blocks")
        )
        wide_groups = block_counts.filter(F.col("blocks") > 1)
        if wide_groups.isEmpty():
            return curves
        wide_groups = materialize(wide_groups)
        factors = (
            curves.join(wide_groups, list(keys))
            .withColumn("block", F.pmod(F.xxhash64("feature"), F.col("blocks")))
            .groupBy(*keys, "block")
            .applyInArrow(factorise, curves.schema.toDDL())
        )
        curves = materialize(
            curves.join(wide_groups, list(keys), "left_anti").unionByName(factors)
        )


def _centre_features(features: pa.Table) -> np.ndarray:
    matrix = numerics.to_matrix(features.sort_by("feature")["curve"])
    # Subtract the first hour before centring so that a constant feature becomes exactly 0.
    shifted = matrix - matrix[:, :1]
    return shifted - shifted.mean(axis=1, keepdims=True)


def _fix_signs(components: np.ndarray) -> np.ndarray:
    """Normalise each component's sign so that its largest-magnitude entry is positive."""
    max_indices = (
        np.abs(components).round(COMPARE_DECIMALS).argmax(axis=1, keepdims=True)
    )
    return components * np.sign(np.take_along_axis(components, max_indices, axis=1))


def _snap_equal_rows(scores: np.ndarray) -> np.ndarray:
    """Replace each row with the first row that equals it within floating-point tolerance."""
    is_close = (
        np.sqrt(numerics.squared_distances(scores, scores)) < 10.0**-COMPARE_DECIMALS
    )
    return scores[is_close.argmax(axis=1)]
