"""Select each area's periods by running PCA on its 72 slots and comparing clustering models."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roadrhythm.functions.curves import (
    CURVE_SLOTS,
    collect_sorted,
    curve_slot,
    day_type_and_hour,
)
from roadrhythm.functions.numbers import share, stable_sum
from roadrhythm.operators import numerics
from roadrhythm.operators.clustering import (
    KMEANS,
    WARD,
    cluster_small_groups,
    fit_models,
    mark_best_model,
    model_rank,
)
from roadrhythm.operators.joins import join_lookup
from roadrhythm.operators.labellings import merge_adjacent_slots
from roadrhythm.operators.pca import apply_to_components, pca_by_group, score_points
from roadrhythm.operators.vectors import dot_product, vector_sum
from roadrhythm.plans.area.profiles import (
    APPROACH_KEYS,
    AREA_KEYS,
    compute_area_totals,
    add_channel_shares,
)
from roadrhythm.scratch import materialize

# Features are percentages. The retained components explain more than this share of their variance.
FEATURE_SCALE = 100
RETAINED_VARIANCE = 0.9
# Candidate plans have 3 to 9 periods.
K_MIN = 3
K_STOP = 10
SEED = 23

SLOT_KEYS = ("day_type", "hour")

_CANDIDATE_SCHEMA = pa.schema(
    {
        "method": pa.string(),
        "k": pa.int32(),
        "periods": pa.list_(pa.int32()),
        "score": pa.float64(),
        "within_ss": pa.float64(),
    }
)


def get_k_range(k_stop: int = K_STOP) -> range:
    """Return the period counts to evaluate. ``k_stop`` is exclusive."""
    if k_stop <= K_MIN:
        raise ValueError(
            f"k_stop is an exclusive bound and must be above {K_MIN}, not {k_stop}"
        )
    return range(K_MIN, k_stop)


def build_feature_curves(
    channels: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Build each area's feature curves: one per channel's shares, plus the volume shares."""
    totals = compute_area_totals(channels) if totals is None else totals
    channel_shares = add_channel_shares(channels, totals).select(
        *AREA_KEYS, *APPROACH_KEYS, "shares"
    )
    volume_shares = totals.select(*AREA_KEYS, F.col("volume_shares").alias("shares"))
    return channel_shares.unionByName(volume_shares, allowMissingColumns=True).select(
        *AREA_KEYS,
        *APPROACH_KEYS,
        F.xxhash64(*APPROACH_KEYS).alias("feature"),
        F.transform("shares", lambda x: x * FEATURE_SCALE).alias("curve"),
    )


def slot_points(features: DataFrame) -> DataFrame:
    """Return each area's 72 slots with their principal component scores as ``vector``."""
    return score_points(pca_by_group(features, AREA_KEYS, RETAINED_VARIANCE), AREA_KEYS)


def compute_principal_components(features: DataFrame) -> DataFrame:
    """Return the variance and unit ``loadings`` vector for each area and retained component."""
    index = F.col("index")
    total_variance = F.col("total_variance")
    components = materialize(
        pca_by_group(features, AREA_KEYS, RETAINED_VARIANCE)
        .select("*", F.posexplode("variances").alias("index", "variance"))
        .select(
            *AREA_KEYS,
            (index + 1).alias("component"),
            "variance",
            (F.col("variance") / total_variance).alias("variance_share"),
            (vector_sum(F.slice("variances", 1, index + 1)) / total_variance).alias(
                "cumulative_share"
            ),
            F.transform("scores", lambda scores: scores[index]).alias("scores"),
        )
    )
    # A loading is the feature's covariance with the component's scores, divided by their variance.
    loading = dot_product("curve", "scores") / (CURVE_SLOTS - 1) / F.col("variance")
    is_volume_feature = F.col("intersection_id").isNull()
    return (
        join_lookup(features, components, AREA_KEYS, APPROACH_KEYS)
        .groupBy(
            *AREA_KEYS, "component", "variance", "variance_share", "cumulative_share"
        )
        .agg(
            collect_sorted(loading, is_volume_feature, *APPROACH_KEYS).alias("loadings")
        )
    )


def fit_candidate_plans(
    points: DataFrame,
    methods: Sequence[str] = (KMEANS, WARD),
    k_stop: int = K_STOP,
    silhouettes: bool = True,
) -> DataFrame:
    """Cluster the slots with each method and each k for which the area has enough distinct points.

    Regardless of area size, a task processes 72 points with at most 72 dimensions.
    """
    fitted = cluster_small_groups(
        points,
        AREA_KEYS,
        SLOT_KEYS,
        methods,
        get_k_range(k_stop),
        seed=SEED,
        silhouettes=silhouettes,
    )
    return fitted.where(F.col("periods") == F.col("k"))


def sweep_models(features: DataFrame, k_stop: int = K_STOP) -> DataFrame:
    """Return one row per area and candidate, with its 72 ``periods``, ``score`` and ``within_ss``.

    PCA and all model fits for an area run in a single call. An area with no candidates falls back
    to a single period, with method 'none' and a null score.
    """
    k_range = get_k_range(k_stop)

    def fit_candidates(_variances: np.ndarray, points: np.ndarray) -> pa.Table:
        fitted = fit_models(points, (KMEANS, WARD), k_range, SEED, silhouettes=True)
        results = {
            name: np.array(values).reshape(-1, CURVE_SLOTS)
            for name, values in fitted.items()
        }
        is_candidate = results["periods"][:, 0] == results["k"][:, 0]
        if not is_candidate.any():
            fallback_plan = {"method": "none", "k": 1, "periods": [0] * CURVE_SLOTS}
            return pa.Table.from_pylist([fallback_plan], _CANDIDATE_SCHEMA)
        plan_columns = [
            results["method"][:, 0],
            results["k"][:, 0],
            numerics.to_vectors(results["period"]),
        ]
        metrics = [
            results["silhouette"].mean(axis=1),
            (results["distance"] ** 2).sum(axis=1),
        ]
        return pa.table([*plan_columns, *metrics], schema=_CANDIDATE_SCHEMA).filter(
            is_candidate
        )

    schema = from_arrow_schema(_CANDIDATE_SCHEMA).toDDL()
    return apply_to_components(
        features, AREA_KEYS, RETAINED_VARIANCE, fit_candidates, schema
    )


def score_candidate_plans(features: DataFrame, k_stop: int = K_STOP) -> DataFrame:
    """Return each candidate's mean silhouette and inertia; flag each area's best as ``chosen``."""
    candidates = sweep_models(features, k_stop).where(F.col("score").isNotNull())
    return mark_best_model(candidates.drop("periods"), AREA_KEYS)


def select_best_plans(features: DataFrame, k_stop: int = K_STOP) -> DataFrame:
    """Assign slots to periods using each area's best candidate, or one period if it has none."""
    best_candidate = F.min_by(
        F.struct("periods", "method", "k", "score"), model_rank()
    ).alias("best")
    best_plans = sweep_models(features, k_stop).groupBy(*AREA_KEYS).agg(best_candidate)
    slots = best_plans.select(
        *AREA_KEYS, "best.*", F.posexplode("best.periods").alias("slot", "period")
    )
    return slots.select(
        *AREA_KEYS, *day_type_and_hour(), "period", "method", "k", "score"
    )


def build_plans_with_totals(channels: DataFrame, k_stop: int = K_STOP) -> DataFrame:
    """Run `select_best_plans` and add ``mean_total``, the sum of mean channel volumes per slot."""
    totals = compute_area_totals(channels)
    plan = select_best_plans(build_feature_curves(channels, totals), k_stop)
    mean_total = F.col("totals")[curve_slot()].alias("mean_total")
    return plan.join(totals, "area_id").select(*plan.columns, mean_total)


def compute_period_volumes(channels: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute each channel's ``hours``, ``mean_volume`` and volume ``share`` by area and period."""
    period_keys = [*AREA_KEYS, "period"]
    volume_sum = stable_sum(F.col("volume"))
    channel_totals = materialize(
        channels.select(
            *AREA_KEYS, *APPROACH_KEYS, F.posexplode("volumes").alias("slot", "volume")
        )
        .join(
            plan.select(*period_keys, curve_slot().alias("slot")), [*AREA_KEYS, "slot"]
        )
        .groupBy(*period_keys, *APPROACH_KEYS)
        .agg(F.count("*").alias("hours"), volume_sum.alias("volume"))
    )
    period_totals = channel_totals.groupBy(*period_keys).agg(volume_sum.alias("total"))
    return join_lookup(
        channel_totals, period_totals, period_keys, APPROACH_KEYS
    ).select(
        *period_keys,
        *APPROACH_KEYS,
        "hours",
        (F.col("volume") / F.col("hours")).alias("mean_volume"),
        share(F.col("volume"), F.col("total")).alias("share"),
    )


def build_switch_schedule(plan: DataFrame) -> DataFrame:
    """Merge consecutive slots with the same period into intervals, per area and day type."""
    return merge_adjacent_slots(
        plan.withColumn("start", F.col("hour") * 60), [*AREA_KEYS, "day_type"], 60
    )
