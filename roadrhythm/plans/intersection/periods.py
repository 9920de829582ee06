"""Time-of-day periods: clusters of half-hour slots whose traffic can share one signal timing.

Time of day is not a feature, so a period is not necessarily contiguous.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrhythm.functions.clock import SLOT_MINUTES
from roadrhythm.functions.counts import CHANNEL_MOVEMENTS
from roadrhythm.functions.numbers import round_rate
from roadrhythm.operators.clustering import (
    group_size,
    kmeans_by_group,
    mark_best_model,
    model_scores,
    structure,
)
from roadrhythm.operators.labellings import merge_adjacent_slots, rand_index
from roadrhythm.operators.series import value_ranges
from roadrhythm.plans.intersection.features import (
    GROUP_KEYS,
    filter_nonzero_slots,
    slot_points,
    summarise_slots,
)
from roadrhythm.plans.intersection.volumes import SLOT_KEYS
from roadrhythm.scratch import materialize

DEFAULT_PERIODS = 4
SEED = 10
CLOCK_SLOT_KEYS = (*GROUP_KEYS, "hour", "minute")
# Keeps the standard error of an estimated silhouette near 0.005, regardless of history length.
SILHOUETTE_SAMPLE_SIZE = 2_000


def validate_period_count(k: int) -> None:
    """Raise ``ValueError`` if fewer than 2 periods are requested."""
    if k < 2:
        raise ValueError(f"A plan needs at least 2 periods, not {k}")


def fit_slots(slots: DataFrame, k_values: Sequence[int], **options) -> DataFrame:
    """Run `kmeans_by_group` on the slot vectors, computing group ranges and sizes in one pass."""
    group_stats = materialize(
        value_ranges(slots, GROUP_KEYS, "total", *group_size(F.size("volumes") + 1))
    )
    points = slot_points(slots, group_stats.drop("points", "values"))
    return kmeans_by_group(
        points,
        GROUP_KEYS,
        ["slot_start"],
        k_values,
        seed=SEED,
        sizes=group_stats,
        **options,
    )


def label_slots(
    slots: DataFrame,
    k: int = DEFAULT_PERIODS,
    repeatable: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Label each slot with its ``period`` and its ``distance`` from that period's centroid.

    ``carry`` lists passthrough columns (``volumes`` or ``vector``), to avoid joining them back.
    """
    validate_period_count(k)
    fitted = fit_slots(slots, [k], repeatable=repeatable, carry=["total", *carry])
    return fitted.select(*SLOT_KEYS, "day_type", "total", "period", "distance", *carry)


def build_majority_vote_plan(labelled: DataFrame, *mean_cols: str) -> DataFrame:
    """Return the most frequent period per time-of-day slot, with its ``dates`` and ``votes``.

    Ties go to the period seen on the earliest date in that slot. Each column in ``mean_cols`` is
    averaged across dates and returned as ``mean_<column>``.
    """
    time_cols = {"hour": F.hour("slot_start"), "minute": F.minute("slot_start")}
    return (
        labelled.withColumns(time_cols)
        .groupBy(*CLOCK_SLOT_KEYS, "period")
        .agg(
            F.count("*").alias("ballots"),
            F.min("slot_start").alias("first_seen"),
            *(F.sum(column).alias(column) for column in mean_cols),
        )
        .groupBy(*CLOCK_SLOT_KEYS)
        .agg(
            F.min_by("period", F.struct(-F.col("ballots"), "first_seen")).alias(
                "period"
            ),
            F.sum("ballots").alias("dates"),
            F.max("ballots").alias("votes"),
            *(
                (F.sum(column) / F.sum("ballots")).alias(f"mean_{column}")
                for column in mean_cols
            ),
        )
    )


def build_repeatable_plan(slots: DataFrame) -> DataFrame:
    """Build the deterministic plan, with the selected period's vote share as ``agreement``."""
    plan = build_majority_vote_plan(label_slots(slots, repeatable=True))
    return plan.withColumn("agreement", F.col("votes") / F.col("dates"))


def compute_period_rates(labelled: DataFrame, cameras: DataFrame) -> DataFrame:
    """Compute ``slots``, ``mean_volume``, ``mean_total`` and ``rate`` per period and channel.

    ``labelled`` must include ``volumes``. Slots are grouped by their cluster label rather than the
    majority-vote period, and the turning rate is a ratio of means.
    """
    channels = cameras.select(
        "*", F.posexplode(F.lit(list(CHANNEL_MOVEMENTS))).alias("offset", "movement")
    )
    channel_index = F.col("camera_number") * len(CHANNEL_MOVEMENTS) + F.col("offset")
    return (
        labelled.select("*", F.posexplode("volumes").alias("channel", "volume"))
        .groupBy(*GROUP_KEYS, "period", "channel")
        .agg(
            F.count("*").alias("slots"),
            F.avg("volume").alias("mean_volume"),
            F.avg("total").alias("mean_total"),
        )
        .join(
            channels.withColumn("channel", channel_index),
            ["intersection_id", "channel"],
        )
        .select(
            *GROUP_KEYS,
            "period",
            "camera_id",
            "movement",
            "slots",
            "mean_volume",
            "mean_total",
        )
        .withColumn("rate", round_rate(F.col("mean_volume") / F.col("mean_total")))
    )


def fit_period_counts(slots: DataFrame, k_stop: int = 10) -> DataFrame:
    """Fit k-means with exact silhouettes for every k below ``k_stop``.

    The k=1 fit is not a candidate; it provides the group's total sum of squares.
    """
    validate_period_count(k_stop - 1)
    return fit_slots(slots, range(1, k_stop), silhouettes=True)


def score_period_counts(fitted: DataFrame) -> DataFrame:
    """Score the candidates of `fit_period_counts` and mark each group's best as ``chosen``."""
    k = F.col("k")
    total_ss = F.max(F.when(k == 1, F.col("within_ss"))).over(
        Window.partitionBy(*GROUP_KEYS)
    )
    scores = model_scores(fitted, GROUP_KEYS).withColumn("total_ss", total_ss)
    candidates = scores.filter(
        (k > 1) & (k == F.col("periods")) & (k < F.col("points"))
    )
    return mark_best_model(candidates, GROUP_KEYS).withColumn(
        "structure", structure(F.col("score"))
    )


def estimate_silhouette(
    slots: DataFrame, sample_size: int = SILHOUETTE_SAMPLE_SIZE
) -> DataFrame:
    """Estimate the deterministic fit's mean silhouette, in time linear in the number of slots.

    The result is exact for groups of up to ``sample_size`` slots.
    """
    fitted = fit_slots(
        slots, [DEFAULT_PERIODS], repeatable=True, silhouettes=True, probes=sample_size
    )
    scores = model_scores(fitted, GROUP_KEYS).withColumn(
        "structure", structure(F.col("score"))
    )
    return scores.select(*GROUP_KEYS, "points", "periods", "score", "structure")


def build_switch_schedule(plan: DataFrame) -> DataFrame:
    """Merge consecutive slots with the same period, with each run's vote share as ``agreement``."""
    with_start = plan.withColumn("start", F.col("hour") * 60 + F.col("minute"))
    agreement = (F.sum("votes") / F.sum("dates")).alias("agreement")
    return merge_adjacent_slots(with_start, GROUP_KEYS, SLOT_MINUTES, agreement)


def compare_totals(filled: DataFrame) -> DataFrame:
    """Compare full and legacy totals per group: planning slot counts and the plans' Rand index."""
    counts = (
        summarise_slots(filled)
        .groupBy(*GROUP_KEYS)
        .agg(
            F.count_if(F.col("total") > 0).alias("slots"),
            F.count_if(F.col("legacy_total") > 0).alias("legacy_slots"),
        )
    )
    full, legacy = (
        build_repeatable_plan(materialize(filter_nonzero_slots(filled, is_legacy)))
        for is_legacy in (False, True)
    )
    joined = full.join(
        legacy.selectExpr(*CLOCK_SLOT_KEYS, "period AS legacy_period"),
        list(CLOCK_SLOT_KEYS),
    )
    agreement = rand_index(joined, GROUP_KEYS, "period", "legacy_period")
    return counts.join(
        agreement.select(*GROUP_KEYS, "agreement"), list(GROUP_KEYS), "left"
    )
