"""A model of section travel time by day type and hour.

The prior for an hour is the section's median times the network congestion factor for that hour.
The prediction shrinks the hourly median towards this prior, less so as the passage count grows.
Medians are robust to the long tail of travel times from vehicles that stopped en route.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrhythm.functions.numbers import stable_sum
from roadrhythm.operators.joins import join_lookup
from roadrhythm.operators.quantiles import Histogram, overall_quantile
from roadrhythm.plans.travel.network import SECTION_HOUR_KEYS, SECTION_TIME_HISTOGRAM
from roadrhythm.plans.travel.study import FILE_ORDER, SECTION_KEYS
from roadrhythm.sinks.store import Store, Table

# Weight of the prior, as a pseudo-count of passages.
PRIOR_PASSAGES = 5
# Clip hourly medians to within this factor of the prior; outliers indicate stopped vehicles.
MAX_FACTOR = 4.0

_SLOT_KEYS = ("day_type", "hour")

SECTIONS = Table(
    "section_medians", "from_spot string, to_spot string, section_median double"
)
HOURS = Table(
    "section_hours",
    "from_spot string, to_spot string, day_type int, hour int, passages bigint, hour_median double",
)
CONGESTION = Table("network_congestion", "day_type int, hour int, congestion double")
# Key in `Store.notes` for the median of all training passages, the fallback for unseen sections.
NETWORK_MEDIAN_KEY = "network_median"


def train(store: Store, timed_passages: DataFrame) -> None:
    """Train the model on timed passages and store its parameters."""
    histogram = Histogram(SECTION_HOUR_KEYS, "travel_seconds")
    aggregates = histogram.count().alias("passages"), histogram.median().alias(
        "hour_median"
    )
    weighted_log_ratio = F.log(
        _clipped_ratio(F.col("hour_median"), F.col("section_median"))
    ) * F.col("passages")
    congestion = F.exp(
        stable_sum(weighted_log_ratio) / (F.sum("passages") + PRIOR_PASSAGES)
    )
    with store.transaction() as workspace:
        counts = timed_passages.groupBy(*SECTION_HOUR_KEYS, "travel_seconds").agg(
            F.count("*").alias("rows")
        )
        counts = workspace.save(counts)
        store.notes[NETWORK_MEDIAN_KEY] = (
            overall_quantile(counts, "travel_seconds", 0.5) or 0.0
        )
        section_medians = store.replace(
            SECTIONS, SECTION_TIME_HISTOGRAM.medians(counts, "section_median")
        )
        hourly_stats = (
            histogram.of_counts(counts).groupBy(*SECTION_HOUR_KEYS).agg(*aggregates)
        )
        by_slot = (
            store.replace(HOURS, hourly_stats)
            .join(section_medians, list(SECTION_KEYS))
            .groupBy(*_SLOT_KEYS)
        )
        store.replace(CONGESTION, by_slot.agg(congestion.alias("congestion")))


def predict(store: Store, passages: DataFrame) -> DataFrame:
    """Add ``baseline`` (the section median) and ``predicted`` (adjusted for day type and hour)."""
    baseline = F.coalesce("section_median", F.lit(store.notes[NETWORK_MEDIAN_KEY]))
    prior = baseline * F.coalesce("congestion", F.lit(1.0))
    observed_weight = F.col("passages") / (F.col("passages") + PRIOR_PASSAGES)
    adjusted = prior * F.pow(
        _clipped_ratio(F.col("hour_median"), prior), observed_weight
    )
    with_sections = join_lookup(
        passages, store.read(SECTIONS), SECTION_KEYS, FILE_ORDER, "left"
    )
    return (
        join_lookup(
            with_sections, store.read(HOURS), SECTION_HOUR_KEYS, FILE_ORDER, "left"
        )
        # Safe to broadcast: at most 72 rows.
        .join(F.broadcast(store.read(CONGESTION)), list(_SLOT_KEYS), "left").select(
            *passages.columns,
            baseline.alias("baseline"),
            F.coalesce(adjusted, prior).alias("predicted"),
        )
    )


def _clipped_ratio(observed: Column, expected: Column) -> Column:
    ratio = F.try_divide(observed, expected)
    return F.least(F.greatest(ratio, F.lit(1 / MAX_FACTOR)), F.lit(MAX_FACTOR))
