"""Filter, label and deduplicate the passages used in a corridor study."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrhythm.functions.clock import parse_compact_stamp
from roadrhythm.operators.joins import join_lookup
from roadrhythm.schemas import TABLES, to_ddl

# A directed pair of readers.
Section = tuple[str, str]

SECTION_KEYS = ("from_spot", "to_spot")
CORRIDOR_DAY_KEYS = ("corridor_id", "date")
SECTION_DAY_KEYS = (*CORRIDOR_DAY_KEYS, *SECTION_KEYS)
FILE_ORDER = ("src_file", "src_row")

# Study defaults: the morning time window (inclusive) and the status code to report on.
STUDY_START = time(9, 30)
STUDY_END = time(10, 30)
REPORTED_STATUS = 1305

# This combination varies within any busy section, even if one vehicle id or timestamp dominates.
_DISTRIBUTION_KEYS = ("vehicle_id", "src_row")


@dataclass(frozen=True)
class Study:
    """Arrival-time and status-code filters for passages. ``dates=None`` selects all dates."""

    start: time = STUDY_START
    end: time = STUDY_END
    status_codes: Collection[int] = (REPORTED_STATUS,)
    dates: Collection[date] | None = None

    def __post_init__(self):
        if self.start > self.end:
            raise ValueError(
                f"The window ends at {self.end}, before it starts at {self.start}"
            )


def build_single_corridor(
    spark: SparkSession, spots: Sequence[str] | None, sections: Sequence[Section]
) -> tuple[DataFrame, DataFrame]:
    """Build the spot and section tables for corridor 0. Spots default to the section endpoints."""
    spots = spots or [spot for section in sections for spot in section]
    section_rows = [
        (0, section_order, *section) for section_order, section in enumerate(sections)
    ]
    return (
        spark.createDataFrame(
            [(0, spot) for spot in spots], to_ddl(TABLES["corridor_spot"])
        ),
        spark.createDataFrame(section_rows, to_ddl(TABLES["corridor_section"])),
    )


def with_arrival(passages: DataFrame) -> DataFrame:
    """Keep the passages with a valid arrival timestamp, and add ``arrived_at`` and its ``date``."""
    parsed = passages.withColumn(
        "arrived_at", parse_compact_stamp(F.col("arrived_raw"))
    )
    return parsed.filter(F.col("arrived_at").isNotNull()).withColumn(
        "date", F.to_date("arrived_at")
    )


def filter_status(
    passages: DataFrame, status_codes: Collection[int] = (REPORTED_STATUS,)
) -> DataFrame:
    """Keep the passages with one of the given status codes."""
    return passages.filter(F.col("status_code").isin(list(status_codes)))


def in_time_window(study: Study) -> Column:
    """Build a predicate that tests ``arrived_raw`` against the study's time window and dates.

    Comparing the raw string pushes the date range down to the scan, and only matches are parsed.
    """
    raw_timestamp = F.col("arrived_raw")
    predicate = F.substring(raw_timestamp, 9, 6).between(
        f"{study.start:%H%M%S}", f"{study.end:%H%M%S}"
    )
    if study.dates is not None:
        days = sorted(day.isoformat().replace("-", "") for day in study.dates)
        predicate &= F.substring(raw_timestamp, 1, 8).isin(days)
        if days:
            predicate &= raw_timestamp.between(days[0], f"{days[-1]}235959")
    return predicate


def filter_time_window(passages: DataFrame, study: Study) -> DataFrame:
    """Keep the passages that arrive within the study's time window and dates."""
    return with_arrival(passages.filter(in_time_window(study)))


def filter_study_passages(passages: DataFrame, study: Study = Study()) -> DataFrame:
    """Apply the study's filters across the network and select the columns that reports use."""
    filtered = filter_time_window(filter_status(passages, study.status_codes), study)
    return filtered.select(
        *FILE_ORDER, "vehicle_id", *SECTION_KEYS, "arrived_at", "date", "travel_seconds"
    )


def filter_spots(passages: DataFrame, spots: DataFrame) -> DataFrame:
    """Add ``corridor_id``, returning one row per passage and corridor that lists either endpoint.

    Uses two equi-joins, since an OR condition on the endpoints would force a nested loop join.
    """
    corridor_spots = spots.select("corridor_id", "spot").distinct()
    unpivot_expr = "stack(2, from_spot, NULL, to_spot, from_spot) AS (spot, before)"
    endpoints = passages.selectExpr("*", unpivot_expr)
    matched = join_lookup(endpoints, corridor_spots, ["spot"], _DISTRIBUTION_KEYS)
    # Avoid double counting: drop the to_spot match if from_spot matched the same corridor.
    from_spots = corridor_spots.withColumnRenamed("spot", "before")
    deduplicated = join_lookup(
        matched, from_spots, ["corridor_id", "before"], _DISTRIBUTION_KEYS, "left_anti"
    )
    return deduplicated.drop("spot", "before")


def get_corridor_days(passages: DataFrame, spots: DataFrame) -> DataFrame:
    """Return the distinct ``(corridor_id, date)`` pairs with a passage at a corridor spot."""
    spot_days = passages.select(
        "date", F.explode(F.array(*SECTION_KEYS)).alias("spot")
    ).distinct()
    return spot_days.join(spots, "spot").select(*CORRIDOR_DAY_KEYS).distinct()


def label_sections(
    passages: DataFrame, spots: DataFrame, sections: DataFrame
) -> DataFrame:
    """Add ``corridor_id``, returning one row per passage and matching corridor.

    A corridor must list the passage's section and at least one of its endpoints. Sections are
    directed, and a reverse direction is never implied.
    """
    eligible_sections = (
        sections.withColumn("spot", F.explode(F.array(*SECTION_KEYS)))
        .join(spots, ["corridor_id", "spot"], "left_semi")
        .select("corridor_id", *SECTION_KEYS)
        .distinct()
    )
    return join_lookup(passages, eligible_sections, SECTION_KEYS, _DISTRIBUTION_KEYS)


def get_first_passages(corridor_passages: DataFrame) -> DataFrame:
    """Return each vehicle's first passage and ``sightings`` count per corridor, date and section.

    "First" is by file order, not time, and all passages with a null id count as one vehicle. Using
    an aggregate instead of a window lets Spark partially aggregate hot ids before the shuffle.
    """
    first_passage = F.min(F.struct(*FILE_ORDER, "arrived_at", "travel_seconds")).alias(
        "first"
    )
    return (
        corridor_passages.groupBy(*SECTION_DAY_KEYS, "vehicle_id")
        .agg(first_passage, F.count("*").alias("sightings"))
        .select(*SECTION_DAY_KEYS, "vehicle_id", "first.*", "sightings")
    )
