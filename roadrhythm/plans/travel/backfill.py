"""Backfill the section summary from the full archive, committing dates in batches."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrhythm.plans.travel.report import summarise_sections, build_time_histogram
from roadrhythm.plans.travel.study import (
    Study,
    get_corridor_days,
    get_first_passages,
    label_sections,
    filter_study_passages,
)
from roadrhythm.scratch import Workspace
from roadrhythm.sinks.store import Store, Table

_log = logging.getLogger(__name__)

DATES_PER_COMMIT = 31

SUMMARY = Table(
    "section_summary",
    "corridor_id bigint, date date, from_spot string, to_spot string, section_order bigint, "
    "vehicles bigint, passages bigint, sum_seconds bigint, mean_seconds double, "
    "median_seconds double",
    partition_by="date",
    sort_by=("corridor_id", "section_order"),
)
# Lineage: the number of passages each source file contributed to each stored date.
SOURCES = Table("summarised_files", "date date, src_file string, passages bigint")


def backfill_summary(
    store: Store,
    archive: DataFrame,
    spots: DataFrame,
    sections: DataFrame,
    dates: Collection[date] | None = None,
    dates_per_commit: int = DATES_PER_COMMIT,
) -> None:
    """Overwrite ``dates`` (by default, all dates with unprocessed passages) in one archive scan."""
    with Workspace(store.spark) as workspace:
        study_passages, metrics = workspace.save_and_measure(
            filter_study_passages(archive, Study(dates=dates)),
            dates=F.collect_set("date"),
        )
        sources = study_passages.groupBy("date", "src_file").agg(
            F.count("*").alias("passages")
        )
        if dates is None and store.has(SOURCES.name):
            pending_dates = _find_dates_with_new_passages(
                workspace.save(sources), store.read(SOURCES)
            )
        else:
            pending_dates = sorted(set(dates or metrics["dates"]))
        for offset in range(0, len(pending_dates), dates_per_commit):
            batch = pending_dates[offset : offset + dates_per_commit]
            in_batch = F.col("date").isin(batch)
            passages = study_passages.filter(in_batch)
            histogram = build_time_histogram(
                get_first_passages(label_sections(passages, spots, sections))
            )
            summary = summarise_sections(
                histogram, get_corridor_days(passages, spots), sections
            )
            with store.transaction():
                store.replace(SUMMARY, summary, [day.isoformat() for day in batch])
                unaffected_sources = store.read(SOURCES).filter(~in_batch)
                store.replace(
                    SOURCES, unaffected_sources.unionByName(sources.filter(in_batch))
                )


def _find_dates_with_new_passages(
    current_files: DataFrame, processed_files: DataFrame
) -> list[date]:
    """Return dates to reprocess. Warn and skip those with processed files no longer in the archive."""

    def collect_dates(files: DataFrame) -> set[date]:
        return set(files.agg(F.collect_set("date")).first()[0])

    changed_dates = collect_dates(
        current_files.join(processed_files, current_files.columns, "left_anti")
    )
    incomplete_dates = collect_dates(
        processed_files.join(current_files, ["date", "src_file"], "left_anti")
    )
    for day in sorted(changed_dates & incomplete_dates):
        _log.warning(
            "Late passages of %s are not counted: its other files left the archive", day
        )
    return sorted(changed_dates - incomplete_dates)
