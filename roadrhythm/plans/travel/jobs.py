"""Entry points for travel-time jobs. Most read ``probe_passage`` and the two corridor tables."""

from collections.abc import Sequence
from datetime import date, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrhythm.functions.text import concat_name
from roadrhythm.operators.series import latest_week_start
from roadrhythm.plans.travel import (
    backfill,
    exports,
    network,
    readers,
    report,
    retiming,
    study,
    trips,
    workbook_study,
)
from roadrhythm.plans.travel.study import (
    FILE_ORDER,
    REPORTED_STATUS,
    SECTION_DAY_KEYS,
    STUDY_END,
    STUDY_START,
    Section,
    Study,
)
from roadrhythm.scratch import Workspace, materialize, resolve_output_dir
from roadrhythm.sinks.store import Store
from roadrhythm.sources import workbooks
from roadrhythm.sources.tables import Input, read_table


def travel_time_report(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    files_dir: str | None = None,
    dates: Sequence[date] | None = None,
    start: time = STUDY_START,
    end: time = STUDY_END,
    status_codes: Sequence[int] = (REPORTED_STATUS,),
    spots: Sequence[str] | None = None,
    sections: Sequence[Section] | None = None,
) -> DataFrame:
    """Build the travel-time report per corridor, date and section from reader workbooks.

    Writes ``summary/``, ``daily_counts/``, ``box_statistics/`` and ``outliers/`` as CSV partitioned
    by date, overwriting only this run's dates. Unusable workbooks are listed in
    ``unusable_workbooks/`` and do not fail the job. Returns the summary.

    Pass ``sections``, and optionally ``spots``, to use one corridor instead of the corridor tables.
    """
    study_config = Study(start, end, status_codes, dates)
    if spots and not sections:
        raise ValueError("Spots belong to a corridor, so name its sections too")
    custom_corridor = sections and study.build_single_corridor(spark, spots, sections)
    corridors = custom_corridor or _read_corridors(spark, input_dir)
    files = workbooks.read_workbooks(spark, input_dir, files_dir)
    output_path = resolve_output_dir(spark, output_dir)
    with Workspace(spark) as workspace:
        passages, days = exports.load_study_workbooks(
            workspace, files, study_config, output_path
        )
        return exports.write_report(passages, *corridors, days, output_path)


def workbook_travel_study(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    files_dir: str | None = None,
    dates: Sequence[date] | None = None,
    spots: Sequence[str] | None = None,
    sections: Sequence[Section] | None = None,
) -> DataFrame:
    """Report morning travel times for each workbook separately, without the corridor tables.

    ``spots`` filters to passages that start or end at one of them. ``sections`` are reported in the
    given order, even if they have no passages; the default is every section with passages. Writes
    the `travel_time_report` tables per workbook, and returns the summary with daily counts.
    """
    files = workbooks.read_workbooks(spark, input_dir, files_dir)
    output_path = resolve_output_dir(spark, output_dir)
    with Workspace(spark) as workspace:
        passages, _ = exports.load_study_workbooks(
            workspace, files, Study(dates=dates), output_path
        )
        file_names = files.selectExpr("file_name AS src_file")
        return workbook_study.write_studies(
            passages, file_names, spots, sections, output_path
        )


def section_summary(
    spark: SparkSession,
    input_dir: Input,
    output_dir: str | None = None,
    dates: Sequence[date] | None = None,
    dates_per_commit: int = backfill.DATES_PER_COMMIT,
) -> DataFrame:
    """Backfill the morning summary of every listed section from the passage archive.

    By default, processes dates that are missing from the stored table or have new passages, so an
    interrupted backfill resumes and late-arriving rows are included. If ``dates`` is given,
    overwrites exactly those dates.
    """
    spots, sections = _read_corridors(spark, input_dir)
    store = Store(spark, resolve_output_dir(spark, output_dir))
    archive = read_table(spark, input_dir, "probe_passage")
    backfill.backfill_summary(store, archive, spots, sections, dates, dates_per_commit)
    return store.read(backfill.SUMMARY)


def daily_vehicle_counts(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Count passages and vehicles at each corridor's spots during each date's study hour."""
    spots = read_table(spark, input_dir, "corridor_spot")
    return report.daily_counts(
        study.filter_spots(_read_study_passages(spark, input_dir), spots)
    )


def first_passages(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Return the study sample: one passage per vehicle, so repeat trips are not overweighted."""
    section = concat_name(F.col("from_spot"), "-", F.col("to_spot")).alias("section")
    passage_cols = [*FILE_ORDER, "arrived_at", "travel_seconds"]
    return _read_first_passages(spark, input_dir).select(
        *SECTION_DAY_KEYS, "vehicle_id", section, *passage_cols, "sightings"
    )


def section_box_stats(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Compute travel-time quartiles, mean and whiskers per corridor, date and section."""
    return report.box_statistics(
        report.build_time_histogram(_read_first_passages(spark, input_dir))
    )


def section_outliers(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Return the passages whose travel times fall outside the box-plot whiskers."""
    passages = materialize(_read_first_passages(spark, input_dir))
    box_stats = materialize(
        report.box_statistics(report.build_time_histogram(passages))
    )
    return report.find_outliers(passages, box_stats)


def unlisted_sections(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Find traffic excluded from a corridor's report, such as an unlisted direction."""
    return report.find_unlisted_pairs(
        _read_study_passages(spark, input_dir), *_read_corridors(spark, input_dir)
    )


def status_code_comparison(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Compare travel times by status code to show the effect of reporting on only one code."""
    return network.compare_status_codes(read_table(spark, input_dir, "probe_passage"))


def section_time_of_day_profile(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Compute typical and 95th-percentile travel times per section, day type and hour."""
    return network.build_time_of_day_profile(_read_timed_passages(spark, input_dir))


def worst_delay_sections(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Return each date's top ten sections by total vehicle delay, as candidates for retiming."""
    return network.rank_section_delays(_read_timed_passages(spark, input_dir))


def approx_section_quantiles(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Estimate each section's travel-time quartiles and 95th percentile over the whole archive."""
    return network.estimate_quantiles(_read_timed_passages(spark, input_dir))


def fastest_routes_from_hub(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Compute the typical travel time from the busiest reader to every reachable reader."""
    return network.find_routes_from_hub(_read_timed_passages(spark, input_dir))


def corridor_congestion_periods(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Derive each corridor's time-of-day periods from travel times rather than traffic counts."""
    sections = read_table(spark, input_dir, "corridor_section")
    return network.cluster_congestion_periods(
        section_time_of_day_profile(spark, input_dir), sections
    )


def vehicle_trips(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Sessionize each vehicle's passages into trips through the network."""
    return trips.sessionize_trips(read_table(spark, input_dir, "probe_passage"))


def origin_destination_matrix(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Aggregate trip counts and durations by origin, destination and day type."""
    return trips.build_od_matrix(vehicle_trips(spark, input_dir))


def travel_time_before_after(
    spark: SparkSession, input_dir: Input, change_date: date | None = None
) -> DataFrame:
    """Compare each section's morning times before and after a retiming, with a rank-sum test.

    The change date defaults to the start of the latest seven days.
    """
    passages = materialize(
        _read_first_passages(spark, input_dir).select(
            *SECTION_DAY_KEYS, "travel_seconds"
        )
    )
    return retiming.compare_before_after(
        passages, change_date or latest_week_start(passages, "date")
    )


def corridor_through_times(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Compute end-to-end travel times for vehicles that drive a corridor's sections in sequence."""
    sections = read_table(spark, input_dir, "corridor_section")
    return retiming.compute_route_travel_times(
        read_table(spark, input_dir, "probe_passage"), sections
    )


def shared_vehicle_ids(spark: SparkSession, input_dir: Input) -> DataFrame:
    """Find ids with overlapping passages, which indicate that several vehicles share the id."""
    return trips.find_shared_ids(read_table(spark, input_dir, "probe_passage"))


def approx_reader_vehicles(
    spark: SparkSession, input_dir: Input, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct vehicles per reader and date, with totals over readers and dates.

    Daily sketches are persisted, so estimates still cover passages removed from the archive.
    """
    store = Store(spark, resolve_output_dir(spark, output_dir))
    readers.update_sketches(store, read_table(spark, input_dir, "probe_passage"))
    return readers.estimate_vehicles(readers.read_sketches(store))


def _read_corridors(
    spark: SparkSession, input_dir: Input
) -> tuple[DataFrame, DataFrame]:
    spots = read_table(spark, input_dir, "corridor_spot")
    return spots, read_table(spark, input_dir, "corridor_section")


def _read_study_passages(spark: SparkSession, input_dir: Input) -> DataFrame:
    return study.filter_study_passages(read_table(spark, input_dir, "probe_passage"))


def _read_first_passages(spark: SparkSession, input_dir: Input) -> DataFrame:
    passages = _read_study_passages(spark, input_dir)
    return study.get_first_passages(
        study.label_sections(passages, *_read_corridors(spark, input_dir))
    )


def _read_timed_passages(spark: SparkSession, input_dir: Input) -> DataFrame:
    return network.timed_passages(read_table(spark, input_dir, "probe_passage"))
