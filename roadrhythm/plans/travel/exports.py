"""CSV exports for the travel-time report."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrhythm.plans.travel import report, study
from roadrhythm.plans.travel.study import FILE_ORDER, SECTION_KEYS, Study
from roadrhythm.scratch import Workspace
from roadrhythm.session import run_concurrently
from roadrhythm.sinks.csv_reports import write_csv_list, write_csv_per_date
from roadrhythm.sources import workbooks


def load_study_workbooks(
    workspace: Workspace, files: DataFrame, scope: Study, output_dir: str
) -> tuple[DataFrame, Collection[date]]:
    """Decode workbooks once, list unusable ones in a CSV and return the study's passages and dates."""
    in_scope = study.in_time_window(scope) & workbooks.status_code().isin(
        *scope.status_codes
    )
    decoded = workbooks.decode_workbooks(files).filter(
        in_scope | (F.col("file_status") != "ok")
    )
    decoded = workspace.save(decoded)
    unusable = workbooks.get_unusable_workbooks(decoded)
    passages = study.filter_study_passages(workbooks.parse_passages(decoded), scope)
    (study_passages, metrics), _ = run_concurrently(
        files.sparkSession,
        lambda: workspace.save_and_measure(passages, dates=F.collect_set("date")),
        lambda: write_csv_list(
            unusable, ["file_name"], f"{output_dir}/unusable_workbooks"
        ),
    )
    return study_passages, scope.dates or metrics["dates"]


def write_report(
    passages: DataFrame,
    spots: DataFrame,
    sections: DataFrame,
    dates: Collection[date],
    output_dir: str,
) -> DataFrame:
    """Write the report's four tables for a study's passages and dates, and return the summary."""
    spark = passages.sparkSession
    with Workspace(spark) as workspace:

        def write_table(
            name: str, df: DataFrame, *sort_keys: str, staging: Workspace = workspace
        ) -> DataFrame:
            path = f"{output_dir}/{name}"
            return write_csv_per_date(
                staging, df, dates, ["corridor_id", *sort_keys], path
            )

        def write_counts() -> DataFrame:
            return write_table(
                "daily_counts", report.daily_counts(study.filter_spots(passages, spots))
            )

        def write_sections() -> DataFrame:
            labelled = study.label_sections(passages, spots, sections)
            first_passages = workspace.save(study.get_first_passages(labelled))
            histogram = workspace.save(report.build_time_histogram(first_passages))

            def write_summary() -> DataFrame:
                corridor_days = study.get_corridor_days(passages, spots)
                summary = report.summarise_sections(histogram, corridor_days, sections)
                return write_table(
                    "summary", summary, "section_order", staging=Workspace(spark)
                )

            def write_box_plot() -> DataFrame:
                box_stats = write_table(
                    "box_statistics", report.box_statistics(histogram), *SECTION_KEYS
                )
                return write_table(
                    "outliers",
                    report.find_outliers(first_passages, box_stats),
                    *SECTION_KEYS,
                    *FILE_ORDER,
                )

            return run_concurrently(spark, write_summary, write_box_plot)[0]

        return run_concurrently(spark, write_sections, write_counts)[0]
