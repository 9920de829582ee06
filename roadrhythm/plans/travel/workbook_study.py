"""Per-workbook travel-time studies that do not require the corridor tables.

Reuses the corridor report steps, with the workbook name as the corridor ID.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrhythm.plans.travel import report
from roadrhythm.plans.travel.study import (
    CORRIDOR_DAY_KEYS,
    SECTION_KEYS,
    Section,
    get_first_passages,
)
from roadrhythm.scratch import Workspace, materialize
from roadrhythm.session import run_concurrently
from roadrhythm.sinks.csv_reports import write_csv_per_key


def write_studies(
    passages: DataFrame,
    workbooks: DataFrame,
    spots: Sequence[str] | None,
    sections: Sequence[Section] | None,
    output_dir: str,
) -> DataFrame:
    """Write four CSV reports per ``src_file`` in ``workbooks`` and return the section summary.

    ``spots`` and ``sections`` are optional filters on readers and sections. Without them, all
    readers and all traversed sections are included.
    """
    endpoints = F.array_compact(F.array(*SECTION_KEYS))
    filtered = passages.filter(
        F.arrays_overlap(endpoints, F.lit(list(spots)))
        if spots
        else F.size(endpoints) > 0
    )
    filtered = filtered.withColumn("corridor_id", F.col("src_file"))
    section_passages = filtered.dropna(subset=SECTION_KEYS)
    section_pairs = F.lit([list(section) for section in sections or []])
    if sections:
        section_passages = section_passages.filter(
            F.array_contains(section_pairs, F.array(*SECTION_KEYS))
        )

    with Workspace(passages.sparkSession) as workspace:
        daily_counts = workspace.save(report.daily_counts(filtered))
        first_passages = workspace.save(get_first_passages(section_passages))
        histogram = workspace.save(report.build_time_histogram(first_passages))
        box_stats = workspace.save(report.box_statistics(histogram))
        if sections:
            workbook_sections = workbooks.select(
                "src_file", F.posexplode(section_pairs).alias("section_order", "ends")
            )
            requested_sections = workbook_sections.selectExpr(
                "src_file corridor_id",
                "section_order",
                "ends[0] from_spot",
                "ends[1] to_spot",
            )
            summary = report.summarise_sections(
                histogram, daily_counts.select(*CORRIDOR_DAY_KEYS), requested_sections
            )
        else:
            summary = report.compute_section_statistics(histogram)
        summary = workspace.save(summary)

        def make_write_action(name: str, df: DataFrame, *sort_cols: str):
            report_df = df.drop("src_file").withColumnRenamed("corridor_id", "src_file")
            return lambda: write_csv_per_key(
                report_df, workbooks, ["date", *sort_cols], f"{output_dir}/{name}"
            )

        run_concurrently(
            passages.sparkSession,
            make_write_action("daily_counts", daily_counts),
            make_write_action(
                "summary", summary, *(["section_order"] if sections else SECTION_KEYS)
            ),
            make_write_action("box_statistics", box_stats, *SECTION_KEYS),
            make_write_action(
                "outliers",
                workspace.save(report.find_outliers(first_passages, box_stats)),
                *SECTION_KEYS,
                "src_row",
            ),
        )
        daily_totals = daily_counts.selectExpr(
            *CORRIDOR_DAY_KEYS, "passages day_passages", "vehicles day_vehicles"
        )
        metric_cols = summary.drop(
            *CORRIDOR_DAY_KEYS, *SECTION_KEYS, "section_order"
        ).columns
        return materialize(
            summary.join(daily_totals, list(CORRIDOR_DAY_KEYS)).selectExpr(
                "corridor_id src_file",
                "date",
                *SECTION_KEYS,
                "day_passages",
                "day_vehicles",
                *metric_cols,
            )
        )
