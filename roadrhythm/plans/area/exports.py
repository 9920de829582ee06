"""CSV exports for area plans."""

from pyspark.sql import DataFrame

from roadrhythm.plans.area.periods import SLOT_KEYS
from roadrhythm.plans.area.profiles import AREA_KEYS
from roadrhythm.schemas import CLASSIC_AREA_PLAN_HEADERS
from roadrhythm.session import run_concurrently
from roadrhythm.sinks.csv_reports import write_csv_list, write_spreadsheet_csv


def write_area_plan(
    plan: DataFrame, output_dir: str, classic_headers: bool = False
) -> None:
    """Write all plans to ``area_plan.csv`` and each area's choice to ``area_models/``."""
    sort_cols = [*AREA_KEYS, *SLOT_KEYS]
    report = plan.select(*sort_cols, "period")
    if classic_headers:
        report = report.select(*CLASSIC_AREA_PLAN_HEADERS).withColumnsRenamed(
            CLASSIC_AREA_PLAN_HEADERS
        )
        sort_cols = [CLASSIC_AREA_PLAN_HEADERS[column] for column in sort_cols]
    models = plan.filter("day_type = 0 AND hour = 0").select(
        *AREA_KEYS, "method", "k", "score"
    )
    run_concurrently(
        plan.sparkSession,
        lambda: write_spreadsheet_csv(report, sort_cols, output_dir, "area_plan.csv"),
        lambda: write_csv_list(models, AREA_KEYS, f"{output_dir}/area_models"),
    )
