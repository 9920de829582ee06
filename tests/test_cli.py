"""Tests for the command-line interface."""

from datetime import date, time
from pathlib import Path

from roadrhythm import cli
from roadrhythm.schemas import CSV_HEADERS
from tests.builders import (
    at,
    make_passage,
    make_passage_workbook,
    read_report,
    write_csv,
)


def test_options_are_typed_and_use_job_defaults():
    arguments = [
        "travel_time_report",
        "--input-dir",
        "in",
        "--dates",
        "20240311",
        "--end",
        "11:00",
    ]
    options = cli.build_parser().parse_args(arguments)
    assert options.dates == [date(2024, 3, 11)]
    assert (options.start, options.end, options.status_codes) == (
        time(9, 30),
        time(11),
        (1305,),
    )


def test_help_and_docs_list_every_job():
    help_text = cli.build_parser().format_help()
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert all(
        name in help_text and f"`{name}`" in job_docs for name in cli.get_all_jobs()
    )


def test_output_dir_is_passed_to_jobs_that_write_files(spark, awkward, out):
    dir_args = ["--input-dir", awkward, "--output-dir", out]
    assert (
        cli.main(
            ["intersection_plan", *dir_args, "--intersection-ids", "2", "--k", "3"]
        )
        == 0
    )
    assert [path.name for path in Path(out, "plan").glob("*=*")] == [
        "intersection_id=2"
    ]


def test_stored_table_can_be_exported_as_plain_parquet(spark, awkward, out, tmp_path):
    export_dir = str(tmp_path / "export")
    cli.main(["probe_workbook_ingest", "--input-dir", awkward, "--output-dir", out])
    cli.main(
        [
            "stored_table",
            "--input-dir",
            out,
            "--table",
            "quarantine",
            "--output-dir",
            export_dir,
        ]
    )
    assert spark.read.parquet(export_dir).count() == 4


def test_invalid_parameter_reports_error_without_traceback(spark, awkward, capsys):
    assert cli.main(["area_plan", "--input-dir", awkward, "--k-stop", "3"]) == 2
    assert "must be above 3" in capsys.readouterr().err


def test_planning_jobs_accept_arbitrary_input_filenames(spark, tmp_path, out):
    rows_by_feed = {
        "camera_log": [
            [f"2024-03-0{day} 08:00:00", "a", *[day] * 18] for day in (4, 9)
        ],
        "camera_master": [["a", 17]],
        "approach_volume": [["2024-03-04 08:00:00", 17, "N", 5]],
        "area_map": [[17, 3]],
    }
    for index, (feed, rows) in enumerate(rows_by_feed.items()):
        write_csv(tmp_path / f"EXPORT [{index}].txt", [list(CSV_HEADERS[feed]), *rows])
    paths = [
        f"{feed}={tmp_path}/EXPORT [{index}].txt"
        for index, feed in enumerate(rows_by_feed)
    ]
    options = ["--input", *paths, "--output-dir", out, "--classic-headers"]
    assert cli.main(["intersection_plan", *options, "--day-types", "1"]) == 0
    assert read_report(f"{out}/plan/intersection_id=17") == [
        ["DAY", "HOUR", "MINUTE", "TOD"],
        ["1", "8", "0", "0"],
    ]
    profile = read_report(f"{out}/period_profile/intersection_id=17")
    assert profile[0] == ["TOD", "a_GO_RATE", "a_LEFT_RATE", "TOTAL_TRF", "DAY"]
    assert cli.main(["area_plan", *options]) == 0
    lines = Path(out, "area_plan.csv").read_text(encoding="utf-8-sig").splitlines()
    assert lines[:2] == ["DOW,HOUR,TOD_PLAN,SA", "0,0,0,3"]


def test_travel_time_report_requires_only_workbook_and_sections(spark, tmp_path, out):
    workbook_path = tmp_path / "survey.xlsx"
    workbook_path.write_bytes(
        make_passage_workbook([make_passage(1, "v", "A-B", at("2024-03-04 10:00"), 75)])
    )
    options = [
        "--files-dir",
        str(workbook_path),
        "--output-dir",
        out,
        "--sections",
        "B:A",
        "A:B",
    ]
    assert cli.main(["travel_time_report", *options]) == 0
    summary = read_report(f"{out}/summary/date=2024-03-04")[1:]
    assert [(row[1], row[-1]) for row in summary] == [("B", ""), ("A", "75.0")]
