"""Tests for CSV and workbook readers, report writers and store transactions."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from roadrhythm import scratch
from roadrhythm.plans.area.jobs import area_plan
from roadrhythm.plans.intersection.jobs import intersection_plan
from roadrhythm.schemas import CSV_HEADERS
from roadrhythm.sinks.csv_reports import write_csv_per_group
from roadrhythm.sinks.store import Rollup, Store, Table
from roadrhythm.sources.files import MissingColumnError
from roadrhythm.sources.tables import read_table
from roadrhythm.sources.xlsx import UnusableWorkbookError, read_columns
from tests.builders import (
    RawCell,
    at,
    read_report,
    read_rows,
    make_workbook,
    write_csv,
    write_tables,
)
from tests.compare import assert_same_rows, tuples

NUMBERS_TABLE = Table("numbers", "id bigint", partition_by="id % 2")


@pytest.fixture
def originals(awkward, tmp_path) -> str:
    """Write the four feeds as Parquet, with empty strings as null to match how CSV is read."""
    feeds = {feed: read_rows(awkward, feed) for feed in CSV_HEADERS}
    for reading in feeds["approach_volume"]:
        reading["direction"] = reading["direction"] or None
    return write_tables(tmp_path / "originals", **feeds)


@pytest.fixture
def exports(awkward, tmp_path) -> str:
    """Write the four feeds as CSV with a BOM, CRLF, reversed column order and an extra column."""
    for feed, headers in CSV_HEADERS.items():
        rows = [
            [row[column] for column in headers.values()]
            for row in read_rows(awkward, feed)
        ]
        lines = [[*reversed(row), '이름, "x"'] for row in [list(headers), *rows]]
        write_csv(tmp_path / f"{feed}.csv", lines)
    return str(tmp_path)


@pytest.mark.parametrize("feed", CSV_HEADERS)
def test_csv_exports_round_trip(spark, originals, exports, feed):
    csv_df = read_table(spark, exports, feed)
    assert_same_rows(csv_df, read_table(spark, originals, feed).select(csv_df.columns))


@pytest.mark.parametrize("job", [intersection_plan, area_plan])
def test_plans_from_csv_match_plans_from_parquet(spark, originals, exports, job):
    assert_same_rows(job(spark, exports), job(spark, originals))


def test_table_without_header_mapping_uses_schema_column_names(spark, tmp_path):
    write_csv(tmp_path / "corridor_spot.csv", [["spot", "corridor_id"], ["A", 1]])
    assert tuples(read_table(spark, str(tmp_path), "corridor_spot")) == [(1, "A")]


def test_errors_identify_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table named area_map"):
        read_table(spark, str(tmp_path), "area_map")
    write_csv(tmp_path / "area_map.csv", [["CRSRD_ID", "sa"], [1, 2]])
    with pytest.raises(
        MissingColumnError, match=r"area_map.csv lacks the column\(s\) SA"
    ):
        read_table(spark, str(tmp_path), "area_map")
    spark.range(1).toDF("area_id").write.parquet(str(tmp_path / "area_map.parquet"))
    with pytest.raises(MissingColumnError, match="intersection_id"):
        read_table(spark, str(tmp_path), "area_map")


def test_csv_reader_accepts_null_markers_and_rejects_invalid_values(spark, tmp_path):
    write_csv(tmp_path / "area_map.csv", [["CRSRD_ID", "SA"], ["12.0", "inf"]])
    assert tuples(read_table(spark, str(tmp_path), "area_map")) == [(12, None)]
    write_csv(
        tmp_path / "camera_master.csv", [["CCTV_ID", "CRSRD_ID"], ["a", "twelve"]]
    )
    with pytest.raises(
        Exception, match="Column CRSRD_ID holds an unreadable value: twelve"
    ):
        read_table(spark, str(tmp_path), "camera_master").collect()


def test_csv_reader_parses_common_timestamp_formats(spark, tmp_path):
    timestamps = [
        "2024-03-10 02:30:00.0",
        "2024/03/10 02:30",
        "2024-03-10T02:30:00",
        "20240310023000",
    ]
    lines = [[ts, 1, "N", 5] for ts in timestamps]
    write_csv(
        tmp_path / "approach_volume.csv", [list(CSV_HEADERS["approach_volume"]), *lines]
    )
    readings_df = read_table(spark, str(tmp_path), "approach_volume")
    assert tuples(readings_df, "ts") == [(at("2024-03-10 02:30"),)] * len(timestamps)


@pytest.mark.parametrize(
    ("feed", "line", "column"),
    [
        ("approach_volume", "2024-03-04 08:00:00,1,N,1,204", "direction"),
        ("approach_volume", '2024-03-04 08:00:00,1,N,"1,204"', "volume"),
        ("approach_volume", "2024-03-04 08:00:00,1,N", "volume"),
        ("approach_volume", "2024-03-04 08:00:00,1", "direction"),
        ("approach_volume", "2024,1,N,5", "ts"),
        ("approach_volume", "2024-03-04,1,N,5", "ts"),
        ("approach_volume", "N/A,1,N,5", "ts"),
        ("camera_master", "Gate 1,80,17", "camera_id"),
        ("area_map", "1,2,98", "area_id"),
    ],
)
def test_malformed_line_raises_error_with_file_name(
    spark, tmp_path, feed, line, column
):
    # Each line is intentionally malformed.
    (tmp_path / f"{feed}.csv").write_text(f"{','.join(CSV_HEADERS[feed])}\n{line}\n")
    with pytest.raises(
        Exception, match=rf"(fields|unreadable value): .* in .*/{feed}\.csv"
    ):
        read_table(spark, str(tmp_path), feed).select(column).dropna().collect()


def test_csv_reader_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "area_map.csv").mkdir()
    write_csv(tmp_path / "area_map.csv/1.csv", [["CRSRD_ID", "SA"], [1, 10]])
    write_csv(tmp_path / "area_map.csv/2.csv", [["SA", "CRSRD_ID"], [20, 2]])
    with pytest.raises(Exception, match="header does not conform"):
        read_table(spark, str(tmp_path), "area_map").collect()


def test_workbook_cells_are_read_as_display_text():
    expected_by_xml = {
        "<c><v>2.0240316090107E+13</v></c>": "20240316090107",
        "<c><v>97.0</v></c>": "97",
        "<c><v>-0</v></c>": "0",
        "<c><v>3.5</v></c>": "3.5",
        "<c><v>1E+999999999</v></c>": "1E+999999999",
        '<c t="str"><f>A1</f><v>007</v></c>': "007",
        '<c t="inlineStr"><is><r><t>R</t></r><r><t>D </t></r><rPh><t>x</t></rPh></is></c>': "RD ",
    }
    content = make_workbook(
        {"S": [["h"], *([RawCell(xml)] for xml in expected_by_xml)]}
    )
    assert read_columns(content, "S", ["h"]) == list(
        enumerate(expected_by_xml.values(), 2)
    )


@pytest.mark.parametrize("shared_strings", [False, True])
def test_workbook_reader_resolves_columns_by_header_and_preserves_row_numbers(
    shared_strings,
):
    column_ab_template = '<c r="AB{}" t="inlineStr"><is><t>{}</t></is></c>'
    rows = [
        ["b", "memo", RawCell(column_ab_template.format(1, "a"))],
        [None, "only a memo"],
        [],
        [" x ", None, RawCell(column_ab_template.format(4, "y"))],
        ["", "memo"],
    ]
    assert read_columns(
        make_workbook({"S": rows}, shared_strings), "S", ["a", "b"]
    ) == [(4, "y", " x ")]


@pytest.mark.parametrize("cell", ["<c><v>1</c>", '<c t="s"><v>99</v></c>'])
def test_corrupt_cell_invalidates_workbook(cell):
    # The last cell is intentionally corrupted.
    with pytest.raises(UnusableWorkbookError, match="unreadable"):
        read_columns(make_workbook({"S": [["h"], [1], [RawCell(cell)]]}), "S", ["h"])


@pytest.mark.parametrize("multiline", [[], ["two\r\nlines", "gap\n\nhere"]])
def test_write_csv_per_group_quotes_headers_and_overwrites_empty_groups(
    spark, out, multiline
):
    column_names = ["#first", " padded ", 'a,"b"', "back\\slash", "한글", *multiline]
    headers_df = spark.range(2).withColumn("fields", F.lit(column_names))
    rows_df = spark.range(2).withColumn("fields", F.lit(["1"] * len(column_names)))
    write_csv_per_group(headers_df, rows_df, "id", [], out)
    write_csv_per_group(headers_df.filter("id = 1"), rows_df.limit(0), "id", [], out)
    assert read_report(f"{out}/id=0") == [column_names, ["1"] * len(column_names)]
    assert read_report(f"{out}/id=1") == [column_names]
    assert {path.suffix for path in Path(out).glob("*/part-*")} == {".csv"}


def test_failed_transaction_rolls_back_tables_and_notes(spark, out):
    store = Store(spark, out)
    with store.transaction():
        store.append(NUMBERS_TABLE, spark.range(2))
    with pytest.raises(ZeroDivisionError), store.transaction():
        store.replace(NUMBERS_TABLE, spark.range(5, 9))
        store.notes["step"] = 2
        raise ZeroDivisionError
    for reader in (store, Store(spark, out)):
        assert tuples(reader.read(NUMBERS_TABLE)) == [(0,), (1,)] and reader.notes == {}
    assert len(store.superseded_folders()) == 2


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    spark, out
):
    store = Store(spark, out)
    with store.transaction():
        store.append(NUMBERS_TABLE, spark.range(4))
    snapshot_df = store.read(NUMBERS_TABLE)
    with store.transaction():
        store.replace(NUMBERS_TABLE, spark.range(0), partitions=["1"])
    assert tuples(store.read(NUMBERS_TABLE)) == [(0,), (2,)]
    assert snapshot_df.count() == 4


def test_small_batches_are_merged_on_read_and_compacted(spark, out, monkeypatch):
    monkeypatch.setattr("roadrhythm.sinks.store._MERGE_FAN_IN", 3)
    sums_table = Table(
        "sums", "id bigint, n bigint", "id % 2", rollup=Rollup.summing(["id"], "n")
    )
    for batch in range(10):
        store = Store(spark, out)
        with store.transaction():
            store.accumulate(
                sums_table, spark.range(1 + (batch > 3)).withColumn("n", F.lit(batch))
            )
    reopened_store = Store(spark, out)
    assert tuples(reopened_store.read(reopened_store.require("sums"))) == [
        (0, 45),
        (1, 39),
    ]
    assert len(reopened_store.paths(sums_table)) == 4


def test_store_rejects_concurrent_and_non_transactional_writes(spark, out):
    first_writer = Store(spark, out)
    second_writer = Store(spark, out)
    with first_writer.transaction():
        first_writer.notes["writer"] = "first"
    with pytest.raises(FileExistsError), second_writer.transaction():
        second_writer.notes["writer"] = "second"
    with pytest.raises(RuntimeError, match="inside a transaction"):
        first_writer.append(NUMBERS_TABLE, spark.range(1))


def test_workspace_uses_checkpoint_dir_and_deletes_only_its_subdirectory(spark):
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark).removeprefix("file:"))
    with scratch.Workspace(spark) as workspace:
        assert workspace.save(spark.range(3)).count() == 3
        workspace_dir = Path(workspace.path.removeprefix("file:"))
        assert workspace_dir.parent == checkpoint_dir
    assert checkpoint_dir.exists() and not workspace_dir.exists()


def test_uses_checkpoint_dir_from_session_config():
    session = SimpleNamespace(
        sparkContext=None, conf={scratch.CHECKPOINT_SETTING: "hdfs:///work"}
    )
    assert scratch.get_checkpoint_dir(session) == "hdfs:///work"


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
