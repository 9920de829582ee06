"""Tests for shuffles, partition sizes and deduplication in the camera log upsert."""

import re
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from roadrhythm.operators.joins import ROWS_PER_TASK
from roadrhythm.plans.ingest import counts, jobs
from roadrhythm.schemas import COUNTERS, CSV_HEADERS
from roadrhythm.scratch import Workspace
from roadrhythm.session import TASK_ROWS_SETTING
from roadrhythm.sinks.store import Store
from tests.builders import at, make_camera_log_row, write_tables
from tests.compare import tuples

MONDAY = at("2024-03-04")


def test_upsert_limits_rows_sorted_per_task(spark, tmp_path, configure, monkeypatch):
    configure(TASK_ROWS_SETTING, 200)
    configure("spark.sql.files.minPartitionNum", 1)
    configure("spark.sql.files.openCostInBytes", 1)
    log_rows = [
        make_camera_log_row(f"C{n % 20}", MONDAY + timedelta(minutes=n // 20), go=n)
        for n in range(4000)
    ]
    header = ",".join(CSV_HEADERS["camera_log"])
    correction = (
        "1.csv",
        "camera_log",
        f"{header}\n{MONDAY},C0{',1' * len(COUNTERS)}\n",
    )
    input_dir = write_tables(tmp_path, camera_log=log_rows, csv_delivery=[correction])
    path = tmp_path / "camera_log.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=100)
    deduplicate = counts.winning_rows
    partition_sizes = []

    def deduplicate_spy(df):
        partition_sizes.extend(
            n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return deduplicate(df)

    monkeypatch.setattr(counts, "winning_rows", deduplicate_spy)
    current_df = jobs.camera_log_upsert(spark, input_dir)
    assert current_df.count() == 4000
    assert tuples(current_df.filter("action != 'kept'")) == [
        ("C0", MONDAY, 12, 6, 2, "updated")
    ]
    assert sum(partition_sizes) > 8000
    assert max(partition_sizes) <= 600


def delivery(file_name: str, *rows: tuple) -> tuple[str, str, str]:
    """Build a CSV delivery from ``(camera, time, count)`` rows, using ``count`` for all counters."""
    lines = (
        f"{ts},{camera}{f',{count}' * len(COUNTERS)}" for camera, ts, count in rows
    )
    return (
        file_name,
        "camera_log",
        "\n".join([",".join(CSV_HEADERS["camera_log"]), *lines]),
    )


def test_upsert_shuffles_and_sorts_once_per_write(
    spark, tmp_path, out, monkeypatch, capsys
):
    days = [MONDAY + timedelta(days=n) for n in range(12)]
    log_rows = [make_camera_log_row(f"C{n}", day) for n in range(20) for day in days]
    corrections = delivery("1.csv", *(("C0", day, 1) for day in days))
    input_dir = write_tables(tmp_path, camera_log=log_rows, csv_delivery=[corrections])
    write_parquet = DataFrameWriter.parquet
    plan_operators = []

    def write_parquet_spy(writer, path):
        if path.startswith(f"{out}/camera_log/"):
            writer._df.explain()
            plan_operators.append(
                re.findall(r"\b(Sort|Exchange) ", capsys.readouterr().out)
            )
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_parquet_spy)
    assert jobs.camera_log_upsert(spark, input_dir, out).count() == len(log_rows)
    assert plan_operators == [["Sort", "Exchange"]] * 2
    store = Store(spark, out)
    assert store.partitions(counts.CURRENT_LOG) == [f"{day:%Y-%m-%d}" for day in days]
    assert len(store.read(counts.CURRENT_LOG).inputFiles()) == len(days)


def test_repeated_timestamp_is_deduplicated_before_shuffle(spark, monkeypatch):
    hot_key_exprs = {
        "camera_id": "'C0'",
        "ts": f"TIMESTAMP_NTZ '{MONDAY}'",
        "loaded_at": "NULL",
    }
    lineage_exprs = {"file_name": "NULL", "logged_rows": "1", "delivered_rows": "0"}
    column_exprs = hot_key_exprs | lineage_exprs | dict.fromkeys(COUNTERS, "id")
    versions_df = spark.range(500).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
    deduplicate, row_counts = counts.winning_rows, []

    def deduplicate_spy(df):
        row_counts.append(df.count())
        return deduplicate(df)

    monkeypatch.setattr(counts, "winning_rows", deduplicate_spy)
    with Workspace(spark) as workspace:
        current_df = counts.current_rows(
            workspace, versions_df.to(counts.CURRENT_LOG.columns()), 100
        )
        assert tuples(current_df, "go_car", "logged_rows") == [(499, 500)]
    assert row_counts == [500, 1]


@pytest.mark.parametrize("rows_per_task", [ROWS_PER_TASK, 1])
def test_upsert_deduplicates_edge_cases_regardless_of_task_size(
    spark, tmp_path, monkeypatch, rows_per_task
):
    current_rows = partial(counts.current_rows, rows_per_task=rows_per_task)
    monkeypatch.setattr(counts, "current_rows", current_rows)
    before_midnight = MONDAY - timedelta(microseconds=1)
    log_rows = [
        make_camera_log_row(None, MONDAY),
        make_camera_log_row("A", None),
        make_camera_log_row("", MONDAY, go=None, left=None),
        *[make_camera_log_row("A", before_midnight, go=9)] * 2,
        make_camera_log_row(
            "A", before_midnight, go=1, loaded_at=MONDAY + timedelta(days=1)
        ),
        make_camera_log_row("A", MONDAY, go=99),
        make_camera_log_row("a", MONDAY, go=2, left=1),
        make_camera_log_row("a", MONDAY, go=2, left=3),
    ]
    first_delivery = delivery(
        "1.csv", ("A", MONDAY, 5), ("B", MONDAY, 1), ("B", MONDAY, 2), ("", MONDAY, 1)
    )
    deliveries = [first_delivery, delivery("2.csv", ("A", MONDAY, 1))]

    def run_upsert(existing_rows):
        input_dir = write_tables(
            tmp_path, camera_log=existing_rows, csv_delivery=deliveries
        )
        return tuples(jobs.camera_log_upsert(spark, input_dir))

    assert run_upsert(log_rows) == [
        ("", MONDAY, 0, 0, 1, "kept"),
        ("A", before_midnight, 1, 0, 3, "kept"),
        ("A", MONDAY, 12, 6, 3, "updated"),
        ("B", MONDAY, 24, 12, 2, "inserted"),
        ("a", MONDAY, 2, 3, 2, "kept"),
    ]
    assert run_upsert([]) == [
        ("A", MONDAY, 12, 6, 2, "inserted"),
        ("B", MONDAY, 24, 12, 2, "inserted"),
    ]
