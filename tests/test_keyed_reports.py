"""Tests for CSV reports partitioned by a high-cardinality key."""

from pathlib import Path

from roadrhythm.operators.joins import ROWS_PER_TASK
from roadrhythm.session import get_task_count
from roadrhythm.sinks.csv_reports import write_csv_per_key
from tests.builders import read_report


def test_small_groups_use_all_tasks_and_write_one_file_per_key(spark, out):
    df = spark.range(240).selectExpr("concat('book', id % 80) AS book", "id")
    write_csv_per_key(df, df.select("book").distinct(), ["id"], out)
    task_ids = set()
    for book in range(80):
        (part_file,) = Path(out, f"book=book{book}").iterdir()
        assert part_file.read_text().split() == [
            "id",
            str(book),
            str(book + 80),
            str(book + 160),
        ]
        task_ids.add(part_file.name.split("-")[1])
    assert len(task_ids) == get_task_count(spark)


def test_large_group_is_split_in_order_and_rerun_overwrites_only_its_partition(
    spark, out, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    row_count = ROWS_PER_TASK + 2
    df = spark.range(row_count).selectExpr("id", "if(id = 0, 'small', 'large') AS book")
    write_csv_per_key(df, df.select("book").distinct(), ["id"], out)
    assert len(list(Path(out, "book=large").glob("*.csv"))) > 1
    assert read_report(f"{out}/book=large")[1:] == [
        [str(n)] for n in range(1, row_count)
    ]

    single_row_df = df.filter("id = 1")
    write_csv_per_key(single_row_df, single_row_df.select("book"), ["id"], out)
    assert read_report(f"{out}/book=large") == [["id"], ["1"]]
    assert read_report(f"{out}/book=small") == [["id"], ["0"]]
