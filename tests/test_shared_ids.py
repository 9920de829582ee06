"""Test sweep-line detection of shared vehicle IDs and its task size limits."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from roadrhythm.plans.travel import trips
from roadrhythm.session import TASK_ROWS_SETTING, bounded_tasks
from roadrhythm.sources.tables import read_table
from roadrhythm.sql_checks import build_check_sql
from tests.builders import at, make_passage, write_tables
from tests.compare import assert_same_rows, run_sql

BEFORE_MIDNIGHT = at("2024-03-04 23:55")


def test_sweep_partition_sizes_are_bounded(spark, tmp_path, configure, monkeypatch):
    configure(TASK_ROWS_SETTING, 100)
    rows = [
        make_passage(n, f"v{n // 2}", "A-B", BEFORE_MIDNIGHT + timedelta(seconds=n))
        for n in range(4000)
    ]
    original_running_sums = trips.running_sums
    partition_sizes = []

    def running_sums_spy(deltas_df, *args, **kwargs):
        partition_sizes.extend(
            n for _, n in deltas_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_running_sums(deltas_df, *args, **kwargs)

    monkeypatch.setattr(trips, "running_sums", running_sums_spy)
    passages_df = read_table(
        spark, write_tables(tmp_path, probe_passage=rows), "probe_passage"
    )
    assert trips.find_shared_ids(passages_df).count() == 2000
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) <= 400


@pytest.mark.parametrize("rows_per_task", [1, 8, 1000])
def test_nested_tied_and_duplicate_passages_match_pairwise_comparison(
    spark, tmp_path, rows_per_task
):
    rng = random.Random(0)
    rows = [
        make_passage(
            row,
            f"v{rng.randrange(200)}",
            rng.choice(["A-B", "B-C"]),
            BEFORE_MIDNIGHT + timedelta(seconds=30 * rng.randrange(20)),
            rng.choice([-30, 0, 30, 30, 30, 60, 240]),
        )
        for row in range(1600)
    ]
    folder = write_tables(tmp_path, probe_passage=rows + rows[:100])
    shared_ids_df = trips.find_shared_ids(
        read_table(spark, folder, "probe_passage"), rows_per_task
    )
    assert_same_rows(
        shared_ids_df, run_sql(folder, build_check_sql("shared_vehicle_ids"))
    )


def test_bounded_tasks_only_lowers_sizes_and_restores_config_on_failure(
    spark, configure
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), bounded_tasks(spark, 10**9) as num_tasks:
        assert num_tasks == 2000
        assert (
            spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1024"
        )
        raise InterruptedError
    assert spark.conf.getAll == original_conf
