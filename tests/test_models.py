"""Test that the models outperform their baselines on held-out data without data leakage."""

import os

import numpy as np
import pandas as pd
import pytest

from roadrhythm.plans.models import demand_types, gap_fill, jobs
from roadrhythm.plans.models.evaluation import ERRORS
from roadrhythm.session import MAX_TASK_VALUES_SETTING
from roadrhythm.sinks.store import Store
from roadrhythm.sql_checks import build_check_sql
from tests import brute_force
from tests.builders import at, make_passage, read_rows, write_tables
from tests.compare import assert_same_rows, run_reference_query, run_sql, tuples

TEST_WEEK_START = at("2024-03-04")
# (model job, test set query, maximum ratio of model error to baseline error)
MODELS = [
    (jobs.learned_gap_fill, "hidden_blocks", 0.6),
    (jobs.hourly_volume_forecast, "volume_baseline", 0.9),
    (jobs.section_travel_time_model, "travel_time_baseline", 0.85),
]


@pytest.mark.parametrize(("job", "cases"), [model[:2] for model in MODELS])
def test_every_holdout_row_has_baseline_and_valid_prediction(
    spark, awkward, job, cases
):
    result = job(spark, awkward).toArrow()
    assert_same_rows(
        result.drop_columns("predicted"), run_sql(awkward, build_check_sql(cases))
    )
    predicted = result["predicted"].to_numpy()
    assert len(predicted) and np.isfinite(predicted).all() and (predicted >= 0).all()


@pytest.mark.parametrize(("job", "cases", "allowed"), MODELS)
def test_model_outperforms_baseline_and_stores_error_metrics(
    spark, sample, out, job, cases, allowed
):
    result = job(spark, sample, out).toArrow()
    assert_same_rows(
        result.drop_columns("predicted"), run_sql(sample, build_check_sql(cases))
    )
    actual, baseline, predicted = (column.to_numpy() for column in result.columns[-3:])
    errors = np.abs(baseline - actual).mean(), np.abs(predicted - actual).mean()
    assert errors[1] <= allowed * errors[0]
    assert_same_rows(Store(spark, out).read(ERRORS), [(len(actual), *errors)])


@pytest.mark.parametrize("job", [model[0] for model in MODELS])
def test_model_is_no_worse_than_baseline_on_small_dataset(spark, job):
    result = job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).toArrow()
    actual, baseline, predicted = (column.to_numpy() for column in result.columns[-3:])
    assert np.abs(predicted - actual).mean() <= np.abs(baseline - actual).mean()


def test_gap_fill_ignores_holdout_counts_and_imputes_real_gaps(
    spark, sample, tmp_path, out
):
    pairs = run_reference_query(sample, "camera_pairs").drop_duplicates("camera_id")
    master_rows = pairs.to_dict("records")
    log_rows = read_rows(sample, "camera_log")
    original_dir = write_tables(
        tmp_path / "plain", camera_log=log_rows, camera_master=master_rows
    )
    holdout = run_reference_query(original_dir, "hidden_blocks")
    holdout = set(zip(holdout.camera_id, holdout.slot_start))
    for row in log_rows:
        if (row["camera_id"], pd.Timestamp(row["ts"]).floor("30min")) in holdout:
            row["go_car"] = row["left_car"] = 5000
    altered_dir = write_tables(
        tmp_path / "altered", camera_log=log_rows[::-1], camera_master=master_rows
    )

    original_df = jobs.learned_gap_fill(spark, original_dir, out).drop("actual")
    assert tuples(jobs.learned_gap_fill(spark, altered_dir).drop("actual")) == tuples(
        original_df
    )
    gaps = run_reference_query(original_dir, "imputed_volumes").query(
        "source != 'observed'"
    )
    assert Store(spark, out).read(gap_fill.FILLS).where(
        "predicted >= 0"
    ).count() == len(gaps)


def test_holdout_volumes_do_not_leak_into_forecast(spark, awkward, tmp_path):
    rows = read_rows(awkward, "approach_volume")
    rows = [
        row | {"volume": 777} if row["ts"] and row["ts"] >= TEST_WEEK_START else row
        for row in rows
    ]
    altered_df = jobs.hourly_volume_forecast(
        spark, write_tables(tmp_path, approach_volume=rows[::-1])
    )
    original_df = jobs.hourly_volume_forecast(spark, awkward)
    assert tuples(altered_df.drop("actual")) == tuples(original_df.drop("actual"))


def test_coming_week_forecast_matches_backtest(spark, sample, tmp_path):
    readings = read_rows(sample, "approach_volume")
    history = [row for row in readings if row["ts"] and row["ts"] < TEST_WEEK_START]
    forecast_df = jobs.coming_week_volumes(
        spark, write_tables(tmp_path, approach_volume=history)
    )
    approaches_df = forecast_df.groupBy("intersection_id", "direction").count()
    assert set(tuples(approaches_df, "count")) == {(168,)}
    backtest_df = jobs.hourly_volume_forecast(spark, sample).join(
        approaches_df, approaches_df.columns[:2]
    )
    matched_df = forecast_df.join(backtest_df, forecast_df.columns[:4], "left_semi")
    assert_same_rows(matched_df, backtest_df.select(forecast_df.columns))


def test_holdout_travel_times_do_not_leak_into_predictions(spark, awkward, tmp_path):
    rows = read_rows(awkward, "probe_passage")
    for row in rows:
        if (row["arrived_raw"] or "") >= "20240305" and (
            row["travel_seconds"] or 0
        ) > 0:
            row |= {"travel_seconds": 777, "departed_raw": None, "vehicle_id": "other"}
    folder = write_tables(tmp_path, probe_passage=rows[::-1])
    altered_df = jobs.section_travel_time_model(spark, folder)
    original_df = jobs.section_travel_time_model(spark, awkward)
    assert tuples(altered_df.drop("actual")) == tuples(original_df.drop("actual"))


def test_prediction_is_zero_without_history(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        approach_volume=[(1, "N", TEST_WEEK_START, 9)],
        probe_passage=[make_passage(2, "v", "A-B", TEST_WEEK_START)],
    )
    for job in (jobs.hourly_volume_forecast, jobs.section_travel_time_model):
        assert tuples(job(spark, folder), "baseline", "predicted") == [(0, 0)]


@pytest.mark.parametrize("task_values", [10**6, 400])
def test_demand_type_kmeans_converges_on_normalized_curves(
    spark, dataset, out, configure, task_values
):
    configure(MAX_TASK_VALUES_SETTING, task_values)
    hourly = run_reference_query(dataset, "hourly_volumes").eval(
        "slot = day_type * 24 + hour"
    )
    means = hourly.groupby(["intersection_id", "slot", "direction"]).volume.mean()
    curves = (
        means.groupby(level=[0, 1]).sum().unstack().reindex(columns=range(72)).fillna(0)
    )
    curves = curves[curves.sum(axis=1) > 0]
    normalized = curves.div(curves.sum(axis=1), axis=0).to_numpy()

    clusters = jobs.intersection_demand_types(spark, dataset, out).toPandas()
    clusters = clusters.sort_values("intersection_id")
    assert list(clusters.intersection_id) == list(curves.index)
    np.testing.assert_allclose(clusters.curve_total, curves.sum(axis=1))
    brute_force.assert_kmeans_fit(
        normalized, clusters.demand_type, clusters.distance, 4
    )
    assert (clusters.distance**2).sum() <= 1.25 * brute_force.find_min_inertia(
        normalized, 4
    )
    expected = [
        (label, list(normalized[clusters.demand_type == label].mean(axis=0)))
        for label in range(4)
    ]
    assert_same_rows(Store(spark, out).read(demand_types.TYPE_CURVES), expected)
