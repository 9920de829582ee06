"""Tests for the intersection plan, its period profile and downstream jobs."""

import statistics
from datetime import timedelta
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from roadrhythm.plans.intersection import features, jobs, periods, refresh
from roadrhythm.sinks.store import Store
from roadrhythm.sql_checks import build_check_sql
from tests import brute_force
from tests.builders import at, make_camera_log_row, read_report, read_rows, write_tables
from tests.compare import assert_same_rows, run_reference_query, run_sql, tuples

GROUP_KEYS = ["intersection_id", "day_type"]
SLOT_KEYS = ["intersection_id", "slot_start"]
TIME_OF_DAY_KEYS = [*GROUP_KEYS, "hour", "minute"]
MONDAY = at("2024-03-04")


@pytest.fixture(scope="module")
def points(dataset) -> pd.DataFrame:
    return run_reference_query(dataset, "slot_points").sort_values(SLOT_KEYS)


@pytest.fixture(scope="module")
def labelled(spark, dataset, points) -> pd.DataFrame:
    fitted_pdf = jobs.intersection_slot_periods(spark, dataset).toPandas()
    assert len(fitted_pdf) == len(points)
    joined_pdf = points.merge(
        fitted_pdf[[*SLOT_KEYS, "period", "distance"]], on=SLOT_KEYS
    )
    return joined_pdf.assign(
        hour=joined_pdf.slot_start.dt.hour, minute=joined_pdf.slot_start.dt.minute
    )


def get_traffic_period(hour: int) -> int:
    """Return the period for an hour: night (0), morning peak (1), day (2) or evening peak (3)."""
    return [0, 1, 2, 3, 0][np.searchsorted([7, 10, 17, 20], hour, side="right")]


def make_synthetic_log(intersection_id: int) -> list[dict]:
    period_volumes = [
        (5, 1, 5, 1),
        (200, 40, 50, 10),
        (90, 20, 90, 20),
        (50, 10, 200, 60),
    ]
    rows = []
    for slot_index in range(3 * 48):
        ts = MONDAY + timedelta(minutes=30 * slot_index)
        volumes = [
            value + slot_index % 2
            for value in period_volumes[get_traffic_period(ts.hour)]
        ]
        rows.append(make_camera_log_row(f"{intersection_id}a", ts, *volumes[:2]))
        rows.append(make_camera_log_row(f"{intersection_id}b", ts, *volumes[2:]))
    return rows


@pytest.fixture
def planted(tmp_path) -> str:
    master_rows = [("1a", 1), ("1b", 1), ("2a", 2), ("2b", 2)]
    return write_tables(
        tmp_path,
        camera_log=make_synthetic_log(1) + make_synthetic_log(2),
        camera_master=master_rows,
    )


def test_slot_period_fit_converges_with_low_inertia(labelled):
    min_inertia = 0
    for _, group in labelled.groupby(GROUP_KEYS):
        matrix = np.stack(group.point)
        brute_force.assert_kmeans_fit(matrix, group.period, group.distance, 4)
        min_inertia += brute_force.find_min_inertia(matrix, 4)
    assert (labelled.distance**2).sum() <= 1.02 * min_inertia


def test_plan_is_majority_vote_of_slot_periods(spark, dataset, labelled):
    expected = []
    for key, group in labelled.groupby(TIME_OF_DAY_KEYS):
        majority_period = statistics.mode(group.period)
        expected.append(
            (*key, majority_period, len(group), (group.period == majority_period).sum())
        )
    assert_same_rows(jobs.intersection_plan(spark, dataset), expected)


def test_profile_matches_slot_period_aggregates(spark, dataset, labelled):
    channels_pdf = labelled.merge(
        run_reference_query(dataset, "imputed_volumes"), on=SLOT_KEYS
    )
    key_cols = [*GROUP_KEYS, "period", "camera_id", "movement"]
    expected = channels_pdf.groupby(key_cols).agg(
        volume=("volume", "mean"), total=("total", "mean"), slots=("total", "size")
    )
    actual = (
        jobs.intersection_period_profile(spark, dataset)
        .toPandas()
        .set_index(key_cols)
        .sort_index()
    )
    assert list(actual.index) == list(expected.index)
    assert list(actual.slots) == list(expected.slots)
    np.testing.assert_allclose(actual.mean_total, expected.total)
    np.testing.assert_allclose(
        actual.rate, expected.volume / expected.total, atol=0.005 + 1e-9
    )
    np.testing.assert_allclose(actual.rate, actual.rate.round(2))


def test_slot_periods_are_independent_of_row_order_and_other_intersections(
    spark, awkward, tmp_path
):
    master_rows = [
        row
        for row in read_rows(awkward, "camera_master")
        if row["intersection_id"] == 1
    ]
    log_rows = read_rows(awkward, "camera_log")[::-1]
    single_intersection_dir = write_tables(
        tmp_path, camera_log=log_rows, camera_master=master_rows
    )
    expected_df = jobs.intersection_slot_periods(spark, awkward).where(
        "intersection_id = 1"
    )
    assert tuples(
        jobs.intersection_slot_periods(spark, single_intersection_dir)
    ) == tuples(expected_df)


def test_synthetic_periods_are_recovered_and_written_in_order(spark, planted, out):
    jobs.intersection_plan(spark, planted, out)
    header, *rows = read_report(f"{out}/plan/intersection_id=2")
    assert header == ["day_type", "hour", "minute", "period", "dates", "votes"]
    expected = [
        [0, hour, minute, get_traffic_period(hour), 3, 3]
        for hour in range(24)
        for minute in (0, 30)
    ]
    assert [list(map(int, row)) for row in rows] == expected

    header, *rows = read_report(f"{out}/period_profile/intersection_id=2")
    rate_cols = ["2a_GO_RATE", "2a_LEFT_RATE", "2b_GO_RATE", "2b_LEFT_RATE"]
    assert header == ["period", *rate_cols, "mean_total", "day_type"]
    assert [row[0] for row in rows] == ["0", "1", "2", "3"]
    assert rows[1] == ["1", "0.66", "0.13", "0.17", "0.03", "302.0", "0"]


def test_rerun_overwrites_only_selected_intersections(spark, planted, out):
    jobs.intersection_plan(spark, planted, out)
    original_files = sorted(Path(out).glob("*/intersection_id=1/*.csv"))
    jobs.intersection_plan(spark, planted, out, intersection_ids=[2], k=2)
    assert (
        len(original_files) == 2
        and sorted(Path(out).glob("*/intersection_id=1/*.csv")) == original_files
    )
    assert len(list(Path(out).glob("*/intersection_id=2/*.csv"))) == 2
    assert {row[3] for row in read_report(f"{out}/plan/intersection_id=2")[1:]} == {
        "0",
        "1",
    }


def test_rejects_unregistered_intersection(spark, planted):
    with pytest.raises(ValueError, match=r"no camera at intersection\(s\) \[3\]"):
        jobs.intersection_plan(spark, planted, intersection_ids=[2, 3])


def test_interrupted_refresh_preserves_previous_plans(
    spark, awkward, out, stop_at_commit
):
    plan_sql = build_check_sql("repeatable_intersection_plan")
    with stop_at_commit(2):
        jobs.intersection_plan_refresh(spark, awkward, out)
    previous_plans = run_sql(
        awkward, plan_sql, {"camera_log": "loaded_at < '2024-03-12'"}
    )
    assert_same_rows(Store(spark, out).read(refresh.PLANS), previous_plans)
    actions = tuples(jobs.intersection_plan_refresh(spark, awkward, out), "action")
    assert set(actions) == {("created",), ("kept",), ("removed",), ("replaced",)}
    assert_same_rows(Store(spark, out).read(refresh.PLANS), run_sql(awkward, plan_sql))


def test_rejects_fewer_than_two_periods(spark):
    with pytest.raises(ValueError, match="at least 2"):
        jobs.intersection_plan(spark, "unread", k=1)


def test_legacy_total_excludes_left_turns_of_last_camera(spark, tmp_path):
    next_hour = MONDAY + timedelta(hours=1)
    log_rows = [
        make_camera_log_row("a", MONDAY, 10, 2),
        make_camera_log_row("b", MONDAY, 6, 2),
    ]
    log_rows += [
        make_camera_log_row("a", next_hour),
        make_camera_log_row("b", next_hour, left=9),
    ]
    input_dir = write_tables(
        tmp_path, camera_log=log_rows, camera_master=[("a", 1), ("b", 1)]
    )
    profile_df = jobs.intersection_period_profile(spark, input_dir, legacy_total=True)
    rates = [
        ("a", "GO", 0.56),
        ("a", "LEFT", 0.11),
        ("b", "GO", 0.33),
        ("b", "LEFT", 0.11),
    ]
    assert tuples(profile_df) == [(1, 0, 0, *rate, 18.0, 1) for rate in rates]


def test_legacy_total_impact_reports_rand_index_between_plans(spark, dataset):
    channels_pdf = run_reference_query(dataset, "imputed_volumes").sort_values(
        ["camera_id", "movement"]
    )
    volumes = channels_pdf.groupby(SLOT_KEYS).volume.agg(list)
    slots_pdf = run_reference_query(dataset, "slot_totals").join(volumes, SLOT_KEYS)

    def build_plan(group: pd.DataFrame, total_col: str) -> pd.Series:
        valid_pdf = group[group[total_col] > 1e-11]
        if valid_pdf.empty:
            return pd.Series([], dtype=float)
        totals = valid_pdf[[total_col]].to_numpy()
        scaled_totals = (totals - totals.min()) / (np.ptp(totals) or 1)
        labels = brute_force.fit_farthest_first_kmeans(
            np.c_[np.stack(valid_pdf.volume) / totals, scaled_totals], 4
        )
        return (
            pd.Series(labels)
            .groupby(valid_pdf.slot_start.dt.time.to_numpy())
            .agg(statistics.mode)
        )

    expected = []
    for key, group in slots_pdf.sort_values(SLOT_KEYS).groupby(GROUP_KEYS):
        full_plan, legacy_plan = build_plan(group, "total").align(
            build_plan(group, "legacy_total"), "inner"
        )
        pairs = combinations(zip(full_plan, legacy_plan), 2)
        agreements = [(a[0] == b[0]) == (a[1] == b[1]) for a, b in pairs]
        rand_index = np.mean(agreements) if agreements else None
        expected.append((*key, group.kept.sum(), group.legacy_kept.sum(), rand_index))
    assert_same_rows(jobs.legacy_total_impact(spark, dataset), expected)


def test_majority_vote_breaks_ties_by_earliest_date(spark):
    rows = [
        (1, 0, MONDAY + timedelta(days=day), label)
        for day, label in enumerate([2, 1, 1, 2])
    ]
    schema = (
        "intersection_id bigint, day_type int, slot_start timestamp_ntz, period int"
    )
    assert tuples(
        periods.build_majority_vote_plan(spark.createDataFrame(rows, schema))
    ) == [(1, 0, 0, 0, 2, 4, 2)]


def test_wide_report_has_column_per_channel_and_is_sorted_by_time(spark, awkward, out):
    wide_df = jobs.intersection_wide_volumes(spark, awkward, out).where(
        "intersection_id = 1"
    )
    expected = wide_df.orderBy("slot_start").collect()
    header, *rows = read_report(f"{out}/volumes/intersection_id=1")
    assert header == ["slot_start", "day_type", *expected[0].channels, "total"]
    assert 'silent, "x"_GO' in header
    assert [(at(row[0]), list(map(float, row[2:-1]))) for row in rows] == [
        (row.slot_start, row.volumes) for row in expected
    ]


def test_sweep_scores_every_valid_k_and_writes_best_plan(spark, dataset, labelled, out):
    sweep_pdf = (
        jobs.intersection_period_count_sweep(spark, dataset, out)
        .toPandas()
        .sort_values("k")
    )
    for (intersection_id, day_type), group in labelled.groupby(GROUP_KEYS):
        matrix = np.stack(group.point)
        scores_pdf = sweep_pdf[
            (sweep_pdf.intersection_id == intersection_id)
            & (sweep_pdf.day_type == day_type)
        ]
        max_k = min(9, len(matrix) - 1, brute_force.count_distinct(matrix))
        assert list(scores_pdf.k) == list(range(2, max_k + 1))
        if max_k >= 4:
            k4_row = scores_pdf[scores_pdf.k == 4].iloc[0]
            _, silhouettes = brute_force.compute_silhouettes(matrix, group.period)
            assert k4_row.score == pytest.approx(silhouettes.mean())
            assert k4_row.within_ss == pytest.approx((group.distance**2).sum())
            assert k4_row.total_ss == pytest.approx(brute_force.spread(matrix))
            (best_k,) = scores_pdf[scores_pdf.chosen].k
            assert best_k == scores_pdf.k[scores_pdf.score.round(9).idxmax()]
            plan_rows = read_report(f"{out}/plan/intersection_id={intersection_id}")[1:]
            day_type_rows = [row for row in plan_rows if int(row[0]) == day_type]
            assert sum(int(row[4]) for row in day_type_rows) == len(matrix)
            assert max(int(row[3]) for row in day_type_rows) < best_k
    structure_labels = ["none", "weak", "reasonable", "strong"]
    expected_structure = pd.cut(
        sweep_pdf.score, [-1, 0.26, 0.51, 0.71, 2], right=False, labels=structure_labels
    )
    assert list(sweep_pdf.structure) == list(expected_structure)


def test_approx_silhouette_is_exact_for_short_histories(spark, dataset, points):
    fitted_pdf = points.merge(
        run_reference_query(dataset, "repeatable_slot_periods")[[*SLOT_KEYS, "period"]]
    )
    expected = []
    for key, group in fitted_pdf.groupby(GROUP_KEYS):
        period_count = group.period.nunique()
        matrix = np.stack(group.point)
        score = (
            brute_force.compute_silhouettes(matrix, group.period)[1].mean()
            if period_count > 1
            else None
        )
        expected.append((*key, len(group), period_count, score))
    assert_same_rows(
        jobs.approx_plan_silhouette(spark, dataset).drop("structure"), expected
    )


def test_incremental_refresh_reports_changes_and_matches_full_recompute(
    spark, dataset, out
):
    log_pdf = pd.DataFrame(read_rows(dataset, "camera_log"))
    last_load_date = log_pdf.loaded_at.max().normalize()
    query_name = "repeatable_intersection_plan"
    previous_pdf = run_reference_query(
        dataset, query_name, {"camera_log": f"loaded_at < '{last_load_date}'"}
    )
    joined_pdf = previous_pdf.merge(
        run_reference_query(dataset, query_name), "outer", TIME_OF_DAY_KEYS
    )
    latest_batch_pdf = log_pdf[
        (log_pdf.loaded_at >= last_load_date) & log_pdf.ts.notna()
    ]
    enriched_pdf = latest_batch_pdf.merge(run_reference_query(dataset, "camera_pairs"))
    new_row_counts = enriched_pdf.intersection_id.value_counts()
    expected = []
    for key, group in joined_pdf.groupby("intersection_id"):
        row_counts = (
            new_row_counts.get(key, 0),
            group.period_x.count(),
            group.period_y.count(),
        )
        action_applies = dict(
            zip(["kept", "created", "removed"], (count == 0 for count in row_counts))
        )
        action = next(
            (a for a in ("created", "removed", "kept") if action_applies[a]), "replaced"
        )
        expected.append(
            (key, action, *row_counts, (group.period_x != group.period_y).sum())
        )

    assert_same_rows(jobs.intersection_plan_refresh(spark, dataset, out), expected)
    rerun_df = jobs.intersection_plan_refresh(spark, dataset, out)
    assert set(tuples(rerun_df, "action", "changed_rows")) == {("kept", 0)}
    assert_same_rows(
        Store(spark, out).read(refresh.PLANS),
        run_sql(dataset, build_check_sql(query_name)),
    )


def test_holdout_week_is_labelled_by_model_trained_on_earlier_weeks(
    spark, dataset, points
):
    first_test_day = points.slot_start.max().normalize() - timedelta(days=6)
    expected = []
    for _, group in points.groupby(GROUP_KEYS):
        train_mask = (group.slot_start < first_test_day).to_numpy()
        if not train_mask.any():
            continue
        matrix, totals = np.stack(group.point), group.total.to_numpy()
        train_range = np.ptp(totals[train_mask])
        matrix[:, -1] = (
            (totals - totals[train_mask].min()) / train_range if train_range else 0
        )
        labels = brute_force.fit_farthest_first_kmeans(matrix[train_mask], 4)
        centroids = np.array(
            [
                matrix[train_mask][labels == label].mean(axis=0)
                for label in np.unique(labels)
            ]
        )
        predictions = (
            (brute_force.pairwise_distances(matrix[~train_mask], centroids) ** 2)
            .round(9)
            .argmin(axis=1)
        )
        train_times = group.slot_start.dt.time.to_numpy()[train_mask]
        for slot, period in zip(group[~train_mask].itertuples(), predictions):
            slot_labels = labels[train_times == slot.slot_start.time()]
            planned_period = statistics.mode(slot_labels) if len(slot_labels) else None
            slot_key = slot.intersection_id, slot.slot_start, slot.day_type
            expected.append(
                (
                    *slot_key,
                    slot.total,
                    period,
                    planned_period,
                    period == planned_period,
                )
            )
    assert_same_rows(jobs.plan_holdout_backtest(spark, dataset), expected)


def test_profile_is_unchanged_when_cameras_exceed_task_limit(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(features, "MAX_TASK_CAMERAS", 2)
    profile_df = jobs.repeatable_period_profile(spark, awkward)
    assert_same_rows(
        profile_df, run_sql(awkward, build_check_sql("repeatable_period_profile"))
    )


def test_legacy_plan_and_profile_use_legacy_total(spark, dataset):
    channels_pdf = run_reference_query(dataset, "imputed_volumes").sort_values(
        ["camera_id", "movement"]
    )
    slots_pdf = run_reference_query(dataset, "slot_totals").query("legacy_kept")
    slots_pdf = slots_pdf.join(
        channels_pdf.groupby(SLOT_KEYS)[["camera_id", "movement", "volume"]].agg(list),
        SLOT_KEYS,
    )
    expected = []
    for key, group in slots_pdf.sort_values(SLOT_KEYS).groupby(GROUP_KEYS):
        totals = group[["legacy_total"]].to_numpy()
        scaled_totals = (totals - totals.min()) / (np.ptp(totals) or 1)
        group["period"] = brute_force.renumber_labels(
            brute_force.fit_farthest_first_kmeans(
                np.c_[np.stack(group.volume) / totals, scaled_totals], 4
            )
        )
        for time_of_day, time_group in group.groupby(
            [group.slot_start.dt.hour, group.slot_start.dt.minute]
        ):
            period = statistics.mode(time_group.period)
            plan_metrics = (
                len(time_group),
                (time_group.period == period).sum(),
                time_group.legacy_total.mean(),
            )
            expected.append(
                ("plan", *key, *time_of_day, period, None, None, *plan_metrics, None)
            )
        for period, period_group in group.groupby("period"):
            mean_total = period_group.legacy_total.mean()
            first_row = period_group.iloc[0]
            rates = np.stack(period_group.volume).mean(axis=0) / mean_total
            for *channel, rate in zip(
                first_row.camera_id, first_row.movement, rates.round(2)
            ):
                profile_metrics = len(period_group), None, mean_total, rate
                expected.append(
                    ("profile", *key, None, None, period, *channel, *profile_metrics)
                )
    assert_same_rows(jobs.legacy_repeatable_plan(spark, dataset), expected)
