"""Tests for area PCA, candidate clusterings and plans against reference implementations."""

from collections import namedtuple
from datetime import date, timedelta
from itertools import groupby
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from roadrhythm.plans.area import jobs
from roadrhythm.plans.ingest import jobs as ingest
from roadrhythm.plans.intersection.jobs import repeatable_intersection_plan
from roadrhythm.sources.tables import Paths
from tests import brute_force
from tests.builders import at, make_camera_log_row, read_report, read_rows, write_tables
from tests.compare import assert_same_rows, run_reference_query, tuples

SLOT_KEYS = ["day_type", "hour"]
SLOTS = [(day_type, hour) for day_type in range(3) for hour in range(24)]
Area = namedtuple("Area", "variances total_variance loadings scores ward")


@pytest.fixture(scope="module")
def areas(dataset) -> dict[int, Area]:
    """Return each area's reference PCA, and Ward labels for every k with enough distinct points."""
    results = {}
    for area_id, features in run_reference_query(dataset, "area_features").groupby(
        "area_id"
    ):
        features = features.sort_values([*SLOT_KEYS, "intersection_id", "direction"])
        shares, volume = (
            features[c].to_numpy().reshape(72, -1) for c in ("share", "volume_share")
        )
        *components, scores = brute_force.fit_pca(np.c_[shares, volume[:, 0]] * 100)
        k_values = range(3, min(9, brute_force.count_distinct(scores)) + 1)
        labels_by_k = brute_force.ward(scores)
        results[area_id] = Area(
            *components, scores, {k: labels_by_k[k] for k in k_values}
        )
    return results


@pytest.fixture(scope="module")
def kmeans(spark, dataset) -> dict[tuple, pd.DataFrame]:
    assignments = (
        jobs.area_kmeans_periods(spark, dataset).toPandas().sort_values(SLOT_KEYS)
    )
    return dict(list(assignments.groupby(["area_id", "k"])))


@pytest.fixture(scope="module")
def candidates(areas, kmeans) -> dict[int, list[tuple]]:
    """Return each area's ``(method, k, score, labels)`` candidates, highest silhouette first."""
    ranked = {}
    for area_id, area in areas.items():
        models = [("kmeans", k, list(kmeans[area_id, k].period)) for k in area.ward]
        models += [("ward", k, labels) for k, labels in area.ward.items()]
        scored = [
            (
                method,
                k,
                brute_force.compute_silhouettes(area.scores, labels)[1].mean(),
                labels,
            )
            for method, k, labels in models
        ]
        ranked[area_id] = sorted(
            scored, key=lambda fit: (-round(fit[2], 9), fit[1], fit[0])
        )
    return ranked


@pytest.fixture(scope="module")
def plans(candidates) -> dict[int, np.ndarray]:
    """Return the expected period labels for each area's 72 slots."""
    return {
        key: np.array(ranked[0][-1] if ranked else [0] * 72)
        for key, ranked in candidates.items()
    }


def test_pca_components_match_covariance_reference(spark, dataset, areas):
    rows = jobs.area_pca_components(spark, dataset).collect()
    assert len(rows) == sum(len(area.variances) for area in areas.values())
    for row in rows:
        area, index = areas[row.area_id], row.component - 1
        shares = area.variances / area.total_variance
        expected = area.variances[index], shares[index], shares[: index + 1].sum()
        assert (
            row.variance,
            row.variance_share,
            row.cumulative_share,
        ) == pytest.approx(expected)
        eigenvector = area.loadings[:, index]
        sign = np.sign(eigenvector @ row.loadings)
        np.testing.assert_allclose(row.loadings, eigenvector * sign, atol=1e-8)


def test_pca_scores_match_reference_up_to_component_sign(spark, dataset, areas):
    rows = jobs.area_pca_scores(spark, dataset).toPandas().sort_values(SLOT_KEYS)
    assert len(rows) == 72 * len(areas)
    for area_id, area_rows in rows.groupby("area_id"):
        scores = np.stack(area_rows.scores)
        expected = areas[area_id].scores
        assert set(area_rows.components) == {expected.shape[1]}
        signs = np.sign((scores * expected).sum(axis=0))
        np.testing.assert_allclose(scores * signs, expected, atol=1e-8)
        np.testing.assert_allclose(
            area_rows.norm, np.linalg.norm(expected, axis=1), atol=1e-8
        )


def test_kmeans_candidates_converge_with_near_minimal_inertia(areas, kmeans):
    assert set(kmeans) == {
        (area_id, k) for area_id, area in areas.items() for k in area.ward
    }
    inertia = min_inertia = 0
    for (area_id, k), fit in kmeans.items():
        brute_force.assert_kmeans_fit(
            areas[area_id].scores, fit.period, fit.distance, k
        )
        inertia += (fit.distance**2).sum()
        min_inertia += brute_force.find_min_inertia(areas[area_id].scores, k)
    assert inertia <= 1.02 * min_inertia


def test_ward_candidates_match_brute_force(spark, dataset, areas):
    expected = [
        (area_id, k, *slot, label, labels.count(label))
        for area_id, area in areas.items()
        for k, labels in area.ward.items()
        for slot, label in zip(SLOTS, labels)
    ]
    assert_same_rows(jobs.area_ward_periods(spark, dataset), expected)


def test_slot_silhouettes_use_euclidean_distances(spark, dataset, areas):
    expected = [
        (area_id, k, *slot, *metrics)
        for area_id, area in areas.items()
        for k, labels in area.ward.items()
        for slot, *metrics in zip(
            SLOTS, labels, *brute_force.compute_silhouettes(area.scores, labels)
        )
    ]
    assert_same_rows(jobs.area_slot_silhouettes(spark, dataset), expected)


def test_model_sweep_flags_highest_silhouette_score(spark, dataset, areas, candidates):
    expected = []
    for area_id, models in candidates.items():
        for rank, (method, k, score, labels) in enumerate(models):
            clusters = (
                areas[area_id].scores[np.equal(labels, period)] for period in range(k)
            )
            inertia = sum(map(brute_force.spread, clusters))
            expected.append((area_id, method, k, score, inertia, rank == 0))
    assert_same_rows(jobs.area_model_sweep(spark, dataset), expected)


def test_plan_uses_best_candidate_or_falls_back_to_single_period(
    spark, dataset, candidates
):
    expected = []
    for area_id, models in candidates.items():
        *model, labels = models[0] if models else ("none", 1, None, [0] * 72)
        expected += [
            (area_id, *slot, label, *model) for slot, label in zip(SLOTS, labels)
        ]
    assert_same_rows(jobs.area_plan(spark, dataset), expected)


def test_switch_schedule_merges_consecutive_hours_with_same_period(
    spark, dataset, plans
):
    expected = []
    for area_id, labels in plans.items():
        for day_type, day_labels in enumerate(labels.reshape(3, 24)):
            for run_number, (period, run) in enumerate(
                groupby(range(24), day_labels.item), 1
            ):
                hours = list(run)
                interval = hours[0] * 60, hours[-1] * 60 + 60
                expected.append((area_id, day_type, run_number, *interval, period))
    assert_same_rows(jobs.area_switch_schedule(spark, dataset), expected)


def test_period_profile_averages_hourly_volumes(spark, dataset, plans):
    features = run_reference_query(dataset, "area_features")
    features["period"] = [
        plans[r.area_id][r.day_type * 24 + r.hour] for r in features.itertuples()
    ]
    channels = features.groupby(["area_id", "period", "intersection_id", "direction"])
    expected = channels.mean_volume.agg(["size", "mean"])
    totals = expected.groupby(level=[0, 1])["mean"].transform("sum")
    expected["share"] = (expected["mean"] / totals).where(totals != 0, 0)
    rows = list(expected.reset_index().itertuples(index=False))
    assert_same_rows(jobs.area_period_profile(spark, dataset), rows)


def test_plan_agreement_is_rand_index_over_half_hour_slots(spark, dataset, areas):
    plans = run_reference_query(dataset, "repeatable_intersection_plan")
    members = plans.merge(run_reference_query(dataset, "area_pairs"))
    expected = []
    for key, plan in members.groupby(["area_id", "intersection_id", "day_type"]):
        for k, labels in areas[key[0]].ward.items() if key[0] in areas else ():
            periods = plan.period.to_numpy()
            area_periods = np.take(labels, plan.day_type * 24 + plan.hour)
            a, b = np.triu_indices(len(plan), 1)
            agrees = (periods[a] == periods[b]) == (area_periods[a] == area_periods[b])
            rand_index = agrees.mean() if len(agrees) else None
            expected.append((*key, k, len(plan), len(agrees), agrees.sum(), rand_index))
    assert_same_rows(jobs.intersection_area_plan_agreement(spark, dataset), expected)


def test_plan_recovers_synthetic_periods_and_rerun_overwrites_output(
    spark, tmp_path, out
):
    directions = "NESWX"
    timestamps = [at("2024-03-08") + timedelta(hours=hour) for hour in range(72)]
    readings = [
        (
            1,
            direction,
            ts,
            (500 if ts.hour // 5 == index else 20) + (ts.hour + ts.day) % 3,
        )
        for ts in timestamps
        for index, direction in enumerate(directions)
    ]
    input_dir = write_tables(
        tmp_path, approach_volume=readings, area_map=[(1, 7), (1, 3)]
    )

    assert set(tuples(jobs.area_plan(spark, input_dir, out, k_stop=5), "k")) == {(4,)}
    jobs.area_plan(spark, input_dir, out)
    lines = [
        f"{area},{day_type},{hour},{hour // 5}"
        for area in (3, 7)
        for day_type, hour in SLOTS
    ]
    actual_lines = Path(out, "area_plan.csv").read_text(encoding="utf-8").splitlines()
    assert actual_lines == ["\ufeffarea_id,day_type,hour,period", *lines]
    models = pd.concat(
        map(pd.read_csv, sorted(Path(out).glob("area_models/run=latest/*.csv")))
    )
    assert models.drop(columns="score").values.tolist() == [
        [3, "kmeans", 5],
        [7, "kmeans", 5],
    ]
    assert {path.name for path in Path(out).glob("[!.]*")} == {
        "area_plan.csv",
        "area_models",
    }


def test_plan_from_stored_profile_matches_plan_from_raw_readings(
    spark, awkward, tmp_path, out
):
    area_map_dir = write_tables(tmp_path, area_map=read_rows(awkward, "area_map"))
    with pytest.raises(FileNotFoundError, match="no table named monthly_profile"):
        jobs.area_plan(spark, area_map_dir, profile_dir=out)
    ingest.typical_profile_incremental(spark, awkward, out)
    plan_from_profile = jobs.area_plan(spark, area_map_dir, profile_dir=out)
    assert_same_rows(plan_from_profile, jobs.area_plan(spark, awkward))


def test_rejects_k_stop_that_excludes_all_candidates(spark):
    with pytest.raises(ValueError, match="must be above 3"):
        jobs.area_plan(spark, "unread", k_stop=3)


def test_wide_profile_has_one_named_column_per_approach(spark, awkward, out):
    wide_rows = (
        jobs.area_wide_profile(spark, awkward, out)
        .where("area_id = 11")
        .orderBy(SLOT_KEYS)
        .collect()
    )
    header, *rows = read_report(f"{out}/profile/area_id=11")
    assert header == ["day_type", "hour", "2-", "2-N-E", "10-S", "total"]
    expected = [[row.day_type, row.hour, *row.volumes, row.total] for row in wide_rows]
    assert [list(map(float, row)) for row in rows] == expected


def test_holidays_count_as_sundays_without_affecting_other_intersections(
    spark, tmp_path, out
):
    volumes = {"2024-03-04": 10, "2024-03-05": 50, "2024-03-09": 20, "2024-03-10": 20}
    readings = [(at(f"{day} 08:00"), volume) for day, volume in volumes.items()]
    input_dir = write_tables(
        tmp_path,
        camera_log=[
            *(make_camera_log_row("a", *reading) for reading in readings),
            make_camera_log_row("b", *readings[0]),
        ],
        camera_master=[("a", 1), ("b", 2)],
        approach_volume=[(1, "N", *reading) for reading in readings],
        area_map=[(1, 7)],
        holiday_calendar=[
            (date(2024, 3, 5),),
            (date(2024, 3, 5),),
            (date(2024, 3, 9),),
            (None,),
        ],
    )
    plans = jobs.holiday_aware_plan(spark, input_dir, out, classic_headers=True)
    assert tuples(
        plans.where("mean_total > 0"), "scope", "plan_id", "day_type", "mean_total"
    ) == [
        ("area", 7, 0, 10),
        ("area", 7, 2, 30),
        ("intersection", 1, 0, 10),
        ("intersection", 1, 2, 30),
        ("intersection", 2, 0, 10),
    ]
    assert read_report(f"{out}/plan/intersection_id=2")[0] == [
        "DAY",
        "HOUR",
        "MINUTE",
        "TOD",
    ]
    assert list(pd.read_csv(Path(out, "area_plan.csv"))) == [
        "DOW",
        "HOUR",
        "TOD_PLAN",
        "SA",
    ]


def test_holiday_aware_plan_matches_standard_plans_with_empty_calendar(
    spark, awkward, tmp_path
):
    calendar_path = (
        f"{write_tables(tmp_path, holiday_calendar=[])}/holiday_calendar.parquet"
    )
    plans = jobs.holiday_aware_plan(
        spark, Paths({"holiday_calendar": calendar_path}, awkward)
    )
    standard_jobs = {
        "area": jobs.area_plan,
        "intersection": repeatable_intersection_plan,
    }
    for scope, job in standard_jobs.items():
        expected = job(spark, awkward).drop("agreement")
        actual = plans.where(plans.scope == scope).withColumnRenamed(
            "plan_id", f"{scope}_id"
        )
        assert_same_rows(actual.select(expected.columns), expected)


def test_refresh_recovers_from_interruption_and_matches_full_recompute(
    spark, dataset, tmp_path, out, stop_at_commit
):
    ingested = (
        ingest.approach_volume_ingest(spark, dataset).where("status = 'ok'").toArrow()
    )
    members = ingest.area_map_merge(spark, dataset).toPandas()
    merged_dir = write_tables(
        tmp_path,
        approach_volume=read_rows(dataset, "approach_volume") + ingested.to_pylist(),
        area_map=members.query("action != 'removed'").to_dict("records"),
    )
    before, after = (
        jobs.area_plan(spark, input_dir) for input_dir in (dataset, merged_dir)
    )
    with stop_at_commit(2):
        jobs.area_plan_refresh(spark, dataset, out)
    result = jobs.area_plan_refresh(spark, dataset, out)
    assert_same_rows(result.where("action != 'removed'").select(after.columns), after)
    previous = result.where("action != 'created'")
    key_cols = ["area_id", *SLOT_KEYS]
    assert tuples(previous, *key_cols, "previous_period") == tuples(
        before, *key_cols, "period"
    )

    has_new_readings = members.intersection_id.isin(
        ingested["intersection_id"].to_pylist()
    )
    affected_areas = set(members[has_new_readings | (members.action != "kept")].area_id)
    old, new = (
        {area for (area,) in tuples(plan, "area_id")} for plan in (before, after)
    )
    actions = {
        "created": new - old,
        "removed": old - new,
        "replaced": old & new & affected_areas,
    }
    actions["kept"] = (old & new) - affected_areas
    assert set(tuples(result, "area_id", "action")) == {
        (a, n) for n in actions for a in actions[n]
    }

    for feed in ("approach_volume", "area_map"):
        (tmp_path / "nothing new" / feed).mkdir(parents=True)
    for files_dir in (None, f"{tmp_path}/nothing new"):
        rerun_result = jobs.area_plan_refresh(spark, dataset, out, files_dir)
        assert_same_rows(
            rerun_result.where("action = 'kept'").select(after.columns), after
        )
