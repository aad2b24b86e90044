"""Tests for fitted models: exact inputs, holdout accuracy, and recovery of a simulated treatment effect."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest

from cohortloom.analytics.workup import open_study
from cohortloom.learning import queries
from cohortloom.learning.comparison import TreatmentComparison
from cohortloom.study import DEFAULT_STUDY
from tests.clinic import CRP, BASE_TABLES, RA
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_reference_sql,
    to_sorted_rows,
    write_dataset,
)


@pytest.fixture(params=["sample_data", "odd_rows", "no_rows"])
def data_dir(request, data_root, odd_clinic, tmp_path):
    if request.param == "no_rows":
        return write_dataset(tmp_path)
    return str(data_root / "sf0.1") if request.param == "sample_data" else odd_clinic


def test_cluster_inertia_is_no_worse_than_tertile_baseline(spark, data_dir):
    result_df = queries.cluster_marker_courses(spark, data_dir)
    assert_matches_sql(result_df.drop("cluster_id"), data_dir, "marker_course_levels")
    rows = np.array([row[1:] for row in to_sorted_rows(result_df)])
    if len(rows) < 500:
        return
    points, cluster_ids = rows[:, :3], rows[:, 3]
    clusters = [points[cluster_ids == cluster_id] for cluster_id in range(3)]
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    nearest_ids = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    tertiles = np.array_split(points[points.sum(axis=1).argsort()], 3)

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert (nearest_ids == cluster_ids).mean() >= 0.99
    assert compute_inertia(clusters) <= compute_inertia(tertiles)
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))


def test_propensity_matches_ridge_logistic_regression(spark, data_dir):
    result_df = queries.first_line_propensity(spark, data_dir)
    assert_matches_sql(result_df.drop("propensity"), data_dir, "first_line_covariates")
    rows = np.array([row[1:] for row in to_sorted_rows(result_df)]).reshape(-1, 5)
    design = np.c_[np.ones(len(rows)), rows[:, :3]]
    label = rows[:, 3]
    propensity = rows[:, 4]
    prob = label
    if len(set(label)) == 2:
        coefficients = np.zeros(4)
        ridge = np.diag([0, 1, 1, 1])
        for _ in range(25):
            prob = 1 / (1 + np.exp(-design @ coefficients))
            hessian = design.T * (prob * (1 - prob)) @ design + ridge
            coefficients += np.linalg.solve(
                hessian, design.T @ (label - prob) - ridge @ coefficients
            )
    assert propensity == pytest.approx(prob, abs=1e-10)


def test_predicts_biologic_start_on_temporal_holdout(spark, data_dir):
    result_df = queries.predict_biologic_start(spark, data_dir)
    holdout = [
        row
        for row in to_sorted_rows(run_reference_sql(data_dir, "biologic_start_labels"))
        if row[1] >= date(2020, 1, 1)
    ]
    assert_rows_equal(result_df.drop("score"), holdout)
    label, score = (
        np.array(to_sorted_rows(result_df, "label", "score")).reshape(-1, 2).T
    )
    assert ((score >= 0) & (score <= 1)).all()
    if len(label) >= 500:
        auc = (score[label == 1][:, None] > score[label == 0]).mean()
        assert auc >= 0.65
        assert abs(score.mean() - label.mean()) <= 0.1


def make_members_with_results(
    trajectories: dict[str, tuple[date, dict[int, float]]],
) -> dict:
    """Build synthetic cohort tables from diagnosis dates and log CRP by day, including duplicate and invalid rows."""
    tables = {"patients": [], "conditions": [], "observations": []}
    for patient, (index_date, levels) in trajectories.items():
        tables["patients"] += [{"id": patient}] * 2
        tables["conditions"] += [
            {"patient": patient, "code": RA, "start_date": day}
            for day in (str(index_date), None)
        ]
        tables["observations"] += [
            {
                "patient": patient,
                "code": CRP,
                "obs_time": f"{index_date + timedelta(day)}T23:59:59",
                "obs_value": value,
            }
            for day, level in levels.items()
            for value in (str(math.exp(level)), "0", "-3", "<5", None)
        ]
    return tables


def test_clustering_recovers_well_separated_trajectories(spark, tmp_path):
    rng = random.Random(1)
    centroids = [(1, 1, 1), (4, 2, 1), (4, 4, 4)]
    true_clusters = {
        f"m{i}": rng.choices(range(3), weights=[8, 3, 1])[0] for i in range(120)
    }
    trajectories = {
        patient: (
            date(2020, 1, 1),
            {
                day: rng.gauss(level, 0.1)
                for day, level in zip((0, 180, 730), centroids[cluster_id])
            },
        )
        for patient, cluster_id in true_clusters.items()
    }
    trajectories["just outside"] = (date(2020, 1, 1), {-181: 1, 1: 1, 181: 1})
    clusters_df = queries.cluster_marker_courses(
        spark,
        write_dataset(
            tmp_path, **BASE_TABLES | make_members_with_results(trajectories)
        ),
    )
    assert_rows_equal(
        clusters_df.select("patient", "cluster_id"), true_clusters.items()
    )


def test_scores_have_no_post_diagnosis_leakage(spark, tmp_path):
    rng = random.Random(2)
    members = {f"m{i}": (date(2015 + i % 8, 6, 1), rng.gauss(2, 1)) for i in range(400)}

    def get_labels_and_scores(output_dir, starts_biologic):
        """Run the model on data where the lab result one day after diagnosis leaks the label and must be ignored."""
        initiators = {
            patient for patient, member in members.items() if starts_biologic(*member)
        }
        trajectories = {
            patient: (day, {0: level, 1: 9 * (patient in initiators)})
            for patient, (day, level) in members.items()
        }
        medications = [
            {
                "patient": patient,
                "code": "I-ADA",
                "start_time": f"{members[patient][0] + timedelta(730)}T00:00:00",
            }
            for patient in initiators
        ]
        data_dir = write_dataset(
            output_dir,
            **BASE_TABLES
            | make_members_with_results(trajectories)
            | {"medications": medications},
        )
        rows = to_sorted_rows(queries.predict_biologic_start(spark, data_dir))
        return np.array([row[2:] for row in rows]).T

    label, score = get_labels_and_scores(
        tmp_path / "steady", lambda day, level: level > 2.5
    )
    assert score[label == 1].min() > score[label == 0].max()
    new_label, new_score = get_labels_and_scores(
        tmp_path / "changed", lambda day, level: (level > 2.5) == (day.year < 2020)
    )
    assert (new_label == 1 - label).all() and new_score == pytest.approx(score)


def make_confounded_clinic(n_patients: int) -> dict:
    """Build synthetic cohort tables where frailty and inflammation raise both biologic use and comorbidity rates.

    The true effect of a biologic is to halve the diabetes rate and leave the hypertension rate unchanged.
    """
    rng, start = random.Random(3), date(2018, 1, 1)
    tables = {
        "patients": [],
        "conditions": [],
        "medications": [],
        "observations": [],
        "procedures": [],
    }
    for i in range(n_patients):
        patient = f"m{i}"
        is_frail = rng.random() < 0.4
        inflammation = rng.gauss(0, 1)
        on_biologic = rng.random() < 1 / (
            1 + math.exp(0.8 - 1.5 * is_frail - inflammation)
        )
        tables["patients"].append(
            {"id": patient, "birthdate": "1960-01-01", "gender": rng.choice("FM")}
        )
        tables["conditions"].append(
            {"patient": patient, "code": RA, "start_date": "2017-12-01"}
        )
        lab_result = {
            "code": CRP,
            "obs_time": "2017-12-01T00:00:00",
            "obs_value": str(math.exp(2 + inflammation)),
        }
        tables["observations"].append({"patient": patient} | lab_result)
        medication = {
            "code": "I-ADA" if on_biologic else "MTX",
            "start_time": f"{start}T00:00:00",
        }
        tables["medications"].append({"patient": patient} | medication)
        baseline_procedure = {
            "code": "FRAILTY" if is_frail else "CHECKUP",
            "start_time": "2012-01-01T00:00:00",
        }
        tables["procedures"].append({"patient": patient} | baseline_procedure)
        treatment_procedure = {
            "code": "INFUSION" if on_biologic else "COUNSEL",
            "start_time": f"{start}T00:00:00",
        }
        tables["procedures"].append({"patient": patient} | treatment_procedure)
        for code, rate_ratio in (("HTN", 1.0), ("73211009", 0.5)):
            yearly_rate = (
                0.03
                * math.exp(0.7 * is_frail + 0.3 * inflammation)
                * (rate_ratio if on_biologic else 1)
            )
            if (years := rng.expovariate(yearly_rate)) < 7:
                onset = start + timedelta(math.ceil(365.25 * years))
                tables["conditions"].append(
                    {"patient": patient, "code": code, "start_date": str(onset)}
                )
    return tables


def test_weighting_recovers_true_treatment_effect(spark, tmp_path):
    tables = make_confounded_clinic(20_000)
    data, workup = open_study(
        spark, write_dataset(tmp_path, **BASE_TABLES | tables), DEFAULT_STUDY
    )
    comparison = TreatmentComparison(workup, data)
    effects = {row.comorbidity: row for row in comparison.effects().collect()}
    for comorbidity, true_ratio in (
        ("Cardiovascular disease", 1.0),
        ("Diabetes mellitus", 0.5),
    ):
        effect = effects[comorbidity]
        assert effect.crude_rate_ratio > 1.3 * true_ratio
        assert effect.rate_ratio == pytest.approx(true_ratio, rel=0.12)
        assert (
            0.85 * effect.rate_ratio
            < effect.rate_ratio_low
            < effect.rate_ratio
            < effect.rate_ratio_high
        )
    assert effects["Diabetes mellitus"].risk_difference < -0.04
    assert abs(effects["Cardiovascular disease"].risk_difference) < 0.02
    assert (
        effects["Osteoporosis"].rate_ratio is None
        and "Depressive disorder" not in effects
    )

    onsets = {
        row["patient"]: row["start_date"]
        for row in tables["conditions"]
        if row["code"] == "73211009"
    }
    weighted_rows = to_sorted_rows(
        comparison.weighted, "patient", "biologic_first", "weight"
    )
    rates = []
    variance = 0
    for arm in (0, 1):
        weights = {
            patient: weight
            for patient, biologic_first, weight in weighted_rows
            if biologic_first == arm
        }
        weight = np.array(list(weights.values()))
        onset = np.array(
            [onsets.get(patient, "2099-01-01") for patient in weights], "datetime64[D]"
        )
        is_case = onset <= np.datetime64("2025-01-01")
        days_at_risk = (
            np.minimum(onset, np.datetime64("2025-01-01")) - np.datetime64("2018-01-01")
        ).astype(float)
        rates.append(weight @ is_case / (weight @ days_at_risk))
        variance += ((weight * (is_case - rates[-1] * days_at_risk)) ** 2).sum() / (
            weight @ is_case
        ) ** 2
        risk = effects["Diabetes mellitus"]["risk_biologic" if arm else "risk_dmard"]
        assert risk == pytest.approx(np.average(days_at_risk <= 1095, weights=weight))
    ci_upper = rates[1] / rates[0] * math.exp(1.959964 * math.sqrt(variance))
    assert effects["Diabetes mellitus"].rate_ratio_high == pytest.approx(ci_upper)

    balance = {row.covariate: row for row in comparison.balance().collect()}
    assert "procedure INFUSION" not in balance
    for confounder in ("procedure FRAILTY", "log C-reactive protein"):
        assert (
            balance[confounder].difference_before > 0.5
            and abs(balance[confounder].difference_after) < 0.1
        )


@pytest.mark.parametrize("data_dir", ["odd_rows", "no_rows"], indirect=True)
def test_rate_ratio_is_null_without_both_treatment_arms(spark, data_dir):
    effects = queries.compare_treatment_outcomes(spark, data_dir).collect()
    assert all(row.rate_ratio is None for row in effects)


def test_rare_covariates_are_kept_and_missing_values_are_flagged(spark, tmp_path):
    tables = make_confounded_clinic(1500)
    del tables["observations"][:200]
    baseline_event = {"patient": "m0", "start_time": "2001-01-01T00:00:00"}
    tables["procedures"].append(baseline_event | {"code": "RARE"})
    tables["encounters"] = [baseline_event | {"id": "e0", "code": "185347001"}]
    tables["observations"] += [
        {
            "patient": f"m{i}",
            "code": "OLD",
            "obs_time": "2001-01-01T00:00:00",
            "obs_value": str(i - 1),
        }
        for i in range(3)
    ]
    data_dir = write_dataset(tmp_path, **BASE_TABLES | tables)
    balance = {
        row.covariate: row
        for row in queries.treatment_covariate_balance(spark, data_dir).collect()
    }
    expected = {
        "procedure RARE": 1,
        "encounter 185347001": 1,
        "value of OLD": 3,
        "has value of OLD": 3,
    }
    expected |= {
        "log C-reactive protein": 1300,
        "has log C-reactive protein": 1300,
        "female": 1500,
    }
    assert {
        name: balance[name].n_members for name in expected
    } == expected and "has female" not in balance
    n_unbalanced = sum(abs(row.difference_after or 0) > 0.1 for row in balance.values())
    effects_df = queries.compare_treatment_outcomes(spark, data_dir).filter(
        "rate_ratio > 0"
    )
    assert_rows_equal(
        effects_df.select("n_covariates", "n_unbalanced"),
        [(len(balance), n_unbalanced)] * 2,
    )
