"""Tests for the fitted models: held-out accuracy, data leakage and recovery of simulated effects."""

import json
from collections import defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, expr, substring_index, when

from ringbook.models import answer, dropout, effect, forecast, phones
from ringbook.models.classifier import Classifier, Term, evaluate_predictions
from ringbook.programme import SITES, SLOTS
from ringbook.reports.trial import get_closed_cases
from ringbook.sources.inputs import InputTables
from ringbook.sources.store import Store
from tests.support import (
    DAY,
    make_call,
    days,
    make_df,
    collect_by_key,
    make_patient,
    collect_records,
    make_row,
)

SPLIT_DATE = DAY - timedelta(weeks=5)


@pytest.fixture
def sample(spark, data_root):
    return InputTables(spark, str(data_root / "sf0.01"))


def roc_area(labels, scores):
    labels = np.array(labels, bool)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def make_trial_data(spark, cases):
    """Build the patients and assignments DataFrames from ``(patient, in_call_arm, dropped_out)`` tuples."""
    patients = (
        patient | {"status": "dropout" if dropped_out else "discharged"}
        for patient, _, dropped_out in cases
    )
    assignments = (
        {"pid": patient["pid"], "receivecalls": in_call_arm}
        for patient, in_call_arm, _ in cases
    )
    return make_df(spark, "patients", patients), make_df(
        spark, "assignments", assignments
    )


def test_evaluation_metrics_match_exact_values(spark):
    rng = Random(0)
    probabilities = [rng.random() for _ in range(3000)]
    labels = [rng.random() < probability for probability in probabilities]
    scored_df = spark.createDataFrame(
        [*zip(labels, probabilities), (None, 0.5)], "label boolean, chance double"
    )
    metrics = evaluate_predictions(scored_df, "chance").first()
    assert metrics.n_labelled == 3000
    assert metrics.roc_area == pytest.approx(roc_area(labels, probabilities), abs=1e-3)
    assert metrics.mean_squared_error == pytest.approx(
        np.mean((np.array(probabilities) - labels) ** 2)
    )


def test_saved_classifier_predicts_training_rates_and_handles_unseen_categories(
    spark, store
):
    counts = [
        ("a", True, 9000),
        ("a", False, 1000),
        ("b", True, 2000),
        ("b", False, 8000),
        ("rare", True, 1),
    ]
    train_df = spark.createDataFrame(counts, "site string, label boolean, count long")
    Classifier.fit(train_df, ["site"], penalty=1e-4).save(store, "rates")

    model = Classifier.load(store, "rates")
    assert Term("site", "rare") in model.weights
    sites_df = spark.createDataFrame(
        [("a",), ("b",), ("rare",), ("new",), (None,)], "site string"
    )
    probabilities = collect_by_key(model.score(sites_df, "chance"), "site", "chance")
    assert (probabilities["a"], probabilities["b"]) == pytest.approx(
        (0.9, 0.2), abs=0.005
    )
    assert (
        0.2 < probabilities["new"] == probabilities[None] < probabilities["rare"] < 0.9
    )


def test_classifier_handles_high_cardinality_features(spark):
    features = {
        name: f"string(id % {size}) AS {name}"
        for name, size in (("a", 450), ("b", 449), ("c", 443))
    }
    train_df = spark.range(9000).selectExpr("id % 2 = 0 AS label", *features.values())
    scored_df = Classifier.fit(train_df, list(features), penalty=0.01).score(
        train_df, "chance"
    )
    assert evaluate_predictions(scored_df, "chance").first().roc_area == 1


def test_classifier_learns_effect_across_thousands_of_equally_rare_sites(spark):
    examples_df = spark.range(20_000).selectExpr(
        "id", "id % 2 = 0 AS label", "string(id % 2000) AS site"
    )
    model = Classifier.fit(examples_df.where("id < 16000"), ["site"], penalty=0.01)
    metrics = evaluate_predictions(
        model.score(examples_df.where("id >= 16000"), "chance"), "chance"
    ).first()
    assert metrics.roc_area > 0.999 and metrics.mean_squared_error < 0.1


def test_answer_model_beats_base_rate_on_holdout_dates(store, sample):
    calls_df = sample["calls"]
    scored_pdf = pd.DataFrame(
        collect_records(answer.backtest(store, calls_df, SPLIT_DATE))
    )
    assert scored_pdf.probability.between(0, 1).all()

    train_df = calls_df.where(calls_df.actual_call & (calls_df.date < SPLIT_DATE))
    (base_rate,) = train_df.agg(
        avg((calls_df.morning_endstatus == "Completed").cast("int"))
    ).first()
    labelled_pdf = scored_pdf.dropna().astype({"label": int})
    assert roc_area(labelled_pdf.label, labelled_pdf.probability) > 0.65
    assert ((labelled_pdf.probability - labelled_pdf.label) ** 2).mean() < (
        (base_rate - labelled_pdf.label) ** 2
    ).mean()
    assert store.table("answer_quality").read().first().n_labelled == len(labelled_pdf)


def test_answer_model_does_not_leak_future_outcomes(spark, store, odd_inputs):
    calls_df = odd_inputs["calls"]
    masked_df = calls_df.withColumn(
        "morning_endstatus",
        when(calls_df.date < SPLIT_DATE, calls_df.morning_endstatus),
    )
    expected = collect_by_key(
        answer.backtest(store, calls_df, SPLIT_DATE), "uuid", "probability"
    )
    assert collect_by_key(
        answer.backtest(Store.scratch(spark), masked_df, SPLIT_DATE),
        "uuid",
        "probability",
    ) == pytest.approx(expected)


def test_dropout_risk_is_calibrated_and_ranks_held_out_patients(store, sample):
    features_df = dropout.build_admission_features(
        sample["patients"], sample["enrollments"], sample["assignments"]
    )
    labelled_pdf = pd.DataFrame(
        collect_records(dropout.predict_dropout_risk(store, features_df))
    ).dropna()
    assert labelled_pdf.risk.mean() == pytest.approx(
        labelled_pdf.label.mean(), abs=0.01
    )
    assert roc_area(labelled_pdf.label, labelled_pdf.risk) > 0.75
    assert store.table("dropout_quality").read().first().n_labelled == len(labelled_pdf)


def test_dropout_risk_is_scored_out_of_fold(store, odd, odd_inputs):
    def predict_with_status(status):
        patients_df = odd_inputs["patients"].withColumn(
            "status", expr(f"if(pid = 'P010', '{status}', status)")
        )
        features_df = dropout.build_admission_features(
            patients_df, odd_inputs["enrollments"], odd_inputs["assignments"]
        )
        return collect_by_key(
            dropout.predict_dropout_risk(store, features_df), "pid", "risk"
        )

    risks_if_dropout = predict_with_status("dropout")
    risks_if_discharged = predict_with_status("discharged")
    assert len(risks_if_dropout) == len(odd["patients"]) and all(
        0 <= risk <= 1 for risk in risks_if_dropout.values()
    )
    assert risks_if_dropout["P010"] == pytest.approx(risks_if_discharged["P010"])
    assert risks_if_dropout != pytest.approx(risks_if_discharged)


def test_uplift_identifies_patients_who_benefit_from_calls(spark, store):
    rng, cases, enrollments = Random(0), [], []
    for i in range(6000):
        owner = rng.choice(["own", "other"])
        in_call_arm = rng.random() < 0.5
        travel_minutes = rng.randrange(120)
        dropout_probability = (
            0.35 + travel_minutes / 400 - 0.25 * (in_call_arm and owner == "own")
        )
        cases.append(
            (
                make_patient(f"{owner} {i}", phoneowner=owner),
                in_call_arm,
                rng.random() < dropout_probability,
            )
        )
        enrollments.append(
            make_row(
                "enrollments",
                pid=f"{owner} {i}",
                form=json.dumps({"travel_min": str(travel_minutes)}),
            )
        )
    patients_df, assignments_df = make_trial_data(spark, cases)

    features_df = dropout.build_admission_features(
        patients_df, make_df(spark, "enrollments", enrollments), assignments_df
    )
    uplift_df = dropout.estimate_call_uplift(store, features_df)
    uplift_by_owner = dict(
        uplift_df.groupBy(substring_index("pid", " ", 1)).avg("uplift").collect()
    )
    assert uplift_by_owner == pytest.approx({"own": 0.25, "other": 0}, abs=0.06)
    observed_uplift = collect_by_key(
        store.table("uplift_check").read(), "priority", "observed_uplift"
    )
    assert observed_uplift[1] > observed_uplift[5] + 0.1


def test_adjusted_effect_solves_likelihood_equations(spark):
    rng, cases, design_matrix = Random(0), [], []
    for i in range(3000):
        in_call_arm, owns_phone, prefers_fulfulde = (
            rng.random() < 0.5 for _ in range(3)
        )
        site = rng.choice([*SITES, "Kuri", None])
        covariates = {
            "phoneowner": "own" if owns_phone else None,
            "langpref": "fulfulde" if prefers_fulfulde else None,
        }
        patient = make_patient(str(i), site=site and f"{site}-1", **covariates)
        cases.append(
            (patient, in_call_arm, rng.random() < (0.2 if in_call_arm else 1 / 3))
        )
        design_matrix.append(
            [
                1,
                in_call_arm,
                owns_phone,
                prefers_fulfulde,
                *(site == name for name in SITES[1:]),
                site not in SITES,
            ]
        )

    fit_pdf = pd.DataFrame(
        collect_records(
            effect.estimate_adjusted_effect(
                get_closed_cases(*make_trial_data(spark, cases))
            )
        )
    )
    design_matrix = np.array(design_matrix, float)
    outcomes = np.array([dropped_out for _, _, dropped_out in cases])
    probabilities = 1 / (
        1 + np.exp(-design_matrix @ np.log(fit_pdf.odds_ratio.to_numpy()))
    )
    fisher_information = (
        design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
    )
    assert design_matrix.T @ (outcomes - probabilities) == pytest.approx(
        np.zeros(8), abs=1e-6
    )
    assert fit_pdf.std_error.to_numpy() == pytest.approx(
        np.sqrt(np.diag(np.linalg.inv(fisher_information)))
    )
    assert fit_pdf.set_index("term").odds_ratio["call_arm"] == pytest.approx(
        0.5, abs=0.1
    )
    assert set(fit_pdf.n_patients) == {3000}

    separated_cases = [
        (patient, in_call_arm, dropped_out and patient["site"] != "sangaru-1")
        for patient, in_call_arm, dropped_out in cases
    ]
    collinear_cases = [
        (patient, True, dropped_out) for patient, _, dropped_out in cases
    ]
    for degenerate_cases in (separated_cases, collinear_cases):
        estimates_df = effect.estimate_adjusted_effect(
            get_closed_cases(*make_trial_data(spark, degenerate_cases))
        )
        assert collect_by_key(
            estimates_df, "term", "odds_ratio", "std_error"
        ) == dict.fromkeys(fit_pdf.term, (None, None))


def test_bootstrap_matches_cluster_robust_standard_error(spark):
    rng, cases = Random(0), []
    for household in range(1500):
        in_call_arm, dropped_out = rng.random() < 0.6, rng.random() < 0.25
        phone = None if household % 50 == 0 else f"99{household}"
        for sibling in range(rng.choice([1, 1, 5])):
            cases.append(
                (
                    make_patient(
                        f"{household}/{sibling}", phone and "0" * sibling + phone
                    ),
                    in_call_arm,
                    dropped_out,
                )
            )

    outcomes = {
        arm: [
            dropped_out for _, in_call_arm, dropped_out in cases if in_call_arm == arm
        ]
        for arm in (True, False)
    }
    rates = {arm: np.mean(values) for arm, values in outcomes.items()}
    cluster_influence = defaultdict(float)
    for patient, in_call_arm, dropped_out in cases:
        cluster = patient["phone"].lstrip("0") if patient["phone"] else patient["pid"]
        cluster_influence[cluster] += (
            (1 if in_call_arm else -1)
            * (dropped_out - rates[in_call_arm])
            / len(outcomes[in_call_arm])
        )
    difference = rates[True] - rates[False]
    std_error = np.linalg.norm(list(cluster_influence.values()))

    closed_cases_df = get_closed_cases(*make_trial_data(spark, cases))
    estimate = effect.estimate_bootstrap_effect(closed_cases_df).first()
    assert (estimate.n_patients, estimate.n_clusters) == (
        len(cases),
        len(cluster_influence),
    )
    assert estimate.difference == pytest.approx(difference)
    assert estimate.std_error == pytest.approx(std_error, rel=0.1)
    expected_ci = (difference - 1.96 * std_error, difference + 1.96 * std_error)
    assert (estimate.ci_low, estimate.ci_high) == pytest.approx(
        expected_ci, abs=0.4 * std_error
    )
    assert effect.estimate_bootstrap_effect(
        closed_cases_df.repartition(3)
    ).first() == pytest.approx(estimate)


def test_phone_segments_explain_most_of_the_variance(sample):
    segments_pdf = pd.DataFrame(collect_records(phones.cluster_phones(sample["calls"])))
    shares_pdf = segments_pdf[["morning_share", "afternoon_share", "drop_share"]]
    within_cluster_sse = (
        ((shares_pdf - shares_pdf.groupby(segments_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse
        < 0.4 * ((shares_pdf - shares_pdf.mean()) ** 2).to_numpy().sum()
    )
    assert set(segments_pdf.segment) == {0, 1, 2, 3}


def test_four_distinct_phone_profiles_get_separate_segments(spark):
    calls = [
        make_call(f"{phone}{i}", phone, morning_endstatus="Busy")
        for phone in "abcde"
        for i in range(49)
    ]
    calls += [
        make_call("b", "b", morning_endstatus="Completed"),
        make_call("c", "c", morning_endstatus="Busy", afternoon_endstatus="Completed"),
        make_call("f", "f", morning_endstatus="Completed", call_type="drop"),
        make_call("untried", "g"),
    ]
    actual = collect_by_key(
        phones.cluster_phones(make_df(spark, "calls", calls)),
        "phone",
        "segment",
        "morning_share",
        "drop_share",
    )
    assert actual.keys() == set("abcdef") and actual["a"] == actual["d"] == actual["e"]
    assert {actual[phone][0] for phone in "abcf"} == {0, 1, 2, 3}
    assert (actual["b"][1:], actual["f"][1:]) == ((0.02, 0), (1, 1))


def test_best_slot_is_afternoon_only_with_sufficient_evidence(spark):
    def make_attempts(phone, n_calls, morning_status, afternoon_status=None):
        statuses = {
            "morning_endstatus": morning_status,
            "afternoon_endstatus": afternoon_status,
        }
        return [make_call(f"{phone}{i}", phone, **statuses) for i in range(n_calls)]

    calls = (
        make_attempts("late", 5, "Busy", "Completed")
        + make_attempts("once", 1, "Busy", "Busy")
        + make_attempts("untried", 1, None)
    )
    calls += [
        call for phone in "abcdef" for call in make_attempts(phone, 3, "Completed")
    ]
    slots = collect_by_key(
        phones.predict_best_slot(make_df(spark, "calls", calls)), "phone", "first_slot"
    )
    assert slots == dict.fromkeys([*"abcdef", "once"], "morning") | {
        "late": "afternoon"
    }


def test_predicted_slot_has_higher_completion_rate_on_holdout_dates(spark, data_root):
    calls_df = InputTables(spark, str(data_root / "sf0.1"))["calls"]
    holdout_df = calls_df.where(calls_df.actual_call & (calls_df.date >= SPLIT_DATE))
    rate_columns = (
        avg((col(f"{slot}_endstatus") == "Completed").cast("int")).alias(slot)
        for slot in SLOTS
    )
    rates_df = (
        holdout_df.join(
            phones.predict_best_slot(calls_df.where(calls_df.date < SPLIT_DATE)),
            "phone",
        )
        .groupBy("first_slot")
        .agg(*rate_columns)
    )
    morning_is_better = {
        row.first_slot: row.morning > row.afternoon for row in rates_df.collect()
    }
    assert morning_is_better == {"morning": True, "afternoon": False}


def test_forecast_is_no_more_than_ten_percent_worse_than_seasonal_naive(sample):
    forecast_pdf = pd.DataFrame(
        collect_records(forecast.forecast_weekly_calls(sample["calls"], days(-7)))
    )
    assert (forecast_pdf.forecast - forecast_pdf.n_actual).abs().sum() < 1.1 * (
        forecast_pdf.n_week_before - forecast_pdf.n_actual
    ).abs().sum()


def test_forecast_follows_trend_without_leaking_target_week(spark):
    def make_daily_calls(offset, n_calls, **overrides):
        return [
            make_call(f"{offset} {i}", date=days(offset), **overrides)
            for i in range(n_calls)
        ]

    past_calls = (
        make_daily_calls(-14, 100)
        + make_daily_calls(-7, 110)
        + make_daily_calls(-6, 9, actual_call=False)
        + make_daily_calls(-60, 1, site="closed")
    )
    future_calls = make_daily_calls(0, 500) + make_daily_calls(1, 3, site="new")
    actual = forecast.forecast_weekly_calls(
        make_df(spark, "calls", past_calls + future_calls), DAY
    ).collect()
    expected = {
        (site, days(offset)): (0, 0, 0)
        for site in ("kuri", "closed")
        for offset in range(7)
    }
    expected["kuri", DAY] = (
        500,
        110,
        pytest.approx(110 * (1 + 0.1 * forecast.DEFAULT_DAMPING)),
    )
    assert {row[:2]: row[2:] for row in actual} == expected


@pytest.mark.parametrize(
    ("sizes", "expected"), [((100, 120, 144), 144 * 1.2), ((100, 120, 132), 132 * 1.05)]
)
def test_damping_factor_is_fitted_on_earlier_weeks(spark, sizes, expected):
    calls = [
        make_call(f"{week} {i}", date=days(7 * week - 21))
        for week, size in enumerate(sizes)
        for i in range(size)
    ]
    forecast_df = forecast.forecast_weekly_calls(make_df(spark, "calls", calls), DAY)
    assert collect_by_key(forecast_df, "date", "forecast")[DAY] == pytest.approx(
        expected
    )
