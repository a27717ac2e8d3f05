import random
from collections import defaultdict
from datetime import date, timedelta
from statistics import mean

import pytest

from clinimart.admin.queries import approx_active_users
from clinimart.admin.sql import EXACT_ACTIVE_USERS
from clinimart.models import queries, sql
from clinimart.models.forecast import forecast_daily_volume, evaluate_forecast
from clinimart.models.triage import CategoryModel, compute_accuracy
from clinimart.monitoring.datasources import QUANTILES
from clinimart.monitoring.queries import approx_usage_latency
from clinimart.sources.folder import load_table
from tests.support import (
    assert_matches_sql,
    get_test_data_dir,
    create_df,
    run_duckdb,
    collect_sorted_tuples,
)


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    name = request.param
    return (
        get_test_data_dir(name)
        if name.startswith("sf")
        else request.getfixturevalue(name)
    )


@pytest.fixture
def model_path(tmp_path) -> str:
    return str(tmp_path / "model")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (approx_active_users, EXACT_ACTIVE_USERS),
        (queries.approx_patient_reach, sql.EXACT_PATIENT_REACH),
    ],
    ids=["active_users", "patient_reach"],
)
def test_approx_distinct_counts_are_within_tolerance(spark, folder, query, statement):
    estimates = {
        row[:-1]: row[-1] for row in collect_sorted_tuples(query(spark, folder))
    }
    exact = {
        (*key,): count
        for *key, count in map(dict.values, run_duckdb(statement, folder))
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    durations_by_key = defaultdict(list)
    for row in run_duckdb("FROM datasource_usage", folder):
        durations_by_key[row["datasource_id"], row["operation_type"]].append(
            row["duration"]
        )
    rows = approx_usage_latency(spark, folder).collect()
    assert len(rows) == len(durations_by_key)
    for row in rows:
        durations = durations_by_key[row.datasource_id, row.operation_type]
        assert (row.operation_count, row.max_duration) == (
            len(durations),
            max(durations),
        )
        for name, quantile in QUANTILES.items():
            assert row[name] in durations
            assert mean(value < row[name] for value in durations) <= quantile + 0.005
            assert mean(value <= row[name] for value in durations) >= quantile - 0.005


def test_forecast_error_is_within_tolerance_of_baseline(spark, folder):
    forecast_df = queries.forecast_daily_consultations(spark, folder)
    assert_matches_sql(
        forecast_df.drop("predicted_count"), sql.ACTUAL_AND_BASELINE_COUNTS, folder
    )
    model_error, baseline_error = evaluate_forecast(forecast_df).first()
    assert model_error <= 1.25 * baseline_error + 0.5
    assert forecast_df.filter("predicted_count >= 0").count() == 28


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    monday = date(2026, 3, 16)
    history = [
        (monday - timedelta(days_ago), 10 * (-days_ago % 7))
        for days_ago in range(1, 400)
    ]
    trend_df = create_df(
        spark,
        "consultation_date date, consultation_count long",
        [*history, (monday, 999)],
    )
    predicted = [
        row[-1]
        for row in collect_sorted_tuples(forecast_daily_volume(trend_df, monday, 8))
    ]
    assert predicted == pytest.approx([0, 10, 20, 30, 40, 50, 60, 0])


def test_classifies_held_out_complaints(spark, folder):
    predictions_df = queries.classify_disease_category(spark, folder)
    assert_matches_sql(
        predictions_df.drop("predicted_category"), sql.HELD_OUT_COMPLAINTS, folder
    )
    assert predictions_df.filter("predicted_category IS NULL").isEmpty()
    if folder.startswith(get_test_data_dir("sf")):
        assert compute_accuracy(predictions_df) >= 0.65


def test_reloaded_model_uses_full_text_and_matches_trained_model(spark, model_path):
    # Synthetic complaints: only the last characters determine the category.
    rng = random.Random(1)
    rows = [
        {
            "consultation_id": consultation_id,
            "complaint": "嗯" * 3000 + "\n" + (word := rng.choice(["眼干", "牙疼"])),
            "disease_category": word[0],
        }
        for consultation_id in range(40)
    ]
    model = CategoryModel.train(
        create_df(spark, "consultations", rows[:30]), model_path
    )
    out_of_vocab_row = {"consultation_id": 99, "complaint": "😀"}
    test_df = create_df(spark, "consultations", [*rows[30:], out_of_vocab_row])
    predictions_df = CategoryModel.load(spark, model_path).suggest(test_df)
    assert collect_sorted_tuples(predictions_df) == collect_sorted_tuples(
        model.suggest(test_df)
    )
    assert compute_accuracy(predictions_df) == 1.0


def test_predictions_are_unchanged_above_broadcast_threshold(
    spark, model_path, monkeypatch
):
    feed_df = load_table(spark, get_test_data_dir("sf0.001"), "consultations")
    model = CategoryModel.train(feed_df, model_path)
    expected = collect_sorted_tuples(model.suggest(feed_df))
    monkeypatch.setattr("clinimart.models.triage.MAX_BROADCAST_WEIGHTS", 0)
    assert collect_sorted_tuples(model.suggest(feed_df)) == expected


def test_model_trained_without_labels_predicts_null(spark, model_path):
    df = create_df(spark, "consultations", [{"consultation_id": 1, "complaint": "x"}])
    assert collect_sorted_tuples(CategoryModel.train(df, model_path).suggest(df)) == [
        (1, None, None)
    ]


def test_single_class_model_always_predicts_that_class(spark, model_path):
    rows = [{"consultation_id": 1, "complaint": "x", "disease_category": " "}]
    model = CategoryModel.train(create_df(spark, "consultations", rows), model_path)
    test_df = create_df(
        spark, "consultations", [{"consultation_id": 2, "complaint": "y"}]
    )
    assert collect_sorted_tuples(model.suggest(test_df)) == [(2, None, " ")]
