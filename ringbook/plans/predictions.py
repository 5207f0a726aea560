"""Queries that train models on the input tables and return their predictions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ringbook.models import answer, dropout, forecast, phones
from ringbook.plans.common import RUN_DATE
from ringbook.sources.inputs import InputTables, read
from ringbook.sources.store import Store


def _load_admission_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    return dropout.build_admission_features(
        inputs["patients"], inputs["enrollments"], inputs["assignments"]
    )


def answer_model(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Predict the morning completion probability of each call in the last five weeks, training on earlier calls."""
    return answer.backtest(
        Store.scratch(spark),
        *read(spark, data_dir, "calls"),
        run_date - timedelta(weeks=5)
    )


def dropout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each patient's dropout probability, training on other patients' closed cases."""
    return dropout.predict_dropout_risk(
        Store.scratch(spark), _load_admission_features(spark, data_dir)
    )


def call_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much calls reduce each patient's dropout probability, to allocate a limited call budget."""
    return dropout.estimate_call_uplift(
        Store.scratch(spark), _load_admission_features(spark, data_dir)
    )


def phone_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster phones by when they are answered and how often their patients miss visits."""
    return phones.cluster_phones(*read(spark, data_dir, "calls"))


def best_slot_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the best slot (morning or afternoon) for the first call attempt to each phone."""
    return phones.predict_best_slot(*read(spark, data_dir, "calls"))


def call_volume_forecast(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return forecast and actual daily counts of dialled calls per site for the week before the run date."""
    return forecast.forecast_weekly_calls(
        *read(spark, data_dir, "calls"), run_date - timedelta(weeks=1)
    )
