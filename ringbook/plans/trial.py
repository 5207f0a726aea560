"""Analyses of the randomised trial of the calling programme."""

from pyspark.sql import DataFrame, SparkSession

from ringbook.models import effect
from ringbook.reports import trial
from ringbook.sources.inputs import read
from ringbook.sources.store import Store


def trial_patient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a table of each patient's trial arm, outcome and exposure to calls."""
    tables = read(spark, data_dir, "patients", "enrollments", "assignments", "calls")
    return Store.scratch(spark).save(
        "trial_patients", trial.build_patient_table(*tables)
    )


def trial_dropout_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the difference in dropout between the call and control arms, overall and per site."""
    return trial.estimate_dropout_effect(
        *read(spark, data_dir, "patients", "assignments")
    )


def trial_arm_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the randomised arms are balanced on site, language, phone ownership and consent."""
    return trial.compute_arm_balance(*read(spark, data_dir, "patients", "assignments"))


def trial_protocol_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients in the ledger who should not be called according to the current case tables."""
    return trial.find_protocol_breaches(
        *read(spark, data_dir, "calls", "patients", "assignments")
    )


def trial_effect_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the difference in dropout with a bootstrap interval that accounts for shared phones."""
    return effect.estimate_bootstrap_effect(
        trial.get_closed_cases(*read(spark, data_dir, "patients", "assignments"))
    )


def adjusted_trial_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of calls on the odds of dropout, adjusted for site, language and phone ownership."""
    return effect.estimate_adjusted_effect(
        trial.get_closed_cases(*read(spark, data_dir, "patients", "assignments"))
    )
