"""Reports on the randomised trial of the calls: analysis table, treatment effect and validity checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    sqrt,
    try_divide,
    zeroifnull,
)

from ringbook.functions.cases import dropout_label, site_prefix
from ringbook.functions.ledger import CALL_KEY, is_completed, is_missed_visit
from ringbook.functions.logic import holds, true_condition_names
from ringbook.operators.cohorts import get_latest_admission_weeks, get_trial_arms
from ringbook.operators.joins import lookup_join

ARMS = ("calls", "control")


def is_in_arm(arm: str) -> Column:
    """Return whether the patient was randomised to ``arm``."""
    return col("arm") == arm


def get_randomised_patients(patients: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the patients assigned to an ``arm``, with ``site`` normalised to its name prefix."""
    return patients.join(get_trial_arms(assignments), "pid").withColumn(
        "site", site_prefix(col("site"))
    )


def get_closed_cases(patients: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the randomised patients with a known ``dropout`` outcome."""
    closed_cases = patients.withColumn("dropout", dropout_label()).filter(
        col("dropout").isNotNull()
    )
    return get_randomised_patients(closed_cases, assignments)


def build_patient_table(
    patients: DataFrame,
    enrollments: DataFrame,
    assignments: DataFrame,
    calls: DataFrame,
) -> DataFrame:
    """Build the analysis table of each patient's arm, outcome and call exposure, excluding phone numbers.

    A patient counts as reached on any day their phone was reached, even if it was dialled for a sibling.
    """
    reached = calls.filter(col("actual_call") & is_completed()).select(
        *CALL_KEY, lit(True).alias("reached")
    )
    exposure = (
        lookup_join(calls, reached.distinct(), CALL_KEY)
        .groupBy("pid", "date")
        .agg(
            bool_or(is_missed_visit()).alias("missed"),
            bool_or("reached").alias("reached"),
        )
        .groupBy("pid")
        .agg(
            count("*").alias("n_days"),
            count_if("missed").alias("n_missed"),
            count_if("reached").alias("n_reached"),
            F.min("date").alias("first_call"),
            F.max("date").alias("last_call"),
        )
    )
    return (
        patients.join(get_trial_arms(assignments), "pid", "left")
        .select("pid", "arm", site_prefix(col("site")).alias("site"), "status")
        .join(get_latest_admission_weeks(enrollments), "pid", "left")
        .join(exposure, "pid", "left")
        .fillna(0, ["n_days", "n_missed", "n_reached"])
    )


def estimate_dropout_effect(patients: DataFrame, assignments: DataFrame) -> DataFrame:
    """Estimate the difference in dropout rate between the arms as randomised, overall and per site."""
    cases = get_closed_cases(patients, assignments)
    site_counts = cases.groupBy("site").agg(
        *(count_if(is_in_arm(arm)).alias(f"n_{arm}") for arm in ARMS),
        *(
            count_if(is_in_arm(arm) & col("dropout")).alias(f"lost_{arm}")
            for arm in ARMS
        ),
    )
    overall_counts = site_counts.agg(
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in site_counts.drop("site").columns
        )
    )
    counts = site_counts.withColumn("scope", lit("site")).unionByName(
        overall_counts.withColumn("scope", lit("all")), allowMissingColumns=True
    )
    rates = {arm: try_divide(f"lost_{arm}", f"n_{arm}") for arm in ARMS}
    variance = sum(
        try_divide(rate * (1 - rate), f"n_{arm}") for arm, rate in rates.items()
    )
    return counts.select(
        "scope",
        "site",
        *(f"n_{arm}" for arm in ARMS),
        *(rate.alias(f"rate_{arm}") for arm, rate in rates.items()),
        (rates["calls"] - rates["control"]).alias("difference"),
        sqrt(variance).alias("std_error"),
    )


def compute_arm_balance(patients: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute the standardised difference between the arms for each value of four baseline attributes."""
    attributes = ["site", "langpref", "phoneowner", "b_phoneconsent"]
    counts = (
        get_randomised_patients(patients, assignments)
        .select("arm", *(col(name).cast("string") for name in attributes))
        .unpivot("arm", attributes, "attribute", "value")
        .groupBy("attribute", "value")
        .agg(*(count_if(is_in_arm(arm)).alias(f"n_{arm}") for arm in ARMS))
    )
    # Safe to broadcast: there is only one row per attribute.
    totals = broadcast(
        counts.groupBy("attribute").agg(*(F.sum(f"n_{arm}").alias(arm) for arm in ARMS))
    )
    p, q = (try_divide(f"n_{arm}", arm) for arm in ARMS)
    std_difference = try_divide(p - q, sqrt((p * (1 - p) + q * (1 - q)) / 2))
    return counts.join(totals, "attribute").select(
        *counts.columns, std_difference.alias("std_difference")
    )


def find_protocol_breaches(
    calls: DataFrame, patients: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return the patients in the ledger who should not be called according to the current case tables."""
    call_stats = calls.groupBy("pid").agg(
        count("*").alias("n_logged"),
        count_if("actual_call").alias("n_dialled"),
        F.max("date").alias("last_date"),
    )
    breach_conditions = {
        "unknown_patient": col("consents").isNull(),
        "no_consent": ~col("consents"),
        "not_in_call_arm": ~holds(is_in_arm("calls")),
        "both_arms": col("both_arms"),
    }
    return (
        call_stats.join(
            patients.select("pid", holds(col("b_phoneconsent")).alias("consents")),
            "pid",
            "left",
        )
        .join(get_trial_arms(assignments), "pid", "left")
        .select(
            "pid",
            explode(true_condition_names(breach_conditions)).alias("breach"),
            "n_logged",
            "n_dialled",
            "last_date",
        )
    )
