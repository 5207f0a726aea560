"""Data quality checks and volume projections for call planning."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    length,
    lit,
    min_by,
    struct,
    when,
)

from ringbook import programme
from ringbook.functions import cases as rules
from ringbook.functions.logic import holds, true_condition_names
from ringbook.operators.cohorts import CaseTables
from ringbook.operators.joins import lookup_join
from ringbook.operators.planning import get_due_patients, flag_actual_calls


def run_preflight_checks(
    plan: DataFrame, enrollments: DataFrame, logged_calls: DataFrame
) -> DataFrame:
    """Find planned patients whose data would cause the ledger write to fail or their call to be rejected.

    ``logged_calls`` contains the ledger rows for the plan's date.
    """
    duplicate_enrollments = (
        enrollments.groupBy("pid")
        .agg((count("*") > 1).alias("several"))
        .filter("several")
    )
    all_calls = plan.select("phone", "actual_call").union(
        logged_calls.select("phone", "actual_call")
    )
    duplicate_phones = (
        all_calls.groupBy("phone")
        .agg((count_if("actual_call") > 1).alias("clash"))
        .filter("clash")
    )
    checks = {
        f"null_{name}": col(name).isNull()
        for name in ("site", "language", "phone_type")
    } | {
        "several_enrolments": col("several"),
        "phone_clash": col("actual_call") & col("clash"),
    }
    joined = lookup_join(
        plan.join(duplicate_enrollments, "pid", "left"), duplicate_phones, ["phone"]
    )
    return joined.select(
        "pid", explode(true_condition_names(checks)).alias("problem"), "phone"
    )


def project_call_volume(
    cases: CaseTables, start_date: date, days: int = 7
) -> DataFrame:
    """Project listed and dialled patient counts per date, site and call type, assuming no case changes."""
    dates = [start_date + timedelta(days=offset) for offset in range(days)]
    return (
        flag_actual_calls(get_due_patients(cases, dates))
        .groupBy("date", "site", "call_type")
        .agg(count("*").alias("n_patients"), count_if("actual_call").alias("n_dialled"))
    )


def compute_eligibility_funnel(
    patients: DataFrame, assignments: DataFrame, run_date: date
) -> DataFrame:
    """Count patients per site by the call they are due on the run date, or by their first exclusion reason."""
    run_date_lit = lit(run_date)
    reason = (
        when(~holds(rules.is_active()), "not_active")
        .when(~holds(rules.is_outpatient()), "not_outpatient")
        .when(~holds(col("b_phoneconsent")), "no_consent")
        .when(col("phone").isNull(), "no_phone")
        .when(col("receivecalls").isNull(), "not_in_call_arm")
        .when(col("nvdate").isNull(), "no_visit_date")
        .when(rules.is_reminder_due(run_date_lit), "reminder")
        .when(rules.is_absentee_call_due(run_date_lit), "absentee")
        .when(
            datediff("nvdate", run_date_lit) < min(programme.ABSENTEE_DAY_OFFSETS),
            "lapsed",
        )
        .otherwise("not_due")
    )
    return (
        patients.join(assignments.filter("receivecalls").distinct(), "pid", "left")
        .groupBy(rules.site_prefix(col("site")).alias("site"), reason.alias("reason"))
        .agg(count("*").alias("n_patients"))
        .withColumn(
            "share",
            col("n_patients") / F.sum("n_patients").over(Window.partitionBy("site")),
        )
    )


def audit_phone_quality(patients: DataFrame) -> DataFrame:
    """Count patients by site and phone quality category, showing which raw numbers are undialable and why."""
    site = rules.site_prefix(col("site"))
    quality = rules.phone_quality(col("phone"))
    return patients.groupBy(site.alias("site"), quality.alias("quality")).agg(
        count("*").alias("n_patients"),
        count_if(rules.is_active()).alias("n_active"),
        count_distinct("phone").alias("n_phones"),
    )


def find_phone_collisions(patients: DataFrame) -> DataFrame:
    """Find phone numbers entered in multiple formats. Each can survive deduplication, and then all calls are rejected."""
    phone_variants = (
        patients.filter(col("phone").isNotNull())
        .groupBy("phone")
        .agg(count("*").alias("n"), count_if(rules.is_active()).alias("n_active"))
    )
    return (
        phone_variants.groupBy(rules.normalize_phone(col("phone")).alias("number"))
        .agg(
            count("*").alias("n_spellings"),
            F.sum("n").alias("n_patients"),
            F.sum("n_active").alias("n_active"),
            min_by("phone", struct(-col("n"), length("phone"))).alias("usual_spelling"),
        )
        .filter(col("n_spellings") > 1)
    )
