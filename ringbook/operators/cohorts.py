"""Build cohorts of patients who are due a call."""

from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from ringbook import programme
from ringbook.functions.cases import (
    is_absentee_call_due,
    is_active_in_program,
    is_contactable,
    is_reminder_due,
    reminder_type,
    site_prefix,
)
from ringbook.operators.joins import lookup_join


class CaseTables(Protocol):
    """Access to the case system's tables by name, backed by a dict or an input directory.

    The tables are ``patients`` (one row per ``pid``), ``enrollments``, ``assignments`` and ``program_week``.
    """

    def __getitem__(self, name: str, /) -> DataFrame: ...


def current_week(program_week: DataFrame) -> Column:
    """Return the programme week as a scalar subquery, which is null for an empty table and fails on multiple rows."""
    return program_week.select("current_week").scalar()


def filter_call_arm(patients: DataFrame, assignments: DataFrame) -> DataFrame:
    """Keep patients with at least one assignment to the call arm."""
    return patients.join(
        assignments.filter("receivecalls").select("pid").distinct(), "pid", "left_semi"
    )


def get_trial_arms(assignments: DataFrame) -> DataFrame:
    """Return each randomised patient's ``arm``. Conflicts resolve to the call arm, as in ``filter_call_arm``."""
    return (
        assignments.dropna()
        .groupBy("pid")
        .agg(
            when(bool_or("receivecalls"), "calls").otherwise("control").alias("arm"),
            (bool_or("receivecalls") != bool_and("receivecalls")).alias("both_arms"),
        )
    )


def get_latest_admission_weeks(enrollments: DataFrame) -> DataFrame:
    """Return each patient's latest admission week."""
    valid_enrollments = enrollments.dropna(subset=["pid", "enr_week"])
    return valid_enrollments.groupBy("pid").agg(F.max("enr_week").alias("enr_week"))


def get_eligible_patients(cases: CaseTables) -> DataFrame:
    """Return the active, contactable patients in the call arm."""
    return filter_call_arm(
        cases["patients"].filter(is_active_in_program() & is_contactable()),
        cases["assignments"],
    )


def join_enrollment(patients: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Add ``enr_week``, returning one row per patient and admission form. Patients without a form keep one row.

    This is a left join, written as an inner join plus an anti join because Spark cannot split a skewed
    partition on the right side of a left join.
    """
    forms = enrollments.select("pid", "enr_week")
    without_form = patients.join(forms.select("pid").distinct(), "pid", "left_anti")
    joined = lookup_join(forms, patients, ["pid"], "inner").unionByName(
        without_form, allowMissingColumns=True
    )
    return joined.select(*patients.columns, "enr_week")


def build_reminder_cohort(cases: CaseTables, run_date: date) -> DataFrame:
    """Return patients to remind of tomorrow's visit, one row per admission form, with the call type for their week."""
    call_type = reminder_type(current_week(cases["program_week"]) - col("enr_week"))
    return _build_cohort(cases, is_reminder_due(lit(run_date)), call_type)


def build_absentee_cohort(cases: CaseTables, run_date: date) -> DataFrame:
    """Return patients to call about a missed visit, one row per admission form."""
    return _build_cohort(
        cases, is_absentee_call_due(lit(run_date)), lit(programme.MISSED_VISIT)
    )


def build_combined_cohort(cases: CaseTables, run_date: date) -> DataFrame:
    """Return the reminder and absentee cohorts together. Their visit dates are disjoint, so one scan is enough."""
    run_date_col = lit(run_date)
    reminder = reminder_type(current_week(cases["program_week"]) - col("enr_week"))
    call_type = when(
        is_absentee_call_due(run_date_col), programme.MISSED_VISIT
    ).otherwise(reminder)
    return _build_cohort(
        cases,
        is_reminder_due(run_date_col) | is_absentee_call_due(run_date_col),
        call_type,
    )


def _build_cohort(cases: CaseTables, is_due: Column, call_type: Column) -> DataFrame:
    return join_enrollment(
        get_eligible_patients(cases).filter(is_due), cases["enrollments"]
    ).select(
        "pid",
        "phone",
        "langpref",
        site_prefix(col("site")).alias("site"),
        call_type.alias("call_type"),
        "phoneowner",
    )
