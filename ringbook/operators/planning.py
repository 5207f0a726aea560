"""Build a day's new ledger rows from the case tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from ringbook import programme, schemas
from ringbook.functions.cases import (
    is_absentee_call_due,
    normalize_phone,
    is_reminder_due,
    reminder_type,
    site_prefix,
)
from ringbook.functions.ledger import CALL_KEY, call_id
from ringbook.functions.logic import any_of
from ringbook.operators.cohorts import CaseTables, current_week, get_eligible_patients
from ringbook.operators.joins import lookup_join
from ringbook.operators.sequences import flag_first


def get_due_patients(cases: CaseTables, dates: Sequence[date]) -> DataFrame:
    """Return one row per date and patient due a call on that date. Phone numbers are not yet normalised.

    A patient with multiple admission forms gets the earliest applicable reminder.
    """
    weeks_enrolled = current_week(cases["program_week"]) - col("enr_week")
    reminders = (
        cases["enrollments"]
        .select("pid", reminder_type(weeks_enrolled).alias("reminder"))
        .filter(col("reminder") != programme.LATER_WEEKS)
        .groupBy("pid")
        .agg(F.min("reminder").alias("reminder"))
    )
    date_literals = [lit(value) for value in dates]
    date_col = col("date")
    reminder = coalesce("reminder", lit(programme.LATER_WEEKS))
    return (
        get_eligible_patients(cases)
        .filter(
            any_of(
                is_reminder_due(literal) | is_absentee_call_due(literal)
                for literal in date_literals
            )
        )
        .join(reminders, "pid", "left")
        .withColumn("date", explode(array(*date_literals)))
        .filter(is_reminder_due(date_col) | is_absentee_call_due(date_col))
        .select(
            "pid",
            "date",
            when(is_absentee_call_due(date_col), programme.MISSED_VISIT)
            .otherwise(reminder)
            .alias("call_type"),
            site_prefix(col("site")).alias("site"),
            col("langpref").alias("language"),
            "phone",
            col("phoneowner").alias("phone_type"),
        )
    )


def flag_actual_calls(due_patients: DataFrame) -> DataFrame:
    """Set ``actual_call`` for the highest-priority patient per date and phone.

    Missed visits rank before reminders, and earlier reminders before later ones, which matches the sort
    order of ``call_type``. The lowest ``pid`` breaks ties.
    """
    return flag_first(due_patients, CALL_KEY, ["call_type", "pid"], "actual_call")


def exclude_logged_patients(
    due_patients: DataFrame, calls: DataFrame, run_date: date
) -> DataFrame:
    """Drop patients who already have a ledger row on the run date."""
    logged_pids = calls.filter(col("date") == run_date).select("pid").distinct()
    return due_patients.join(logged_pids, "pid", "left_anti")


def with_dialled_number(due_patients: DataFrame) -> DataFrame:
    """Normalise ``phone`` to the number to dial."""
    return due_patients.withColumn("phone", normalize_phone(col("phone")))


def build_ledger_rows(planned_calls: DataFrame) -> DataFrame:
    """Build the required ledger columns for newly planned calls."""
    defaults = {
        "uuid": call_id(col("pid"), col("date")),
        "morning_answer": lit(False),
        "curr_call": lit(programme.MORNING),
    }
    return planned_calls.withColumns(defaults).select(*schemas.LEDGER_REQUIRED_COLUMNS)


def plan_day(cases: CaseTables, calls: DataFrame, run_date: date) -> DataFrame:
    """Return the run date's planned calls that are not yet in the ledger.

    ``actual_call`` is assigned on raw phone values, before already logged patients are excluded. Two formats of
    the same number are therefore both dialled, as is a sibling who outranks a call logged by an earlier run.
    """
    flagged = flag_actual_calls(get_due_patients(cases, [run_date]))
    return build_ledger_rows(
        with_dialled_number(exclude_logged_patients(flagged, calls, run_date))
    )


def reflag_by_dialled_number(
    plan: DataFrame, calls: DataFrame, run_date: date
) -> DataFrame:
    """Recompute ``actual_call`` on normalised numbers so that no number is dialled twice on the run date."""
    dialled_calls = calls.filter((col("date") == run_date) & col("actual_call"))
    dialled_phones = (
        dialled_calls.select("phone").distinct().withColumn("_taken", lit(True))
    )
    return (
        lookup_join(flag_actual_calls(plan), dialled_phones, ["phone"])
        .withColumn("actual_call", col("actual_call") & col("_taken").isNull())
        .select(plan.columns)
    )
