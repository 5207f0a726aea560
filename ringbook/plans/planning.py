"""Call planning queries: cohorts, the daily plan and related data quality checks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringbook.operators import cohorts, planning
from ringbook.plans.common import RUN_DATE
from ringbook.reports import planning as reports
from ringbook.sources.inputs import InputTables, read
from ringbook.staging import checkpoint


def reminder_cohort(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return patients to remind of tomorrow's visit, with the message for their week in the programme."""
    return cohorts.build_reminder_cohort(InputTables(spark, data_dir), run_date)


def absentee_cohort(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return patients who missed a visit yesterday, or on the same weekday in the preceding three weeks."""
    return cohorts.build_absentee_cohort(InputTables(spark, data_dir), run_date)


def morning_plan(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Plan the run date's calls for both cohorts, with one actual call per phone and no patient logged twice."""
    inputs = InputTables(spark, data_dir)
    return planning.plan_day(inputs, inputs["calls"], run_date)


def plan_one_call_per_number(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Deduplicate the morning plan's calls by normalised number and flag rows where ``actual_call`` changes."""
    plan = morning_plan(spark, data_dir, run_date).withColumn(
        "as_typed", col("actual_call")
    )
    reflagged_plan = planning.reflag_by_dialled_number(
        plan, InputTables(spark, data_dir)["calls"], run_date
    )
    flag_changed = col("actual_call") != col("as_typed")
    return reflagged_plan.select(
        "pid", "phone", "call_type", "actual_call", flag_changed.alias("differs")
    )


def morning_preflight(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find planned patients whose data would fail the ledger write or cause their call to be rejected."""
    enrollments, calls = read(spark, data_dir, "enrollments", "calls")
    plan = checkpoint(morning_plan(spark, data_dir, run_date).drop("uuid"))
    return reports.run_preflight_checks(
        plan, enrollments, calls.filter(col("date") == run_date)
    )


def week_ahead_plan(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Project seven days of call volume by site and message, for airtime and staff planning."""
    return reports.project_call_volume(InputTables(spark, data_dir), run_date)


def eligibility_funnel(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarise per site why patients are or are not eligible for a call on the run date."""
    return reports.compute_eligibility_funnel(
        *read(spark, data_dir, "patients", "assignments"), run_date
    )


def phone_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per site, the raw phone values that do not normalise to a dialable number."""
    return reports.audit_phone_quality(*read(spark, data_dir, "patients"))


def phone_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numbers entered in multiple formats, which are dialled more than once and then rejected as ambiguous."""
    return reports.find_phone_collisions(*read(spark, data_dir, "patients"))
