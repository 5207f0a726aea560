"""Patient and phone histories reconstructed from the ledger.

The ledger is always aggregated by day or week first, so the calendar bounds the size of every window partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    lag,
    lead,
    lit,
    min_by,
    product,
    row_number,
    struct,
    when,
)

from ringbook.functions.calendar import monday_of_week, week_of_date
from ringbook.functions.ledger import is_completed, has_end_status, is_missed_visit
from ringbook.operators.cohorts import get_latest_admission_weeks
from ringbook.operators.joins import lookup_join


def build_contact_history(calls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each patient's contact details, which the case table overwrites."""
    details = struct("phone", "phone_type", "language", "site")
    patient_window = Window.partitionBy("pid").orderBy("date")
    days_left = (
        count("*").over(Window.partitionBy("pid"))
        - row_number().over(patient_window)
        + 1
    )
    is_change = ~col("details").eqNullSafe(lag("details").over(patient_window))
    return (
        calls.groupBy("pid", "date")
        .agg(min_by(details, "uuid").alias("details"))
        .withColumns({"is_change": is_change, "days_left": days_left})
        .filter("is_change")
        .select(
            "pid",
            col("date").alias("valid_from"),
            lead("date").over(patient_window).alias("valid_to"),
            "details.*",
            (
                col("days_left") - lead("days_left", default=0).over(patient_window)
            ).alias("n_days"),
        )
    )


def get_previous_reached_week(calls: DataFrame) -> DataFrame:
    """For each ledger row, return the latest prior week in which its phone was reached, or -1 if none."""
    calls_with_week = calls.select(
        "uuid",
        "phone",
        week_of_date(col("date")).alias("week"),
        is_completed().alias("reached"),
    )
    prior_weeks_window = (
        Window.partitionBy("phone")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_weeks = (
        calls_with_week.groupBy("phone", "week")
        .agg(F.max(when(col("reached"), col("week"))).alias("reached_week"))
        .select(
            "phone",
            "week",
            F.max("reached_week").over(prior_weeks_window).alias("previous_week"),
        )
        .filter(col("previous_week").isNotNull())
    )
    joined = lookup_join(calls_with_week, previous_weeks, ["phone", "week"])
    return joined.select(
        "uuid", "week", coalesce("previous_week", lit(-1)).alias("previous_week")
    )


def find_unanswered_streaks(calls: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive call days on which a phone was dialled but not reached."""
    phone_window = Window.partitionBy("phone")
    return (
        calls.filter(col("actual_call") & has_end_status())
        .groupBy("phone", "date")
        .agg(bool_or(is_completed()).alias("reached"))
        .withColumn("streak", count_if("reached").over(phone_window.orderBy("date")))
        .withColumn("is_last", lead("date").over(phone_window.orderBy("date")).isNull())
        .filter(~col("reached"))
        .groupBy("phone", "streak")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("n_days"),
            bool_or("is_last").alias("ongoing"),
        )
        .filter(col("n_days") >= min_days)
        .drop("streak")
    )


def find_missed_visit_episodes(calls: DataFrame, patients: DataFrame) -> DataFrame:
    """Group consecutive weekly missed-visit calls into absence episodes, with the patient's current status."""
    patient_window = Window.partitionBy("pid").orderBy("date")
    is_episode_start = ~datediff("date", lag("date").over(patient_window)).eqNullSafe(7)
    return (
        calls.filter(is_missed_visit())
        .select("pid", "date")
        .distinct()
        .withColumns(
            {
                "is_first": is_episode_start,
                "is_last": lead("date").over(patient_window).isNull(),
            }
        )
        .withColumn("episode", count_if("is_first").over(patient_window).cast("int"))
        .groupBy("pid", "episode")
        .agg(
            date_sub(F.min("date"), 1).alias("missed_visit"),
            F.max("date").alias("last_call"),
            count("*").alias("n_weeks"),
            bool_or("is_last").alias("latest"),
        )
        .join(patients.select("pid", "status"), "pid", "left")
    )


def compute_enrollment_retention(enrollments: DataFrame, calls: DataFrame) -> DataFrame:
    """Count listed patients and those who missed visits, by admission cohort and weeks since admission."""
    admission_weeks = get_latest_admission_weeks(enrollments)
    patient_weeks = calls.groupBy(
        "pid", week_of_date(col("date")).cast("long").alias("week")
    ).agg(bool_or(is_missed_visit()).alias("missed"))
    weekly_counts = (
        patient_weeks.join(admission_weeks, "pid")
        .groupBy("enr_week", (col("week") - col("enr_week")).alias("weeks_since"))
        .agg(count("*").alias("n_listed"), count_if("missed").alias("n_missed"))
    )
    cohort_sizes = admission_weeks.groupBy("enr_week").agg(
        count("*").alias("n_enrolled")
    )
    return weekly_counts.join(cohort_sizes, "enr_week").select(
        "enr_week",
        "weeks_since",
        monday_of_week(col("enr_week")).alias("monday"),
        "n_enrolled",
        "n_listed",
        "n_missed",
        (col("n_listed") / col("n_enrolled")).alias("listed_share"),
    )


def estimate_time_to_missed_visit(calls: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier curves per site for the days from a patient's first reminder to first missed visit."""
    patients = calls.groupBy("pid").agg(
        F.min(struct("date", "uuid", "site")).alias("first"),
        F.min(when(is_missed_visit(), col("date"))).alias("first_miss"),
        F.max("date").alias("last_date"),
    )
    follow_up_days = datediff(coalesce("first_miss", "last_date"), "first.date")
    site_window = Window.partitionBy("site")
    survival = product(1 - col("n_missed") / col("n_at_risk")).over(
        site_window.orderBy("days")
    )
    return (
        patients.filter(~col("first_miss").eqNullSafe(col("first.date")))
        .groupBy(col("first.site").alias("site"), follow_up_days.alias("days"))
        .agg(count("*").alias("n_leaving"), count("first_miss").alias("n_missed"))
        .withColumn(
            "n_at_risk", F.sum("n_leaving").over(site_window.orderBy(desc("days")))
        )
        .select(
            "site",
            "days",
            "n_at_risk",
            "n_missed",
            (col("n_leaving") - col("n_missed")).alias("n_censored"),
            survival.alias("survival"),
        )
    )
