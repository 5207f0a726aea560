"""Ledger reports: daily operations, patient and phone histories, and the shared-phone graph."""

from pyspark.sql import DataFrame, SparkSession

from ringbook.reports import history, network, operations, sketches
from ringbook.sources.inputs import read
from ringbook.sources.store import Store


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of logged patients and of calls still pending in each run."""
    return operations.run_counts(*read(spark, data_dir, "calls", "runs"))


def call_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the ledger's actual calls to one row per attempt, then save and return the table."""
    return Store.scratch(spark).save(
        "call_attempts",
        operations.unpivot_call_attempts(*read(spark, data_dir, "calls")),
    )


def daily_call_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily call funnel per site: logged, dialled, accepted, answered and completed."""
    return operations.compute_daily_funnel(*read(spark, data_dir, "calls"))


def weekly_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate patients reached and airtime used by week, site and message, with subtotals."""
    return operations.compute_weekly_reach(*read(spark, data_dir, "calls"))


def retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often afternoon retries succeed for each type of morning failure."""
    return operations.compute_retry_yield(*read(spark, data_dir, "calls"))


def audio_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every possible message, whether its recording exists and how many calls require it."""
    return operations.compute_audio_coverage(
        *read(spark, data_dir, "calls", "audio_files")
    )


def shared_phone_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match patients who were logged but not dialled to the call on their shared phone and its outcome."""
    return operations.compute_shared_phone_reach(*read(spark, data_dir, "calls"))


def ledger_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger rows that violate invariants the jobs assume but the table does not enforce."""
    return operations.audit_ledger_consistency(*read(spark, data_dir, "calls"))


def reminder_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare missed-visit rates after successful and unsuccessful reminder calls."""
    return operations.compute_reminder_attendance(*read(spark, data_dir, "calls"))


def contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the version history of each patient's phone, language and site."""
    return Store.scratch(spark).save(
        "contact_history",
        history.build_contact_history(*read(spark, data_dir, "calls")),
    )


def previous_reached_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ledger row, return the latest prior week with a completed call to its phone."""
    return history.get_previous_reached_week(*read(spark, data_dir, "calls"))


def unanswered_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phones that failed on three or more consecutive call days, so staff can ask for a better number."""
    return history.find_unanswered_streaks(*read(spark, data_dir, "calls"))


def missed_visit_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missed-visit episodes with each patient's current status."""
    return history.find_missed_visit_episodes(
        *read(spark, data_dir, "calls", "patients")
    )


def enrollment_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention on the call list for each admission-week cohort."""
    return history.compute_enrollment_retention(
        *read(spark, data_dir, "enrollments", "calls")
    )


def time_to_missed_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves per site for the time from the first reminder to the first missed visit."""
    return history.estimate_time_to_missed_visit(*read(spark, data_dir, "calls"))


def phone_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patients by shared phones and identify potential spillover from the call arm to controls."""
    return network.find_phone_sharing_groups(
        *read(spark, data_dir, "patients", "calls", "assignments")
    )


def relay_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """For active patients never reached, find the nearest reached patient whose carer could relay a message."""
    return network.compute_relay_hops(*read(spark, data_dir, "patients", "calls"))


def rolling_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients and phones listed over a rolling four-week window, per site and day."""
    return sketches.estimate_rolling_reach(*read(spark, data_dir, "calls"))


def duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of listening duration for each message."""
    return sketches.estimate_duration_quantiles(*read(spark, data_dir, "calls"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of completed calls for spot checks, stratified by site and language."""
    return operations.sample_calls_for_audit(*read(spark, data_dir, "calls"))
