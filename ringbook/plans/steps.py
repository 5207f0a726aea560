"""Individual planning and message selection steps, each run over full tables to help debug a call's result."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, explode, lit, year

from ringbook.functions import calendar, cases, events, ledger, messages, text
from ringbook.operators import cohorts, planning, recording, routing
from ringbook.operators.sequences import asof_join_previous
from ringbook.plans.common import AUDIO_URL, RUN_DATE
from ringbook.reports.traffic import build_programme_calendar
from ringbook.sources.inputs import InputTables, read


def _read_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir)["patients"]


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir)["calls"]


def _count_value_mappings(
    rows: DataFrame, source_columns: list[str], mapping_expr: Column
) -> DataFrame:
    """Return each distinct combination of ``source_columns`` with its mapped value and row count."""
    counts = rows.groupBy(*source_columns).agg(count("*").alias("n_rows"))
    return counts.select(*source_columns, mapping_expr, "n_rows")


def active_in_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients who are expected at weekly visits."""
    return _read_patients(spark, data_dir).filter(cases.is_active_in_program())


def contactable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients whose carer consented to calls and provided a phone number."""
    return _read_patients(spark, data_dir).filter(cases.is_contactable())


def in_call_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients who were randomised to the call arm."""
    return cohorts.filter_call_arm(*read(spark, data_dir, "patients", "assignments"))


def reminder_due(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return patients due a reminder based on their visit date, regardless of eligibility."""
    return _read_patients(spark, data_dir).filter(cases.is_reminder_due(lit(run_date)))


def absentee_due(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return patients due a missed-visit call based on their visit date, regardless of eligibility."""
    return _read_patients(spark, data_dir).filter(
        cases.is_absentee_call_due(lit(run_date))
    )


def join_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each patient to the admission week of each of their admission forms."""
    return cohorts.join_enrollment(*read(spark, data_dir, "patients", "enrollments"))


def current_program_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission form with the current programme week and the number of weeks since admission."""
    enrollments, program_week = read(spark, data_dir, "enrollments", "program_week")
    with_current_week = enrollments.select(
        "pid", "enr_week", cohorts.current_week(program_week).alias("current_week")
    )
    return with_current_week.withColumn(
        "weeks_enrolled", col("current_week") - col("enr_week")
    )


def call_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the current week's reminder type for each admission form."""
    reminder_type = cases.reminder_type(col("weeks_enrolled"))
    return current_program_week(spark, data_dir).select(
        "pid", "enr_week", reminder_type.alias("call_type")
    )


def union_cohorts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the union of the reminder and absentee cohorts."""
    return cohorts.build_combined_cohort(InputTables(spark, data_dir), run_date)


def flag_actual_call(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return all patients due a call, flagging the one selected for dialling per raw phone number."""
    return planning.flag_actual_calls(
        planning.get_due_patients(InputTables(spark, data_dir), [run_date])
    )


def first_per_phone(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the patient selected for dialling for each raw phone number."""
    return (
        flag_actual_call(spark, data_dir, run_date)
        .filter("actual_call")
        .drop("actual_call")
    )


def not_yet_logged(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return patients who are due a call and have no ledger row for the run date."""
    inputs = InputTables(spark, data_dir)
    return planning.exclude_logged_patients(
        planning.get_due_patients(inputs, [run_date]), inputs["calls"], run_date
    )


def ledger_rows(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the ledger rows that the first run of the day would insert."""
    return planning.build_ledger_rows(
        planning.with_dialled_number(flag_actual_call(spark, data_dir, run_date))
    )


def call_id(spark: SparkSession, data_dir: str, run_date: date = RUN_DATE) -> DataFrame:
    """Return each patient's call ID for the run date."""
    return _read_patients(spark, data_dir).select(
        "pid", ledger.call_id(col("pid"), lit(run_date)).alias("uuid")
    )


def normalize_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's raw phone value and the normalised number to dial."""
    return _read_patients(spark, data_dir).select(
        "pid", "phone", cases.normalize_phone(col("phone")).alias("number")
    )


def site_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each site code to the site prefix stored in the ledger."""
    return _count_value_mappings(
        _read_patients(spark, data_dir),
        ["site"],
        cases.site_prefix(col("site")).alias("prefix"),
    )


def char_positions(spark: SparkSession, data_dir: str, char: str = "-") -> DataFrame:
    """Return every position of the separator ``char`` in each patient's site code."""
    matching_patients = _read_patients(spark, data_dir).filter(
        col("site").contains(char)
    )
    return matching_patients.select(
        "pid", explode(text.char_positions(col("site"), char)).alias("pos")
    )


def actual_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger rows flagged for dialling."""
    return _read_calls(spark, data_dir).filter("actual_call")


def retry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls that an afternoon run would retry, across all dates."""
    retries = _read_calls(spark, data_dir).filter(ledger.needs_retry())
    return retries.select(
        "uuid", "pid", "date", "phone", "language", "site", "call_type", "phone_type"
    )


def owner_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each phone type in the ledger to the recipient part of the audio key."""
    return _count_value_mappings(
        _read_calls(spark, data_dir),
        ["phone_type"],
        messages.audio_key_parts()["phone_type"].alias("part"),
    )


def language_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each language in the ledger to the language part of the audio key."""
    return _count_value_mappings(
        _read_calls(spark, data_dir),
        ["language"],
        messages.audio_key_parts()["language"].alias("part"),
    )


def site_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each site and language pair in the ledger to the site part of the audio key."""
    return _count_value_mappings(
        _read_calls(spark, data_dir),
        ["site", "language"],
        messages.audio_key_parts()["site"].alias("part"),
    )


def type_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each call type in the ledger to the message type part of the audio key."""
    return _count_value_mappings(
        _read_calls(spark, data_dir),
        ["call_type"],
        messages.audio_key_parts()["call_type"].alias("part"),
    )


def audio_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audio key of the intended recording for each ledger row."""
    return _read_calls(spark, data_dir).select(
        "uuid", messages.audio_key().alias("audio_key")
    )


def resolve_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the recording that would be played for each ledger row, after applying any fallback."""
    return routing.resolve_assets(
        audio_key(spark, data_dir), *read(spark, data_dir, "audio_files")
    )


def render_response(
    spark: SparkSession, data_dir: str, base_url: str = AUDIO_URL
) -> DataFrame:
    """Render the XML response for each call event."""
    callbacks, calls, audio_files = read(
        spark, data_dir, "callbacks", "calls", "audio_files"
    )
    reply = messages.render_reply(col("route"), col("played_key"), base_url)
    routed = routing.route_events(callbacks.distinct(), calls, audio_files)
    return routed.select("event_id", "route", reply.alias("reply"))


def answered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each session state found in end events to whether the call counts as answered."""
    end_events = InputTables(spark, data_dir)["callbacks"].filter(events.is_end())
    return _count_value_mappings(
        end_events,
        ["callSessionState"],
        events.answered(col("callSessionState")).alias("answer"),
    )


def record_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest end event's outcome, target slot and matching call count for each date and number."""
    updates = recording.outcome_writes(*read(spark, data_dir, "callbacks", "calls"))
    return updates.select(
        *ledger.CALL_KEY, "slot", "n_matches", f"{recording.OUTCOME}.*"
    ).drop("event_ts")


def program_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each call event to its programme week and that week's bounds, which are null outside the programme."""
    event_times = (
        InputTables(spark, data_dir)["callbacks"]
        .select("event_id", "event_ts")
        .distinct()
    )
    event_weeks = event_times.withColumn(
        "number", calendar.week_of_instant(col("event_ts"))
    )
    # The calendar has one row per programme week, so it is small enough to broadcast.
    weeks = broadcast(build_programme_calendar(spark).drop("monday"))
    return event_weeks.join(weeks, col("number") == col("week"), "left").drop("number")


def program_mondays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct admission week to the date of its clinic Monday."""
    monday = calendar.monday_of_week(col("enr_week"))
    return _count_value_mappings(
        InputTables(spark, data_dir)["enrollments"],
        ["enr_week"],
        monday.alias("monday"),
    )


def previous_below(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each patient and date on the call list, return the latest prior date with a missed-visit call."""
    calls = _read_calls(spark, data_dir)
    call_dates, missed_call_dates = (
        df.select("pid", "date").distinct()
        for df in (calls, calls.filter(ledger.is_missed_visit()))
    )
    matched = asof_join_previous(
        call_dates, missed_call_dates, ["pid"], "date", year("date"), "missed"
    )
    return matched.select("pid", "date", col("missed.date").alias("last_missed_call"))
