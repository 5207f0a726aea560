"""Edge-case tests for each report, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from hashlib import sha256

import pytest

from ringbook.operators.replay import aggregate_logged_activity
from ringbook.reports import history, operations, planning, provider, traffic
from tests.support import (
    DAY,
    at,
    make_call,
    make_connect_event,
    days,
    end,
    make_df,
    collect_by_key,
    make_patient,
    make_response_body,
    make_response,
    make_row,
)

ONE_MICROSECOND = timedelta(microseconds=1)
DONE = {"morning_endstatus": "Completed"}
FAILED = {"morning_endstatus": "Busy"}


@pytest.fixture
def table(spark):
    return lambda name, *rows: make_df(spark, name, rows)


@pytest.fixture
def calls(table):
    return partial(table, "calls")


@pytest.fixture
def events(table):
    return partial(table, "callbacks")


@pytest.fixture
def run(table):
    return table("runs", {"date": DAY, "cutover_ts": at("13:00")})


def collect_sorted_rows(df, *columns):
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def test_session_closes_only_if_next_event_is_an_end_within_two_hours(events):
    events_df = events(
        *(
            make_connect_event(1, at("08:00"), "in time"),
            end(2, at("10:00"), "Busy", "in time"),
        ),
        *(
            make_connect_event(3, at("08:00"), "too late"),
            end(4, at("10:00") + ONE_MICROSECOND, "Busy", "too late"),
        ),
        *(
            make_connect_event(5, at("08:00"), "twice"),
            make_connect_event(6, at("08:01"), "twice"),
            end(7, at("08:01"), None, "twice"),
        ),
    )
    assert collect_by_key(
        traffic.build_call_sessions(events_df.union(events_df)),
        "start_event_id",
        "end_event_id",
        "elapsed_ms",
    ) == {
        1: (2, 7_200_000),
        3: (None, None),
        5: (None, None),
        6: (7, 0),
    }


def test_straddling_calls_are_start_exclusive_and_end_inclusive(events, run):
    spans = [
        ("12:59", "13:00"),
        ("13:00", "13:01"),
        ("22:59", "23:00"),
        ("23:00", "23:01"),
    ]
    event_rows = [
        make_connect_event(i, at(start), str(i)) for i, (start, _) in enumerate(spans)
    ]
    event_rows += [
        end(10 + i, at(stop), "Busy", str(i)) for i, (_, stop) in enumerate(spans)
    ]
    assert collect_by_key(
        traffic.find_straddling_calls(events(*event_rows), run),
        "start_event_id",
        "boundary",
    ) == {
        0: "cutover",
        2: "midnight",
    }


def test_inbound_call_matches_call_that_ended_strictly_earlier_within_one_day(events):
    timestamps = [
        at("09:00"),
        at("09:00", days(1)),
        at("09:00", days(1)) + ONE_MICROSECOND,
    ]
    events_df = events(
        end(9, at("09:00"), "Busy"),
        *(
            make_connect_event(i, ts, direction="inbound")
            for i, ts in enumerate(timestamps)
        ),
    )
    actual = collect_by_key(
        traffic.returned_calls(events_df), "event_id", "cause_event_id", "wait_seconds"
    )
    assert actual == {0: (None, None), 1: (9, 86_400), 2: (None, None)}


def test_only_later_inbound_end_event_overwrites_outcome(events, calls):
    events_df = events(
        *(
            end(1, at("09:00"), "NotAnswered", "a"),
            end(2, at("09:00"), None, "a", direction="inbound"),
        ),
        *(
            end(4, at("09:00"), "Busy", "b"),
            end(3, at("09:00"), "Busy", "b", direction="inbound"),
        ),
    )
    result_df = traffic.find_overwritten_outcomes(
        events_df, calls(make_call("a", "a"), make_call("b", "b"))
    )
    assert collect_sorted_rows(result_df) == [
        (DAY, "a", 2, None, 1, "NotAnswered", True)
    ]


def test_answers_are_counted_by_local_hour_for_phones_with_one_call(events, calls):
    outcomes = [
        ("Completed", at("09:00") - ONE_MICROSECOND),
        ("Completed", at("09:00")),
        ("NotAnswered", at("09:59")),
    ]
    events_df = events(
        *(end(i, ts, status, "a") for i, (status, ts) in enumerate(outcomes)),
        end(9, at("09:00"), "Busy", "b"),
    )
    result_df = traffic.compute_answers_by_hour(
        events_df, calls(make_call("a", "a"), make_call("b", "b"), make_call("c", "b"))
    )
    assert collect_sorted_rows(result_df) == [
        (1, 10, "own", 2, 1, 1, 0.5),
        (1, 9, "own", 1, 0, 1, 1.0),
    ]


def test_weekly_traffic_week_end_is_inclusive(events):
    week_end = datetime(2024, 1, 14, 22, 59, 59)
    events_df = events(
        make_connect_event(1, week_end),
        make_connect_event(1, week_end),
        make_connect_event(2, week_end + ONE_MICROSECOND),
        make_connect_event(3, week_end + ONE_MICROSECOND, None),
    )
    counts_by_week = collect_by_key(
        traffic.compute_weekly_traffic(events_df), "week", "n_events", "n_callers"
    )
    assert counts_by_week == dict.fromkeys(range(1, 60), (0, 0)) | {
        33: (1, 1),
        34: (2, 1),
    }


def test_ack_mismatches_detect_all_four_issue_types(table):
    entries = [
        ("ok", "Queued"),
        ("extra", "Queued"),
        ("torn", "Queued"),
        ("torn", "Refused"),
        ("twice", "Queued"),
    ]
    responses_df = table(
        "responses",
        make_response(
            1, ["ok", "lost", "torn", "twice", "twice"], make_response_body(*entries)
        ),
        make_response(2, ["x"]),
    )
    assert collect_by_key(
        provider.find_ack_mismatches(responses_df),
        "phone",
        "n_sent",
        "n_entries",
        "issue",
    ) == {
        "lost": (1, 0, "no_entry"),
        "extra": (0, 1, "not_sent"),
        "torn": (1, 2, "conflicting"),
        "twice": (2, 1, "count_differs"),
    }


def test_outage_requires_majority_of_failed_batches_and_can_span_midnight(table):
    batches = [
        (at("23:40"), None),
        (at("23:49"), make_response_body()),
        (at("23:50"), None),
        (at("00:00", days(1)), None),
    ]
    batches += [(at("00:20", days(1)), None)]
    responses_df = table(
        "responses",
        *(
            make_response(i, ["a", "b"], body, sent_ts=ts)
            for i, (ts, body) in enumerate(batches)
        ),
    )
    assert collect_by_key(
        provider.find_outages(responses_df),
        "start_ts",
        "end_ts",
        "n_batches",
        "n_failed",
        "n_numbers",
    ) == {
        at("23:50"): (at("00:10", days(1)), 2, 2, 4),
        at("00:20", days(1)): (at("00:30", days(1)), 1, 1, 2),
    }


def test_queued_call_without_outcome_is_listed_with_same_day_end_events(calls, events):
    ledger_df = calls(
        make_call("open", morning_at_queued=True, afternoon_at_queued=False),
        make_call(
            "retry",
            "b",
            morning_at_queued=True,
            morning_endtime=at("09:00"),
            afternoon_at_queued=True,
        ),
    )
    events_df = events(
        end(1, at("09:00"), None), end(1, at("09:00"), None), end(2, at("23:00"), None)
    )
    actual = collect_by_key(
        provider.find_queued_without_outcome(ledger_df, events_df),
        "uuid",
        "slot",
        "n_pending",
        "last_pending_ts",
    )
    assert actual == {
        "open": ("morning", 1, at("09:00")),
        "retry": ("afternoon", 0, None),
    }


def test_dial_delay_is_measured_from_first_request_in_slot(table, events):
    responses_df = table(
        "responses",
        make_response(1, ["a", "b"]),
        make_response(2, ["a"], slot="afternoon", sent_ts=at("13:00")),
    )
    events_df = events(
        *(
            make_connect_event(i, at(time), "a")
            for i, time in enumerate(["06:59", "07:01", "07:05", "13:00"])
        )
    )
    assert collect_sorted_rows(
        provider.compute_dial_delays(responses_df, events_df)
    ) == [
        (DAY, "afternoon", 1, 1, 0.0, 0),
        (DAY, "morning", 2, 1, 60.0, 60),
    ]


def test_contact_history_adds_version_when_patient_reverts_to_old_phone(calls):
    ledger_df = calls(
        *(
            make_call(str(i), phone, pid="P", date=days(i))
            for i, phone in enumerate("aaba")
        ),
        make_call("z", "z", pid="P"),
    )
    assert collect_by_key(
        history.build_contact_history(ledger_df),
        "valid_from",
        "valid_to",
        "phone",
        "n_days",
    ) == {
        DAY: (days(2), "a", 2),
        days(2): (days(3), "b", 1),
        days(3): (None, "a", 1),
    }


def test_previous_reached_week_is_strictly_earlier(calls):
    ledger_df = calls(
        make_call("a", date=days(-1), **DONE),
        make_call("b", **DONE),
        make_call("c", date=days(6)),
        make_call("d", date=days(7)),
    )
    actual = collect_by_key(
        history.get_previous_reached_week(ledger_df), "uuid", "week", "previous_week"
    )
    assert actual == {"a": (33, -1), "b": (34, 33), "c": (34, 33), "d": (35, 34)}


def test_unanswered_streak_requires_three_consecutive_attempted_days(calls):
    outcomes = [FAILED, FAILED, DONE, FAILED, {}, FAILED, FAILED]
    ledger_df = calls(
        *(
            make_call(str(i), "a", date=days(i), **outcome)
            for i, outcome in enumerate(outcomes)
        )
    )
    assert collect_sorted_rows(history.find_unanswered_streaks(ledger_df)) == [
        ("a", days(3), days(6), 3, True)
    ]


def test_missed_visit_episode_continues_only_after_exactly_seven_days(calls, table):
    ledger_df = calls(
        *(
            make_call(str(offset), pid="P", date=days(offset), call_type="drop")
            for offset in (0, 7, 15)
        )
    )
    result_df = history.find_missed_visit_episodes(
        ledger_df, table("patients", make_patient("P"))
    )
    assert collect_sorted_rows(result_df) == [
        ("P", 1, days(-1), days(7), 2, False, "active"),
        ("P", 2, days(14), days(15), 1, True, "active"),
    ]


def test_cohort_retention_counts_distinct_patients(calls, table):
    enrollments_df = table(
        "enrollments", *(make_row("enrollments", pid=pid, enr_week=33) for pid in "AAB")
    )
    ledger_df = calls(
        make_call("1", pid="A"),
        make_call("2", pid="A", call_type="drop"),
        make_call("3", pid="unknown"),
    )
    assert collect_sorted_rows(
        history.compute_enrollment_retention(enrollments_df, ledger_df)
    ) == [(33, 1, date(2024, 1, 8), 2, 1, 1, 0.5)]


def test_censored_patient_is_still_at_risk_on_censoring_day(calls):
    visits = {
        "A": {0: "wk1", 2: "drop"},
        "B": {0: "wk1", 2: "wk2"},
        "C": {0: "wk1", 9: "drop"},
        "D": {0: "wk1", 9: "wk2"},
    }
    rows = [
        make_call(f"{pid}{offset}", pid=pid, date=days(offset), call_type=call_type)
        for pid in visits
        for offset, call_type in visits[pid].items()
    ]
    result_df = history.estimate_time_to_missed_visit(
        calls(*rows, make_call("never reminded", call_type="drop"))
    )
    assert collect_sorted_rows(result_df) == [
        ("kuri", 2, 4, 1, 1, 0.75),
        ("kuri", 9, 2, 1, 1, 0.375),
    ]


def test_preflight_checks_report_each_issue_for_planned_patients(calls, table):
    plan_df = calls(
        make_call("1", "a", site=None),
        make_call("2", "b"),
        make_call("3", "b", actual_call=False),
        make_call("4", "c"),
    )
    enrollments_df = table(
        "enrollments", *(make_row("enrollments", pid=pid) for pid in ("P1", "P4", "P4"))
    )
    result_df = planning.run_preflight_checks(
        plan_df,
        enrollments_df,
        calls(make_call("old", "b"), make_call("idle", "c", actual_call=False)),
    )
    assert collect_sorted_rows(result_df) == [
        ("P1", "null_site", "a"),
        ("P2", "phone_clash", "b"),
        ("P4", "several_enrolments", "c"),
    ]


def test_call_volume_projection_covers_seven_days_and_deduplicates_shared_phones(table):
    inputs = {
        "patients": table(
            "patients",
            make_patient("A", gap=1),
            make_patient("B", gap=1),
            make_patient("C", gap=7),
            make_patient("D", gap=8),
        ),
        "assignments": table(
            "assignments", *({"pid": pid, "receivecalls": True} for pid in "ABCD")
        ),
        "enrollments": table("enrollments"),
        "program_week": table("program_week"),
    }
    actual = collect_by_key(
        planning.project_call_volume(inputs, DAY),
        "date",
        "call_type",
        "n_patients",
        "n_dialled",
    )
    assert actual == {
        DAY: ("wk4", 2, 1),
        days(2): ("drop", 2, 1),
        days(6): ("wk4", 1, 1),
    }


def test_patient_lapses_the_day_after_last_missed_visit_call(table):
    patients = [
        make_patient("A", gap=-22),
        make_patient("B", gap=-23),
        make_patient("C", gap=-21),
        make_patient("D", gap=-20),
    ]
    patients += [
        make_patient("E", None, b_phoneconsent=None),
        make_patient("F", None),
        make_patient("G"),
        make_patient("H"),
    ]
    assignments_df = table(
        "assignments", *({"pid": pid, "receivecalls": pid < "G"} for pid in "AABCDEFG")
    )
    actual = collect_by_key(
        planning.compute_eligibility_funnel(
            table("patients", *patients), assignments_df, DAY
        ),
        "reason",
        "share",
    )
    single_patient_reasons = [
        "absentee",
        "lapsed",
        "not_due",
        "reminder",
        "no_consent",
        "no_phone",
    ]
    assert actual == dict.fromkeys(single_patient_reasons, 0.125) | {
        "not_in_call_arm": 0.25
    }


def test_raw_phones_are_classified_by_quality_and_checked_for_collisions(table):
    raw_phones = ["099", "099", "0099", "99", "99", "00", "0234", "9 9", None]
    patients_df = table(
        "patients",
        *(
            make_patient(str(i), phone, status="active" if i else None)
            for i, phone in enumerate(raw_phones)
        ),
    )
    assert collect_by_key(
        planning.audit_phone_quality(patients_df),
        "quality",
        "n_patients",
        "n_active",
        "n_phones",
    ) == {
        "ok": (5, 4, 3),
        "missing": (1, 1, 0),
    } | dict.fromkeys(
        ["empty", "already_prefixed", "not_digits"], (1, 1, 1)
    )
    assert collect_sorted_rows(planning.find_phone_collisions(patients_df)) == [
        ("+23499", 3, 5, 4, "99")
    ]


@pytest.fixture
def day(calls):
    """Build a one-day ledger: a completed call, an undialled row on the same phone, a completed retry and a pending retry."""
    retry_fields = {
        "curr_call": "afternoon",
        "afternoon_at_queued": True,
        "afternoon_endstatus": "Completed",
    }
    retry_fields |= {
        "afternoon_answer": True,
        "afternoon_duration": Decimal(20),
        "afternoon_audio_file_existed": False,
    }
    morning_fields = {
        "morning_at_queued": True,
        "morning_answer": True,
        "morning_endtime": at("09:00"),
    }
    return calls(
        make_call(
            "done",
            "a",
            pid="A",
            morning_duration=Decimal("10.5"),
            note="",
            **morning_fields,
            **DONE,
        ),
        make_call("sibling", "a", pid="B", actual_call=False, call_type="drop"),
        make_call(
            "retried",
            "c",
            pid="C",
            morning_at_queued=False,
            morning_duration=Decimal(-1),
            language="other",
            **retry_fields,
        ),
        make_call("open", "d", pid="C", curr_call="afternoon", call_type="wk2"),
    )


def test_control_totals_and_run_counts(day, table):
    assert collect_sorted_rows(operations.compute_control_totals(day)) == [
        (DAY, 4, 3, 3, 1, Decimal("29.5"), at("09:00"))
    ]
    runs_df = table("runs", {"date": days(1), "cutover_ts": at("13:00", days(1))})
    assert collect_sorted_rows(operations.run_counts(day, runs_df)) == [
        (DAY, 4, 3, 1, 1, 1, False),
        (days(1), 0, 0, 0, 0, 0, True),
    ]


def test_attempts_and_daily_funnel_count_only_actual_calls(day):
    assert collect_sorted_rows(
        operations.unpivot_call_attempts(day), "uuid", "slot", "queued"
    ) == [
        ("done", "morning", True),
        ("open", "afternoon", None),
        ("open", "morning", None),
        ("retried", "afternoon", True),
        ("retried", "morning", False),
    ]
    assert collect_sorted_rows(operations.compute_daily_funnel(day)) == [
        (DAY, "kuri", 4, 3, 2, 2, 2, 2, 1, 2 / 3)
    ]


def test_weekly_reach_subtotals_count_distinct_patients_and_ignore_negative_durations(
    day,
):
    result_df = operations.compute_weekly_reach(day)
    assert collect_sorted_rows(
        result_df,
        "level",
        "call_type",
        "n_calls",
        "n_patients",
        "n_phones",
        "n_reached",
        "seconds",
    ) == [
        *((level, None, 3, 2, 3, 2, Decimal("30.5")) for level in range(3)),
        (3, "wk1", 2, 2, 2, 2, Decimal("30.5")),
        (3, "wk2", 1, 1, 1, 0, 0),
    ]


def test_retry_yield_counts_only_acknowledged_retries(day):
    assert collect_sorted_rows(operations.compute_retry_yield(day)) == [
        ("not_queued", "own", 1, 1, 1, 1.0, 20.0)
    ]


def test_audio_coverage_lists_every_audio_key_with_call_counts(day, table):
    audio_files_df = table(
        "audio_files", {"file_name": "own_hausa_kuri_wk2.wav", "size_bytes": 0}
    )
    actual = collect_by_key(
        operations.compute_audio_coverage(day, audio_files_df),
        "audio_key",
        "existed",
        "n_calls",
        "n_defaulted",
    )
    assert (actual.pop("own_hausa_kuri_wk1"), actual.pop("own_hausa_kuri_wk2")) == (
        (False, 2, 1),
        (True, 1, 0),
    )
    assert list(actual.values()) == [(False, 0, 0)] * 78


def test_undialled_patient_is_reached_through_call_to_shared_phone(day, calls):
    result_df = operations.compute_shared_phone_reach(
        day.union(calls(make_call("alone", "z", actual_call=False)))
    )
    assert collect_sorted_rows(result_df) == [
        ("alone", "Palone", 0, None, None, False),
        ("sibling", "B", 1, "done", False, True),
    ]


def test_ledger_audit_reports_each_rule_violation(day, calls):
    invalid_df = calls(
        make_call("1", "d", curr_call="evening", morning_answer=True),
        make_call("2", "z", actual_call=False, curr_call="afternoon", call_type="wk5"),
    )
    assert collect_sorted_rows(
        operations.audit_ledger_consistency(day.union(invalid_df)), "uuid", "rule"
    ) == [
        *(("1", rule) for rule in ("answer_mismatch", "dialled_twice", "unknown_slot")),
        *(("2", rule) for rule in ("needless_retry", "never_dialled", "unknown_type")),
        *(("open", rule) for rule in ("dialled_twice", "logged_twice")),
        ("retried", "logged_twice"),
    ]


def test_ledger_drift_distinguishes_filled_from_overwritten_values(
    calls, events, table
):
    ledger_df = calls(make_call("a", "a", morning_at_queued=False))
    empty_runs_df = table("runs")
    responses_df = table(
        "responses", make_response(1, ["a"], make_response_body(("a", "Queued")))
    )
    activity = aggregate_logged_activity(
        ledger_df, responses_df, events(), empty_runs_df, table("audio_files")
    )
    actual = collect_by_key(
        operations.compute_ledger_drift(ledger_df, activity, empty_runs_df),
        "column_name",
        "n_filled",
        "n_overwritten",
    )
    assert actual == {"morning_at_queued": (0, 1), "morning_at_queue_status": (1, 0)}


def test_attendance_detects_missed_visit_two_days_after_reminder_and_skips_recent_reminders(
    calls,
):
    ledger_df = calls(
        *(
            make_call("1", "a", pid="A", **DONE),
            make_call("2", "a", pid="A", date=days(2), call_type="drop"),
        ),
        *(
            make_call("3", "b", pid="B", **FAILED),
            make_call("4", "b", pid="B", date=days(3), call_type="drop"),
        ),
        make_call("too recent", "c", date=days(1)),
    )
    assert collect_sorted_rows(operations.compute_reminder_attendance(ledger_df)) == [
        ("wk1", "completed", 1, 1, 1.0),
        ("wk1", "failed", 1, 0, 0.0),
    ]


def test_audit_sample_is_reproducible(calls):
    expected_uuids = sorted(
        "abcde", key=lambda uuid: sha256(f"audit|{uuid}".encode()).hexdigest()
    )[:2]
    sample_df = operations.sample_calls_for_audit(
        calls(*(make_call(uuid, **DONE) for uuid in "abcde"), make_call("f", **FAILED)),
        size=2,
    )
    assert collect_by_key(sample_df, "draw", "uuid", "weight") == {
        1: (expected_uuids[0], 2.5),
        2: (expected_uuids[1], 2.5),
    }
