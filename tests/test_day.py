"""End-to-end tests of one day (morning run, call events, afternoon run) against hand-computed results."""

from decimal import Decimal
from itertools import count

import pytest
from py4j.protocol import Py4JJavaError
from ringbook.jobs.maintenance import merge_changes
from ringbook.jobs.replay import catch_up, replay_day
from ringbook.operators.planning import plan_day
from ringbook.plans import days as queries
from ringbook.sources.inputs import InputTables
from ringbook.sources.table import Table
from tests.support import (
    DAY,
    SimulatedCrash,
    assert_same_rows,
    at,
    make_call,
    make_change,
    make_connect_event,
    list_parquet_files,
    days,
    end,
    make_df,
    collect_by_key,
    make_patient,
    collect_records,
    make_response_body,
    make_response,
    make_row,
    stop_before_write,
    write_tables,
)

ORIGIN = "+000"
B, C, D, E, G = (f"+23499000{digit}" for digit in range(1, 6))

PATIENTS = [
    make_patient("A", "0990001", 1, site="kuri-1"),
    make_patient("B", "0990001", -1, site="kuri-1"),
    make_patient(
        "C",
        "00990002",
        -6,
        langpref="fulfulde",
        site="elsewhere-x",
        phoneowner="neighbour",
    )
    | {"status_detail": "moving", "movement_detail": "to_otp"},
    make_patient(
        "D", "0990003", -13, langpref="english", site="sangaru", phoneowner="other"
    ),
    make_patient("E", "0990004", -20, site="kurjale"),
    make_patient("F", "990004", 1, site="kurjale"),
    make_patient("G", "0990005", -22, langpref="fulfulde", site="sangaru-a-b"),
    make_patient("no language", "0990006", langpref=None),
    make_patient("due today", "0990007", 0),
    make_patient("no consent", "0990008", b_phoneconsent=None),
    make_patient("control", "0990009"),
    make_patient("no phone", None),
    make_patient("moving", "0990010", status_detail="moving"),
    make_patient("discharged", "0990011", status="discharged"),
    make_patient("lapsed", "0990012", -29),
]
EARLY_EVENTS = [
    make_connect_event(1, at("09:00"), B),
    end(2, at("09:01"), "Completed", B, durationInSeconds="42"),
    end(3, at("09:02"), "NotAnswered", C),
    make_connect_event(4, at("09:03"), E),
    end(5, at("09:04"), "Busy", E),
    make_connect_event(6, at("09:05"), B, "inbound"),
    make_connect_event(7, at("09:06"), "+234990999"),
]
LATE_EVENTS = [
    make_connect_event(8, at("14:00"), G),
    end(9, at("14:06"), "Completed", G, durationInSeconds="30"),
    end(10, at("14:07"), "NotAnswered", B, direction="inbound"),
    end(11, at("23:01"), "Completed", C),
]
TABLES = {
    "patients": PATIENTS,
    "enrollments": [
        make_row("enrollments", pid=pid, enr_week=week)
        for pid, week in zip("ABCDE", (33, 30, 32, 31, 34))
    ],
    "assignments": [
        {"pid": patient["pid"], "receivecalls": patient["pid"] != "control"}
        for patient in PATIENTS
    ],
    "program_week": [{"current_week": 34}],
    "responses": [
        make_response(
            1,
            [B, C, D, E, E, G],
            make_response_body(
                (B, "Queued"), (C, "Queued"), (D, "Refused"), (E, "Queued")
            ),
        ),
        make_response(2, [C, D, E, E, G], slot="afternoon", client_error="timeout"),
    ],
    "callbacks": EARLY_EVENTS + LATE_EVENTS,
    "runs": [{"date": DAY, "cutover_ts": at("14:00")}],
    "audio_files": [{"file_name": "own_hausa_kuri_drop.wav", "size_bytes": 1}],
}


def ack_fields(slot, queued, status):
    return {f"{slot}_at_queued": queued, f"{slot}_at_queue_status": status}


def audio_fields(slot, audio_key, existed):
    return {f"{slot}_audio_file_name": audio_key, f"{slot}_audio_file_existed": existed}


def outcome_fields(slot, answered, status, duration_seconds, end_time):
    values = {
        "answer": answered,
        "endstatus": status,
        "duration": Decimal(duration_seconds),
        "endtime": at(end_time),
    }
    return {f"{slot}_{field}": value for field, value in values.items()}


QUEUED_FIELDS = ack_fields("morning", True, "Queued")
RETRIED_FIELDS = {"curr_call": "afternoon"} | ack_fields(
    "afternoon", False, "BULK ERROR (from client) - timeout"
)
AMBIGUOUS_CALL = (
    make_call(None, E, call_type="wk4", site="kurjale")
    | QUEUED_FIELDS
    | outcome_fields("morning", True, "Busy", 0, "09:04")
)
EXPECTED_LEDGER = [
    make_call(None, B, pid="A", actual_call=False),
    # The carer's inbound call overwrites the completed outbound outcome, but arrives too late to trigger a retry.
    make_call(None, B, pid="B", call_type="drop")
    | QUEUED_FIELDS
    | audio_fields("morning", "own_hausa_kuri_drop", True)
    | outcome_fields("morning", False, "NotAnswered", 0, "14:07"),
    make_call(
        None,
        C,
        pid="C",
        call_type="wk2",
        site="elsewhere",
        language="fulfulde",
        phone_type="neighbour",
    )
    | QUEUED_FIELDS
    | outcome_fields("morning", False, "NotAnswered", 0, "09:02")
    | RETRIED_FIELDS,
    make_call(
        None,
        D,
        pid="D",
        call_type="wk3",
        site="sangaru",
        language="english",
        phone_type="other",
    )
    | ack_fields("morning", False, "Refused")
    | RETRIED_FIELDS,
    AMBIGUOUS_CALL | RETRIED_FIELDS | {"pid": "E"},
    AMBIGUOUS_CALL | RETRIED_FIELDS | {"pid": "F"},
    make_call(None, G, pid="G", call_type="drop", site="sangaru", language="fulfulde")
    | RETRIED_FIELDS
    | audio_fields("afternoon", "own_fulfulde_sangaru_drop", False)
    | outcome_fields("afternoon", True, "Completed", 30, "14:06"),
]


def assert_matches_expected_ledger(ledger_df):
    assert_same_rows(
        (row | {"uuid": None} for row in collect_records(ledger_df)), EXPECTED_LEDGER
    )


def get_dialled_phones(store, slot):
    return sorted(
        row.phone for row in store.outbox.read().collect() if row.slot == slot
    )


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return InputTables(spark, write_tables(tmp_path_factory.mktemp("day"), TABLES))


def test_live_stream_matches_expected_ledger(spark, inputs):
    assert_matches_expected_ledger(queries.live_day_stream(spark, inputs.folder))


def test_replay_is_idempotent_and_preserves_other_date_partitions(spark, store, inputs):
    store.ledger.overwrite(make_df(spark, "calls", [make_call("old", date=days(-1))]))
    other_date_files = list_parquet_files(store.ledger.path)
    for _ in range(2):
        replay_day(store, inputs, DAY, ORIGIN)
        assert_matches_expected_ledger(store.ledger.read([DAY]))
        assert get_dialled_phones(store, "morning") == [B, C, D, E, E, G]
        assert get_dialled_phones(store, "afternoon") == [C, D, E, E, G]
    assert other_date_files < list_parquet_files(store.ledger.path)


def test_replay_restarts_after_crash_and_preserves_changes_made_after_completion(
    spark, store, inputs
):
    store.ledger.overwrite(make_df(spark, "calls", [make_call("b", "other")]))
    with stop_before_write(4), pytest.raises(SimulatedCrash):
        replay_day(store, inputs, DAY, ORIGIN)
    replay_day(store, inputs, DAY, ORIGIN)
    merge_changes(
        store,
        make_df(
            spark,
            "ledger_changes",
            [make_change(1, "delete", "b"), make_change(2, "insert", "c")],
        ),
    )
    replay_day(store, inputs, DAY, ORIGIN)
    assert sorted(collect_by_key(store.ledger.read(), "pid", "uuid")) == [
        *"ABCDEFG",
        "Pc",
    ]


def test_actual_call_selection_includes_already_logged_patients(spark, inputs):
    def plan_shared_phone_calls(logged_pid):
        plan_df = plan_day(
            inputs, make_df(spark, "calls", [make_call("old", pid=logged_pid)]), DAY
        )
        return collect_by_key(plan_df.filter(plan_df.phone == B), "pid", "actual_call")

    assert plan_shared_phone_calls("A") == {"B": True}
    assert plan_shared_phone_calls("B") == {"A": False}


def test_program_week_may_be_empty_but_rejects_multiple_rows(spark, inputs):
    def plan_with_weeks(*weeks):
        input_tables = {
            name: inputs[name] for name in ("patients", "enrollments", "assignments")
        }
        input_tables["program_week"] = make_df(
            spark, "program_week", ({"current_week": week} for week in weeks)
        )
        return plan_day(input_tables, inputs["calls"], DAY).collect()

    assert (
        sorted(row.call_type for row in plan_with_weeks()) == ["drop"] * 2 + ["wk4"] * 6
    )
    with pytest.raises(Py4JJavaError, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        plan_with_weeks(34, 35)
