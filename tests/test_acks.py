"""Tests for the outbox and provider response handling. The malformed bodies are synthetic."""

from collections import defaultdict

from ringbook.jobs.dispatch import rebuild_outbox, parse_responses
from ringbook.operators import acks, dispatch
from ringbook.plans.dispatch import dispatch_outbox
from tests.support import (
    make_call,
    make_df,
    collect_by_key,
    make_response_body,
    make_response,
)

MALFORMED_RESPONSE_STATUS = "BULK ERROR (from client) - malformed response"


def test_reconcile_uses_last_entry_of_latest_batch_that_sent_the_number(spark):
    responses = [
        make_response(
            1,
            ["a", "b", "c"],
            make_response_body(
                ("a", "Queued"), ("a", "Refused"), ("b", "Queued"), ("c", "Queued")
            ),
        ),
        make_response(
            2,
            ["b", "d"],
            make_response_body(("c", "Refused"), ("d", None), ("e", "Queued")),
        ),
        make_response(3, ["f"], make_response_body(("f", "Queued")), client_error=""),
    ]
    calls_df = make_df(
        spark,
        "calls",
        [
            *(make_call(phone, phone) for phone in "abcdef"),
            make_call("x", "a", actual_call=False),
        ],
    )
    reconciled_df = acks.reconcile(calls_df, make_df(spark, "responses", responses))
    assert collect_by_key(
        reconciled_df, "uuid", "batch_id", "queued", "queue_status"
    ) == {
        "a": (1, False, "Refused"),
        "b": (2, None, None),
        "c": (1, True, "Queued"),
        "d": (2, False, None),
        "f": (3, False, "BULK ERROR (from client) - "),
    }


def test_bulk_status_depends_on_error_message_not_entry_contents(spark):
    expected = {
        '{"errorMessage":"None","entries":[1,null,{"status":"Queued"}]}': (None, 3),
        '{"entries":[{"status":"Refused","status":"Queued"}],"errorMessage":"None"}': (
            None,
            1,
        ),
        '{"entries":"none","errorMessage":"quota"}': (
            "BULK ERROR (from API) - quota",
            None,
        ),
        '{"errorMessage":"None","entries":[{"status":"Queued"},]}': (
            MALFORMED_RESPONSE_STATUS,
            None,
        ),
        '{"errorMessage":"None","entries":[],"cost":NaN}': (
            MALFORMED_RESPONSE_STATUS,
            None,
        ),
        '{"errorMessage":"quota","entries":[': (MALFORMED_RESPONSE_STATUS, None),
        '{"errorMessage":"None","entries":[]}],"x":[1': (
            MALFORMED_RESPONSE_STATUS,
            None,
        ),
        '{"errorMessage":"None","entries":[]}],"closed":true} junk': (
            MALFORMED_RESPONSE_STATUS,
            None,
        ),
        '{},0],"values":[{"errorMessage":"None","entries":[]}': (
            MALFORMED_RESPONSE_STATUS,
            None,
        ),
        '{"errormessage":"None","entries":[]}': (MALFORMED_RESPONSE_STATUS, None),
        '{"errorMessage":["None"],"entries":[]}': (MALFORMED_RESPONSE_STATUS, None),
        "{'errorMessage':'None','entries':[]}": (MALFORMED_RESPONSE_STATUS, None),
    }
    parsed_df = acks.parse_replies(
        make_df(spark, "responses", (make_response(0, [], body) for body in expected))
    )
    assert (
        collect_by_key(
            parsed_df.selectExpr("*", "array_size(entries) AS n"),
            "body",
            "bulk_status",
            "n",
        )
        == expected
    )


def test_quarantines_only_malformed_responses_and_is_idempotent(spark, store):
    responses = [
        make_response(1, ["a"], make_response_body(("a", "Queued"))),
        make_response(2, ["a"], '{"errorMessage":"quota"}'),
        make_response(3, ["a"], None, client_error="timeout"),
        make_response(4, ["a"], "<html>"),
    ]
    for _ in range(2):
        assert collect_by_key(
            parse_responses(store, make_df(spark, "responses", responses)),
            "batch_id",
            "phone",
        ) == {1: "a"}
    assert collect_by_key(store.quarantine("responses").read(), "batch_id", "body") == {
        4: "<html>"
    }


def test_rebuild_outbox_drops_calls_no_longer_pending(spark, store):
    for calls in (
        [make_call("a"), make_call("b")],
        [make_call("a", morning_at_queued=True)],
    ):
        store.ledger.overwrite(make_df(spark, "calls", calls))
        rebuild_outbox(store, "+000")
    assert collect_by_key(store.outbox.read(), "uuid", "slot") == {"a": "afternoon"}


def test_outbox_contains_all_pending_calls(spark, odd, odd_dir):
    actual_calls = [call for call in odd["calls"] if call["actual_call"]]
    expected = [
        (c["uuid"], "morning", c["date"], c["phone"])
        for c in actual_calls
        if c["morning_at_queued"] is None
    ]
    expected += [
        (c["uuid"], "afternoon", c["date"], c["phone"])
        for c in actual_calls
        if c["afternoon_at_queued"] is None and c["morning_endstatus"] != "Completed"
    ]
    outbox_df = dispatch_outbox(spark, odd_dir)
    assert sorted(
        outbox_df.select("uuid", "slot", "date", "phone").collect()
    ) == sorted(expected)


def test_batch_ids_start_at_zero_and_each_phone_is_in_one_batch(spark):
    calls_df = make_df(
        spark,
        "calls",
        (
            make_call(str(n), f"+234{n % 200}", morning_endstatus="Completed")
            for n in range(600)
        ),
    )
    phones_by_batch = defaultdict(set)
    for row in dispatch.build_outbox_rows(
        dispatch.get_pending_calls(calls_df), "+000", numbers_per_request=60
    ).collect():
        phones_by_batch[row.batch_id].add(row.phone)
    assert sorted(phones_by_batch) == [0, 1, 2, 3]
    assert sum(map(len, phones_by_batch.values())) == 200
