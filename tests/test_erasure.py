"""Tests for erasing the phone numbers of non-consenting carers. The numbers and malformed bodies are synthetic."""

import pytest

from ringbook.jobs.erasure import TABLES, erase_withdrawn_patients, get_erased_tables
from ringbook.sources.table import Table
from tests.support import (
    SimulatedCrash,
    at,
    make_call,
    make_connect_event,
    make_df,
    make_patient,
    collect_records,
    make_response,
    make_row,
    stop_before_write,
)

OWN, FORMER, SHARED = "+2341", "+2342", "+2343"
RESPONSE_BODY_TEMPLATE = '{"note": "+2341", "entries": [{"phoneNumber" : %s, "cost": 1.50}, {"phoneNumber":"+2343"}, [{}], null]}'


def tables(erased):
    def redact(value, replacement="erased"):
        return replacement if erased else value

    return {
        "patients": [
            make_patient("withdrawn", redact("01"), b_phoneconsent=False),
            make_patient("sibling", redact("03"), b_phoneconsent=False),
            make_patient("no phone", None, b_phoneconsent=False),
            make_patient("not asked", "003", b_phoneconsent=None),
        ],
        "calls": [
            make_call("a", redact(FORMER), pid="withdrawn"),
            make_call("b", SHARED, pid="not asked"),
        ],
        "callbacks": [make_connect_event(1, at("09:00"), redact(OWN))] * 2
        + [make_connect_event(2, at("09:00"), SHARED)],
        "requests": [
            make_row(
                "requests",
                event_id=1,
                method="GET",
                body=redact("a=1&callerNumber=%2B2342", None),
            ),
            make_row(
                "requests", event_id=2, method="POST", body="callerNumber=%2B2343"
            ),
        ],
        "responses": [
            make_response(
                1,
                [redact(OWN), SHARED, None, redact(OWN)],
                RESPONSE_BODY_TEMPLATE % redact('"\\u002b2341"', '"erased"'),
            ),
            make_response(
                2,
                [redact(FORMER)],
                redact('{"entries": [{"phoneNumber": "+2342"', None),
            ),
            make_response(3, [SHARED], "<html>"),
        ],
    }


@pytest.fixture
def copies(spark, store):
    for name, rows in tables(erased=False).items():
        Table(spark, get_erased_tables(store).path(name)).overwrite(
            make_df(spark, name, rows)
        )
    return get_erased_tables(store)


def assert_is_erased(table_copies):
    for name in TABLES:
        assert sorted(collect_records(table_copies[name]), key=repr) == sorted(
            tables(erased=True)[name], key=repr
        )


def test_erases_only_unshared_numbers_from_logs_and_is_idempotent(store, copies):
    assert sorted(erase_withdrawn_patients(store, copies).collect()) == [
        ("callbacks", "1", 1),
        ("calls", "a", 1),
        ("patients", "sibling", 1),
        ("patients", "withdrawn", 1),
        ("requests", "1", 1),
        ("responses", "1", 3),
        ("responses", "2", 2),
    ]
    assert erase_withdrawn_patients(store, copies).isEmpty()
    assert_is_erased(copies)


def test_erasure_can_be_retried_after_crash_between_tables(store, copies):
    with stop_before_write(13), pytest.raises(SimulatedCrash):
        erase_withdrawn_patients(store, copies)
    erase_withdrawn_patients(store, copies)
    assert_is_erased(copies)
