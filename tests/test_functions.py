"""Edge-case tests for column expressions. The malformed JSON and form bodies are synthetic."""

import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from ringbook.functions import calendar, cases, events, ledger, messages, text, typed
from tests.support import make_call, make_df, collect_by_key


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input value to its expected output."""

    def assert_outputs(column_fn, expected, dtype="string", name="value"):
        df = spark.createDataFrame([(value,) for value in expected], f"{name} {dtype}")
        assert dict(df.select(name, column_fn(col(name))).collect()) == expected

    return assert_outputs


def test_normalize_phone_strips_only_leading_zeros(check):
    expected = {
        "0990": "+234990",
        "00990": "+234990",
        "": "+234",
        "+234990": "+234+234990",
        " 09": "+234 09",
    }
    check(cases.normalize_phone, expected | {None: None})


def test_phone_quality_reports_first_failed_check(check):
    invalid_phones = {
        None: "missing",
        "000": "empty",
        "0234x": "already_prefixed",
        "09 1": "not_digits",
        "٩": "not_digits",
    }
    check(cases.phone_quality, invalid_phones | {"091\n": "not_digits", "091": "ok"})


def test_site_prefix_ends_at_first_hyphen(check):
    check(
        cases.site_prefix,
        {"kuri-a-b": "kuri", "kuri": "kuri", "-a": "", "a–b": "a–b", None: None},
    )


def test_reminder_type_defaults_to_wk4_outside_first_three_weeks(check):
    check(
        cases.reminder_type,
        {1: "wk1", 2: "wk2", 3: "wk3", 4: "wk4", 0: "wk4", -1: "wk4", None: "wk4"},
        "long",
    )


def test_is_connect_when_active_flag_parses_as_one(check):
    expected = dict.fromkeys(["1", "1.0", "01", " 1", "1e0"], True)
    expected |= dict.fromkeys(["0", "2", "true", "1d", "", None], False)
    check(lambda _: events.is_connect(), expected, name="isActive")


def test_answered_is_false_only_for_not_answered_state(check):
    check(
        events.answered,
        {"NotAnswered": False, "notanswered": True, "Busy": True, None: True},
    )


def test_parse_number_rounds_half_up_and_returns_null_for_invalid_input(check):
    valid_numbers = {"1.0005": "1.001", "-1.0005": "-1.001", "1e2": "100", ".5": "0.5"}
    expected = {value: Decimal(number) for value, number in valid_numbers.items()}
    check(
        lambda x: text.parse_number(x, "decimal(18,3)"),
        expected | dict.fromkeys(["12s", "", "NaN", "9" * 16]),
    )


def test_char_positions_counts_code_points(check):
    check(
        lambda x: text.char_positions(x, "-"),
        {"a-b-c": [1, 3], "😀-": [1], "a–b": [], "": [], None: None},
    )
    check(lambda x: text.char_positions(x, "--"), {"a--b": []})


def test_extract_form_field_decodes_last_occurrence(check):
    expected = {
        "a=1&a=2": "2",
        "a=1&a": "1",
        "ba=1&ab=2&A=3": None,
        "a=": "",
        "a=x=y+%2b%C3%a9": "x=y +é",
        "a=%FF": "�",
        "a=1&a=%2": None,
        "a=%+1": None,
        "b=%&a=1": "1",
        "b=x%26a%3D1": None,
        None: None,
    }
    check(lambda body: text.extract_form_field(body, "a"), expected)


def test_parse_json_strict_returns_null_instead_of_partial_results(check):
    malformed = [
        '{"a":"1"',
        '{"a":"1"} x',
        '{"a":"1"}]',
        '{"a":"1"},{}',
        '{"a":"1",}',
        '{"a":"1","b":tru}',
        "{'a':1}",
    ]
    malformed += [
        '{"a":"1"}' + suffix
        for suffix in ('],"x":[1', '],"closed":true} x', ',0],"x":[1', '],"values":[{}')
    ]
    expected = dict.fromkeys([*malformed, '[{"a":"1"}]', "null", "", None]) | {
        ' {"a" :\n"\\u00e9"} ': {"a": "é"}
    }
    check(lambda x: text.parse_json_strict(x, "map<string, string>"), expected)


@pytest.mark.parametrize(
    ("dtype", "readable", "unreadable"),
    [
        ("text", {" a ": " a ", "": ""}, []),
        (
            "uuid",
            {f" {uuid.UUID(int=255)} ".upper(): str(uuid.UUID(int=255))},
            [uuid.UUID(int=255).hex],
        ),
        ("smallint", {" +7 ": 7, "-32768": -32768}, ["32768", "1.0", "", "\t7", "7\n"]),
        ("integer", {"0032768": 32768}, ["2147483648", "1e3"]),
        ("numeric", {"1.0005": Decimal("1.001"), "7": Decimal(7)}, ["1e3", "1,5", "."]),
        ("boolean", {"TRUE": True, "false": False}, ["t", "yes", "1"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "0000-01-01"],
        ),
        (
            "timestamp",
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            ["2024-03-10", "2024-03-10 24:00:00"],
        ),
    ],
)
def test_cast_to_dtype_is_strict(check, dtype, readable, unreadable):
    check(
        lambda raw: typed.cast_to_dtype(raw, dtype),
        readable | dict.fromkeys([*unreadable, None]),
    )


def test_local_date_rolls_over_one_hour_before_utc_midnight(check):
    expected = {
        datetime(2024, 1, 15, 22, 59, 59): date(2024, 1, 15),
        datetime(2024, 1, 15, 23): date(2024, 1, 16),
    }
    check(calendar.local_date, expected, "timestamp_ntz")


def test_week_bounds_are_start_exclusive_and_end_inclusive(check):
    expected = {
        datetime(2023, 5, 28, 22, 59, 59): 0,
        datetime(2023, 5, 28, 22, 59, 59, 1): 1,
        datetime(2023, 6, 4, 22, 59, 59): 1,
        datetime(2023, 6, 4, 22, 59, 59, 1): 2,
    }
    check(calendar.week_of_instant, expected, "timestamp_ntz")
    check(
        calendar.week_of_date,
        {date(2023, 5, 29): 1, date(2023, 5, 28): 0, date(2023, 5, 21): -1},
        "date",
    )


def test_monday_of_week_is_null_for_last_week_and_out_of_range_weeks(check):
    mondays = {1: date(2023, 5, 29), 58: date(2024, 7, 1)}
    check(
        calendar.monday_of_week,
        mondays | dict.fromkeys([0, 59, 2**31 - 1, -(2**31)]),
        "int",
    )


def test_call_ids_are_distinct_uuids(spark):
    rows = [(pid, date(2024, 1, day)) for pid in ("A", "B", "") for day in (1, 2)]
    ids_df = spark.createDataFrame(rows, "pid string, date date").select(
        ledger.call_id(col("pid"), col("date"))
    )
    call_ids = {value for (value,) in ids_df.collect()}
    assert len(call_ids) == len(rows)
    assert all(str(uuid.UUID(value)) == value for value in call_ids)


def test_audio_key_falls_back_to_defaults_for_unknown_values(spark):
    calls = [
        make_call("known", language="fulfulde", site="sangaru", call_type="drop"),
        make_call(
            "odd", phone_type="Own", language="hausa ", site="Jalingo", call_type="wk9"
        ),
        make_call("elsewhere", language="fulfulde", site=""),
    ]
    assert collect_by_key(
        make_df(spark, "calls", calls).withColumn("key", messages.audio_key()),
        "uuid",
        "key",
    ) == {
        "known": "own_fulfulde_sangaru_drop",
        "odd": "other_hausa_kuri_wk4",
        "elsewhere": "own_fulfulde_jalingo_wk1",
    }
    assert len(set(messages.AUDIO_KEYS)) == 80


def test_render_reply_xml_escapes_url(check):
    play_xml = '<?xml version="1.0" encoding="UTF-8"?><Response><Play url="/a?b&amp;&quot;/key.wav"/></Response>'
    check(
        lambda route: messages.render_reply(route, lit("key"), '/a?b&"/'),
        {"play": play_xml, "end_recorded": None},
    )
