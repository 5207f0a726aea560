"""Generate small input tables dominated by edge cases.

Patients, phone numbers and timestamps are sampled from small pools to force key collisions, timestamp ties and
boundary values. All data is synthetic, and the malformed JSON and form bodies are intentional.
"""

import json
from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal
from random import Random
from urllib.parse import urlencode
from uuid import UUID

from ringbook import schemas
from ringbook.functions.messages import AUDIO_KEYS
from tests.support import Tables, at, days, make_response_body, make_row

DATES = [days(offset) for offset in (-42, -14, -12, -7, -1, 0, 0, 0)]
PIDS = [f"P{number:03}" for number in range(150)]
RAW_PHONES = (
    [f"09900{number:02}" for number in range(45)]
    + ["0999000"] * 20
    + [
        *(
            "990001",
            "00990001",
            "00990002",
            "",
            "000",
            "+234990003",
            "234990003",
            "0990 004",
            "none",
            "٠٩٩",
            None,
        )
    ]
)
NORMALIZED_PHONES = [
    "+234" + phone.lstrip("0") for phone in RAW_PHONES if phone is not None
]
SITES = ["kuri", "kuri", "kurjale", "jalingo", "sangaru", "Kuri", "zoré", ""]
LANGUAGES = ["hausa", "hausa", "fulfulde", "hausa ", "other"]
PHONE_OWNERS = ["own", "own", "other", "neighbour"]
CALL_STATUSES = [
    "Completed",
    "Completed",
    "NotAnswered",
    "NotAnswered",
    "NotAnswered",
    "Busy",
    "completed",
    None,
]
CLOCK_TIMES = [
    "07:00",
    "07:15",
    "08:00",
    "09:00",
    "12:50",
    "13:00",
    "15:00",
    "22:50",
    "22:59:59",
    "23:00",
    "23:50",
]
TIMESTAMP_OFFSETS = [timedelta(0)] * 3 + [
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
    timedelta(minutes=10),
]

MALFORMED_BODIES = [
    None,
    "",
    "<html>Bad gateway</html>",
    "[]",
    '"None"',
    '{"entries": []}',
    '{"errorMessage": null, "entries": []}',
    '{"errorMessage": 5, "entries": []}',
    '{"errorMessage": "None"}',
    '{"errorMessage": "None", "entries": {}}',
    '{"errorMessage": "None", "entries": "[]"}',
    '{"errorMessage": "None", "entries": []} and more',
    '{"errorMessage": "None", "entries": [{"phoneNumber": "+234999000", "status": "Queued"}',
    '[{"errorMessage": "None", "entries": []}]',
    '{"errorMessage": "none", "entries": []}',
    '{"errorMessage": "", "entries": 7}',
    '{"entries": [], "errorMessage": "quota \\u00e9\\n"}',
]

FORM_ANSWERS = {
    "age_months": ("smallint", ["12", " +12 ", "-3", "40000", "1.0", "twelve", ""]),
    "travel_min": ("integer", ["30", "030", "90", "2147483648", "1e3"]),
    "weight_kg": (
        "numeric",
        ["6.5", "6.500", "6.4995", ".5", "7.", "1e1", "6,5", "9" * 16],
    ),
    "oedema": ("boolean", ["true", "FALSE", "yes", "1", " "]),
    "enr_date": ("date", ["2023-11-06", "2023-02-30", "2023-1-6", "2023"]),
    "submitted_at": (
        "timestamp",
        ["2023-11-06 10:00:00", "2023-11-06T10:00:00", "2023-11-06 25:00:00"],
    ),
    "sex": ("text", ["f", "m", " f", "", None]),
}


def generate_edge_case_tables(seed: int) -> Tables:
    """Generate all twelve input tables from a random seed."""
    rng = Random(seed)
    calls = [_random_call(rng) for _ in range(500)]
    events = [
        _random_event(rng, event_id) for event_id in rng.sample(range(10_000), 1800)
    ]
    column_specs = [
        ("pid", "text"),
        ("uuid", "uuid"),
        ("enr_week", "smallint"),
        ("height_cm", "numeric"),
    ]
    column_specs += [(name, dtype) for name, (dtype, _) in FORM_ANSWERS.items()]
    file_names = [f"{key}.wav" for key in rng.sample(AUDIO_KEYS, 50)] + [
        f"{AUDIO_KEYS[0]}.WAV",
        "notes.txt",
    ]
    return {
        "patients": [_random_patient(rng, pid) for pid in PIDS[5:]],
        "enrollments": _shuffle_with_duplicates(
            rng, [_random_form(rng) for _ in range(140)]
        ),
        "assignments": [
            {
                "pid": _choice_or_null(rng, PIDS),
                "receivecalls": rng.choice([True, True, False, None]),
            }
            for _ in range(330)
        ],
        "program_week": [{"current_week": 34}],
        "calls": calls,
        "responses": [
            _random_response(rng, batch_id) for batch_id in rng.sample(range(1000), 120)
        ],
        "callbacks": _shuffle_with_duplicates(rng, events[:1500]),
        "requests": _shuffle_with_duplicates(
            rng, [_random_request(rng, event) for event in events[1500:]]
        ),
        "runs": [
            {"date": days(offset), "cutover_ts": at("13:00", days(offset))}
            for offset in (-42, -7, -3, -1, 0)
        ],
        "ledger_changes": _random_changes(rng, calls),
        "audio_files": [
            {"file_name": name, "size_bytes": rng.randrange(3)} for name in file_names
        ],
        "data_dictionary": [
            {"position": position, "db_name": name, "dtype": dtype}
            for position, (name, dtype) in zip(
                rng.sample(range(20), len(column_specs)), column_specs
            )
        ],
    }


def _choice_or_null(rng: Random, values: Sequence, null_rate: float = 0.06) -> object:
    return None if rng.random() < null_rate else rng.choice(values)


def _shuffle_with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _random_uuid(rng: Random) -> str:
    return str(UUID(int=rng.getrandbits(128), version=4))


def _random_patient(rng: Random, pid: str) -> dict:
    return {
        "pid": pid,
        "phone": rng.choice(RAW_PHONES),
        "langpref": _choice_or_null(rng, LANGUAGES),
        "site": _choice_or_null(
            rng, [*SITES, "kuri-1", "sangaru-a-b", "-x", "😀-é-", "kuri–2"]
        ),
        "phoneowner": _choice_or_null(rng, PHONE_OWNERS),
        "status": _choice_or_null(
            rng, ["active"] * 10 + ["dropout", "discharged", "discharged"], 0.02
        ),
        "status_detail": _choice_or_null(
            rng, ["otp"] * 10 + ["moving", "moving", "itp"], 0.02
        ),
        "movement_detail": rng.choice(["to_otp", "to_itp", None]),
        "b_phoneconsent": rng.choice([True] * 15 + [False, None]),
        "nvdate": _choice_or_null(
            rng,
            [days(gap) for gap in (1, 1, 1, -6, -13, -20, -1, -8, -15, -22, 0, -23)],
            0.02,
        ),
    }


def _random_form(rng: Random) -> dict:
    answers_json = json.dumps(
        {
            name: rng.choice(choices)
            for name, (_, choices) in FORM_ANSWERS.items()
            if rng.random() < 0.9
        }
    )
    return {
        "pid": _choice_or_null(rng, [*PIDS, "unknown"]),
        "enr_week": _choice_or_null(rng, [33, 33, 32, 31, 30, 34, 35, 0, 58, 59, -4]),
        "uuid": _choice_or_null(
            rng, [_random_uuid(rng)] * 20 + [_random_uuid(rng).upper(), "reused"]
        ),
        "form": _choice_or_null(
            rng, [answers_json] * 12 + [answers_json[:-9], answers_json + "}", "[]", ""]
        ),
    }


def _random_call(rng: Random) -> dict:
    day = rng.choice(DATES[:-2])
    row = make_row(
        "calls",
        uuid=_random_uuid(rng),
        pid=rng.choice(PIDS[:70]),
        date=day,
        call_type=rng.choice(
            ["drop", "drop", "drop", "wk1", "wk2", "wk3", "wk4", "wk9"]
        ),
        site=rng.choice(SITES),
        language=rng.choice(LANGUAGES),
        phone=rng.choice(NORMALIZED_PHONES),
        phone_type=rng.choice(PHONE_OWNERS),
        actual_call=rng.random() < 0.6,
        curr_call=rng.choice(["morning"] * 4 + ["afternoon", "afternoon", "evening"]),
        note=rng.choice([None, None, "", 'said "later",\nthen left']),
    )
    for slot, null_rate in (("morning", 0.3), ("afternoon", 0.7)):
        field_choices = {
            "answer": [True, False],
            "endstatus": CALL_STATUSES,
            "duration": [
                Decimal(text)
                for text in ("0", "-1", "12.5", "12.75", "13", "40", "40.001")
            ],
            "endtime": [at("09:00", day), at("23:30", day)],
            "audio_file_name": AUDIO_KEYS[:3],
            "audio_file_existed": [True, False],
            "at_queued": [True, False],
            "at_queue_status": ["Queued", "Refused"],
        }
        row |= {
            f"{slot}_{field}": _choice_or_null(rng, choices, null_rate)
            for field, choices in field_choices.items()
        }
    return row | {"morning_answer": bool(row["morning_answer"])}


def _random_response(rng: Random, batch_id: int) -> dict:
    day = rng.choice(DATES)
    numbers = rng.choices([*NORMALIZED_PHONES, None], k=rng.randrange(14))
    entry_numbers = [number for number in numbers if rng.random() < 0.85] + rng.choices(
        NORMALIZED_PHONES, k=rng.randrange(2)
    )
    statuses = rng.choice(
        [["Queued"], ["Queued", "Queued", "Refused", "queued", None], ["Refused"]]
    )
    valid_body = make_response_body(
        *((number, rng.choice(statuses)) for number in entry_numbers)
    )
    return {
        "batch_id": batch_id,
        "date": day,
        "slot": rng.choice(["morning", "afternoon"]),
        "sent_ts": at(rng.choice(["07:00", "23:50"]), day)
        + rng.choice(TIMESTAMP_OFFSETS) * rng.randrange(3),
        "numbers": numbers,
        "body": valid_body if rng.random() < 0.6 else rng.choice(MALFORMED_BODIES),
        "client_error": rng.choice([None] * 12 + ["timeout", ""]),
    }


def _random_event(rng: Random, event_id: int) -> dict:
    return {
        "event_id": event_id,
        "event_ts": at(rng.choice(CLOCK_TIMES), rng.choice(DATES))
        + rng.choice(TIMESTAMP_OFFSETS),
        "isActive": rng.choice(
            ["1"] * 4 + ["0"] * 4 + ["1.0", "01", "true", "", "2", None]
        ),
        "direction": rng.choice(
            ["outbound"] * 3 + ["inbound", "inbound", "Inbound", None]
        ),
        "callerNumber": rng.choice([*NORMALIZED_PHONES, "+234555", "", None]),
        "callSessionState": rng.choice(CALL_STATUSES),
        "durationInSeconds": rng.choice(
            ["0", "42", "1.0005", "-1", "1e2", " 7 ", "12s", "", "9" * 16, None]
        ),
    }


def _random_request(rng: Random, event: dict) -> dict:
    params = [
        urlencode({name: event[name]})
        for name in schemas.EVENT_FIELDS
        if event[name] is not None
    ]
    extra_params = [
        "redirection=inbound",
        "callerNumber",
        "callerNumber=%2",
        "direction=a=b+c%c3%A9",
        "isActive=",
        "",
        "=1",
    ]
    params += rng.choices(extra_params, k=rng.randrange(3))
    return {
        "event_id": event["event_id"],
        "event_ts": event["event_ts"],
        "method": rng.choice(["POST"] * 10 + ["GET", "post"]),
        "body": rng.choice(
            ["&".join(rng.sample(params, len(params)))] * 15 + ["", None]
        ),
    }


def _random_changes(rng: Random, calls: list[dict]) -> list[dict]:
    uuids = [call["uuid"] for call in calls[:45]] + [
        _random_uuid(rng) for _ in range(45)
    ]
    changes = []
    for change_id in rng.sample(range(1000), 400):
        op = rng.choice(
            ["insert"] * 4 + ["update"] * 4 + ["delete", "delete", "Insert"]
        )
        source_call = _random_call(rng)
        values = {name: source_call[name] for name in schemas.FEED_UPDATABLE_COLUMNS}
        if op == "insert":
            values |= {
                name: _choice_or_null(rng, [source_call[name]], 0.02)
                for name in schemas.LEDGER_REQUIRED_COLUMNS
            }
        values["uuid"] = (
            _choice_or_null(rng, uuids, 0.03)
            if rng.random() < 0.85
            else source_call["uuid"]
        )
        changes.append(
            make_row(
                "ledger_changes",
                change_id=change_id,
                batch_id=rng.randrange(150),
                op=op,
                **values,
            )
        )
    return changes
