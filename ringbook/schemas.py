"""Declared schemas for the input tables and the ledger. Timestamps are timezone-naive and in UTC."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
SECONDS = DecimalType(18, 3)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


PATIENTS = columns(
    pid=STRING,
    phone=STRING,
    langpref=STRING,
    site=STRING,
    phoneowner=STRING,
    status=STRING,
    status_detail=STRING,
    movement_detail=STRING,
    b_phoneconsent=BOOLEAN,
    nvdate=DATE,
)
ENROLLMENTS = columns(pid=STRING, enr_week=INT, uuid=STRING, form=STRING)
ASSIGNMENTS = columns(pid=STRING, receivecalls=BOOLEAN)
PROGRAM_WEEK = columns(current_week=LONG)

LEDGER = columns(
    uuid=STRING,
    pid=STRING,
    date=DATE,
    call_type=STRING,
    site=STRING,
    language=STRING,
    actual_call=BOOLEAN,
    morning_answer=BOOLEAN,
    morning_endstatus=STRING,
    morning_duration=SECONDS,
    afternoon_answer=BOOLEAN,
    afternoon_endstatus=STRING,
    afternoon_duration=SECONDS,
    phone=STRING,
    note=STRING,
    curr_call=STRING,
    morning_endtime=TIMESTAMP_NTZ,
    afternoon_endtime=TIMESTAMP_NTZ,
    morning_audio_file_name=STRING,
    morning_audio_file_existed=BOOLEAN,
    phone_type=STRING,
    afternoon_audio_file_name=STRING,
    afternoon_audio_file_existed=BOOLEAN,
    morning_at_queue_status=STRING,
    afternoon_at_queue_status=STRING,
    morning_at_queued=BOOLEAN,
    afternoon_at_queued=BOOLEAN,
)
LEDGER_REQUIRED_COLUMNS = (
    "uuid",
    "pid",
    "date",
    "call_type",
    "site",
    "language",
    "actual_call",
    "morning_answer",
    "phone",
    "curr_call",
    "phone_type",
)

# Ledger columns overwritten by a change feed update.
FEED_UPDATABLE_COLUMNS = ("morning_at_queued", "morning_at_queue_status", "note")
LEDGER_CHANGES = columns(
    change_id=LONG,
    batch_id=LONG,
    op=STRING,
    **{
        name: LEDGER[name].dataType
        for name in LEDGER_REQUIRED_COLUMNS + FEED_UPDATABLE_COLUMNS
    },
)

RESPONSES = columns(
    batch_id=LONG,
    date=DATE,
    slot=STRING,
    sent_ts=TIMESTAMP_NTZ,
    numbers=ArrayType(STRING),
    body=STRING,
    client_error=STRING,
)

# Form fields that the provider posts with each call event.
EVENT_FIELDS = (
    "isActive",
    "direction",
    "callerNumber",
    "callSessionState",
    "durationInSeconds",
)
CALLBACKS = columns(
    event_id=LONG, event_ts=TIMESTAMP_NTZ, **dict.fromkeys(EVENT_FIELDS, STRING)
)
REQUESTS = columns(event_id=LONG, event_ts=TIMESTAMP_NTZ, method=STRING, body=STRING)
QUARANTINED_REQUESTS = StructType([*REQUESTS, *columns(date=DATE, reason=STRING)])

RUNS = columns(date=DATE, cutover_ts=TIMESTAMP_NTZ)
AUDIO_FILES = columns(file_name=STRING, size_bytes=LONG)
DATA_DICTIONARY = columns(position=LONG, db_name=STRING, dtype=STRING)

_ACK_STRUCT = columns(batch_id=LONG, pos=INT, at_queued=BOOLEAN, at_queue_status=STRING)
_OUTCOME_STRUCT = columns(
    event_ts=TIMESTAMP_NTZ,
    event_id=LONG,
    answer=BOOLEAN,
    endstatus=STRING,
    duration=SECONDS,
    endtime=TIMESTAMP_NTZ,
)
APPLIED_ACTIVITY = columns(
    date=DATE,
    phone=STRING,
    morning_ack=_ACK_STRUCT,
    afternoon_ack=_ACK_STRUCT,
    morning_outcome=_OUTCOME_STRUCT,
    afternoon_outcome=_OUTCOME_STRUCT,
)
OUTBOX = columns(
    date=DATE, slot=STRING, batch_id=INT, origin=STRING, uuid=STRING, phone=STRING
)
ROUTED_EVENTS = columns(
    **{field.name: field.dataType for field in CALLBACKS},
    date=DATE,
    n_matches=LONG,
    slot=STRING,
    route=STRING,
    audio_key=STRING,
    existed=BOOLEAN,
    played_key=STRING,
    reply=STRING,
)
