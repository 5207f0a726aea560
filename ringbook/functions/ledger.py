"""Expressions over ledger rows, which store the morning and afternoon attempts (slots) in paired columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    sha2,
    substring,
    when,
)

from ringbook.programme import AFTERNOON, COMPLETED, MISSED_VISIT, MORNING

# Join key for provider data, since the provider never receives the uuid.
CALL_KEY = ["date", "phone"]

# Slot column names without the slot prefix, grouped by the source that writes them.
ACK_FIELDS = ("at_queued", "at_queue_status")
OUTCOME_FIELDS = ("answer", "endstatus", "duration", "endtime")
AUDIO_FIELDS = ("audio_file_name", "audio_file_existed")
SLOT_FIELDS = ACK_FIELDS + OUTCOME_FIELDS + AUDIO_FIELDS


def call_id(pid: Column, day: Column) -> Column:
    """Return a deterministic version 8 UUID from the patient id and date, so task retries produce the same ids."""
    digest = sha2(concat(day.cast("string"), lit("|"), pid), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )


def is_planned_by_morning_run() -> Column:
    """True if the row was created by this package's morning run rather than imported or inserted externally."""
    is_uuid_v8 = substring("uuid", 15, 1) == "8"
    return is_uuid_v8 & (col("uuid") == call_id(col("pid"), col("date")))


def undialled_uuid() -> Column:
    """Return the uuid for undialled rows, otherwise null. These rows get no updates and cause skew on shared phones."""
    return when(~col("actual_call"), col("uuid"))


def is_missed_visit() -> Column:
    """True if the row was logged because the patient missed a visit."""
    return col("call_type") == MISSED_VISIT


def is_completed_in_slot(slot: str) -> Column:
    """True if the attempt in the given slot completed. Never null."""
    return col(f"{slot}_endstatus").eqNullSafe(COMPLETED)


def is_completed() -> Column:
    """True if either attempt completed. Never null."""
    return is_completed_in_slot(MORNING) | is_completed_in_slot(AFTERNOON)


def has_end_status() -> Column:
    """True if either attempt has a recorded end status."""
    return col("morning_endstatus").isNotNull() | col("afternoon_endstatus").isNotNull()


def awaits_first_attempt() -> Column:
    """True if the call is to be dialled and the provider has not acknowledged the morning attempt."""
    return col("actual_call") & col("morning_at_queued").isNull()


def needs_retry() -> Column:
    """True if the call is to be dialled, did not complete in the morning and has no acknowledged retry."""
    return (
        col("actual_call")
        & col("afternoon_at_queued").isNull()
        & ~is_completed_in_slot(MORNING)
    )


def current_slot() -> Column:
    """Return the slot that events write to. Any ``curr_call`` value other than morning maps to afternoon."""
    return when(col("curr_call") == MORNING, MORNING).otherwise(AFTERNOON)


def slot_after_switch() -> Column:
    """Return ``curr_call`` with the calls that need a retry switched to the afternoon slot."""
    return when(needs_retry(), AFTERNOON).otherwise(col("curr_call"))


def read_slot(slot: Column, field: str) -> Column:
    """Return ``field`` from the slot named by the ``slot`` column."""
    return when(slot == MORNING, col(f"morning_{field}")).otherwise(
        col(f"afternoon_{field}")
    )


def write_slot(slot: str, fields: Iterable[str], values: Column) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that copies fields of the ``values`` struct into a slot for actual calls.

    A null struct leaves the slot unchanged, while a null field overwrites the existing value.
    """
    should_update = col("actual_call") & values.isNotNull()
    return {
        f"{slot}_{field}": when(should_update, values[field]).otherwise(
            col(f"{slot}_{field}")
        )
        for field in fields
    }
