"""Expressions over the case table: call eligibility, due dates and contact details."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    lit,
    ltrim,
    substring_index,
    when,
)

from ringbook import programme


def is_active() -> Column:
    """True if the patient's case is open."""
    return col("status") == "active"


def is_outpatient() -> Column:
    """True if the patient is in, or transferring to, outpatient care."""
    detail = col("status_detail")
    return (detail == "otp") | (
        (detail == "moving") & (col("movement_detail") == "to_otp")
    )


def is_active_in_program() -> Column:
    """True if the patient is an active outpatient, and so is expected at weekly visits."""
    return is_active() & is_outpatient()


def is_contactable() -> Column:
    """True if the carer consents to calls and the phone number is not null. An empty string passes."""
    return col("b_phoneconsent") & col("phone").isNotNull()


def is_reminder_due(day: Column) -> Column:
    """True if the visit date is the day after ``day``, or the same weekday in the three preceding weeks."""
    return _has_visit_at_offsets(day, programme.REMINDER_DAY_OFFSETS)


def is_absentee_call_due(day: Column) -> Column:
    """True if the visit was missed the day before ``day``, or on the same weekday in the three preceding weeks."""
    return _has_visit_at_offsets(day, programme.ABSENTEE_DAY_OFFSETS)


def _has_visit_at_offsets(day: Column, offsets: tuple[int, ...]) -> Column:
    # With a literal day, constant folding reduces this to a list of dates, allowing Parquet predicate pushdown.
    return col("nvdate").isin([date_add(day, offset) for offset in offsets])


def reminder_type(weeks_enrolled: Column) -> Column:
    """Return the reminder type for the weeks since admission. Null or out-of-range values get the general reminder."""
    early_week_type = concat(lit("wk"), weeks_enrolled.cast("string"))
    return when(weeks_enrolled.between(1, 3), early_week_type).otherwise(
        programme.LATER_WEEKS
    )


def dropout_label() -> Column:
    """Return the label for a closed case: true for a dropout, false for a discharge, otherwise null."""
    status = col("status")
    return when(status.isin("dropout", "discharged"), status == "dropout")


def site_prefix(site: Column) -> Column:
    """Return the part of the site name before the first hyphen."""
    return substring_index(site, "-", 1)


def to_national_number(phone: Column) -> Column:
    """Strip leading zeros from a raw phone number."""
    return ltrim(phone, lit("0"))


def normalize_phone(phone: Column) -> Column:
    """Convert a raw phone number to the international format used for dialling, without validating it."""
    return concat(lit(programme.COUNTRY_PREFIX), to_national_number(phone))


def phone_quality(phone: Column) -> Column:
    """Return the reason a raw phone number cannot be normalized to a dialable one, or ``ok``."""
    national_number = to_national_number(phone)
    has_prefix = national_number.startswith(
        programme.COUNTRY_PREFIX
    ) | national_number.startswith(programme.COUNTRY_PREFIX[1:])
    return (
        when(phone.isNull(), "missing")
        .when(national_number == "", "empty")
        .when(has_prefix, "already_prefixed")
        .when(national_number.rlike("[^0-9]"), "not_digits")
        .otherwise("ok")
    )
