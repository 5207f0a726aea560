"""Business rules and constants for the calling programme."""

from datetime import date, timedelta

# Timestamps are in UTC; dates are local dates at this offset.
LOCAL_UTC_OFFSET = timedelta(hours=1)

# The programme calendar. Its last week has no clinic Monday.
FIRST_MONDAY = date(2023, 5, 29)
WEEK_COUNT = 59
MONDAY_COUNT = 58

# Offsets in days (expected visit date minus call date) at which a patient is due a call.
REMINDER_DAY_OFFSETS = (1, -6, -13, -20)
ABSENTEE_DAY_OFFSETS = (-1, -8, -15, -22)

# Country calling code, which replaces the leading zeros of a raw phone number.
COUNTRY_PREFIX = "+234"

# The two daily call attempt slots.
MORNING = "morning"
AFTERNOON = "afternoon"
SLOTS = (MORNING, AFTERNOON)

# Call types: a missed-visit message, a reminder for each of the first three weeks, and one for all later weeks.
MISSED_VISIT = "drop"
LATER_WEEKS = "wk4"
CALL_TYPES = ("drop", "wk1", "wk2", "wk3", "wk4")

# Supported audio key values, the defaults for unsupported values, and the fallback message that is
# played when a recording is missing.
PHONE_OWNERS = ("own", "other")
LANGUAGES = ("hausa", "fulfulde")
SITES = ("kuri", "kurjale", "jalingo", "sangaru")
DEFAULT_OWNER = "other"
DEFAULT_LANGUAGE = "hausa"
DEFAULT_SITE_BY_LANGUAGE = {"hausa": "kuri", "fulfulde": "jalingo"}
FALLBACK_AUDIO_KEY = "other_hausa_kuri_wk1"
AUDIO_SUFFIX = ".wav"

# Telephony provider values for an accepted call, an error-free batch, two call end statuses and an inbound call.
QUEUED = "Queued"
NO_ERROR = "None"
COMPLETED = "Completed"
NOT_ANSWERED = "NotAnswered"
INBOUND = "inbound"

# Queue statuses written for every phone number in a batch when the whole batch fails.
API_ERROR_PREFIX = "BULK ERROR (from API) - "
CLIENT_ERROR_PREFIX = "BULK ERROR (from client) - "
MALFORMED_RESPONSE = "malformed response"

# XML responses that tell the provider to play a recording or to reject a call.
PLAY_RESPONSE_XML = (
    '<?xml version="1.0" encoding="UTF-8"?><Response><Play url="%s"/></Response>'
)
REJECT_RESPONSE_XML = (
    '<?xml version="1.0" encoding="UTF-8"?>'
    '<Response><Say voice="en-US-Standard-C" playBeep="false">Invalid caller.</Say><Reject/></Response>'
)
