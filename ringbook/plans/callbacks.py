"""Queries that parse, route, record and analyse the provider's call events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ringbook.functions.messages import audio_key
from ringbook.jobs import callbacks
from ringbook.operators import routing
from ringbook.operators.recording import ends_call, plays
from ringbook.plans.common import AUDIO_URL, create_scratch_store
from ringbook.reports import sketches, traffic
from ringbook.sources.inputs import InputTables, read

_CALL_DETAIL_COLUMNS = (
    "uuid",
    "site",
    "language",
    "call_type",
    "curr_call",
    "phone_type",
)


def parse_callbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw HTTP request log into call events."""
    return routing.decode_requests(InputTables(spark, data_dir)["requests"])


def caller_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call details for each date and phone, and whether a message may be played."""
    caller_lookup = routing.build_caller_lookup(
        *read(spark, data_dir, "calls"), *_CALL_DETAIL_COLUMNS
    )
    n_calls = col("n_matches")
    return caller_lookup.select(
        "date",
        "phone",
        n_calls.alias("n_calls"),
        (n_calls == 1).alias("valid"),
        *_CALL_DETAIL_COLUMNS
    )


def callback_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to the details of the first call dialled to its number that day."""
    events, calls = read(spark, data_dir, "callbacks", "calls")
    events = events.select("event_id", "event_ts", "callerNumber").distinct()
    matched = routing.match_events(
        events, routing.build_caller_lookup(calls, *_CALL_DETAIL_COLUMNS)
    )
    return matched.select("event_id", "n_matches", *_CALL_DETAIL_COLUMNS)


def message_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the message for each call that has not played one yet, using the fallback for missing recordings."""
    calls, audio_files = read(spark, data_dir, "calls", "audio_files")
    is_unplayed = (
        col("morning_audio_file_name").isNull()
        & col("afternoon_audio_file_name").isNull()
    )
    requested_audio = calls.filter(col("actual_call") & is_unplayed).select(
        "uuid", audio_key().alias("audio_key")
    )
    return routing.resolve_assets(requested_audio, audio_files)


def route_callbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's route (end the call, reject or play a message) and the message played."""
    events, calls, audio_files = read(
        spark, data_dir, "callbacks", "calls", "audio_files"
    )
    events = events.drop("callSessionState", "durationInSeconds").distinct()
    return routing.route_events(events, calls, audio_files).select(
        "event_id", "n_matches", "route", "played_key"
    )


def callback_handler(
    spark: SparkSession, data_dir: str, base_url: str = AUDIO_URL
) -> DataFrame:
    """Process the raw request log and return each event's route, reply and number of ledger rows written."""
    inputs = InputTables(spark, data_dir)
    store = create_scratch_store(inputs)
    callbacks.handle_requests(
        store, inputs["requests"], inputs["audio_files"], base_url
    )
    n_written = when(plays() | ends_call(), col("n_matches")).otherwise(0)
    routed = store.routed_events.read()
    return routed.select(
        "event_id",
        "callerNumber",
        "route",
        "played_key",
        "reply",
        n_written.alias("n_written"),
    )


def record_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each connected call's intended message and whether it existed, and return the updates."""
    inputs = InputTables(spark, data_dir)
    return callbacks.record_audio(
        create_scratch_store(inputs), inputs["callbacks"], inputs["audio_files"]
    )


def record_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each call's outcome from its latest end event and return the updates."""
    inputs = InputTables(spark, data_dir)
    return callbacks.record_outcomes(create_scratch_store(inputs), inputs["callbacks"])


def overwritten_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates and phones where the end of a carer's inbound call overwrites the outbound call's outcome."""
    return traffic.find_overwritten_outcomes(
        *read(spark, data_dir, "callbacks", "calls")
    )


def call_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build call sessions by pairing each connect event with the end event that follows it."""
    return traffic.build_call_sessions(*read(spark, data_dir, "callbacks")).drop(
        "end_ts"
    )


def straddling_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls that span the afternoon cutover or midnight, whose outcome may go to the wrong slot or date."""
    return traffic.find_straddling_calls(*read(spark, data_dir, "callbacks", "runs"))


def returned_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each inbound call to the outbound call that the carer is most likely returning."""
    return traffic.returned_calls(*read(spark, data_dir, "callbacks"))


def answer_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise answered calls by weekday and local hour."""
    return traffic.compute_answers_by_hour(*read(spark, data_dir, "callbacks", "calls"))


def program_week_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the programme calendar with event and caller counts for each week."""
    return traffic.compute_weekly_traffic(*read(spark, data_dir, "callbacks"))


def frequent_callers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters: phone numbers that account for a large share of all call events."""
    return sketches.find_frequent_callers(*read(spark, data_dir, "callbacks"))
